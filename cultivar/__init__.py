"""cultivar: a Spark-native life cycle for tabular classifiers.

Profile, split and preprocess labelled tables; fit, cross-validate, tune and
compare classifier families; score tables, requests and streams; test a
challenger against a champion; query run and model-version history; and watch
deployed models for degradation. Every operator takes and returns DataFrames.
"""

__version__ = "0.1.0"
