"""From raw documents to token ids, one stored table per stage.

Each stage takes (spark, docs, folder) and works on every document that the
stage before it kept. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cultivar.llm import exact_dedup, near_duplicates, piece_encoding, quality_rules, source_mixing
from cultivar.llm.storage import stored

# Documents that go to a Python worker at a time. They are long, so Spark's usual
# 10,000 would take much memory on both sides.
ROWS_PER_BATCH = "2000"


def in_short_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)


def keep_sound_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules reject go."""
    in_short_batches(spark)
    return quality_rules.keep_sound(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents with equal texts, the one with the smallest id stays."""
    return exact_dedup.drop_repeats(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of near duplicates, the one with the smallest id stays."""
    in_short_batches(spark)
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents are repeated or left out until the sources have their target weights."""
    return source_mixing.mix_sources(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts become token ids."""
    in_short_batches(spark)
    return piece_encoding.encode_documents(docs, piece_encoding.model_path())


STAGES = [
    ("quality rules", keep_sound_documents),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("source mixing", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of folder after all stages."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
