"""Declared schemas of the life-cycle tables and readers that enforce them.

Every reader takes the folder that holds ``<name>.parquet`` files. A table is
checked against its declared schema before any row is read: a declared column
that is missing, or has another type, raises ``ValueError``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The four feature columns of the labelled specimen table, in table order.
FEATURES = ["stem_length_cm", "stem_width_cm", "bract_length_cm", "bract_width_cm"]

_S, _L, _I, _D, _B, _TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "class_names": _schema(("label", _I), ("class_name", _S), ("description", _S)),
    "experiments": _schema(("experiment_id", _L), ("name", _S), ("lifecycle_stage", _S), ("created_at", _TS)),
    "specimens": _schema(
        ("row_id", _L), ("dataset", _S), ("collected_at", _TS),
        *[(f, _D) for f in FEATURES],
        ("species", _S), ("label", _I), ("notes", _S),
    ),
    "scored_rows": _schema(
        ("score_id", _L), ("batch_id", _S), ("model_name", _S), ("model_version", _S), ("row_id", _L),
        ("scored_at", _TS), ("ingested_at", _TS), ("prediction", _I),
        ("probabilities", T.ArrayType(_D, True)), ("actual", _I), ("error", _S),
    ),
    "score_requests": _schema(
        ("request_id", _L), ("received_at", _TS), ("model_name", _S), ("content_type", _S), ("payload", _S)
    ),
    "monitor_log": _schema(
        ("logged_at", _TS), ("model_name", _S), ("version", _S), ("data_source", _S), ("batch_size", _L),
        ("has_labels", _B), ("accuracy", _D), ("precision", _D), ("recall", _D), ("f1_score", _D),
        ("environment", _S), ("notes", _S),
    ),
    "runs": _schema(
        ("run_id", _S), ("experiment_id", _L), ("run_name", _S), ("status", _S), ("start_time", _TS),
        ("end_time", _TS), ("has_model", _B), ("source", _S), ("user_id", _S),
    ),
    "run_params": _schema(("run_id", _S), ("param_key", _S), ("param_value", _S)),
    "run_metrics": _schema(("run_id", _S), ("metric_key", _S), ("value", _D), ("step", _L), ("logged_at", _TS)),
    "model_events": _schema(
        ("seq", _L), ("event_time", _TS), ("model_name", _S), ("action", _S), ("version", _I), ("run_id", _S),
        ("stage", _S), ("alias", _S), ("description", _S), ("archive_existing", _B), ("tags", _S),
    ),
    "fold_scores": _schema(
        ("run_id", _S), ("model_family", _S), ("search_type", _S), ("candidate_id", _I), ("params", _S),
        ("strategy", _S), ("fold", _I), ("metric", _S), ("train_score", _D), ("test_score", _D),
        ("fit_seconds", _D),
    ),
    "model_weights": _schema(("run_id", _S), ("label", _I), ("term", _S), ("weight", _D)),
    "deployments": _schema(("deploy_id", _L), ("deployed_at", _TS), ("model_name", _S), ("version", _I), ("run_id", _S)),
}


def check_schema(df: DataFrame, declared: T.StructType, name: str = "table") -> None:
    """Raise ``ValueError`` when a declared column is absent or has another type."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    for field in declared.fields:
        if field.name not in actual:
            raise ValueError(f"{name}: declared column {field.name!r} is missing")
        got = actual[field.name]
        if got != field.dataType and not _compatible(got, field.dataType):
            raise ValueError(
                f"{name}: column {field.name!r} has type {got.simpleString()}, declared {field.dataType.simpleString()}"
            )


def _compatible(got: T.DataType, want: T.DataType) -> bool:
    # Timestamps with and without a zone both hold instants once the session runs in UTC.
    if isinstance(want, T.TimestampType) and isinstance(got, T.TimestampNTZType):
        return True
    if isinstance(want, T.ArrayType) and isinstance(got, T.ArrayType):
        return got.elementType == want.elementType
    return False


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read ``folder/name.parquet`` checked against its declared schema.

    Only the requested columns are selected, so the Parquet scan reads no more.
    """
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    declared = SCHEMAS.get(name)
    if declared is not None:
        check_schema(df, declared, name)
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])
    if columns is not None:
        df = df.select(*columns)
    return df


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; every other value is kept as it is."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def distinct_specimens(specimens: DataFrame) -> DataFrame:
    """One row per row_id with NaN features turned into NULL.

    Repeated rows are identical copies, so any copy serves. The de-duplication
    aggregates map-side first, so a hot row_id is collapsed before the shuffle.
    """
    out = specimens.dropDuplicates(["row_id"])
    return out.select(*[nan_to_null(c).alias(c) if c in FEATURES else F.col(c) for c in out.columns])


def usable_specimens(specimens: DataFrame) -> DataFrame:
    """Distinct specimens with a label and all four features present."""
    cond = F.col("label").isNotNull()
    for f in FEATURES:
        cond = cond & F.col(f).isNotNull()
    return distinct_specimens(specimens).filter(cond)


def distinct_scores(scored_rows: DataFrame) -> DataFrame:
    """One row per score_id of the prediction log (repeats are identical copies)."""
    return scored_rows.dropDuplicates(["score_id"])


def load_usable(spark: SparkSession, folder: str) -> DataFrame:
    return usable_specimens(read_table(spark, folder, "specimens"))
