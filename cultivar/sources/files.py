"""CSV and JSON sources and sinks.

CSV is read with a header and either a declared schema or inferred types;
the labelled CSV layout takes its last column as the target. Sinks write with
a header and replace earlier output, and return the table read back, so a
caller sees exactly what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Timestamps keep their microseconds in CSV text.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# NULL is written as \N so it stays distinct from an empty string.
NULL_TOKEN = "\\N"


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None, null_value: str = NULL_TOKEN) -> DataFrame:
    """A CSV table with a header; types come from ``schema`` or are inferred."""
    reader = spark.read.options(header=True, timestampFormat=TIMESTAMP_FORMAT, multiLine=True, escape='"',
                                ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
                                nullValue=null_value, emptyValue="")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def scan_labeled_csv(spark: SparkSession, path: str, id_col: str | None = "row_id") -> DataFrame:
    """A labelled CSV: features, then the target in the last column.

    Returns the id (when present), the feature columns as doubles and
    ``label`` as an int.
    """
    df = scan_csv(spark, path)
    cols = [c for c in df.columns if c != id_col]
    target, features = cols[-1], cols[:-1]
    keep = [F.col(id_col).cast("long").alias(id_col)] if id_col in df.columns else []
    return df.select(*keep, *[F.col(f"`{c}`").cast("double").alias(c) for c in features], F.col(f"`{target}`").cast("int").alias("label"))


def sink_csv(df: DataFrame, path: str, null_value: str = NULL_TOKEN) -> DataFrame:
    """Write with a header, replacing earlier output; nested columns become JSON text."""
    flat = df.select(*[
        F.to_json(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)) else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ])
    flat.write.mode("overwrite").options(
        header=True, timestampFormat=TIMESTAMP_FORMAT, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
        nullValue=null_value, emptyValue='""',
    ).csv(path)
    return scan_csv(df.sparkSession, path, flat.schema, null_value)


def sink_json(df: DataFrame, path: str, metadata: dict[str, str] | None = None) -> DataFrame:
    """Write rows as JSON lines with nested columns kept, plus optional metadata
    columns (for example a run id), replacing earlier output."""
    out = df
    for k, v in (metadata or {}).items():
        out = out.withColumn(k, F.lit(v))
    out.write.mode("overwrite").json(path)
    return df.sparkSession.read.schema(out.schema).json(path)
