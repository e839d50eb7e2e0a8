"""Rows that jobs add to a log.

They are stored apart from the table they belong to, which is never changed, and
apart for each source folder, so one source's runs don't touch another's log.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def source_key(folder: str) -> str:
    """A short name for a source folder."""
    return hashlib.md5(folder.rstrip("/").encode()).hexdigest()[:12]


def added_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows added so far; none before the first run."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def add_new(rows: DataFrame, path: str, schema: T.StructType, keys: list[str]) -> None:
    """Append the rows whose keys have not been added before."""
    before = added_rows(rows.sparkSession, path, schema).select(*keys).distinct()
    names = rows.columns
    rows.join(before, keys, "left_anti").select(*names).write.mode("append").parquet(path)
