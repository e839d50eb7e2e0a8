"""As-of join: each row meets the latest event of its key at or before its time.

Every event holds from its time until the next event of its key. These intervals
are listed by the days they touch, and rows meet them by key and day, an ordinary
equality join. So a busy key is dealt out by day, and no task has to sort all rows
of a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(rows: DataFrame, events: DataFrame, key: str, time: str, event_time: str, order: str) -> DataFrame:
    """All rows, each with the columns of the latest event of its key at or before
    its time; of events at the same time, the one with the highest order holds.

    Rows before the first event of their key get NULLs. Apart from the key, rows and
    events must not share column names.
    """
    days = rows.agg(F.to_date(F.min(time)).alias("a"), F.to_date(F.max(time)).alias("b")).first()
    upcoming = Window.partitionBy(key).orderBy(event_time, order)
    spans = events.withColumn("_until", F.lead(event_time).over(upcoming)).withColumns({
        "_first": F.greatest(F.to_date(event_time), F.lit(days["a"])),
        "_last": F.least(F.coalesce(F.to_date("_until"), F.lit(days["b"])), F.lit(days["b"])),
    })
    spans = spans.filter("_first <= _last").withColumn("_day", F.explode(F.sequence("_first", "_last"))).drop("_first", "_last")
    dated = rows.withColumn("_day", F.to_date(time)).alias("r")
    spans = spans.alias("e")
    holds = (
        (F.col(f"r.{key}") == F.col(f"e.{key}")) & (F.col("r._day") == F.col("e._day")) & (F.col(f"e.{event_time}") <= F.col(f"r.{time}"))
        & (F.col("e._until").isNull() | (F.col(f"r.{time}") < F.col("e._until")))
    )
    joined = dated.join(spans, holds, "left")
    return joined.select(*[F.col(f"r.{c}") for c in rows.columns], *[F.col(f"e.{c}") for c in events.columns if c != key])
