"""Stream equals batch, including a restart from the checkpoint with more files arriving."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from cultivar.operators.monitoring import track_batches
from cultivar.operators.requests import instance_rows, parse_requests
from cultivar.plans.scoring import request_model, request_summaries
from cultivar.sources.tables import read_table
from cultivar.streaming import jobs

from oracle import rows_of


def test_stream_monitor_and_dedup_survive_restart(spark, sf0001):
    scored = read_table(spark, sf0001, "scored_rows")
    work = tempfile.mkdtemp(prefix="cultivar-stream-")
    src = os.path.join(work, "src")
    # Deliver the log in ingestion order as four files, plus every row again later.
    ordered = scored.withColumn("_part", F.ntile(4).over(Window.orderBy("ingested_at", "score_id")))
    for p in (1, 2):
        ordered.filter(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(src)
    jobs.dedup_scores(spark, src, f"{work}/dedup", f"{work}/dedup_ckpt")
    jobs.monitor_counts(spark, src, f"{work}/mon", f"{work}/mon_ckpt")
    for p in (3, 4):
        ordered.filter(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(src)
    jobs.dedup_scores(spark, src, f"{work}/dedup", f"{work}/dedup_ckpt")
    jobs.monitor_counts(spark, src, f"{work}/mon", f"{work}/mon_ckpt")
    dedup = spark.read.parquet(f"{work}/dedup")
    assert dedup.count() == scored.select("score_id").distinct().count()
    assert dedup.select("score_id").distinct().count() == dedup.count()
    got = jobs.monitoring_rows(spark.read.parquet(f"{work}/mon"))
    want = track_batches(scored)
    cols = want.columns
    assert rows_of([r.asDict() for r in got.select(*cols).collect()], cols) == rows_of([r.asDict() for r in want.collect()], cols)


def test_realtime_stream_keeps_rejected(spark, sf0001):
    out = jobs.realtime_scoring_stream(spark, sf0001)
    n = read_table(spark, sf0001, "score_requests").count()
    assert out.count() == n and out.select("request_id").distinct().count() == n
    bad = out.filter("status = 'rejected'")
    assert bad.filter("error IS NULL OR n_instances <> 0 OR predictions IS NOT NULL").count() == 0


def test_hourly_volume_counts_late_rows_after_restart(spark, sf0001):
    scored = read_table(spark, sf0001, "scored_rows")
    work = tempfile.mkdtemp(prefix="cultivar-hourly-")
    src = os.path.join(work, "src")
    ordered = scored.withColumn("_part", F.ntile(3).over(Window.orderBy("ingested_at", "score_id")))
    for p in (1, 2, 3):
        ordered.filter(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(src)
        jobs.hourly_volume(spark, src, f"{work}/out", f"{work}/ckpt")
    got = jobs.add_epochs(spark.read.parquet(f"{work}/out"), ["model_name", "window_start"])
    rows = scored.dropDuplicates(["score_id"])
    want = rows.groupBy("model_name", F.date_trunc("hour", "scored_at").alias("window_start")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("prediction").isNull()).alias("n_failed"),
        F.count_if(F.col("prediction").isNotNull() & F.col("actual").isNotNull()).alias("n_labelled"),
        F.count_if(F.col("prediction") == F.col("actual")).alias("n_correct"),
    )
    cols = want.columns
    assert rows_of([r.asDict() for r in got.select(*cols).collect()], cols) == rows_of([r.asDict() for r in want.collect()], cols)


def test_rows_months_late_are_kept_once(spark, sf0001):
    scored = read_table(spark, sf0001, "scored_rows")
    work = tempfile.mkdtemp(prefix="cultivar-late-")
    src = os.path.join(work, "src")
    # June arrives first, the months before it after a restart, and then everything once more.
    june = F.month("scored_at") == 6
    for part in (scored.filter(june), scored.filter(~june), scored):
        part.coalesce(1).write.mode("append").parquet(src)
        jobs.dedup_scores(spark, src, f"{work}/dedup", f"{work}/dedup_ckpt")
        jobs.hourly_volume(spark, src, f"{work}/hours", f"{work}/hours_ckpt")
        jobs.monitor_counts(spark, src, f"{work}/cells", f"{work}/cells_ckpt", verdict_dir=f"{work}/verdicts")
    ids = scored.select("score_id").distinct().count()
    dedup = spark.read.parquet(f"{work}/dedup")
    assert dedup.count() == ids == dedup.select("score_id").distinct().count()
    assert spark.read.parquet(f"{work}/hours").agg(F.sum("n")).first()[0] == ids
    want = track_batches(scored)
    got = jobs.monitoring_rows(spark.read.parquet(f"{work}/cells")).select(*want.columns)
    assert rows_of([r.asDict() for r in got.collect()], want.columns) == rows_of([r.asDict() for r in want.collect()], want.columns)


def in_parts(spark, source: str, name: str) -> str:
    """A folder of tables in which the table is a folder of three files."""
    folder = tempfile.mkdtemp(prefix="cultivar-parts-")
    read_table(spark, source, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_clean_log_of_a_table_in_parts(spark, sf0001):
    found = jobs.stream_dedup_scores(spark, in_parts(spark, sf0001, "scored_rows"))
    ids = read_table(spark, sf0001, "scored_rows").select("score_id").distinct().count()
    assert found.count() == ids == found.select("score_id").distinct().count()


def test_hourly_volume_of_a_table_in_parts(spark, sf0001):
    found = jobs.stream_hourly_volume(spark, in_parts(spark, sf0001, "scored_rows"))
    ids = read_table(spark, sf0001, "scored_rows").select("score_id").distinct().count()
    assert found.agg(F.sum("n")).first()[0] == ids


def test_monitor_rows_of_a_table_in_parts(spark, sf0001):
    want = track_batches(read_table(spark, sf0001, "scored_rows"))
    got = jobs.stream_monitor(spark, in_parts(spark, sf0001, "scored_rows")).select(*want.columns)
    assert rows_of([r.asDict() for r in got.collect()], want.columns) == rows_of([r.asDict() for r in want.collect()], want.columns)


def test_requests_for_unknown_models_are_kept(spark, sf0001):
    # Requests made up for the test: one model is known, one is not, one payload is broken.
    rows = [(1, "known", "1,2,3,4"), (2, "other", "1,2,3,4"), (3, "other", "1,2"), (4, "known", '{"instances": [[1, 2, 3, 4], [5, 6, 7, 8]]}')]
    requests = spark.createDataFrame(rows, "request_id long, model_name string, payload string")
    scored = jobs.score_by_name(instance_rows(parse_requests(requests)), {"known": request_model(spark, sf0001)})
    found = {r.request_id: (r.status, r.error, r.n_instances) for r in request_summaries(scored).collect()}
    assert found == {1: ("ok", None, 1), 2: ("rejected", "no_model", 0), 3: ("rejected", "wrong_arity", 0), 4: ("ok", None, 2)}
