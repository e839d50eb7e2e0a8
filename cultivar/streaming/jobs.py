"""Structured Streaming jobs over the request and prediction logs.

Each job reads its table as a file stream, checkpoints progress, and writes
every micro-batch (epoch) with ``foreachBatch`` into its own ``epoch=N``
partition, overwriting it: a replayed epoch after a restart rewrites only its
own output, so output is exactly once. The result table is read back from the
epochs. ``run_*`` helpers run a job to completion with ``availableNow``.

Repeats are recognised however late they come. A repeated score_id carries the
same scored_at, so the rows kept so far are stored by the day they were scored,
and an arrival is compared only with the days it holds. Counts are those of an
arrival's new rows, and add up over epochs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cultivar.models.base import Classifier
from cultivar.operators import monitoring as mon
from cultivar.operators.requests import instance_rows, parse_requests
from cultivar.plans.scoring import request_model, request_summaries, score_instances
from cultivar.session import checkpoint_dir
from cultivar.sources.tables import SCHEMAS

def _source(spark: SparkSession, path: str, name: str, max_files: int | None = None) -> DataFrame:
    """A file stream of the table: ``path`` is a folder of its files, or
    ``<name>.parquet`` inside a folder of tables, which is one file or a folder."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if path.endswith(".parquet"):
        # A stream takes a single file only where a pattern matches it; this one matches the name itself.
        folder, _, table = path.rpartition("/")
        return reader.parquet(f"{folder}/{{{table}}}")
    return reader.parquet(path)


def _epoch_writer(out: str, transform):
    def write(batch: DataFrame, epoch: int) -> None:
        transform(batch, epoch).write.mode("overwrite").parquet(f"{out}/epoch={epoch}")

    return write


def _run(df: DataFrame, out: str, ckpt: str, transform, output_mode: str = "append") -> None:
    q = (
        df.writeStream.outputMode(output_mode).option("checkpointLocation", ckpt)
        .foreachBatch(_epoch_writer(out, transform)).trigger(availableNow=True).start()
    )
    q.awaitTermination()


def _workdir(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/streams/{name}-{uuid.uuid4().hex[:12]}"


def _read_epochs(spark: SparkSession, out: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(out)
    except Exception:  # no epoch has been written yet
        return spark.createDataFrame([], schema + ", epoch int")


# ---------------------------------------------------------------- requests

REALTIME_SCHEMA = "request_id bigint, model_name string, status string, error string, n_instances int, predictions array<int>"


def score_by_name(instances: DataFrame, models: dict[str, Classifier]) -> DataFrame:
    """Instances scored by the model of their request's name; requests for a name
    without a model are kept as rejected, with the reason 'no_model'."""
    known = F.coalesce(F.col("model_name").isin(*models), F.lit(False))
    scored = instances.filter(~known).withColumns({"error": F.coalesce("error", F.lit("no_model")), "prediction": F.lit(None).cast("int")})
    for name, model in models.items():
        scored = scored.unionByName(score_instances(instances.filter(F.col("model_name") == name), model))
    return scored


def realtime_scoring(spark: SparkSession, source: str, out: str, ckpt: str, models: dict[str, Classifier] | Classifier) -> None:
    """Parse and score requests as they arrive; rejected requests are kept
    with their reason and never stop the stream."""

    def process(batch: DataFrame, epoch: int) -> DataFrame:
        inst = instance_rows(parse_requests(batch))
        scored = score_by_name(inst, models) if isinstance(models, dict) else score_instances(inst, models)
        return request_summaries(scored).select(*[c.split(" ")[0] for c in REALTIME_SCHEMA.split(", ")])

    _run(_source(spark, source, "score_requests"), out, ckpt, process)


def realtime_scoring_stream(spark: SparkSession, folder: str) -> DataFrame:
    work = _workdir(spark, "realtime")
    model = request_model(spark, folder)
    realtime_scoring(spark, f"{folder}/score_requests.parquet", f"{work}/out", f"{work}/ckpt", model)
    return _read_epochs(spark, f"{work}/out", REALTIME_SCHEMA).drop("epoch")


# ---------------------------------------------------------------- prediction log

SCORED_COLUMNS = [f.name for f in SCHEMAS["scored_rows"].fields]


def _new_rows(batch: DataFrame, epoch: int, kept: str, columns: list[str]) -> DataFrame:
    """The arrival's rows whose score_id came in no earlier epoch, stored with the
    given columns under ``kept`` by epoch and day of scoring."""
    spark = batch.sparkSession
    rows = batch.dropDuplicates(["score_id"]).withColumn("day", F.to_date("scored_at"))
    if epoch > 0:
        days = [r.day for r in rows.select("day").distinct().collect()]
        stored = spark.read.schema("score_id long, day date, epoch int").parquet(kept)
        earlier = stored.filter((F.col("epoch") < epoch) & F.col("day").isin(days)).select("day", "score_id")
        rows = rows.join(earlier, ["day", "score_id"], "left_anti")
    path = f"{kept}/epoch={epoch}"
    rows = rows.select(*columns, "day")
    rows.write.mode("overwrite").partitionBy("day").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def dedup_scores(spark: SparkSession, source: str, out: str, ckpt: str) -> None:
    """Write each score_id once, into ``out``."""

    def write(batch: DataFrame, epoch: int) -> None:
        _new_rows(batch, epoch, out, SCORED_COLUMNS)

    stream = _source(spark, source, "scored_rows")
    stream.writeStream.option("checkpointLocation", ckpt).foreachBatch(write).trigger(availableNow=True).start().awaitTermination()


def stream_dedup_scores(spark: SparkSession, folder: str) -> DataFrame:
    work = _workdir(spark, "dedup")
    dedup_scores(spark, f"{folder}/scored_rows.parquet", f"{work}/out", f"{work}/ckpt")
    return spark.read.parquet(f"{work}/out").select(*SCORED_COLUMNS)


def hourly_volume(spark: SparkSession, source: str, out: str, ckpt: str) -> None:
    """Hourly counts per model; each epoch writes the counts of its new rows."""

    def counts(batch: DataFrame, epoch: int) -> DataFrame:
        rows = _new_rows(batch, epoch, f"{out}_rows", ["score_id", "model_name", "scored_at", "prediction", "actual"])
        return rows.groupBy("model_name", F.date_trunc("hour", "scored_at").alias("window_start")).agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("prediction").isNull()).alias("n_failed"),
            F.count_if(F.col("prediction").isNotNull() & F.col("actual").isNotNull()).alias("n_labelled"),
            F.count_if(F.col("prediction") == F.col("actual")).alias("n_correct"),
        )

    _run(_source(spark, source, "scored_rows"), out, ckpt, counts)


def add_epochs(df: DataFrame, keys: list[str]) -> DataFrame:
    """Counts of each key added up over all epochs; of times, the latest."""
    values = [f for f in df.schema.fields if f.name not in keys and f.name != "epoch"]
    aggs = [(F.max if f.dataType.typeName() == "timestamp" else F.sum)(f.name).alias(f.name) for f in values]
    return df.groupBy(*keys).agg(*aggs)


def stream_hourly_volume(spark: SparkSession, folder: str) -> DataFrame:
    work = _workdir(spark, "hourly")
    hourly_volume(spark, f"{folder}/scored_rows.parquet", f"{work}/out", f"{work}/ckpt")
    return add_epochs(spark.read.parquet(f"{work}/out"), ["model_name", "window_start"])


CELL = ["model_name", "model_version", "batch_id", "actual", "prediction"]


def monitor_counts(spark: SparkSession, source: str, out: str, ckpt: str, verdict_dir: str | None = None) -> None:
    """Per batch and (actual, predicted) cell: counts that add across arrivals.

    After each arrival, the monitoring rows of the models in it are rebuilt from
    the summed counts, and degradation is rechecked for them.
    """

    def write(batch: DataFrame, epoch: int) -> None:
        rows = _new_rows(batch, epoch, f"{out}_rows", ["score_id", *CELL, "scored_at"])
        cells = rows.groupBy(*CELL).agg(F.count(F.lit(1)).alias("n"), F.max("scored_at").alias("last_scored_at"))
        cells.write.mode("overwrite").parquet(f"{out}/epoch={epoch}")
        if verdict_dir:
            models = rows.select("model_name").distinct()
            current = monitoring_rows(batch.sparkSession.read.parquet(out).join(models, "model_name", "left_semi"))
            mon.degradation_from_log(current).write.mode("overwrite").parquet(f"{verdict_dir}/epoch={epoch}")

    stream = _source(spark, source, "scored_rows")
    stream.writeStream.option("checkpointLocation", ckpt).foreachBatch(write).trigger(availableNow=True).start().awaitTermination()


def monitoring_rows(cell_epochs: DataFrame) -> DataFrame:
    """Monitoring rows from the counts of every (batch, cell)."""
    return mon.rows_from_cells(add_epochs(cell_epochs, CELL))


def stream_monitor(spark: SparkSession, folder: str) -> DataFrame:
    work = _workdir(spark, "monitor")
    monitor_counts(spark, f"{folder}/scored_rows.parquet", f"{work}/out", f"{work}/ckpt", verdict_dir=f"{work}/verdicts")
    return monitoring_rows(spark.read.parquet(f"{work}/out"))
