"""Model registry state derived from its append-only event log.

The log (``model_events``) records create, register, transition, alias and
delete events. Registry state is a query over it: version numbers are ranks of
live register events, a version's stage is its last valid transition unless a
later archiving transition of the same model to that stage archived it, and
deletes remove versions or whole models. Windows are partitioned by model (and
stage), so the work spreads over models.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cultivar.sources.added_rows import added_rows
from cultivar.sources.tables import SCHEMAS

from cultivar.operators.runs import final_metrics

ARCHIVING_STAGES = ("Staging", "Production")


def live_events(model_events: DataFrame) -> DataFrame:
    """Events after each model's last model-level delete, for models not gone."""
    last_del = model_events.groupBy("model_name").agg(
        F.max(F.when((F.col("action") == "delete") & F.col("version").isNull(), F.col("seq"))).alias("_del"),
    )
    ev = model_events.join(last_del, "model_name", "inner")
    return ev.filter(F.col("_del").isNull() | (F.col("seq") > F.col("_del"))).drop("_del")


def registered_versions(live: DataFrame) -> DataFrame:
    """Live register events numbered 1, 2, ... per model in seq order, with the
    seq of the delete that removed the version (NULL while it stands)."""
    reg = live.filter(F.col("action") == "register")
    w = Window.partitionBy("model_name").orderBy("seq")
    reg = reg.withColumn("version", F.row_number().over(w).cast("int")).select(
        "model_name", "version", "run_id", F.col("seq").alias("reg_seq"), F.col("event_time").alias("reg_time"),
        "description", "tags",
    )
    # A delete may name a version number before that version exists; only a later one removes it.
    dels = live.filter((F.col("action") == "delete") & F.col("version").isNotNull()).select("model_name", "version", F.col("seq").alias("_del"))
    out = reg.join(dels, ["model_name", "version"], "left")
    return out.groupBy(*reg.columns).agg(F.min(F.when(F.col("_del") > F.col("reg_seq"), F.col("_del"))).alias("del_seq"))


def parse_tags(tags: Column) -> Column:
    """``k=v,k2=v2`` to a map: keys and values trimmed, pairs without '=' or
    with an empty key dropped, a repeated key keeping its last value."""
    parts = F.filter(F.split(F.coalesce(tags, F.lit("")), ","), lambda p: F.instr(p, "=") > 0)
    pairs = F.transform(
        parts,
        lambda p: F.struct(
            F.trim(F.substring_index(p, "=", 1)).alias("k"),
            F.trim(F.substr(p, F.instr(p, "=") + 1)).alias("v"),
        ),
    )
    pairs = F.filter(pairs, lambda e: F.length(e["k"]) > 0)
    kept = F.filter(
        pairs,
        lambda e, i: ~F.exists(F.slice(pairs, i + 2, 1 << 30), lambda o: o["k"] == e["k"]),
    )
    return F.map_from_entries(kept)


def assign_versions(model_events: DataFrame) -> DataFrame:
    versions = registered_versions(live_events(model_events))
    return versions.select(
        "model_name", F.col("reg_seq").alias("seq"), "run_id", "version", F.lit("None").alias("stage"),
        parse_tags(F.col("tags")).alias("tags"),
    )


def _valid_transitions(live: DataFrame, versions: DataFrame) -> DataFrame:
    tr = live.filter(F.col("action") == "transition").select(
        "model_name", "version", "seq", "event_time", "stage", F.coalesce("archive_existing", F.lit(False)).alias("archive_existing")
    )
    v = versions.select("model_name", "version", "reg_seq", "del_seq")
    j = tr.join(v, ["model_name", "version"], "inner")
    return j.filter((F.col("seq") > F.col("reg_seq")) & (F.col("del_seq").isNull() | (F.col("seq") < F.col("del_seq"))))


def version_stages(model_events: DataFrame) -> DataFrame:
    """Stage of each standing version, and when it last changed.

    A transition opens a stay in its stage, up to the version's next transition.
    The first archiving transition of another version to that stage ends the stay
    early. A transition to the stage that the version already holds changes nothing.
    """
    live = live_events(model_events).cache()
    versions = registered_versions(live)
    own = Window.partitionBy("model_name", "version").orderBy("seq")
    later = Window.partitionBy("model_name", "stage").orderBy(F.desc("seq")).rowsBetween(Window.unboundedPreceding, -1)
    archives = F.col("archive_existing") & F.col("stage").isin(*ARCHIVING_STAGES)
    stays = _valid_transitions(live, versions).withColumns({
        "_until": F.lead("seq").over(own),
        "_end": F.min(F.when(archives, F.struct("seq", "event_time"))).over(later),
    })
    archived = F.col("_end").isNotNull() & (F.col("_until").isNull() | (F.col("_end.seq") < F.col("_until")))
    stays = stays.withColumn("_state", F.when(archived, "Archived").otherwise(F.col("stage")))
    before = F.coalesce(F.lag("_state").over(own), F.lit("None"))
    change = F.when(archived & (F.col("stage") != "Archived"), F.col("_end")).when(F.col("stage") != before, F.struct("seq", "event_time"))
    last = stays.withColumn("_change", change).groupBy("model_name", "version").agg(
        F.max_by("_state", "seq").alias("_state"), F.max("_change").alias("_change")
    )
    out = versions.filter(F.col("del_seq").isNull()).join(last, ["model_name", "version"], "left")
    return out.select(
        "model_name", "version", "run_id", F.coalesce("_state", F.lit("None")).alias("stage"),
        F.coalesce(F.col("_change.event_time"), F.col("reg_time")).alias("updated_at"),
    )


def version_aliases(model_events: DataFrame) -> DataFrame:
    live = live_events(model_events)
    versions = registered_versions(live).filter(F.col("del_seq").isNull()).select("model_name", "version")
    last = live.filter(F.col("action") == "alias").groupBy("model_name", "alias").agg(F.max_by("version", "seq").alias("version"))
    return last.join(versions, ["model_name", "version"], "inner").select("model_name", "alias", "version")


def models_not_gone(model_events: DataFrame) -> DataFrame:
    return live_events(model_events).select("model_name").distinct()


def resolve_version(model_events: DataFrame) -> DataFrame:
    stages = version_stages(model_events)
    agg = stages.groupBy("model_name").agg(
        F.max("version").alias("latest_version"),
        F.max(F.when(F.col("stage") == "Production", F.col("version"))).alias("production_version"),
        F.max(F.when(F.col("stage") == "Staging", F.col("version"))).alias("staging_version"),
    )
    out = models_not_gone(model_events).join(agg, "model_name", "left")
    return out.select("model_name", "latest_version", "production_version", "staging_version")


def requested_run(model_events: DataFrame, version: int | None = None, stage: str = "Production") -> DataFrame:
    """Per model the run of the given version, or of the highest version in the stage: model_name, version, run_id."""
    stages = version_stages(model_events)
    wanted = stages.filter(F.col("version") == version) if version is not None else stages.filter(F.col("stage") == stage)
    return wanted.groupBy("model_name").agg(F.max(F.struct("version", "run_id")).alias("_v")).select("model_name", "_v.version", "_v.run_id")


def version_runs(model_events: DataFrame) -> DataFrame:
    return registered_versions(live_events(model_events)).select("model_name", "version", "run_id", "del_seq", "description")


def compare_versions(
    model_events: DataFrame, run_metrics: DataFrame, model_name: str, version1: int, version2: int, keys: list[str] | None = None
) -> DataFrame:
    vr = version_runs(model_events).filter(F.col("model_name") == model_name)
    fm = final_metrics(run_metrics)

    def side(v: int, name: str) -> DataFrame:
        run = vr.filter(F.col("version") == v).select("run_id")
        return fm.join(run, "run_id", "inner").select("metric_key", F.col("value").alias(name))

    a, b = side(version1, "v1_value"), side(version2, "v2_value")
    j = a.join(b, "metric_key", "full_outer")
    if keys:
        j = j.filter(F.col("metric_key").isin(*keys))
    both = F.col("v1_value").isNotNull() & F.col("v2_value").isNotNull()
    diff = F.when(both, F.col("v2_value") - F.col("v1_value"))
    pct = F.when(both & (F.col("v1_value") != 0), 100.0 * (F.col("v2_value") - F.col("v1_value")) / F.col("v1_value"))
    return j.select(F.col("metric_key").alias("metric"), "v1_value", "v2_value", diff.alias("difference"), pct.alias("pct_change")).orderBy("metric")


def promotion_gate(
    model_events: DataFrame, run_metrics: DataFrame, metric: str = "accuracy", threshold: float | None = None,
    compare_to_production: bool = True, higher_is_better: bool = True,
) -> DataFrame:
    st = version_stages(model_events)
    fm = final_metrics(run_metrics).filter(F.col("metric_key") == metric).select("run_id", F.col("value"))
    staging = st.filter(F.col("stage") == "Staging").groupBy("model_name").agg(F.max_by("run_id", "version").alias("s_run"), F.max("version").alias("staging_version"))
    prod = st.filter(F.col("stage") == "Production").groupBy("model_name").agg(F.max_by("run_id", "version").alias("p_run"), F.max("version").alias("production_version"))
    j = staging.join(prod, "model_name", "left")
    j = j.join(fm.select(F.col("run_id").alias("s_run"), F.col("value").alias("staging_metric")), "s_run", "left")
    j = j.join(fm.select(F.col("run_id").alias("p_run"), F.col("value").alias("production_metric")), "p_run", "left")
    s, p = F.col("staging_metric"), F.col("production_metric")
    worse = (s < F.lit(threshold)) if higher_is_better else (s > F.lit(threshold))
    better = (s > p) if higher_is_better else (s < p)
    reason = F.when(s.isNull(), "missing_metric")
    if threshold is not None:
        reason = reason.when(worse, "below_threshold")
    if compare_to_production:
        reason = reason.when(p.isNotNull() & ~better, "not_better")
    reason = reason.otherwise("passed")
    return j.select(
        "model_name", "staging_version", "production_version", "staging_metric", "production_metric",
        (reason == "passed").alias("passed"), reason.alias("reason"),
    )


def promotion_events(decisions: DataFrame, model_events: DataFrame, event_time: str) -> DataFrame:
    """Transition events moving each passed Staging version to Production,
    archiving other holders, numbered after the log's last seq."""
    top = model_events.agg(F.max("seq").alias("m")).first()["m"] or 0
    passed = decisions.filter("passed")
    w = Window.orderBy("model_name")
    return passed.select(
        (F.lit(top) + F.row_number().over(w)).cast("long").alias("seq"),
        F.to_timestamp(F.lit(event_time)).alias("event_time"),
        "model_name",
        F.lit("transition").alias("action"),
        F.col("staging_version").cast("int").alias("version"),
        F.lit(None).cast("string").alias("run_id"),
        F.lit("Production").alias("stage"),
        F.lit(None).cast("string").alias("alias"),
        F.lit(None).cast("string").alias("description"),
        F.lit(True).alias("archive_existing"),
        F.lit(None).cast("string").alias("tags"),
    )


def add_promotions(decisions: DataFrame, model_events: DataFrame, event_time: str, path: str) -> None:
    """Add the promotion events to the log's added rows under path.

    A version that the log with its added rows already has in Production is left
    out, so a repeated run adds nothing; one that was archived since is promoted again.
    """
    schema = SCHEMAS["model_events"]
    log = model_events.unionByName(added_rows(model_events.sparkSession, path, schema))
    there = version_stages(log).filter(F.col("stage") == "Production").select("model_name", F.col("version").alias("staging_version"))
    due = decisions.join(there, ["model_name", "staging_version"], "left_anti")
    promotion_events(due, log, event_time).write.mode("append").parquet(path)


def model_catalog(model_events: DataFrame) -> DataFrame:
    live = live_events(model_events).cache()
    versions = registered_versions(live).filter(F.col("del_seq").isNull())
    vagg = versions.groupBy("model_name").agg(F.count(F.lit(1)).alias("n_versions"), F.max("version").alias("latest_version"))
    times = live.groupBy("model_name").agg(
        F.min("event_time").alias("created_at"), F.max("event_time").alias("updated_at"),
        F.max_by(F.col("description"), F.when(F.col("action") == "create", F.col("seq"))).alias("_desc"),
    )
    out = times.join(vagg, "model_name", "left")
    desc = F.when(F.col("_desc").isNull() | (F.length(F.trim("_desc")) == 0), F.lit("N/A")).otherwise(F.col("_desc"))
    return out.select(
        "model_name", F.coalesce("n_versions", F.lit(0)).cast("long").alias("n_versions"), "latest_version",
        "created_at", "updated_at", desc.alias("description"),
    )


def version_details(model_events: DataFrame, run_metrics: DataFrame, accuracy_key: str = "accuracy", f1_key: str = "f1_macro") -> DataFrame:
    st = version_stages(model_events)
    desc = version_runs(model_events).select("model_name", "version", "description")
    fm = final_metrics(run_metrics).filter(F.col("metric_key").isin(accuracy_key, f1_key))
    wide = fm.groupBy("run_id").agg(
        F.max(F.when(F.col("metric_key") == accuracy_key, F.col("value"))).alias("accuracy"),
        F.max(F.when(F.col("metric_key") == f1_key, F.col("value"))).alias("f1"),
    )
    j = st.join(desc, ["model_name", "version"], "left").join(wide, "run_id", "left")
    return j.select(
        "model_name", "version", "stage",
        F.concat(F.substring("run_id", 1, 8), F.lit("...")).alias("run_short"),
        "accuracy", "f1", F.substring("description", 1, 50).alias("description"),
    )


def register_runs(runs: DataFrame, model_events: DataFrame, model_name: str, experiment_id: int) -> DataFrame:
    """New versions for finished, model-bearing runs of an experiment not yet
    registered under the model since its last model-level delete."""
    ev = model_events.filter(F.col("model_name") == model_name)
    live = live_events(ev)
    registered = live.filter(F.col("action") == "register").select("run_id").distinct()
    start = live.filter(F.col("action") == "register").count()
    cand = runs.filter(
        (F.col("experiment_id") == experiment_id) & (F.col("status") == "FINISHED") & F.col("has_model")
    ).join(registered, "run_id", "left_anti")
    w = Window.orderBy("start_time", F.col("run_id").cast("binary"))
    return cand.select(
        F.lit(model_name).alias("model_name"), "run_id",
        (F.lit(start) + F.row_number().over(w)).cast("int").alias("version"), F.lit("None").alias("stage"),
        "start_time",
    )
