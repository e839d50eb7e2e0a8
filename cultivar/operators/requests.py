"""Parsing of scoring requests: JSON payloads of four shapes, and delimited text.

Parsing is row-local: ``from_json`` reads the payload into a map of raw JSON
texts, and higher-order array functions check every instance inside the row,
so no request is exploded or regrouped to find its error. Only valid requests
are exploded into instance rows for scoring.

Errors, in the order they are checked: 'empty', 'malformed', 'wrong_arity',
'missing_feature', 'non_numeric'. One bad instance rejects its request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cultivar.sources.tables import FEATURES

ERRORS = ["empty", "malformed", "wrong_arity", "missing_feature", "non_numeric"]
# A finite decimal number: optional sign, digits with an optional fraction (or
# a bare fraction), optional exponent.
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


LARGEST = 1.7976931348623157e308
WHITE_SPACE = " \t\n\r\x0b\x0c"
# A JSON string that is a value, not a key: no colon follows it.
STRING_VALUE = r'"((?:[^"\\]++|\\.)*+)"(?=\s*[,\]}])'


def _numeric(v: Column) -> Column:
    return v.isNotNull() & v.rlike(NUMBER) & v.try_cast("double").between(-LARGEST, LARGEST)


def _trim(v: Column) -> Column:
    return F.btrim(v, F.lit(WHITE_SPACE))


def _valid_json(text: Column) -> Column:
    """Is the text one JSON value, with nothing after it?"""
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    return listed.isNotNull() & F.try_variant_get(listed, "$[1]", "string").isNull()


def _code(name: str) -> Column:
    return F.lit(ERRORS.index(name) + 1)


def _parse_instance(e: Column) -> Column:
    """First stage for one instance's JSON text: both readings of it, once."""
    t = _trim(e)
    is_list = F.startswith(t, F.lit("["))
    is_obj = F.startswith(t, F.lit("{"))
    return F.struct(
        is_list.alias("is_list"),
        is_obj.alias("is_obj"),
        F.when(is_list, F.from_json(e, "array<string>")).alias("lst"),
        F.when(is_obj, F.from_json(e, "map<string,string>")).alias("obj"),
    )


def _check_instance(p: Column) -> Column:
    """Second stage: error code (0 when valid) and the 4 values of one instance."""
    is_list, is_obj, lst, obj = p["is_list"], p["is_obj"], p["lst"], p["obj"]
    list_vals = F.transform(lst, lambda x: _trim(x))
    obj_vals = F.array(*[_trim(F.element_at(obj, F.lit(f))) for f in FEATURES])
    has_all = F.forall(F.array(*[F.lit(f) for f in FEATURES]), lambda f: F.array_contains(F.map_keys(obj), f))
    vals = F.when(is_list, list_vals).when(is_obj, obj_vals)
    ok_nums = F.forall(vals, lambda x: _numeric(x))
    err = (
        F.when(is_list & lst.isNull(), _code("malformed"))
        .when(is_obj & obj.isNull(), _code("malformed"))
        .when(~is_list & ~is_obj, _code("malformed"))
        .when(is_list & (F.size(lst) != len(FEATURES)), _code("wrong_arity"))
        .when(is_obj & ~has_all, _code("missing_feature"))
        .when(~ok_nums, _code("non_numeric"))
        .otherwise(F.lit(0))
    )
    return F.struct(err.alias("err"), F.transform(vals, lambda x: x.try_cast("double")).alias("x"))


def _json_stages(df: DataFrame, text: Column) -> DataFrame:
    """Parse a JSON payload in stages, so every heavy expression runs once per row."""
    # from_json reads "5" like 5, so strings get a mark that no number has.
    df = df.withColumn("_valid", _valid_json(text)).withColumn("_text", F.regexp_replace(text, STRING_VALUE, '"~$1"'))
    text = F.col("_text")
    staged = df.withColumn("_obj", F.from_json(text, "map<string,string>"))
    keys = F.map_keys("_obj")
    staged = staged.withColumn("_has_inst", F.array_contains(keys, "instances")).withColumn(
        "_inst", F.from_json(F.element_at("_obj", F.lit("instances")), "array<string>")
    )
    # Typed readings of the common shapes, once per payload; a shape that does
    # not fit a reading leaves it NULL.
    staged = (
        staged.withColumn("_lists", F.from_json(text, "struct<instances: array<array<string>>>")["instances"])
        .withColumn("_maps", F.from_json(text, "struct<instances: array<map<string,string>>>")["instances"])
        .withColumn("_feats", F.from_json(text, "struct<features: array<string>>")["features"])
    )
    no_map = F.lit(None).cast("map<string,string>")
    no_list = F.lit(None).cast("array<string>")

    def as_list(lst):
        return F.struct(F.lit(True).alias("is_list"), F.lit(False).alias("is_obj"), lst.alias("lst"), no_map.alias("obj"))

    def as_obj(obj):
        return F.struct(F.lit(False).alias("is_list"), F.lit(True).alias("is_obj"), no_list.alias("lst"), obj.alias("obj"))

    items = (
        F.when(F.col("_has_inst") & F.col("_lists").isNotNull(), F.transform("_lists", as_list))
        .when(F.col("_has_inst") & F.col("_maps").isNotNull(), F.transform("_maps", as_obj))
        .when(F.col("_has_inst"), F.transform(F.col("_inst"), _parse_instance))
        .when(F.array_contains(keys, "features") & F.col("_feats").isNotNull(), F.array(as_list(F.col("_feats"))))
        .when(F.array_contains(keys, "features"), F.array(_parse_instance(F.element_at("_obj", F.lit("features")))))
        .otherwise(F.array(as_obj(F.col("_obj"))))
    )
    staged = staged.withColumn("_items", items)
    staged = staged.withColumn("_checked", F.transform("_items", _check_instance))
    first_err = F.array_min(F.filter(F.transform("_checked", lambda c: c["err"]), lambda c: c > 0))
    code = (
        F.when(F.col("_obj").isNull() | ~F.col("_valid"), _code("malformed"))
        .when(F.size("_obj") == 0, _code("empty"))
        .when(F.col("_has_inst") & F.col("_inst").isNull(), _code("malformed"))
        .when(F.col("_has_inst") & (F.size("_inst") == 0), _code("empty"))
        .otherwise(first_err)
    )
    staged = staged.withColumn("_code", code)
    errors = F.array(*[F.lit(e) for e in ERRORS])
    out = staged.withColumn("error", F.when(F.col("_code").isNotNull(), F.element_at(errors, F.col("_code").cast("int")))).withColumn(
        "instances", F.when(F.col("_code").isNull(), F.transform("_checked", lambda c: c["x"]))
    )
    return out.drop("_valid", "_text", "_obj", "_has_inst", "_inst", "_lists", "_maps", "_feats", "_items", "_checked", "_code")


def parse_delimited_payload(payload: Column) -> Column:
    text = _trim(payload)
    fields = F.transform(F.split(text, ","), lambda x: _trim(x))
    code = (
        F.when(F.length(text) == 0, _code("empty"))
        .when(F.size(fields) != len(FEATURES), _code("wrong_arity"))
        .when(~F.forall(fields, lambda x: _numeric(x)), _code("non_numeric"))
    )
    errors = F.array(*[F.lit(e) for e in ERRORS])
    return F.struct(
        F.when(code.isNotNull(), F.element_at(errors, code.cast("int"))).alias("error"),
        F.when(code.isNull(), F.array(F.transform(fields, lambda x: x.try_cast("double")))).alias("instances"),
    )


def parse_requests(requests: DataFrame) -> DataFrame:
    """Every request with ``kind`` ('json' or 'delimited'), ``error`` and ``instances``."""
    is_json = F.startswith(_trim(F.col("payload")), F.lit("{"))
    kinds = requests.withColumn("kind", F.when(is_json, "json").otherwise("delimited"))
    js = _json_stages(kinds.filter(F.col("kind") == "json"), _trim(F.col("payload")))
    dl = kinds.filter(F.col("kind") == "delimited")
    dl = dl.withColumn("_p", parse_delimited_payload(F.col("payload")))
    dl = dl.withColumn("error", F.col("_p.error")).withColumn("instances", F.col("_p.instances")).drop("_p")
    return js.unionByName(dl)


def instance_rows(parsed: DataFrame) -> DataFrame:
    """One row per instance of a valid request (0-based ``instance``), and one
    row with NULL instance and features per rejected request."""
    ok = parsed.filter(F.col("error").isNull()).select(
        "request_id", "model_name", F.posexplode("instances").alias("instance", "_x")
    ).select("request_id", "model_name", F.col("instance").cast("int"), *[F.col("_x")[i].alias(f) for i, f in enumerate(FEATURES)])
    bad = parsed.filter(F.col("error").isNotNull()).select(
        "request_id", "model_name", F.lit(None).cast("int").alias("instance"), *[F.lit(None).cast("double").alias(f) for f in FEATURES],
        "error",
    )
    return ok.withColumn("error", F.lit(None).cast("string")).unionByName(bad)
