"""Mix sources to target weights by repeating documents.

Sizes are added up per source, which gives each source a repetition rate: its
target divided by its size. A document is emitted floor(rate) times, plus once
more with a probability equal to the rate's fraction. Draws come from a hash of
the document and a seed, so reruns agree.

Independent draws would leave a source of few documents far from its target, so
the last copies are dealt evenly over sizes. Documents of a source fall into
classes of about the same size, and of each class that share is drawn which the
fraction asks for; what rounding leaves over passes on to the next class. A
source then misses its target by about one large document at most, while every
document keeps its probability.

Everything runs on built-in Spark functions, and texts are never shuffled. One
row per source and size class travels to every executor, after a check of its
size. The draw at which a class ends is found among the draws of a narrow range,
so no task sorts a whole source.

Defined cases: a null text has size 0; a null source is a source of its own,
last in order; rows that repeat an id are mixed like any others and share one
draw; an empty table gives an empty mix; a source without words has target 0
and rate 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cultivar.functions.joins import lookup
from cultivar.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
# Size classes for each doubling of the size.
CLASSES = 8
# Draws have 52 bits; their first 12 are the range in which a class's last draw is looked for.
DRAW_BITS = 52
RANGE_BITS = 12


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int] = (1, 2, 3), max_rate: float = 3.0) -> DataFrame:
    """Target size of each source, from rows (source, size).

    Sources in code point order, null last, take the weights in turn and share
    the total size by weight. A source stops at max_rate times its own size, and
    what it leaves is shared among the others by weight. Filled in order of the
    level at which they stop, all sources are settled by one running sum.
    """
    named = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights)))
    named = named.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
    named = named.withColumn("most", F.col("source_size") * F.lit(float(max_rate)))
    by_stop = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward, everyone = by_stop.rowsBetween(Window.unboundedPreceding, -1), by_stop.rowsBetween(0, Window.unboundedFollowing), Window.partitionBy()
    left = F.sum("source_size").over(everyone) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    named = named.withColumn("level", left / F.sum("weight").over(onward))
    open_level = F.when(F.col("level") * F.col("weight") < F.col("most"), F.col("level"))
    named = named.withColumn("level", F.first(open_level, ignorenulls=True).over(by_stop.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    target = F.least(F.col("most"), F.coalesce(F.col("level") * F.col("weight"), F.col("most")))
    return named.select("source", "source_size", target.alias("target"))


def size_class(size: Column) -> Column:
    return F.floor(F.log2(size + 1) * CLASSES)


def hash_draw(seed: int, *of: Column) -> Column:
    """A whole number below 2^DRAW_BITS that depends on nothing but the seed and the given columns."""
    return F.pmod(F.xxhash64(F.lit(seed), *of), F.lit(1 << DRAW_BITS))


def class_shares(drawn: DataFrame, targets: DataFrame, max_rate: float, seed: int) -> DataFrame:
    """What the mix takes of each class, from rows (source, size, draw).

    All documents of a class are taken ``whole`` times, and those with a draw up
    to ``last_draw`` once more.
    """
    rows = drawn.select("source", size_class(F.col("size")).alias("size_class"), "draw", F.shiftright("draw", DRAW_BITS - RANGE_BITS).alias("range"))
    keys = ["source", "size_class"]
    ranges = rows.groupBy(*keys, "range").agg(F.count(F.lit(1)).alias("n"))
    classes = ranges.groupBy(*keys).agg(F.sum("n").alias("n"))

    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(max_rate)))).otherwise(0.0)
    rated = classes.alias("c").join(targets.alias("t"), F.col("c.source").eqNullSafe(F.col("t.source"))).select("c.*", "source_size", "target", rate.alias("rate"))
    start = hash_draw(seed, F.col("source")) / F.lit(float(1 << DRAW_BITS))
    until = F.sum("n").over(Window.partitionBy("source").orderBy("size_class"))
    asked = lambda count: F.floor(count * (F.col("rate") - F.floor("rate")) + start)
    rated = rated.withColumn("until", until).withColumn("once_more", asked(F.col("until")) - asked(F.col("until") - F.col("n")))

    same = lambda left, right: F.col(f"{left}.source").eqNullSafe(F.col(f"{right}.source")) & (F.col(f"{left}.size_class") == F.col(f"{right}.size_class"))
    before = F.sum("n").over(Window.partitionBy(*keys).orderBy("range")) - F.col("n")
    found = ranges.withColumn("before", before).alias("r").join(rated.alias("c"), same("r", "c")).where("before < once_more and once_more <= before + r.n")
    found = found.select("r.source", "r.size_class", "range", (F.col("once_more") - F.col("before")).alias("place"))
    inside = rows.alias("d").join(found.alias("f"), same("d", "f") & (F.col("d.range") == F.col("f.range"))).select("d.*", "place")
    placed = inside.withColumn("at", F.row_number().over(Window.partitionBy(*keys).orderBy("draw")))
    last = placed.where("at = place").select(*keys, F.col("draw").alias("last_draw"))
    return rated.alias("c").join(last.alias("l"), same("c", "l"), "left").select(
        F.col("c.source").alias("class_source"), F.col("c.size_class").alias("class"), "source_size", "target",
        F.floor("rate").alias("whole"), F.coalesce("last_draw", F.lit(-1)).alias("last_draw"),
    )


def repetition_plan(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), max_rate: float = 3.0, seed: int = 17) -> DataFrame:
    """Each document as (document, size, source_size, target, copies).

    document is a struct of all its columns, so that no name can clash.
    """
    source = F.col("source").cast("string")
    sized = docs.select(F.struct("*").alias("document"), source.alias("source"), word_count(F.col("text")).alias("size"))
    sized = sized.withColumn("draw", hash_draw(seed, F.col("document.doc_id"), F.col("source"), F.col("size")))
    drawn = stored(sized.select("source", "size", "draw"), "sizes")
    shares = stored(class_shares(drawn, source_targets(drawn, weights, max_rate), max_rate, seed), "shares")
    joined = sized.join(lookup(shares), F.col("source").eqNullSafe(F.col("class_source")) & (size_class(F.col("size")) == F.col("class")), "left")
    copies = F.col("whole") + (F.col("draw") <= F.col("last_draw")).cast("long")
    return joined.select("document", "size", "source_size", "target", copies.cast("int").alias("copies"))


def mix_sources(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), max_rate: float = 3.0, seed: int = 17) -> DataFrame:
    """The mixed corpus: the rows of docs, each as often as the mix takes it."""
    plan = repetition_plan(docs, weights, max_rate, seed)
    return plan.select("document", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("document.*")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of all documents takes, repeats counted."""
    plan = repetition_plan(spark.read.parquet(f"{folder}/documents.parquet"))
    return plan.select("document.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
