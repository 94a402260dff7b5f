"""Mixing sources to target weights along a time-varying curriculum.

Each source has a target of words and a weight schedule: how strongly it is
drawn at each moment of training (time 0 to 1), as line segments between knots.
The integral of a schedule, scaled to the target, is the source's cumulative
demand. A document that starts after ``c`` words of its source's stream is due
when the demand reaches ``c``, so inverting the demand gives its position in
training; a range sort by position gives the order of the mix.

Everything is DataFrame code. A source's stream is dealt by hash into buckets;
running sums go over bucket totals first and then inside each bucket, so a
source with most of the rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridseries.session import checkpoint_dir
from gridseries.sources.tables import read_table

BUCKETS = 1 << 16
ADDED = ("size", "source_size", "target", "taken", "positions")
RISING = ((0.0, 0.5), (1.0, 1.5))
FALLING = ((0.0, 1.5), (1.0, 0.5))


def word_count(text: Column) -> Column:
    """Number of words, 0 for null: each word and the space before it shrink to one letter."""
    short = F.regexp_replace(text, r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++", "x")
    return F.coalesce(F.length(F.rtrim(short, F.lit(" \t\n\x0b\x0c\r"))), F.lit(0)).cast("long")


def measured(documents: DataFrame, kept: list[str] | None = None) -> DataFrame:
    """What planning needs of each document: ``source``, ``doc_id``, its ``size`` in words and the hash ``order``
    that deals documents; its columns, or those of them to be ``kept``, go along in ``row``."""
    return documents.select(
        F.struct(*(kept or documents.columns)).alias("row"), "source", "doc_id", word_count(F.col("text")).alias("size"),
        F.xxhash64("doc_id", "text").alias("order"))


def share_targets(source_sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), total: float = 1.5,
                  most: float = 2.0) -> DataFrame:
    """Share a total among sources by weight, none above ``most`` times its own size.

    ``source_sizes`` has a row (``source``, ``source_size``) for each source. In
    the order of their names, null last, sources take ``weights`` in turn. They
    share ``total`` times all sizes; what a source cannot take is shared again
    among the others by weight. Sources that reach their limit are those with
    the smallest limit for their weight, so one pass in that order finds them.
    Adds ``place`` (the order, from 0) and ``target``.
    """
    ordered = source_sizes.withColumn(
        "place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    turn = F.array(*[F.lit(float(w)) for w in weights])
    limited = ordered.withColumns({
        "weight": F.get(turn, F.col("place") % len(weights)),
        "limit": F.col("source_size") * float(most),
    })
    rising = Window.orderBy(F.col("limit") / F.col("weight"), "place")
    before = F.coalesce(F.sum("limit").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    others = F.sum("weight").over(rising.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = F.sum("source_size").over(Window.partitionBy()) * float(total)
    # The level is the target for one unit of weight if this source and all later ones are not limited.
    levelled = limited.withColumn("level", (everything - before) / others)
    # It holds from the first source that stays below its limit; after that one, levels only fall.
    free = F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(Window.partitionBy())
    target = F.least(F.col("limit"), F.coalesce(free * F.col("weight"), F.col("limit")))
    return levelled.withColumn("target", target).select(*source_sizes.columns, "place", "target")


def due_time(share: Column, schedule: Column) -> Column:
    """When a source's cumulative demand reaches ``share`` (0 to 1) of its target.

    ``schedule`` is an array of (time, weight) knots with rising times from 0 to
    1. Each segment's integral is a trapezium; inside the segment that holds the
    share, the cumulative demand is a quadratic, which is solved for the time.
    """
    def area(a: Column, b: Column) -> Column:
        return (b["time"] - a["time"]) * (a["weight"] + b["weight"]) / 2

    segments = F.zip_with(F.slice(schedule, F.lit(1), F.size(schedule) - 1), F.slice(schedule, F.lit(2), F.size(schedule)),
                          lambda a, b: F.struct(a.alias("a"), b.alias("b"), area(a, b).alias("area")))
    wanted = share * F.aggregate(segments, F.lit(0.0), lambda total, s: total + s["area"])
    start = F.struct(wanted.alias("rest"), F.lit(None).cast("double").alias("at"))

    def step(state: Column, s: Column) -> Column:
        a, b, rest = s["a"], s["b"], state["rest"]
        slope = (b["weight"] - a["weight"]) / (b["time"] - a["time"])
        inside = 2 * rest / (a["weight"] + F.sqrt(F.greatest(a["weight"] * a["weight"] + 2 * slope * rest, F.lit(0.0))))
        here = state["at"].isNull() & (rest <= s["area"])
        return F.struct((rest - s["area"]).alias("rest"),
                        F.when(here, a["time"] + F.coalesce(F.when(rest > 0, inside), F.lit(0.0))).otherwise(state["at"]).alias("at"))

    return F.least(F.coalesce(F.aggregate(segments, start, step)["at"], F.lit(1.0)), F.lit(1.0))


def plan_measured(documents: DataFrame, schedules: tuple = (FALLING, RISING), **sharing) -> DataFrame:
    """The plan of ``plan_mix`` for documents that went through ``measured``: their ``row`` and the added columns.

    ``documents`` is read twice, for totals and for places.
    """
    # Nulls do not join; a null inside an array does.
    sized = documents.withColumns({"_source": F.array("source"), "_bucket": F.pmod("order", F.lit(BUCKETS))})

    buckets = sized.groupBy("_source", "_bucket").agg(F.sum("size").alias("_words"))
    totals = buckets.groupBy("_source").agg(F.sum("_words").alias("source_size"))
    targets = share_targets(totals.withColumn("source", F.get("_source", F.lit(0))), **sharing).drop("source")
    before = F.sum("_words").over(Window.partitionBy("_source").orderBy("_bucket")) - F.col("_words")
    bases = buckets.select("_source", "_bucket", before.alias("_base")).join(targets, "_source")

    in_bucket = Window.partitionBy("_source", "_bucket").orderBy("order", "doc_id", "size")
    placed = sized.join(bases, ["_source", "_bucket"]).withColumn(
        "_start", F.col("_base") + F.sum("size").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))

    size, whole, target, start = (F.col(x) for x in ("size", "source_size", "target", "_start"))
    rounds = F.floor(target / whole)
    times = F.when(size == 0, 0).otherwise(rounds + (start + size / 2 < target - rounds * whole).cast("int")).cast("int")
    knots = F.array(*[F.array(*[F.struct(F.lit(t).alias("time"), F.lit(w).alias("weight")) for t, w in s]) for s in schedules])
    turns = F.when(F.col("_times") > 0, F.sequence(F.lit(0), F.col("_times") - 1)).otherwise(F.array().cast("array<int>"))
    return (
        placed.withColumn("_times", times)
        .withColumn("_knots", F.get(knots, F.col("place") % len(schedules)))
        .withColumns({
            "taken": size * F.col("_times"),
            "positions": F.transform(turns, lambda turn: due_time(F.least((start + turn * whole) / target, F.lit(1.0)), F.col("_knots"))),
        })
        .select("row", *ADDED)
    )


def plan_mix(documents: DataFrame, **planning) -> DataFrame:
    """How often each document is taken, and when; one row for each row of ``documents``.

    Adds ``size`` (words, 0 for a null text), ``source_size``, ``target``,
    ``taken`` (words, repeats counted) and ``positions`` (the training time of
    each time it is taken, empty if never); columns of these names are
    replaced. A source's stream repeats until its target is met. Whole documents
    are taken, so a source misses its target by at most half of the document at
    the end. Repeated rows are separate documents. Sources without words have
    target 0, and documents without words are never taken. ``planning`` can hold
    ``schedules``, dealt to the sources in turn, and the settings of ``share_targets``.
    """
    kept = [F.col("row").getField(x).alias(x) for x in documents.columns if x not in ADDED]
    return plan_measured(measured(documents), **planning).select(*kept, *ADDED)


def mix_documents(documents: DataFrame, **planning) -> DataFrame:
    """The mix itself: the taken documents, repeats included, in training order.

    Returns the columns of ``documents``; the rows are range-sorted by position.
    """
    due = plan_measured(measured(documents), **planning).select("row", F.explode("positions").alias("position"))
    return due.orderBy("position", "row.doc_id").select("row.*")


def mixing_plan(spark: SparkSession, folder: str) -> DataFrame:
    """How often and when each document of the corpus enters the mix, in training order; unused documents last."""
    checkpoint_dir(spark)
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    # Read twice, for totals and for places: texts are scanned once and only their sizes are kept.
    planned = plan_measured(measured(documents, ["doc_id"]).checkpoint())
    return (
        planned.select("row.doc_id", *ADDED).withColumn("position", F.get("positions", F.lit(0)))
        .orderBy(F.col("position").asc_nulls_last(), "doc_id")
    )
