"""Analyses over the long point table.

All of them are aggregates with map-side partial aggregation. Top-k and
quantiles avoid collecting a whole area into one task: top-k runs in two
salted phases, quantiles use mergeable sketches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridseries.functions import codes
from gridseries.functions.timefns import is_known_zone, parse_utc, slot_hours
from gridseries.operators import documents as docs
from gridseries.operators.revisions import latest_per_window
from gridseries.plans.generation import current_generation, long_points_of_type, market_documents
from gridseries.sources.tables import read_table

GEN = codes.GENERATION
CONS = codes.CONSUMPTION


def _energy(df: DataFrame) -> DataFrame:
    return df.withColumn("energy", F.col("quantity") * slot_hours(F.col("measured_at"), F.col("resolution")))


def hourly_by_resource(current: DataFrame) -> DataFrame:
    """Energy, mean power and point count per (area, UTC hour, resource, direction)."""
    return (
        _energy(current)
        .withColumn("hour", F.date_trunc("hour", F.col("measured_at")))
        .groupBy("area", "hour", "resource_code", "direction")
        .agg(F.sum("energy").alias("energy_mwh"), F.avg("quantity").alias("mean_mw"),
             F.count(F.lit(1)).alias("points"))
    )


def hourly_generation_by_resource(spark: SparkSession, folder: str, only: Column | None = None) -> DataFrame:
    """What each resource generated or consumed in each UTC hour, per area.

    Points are first summed per document and hour (combined map-side); the
    current-revision pick then shuffles those partial sums instead of every
    point, and the final aggregate combines them.

    ``only`` is a condition on ``resource_code`` and ``direction``, for callers
    that need few of them. Documents without such points still count in the
    pick (a newer revision may lack a resource), so all other points of a
    document are summed into one row that has neither hour nor resource.
    """
    pts = _energy(long_points_of_type(spark, folder, codes.DOC_GENERATION)).withColumn(
        "hour", F.date_trunc("hour", F.col("measured_at")))
    if only is not None:
        pts = pts.withColumns({c: F.when(only, F.col(c)) for c in ("hour", "resource_code", "direction")})
    per_doc = pts.groupBy(
        "object_name", "doc_key", "area", "header_start", "header_end", "document_id", "revision", "created_at",
        "hour", "resource_code", "direction",
    ).agg(F.sum("energy").alias("e"), F.sum("quantity").alias("q"), F.count(F.lit(1)).alias("n"))
    current = latest_per_window(per_doc)
    hourly = current.groupBy("area", "hour", "resource_code", "direction").agg(
        F.sum("e").alias("energy_mwh"), (F.sum("q") / F.sum("n")).alias("mean_mw"), F.sum("n").alias("points"))
    return hourly if only is None else hourly.where(only)


def generation_mix_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each resource in an area's generated energy per UTC day."""
    hourly = hourly_generation_by_resource(spark, folder).where(F.col("direction") == GEN)
    daily = (
        hourly.withColumn("day", F.to_date("hour"))
        .groupBy("area", "day", "resource_code")
        .agg(F.sum("energy_mwh").alias("energy_mwh"))
    )
    total = F.sum("energy_mwh").over(Window.partitionBy("area", "day"))
    return daily.withColumn(
        "share", F.when(total != 0, F.col("energy_mwh") / total)
    )


def renewable_share_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily renewable share of generated energy per area."""
    mix = generation_mix_share(spark, folder)
    renewable = F.col("resource_code").isin(codes.RENEWABLE_CODES)
    return (
        mix.groupBy("area", "day")
        .agg(F.sum("energy_mwh").alias("total_mwh"),
             F.coalesce(F.sum(F.when(renewable, F.col("energy_mwh"))), F.lit(0.0)).alias("renewable_mwh"))
        .withColumn("renewable_share",
                    F.when(F.col("total_mwh") != 0, F.col("renewable_mwh") / F.col("total_mwh")))
    )


def top_k_per_group(df: DataFrame, group: str, order: list, k: int, salt_buckets: int = 64,
                    salt_on: str | None = None) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with a dense 1..k rank.

    Two phases keep a hot group from landing in one task: first the top ``k``
    within (group, salt) buckets, then the top ``k`` over at most
    ``k x salt_buckets`` survivors per group.
    """
    salt_col = F.col(salt_on) if salt_on else F.rand(seed=17)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_col), F.lit(salt_buckets)))
    first = (
        salted.withColumn("_r", F.row_number().over(Window.partitionBy(group, "_salt").orderBy(*order)))
        .where(F.col("_r") <= k)
        .drop("_r", "_salt")
    )
    return (
        first.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order)))
        .where(F.col("rank") <= k)
    )


def peak_generation_slots(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` slots with the highest total generation in each area."""
    gen = current_generation(spark, folder).where(F.col("direction") == GEN)
    totals = gen.groupBy("area", "measured_at").agg(F.sum("quantity").alias("total_mw"))
    top = top_k_per_group(totals, "area", [F.col("total_mw").desc_nulls_last(), F.col("measured_at").asc()],
                          k, salt_on="measured_at")
    return top.select("area", F.col("rank").cast("int").alias("rank"), "measured_at", "total_mw")


def net_generation(spark: SparkSession, folder: str) -> DataFrame:
    """Generation minus consumption per area, resource and slot; a missing side is 0."""
    return net_by_slot(current_generation(spark, folder))


def net_by_slot(cur: DataFrame) -> DataFrame:
    """Net of long rows per (area, resource, slot): generation minus consumption."""
    gen = F.sum(F.when(F.col("direction") == GEN, F.col("quantity")))
    cons = F.sum(F.when(F.col("direction") == CONS, F.col("quantity")))
    return (
        cur.groupBy("area", "resource_code", "measured_at")
        .agg(gen.alias("generation"), cons.alias("consumption"))
        .withColumn("net", F.coalesce(F.col("generation"), F.lit(0.0)) - F.coalesce(F.col("consumption"), F.lit(0.0)))
    )


def zoned_daily_generation(spark: SparkSession, folder: str) -> DataFrame:
    """Daily generated energy per area and resource by the area's local day.

    The zone table is a fixed-size dimension; the join is left to AQE, which
    broadcasts it when its measured size is small.
    """
    cur = _energy(current_generation(spark, folder).where(F.col("direction") == GEN))
    zones = read_table(spark, folder, "bidding_zones").select("area", "tz")
    joined = cur.join(zones, "area", "left").withColumn(
        "tz", F.when(is_known_zone(F.col("tz")), F.col("tz")).otherwise(F.lit("UTC")))
    local = joined.withColumn("local_day", F.to_date(F.from_utc_timestamp(F.col("measured_at"), F.col("tz"))))
    daily = (
        local.groupBy("area", "resource_code", "local_day", "tz")
        .agg(F.sum("energy").alias("energy_mwh"), F.count(F.lit(1)).alias("slots"))
    )
    day_start = F.to_utc_timestamp(F.col("local_day").cast("timestamp"), F.col("tz"))
    next_start = F.to_utc_timestamp(F.date_add(F.col("local_day"), 1).cast("timestamp"), F.col("tz"))
    hours = ((F.unix_seconds(next_start) - F.unix_seconds(day_start)) / 3600).cast("int")
    return daily.select("area", "resource_code", "local_day", "tz", "energy_mwh", "slots",
                        hours.alias("hours_in_day"))


# ---------------------------------------------------------------------------
# Load

def load_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Actual total load per (area, instant) of the landed load documents."""
    return load_by_instant(long_points_of_type(spark, folder, codes.DOC_LOAD))


def load_by_instant(pts: DataFrame) -> DataFrame:
    """Load per (area, instant) from the best document among the load points there."""
    per_doc = (
        pts.groupBy("area", "measured_at", "document_id", "revision", "created_at")
        .agg(F.avg("quantity").alias("load"), F.first("resolution").alias("resolution"))
    )
    best = F.max_by(
        F.struct("created_at", "document_id", "load", "resolution"),
        F.struct("revision", "created_at", "document_id"),
    )
    return (
        per_doc.groupBy("area", "measured_at").agg(best.alias("b"))
        .select("area", "measured_at", "b.created_at", "b.document_id", "b.load", "b.resolution")
    )


def load_table(spark: SparkSession, folder: str) -> DataFrame:
    """Actual total load per area and time slot."""
    return load_rows(spark, folder).drop("resolution")


def hourly_load(load: DataFrame) -> DataFrame:
    """Consumed energy (``load_mwh``) per area and UTC hour."""
    energy = F.col("load") * slot_hours(F.col("measured_at"), F.col("resolution"))
    return load.groupBy("area", F.date_trunc("hour", F.col("measured_at")).alias("hour")).agg(F.sum(energy).alias("load_mwh"))


def residual_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load minus solar and wind generation per area and slot."""
    load = load_table(spark, folder)
    variable = (
        current_generation(spark, folder)
        .where((F.col("direction") == GEN) & F.col("resource_code").isin(codes.VARIABLE_CODES))
        .groupBy("area", "measured_at")
        .agg(F.sum("quantity").alias("variable"))
    )
    joined = load.join(variable, ["area", "measured_at"], "left")
    return joined.select(
        "area", "measured_at", "load", "variable",
        (F.col("load") - F.coalesce(F.col("variable"), F.lit(0.0))).alias("residual"),
        F.col("variable").isNotNull().alias("has_generation"),
    )


def load_generation_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly generation against load and pumped-storage consumption per area."""
    hourly = hourly_generation_by_resource(spark, folder)
    supply = hourly.groupBy("area", "hour").agg(
        F.sum(F.when(F.col("direction") == GEN, F.col("energy_mwh"))).alias("generation_mwh"),
        F.sum(F.when(F.col("direction") == CONS, F.col("energy_mwh"))).alias("storage_mwh"),
    )
    out = supply.join(hourly_load(load_rows(spark, folder)), ["area", "hour"], "full")
    z = F.lit(0.0)
    return out.select(
        "area", "hour", "generation_mwh", "storage_mwh", "load_mwh",
        (F.coalesce("generation_mwh", z) - F.coalesce("storage_mwh", z) - F.coalesce("load_mwh", z))
        .alias("balance_mwh"),
    )


# ---------------------------------------------------------------------------
# Catalogue, distributions, revisions

def series_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Which series each area publishes, with counts and time span."""
    series = ["area", "doc_type", "resource_code", "direction"]
    # Points are first counted per document, which takes no sort; texts are compared in what is left.
    per_doc = docs.long_points(market_documents(spark, folder)).groupBy(*series, "label", "document_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("measured_at").alias("first_at"), F.max("measured_at").alias("last_at"))
    return (
        per_doc.groupBy(*series)
        .agg(F.max("label").alias("label"), F.count_distinct("document_id").alias("documents"),
             F.sum("n").alias("points"), F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
        .select("area", "doc_type", "resource_code", "direction", "label",
                codes.column_stem(F.col("label")).alias("column_name"),
                "documents", "points", "first_at", "last_at")
    )


def approx_quantity_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of generation per area and resource.

    ``percentile_approx`` keeps a mergeable sketch per group (partial
    aggregation), with rank error at most 1/accuracy of n.
    """
    gen = (
        docs.long_points(market_documents(spark, folder))
        .where((F.col("doc_type") == codes.DOC_GENERATION) & (F.col("direction") == GEN)
               & F.col("quantity").isNotNull())
    )
    q = F.percentile_approx("quantity", [0.5, 0.9, 0.99], accuracy)
    return (
        gen.groupBy("area", "resource_code")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("area", "resource_code", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                F.col("q")[2].alias("p99"))
    )


def latest_document_revision(spark: SparkSession, folder: str) -> DataFrame:
    """The current document of each landing key and how many versions it has.

    Order: highest integer revision (non-numeric or null lowest), latest
    creation time, latest landing time, greatest document id. One aggregate
    per landing key with ``max_by`` (partial aggregation, no window).
    """
    md = market_documents(spark, folder)
    r = F.col("GL_MarketDocument")
    rows = md.select(
        "object_name", "landed_at",
        r.getField("mRID").alias("document_id"),
        docs.parse_position(r.getField("revisionNumber")).alias("revision"),
        parse_utc(r.getField("createdDateTime")).alias("created_at"),
    )
    best = F.max_by(
        F.struct("document_id", "revision", "created_at", "landed_at"),
        F.struct("revision", "created_at", "landed_at", "document_id"),
    )
    versions = F.count_distinct(F.coalesce(F.col("document_id"), F.lit("\u0000")))
    return (
        rows.groupBy("object_name").agg(best.alias("b"), versions.alias("versions"))
        .select("object_name", "b.document_id", "b.revision", "b.created_at", "b.landed_at", "versions")
    )


def oldest_and_current(rows: DataFrame, latest: DataFrame) -> DataFrame:
    """Rows of the oldest and the current document of each landing key with several documents, marked ``is_old`` and ``is_new``.

    Old is the lowest revision (null lowest), then earliest landing, of the
    documents with ``rows`` (points, or series that have some). New is the
    ``document_id`` that ``latest`` has for the ``object_name``, even if none of its points is valid.
    """
    oldest = F.struct(F.coalesce("revision", F.lit(-2147483648)).alias("revision"), "landed_at", "document_id")
    key = Window.partitionBy("object_name")  # the documents of one landed window
    several = rows.withColumns({
        "old_id": F.min(oldest).over(key)["document_id"],
        "several": F.min("document_id").over(key) != F.max("document_id").over(key)}).where("several")
    marked = several.join(latest.select("object_name", F.col("document_id").alias("new_id")), "object_name").withColumns({
        "is_old": F.col("document_id") == F.col("old_id"), "is_new": F.col("document_id").eqNullSafe(F.col("new_id"))})
    return marked.where(F.col("is_old") | F.col("is_new"))


def changed_slots(points: DataFrame) -> DataFrame:
    """Slots whose quantity differs between the points marked ``is_old`` and ``is_new``.

    Cells compare on (label, instant) with null labels equal.
    """
    compared = points.groupBy("object_name", "label", "measured_at").agg(
        F.sum(F.when(F.col("is_old"), F.col("quantity"))).alias("old_quantity"),
        F.sum(F.when(F.col("is_new"), F.col("quantity"))).alias("new_quantity"))
    return compared.where(~F.col("old_quantity").eqNullSafe(F.col("new_quantity")))


def revision_changes(points: DataFrame, latest: DataFrame) -> DataFrame:
    """Per landing key with several documents: slots whose quantity changed
    between the oldest and the current document."""
    return changed_slots(oldest_and_current(points, latest))


def document_revision_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What a re-landed revision changed: old and new quantity per landing key and slot."""
    series = docs.series_with_points(market_documents(spark, folder))
    return changed_slots(docs.points_of(oldest_and_current(series, latest_document_revision(spark, folder))))


# ---------------------------------------------------------------------------
# Gaps and plants

def fill_gaps(hourly: DataFrame, max_gap: int = 3) -> DataFrame:
    """Hourly series with their short gaps closed.

    ``hourly`` has ``mean_mw`` per (area, resource_code, direction, hour). Up to
    ``max_gap`` missing hours between two present ones get rows (``filled``) on
    the straight line between them; longer gaps stay open. A window partition is
    one series, at most one row for each hour of its history.
    """
    series = ["area", "resource_code", "direction"]
    following = Window.partitionBy(*series).orderBy("hour")
    ahead = hourly.select(*series, "hour", "mean_mw", F.struct(
        F.lead("hour").over(following).alias("hour"), F.lead("mean_mw").over(following).alias("mean_mw")).alias("next"))
    hours = (F.unix_seconds("next.hour") - F.unix_seconds("hour")) / 3600
    missing = F.when(hours - 1 <= max_gap, hours - 1).otherwise(0).cast("int")
    steps = ahead.withColumn("step", F.explode(F.sequence(F.lit(0), F.coalesce(missing, F.lit(0)))))
    between = F.col("mean_mw") + (F.col("next.mean_mw") - F.col("mean_mw")) * F.col("step") / hours
    return steps.select(
        *series, F.timestamp_add("HOUR", F.col("step"), F.col("hour")).alias("hour"),
        F.when(F.col("step") == 0, F.col("mean_mw")).otherwise(between).alias("mean_mw"), (F.col("step") > 0).alias("filled"))


def fill_generation_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly generation per area and resource with gaps of up to three hours closed."""
    return fill_gaps(hourly_generation_by_resource(spark, folder))


def monthly_plant_energy(points: DataFrame, by_id: bool = False) -> DataFrame:
    """Energy, peak and number of units of each plant and UTC month.

    ``points`` are long rows of per-plant documents. Units of one area and
    resource that share a name are one plant; ``by_id`` tells them apart by id
    too. The peak is the greatest sum of the plant's units at one instant. Rows
    without a plant name are left out.
    """
    generated = latest_per_window(points.where((F.col("doc_type") == codes.DOC_PER_PLANT) & (F.col("direction") == GEN)))
    plant = ["area", "resource_code", "plant_name", *(["plant_id"] if by_id else [])]
    instants = _energy(generated.where(F.col("plant_name").isNotNull())).groupBy(*plant, "measured_at").agg(
        F.sum("quantity").alias("mw"), F.sum("energy").alias("mwh"),
        F.sort_array(F.collect_set(F.col("plant_id"))).alias("units"))
    month = F.trunc("measured_at", "month")
    # A plant has the same few units at nearly every instant, so the sets hardly differ.
    return instants.groupBy(*plant, month.alias("month")).agg(
        F.sum("mwh").alias("energy_mwh"), F.max("mw").alias("peak_mw"),
        F.size(F.array_distinct(F.flatten(F.collect_set("units")))).cast("long").alias("units"))


def plant_monthly_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly energy, peak and units of each power plant, plants told apart by name."""
    return monthly_plant_energy(docs.long_points(market_documents(spark, folder)))
