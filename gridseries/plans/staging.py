"""The wide staging table: de-duplication, rerun-safe replacement of windows,
reconciliation against the documents, and backfills over a date range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridseries.functions import codes
from gridseries.operators import documents as docs
from gridseries.plans.generation import latest_stage_rows, market_documents
from gridseries.functions.timefns import parse_utc, utc_lit
from gridseries.plans.requests import hours_between, spread
from gridseries.sources.tables import read_table

MEASURES = codes.STAGING_COLUMNS
STAGING_COLUMNS = ["area", "measured_at", "created_at", *MEASURES]


def staging_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "generation_staging")


def dedupe_rows(staged: DataFrame) -> DataFrame:
    """One row per (area, measured_at): latest created_at, then most non-null
    measures, then greatest measures in table order (nulls lowest).

    A single ``max_by`` aggregate: partial aggregation collapses repeated
    appends map-side, so hot areas do not pile up in one task.
    """
    non_null = sum((F.when(F.col(m).isNotNull(), 1).otherwise(0) for m in MEASURES), F.lit(0))
    order = F.struct(F.col("created_at"), non_null.alias("_n"), *[F.col(m) for m in MEASURES])
    row = F.struct(*[F.col(c) for c in STAGING_COLUMNS if c not in ("area", "measured_at")])
    best = staged.groupBy("area", "measured_at").agg(F.max_by(row, order).alias("b"))
    return best.select("area", "measured_at", *[F.col(f"b.{c}").alias(c) for c in STAGING_COLUMNS[2:]])


def dedupe_staging(spark: SparkSession, folder: str) -> DataFrame:
    """The staging table without repeated appends."""
    return dedupe_rows(staging_table(spark, folder))


def new_stage_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Current-revision staging rows recomputed from the documents, with their
    header window."""
    return latest_stage_rows(docs.long_points(market_documents(spark, folder)))


def _windows_hit(staged: DataFrame, windows: DataFrame) -> tuple[DataFrame, object]:
    """Join condition of staged rows falling inside (area, start, end) windows.

    Windows are bucketed by UTC hour so the range check rides on an equi-join.
    """
    buckets = windows.select(
        F.col("area").alias("w_area"), F.col("header_start").alias("w_start"), F.col("header_end").alias("w_end"),
        F.explode(hours_between(F.date_trunc("hour", "header_start"),
                                F.date_trunc("hour", F.col("header_end") - F.expr("INTERVAL 1 MICROSECOND"))))
        .alias("w_bucket"),
    )
    keyed = staged.withColumn("_bucket", F.date_trunc("hour", "measured_at"))
    cond = ((keyed["area"] == buckets["w_area"]) & (keyed["_bucket"] == buckets["w_bucket"])
            & (buckets["w_start"] <= keyed["measured_at"]) & (keyed["measured_at"] < buckets["w_end"]))
    return keyed, buckets, cond


def replace_windows(staged: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Staging table after replacing every window that has new rows.

    Staged rows inside such a window are removed (left anti join on the hour
    bucket plus the interval check); all new rows are added. Other rows stay,
    repeats included. Applying it twice gives the same table.
    """
    windows = new_rows.select("area", "header_start", "header_end").distinct()
    keyed, buckets, cond = _windows_hit(staged.select(*STAGING_COLUMNS), windows)
    kept = keyed.join(buckets, cond, "left_anti").drop("_bucket")
    return kept.unionByName(new_rows.select(*STAGING_COLUMNS))


def restage_windows_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Rerun-safe staging: recomputed windows replaced, everything else kept."""
    return replace_windows(staging_table(spark, folder), new_stage_rows(spark, folder))


def reconcile(staged: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Every (area, slot, measure) cell where the two tables differ.

    Both sides are made unique per (area, measured_at) by aggregates, joined
    wide on those keys (both already partitioned by them, so the join adds no
    exchange) and only then unpivoted, so the shuffles carry one row per slot
    rather than one per cell.
    """
    def unique(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy("area", "measured_at").agg(*[F.max(m).alias(f"{prefix}{i}") for i, m in enumerate(MEASURES)])

    joined = unique(staged, "s").join(unique(recomputed, "r"), ["area", "measured_at"], "full")
    cells = F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"s{i}").alias("staged"), F.col(f"r{i}").alias("recomputed"))
        for i, m in enumerate(MEASURES)
    ])
    flat = joined.select("area", "measured_at", F.inline(cells))
    s, r = F.col("staged"), F.col("recomputed")
    status = (
        F.when(s.isNotNull() & r.isNull(), F.lit("only_staged"))
        .when(s.isNull() & r.isNotNull(), F.lit("only_recomputed"))
        .when(s.isNotNull() & r.isNotNull() & (s != r), F.lit("different"))
    )
    return flat.withColumn("status", status).where(F.col("status").isNotNull())


def staging_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Cells where the de-duplicated staging table and the documents disagree."""
    return reconcile(dedupe_staging(spark, folder), new_stage_rows(spark, folder))


# Default backfill range: March 2024, hourly windows (last is an inclusive start).
BACKFILL_FIRST = dt.datetime(2024, 3, 1, 0, 0)
BACKFILL_LAST = dt.datetime(2024, 3, 31, 23, 0)


def _ts(value: dt.datetime):
    return utc_lit(value)


def backfill_rows(spark: SparkSession, folder: str, first: dt.datetime = BACKFILL_FIRST,
                  last: dt.datetime = BACKFILL_LAST) -> DataFrame:
    """Staging rows of current documents whose header window lies in the range."""
    lo, hi = _ts(first), _ts(last + dt.timedelta(hours=1))
    pts = docs.long_points(market_documents(spark, folder)).where(
        (F.col("header_start") >= lo) & (F.col("header_end") <= hi))
    return latest_stage_rows(pts)


def backfill_range(spark: SparkSession, folder: str) -> DataFrame:
    """Every generation window of March 2024 staged in one job."""
    return backfill_rows(spark, folder).select("area", "document_id", "measured_at", "created_at", *MEASURES)


def backfill_missing(spark: SparkSession, folder: str, first: dt.datetime = BACKFILL_FIRST,
                     last: dt.datetime = BACKFILL_LAST) -> DataFrame:
    """Requested (area, hour) windows of the range with no landed document.

    The area comes from the landing key, covered hours from the document's
    header window (a daily document covers its 24 hours), points or none.
    """
    areas = (read_table(spark, folder, "request_log").where(F.col("metric") == "total_generation")
             .select("area").distinct())
    wanted = spread(areas, "area").select("area", F.explode(hours_between(_ts(first), _ts(last))).alias("hour"))
    landed = market_documents(spark, folder).where(F.col("object_name").startswith("total_generation__"))
    window = F.col(docs.GL_ROOT)["time_Period.timeInterval"]
    covered = (
        landed.select(F.get(F.split("object_name", "__"), F.lit(1)).alias("area"),
                      parse_utc(window["start"]).alias("header_start"), parse_utc(window["end"]).alias("header_end"))
        .where("header_start < header_end").distinct()
        .select("area", F.explode(hours_between(
            F.date_trunc("hour", "header_start"),
            F.date_trunc("hour", F.col("header_end") - F.expr("INTERVAL 1 MICROSECOND")))).alias("hour"))
        .distinct()
    )
    return wanted.join(covered, ["area", "hour"], "left_anti")
