"""Generation jobs: the long point table, the wide staging rows, rejects.

Every function here is lazy and returns a DataFrame; the ``run_*`` functions in
``gridseries.plans.jobs`` perform the writes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridseries.functions import codes
from gridseries.operators import documents as docs
from gridseries.operators.align import align_wide, repeated_slots
from gridseries.operators.revisions import latest_per_window
from gridseries.sources.tables import read_table

MARKET_DOCUMENTS = "market_documents"


def market_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MARKET_DOCUMENTS)


# ---------------------------------------------------------------------------
# Long table and its by-products

def generation_long(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed market document as one typed, timestamped row per point."""
    return docs.generation_long(market_documents(spark, folder))


def long_points_of_type(spark: SparkSession, folder: str, doc_type: str | None) -> DataFrame:
    """Long rows (with per-document helper columns) of one document type."""
    pts = docs.long_points(market_documents(spark, folder))
    return pts if doc_type is None else pts.where(F.col("doc_type") == doc_type)


def current_generation(spark: SparkSession, folder: str) -> DataFrame:
    """Generation long rows of the current revision of each (area, window).

    Copies are dropped and revisions picked by rows that hold a digest of the document instead of its points.
    A second scan then reads the points, from one copy of each picked document. No task holds or sorts points.
    """
    landed = market_documents(spark, folder)
    content = F.to_json(F.struct(*[c if c == docs.GL_ROOT else F.col(c).cast("string") for c in landed.columns]), {"ignoreNullFields": "false"})
    found = docs.keyed_documents(landed.select(
        "*", F.unhex(F.sha2(content, 256)).alias("_content"), F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")))
    series = docs.documents_series(found, carry=("_content", "_file", "_row")).where(F.col("doc_type") == codes.DOC_GENERATION)
    series = series.where(docs.has_valid_point(series))
    key = ("_content", "area", "header_start", "header_end", "revision", "created_at", "document_id")
    # The first copy in each file, then in all files: the first step combines copies and series without a sort.
    copies = series.groupBy(*key, "_file").agg(F.min("_row").alias("_row"))
    distinct = copies.groupBy(*key).agg(F.min(F.struct("_file", "_row")).alias("_first"))
    picked = latest_per_window(distinct).select("_first", F.col("area").alias("_area"))
    same = (F.col("_file") == F.col("_first._file")) & (F.col("_row") == F.col("_first._row")) & F.col("area").eqNullSafe(F.col("_area"))
    return docs.points_of(series.join(picked.hint("shuffle_hash"), same, "left_semi").drop("_content", "_file", "_row"))


def quantity_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every point that cannot be staged, with the first failing reason."""
    return docs.point_rejects(market_documents(spark, folder))


def quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected points per area (from the landing key), UTC day and reason."""
    rej = docs.point_rejects(market_documents(spark, folder), with_context=True)
    return (
        rej.withColumn("area", F.get(F.split(F.col("object_name"), "__"), 1))
        .withColumn("day", F.to_date(F.col("header_start")))
        .groupBy("area", "day", "reason")
        .agg(F.count(F.lit(1)).alias("rejects"), F.count_distinct("document_id").alias("documents"))
    )


def document_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, flat header of every landed document with cleaned names."""
    return docs.header_table(market_documents(spark, folder)).drop("header_ok")


def header_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Header rows whose typed fields did not parse (quarantine)."""
    return docs.header_table(market_documents(spark, folder)).where(~F.col("header_ok"))


def document_series(spark: SparkSession, folder: str) -> DataFrame:
    """One flat row per series, points kept as a typed list."""
    return docs.series_table(market_documents(spark, folder))


# ---------------------------------------------------------------------------
# Wide staging rows

def stage_rows(long_pts: DataFrame, how: str = "inner") -> DataFrame:
    """Wide staging rows of generation documents from their long rows."""
    return align_wide(long_pts.where(F.col("doc_type") == codes.DOC_GENERATION), how=how)


def stage_generation_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: one wide row per complete slot of each generation document."""
    return stage_rows(docs.long_points(market_documents(spark, folder)), "inner")


def generation_wide_outer(spark: SparkSession, folder: str) -> DataFrame:
    """Wide rows for every slot where any series of the document has a point."""
    return stage_rows(docs.long_points(market_documents(spark, folder)), "outer")


def stage_quarantine(long_pts: DataFrame) -> DataFrame:
    """Generation rows the staging table cannot hold: labels without a staging
    column and cells given more than once."""
    gen = long_pts.where(F.col("doc_type") == codes.DOC_GENERATION)
    no_column = (
        gen.where(~F.col("label").isin(codes.STAGING_LABELS))
        .select("area", "document_id", "label", "measured_at", F.lit("no_staging_column").alias("reason"))
    )
    repeated = repeated_slots(gen).select(
        "area", "document_id", "label", "measured_at", F.lit("repeated_slot").alias("reason"))
    return no_column.unionByName(repeated)


def staging_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Generation cells the staging table cannot hold, with the reason."""
    return stage_quarantine(docs.long_points(market_documents(spark, folder)))


def latest_stage_rows(long_pts: DataFrame) -> DataFrame:
    """Staging rows of the current revision of each (area, header window).

    The pick runs over the staging rows, so among the documents of a window
    that yield rows the best one wins; the result keeps ``header_start`` and
    ``header_end`` for windowed replacement.
    """
    gen = long_pts.where(F.col("doc_type") == codes.DOC_GENERATION)
    wide = align_wide(gen, how="inner", carry=("revision", "header_start", "header_end"))
    return latest_per_window(wide).drop("revision")


def normalize_documents(spark: SparkSession, folder: str, metrics: tuple[str, ...] = tuple(docs.METRIC_ROOTS)) -> DataFrame:
    """One typed, flat row per series of all landed documents of the metrics."""
    roots = {docs.GL_ROOT: "market_documents", docs.PRICE_ROOT: "price_documents"}
    wanted = {root: [m for m in metrics if docs.metric_root(m) == root] for root in roots}
    parts = [docs.normalized_series(read_table(spark, folder, roots[root]), names, root) for root, names in wanted.items() if names]
    return reduce(DataFrame.unionByName, parts)
