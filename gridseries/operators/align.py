"""Align long series into the wide staging layout.

One aggregate per (area, document, instant) replaces a join per series: each
staging column is a conditional aggregate over the long rows. Partial
aggregation runs map-side, so the shuffle carries at most one row per output
key, and the number of exchanges does not grow with the number of series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridseries.functions import codes

WIDE_KEYS = ["area", "document_id", "measured_at"]


def align_wide(long_pts: DataFrame, how: str = "inner",
               labels: list[str] | None = None, columns: list[str] | None = None,
               carry: list[str] | tuple = ()) -> DataFrame:
    """Wide rows, one per (area, document_id, measured_at).

    ``long_pts`` needs ``area, document_id, measured_at, created_at, label,
    quantity`` and ``staged_labels`` (the size of the document's label set).
    A label with exactly one point at an instant gives its quantity; with two
    or more it counts as absent (null). ``how="inner"`` keeps instants where
    every label of the document is present; ``how="outer"`` keeps instants
    where at least one is. Per-document columns named in ``carry`` are kept.
    """
    if how not in ("inner", "outer"):
        raise ValueError(f"how must be 'inner' or 'outer', not {how!r}")
    labels = labels or codes.STAGING_LABELS
    columns = columns or codes.STAGING_COLUMNS
    # One lookup per row gives the label's column index; the conditional
    # aggregates then compare small integers instead of label text.
    index = F.array_position(F.array(*[F.lit(lab) for lab in labels]), F.col("label"))
    staged = long_pts.withColumn("_li", index).where(F.col("_li") > 0)
    aggs = [F.max("created_at").alias("created_at"), F.max("staged_labels").alias("_expected")]
    aggs += [F.max(c).alias(c) for c in carry]
    for i in range(len(labels)):
        is_lab = F.col("_li") == F.lit(i + 1)
        aggs.append(F.count_if(is_lab).alias(f"_n{i}"))
        aggs.append(F.max(F.when(is_lab, F.col("quantity"))).alias(f"_q{i}"))
    grouped = staged.groupBy(*WIDE_KEYS).agg(*aggs)
    present = sum((F.when(F.col(f"_n{i}") == 1, 1).otherwise(0) for i in range(len(labels))), F.lit(0))
    if how == "inner":
        keep = (present == F.col("_expected")) & (F.col("_expected") > 0)
    else:
        keep = present >= 1
    return grouped.where(keep).select(
        *WIDE_KEYS, "created_at", *carry,
        *[F.when(F.col(f"_n{i}") == 1, F.col(f"_q{i}")).alias(col) for i, col in enumerate(columns)],
    )


def repeated_slots(long_pts: DataFrame, labels: list[str] | None = None) -> DataFrame:
    """(area, document_id, label, measured_at) cells given more than once."""
    labels = labels or codes.STAGING_LABELS
    return (
        long_pts.where(F.col("label").isin(labels))
        .groupBy("area", "document_id", "label", "measured_at")
        .agg(F.count(F.lit(1)).alias("points"))
        .where(F.col("points") > 1)
    )
