"""Pick the current document when a window was landed again.

The order is: highest revision, then latest creation time, then greatest
document id (nulls lowest). The pick is a window keyed by the area and the
document's header interval, so a partition holds only the few revisions of
one window, however skewed the areas are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_window(long_pts: DataFrame) -> DataFrame:
    """Rows of the long table that belong to the current document of their
    (area, header_start, header_end) window."""
    rank_key = F.struct(
        F.col("revision").alias("r"), F.col("created_at").alias("c"), F.col("document_id").alias("d"))
    w = Window.partitionBy("area", "header_start", "header_end")
    return (
        long_pts.withColumn("_rank_key", rank_key)
        .withColumn("_best", F.max("_rank_key").over(w))
        .where(F.col("_rank_key").eqNullSafe(F.col("_best")))
        .drop("_rank_key", "_best")
    )
