"""Time-grid operators over DataFrames: instants of an interval, clipping,
validation and ordering of timestamped rows.

All of them are column expressions or generators inside one projection; none
shuffles except the sort, which callers use only for final output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridseries.functions import codes
from gridseries.functions.timefns import is_known_zone, step_interval, utc_lit


def instants(start: Column, end: Column, resolution: Column, inclusive: bool = True) -> Column:
    """Array of ``start + k x step`` up to ``end`` (included unless
    ``inclusive`` is false); empty when start is after end or the code is
    unknown. Calendar steps are multiplied from the start by ``sequence``."""
    seq = F.sequence(start, end, step_interval(resolution))
    ok = codes.is_known_resolution(resolution) & (start <= end)
    arr = F.when(ok, seq).otherwise(F.array().cast("array<timestamp>"))
    return arr if inclusive else F.filter(arr, lambda t: t < end)


def time_index(periods: DataFrame, start: str = "period_start", end: str = "period_end",
               resolution: str = "resolution", inclusive: bool = True) -> DataFrame:
    """One row per instant of each period with its 1-based ``position``."""
    keep = [c for c in periods.columns]
    return periods.select(
        *keep, F.posexplode(instants(F.col(start), F.col(end), F.col(resolution), inclusive)).alias("_k", "measured_at")
    ).select(*keep, (F.col("_k") + 1).cast("int").alias("position"), "measured_at")


def zoned_time_index(periods: DataFrame, tz: str = "tz", start: str = "period_start", end: str = "period_end",
                     resolution: str = "resolution", inclusive: bool = True) -> DataFrame:
    """Like ``time_index``, but day, week, month and year steps follow the
    local calendar of zone column ``tz``: a local day is 23 or 25 hours long
    across clock changes. Steps are taken on local wall-clock time
    (``timestamp_ntz``) and converted back to UTC instants."""
    zone = F.when(is_known_zone(F.col(tz)), F.col(tz)).otherwise(F.lit("UTC"))
    local_start = F.from_utc_timestamp(F.col(start), zone).cast("timestamp_ntz")
    local_end = F.from_utc_timestamp(F.col(end), zone).cast("timestamp_ntz")
    ok = codes.is_known_resolution(F.col(resolution)) & (F.col(start) <= F.col(end))
    seq = F.when(ok, F.sequence(local_start, local_end, step_interval(F.col(resolution)))).otherwise(
        F.array().cast("array<timestamp_ntz>"))
    keep = [c for c in periods.columns]
    out = periods.select(*keep, F.posexplode(seq).alias("_k", "_local")).select(
        *keep, (F.col("_k") + 1).cast("int").alias("position"),
        F.to_utc_timestamp(F.col("_local").cast("timestamp"), zone).alias("measured_at"))
    return out if inclusive else out.where(F.col("measured_at") < F.col(end))


def clip_period(df: DataFrame, start, end, column: str = "measured_at") -> DataFrame:
    """Rows with ``start <= column < end`` (half-open, unlike ``between``)."""
    c = F.col(column)
    return df.where((c >= utc_lit(start)) & (c < utc_lit(end)))


def require_quantity(df: DataFrame, column: str = "quantity") -> DataFrame:
    """Fail the job when a row has no quantity; use the reject table to keep
    going instead."""
    c = F.col(column)
    return df.withColumn(
        column, F.when(c.isNull(), F.raise_error(F.lit(f"a point has no {column}"))).otherwise(c))


def sort_by_time(df: DataFrame, column: str = "measured_at", within_partitions: bool = False) -> DataFrame:
    """Order rows by time: a global sort for final output, or a sort within
    partitions before writes (no shuffle)."""
    order = [F.col(column).asc_nulls_last()]
    return df.sortWithinPartitions(*order) if within_partitions else df.orderBy(*order)
