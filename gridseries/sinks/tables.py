"""Writing staged tables.

Staging appends carry a run count observed during the write (``df.observe``)
instead of a second pass. Replacement rewrites only the partitions a run
touches (dynamic partition overwrite), so an hourly rerun never erases the
rest of the table. Inputs that read the target are materialised with
``checkpoint()`` into the cluster's shared checkpoint folder first.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridseries.functions import codes
from gridseries.session import checkpoint_dir
from gridseries.sources.fetch import local_path, put_files

STAGING_SCHEMA = T.StructType(
    [T.StructField("area", T.StringType(), True),
     T.StructField("measured_at", T.TimestampType(), False),
     T.StructField("created_at", T.TimestampType(), False)]
    + [T.StructField(c, T.DoubleType(), True) for c in codes.STAGING_COLUMNS]
)
REQUIRED = [f.name for f in STAGING_SCHEMA.fields if not f.nullable]


class SchemaMismatchError(ValueError):
    """Rows do not fit the staging table's schema."""


def conform_to_staging(df: DataFrame) -> DataFrame:
    """Reorder and type the rows as the staging table.

    Unknown columns raise (``DataFrame.to`` would drop them silently), missing
    measures become null, and a null in a required column fails the job when
    the rows are written.
    """
    extra = [c for c in df.columns if c not in STAGING_SCHEMA.fieldNames() and c != "document_id"]
    if extra:
        raise SchemaMismatchError(f"columns not in the staging table: {extra}")
    missing_required = [c for c in REQUIRED if c not in df.columns]
    if missing_required:
        raise SchemaMismatchError(f"required columns missing: {missing_required}")
    cols = []
    for f in STAGING_SCHEMA.fields:
        c = F.col(f.name).cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType)
        if not f.nullable:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"null in required column {f.name}"))).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def append_staging(df: DataFrame, path: str, fmt: str = "parquet", options: dict | None = None) -> int:
    """Append rows to the staging table; returns the number of rows written.

    No de-duplication: a second run appends again (see ``replace_staging``).
    """
    obs = Observation("staged")
    rows = conform_to_staging(df).observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = rows.write.format(fmt).mode("append")
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save(path)
    return int(obs.get["rows"])


def with_day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", F.to_date("measured_at"))


def replace_staging(spark: SparkSession, merged: DataFrame, path: str, days: DataFrame | None = None) -> int:
    """Overwrite the (area, day) partitions present in ``merged``, and empty those
    of ``days`` that the table has and ``merged`` lacks.

    ``merged`` must already hold the complete new content of those
    partitions (see ``gridseries.plans.staging.replace_windows``). It is
    checkpointed first because it is usually derived from the same table.
    """
    checkpoint_dir(spark)
    obs = Observation("replaced")
    frozen = with_day(conform_to_staging(merged)).checkpoint(eager=True)
    # First the partitions that end up empty: a run that stops leaves no replaced row behind them.
    if days is not None:
        there = spark.read.parquet(path).select("area", "day").distinct()
        stale = there.join(days, ["area", "day"]).join(frozen.select("area", "day").distinct(), ["area", "day"], "left_anti")
        nothing = frozen.drop("area", "day").limit(0)
        for row in stale.collect():  # partitions, and few: their whole content was replaced by nothing
            nothing.write.mode("overwrite").parquet(f"{path}/area={row.area}/day={row.day}")
    (frozen.observe(obs, F.count(F.lit(1)).alias("rows"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("area", "day").parquet(path))
    return int(obs.get["rows"])


def write_long_table(df: DataFrame, path: str) -> None:
    """The long point table as Parquet partitioned by area, sorted within files."""
    (df.sortWithinPartitions("area", "measured_at")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("area").parquet(path))


def write_rejects(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def land_objects(latest: DataFrame, root: str) -> None:
    """One folder per metric, area and window; a rerun overwrites only the
    keys present in it (dynamic partition overwrite).

    That moves one folder after another at its end, so the first landing in a local
    or mounted folder writes its files in the tasks instead."""
    key, value = ["metric", "area", "window_start", "window_end"], ["object_name", "format", "landed_at", "body"]
    path = local_path(root)
    if path and not os.path.exists(path):
        lines = F.sort_array(F.collect_list(F.to_json(F.struct(*value))))
        put_files(latest.groupBy(*key).agg(F.array_join(lines, "\n").alias("text")), path)
        return
    (latest.select(*key, *value)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("metric", "area", "window_start", "window_end").json(root))


def export_json_lines(json_rows: DataFrame, path: str) -> None:
    """Write a one-column ``json`` frame as JSON Lines text files."""
    json_rows.select("json").write.mode("overwrite").text(path)


def append_schema_history(spark: SparkSession, shapes: DataFrame, path: str) -> int:
    """Append shapes not yet in the history table under the next version numbers.

    Existing versions never change; new shapes of a metric are numbered after
    the metric's highest recorded version, in order of first landing.
    """
    from pyspark.sql import Window

    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    exists = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)
    if exists:
        history = spark.read.parquet(path)
        known = history.select("metric", "paths")
        top = history.groupBy("metric").agg(F.max("version").alias("top"))
        new = shapes.join(known, ["metric", "paths"], "left_anti").join(top, "metric", "left")
    else:
        new = shapes.withColumn("top", F.lit(0))
    w = Window.partitionBy("metric").orderBy("first_seen", F.array_join("paths", "\n"))
    numbered = new.withColumn(
        "version", (F.coalesce(F.col("top"), F.lit(0)) + F.row_number().over(w)).cast("int")).drop("top")
    numbered = numbered.select("metric", "version", "first_seen", "bodies", "paths").checkpoint(eager=True) \
        if exists else numbered.select("metric", "version", "first_seen", "bodies", "paths")
    obs = Observation("versions")
    numbered.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(path)
    return int(obs.get["rows"])
