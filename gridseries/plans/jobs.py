"""Write jobs: the steps that persist results, each returning row counts.

The query functions in the other plan modules are lazy and side-effect
free; these wrap them with the writes a scheduled run performs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gridseries.operators import documents as docs
from gridseries.plans import grid, landings, nested_views, prices, requests, staging
from gridseries.plans.analytics import load_table
from gridseries.plans.generation import market_documents, stage_quarantine, stage_rows
from gridseries.session import checkpoint_dir
from gridseries.sinks import tables as sinks


def _exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def _write_counted(df: DataFrame, path: str, mode: str = "append", partition_by: list[str] | None = None) -> int:
    obs = Observation()
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


def run_long_table(spark: SparkSession, folder: str, long_path: str, rejects_path: str,
                   tables_path: str | None = None) -> dict:
    """The long point table (Parquet partitioned by area) and its rejects;
    with ``tables_path`` also the typed header and series tables and the
    header rows that did not parse."""
    md = market_documents(spark, folder)
    long = docs.generation_long(md)
    obs = Observation()
    sinks.write_long_table(long.observe(obs, F.count(F.lit(1)).alias("rows")), long_path)
    counts = {"long_rows": int(obs.get["rows"]), "rejects": _write_counted(docs.point_rejects(md), rejects_path)}
    if tables_path:
        header, series = docs.split_header(md)
        counts["headers"] = _write_counted(header.drop("header_ok"), f"{tables_path}/headers", mode="overwrite")
        counts["header_rejects"] = _write_counted(header.where(~F.col("header_ok")), f"{tables_path}/header_rejects",
                                                  mode="overwrite")
        counts["series"] = _write_counted(series, f"{tables_path}/series", mode="overwrite")
    return counts


def run_stage_generation(spark: SparkSession, folder: str, staging_path: str, quarantine_path: str) -> dict:
    """Flagship run: append complete slots to the staging table, quarantine
    point rejects and cells the staging table cannot hold."""
    md = market_documents(spark, folder)
    pts = docs.long_points(md)
    rows = stage_rows(pts, "inner")
    complete = F.lit(True)
    for name in sinks.REQUIRED:
        complete = complete & F.col(name).isNotNull()
    written = sinks.append_staging(rows.where(complete), staging_path)
    _write_counted(rows.where(~complete), f"{quarantine_path}/rows")
    quarantined = _write_counted(
        docs.point_rejects(md).select("object_name", "document_id", F.col("reason")), f"{quarantine_path}/points")
    cells = _write_counted(stage_quarantine(pts), f"{quarantine_path}/cells")
    return {"staged_rows": written, "rejected_points": quarantined, "rejected_cells": cells}


def merge_into_staging(spark: SparkSession, new_rows: DataFrame, staging_path: str) -> int:
    """Replace the windows of ``new_rows`` in the staging table at
    ``staging_path`` (partitioned by area and day); rerunning gives the same
    table. All days of a window are rewritten, from a checkpoint of the merged
    rows, so the job never reads what it overwrites. A day whose rows are all
    replaced by none becomes empty."""
    checkpoint_dir(spark)
    new_rows = new_rows.checkpoint()
    days = None
    if _exists(spark, staging_path):
        current = spark.read.parquet(staging_path).drop("day")
        last = F.to_date(F.col("header_end") - F.expr("INTERVAL 1 MICROSECOND"))
        days = new_rows.where("header_start < header_end").select(
            "area", F.explode(F.sequence(F.to_date("header_start"), last)).alias("day")
        ).union(new_rows.select("area", F.to_date("measured_at"))).distinct()
        touched = current.withColumn("day", F.to_date("measured_at")).join(days, ["area", "day"], "left_semi")
        merged = staging.replace_windows(touched.drop("day"), new_rows)
    else:
        merged = new_rows.select(*staging.STAGING_COLUMNS)
    return sinks.replace_staging(spark, merged, staging_path, days)


def run_restage(spark: SparkSession, folder: str, staging_path: str) -> int:
    """Rerun-safe staging of every current document."""
    return merge_into_staging(spark, staging.new_stage_rows(spark, folder), staging_path)


def run_backfill(spark: SparkSession, folder: str, staging_path: str, missing_path: str,
                 first: dt.datetime = staging.BACKFILL_FIRST, last: dt.datetime = staging.BACKFILL_LAST) -> dict:
    """Stage every window of a range in one job (replace semantics) and list
    requested windows with no landed document."""
    rows = staging.backfill_rows(spark, folder, first, last)
    staged = merge_into_staging(spark, rows, staging_path)
    missing = _write_counted(staging.backfill_missing(spark, folder, first, last), missing_path, mode="overwrite")
    return {"staged_rows": staged, "missing_windows": missing}


def run_dedupe_staging(spark: SparkSession, folder: str, out_path: str) -> int:
    """Rewrite the staging table without repeated appends (into ``out_path``)."""
    checkpoint_dir(spark)
    rows = staging.dedupe_staging(spark, folder).checkpoint(eager=True)
    return _write_counted(rows, out_path, mode="overwrite")


def run_load_staging(spark: SparkSession, folder: str, path: str) -> int:
    """Append actual total load per area and slot to a load staging table."""
    return _write_counted(load_table(spark, folder), path)


def run_load_audit(spark: SparkSession, folder: str, audit_path: str, failed_path: str) -> dict:
    """The audit table and the list of windows whose extract failed."""
    audit = requests.load_audit(spark, folder)
    n = _write_counted(audit, audit_path, mode="overwrite")
    failed = _write_counted(audit.where(~F.col("succeeded") | ~F.col("parsed")), failed_path, mode="overwrite")
    return {"windows": n, "failed": failed}


def run_land_documents(spark: SparkSession, folder: str, landing_root: str, rejected_path: str) -> dict:
    """Land the latest body of each key into its folder; report bad keys."""
    rows = landings.land_documents(spark, folder)
    obs = Observation()
    sinks.land_objects(rows.observe(obs, F.count(F.lit(1)).alias("rows")), landing_root)
    rejected = _write_counted(landings.rejected_landing_keys(spark, folder), rejected_path, mode="overwrite")
    return {"landed": int(obs.get["rows"]), "rejected_keys": rejected}


def run_schema_history(spark: SparkSession, folder: str, history_path: str) -> int:
    """Append newly seen document shapes to the schema history table."""
    return sinks.append_schema_history(spark, landings.schema_versions(spark, folder), history_path)


def run_schema_types(spark: SparkSession, folder: str, history_path: str, changes_path: str) -> dict:
    """Append the types of new schema versions, and types that new landings changed, to
    the type history; list the fields whose type differs from the version before."""
    checkpoint_dir(spark)
    typed = landings.typed_schema_history(spark, folder).checkpoint()
    recorded = typed.select("metric", "version", "path", "type")
    if _exists(spark, history_path):
        known = spark.read.parquet(history_path)
        same = [recorded[x].eqNullSafe(known[x]) for x in recorded.columns]
        recorded = recorded.join(known, same, "left_anti").checkpoint()
    return {"recorded": _write_counted(recorded, history_path),
            "changed": _write_counted(typed.where("changed"), changes_path, mode="overwrite")}


def run_typed_documents(spark: SparkSession, folder: str, typed_path: str, failures_path: str) -> dict:
    """Write the landed documents as typed trees, and every value that did not parse with its place."""
    landed = market_documents(spark, folder)
    failed = nested_views.typed_values(landed).where(F.col("place").isNotNull())
    return {"documents": _write_counted(nested_views.typed_documents(landed.dropDuplicates()), typed_path, mode="overwrite"),
            "failures": _write_counted(failed, failures_path, mode="overwrite")}


def run_export_json(spark: SparkSession, folder: str, path: str) -> None:
    """The long generation table as JSON Lines files."""
    sinks.export_json_lines(grid.export_json(spark, folder), path)


def run_landed_bodies(spark: SparkSession, folder: str, long_path: str, quarantine_path: str) -> dict:
    """Long rows from raw landings, with unreadable bodies and no-data
    acknowledgements recorded."""
    obs = Observation()
    sinks.write_long_table(landings.landed_bodies_long(spark, folder).observe(obs, F.count(F.lit(1)).alias("rows")),
                           long_path)
    quarantined = _write_counted(landings.landed_bodies_quarantine(spark, folder), quarantine_path, mode="overwrite")
    malformed = _write_counted(landings.xml_quarantine(spark, folder), f"{quarantine_path}_xml", mode="overwrite")
    return {"long_rows": int(obs.get["rows"]), "quarantined": quarantined, "malformed_xml": malformed}


def run_prices(spark: SparkSession, folder: str, prices_path: str, rejects_path: str) -> dict:
    """Write the price table, and beside it the points that give no price."""
    return {"prices": _write_counted(prices.price_table(spark, folder), prices_path, mode="overwrite"),
            "rejects": _write_counted(prices.price_rejects(spark, folder), rejects_path, mode="overwrite")}
