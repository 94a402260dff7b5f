"""Write jobs on the smallest tables: counts, reruns and replace semantics."""

import tempfile

from gridseries.plans import jobs


def _dir(name):
    return tempfile.mkdtemp(prefix=f"gridseries-{name}-")


def test_long_table_and_rejects(spark, data_root):
    folder = str(data_root / "sf0.001")
    out = _dir("long")
    counts = jobs.run_long_table(spark, folder, f"{out}/long", f"{out}/rejects", f"{out}/tables")
    assert counts["headers"] == spark.read.parquet(f"{out}/tables/headers").count() > 0
    assert counts["series"] == spark.read.parquet(f"{out}/tables/series").count() > 0
    assert counts["long_rows"] == spark.read.parquet(f"{out}/long").count() > 0
    assert "area" in spark.read.parquet(f"{out}/long").columns
    assert counts["rejects"] == spark.read.parquet(f"{out}/rejects").count()


def test_stage_appends_twice(spark, data_root):
    folder = str(data_root / "sf0.001")
    out = _dir("stage")
    first = jobs.run_stage_generation(spark, folder, f"{out}/staging", f"{out}/quarantine")
    second = jobs.run_stage_generation(spark, folder, f"{out}/staging", f"{out}/quarantine2")
    assert first["staged_rows"] == second["staged_rows"] > 0
    assert spark.read.parquet(f"{out}/staging").count() == 2 * first["staged_rows"]


def test_restage_and_backfill_are_rerun_safe(spark, data_root):
    folder = str(data_root / "sf0.01")
    out = _dir("restage")
    jobs.run_restage(spark, folder, f"{out}/staging")
    once = sorted(tuple(r) for r in spark.read.parquet(f"{out}/staging").collect())
    jobs.run_restage(spark, folder, f"{out}/staging")
    twice = sorted(tuple(r) for r in spark.read.parquet(f"{out}/staging").collect())
    assert once == twice
    b1 = jobs.run_backfill(spark, folder, f"{out}/staging", f"{out}/missing")
    after_b1 = sorted(tuple(r) for r in spark.read.parquet(f"{out}/staging").collect())
    jobs.run_backfill(spark, folder, f"{out}/staging", f"{out}/missing")
    after_b2 = sorted(tuple(r) for r in spark.read.parquet(f"{out}/staging").collect())
    assert after_b1 == after_b2 == once
    assert b1["missing_windows"] == spark.read.parquet(f"{out}/missing").count()


def test_other_write_jobs(spark, data_root):
    folder = str(data_root / "sf0.001")
    out = _dir("misc")
    audit = jobs.run_load_audit(spark, folder, f"{out}/audit", f"{out}/failed")
    assert audit["windows"] > 0
    landed = jobs.run_land_documents(spark, folder, f"{out}/landing", f"{out}/bad_keys")
    assert landed["landed"] > 0
    assert jobs.run_schema_history(spark, folder, f"{out}/history") > 0
    jobs.run_export_json(spark, folder, f"{out}/json")
    assert spark.read.json(f"{out}/json").count() > 0
    bodies = jobs.run_landed_bodies(spark, folder, f"{out}/bodies_long", f"{out}/bodies_quarantine")
    assert bodies["long_rows"] > 0
    assert jobs.run_load_staging(spark, folder, f"{out}/load") >= 0
    assert jobs.run_dedupe_staging(spark, folder, f"{out}/dedupe") > 0
