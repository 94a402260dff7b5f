"""Spark results equal the reference SQL run by DuckDB on the same tables."""

import duckdb
import pytest

from gridseries.plans import analytics, generation, grid, landings, requests, sources_views, staging, weather
from gridseries.plans.reference_sql import reference_sql
from helpers import same_rows

QUERIES = {
    "generation_long": generation.generation_long,
    "stage_generation_hourly": generation.stage_generation_hourly,
    "generation_wide_outer": generation.generation_wide_outer,
    "quantity_rejects": generation.quantity_rejects,
    "hourly_generation_by_resource": analytics.hourly_generation_by_resource,
    "latest_document_revision": analytics.latest_document_revision,
    "dedupe_staging": staging.dedupe_staging,
    "request_retry_stats": requests.request_retry_stats,
    "parse_landing_key": requests.parse_landing_key,
    "net_generation": analytics.net_generation,
    "peak_generation_slots": analytics.peak_generation_slots,
    "generation_mix_share": analytics.generation_mix_share,
    "renewable_share_daily": analytics.renewable_share_daily,
    "load_table": analytics.load_table,
    "residual_load": analytics.residual_load,
    "load_generation_balance": analytics.load_generation_balance,
    "series_catalog": analytics.series_catalog,
    "document_revision_changes": analytics.document_revision_changes,
    "number_positions": grid.number_positions,
    "first_rows": grid.first_rows,
    "per_plant_generation": grid.per_plant_generation,
    "document_grid": grid.document_grid,
    "time_index": grid.time_index,
    "restage_windows_replace": staging.restage_windows_replace,
    "staging_reconciliation": staging.staging_reconciliation,
    "backfill_range": staging.backfill_range,
    "quarantine_report": generation.quarantine_report,
    "missing_windows": requests.missing_windows,
    "extraction_latency": requests.extraction_latency,
    "land_documents": landings.land_documents,
    "scan_landing": landings.scan_landing,
    "weather_stream_ingest": weather.weather_stream_ingest,
    "weather_bad_messages": weather.weather_bad_messages,
    "weather_dedupe_resends": weather.weather_dedupe_resends,
    "weather_late_messages": weather.weather_late_messages,
    "weather_latest_by_location": weather.weather_latest_by_location,
    "weather_hourly_stats": weather.weather_hourly_stats,
    "approx_distinct_locations": weather.approx_distinct_locations,
    "document_headers": generation.document_headers,
    "document_series": generation.document_series,
    "local_to_utc": requests.local_to_utc,
    "request_bounds": requests.request_bounds,
    "zoned_daily_generation": analytics.zoned_daily_generation,
    "resource_type_table": sources_views.resource_type_table,
    "resource_code_report": sources_views.resource_code_report,
    "backfill_missing": staging.backfill_missing,
    "staging_quarantine": generation.staging_quarantine,
    "header_rejects": generation.header_rejects,
}
TABLES = ["market_documents", "landed_bodies", "price_documents", "request_log", "generation_staging",
          "weather_messages", "bidding_zones"]


def duck(folder):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def test_reference_sql_does_not_depend_on_session_zone(data_root):
    folder = str(data_root / "sf0.001")
    utc = duck(folder)
    other = duck(folder)
    other.sql("SET TimeZone='America/New_York'")
    for name, sql in reference_sql().items():
        assert same_rows(utc.sql(sql).fetchall(), other.sql(sql).fetchall()), name
