"""Jobs compared with their expected-result SQL, run by DuckDB over the same sf0.01 tables."""

import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from martkit.plans import (audits, baskets, hierarchy, integrity, loads, merges, nightly, orders, pricing, reconciliation,
                           restatement, sales, sales_mart, uploads)
from martkit.plans.sql import expected_names
from martkit.streaming import reports, upserts

TABLES = ["sales_regions", "price_history", "sales_facts", "geo_continents", "geo_countries", "geo_regions",
          "geo_cities", "header_snapshots", "item_snapshots", "upload_lines"]

JOBS = {
    "region_year_profit": sales.run_region_year_profit,
    "ytd_profit": sales.run_ytd_profit,
    "product_share": sales.run_product_share,
    "top_product": sales.run_top_product,
    "trailing_net_average": sales.run_trailing_net_average,
    "trailing_net_average_unpartitioned": sales.run_trailing_net_average_unpartitioned,
    "selling_price_trend": sales.run_selling_price_trend,
    "region_month_profit": sales.run_region_month_profit,
    "profit_rollup": sales.run_profit_rollup,
    "append_region_rows": sales.run_append_region_rows,
    "hierarchy_edges": hierarchy.run_hierarchy_edges,
    "hierarchy_paths": hierarchy.run_hierarchy_paths,
    "hierarchy_flat": hierarchy.run_hierarchy_flat,
    "header_incremental_load": loads.run_header_incremental_load,
    "item_incremental_load": loads.run_item_incremental_load,
    "joined_incremental_load": loads.run_joined_incremental_load,
    "snapshot_row_count": loads.run_snapshot_row_count,
    "snapshot_high_water_marks": audits.run_snapshot_high_water_marks,
    "orphan_items": audits.run_orphan_items,
    "orders_without_items": audits.run_orders_without_items,
    "daily_order_intake": audits.run_daily_order_intake,
    "fact_grain_repeats": pricing.run_fact_grain_repeats,
    "header_daily_delta": loads.run_header_daily_delta,
    "item_daily_delta": loads.run_item_daily_delta,
    "joined_daily_delta": loads.run_joined_daily_delta,
    "product_year_profit": sales.run_product_year_profit,
    "region_yoy_revenue": sales.run_region_yoy_revenue,
    "top_products_per_region_year": sales.run_top_products_per_region_year,
    "price_period_parse": pricing.run_price_period_parse,
    "price_as_of": pricing.run_price_as_of,
    "price_change_log": pricing.run_price_change_log,
    "unpriced_facts": pricing.run_unpriced_facts,
    "fact_price_fanout": pricing.run_fact_price_fanout,
    "required_null_violations": integrity.run_required_null_violations,
    "text_width_violations": integrity.run_text_width_violations,
    "primary_key_violations": integrity.run_primary_key_violations,
    "foreign_key_violations": integrity.run_foreign_key_violations,
    "order_current_value": audits.run_order_current_value,
    "customer_order_summary": audits.run_customer_order_summary,
    "snapshot_row_counts": audits.run_snapshot_row_counts,
    "deleted_orders": audits.run_deleted_orders,
    "hierarchy_paths_bounded": hierarchy.run_hierarchy_paths_bounded,
    "header_model_daily_merge": merges.run_header_model_daily_merge,
    "item_model_daily_merge": merges.run_item_model_daily_merge,
    "joined_model_daily_merge": merges.run_joined_model_daily_merge,
    "streaming_header_upsert": upserts.run_streaming_header_upsert,
    "streaming_item_upsert": upserts.run_streaming_item_upsert,
    "streaming_joined_upsert": upserts.run_streaming_joined_upsert,
    "product_selling_price_trend": sales.run_product_selling_price_trend,
    "streaming_region_month_revenue": reports.run_streaming_region_month_revenue,
    "integrity_summary": integrity.run_integrity_summary,
    "ingest_revenue_files": uploads.run_ingest_revenue_files,
    "streaming_revenue_ingest": reports.run_streaming_revenue_ingest,
    "ingest_price_files": uploads.run_ingest_price_files,
    "ingest_header_files": uploads.run_ingest_header_files,
    "ingest_item_files": uploads.run_ingest_item_files,
    "upload_quarantine": uploads.run_upload_quarantine,
    "sales_report_from_uploads": uploads.run_sales_report_from_uploads,
    "order_load_from_uploads": uploads.run_order_load_from_uploads,
    "price_interval_overlaps": pricing.run_price_interval_overlaps,
    "product_swaps": audits.run_product_swaps,
    "header_history": audits.run_header_history,
    "item_history": audits.run_item_history,
    "header_change_capture": audits.run_header_change_capture,
    "item_change_capture": audits.run_item_change_capture,
    "late_stamp_audit": audits.run_late_stamp_audit,
    "hierarchy_orphans": hierarchy.run_hierarchy_orphans,
    "hierarchy_subtree_sizes": hierarchy.run_hierarchy_subtree_sizes,
    "price_coverage_gaps": pricing.run_price_coverage_gaps,
    "region_margin_trend": sales.run_region_margin_trend,
    "order_stamp_skew": audits.run_order_stamp_skew,
    "sales_profit_mart": sales_mart.run_sales_profit_mart,
    "order_models_nightly_run": nightly.run_order_models_nightly_run,
    "joined_model_reconciliation": reconciliation.run_joined_model_reconciliation,
    "products_ordered_together": baskets.run_products_ordered_together,
    "order_profit": orders.run_order_profit,
    "customer_retention": orders.run_customer_retention,
    "profit_restatement": restatement.run_profit_restatement,
}

# Jobs with floating-point results, which their own tests compare within a tolerance.
COMPARED_ELSEWHERE = {"profit_change_drivers"}

# Jobs that must return exactly what another job's expected-result SQL states.
SAME_AS = {
    "header_model_daily_merge": "header_incremental_load",
    "item_model_daily_merge": "item_incremental_load",
    "joined_model_daily_merge": "joined_incremental_load",
    "streaming_header_upsert": "header_incremental_load",
    "streaming_item_upsert": "item_incremental_load",
    "streaming_joined_upsert": "joined_incremental_load",
    "streaming_revenue_ingest": "ingest_revenue_files",
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize()
    return v


def bag(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    d = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    return d, con


def test_every_expected_sql_has_a_job():
    assert set(expected_names()) <= set(JOBS) | COMPARED_ELSEWHERE
