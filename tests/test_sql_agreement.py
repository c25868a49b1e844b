"""Each report equals its plain SQL statement (run in DuckDB) on the given tables."""

import os

import pytest

from shopflow.plans import activity, alerts, changes, customers, duckdb_sql, orders, sales, search
from shopflow.streaming import dashboard
from shopflow.streaming import sessions as session_job
from tests.frames import diff, duckdb_rows, spark_rows

PLANS = {
    "startup_logs": activity.startup_logs, "event_logs": activity.event_logs,
    "log_rejects": activity.log_rejects, "dau_daily": activity.dau_daily,
    "dau_total": activity.dau_total, "dau_hourly": activity.dau_hourly,
    "dau_vs_yesterday": activity.dau_vs_yesterday, "new_devices": activity.new_devices,
    "dau_incremental": activity.dau_incremental,
    "device_window_activity": alerts.device_window_activity,
    "coupon_alert_windows": alerts.coupon_alert_windows, "coupon_alerts": alerts.coupon_alerts,
    "order_stream": changes.order_table, "order_rejects": changes.order_rejects,
    "order_details": changes.order_details, "user_dim_stream": changes.user_dim,
    "user_history": changes.user_history, "user_backfill": changes.user_backfill,
    "gmv_total": orders.gmv_total, "gmv_hourly": orders.gmv_hourly,
    "province_sales": orders.province_sales, "change_feed_audit": changes.change_feed_audit,
    "order_detail_match": sales.order_detail_match,
    "order_detail_reconcile": sales.order_detail_reconcile, "sale_detail": sales.sale_detail,
    "sale_detail_as_of": sales.sale_detail_as_of,
    "gmv_vs_yesterday": orders.gmv_vs_yesterday, "activity_kpis": activity.activity_kpis,
    "daily_totals": orders.daily_totals, "daily_totals_all_dates": orders.daily_totals_all_dates,
    "hour_value_map": orders.hour_value_map,
    "sku_name_tokens": search.sku_name_tokens, "sale_search_hits": search.sale_search_hits,
    "sale_facets": search.sale_facets, "keyword_shares": search.keyword_shares,
    "sale_search_ranked": search.sale_search_ranked, "sale_report": search.sale_report,
    "keyword_daily_shares": search.keyword_daily_shares,
    "dau_by_channel": activity.dau_by_channel, "alert_device_daily": alerts.alert_device_daily,
    "order_status_daily": orders.order_status_daily,
    "area_dau_daily": activity.area_dau_daily,
    "sale_detail_daily_summary": sales.sale_detail_daily_summary,
    "device_retention": activity.device_retention, "purchase_funnel": orders.purchase_funnel,
    "bought_together": sales.bought_together, "coupon_abuse_rings": alerts.coupon_abuse_rings,
    "stored_dashboard": dashboard.stored_dashboard, "payment_reconcile": orders.payment_reconcile,
    "app_sessions": session_job.app_sessions, "channel_value": customers.channel_value,
    "buyer_segments": customers.buyer_segments, "product_recommendations": customers.product_recommendations,
}


def test_every_statement_has_a_plan():
    assert set(PLANS) == set(duckdb_sql.BY_QUERY)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(PLANS))
def test_plan_equals_sql(spark, data_dir, folder, name):
    if folder == "odd" and name == "device_window_activity":
        pytest.skip("covered on sf0.001; the odd table makes it slow")
    base = os.path.join(data_dir, folder)
    got = spark_rows(PLANS[name](spark, base))
    want = duckdb_rows(base, duckdb_sql.BY_QUERY[name])
    assert got == want, diff(got, want)
