"""Registry of all jobs that run on a data directory, keyed by job name."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillstream.models import cancellations, demand, loyalty, recommendations, segments
from tillstream.plans import (
    baskets,
    clients,
    erasure,
    files,
    mart,
    operations,
    products,
    quality,
    repair,
    sales,
)
from tillstream.streaming import (
    alerts,
    boards,
    capture,
    console,
    ingest,
    joins,
    refinery,
    report_suite,
    reports,
    sketches,
    statistics,
    upserts,
    windows,
)

_JOBS = (
    report_suite.run_reports_v1,
    report_suite.run_reports_v2,
    report_suite.resume_reports_after_stop,
    console.live_console_reports,
    reports.raw_orders_v1,
    reports.raw_orders_v2,
    reports.total_sales_v1,
    reports.total_sales_v2,
    reports.sales_by_product_v1,
    reports.sales_by_product_v2,
    reports.sales_by_client_v1,
    reports.sales_by_client_v2,
    reports.orders_by_status_v1,
    reports.orders_by_status_v2,
    reports.high_value_orders_v1,
    reports.high_value_orders_v2,
    reports.top_products_v1,
    reports.top_products_v2,
    reports.order_statistics,
    statistics.live_folder_statistics,
    boards.top_products_board,
    boards.publish_report_snapshots,
    boards.sales_rollup_snapshot,
    capture.capture_landed_files,
    ingest.archive_order_feed,
    ingest.unify_layouts,
    ingest.quarantine_bad_lines,
    ingest.drop_redelivered_rows,
    refinery.refine_landed_orders,
    upserts.current_orders_upsert,
    upserts.order_status_history,
    upserts.net_sales_by_product,
    upserts.client_totals_upsert,
    upserts.client_directory_upsert,
    windows.daily_sales_closed,
    windows.sliding_product_sales,
    windows.client_order_sessions,
    alerts.unusual_order_alerts,
    alerts.overdue_pending_orders,
    joins.match_layout_streams,
    joins.high_value_orders_named,
    sketches.approx_clients_per_product,
    sketches.approx_order_value_quantiles,
    sketches.heavy_hitter_products,
    files.check_file_headers,
    files.read_files_by_header,
    files.redelivered_files,
    files.migrate_v1_to_v2,
    repair.repair_misread_files,
    mart.build_sales_mart,
    erasure.erase_inactive_clients,
    quality.order_rule_violations,
    quality.feed_column_profile,
    quality.order_id_conflicts,
    quality.order_id_gaps,
    quality.reconcile_layouts,
    quality.arrival_lag_profile,
    quality.unit_price_outliers,
    operations.feed_outages,
    operations.order_corrections,
    operations.pending_backlog,
    sales.restate_daily_sales,
    sales.gross_to_net_sales,
    sales.daily_sales_trend,
    sales.status_transitions,
    products.product_price_history,
    products.top_products_by_month,
    products.top_clients_per_product,
    products.product_abc_classes,
    products.monthly_product_growth,
    products.product_status_mix,
    products.product_identity_groups,
    clients.client_rfm_scores,
    clients.cohort_retention,
    clients.approx_active_clients,
    baskets.products_bought_together,
    baskets.frequent_product_bundles,
    segments.client_segments,
    cancellations.cancellation_risk,
    loyalty.client_return_prediction,
    demand.product_demand_forecast,
    demand.price_elasticity,
    recommendations.product_recommendations,
)

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    job.__name__: job for job in _JOBS
}
