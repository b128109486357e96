"""Build, audit and analyse a retail star-schema warehouse with PySpark.

Every job exported here takes a Spark session and a source, and returns a DataFrame.
"""

from tillhouse.models.attribution import promotion_lift_attribution
from tillhouse.models.clusters import customer_value_clusters
from tillhouse.models.discounts import discount_response
from tillhouse.models.forecast import daily_revenue_forecast, upcoming_revenue_forecast
from tillhouse.models.repeat_purchases import (
    repeat_purchase_scores,
    upcoming_repeat_purchase_scores,
)
from tillhouse.plans.alerts import append_drop_alerts, revenue_drop_alerts
from tillhouse.plans.daily_summary import refresh_daily_sales_summary
from tillhouse.plans.demo import (
    active_promotions_on_demo_day,
    build_demo_warehouse,
    build_dim_customer,
    build_dim_date,
    build_dim_product,
    build_dim_promotion,
    build_dim_store,
    build_fact_sales,
    build_fact_web_traffic,
    run_analysis_suite_on_demo_day,
)
from tillhouse.plans.dimension_changes import (
    customer_segment_history,
    merge_product_price_history,
    upsert_customers,
)
from tillhouse.plans.feed_load import load_sales_feed, quarantine_sales_feed
from tillhouse.plans.rebuild import assign_surrogate_keys, rebuild_warehouse
from tillhouse.plans.repair import repair_warehouse
from tillhouse.plans.suite import run_analysis_suite
from tillhouse.plans.update import update_warehouse
from tillhouse.quality.audits import (
    promotion_usage_audit,
    repeated_sales_audit,
    unbooked_sales_audit,
)
from tillhouse.quality.constraints import (
    constraint_violations,
    date_uniqueness_check,
    table_row_counts,
)
from tillhouse.quality.data_tests import warehouse_data_tests
from tillhouse.reports.customer_value import (
    cohort_retention,
    customer_identity_groups,
    customer_revenue_concentration,
    customer_rfm_scores,
)
from tillhouse.reports.customers import (
    customer_email_domains,
    customer_revenue_windows,
    customers_above_avg_revenue,
    customers_by_email,
    customers_never_purchased,
    customers_per_segment,
    first_order_per_customer,
    top_customers,
)
from tillhouse.reports.days import calendar_preview, first_calendar_days
from tillhouse.reports.demand import revenue_seasonality, suspected_stockouts
from tillhouse.reports.estimates import (
    approx_frequent_store_products,
    approx_revenue_percentiles,
    approx_unique_customers,
)
from tillhouse.reports.orders import order_value_summary, products_bought_together
from tillhouse.reports.point_in_time import (
    revenue_by_segment_at_sale,
    sales_off_list_price,
)
from tillhouse.reports.products import (
    active_products,
    category_price_summary,
    product_monthly_trend,
    product_rank_in_category,
    products_above_avg_price,
    products_by_name,
    products_never_sold,
    top_categories,
    unsold_catalog_share,
)
from tillhouse.reports.promotions import (
    active_promotions,
    best_promo_type_by_avg_revenue,
    promotion_efficiency,
    promotion_lift,
    top_promo_type_by_discount,
)
from tillhouse.reports.sales import (
    revenue_bands,
    sale_diff_from_avg,
    sales_by_day_channel_category,
    sales_detail,
    sales_kpis,
    sales_subtotals,
)
from tillhouse.reports.stores import (
    entity_directory,
    store_sales_summary,
    stores_in_regions,
    top_store_product_pair,
)
from tillhouse.reports.traffic import (
    traffic_conversion,
    traffic_sales_reconciliation,
    traffic_snapshot,
)
from tillhouse.reports.trends import (
    daily_running_revenue,
    monthly_revenue_trend,
    revenue_drop_days,
    revenue_drop_drivers,
)
from tillhouse.reports.views import sales_enriched, traffic_enriched
from tillhouse.streaming.customers import stream_customer_totals
from tillhouse.streaming.ingest import stream_sales_ingest
from tillhouse.streaming.products import stream_product_catalog
from tillhouse.streaming.revenue import stream_daily_revenue, stream_store_revenue_drops
from tillhouse.streaming.traffic import stream_store_traffic_and_sales

__all__ = [
    "active_products",
    "active_promotions",
    "active_promotions_on_demo_day",
    "append_drop_alerts",
    "approx_frequent_store_products",
    "approx_revenue_percentiles",
    "approx_unique_customers",
    "assign_surrogate_keys",
    "best_promo_type_by_avg_revenue",
    "build_demo_warehouse",
    "build_dim_customer",
    "build_dim_date",
    "build_dim_product",
    "build_dim_promotion",
    "build_dim_store",
    "build_fact_sales",
    "build_fact_web_traffic",
    "calendar_preview",
    "category_price_summary",
    "cohort_retention",
    "constraint_violations",
    "customer_email_domains",
    "customer_identity_groups",
    "customer_revenue_concentration",
    "customer_revenue_windows",
    "customer_rfm_scores",
    "customer_segment_history",
    "customer_value_clusters",
    "customers_above_avg_revenue",
    "customers_by_email",
    "customers_never_purchased",
    "customers_per_segment",
    "daily_revenue_forecast",
    "daily_running_revenue",
    "date_uniqueness_check",
    "discount_response",
    "entity_directory",
    "first_calendar_days",
    "first_order_per_customer",
    "load_sales_feed",
    "merge_product_price_history",
    "monthly_revenue_trend",
    "order_value_summary",
    "product_monthly_trend",
    "product_rank_in_category",
    "products_above_avg_price",
    "products_bought_together",
    "products_by_name",
    "products_never_sold",
    "promotion_efficiency",
    "promotion_lift",
    "promotion_lift_attribution",
    "promotion_usage_audit",
    "quarantine_sales_feed",
    "rebuild_warehouse",
    "refresh_daily_sales_summary",
    "repair_warehouse",
    "repeat_purchase_scores",
    "repeated_sales_audit",
    "revenue_bands",
    "revenue_by_segment_at_sale",
    "revenue_drop_alerts",
    "revenue_drop_days",
    "revenue_drop_drivers",
    "revenue_seasonality",
    "run_analysis_suite",
    "run_analysis_suite_on_demo_day",
    "sale_diff_from_avg",
    "sales_by_day_channel_category",
    "sales_detail",
    "sales_enriched",
    "sales_kpis",
    "sales_off_list_price",
    "sales_subtotals",
    "store_sales_summary",
    "stores_in_regions",
    "stream_customer_totals",
    "stream_daily_revenue",
    "stream_product_catalog",
    "stream_sales_ingest",
    "stream_store_revenue_drops",
    "stream_store_traffic_and_sales",
    "suspected_stockouts",
    "table_row_counts",
    "top_categories",
    "top_customers",
    "top_promo_type_by_discount",
    "top_store_product_pair",
    "traffic_conversion",
    "traffic_enriched",
    "traffic_sales_reconciliation",
    "traffic_snapshot",
    "unbooked_sales_audit",
    "unsold_catalog_share",
    "upcoming_repeat_purchase_scores",
    "upcoming_revenue_forecast",
    "update_warehouse",
    "upsert_customers",
    "warehouse_data_tests",
]
