"""Tests for the physical plan properties that reports need in order to scale on a cluster."""

import re

import pytest

import tillhouse
from tests.compare import assert_matches_sql
from tillhouse.operators.joins import BROADCAST_BYTES

REPORTS = [
    name
    for name in tillhouse.__all__
    if getattr(tillhouse, name).__module__.startswith(
        ("tillhouse.reports", "tillhouse.quality")
    )
]
NO_BROADCAST = {BROADCAST_BYTES: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan(spark, messy, configure, capsys):
    """Return a function that captures a report's physical plan as text."""
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )

    def explain(name: str) -> str:
        getattr(tillhouse, name)(spark, messy).explain()
        return capsys.readouterr().out

    return explain


def sales_scans(plan_text: str) -> list[set[str]]:
    """Return the columns read by each fact_sales scan in the plan."""
    scans = re.findall(r"FileScan parquet \[(.*?)\].*fact_sales\.parquet", plan_text)
    return [set(re.findall(r"(\w+)#", columns)) for columns in scans]


@pytest.mark.parametrize("name", REPORTS)
def test_plan_has_no_python_udfs_or_keyless_joins(plan, name):
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoopJoin", plan(name))


@pytest.mark.parametrize(
    "name",
    [
        "approx_unique_customers",
        "cohort_retention",
        "customers_above_avg_revenue",
        "monthly_revenue_trend",
        "revenue_drop_drivers",
        "sales_subtotals",
    ],
)
def test_reused_aggregate_scans_fact_table_once(plan, name):
    assert len(sales_scans(plan(name))) == 1


@pytest.mark.parametrize(
    "name, columns",
    {
        "products_never_sold": "product_key",
        "top_customers": "customer_key qty unit_price",
        "revenue_drop_days": "date_key product_key store_key qty unit_price discount_pct",
    }.items(),
)
@pytest.mark.parametrize("settings", [{}, NO_BROADCAST])
def test_scan_prunes_unused_columns(plan, configure, settings, name, columns):
    configure(settings)
    salt_columns = {"sales_id"} if settings and name == "revenue_drop_days" else set()
    assert sales_scans(plan(name)) == [set(columns.split()) | salt_columns]


def test_product_totals_are_not_reshuffled_for_dimension_join(plan, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert plan("top_categories").count("Exchange hashpartitioning(product_key") == 2


def test_historical_price_lookup_joins_sales_to_products_once(plan, configure):
    configure(NO_BROADCAST)
    assert re.findall(r"\w+Join \[(\w+)#", plan("sales_off_list_price")) == [
        "product_key",
        "date_key",
    ]


@pytest.mark.parametrize(
    "name, pushed",
    {
        "active_products": "EqualTo(active,true)",
        "active_promotions": "LessThanOrEqual(start_date",
        "customers_by_email": "StringContains(email,gmail.com)",
        "stores_in_regions": "In(region, [Alberta,Ontario])",
    }.items(),
)
def test_filters_are_pushed_down_to_scan(plan, name, pushed):
    assert pushed in plan(name)


def test_dimension_is_broadcast_only_within_size_limit(plan, configure):
    def get_join_strategies() -> list[str]:
        return re.findall(r"(\w+Join) \[\w+_key#", plan("revenue_bands"))

    assert get_join_strategies() == ["BroadcastHashJoin"] * 3
    configure({BROADCAST_BYTES: "100", "spark.sql.shuffle.partitions": "200"})
    assert get_join_strategies() == ["ShuffledHashJoin"] * 3
    configure(NO_BROADCAST)
    assert get_join_strategies() == ["SortMergeJoin"] * 3


@pytest.mark.parametrize(
    "name",
    [
        "promotion_usage_audit",
        "revenue_by_segment_at_sale",
        "revenue_drop_drivers",
        "sale_diff_from_avg",
        "sales_detail",
        "sales_enriched",
        "sales_off_list_price",
        "stream_daily_revenue",
        "stream_store_traffic_and_sales",
        "traffic_conversion",
        "traffic_enriched",
        "traffic_sales_reconciliation",
        "traffic_snapshot",
    ],
)
def test_results_match_sql_with_broadcast_disabled(spark, messy, configure, name):
    configure(NO_BROADCAST)
    assert_matches_sql(getattr(tillhouse, name)(spark, messy), messy, name)
