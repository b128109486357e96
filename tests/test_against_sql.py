"""Compare every job that can be expressed in SQL with its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

import tillhouse
from tests.compare import SQL_QUERIES, query_duckdb, assert_matches_sql

JOBS = {
    name: getattr(tillhouse, name) for name in SQL_QUERIES if name in tillhouse.__all__
}
JOBS["active_promotions"] = tillhouse.active_promotions_on_demo_day

SORT_COLUMNS = {
    "active_products": ["category", "unit_price"],
    "calendar_preview": ["date_key"],
    "customers_per_segment": ["customer_count"],
    "daily_running_revenue": ["full_date"],
    "first_calendar_days": ["date_key"],
    "monthly_revenue_trend": ["year_num", "month_num"],
    "revenue_drop_days": ["full_date"],
    "sales_by_day_channel_category": ["full_date", "channel", "category"],
    "store_sales_summary": ["total_sales"],
    "top_categories": ["category"],
    "top_customers": ["first_name", "last_name"],
    "traffic_snapshot": [
        "full_date",
        "store_name",
        "product_name",
        "sessions",
        "page_views",
    ],
}


@pytest.fixture(scope="module", params=["sample", "messy", "empty"])
def comparisons(request, spark):
    """Run the selected jobs' comparisons on one warehouse concurrently, since a single job leaves most cores idle."""
    warehouse_dir = request.getfixturevalue(request.param)
    selected_jobs = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.originalname == "test_rows"
    }

    def compare(name: str) -> None:
        assert_matches_sql(JOBS[name](spark, warehouse_dir), warehouse_dir, name)

    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(compare, name) for name in JOBS if name in selected_jobs
        }


@pytest.mark.parametrize("name", JOBS)
def test_rows(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", JOBS)
def test_reference_query_returns_rows_on_sample_data(sample, name):
    _, rows = query_duckdb(sample, SQL_QUERIES[name])
    assert rows
