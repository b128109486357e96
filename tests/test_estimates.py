"""Compare sketch-based approximate aggregations with exact results."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

import tillhouse
from tests.compare import query_duckdb, assert_same_rows, collect_rows
from tests.tables import make_sale, write_tables_with_defaults


@pytest.fixture(params=["sample", "messy", "empty"])
def source(request):
    return request.getfixturevalue(request.param)


def assert_close_to_exact_buyers(spark, source) -> None:
    _, exact_rows = query_duckdb(
        source,
        """SELECT store_key, date_trunc('month', full_date)::date AS period, count(*), count(DISTINCT customer_key)
           FROM fact_sales JOIN dim_date USING (date_key) JOIN dim_store USING (store_key)
           GROUP BY store_key, ROLLUP (period)""",
    )
    estimates = {
        row[:3]: row[3]
        for row in collect_rows(tillhouse.approx_unique_customers(spark, source))
    }
    assert estimates.keys() == {row[:3] for row in exact_rows}
    assert all(abs(estimates[row[:3]] - row[3]) <= 0.04 * row[3] for row in exact_rows)


def test_approx_unique_customers_within_tolerance(spark, source):
    assert_close_to_exact_buyers(spark, source)


def test_approx_unique_customers_within_tolerance_at_high_cardinality(spark, tmp_path):
    sales = [
        make_sale(on=n % 91, customer_key=n % 70_001 * 2**33) for n in range(150_000)
    ] + [make_sale(on=200)]
    assert_close_to_exact_buyers(
        spark, write_tables_with_defaults(tmp_path, fact_sales=sales)
    )


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, source):
    _, groups = query_duckdb(
        source,
        """SELECT channel, category, list_sort(list(round(qty * sale.unit_price * (1 - discount_pct), 2)))
           FROM fact_sales AS sale
           JOIN dim_date USING (date_key) JOIN dim_store USING (store_key) JOIN dim_product USING (product_key)
           WHERE discount_pct IS NOT NULL GROUP BY ALL""",
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(tillhouse.approx_revenue_percentiles(spark, source))
    }
    assert len(actual) == len(groups)
    for channel, category, values in groups:
        count, *estimates = actual[channel, category]
        assert count == len(values)
        for quantile, estimate in zip([0.25, 0.5, 0.9, 0.99], estimates, strict=True):
            assert estimate in values
            assert bisect_left(values, estimate) / count <= quantile + 0.002
            assert bisect_right(values, estimate) / count >= quantile - 0.002


def test_approx_percentiles_preserve_precision_for_large_amounts(spark, tmp_path):
    sales = [make_sale("98765432.19", qty="12345678.91"), make_sale(5, product_key=2)]
    warehouse_dir = write_tables_with_defaults(
        tmp_path,
        fact_sales=sales,
        dim_product=[{"category": "Ships"}, {"category": "Toys"}],
    )
    expected = [
        ("Online", "Ships", 1, *[Decimal("1219326313225118.11")] * 4),
        ("Online", "Toys", 1, 5, 5, 5, 5),
    ]
    assert_same_rows(
        tillhouse.approx_revenue_percentiles(spark, warehouse_dir), expected
    )


@pytest.mark.parametrize("one_in", [5000, 40])
def test_approx_frequent_store_products_match_exact_counts(spark, source, one_in):
    _, exact_rows = query_duckdb(
        source,
        f"""SELECT store_key, product_key, count(*) AS n, (SELECT count(*) FROM fact_sales) AS total
            FROM fact_sales GROUP BY store_key, product_key HAVING n * {one_in} >= (SELECT count(*) FROM fact_sales)""",
    )
    assert_same_rows(
        tillhouse.approx_frequent_store_products(spark, source, one_in), exact_rows
    )
