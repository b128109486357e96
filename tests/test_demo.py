"""Tests for the synthetic demo warehouse. Fixed values are checked exactly and random values by distribution."""

from collections import Counter
from datetime import date

import numpy as np
import pytest

import tillhouse
from tests.compare import query_duckdb, collect_rows
from tests.tables import day, make_sale, write_tables_with_defaults
from tillhouse.model import STAR_TABLES
from tillhouse.sources import synthetic
from tillhouse.sources.catalog import read_catalog_tables


@pytest.fixture(scope="module")
def demo(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("demo")
    tillhouse.build_demo_warehouse(
        spark, output_dir=output_dir, rows=7, namespace="hundred"
    )
    tillhouse.build_demo_warehouse(spark, output_dir=output_dir, namespace="hundred")
    return read_catalog_tables(spark, "hundred")


def assert_uniformly_distributed(values, low: int, high: int) -> None:
    counts = Counter(values)
    assert counts.keys() <= set(range(low, high + 1))
    num_bins = high - low + 1
    expected = counts.total() / num_bins
    chi_squared = sum(
        (counts[value] - expected) ** 2 / expected for value in range(low, high + 1)
    )
    assert chi_squared < num_bins + 5 * (2 * num_bins) ** 0.5
    assert expected < 15 or (counts[low] and counts[high])


def test_default_demo_has_100_valid_rows_per_table(spark, demo):
    assert dict(collect_rows(tillhouse.table_row_counts(spark, demo))) == {
        table.name.upper(): 100 for table in STAR_TABLES
    }
    assert (
        tillhouse.constraint_violations(spark, demo).filter("violations > 0").isEmpty()
    )
    assert tillhouse.warehouse_data_tests(spark, demo).isEmpty()
    assert dict(collect_rows(tillhouse.customers_per_segment(spark, demo))) == {
        "Consumer": 34,
        "SMB": 33,
        "Enterprise": 33,
    }
    assert [
        tillhouse.active_promotions(spark, demo, date(2024, 3, n)).count()
        for n in (10, 11)
    ] == [1, 0]


@pytest.mark.parametrize(
    "name, row_count",
    {
        "active_products": 80,
        "active_promotions_on_demo_day": 20,
        "customers_by_email": 0,
        "customers_never_purchased": 0,
        "daily_running_revenue": 100,
        "entity_directory": 200,
        "monthly_revenue_trend": 4,
        "products_by_name": 20,
        "products_never_sold": 0,
        "sales_enriched": 100,
        "stores_in_regions": 40,
        "traffic_enriched": 100,
    }.items(),
)
def test_report_row_counts_on_default_demo(spark, demo, name, row_count):
    assert getattr(tillhouse, name)(spark, demo).count() == row_count


def test_build_dim_customer(spark):
    rows = sorted(collect_rows(tillhouse.build_dim_customer(spark, rows=120_000)))
    segments = ["Consumer", "SMB", "Enterprise"]
    assert [row[:-1] for row in rows] == [
        (
            n + 1,
            f"C{1000 + n}",
            f"First_{n}",
            f"Last_{n}",
            f"user{n}@example.com",
            segments[n % 3],
        )
        for n in range(120_000)
    ]
    assert_uniformly_distributed([(day(0) - row[-1]).days for row in rows], 1, 180)


def test_build_dim_product(spark):
    rows = sorted(collect_rows(tillhouse.build_dim_product(spark, rows=10_000)))
    assert [row[:5] for row in rows[:5] + rows[-1:]] == [
        (1, "P200", "LED Strip Light 0", "Accessories", "Lighting"),
        (2, "P201", "Picture Frame Set 1", "Kitchen", "Decor"),
        (3, "P202", "Toaster Oven 2", "Home", "Appliances"),
        (4, "P203", "Blender 3", "Accessories", "Appliances"),
        (5, "P204", "Smart Lamp 4", "Kitchen", "Lighting"),
        (10_000, "P10199", "Smart Lamp 9999", "Accessories", "Lighting"),
    ]
    assert [row[6] for row in rows] == ([True] * 8 + [False] * 2) * 1000
    assert_uniformly_distributed([row[5] for row in rows], 15, 250)


@pytest.mark.parametrize("warehouse", ["sample", "messy"])
def test_build_fact_sales_assigns_dimension_keys_round_robin(spark, request, warehouse):
    source = request.getfixturevalue(warehouse)
    dates, customers, products, stores, promotions, [[row_count]] = (
        query_duckdb(source, f"SELECT {query_body} ORDER BY 1")[1]
        for query_body in (
            "date_key FROM dim_date",
            "customer_key FROM dim_customer",
            "product_key, unit_price FROM dim_product WHERE unit_price IS NOT NULL",
            "store_key FROM dim_store",
            "promo_key, discount_pct FROM dim_promotion",
            "count(*) FROM fact_sales",
        )
    )
    rows = sorted(collect_rows(tillhouse.build_fact_sales(spark, source)))
    assert len(rows) == row_count
    for n, row in enumerate(rows):
        dim_rows = [
            dimension[n % len(dimension)]
            for dimension in (dates, customers, products, stores, promotions)
        ]
        assert row == (
            n + 1,
            *(key for key, *_ in dim_rows),
            f"O-{1000 + n:05}",
            row[7],
            dim_rows[2][1],
            dim_rows[4][1],
        )
    assert_uniformly_distributed([row[7] for row in rows], 1, 5)


def test_traffic_counters_are_uniform_and_uncorrelated(spark, sample):
    rows = sorted(collect_rows(tillhouse.build_fact_web_traffic(spark, sample)))
    ids, *columns = zip(*rows)
    _, [[row_count]] = query_duckdb(sample, "SELECT count(*) FROM fact_web_traffic")
    assert ids == tuple(range(1, row_count + 1))
    for foreign_keys, table in zip(columns, ["dim_date", "dim_store", "dim_product"]):
        keys = [row[0] for row in query_duckdb(sample, f"FROM {table} ORDER BY 1")[1]]
        assert list(foreign_keys) == [keys[n % len(keys)] for n in range(len(ids))]
    for counter, bounds in zip(
        columns[3:],
        [(200, 5000), (500, 12000), (10, 400), (5, 200), (1, 150)],
        strict=True,
    ):
        assert_uniformly_distributed(counter, *bounds)
    assert np.abs(np.corrcoef(columns[3:]) - np.eye(5)).max() < 0.05


def test_random_values_depend_on_seed_not_row_count_or_partitioning(spark):
    baseline = collect_rows(synthetic.products(spark, 100))
    assert (
        sorted(
            collect_rows(
                synthetic.products(spark, 200_000).filter("product_key <= 100")
            )
        )
        == baseline
    )
    assert collect_rows(synthetic.products(spark, 100, seed=1)) != baseline


def test_demo_warehouse_matches_source_row_counts(spark, messy):
    row_counts = dict(collect_rows(tillhouse.table_row_counts(spark, messy)))
    expected = Counter(
        (
            day(n % row_counts["DIM_DATE"]),
            "Retail" if n % row_counts["DIM_STORE"] % 5 else "Online",
            ["Accessories", "Kitchen", "Home"][n % row_counts["DIM_PRODUCT"] % 3],
        )
        for n in range(row_counts["FACT_SALES"])
    )
    summary = collect_rows(tillhouse.build_demo_warehouse(spark, messy))
    assert {row[:3]: row[3] for row in summary} == expected
    assert all(7.5 * count <= revenue <= 1250 * count for *_, count, revenue in summary)


@pytest.mark.parametrize("name", ["build_demo_warehouse", "build_fact_sales"])
def test_empty_dimension_produces_no_sales(spark, tmp_path, name):
    assert getattr(tillhouse, name)(
        spark, write_tables_with_defaults(tmp_path, fact_sales=[make_sale()])
    ).isEmpty()
