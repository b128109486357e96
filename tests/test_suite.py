"""Tests that the analysis suite reuses shared aggregates and matches the standalone results."""

import pyarrow.parquet as pq
import pytest

import tillhouse
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.tables import make_sale, write_tables_with_defaults


@pytest.fixture
def busy_shop(tmp_path):
    """Write a dataset in which half of the sales have a null customer key and one sale is duplicated.

    Products 2 and 3 have only unbooked sales (unknown date or store), and product 5 has no sales.
    """
    regular_sales = [
        make_sale(n % 7, customer_key=n % 40 if n % 2 else None, order_id=f"O{n}")
        for n in range(4000)
    ]
    duplicate_sale = make_sale(8, sales_id=9000, customer_key=1, discount_pct=None)
    edge_case_sales = [
        make_sale(product_key=2, date_key=0),
        make_sale(product_key=3, store_key=9),
        make_sale(product_key=4, store_key=2),
    ]
    return write_tables_with_defaults(
        tmp_path / "shop",
        dim_store=[{"store_name": "Web", "channel": "Online"}, {}],
        dim_product=[
            {"product_name": name} for name in ("Spade", "Rake", "Hoe", "Saw", "Axe")
        ],
        fact_sales=[
            *regular_sales,
            *edge_case_sales,
            make_sale(None, product_key=None, customer_key=77),
            duplicate_sale,
            duplicate_sale,
        ],
    )


def test_shared_aggregates_reduce_sales_scans_without_changing_results(
    spark, busy_shop, tmp_path, scans
):
    def read_output(name: str):
        return spark.read.parquet(str(tmp_path / "out" / f"{name}.parquet"))

    tillhouse.run_analysis_suite(spark, busy_shop, tmp_path / "out")
    assert collect_rows(read_output("products_never_sold")) == [("Axe", None, None)]
    assert_matches_sql(
        read_output("product_rank_in_category"), busy_shop, "product_rank_in_category"
    )
    sales_scans = scans.take()["fact_sales"]
    standalone_df = tillhouse.customer_revenue_windows(spark, busy_shop)
    assert_same_rows(
        read_output("customer_revenue_windows"), collect_rows(standalone_df)
    )
    assert read_output("customer_revenue_windows").dtypes == standalone_df.dtypes
    assert 0 < sales_scans <= 8


def test_results_are_counted_without_scanning_rows(spark, busy_shop, tmp_path, scans):
    row_counts = dict(
        collect_rows(tillhouse.run_analysis_suite(spark, busy_shop, tmp_path / "out"))
    )
    assert not row_counts.keys() & scans.take().keys()
    assert row_counts == {
        name: pq.read_table(tmp_path / "out" / f"{name}.parquet").num_rows
        for name in row_counts
    }
    assert row_counts["customer_revenue_windows"] == 4006


def test_summary_includes_empty_results(spark, empty, tmp_path):
    row_counts = dict(
        collect_rows(tillhouse.run_analysis_suite(spark, empty, tmp_path))
    )
    assert len(row_counts) == 30
    assert {name: row_count for name, row_count in row_counts.items() if row_count} == {
        "sales_kpis": 1
    }
