"""Tests for the warehouse's catalog tables and views."""

from collections import Counter

import pytest
from pyspark.errors import AnalysisException

import tillhouse
from tests.compare import (
    query_duckdb,
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
)
from tests.tables import make_sale, write_tables_with_defaults
from tillhouse.model import FACT_SALES, STAR_TABLES
from tillhouse.sources.catalog import read_catalog_tables, create_warehouse, load_table
from tillhouse.sources.warehouse import scan_table


@pytest.mark.parametrize("partition_facts", [False, True])
def test_rebuild_preserves_source_rows_and_overwrites_existing_tables(
    spark, messy, tmp_path, partition_facts
):
    output_dir = tmp_path / "the shop's warehouse"
    previous_source = write_tables_with_defaults(
        tmp_path / "earlier", fact_sales=[make_sale(on=300)]
    )
    tillhouse.rebuild_warehouse(
        spark, previous_source, output_dir, "rebuilt", not partition_facts
    )
    counts_df = tillhouse.rebuild_warehouse(
        spark, messy, output_dir, "rebuilt", partition_facts
    )

    assert_matches_sql(counts_df, messy, "rebuild_warehouse")
    for table in STAR_TABLES:
        _, expected = query_duckdb(messy, f"FROM {table.name}")
        assert_same_rows(
            scan_table(spark, read_catalog_tables(spark, "rebuilt"), table), expected
        )
        assert_same_rows(scan_table(spark, output_dir, table), expected)
    assert_matches_sql(spark.table("rebuilt.v_sales_enriched"), messy, "sales_enriched")
    assert_matches_sql(
        spark.table("rebuilt.v_traffic_enriched"), messy, "traffic_enriched"
    )
    assert_matches_sql(
        tillhouse.sales_kpis(spark, read_catalog_tables(spark, "rebuilt")),
        messy,
        "sales_kpis",
    )


def test_sales_view_spreads_hot_key_across_partitions(spark, tmp_path, configure):
    sales = [
        make_sale(on=n % 366, product_key=1 if n % 2 else n % 500 + 2)
        for n in range(30_000)
    ]
    source = write_tables_with_defaults(
        tmp_path, fact_sales=sales, dim_product=[{}] * 400
    )
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    configure({"spark.sql.shuffle.partitions": "32"})
    tillhouse.rebuild_warehouse(spark, source, namespace="skewed")
    partition_sizes = Counter(
        collect_rows(
            spark.table("skewed.v_sales_enriched").selectExpr("spark_partition_id()")
        )
    )
    assert partition_sizes.total() == sum(row["product_key"] <= 400 for row in sales)
    assert max(partition_sizes.values()) < 0.2 * partition_sizes.total()


def test_rebuild_fails_on_missing_input_before_dropping_tables(spark, tmp_path):
    source = write_tables_with_defaults(tmp_path / "shop", fact_sales=[make_sale()])
    tillhouse.rebuild_warehouse(spark, source, tmp_path / "out", "kept")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        tillhouse.rebuild_warehouse(
            spark, tmp_path / "misspelt", tmp_path / "out", "kept"
        )
    assert spark.table("kept.fact_sales").count() == 1


def test_rebuild_rejects_target_namespace_as_source(spark, tmp_path):
    source = write_tables_with_defaults(tmp_path / "shop", fact_sales=[make_sale()])
    tillhouse.rebuild_warehouse(spark, source, tmp_path / "out", "own_source")
    with pytest.raises(ValueError, match="its own input"):
        tillhouse.rebuild_warehouse(
            spark,
            read_catalog_tables(spark, "own_source"),
            tmp_path / "out",
            "own_source",
        )
    assert spark.table("own_source.fact_sales").count() == 1


def test_not_null_violation_aborts_table_load(spark, tmp_path):
    source = write_tables_with_defaults(
        tmp_path, fact_sales=[make_sale(), make_sale(qty=None)]
    )
    with pytest.raises(Exception, match="fact_sales.qty may not be null"):
        tillhouse.rebuild_warehouse(spark, source, namespace="refused")
    assert spark.table("refused.fact_sales").isEmpty()


def test_omitted_columns_use_identity_default_or_null(spark, tmp_path):
    create_warehouse(spark, "loaded", tmp_path)
    input_df = spark.range(2).selectExpr(
        "'1.5' AS QTY", "id AS unit_price", "1 date_key", "1 product_key", "1 store_key"
    )
    load_table(input_df, FACT_SALES, "loaded")
    load_table(input_df.selectExpr("*", "NULL AS discount_pct"), FACT_SALES, "loaded")
    spark.sql("INSERT INTO loaded.fact_sales (sales_id, qty) VALUES (5, 2)")
    loaded_df = spark.table("loaded.fact_sales").select(
        "sales_id", "qty", "discount_pct", "order_id"
    )
    assert sorted(collect_rows(loaded_df)) == [
        (1, 1.5, 0, None),
        (2, 1.5, 0, None),
        (3, 1.5, None, None),
        (4, 1.5, None, None),
        (5, 2, 0, None),
    ]
    with pytest.raises(ValueError, match="no column colour"):
        load_table(input_df.selectExpr("*", "'red' AS colour"), FACT_SALES, "loaded")


def test_create_warehouse_rejects_invalid_namespace(spark, tmp_path):
    with pytest.raises(ValueError, match="plain namespace"):
        create_warehouse(spark, "shop LOCATION '/'", tmp_path)


@pytest.mark.parametrize("name", ["sales_enriched", "traffic_enriched"])
def test_enriched_views_are_queryable_from_sql(spark, empty, messy, name):
    getattr(tillhouse, name)(spark, empty)
    getattr(tillhouse, name)(spark, messy)
    assert_matches_sql(spark.sql(f"SELECT * FROM v_{name}"), messy, name)
