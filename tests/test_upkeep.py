"""Tests for updating and repairing a warehouse registered in the catalog."""

from datetime import date, datetime
from functools import partial
from unittest.mock import Mock

import pytest

import tillhouse
from tests.compare import SQL_QUERIES, query_duckdb, assert_same_rows, collect_rows
from tests.tables import (
    make_date_rows,
    day,
    day_key,
    append_rows,
    make_sale,
    write_tables_with_defaults,
)
from tillhouse.operators.ranking import with_surrogate_key
from tillhouse.plans import repair
from tillhouse.session import run_concurrently

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


def feed(*lines: str) -> list[dict]:
    return [{"sent_at": datetime(2024, 3, 1), "line": line} for line in lines]


@pytest.fixture
def shop(tmp_path):
    """Write a dataset with orphan keys: customer 2 in an existing sale and product 2 in an incoming sale."""
    change_defaults = {"effective_date": day(1)}
    return write_tables_with_defaults(
        tmp_path / "shop",
        dim_customer=[{"customer_id": "C1", "segment": "SMB"}],
        fact_sales=[make_sale(10, customer_key=1), make_sale(20, customer_key=2)],
        sales_feed=feed(
            f"{day_key(40)}|1|1|1|||2|5", f"{day_key(40)}||2|1|||1|7", "cut off"
        ),
        customer_changes=[
            {"customer_id": customer_id, "segment": "Enterprise", **change_defaults}
            for customer_id in ("C1", "C9")
        ],
        product_changes=[
            {
                "product_id": product_id,
                "category": "Tools",
                "unit_price": 6,
                **change_defaults,
            }
            for product_id in ("P1", "P9")
        ],
    )


EXPECTED_UPDATED_ROWS = [
    (JANUARY, "Tools", "Enterprise", 1, 0, 10, 6),
    (JANUARY, "Tools", None, 1, 0, 20, 6),
    (FEBRUARY, "Tools", "Enterprise", 1, 1, 10, 12),
]


def assert_updated(spark, summary, namespace: str) -> None:
    def query_sorted_rows(query: str) -> list[tuple]:
        return sorted(collect_rows(spark.sql(query.format(namespace))))

    assert_same_rows(summary, EXPECTED_UPDATED_ROWS)
    assert query_sorted_rows(
        "SELECT customer_key, customer_id FROM {}.dim_customer"
    ) == [(1, "C1"), (3, "C9")]
    assert query_sorted_rows("SELECT product_key, product_id FROM {}.dim_product") == [
        (1, "P1"),
        (3, "P9"),
    ]
    assert query_sorted_rows("SELECT sales_id, unit_price FROM {}.fact_sales") == [
        (1, 10),
        (2, 20),
        (3, 5),
        (4, 7),
    ]


def test_standalone_feed_jobs_update_date_partitioned_warehouse(spark, shop, tmp_path):
    output_dir = tmp_path / "out"
    tillhouse.rebuild_warehouse(spark, shop, output_dir, "fed", partition_facts=True)
    assert spark.table("fed.v_sales_enriched").count() == 2
    for _ in range(2):
        tillhouse.load_sales_feed(spark, shop, output_dir)
        tillhouse.upsert_customers(spark, shop, output_dir)
        sales_df = spark.table("fed.v_sales_enriched").select(
            "sales_id", "full_date", "revenue"
        )
        assert sorted(collect_rows(sales_df)) == [
            (1, day(0), 10),
            (2, day(0), 20),
            (3, day(40), 10),
        ]
        customers_df = spark.table("fed.dim_customer").select("customer_id", "segment")
        assert sorted(collect_rows(customers_df)) == [
            ("C1", "Enterprise"),
            ("C9", "Enterprise"),
        ]
    assert (output_dir / "fact_sales.parquet" / f"date_key={day_key(40)}").is_dir()

    tillhouse.rebuild_warehouse(spark, shop, output_dir, "fed")
    assert tillhouse.load_sales_feed(spark, shop, output_dir).count() == 2


def test_update_is_idempotent_after_catalog_entries_are_dropped(spark, shop, tmp_path):
    run_update = partial(
        tillhouse.update_warehouse,
        spark,
        shop,
        tmp_path / "out",
        "live",
        partition_facts=True,
    )
    summary_df = run_update()
    assert_updated(spark, summary_df, "live")
    assert summary_df.schema.toDDL().replace(" NOT NULL", "").lower() == (
        "month_start date,category string,segment string,sale_count bigint,appended_count bigint,"
        "net_revenue decimal(35,2),list_value decimal(31,4)"
    )
    quarantine_df = spark.read.parquet(
        str(tmp_path / "out" / "sales_quarantine.parquet")
    )
    assert collect_rows(quarantine_df.select("line")) == [("cut off",)]
    spark.sql("DROP VIEW live.v_sales_enriched")
    spark.sql("DROP TABLE live.fact_web_traffic")
    assert_updated(spark, run_update(), "live")
    assert spark.table("live.v_sales_enriched").count() == 3


def test_customer_surrogate_keys_are_assigned_once_without_orphan_key_collisions(
    spark, tmp_path, monkeypatch
):
    changes = [
        {"customer_id": customer_id, "segment": "SMB", "effective_date": day(1)}
        for customer_id in ("C9", "C1", None, "C8")
    ]
    input_dir = write_tables_with_defaults(
        tmp_path / "roomy",
        dim_customer=[{"customer_id": "C1"}, {"customer_id": "C1"}, {}],
        fact_sales=[make_sale(customer_key=6), make_sale()],
        customer_changes=changes * 2,
    )
    surrogate_key_spy = Mock(wraps=with_surrogate_key)
    monkeypatch.setattr("tillhouse.plans.update.with_surrogate_key", surrogate_key_spy)
    tillhouse.update_warehouse(spark, input_dir, namespace="roomy")
    customer_rows = sorted(
        collect_rows(
            spark.table("roomy.dim_customer").select(
                "customer_key", "customer_id", "segment"
            )
        )
    )
    assert customer_rows == [
        (1, "C1", "SMB"),
        (2, "C1", "SMB"),
        (3, None, None),
        (4, "C8", "SMB"),
        (5, "C9", "SMB"),
    ]
    assert surrogate_key_spy.call_count == 1


def test_update_matches_reference_sql_on_messy_data(spark, messy):
    _, expected = query_duckdb(
        messy,
        f"""WITH sales AS (FROM fact_sales UNION ALL BY NAME ({SQL_QUERIES["accepted_feed_sales"]})),
            customers AS (FROM ({SQL_QUERIES["upsert_customers"]}) WHERE action <> 'inserted'),
            latest AS (SELECT DISTINCT ON (product_id) * FROM product_changes WHERE effective_date IS NOT NULL
                       ORDER BY effective_date DESC, change_id DESC),
            products AS (SELECT product_key, if(change_id IS NULL, old.category, latest.category) AS category,
                                if(change_id IS NULL, old.unit_price, latest.unit_price) AS list_price
                         FROM dim_product AS old LEFT JOIN latest USING (product_id))
            SELECT date_trunc('month', full_date)::date, category, segment, count(*), count(message_id),
                   sum(round(qty * unit_price * (1 - discount_pct), 2)), sum(qty * list_price)
            FROM sales JOIN dim_date USING (date_key) JOIN dim_store USING (store_key)
            JOIN products USING (product_key) LEFT JOIN customers USING (customer_key) GROUP BY ALL""",
    )
    assert_same_rows(tillhouse.update_warehouse(spark, messy), expected)


@pytest.fixture
def faulty_shop(tmp_path):
    duplicate_sale = make_sale(10, order_id="A", customer_key=7)
    undated_sale = make_sale(3, date_key=0, order_id="B", promo_key=9)
    return write_tables_with_defaults(
        tmp_path / "faulty",
        fact_sales=[
            duplicate_sale,
            make_sale(5, on=1),
            make_sale(5, on=1),
            undated_sale,
            undated_sale,
            duplicate_sale,
        ],
        fact_web_traffic=[
            {"date_key": 0, "store_key": 8},
            {"date_key": day_key(0), "store_key": 1, "product_key": 4},
        ],
    )


EXPECTED_REPAIRS = [
    ("dim_customer", 7, "placeholder", 1, 10),
    ("dim_product", 4, "placeholder", 0, 0),
    ("fact_sales", 4, "undated", 1, 3),
    ("fact_sales", 5, "repeat", 1, 3),
    ("fact_sales", 6, "repeat", 1, 10),
    ("fact_web_traffic", 1, "undated", 0, 0),
]


def assert_repaired(spark, actions, namespace: str) -> None:
    assert sorted(collect_rows(actions)) == EXPECTED_REPAIRS
    assert sorted(
        collect_rows(spark.table(f"{namespace}.fact_sales").select("sales_id"))
    ) == [(1,), (2,), (3,)]
    assert collect_rows(spark.table(f"{namespace}.dim_customer")) == [(7, *[None] * 6)]


def test_repair_rewrites_only_affected_partitions_and_is_idempotent(
    spark, faulty_shop, tmp_path
):
    output_dir = tmp_path / "out"
    tillhouse.rebuild_warehouse(
        spark, faulty_shop, output_dir, "mended", partition_facts=True
    )
    valid_partition_files = set(
        output_dir.glob(f"fact_sales.parquet/date_key={day_key(1)}/part-*")
    )
    assert_repaired(
        spark, tillhouse.repair_warehouse(spark, faulty_shop, output_dir), "mended"
    )
    files_after_repair = set(output_dir.rglob("part-*"))
    assert valid_partition_files and valid_partition_files < files_after_repair
    assert_repaired(
        spark, tillhouse.repair_warehouse(spark, faulty_shop, output_dir), "mended"
    )
    assert set(output_dir.rglob("part-*")) == files_after_repair


def test_repair_reuses_fact_table_scans(spark, faulty_shop, tmp_path, scans):
    tillhouse.rebuild_warehouse(spark, faulty_shop, tmp_path / "out", "thrifty")
    scans.take()
    actions_df = tillhouse.repair_warehouse(spark, faulty_shop, tmp_path / "out")
    scan_counts = scans.take()
    assert_repaired(spark, actions_df, "thrifty")
    assert (scan_counts["fact_sales"], scan_counts["fact_web_traffic"]) == (5, 3)


def test_initial_repair_does_not_scan_fact_tables_for_row_counts(
    spark, faulty_shop, configure, scans
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    actions_df = tillhouse.repair_warehouse(spark, faulty_shop, namespace="uncounted")
    scan_counts = scans.take()
    assert_repaired(spark, actions_df, "uncounted")
    # Each view adds three scans, one per dimension, to detect skewed join keys.
    assert (scan_counts["fact_sales"], scan_counts["fact_web_traffic"]) == (
        5 + 3,
        3 + 3,
    )


def test_repair_tracks_orphan_keys_per_dimension_and_ignores_null_keys(spark, tmp_path):
    sales = [
        make_sale(2, customer_key=5),
        make_sale(3, product_key=5, promo_key=5),
        make_sale(4, promo_key=5, sales_id=2),
    ]
    input_dir = write_tables_with_defaults(
        tmp_path / "same",
        fact_sales=sales,
        fact_web_traffic=[{"date_key": day_key(0), "store_key": 5}],
    )
    assert sorted(
        collect_rows(
            tillhouse.repair_warehouse(spark, input_dir, namespace="kept_apart")
        )
    ) == [
        ("dim_customer", 5, "placeholder", 1, 2),
        ("dim_product", 5, "placeholder", 1, 3),
        ("dim_promotion", 5, "placeholder", 2, 7),
        ("dim_store", 5, "placeholder", 0, 0),
    ]


def test_repair_handles_null_order_ids_and_duplicate_keys(spark, tmp_path):
    null_order_sale = make_sale(3, date_key=0)
    duplicate_sale = make_sale(4, order_id="A", customer_key=7)
    sales = [
        null_order_sale,
        null_order_sale,
        duplicate_sale,
        duplicate_sale,
        {**null_order_sale, "sales_id": 2},
        {**duplicate_sale, "sales_id": 3},
    ]
    input_dir = write_tables_with_defaults(
        tmp_path / "odd",
        dim_date=make_date_rows(range(2)) * 2,
        fact_sales=[*sales, {**duplicate_sale, "sales_id": 4}],
    )
    assert sorted(
        collect_rows(
            tillhouse.repair_warehouse(spark, input_dir, namespace="odd_repair")
        )
    ) == [
        ("dim_customer", 7, "placeholder", 2, 8),
        ("fact_sales", 1, "undated", 1, 3),
        ("fact_sales", 2, "undated", 1, 3),
        ("fact_sales", 4, "repeat", 1, 4),
    ]
    assert collect_rows(spark.table("odd_repair.fact_sales").select("sales_id")) == [
        (3,),
        (3,),
    ]


def test_repair_detects_orphan_key_from_concurrent_write(
    spark, faulty_shop, tmp_path, monkeypatch
):
    original_insert = repair._insert_placeholders

    def insert_with_concurrent_write(*args):
        inserted = original_insert(*args)
        late_arriving_df = spark.read.parquet(
            str(faulty_shop / "fact_web_traffic.parquet")
        )
        late_arriving_df.write.parquet(
            str(tmp_path / "out" / "fact_web_traffic.parquet"), mode="append"
        )
        return inserted

    monkeypatch.setattr(repair, "_insert_placeholders", insert_with_concurrent_write)
    with pytest.raises(RuntimeError, match="still use unknown keys"):
        tillhouse.repair_warehouse(spark, faulty_shop, tmp_path / "out", "raced")


def test_feed_does_not_reload_deleted_messages_or_reuse_deleted_keys(
    spark, faulty_shop, tmp_path
):
    def load_and_get_sales_ids(*lines: str) -> list[tuple]:
        append_rows(faulty_shop, "sales_feed", feed(*lines))
        return sorted(
            collect_rows(
                tillhouse.load_sales_feed(spark, faulty_shop, tmp_path / "out").select(
                    "sales_id"
                )
            )
        )

    line = f"{day_key(2)}||1|1||C|1|1"
    tillhouse.repair_warehouse(spark, faulty_shop, tmp_path / "out", "kept_up")
    assert load_and_get_sales_ids(line, line) == [(7,), (8,)]
    tillhouse.repair_warehouse(spark, faulty_shop, tmp_path / "out")
    assert load_and_get_sales_ids(f"{day_key(3)}||1|1||D|1|1") == [(7,), (9,)]


@pytest.mark.parametrize(
    "job, source, check",
    [
        (tillhouse.update_warehouse, "shop", assert_updated),
        (tillhouse.repair_warehouse, "faulty_shop", assert_repaired),
    ],
)
def test_repeatedly_interrupted_job_matches_uninterrupted_run(
    spark, request, tmp_path, writes, job, source, check
):
    input_dir = request.getfixturevalue(source)

    def run_with_interruptions(nth_write: int) -> None:
        output_dir = tmp_path / str(nth_write)
        namespace = f"{source}_{nth_write}"
        tillhouse.rebuild_warehouse(spark, input_dir, output_dir, namespace)
        interruptions = writes.stop_until_done(
            nth_write, output_dir, lambda: job(spark, input_dir, output_dir)
        )
        assert interruptions
        check(spark, job(spark, input_dir, output_dir), namespace)

    run_concurrently(spark, run_with_interruptions, [1, 2, 4])
