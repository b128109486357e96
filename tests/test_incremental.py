"""Tests that incremental loads, reruns and recovery from failures all produce the same result as one clean run."""

import itertools
import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import tillhouse
from tests.compare import (
    SQL_QUERIES,
    query_duckdb,
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
)
from tests.tables import (
    day,
    append_rows,
    make_sale,
    write_tables_with_defaults,
    write_tables,
)
from tillhouse.plans.dimension_changes import merge_price_changes
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import TriggerConfig

INCREMENTAL_SOURCES = {
    "load_sales_feed": ["sales_feed"],
    "quarantine_sales_feed": ["sales_feed"],
    "merge_product_price_history": ["product_changes"],
    "refresh_daily_sales_summary": ["fact_sales"],
    "upsert_customers": ["customer_changes"],
    "stream_customer_totals": ["fact_sales"],
    "stream_daily_revenue": ["fact_sales"],
    "stream_product_catalog": ["product_changes"],
    "stream_sales_ingest": ["sales_feed"],
    "stream_store_revenue_drops": ["fact_sales"],
    "stream_store_traffic_and_sales": ["fact_sales", "fact_web_traffic"],
}


def assert_output_complete(
    spark, name: str, result, source: Path, output: Path
) -> None:
    def read_output_table(table: str):
        return spark.read.parquet(str(output / f"{table}.parquet")).drop(
            "sent_at", "batch_id", "part"
        )

    if name == "load_sales_feed":
        _, existing_sales = query_duckdb(source, "FROM fact_sales")
        assert_matches_sql(result.drop("sales_id"), source, "accepted_feed_sales")
        assert_matches_sql(
            read_output_table("sales_quarantine"), source, "quarantine_sales_feed"
        )
        assert_same_rows(
            Warehouse(spark, output).sales,
            existing_sales + collect_rows(result.drop("message_id")),
        )
        assert_keys_continue_sequence(
            collect_rows(result.select("sales_id")), existing_sales
        )
    elif name == "upsert_customers":
        _, existing_keys = query_duckdb(source, "SELECT customer_key FROM dim_customer")
        _, expected = query_duckdb(source, SQL_QUERIES[name])
        actual = collect_rows(result)
        assert_same_rows(
            *(
                [(min(row[0], max(existing_keys)[0]), *row[1:-1]) for row in rows]
                for rows in (actual, expected)
            )
        )
        assert_keys_continue_sequence(
            [row for row in actual if row[:1] not in existing_keys], existing_keys
        )
    else:
        assert_matches_sql(result, source, name)
    if name == "stream_sales_ingest":
        assert_matches_sql(
            read_output_table("feed_sales"), source, "accepted_feed_sales"
        )
        assert_matches_sql(
            read_output_table("feed_quarantine"), source, "quarantine_sales_feed"
        )


def assert_keys_continue_sequence(
    new_rows: list[tuple], existing_rows: list[tuple]
) -> None:
    next_key = max(row[0] for row in existing_rows) + 1
    assert new_rows and sorted(row[0] for row in new_rows) == list(
        range(next_key, next_key + len(new_rows))
    )


def test_sales_feed_loads_into_source_warehouse(spark, tmp_path):
    lines = ["20240101||1|1|||2|5", "20240101||1|1|||2|5|"]
    data_dir = write_tables_with_defaults(
        tmp_path,
        sales_feed=[{"sent_at": datetime(2024, 1, 1), "line": line} for line in lines],
    )
    for _ in range(2):
        loaded_df = tillhouse.load_sales_feed(spark, data_dir, output_dir=data_dir)
    assert sorted(collect_rows(loaded_df.select("sales_id", "discount_pct"))) == [
        (1, 0),
        (2, None),
    ]
    assert collect_rows(tillhouse.sales_kpis(spark, data_dir)) == [(10, 4, 0.0)]


def test_running_stream_processes_new_files(spark, tmp_path):
    data_dir = write_tables_with_defaults(tmp_path / "shop", fact_sales=[make_sale(10)])

    def await_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 120
        while not list(tmp_path.glob(f"out/*.checkpoint/commits/{batch_id}")):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            tillhouse.stream_daily_revenue,
            spark,
            data_dir,
            tmp_path / "out",
            TriggerConfig(every="1 second"),
        )
        try:
            await_batch(0)
            append_rows(data_dir, "fact_sales", [make_sale(5)])
            await_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_rows(future.result()) == [(day(0), "Online", 2, 15, 15)]


def test_stream_processes_file_with_old_modification_time(spark, tmp_path):
    data_dir = write_tables_with_defaults(tmp_path / "shop", fact_sales=[make_sale(10)])
    tillhouse.stream_daily_revenue(spark, data_dir, tmp_path / "out")
    append_rows(data_dir, "fact_sales", [make_sale(5)])
    one_year_ago = time.time() - 365 * 86_400
    os.utime(
        data_dir / "fact_sales.parquet" / "1.parquet", (one_year_ago, one_year_ago)
    )
    assert collect_rows(
        tillhouse.stream_daily_revenue(spark, data_dir, tmp_path / "out")
    ) == [(day(0), "Online", 2, 15, 15)]


def test_late_sales_update_then_retract_store_alert(spark, tmp_path):
    data_dir = write_tables_with_defaults(
        tmp_path / "shop", fact_sales=[make_sale(100, on=0), make_sale(60, on=2)]
    )

    def append_and_get_alerts(*late_sales: dict) -> list[tuple]:
        append_rows(data_dir, "fact_sales", list(late_sales))
        return collect_rows(
            tillhouse.stream_store_revenue_drops(spark, data_dir, tmp_path / "out")
        )

    assert append_and_get_alerts() == [(1, day(2), 60, day(0), 100)]
    assert append_and_get_alerts(make_sale(120, on=1)) == [(1, day(2), 60, day(1), 120)]
    assert append_and_get_alerts(make_sale(60, on=2)) == []


def test_backdated_price_splits_scd2_version_and_correction_merges_it(spark, tmp_path):
    def merge_and_get_history(*changes: tuple) -> list[tuple]:
        rows = [
            {
                "change_id": change_id,
                "product_id": "P",
                "effective_date": day(day_offset),
                "unit_price": price,
            }
            for change_id, day_offset, price in changes
        ]
        warehouse = Warehouse(
            spark, write_tables(tmp_path / str(changes[0][0]), product_changes=rows)
        )
        merged_df = merge_price_changes(warehouse.product_changes, tmp_path / "out")
        return sorted(
            collect_rows(merged_df.select("valid_from", "valid_to", "unit_price"))
        )

    assert merge_and_get_history((1, 0, 10), (2, 20, 10)) == [(day(0), None, 10)]
    assert merge_and_get_history((3, 5, 7)) == [
        (day(0), day(5), 10),
        (day(5), day(20), 7),
        (day(20), None, 10),
    ]
    assert merge_and_get_history((4, 5, 10), (3, 5, 7)) == [(day(0), None, 10)]


def test_customer_upsert_is_idempotent(spark, messy, tmp_path):
    first_df = tillhouse.upsert_customers(spark, messy, tmp_path)
    assert {row.action for row in first_df.collect()} == {
        "inserted",
        "updated",
        "unchanged",
    }
    files_before = set(tmp_path.rglob("part-*.parquet"))
    second_df = tillhouse.upsert_customers(spark, messy, tmp_path)
    assert_same_rows(
        second_df, [(*row[:-1], "unchanged") for row in collect_rows(first_df)]
    )
    assert set(tmp_path.rglob("part-*.parquet")) == files_before


def test_summary_refresh_overwrites_only_affected_dates(spark, tmp_path):
    data_dir = write_tables_with_defaults(
        tmp_path / "shop",
        fact_sales=[make_sale(on=n, customer_key=1) for n in (0, 1, 40)],
    )
    tillhouse.refresh_daily_sales_summary(spark, data_dir, tmp_path, batches=1)
    append_rows(
        data_dir,
        "fact_sales",
        [make_sale(on=1, customer_key=1), make_sale(on=1, customer_key=2)],
    )
    tillhouse.refresh_daily_sales_summary(spark, data_dir, tmp_path, batches=5)
    summary_df = spark.read.parquet(str(tmp_path / "daily_sales_summary.parquet"))
    assert sorted(
        collect_rows(
            summary_df.select(
                "full_date", "sale_count", "unique_customers", "through_id"
            )
        )
    ) == [
        (day(0), 1, 1, 3),
        (day(1), 3, 2, 5),
        (day(40), 1, 1, 3),
    ]


def test_scheduled_runs_alert_each_drop_once_and_compare_across_runs(
    spark, tmp_path, writes
):
    data_dir = write_tables_with_defaults(
        tmp_path / "shop",
        fact_sales=[make_sale(price, on=n) for n, price in enumerate([9, 8, 5, 7, 6])],
    )

    def run_alert_job(end_day: int, run_number: int) -> list[tuple]:
        alerts_df = tillhouse.append_drop_alerts(
            spark, data_dir, tmp_path / "out", day(end_day), run_number
        )
        return sorted(
            collect_rows(alerts_df.select("full_date", "drop_amount", "run_number"))
        )

    assert run_alert_job(1, 1) == run_alert_job(1, 2) == [(day(1), 1, 1)]
    for write_number in (1, 2):
        writes.stop_in(write_number, tmp_path / "out", lambda: run_alert_job(4, 3))
    assert run_alert_job(4, 3) == [(day(1), 1, 1), (day(2), 3, 3), (day(4), 1, 3)]

    append_rows(
        data_dir, "fact_sales", [make_sale(4, on=3, qty=-1), make_sale(1, on=300)]
    )
    assert [alert for alert in run_alert_job(300, 4) if alert[2] == 4] == [
        (day(3), 2, 4),
        (day(300), 5, 4),
    ]


@pytest.mark.parametrize("later", [100, 364])
def test_late_arriving_sale_triggers_alert_regardless_of_delay(
    spark, tmp_path, writes, later
):
    sales = [
        make_sale(10, on=0),
        make_sale(20, on=1),
        make_sale(30, on=later),
        make_sale(5, on=later + 1),
    ]
    data_dir = write_tables_with_defaults(tmp_path / "shop", fact_sales=sales)
    output_dir = tmp_path / "out"

    def run_alert_job() -> list[tuple]:
        return sorted(
            collect_rows(
                tillhouse.append_drop_alerts(spark, data_dir, output_dir).select(
                    "full_date", "drop_amount"
                )
            )
        )

    assert run_alert_job() == [(day(later + 1), 25)]
    append_rows(data_dir, "fact_sales", [make_sale(50, on=0)])
    writes.stop_in(1 if later == 100 else 3, output_dir, run_alert_job)
    assert run_alert_job() == [(day(1), 40), (day(later + 1), 25)]


def test_late_arriving_product_triggers_alert(spark, tmp_path):
    data_dir = write_tables_with_defaults(
        tmp_path / "shop",
        fact_sales=[
            make_sale(10, on=0),
            make_sale(50, on=0, product_key=2),
            make_sale(20, on=1),
        ],
    )
    assert tillhouse.append_drop_alerts(spark, data_dir, tmp_path / "out").isEmpty()
    append_rows(data_dir, "dim_product", [{}])
    assert collect_rows(
        tillhouse.append_drop_alerts(spark, data_dir, tmp_path / "out")
    ) == [(day(1), 20, 60, 40, 1)]


def test_upsert_writes_only_changed_customers_and_reports_reflect_changes(
    spark, tmp_path
):
    customers = [{"customer_id": f"C{n}", "segment": "SMB"} for n in range(20_000)]
    changes = [
        {"customer_id": f"C{n}", "segment": "Enterprise", "effective_date": day(0)}
        for n in range(20)
    ]
    data_dir = write_tables_with_defaults(tmp_path / "shop", dim_customer=customers)
    output_dir = tmp_path / "out"
    tillhouse.upsert_customers(spark, data_dir, output_dir)
    files_before = set(output_dir.rglob("part-*.parquet"))
    append_rows(data_dir, "customer_changes", changes)
    tillhouse.upsert_customers(spark, data_dir, output_dir)
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in set(output_dir.rglob("part-*.parquet")) ^ files_before
        )
        == 20
    )
    assert collect_rows(tillhouse.customers_per_segment(spark, output_dir)) == [
        ("SMB", 19_980),
        ("Enterprise", 20),
    ]


def test_ingest_deduplication_reads_only_date_partitions_in_batch(spark, tmp_path):
    def make_message(message_id: int, sent_day: int) -> dict:
        return {
            "message_id": message_id,
            "sent_at": datetime(2025, 1, sent_day),
            "line": "20250101||1|1|||2|5",
        }

    data_dir = write_tables_with_defaults(
        tmp_path / "shop", sales_feed=[make_message(1, 1), make_message(2, 2)]
    )
    output_dir = tmp_path / "out"
    tillhouse.stream_sales_ingest(spark, data_dir, output_dir)
    # Add a corrupt file so that any read of the first day's partition fails.
    (output_dir / "feed_sales.parquet" / "part=20250101" / "broken.parquet").write_text(
        "not Parquet"
    )
    append_rows(data_dir, "sales_feed", [make_message(2, 2), make_message(3, 2)])
    hourly_df = tillhouse.stream_sales_ingest(spark, data_dir, output_dir)
    assert sorted(collect_rows(hourly_df)) == [
        (datetime(2025, 1, 1), 1, 0, 10),
        (datetime(2025, 1, 2), 2, 0, 20),
    ]


def test_ingest_compacts_small_files_in_date_partition(spark, tmp_path):
    message = {"sent_at": datetime(2025, 1, 1), "line": "20250101||1|1|||2|5"}
    data_dir = write_tables_with_defaults(tmp_path / "shop", sales_feed=[message])
    output_dir = tmp_path / "out"
    for _ in range(2):
        append_rows(data_dir, "sales_feed", [message])
    hourly_df = tillhouse.stream_sales_ingest(
        spark, data_dir, output_dir, TriggerConfig(files_per_batch=1), most_files=2
    )
    assert collect_rows(hourly_df) == [(datetime(2025, 1, 1), 3, 0, 30)]
    [file] = output_dir.glob("feed_sales.parquet/*/*.parquet")
    assert pq.read_metadata(file).num_rows == 3


@pytest.mark.parametrize("name", ["warehouse_data_tests", "customer_segment_history"])
def test_rebuild_overwrites_previous_output(spark, messy, empty, tmp_path, name):
    job = getattr(tillhouse, name)
    assert not job(spark, messy, tmp_path).isEmpty()
    assert job(spark, empty, tmp_path).isEmpty()
