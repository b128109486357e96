"""Tests for storage locations, row counts and table write operations."""

import itertools
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

import tillhouse
from tests.compare import assert_same_rows, collect_rows
from tillhouse.sources.catalog import count_catalog_rows
from tillhouse.sources.files import SharedPath
from tillhouse.sources.logged_table import LoggedTable
from tillhouse.sources.storage import (
    CHECKPOINT_DIR,
    materialize,
    new_shared_path,
    count_stored_rows,
)
from tillhouse.sources.stored_table import StoredTable


@pytest.fixture
def numbers(spark):
    return lambda keys, value: spark.range(
        keys.start, keys.stop, keys.step, 4
    ).selectExpr("id", f"{value} AS value")


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda partitioning="id % 4": StoredTable(
        spark, tmp_path, "t", "id bigint, value int", ["id"], partitioning
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    [file] = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert Path(urlparse(file).path).is_relative_to(spark.conf.get(CHECKPOINT_DIR))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match=CHECKPOINT_DIR):
        new_shared_path(cluster_session)


@pytest.mark.parametrize(
    "name",
    ["rebuild_warehouse", "build_demo_warehouse", "build_dim_date", "upsert_customers"],
)
def test_job_rejects_output_path_equal_to_input(spark, messy, name):
    with pytest.raises(ValueError, match="its own input"):
        getattr(tillhouse, name)(spark, messy, f"file:{messy}/")


def test_row_counts_use_parquet_footers_and_include_nulls_and_duplicates(
    spark, numbers, tmp_path, monkeypatch, capsys
):
    unpartitioned_path, partitioned_path, empty_path = paths = [
        str(tmp_path / name) for name in ("plain", "by value", "empty")
    ]
    numbers(range(12), 0).selectExpr("nullif(id % 2, 0) AS id").write.parquet(
        unpartitioned_path
    )
    numbers(range(7), "nullif(id % 3, 0)").write.parquet(
        partitioned_path, partitionBy="value"
    )
    numbers(range(0), 0).write.parquet(empty_path)
    original_conf = spark.conf.getAll
    original_collect = DataFrame.collect
    monkeypatch.setattr(
        DataFrame, "collect", lambda df: df.explain("formatted") or original_collect(df)
    )
    assert count_stored_rows(spark, paths) == [12, 7, 0]
    assert capsys.readouterr().out.count("PushedAggregation: [COUNT(*)]") == 3
    assert (
        spark.conf.getAll
        == SparkSession.getActiveSession().conf.getAll
        == original_conf
    )


@pytest.mark.parametrize("layout", ["parquet", "parquet PARTITIONED BY (value)", "orc"])
def test_catalog_row_count_handles_different_layouts_and_special_characters_in_path(
    spark, numbers, tmp_path, layout
):
    table_dir = tmp_path / "50% off"
    table_dir.mkdir()
    spark.sql("DROP TABLE IF EXISTS counted")
    spark.sql(
        f"CREATE TABLE counted (id bigint, value int) USING {layout} LOCATION '{table_dir}'"
    )
    assert count_catalog_rows(spark, "counted") == 0
    numbers(range(9), "int(id % 2)").write.insertInto("counted")
    assert count_catalog_rows(spark, "counted") == 9


def test_upsert_rewrites_only_affected_partitions(reopen, numbers):
    reopen().upsert(numbers(range(8), 0))
    files_before = set(reopen().read().inputFiles())
    assert reopen().upsert(numbers(range(5, 10, 4), 1)) == [1]
    assert dict(collect_rows(reopen().read())) == {
        **dict.fromkeys(range(8), 0),
        5: 1,
        9: 1,
    }
    assert {
        Path(file).parent.name
        for file in files_before ^ set(reopen().read().inputFiles())
    } == {"part=1"}


def test_replace_partitions_clears_partitions_without_new_rows(reopen, numbers):
    reopen().create(numbers(range(4), 0))
    reopen().replace_partitions(numbers(range(1), 1), [0, 1])
    reopen().replace_partitions(numbers(range(0), 1), [2])
    assert sorted(collect_rows(reopen().read())) == [(0, 1), (3, 0)]


def test_reopened_table_preserves_original_partitioning(reopen, numbers):
    reopen("id % 4").create(numbers(range(12), 0))
    reopen("id % 5").upsert(numbers(range(4, 5), 1))
    assert sorted(collect_rows(reopen().read())) == [
        (key, int(key == 4)) for key in range(12)
    ]


@pytest.mark.parametrize("theirs", [None, "value"])
def test_upsert_preserves_layout_of_externally_written_table(
    spark, reopen, numbers, tmp_path, theirs
):
    numbers(range(4), "int(id % 2)").write.parquet(
        str(tmp_path / "t.parquet"), partitionBy=theirs
    )
    reopen().upsert(numbers(range(3, 6), "id % 2"))
    assert sorted(collect_rows(spark.read.parquet(str(tmp_path / "t.parquet")))) == [
        (key, key % 2) for key in range(6)
    ]
    assert len(list(tmp_path.glob("t.parquet/*=*"))) == (2 if theirs else 0)


def test_rejects_table_with_unknown_partition_column(reopen, numbers, tmp_path):
    numbers(range(4), 0).selectExpr("*", "'eu' AS zone").write.parquet(
        str(tmp_path / "t.parquet"), partitionBy="zone"
    )
    with pytest.raises(ValueError, match="another layout"):
        reopen()


@pytest.mark.parametrize("stopped_write", [1, 2])
def test_compaction_recovers_from_interruption_and_skips_compact_partitions(
    reopen, numbers, tmp_path, writes, stopped_write
):
    reopen().create(numbers(range(2), 0))
    for key in (4, 8):
        reopen().append_new(numbers(range(key, key + 1), 0))
    compact_partition_files = set(tmp_path.glob("t.parquet/part=1/*.parquet"))
    writes.stop_in(
        stopped_write,
        tmp_path,
        lambda: reopen().merge_small_files([0, 1, 2], most_files=2),
    )
    reopen().merge_small_files([0, 1, 2], most_files=2)
    assert sorted(collect_rows(reopen().read())) == [(0, 0), (1, 0), (4, 0), (8, 0)]
    assert len(list(tmp_path.glob("t.parquet/part=0/*.parquet"))) == 1
    assert set(tmp_path.glob("t.parquet/part=1/*.parquet")) == compact_partition_files


def test_interrupted_create_leaves_no_table(reopen, numbers, tmp_path, writes):
    writes.stop_in(1, tmp_path, lambda: reopen().create(numbers(range(8), 0)))
    assert not reopen().exists()
    assert reopen().read().isEmpty()


@pytest.mark.parametrize("write, changed", [(1, 0), (2, 0), (3, 1)])
def test_interrupted_upsert_is_atomic(
    reopen, numbers, tmp_path, writes, write, changed
):
    reopen().create(numbers(range(16), 0))
    writes.stop_in(write, tmp_path, lambda: reopen().upsert(numbers(range(4), 1)))
    assert sorted(collect_rows(reopen().read())) == [
        (key, changed if key < 4 else 0) for key in range(16)
    ]


@pytest.mark.parametrize("write, size", [(1, 4), (2, 16)])
def test_interrupted_append_is_atomic(reopen, numbers, tmp_path, writes, write, size):
    reopen("").create(numbers(range(4), 0))
    writes.stop_in(
        write, tmp_path, lambda: reopen("").append_all_or_none(numbers(range(4, 16), 0))
    )
    assert sorted(collect_rows(reopen("").read())) == [(key, 0) for key in range(size)]


@pytest.mark.parametrize("note, changed", [(1, 0), (2, 1)])
def test_upsert_recovers_from_truncated_metadata_write(
    reopen, numbers, monkeypatch, note, changed
):
    reopen().create(numbers(range(16), 0))
    original_write = SharedPath._write_aside
    write_counter = itertools.count(1)

    def truncate_nth_write(path: SharedPath, text: str) -> None:
        if next(write_counter) == note:
            original_write(path, text[:9])
            raise RuntimeError("stopped on purpose")
        original_write(path, text)

    monkeypatch.setattr(SharedPath, "_write_aside", truncate_nth_write)
    with pytest.raises(RuntimeError, match="on purpose"):
        reopen().upsert(numbers(range(4), 1))
    assert sorted(collect_rows(reopen().read())) == [
        (key, changed if key < 4 else 0) for key in range(16)
    ]


def test_read_text_falls_back_to_staged_file_during_rename(spark, tmp_path):
    (tmp_path / "note.new").write_text("complete")
    assert SharedPath(spark, tmp_path / "note").read_text() == "complete"


@pytest.fixture
def logged(spark, tmp_path):
    return lambda **options: LoggedTable(
        spark, tmp_path, "t", "id bigint, value int", ["id"], **options
    )


def test_small_upsert_writes_only_changed_rows(logged, numbers, tmp_path):
    logged().upsert(numbers(range(20_000), 0))
    files_before = set(tmp_path.rglob("part-*.parquet"))
    logged().upsert(numbers(range(1000, 21_000, 1000), 1))
    files_after = set(tmp_path.rglob("part-*.parquet"))
    assert (
        files_before < files_after
        and sum(pq.read_metadata(file).num_rows for file in files_after - files_before)
        == 20
    )
    logged().upsert(numbers(range(1000, 1001), 2))
    upserted_values = {**dict.fromkeys(range(1000, 21_000, 1000), 1), 1000: 2}
    assert sorted(collect_rows(logged().read())) == [
        (key, upserted_values.get(key, 0)) for key in range(20_001)
    ]


def test_upsert_scans_table_once_with_null_and_duplicate_keys(
    spark, logged, tmp_path, scans
):
    def make_df(values: str):
        return spark.sql(
            f"SELECT bigint(id), value FROM VALUES {values} AS given(id, value)"
        )

    make_df("(1, 0), (1, 0), (2, 0), (2, 0), (NULL, 0)").write.parquet(
        str(tmp_path / "t.parquet")
    )
    logged().upsert(make_df("(1, NULL), (NULL, 1), (3, 1), (3, 1)"))
    assert scans.take()["t"] == 1
    assert_same_rows(
        logged().read(), [(1, None), (2, 0), (2, 0), (None, 1), (3, 1), (3, 1)]
    )


def test_batches_are_compacted_at_half_the_table_size(spark, logged, numbers, tmp_path):
    def count_updated_base_rows() -> int:
        return (
            spark.read.parquet(str(tmp_path / "t.parquet")).filter("value = 1").count()
        )

    logged().upsert(numbers(range(20_000), 0))
    logged().upsert(numbers(range(6_000), 1))
    assert count_updated_base_rows() == 0
    logged().upsert(numbers(range(6_000, 14_000), 1))
    assert count_updated_base_rows() == 14_000


@pytest.mark.parametrize("write", [1, 2, 3])
def test_interrupted_batch_is_applied_exactly_once_on_retry(
    logged, numbers, tmp_path, writes, write
):
    def open_totals_table() -> LoggedTable:
        return logged(
            combine=lambda versions_df, key_columns: versions_df.groupBy(
                *key_columns
            ).agg(F.sum("value").alias("value"))
        )

    open_totals_table().upsert(numbers(range(5_000), 1), batch_id=0)
    writes.stop_in(
        write,
        tmp_path,
        lambda: open_totals_table().upsert(numbers(range(5_000), 2), batch_id=1),
    )
    for _ in range(2):
        open_totals_table().upsert(numbers(range(5_000), 2), batch_id=1)
    assert sorted(collect_rows(open_totals_table().read())) == [
        (key, 3) for key in range(5_000)
    ]
