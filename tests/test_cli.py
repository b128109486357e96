import pytest

import tillhouse
from tests.compare import assert_matches_sql
from tillhouse.cli import main


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(tillhouse.__all__) <= set(capsys.readouterr().out.split())


def test_list_option_is_passed_to_job(spark, messy, capsys):
    main(["products_by_name", str(messy), "--patterns", "Mower", "Sprink%"])
    stdout = capsys.readouterr().out
    assert "Mower" in stdout and "Sprinkler" in stdout and "pade" not in stdout


@pytest.mark.parametrize(
    "name, options",
    [
        ("active_promotions", ["--as-of", "2024-01-15"]),
        ("stream_product_catalog", ["--files-per-batch", "1"]),
    ],
)
def test_save_option_writes_result_to_parquet(spark, sample, tmp_path, name, options):
    main([name, str(sample), *options, "--save", str(tmp_path / "result")])
    assert_matches_sql(spark.read.parquet(str(tmp_path / "result")), sample, name)


def test_demo_builds_without_source_and_is_readable_from_catalog(spark, capsys):
    main(
        [
            "build_demo_warehouse",
            "--rows",
            "12",
            "--namespace",
            "dozen",
            "--partition-facts",
            "--show",
            "0",
        ]
    )
    main(["table_row_counts", "catalog:dozen"])
    assert capsys.readouterr().out.count(" 12|") == 7
