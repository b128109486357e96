"""Tests for parsing the point-of-sale feed, using synthetic valid and invalid lines."""

from decimal import Decimal

import pytest

from tests.compare import collect_rows
from tests.tables import write_tables
from tillhouse.sources.sales_feed import parse_valid_sales, get_rejected_messages
from tillhouse.sources.warehouse import Warehouse

ACCEPTED_LINES = {
    "1|2|3|4|5|A|6|7.5|0.25": (1, 2, 3, 4, 5, "A", 6, Decimal("7.5"), Decimal("0.25")),
    "1||3|4|||6|7": (1, None, 3, 4, None, None, 6, 7, 0),
    "1||3|4|||6|7| ": (1, None, 3, 4, None, None, 6, 7, None),
    " 001 | | 3|4 || A\nB\t |-0|7|-999.99": (
        1,
        None,
        3,
        4,
        None,
        "A\nB\t",
        0,
        7,
        Decimal("-999.99"),
    ),
    f"{'9' * 18}||3|4|||-99999999.99|7": (
        10**18 - 1,
        None,
        3,
        4,
        None,
        None,
        Decimal("-99999999.99"),
        7,
        0,
    ),
}
REJECTED_LINES = {
    None: ("field_count", None),
    "": ("field_count", None),
    "x||3|4|||6": ("field_count", None),
    "1||3|4|||6|7|0|": ("field_count", None),
    " |x|3|4|||6|7": ("missing", "date_key"),
    "1|x||4|||6|7": ("malformed", "customer_key"),
    "1||-3|4|||6|7": ("malformed", "product_key"),
    f"1||3|{'1' * 19}|||6|7": ("malformed", "store_key"),
    "1||3|4|٥||6|7": ("malformed", "promo_key"),
    "1||3|4|||123456789|7": ("malformed", "qty"),
    "1||3|4|||\N{NO-BREAK SPACE}6|7": ("malformed", "qty"),
    "1||3|4|||6|": ("missing", "unit_price"),
    "1||3|4|||6|7\n": ("malformed", "unit_price"),
    "1||3|4|||6|7.125": ("malformed", "unit_price"),
    "1||3|4|||6|7|1000": ("malformed", "discount_pct"),
    "1||3|4|||6|7|\n": ("malformed", "discount_pct"),
}


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory):
    messages = [{"line": line} for line in [*ACCEPTED_LINES, *REJECTED_LINES]]
    return Warehouse(
        spark, write_tables(tmp_path_factory.mktemp("feed"), sales_feed=messages)
    ).sales_feed


def test_valid_lines_are_parsed_into_typed_columns(feed):
    assert [row[2:] for row in sorted(collect_rows(parse_valid_sales(feed)))] == list(
        ACCEPTED_LINES.values()
    )


def test_invalid_lines_report_first_validation_error(feed):
    assert {
        line: (reason, column)
        for *_, line, reason, column in collect_rows(get_rejected_messages(feed))
    } == REJECTED_LINES
