"""Tests for each report on a small dataset, with a hand-computed expected schema and rows."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date
from decimal import Decimal

import pytest

import tillhouse
from tests.compare import assert_same_rows, collect_rows
from tests.tables import (
    make_date_rows,
    day,
    day_key,
    append_rows,
    make_sale,
    write_tables_with_defaults,
)

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
GROSS, NET = "decimal(31,4)", "decimal(35,2)"
COUNTERS_SCHEMA = "sessions bigint, page_views bigint, add_to_carts bigint, checkouts bigint, orders bigint"
TWO_STORES = [
    {"store_name": "Web", "channel": "Online"},
    {"store_name": "Mall", "channel": "Retail"},
]
TWO_PRODUCTS = [
    {"product_name": "Spade", "category": "Garden"},
    {"product_name": "Kite", "category": None},
]


@dataclass
class Example:
    tables: dict[str, list[dict]]
    columns: str
    rows: list[tuple]
    ordered: bool = False


def make_traffic_row(*counters: int | None, on: int = 0, **overrides) -> dict:
    counter_columns = ("sessions", "page_views", "add_to_carts", "checkouts", "orders")
    return {
        "date_key": day_key(on),
        "store_key": 1,
        "product_key": 1,
        **dict(zip(counter_columns, counters)),
        **overrides,
    }


def make_change_record(on: int | None, **fields) -> dict:
    return {"effective_date": None if on is None else day(on), **fields}


def make_promotion(start_day: int, end_day: int | None, **fields) -> dict:
    return {
        "start_date": day(start_day),
        "end_date": None if end_day is None else day(end_day),
        **fields,
    }


# All names and addresses are synthetic.
EXAMPLES = {
    "customer_identity_groups": Example(
        {
            "dim_customer": [
                {"customer_id": "A", "email": "one@x.test"},
                {"customer_id": "A", "email": " ZOË@x.test "},
                {"customer_id": "B", "email": "zoë@x.test"},
                {"customer_id": "", "email": "no at sign"},
                {"customer_id": "", "email": "no at sign"},
            ],
            "fact_sales": [
                make_sale(10, customer_key=1, discount_pct=0.5),
                make_sale(4, customer_key=3),
                make_sale(1, customer_key=4),
            ],
        },
        f"customer_key bigint, group_key bigint, group_size bigint, group_revenue {GROSS}",
        [(1, 1, 3, 14), (2, 1, 3, 14), (3, 1, 3, 14), (4, 4, 1, 1), (5, 5, 1, 0)],
    ),
    "customer_rfm_scores": Example(
        {
            "fact_sales": [
                *(
                    make_sale(10, on=9, customer_key=1, order_id=order)
                    for order in ("a", "a", "A")
                ),
                make_sale(30, on=4, customer_key=2, order_id="b"),
                make_sale(5, on=0, customer_key=3),
                make_sale(99, on=20),
            ]
        },
        f"customer_key bigint, recency_days int, order_count bigint, total_revenue {GROSS}, "
        "r_score int, f_score int, m_score int",
        [(1, 0, 2, 30, 4, 4, 2), (2, 5, 1, 30, 2, 2, 2), (3, 9, 0, 5, 1, 1, 1)],
    ),
    "cohort_retention": Example(
        {
            "dim_customer": [{"segment": "SMB"}, {"segment": "SMB"}, {}],
            "fact_sales": [
                make_sale(on=day_offset, customer_key=key)
                for key, day_offset in [
                    (1, 0),
                    (1, 60),
                    (1, 61),
                    (2, 30),
                    (3, 31),
                    (9, 0),
                ]
            ],
        },
        "segment string, cohort_month date, month_offset int, active_customers bigint, cohort_size bigint, "
        "retention_rate double",
        [
            ("SMB", JANUARY, 0, 2, 2, 1.0),
            ("SMB", JANUARY, 2, 1, 2, 0.5),
            (None, FEBRUARY, 0, 1, 1, 1.0),
        ],
    ),
    "promotion_lift": Example(
        {
            "dim_promotion": [
                make_promotion(28, 29),
                make_promotion(27, 29),
                make_promotion(29, 30),
                make_promotion(29, 28),
            ],
            "fact_sales": [
                make_sale(280, on=0),
                make_sale(30, on=28, promo_key=1),
                make_sale(20, on=29),
            ],
        },
        f"promo_key bigint, window_days int, window_revenue {NET}, promoted_revenue {NET}, baseline_revenue double, "
        "incremental_revenue double, lift double",
        [(1, 2, 50, 30, 20.0, 30.0, 1.5)],
    ),
    "promotion_efficiency": Example(
        {
            "dim_promotion": [{"promo_type": "BOGO"}, {"promo_type": "None"}],
            "fact_sales": [
                *(
                    make_sale(40, promo_key=1, discount_pct=discount)
                    for discount in (0.5, 0, None)
                ),
                make_sale(35, promo_key=2),
            ],
        },
        f"promo_type string, sale_count bigint, gross_revenue {GROSS}, total_discount decimal(37,6), "
        "net_revenue decimal(37,6), avg_revenue double, discount_depth double, revenue_per_discount double, "
        "revenue_rank int, discount_rank int",
        [
            ("BOGO", 2, 80, 20, 60, 30.0, 0.25, 3.0, 2, 1),
            ("None", 1, 35, 0, 35, 35.0, 0.0, None, 1, 2),
        ],
    ),
    "sales_subtotals": Example(
        {
            "dim_product": TWO_PRODUCTS,
            "fact_sales": [
                make_sale(10, customer_key=1),
                make_sale(5, customer_key=1, product_key=2),
            ],
        },
        "year_num int, channel string, category string, all_years boolean, all_channels boolean, "
        f"all_categories boolean, sale_count bigint, net_revenue {NET}, unique_customers bigint",
        [
            (
                year,
                channel,
                category,
                year is None,
                channel is None,
                all_categories,
                sale_count,
                net_revenue,
                1,
            )
            for year in (2024, None)
            for channel in ("Online", None)
            for category, all_categories, sale_count, net_revenue in [
                ("Garden", False, 1, 10),
                (None, False, 1, 5),
                (None, True, 2, 15),
            ]
        ],
    ),
    "order_value_summary": Example(
        {
            "fact_sales": [
                *(
                    make_sale(price, order_id=order)
                    for price, order in [
                        (1, "a"),
                        (2, "b"),
                        (4, "c"),
                        (6, "d"),
                        (99, None),
                    ]
                ),
                make_sale(7, on=35, order_id="d"),
                make_sale(3, on=35, order_id="e", qty=-1),
            ]
        },
        "month_start date, order_count bigint, line_count bigint, avg_order_value double, median_order_value double, "
        f"max_order_value {GROSS}",
        [(JANUARY, 4, 5, 5.0, 3.0, 13), (FEBRUARY, 1, 1, -3.0, -3.0, -3)],
    ),
    "products_bought_together": Example(
        {
            "fact_sales": [
                *(
                    make_sale(order_id=order, product_key=key)
                    for order in "abc"
                    for key in (1, 2, 2)
                ),
                *(
                    make_sale(order_id=order, product_key=3, qty=qty)
                    for order, qty in zip("abc", (1, 1, -1))
                ),
                make_sale(order_id="d"),
                make_sale(order_id="e", product_key=3),
            ]
        },
        "product_a bigint, product_b bigint, pair_orders bigint, orders_a bigint, orders_b bigint, lift double",
        [(1, 2, 3, 4, 3, 1.25)],
    ),
    "revenue_by_segment_at_sale": Example(
        {
            "dim_customer": [{"customer_id": "A", "segment": "Enterprise"}],
            "customer_changes": [
                make_change_record(day_offset, customer_id="A", segment=segment)
                for day_offset, segment in [(5, "Consumer"), (5, "SMB"), (None, "?")]
            ],
            "fact_sales": [
                make_sale(1, on=4, customer_key=1),
                make_sale(2, on=5, customer_key=1),
                make_sale(4, on=5),
            ],
        },
        f"month_start date, segment_at_sale string, current_segment string, sale_count bigint, net_revenue {NET}",
        [
            (JANUARY, None, "Enterprise", 1, 1),
            (JANUARY, "SMB", "Enterprise", 1, 2),
            (JANUARY, None, None, 1, 4),
        ],
    ),
    "sales_off_list_price": Example(
        {
            "product_changes": [
                make_change_record(day_offset, product_id="P1", unit_price=price)
                for day_offset, price in [(2, 10), (4, 12), (6, None)]
            ],
            "fact_sales": [
                make_sale(9, on=1),
                make_sale(10, on=3),
                make_sale(10, on=4, qty=3),
                make_sale(11, on=2),
                make_sale(9, on=6),
            ],
        },
        "sales_id bigint, full_date date, product_id string, unit_price decimal(10,2), list_price decimal(10,2), "
        f"price_gap {GROSS}",
        [(3, day(4), "P1", 10, 12, -6), (4, day(2), "P1", 11, 10, 1)],
    ),
    "revenue_drop_drivers": Example(
        {
            "dim_store": TWO_STORES,
            "fact_sales": [
                make_sale(50, on=0),
                make_sale(20, on=3, store_key=2),
                make_sale(20, on=4),
                make_sale(on=5, discount_pct=None),
            ],
        },
        f"full_date date, prev_date date, channel string, category string, revenue {NET}, prev_revenue {NET}, "
        f"revenue_change {NET}",
        [
            (day(3), day(0), "Online", "Garden", 0, 50, -50),
            (day(3), day(0), "Retail", "Garden", 20, 0, 20),
        ],
    ),
    "customer_revenue_windows": Example(
        {
            "fact_sales": [
                make_sale(10, order_id="a"),
                make_sale(5, discount_pct=0.5),
                make_sale(3, customer_key=9, qty=2),
            ]
        },
        f"customer_key bigint, order_id string, revenue decimal(21,4), total_revenue_per_customer {GROSS}, "
        "avg_order_value_per_customer double",
        [(None, "a", 10, 15, 7.5), (None, None, 5, 15, 7.5), (9, None, 6, 6, 6.0)],
    ),
    "repeated_sales_audit": Example(
        {
            "fact_sales": [
                make_sale(qty=2, order_id=order)
                for order in ("a", "A", "a", None, None, "a")
            ]
        },
        "sales_id bigint, original_sales_id bigint, order_id string, copies bigint, revenue decimal(21,4)",
        [(3, 1, "a", 3, 20), (6, 1, "a", 3, 20)],
    ),
    "promotion_usage_audit": Example(
        {
            "dim_promotion": [
                make_promotion(5, None, promo_type="BOGO", discount_pct=0),
                make_promotion(9, 1),
                make_promotion(0, 1),
            ],
            "fact_sales": [
                make_sale(on=4, promo_key=1),
                make_sale(on=99, promo_key=1, discount_pct=None),
                make_sale(on=5, promo_key=2),
            ],
        },
        "promo_key bigint, promo_type string, sale_count bigint, early_count bigint, late_count bigint, "
        "mismatch_count bigint",
        [(1, "BOGO", 2, 1, 0, 1), (2, None, 1, 1, 1, 1), (3, None, 0, 0, 0, 0)],
    ),
    "unbooked_sales_audit": Example(
        {
            "fact_sales": [
                make_sale(),
                make_sale(8, date_key=0, product_key=5, discount_pct=0.25),
                make_sale(store_key=2, discount_pct=None),
            ],
        },
        "sales_id bigint, date_key bigint, store_key bigint, product_key bigint, unknown_date boolean, "
        "unknown_store boolean, unknown_product boolean, revenue decimal(25,2)",
        [
            (2, 0, 1, 5, True, False, True, 6),
            (3, day_key(0), 2, 1, False, True, False, None),
        ],
    ),
    "traffic_sales_reconciliation": Example(
        {
            "dim_store": TWO_STORES,
            "fact_web_traffic": [
                make_traffic_row(3, 0, 0, 0, 1),
                make_traffic_row(4),
                make_traffic_row(on=1),
                make_traffic_row(9, product_key=None),
            ],
            "fact_sales": [
                make_sale(10),
                make_sale(5),
                make_sale(7, on=2),
                make_sale(store_key=2),
            ],
        },
        "date_key bigint, store_key bigint, product_key bigint, sessions bigint, web_orders bigint, sale_count bigint, "
        f"gross_revenue {GROSS}, status string",
        [
            (day_key(0), 1, 1, 7, 1, 2, 15, "both"),
            (day_key(1), 1, 1, None, None, 0, 0, "traffic_only"),
            (day_key(2), 1, 1, None, None, 1, 7, "sales_only"),
        ],
    ),
    "traffic_conversion": Example(
        {
            "fact_web_traffic": [
                make_traffic_row(6, 20, 3, 1, 1),
                make_traffic_row(4, 10, 1, 2, 0, on=9),
                make_traffic_row(99, 99, 99, 99, None),
                *(
                    make_traffic_row(0, 1, 0, 0, 2, product_key=key)
                    for key in (None, 5)
                ),
            ]
        },
        f"month_start date, store_key bigint, category string, {COUNTERS_SCHEMA}, cart_rate double, checkout_rate double, "
        "conversion_rate double",
        [
            (JANUARY, 1, "Garden", 10, 30, 4, 3, 1, 0.4, 0.75, 0.1),
            (JANUARY, 1, None, 0, 2, 0, 0, 4, None, None, None),
        ],
    ),
    "traffic_snapshot": Example(
        {
            "fact_web_traffic": [
                *(make_traffic_row(n, on=1) for n in range(20)),
                make_traffic_row(50, product_key=None),
                make_traffic_row(60),
                make_traffic_row(store_key=9),
            ],
        },
        f"full_date date, store_name string, product_name string, {COUNTERS_SCHEMA}",
        [
            (day(0), "Web", "Spade", 60, None, None, None, None),
            (day(0), "Web", None, 50, None, None, None, None),
            *((day(1), "Web", "Spade", n, None, None, None, None) for n in range(18)),
        ],
        ordered=True,
    ),
    "unsold_catalog_share": Example(
        {
            "dim_product": [*[{"category": "Toys", "active": True}] * 4, {}],
            "fact_sales": [make_sale(qty=-1, date_key=0)],
            "fact_web_traffic": [
                make_traffic_row(1, views, product_key=key)
                for key, views in [(1, 5), (2, 5), (2, 5), (3, 0)]
            ],
        },
        "category string, active boolean, product_count bigint, unsold_count bigint, viewed_unsold_count bigint, "
        "unsold_share double",
        [("Toys", True, 4, 3, 1, 0.75), (None, None, 1, 1, 0, 1.0)],
    ),
    "sales_detail": Example(
        {
            "dim_customer": [
                {"first_name": "Ann ", "last_name": "Lee"},
                {"first_name": "Bo"},
            ],
            "fact_sales": [
                make_sale(5, customer_key=1, date_key=0, discount_pct=0.5),
                make_sale(customer_key=2, qty=-1),
                make_sale(),
            ],
        },
        "customer_name string, product_name string, store_name string, revenue decimal(21,4)",
        [("Ann  Lee", "Spade", "Web", 5), (None, "Spade", "Web", -10)],
    ),
    "store_sales_summary": Example(
        {
            "dim_store": [
                {"store_name": "Web"},
                {"store_name": "Web"},
                {},
                {"store_name": "Shut"},
            ],
            "fact_sales": [
                make_sale(1, customer_key=7),
                make_sale(2, store_key=2, customer_key=7),
                make_sale(9, store_key=3, product_key=5),
            ],
        },
        f"store_name string, total_sales {GROSS}, unique_customers bigint",
        [(None, 9, 0), ("Web", 3, 1)],
        ordered=True,
    ),
    "top_categories": Example(
        {
            "dim_product": [{"category": name} for name in (None, "b", "a", "c", "d")],
            "fact_sales": [
                *(make_sale(5, product_key=key) for key in (1, 2, 3, 4, 4)),
                make_sale(99, product_key=5, discount_pct=None),
            ],
        },
        f"category string, total_revenue {NET}",
        [("c", 10), ("a", 5), ("b", 5)],
        ordered=True,
    ),
    "top_store_product_pair": Example(
        {
            "dim_store": TWO_STORES,
            "dim_product": [*TWO_PRODUCTS, {"product_name": "Kite"}],
            "fact_sales": [
                make_sale(16, discount_pct=0.5),
                *(make_sale(4, store_key=2, product_key=key) for key in (2, 3)),
            ],
        },
        f"store_name string, product_name string, total_revenue {NET}",
        [("Mall", "Kite", 8)],
    ),
    "top_promo_type_by_discount": Example(
        {
            "dim_promotion": [{"promo_type": "BOGO"}, {"promo_type": "None"}],
            "fact_sales": [
                make_sale("0.99", promo_key=1, discount_pct=0.15, date_key=0),
                make_sale(50, promo_key=2, discount_pct=None),
                make_sale(50, discount_pct=1),
            ],
        },
        "promo_type string, total_discount decimal(37,6)",
        [("BOGO", Decimal("0.1485"))],
    ),
    "sales_by_day_channel_category": Example(
        {
            "dim_store": TWO_STORES,
            "dim_product": TWO_PRODUCTS,
            "fact_sales": [
                make_sale(3, store_key=2),
                make_sale(2, product_key=2),
                make_sale(1),
                *(make_sale(1, on=n) for n in range(30)),
            ],
        },
        f"full_date date, channel string, category string, sales {NET}",
        [
            (day(0), "Online", "Garden", 2),
            (day(0), "Online", None, 2),
            (day(0), "Retail", "Garden", 3),
            *((day(n), "Online", "Garden", 1) for n in range(1, 18)),
        ],
        ordered=True,
    ),
    "category_price_summary": Example(
        {
            "dim_product": [
                *(
                    {"category": "Toys", "unit_price": price}
                    for price in (3, -1, 0, None)
                ),
                {"category": "toys"},
            ],
        },
        "category string, subcategory string, avg_price double, product_count bigint",
        [("Toys", None, 2 / 3, 4), ("toys", None, None, 1)],
    ),
    "customer_email_domains": Example(
        {
            "dim_customer": [
                {"first_name": "Ann", "email": email}
                for email in ("a@X.test ", "a@b@c", "none", None)
            ]
        },
        "first_name string, last_name string, signup_date date, segment string, email_domain string",
        [("Ann", None, None, None, domain) for domain in ("X.test ", "b", "", None)],
    ),
    "calendar_preview": Example(
        {
            "dim_date": [
                *make_date_rows(range(30, -1, -1)),
                {"date_key": 7, "full_date": day(0), "year": 1999, "quarter": 4},
            ]
        },
        "date_key bigint, full_date date, year int, month int, day int, month_name string, quarter int",
        [
            (7, day(0), 1999, None, None, None, 4),
            *((day_key(n), day(n), 2024, 1, n + 1, None, None) for n in range(24)),
        ],
        ordered=True,
    ),
    "first_calendar_days": Example(
        {
            "dim_date": [
                *make_date_rows(range(30, -1, -1)),
                {"date_key": 7, "full_date": day(0), "month_name": "May"},
            ]
        },
        "date_key bigint, full_date date, month_name string, year int",
        [
            (7, day(0), "May", None),
            *((day_key(n), day(n), None, 2024) for n in range(9)),
        ],
        ordered=True,
    ),
    "assign_surrogate_keys": Example(
        {
            "fact_sales": [
                make_sale(sales_id=sales_id, date_key=key)
                for sales_id, key in [(50, 10), (9, 10), (70, 2), (8, 30)]
            ]
        },
        "sales_id bigint, date_key bigint, surrogate_key bigint",
        [(70, 2, 1), (9, 10, 2), (50, 10, 3), (8, 30, 4)],
    ),
    "build_dim_store": Example(
        {"dim_store": [{}] * 7},
        "store_key bigint, store_id string, store_name string, region string, city string, channel string",
        [
            (1, "S001", "Online CA 0", "Canada", "Calgary", "Online"),
            (2, "S002", "Store 1", "Prairies", "Edmonton", "Retail"),
            (3, "S003", "Store 2", "Ontario", "Toronto", "Retail"),
            (4, "S004", "Store 3", "BC", "Vancouver", "Retail"),
            (5, "S005", "Store 4", "Alberta", "Winnipeg", "Retail"),
            (6, "S006", "Online CA 5", "Canada", "Ottawa", "Online"),
            (7, "S007", "Store 6", "Prairies", "Calgary", "Retail"),
        ],
    ),
    "build_dim_promotion": Example(
        {"dim_promotion": [{}] * 6},
        "promo_key bigint, promo_id string, promo_type string, discount_pct decimal(5,2), start_date date, "
        "end_date date",
        [
            (1, "PR010", "Loyalty", Decimal("0.03"), day(0), day(10)),
            (2, "PR011", "Discount", Decimal("0.10"), day(1), day(11)),
            (3, "PR012", "Bundle", Decimal("0.15"), day(2), day(12)),
            (4, "PR013", "BOGO", Decimal("0.50"), day(3), day(5)),
            (5, "PR014", "None", 0, day(4), day(14)),
            (6, "PR015", "Loyalty", Decimal("0.03"), day(5), day(15)),
        ],
    ),
    "revenue_seasonality": Example(
        {
            "dim_product": TWO_PRODUCTS,
            "fact_sales": [
                make_sale(10, on=29),
                make_sale(20, on=31),
                make_sale(product_key=2, qty=-1),
            ],
        },
        f"category string, full_date date, revenue {NET}, weekday_index double, month_index double, "
        "adjusted_revenue double",
        [
            ("Garden", day(29), 10, 1.0, 0.5, 20.0),
            ("Garden", day(30), 0, 0.0, 0.5, None),
            ("Garden", day(31), 20, 2.0, 2.0, 5.0),
            (None, day(0), -10, None, None, None),
        ],
    ),
    "suspected_stockouts": Example(
        {
            "dim_product": [{}] * 3,
            "fact_sales": [
                *(make_sale(on=2 * n) for n in range(20)),
                *(
                    make_sale(4, on=2 * n, product_key=2, qty=-1 if 5 <= n < 15 else 1)
                    for n in range(20)
                ),
                *(make_sale(6, on=2 * n, product_key=3) for n in range(10)),
            ],
            "fact_web_traffic": [
                make_traffic_row(1, 7, on=n, product_key=2) for n in (9, 10, 11, 28, 29)
            ],
        },
        "product_key bigint, gap_start date, gap_end date, gap_days int, is_open boolean, missed_revenue double, "
        "page_views bigint",
        [
            (2, day(10), day(28), 10, False, 20.0, 21),
            (3, day(20), day(38), 10, True, 30.0, 0),
        ],
    ),
}


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    """Yield a mapping from each selected report's name to a future of its schema and rows.

    Reports run concurrently because a single report leaves most cores idle.
    """
    base_dir = tmp_path_factory.mktemp("examples")

    def run_report(name: str) -> tuple[str, list[tuple]]:
        result_df = getattr(tillhouse, name)(
            spark, write_tables_with_defaults(base_dir / name, **EXAMPLES[name].tables)
        )
        return ", ".join(map(" ".join, result_df.dtypes)), collect_rows(result_df)

    selected_reports = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.originalname == "test_example"
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(run_report, name) for name in selected_reports}


@pytest.mark.parametrize("name", EXAMPLES)
def test_example(outcomes, name):
    schema_ddl, rows = outcomes[name].result()
    assert schema_ddl == EXAMPLES[name].columns
    assert_same_rows(rows, EXAMPLES[name].rows)
    assert rows == EXAMPLES[name].rows or not EXAMPLES[name].ordered


def test_data_quality_checks_read_only_required_tables(spark, tmp_path):
    for table_name in ("dim_customer", "dim_product", "dim_store", "dim_promotion"):
        append_rows(tmp_path, table_name, [])
    append_rows(tmp_path, "fact_sales", [make_sale(discount_pct=2)])
    assert collect_rows(tillhouse.warehouse_data_tests(spark, tmp_path)) == [
        ("fact_sales", "discount_pct", "range", 1)
    ]
