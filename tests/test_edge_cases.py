"""Edge-case tests with hand-computed expected results."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import expr

import tillhouse
from tests.compare import assert_same_rows, collect_rows
from tests.tables import (
    make_date_rows,
    day,
    day_key,
    make_sale,
    write_tables_with_defaults,
)
from tillhouse.functions import measures
from tillhouse.functions.dates import hour_start
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a job on a warehouse with the given tables and collects the result."""
    return lambda job, **tables: collect_rows(
        job(spark, write_tables_with_defaults(tmp_path / job.__name__, **tables))
    )


def test_gross_net_and_discount_amounts(spark, tmp_path):
    sales_df = Warehouse(
        spark,
        write_tables_with_defaults(
            tmp_path, fact_sales=[make_sale("19.99", qty=3, discount_pct="0.15")]
        ),
    ).sales
    result_df = sales_df.select(
        measures.gross_amount(),
        measures.unrounded_net_amount(),
        measures.net_amount(),
        measures.discount_amount(),
    )
    assert tuple(result_df.first()) == tuple(
        map(Decimal, ["59.97", "50.9745", "50.97", "8.9955"])
    )


@pytest.mark.parametrize("qty, total", [(1, "0.06"), (-1, "-0.06")])
def test_each_sale_is_rounded_away_from_zero_before_summing(run, qty, total):
    sales = [make_sale("0.05", qty=qty, discount_pct="0.5")] * 2
    assert run(tillhouse.sales_kpis, fact_sales=sales) == [
        (Decimal(total), 2 * qty, 0.5)
    ]


def test_max_decimal_amounts_do_not_lose_precision(run):
    sales = [
        make_sale(
            "99999999.99", qty="99999999.99", discount_pct="-999.99", customer_key=1
        )
    ] * 3
    assert run(tillhouse.sales_kpis, fact_sales=sales)[0][0] == 3 * Decimal(
        "10009899997998020000.10"
    )
    [top_customer] = run(tillhouse.top_customers, fact_sales=sales, dim_customer=[{}])
    assert top_customer[2] == 3 * Decimal("9999999998000000.0001")


def test_sale_with_null_discount_has_quantity_but_null_revenue(run):
    assert run(tillhouse.sales_kpis, fact_sales=[make_sale(discount_pct=None)]) == [
        (None, 1, None)
    ]


@pytest.mark.parametrize("qty", [1, -1])
def test_average_sale_is_rounded_to_six_decimals_away_from_zero(run, qty):
    sales = [make_sale("0.01", qty=qty), make_sale(discount_pct=None)] + [
        make_sale(0)
    ] * 31
    differences = [
        difference
        for *_, difference in sorted(
            run(tillhouse.sale_diff_from_avg, fact_sales=sales)
        )
    ]
    assert differences[:3] == [
        qty * Decimal("0.009687"),
        None,
        qty * Decimal("-0.000313"),
    ]


def test_medium_revenue_band_bounds_are_inclusive(run):
    sales = [make_sale(price) for price in ("49.99", "50", "100", "100.01")] + [
        make_sale(500, discount_pct=None)
    ]
    labels = [label for *_, label in run(tillhouse.revenue_bands, fact_sales=sales)]
    assert labels == ["Low", "Medium", "Medium", "High", "Low"]


def test_average_customer_revenue_includes_anonymous_sales(run):
    customer_sales = [make_sale(10, customer_key=1), make_sale(30, customer_key=2)]
    customers = [{"first_name": "A"}, {"first_name": "B"}]
    assert (
        run(
            tillhouse.customers_above_avg_revenue,
            fact_sales=[*customer_sales, make_sale(80)],
            dim_customer=customers,
        )
        == []
    )


def test_price_marginally_above_average_is_included(run):
    products = [{"unit_price": "1.00"}] * 30_000 + [{"unit_price": "0.99"}]
    assert len(run(tillhouse.products_above_avg_price, dim_product=products)) == 30_000


def test_equal_averages_tie_without_floating_point_error(run):
    sales = [make_sale("0.10", promo_key=1)] * 3 + [make_sale("0.10", promo_key=2)]
    promotions = [{"promo_type": "Bundle"}, {"promo_type": "Loyalty"}]
    assert run(
        tillhouse.best_promo_type_by_avg_revenue,
        fact_sales=sales,
        dim_promotion=promotions,
    ) == [("Bundle", 0.1)]


def test_top_customers_groups_by_name(run):
    customers = [{"first_name": "A", "last_name": "B"}] * 2 + [{"first_name": "C"}]
    sales = [
        make_sale(10, customer_key=1),
        make_sale(10, customer_key=2),
        make_sale(15, customer_key=3),
        make_sale(99),
    ]
    assert run(tillhouse.top_customers, fact_sales=sales, dim_customer=customers) == [
        ("A", "B", 20),
        ("C", None, 15),
    ]


def test_tied_products_share_rank_and_null_revenue_ranks_last(run):
    sales = [
        make_sale(price, product_key=key)
        for key, price in enumerate([100, 100, -50], 1)
    ]
    sales.append(make_sale(product_key=4, discount_pct=None))
    products = [{"product_name": name} for name in "abcd"]
    ranked = run(
        tillhouse.product_rank_in_category, fact_sales=sales, dim_product=products
    )
    assert {name: rank for _, name, _, rank in ranked} == {
        "a": 1,
        "b": 1,
        "c": 3,
        "d": 4,
    }


def test_first_order_is_min_order_id_on_earliest_date(run):
    sales = [make_sale(order_id=order_id) for order_id in ("C", None, "B")] + [
        make_sale(on=1, order_id="A")
    ]
    assert run(tillhouse.first_order_per_customer, fact_sales=sales) == [
        (None, "B", day_key(0), 1)
    ]


def test_revenue_drop_compares_to_previous_day_with_sales(run):
    sales = [
        make_sale(100, on=0),
        make_sale(100, on=1),
        make_sale(90, on=4),
        make_sale(on=5, discount_pct=None),
        make_sale(1, on=6),
    ]
    assert run(tillhouse.revenue_drop_days, fact_sales=sales) == [(day(4), 90, 100)]


def test_duplicate_date_is_double_counted_in_monthly_revenue(run):
    dates = make_date_rows(range(2)) + [{**make_date_rows(range(1))[0], "date_key": 7}]
    sales = [make_sale(10, on=0), make_sale(1, on=1)]
    assert run(tillhouse.monthly_revenue_trend, fact_sales=sales, dim_date=dates) == [
        (2024, 1, 21)
    ]
    assert run(tillhouse.date_uniqueness_check, dim_date=dates) == [(3, 2)]


def test_active_promotions_uses_inclusive_bounds_and_defaults_to_today(spark, tmp_path):
    promotions = [
        {"promo_id": "past", "start_date": day(1), "end_date": day(3)},
        {"promo_id": "open", "start_date": day(9), "end_date": date.max},
    ]
    source = write_tables_with_defaults(tmp_path, dim_promotion=promotions)
    assert [
        tillhouse.active_promotions(spark, source, day(n)).count() for n in range(5)
    ] == [0, 1, 1, 1, 0]
    assert [
        row.promo_id for row in tillhouse.active_promotions(spark, source).collect()
    ] == ["open"]


def test_months_without_sales_are_zero_filled(run):
    trend = run(
        tillhouse.product_monthly_trend,
        fact_sales=[make_sale(5, on=0), make_sale(7, on=100)],
    )
    assert [(month.month, *amounts) for _, month, _, *amounts, _ in sorted(trend)] == [
        (1, 5, None, 5),
        (2, 0, 5, 5),
        (3, 0, 0, 5),
        (4, 7, 0, 12),
    ]


def test_revenue_shares_are_null_when_total_is_zero(run):
    sales = [make_sale(10, customer_key=1), make_sale(10, qty=-1, customer_key=2)]
    actual = run(tillhouse.customer_revenue_concentration, fact_sales=sales)
    assert_same_rows(actual, [(1, 10, 1, None, None), (2, -10, 2, None, None)])


def test_constraint_checks_detect_each_violation_type(run):
    sales = [
        make_sale(sales_id=1),
        make_sale(sales_id=1, qty=None),
        make_sale(sales_id=None, product_key=9),
        make_sale(sales_id=4),
    ]
    sales.append(make_sale(sales_id=5, store_key=None, product_key=9))
    traffic = [{"date_key": 3, "store_key": 1}]
    checks = run(
        tillhouse.constraint_violations, fact_sales=sales, fact_web_traffic=traffic
    )
    assert len(checks) == 26
    assert {check for check in checks if check[3]} == {
        ("fact_sales", "primary_key", "sales_id", 3),
        ("fact_sales", "not_null", "qty", 1),
        ("fact_sales", "not_null", "store_key", 1),
        ("fact_sales", "foreign_key", "product_key", 2),
        ("fact_web_traffic", "foreign_key", "date_key", 1),
    }


@pytest.mark.parametrize(
    "keys, shared",
    [([None], 1), ([0, 63, 64, -1, -64, -65, 2**62], 0), ([-1, -1, 63, 63, 5], 4)],
)
def test_primary_key_check_distinguishes_adjacent_fact_keys(run, keys, shared):
    checks = run(
        tillhouse.constraint_violations,
        fact_sales=[make_sale(sales_id=key) for key in keys],
    )
    assert ("fact_sales", "primary_key", "sales_id", shared) in checks


def test_hour_start_does_not_shift_timestamp_in_dst_gap(spark, configure):
    configure({"spark.sql.session.timeZone": "America/Toronto"})
    timestamp = expr("TIMESTAMP_NTZ '2025-03-09 02:30:00'")
    assert collect_rows(spark.range(1).select(hour_start(timestamp))) == [
        (datetime(2025, 3, 9, 2),)
    ]
