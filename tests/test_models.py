"""Tests for the ML models against simple baselines on holdout data and known effects in synthetic sales."""

import math
import random
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

import tillhouse
from tests.compare import query_duckdb, assert_same_rows, collect_rows
from tests.tables import make_date_rows, day, make_sale, write_tables_with_defaults

BOOKED_NET_SQL = """coalesce(sum(round(qty * sale.unit_price * (1 - discount_pct), 2)), 0) FROM fact_sales AS sale
    JOIN dim_date USING (date_key) JOIN dim_store USING (store_key) JOIN dim_product USING (product_key)"""
KNOWN_BUYERS_SQL = (
    "fact_sales JOIN dim_date USING (date_key) WHERE customer_key IS NOT NULL"
)


@pytest.fixture(params=["sf0.001", "sf0.01", "messy"])
def source(request, samples):
    return (
        request.getfixturevalue("messy")
        if request.param == "messy"
        else samples / request.param
    )


@pytest.mark.parametrize(
    "name",
    [
        "customer_value_clusters",
        "daily_revenue_forecast",
        "promotion_lift_attribution",
        "repeat_purchase_scores",
        "upcoming_repeat_purchase_scores",
        "upcoming_revenue_forecast",
    ],
)
def test_empty_sales_return_no_rows(spark, empty, name):
    assert collect_rows(getattr(tillhouse, name)(spark, empty)) == []


def squared_distances(points: np.ndarray, clusters: np.ndarray) -> np.ndarray:
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(5)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def test_clusters_converge_with_lower_inertia_than_revenue_bands(spark, source):
    actual = sorted(
        collect_rows(tillhouse.customer_value_clusters(spark, source)),
        key=lambda row: (row[3], row[0]),
    )
    _, expected = query_duckdb(
        source,
        f"""SELECT customer_key, max(max(full_date)) OVER () - max(full_date), count(DISTINCT full_date),
                   sum(qty * unit_price) FROM {KNOWN_BUYERS_SQL} GROUP BY customer_key""",
    )
    assert_same_rows([row[:4] for row in actual], expected)

    log_features = np.log1p(np.array([row[1:4] for row in actual], float).clip(min=0))
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    indices = np.arange(len(actual))
    clusters = np.array([row[4] for row in actual])
    bands = indices * 5 // len(actual)
    assert set(clusters) == set(range(5))
    distances = squared_distances(points, clusters)
    assert (distances.argmin(axis=1) == clusters).mean() >= 0.95
    assert (
        distances[indices, clusters].sum()
        < squared_distances(points, bands)[indices, bands].sum()
    )


@pytest.mark.parametrize("others", [[], [20, 30], [20, 30, 40, 50]])
def test_outliers_among_identical_customers_get_separate_clusters(
    spark, tmp_path, others
):
    sales = [
        make_sale(price, customer_key=key)
        for key, price in enumerate([10] * 50 + others)
    ]
    result_df = tillhouse.customer_value_clusters(
        spark, write_tables_with_defaults(tmp_path, fact_sales=sales)
    )
    assignments = collect_rows(result_df.select("total_revenue", "cluster").distinct())
    assert (
        len(assignments)
        == len({cluster for _, cluster in assignments})
        == 1 + len(others)
    )


def test_discount_response_is_numerically_stable_for_large_quantities(spark, tmp_path):
    sales = [make_sale(qty=f"99999990.0{n}", discount_pct=f"0.{n}") for n in range(10)]
    sales += [make_sale(product_key=2, qty=n) for n in (1, 2)] + [
        make_sale(product_key=3, discount_pct=n) for n in (0, 1)
    ]
    data_dir = write_tables_with_defaults(
        tmp_path, fact_sales=sales, dim_product=[{"category": name} for name in "abc"]
    )
    expected = [
        ("a", 10, 99999990, 0.1, 1),
        ("b", 2, None, None, None),
        ("c", 2, 1, 0, None),
    ]
    assert_same_rows(tillhouse.discount_response(spark, data_dir), expected)


def test_forecast_error_is_within_tolerance_of_weekday_mean_baseline(spark, source):
    _, daily_rows = query_duckdb(
        source, f"SELECT category, full_date, {BOOKED_NET_SQL} GROUP BY ALL"
    )
    revenue = defaultdict(int, {row[:2]: row[2] for row in daily_rows})
    test_dates = [
        max(row[1] for row in daily_rows) - timedelta(n) for n in reversed(range(28))
    ]
    categories = {
        category for category, sale_date, _ in daily_rows if sale_date < test_dates[0]
    }

    def weekday_mean(category, test_date) -> float:
        anchor_date = test_dates[test_dates.index(test_date) % 7]
        return (
            float(
                sum(
                    revenue[category, anchor_date - timedelta(weeks=weeks)]
                    for weeks in range(1, 5)
                )
            )
            / 4
        )

    forecast_rows = collect_rows(tillhouse.daily_revenue_forecast(spark, source))
    expected = [
        (category, test_date, revenue[category, test_date])
        for category in categories
        for test_date in test_dates
    ]
    assert_same_rows([row[:3] for row in forecast_rows], expected)
    error = sum(
        abs(float(actual) - forecast) for _, _, actual, forecast in forecast_rows
    )
    assert error <= 1.05 * sum(
        abs(float(actual) - weekday_mean(category, test_date))
        for category, test_date, actual, _ in forecast_rows
    )


def test_forecast_learns_weekly_seasonality_without_data_leakage(spark, tmp_path):
    weekly_pattern = [10, 10, 10, 10, 20, 50, 30]
    train_sales = [make_sale(weekly_pattern[n % 7], on=n) for n in range(66)]
    data_dir = write_tables_with_defaults(
        tmp_path / "whole",
        fact_sales=train_sales + [make_sale(9999, on=n) for n in range(66, 94)],
    )
    expected = [("Garden", day(n), float(weekly_pattern[n % 7])) for n in range(66, 94)]
    assert_same_rows(
        tillhouse.daily_revenue_forecast(spark, data_dir).drop("actual_revenue"),
        expected,
    )
    assert_same_rows(
        tillhouse.upcoming_revenue_forecast(
            spark, write_tables_with_defaults(tmp_path, fact_sales=train_sales)
        ),
        expected,
    )


def test_weekly_seasonality_is_robust_to_single_outlier(spark, tmp_path):
    data_dir = write_tables_with_defaults(
        tmp_path,
        fact_sales=[make_sale(100, on=n) for n in range(364)]
        + [make_sale(1_000_000, on=70)],
    )
    forecast = [
        row.forecast_revenue
        for row in tillhouse.upcoming_revenue_forecast(spark, data_dir).collect()
    ]
    assert forecast == pytest.approx([100] * 28, rel=0.15)


def run_forecast(
    spark, folder, sales: list[dict], **tables: list[dict]
) -> dict[str, list[float]]:
    data_dir = write_tables_with_defaults(
        folder, fact_sales=sales, dim_date=make_date_rows(range(1200)), **tables
    )
    forecasts = defaultdict(list)
    for category, _, revenue in sorted(
        collect_rows(tillhouse.upcoming_revenue_forecast(spark, data_dir))
    ):
        forecasts[category].append(revenue)
    return forecasts


@pytest.mark.parametrize("days", [3, 14])
def test_forecast_does_not_underestimate_with_short_history(spark, tmp_path, days):
    assert run_forecast(spark, tmp_path, [make_sale(100, on=n) for n in range(days)])[
        "Garden"
    ] == pytest.approx([100] * 28)


def test_forecast_does_not_underestimate_new_category(spark, tmp_path):
    sales = [make_sale(100, on=n) for n in range(200)] + [
        make_sale(40, on=n, product_key=2) for n in range(190, 200)
    ]
    forecasts = run_forecast(
        spark,
        tmp_path,
        sales,
        dim_product=[{"category": "Garden"}, {"category": "Toys"}],
    )
    # The category launched mid-week, which slightly biases the shared weekly seasonality.
    assert forecasts == {
        "Garden": pytest.approx([100] * 28, rel=0.01),
        "Toys": pytest.approx([40] * 28, rel=0.01),
    }
    assert sum(forecasts["Toys"]) == pytest.approx(40 * 28)


@pytest.mark.parametrize(
    "last_day, expected",
    [("2024-12-31", 100), ("2025-12-31", 100), ("2025-11-30", 300)],
)
def test_forecast_predicts_december_peak_without_inflating_january(
    spark, tmp_path, last_day, expected
):
    days = range((date.fromisoformat(last_day) - day(0)).days + 1)
    sales = [make_sale(300 if day(n).month == 12 else 100, on=n) for n in days]
    assert run_forecast(spark, tmp_path, sales)["Garden"] == pytest.approx(
        [expected] * 28, rel=0.1
    )


def test_forecast_uses_sales_from_two_years_ago(spark, tmp_path):
    sales = [make_sale(300 if 70 <= n < 98 else 100, on=n) for n in range(798)]
    assert run_forecast(spark, tmp_path, sales)["Garden"] == pytest.approx(
        [200] * 28, rel=0.01
    )


def roc_auc(scores: np.ndarray, labels: np.ndarray) -> float:
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def test_repeat_purchase_scores_match_or_beat_recency_and_base_rate(spark, source):
    def query_labels_at_cutoff(days_back: int) -> list[tuple]:
        return query_duckdb(
            source,
            f"""WITH ages AS (SELECT customer_key, max(full_date) OVER () - {days_back} - full_date AS age
                              FROM {KNOWN_BUYERS_SQL})
                SELECT customer_key, min(age) FILTER (age >= 0), bool_or(age BETWEEN -90 AND -1)
                FROM ages GROUP BY ALL HAVING max(age) >= 0""",
        )[1]

    actual = collect_rows(tillhouse.repeat_purchase_scores(spark, source))
    assert_same_rows([row[:3] for row in actual], query_labels_at_cutoff(90))
    _, recency, labels, scores = map(np.array, zip(*actual))
    base_rate = np.mean([row[2] for row in query_labels_at_cutoff(180)])
    assert ((scores >= 0) & (scores <= 1)).all()
    assert ((scores - labels) ** 2).mean() <= ((base_rate - labels) ** 2).mean() + 0.001
    assert labels.all() or roc_auc(scores, labels) >= roc_auc(-recency, labels)


def test_holdout_scores_match_scores_as_of_cutoff_date(spark, tmp_path):
    rng = random.Random(2)
    train_sales = [
        make_sale(on=n, customer_key=rng.randrange(200))
        for n in [270, *rng.choices(range(270), k=600)]
    ]
    holdout_sales = [
        make_sale(on=n, customer_key=rng.randrange(300))
        for n in [360, *rng.choices(range(271, 360), k=200)]
    ]
    holdout_scores_df = tillhouse.repeat_purchase_scores(
        spark,
        write_tables_with_defaults(
            tmp_path / "later", fact_sales=train_sales + holdout_sales
        ),
    )
    cutoff_scores_df = tillhouse.upcoming_repeat_purchase_scores(
        spark, write_tables_with_defaults(tmp_path / "then", fact_sales=train_sales)
    )
    assert_same_rows(
        holdout_scores_df.drop("bought_again"), collect_rows(cutoff_scores_df)
    )


def test_recent_buyers_score_higher_with_insufficient_history(spark, tmp_path):
    data_dir = write_tables_with_defaults(
        tmp_path,
        fact_sales=[
            make_sale(on=n, customer_key=key) for key, n in enumerate([0, 20, 120])
        ],
    )
    [(*_, older_score), (*_, newer_score)] = sorted(
        collect_rows(tillhouse.repeat_purchase_scores(spark, data_dir))
    )
    assert 0 < older_score < newer_score < 1


def test_attribution_sums_to_total_revenue_on_promotion_days(spark, source):
    _, [[revenue]] = query_duckdb(
        source,
        f"SELECT {BOOKED_NET_SQL} WHERE EXISTS (FROM dim_promotion WHERE full_date BETWEEN start_date AND end_date)",
    )
    actual = tillhouse.promotion_lift_attribution(spark, source).collect()
    assert len({row.promo_key for row in actual}) == len(actual)
    assert sum(
        row.baseline_revenue + row.incremental_revenue for row in actual
    ) == pytest.approx(float(revenue))


def test_attribution_recovers_known_lifts_with_seasonality_trend_and_overlap(
    spark, tmp_path
):
    rng = random.Random(6)
    windows = [range(start, start + rng.randrange(8, 25)) for start in range(0, 700, 7)]
    discount_pcts = rng.choices([10, 20, 40], k=len(windows))
    promotions = [
        {
            "start_date": day(window[0]),
            "end_date": day(window[-1]),
            "discount_pct": percent / 100,
        }
        for window, percent in zip(windows, discount_pcts)
    ]
    baseline_revenue = [
        2000 + n + 500 * math.sin(n * math.tau / 365.25) + 400 * (n % 7 > 4)
        for n in range(730)
    ]
    sales = [
        make_sale(round(revenue + rng.gauss(0, 20)), on=n)
        for n, revenue in enumerate(baseline_revenue)
    ]
    expected_lifts = {}
    for key, (window, percent) in enumerate(zip(windows, discount_pcts), 1):
        sales += [make_sale(10 * percent, on=n, promo_key=key) for n in window]
        expected_lifts[key] = 10 * percent * len(window)
    data_dir = write_tables_with_defaults(
        tmp_path,
        fact_sales=sales,
        dim_promotion=promotions,
        dim_date=make_date_rows(range(730)),
    )
    result_df = tillhouse.promotion_lift_attribution(spark, data_dir).select(
        "promo_key", "incremental_revenue"
    )
    assert dict(collect_rows(result_df)) == pytest.approx(expected_lifts, rel=0.15)


def test_zero_discount_promotion_gets_no_lift_despite_high_usage(spark, tmp_path):
    window = {"start_date": day(40), "end_date": day(49)}
    promotions = [
        {"promo_type": promo_type, "discount_pct": discount, **window}
        for promo_type, discount in [("BOGO", 0.5), ("None", 0)]
    ]
    sales = [
        make_sale(2000, on=n, promo_key=2 if 40 <= n < 50 else None) for n in range(100)
    ]
    sales += [make_sale(500, on=n, promo_key=1) for n in range(40, 50)]
    result_df = tillhouse.promotion_lift_attribution(
        spark,
        write_tables_with_defaults(
            tmp_path, fact_sales=sales, dim_promotion=promotions
        ),
    )
    lifts = dict(collect_rows(result_df.select("promo_type", "incremental_revenue")))
    assert lifts == pytest.approx({"BOGO": 5000, "None": 0}, abs=25)


def test_attribution_is_stable_as_history_reaches_one_year(spark, tmp_path):
    promotion = {"discount_pct": 0.2, "start_date": day(80), "end_date": day(99)}

    def estimate_lift(history_days: int) -> float:
        baseline_revenue = [
            2000 + 500 * math.sin(n * math.tau / 365.25) for n in range(history_days)
        ]
        sales = [
            make_sale(round(revenue + 300 * (80 <= n < 100)), on=n)
            for n, revenue in enumerate(baseline_revenue)
        ]
        data_dir = write_tables_with_defaults(
            tmp_path / str(history_days), fact_sales=sales, dim_promotion=[promotion]
        )
        return (
            tillhouse.promotion_lift_attribution(spark, data_dir)
            .first()
            .incremental_revenue
        )

    partial_year_lift, full_year_lift = map(estimate_lift, (362, 365))
    assert partial_year_lift == pytest.approx(full_year_lift, rel=0.01)
    assert full_year_lift == pytest.approx(6000, rel=0.05)
