"""Estimate incremental revenue from promotions and attribute it across overlapping promotions."""

import math
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    count,
    datediff,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    sin,
)

from tillhouse.functions.measures import NET_TOTAL_TYPE, zero_if_null, safe_divide
from tillhouse.reports.promotions import aggregate_revenue_by_day_and_promotion
from tillhouse.sources.storage import materialize
from tillhouse.sources.warehouse import Source, Warehouse

_DAYS_PER_YEAR = 365.25
_YEARLY_FOURIER_ORDER = 6

# A ridge penalty of n shrinks a coefficient towards 0 as much as n days on which the feature had no effect.
_WEAK_PENALTY = 1e-3
_NO_DISCOUNT_PENALTY = 10.0

# Features for an active promotion's effect on daily revenue: name -> (SQL expression, ridge penalty).
_PROMOTION_FEATURES = {
    "discounting": ("IF(depth > 0, 1, 0)", _WEAK_PENALTY),
    "discount_depth": ("depth", _WEAK_PENALTY),
    "not_discounting": ("IF(depth > 0, 0, 1)", _NO_DISCOUNT_PENALTY),
}


def promotion_lift_attribution(spark: SparkSession, source: Source) -> DataFrame:
    """Attribute booked revenue above a no-promotion baseline to individual promotions.

    Promotions may be active every day, so the baseline cannot be measured on promotion-free days. Daily revenue is
    instead regressed on trend, weekday, seasonality and the count and discount depth of active promotions; the baseline
    is the prediction with none active. Each day's incremental revenue is allocated by fitted effect, so a promotion
    with no effect of its own gets none. The baseline is allocated by the revenue of the sales that used each promotion.
    If the weights are all zero the split is equal, so the allocations always sum to the day's revenue.

    Returns one row per promotion active on a selling day: `selling_days`, `promoted_revenue`, the allocated
    `baseline_revenue` and `incremental_revenue`, and `lift` (incremental / baseline).
    """
    wh = Warehouse(spark, source)
    revenue = materialize(aggregate_revenue_by_day_and_promotion(wh))
    start_date, end_date = revenue.agg(F.min("full_date"), F.max("full_date")).first()
    promo_days = _explode_promotion_days(wh.promotions, revenue, start_date, end_date)
    daily_features = materialize(_build_daily_features(revenue, promo_days))
    baseline, effect = (
        _fit_ridge_regression(daily_features, start_date, end_date)
        if start_date
        else (lit(0.0), lit(0.0))
    )

    def share_by(weight: str) -> Column:
        return coalesce(
            safe_divide(weight, f"day_{weight}"), safe_divide(lit(1), "running_offers")
        )

    promo_days = promo_days.withColumn("effect", greatest(effect, lit(0.0)))
    weight_totals = (
        F.sum(weight).alias(f"day_{weight}") for weight in ("usage", "effect")
    )
    return (
        promo_days.join(
            promo_days.groupBy("full_date").agg(
                count("*").alias("running_offers"), *weight_totals
            ),
            "full_date",
        )
        .join(
            daily_features.select(
                "full_date", "day_revenue", baseline.alias("baseline")
            ),
            "full_date",
        )
        .groupBy("promo_key", "promo_type")
        .agg(
            count("*").cast("int").alias("selling_days"),
            F.sum("promoted").cast(NET_TOTAL_TYPE).alias("promoted_revenue"),
            F.sum(share_by("usage") * col("baseline")).alias("baseline_revenue"),
            F.sum(share_by("effect") * expr("day_revenue - baseline")).alias(
                "incremental_revenue"
            ),
        )
        .withColumn(
            "lift",
            expr(
                "IF(baseline_revenue > 0, incremental_revenue / baseline_revenue, NULL)"
            ),
        )
    )


def _explode_promotion_days(
    promotions: DataFrame,
    revenue: DataFrame,
    start_date: date | None,
    end_date: date | None,
) -> DataFrame:
    """Return one row per promotion and active day, clipped to the sales date range so far-future end dates are safe."""
    return (
        promotions.filter("start_date <= end_date")
        .filter((col("start_date") <= end_date) & (col("end_date") >= start_date))
        .select(
            "promo_key",
            "promo_type",
            expr("IF(discount_pct BETWEEN 0 AND 1, discount_pct, 0) AS depth"),
            explode(
                sequence(
                    greatest("start_date", lit(start_date)),
                    least("end_date", lit(end_date)),
                )
            ).alias("full_date"),
        )
        .join(revenue, ["promo_key", "full_date"], "left")
        .withColumns(
            {"promoted": zero_if_null("revenue"), "usage": greatest("revenue", lit(0))}
        )
        .withColumns(
            {
                name: expr(sql).cast("double")
                for name, (sql, _) in _PROMOTION_FEATURES.items()
            }
        )
    )


def _build_daily_features(revenue: DataFrame, promo_days: DataFrame) -> DataFrame:
    promo_features = promo_days.groupBy("full_date").agg(
        *(F.sum(name).alias(name) for name in _PROMOTION_FEATURES)
    )
    totals = revenue.groupBy("full_date").agg(
        zero_if_null(F.sum("revenue")).cast("double").alias("day_revenue")
    )
    return totals.join(promo_features, "full_date", "left").fillna(
        0.0, list(_PROMOTION_FEATURES)
    )


def _fit_ridge_regression(
    daily_features: DataFrame, start_date: date, end_date: date
) -> tuple[Column, Column]:
    """Fit a ridge regression on one row per selling day and return the baseline and promotion effect expressions."""
    calendar_features = _build_calendar_features(start_date, end_date)
    terms, penalties = zip(
        *calendar_features,
        *((col(name), penalty) for name, (_, penalty) in _PROMOTION_FEATURES.items()),
    )
    training_data = np.array(
        daily_features.select(
            *(term.cast("double") for term in terms), "day_revenue"
        ).collect()
    )
    features = training_data[:, :-1]
    revenue = training_data[:, -1]
    coefficients = np.linalg.solve(
        features.T @ features + np.diag(penalties), features.T @ revenue
    )
    contributions = [
        term * coefficient for term, coefficient in zip(terms, coefficients.tolist())
    ]
    return sum(contributions[: len(calendar_features)]), sum(
        contributions[len(calendar_features) :]
    )


def _build_calendar_features(
    start_date: date, end_date: date
) -> list[tuple[Column, float]]:
    """Return the intercept, trend, weekday indicators and yearly Fourier terms, each with its ridge penalty.

    With under a year of history the Fourier terms could absorb promotion effects, so their penalty rises steeply
    as the history shortens.
    """
    years = datediff("full_date", lit(start_date)) / _DAYS_PER_YEAR
    base_terms = [
        years,
        *(
            (F.weekday("full_date") == weekday).cast("double")
            for weekday in range(1, 7)
        ),
    ]
    fourier_terms = [
        trig_fn(years * (math.tau * harmonic))
        for harmonic in range(1, _YEARLY_FOURIER_ORDER + 1)
        for trig_fn in (sin, cos)
    ]
    fourier_penalty = (_DAYS_PER_YEAR / ((end_date - start_date).days + 1)) ** 8
    return [
        (lit(1.0), 0.0),
        *((term, _WEAK_PENALTY) for term in base_terms),
        *((fourier_term, fourier_penalty) for fourier_term in fourier_terms),
    ]
