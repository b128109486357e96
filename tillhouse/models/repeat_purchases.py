"""Repeat purchase propensity scoring."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    exp,
    expr,
    lit,
    log1p,
)

from tillhouse.operators.star import with_date
from tillhouse.sources.storage import materialize
from tillhouse.sources.warehouse import Source, Warehouse

_FEATURES = ("recency_days", "tenure_days", "purchase_days", "recent_purchase_days")

# Strength of the L2 prior that shrinks coefficients towards 0, as an equivalent number of customers.
_PRIOR_STRENGTH = 5.0


def repeat_purchase_scores(
    spark: SparkSession, source: Source, horizon_days: int = 90
) -> DataFrame:
    """Return each customer's purchase probability for the latest `horizon_days`, along with the actual outcome.

    To avoid leakage, scores use no data after the cutoff, `horizon_days` before the latest sale. A logistic regression
    is trained on features as of one horizon before the cutoff, labelled by whether the customer bought again by the
    cutoff.
    """
    return _score_customers(
        Warehouse(spark, source), horizon_days, held_out_days=horizon_days
    )


def upcoming_repeat_purchase_scores(
    spark: SparkSession, source: Source, horizon_days: int = 90
) -> DataFrame:
    """Return each customer's purchase probability for the `horizon_days` after the latest sale.

    Uses the model that `repeat_purchase_scores` backtests.
    """
    return _score_customers(
        Warehouse(spark, source), horizon_days, held_out_days=0
    ).drop("bought_again")


def _score_customers(wh: Warehouse, horizon_days: int, held_out_days: int) -> DataFrame:
    purchase_dates = materialize(
        with_date(wh.sales.filter("customer_key IS NOT NULL"), wh)
        .select("customer_key", "full_date")
        .distinct()
    )
    [cutoff] = purchase_dates.agg(date_sub(F.max("full_date"), held_out_days)).first()
    history = purchase_dates.filter(col("full_date") <= cutoff)
    score = _fit_score_expression(
        _build_features_and_labels(
            history, date_sub(lit(cutoff), horizon_days), horizon_days
        ),
        horizon_days,
    )
    return _build_features_and_labels(purchase_dates, lit(cutoff), horizon_days).select(
        "customer_key", "recency_days", "bought_again", score.alias("score")
    )


def _build_features_and_labels(
    purchase_dates: DataFrame, as_of_date: Column, horizon_days: int
) -> DataFrame:
    """Build point-in-time features for customers who had bought by `as_of_date`, labelled by any later purchase."""
    return (
        purchase_dates.withColumn("age", datediff(as_of_date, "full_date"))
        .groupBy("customer_key")
        .agg(
            expr("min(age) FILTER (WHERE age >= 0) AS recency_days"),
            expr("max(age) AS tenure_days"),
            expr("count_if(age >= 0) AS purchase_days"),
            expr(
                f"count_if(age >= 0 AND age < {horizon_days}) AS recent_purchase_days"
            ),
            expr("bool_or(age < 0) AS bought_again"),
        )
        .filter("purchase_days > 0")
    )


def _fit_score_expression(training_df: DataFrame, horizon_days: int) -> Column:
    """Return the fitted probability as a column expression. Falls back to ranking by recency if a class is missing."""
    training_df = materialize(training_df)
    customer_count, repeat_count = training_df.agg(
        count("*"), count_if("bought_again")
    ).first()
    if repeat_count in (0, customer_count):
        recency_score = lit(horizon_days) / (col("recency_days") + horizon_days)
        return (
            0.999 * (repeat_count / customer_count) + 0.001 * recency_score
            if customer_count
            else 0.5 * recency_score
        )

    features = [log1p(feature) for feature in _FEATURES]
    labelled = training_df.select(
        array_to_vector(array(*features)).alias("features"),
        col("bought_again").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=_PRIOR_STRENGTH / customer_count, tol=1e-4).fit(
        labelled
    )
    log_odds = sum(
        (
            feature * float(weight)
            for feature, weight in zip(features, model.coefficients)
        ),
        model.intercept,
    )
    return 1 / (1 + exp(-log_odds))
