"""Reports on promotion activity, revenue and discount cost. Amounts use the discount recorded on each sale."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    current_date,
    date_sub,
    desc,
    desc_nulls_last,
    explode,
    expr,
    lead,
    lit,
    rank,
    sequence,
    when,
)

from tillhouse.functions.measures import (
    NET_TOTAL_TYPE,
    discount_amount,
    gross_amount,
    mean,
    unrounded_mean,
    net_amount,
    zero_if_null,
    safe_divide,
    unrounded_net_amount,
)
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.star import get_booked_sales
from tillhouse.sources.storage import materialize
from tillhouse.sources.warehouse import Source, Warehouse


def active_promotions(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Return promotions active on `as_of` (default: today). Start and end dates are inclusive."""
    as_of_date = current_date() if as_of is None else lit(as_of)
    promotions = Warehouse(spark, source).promotions
    return promotions.filter(
        as_of_date.between(col("start_date"), col("end_date"))
    ).drop("promo_key")


def best_promo_type_by_avg_revenue(
    spark: SparkSession, source: Source, n: int = 1
) -> DataFrame:
    """Return the top `n` promotion types by average revenue per sale, after discount and unrounded."""
    return _get_top_promo_types(Warehouse(spark, source), "avg_revenue", n)


def top_promo_type_by_discount(
    spark: SparkSession, source: Source, n: int = 1
) -> DataFrame:
    """Return the top `n` promotion types by total discount amount."""
    return _get_top_promo_types(Warehouse(spark, source), "total_discount", n)


def promotion_efficiency(spark: SparkSession, source: Source) -> DataFrame:
    """Compare revenue with discount cost for each promotion type, since either metric is misleading on its own.

    Sales with a null discount are excluded.
    """
    totals = (
        _get_promoted_sales(Warehouse(spark, source))
        .filter("discount_pct IS NOT NULL")
        .groupBy("promo_type")
        .agg(
            count("*").alias("sale_count"),
            F.sum(gross_amount()).alias("gross_revenue"),
            F.sum(discount_amount()).alias("total_discount"),
        )
        .withColumn(
            "net_revenue", expr("gross_revenue - total_discount").cast("decimal(37,6)")
        )
    )
    rates = {
        "avg_revenue": mean("net_revenue", "sale_count"),
        "discount_depth": safe_divide("total_discount", "gross_revenue"),
        "revenue_per_discount": safe_divide("net_revenue", "total_discount"),
    }
    # Unpartitioned windows are safe here: there is only one row per promotion type.
    ranks = {
        "revenue_rank": rank().over(Window.orderBy(desc("avg_revenue"))),
        "discount_rank": rank().over(Window.orderBy(desc("total_discount"))),
    }
    return totals.withColumns(rates).withColumns(ranks)


def promotion_lift(
    spark: SparkSession, source: Source, baseline_days: int = 28
) -> DataFrame:
    """Compare total booked revenue during each promotion with the run rate of the preceding `baseline_days`.

    `promoted_revenue` is the revenue in that period from sales that used the promotion. A promotion is included only
    if its period and baseline fall between the first and last sale dates. Overlapping promotions are measured
    independently; use `promotion_lift_attribution` to allocate the lift between them.
    """
    wh = Warehouse(spark, source)
    revenue = materialize(aggregate_revenue_by_day_and_promotion(wh))
    periods = wh.promotions.filter("start_date <= end_date").select(
        "promo_key", "start_date", "end_date"
    )
    promoted_revenue = (
        revenue.join(periods, "promo_key")
        .filter("full_date BETWEEN start_date AND end_date")
        .groupBy("promo_key")
        .agg(F.sum("revenue").alias("promoted"))
    )
    baseline = safe_divide(
        col("revenue_before") * col("window_days"), lit(baseline_days)
    )
    scaled_incremental = col("window_revenue") * baseline_days - col(
        "revenue_before"
    ) * col("window_days")
    incremental = safe_divide(scaled_incremental, lit(baseline_days))
    return (
        _compute_window_and_baseline_revenue(periods, revenue, baseline_days)
        .join(promoted_revenue, "promo_key", "left")
        .select(
            "promo_key",
            "window_days",
            "window_revenue",
            zero_if_null("promoted").cast(NET_TOTAL_TYPE).alias("promoted_revenue"),
            baseline.alias("baseline_revenue"),
            incremental.alias("incremental_revenue"),
            when(baseline > 0, incremental / baseline).alias("lift"),
        )
    )


def aggregate_revenue_by_day_and_promotion(wh: Warehouse) -> DataFrame:
    """Sum booked `revenue` after discount by `full_date` and `promo_key`, treating null amounts as 0."""
    return (
        get_booked_sales(wh)
        .groupBy("full_date", "promo_key")
        .agg(zero_if_null(F.sum(net_amount())).alias("revenue"))
    )


def aggregate_metrics_by_promo_type(wh: Warehouse) -> DataFrame:
    """Compute `avg_revenue` per sale and `total_discount` for each promotion type."""
    metrics = (
        unrounded_mean(unrounded_net_amount()).alias("avg_revenue"),
        F.sum(discount_amount()).alias("total_discount"),
    )
    return _get_promoted_sales(wh).groupBy("promo_type").agg(*metrics)


def _get_promoted_sales(wh: Warehouse) -> DataFrame:
    return join_lookup(
        wh.sales, wh.promotions.select("promo_key", "promo_type"), "promo_key"
    )


def _get_top_promo_types(wh: Warehouse, metric: str, n: int) -> DataFrame:
    metric_by_type = aggregate_metrics_by_promo_type(wh).select("promo_type", metric)
    return metric_by_type.orderBy(
        desc_nulls_last(metric), asc_nulls_last("promo_type")
    ).limit(n)


def _compute_window_and_baseline_revenue(
    periods: DataFrame, revenue: DataFrame, baseline_days: int
) -> DataFrame:
    """Compute revenue during and before each period from three running-total lookups, avoiding a range join."""
    date_window = Window.orderBy("full_date")
    gap_end = coalesce(date_sub(lead("full_date").over(date_window), 1), "full_date")
    running_totals = (
        revenue.groupBy("full_date")
        .agg(F.sum("revenue").cast(NET_TOTAL_TYPE).alias("revenue"))
        .withColumns(
            {
                "closing": F.sum("revenue").over(date_window).cast(NET_TOTAL_TYPE),
                "quiet_until": gap_end,
            }
        )
        .withColumn("day", explode(sequence("full_date", "quiet_until")))
        .selectExpr(
            "day", "closing - IF(day = full_date, revenue, 0) AS opening", "closing"
        )
    )
    return (
        periods.withColumn("baseline_start", date_sub("start_date", baseline_days))
        .join(
            running_totals.selectExpr(
                "day AS baseline_start", "opening AS at_baseline"
            ),
            "baseline_start",
        )
        .join(
            running_totals.selectExpr("day AS start_date", "opening AS at_start"),
            "start_date",
        )
        .join(
            running_totals.selectExpr("day AS end_date", "closing AS at_end"),
            "end_date",
        )
        .selectExpr(
            "promo_key",
            "datediff(end_date, start_date) + 1 AS window_days",
            f"CAST(at_end - at_start AS {NET_TOTAL_TYPE}) AS window_revenue",
            "at_start - at_baseline AS revenue_before",
        )
    )
