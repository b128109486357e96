"""Four-week revenue forecast per category: recent level * weekday share * yearly seasonal factor.

Shares and factors are estimated from the full history. Estimates for small categories are noisy, so they are shrunk
towards the pooled estimates for all categories; the more sales a category has, the more weight its own estimates get.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    first,
    get,
    lead,
    lit,
    median,
    sequence,
    sort_array,
    struct,
    when,
)

from tillhouse.functions.measures import net_amount, zero_if_null, safe_divide
from tillhouse.operators.joins import join_null_safe
from tillhouse.operators.star import get_booked_sales
from tillhouse.sources.storage import materialize
from tillhouse.sources.warehouse import Source, Warehouse

HORIZON_WEEKS = 4
HORIZON_DAYS = 7 * HORIZON_WEEKS

_LEVEL_WEEKS = 4
_WEEKS_PER_YEAR = 365.25 / 7
_SHRINKAGE_PRIOR_SALES = 2_000
_SHRINKAGE_NOISE_MULTIPLIER = 1.5


def daily_revenue_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Backtest the latest 28 days using only earlier sales, returning forecast and actual booked revenue."""
    daily = _aggregate_daily_category_sales(Warehouse(spark, source))
    [cutoff] = daily.agg(date_sub(F.max("full_date"), HORIZON_DAYS)).first()
    forecast = _build_forecast(daily.filter(col("full_date") <= cutoff), cutoff)
    return join_null_safe(forecast, daily, ["category", "full_date"], "left").select(
        "category",
        "full_date",
        zero_if_null("revenue").alias("actual_revenue"),
        "forecast_revenue",
    )


def upcoming_revenue_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Forecast the 28 days after the latest sale, using the model that `daily_revenue_forecast` backtests."""
    daily = _aggregate_daily_category_sales(Warehouse(spark, source))
    return _build_forecast(daily, *daily.agg(F.max("full_date")).first())


def _aggregate_daily_category_sales(wh: Warehouse) -> DataFrame:
    return materialize(
        get_booked_sales(wh, "category")
        .groupBy("category", "full_date")
        .agg(
            zero_if_null(F.sum(net_amount())).alias("revenue"),
            count("*").alias("sales"),
        )
    )


def _build_forecast(history: DataFrame, cutoff: date | None) -> DataFrame:
    history = history.withColumn("days_ago", datediff(lit(cutoff), "full_date"))
    daily_totals = history.groupBy("full_date", "days_ago").agg(
        *(F.sum(name).alias(name) for name in ("revenue", "sales"))
    )
    pooled = (
        _estimate_level_and_seasonality(daily_totals.withColumn("category", lit("")))
        .agg(first(struct("shares", "factors")))
        .scalar()
    )

    def shrink_to_pooled(
        array_column: str, index: Column, default: float, sale_count: Column
    ) -> Column:
        pooled_estimate = coalesce(get(pooled[array_column], index), lit(default))
        weight = safe_divide(sale_count, sale_count + _SHRINKAGE_PRIOR_SALES)
        return (
            weight * coalesce(get(array_column, index), pooled_estimate)
            + (1 - weight) * pooled_estimate
        )

    share = shrink_to_pooled("shares", F.weekday("full_date"), 1 / 7, col("sales"))
    factor = shrink_to_pooled(
        "factors", expr("int((ahead - 1) DIV 7)"), 1.0, col("recent_sales")
    )
    return (
        _estimate_level_and_seasonality(history)
        .withColumn("ahead", explode(sequence(lit(1), lit(HORIZON_DAYS))))
        .withColumn("full_date", date_add(lit(cutoff), "ahead"))
        .select(
            "category",
            "full_date",
            (col("weekly_revenue") * share * factor).alias("forecast_revenue"),
        )
    )


def _estimate_level_and_seasonality(history: DataFrame) -> DataFrame:
    """Estimate each category's recent `weekly_revenue`, weekday `shares` and seasonal `factors` per forecast week.

    The level covers only days since the category's first sale, so new categories are not underestimated. Complete
    weeks are weighted equally in the shares, which limits the influence of an outlier day.
    """
    is_recent = col("weeks_ago") < _LEVEL_WEEKS
    is_full_week = col("days") == 7

    def sum_recent(column: str) -> Column:
        return zero_if_null(F.sum(when(is_recent, col(column))))

    shares = (
        avg(when(is_full_week, safe_divide(get("sizes", weekday), "size")))
        for weekday in range(7)
    )
    return (
        _with_yearly_change(_aggregate_weekly_revenue(history))
        .groupBy("category")
        .agg(
            safe_divide(7 * sum_recent("revenue"), sum_recent("days")).alias(
                "weekly_revenue"
            ),
            sum_recent("sales").alias("recent_sales"),
            F.sum("sales").alias("sales"),
            array(*shares).alias("shares"),
            array(*map(_yearly_seasonal_factor, range(1, HORIZON_WEEKS + 1))).alias(
                "factors"
            ),
        )
    )


def _aggregate_weekly_revenue(history: DataFrame) -> DataFrame:
    """Return one row per category and week since its first sale, counting weeks back from the cutoff.

    `days` is the number of days the category was on sale. `usual` is the trimmed revenue of a complete week: its
    largest day is excluded, making it robust to a single outlier sale.
    """
    abs_revenue = F.abs("revenue").cast("double")
    weekly_sales = history.groupBy(
        "category", expr("int(days_ago DIV 7) AS weeks_ago")
    ).agg(
        F.sum("revenue").alias("revenue"),
        F.sum("sales").alias("sales"),
        F.sum(abs_revenue).alias("size"),
        array(
            *(
                zero_if_null(F.sum(when(F.weekday("full_date") == n, abs_revenue)))
                for n in range(7)
            )
        ).alias("sizes"),
    )
    week_spine = (
        history.groupBy("category")
        .agg(F.max("days_ago").alias("oldest"))
        .withColumn("weeks_ago", expr("explode(sequence(0, int(oldest DIV 7)))"))
        .withColumn("days", expr("least(7, oldest + 1 - 7 * weeks_ago)"))
    )
    trimmed_revenue = expr("IF(days = 7, coalesce(size - array_max(sizes), 0), NULL)")
    return join_null_safe(
        week_spine, weekly_sales, ["category", "weeks_ago"], "left"
    ).withColumn("usual", trimmed_revenue)


def _with_yearly_change(weekly: DataFrame) -> DataFrame:
    """Add each prior-year week's forecast offset (`ahead`), trimmed revenue (`then`) and preceding level (`before`).

    If the history lacks the preceding level, seasonality cannot be separated from trend. That year's revenue is then
    clamped between the current level and the median of the last six months.
    """
    category_window = Window.partitionBy("category")
    years_ago = F.round(col("weeks_ago") / _WEEKS_PER_YEAR)
    week_offset = (F.round(years_ago * _WEEKS_PER_YEAR) - col("weeks_ago")).cast("int")

    def trimmed_revenue_if(condition: Column) -> Column:
        return when(condition, col("usual"))

    prior_level = avg(
        trimmed_revenue_if(week_offset.between(1 - _LEVEL_WEEKS, 0))
    ).over(Window.partitionBy("category", years_ago))
    current_level = avg(trimmed_revenue_if(col("weeks_ago") < _LEVEL_WEEKS)).over(
        category_window
    )
    half_year_median = median(trimmed_revenue_if(years_ago == 0)).over(category_window)
    seasonal_revenue = when(prior_level.isNotNull(), col("usual")).otherwise(
        sort_array(array(current_level, half_year_median, "usual"))[1]
    )
    prev_week_revenue = lead("usual").over(category_window.orderBy("weeks_ago"))
    return weekly.withColumns(
        {
            "ahead": when(col("usual").isNotNull(), week_offset),
            "then": seasonal_revenue,
            "before": coalesce(prior_level, current_level),
            "weekly_change": F.abs(_relative_change(prev_week_revenue, col("usual"))),
        }
    )


def _yearly_seasonal_factor(weeks_ahead: int) -> Column:
    """Aggregate all prior years into a seasonal factor, shrunk towards 1 according to week-over-week noise."""
    seasonal_revenue, prior_level = (
        F.sum(when(col("ahead") == weeks_ahead, col(name)))
        for name in ("then", "before")
    )
    change = _relative_change(prior_level, seasonal_revenue)
    signal = count_if(col("ahead") == weeks_ahead) * change**2
    noise = (_SHRINKAGE_NOISE_MULTIPLIER * median("weekly_change")) ** 2
    shrunk_change = change * zero_if_null(safe_divide(signal, signal + noise))
    return safe_divide(1 + shrunk_change, 1 - shrunk_change)


def _relative_change(earlier: Column, later: Column) -> Column:
    """Return the symmetric relative change, between -1 and 1, or null if both values are 0."""
    return safe_divide(later - earlier, later + earlier)
