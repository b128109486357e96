"""Customer value, retention and identity resolution reports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    datediff,
    explode,
    expr,
    first,
    lit,
    nullif,
    unix_date,
    when,
)

from tillhouse.functions.dates import month_number, month_start
from tillhouse.functions.measures import (
    GROSS_TOTAL_TYPE,
    gross_amount,
    zero_if_null,
    safe_divide,
)
from tillhouse.functions.text import normalize_email
from tillhouse.operators.components import with_component
from tillhouse.operators.groups import with_group_totals
from tillhouse.operators.ranking import with_rank
from tillhouse.operators.star import aggregate_gross_by_customer, with_date
from tillhouse.sources.storage import materialize
from tillhouse.sources.warehouse import Source, Warehouse

_RFM_LEVELS = 5


def customer_revenue_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all buyers by gross revenue, with their individual and cumulative share of the total."""
    totals = materialize(
        aggregate_gross_by_customer(Warehouse(spark, source)).filter(
            "customer_key IS NOT NULL"
        )
    )
    grand_total = totals.agg(F.sum("total_revenue")).scalar()
    ranked = with_rank(
        totals,
        "revenue_rank",
        ["total_revenue"],
        descending=True,
        running={"revenue_so_far": "total_revenue"},
    )
    return ranked.select(
        "customer_key",
        "total_revenue",
        "revenue_rank",
        safe_divide("total_revenue", grand_total).alias("revenue_share"),
        safe_divide("revenue_so_far", grand_total).alias("cumulative_share"),
    )


def customer_rfm_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return each buyer's recency, order count and gross revenue, with an RFM score from 1 to 5 for each.

    A score is 1 plus the number of full quintiles of buyers who rank strictly lower, so ties get the same score.
    """
    wh = Warehouse(spark, source)
    buyers = materialize(
        with_date(wh.sales.filter("customer_key IS NOT NULL"), wh)
        .groupBy("customer_key")
        .agg(
            F.max("full_date").alias("last_day"),
            count_distinct("order_id").alias("order_count"),
            F.sum(gross_amount()).alias("total_revenue"),
        )
    )
    buyer_count, latest_date = buyers.agg(count("*"), F.max("last_day")).first()
    metrics = {
        "r_score": unix_date("last_day"),
        "f_score": col("order_count"),
        "m_score": col("total_revenue"),
    }
    return buyers.select(
        "customer_key",
        datediff(lit(latest_date), "last_day").alias("recency_days"),
        "order_count",
        "total_revenue",
        *_build_rfm_scores(buyers, buyer_count, metrics),
    )


def _build_rfm_scores(
    buyers: DataFrame, buyer_count: int, metrics: dict[str, Column]
) -> list[Column]:
    """Build one score column per metric. All metrics are ranked in one pass to find each level's lower bound."""
    values = buyers.unpivot(
        "customer_key",
        [metric.alias(name) for name, metric in metrics.items()],
        "score",
        "value",
    )
    level = expr(f"1 + ({_RFM_LEVELS} * (place - 1)) DIV {max(buyer_count, 1)}").alias(
        "level"
    )
    ranked = with_rank(values, "place", ["value"], partition_by=["score"])
    thresholds = (
        ranked.groupBy("score", level).agg(F.min("value").alias("lowest")).collect()
    )

    scores = dict.fromkeys(metrics, lit(1))
    for name, level, lower_bound in sorted(thresholds):
        scores[name] = when(metrics[name] >= lower_bound, level).otherwise(scores[name])
    return [score.alias(name) for name, score in scores.items()]


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly active customers and retention for each cohort, defined by segment and first purchase month."""
    wh = Warehouse(spark, source)
    # Each customer's set is bounded by the months in the date dimension, and is pre-aggregated before the shuffle.
    active_months = collect_set(month_start("full_date")).alias("months")
    buyers = with_date(wh.sales, wh).groupBy("customer_key").agg(active_months)
    cohort_window = Window.partitionBy("segment", "cohort_month").orderBy(
        "month_offset"
    )
    return (
        buyers.join(wh.customers, "customer_key")
        .withColumn("cohort_month", array_min("months"))
        .withColumn("month", explode("months"))
        .withColumn(
            "month_offset", month_number("month") - month_number("cohort_month")
        )
        .groupBy("segment", "cohort_month", "month_offset")
        .agg(count("*").alias("active_customers"))
        .withColumn("cohort_size", first("active_customers").over(cohort_window))
        .withColumn("retention_rate", safe_divide("active_customers", "cohort_size"))
    )


def customer_identity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Return each account with its identity group (the accounts of one person) and the group's gross revenue.

    Accounts are linked by the same non-empty customer id, or the same email ignoring case and surrounding spaces.
    Links are transitive. `group_key` is the smallest customer key in the group.
    """
    wh = Warehouse(spark, source)
    accounts = materialize(
        _resolve_customer_identities(wh.customers).join(
            aggregate_gross_by_customer(wh), "customer_key", "left"
        )
    )
    aggs = {
        "group_key": F.min("customer_key"),
        "group_size": count("*"),
        "revenue": F.sum("total_revenue"),
    }
    return with_group_totals(accounts, ["person"], aggs).select(
        "customer_key",
        "group_key",
        "group_size",
        zero_if_null("revenue").cast(GROSS_TOTAL_TYPE).alias("group_revenue"),
    )


def _resolve_customer_identities(customers: DataFrame) -> DataFrame:
    """Map each `customer_key` to a `person` id using connected components.

    Accounts that share an id or email link to the one with the smallest key rather than pairwise. Only an account
    that links to two different accounts can merge components, so the graph to traverse is a small part of the table.
    """
    identifiers = customers.unpivot(
        "customer_key",
        [
            nullif("customer_id", lit("")).alias("id"),
            normalize_email("email").alias("mailbox"),
        ],
        "kind",
        "handle",
    ).filter("handle IS NOT NULL")
    aggs = {"first_holder": F.min("customer_key"), "holders": count("*")}
    edges = materialize(
        with_group_totals(identifiers, ["kind", "handle"], aggs)
        .filter("holders > 1")
        .groupBy("customer_key")
        .agg(F.min("first_holder").alias("a"), F.max("first_holder").alias("b"))
    )
    return customers.join(with_component(edges), "customer_key", "left").select(
        "customer_key", coalesce("component", "customer_key").alias("person")
    )
