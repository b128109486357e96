"""Audits for sales that are structurally valid but anomalous."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillhouse.functions.measures import gross_amount, net_amount, zero_if_null
from tillhouse.model import DIM_DATE, DIM_PRODUCT, DIM_STORE, FACT_SALES
from tillhouse.operators.groups import find_duplicate_candidates, with_group_totals
from tillhouse.operators.joins import join_lookup, make_sampler
from tillhouse.operators.star import with_date
from tillhouse.sources.warehouse import Source, Warehouse, scan_table


def repeated_sales_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return suspected duplicate sales, each with the id of its original and the gross revenue it adds.

    Duplicates have a non-null order id and match on every column but `sales_id`; the lowest `sales_id` is the original.
    """
    duplicates = find_duplicate_sales(Warehouse(spark, source).sales)
    return duplicates.select(
        "sales_id",
        "original_sales_id",
        "order_id",
        "copies",
        gross_amount().alias("revenue"),
    )


def find_duplicate_sales(sales: DataFrame, also: Column | None = None) -> DataFrame:
    """Return the full rows reported by `repeated_sales_audit`, with `original_sales_id` and the number of `copies`.

    Sales matching the `also` predicate are included in the same scan; `is_copy` flags the duplicates.
    """

    def extend_filter(condition: Column) -> Column:
        return condition if also is None else condition | also

    dedup_columns = [
        column for column in FACT_SALES.columns if column != FACT_SALES.key
    ]
    aggs = {"original_sales_id": F.min("sales_id"), "copies": count("*")}
    has_order_id = col("order_id").isNotNull()
    is_duplicate = has_order_id & F.expr("sales_id > original_sales_id")
    candidates = find_duplicate_candidates(
        sales.filter(extend_filter(has_order_id)), dedup_columns, also
    )
    return (
        with_group_totals(candidates, dedup_columns, aggs)
        .filter(extend_filter(is_duplicate))
        .withColumn("is_copy", is_duplicate)
    )


def promotion_usage_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count each promotion's sales: in total, before its start, after its end, and with a mismatched discount."""
    wh = Warehouse(spark, source)
    promotions = wh.promotions.withColumnRenamed("discount_pct", "offered_pct")
    count_exprs = {
        "sale_count": "count(*)",
        "early_count": "count_if(full_date < start_date)",
        "late_count": "count_if(full_date > end_date)",
        "mismatch_count": "count_if(discount_pct IS DISTINCT FROM offered_pct)",
    }
    usage = (
        join_lookup(
            with_date(wh.sales, wh),
            promotions,
            "promo_key",
            sample=make_sampler(wh.sales),
        )
        .groupBy("promo_key")
        .agg(*(F.expr(expr).alias(name) for name, expr in count_exprs.items()))
    )
    return promotions.join(usage, "promo_key", "left").select(
        "promo_key",
        "promo_type",
        *(zero_if_null(name).alias(name) for name in count_exprs)
    )


def unbooked_sales_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return the sales excluded from revenue reports because their date, store or product key has no dimension row.

    Each row has its keys, flags for the unmatched ones, and its net revenue. Together with `sales_enriched` these
    cover all sales, so the audit reconciles POS totals with the reports.
    """
    fact = sales = Warehouse(spark, source).sales
    flags = {
        "unknown_date": DIM_DATE,
        "unknown_store": DIM_STORE,
        "unknown_product": DIM_PRODUCT,
    }
    for flag, dimension in flags.items():
        dimension_keys = scan_table(spark, source, dimension).select(
            dimension.key, lit(False).alias(flag)
        )
        sales = join_lookup(
            sales, dimension_keys, dimension.key, "left", make_sampler(fact)
        )
    return (
        sales.fillna(dict.fromkeys(flags, True))
        .filter(" OR ".join(flags))
        .select(
            "sales_id",
            "date_key",
            "store_key",
            "product_key",
            *flags,
            net_amount().alias("revenue")
        )
    )
