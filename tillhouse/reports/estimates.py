"""Sketch-based aggregations with documented error bounds that avoid a full shuffle of the sales table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    min_by,
    percentile_approx,
    pmod,
    struct,
    xxhash64,
)

from tillhouse.functions.dates import month_start
from tillhouse.functions.measures import net_amount
from tillhouse.operators.joins import join_null_safe
from tillhouse.operators.star import get_booked_sales, with_date_and_store
from tillhouse.sources.storage import materialize
from tillhouse.sources.warehouse import Source, Warehouse

_PERCENTILES = {"p25": 0.25, "p50": 0.5, "p90": 0.9, "p99": 0.99}
_EXACT_BELOW = 10**13
_CELLS_PER_FREQUENT_PAIR = 16


def approx_unique_customers(
    spark: SparkSession, source: Source, register_bits: int = 13
) -> DataFrame:
    """Estimate distinct customers per store and month, and per store over all time (null `month_start`).

    The all-time estimate merges the monthly HyperLogLog sketches, so sales are scanned only once. The standard
    error is about 1.2% with the default of 2^13 registers.
    """
    wh = Warehouse(spark, source)
    monthly_sketches = (
        with_date_and_store(wh.sales, wh)
        .groupBy("store_key", month_start("full_date").alias("month"))
        .agg(
            count("*").alias("sales"),
            hll_sketch_agg("customer_key", register_bits).alias("buyers"),
        )
    )
    return (
        monthly_sketches.withColumn("month_start", expr("explode(array(month, NULL))"))
        .groupBy("store_key", "month_start")
        .agg(
            F.sum("sales").alias("sale_count"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_customers"),
        )
    )


def approx_revenue_percentiles(
    spark: SparkSession, source: Source, accuracy: int = 1000
) -> DataFrame:
    """Estimate percentiles of booked revenue per sale by channel and category, for use in defining revenue bands.

    Each estimate is an actual sale amount with a relative rank error of at most 1 / `accuracy`. The sketch keeps only
    15 significant digits, so a second pass replaces estimates of ten trillion or more with the nearest actual amount.
    """
    keys = ["channel", "category"]
    sales = get_booked_sales(Warehouse(spark, source), "category").filter(
        "discount_pct IS NOT NULL"
    )
    sales = sales.select(*keys, net_amount().alias("net"))
    sketch = percentile_approx("net", list(_PERCENTILES.values()), accuracy)
    estimates = (
        get(sketch, index).alias(name) for index, name in enumerate(_PERCENTILES)
    )
    percentiles = materialize(
        sales.groupBy(*keys).agg(count("*").alias("sale_count"), *estimates)
    )
    is_rounded = greatest(*map(F.abs, _PERCENTILES)) >= _EXACT_BELOW
    if percentiles.filter(is_rounded).isEmpty():
        return percentiles
    nearest = (
        min_by("net", struct(F.abs(col("net") - col(name)), "net")).alias(name)
        for name in _PERCENTILES
    )
    corrected = (
        join_null_safe(sales, percentiles.filter(is_rounded), keys)
        .groupBy(*keys, "sale_count")
        .agg(*nearest)
    )
    return percentiles.filter(~is_rounded).unionByName(corrected)


def approx_frequent_store_products(
    spark: SparkSession, source: Source, one_in: int = 5000
) -> DataFrame:
    """Find the store-product pairs that account for at least 1 / `one_in` of all sales.

    The first pass counts sales in a fixed number of hash buckets, like a single-row count-min sketch. Only pairs in
    a bucket that reaches the threshold can be frequent, so the second pass counts only those candidates and avoids
    shuffling the long tail. It also removes the sketch's error, so the returned counts are exact.
    """
    keys = ("store_key", "product_key")
    bucket = pmod(xxhash64(*keys), lit(one_in * _CELLS_PER_FREQUENT_PAIR))
    sales = Warehouse(spark, source).sales.select(*keys, bucket.alias("cell"))
    sale_count = sales.count()
    is_frequent = col("count") * one_in >= sale_count
    # Safe to broadcast: at most `one_in` buckets can reach the threshold.
    frequent_buckets = broadcast(sales.groupBy("cell").count().filter(is_frequent))
    frequent_pairs = (
        sales.join(frequent_buckets, "cell", "left_semi")
        .groupBy(*keys)
        .count()
        .filter(is_frequent)
    )
    return frequent_pairs.select(
        *keys,
        col("count").alias("approx_sale_count"),
        lit(sale_count).cast("bigint").alias("total_sale_count")
    )
