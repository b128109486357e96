"""Customer segmentation by k-means on recency, frequency and monetary value (RFM)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    datediff,
    expr,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tillhouse.functions.measures import gross_amount
from tillhouse.operators.kmeans import Centroids, k_means
from tillhouse.operators.ranking import with_surrogate_key
from tillhouse.operators.star import with_date
from tillhouse.sources.storage import materialize
from tillhouse.sources.warehouse import Source, Warehouse

_RFM_COLUMNS = ("recency_days", "purchase_days", "total_revenue")
_SCALED_COLUMNS = tuple(f"scaled_{column}" for column in _RFM_COLUMNS)


def customer_value_clusters(
    spark: SparkSession, source: Source, k: int = 5
) -> DataFrame:
    """Return each purchasing customer's recency, purchase day count, gross revenue and one of `k` clusters.

    The features are log-transformed and standardised so that neither their scale nor one outlier dominates the
    distances. K-means is initialised from revenue quantile bands, so it is deterministic and never fits worse than
    those bands.
    """
    wh = Warehouse(spark, source)
    customers = materialize(
        with_date(wh.sales.filter("customer_key IS NOT NULL"), wh)
        .groupBy("customer_key")
        .agg(
            F.max("full_date").alias("last_day"),
            count_distinct("full_date").alias("purchase_days"),
            F.sum(gross_amount()).alias("total_revenue"),
        )
    )
    customer_count, latest_date = customers.agg(count("*"), F.max("last_day")).first()
    points = materialize(
        _standardise_features(
            customers.withColumn("recency_days", datediff(lit(latest_date), "last_day"))
        )
    )
    cluster = k_means(
        points,
        _SCALED_COLUMNS,
        _compute_revenue_band_centroids(points, customer_count, k),
        k,
    )
    return points.select("customer_key", *_RFM_COLUMNS, cluster.alias("cluster"))


def _standardise_features(customers: DataFrame) -> DataFrame:
    log_features = [
        log1p(greatest(col(column).cast("double"), lit(0.0))) for column in _RFM_COLUMNS
    ]
    stats = customers.agg(
        *(
            struct(avg(feature), stddev_pop(feature), F.min(feature) < F.max(feature))
            for feature in log_features
        )
    ).first()
    return customers.withColumns(
        {
            name: (feature - mean) / stddev if has_variance else lit(0.0)
            for name, feature, (mean, stddev, has_variance) in zip(
                _SCALED_COLUMNS, log_features, stats
            )
        }
    )


def _compute_revenue_band_centroids(
    points: DataFrame, point_count: int, k: int
) -> Centroids:
    ranked = with_surrogate_key(
        points, "position", ["total_revenue", "customer_key"], start=0
    )
    means = ranked.groupBy(expr(f"position * {k} DIV {max(point_count, 1)}")).avg(
        *_SCALED_COLUMNS
    )
    return {band: centroid for band, *centroid in means.collect()}
