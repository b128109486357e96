"""Linear regression of quantity sold on discount."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tillhouse.functions.measures import safe_divide
from tillhouse.operators.star import aggregate_by_product
from tillhouse.sources.warehouse import Source, Warehouse

_MOMENTS = {
    "x": "x",
    "y": "y",
    "xx": "x * x",
    "xy": "x * y",
    "yy": "CAST(y AS decimal(10,0)) * y",
}


def discount_response(spark: SparkSession, source: Source) -> DataFrame:
    """Fit qty = intercept + slope * discount per category by least squares and return the coefficients and R-squared.

    Only purchases with a discount from 0 to 1 are included. The fit is null if a category's discounts are all equal.
    It needs only sums, which are computed exactly in hundredths and pre-aggregated by product before the product join.
    """
    wh = Warehouse(spark, source)
    purchases = wh.sales.filter("qty > 0 AND discount_pct BETWEEN 0 AND 1").selectExpr(
        "product_key",
        "CAST(discount_pct * 100 AS bigint) AS x",
        "CAST(qty * 100 AS bigint) AS y",
    )
    sums = (expr(f"sum({term}) AS {name}") for name, term in _MOMENTS.items())
    per_category = (
        aggregate_by_product(purchases, wh, count("*").alias("n"), *sums)
        .groupBy("category")
        .agg(
            F.sum("n").alias("n"),
            *(
                expr(f"sum(CAST({name} AS decimal(38,0))) AS {name}")
                for name in _MOMENTS
            ),
        )
        .withColumns(
            {
                "sxx": _centred_cross_product("x", "x"),
                "sxy": _centred_cross_product("x", "y"),
                "syy": _centred_cross_product("y", "y"),
            }
        )
    )
    slope = safe_divide("sxy", "sxx")
    return per_category.select(
        "category",
        col("n").alias("sale_count"),
        ((safe_divide("y", "n") - slope * safe_divide("x", "n")) / 100).alias(
            "intercept"
        ),
        slope.alias("slope"),
        (slope * safe_divide("sxy", "syy")).alias("r_squared"),
    )


def _centred_cross_product(a: str, b: str) -> Column:
    """Compute the sum of (a - mean a) * (b - mean b) from the raw sums.

    The integer parts of the means are subtracted exactly before casting to double, to avoid catastrophic cancellation.
    """
    int_mean_a = f"({a} DIV n)"
    int_mean_b = f"({b} DIV n)"
    shifted = f"{a}{b} - {int_mean_a} * {b} - {int_mean_b} * ({a} % n)"
    return expr(f"double({shifted}) - double({a} % n) * double({b} % n) / n")
