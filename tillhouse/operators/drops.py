"""Detect drops in daily revenue."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import lag


def find_revenue_drops(daily: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the days whose `daily_revenue` is strictly below that of the previous available day in `daily`.

    Adds `prev_date` and `prev_day_revenue`; a null on either side does not count as a drop. `daily` must have one row
    for each `full_date` and `per` group, so a window partition holds at most one row per calendar day.
    """
    by_date = Window.partitionBy(*per).orderBy("full_date")
    lag_columns = {
        "prev_date": lag("full_date").over(by_date),
        "prev_day_revenue": lag("daily_revenue").over(by_date),
    }
    return daily.withColumns(lag_columns).filter("daily_revenue < prev_day_revenue")
