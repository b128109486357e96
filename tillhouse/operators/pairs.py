"""Exact co-occurrence counts of frequent item pairs, for baskets of any size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_union,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    pmod,
    row_number,
    xxhash64,
)

from tillhouse.operators.groups import with_group_totals
from tillhouse.operators.joins import join_lookup, make_sampler
from tillhouse.sources.storage import materialize


def build_basket_items(lines: DataFrame, basket_col: str, item_col: str) -> DataFrame:
    """Materialize the distinct (`basket`, `item`) rows, with each basket's item count as `size`. Nulls are dropped."""
    items = materialize(
        lines.selectExpr(f"{basket_col} AS basket", f"{item_col} AS item")
        .dropna()
        .distinct()
    )
    return materialize(with_group_totals(items, ["basket"], {"size": count("*")}))


def find_frequent_pairs(
    items: DataFrame, min_baskets: int, block_size: int = 256
) -> DataFrame:
    """Return the pairs `item_a` < `item_b` that co-occur in at least `min_baskets` baskets, with the count as `baskets`.

    `items` comes from `build_basket_items`. Two optimizations mitigate the quadratic cost of large baskets, those
    with more than `block_size` items:

    * Prefix filtering, as in set similarity joins. Each item defers its top `min_baskets - 1` large baskets by size.
      A frequent pair is still generated from the smallest basket it shares, and only these candidate pairs are
      checked against the deferred baskets. A wholesale order of the entire catalog therefore generates no candidates.
    * The remaining items of a large basket are split into blocks, and each block pair is a separate unit of work.
    """
    small_basket_pairs = _pairs_in_small_baskets(
        items.filter(col("size").between(2, block_size))
    )
    large_basket_items = items.filter(col("size") > block_size)
    if large_basket_items.isEmpty():
        return _count_pairs(small_basket_pairs).filter(col("baskets") >= min_baskets)

    largest_first = Window.partitionBy("item").orderBy(desc("size"), "basket")
    deferred_baskets = materialize(
        large_basket_items.withColumn("place", row_number().over(largest_first))
        .filter(col("place") < min_baskets)
        .groupBy("item")
        .agg(collect_list("basket").alias("aside"))
    )
    prefix_items = join_lookup(
        large_basket_items, deferred_baskets, "item", "left"
    ).filter("array_contains(aside, basket) IS NOT TRUE")
    candidates = _count_pairs(
        small_basket_pairs.unionByName(_pairs_in_blocks(prefix_items, block_size))
    )
    return _add_deferred_basket_counts(
        with_item_values(candidates, deferred_baskets, items),
        large_basket_items,
        min_baskets,
    )


def with_item_values(
    pairs: DataFrame, values: DataFrame, items: DataFrame
) -> DataFrame:
    """Add `<value>_a` and `<value>_b` to each pair from the materialized (`item`, value) lookup table `values`."""
    for side in ("a", "b"):
        # Hot keys in the baskets are also hot keys in the pairs, so sampling `items` detects the skew.
        sampler = make_sampler(items.withColumnRenamed("item", f"item_{side}"))
        lookup = values.toDF(*(f"{column}_{side}" for column in values.columns))
        pairs = join_lookup(pairs, lookup, f"item_{side}", "left", sampler)
    return pairs


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item_a", "item_b").agg(count("*").alias("baskets"))


def _pairs_in_small_baskets(items: DataFrame) -> DataFrame:
    baskets = items.groupBy("basket").agg(collect_list("item").alias("items"))
    exploded = baskets.select(explode("items").alias("item_a"), "items")
    return exploded.select("item_a", explode("items").alias("item_b")).filter(
        "item_a < item_b"
    )


def _pairs_in_blocks(items: DataFrame, block_size: int) -> DataFrame:
    blocks = (
        items.withColumn("blocks", ceil(col("size") / block_size))
        .groupBy("basket", "blocks", pmod(xxhash64("item"), "blocks").alias("block"))
        .agg(collect_list("item").alias("items"))
    )
    low_blocks = blocks.selectExpr(
        "basket",
        "block AS low",
        "explode(sequence(block, blocks - 1)) AS high",
        "items AS lows",
    )
    high_blocks = blocks.selectExpr(
        "basket",
        "explode(sequence(0, block)) AS low",
        "block AS high",
        "items AS highs",
    )
    # A sort-merge join shuffles the block pairs across all tasks; a broadcast join would keep the input partitioning.
    block_pairs = low_blocks.join(high_blocks.hint("merge"), ["basket", "low", "high"])
    return (
        block_pairs.selectExpr(
            "low = high AS same_block", "explode(lows) AS one", "highs"
        )
        .selectExpr("same_block", "one", "explode(highs) AS other")
        .filter("one < other OR NOT same_block")
        .selectExpr("least(one, other) AS item_a", "greatest(one, other) AS item_b")
    )


def _add_deferred_basket_counts(
    candidates: DataFrame, large_basket_items: DataFrame, min_baskets: int
) -> DataFrame:
    """Add baskets deferred by either item that contain both to each pair's count, and return the frequent pairs."""
    materialized = joined = materialize(
        candidates.withColumn("unchecked", array_union("aside_a", "aside_b"))
        .filter(expr("baskets + coalesce(array_size(unchecked), 0)") >= min_baskets)
        .selectExpr("item_a", "item_b", "baskets", "explode_outer(unchecked) AS basket")
        .selectExpr(
            "*",
            *(
                f"struct(basket, item_{side} AS item) AS member_{side}"
                for side in ("a", "b")
            ),
        )
    )
    for side in ("a", "b"):
        members = large_basket_items.selectExpr(
            f"struct(basket, item) AS member_{side}", f"true AS holds_{side}"
        )
        joined = join_lookup(
            joined, members, f"member_{side}", "left", make_sampler(materialized)
        )
    total = expr("max(baskets) + count_if(holds_a AND holds_b) AS baskets")
    return (
        joined.groupBy("item_a", "item_b")
        .agg(total)
        .filter(col("baskets") >= min_baskets)
    )
