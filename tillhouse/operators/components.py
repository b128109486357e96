"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, least, lit, min_by, xxhash64

from tillhouse.operators.joins import join_lookup, make_sampler
from tillhouse.sources.storage import Scratch, materialize


def with_component(input_edges: DataFrame) -> DataFrame:
    """Add `component`, the connected component's representative node, to materialized edges between `a` and `b`.

    Each iteration maps every node to the minimum of itself and its neighbours, then drops self-loops. The first uses
    the natural node order, which immediately contracts any star centred on its smallest node. Each later iteration
    uses a new pseudo-random order and removes a constant fraction of the nodes regardless of topology: a chain of n
    nodes takes about log n iterations. High-degree nodes are handled by map-side aggregation and a salted join.
    """
    with Scratch() as scratch:
        edges = input_edges.selectExpr(
            "inline(array(struct(a, b), struct(b AS a, a AS b)))"
        ).filter("a <> b")
        mappings = []
        for iteration in itertools.count():
            mappings.append(
                scratch.store(_choose_contraction_targets(edges, iteration))
            )
            relabelled = _relabel_nodes(
                _relabel_nodes(edges, "a", mappings[-1], stored=edges),
                "b",
                mappings[-1],
                stored=edges,
            )
            prev_edges, edges = edges, scratch.store(
                relabelled.filter("a <> b").distinct()
            )
            scratch.release(prev_edges)
            if edges.isEmpty():
                break
        # Compose the mappings in reverse so each join is only as large as that iteration's mapping.
        labels = mappings.pop()
        for mapping in reversed(mappings):
            labels = scratch.store(
                _relabel_nodes(mapping, "place", labels, stored=mapping)
            )
        return materialize(
            _relabel_nodes(
                input_edges.withColumn("component", col("a")), "component", labels
            )
        )


def _choose_contraction_targets(edges: DataFrame, iteration: int) -> DataFrame:
    if iteration == 0:
        return edges.groupBy("a").agg(F.min(least("a", "b")).alias("place"))
    min_endpoint = expr(
        f"IF(xxhash64({iteration}, a) < xxhash64({iteration}, b), a, b)"
    )
    return edges.groupBy("a").agg(
        min_by(min_endpoint, xxhash64(lit(iteration), min_endpoint)).alias("place")
    )


def _relabel_nodes(
    df: DataFrame, node_column: str, mapping: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    joined = join_lookup(
        df,
        mapping.toDF(node_column, "_target"),
        node_column,
        "left",
        make_sampler(stored or df),
    )
    return joined.withColumn(node_column, coalesce("_target", node_column)).select(
        *df.columns
    )
