"""Detect cliques of near-duplicates from set sizes alone, so that the matrix product can skip their edges.

A block's core is the set of columns present in a majority of its rows. Two rows containing a and b of the core's w
shingles share at least a + b - w. Rows for which this lower bound meets the similarity threshold are all connected
and form a clique, whose edges can be counted in linear rather than quadratic time.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, count, inline, struct, xxhash64

from tillhouse.llm.incidence import is_similar
from tillhouse.operators.joins import join_lookup
from tillhouse.sources.storage import Scratch


def find_clique_members(
    matrix_df: DataFrame, pairs_df: DataFrame, threshold: Fraction, scratch: Scratch
) -> DataFrame:
    """Return each member's `doc_id`, its `clique`, the clique's `smallest` id, and its in-clique degree (`links`).

    Rows of each `guest` block in `pairs_df` are compared with the core of its highest-load `host`, which regroups
    near-duplicates spread across several blocks. A row is a member if the bound meets the threshold against a row with
    the same size and core overlap. The bound is linear, so it then holds for any two members.
    """
    top_host = F.max(struct("host_load", "host", "host_rows")).alias("heaviest")
    block_hosts_df = scratch.store(
        pairs_df.groupBy("guest")
        .agg(top_host)
        .selectExpr("guest AS block", "heaviest.*")
    )
    members_df = scratch.store(
        join_lookup(
            _get_block_entries(matrix_df, block_hosts_df),
            scratch.store(_compute_block_cores(matrix_df, block_hosts_df)),
            "cell",
        )
        .groupBy("doc_id", "size", "copies", "host", "core_size")
        .agg(F.sum("weight").alias("held"))
        .filter(
            is_similar(2 * col("held") - col("core_size"), 2 * col("size"), threshold)
        )
        .select("doc_id", "copies", xxhash64("host").alias("clique"))
    )
    totals_df = members_df.groupBy("clique").agg(
        F.min("doc_id").alias("smallest"), F.sum("copies").alias("together")
    )
    joined_df = join_lookup(members_df, scratch.store(totals_df), "clique")
    return joined_df.selectExpr(
        "doc_id", "clique", "smallest", "together - copies AS links"
    )


def _compute_block_cores(matrix_df: DataFrame, block_hosts_df: DataFrame) -> DataFrame:
    """Return each `cell` in a host's core, with the core size. A core has under twice the average row's cell count."""
    hosts_df = block_hosts_df.withColumn("block", col("host")).distinct()
    return (
        _get_block_entries(matrix_df, hosts_df)
        .groupBy("host", "host_rows", "cell")
        .agg(F.min("weight").alias("weight"), count("*").alias("holders"))
        .filter("2 * holders > host_rows")
        .select(
            "cell", F.sum("weight").over(Window.partitionBy("host")).alias("core_size")
        )
    )


def _get_block_entries(matrix_df: DataFrame, block_hosts_df: DataFrame) -> DataFrame:
    """Explode the rows of the blocks in `block_hosts_df` into matrix entries, keyed by host and column."""
    entries = inline(arrays_zip("columns", "weights")).alias("column", "weight")
    entries_df = join_lookup(matrix_df, block_hosts_df, "block").select(
        "doc_id", "size", "copies", "host", "host_rows", entries
    )
    return entries_df.withColumn("cell", struct("host", "column"))
