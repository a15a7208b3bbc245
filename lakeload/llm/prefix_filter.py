"""Lossless prefix filtering for buckets that are too large for pairwise comparison.

Sort each document's shingles by ascending document frequency. Two documents cannot be similar if, in either one,
too few shingles follow their first shared shingle (Xiao, Wang, Lin and Yu, 2008). Each document is therefore
indexed only by its prefix of rarest shingles, and not at all if too many of its shingles are unique. As a result,
neither shared boilerplate nor the common source text of loosely similar documents generates candidate pairs.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeload.llm.arrays import Batches, sizes_to_offsets
from lakeload.llm.corpus import filter_most_frequent
from lakeload.operators.joins import lookup_join
from lakeload.runtime import stage_as_parquet

# Maximum number of high-frequency shingles sent to each task so they can be ranked without a shuffle.
MAX_HOT_SHINGLES = 100_000


def find_candidate_pairs(
    shingle_sets: DataFrame, percent: int, block_size: int
) -> DataFrame:
    """Return cross-component candidate pairs (`a`, `b`), including all with Jaccard similarity of at least `percent`.

    `shingle_sets` must be a materialized table of each `node` with its `component` and distinct `shingles`.
    """
    postings = stage_as_parquet(
        _prefix_shingles(shingle_sets, percent, block_size), "rarest-shingles"
    )

    # Pick each shingle's best-scoring component as `main`. However large, it needs no internal comparisons.
    overlap_score = F.col("reach") / F.col("size") + F.hash("component") / 2**52
    shingle_stats = postings.groupBy("shingle").agg(
        F.min("size").alias("least_size"),
        F.max_by("component", overlap_score).alias("main"),
        F.ceil(F.count("*") / block_size).alias("blocks"),
    )
    candidates = lookup_join(postings, shingle_stats, ["shingle"], "inner").filter(
        _jaccard_condition("reach", "size", "least_size", percent)
    )
    candidates = stage_as_parquet(candidates.drop("least_size"), "hopeful-shingles")

    outsiders = candidates.filter("component != main").withColumn(
        "block", F.expr("explode(sequence(0, blocks - 1))")
    )
    members = candidates.select(
        "shingle",
        F.pmod(F.xxhash64("node"), "blocks").alias("block"),
        F.struct("*").alias("b"),
    )
    return (
        outsiders.join(members.hint("merge"), ["shingle", "block"])
        .filter("component != b.component")
        .filter(_jaccard_condition("least(reach, b.reach)", "size", "b.size", percent))
        .selectExpr("least(node, b.node) AS a", "greatest(node, b.node) AS b")
        .distinct()
    )


def _prefix_shingles(
    shingle_sets: DataFrame, percent: int, hot_threshold: int
) -> DataFrame:
    """Return one row per shared `shingle` in each node's prefix.

    `reach` is the upper bound on overlap: it counts that shingle and the node's more frequent ones.
    """
    partial_counts = (
        shingle_sets.select("shingles")
        .mapInArrow(_count_document_frequencies, "shingle long, holders long")
        .groupBy("shingle")
    )
    shared_shingles = stage_as_parquet(
        partial_counts.agg(F.sum("holders").alias("holders")).filter("holders > 1"),
        "shared-shingles",
    )
    hot_shingles = filter_most_frequent(
        shared_shingles.filter(F.col("holders") > hot_threshold),
        "holders",
        MAX_HOT_SHINGLES,
    ).toArrow()
    hot_shingles = hot_shingles.sort_by(
        [("holders", "descending"), ("shingle", "ascending")]
    )

    def drop_hot_shingles(arrays: pa.Array) -> pa.Array:
        """Drop the hot shingles known to rank in the most frequent `percent` of their set."""
        shingles = arrays.flatten().to_numpy()
        pruned_sets = []
        ranks = (
            pc.index_in(arrays.flatten(), hot_shingles["shingle"])
            .fill_null(len(hot_shingles))
            .to_numpy()
        )
        for start, stop in pairwise(
            sizes_to_offsets(arrays.value_lengths().to_numpy())
        ):
            num_dropped = min(
                (ranks[start:stop] < len(hot_shingles)).sum(),
                (percent * (stop - start) - 1) // 100,
            )
            pruned_sets.append(
                shingles[start + np.argsort(ranks[start:stop])[num_dropped:]]
            )
        return pa.array(pruned_sets, pa.list_(pa.int64()))

    remaining = F.arrow_udf(drop_hot_shingles, "array<long>")("shingles")
    pruned = shingle_sets.select(
        "node",
        "component",
        F.size("shingles").cast("long").alias("size"),
        remaining.alias("rest"),
    )
    exploded = pruned.selectExpr(
        "*", "size - size(rest) AS left_out", "explode_outer(rest) AS shingle"
    )
    max_overlap = F.col("left_out") + F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("holders"), "shingle")
    )
    ranked = lookup_join(exploded, shared_shingles, ["shingle"], "inner").withColumn(
        "reach", max_overlap
    )
    return ranked.filter(f"100 * reach >= {percent} * size").select(
        "shingle", "node", "component", "size", "reach"
    )


def _count_document_frequencies(batches: Batches) -> Batches:
    for batch in batches:
        shingles, doc_frequencies = np.unique(
            batch["shingles"].flatten().to_numpy(), return_counts=True
        )
        yield pa.record_batch({"shingle": shingles, "holders": doc_frequencies})


def _jaccard_condition(overlap: str, size: str, other_size: str, percent: int) -> str:
    return f"100 * {overlap} >= {percent} * ({size} + {other_size} - {overlap})"
