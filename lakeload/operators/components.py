"""Connected components by randomised contraction.

Each iteration ranks the nodes randomly, merges each node into its lowest-ranked candidate and relabels
the edges. Using only direct neighbours as candidates removes a constant fraction of the nodes per
iteration, so a chain of n nodes takes about log n iterations over a shrinking graph (Bögeholz, Brand and
Todor, "In-database connected component analysis", ICDE 2020). Here the candidates include every node
reachable through the edges processed by the same task. This saves most iterations, and the
algorithm terminates once all remaining edges fit in a single task.
"""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.operators.joins import lookup_join
from lakeload.runtime import materialize, stage_as_parquet

# Approximate number of edges a task holds in memory at once.
EDGES_AT_A_TIME = 500_000


def link_by_shared_value(rows: DataFrame, node: str, value_col: str) -> DataFrame:
    """Build edges (`a`, `b`) that connect all nodes sharing a non-null value in `value_col`.

    Each node is linked only to the smallest node with that value, so n nodes produce n - 1 edges.
    """
    node_values = materialize(
        rows.dropna(subset=value_col)
        .select(F.col(node).alias("a"), value_col)
        .distinct()
    )
    hubs = node_values.groupBy(value_col).agg(
        F.min("a").alias("b"), F.count("*").alias("holders")
    )
    return (
        lookup_join(node_values, hubs.filter("holders > 1"), [value_col], "inner")
        .filter("a != b")
        .select("a", "b")
    )


def with_components(rows: DataFrame, node: str, edges: DataFrame) -> DataFrame:
    """Add a `component` label that nodes share if and only if they are connected by `edges` (`a`, `b`).

    The label is one of the component's nodes; an isolated node is its own label.
    """
    leader_mappings = []
    edges = _simplify_edges(edges)
    while num_partitions := math.ceil(edges.count() / EDGES_AT_A_TIME):
        leaders = stage_as_parquet(
            _find_leaders(edges, num_partitions, seed=len(leader_mappings)), "leaders"
        )
        leader_mappings.append(leaders)
        if num_partitions == 1:
            break
        edges = _simplify_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", leaders), "b", leaders)
        )

    labelled = rows.withColumn("component", F.col(node))
    if not leader_mappings:
        return labelled
    final_mapping = leader_mappings.pop()
    for mapping in reversed(leader_mappings):
        final_mapping = stage_as_parquet(
            _relabel_nodes(mapping, "leader", final_mapping), "leaders"
        )
    return _relabel_nodes(labelled, "component", final_mapping)


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and duplicate edges, and truncate the lineage."""
    return stage_as_parquet(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct(),
        "edges",
    )


def _find_leaders(edges: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    """Map each `node` to its `leader`: the locally reachable node with the lowest hash under `seed`."""
    ranked = edges.coalesce(num_partitions).withColumns(
        {f"rank_{end}": F.xxhash64(F.lit(seed), end) for end in "ab"}
    )
    candidates = ranked.mapInArrow(
        _propose_leaders, edges.toDF("node", "leader").schema.toNullable()
    )
    if num_partitions == 1:
        return candidates
    return candidates.groupBy("node").agg(
        F.min_by("leader", F.xxhash64(F.lit(seed), "leader")).alias("leader")
    )


def _relabel_nodes(rows: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in `column` with its leader, if it has one."""
    joined = lookup_join(rows, leaders.toDF(column, "_name"), [column], measured=True)
    return joined.withColumn(column, F.coalesce("_name", column)).drop("_name")


def _propose_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a candidate leader for each node in a partition: the lowest-ranked node of its local component."""
    for edges in _coalesce_batches(batches):
        endpoints = pa.concat_arrays(
            [*edges["a"].chunks, *edges["b"].chunks]
        ).dictionary_encode()
        node_indices = endpoints.indices.to_numpy()
        ranks = np.empty(len(endpoints.dictionary), np.int64)
        ranks[node_indices] = np.concatenate([edges["rank_a"], edges["rank_b"]])
        rank_order = np.argsort(ranks)
        nodes = endpoints.dictionary.take(rank_order)
        leader_indices = _label_local_components(
            *np.argsort(rank_order)[node_indices].reshape(2, -1), len(nodes)
        )
        yield pa.record_batch(
            [nodes, nodes.take(leader_indices)], names=["node", "leader"]
        )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine batches into tables of at least `EDGES_AT_A_TIME` edges. The last table may be smaller."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= EDGES_AT_A_TIME:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _label_local_components(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node with the smallest index in its component, given edges from `a` to `b` as 0-based indices."""
    labels = np.arange(num_nodes)
    while (labels[a] != labels[b]).any():
        np.minimum.at(
            labels, np.maximum(labels[a], labels[b]), np.minimum(labels[a], labels[b])
        )
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


# Pickle `_propose_leaders` by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
