"""Connected components and hierarchy resolution in a logarithmic number of iterations.

Each iteration is materialized to shared storage, which keeps query plans small and limits
recomputation after an executor failure to the current iteration.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.grain import SCOPE_KEY
from rollbook.operators.relational import join_lookup
from rollbook.runtime import materialize, pickle_module_by_value

pickle_module_by_value(__name__)

_EDGES_PER_TASK = 250_000


def add_components(
    df: DataFrame, node_key: Sequence[str], link_exprs: Sequence[Column]
) -> DataFrame:
    """Add a ``component`` ID that groups nodes transitively connected by shared link values.

    ``node_key`` lists the columns that identify a node. ``link_exprs`` are string expressions, and
    null values create no edges. Each node with a given value gets one edge to the smallest node
    with that value, so the edge count is linear rather than quadratic even for very common
    values. ``df`` is scanned several times.
    """
    df = df.withColumn(
        "node", F.to_json(F.array(*(F.col(c).cast("string") for c in node_key)))
    )
    node_links_df = df.select(
        "node", F.posexplode(F.array(*link_exprs)).alias("kind", "link")
    ).dropna()
    hubs_df = (
        node_links_df.groupBy("link", "kind")
        .agg(F.min("node").alias("hub"), F.max("node").alias("last"))
        .where("hub != last")
    )
    edges_df = join_lookup(
        node_links_df, hubs_df, ["link", "kind"], "inner"
    ).selectExpr("hub AS a", "node AS b")
    labeled_df = join_lookup(df, connected_components(edges_df), ["node"])
    return labeled_df.withColumn("component", F.coalesce("component", "node")).drop(
        "node"
    )


def connected_components(
    edges_df: DataFrame, edges_per_task: int = _EDGES_PER_TASK
) -> DataFrame:
    """Return the ``component`` of each ``node`` in the edge list (``a``, ``b``), ignoring self-loops.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020). Each iteration labels every
    node with its lowest-ranked neighbor under a random ranking, then merges nodes with the same
    label. This removes a constant fraction of the nodes regardless of graph topology, and fully
    contracted components drop out. A neighbor is any node reachable through the edges of one
    partition, so few iterations are usually needed, and the loop ends once the edges fit in a
    single partition.
    """
    edges_df = materialize(edges_df.where("a != b"))
    components_df = edges_df.selectExpr("a AS node", "b AS component").where("false")
    label_history = []
    while num_partitions := math.ceil(edges_df.count() / edges_per_task):
        partitioned_df = (
            edges_df.repartitionByRange(num_partitions, "a", "b")
            if num_partitions > 1
            else edges_df.coalesce(1)
        )
        labels_df = materialize(
            _min_rank_neighbor(partitioned_df, seed=len(label_history))
        )
        label_history.append(labels_df)
        if num_partitions == 1:
            break
        for endpoint in ("a", "b"):
            relabeled_df = join_lookup(
                edges_df,
                labels_df.withColumnRenamed("node", endpoint),
                [endpoint],
                "inner",
            )
            edges_df = relabeled_df.drop(endpoint).withColumnRenamed("label", endpoint)
        contracted_df = edges_df.where("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges_df = materialize(contracted_df.distinct())
    if label_history:
        components_df = label_history.pop().withColumnRenamed("label", "component")
    for labels_df in reversed(label_history):
        resolved_df = join_lookup(
            labels_df, components_df.withColumnRenamed("node", "label"), ["label"]
        )
        components_df = materialize(
            resolved_df.selectExpr("node", "coalesce(component, label) AS component")
        )
    return components_df


def _min_rank_neighbor(edges_df: DataFrame, seed: int) -> DataFrame:
    node_type = edges_df.schema["a"].dataType.simpleString()
    ranked_df = edges_df.selectExpr(
        "a", "b", f"xxhash64({seed}, a) AS rank_a", f"xxhash64({seed}, b) AS rank_b"
    )
    candidates_df = ranked_df.mapInArrow(
        _label_nodes, f"node {node_type}, rank bigint, label {node_type}"
    )
    return candidates_df.groupBy("node").agg(F.min_by("label", "rank").alias("label"))


def _label_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each node with the lowest-ranked node reachable within this partition."""
    if not (batch_list := list(batches)):
        return
    edges = pa.concat_batches(batch_list)
    endpoints = pa.concat_arrays([edges["a"], edges["b"]])
    ranks = np.concatenate([edges["rank_a"], edges["rank_b"]])
    # Index the nodes in rank order so that the smallest index has the lowest rank.
    rank_order = np.argsort(ranks)
    nodes = endpoints.take(rank_order).dictionary_encode()
    node_indices = np.empty_like(rank_order)
    node_indices[rank_order] = nodes.indices
    node_ranks = np.empty(len(nodes.dictionary), dtype=np.int64)
    node_ranks[node_indices] = ranks
    roots = min_component_labels(*np.split(node_indices, 2), len(nodes.dictionary))
    columns = [nodes.dictionary, node_ranks[roots], nodes.dictionary.take(roots)]
    yield pa.record_batch(columns, names=["node", "rank", "label"])


def min_component_labels(
    src: np.ndarray, dst: np.ndarray, node_count: int
) -> np.ndarray:
    """Return the smallest node index in each node's component, given edges ``src``-``dst``."""
    roots = np.arange(node_count)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def resolve_hierarchy(
    nodes_df: DataFrame, id_column: str, parent_column: str
) -> DataFrame:
    """Compute ``status``, ``top_id``, ``depth`` and ``descendants`` for each node within its scope.

    The status is ``rooted`` if the ancestor path reaches a root, ``broken`` if it ends at a missing
    parent, or ``cycle`` if it never ends, in which case the other three columns are null.

    After k iterations of pointer jumping, ``jump`` is the ancestor 2^k levels up and ``size``
    counts the nodes fewer than 2^k levels down. The row count never exceeds the node count. If an
    iteration resolves no new paths, all remaining paths lead to cycles.
    """
    node_key = [*SCOPE_KEY, "id"]
    nodes_df = materialize(
        nodes_df.select(*SCOPE_KEY, id_column, parent_column).toDF(*node_key, "parent")
    )
    parents_df = nodes_df.selectExpr(*SCOPE_KEY, "id AS parent", "id AS jump")
    paths_df = materialize(
        join_lookup(nodes_df, parents_df, [*SCOPE_KEY, "parent"]).selectExpr(
            *node_key,
            "jump",
            "id AS top_id",
            "IF(parent IS NULL, 'rooted', 'broken') AS status",
            "IF(jump IS NULL, 0L, 1L) AS depth",
            "1L AS size",
        )
    )
    prev_unresolved_count = None
    unresolved_count = paths_df.where("jump IS NOT NULL").count()
    while unresolved_count not in (0, prev_unresolved_count):
        paths_df = materialize(_pointer_jumping_step(paths_df))
        prev_unresolved_count = unresolved_count
        unresolved_count = paths_df.where("jump IS NOT NULL").count()
    return paths_df.selectExpr(
        *SCOPE_KEY,
        f"id AS `{id_column}`",
        "IF(jump IS NULL, status, 'cycle') AS status",
        "IF(jump IS NULL, top_id, NULL) AS top_id",
        "IF(jump IS NULL, CAST(depth AS INT), NULL) AS depth",
        "IF(jump IS NULL, size - 1, NULL) AS descendants",
    )


def _pointer_jumping_step(paths_df: DataFrame) -> DataFrame:
    ancestors_df = paths_df.selectExpr(
        *SCOPE_KEY, "id AS jump", "struct(jump, top_id, status, depth) AS above"
    )
    descendant_counts_df = paths_df.groupBy(*SCOPE_KEY, F.col("jump").alias("id")).agg(
        F.sum("size").alias("below")
    )
    return (
        join_lookup(paths_df, ancestors_df, [*SCOPE_KEY, "jump"])
        .join(descendant_counts_df, [*SCOPE_KEY, "id"], "left")
        .selectExpr(
            *SCOPE_KEY,
            "id",
            "above.jump AS jump",
            "coalesce(above.top_id, top_id) AS top_id",
            "coalesce(above.status, status) AS status",
            "depth + coalesce(above.depth, 0) AS depth",
            "size + coalesce(below, 0) AS size",
        )
    )
