"""Near-duplicate embedding detection with an epsilon grid order join (Boehm et al., SIGMOD 2001).

Unit vectors with cosine similarity of at least t are at most epsilon = sqrt(2 - 2t) apart, and so
are their projections onto the top principal axes. Vectors are sorted by the epsilon-wide grid cell
that contains their projection. The sorted sequence is then self-joined recursively: interval pairs
whose bounding boxes are more than epsilon apart are pruned, and the rest are split. Spark runs the
recursion down to block pairs, and each task continues it down to small matrix multiplications.

The join is exact, but pruning depends on the data: it improves with the threshold and with the
variance explained by the top axes. If vectors are spread uniformly over many dimensions, nearly
all block pairs must be compared.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.arrays import lengths_to_offsets, slice_batches
from rollbook.llm.frames import label_components, checkpoint_and_release
from rollbook.operators.graphs import min_component_labels
from rollbook.operators.relational import join_lookup, add_row_numbers

BLOCK_ROWS = 4096

_GRID_AXES = 12
# PCA uses at most this many leading dimensions. The join stays exact for any orthonormal axes.
_MAX_AXIS_LENGTH = 1024
_SPLIT_FACTOR = 16
_LEAF_ROWS = 512
_ROUNDING_TOLERANCE = 1e-9
_VALID_EMBEDDING_SQL = """coalesce(
    forall(embedding, x -> abs(x) < double('Infinity')) AND exists(embedding, x -> x != 0), false
)"""


def find_near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.95, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Cluster near-duplicates, returning ``n_links``, ``component_id`` and ``kept`` per ``vec_id``.

    Two rows are linked if the cosine similarity of their ``embedding``, in double precision, is at
    least ``threshold``. ``component_id`` is the minimum id in the connected component. Vectors that
    are null, empty or zero, or contain a null or non-finite value, never match; nor do vectors of
    different lengths. Identical vectors are deduplicated before comparison. Duplicate rows produce
    one output row, and rows with a null id are dropped.
    """
    df = vectors.select(F.col("vec_id").cast("long"), "embedding").where(
        "vec_id IS NOT NULL"
    )
    df = checkpoint_and_release(
        df.dropDuplicates(["vec_id"]).selectExpr(
            "*", f"{_VALID_EMBEDDING_SQL} AS usable"
        )
    )
    valid = df.where("usable")
    unique_vectors = checkpoint_and_release(
        valid.groupBy("embedding").agg(
            F.min("vec_id").alias("node"), F.count("*").alias("copies")
        )
    )
    matches = checkpoint_and_release(
        _similarity_join(
            unique_vectors,
            _GridIndex(_principal_axes(unique_vectors), threshold),
            block_rows,
        )
    )
    degrees = matches.groupBy("node").agg(F.sum("links").alias("links"))
    components = label_components(
        matches.selectExpr("node AS a", "root AS b").distinct()
    )
    nodes = unique_vectors.join(degrees.join(components, "node"), "node", "left")
    labeled = join_lookup(valid, nodes, ["embedding"], "inner").selectExpr(
        "vec_id",
        "copies - 1 + zeroifnull(links) AS n_links",
        "coalesce(label, node) AS component_id",
    )
    invalid = df.where("NOT usable").selectExpr("vec_id", "0L", "vec_id")
    return labeled.union(invalid).selectExpr("*", "vec_id = component_id AS kept")


@dataclass(frozen=True)
class _GridIndex:
    axes: np.ndarray
    threshold: float

    @property
    def epsilon(self) -> float:
        return math.sqrt(2 - 2 * self.threshold + _ROUNDING_TOLERANCE)

    def points(self, embeddings: pa.Array) -> np.ndarray:
        return _normalize_embeddings(embeddings, len(self.axes)) @ self.axes

    def compare(self, tile: pa.Table) -> pa.Table:
        """Join a block with itself or another, returning each matched node's degree and local root."""
        tile = tile.sort_by("position")
        embeddings = tile["embedding"].combine_chunks()
        unit_vectors = _normalize_embeddings(embeddings, len(embeddings[0]))
        points = self.points(embeddings)
        nodes, copy_counts, blocks = (
            tile[name].to_numpy() for name in ("node", "copies", "block")
        )
        left_block = slice(0, np.count_nonzero(blocks == blocks[0]))
        right_block = slice(np.count_nonzero(blocks != blocks[-1]), len(tile))
        degrees = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for a, b in self._near_intervals(points, left_block, right_block):
            is_match = unit_vectors[a] @ unit_vectors[b].T >= self.threshold
            if a == b:
                is_match = np.triu(is_match, 1)
            if is_match.any():
                degrees[a] += is_match @ copy_counts[b]
                degrees[b] += copy_counts[a] @ is_match
                a_indices, b_indices = np.nonzero(is_match)
                roots = min_component_labels(
                    roots[a][a_indices], roots[b][b_indices], len(tile)
                )[roots]
        return pa.table({"node": nodes, "links": degrees, "root": nodes[roots]}).filter(
            degrees > 0
        )

    def _near_intervals(
        self, points: np.ndarray, a: slice, b: slice
    ) -> Iterator[tuple[slice, slice]]:
        if a.stop - a.start < b.stop - b.start:
            a, b = b, a
        gaps = np.maximum(
            points[a].min(0) - points[b].max(0), points[b].min(0) - points[a].max(0)
        )
        if np.linalg.norm(gaps.clip(0)) > self.epsilon:
            return
        if a.stop - a.start <= _LEAF_ROWS:
            yield a, b
            return
        middle = (a.start + a.stop) // 2
        low = slice(a.start, middle)
        high = slice(middle, a.stop)
        for pair in (
            [(low, low), (low, high), (high, high)] if a == b else [(low, b), (high, b)]
        ):
            yield from self._near_intervals(points, *pair)


def _similarity_join(
    unique_vectors: DataFrame, grid: _GridIndex, block_rows: int
) -> DataFrame:
    @F.arrow_udf("array<double>")
    def project(embeddings: pa.Array) -> pa.Array:
        return pa.array(list(grid.points(embeddings)), pa.list_(pa.float64()))

    projected = unique_vectors.withColumns(
        {"width": F.size("embedding"), "point": project("embedding")}
    )
    projected = projected.withColumn(
        "cell", F.transform("point", lambda x: F.floor(x / grid.epsilon))
    )
    ordered = add_row_numbers(projected, ["width"], ["cell", "node"])
    ordered = ordered.selectExpr("*", f"(position - 1) DIV {block_rows:d} AS block")
    tiles = _near_blocks(ordered, grid).selectExpr(
        "*", "explode(array_distinct(array(a, b))) AS block"
    )
    members = ordered.select(
        "width", "block", "position", "node", "copies", "embedding"
    )
    return (
        members.join(checkpoint_and_release(tiles), ["width", "block"])
        .groupBy("width", "a", "b")
        .applyInArrow(
            lambda tile: grid.compare(tile), "node long, links long, root long"
        )
    )


def _near_blocks(ordered: DataFrame, grid: _GridIndex) -> DataFrame:
    """Return candidate block pairs ``a`` <= ``b``, pruning top-down by bounding box distance."""
    axes = range(grid.axes.shape[1])

    def compute_bounding_boxes(df: DataFrame, blocks_per_box: int) -> DataFrame:
        return df.groupBy("width", F.expr(f"block DIV {blocks_per_box} AS block")).agg(
            F.array(*(F.min(F.col("low")[axis]) for axis in axes)).alias("low"),
            F.array(*(F.max(F.col("high")[axis]) for axis in axes)).alias("high"),
        )

    blocks = checkpoint_and_release(
        compute_bounding_boxes(
            ordered.selectExpr("*", "point AS low", "point AS high"), 1
        )
    )
    last_block = blocks.agg(F.max("block")).first()[0] or 0
    interval_sizes = [1]
    while interval_sizes[0] * _SPLIT_FACTOR <= last_block:
        interval_sizes.insert(0, interval_sizes[0] * _SPLIT_FACTOR)

    gaps = (
        f"greatest(low_a[{i}] - high_b[{i}], low_b[{i}] - high_a[{i}], 0)" for i in axes
    )
    within_epsilon = sum(F.expr(gap) ** 2 for gap in gaps) <= grid.epsilon**2
    pairs = blocks.where("block = 0").selectExpr("width", "block AS a", "block AS b")
    for interval_size in interval_sizes:
        for side in ("a", "b"):
            children = F.expr(
                f"explode(sequence({side} * {_SPLIT_FACTOR}, ({side} + 1) * {_SPLIT_FACTOR} - 1))"
            )
            boxes = compute_bounding_boxes(blocks, interval_size).toDF(
                "width", side, f"low_{side}", f"high_{side}"
            )
            pairs = pairs.withColumn(side, children).join(boxes, ["width", side])
        pairs = pairs.where("a <= b").where(within_epsilon).select("width", "a", "b")
    return pairs


def _principal_axes(unique_vectors: DataFrame) -> np.ndarray:
    """Return the top eigenvectors of the normalized vectors' covariance matrix, as columns."""
    max_dim = unique_vectors.agg(F.max(F.size("embedding"))).first()[0] or 1
    size = min(max_dim, _MAX_AXIS_LENGTH) + 1

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Prepend a column of ones so that one product gives the count, sums and second moments.
        total = np.zeros((size, size))
        for batch in slice_batches(batches, "embedding"):
            augmented = np.insert(
                _normalize_embeddings(batch["embedding"], size - 1), 0, 1.0, axis=1
            )
            total += augmented.T @ augmented
        yield pa.record_batch({"place": np.arange(total.size), "value": total.ravel()})

    sums = (
        unique_vectors.mapInArrow(accumulate_moments, "place long, value double")
        .groupBy("place")
        .sum("value")
    )
    flat_indices, values = (column.to_numpy() for column in sums.toArrow().columns)
    moments = np.zeros((size, size))
    moments.flat[flat_indices] = values
    scatter = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) / max(
        moments[0, 0], 1
    )
    return np.linalg.eigh(scatter).eigenvectors[:, ::-1][:, :_GRID_AXES].copy()


def _normalize_embeddings(embeddings: pa.Array, width: int) -> np.ndarray:
    """L2-normalize the vectors, then truncate or zero-pad them to ``width``."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    rows = np.repeat(np.arange(len(lengths)), lengths)
    starts = lengths_to_offsets(lengths)[:-1]
    values = embeddings.flatten().to_numpy().astype(np.float64)
    # Scaling by a power of two is exact, and keeps the squares from overflowing.
    values = np.ldexp(
        values, -np.frexp(np.maximum.reduceat(np.abs(values), starts))[1][rows]
    )
    values /= np.sqrt(np.add.reduceat(values**2, starts))[rows]
    columns = np.arange(len(values)) - starts[rows]
    matrix = np.zeros((len(lengths), width))
    in_bounds = columns < width
    matrix[rows[in_bounds], columns[in_bounds]] = values[in_bounds]
    return matrix
