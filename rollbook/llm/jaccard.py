"""Near-duplicate document grouping using an exact n-gram Jaccard join on parity sketches.

Similar sets must match on at least one sketch word in a common size band (see ``sketches``).
Using those words, the *signatures*, as join keys therefore gives no false negatives. The following
steps avoid enumerating all pairs of a large group:

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Prune sketches with more unique words than a match may differ in. This eliminates most documents
   while shuffling only a few bytes per word.
3. Prefix-filter the rest to their rarest signatures, which keeps boilerplate out of the join.
4. Compare documents within blocks that share a signature, which connects most of each group.
5. For signatures that still span several groups, compare the cross-group pairs in tiles.

Each comparison filters on the Hamming distance of the folded sketches, then verifies the full sets.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rollbook.llm.arrays import (
    is_duplicated,
    factorize,
    factorize_pairs,
    representative_indices,
    mix_hash64,
    slice_batches,
)
from rollbook.llm.blocks import BlockPacker
from rollbook.llm.frames import (
    label_components,
    select_texts_with_id,
    checkpoint_and_release,
)
from rollbook.llm.sketches import (
    JaccardSimilarity,
    build_parity_sketches,
    hamming_distances,
    get_set_sizes,
)
from rollbook.operators.relational import join_lookup, group_window
from rollbook.runtime import get_shuffle_partitions

BLOCK_DOCS = 1024

# Documents with more shingles than this use proportionally more of a block's capacity.
_TYPICAL_SHINGLE_COUNT = 1024
_FINGERPRINTS_PER_GROUP = 2_000_000
_CELL_KEY = ["cell", "band"]
_PROFILE_SCHEMA = "doc_id long, n_shingles long, digest binary"
_SIGNATURE_SCHEMA = "doc_id long, size long, band int, spare int, signature long"
_EDGE_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64(), "jaccard": pa.float64()})
_FINGERPRINT_SCHEMA = pa.schema(
    {
        "group": pa.int32(),
        "mark": pa.int32(),
        "asks": pa.bool_(),
        "doc_id": pa.int64(),
        "band": pa.int32(),
        "spare": pa.int32(),
    }
)


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_docs: int = BLOCK_DOCS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and the group's ``component_id`` for each document.

    A group is a connected component of the similarity graph, labeled with its minimum id. A text
    that is null or has no words has no shingles and never matches. The threshold is inclusive.
    Duplicate rows produce one output row, and rows with a null id are dropped. Each task compares
    about two blocks of ``block_docs`` documents at a time; this does not affect the result.
    """
    members, shingle_sets = _deduplicate_shingle_sets(docs, similarity)
    labeled = join_lookup(
        members,
        label_components(_find_verified_edges(shingle_sets, similarity, block_docs)),
        ["node"],
    )
    return labeled.selectExpr(
        "doc_id", "n_shingles", "coalesce(label, node) AS component_id"
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_docs: int = BLOCK_DOCS,
) -> DataFrame:
    """Return all similar pairs ``a`` < ``b`` of distinct sets, with their ``jaccard`` similarity.

    Documents with identical sets are represented by the one with the minimum id, which is also
    paired with each of its duplicates at similarity 1. Nulls and duplicate rows are handled as in
    ``find_near_duplicate_groups``. Prefer that function when groups are enough, since the output
    here is quadratic in the group size.
    """
    members, shingle_sets = _deduplicate_shingle_sets(docs, similarity)
    signatures = _prefix_filter_signatures(shingle_sets, similarity).selectExpr(
        "*", "doc_id AS label", "1 AS nodes"
    )
    tiles = _assign_tiles(
        _build_candidate_cells(checkpoint_and_release(signatures)), block_docs
    )
    exact_pairs = members.where("node != doc_id").selectExpr(
        "node AS a", "doc_id AS b", "1D AS jaccard"
    )
    return exact_pairs.union(
        _compare_tiles(tiles, shingle_sets, similarity, every_pair=True).distinct()
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Keep the row with the minimum id in each group, unchanged, and all rows with a null id."""
    duplicates = find_near_duplicate_groups(docs, similarity).where(
        "doc_id != component_id"
    )
    retained = docs.where("doc_id IS NOT NULL").join(
        duplicates.select("doc_id"), "doc_id", "left_anti"
    )
    return docs.where("doc_id IS NULL").unionByName(retained.dropDuplicates(["doc_id"]))


def _deduplicate_shingle_sets(
    docs: DataFrame, similarity: JaccardSimilarity
) -> tuple[DataFrame, DataFrame]:
    """Return each document's ``node`` (the minimum id with the same set), and the candidate sets."""
    texts = select_texts_with_id(docs)
    profiles = texts.mapInArrow(partial(_profile_batches, similarity), _PROFILE_SCHEMA)
    profiles = checkpoint_and_release(profiles.dropDuplicates(["doc_id"]))
    by_digest = profiles.where("n_shingles > 0").groupBy("digest")
    representatives = checkpoint_and_release(
        by_digest.agg(F.min("doc_id").alias("doc_id"))
    )

    total_shingles = profiles.agg(F.sum("n_shingles")).first()[0] or 0
    prefiltered = _find_candidate_docs(texts, similarity, total_shingles)
    candidates = representatives.join(prefiltered, "doc_id", "left_semi")
    candidate_texts = texts.join(
        checkpoint_and_release(candidates.select("doc_id")), "doc_id", "left_semi"
    )
    shingle_sets = checkpoint_and_release(
        candidate_texts.mapInArrow(
            partial(_shingle_batches, similarity), "doc_id long, shingles array<long>"
        )
    )
    members = join_lookup(
        profiles, representatives.selectExpr("digest", "doc_id AS node"), ["digest"]
    )
    return members.withColumn("node", F.coalesce("node", "doc_id")), shingle_sets


def _profile_batches(
    similarity: JaccardSimilarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _shingle_batches(similarity, batches):
        sizes = get_set_sizes(batch["shingles"])
        shingle_sets = batch["shingles"].to_numpy(zero_copy_only=False)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "digest": pa.array(
                    map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                ),
            }
        )


def _shingle_batches(
    similarity: JaccardSimilarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        shingle_sets = similarity.shingle_sets(batch["text"])
        yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": shingle_sets})


def _find_candidate_docs(
    texts: DataFrame, similarity: JaccardSimilarity, total_shingles: int
) -> DataFrame:
    """Return documents that share more than ``spare`` signatures with others in at least one band."""
    num_groups = max(
        math.ceil(total_shingles / _FINGERPRINTS_PER_GROUP),
        get_shuffle_partitions(texts.sparkSession),
    )
    packer = BlockPacker(_FINGERPRINT_SCHEMA, num_groups)
    shared = (
        packer.blocks(texts, partial(_marks, similarity, num_groups))
        .groupBy("group")
        .applyInArrow(
            lambda packed: _shared(packer.unpack(packed)),
            "doc_id long, band int, spare int",
        )
    )
    return shared.groupBy("doc_id", "band", "spare").count().where("count > spare")


def _marks(
    similarity: JaccardSimilarity, groups: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Return a short fingerprint per distinct signature. Collisions only cause false positives.

    Signatures shared within the batch are subtracted from ``spare`` up front, so a frequent
    signature is shuffled only once per batch. The rest set ``asks`` to request a lookup against
    other batches. A sketch whose ``spare`` goes negative is already a candidate, so it skips the
    lookups and emits one sentinel fingerprint instead.
    """
    signature_batch = similarity.signatures(similarity.shingle_sets(batch["text"]))
    rows, bands, signatures = (
        signature_batch[name].to_numpy() for name in ("row", "band", "signature")
    )
    doc_ids = batch["doc_id"].to_numpy()[rows]
    sketch_ids = factorize_pairs(rows, bands)
    signature_codes = factorize(signatures)
    is_shared = is_duplicated(signature_codes)
    spare = (
        signature_batch["spare"].to_numpy()
        - np.bincount(sketch_ids, is_shared).astype(np.int32)[sketch_ids]
    )

    distinct_idx = representative_indices(signature_codes)
    candidate_idx = representative_indices(sketch_ids)
    candidate_idx = candidate_idx[spare[candidate_idx] < 0]
    sentinels = mix_hash64(doc_ids[candidate_idx].view(np.uint64)).view(np.int64)
    fingerprints = np.append(signatures[distinct_idx], sentinels)
    output_idx = np.append(distinct_idx, candidate_idx)
    columns = {
        "group": ((fingerprints >> 32) % groups).astype(np.int32),
        "mark": fingerprints.astype(np.int32),
        "asks": np.append(
            (~is_shared & (spare >= 0))[distinct_idx], np.ones(len(candidate_idx), bool)
        ),
        "doc_id": doc_ids[output_idx],
        "band": bands[output_idx],
        "spare": spare[output_idx],
    }
    return pa.record_batch(columns, _FINGERPRINT_SCHEMA)


def _shared(fingerprints: pa.RecordBatch) -> pa.Table:
    is_shared = is_duplicated(factorize(fingerprints["mark"].to_numpy())) | (
        fingerprints["spare"].to_numpy() < 0
    )
    matches = fingerprints.filter(
        fingerprints["asks"].to_numpy(zero_copy_only=False) & is_shared
    )
    return pa.table(matches.select(["doc_id", "band", "spare"]))


def _find_verified_edges(
    shingle_sets: DataFrame, similarity: JaccardSimilarity, block_docs: int
) -> DataFrame:
    """Return verified edges ``a``, ``b`` with the same connected components as all similar pairs."""
    signatures = checkpoint_and_release(
        _prefix_filter_signatures(shingle_sets, similarity)
    )
    # Assign each document to two cells that are partitioned differently, so edges connect blocks.
    seed_cells = F.array_distinct(
        F.array(F.min("signature"), F.max("signature"))
    ).alias("cells")
    seeds = signatures.groupBy("doc_id", "size", "band").agg(seed_cells)
    seeds = seeds.selectExpr(
        "*", "explode(cells) AS cell", "doc_id AS label", "false AS in_core"
    )
    blocks = _assign_blocks(seeds, block_docs).withColumnRenamed("block", "tile")
    seed_edges = _compare_tiles(blocks, shingle_sets, similarity, every_pair=False)

    components = label_components(seed_edges.select("a", "b")).withColumnRenamed(
        "node", "doc_id"
    )
    labeled_signatures = join_lookup(signatures, components, ["doc_id"]).withColumn(
        "label", F.coalesce("label", "doc_id")
    )
    tiles = _assign_tiles(
        _build_candidate_cells(checkpoint_and_release(labeled_signatures)), block_docs
    )
    return seed_edges.union(
        _compare_tiles(tiles, shingle_sets, similarity, every_pair=False)
    ).select("a", "b")


def _prefix_filter_signatures(
    shingle_sets: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the shared signatures among the ``slack`` + 1 rarest of each sketch.

    All sketches use the same global signature order, so the rarest signature that two similar
    sketches share is preceded in each by at most ``slack`` signatures that they do not share.
    """

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "shingles"):
            signature_batch = similarity.signatures(batch["shingles"])
            rows = signature_batch["row"].to_numpy()
            sizes = get_set_sizes(batch["shingles"])
            doc_columns = {"doc_id": batch["doc_id"].take(rows), "size": sizes[rows]}
            yield pa.record_batch(
                doc_columns
                | {c: signature_batch[c] for c in ("band", "spare", "signature")}
            )

    signatures = shingle_sets.mapInArrow(compute_signatures, _SIGNATURE_SCHEMA)
    shared_counts = signatures.groupBy("signature").count().where("count > 1")
    frequency_window = group_window(["doc_id", "band"]).orderBy(
        F.desc("count"), "signature"
    )
    return (
        join_lookup(signatures, shared_counts.hint("merge"), ["signature"], "inner")
        .withColumn("rank", F.dense_rank().over(frequency_window))
        .where("rank > spare")
        .select("doc_id", "size", "band", "signature")
    )


def _build_candidate_cells(labeled_signatures: DataFrame) -> DataFrame:
    """Build cells that cover every pair of documents with a shared signature but different ``label``.

    All documents with a given signature go to the cell of the largest group among them, the cell's
    *core*. Near-duplicates share hundreds of signatures, but still land in only one or two cells.
    """
    cells = labeled_signatures.groupBy("signature").agg(
        F.max(F.struct("nodes", "label"))["label"].alias("cell"),
        (F.min("label") != F.max("label")).alias("is_open"),
    )
    members = join_lookup(
        labeled_signatures, cells.where("is_open"), ["signature"], "inner"
    )
    members = members.select(*_CELL_KEY, "doc_id", "size", "label").distinct()
    return members.selectExpr("*", "label = cell AS in_core")


def _assign_blocks(members: DataFrame, block_docs: int) -> DataFrame:
    """Hash-partition each cell's members into bounded blocks, numbering non-core blocks first."""
    weight_sql = f"greatest(size, {_TYPICAL_SHINGLE_COUNT})"
    capacity = _TYPICAL_SHINGLE_COUNT * block_docs
    cells = members.groupBy(*_CELL_KEY).agg(
        F.expr(
            f"ceil(sum(IF(in_core, 0, {weight_sql})) / {capacity:d}) AS outer_blocks"
        ),
        F.expr(
            f"ceil(sum(IF(in_core, {weight_sql}, 0)) / {capacity:d}) AS core_blocks"
        ),
        F.count("*").alias("members"),
    )
    num_blocks_sql = "IF(in_core, core_blocks, outer_blocks)"
    block = F.expr(
        f"IF(in_core, outer_blocks, 0) + pmod(xxhash64(cell, doc_id), {num_blocks_sql})"
    )
    return join_lookup(
        members, cells.where("members > 1"), _CELL_KEY, "inner"
    ).withColumn("block", block)


def _assign_tiles(members: DataFrame, block_docs: int) -> DataFrame:
    """Replicate each member per ``tile``: a pair of blocks in its cell, excluding core-core pairs."""
    other_blocks = F.expr(
        "explode(sequence(0, outer_blocks + IF(in_core, 0, core_blocks) - 1))"
    )
    paired = _assign_blocks(checkpoint_and_release(members), block_docs).withColumn(
        "other", other_blocks
    )
    tile = F.array(F.least("block", "other"), F.greatest("block", "other"))
    return paired.where("block != other").withColumn("tile", tile)


def _compare_tiles(
    tiles: DataFrame,
    shingle_sets: DataFrame,
    similarity: JaccardSimilarity,
    every_pair: bool,
) -> DataFrame:
    def find_edges(tile: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            list(_find_tile_edges(tile, similarity, every_pair)), _EDGE_SCHEMA
        )

    members = join_lookup(
        tiles.select(*_CELL_KEY, "tile", "doc_id", "label"),
        shingle_sets,
        ["doc_id"],
        "inner",
    )
    return checkpoint_and_release(
        members.groupBy(*_CELL_KEY, "tile").applyInArrow(
            find_edges, from_arrow_schema(_EDGE_SCHEMA)
        )
    )


def _find_tile_edges(
    tile: pa.Table, similarity: JaccardSimilarity, every_pair: bool
) -> Iterator[dict]:
    """Yield a tile's similar pairs: all if ``every_pair``, otherwise only those that merge groups."""
    shingles = tile["shingles"].combine_chunks()
    doc_ids = tile["doc_id"].to_numpy()
    shingle_sets = shingles.to_numpy(zero_copy_only=False)
    sizes = get_set_sizes(shingles)
    sketches = build_parity_sketches(shingles)
    labels = tile["label"].to_numpy().copy()
    for i in range(1, len(tile)):
        candidates = np.flatnonzero(labels[:i] != labels[i])
        lower_bounds = hamming_distances(sketches[i], sketches[candidates])
        candidates = candidates[
            similarity.allows(lower_bounds, sizes[i] + sizes[candidates])
        ]
        while len(candidates):
            j, candidates = candidates[0], candidates[1:]
            distance = len(
                np.setxor1d(shingle_sets[i], shingle_sets[j], assume_unique=True)
            )
            if similarity.allows(distance, total_size := sizes[i] + sizes[j]):
                a, b = sorted(doc_ids[[i, j]])
                yield {
                    "a": a,
                    "b": b,
                    "jaccard": (total_size - distance) / (total_size + distance),
                }
                if not every_pair:
                    labels[labels == labels[i]] = labels[j]
                    candidates = candidates[labels[candidates] != labels[i]]
