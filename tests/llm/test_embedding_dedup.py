import math

import numpy as np
import pytest

from rollbook.llm import embedding_dedup
from rollbook.llm.embedding_dedup import find_near_duplicate_vectors
from tests.llm.corpus import documents, min_id_per_component, scattered

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def found(spark, rows, **options):
    result_df = find_near_duplicate_vectors(
        documents(spark, rows, VECTORS_SCHEMA), **options
    )
    return [tuple(row) for row in sorted(result_df.collect())]


def brute_force_dedup(matrix, threshold):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    is_similar = unit_vectors @ unit_vectors.T >= threshold
    min_ids = min_id_per_component(range(len(matrix)), np.argwhere(is_similar).tolist())
    return [(n, is_similar[n].sum() - 1, min_ids[n], min_ids[n] == n) for n in min_ids]


def test_neighbor_counts_and_groups_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centers = rng.standard_normal((40, 24))
    clustered = centers[rng.integers(0, 40, 1100)] + 0.27 * rng.standard_normal(
        (1100, 24)
    )
    matrix = np.concatenate([clustered, [centers[0]] * 300, 3 * clustered[:20]])
    rng.shuffle(matrix)
    with scattered(spark, batch_rows=100):
        assert found(
            spark, enumerate(matrix.tolist()), block_rows=700
        ) == brute_force_dedup(matrix, 0.95)


def test_prunes_distant_blocks_without_missing_pairs(spark, monkeypatch):
    rng = np.random.default_rng(2)
    block_pair_dfs = []
    original_near_blocks = embedding_dedup._near_blocks
    matrix = rng.standard_normal((1200, 3)) @ rng.standard_normal((3, 32))

    def spy_near_blocks(*args):
        block_pair_dfs.append(original_near_blocks(*args))
        return block_pair_dfs[0]

    monkeypatch.setattr(embedding_dedup, "_near_blocks", spy_near_blocks)
    actual = found(spark, enumerate(matrix.tolist()), threshold=0.997, block_rows=20)
    assert actual == brute_force_dedup(matrix, 0.997)
    assert block_pair_dfs[0].count() < math.comb(60, 2) / 4


def test_invalid_vectors_have_no_neighbors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ] * 2
    valid_vectors = [
        [1.0, 0.0],
        [1.0, -0.0],
        [1e300, 1e290],
        [1e-300, 0.0],
        [1.0, 0.0, 0.0],
    ]
    rows = list(enumerate(valid_vectors + invalid_vectors))
    expected = [(n, 3, 0, n == 0) for n in range(4)] + [
        (n, 0, n, True) for n in range(4, 17)
    ]
    assert found(spark, [*rows, *rows, (None, [1.0, 0.0])]) == expected


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_input_without_valid_vectors_has_no_duplicates(spark, rows):
    assert found(spark, rows) == [(n, 0, n, True) for n, _ in rows]
