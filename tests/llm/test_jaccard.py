import itertools
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm.jaccard import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from rollbook.llm.sketches import (
    JaccardSimilarity,
    build_parity_sketches,
    hamming_distances,
)
from tests.llm.corpus import (
    ascii_lower,
    documents,
    edited,
    min_id_per_component,
    random_words,
    scattered,
    split_words,
)
from tests.support.inputs import multiset, rows

# Small integers all map to the same word of a sketch, which is the worst case.
HASH_SETS = st.sets(
    st.integers(-(2**63), 2**63 - 1) | st.integers(0, 500), max_size=150
)


def brute_force_dedup(texts, similarity):
    def build_shingles(text):
        words = split_words(ascii_lower(text or ""))
        width = similarity.shingle_words
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        return {tuple(words[start : start + width]) for start in starts}

    shingles = {doc_id: build_shingles(text) for doc_id, text in texts.items()}
    pairs = {
        (id_a, id_b): len(a & b) / len(a | b)
        for (id_a, a), (id_b, b) in itertools.combinations(sorted(shingles.items()), 2)
        if a and 100 * len(a & b) >= similarity.percent * len(a | b)
    }
    return pairs, {
        n: (len(shingles[n]), min_id)
        for n, min_id in min_id_per_component(shingles, pairs).items()
    }


@pytest.fixture(scope="module")
def texts():
    """Build a corpus with duplicates at size-band boundaries, boilerplate, a dense cluster and an edit chain."""
    rng = random.Random(9)
    boilerplate, corpus = random_words(rng, 60), []
    for length in (1, 4, 5, 7, 8, 12, 30, 66, 70, 130, 135, 400):
        original = random_words(rng, length)
        corpus += [
            original,
            original[: length * 4 // 5],
            [word.upper() for word in original],
        ]
        corpus += [edited(rng, original, 1 + length // 40) for _ in range(6)]
    corpus += [boilerplate + random_words(rng, rng.randint(5, 40)) for _ in range(40)]
    corpus += [edited(rng, corpus[81], rng.randint(1, 6)) for _ in range(60)]
    for _ in range(25):
        corpus.append(edited(rng, corpus[-1], 3))
    texts = [*map(" ".join, corpus), None, None, "", " \n"]
    return dict(zip(rng.sample(range(-50, 1000), len(texts)), texts))


@settings(deadline=None, database=None, max_examples=300)
@given(HASH_SETS, HASH_SETS, st.integers(0, 30), st.integers(0, 30))
def test_sketches_have_no_false_negatives(shared, extra, n_extra_a, n_extra_b):
    extra = list(extra)
    a = shared | set(extra[:n_extra_a])
    b = shared | set(extra[n_extra_a:][:n_extra_b])
    hash_sets = pa.array([sorted(a), sorted(b)], pa.list_(pa.int64()))
    sketches = build_parity_sketches(hash_sets)
    assert hamming_distances(sketches[0], sketches[1:])[0] <= len(a ^ b)
    if a and 4 * len(a & b) >= 3 * len(a | b):
        signatures = (
            JaccardSimilarity().signatures(hash_sets).sort_by("signature").to_pylist()
        )
        join_keys = [set(), set()]
        for row, band in {(s["row"], s["band"]) for s in signatures}:
            band_signatures = [
                s for s in signatures if (s["row"], s["band"]) == (row, band)
            ]
            join_keys[row] |= {
                s["signature"]
                for s in band_signatures[max(band_signatures[0]["spare"], 0) :]
            }
        assert join_keys[0] & join_keys[1]


@pytest.mark.parametrize(
    ("similarity", "block_docs"),
    [
        (JaccardSimilarity(), 1024),
        (JaccardSimilarity(), 4),
        (JaccardSimilarity(2, 40), 16),
    ],
)
def test_groups_match_brute_force(spark, texts, similarity, block_docs):
    docs_df = documents(
        spark, [*texts.items(), *list(texts.items())[::5], (None, "no id")]
    )
    with scattered(spark, batch_rows=30):
        groups = find_near_duplicate_groups(docs_df, similarity, block_docs).collect()
    assert len(groups) == len(texts)
    assert {row[0]: row[1:] for row in groups} == brute_force_dedup(texts, similarity)[
        1
    ]


def test_finds_all_similar_pairs_between_distinct_shingle_sets(spark, texts):
    all_pairs, _ = brute_force_dedup(texts, JaccardSimilarity())
    duplicate_ids = {b for (_, b), jaccard in all_pairs.items() if jaccard == 1}
    expected = [
        (a, b, jaccard)
        for (a, b), jaccard in all_pairs.items()
        if a not in duplicate_ids and (b not in duplicate_ids or jaccard == 1)
    ]
    pairs_df = find_similar_pairs(documents(spark, texts.items()), block_docs=16)
    assert rows(pairs_df, "a b jaccard") == multiset(*expected)


def test_keeps_one_row_per_group_with_inclusive_threshold(spark):
    def make_text(prefix, n_shingles):
        return " ".join(f"{prefix}{n}" for n in range(n_shingles + 4))

    texts = [
        make_text("a", 100),
        make_text("a", 75),
        make_text("b", 100),
        make_text("b", 74),
    ]
    texts += [make_text("c", 300_000), make_text("c", 290_000), None, None]
    docs_df = documents(
        spark, [*enumerate(texts), (0, texts[0]), (None, "x"), (None, "x")]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df, "doc_id") == multiset(0, 2, 3, 4, 6, 7, None, None)


def test_empty_input_returns_no_groups(spark):
    assert not find_near_duplicate_groups(documents(spark, [])).collect()
