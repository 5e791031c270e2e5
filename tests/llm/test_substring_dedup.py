import random

import numpy as np
import pyarrow as pa
import pytest

from rollbook.llm.blocks import BlockPacker
from rollbook.llm.frames import select_texts_with_id
from rollbook.llm.substring_dedup import (
    GROUP_BYTES,
    remove_repeated_spans,
    find_repeated_spans,
)
from tests.llm.corpus import (
    collect_by_id,
    documents,
    edited,
    random_words,
    scattered,
    split_words,
)


def brute_force_dedup(texts, ngram_size):
    seen = set()
    for doc_id, text in sorted(texts.items()):
        words = split_words(text)
        ngrams = [
            tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)
        ]
        removed_positions = {
            i + offset
            for i, gram in enumerate(ngrams)
            if gram in seen
            for offset in range(ngram_size)
        }
        seen.update(ngrams)
        yield doc_id, (
            [word for i, word in enumerate(words) if i not in removed_positions],
            len(removed_positions),
        )


@pytest.mark.parametrize(
    ("min_words", "group_bytes"),
    [(13, GROUP_BYTES), (13, 3000), (2, GROUP_BYTES)],
    ids=["roomy groups", "crowded at every prefix length", "short windows"],
)
def test_substring_dedup_matches_brute_force(spark, min_words, group_bytes):
    rng = random.Random(6)
    passages = [random_words(rng, n) for n in (12, 13, 14, 30, 70, 70)]
    passages += [["la"] * 30, ["la", "li"] * 15, rng.choices("ab", k=200)]
    boilerplate = random_words(rng, 20)

    def make_text(doc_id):
        words = random_words(rng, rng.randrange(15)) + (
            boilerplate if doc_id % 3 == 0 else []
        )
        for passage in rng.sample(passages, rng.randrange(3)):
            words += edited(rng, passage[rng.randrange(3) :], rng.randrange(3))
        return "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in words)

    texts = {n: make_text(n) for n in rng.sample(range(-100, 2000), 150)}
    texts |= {3000: None, 3001: "", 3002: " \n", 3003: " ".join(boilerplate).upper()}
    rows = [*texts.items(), *list(texts.items())[:20], (None, " ".join(boilerplate))]
    with scattered(spark, batch_rows=40):
        deduplicated_df = remove_repeated_spans(
            documents(spark, rows), min_words, group_bytes
        )
        actual = collect_by_id(deduplicated_df, "text", "n_removed")
    assert [actual[n] for n in (3000, 3001, 3002)] == [(None, 0), ("", 0), (" \n", 0)]
    expected = dict(brute_force_dedup(texts, min_words)) | {None: (boilerplate, 0)}
    assert {
        n: (split_words(text), n_removed) for n, (text, n_removed) in actual.items()
    } == expected


def test_repeated_spans_are_maximal_in_long_documents(spark):
    words = [f"w{n}" for n in range(400_000)]
    near_duplicate = [
        *words[:20],
        "new",
        *words[100:399_000],
        *words[50:63],
        "new",
        *words[:12],
    ]
    docs = documents(spark, enumerate(map(" ".join, (words, near_duplicate))))
    assert collect_by_id(find_repeated_spans(docs), "starts", "stops") == {
        1: ([0, 21], [20, 398_934])
    }


def test_preserves_whitespace_in_remaining_text(spark):
    docs = documents(spark, enumerate(["a b c", " Title\n\na  b\nc rest\tof it\n"]))
    assert collect_by_id(remove_repeated_spans(docs, 3), "text")[1] == (
        " Title\n\nrest\tof it\n",
    )


def test_empty_input_returns_no_rows(spark):
    assert not remove_repeated_spans(documents(spark, [])).collect()


def test_multi_pass_packing_routes_records_to_their_groups(spark):
    schema = pa.schema({"group": pa.int32(), "doc_id": pa.int64()})
    packer = BlockPacker(schema, groups=50, fan_out=4)

    def assign_groups(batch):
        doc_ids = batch["doc_id"].to_numpy()
        return pa.record_batch([(doc_ids % 50).astype(np.int32), doc_ids], schema)

    texts_df = select_texts_with_id(documents(spark, enumerate("x" * 1000)))
    blocks = packer.blocks(texts_df, assign_groups).toArrow()
    actual = [
        (doc_id, blocks["group"][n].as_py())
        for n in range(len(blocks))
        for doc_id in packer.unpack(blocks.slice(n, 1))["doc_id"].to_pylist()
    ]
    assert sorted(actual) == [(n, n % 50) for n in range(1000)]
