import itertools
import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rollbook.llm.curve import hilbert_keys
from rollbook.llm.frames import read_table
from rollbook.llm.packing import PackingRules, assemble_sequences, pack_documents
from rollbook.llm.queries import DEFAULT_TOKENIZER, packed_pieces
from rollbook.llm.tokenizing import TextEncoder
from tests.llm.corpus import documents, random_words, scattered


@pytest.fixture(scope="module")
def tokenizer_file():
    return Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(tokenizer_file, name):
    rng = random.Random(1)
    tokenizer_json = tokenizer_file.with_name(name).read_text("utf-8")
    fragments = [
        *"aBe  .,,!'s1\n\t\vΣİ𝄞漢\0\x1c\x85 ̸́=<",
        "'ll",
        "<|endoftext|>",
        "The",
    ]
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = TextEncoder(tokenizer_json, cache_bytes=20_000)
    for length in (0, 1, 8, 8, 40, 40, 3, 40):
        texts = ["".join(rng.choices(fragments, k=length)) for _ in range(200)]
        assert encoder.encode(pa.array(texts)).to_pylist() == [
            encode_text(tokenizer, t) for t in texts
        ]


def test_packs_every_token_exactly_once_without_gaps(spark, tokenizer_file):
    rng = random.Random(2)
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    texts = [" ".join(random_words(rng, rng.randrange(90))) for _ in range(60)]
    data = [*enumerate([*texts, None, "", "long text " * 20_000]), (None, "no id")]
    data += [(0, texts[0])] * 2
    rules = PackingRules(str(tokenizer_file), sequence_length=64)
    with scattered(spark):
        pieces = pack_documents(documents(spark, data), rules).collect()

    tokens_by_doc = defaultdict(list)
    global_offset = 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        token_ids = tokens_by_doc[piece.doc_id, piece.copy, piece.doc_tokens]
        assert (piece.sequence_id, piece.offset, piece.start) == (
            *divmod(global_offset, 64),
            len(token_ids),
        )
        assert 0 < len(piece.ids) / 4 == piece.length <= 64 - piece.offset
        token_ids += np.frombuffer(piece.ids, "<u4").tolist()
        global_offset += piece.length
    copy_indices = [0] * (len(data) - 2) + [1, 2]
    docs_with_eos = [
        (n, copy, [*encode_text(tokenizer, text), 1])
        for (n, text), copy in zip(data, copy_indices)
    ]
    assert tokens_by_doc == {(n, copy, len(ids)): ids for n, copy, ids in docs_with_eos}


@pytest.mark.parametrize(
    ("n_docs", "last"), [(0, None), (11, [1] * 3 + [9] * 5), (10, [1, 1])]
)
def test_pads_short_sequence_unless_length_is_power_of_two(
    spark, tokenizer_file, n_docs, last
):
    rules = PackingRules(str(tokenizer_file), sequence_length=8, pad_id=9)
    pieces_df = pack_documents(documents(spark, enumerate([""] * n_docs)), rules)
    sequences = sorted(assemble_sequences(pieces_df, rules).collect())
    expected = [[1] * 8, last] if last else []
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in sequences] == expected


def test_packing_order_clusters_sample_documents_by_language(
    spark, sample_dir, tokenizer_file
):
    docs_df = read_table(spark, sample_dir, "documents")
    first_pieces_df = (
        packed_pieces(spark, sample_dir).where("start = 0").join(docs_df, "doc_id")
    )
    ordered_docs = first_pieces_df.orderBy("sequence_id", "offset").collect()
    shuffled_docs = random.Random(0).sample(ordered_docs, len(ordered_docs))

    def count_language_changes(docs):
        return sum(a.lang != b.lang for a, b in itertools.pairwise(docs))

    assert (
        count_language_changes(ordered_docs) < count_language_changes(shuffled_docs) / 2
    )
    token_ids = encode_text(
        Tokenizer.from_file(str(tokenizer_file)), ordered_docs[0].text
    ) + [1]
    assert ordered_docs[0].ids_crc32 == zlib.crc32(np.array(token_ids[:2048], "<u4"))
