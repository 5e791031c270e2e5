"""Encode texts as token ids using a ``tokenizers`` file."""

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rollbook.llm.arrays import as_bytes, lengths_to_offsets, slices
from rollbook.llm.words import FlattenedWords

_CACHE_BYTES = 64 << 20
_BYTES_PER_CALL = 64 << 10
_PROBE_TEXT = " It's 12  o'clock,\tisn't it?\r\n\nof the École\v(New York)\f#1 "


class TextEncoder:
    """Encodes texts as token ids without adding special tokens.

    If the tokenizer discards whitespace, encoding a text is equivalent to encoding each of its words
    separately. Most words in a corpus recur, so in that case the ids are cached per word.
    """

    def __init__(self, definition: str, cache_bytes: int = _CACHE_BYTES) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache_bytes = cache_bytes
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))
        text_ids, word_ids = (
            self._encode(pa.array(t)).flatten()
            for t in ([_PROBE_TEXT], _PROBE_TEXT.split())
        )
        self._drops_white_space = text_ids.equals(word_ids)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self._drops_white_space:
            return self._encode(texts)
        words = FlattenedWords(texts)
        ids = self._encode_words(words.vocabulary.cast(pa.string())).take(words.codes)
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        match_indices = pc.index_in(self._known_words, words)
        hits = match_indices.drop_null().to_numpy()
        misses = np.setdiff1d(np.arange(len(words)), hits, assume_unique=True)
        new_words = words.take(misses)
        new_ids = self._encode(new_words)
        ids = pa.concat_arrays(
            [self._known_ids.filter(match_indices.is_valid()), new_ids]
        )

        # Frequent words tend to be cached first, so evict the newer half when the cache is full.
        is_full = self._known_words.nbytes + self._known_ids.nbytes > self._cache_bytes
        n_retained = len(self._known_words) // 2 if is_full else len(self._known_words)
        self._known_words = pa.concat_arrays(
            [self._known_words[:n_retained], new_words]
        )
        self._known_ids = pa.concat_arrays([self._known_ids[:n_retained], new_ids])
        return ids.take(np.argsort(np.concatenate([hits, misses])))

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        lengths, ids = [], [np.empty(0, np.uint32)]
        for rows in slices(texts, _BYTES_PER_CALL):
            decoded = [text.decode(errors="replace") for text in as_bytes(texts[rows])]
            encodings = self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            lengths += map(len, id_lists)
            ids.append(np.fromiter(chain.from_iterable(id_lists), np.uint32))
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), np.concatenate(ids)
        )
