"""Word tokenization shared by all operators. Words are delimited by ASCII whitespace."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.llm.arrays import as_bytes, lengths_to_offsets, concat_ranges, mix_hash64

WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = b" \t\n\v\f\r"
# UTF-8 continuation bytes. Every other byte starts a code point.
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(column, F.lit(""))


def word_list(column: str = "text") -> Column:
    return F.regexp_extract_all(text_or_empty(column), F.lit(WORD), 0)


def word_count(column: str = "text") -> Column:
    return F.size(word_list(column)).cast("long")


class FlattenedWords:
    """The words of a batch of texts, flattened into one array.

    ``values`` holds each word and ``rows`` the index of its source text. ``counts`` holds the word
    count of each text, and ``offsets`` the index at which each text's words start.
    """

    def __init__(self, texts: pa.Array) -> None:
        token_lists = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(token_lists.flatten()).to_numpy() > 0
        self.values = token_lists.flatten().filter(is_word)
        self.rows = pc.list_parent_indices(token_lists).to_numpy()[is_word]
        self.counts = np.bincount(self.rows, minlength=len(texts))
        self.offsets = lengths_to_offsets(self.counts)

    def __len__(self) -> int:
        return len(self.values)

    @property
    def vocabulary(self) -> pa.Array:
        """The distinct words."""
        return self._encoded.dictionary

    @property
    def codes(self) -> np.ndarray:
        """The vocabulary index of each word."""
        return self._encoded.indices.to_numpy()

    @cached_property
    def room(self) -> np.ndarray:
        """The number of words remaining in the text at each position, including the current one."""
        return self.offsets[1:][self.rows] - np.arange(len(self))

    def phrase_hashes(self, width: int) -> np.ndarray:
        """Return a 64-bit hash of the ``width``-gram at each word, truncated at its text's end."""
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, as_bytes(self.vocabulary)), np.uint64
        )
        word_hashes = np.concatenate(
            [vocab_hashes[self.codes], np.zeros(width, np.uint64)]
        )
        ngram_hashes = word_hashes[: len(self)]
        for offset in range(1, width):
            ngram_hashes = mix_hash64(ngram_hashes) + word_hashes[
                offset : offset + len(self)
            ] * (self.room > offset)
        return ngram_hashes

    def phrases(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return the given word spans as strings, joined with single spaces."""
        span_words = self.values.take(concat_ranges(starts, lengths))
        word_lists = pa.LargeListArray.from_arrays(
            lengths_to_offsets(lengths), span_words
        )
        return pc.binary_join(word_lists, pa.scalar(" ", span_words.type))

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.values.dictionary_encode()
