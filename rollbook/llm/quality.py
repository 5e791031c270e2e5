"""Quality filters based on word statistics and compression ratios.

Prose of a given length compresses to a fairly narrow band of ratios. Text below that band is
repetitive, and text above it is noise, such as encoded data. The band depends on length because a
compressor needs some input before it becomes effective. Fixed-size chunks are also checked, since
a document that is half filler and half noise has a normal ratio overall.

A band wide enough for every language misses menus and decorated text, where separators lower the
ratio by about 10%. Each text's ratio is therefore also compared with its ratio after stripping
punctuation and collapsing whitespace. In prose, punctuation is no more predictable than the words.
"""

import string
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.arrays import as_bytes, is_duplicated, factorize_pairs
from rollbook.llm.frames import map_text_batches
from rollbook.llm.words import CONTINUATION_BYTES, WHITE_SPACE, FlattenedWords

SYMBOLS = b"#*$%&|<>"
_PUNCTUATION = string.punctuation.encode()
_REPEAT_WINDOW = 3
_COMPRESSION_LEVEL = 3

_METRIC_TYPES = {
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
    "ratio": "double",
    "least_ratio": "double",
    "greatest_ratio": "double",
    "bare_ratio": "double",
    "least_of_bare": "double",
    "n_chunks": "long",
    "n_odd_chunks": "long",
}


class CompressionBand(NamedTuple):
    """Allowed compression ratios (compressed size / raw size) for prose of ``length`` UTF-8 bytes.

    The ratio must also be at least ``least_of_bare`` times that of the punctuation-stripped text.
    Leave this at 0 for source code and tables, which are legitimately punctuation-heavy.
    """

    length: int
    least: float
    greatest: float
    least_of_bare: float = 0.0


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Limits between two ``bands`` are interpolated on log length."""

    min_words: int = 50
    max_repeat_percent: int = 50
    chunk_bytes: int = 1024
    max_odd_chunk_percent: int = 50
    bands: tuple[CompressionBand, ...] = (
        CompressionBand(128, 0.45, 1.10, 0.85),
        CompressionBand(256, 0.40, 0.92, 0.93),
        CompressionBand(1024, 0.30, 0.72, 0.96),
        CompressionBand(4096, 0.22, 0.66, 0.96),
        CompressionBand(16384, 0.16, 0.62, 0.96),
        CompressionBand(65536, 0.12, 0.60, 0.96),
    )

    def band_at(self, lengths: np.ndarray | int) -> list[np.ndarray]:
        """Interpolate ``least``, ``greatest`` and ``least_of_bare`` at the given text lengths."""
        band_lengths, *limits = zip(*sorted(self.bands))
        return [
            np.interp(np.log1p(lengths), np.log1p(band_lengths), limit)
            for limit in limits
        ]


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics, ``base_failed``, a nullable ``reject_reason`` and ``kept`` to each row.

    The word metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words
    in repeated trigrams). A text fails the base rules if it has too few words or too many repeated
    words. Next, the compression ``ratio`` of the whole text and of most chunks must be within the
    band. Finally, a text is rejected as ``padded`` if its ratio is too far below ``bare_ratio``,
    the ratio with punctuation stripped.

    Rows are evaluated independently, without a shuffle, so ids and duplicate rows have no effect.
    Null or empty text has no words and is rejected as too short.
    """
    return docs.withColumns(_verdict(rules))


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, without adding columns."""
    return docs.where(_verdict(rules)["kept"])


def _verdict(rules: QualityRules) -> dict[str, Column]:
    schema = ", ".join(f"{name} {dtype}" for name, dtype in _METRIC_TYPES.items())
    metrics = map_text_batches(partial(_compute_text_metrics, rules), schema)
    too_short = metrics["n_words"] < rules.min_words
    too_many_repeats = (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * metrics["n_words"]
    )
    too_many_outliers = (
        100 * metrics["n_odd_chunks"]
        > rules.max_odd_chunk_percent * metrics["n_chunks"]
    )
    reason = (
        F.when(too_short, "too_short")
        .when(too_many_repeats, "repeated_words")
        .when(metrics["ratio"] < metrics["least_ratio"], "repetitive")
        .when(metrics["ratio"] > metrics["greatest_ratio"], "incompressible")
        .when(too_many_outliers, "odd_chunks")
        .when(
            metrics["ratio"] < metrics["least_of_bare"] * metrics["bare_ratio"],
            "padded",
        )
    )
    result_cols = {
        "base_failed": too_short | too_many_repeats,
        "reject_reason": reason,
        "kept": reason.isNull(),
    }
    return {name: metrics[name] for name in _METRIC_TYPES} | result_cols


def _compute_text_metrics(rules: QualityRules, texts: pa.Array) -> pa.RecordBatch:
    words = FlattenedWords(texts)
    raw_texts = as_bytes(texts)
    compressor = zstandard.ZstdCompressor(level=_COMPRESSION_LEVEL)
    lengths = np.fromiter(map(len, raw_texts), np.int64)
    min_ratio, max_ratio, min_relative_ratio = rules.band_at(lengths)
    chunk_ratios = [
        _chunk_compression_ratios(text, rules.chunk_bytes, compressor)
        for text in raw_texts
    ]
    chunk_min, chunk_max, _ = map(float, rules.band_at(rules.chunk_bytes))
    ignored_bytes = WHITE_SPACE + CONTINUATION_BYTES
    return pa.record_batch(
        {
            "n_words": words.counts,
            "word_chars": [
                len(text.translate(None, ignored_bytes)) for text in raw_texts
            ],
            "n_symbols": lengths
            - [len(text.translate(None, SYMBOLS)) for text in raw_texts],
            "n_dup_lines": [_count_duplicate_lines(text) for text in raw_texts],
            "n_repeat_words": _count_repeated_words(words),
            "ratio": [_compression_ratio(text, compressor) for text in raw_texts],
            "least_ratio": min_ratio,
            "greatest_ratio": max_ratio,
            "bare_ratio": [
                _compression_ratio(_strip_punctuation(text), compressor)
                for text in raw_texts
            ],
            "least_of_bare": min_relative_ratio,
            "n_chunks": [len(ratios) for ratios in chunk_ratios],
            "n_odd_chunks": [
                sum(not chunk_min <= r <= chunk_max for r in ratios)
                for ratios in chunk_ratios
            ],
        }
    )


def _compression_ratio(text: bytes, compressor: zstandard.ZstdCompressor) -> float:
    return len(compressor.compress(text)) / len(text) if text else 1.0


def _strip_punctuation(text: bytes) -> bytes:
    return b" ".join(text.translate(None, _PUNCTUATION).split())


def _chunk_compression_ratios(
    text: bytes, chunk_size: int, compressor: zstandard.ZstdCompressor
) -> list[float]:
    """Return the compression ratio of each chunk.

    The last chunk may overlap the previous one so that full-size chunks cover every byte.
    """
    if len(text) < chunk_size:
        return []
    starts = [*range(0, len(text) - chunk_size, chunk_size), len(text) - chunk_size]
    return [
        _compression_ratio(text[start : start + chunk_size], compressor)
        for start in starts
    ]


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: FlattenedWords) -> np.ndarray:
    starts = np.flatnonzero(words.room >= _REPEAT_WINDOW)
    ngram_ids = words.rows[starts]
    for offset in range(_REPEAT_WINDOW):
        ngram_ids = factorize_pairs(ngram_ids, words.codes[starts + offset])
        is_repeated = is_duplicated(ngram_ids)
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    covered = np.zeros(len(words), dtype=bool)
    covered[starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return np.bincount(words.rows[covered], minlength=len(words.counts))
