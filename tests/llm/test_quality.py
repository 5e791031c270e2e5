"""Tests for the document quality rules. All low-quality texts are synthetic."""

import base64
import random
from collections import Counter

from rollbook.llm.frames import read_table
from rollbook.llm.quality import (
    CompressionBand,
    QualityRules,
    drop_low_quality,
    evaluate_quality,
)
from rollbook.llm.queries import document_quality
from tests.llm.corpus import collect_by_id, documents, random_words, split_words

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def base_measures(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, gram in enumerate(trigrams)
        if counts[gram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def test_base_metrics_match_reference_implementation(spark):
    rng = random.Random(2)
    fragments = [
        *"ab  \n\n\t\r\v\f#<",
        "é",
        "𝄞",
        " ",
        " ",
        "\x1c",
        "\x85",
        "\0",
        "A b a ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(300)]
    texts += [None, "", " \n ", "a b c", "a b c", " ".join(random_words(rng, 400_000))]
    actual = collect_by_id(
        evaluate_quality(documents(spark, enumerate(texts))), *BASE_COLUMNS
    )
    assert actual == dict(enumerate(map(base_measures, texts)))


def test_rejects_low_quality_text_with_reason_and_keeps_prose(spark):
    rng = random.Random(4)

    def make_noise(n_words):
        return " ".join(
            base64.b85encode(rng.randbytes(16)).decode() for _ in range(n_words)
        )

    def make_filler(n_words):
        return " ".join(f"{'=' * 20}{n}" for n in range(n_words))

    expected = {
        " ".join(random_words(rng, n)): None for n in (50, 200, 2000, 60_000)
    } | {
        None: "too_short",
        " ".join(random_words(rng, 49)): "too_short",
        "buy it now " * 40: "repeated_words",
        make_filler(60): "repetitive",
        make_noise(60): "incompressible",
        f"{make_filler(300)} {make_noise(300)}": "odd_chunks",
    }
    docs = documents(spark, [(None, text) for text in expected] * 2)
    actual = collect_by_id(evaluate_quality(docs), "reject_reason", "kept", key="text")
    assert [actual[text] for text in expected] == [
        (reason, reason is None) for reason in expected.values()
    ]
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns and len(filtered_df.collect()) == 8


def test_rejects_symbol_padding_but_keeps_normal_punctuation(spark):
    rng, expected = random.Random(5), {}
    for n_words in (150, 2000, 60_000):
        words = random_words(rng, n_words)
        punctuation = rng.choices(
            ["", ",", ".", ".\n", "?"], [30, 3, 2, 1, 1], k=n_words
        )
        padding = rng.choices(["###", "***", "~~~"], k=n_words)
        expected[" ".join(map(str.__add__, words, punctuation))] = None
        expected[" ".join(map(str.__add__, words, padding))] = "padded"
        expected[" | ".join(words)] = "padded"
    docs = documents(spark, enumerate(expected))

    def get_reject_reasons(padding_threshold):
        rules = QualityRules(
            max_repeat_percent=100,
            bands=(CompressionBand(1024, 0.0, 1.0, padding_threshold),),
        )
        return collect_by_id(evaluate_quality(docs, rules), "reject_reason", "kept")

    assert get_reject_reasons(0.96) == {
        n: (reason, reason is None) for n, reason in enumerate(expected.values())
    }
    assert set(get_reject_reasons(0.0).values()) == {(None, True)}
    assert sorted(row.doc_id for row in drop_low_quality(docs).collect()) == [0, 3, 6]


def test_compression_bands_reject_most_low_quality_samples_passing_base_rules(
    spark, sample_dir
):
    low_quality_df = read_table(spark, sample_dir, "labels").where("quality = 0")
    evaluated_df = (
        document_quality(spark, sample_dir)
        .join(low_quality_df, "doc_id")
        .where("NOT base_failed")
    )
    kept_flags = [row.kept for row in evaluated_df.collect()]
    assert sum(kept_flags) < 0.2 * len(kept_flags)


def test_compression_bands_keep_high_quality_samples(spark, sample_dir):
    high_quality_df = read_table(spark, sample_dir, "labels").where("quality = 1")
    evaluated_df = (
        document_quality(spark, sample_dir)
        .join(high_quality_df, "doc_id")
        .where("NOT base_failed")
    )
    assert {row.kept for row in evaluated_df.collect()} == {True}


def test_empty_input_returns_no_rows(spark):
    assert not evaluate_quality(documents(spark, [])).collect()
