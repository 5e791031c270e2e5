"""End-to-end tests for the corpus pipeline."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rollbook.llm import queries
from rollbook.llm.frames import checkpoint_and_release
from rollbook.queries import sql
from tests.llm.corpus import collect_by_id, documents, edited, random_words
from tests.support.inputs import rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(1)
    footer = "\nA made-up footer that many pages share"
    word_lists = [random_words(rng, 200) for _ in range(40)]
    texts = [" ".join(words) + footer * (n < 5) for n, words in enumerate(word_lists)]
    texts += [
        texts[10],
        " ".join(edited(rng, word_lists[11], 2)),
        "spam " * 99,
        "",
        None,
    ]
    input_rows = [
        (n, text, None, "web" if n % 2 else None) for n, text in enumerate(texts)
    ]
    docs = documents(
        spark,
        [*input_rows, input_rows[20], (None, texts[21], None, None)],
        DOCUMENTS_SCHEMA,
    )
    docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    stage_outputs = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        docs = stage_outputs[name] = checkpoint_and_release(
            stage(spark, docs, "unused")
        )
        assert name == "packing" or docs.dtypes == input_dtypes

    assert set(collect_by_id(stage_outputs["quality_rules"])) == {*range(42), None}
    deduplicated = collect_by_id(stage_outputs["line_dedup"], "text", "n_chars")
    assert [n for n, (text, _) in deduplicated.items() if footer in text] == [4]
    assert all(len(text) == n_chars for text, n_chars in deduplicated.values())
    assert set(collect_by_id(stage_outputs["near_dedup"])) == {*range(40), None}
    assert rows(stage_outputs["source_mixing"], "source") == {("web",): 29, (None,): 11}
    packed_df = stage_outputs["packing"].where("start = 0")
    assert rows(packed_df, "doc_id") == rows(stage_outputs["source_mixing"], "doc_id")


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert not corpus_pipeline.run(spark, str(tmp_path)).collect()
