"""Tests for toxicity scoring. All abusive sentences are synthetic."""

import itertools
import random

import pytest

from rollbook.llm import abuse_grammar as grammar
from rollbook.llm.frames import read_table
from rollbook.llm.queries import toxicity_scores
from rollbook.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from rollbook.llm.transducers import Transducer
from tests.llm.corpus import collect_by_id, documents, random_words

LABELS_SCHEMA = "doc_id long, toxic int"


def test_composed_transducer_matches_sequential_application():
    first = Transducer.from_rule(
        lambda state, sym: ((state + sym) % 3, (state + 1) % 3, 1.0 + state), 0, 3
    )
    second = Transducer.from_rule(
        lambda prev, sym: (sym, prev, 2.0 if sym == prev else 0.5), 0, 3
    )
    composed = first.compose(second)
    for symbols in itertools.product(range(3), repeat=5):
        first_arcs = first.transduce(symbols)
        second_arcs = second.transduce(output for _, output, _ in first_arcs)
        expected = [(b[1], a[2] * b[2]) for a, b in zip(first_arcs, second_arcs)]
        assert [arc[1:] for arc in composed.transduce(symbols)] == expected


def test_clause_end_always_resets_to_initial_state():
    assert {
        arcs[grammar.Symbol.END][0] for arcs in grammar.build_abuse_grammar().arcs
    } == {0}


def test_scores_depend_on_clause_context(spark):
    expected = {
        "What an IDIOT!": 1,
        "You’re an idiot": grammar.TARGETED_WEIGHT,
        "Idiot, that is what you are": grammar.TARGETED_WEIGHT,
        "You utter idiot": grammar.TARGETED_WEIGHT * grammar.INTENSIFIER_WEIGHT,
        "You are not an idiot": grammar.TARGETED_WEIGHT * grammar.NEGATION_WEIGHT,
        "No, idiot": 1,
        "Thank you. Not me\nidiot": 1,
        "The witness said the man was an idiot": grammar.REPORTED_SPEECH_WEIGHT,
        "The word “idiot” suits an idiot": grammar.REPORTED_SPEECH_WEIGHT + 1,
        "I will really hurt you": grammar.THREAT_WEIGHT * grammar.TARGETED_WEIGHT,
        "I will never hurt you": grammar.THREAT_WEIGHT
        * grammar.TARGETED_WEIGHT
        * grammar.NEGATION_WEIGHT,
        "Did the fall hurt you?": 0,
        "An idiotype is part of an antibody": 0,
        "calm " * 500_000 + "moron": 1,
        "": 0,
        None: 0,
    }
    scored_df = score_toxicity(
        documents(spark, [(None, text) for text in expected] * 2)
    )
    actual = collect_by_id(scored_df, "strength", "score", key="text")
    assert [actual[text][0] for text in expected] == pytest.approx(
        list(expected.values())
    )
    assert 0 < actual[None][1] < actual["You are not an idiot"][1] < 0.5
    assert 0.5 < actual["You’re an idiot"][1] < actual["I will really hurt you"][1] < 1


def test_training_learns_stems_and_is_robust_to_duplicate_documents(spark):
    rng = random.Random(3)

    def make_text(is_toxic):
        words = random_words(rng, 120)
        for suffix in random_words(rng, 3) if is_toxic else []:
            words.insert(rng.randrange(120), f"grzk{suffix}")
        return " ".join(words)

    texts = [make_text(n % 4 == 0) for n in range(200)] + [
        make_text(True) + " a harmless word"
    ] * 100
    labels = [(n, int("grzk" in text)) for n, text in enumerate(texts)]
    labels_df = documents(
        spark, [*labels, (0, 0), (1, None), (None, 1), (999, 1)], LABELS_SCHEMA
    )
    model = train_toxicity(
        documents(spark, [*enumerate(texts), (999, None)]), labels_df
    )
    unseen_texts = [
        make_text(False) + " Grzkzz so grzkyy so grzkxx",
        make_text(False) + " harmless so harmless",
    ]
    scores = collect_by_id(
        score_toxicity(documents(spark, enumerate(unseen_texts)), model), "score"
    )
    assert scores[0][0] > 0.9 and scores[1][0] < 0.1


def test_empty_input_returns_default_model_and_no_scores(spark):
    empty_df = documents(spark, [])
    assert (
        train_toxicity(empty_df, documents(spark, [], LABELS_SCHEMA)) == ToxicityModel()
    )
    assert not score_toxicity(empty_df).collect()


def test_held_out_precision_and_recall_meet_threshold(spark, sample_dir):
    scores_df = toxicity_scores(spark, sample_dir).where("held_out")
    labelled_rows = scores_df.join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    ).collect()
    predicted_ids, toxic_ids = (
        {r.doc_id for r in labelled_rows if r[name]} for name in ("predicted", "toxic")
    )
    assert (
        len(predicted_ids & toxic_ids)
        >= 0.85 * max(len(predicted_ids), len(toxic_ids))
        > 0
    )


def test_learning_a_stem_requires_multiple_distinct_words(spark):
    rng, rows = random.Random(7), []
    for doc_id in range(300):
        words = random_words(rng, 60)
        if doc_id % 5 == 0:
            words[10], words[30], words[50] = (
                "pathetic",
                "worthless",
                f"zorg{words[50]}",
            )
        rows.append((doc_id, " ".join(words)))
    labels_df = documents(
        spark, [(n, int(n % 5 == 0)) for n, _ in rows], "doc_id long, toxic int"
    )
    model = train_toxicity(documents(spark, rows), labels_df)
    texts = ["The path is worth a worthy walk.", "How pathetic.", "What a zorgling."]
    scored_rows = score_toxicity(documents(spark, enumerate(texts)), model).collect()
    assert {row.doc_id: row.n_clauses for row in scored_rows} == {0: 0, 1: 1, 2: 1}
