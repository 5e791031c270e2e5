import random
from collections import defaultdict

import pytest

from rollbook.llm.line_dedup import (
    LineDedupRules,
    drop_duplicate_lines,
    build_keep_bitmaps,
)
from tests.llm.corpus import (
    ascii_lower,
    collect_by_id,
    documents,
    random_words,
    scattered,
)


def brute_force_dedup(texts, rules):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    lines_by_doc = {doc_id: (text or "").split("\n") for doc_id, text in texts.items()}
    doc_ids_by_line = defaultdict(set)
    for doc_id, lines in lines_by_doc.items():
        for line in lines:
            doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_doc_ids = {
        key: (max if rules.keep_last else min)(doc_ids)
        for key, doc_ids in doc_ids_by_line.items()
        if len(key) >= rules.min_chars and len(doc_ids) >= rules.min_docs
    }
    for doc_id, lines in lines_by_doc.items():
        retained_lines = [
            line
            for line in lines
            if canonical_doc_ids.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, (
            texts[doc_id] and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        )


@pytest.mark.parametrize(
    ("rules", "batch_rows"),
    [(LineDedupRules(), 2), (LineDedupRules(), 50), (LineDedupRules(5, 2, False), 7)],
)
def test_line_dedup_matches_brute_force_across_batch_boundaries(
    spark, rules, batch_rows
):
    rng = random.Random(8)
    line_pool = [" ".join(random_words(rng, rng.randint(2, 6))) for _ in range(250)]
    line_pool += ["A line that a third of the texts hold"] * 30 + [
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "",
    ] * 3

    def random_line():
        transform = rng.choice([str, str, str.capitalize, " {}\r".format, " {}".format])
        return transform(rng.choice(line_pool))

    texts = {
        n: "\n".join(random_line() for _ in range(rng.randrange(9)))
        for n in range(-20, 200)
    }
    texts |= {300: None, 301: "\n"}
    rows = [*texts.items(), *list(texts.items())[:60], (None, line_pool[-20])]
    with scattered(spark, batch_rows):
        deduplicated_df = drop_duplicate_lines(documents(spark, rows), rules)
        actual = collect_by_id(deduplicated_df, "text", "n_lines", "n_dropped")
    assert actual == dict(brute_force_dedup(texts, rules)) | {
        None: (line_pool[-20], 1, 0)
    }
    assert deduplicated_df.count() == len(rows)


def test_bitmap_stays_small_for_very_long_document(spark):
    shared_line = "All rights reserved by nobody"
    docs_df = documents(
        spark, enumerate([f"{shared_line}\nown\n" * 100_000, shared_line, shared_line])
    )
    assert len(collect_by_id(build_keep_bitmaps(docs_df), "bitmap")[0][0]) < 200
    actual = collect_by_id(drop_duplicate_lines(docs_df), "text")
    assert actual == {0: ("own\n" * 100_000,), 1: ("",), 2: (shared_line,)}


def test_empty_input_returns_no_rows(spark):
    assert not drop_duplicate_lines(documents(spark, [])).collect()
