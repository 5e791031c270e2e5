import itertools
import random
from collections import Counter
from fractions import Fraction

import pytest

from rollbook.llm import mixing
from rollbook.llm.flow import allocate_capped_shares, min_cost_max_flow
from rollbook.llm.mixing import MixRules, mix_documents, plan_mix, cyclic_weights
from rollbook.llm.queries import source_mix
from tests.llm.corpus import collect_by_id, documents, scattered
from tests.support.inputs import rows

SOURCED_DOCS_SCHEMA = "doc_id long, text string, source string"


def test_redistributes_excess_from_capped_sources():
    weights = {"a": 5, "b": 2, "c": 1, "d": 1}
    caps = {"a": 10, "b": 30, "c": 99, "d": 99, "e": 9}
    assert allocate_capped_shares(Fraction(100), weights, caps) == dict(
        a=10, b=30, c=30, d=30, e=0
    )


@pytest.mark.parametrize("seed", range(20))
def test_min_cost_max_flow_matches_brute_force_optimum(seed):
    rng = random.Random(seed)
    pools = [("a", "b"), ("b", "c"), ("a",), ("c",)]
    sizes = {pool: rng.randrange(4) for pool in rng.sample(pools, 4)}
    quotas = {source: rng.randrange(6) for source in rng.sample("abc", 3)}
    edges = [(pool, source) for pool in pools for source in pool]

    def score_flow(amounts):
        outflow, inflow = Counter(), Counter()
        for (pool, source), amount in zip(edges, amounts):
            outflow[pool] += amount
            inflow[source] += amount
        if any(outflow[p] > 2 * sizes[p] for p in pools) or any(
            inflow[s] > quotas[s] for s in quotas
        ):
            return -1, 0
        return inflow.total(), -sum(
            max(outflow[pool] - sizes[pool], 0) for pool in pools
        )

    flow = min_cost_max_flow(sizes, quotas, max_passes=2)
    best_score = max(
        map(
            score_flow,
            itertools.product(*(range(quotas[source] + 1) for _, source in edges)),
        )
    )
    assert score_flow([flow[pool][source] for pool, source in edges]) == best_score


def test_allocates_documents_across_overlapping_sources_without_repeats(spark):
    memberships = [["web", "books"], ["books", "web", "web"], ["books"], ["books"]] * 25
    data = [(n, "word " * 10, sources) for n, sources in enumerate(memberships)]
    docs_df = documents(spark, data, "doc_id long, text string, source array<string>")
    picks_df = plan_mix(docs_df, MixRules({"web": 1, "books": 1})).picks
    expected = {
        n: (0, "web" if "web" in sources else "books")
        for n, sources in enumerate(memberships)
    }
    assert collect_by_id(picks_df, "copy", "source") == expected


def test_mix_approximates_source_targets_regardless_of_partitioning(spark):
    rng = random.Random(3)
    sources = rng.choices(["B", "a", "é", None], [1, 20, 6, 6], k=400)
    sizes = [rng.randrange(40) for _ in sources]
    data = [(n, "w\n" * sizes[n] or None, source) for n, source in enumerate(sources)]
    docs_df = documents(
        spark, [*data, *data[:50], (None, "no id", "a")], SOURCED_DOCS_SCHEMA
    )
    rules = MixRules(cyclic_weights(5, 2, 1))
    with scattered(spark):
        mixed_df = mix_documents(docs_df, rules)
        copy_counts = rows(mixed_df, "doc_id")
    assert mixed_df.columns == docs_df.columns

    plan = plan_mix(docs_df.coalesce(1), rules)
    assert rows(plan.picks, "doc_id") == copy_counts
    targets = dict(plan.targets.select("source", "target").collect())
    assert targets["B"] == 3 * sum(size for size, s in zip(sizes, sources) if s == "B")
    assert targets["a"] == 2 * targets["é"] and sum(targets.values()) == pytest.approx(
        sum(sizes)
    )
    for source, target in targets.items():
        source_copies = {
            n: copy_counts[n,]
            for n, s in enumerate(sources)
            if s == source and sizes[n]
        }
        assert (
            abs(sum(sizes[n] * count for n, count in source_copies.items()) - target)
            <= 20.5
        )
        assert max(source_copies.values()) <= min(min(source_copies.values()) + 1, 3)
    reseeded_plan = plan_mix(docs_df, MixRules(rules.weights, seed=1))
    assert rows(reseeded_plan.picks, "doc_id") != copy_counts


def test_source_mix_reports_every_sample_document(spark, sample_dir):
    sampled_sizes = Counter()
    targets = {}
    result_rows = source_mix(spark, sample_dir).collect()
    for row in result_rows:
        assert row.taken in (0, row.size, 2 * row.size, 3 * row.size)
        sampled_sizes[row.source] += row.taken
        targets[row.source] = row.target
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in result_rows))
    max_size = max(row.size for row in result_rows)
    assert all(
        abs(sampled_sizes[s] - target) <= max_size / 2 + 1
        for s, target in targets.items()
    )


def test_exceeding_max_pools_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_POOLS", 2)
    with pytest.raises(ValueError, match="combinations"):
        plan_mix(
            documents(spark, [(n, "w", str(n)) for n in range(3)], SOURCED_DOCS_SCHEMA),
            MixRules({}),
        )


@pytest.mark.parametrize("texts", [[], [None, " "], ["w " * 1_000_000]], ids=len)
def test_handles_empty_blank_and_single_long_document_inputs(spark, texts):
    docs_df = documents(
        spark, [(n, text, "a") for n, text in enumerate(texts)], SOURCED_DOCS_SCHEMA
    )
    assert mix_documents(docs_df, MixRules({"a": 1})).count() == (len(texts) == 1)
