"""Mix possibly overlapping sources to target weights while minimizing repetition.

Documents are grouped into pools by the set of sources they belong to. A min-cost flow (see
``flow``) allocates the words in each pool to the source quotas. Each pool's documents are then
arranged in seeded random order, once per epoch, and each source is assigned a contiguous range of
word offsets. No document is repeated until every document in its pool has been sampled once.
"""

import itertools
import json
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from rollbook.llm.flow import Pool, Source, allocate_capped_shares, min_cost_max_flow
from rollbook.llm.frames import checkpoint_and_release
from rollbook.llm.words import word_count
from rollbook.operators.relational import create_literal_df, add_running_total

# The plan is solved on the driver and broadcast. Exceeding this limit raises instead of truncating.
MAX_POOLS = 100_000


@dataclass(frozen=True)
class MixRules:
    """Settings for a mix of ``share`` times the corpus word count, split across sources by weight.

    ``weights`` is a source-to-weight mapping, or a callable that builds one from the sources found,
    passed in code point order with null last. Sources without a weight are not sampled. A document
    is sampled at most ``max_repeats`` times; a source's shortfall is redistributed to the others.
    """

    weights: (
        Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]
    )
    share: float = 1.0
    max_repeats: int = 3
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """The document sizes, source targets and sampled documents of a mix.

    ``sizes``: ``doc_id``, ``sources`` and ``size`` in words for every document.

    ``targets``: each ``source``, its ``source_size``, its ``target``, and the word count ``routed``
    to it. This is below the target only when overlapping sources are jointly exhausted.

    ``picks``: ``doc_id``, the zero-based ``copy`` index, and the ``source`` it is attributed to.
    """

    sizes: DataFrame
    targets: DataFrame
    picks: DataFrame


def cyclic_weights(
    *weights: float,
) -> Callable[[Sequence[Source]], dict[Source, float]]:
    """Return a function that assigns these weights to the sources in round-robin order."""
    return lambda sources: dict(zip(sources, itertools.cycle(weights)))


def mix_documents(docs: DataFrame, rules: MixRules) -> DataFrame:
    """Return the sampled rows unchanged, each repeated as often as ``plan_mix`` selects it."""
    sampled_ids = plan_mix(docs, rules).picks.select("doc_id")
    mixed = docs.dropDuplicates(["doc_id"]).alias("docs").join(sampled_ids, "doc_id")
    return mixed.select("docs.*")


def plan_mix(docs: DataFrame, rules: MixRules) -> MixPlan:
    """Sample documents by their ``source`` column, which holds a name or an array of names.

    A document is selected if its midpoint falls in a source's range, so each range boundary is off
    by at most half a document. Sampling is deterministic for a seed, regardless of partitioning.
    Null and empty arrays both count as the null source. Documents without words are never sampled.
    Rows are deduplicated by id, and rows with a null id are dropped.
    """
    spark = docs.sparkSession
    doc_sizes = checkpoint_and_release(_sizes(docs))
    pool_rows = doc_sizes.groupBy("pool").sum("size").limit(MAX_POOLS + 1).collect()
    if len(pool_rows) > MAX_POOLS:
        raise ValueError(
            f"the sources form more than {MAX_POOLS} combinations; use coarser ones"
        )
    pool_names = {tuple(json.loads(name)): name for name, _ in sorted(pool_rows)}
    pool_sizes = {pool: size for pool, (_, size) in zip(pool_names, sorted(pool_rows))}

    source_sizes = Counter()
    for pool, size in pool_sizes.items():
        source_sizes.update(dict.fromkeys(pool, size))
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = rules.weights(sources) if callable(rules.weights) else rules.weights
    caps = {source: rules.max_repeats * source_sizes[source] for source in sources}
    shares = allocate_capped_shares(
        Fraction(rules.share) * sum(pool_sizes.values()), weights, caps
    )
    flow = min_cost_max_flow(
        pool_sizes, {s: round(share) for s, share in shares.items()}, rules.max_repeats
    )

    routed = Counter()
    for allocation in flow.values():
        routed.update(allocation)
    targets = create_literal_df(
        spark,
        (
            dict(
                source=s,
                source_size=source_sizes[s],
                target=float(shares[s]),
                routed=routed[s],
            )
            for s in sources
        ),
        "source string, source_size long, target double, routed long",
    )
    ranges = create_literal_df(
        spark,
        _allocate_ranges(flow, pool_names, pool_sizes),
        "pool string, pool_size long, source string, begins long, ends long",
    )
    return MixPlan(
        doc_sizes.drop("pool"), targets, _sample_documents(doc_sizes, ranges, rules)
    )


def _sizes(docs: DataFrame) -> DataFrame:
    is_array = isinstance(docs.select("source").schema[0].dataType, ArrayType)
    source_array = (F.col("source") if is_array else F.array("source")).cast(
        "array<string>"
    )
    sources = F.when(
        F.size(source_array) > 0, F.array_sort(F.array_distinct(source_array))
    )
    doc_sizes = docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"),
        sources.otherwise(F.array(F.lit(None))).alias("sources"),
        word_count().alias("size"),
    )
    return doc_sizes.dropDuplicates(["doc_id"]).withColumn("pool", F.to_json("sources"))


def _allocate_ranges(
    flow: Mapping[Pool, Counter],
    names: Mapping[Pool, str],
    pool_sizes: Mapping[Pool, int],
) -> Iterator[dict]:
    for pool, allocation in flow.items():
        pool_fields = {"pool": names[pool], "pool_size": pool_sizes[pool]}
        for source, end in zip(allocation, itertools.accumulate(allocation.values())):
            yield pool_fields | {
                "source": source,
                "begins": end - allocation[source],
                "ends": end,
            }


def _sample_documents(
    doc_sizes: DataFrame, ranges: DataFrame, rules: MixRules
) -> DataFrame:
    sort_key = F.xxhash64(F.lit(rules.seed), "doc_id").alias("draw")
    candidates = doc_sizes.where("size > 0").select("doc_id", "pool", "size", sort_key)
    with_offsets = add_running_total(
        candidates, ["pool"], ["draw", "doc_id"], "size", "before"
    )
    midpoint = F.expr("copy * pool_size + before + size DIV 2")
    return (
        with_offsets.withColumn(
            "copy", F.explode(F.lit(list(range(rules.max_repeats))))
        )
        .join(F.broadcast(ranges), "pool")
        .where((midpoint >= F.col("begins")) & (midpoint < F.col("ends")))
        .select("doc_id", "copy", "source")
    )
