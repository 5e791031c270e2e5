"""URL filtering with hand-written allow/block rules and a logistic regression fallback.

The model uses hashed character n-grams of the host and path, so it generalizes to hosts that
resemble the training data. Features, gradients and verdicts are all DataFrame expressions, and
classification is a single pass over the URLs without a shuffle.
"""

import json
import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.fitting import minimize
from rollbook.llm.frames import checkpoint_and_release
from rollbook.llm.words import text_or_empty

NGRAM_LENGTHS = (3, 4, 5)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_EXAMPLES_PER_TASK = 20_000
# Every URL has this feature, so its weight acts as the model's intercept.
_INTERCEPT_INDEX = 0


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the ``path`` prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression weights, one per hash bucket. Model size is independent of the data."""

    weights: tuple[float, ...]

    def block_probability(self, url: Column) -> Column:
        return _logistic(
            _margin(_hash_ngram_features(url, len(self.weights)), self.weights)
        )


def train_url_model(
    labelled_df: DataFrame,
    buckets: int = 1 << 14,
    ridge_penalty: float = 1e-4,
    steps: int = 15,
) -> UrlModel:
    """Fit the model on all rows, using the ``url`` column and the boolean ``blocked`` label.

    Each step runs one aggregation, which collects a gradient of at most ``buckets`` values.
    Unlabelled rows are ignored, and duplicate rows carry more weight. With no training rows, every
    URL gets probability 0.5 and is allowed at the default threshold.
    """
    examples = checkpoint_and_release(
        labelled_df.where("blocked IS NOT NULL").select(
            _hash_ngram_features(text_or_empty("url"), buckets).alias("features"),
            F.col("blocked").cast("double").alias("label"),
        )
    )
    count = max(examples.count(), 1)
    examples = examples.coalesce(math.ceil(count / _EXAMPLES_PER_TASK))

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margin, label = F.col("margin"), F.col("label")
        loss = (
            F.greatest(margin, F.lit(0.0))
            - margin * label
            + F.log1p(F.exp(-F.abs(margin)))
        )
        gradient = (_logistic(margin) - label) / F.sqrt(F.size("features"))
        bucket_sums = (
            examples.withColumn("margin", _margin(F.col("features"), weights.tolist()))
            .select(
                F.explode("features").alias("bucket"),
                gradient.alias("slope"),
                loss.alias("loss"),
            )
            .groupBy("bucket")
            .agg(F.sum("slope"), F.sum("loss"))
        )
        gradients, losses = np.zeros((2, buckets))
        for bucket, gradient_sum, loss_sum in bucket_sums.collect():
            gradients[bucket], losses[bucket] = gradient_sum / count, loss_sum / count
        return (
            losses[_INTERCEPT_INDEX] + ridge_penalty * weights @ weights / 2,
            gradients + ridge_penalty * weights,
        )

    return UrlModel(
        tuple(minimize(loss_and_gradient, np.zeros(buckets), steps).tolist())
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_probability`` and ``verdict`` for each ``url``.

    The longest matching rule wins; ties go to the longer host, then to a block rule. If no rule
    matches, ``rule`` is null and the URL is blocked when its probability exceeds ``threshold``. A
    URL that is null or lacks ``://`` has an empty host and path. Rows are classified independently.
    """
    url = text_or_empty("url")
    host = _extract_host(url)
    path = _path(url)
    probability = model.block_probability(url)
    rule = _longest_matching_rule(F.col("host"), F.col("path"), rules)
    model_verdict = F.when(F.col("block_probability") > threshold, "block").otherwise(
        "allow"
    )
    return (
        pages.withColumns(
            {"host": host, "path": path, "block_probability": probability}
        )
        .withColumn("rule", rule)
        .withColumn("verdict", F.coalesce("rule.verdict", model_verdict))
        .withColumn("rule", F.concat("rule.host", "rule.path"))
    )


def _extract_host(url: Column) -> Column:
    raw_host = F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)
    return F.translate(raw_host, string.ascii_uppercase, string.ascii_lowercase)


def _path(url: Column) -> Column:
    return F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)


def _longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    def precedence(rule: UrlRule) -> tuple[int, int, bool]:
        return len(rule.host) + len(rule.path), len(rule.host), rule.verdict == "block"

    def matches(rule: Column) -> Column:
        in_domain = (host == rule["host"]) | host.endswith(
            F.concat(F.lit("."), rule["host"])
        )
        return in_domain & path.startswith(rule["path"])

    sorted_rules = [
        rule._asdict() for rule in sorted(rules, key=precedence, reverse=True)
    ]
    rule_array = _array_literal(
        sorted_rules, "array<struct<verdict:string,host:string,path:string>>"
    )
    return F.get(F.filter(rule_array, matches), 0)


def _hash_ngram_features(url: Column, buckets: int) -> Column:
    """Return the distinct hash buckets of the host and path n-grams, hashed separately by field."""

    def hash_field(chars: Column, field_index: Column) -> Column:
        def hash_ngrams(length: int) -> Column:
            def bucket_at(start: Column) -> Column:
                return (
                    F.pmod(
                        F.hash(field_index, F.slice(chars, start, length)), buckets - 1
                    )
                    + 1
                )

            last_start = F.greatest(F.size(chars) - length + 1, F.lit(1))
            return F.transform(F.sequence(F.lit(1), last_start), bucket_at)

        return F.concat(*map(hash_ngrams, NGRAM_LENGTHS))

    texts = (
        F.concat(F.lit("^"), text, F.lit("$"))
        for text in (_extract_host(url), F.lower(_path(url)))
    )
    hashed = F.flatten(
        F.transform(F.array(*(F.split(text, "") for text in texts)), hash_field)
    )
    return F.array_distinct(F.array_append(hashed, _INTERCEPT_INDEX))


def _margin(features: Column, weights: Sequence[float]) -> Column:
    """Return the dot product of the weights and L2-normalized ``features``, evaluated only once."""
    weight_array = _array_literal(list(weights), "array<double>")

    def scaled_sum(buckets: Column) -> Column:
        total = F.aggregate(
            buckets, F.lit(0.0), lambda acc, bucket: acc + weight_array[bucket]
        )
        return total / F.sqrt(F.size(buckets))

    return F.transform(F.array(features), scaled_sum)[0]


def _logistic(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))


def _array_literal(values: list, schema: str) -> Column:
    """Build an array column from a single literal instead of one expression per element."""
    return F.from_json(F.lit(json.dumps(values)), schema)
