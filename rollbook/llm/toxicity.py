"""Document toxicity scoring based on clause matches from a weighted pattern grammar.

A lexicon assigns each word a class and a weight, and ``build_abuse_grammar`` provides the grammar
that assigns each clause a strength. The score is a logistic function of the total strength and its
density in the text. Training on labelled documents extends the lexicon with insults and insult
stems, in any language, and fits the logistic coefficients.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.abuse_grammar import (
    KNOWN_INSULTS,
    WORD_CLASSES,
    Symbol,
    build_abuse_grammar,
)
from rollbook.llm.arrays import as_bytes, slice_batches
from rollbook.llm.fitting import minimize
from rollbook.llm.frames import (
    select_texts_with_id,
    map_text_batches,
    checkpoint_and_release,
)
from rollbook.llm.words import FlattenedWords

MAX_EXAMPLES = 16_000
MAX_INSULTS = 20_000

# A lexicon entry ending in this wildcard is a stem and matches every word with that prefix.
STEM_WILDCARD = "*"
_STEM_LENGTHS = range(4, 9)
# Minimum lift (toxic vs. non-toxic frequency) and log-likelihood ratio for a learned insult.
_MIN_LIFT = 20
_MIN_SIGNIFICANCE = 12

# Maps punctuation characters to their normalized grammar tokens.
_PUNCTUATION_REPLACEMENTS = {
    **dict.fromkeys(".!?;\n", " . "),
    **dict.fromkeys(",:", " , "),
    **dict.fromkeys('"“”„«»', ' " '),
    **dict.fromkeys("()[]<>*#$%&|/_-¡¿", " "),
    "’": "'",
}
_RIDGE_PENALTY = 0.05


@dataclass(frozen=True)
class ToxicityModel:
    """Insult weights and the logistic coefficients for intercept, strength and density."""

    insults: Mapping[str, float] = field(default_factory=KNOWN_INSULTS.copy)
    coefficients: tuple[float, float, float] = (-4.0, 1.5, 1.5)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Add the matching clause count ``n_clauses``, their ``strength`` and a ``score`` from 0 to 1.

    Each row is scored independently from its full text, without a shuffle. Texts with no match,
    including null and empty texts, get the intercept-only score.
    """
    stats = _match_stats(model)
    margin = sum(
        c * feature for c, feature in zip(model.coefficients, _build_features(stats))
    )
    metrics = {name: stats[name] for name in ("n_clauses", "strength")}
    return docs.withColumns(metrics | {"score": 1 / (1 + F.exp(-margin))})


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Train on up to ``max_examples`` hash-sampled ``labels`` (``doc_id`` and ``toxic``).

    The limit makes it safe to broadcast the labels and collect three features per example. Null
    labels are ignored, and a document with conflicting labels counts as toxic. Returns the
    untrained model unless both classes are present.
    """
    sampled_labels = (
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.bool_or(F.col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = select_texts_with_id(docs).join(F.broadcast(sampled_labels), "doc_id")
    examples = checkpoint_and_release(examples.dropDuplicates(["doc_id"]))
    if examples.select("toxic").distinct().count() < 2:
        return ToxicityModel()
    model = ToxicityModel(KNOWN_INSULTS | _learn_insult_weights(examples))
    return replace(model, coefficients=_calibrate(model, examples))


def _learn_insult_weights(examples: DataFrame) -> dict[str, float]:
    """Return weights for the words and stems that are strongly overrepresented in toxic texts.

    Occurrences are deduplicated by context (previous and next token), so a heavily duplicated
    text does not turn all its words into insults. A stem must also meet the lift threshold without
    its most common next letter; otherwise "pathetic" alone would make "path" an insult.
    """
    contexts = examples.mapInArrow(
        _extract_word_contexts, "word string, context long, toxic boolean"
    ).distinct()
    word_counts = checkpoint_and_release(
        contexts.groupBy("word").agg(
            F.count_if("toxic").alias("bad"), F.count_if(~F.col("toxic")).alias("good")
        )
    )
    total_toxic, total_clean = (
        total or 1 for total in word_counts.agg(F.sum("bad"), F.sum("good")).first()
    )

    def compute_lift(toxic: Column, clean: Column) -> Column:
        return (toxic / total_toxic) / ((clean + 0.5) / total_clean)

    toxic = F.col("bad")
    clean = F.col("good")
    top_branch = F.col("commonest")
    rate = (toxic + clean) / (total_toxic + total_clean)
    llr = toxic * F.ln(toxic / total_toxic / rate) + F.zeroifnull(
        clean * F.ln(clean / total_clean / rate)
    )
    lift = compute_lift(toxic, clean)
    residual_lift = compute_lift(toxic - top_branch.bad, clean - top_branch.good)
    terms = _count_terms(word_counts).where(
        ~F.col("term").endswith(STEM_WILDCARD) | (residual_lift >= _MIN_LIFT)
    )
    insults = terms.where((lift >= _MIN_LIFT) & (llr >= _MIN_SIGNIFICANCE))
    top_insults = insults.orderBy(llr.desc(), "term").limit(MAX_INSULTS)
    return dict(top_insults.select("term", lift / (lift + 2 * _MIN_LIFT)).collect())


def _count_terms(word_counts: DataFrame) -> DataFrame:
    """Count occurrences of each word and stem, in total and for its ``commonest`` next letter."""

    def build_stem(length: int) -> Column:
        term = F.concat(F.substring("word", 1, length), F.lit(STEM_WILDCARD)).alias(
            "term"
        )
        branch = F.substring("word", length + 1, 1).alias("branch")
        return F.when(F.length("word") >= length, F.struct(term, branch))

    full_word = F.struct(F.col("word").alias("term"), F.lit("").alias("branch"))
    count_sums = [F.sum(name).alias(name) for name in ("bad", "good")]
    return (
        word_counts.select(
            "*",
            F.inline(
                F.array_compact(F.array(full_word, *map(build_stem, _STEM_LENGTHS)))
            ),
        )
        .groupBy("term", "branch")
        .agg(*count_sums)
        .groupBy("term")
        .agg(*count_sums, F.max(F.struct("bad", "good")).alias("commonest"))
    )


def _extract_word_contexts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        tokens = _tokenize(batch["text"])
        trigram_starts = np.flatnonzero(tokens.room >= 3)
        yield pa.record_batch(
            {
                "word": tokens.values.take(trigram_starts + 1),
                "context": tokens.phrase_hashes(3)[trigram_starts].view(np.int64),
                "toxic": batch["toxic"].take(tokens.rows[trigram_starts]),
            }
        )


def _calibrate(model: ToxicityModel, examples: DataFrame) -> tuple[float, float, float]:
    """Fit a logistic regression, lightly regularized towards the model's current coefficients."""
    features_df = examples.select(
        "doc_id", "toxic", F.array(*_build_features(_match_stats(model)))
    )
    _, labels, features = map(np.array, zip(*sorted(features_df.collect())))
    prior = np.array(model.coefficients)

    def loss_and_gradient(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        margins = features @ coefficients
        delta = coefficients - prior
        loss = (
            np.logaddexp(0, margins) - margins * labels
        ).sum() + _RIDGE_PENALTY * delta @ delta / 2
        errors = (1 + np.tanh(margins / 2)) / 2 - labels
        return loss / len(labels), (errors @ features + _RIDGE_PENALTY * delta) / len(
            labels
        )

    return tuple(minimize(loss_and_gradient, prior, steps=200).tolist())


def _build_features(stats: Column) -> list[Column]:
    per_hundred_tokens = 100 * stats["strength"] / (stats["n_tokens"] + 50)
    return [F.lit(1.0), F.log1p(stats["strength"]), F.log1p(per_hundred_tokens)]


def _match_stats(model: ToxicityModel) -> Column:
    return map_text_batches(
        _AbuseMatcher(model.insults), "n_tokens long, n_clauses long, strength double"
    )


class _AbuseMatcher:
    """Applies the grammar to the clauses that contain an insult or a harm verb."""

    def __init__(self, insults: Mapping[str, float]) -> None:
        lexicon = {term: (Symbol.INSULT, weight) for term, weight in insults.items()}
        for symbol, words in WORD_CLASSES.items():
            lexicon |= dict.fromkeys(words.split(), (symbol, 1.0))
        self.terms = pa.array(lexicon.keys())
        symbols, weights = zip(*lexicon.values(), (Symbol.WORD, 0.0))
        self.symbols = np.array(symbols, np.int8)
        self.weights = np.array(weights)
        self.grammar = build_abuse_grammar()

    def __call__(self, texts: pa.Array) -> pa.RecordBatch:
        tokens = _tokenize(texts)
        term_ids = self._look_up(tokens.vocabulary)[tokens.codes]
        symbols = self.symbols[term_ids]
        is_end = symbols == Symbol.END
        clause_ids = np.cumsum(is_end) - is_end
        candidate_clauses = clause_ids[
            (symbols == Symbol.INSULT) | (symbols == Symbol.HARM)
        ]
        token_indices = np.flatnonzero(
            np.isin(clause_ids, candidate_clauses, kind="table")
        )

        # A clause end resets the grammar to its start state, so all clauses run as one input.
        path = self.grammar.transduce(symbols[token_indices].tolist())
        _, outputs, weights = np.array(path).reshape(-1, 3).T
        end_mask = is_end[token_indices]
        match_weights = (
            weights * self.weights[term_ids[token_indices]] * (outputs == Symbol.MATCH)
        )
        strengths = (
            np.bincount(np.cumsum(end_mask) - end_mask, match_weights)
            * weights[end_mask]
        )
        rows = tokens.rows[token_indices[end_mask]]
        return pa.record_batch(
            {
                "n_tokens": tokens.counts,
                "n_clauses": np.bincount(rows[strengths > 0], minlength=len(texts)),
                "strength": np.bincount(rows, strengths, minlength=len(texts)).astype(
                    float
                ),
            }
        )

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return each word's lexicon index: exact match, else longest stem, else the default."""
        stems = (
            pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(words, 0, length), STEM_WILDCARD, ""
            )
            for length in reversed(_STEM_LENGTHS)
        )
        indices = pc.coalesce(
            *(pc.index_in(forms, self.terms) for forms in (words, *stems))
        )
        return indices.fill_null(len(self.terms)).to_numpy()


def _tokenize(texts: pa.Array) -> FlattenedWords:
    """Split texts into lowercase words and punctuation, with a clause-end token at both ends."""

    def normalize(raw_text: bytes) -> str:
        text = raw_text.decode(errors="replace").lower()
        for char, token in _PUNCTUATION_REPLACEMENTS.items():
            text = text.replace(char, token)
        return f". {text} ."

    return FlattenedWords(pa.array(map(normalize, as_bytes(texts)), pa.string()))
