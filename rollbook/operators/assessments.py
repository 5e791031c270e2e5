"""Assessment result transformations: normalized scores, subjects, norms and growth."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.descriptors import code_of
from rollbook.grain import SCOPE_KEY, STUDENT_KEY
from rollbook.operators.crosswalks import ListPivot, PivotColumns, pivot_lists
from rollbook.operators.relational import join_lookup

_RESULT_KEY = [*SCOPE_KEY, "result_id"]
_ASSESSMENT_KEY = ["assessment_identifier", "namespace"]
_ASSESSMENT_YEAR_KEY = ["api_year", *_ASSESSMENT_KEY]

# Approximate percentiles have a relative rank error of at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1_000


def assessment_scores(
    results: DataFrame, rules: DataFrame, columns: PivotColumns = None
) -> DataFrame:
    """Pivot scores to one row per result, with a column per normalized score name."""
    id_columns = [*_RESULT_KEY, "student_id", *_ASSESSMENT_KEY, "administration_date"]
    return pivot_lists(
        results,
        id_columns,
        _score_pivot(rules, _ASSESSMENT_KEY, _ASSESSMENT_KEY, columns),
    )


def pivot_objective_scores(
    results: DataFrame, rules: DataFrame, columns: PivotColumns = None
) -> DataFrame:
    """Pivot scores to one row per result and objective, with a column per normalized score name."""
    objectives = results.select(
        *_RESULT_KEY, "student_id", *_ASSESSMENT_KEY, F.inline_outer("objectives")
    )
    pivot = _score_pivot(
        rules,
        [*_ASSESSMENT_KEY, "objective_code"],
        [*_ASSESSMENT_KEY, "objective_assessment_identification_code"],
        columns,
    )
    id_columns = [*_RESULT_KEY, "objective_code", "student_id"]
    return pivot_lists(
        objectives.where("objective_code IS NOT NULL"), id_columns, pivot
    )


def _score_pivot(
    rules: DataFrame,
    source_keys: Sequence[str],
    rule_keys: Sequence[str],
    columns: PivotColumns,
) -> ListPivot:
    return ListPivot(
        elements="scores",
        key=lambda score: [*map(F.col, source_keys), score["score_name"]],
        value=lambda score: score["result"],
        rules=rules,
        rule_key=[*rule_keys, "original_score_name"],
        target=F.col("normalized_score_name"),
        target_type=F.lit("string"),
        columns=columns,
    )


def resolve_assessment_subject(
    results: DataFrame, assessments: DataFrame, rules: DataFrame
) -> DataFrame:
    """Resolve each result's subject from its scores, falling back to the assessment's subject."""
    scores = results.select(*_RESULT_KEY, *_ASSESSMENT_KEY, F.inline_outer("scores"))
    subject_rules = rules.withColumnRenamed("score_result", "result")
    score_subjects = (
        join_lookup(scores, subject_rules, [*_ASSESSMENT_KEY, "score_name", "result"])
        .groupBy(*_RESULT_KEY, *_ASSESSMENT_KEY)
        .agg(F.max("academic_subject").alias("of_score"))
    )
    default_subjects = assessments.select(
        *SCOPE_KEY, *_ASSESSMENT_KEY, code_of("subject_descriptor").alias("of_test")
    )
    source = (
        F.when(F.isnotnull("of_score"), "score")
        .when(F.isnotnull("of_test"), "assessment")
        .otherwise("none")
    )
    return join_lookup(
        score_subjects, default_subjects, [*SCOPE_KEY, *_ASSESSMENT_KEY]
    ).select(
        *_RESULT_KEY,
        F.coalesce("of_score", "of_test").alias("academic_subject"),
        source.alias("subject_source"),
    )


def score_percentiles(scores: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Compute approximate scale score percentiles per assessment and year, across all tenants."""
    quantiles = F.percentile_approx(
        "scale_score", [p / 100 for p in percentiles], _PERCENTILE_ACCURACY
    )
    return (
        scores.where("scale_score IS NOT NULL")
        .groupBy(*_ASSESSMENT_YEAR_KEY)
        .agg(
            F.count("*").alias("result_count"),
            F.min("scale_score").alias("min_score"),
            F.max("scale_score").alias("max_score"),
            *(
                quantiles[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def first_and_last_scores(scores: DataFrame) -> DataFrame:
    """Return the best score on the first and last dates, per student and retaken assessment."""
    date = F.col("administration_date")
    score = F.col("scale_score")
    return (
        scores.dropna(subset=["student_id", "administration_date", "scale_score"])
        .groupBy(*STUDENT_KEY, *_ASSESSMENT_KEY)
        .agg(
            F.min_by(score, F.struct(date, -score)).alias("first_score"),
            F.max_by(score, F.struct(date, score)).alias("last_score"),
            (F.min(date) < F.max(date)).alias("retaken"),
        )
        .where("retaken")
        .drop("retaken")
    )


def add_expected_scores(score_pairs: DataFrame) -> DataFrame:
    """Add the last score predicted from the first by a least-squares regression over all peers.

    Peers are the students who took the assessment in the same year, in any tenant.
    ``score_pairs`` is read twice.
    """
    slope = F.when(
        F.min("first_score") < F.max("first_score"),
        F.regr_slope("last_score", "first_score"),
    )
    regressions = score_pairs.groupBy(*_ASSESSMENT_YEAR_KEY).agg(
        F.count("*").alias("peers"),
        F.avg("first_score").alias("mean_first"),
        F.avg("last_score").alias("mean_last"),
        slope.otherwise(0.0).alias("slope"),
    )
    return join_lookup(score_pairs, regressions, _ASSESSMENT_YEAR_KEY).selectExpr(
        *score_pairs.columns,
        "peers",
        "mean_last + slope * (first_score - mean_first) AS expected_score",
    )
