"""Tests that validate sketches and fitted models against exact values and held-out years."""

from collections import defaultdict

import numpy as np
import pytest

from rollbook.operators import audits as audit_operators
from rollbook.operators import risk as risk_operators
from rollbook.plans import learn
from rollbook.plans.models import open_models
from rollbook.queries import assessments, attendance, risk, sql
from rollbook.settings import DEFAULTS
from tests.support.inputs import multiset, records, rows
from tests.support.school import enroll, mark, add_school_calendar

KEY_COLUMNS = ["tenant_code", "api_year", "student_id", "school_id"]
QUARTERS = ["q1", "q2", "q3", "q4"]


@pytest.fixture(scope="module")
def long_enrollments(spark, sample_dir):
    """Return sample daily attendance for enrollments of 60+ days, with a zero-based day index."""
    daily_pdf = attendance.daily_attendance(spark, sample_dir).toArrow().to_pandas()
    by_student = daily_pdf.sort_values("calendar_date").groupby(KEY_COLUMNS)
    daily_pdf["place"], daily_pdf["length"] = (
        by_student.cumcount(),
        by_student.is_absent.transform("size"),
    )
    return daily_pdf[daily_pdf.length >= 60]


def keyed(df):
    return df.toArrow().to_pandas().set_index(KEY_COLUMNS).sort_index()


def area_under_curve(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_saturated_sketch_is_invariant_to_duplicates_and_partitioning(spark):
    def estimate_distinct(num_copies, num_partitions):
        raw_df = spark.range(
            100_000 * num_copies, numPartitions=num_partitions
        ).selectExpr(
            "'north' AS tenant_code",
            "timestamp_seconds(id) AS pull_timestamp",
            "to_json(struct(struct(STRING(id % 100000) AS studentUniqueId) AS studentReference)) v",
        )
        estimates_df = audit_operators.approx_distinct_students(raw_df)
        return {row.approx_students for row in estimates_df.collect()}

    (baseline,) = estimate_distinct(1, 1)
    assert estimate_distinct(3, 7) == {baseline}
    assert baseline == pytest.approx(100_000, rel=0.05)


def test_approx_percentiles_are_observed_scores_within_one_percent_rank_error(
    spark, sample_dir
):
    scores_by_assessment = defaultdict(list)
    for row in records(assessments.assessment_scores(spark, sample_dir)):
        if row["scale_score"] is not None:
            assessment_key = (
                row["api_year"],
                row["assessment_identifier"],
                row["namespace"],
            )
            scores_by_assessment[assessment_key].append(row["scale_score"])
    summaries = assessments.approx_score_percentiles(spark, sample_dir).collect()
    assert len(summaries) == len(scores_by_assessment)
    for summary in summaries:
        scores = np.array(scores_by_assessment[summary[:3]])
        assert summary[3:6] == (len(scores), scores.min(), scores.max())
        for percentile in (10, 25, 50, 75, 90):
            estimate = summary[f"p{percentile}"]
            assert estimate in scores
            assert (scores < estimate).sum() <= (percentile + 1) / 100 * len(scores) + 1
            assert (scores <= estimate).sum() >= (percentile - 1) / 100 * len(
                scores
            ) - 1


def test_absence_model_outperforms_base_rate_on_held_out_year(
    spark, sample_dir, warehouse, long_enrollments
):
    scored = keyed(
        risk.predict_chronic_absence(spark, sample_dir, root=warehouse.root.uri)
    )
    is_latest = long_enrollments.api_year == long_enrollments.api_year.max()
    early_absences = (
        long_enrollments[is_latest & (long_enrollments.place < 30)]
        .groupby(KEY_COLUMNS)
        .is_absent.sum()
    )
    assert scored.early_days_absent.to_dict() == pytest.approx(early_absences.to_dict())

    base_rate = (
        long_enrollments[~is_latest].groupby(KEY_COLUMNS).is_absent.mean() >= 0.1
    ).mean()
    mse = ((scored.risk - scored.is_chronic) ** 2).mean()
    auc = area_under_curve(scored.risk, scored.is_chronic)
    assert mse < ((base_rate - scored.is_chronic) ** 2).mean()
    assert auc >= area_under_curve(scored.early_days_absent, scored.is_chronic) - 0.02
    metrics = learn.get_model_quality_table(warehouse).read().first()
    assert (metrics.auc, metrics.mean_squared_error) == pytest.approx(
        (auc, mse), rel=1e-4
    )

    school_cards_df = open_models(spark, sample_dir).school_cards
    features_df = risk_operators.build_absence_features(
        school_cards_df, DEFAULTS.attendance
    )
    rescored = keyed(
        risk_operators.score_absence_risk(
            features_df, learn.load_absence_model(warehouse)
        )
    )
    assert rescored.risk.loc[scored.index].equals(scored.risk)


@pytest.mark.parametrize("years", [[2025], [2024, 2025]])
def test_risk_is_constant_when_training_data_is_empty_or_single_class(inputs, years):
    for year in years:
        add_school_calendar(inputs, range(1, 61), year=year)
        for student in "abc":
            enroll(inputs, student, year=year)
        mark(inputs, "a", 1, year=year)
    for day_number in range(1, 11):
        mark(inputs, "b", day_number, year=2025)
    (((risk_score,), student_count),) = rows(
        inputs.run(risk.predict_chronic_absence), "risk"
    ).items()
    assert student_count == 3 and 0 < risk_score <= 0.5


def test_clustering_is_deterministic_and_has_lower_inertia_than_quartiles(
    spark, sample_dir, warehouse, long_enrollments
):
    profiles = keyed(
        risk.attendance_profiles(spark, sample_dir, root=warehouse.root.uri)
    )
    quarter = 4 * long_enrollments.place // long_enrollments.length
    quarterly_means = (
        long_enrollments.groupby([*KEY_COLUMNS, quarter]).is_absent.mean().unstack()
    )
    points = profiles[QUARTERS].to_numpy()
    np.testing.assert_allclose(points, quarterly_means.to_numpy())

    centroids = profiles.groupby("cluster")[QUARTERS].mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    squared_distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == profiles.cluster).mean() >= 0.95
    quartiles = np.array_split(points[points.sum(axis=1).argsort()], 4)
    inertia = squared_distances[np.arange(len(points)), profiles.cluster].sum()
    assert inertia < sum(
        ((quartile - quartile.mean(axis=0)) ** 2).sum() for quartile in quartiles
    )

    saved_clusters = (
        warehouse.table("wh", "attendance_clusters")
        .read()
        .orderBy("cluster")
        .toPandas()
    )
    np.testing.assert_allclose(saved_clusters[QUARTERS], centroids)
    assert saved_clusters.students.sum() == len(profiles)
    assert keyed(risk.attendance_profiles(spark, sample_dir)).equals(profiles)


def test_assigns_one_cluster_per_distinct_profile_when_fewer_than_k(inputs):
    add_school_calendar(inputs, range(1, 61))
    for student in "abc":
        enroll(inputs, student)
    mark(inputs, "c", 60)
    assert rows(inputs.run(risk.attendance_profiles), "student_id cluster") == multiset(
        ("a", 0), ("b", 0), ("c", 1)
    )
