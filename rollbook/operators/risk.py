"""Students at risk: warning flags, predicted chronic absence and patterns of absence."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.grain import STUDENT_KEY, STUDENT_SCHOOL_KEY
from rollbook.operators.attendance import sum_absence_hundredths, add_yearly_totals
from rollbook.operators.relational import create_literal_df, join_lookup, union_all
from rollbook.runtime import materialize
from rollbook.settings import AttendanceRules

QUARTERS = ["q1", "q2", "q3", "q4"]

_FEATURES = [
    "early_days_absent",
    "recent_days_absent",
    "has_last_year",
    "last_year_percent_absent",
]
_POINTS_PER_PARTITION = 250_000
_CLUSTERING_ATTEMPTS = 10


def compute_early_warning_flags(
    enrollments: DataFrame,
    chronic: DataFrame,
    actions: DataFrame,
    graded: DataFrame,
    min_dorf_grades: int,
) -> DataFrame:
    """Per enrolled student: flags for chronic absence, exclusion from school, and low grades.

    The four inputs are stacked and counted in one aggregation instead of being joined.
    """
    evidence = {
        "enrolled": enrollments,
        "chronic": chronic.where("is_chronic"),
        "excluded": actions.where("is_oss OR is_exp"),
        "dorf": graded.where("is_dorf"),
    }
    counts = (
        union_all(
            rows.select(*STUDENT_KEY, F.lit(1).alias(kind))
            for kind, rows in evidence.items()
        )
        .groupBy(*STUDENT_KEY)
        .agg(*(F.count(kind).alias(kind) for kind in evidence))
    )
    flags = {
        "attendance_flag": F.col("chronic") > 0,
        "behavior_flag": F.col("excluded") > 0,
        "course_flag": F.col("dorf") >= min_dorf_grades,
    }
    return counts.where("enrolled > 0").select(
        *STUDENT_KEY,
        *(flag.alias(name) for name, flag in flags.items()),
        sum(flag.cast("int") for flag in flags.values()).alias("flag_count"),
    )


def build_absence_features(
    cards: DataFrame, rules: AttendanceRules, early_days: int = 30, min_days: int = 60
) -> DataFrame:
    """What is known of each long enrollment after its ``early_days``, and how the year ended."""
    early = f"mark.position <= {early_days:d}"
    recent = f"{early} AND mark.position > {early_days // 2:d}"
    totals = materialize(
        add_yearly_totals(cards, rules).select(
            *STUDENT_SCHOOL_KEY,
            "days_enrolled",
            "hundredths",
            "is_chronic",
            (sum_absence_hundredths(early) / 100).alias("early_days_absent"),
            (sum_absence_hundredths(recent) / 100).alias("recent_days_absent"),
        )
    )
    last_year = (
        totals.withColumn("api_year", F.col("api_year") + 1)
        .groupBy(*STUDENT_KEY)
        .agg(
            F.round(F.sum("hundredths") / F.sum("days_enrolled")).alias(
                "percent_absent"
            )
        )
    )
    return join_lookup(
        totals.where(F.col("days_enrolled") >= min_days), last_year, STUDENT_KEY
    ).selectExpr(
        *STUDENT_SCHOOL_KEY,
        "is_chronic",
        "early_days_absent",
        "recent_days_absent",
        "IF(percent_absent IS NULL, 0D, 1D) AS has_last_year",
        "coalesce(percent_absent, 0D) AS last_year_percent_absent",
    )


def train_absence_model(cases: DataFrame) -> PipelineModel:
    """Fit a logistic regression of ``is_chronic`` on what ``absence_cases`` knows early.

    Equal cases are counted first, so the optimizer iterates over a few thousand weighted rows
    however many students there are. Half a case of either label is added, as in Jeffreys' prior.
    Where the cases do not hold both labels there is nothing to learn, and the risk is a constant.
    """
    counted = materialize(cases.groupBy(*_FEATURES, "is_chronic").count())
    labels, total = counted.agg(F.count_distinct("is_chronic"), F.sum("count")).first()
    if labels < 2:
        counted = counted.withColumns(dict.fromkeys(_FEATURES, F.lit(0.0)))
    prior = create_literal_df(
        cases.sparkSession,
        [{"is_chronic": label, "count": 0.5} for label in (False, True)],
        "is_chronic boolean, count double",
    )
    training = union_all([counted, prior]).fillna(0.0)
    assembler = VectorAssembler(inputCols=_FEATURES, outputCol="features")
    # A unit normal prior on each coefficient keeps a rare feature from dominating.
    regression = LogisticRegression(
        weightCol="count", regParam=1 / ((total or 0) + 1), standardization=False
    )
    labelled = _repartition_deterministically(training, counted.count()).withColumn(
        "label", F.col("is_chronic").cast("double")
    )
    return PipelineModel([assembler, regression.fit(assembler.transform(labelled))])


def score_absence_risk(cases: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``risk``, the predicted probability of ending the year chronically absent."""
    risk = F.round(vector_to_array(F.col("probability"))[1], 9)
    return model.transform(cases).select(
        *STUDENT_SCHOOL_KEY, "early_days_absent", "is_chronic", risk.alias("risk")
    )


def evaluate_predictions(scored: DataFrame) -> DataFrame:
    """Per year: the cases, the area under the ROC curve, and the mean squared error of ``risk``.

    Risks are compared at six decimal places, which bounds the rows in the window.
    """
    error = F.col("risk") - F.col("is_chronic").cast("double")
    levels = scored.groupBy("api_year", F.round("risk", 6).alias("level")).agg(
        F.count_if("is_chronic").alias("chronic"),
        F.count_if(~F.col("is_chronic")).alias("others"),
        F.sum(error * error).alias("squared_error"),
    )
    others_up_to = F.sum("others").over(Window.partitionBy("api_year").orderBy("level"))
    return (
        levels.withColumn("outranked", others_up_to - F.col("others") / 2)
        .groupBy("api_year")
        .agg(
            F.expr("sum(chronic + others) AS cases"),
            F.expr("sum(chronic) AS chronic_cases"),
            F.expr(
                "try_divide(sum(chronic * outranked), 1D * sum(chronic) * sum(others)) AS auc"
            ),
            F.expr("sum(squared_error) / sum(chronic + others) AS mean_squared_error"),
        )
    )


def compute_quarterly_absence(cards: DataFrame, min_days: int = 60) -> DataFrame:
    """The share of days missed in each quarter of a student's own enrolled days."""

    def days_in(quarter: int) -> str:
        return (
            f"ceil({quarter + 1} * size(days) / 4) - ceil({quarter} * size(days) / 4)"
        )

    return cards.where(F.size("days") >= min_days).select(
        *STUDENT_SCHOOL_KEY,
        *(
            (
                sum_absence_hundredths(
                    f"4 * (mark.position - 1) DIV size(days) = {quarter}"
                )
                / (F.expr(days_in(quarter)) * 100)
            ).alias(name)
            for quarter, name in enumerate(QUARTERS)
        ),
    )


@dataclass(frozen=True)
class ClusteringResult:
    """Each profile with its ``cluster``, and each cluster's mean and number of students."""

    members: DataFrame
    centers: DataFrame


def cluster_profiles(profiles: DataFrame, clusters: int) -> ClusteringResult:
    """Group ``quarterly_absence`` rows with k-means; fewer distinct points give fewer clusters.

    The fit runs over the distinct points, weighted by their students. ``profiles`` is read twice.
    """
    points = materialize(
        profiles.groupBy(*QUARTERS).agg(F.count("*").alias("students"))
    )
    labelled = _assign_clusters(points, clusters)
    centers = labelled.groupBy("cluster").agg(
        F.sum("students").alias("students"),
        *(F.expr(f"sum({q} * students) / sum(students) AS {q}") for q in QUARTERS),
    )
    members = join_lookup(profiles, labelled, QUARTERS).select(
        *profiles.columns, "cluster"
    )
    return ClusteringResult(members, centers)


def _assign_clusters(points: DataFrame, clusters: int) -> DataFrame:
    count = points.count()
    if count <= clusters:
        numbers = F.monotonically_increasing_id().cast("int")
        return materialize(
            _repartition_deterministically(points, count).withColumn("cluster", numbers)
        )
    assembler = VectorAssembler(inputCols=QUARTERS, outputCol="features")
    vectors = assembler.transform(_repartition_deterministically(points, count))
    for seed in range(_CLUSTERING_ATTEMPTS):
        k_means = KMeans(
            k=clusters,
            weightCol="students",
            predictionCol="cluster",
            maxIter=100,
            seed=seed,
        )
        # A start that leaves a cluster empty is rare; the next one samples more candidates.
        model = k_means.setInitSteps(2 + seed).fit(vectors)
        if all(model.summary.clusterSizes):
            return model.transform(assembler.transform(points)).drop("features")
    raise RuntimeError(f"k-means found fewer than {clusters} clusters")


def _repartition_deterministically(rows: DataFrame, count: int) -> DataFrame:
    """Lay rows out by their values alone, so that a seeded fit repeats on any cluster."""
    partitions = 1 + count // _POINTS_PER_PARTITION
    return rows.repartition(partitions, *rows.columns).sortWithinPartitions(
        *rows.columns
    )
