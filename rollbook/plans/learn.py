"""Train the absence models and persist them with their evaluation results."""

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators import risk
from rollbook.plans.models import Models
from rollbook.runtime import materialize
from rollbook.sources.dataset import Warehouse
from rollbook.sources.table import Table


def predict_latest_year(warehouse: Warehouse, models: Models) -> DataFrame:
    """Train on all earlier years and score the latest year.

    The model is saved for later scoring, and its evaluation metrics for the scored year are
    appended to ``audit/absence_model_quality``.
    """
    features_df = risk.build_absence_features(
        models.school_cards, models.settings.attendance
    )
    latest_year = F.lit(features_df.agg(F.max("api_year")).first()[0])
    model = risk.train_absence_model(features_df.where(F.col("api_year") < latest_year))
    predictions_df = risk.score_absence_risk(
        features_df.where(F.col("api_year") == latest_year), model
    )

    model_id = f"absence-{uuid.uuid4().hex}"
    model.save((warehouse.layer("models") / model_id).uri)
    metrics_df = risk.evaluate_predictions(predictions_df).withColumn(
        "model_id", F.lit(model_id)
    )
    get_model_quality_table(warehouse).append(metrics_df, model_id=model_id)
    return predictions_df


def get_model_quality_table(warehouse: Warehouse) -> Table:
    """Return the table with one row per saved model, holding its metrics for the year it scored."""
    return warehouse.table("audit", "absence_model_quality")


def load_absence_model(warehouse: Warehouse) -> PipelineModel:
    """Load the last model saved by ``predict_latest_year``, for ``risk.score_absence_risk``."""
    model_id = get_model_quality_table(warehouse).notes()["model_id"]
    return PipelineModel.load((warehouse.layer("models") / model_id).uri)


def build_attendance_clusters(
    warehouse: Warehouse, models: Models, num_clusters: int
) -> DataFrame:
    """Cluster students by quarterly absence and return their cluster assignments.

    The cluster centers are written to ``wh/attendance_clusters``.
    """
    profiles_df = materialize(risk.compute_quarterly_absence(models.school_cards))
    clustering = risk.cluster_profiles(profiles_df, num_clusters)
    warehouse.table("wh", "attendance_clusters").overwrite(clustering.centers)
    return clustering.members
