"""Compare models on the same images, using each model's latest prediction per image."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classgauge.functions.answers import is_correct
from classgauge.operators.curves import Curves
from classgauge.operators.metrics import class_report, confusion_counts
from classgauge.operators.scoring import get_latest_predictions
from classgauge.runtime import checkpoint

_MODEL_ALIASES = ("v1", "v2")


def pair_by_image(
    predictions: DataFrame, baseline_model: str, candidate_model: str, value: Column
) -> DataFrame:
    """Return ``value`` from each model's latest prediction per image as ``v1`` and ``v2``, in one shuffle.

    ``label`` comes from the candidate model's prediction if there is one, otherwise from the baseline's.
    """
    model = F.col("model")

    def latest_value(model_name: str) -> Column:
        return F.max_by(
            "value", F.when(model == model_name, F.struct("created_at", "response_id"))
        )

    label = F.max_by(
        "true_label", F.struct(model == candidate_model, "created_at", "response_id")
    )
    per_image = (
        predictions.filter(model.isin(baseline_model, candidate_model))
        .withColumn("value", value)
        .groupBy("file_id")
    )
    return per_image.agg(
        label.alias("label"),
        latest_value(baseline_model).alias("v1"),
        latest_value(candidate_model).alias("v2"),
    )


def count_prediction_changes(
    predictions: DataFrame, baseline_model: str, candidate_model: str
) -> DataFrame:
    """Count each class's images by which of the two models classifies them correctly."""
    v1, v2 = map(F.col, _MODEL_ALIASES)
    conditions = {
        "both_right": v1 & v2,
        "repaired": ~v1 & v2,
        "broken": v1 & ~v2,
        "both_wrong": ~v1 & ~v2,
        "only_v1": v2.isNull(),
        "only_v2": v1.isNull(),
    }
    per_class = pair_by_image(
        predictions, baseline_model, candidate_model, is_correct()
    ).groupBy("label")
    return per_class.agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )


def auc_on_shared_images(
    predictions: DataFrame, baseline_model: str, candidate_model: str
) -> DataFrame:
    """Compute both models' per-class AUC on the images that both have scored."""
    shared_df = pair_by_image(
        predictions, baseline_model, candidate_model, F.col("probs")
    ).dropna(subset=_MODEL_ALIASES)
    model_structs = (
        F.struct(F.lit(alias).alias("model"), F.col(alias).alias("probs"))
        for alias in _MODEL_ALIASES
    )
    outcomes = shared_df.select(
        F.col("label").alias("true_label"), F.inline(F.array(*model_structs))
    )
    return (
        Curves(outcomes)
        .areas()
        .groupBy("label", "positives", "negatives")
        .agg(
            *(
                F.max(F.when(F.col("model") == alias, F.col("auc"))).alias(
                    f"auc_{alias}"
                )
                for alias in _MODEL_ALIASES
            )
        )
        .withColumn("auc_delta", F.col("auc_v2") - F.col("auc_v1"))
    )


def build_leaderboard(predictions: DataFrame) -> DataFrame:
    """Rank models by accuracy and report macro F1, using only the images that every model has scored."""
    latest_df = checkpoint(
        get_latest_predictions(predictions, "true_label", "predicted_label")
    )
    per_model = latest_df.groupBy("model").agg(F.count("*").alias("scored_files"))
    with_model_count = latest_df.withColumn(
        "models", F.count("*").over(Window.partitionBy("file_id"))
    )
    shared_df = with_model_count.filter(
        F.col("models") == per_model.agg(F.count("*")).scalar()
    )
    metrics = (
        class_report(confusion_counts(shared_df, "model"))
        .groupBy(F.col("run").alias("model"))
        .agg(
            F.sum("support").alias("shared_files"),
            F.max("accuracy").alias("accuracy"),
            F.avg("f1").alias("macro_f1"),
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("shared_files").orderBy(F.desc("accuracy"), "model")
    )
    return per_model.join(metrics, "model").withColumn("rank", rank)
