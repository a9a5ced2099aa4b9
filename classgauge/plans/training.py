"""Jobs that train models on feature vectors and publish them."""

import uuid
from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classgauge.defaults import (
    FEATURE_COUNT,
    FIRST_MODEL,
    NUM_FOLDS,
    SECOND_MODEL,
    SEED,
    TRAIN_RATIO,
)
from classgauge.models import discriminant
from classgauge.models.classifiers import TrainingError
from classgauge.models.exported import export_model
from classgauge.models.registry import ModelRegistry
from classgauge.models.search import Candidate, search, write_trials
from classgauge.models.softmax import fit_softmax
from classgauge.operators import curves, duplicates, metrics
from classgauge.operators.examples import FeatureSource, unusable, filter_valid
from classgauge.operators.splits import assign_folds, filter_by_split, stratified_split
from classgauge.operators.uploads import batch_report
from classgauge.plans.common import chosen_images, load_selected_items
from classgauge.plans.upload import register_tags
from classgauge.runtime import checkpoint, run_concurrently
from classgauge.sources.inputs import InputSource, read_features, read_table
from classgauge.sources.run_info import RunInfoFile, parse_run_infos
from classgauge.sources.store import Workspace

SHORT_ID_LENGTH = 8


def compute_training_performance(predictions: DataFrame) -> DataFrame:
    """Compute per-label precision, recall and average precision, plus global precision and recall.

    ``predictions`` must be the materialized predictions of a single model.
    """
    report, curve_points = run_concurrently(
        predictions.sparkSession,
        partial(
            checkpoint,
            metrics.class_report(metrics.confusion_counts(predictions, "model")),
        ),
        partial(curves.curve_points, predictions),
    )
    global_metrics = metrics.pooled_metrics(report).select(
        "run",
        F.col("precision").alias("global_precision"),
        F.col("recall").alias("global_recall"),
    )
    return (
        report.join(curves.average_precisions(curve_points), "label")
        .join(global_metrics, "run")
        .select(
            "label",
            "support",
            "precision",
            "recall",
            "average_precision",
            "global_precision",
            "global_recall",
        )
    )


def train_iteration(
    workspace: Workspace,
    images: DataFrame,
    features: FeatureSource,
    project_id: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Deduplicate ``images``, fit the default model and record it as an iteration.

    Writes a file in ``run_info``, the model in ``iterations``, and the tables ``tags``,
    ``batch_report``, ``unusable_images``, ``examples`` and ``performance``. Returns ``performance``.
    """
    run_info = RunInfoFile(
        workspace.root / "run_info" / f"{uuid.uuid4()}.txt",
        project_id or str(uuid.uuid4()),
    )
    fingerprints = duplicates.compute_fingerprints(images)
    items = checkpoint(
        features.of(
            duplicates.deduplicate_by_content(fingerprints).select("file_id", "label"),
            images,
        )
    )

    def fit_and_evaluate() -> tuple[str, DataFrame]:
        examples = workspace.write(
            "examples", stratified_split(filter_valid(items), seed=seed)
        )
        model = discriminant.fit_default_model(
            filter_by_split(examples, "train"), features.width
        )
        saved_id = ModelRegistry(workspace).save_iteration(
            replace(model, preparation=features.preparation)
        )
        test_predictions = checkpoint(
            model.predict(filter_by_split(examples, "test"), saved_id)
        )
        return saved_id, checkpoint(compute_training_performance(test_predictions))

    (iteration_id, test_metrics), tags, *_ = run_concurrently(
        workspace.spark,
        fit_and_evaluate,
        partial(register_tags, workspace, fingerprints),
        lambda: workspace.write(
            "batch_report", batch_report(duplicates.mark_duplicates(fingerprints))
        ),
        partial(workspace.write, "unusable_images", unusable(items)),
    )
    counts = items.groupBy("label").agg(
        F.count("*").alias("uploaded"), F.count_if(F.isnull("error")).alias("examples")
    )
    global_metrics = {
        name: test_metrics.agg(F.max(name)).scalar()
        for name in ("global_precision", "global_recall")
    }
    per_label = (
        tags.select("label")
        .join(counts, "label", "left")
        .join(test_metrics, "label", "left")
        .withColumns(global_metrics)
    )
    performance = workspace.write(
        "performance", per_label.withColumnRenamed("support", "held_out").fillna(0)
    )
    run_info.record_iteration(iteration_id)
    return performance


def train_model(
    spark: SparkSession,
    source: InputSource,
    output: str | None = None,
    *,
    project_id: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Register labels, deduplicate the images, train the default model and report per-label metrics.

    20% of each class's examples are held out for evaluation. The iteration is recorded in the run
    info file only after every step has succeeded, so a failed training run can't be published.
    """
    images = chosen_images(spark, source)
    features = read_features(spark, source)
    return train_iteration(Workspace(spark, output), images, features, project_id, seed)


def publish_model(
    spark: SparkSession,
    source: InputSource,
    output: str | None = None,
    *,
    publish_name: str = FIRST_MODEL,
) -> DataFrame:
    """Publish each project's latest trained iteration under ``publish_name``, based on the run info files.

    Upserts into the ``published`` registry. Files without a valid iteration go to ``rejected_run_infos``.
    """
    workspace = Workspace(spark, output)
    registry = ModelRegistry(workspace)
    run_infos = parse_run_infos(read_table(spark, source, "run_info_files"))
    run_concurrently(
        spark,
        partial(
            registry.publish_all, run_infos.filter(F.isnull("reason")), publish_name
        ),
        partial(
            workspace.write,
            "rejected_run_infos",
            run_infos.filter(F.isnotnull("reason")),
        ),
    )
    short_id = F.substring("iteration_id", 1, SHORT_ID_LENGTH).alias("short_id")
    published = registry.entries().filter(F.col("publish_name") == publish_name)
    return published.select(
        "project_id", "publish_name", "iteration_id", short_id, "info_id"
    )


def train_quick_classifier(
    spark: SparkSession,
    source: InputSource,
    output: str | None = None,
    *,
    ratio: float = TRAIN_RATIO,
    seed: int = SEED,
    width: int = FEATURE_COUNT,
) -> DataFrame:
    """Fit the default model on the training split, publish it as ``v1`` and score every example."""
    workspace = Workspace(spark, output)
    items = load_selected_items(spark, source, width)
    examples, _ = run_concurrently(
        spark,
        partial(stratified_split, filter_valid(items), ratio, seed),
        partial(workspace.write, "unusable_features", unusable(items)),
    )
    model = discriminant.fit_default_model(filter_by_split(examples, "train"), width)
    ModelRegistry(workspace).publish(model, FIRST_MODEL)
    predictions = model.predict(examples)
    return predictions.select(
        "file_id", "true_label", "split", "predicted_label", "confidence", "true_prob"
    )


def train_advanced_search(
    spark: SparkSession,
    source: InputSource,
    output: str | None = None,
    *,
    budget_hours: float | None = None,
    candidates: Sequence[Candidate] | None = None,
    seed: int = SEED,
    width: int = FEATURE_COUNT,
) -> DataFrame:
    """Search candidate models within a time budget and publish the one with the best validation score as ``v2``.

    With an explicit budget, new candidates are tried until it runs out. Otherwise the search stops when scores stop
    improving, or after an hour. Candidates not completed within the budget are listed in ``unfinished_candidates``.
    """
    workspace = Workspace(spark, output)
    examples = checkpoint(
        stratified_split(
            filter_valid(load_selected_items(spark, source, width)), seed=seed
        )
    )
    result = search(examples, width, budget_hours, candidates, seed=seed)
    ModelRegistry(workspace).publish(result.model, SECOND_MODEL)
    return write_trials(workspace, result)


def cross_validated_performance(
    spark: SparkSession,
    source: InputSource,
    output: str | None = None,
    *,
    folds: int = NUM_FOLDS,
    seed: int = SEED,
    width: int = FEATURE_COUNT,
) -> DataFrame:
    """Return out-of-fold predictions for every example and write their metrics to ``performance``.

    Takes two passes regardless of the number of folds: one to compute per-fold moments and one to predict.
    """
    workspace = Workspace(spark, output)
    examples = workspace.write(
        "folds",
        assign_folds(
            filter_valid(load_selected_items(spark, source, width)), folds, seed
        ),
        ["fold"],
    )
    moments = discriminant.compute_fold_moments(examples, width)
    if len(moments) < 2:
        raise TrainingError("Cross-validation needs examples in at least two folds.")

    def predict_fold(fold: int) -> DataFrame:
        train_moments = discriminant.merge_moments(
            moments[other] for other in sorted(moments) if other != fold
        )
        return discriminant.fit_linear_discriminant(train_moments).predict(
            examples.filter(F.col("fold") == fold), "other folds"
        )

    predictions = workspace.write(
        "predictions", reduce(DataFrame.union, map(predict_fold, moments))
    )
    workspace.write("performance", compute_training_performance(predictions))
    return predictions.select(
        "file_id", "true_label", "fold", "predicted_label", "confidence", "true_prob"
    )


def fit_linear_model_to_convergence(
    spark: SparkSession,
    source: InputSource,
    output: str | None = None,
    *,
    name: str = "linear",
    penalty: float = 0.0005,
    tolerance: float = 0.001,
    width: int = FEATURE_COUNT,
) -> DataFrame:
    """Fit a regularized softmax model on all examples and write it to ``exported_models``.

    Rerunning with the same ``output`` resumes an interrupted fit from its last saved parameters.
    """
    workspace = Workspace(spark, output)
    examples = filter_valid(load_selected_items(spark, source, width))
    fit = fit_softmax(
        examples, width, workspace.journal("fit_progress"), penalty, tolerance
    )
    counts = spark.createDataFrame(
        pa.table(
            {"tag_name": list(fit.examples), "examples": list(fit.examples.values())}
        )
    )
    return (
        workspace.write("exported_models", export_model(spark, name, fit.model))
        .join(counts, "tag_name")
        .select(F.col("tag_name").alias("label"), "examples", "bias", "weights")
        .withColumns(
            {"objective": F.lit(fit.objective), "rounds": F.lit(fit.iterations)}
        )
    )
