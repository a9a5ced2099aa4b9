"""End-to-end pipeline from raw images to a model comparison: prepare, train, publish, evaluate, improve.

Stages share one output directory and exchange data only through it, so each can run in a
separate process. The directory's ``progress`` journal records the completed stages along
with the source and settings of each.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import fields
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classgauge.defaults import (
    FEATURE_COUNT,
    FIRST_MODEL,
    SECOND_MODEL,
    SEED,
    TRAIN_RATIO,
)
from classgauge.models.discriminant import fit_default_model
from classgauge.models.registry import ModelRegistry
from classgauge.models.search import Candidate
from classgauge.operators.examples import FeatureSource, filter_valid
from classgauge.operators.splits import filter_by_split, stratified_split
from classgauge.plans.common import load_selected_items, class_names, get_feature_source
from classgauge.plans.comparison import (
    ACCURACY_CHANGE_COLUMNS,
    F1_CHANGE_COLUMNS,
    write_comparison,
)
from classgauge.plans.dataset import prepare_dataset
from classgauge.plans.evaluation import write_full_evaluation, write_short_evaluation
from classgauge.plans.retraining import retrain, write_error_report
from classgauge.plans.training import publish_model, train_iteration
from classgauge.runtime import checkpoint, run_concurrently
from classgauge.sources.inputs import Inputs, InputSource, read_features
from classgauge.sources.store import MissingOutputError, Workspace
from classgauge.sources.summaries import read_summaries

STAGES = ("prepare", "train", "publish", "evaluate", "improve")


def get_completed_stages(workspace: Workspace) -> dict[str, dict]:
    """Map each stage whose output is complete and up to date to the settings it ran with."""
    return workspace.journal("progress").latest()[1].get("finished", {})


def _build_stage_settings(
    source: InputSource,
    candidates: Sequence[Candidate] | None = None,
    **options: float | None,
) -> dict:
    """Return the settings that determine a stage's output, in a form that can be serialized to the journal."""
    inputs = source if isinstance(source, Inputs) else Inputs(source)
    paths = {
        field.name: str(getattr(inputs, field.name) or "")
        for field in fields(inputs)
        if field.name != "features"
    }
    feature_settings = inputs.features and [
        inputs.features.width,
        inputs.features.preparation,
    ]
    candidate_settings = [candidate.settings for candidate in candidates or ()]
    return (
        paths
        | options
        | {"features": feature_settings, "candidates": candidate_settings}
    )


@contextmanager
def _stage_context(
    spark: SparkSession, output: str, name: str, settings: dict
) -> Iterator[Workspace]:
    """Require completed upstream stages, invalidate this and all downstream stages, and record completion on success."""
    workspace = Workspace(spark, output)
    journal = workspace.journal("progress")
    upstream_settings = {}
    entry_no, state = journal.latest()
    for upstream_stage in STAGES[: STAGES.index(name)]:
        if upstream_stage not in state.get("finished", {}):
            raise MissingOutputError(
                f"The {name} stage needs a finished {upstream_stage} stage in {workspace.path}."
            )
        upstream_settings[upstream_stage] = state["finished"][upstream_stage]
    journal.add(entry_no + 1, {"finished": upstream_settings})
    yield workspace
    journal.add(entry_no + 2, {"finished": upstream_settings | {name: settings}})


def _retrain_and_compare(
    workspace: Workspace,
    examples_df: DataFrame,
    test_df: DataFrame,
    features: FeatureSource,
    classes_df: DataFrame,
    budget_hours: float,
    candidates: Sequence[Candidate] | None,
) -> DataFrame:
    """Analyse v1's stored errors, run a model search on ``examples_df`` (split for validation), publish v2 and compare."""
    registry = ModelRegistry(workspace)
    v1_workspace = workspace.within(FIRST_MODEL)
    project_id = registry.lookup(FIRST_MODEL).project_id
    _, v2_report_df = run_concurrently(
        workspace.spark,
        partial(
            write_error_report,
            v1_workspace,
            v1_workspace.read("predictions"),
            classes_df,
        ),
        partial(
            retrain,
            workspace,
            registry,
            project_id,
            examples_df,
            test_df,
            features,
            budget_hours,
            candidates,
        ),
    )
    return write_comparison(
        workspace,
        read_summaries(v1_workspace.root / "summary"),
        v2_report_df,
        classes_df,
    )


def improve_and_compare(
    spark: SparkSession,
    source: InputSource,
    output: str | None = None,
    *,
    budget_hours: float | None = None,
    candidates: Sequence[Candidate] | None = None,
    seed: int = SEED,
    width: int = FEATURE_COUNT,
) -> DataFrame:
    """Fit v1 from the feature table alone, analyse its errors, retrain as v2 and compare both on the same test set.

    The model search uses only training examples. If it fails, the job stops and v2 is not published.
    """
    workspace = Workspace(spark, output)
    examples_df = stratified_split(
        filter_valid(load_selected_items(spark, source, width)), seed=seed
    ).drop("class_size")
    train_df, test_df = (
        filter_by_split(examples_df, split).drop("split") for split in ("train", "test")
    )

    def train_and_evaluate_v1() -> DataFrame:
        model = fit_default_model(train_df, width)
        ModelRegistry(workspace).publish(model, FIRST_MODEL)
        return write_short_evaluation(
            workspace.within(FIRST_MODEL), model.predict(test_df, FIRST_MODEL)
        )

    v1_report_df, search_df = run_concurrently(
        spark,
        train_and_evaluate_v1,
        lambda: checkpoint(stratified_split(train_df, seed=seed)),
    )
    classes_df = class_names(spark, source)
    comparison_df = _retrain_and_compare(
        workspace,
        search_df,
        test_df,
        FeatureSource(width),
        classes_df,
        budget_hours,
        candidates,
    )
    error_count = F.col("support") - F.col("correct")
    return comparison_df.join(
        v1_report_df.select("label", error_count.alias("errors_v1")), "label"
    ).select(
        "label",
        "display_name",
        "support",
        "errors_v1",
        error_count.alias("errors_v2"),
        *F1_CHANGE_COLUMNS,
        *ACCURACY_CHANGE_COLUMNS,
    )


def prepare_stage(
    spark: SparkSession,
    source: InputSource,
    output: str,
    *,
    ratio: float = TRAIN_RATIO,
    seed: int = SEED,
) -> DataFrame:
    """Stage 1: write the train and test sets."""
    with _stage_context(
        spark, output, "prepare", _build_stage_settings(source, ratio=ratio, seed=seed)
    ):
        return prepare_dataset(spark, source, output, ratio=ratio, seed=seed)


def train_stage(
    spark: SparkSession, source: InputSource, output: str, *, seed: int = SEED
) -> DataFrame:
    """Stage 2: fit the quick model on the stored train set and write its run info."""
    with _stage_context(
        spark, output, "train", _build_stage_settings(source, seed=seed)
    ) as workspace:
        train_df = filter_by_split(workspace.read("images"), "train")
        return train_iteration(
            workspace, train_df, read_features(spark, source), seed=seed
        )


def publish_stage(spark: SparkSession, source: InputSource, output: str) -> DataFrame:
    """Stage 3: publish the iteration referenced by the stored run info as ``v1``."""
    with _stage_context(
        spark, output, "publish", _build_stage_settings(source)
    ) as workspace:
        return publish_model(
            spark, Inputs(run_infos=workspace.within("run_info").path), output
        )


def evaluate_stage(spark: SparkSession, source: InputSource, output: str) -> DataFrame:
    """Stage 4: score the stored test set with ``v1`` and write all evaluation reports under ``v1``."""
    with _stage_context(
        spark, output, "evaluate", _build_stage_settings(source)
    ) as workspace:
        model = ModelRegistry(workspace).load(FIRST_MODEL)
        images_df = (
            filter_by_split(workspace.read("images"), "test")
            .withColumnRenamed("file_name", "image")
            .drop("split")
        )
        test_df = workspace.write(
            "test_items", get_feature_source(spark, source, model).of(images_df)
        )
        outcomes_df = model.predict(test_df, FIRST_MODEL)
        return write_full_evaluation(
            workspace.within(FIRST_MODEL), outcomes_df, class_names(spark, source)
        )


def improve_stage(
    spark: SparkSession,
    source: InputSource,
    output: str,
    *,
    budget_hours: float | None = None,
    candidates: Sequence[Candidate] | None = None,
) -> DataFrame:
    """Stage 5: analyse v1's errors, retrain with a larger budget, publish ``v2`` and compare the two models."""
    with _stage_context(
        spark,
        output,
        "improve",
        _build_stage_settings(source, candidates, budget_hours=budget_hours),
    ) as workspace:
        features = get_feature_source(
            spark, source, ModelRegistry(workspace).load(FIRST_MODEL)
        )
        examples_df = workspace.read("examples")
        test_df = workspace.read("test_items")
        return _retrain_and_compare(
            workspace,
            examples_df,
            test_df,
            features,
            class_names(spark, source),
            budget_hours,
            candidates,
        )


def run_all_stages(
    spark: SparkSession,
    source: InputSource,
    output: str | None = None,
    *,
    ratio: float = TRAIN_RATIO,
    seed: int = SEED,
    budget_hours: float | None = None,
    candidates: Sequence[Candidate] | None = None,
) -> DataFrame:
    """Run every stage not yet completed in ``output``, and return per-class metrics for both models.

    A stage that completed with a different source or settings is rerun, as are all downstream stages. If the
    data changed at the same path, rerun the affected stage directly; this job then reruns the downstream stages.
    """
    workspace = Workspace(spark, output)
    stage_fns = (
        partial(prepare_stage, ratio=ratio, seed=seed),
        partial(train_stage, seed=seed),
        publish_stage,
        evaluate_stage,
        partial(improve_stage, budget_hours=budget_hours, candidates=candidates),
    )
    for name, stage_fn in zip(STAGES, map(partial, stage_fns)):
        if get_completed_stages(workspace).get(name) != _build_stage_settings(
            source, **stage_fn.keywords
        ):
            stage_fn(spark, source, workspace.path)

    v1_metrics_df, v2_metrics_df = (
        workspace.within(model).read("class_metrics")
        for model in (FIRST_MODEL, SECOND_MODEL)
    )
    split_sizes_df = workspace.read("split_report").filter(F.col("row_kind") == "class")
    return (
        v1_metrics_df.select(v2_metrics_df.columns)
        .union(v2_metrics_df)
        .join(split_sizes_df, "label")
        .withColumnsRenamed({"run": "model", "support": "scored"})
        .withColumn("failed", F.col("test") - F.col("scored"))
        .select(
            "model",
            "label",
            "train",
            "test",
            "scored",
            "failed",
            "correct",
            "f1",
            "accuracy",
        )
    )
