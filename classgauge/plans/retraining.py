"""Shared steps for the jobs that retrain a baseline model."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classgauge.defaults import FIRST_MODEL, SECOND_MODEL
from classgauge.models.registry import ModelRegistry
from classgauge.models.search import Candidate, search, write_trials
from classgauge.operators import metrics
from classgauge.operators.classes import with_pair_display_names
from classgauge.operators.errors import error_report
from classgauge.operators.examples import FeatureSource
from classgauge.operators.splits import filter_by_split
from classgauge.plans.evaluation import write_short_evaluation
from classgauge.runtime import checkpoint, run_concurrently
from classgauge.sources.store import Workspace
from classgauge.sources.summaries import SECOND_SUMMARY, deliver_summary


def write_error_report(
    workspace: Workspace, predictions: DataFrame, classes: DataFrame
) -> None:
    """Write the v1 ``error_report``: error rate, most frequent misclassifications and errors per class."""
    counts_df = checkpoint(
        metrics.confusion_counts(predictions.withColumn("run", F.lit(FIRST_MODEL)))
    )
    workspace.write(
        "error_report", with_pair_display_names(error_report(counts_df), classes)
    )


def retrain(
    workspace: Workspace,
    registry: ModelRegistry,
    project: str,
    examples: DataFrame,
    test_items: DataFrame,
    features: FeatureSource,
    budget_hours: float | None,
    candidates: Sequence[Candidate] | None,
    strict: bool = True,
) -> DataFrame:
    """Run a model search, refit the best candidate, publish it as v2, and return its test metrics.

    ``examples`` must already be split for validation. The trials, ``validation`` metrics and short evaluation
    are written to the ``v2`` directory, and the summary is also written to ``evaluation_v2_summary.json``.
    If the search fails, nothing is published or written.
    """
    search_result = search(
        examples, features.width, budget_hours, candidates, refit=True, strict=strict
    )
    model = replace(search_result.model, preparation=features.preparation)
    v2_workspace = workspace.within(SECOND_MODEL)

    def write_validation_metrics() -> None:
        predictions_df = search_result.validated.predict(
            filter_by_split(examples, "test"), SECOND_MODEL
        )
        counts_df = checkpoint(metrics.confusion_counts(predictions_df, "model"))
        v2_workspace.write(
            "validation", metrics.pooled_metrics(metrics.class_report(counts_df))
        )

    report_df, *_ = run_concurrently(
        workspace.spark,
        partial(
            write_short_evaluation,
            v2_workspace,
            model.predict(test_items, SECOND_MODEL),
        ),
        partial(registry.publish, model, SECOND_MODEL, project),
        partial(write_trials, v2_workspace, search_result),
        write_validation_metrics,
    )
    deliver_summary(v2_workspace.table("summary"), workspace.root / SECOND_SUMMARY)
    return report_df
