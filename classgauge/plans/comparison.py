"""Jobs that measure the effect of retraining by comparing runs, models and a run's historical summaries."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classgauge.defaults import FIRST_MODEL, FIRST_RUN, SECOND_MODEL, SECOND_RUN, SEED
from classgauge.operators import bootstrap, comparison, history, pairing
from classgauge.operators.charts import comparison_bars
from classgauge.operators.classes import with_display_name
from classgauge.operators.metrics import class_report
from classgauge.operators.ordering import latest_rows
from classgauge.operators.scoring import (
    parse_distinct_responses,
    parse_responses,
    scored,
)
from classgauge.plans.common import class_names, responses, load_confusion_counts
from classgauge.plans.evaluation import write_short_evaluation
from classgauge.runtime import checkpoint, run_concurrently
from classgauge.sources.inputs import InputSource, read_table
from classgauge.sources.store import Workspace
from classgauge.sources.summaries import (
    parse_summaries,
    summary_classes,
    valid_summaries,
)

log = logging.getLogger(__name__)

F1_CHANGE_COLUMNS = ("f1_v1", "f1_v2", "f1_delta")
ACCURACY_CHANGE_COLUMNS = ("accuracy_v1", "accuracy_v2", "accuracy_delta")


def _load_class_report(
    spark: SparkSession, source: InputSource, *runs: str
) -> DataFrame:
    return checkpoint(class_report(load_confusion_counts(spark, source, *runs)))


def _read_scored_predictions(spark: SparkSession, source: InputSource) -> DataFrame:
    return scored(parse_responses(responses(spark, source)))


def write_comparison(
    workspace: Workspace, before: DataFrame, after: DataFrame, classes: DataFrame
) -> DataFrame:
    """Compare two class reports and write ``comparison``, ``comparison_bars`` and ``classes_without_baseline``."""
    comparison_df = workspace.write(
        "comparison",
        with_display_name(comparison.compare_reports(before, after), classes),
    )
    workspace.write_all(
        comparison_bars=comparison_bars(comparison_df),
        classes_without_baseline=comparison.classes_without_baseline(comparison_df),
    )
    return comparison_df


def compare_with_saved_summary(
    spark: SparkSession,
    source: InputSource,
    output: str | None = None,
    *,
    model: str = SECOND_MODEL,
    baseline: str = "baseline",
) -> DataFrame:
    """Evaluate a model's responses and compare the metrics with the ``baseline`` run's latest valid summary file.

    Writes the model's outcomes and short ``summary``, the comparison with its chart data, and
    the baseline's ``invalid_summaries``.
    """
    workspace = Workspace(spark, output)

    def read_baseline() -> DataFrame:
        parsed = checkpoint(
            parse_summaries(
                comparison.filter_by_run(
                    read_table(spark, source, "eval_summaries"), baseline
                )
            )
        )
        workspace.write("invalid_summaries", parsed.filter(F.isnotnull("reason")))
        latest_summary = checkpoint(
            latest_rows(valid_summaries(parsed), ["run"], ["written_at", "summary_id"])
        )
        if latest_summary.isEmpty():
            log.warning(
                "Run %r has no valid summary, so there is nothing to compare with.",
                baseline,
            )
        return summary_classes(latest_summary)

    outcomes = parse_distinct_responses(responses(spark, source, model))
    before, after = run_concurrently(
        spark, read_baseline, partial(write_short_evaluation, workspace, outcomes)
    )
    return write_comparison(
        workspace, before, after, class_names(spark, source)
    ).select(
        "label",
        "display_name",
        "precision_v2",
        "recall_v2",
        "f1_v2",
        "f1_v1",
        "f1_delta",
        *ACCURACY_CHANGE_COLUMNS,
    )


def compare_runs(
    spark: SparkSession,
    source: InputSource,
    output: str | None = None,
    *,
    before: str = FIRST_RUN,
    after: str = SECOND_RUN,
    strict: bool = False,
) -> DataFrame:
    """Compare the per-class and overall metrics of two saved runs, and write the chart data.

    Classes missing from the ``before`` run are written to ``classes_without_baseline``.
    If there are any and ``strict`` is set, the job raises ``ValueError``.
    """
    report = _load_class_report(spark, source, before, after)
    before_df = comparison.filter_by_run(report, before)
    after_df = comparison.filter_by_run(report, after)
    comparison_df = write_comparison(
        Workspace(spark, output), before_df, after_df, class_names(spark, source)
    )
    if strict and not comparison.classes_without_baseline(comparison_df).isEmpty():
        raise ValueError(f"Run {before!r} lacks classes of run {after!r}.")
    return comparison_df.select(
        "label",
        "class_no",
        "display_name",
        *F1_CHANGE_COLUMNS,
        *ACCURACY_CHANGE_COLUMNS,
    )


def most_improved_class(spark: SparkSession, source: InputSource) -> DataFrame:
    """For each pair of saved runs, find the class with the largest F1 gain and count improved and regressed classes."""
    return comparison.find_largest_f1_gains(_load_class_report(spark, source))


def confusion_shift(
    spark: SparkSession,
    source: InputSource,
    *,
    before: str = FIRST_RUN,
    after: str = SECOND_RUN,
) -> DataFrame:
    """Report which confusion pairs were resolved, persisted or first appeared in the ``after`` run."""
    return comparison.compare_confusions(
        load_confusion_counts(spark, source), before, after
    )


def f1_delta_intervals(
    spark: SparkSession,
    source: InputSource,
    *,
    before: str = FIRST_RUN,
    after: str = SECOND_RUN,
    seed: int = SEED,
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each class's F1 delta, to separate real gains from noise."""
    return bootstrap.bootstrap_f1_intervals(
        _load_class_report(spark, source, before, after), before, after, seed=seed
    )


def summary_history(spark: SparkSession, source: InputSource) -> DataFrame:
    """Report the accuracy delta and improved and regressed class counts between a run's consecutive valid summaries."""
    return history.compare_consecutive_summaries(
        valid_summaries(parse_summaries(read_table(spark, source, "eval_summaries")))
    )


def compare_models_auc(
    spark: SparkSession,
    source: InputSource,
    *,
    before: str = FIRST_MODEL,
    after: str = SECOND_MODEL,
) -> DataFrame:
    """Compare the per-class AUC of two published models, using only images scored by both."""
    return pairing.auc_on_shared_images(
        _read_scored_predictions(spark, source), before, after
    )


def prediction_changes(
    spark: SparkSession,
    source: InputSource,
    *,
    before: str = FIRST_MODEL,
    after: str = SECOND_MODEL,
) -> DataFrame:
    """Join two models' predictions by image and count the fixed and regressed predictions per class."""
    return pairing.count_prediction_changes(
        _read_scored_predictions(spark, source), before, after
    )


def model_leaderboard(spark: SparkSession, source: InputSource) -> DataFrame:
    """Rank published models by accuracy and report macro F1, using only images scored by every model."""
    return pairing.build_leaderboard(_read_scored_predictions(spark, source))
