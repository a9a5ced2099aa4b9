import json
from collections import Counter
from pathlib import Path

import pytest

from classgauge.models.classifiers import TrainingError
from classgauge.models.registry import ModelRegistry
from classgauge.models.search import Candidate, default_candidates
from classgauge.operators.examples import FeatureSource
from classgauge.plans import stages
from classgauge.sources.inputs import Inputs
from classgauge.sources.store import MissingOutputError
from tests.support import (
    assert_rows,
    read_example_rows,
    read_image_rows,
    to_sorted_tuples,
)


def test_retrained_model_outperforms_quick_model_on_same_test_set(
    spark, large_sample, workspace
):
    rows = stages.improve_and_compare(spark, large_sample, workspace.path).collect()
    class_sizes = Counter(
        label for label, _ in read_example_rows(large_sample).values()
    )
    assert {row.label: row.support for row in rows} == {
        label: size - size * 4 // 5 for label, size in class_sizes.items()
    }
    for model in ("v1", "v2"):
        accuracy = 1 - sum(row[f"errors_{model}"] for row in rows) / sum(
            row.support for row in rows
        )
        (summary_path,) = Path(workspace.path, model, "summary").glob("*/*.json")
        assert (
            rows[0][f"accuracy_{model}"]
            == json.loads(summary_path.read_bytes())["accuracy"]
            == pytest.approx(accuracy)
        )
    assert rows[0].accuracy_v2 > 0.9 and rows[0].accuracy_delta > 0
    assert to_sorted_tuples(ModelRegistry(workspace).entries(), "publish_name") == [
        ("v1",),
        ("v2",),
    ]
    assert (
        workspace.within("v1").read("error_report").filter("section = 'pair'").count()
        == 10
    )
    assert workspace.within("v2").read("validation").first().recall > 0.9
    assert workspace.read("comparison_bars").count() == 2 * len(rows)


def test_v2_is_not_published_if_retraining_fails(spark, awkward, workspace):
    with pytest.raises(TrainingError):
        stages.improve_and_compare(spark, awkward, workspace.path, budget_hours=0)
    assert to_sorted_tuples(ModelRegistry(workspace).entries(), "publish_name") == [
        ("v1",)
    ]


def test_stage_raises_on_missing_or_incomplete_upstream_output(
    spark, awkward, workspace, stopping_at
):
    with pytest.raises(MissingOutputError, match="finished prepare stage"):
        stages.train_stage(spark, awkward, workspace.path)
    stages.prepare_stage(spark, awkward, workspace.path)
    with pytest.raises(MissingOutputError, match="finished train stage"):
        stages.evaluate_stage(spark, awkward, workspace.path)
    with stopping_at("images"):
        stages.prepare_stage(spark, awkward, workspace.path)
    with pytest.raises(MissingOutputError, match="finished prepare stage"):
        stages.train_stage(spark, awkward, workspace.path)


def test_restart_skips_completed_stages_and_returns_same_rows(
    spark, sample, workspace, stopping_at
):
    with stopping_at("test_items", 1):
        stages.run_all_stages(spark, sample, workspace.path)
    assert list(stages.get_completed_stages(workspace)) == [
        "prepare",
        "train",
        "publish",
    ]
    resumed_df = stages.run_all_stages(spark, sample, workspace.path)
    assert (
        not workspace.table("images").superseded_folders()
        and not workspace.table("examples").superseded_folders()
    )
    assert_rows(resumed_df, stages.run_all_stages(spark, sample))

    class_sizes = Counter(image["label"] for image in read_image_rows(sample))
    for model in ("v1", "v2"):
        rows = resumed_df.filter(resumed_df.model == model).collect()
        assert {row.label: (row.train, row.train + row.test) for row in rows} == {
            label: (size * 4 // 5, size) for label, size in class_sizes.items()
        }
        assert (
            sum(row.failed for row in rows)
            == workspace.within(model).read("failures").count()
            > 0
        )
        assert (
            rows[0].accuracy
            == sum(row.correct for row in rows) / sum(row.scored for row in rows)
            > 0.7
        )
    train_ids = set(to_sorted_tuples(workspace.read("examples"), "file_id"))
    assert train_ids < set(
        to_sorted_tuples(workspace.read("images").filter("split = 'train'"), "file_id")
    )

    with stopping_at("images"):
        stages.run_all_stages(spark, sample, workspace.path, seed=7)
    assert not stages.get_completed_stages(workspace)


def test_best_candidate_is_refit_on_all_training_examples(spark, awkward):
    fit_sizes, linear = [], default_candidates()[0]
    spy_candidate = Candidate(
        "noting",
        lambda train_set: fit_sizes.append(train_set.size) or linear.fit(train_set),
    )
    stages.improve_and_compare(spark, awkward, candidates=[spy_candidate])
    class_sizes = Counter(label for label, _ in read_example_rows(awkward).values())
    assert (
        fit_sizes[0]
        < fit_sizes[1]
        == sum(size * 4 // 5 for size in class_sizes.values())
    )


def test_pipeline_runs_end_to_end_from_image_folders_only(spark, sample, tmp_path):
    images = read_image_rows(sample)
    top_labels = [
        label for label, _ in Counter(image["label"] for image in images).most_common(4)
    ]
    for image in images:
        if image["label"] in top_labels:
            (tmp_path / "tree" / image["label"]).mkdir(parents=True, exist_ok=True)
            (tmp_path / "tree" / image["path"]).write_bytes(image["content"] or b"")
    source = Inputs(tree=str(tmp_path / "tree"), features=FeatureSource.pictures())
    rows = stages.run_all_stages(
        spark, source, candidates=default_candidates()[:2]
    ).collect()
    assert sorted(row.label for row in rows) == sorted(2 * top_labels) and all(
        row.accuracy > 0.7 for row in rows
    )
