from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.classification import NaiveBayes

from classgauge.models import discriminant, softmax
from classgauge.models.classifiers import TrainingError
from classgauge.models.registry import ModelRegistry
from classgauge.models.search import (
    TrainingSet,
    default_candidates,
    logistic_candidate,
    make_spark_candidate,
)
from classgauge.operators.examples import filter_valid
from classgauge.operators.splits import stratified_split
from classgauge.plans import training
from classgauge.plans.common import load_selected_items
from classgauge.runtime import checkpoint
from classgauge.sources.inputs import Inputs
from classgauge.sources.store import MissingOutputError
from tests.support import (
    assert_80_20_split,
    assert_rows,
    at,
    read_example_rows,
    read_image_rows,
    compute_accuracy,
    to_sorted_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def items(spark, awkward):
    """Return items with random-noise features, some of which are invalid."""
    return load_selected_items(spark, awkward, 24)


@pytest.fixture
def one_class(spark, tmp_path) -> str:
    return write_tables(
        tmp_path / "in",
        class_names=[("a", "A")],
        image_files=[(i, f"a/{i}.png", at(0), bytes([i])) for i in range(10)],
        image_features=[(i, "a", [i / 10] * 24) for i in range(10)],
    )


@pytest.mark.parametrize("partitions", [1, 40])
def test_class_moments_match_numpy_regardless_of_partitioning(
    awkward, items, partitions
):
    moments = discriminant.class_moments(
        checkpoint(filter_valid(items).repartition(partitions)), 24
    )
    examples = read_example_rows(awkward).values()
    assert moments.sums.keys() == {label for label, _ in examples}
    for label, total in moments.sums.items():
        assert total == pytest.approx(
            np.sum(
                [
                    [1, *features]
                    for row_label, features in examples
                    if row_label == label
                ],
                axis=0,
            )
        )
    feature_matrix = np.array([features for _, features in examples])
    assert moments.products == pytest.approx(feature_matrix.T @ feature_matrix)


def test_trains_and_cross_validates_with_many_classes_and_wide_features(
    spark, tmp_path
):
    rng = np.random.default_rng(2)
    vectors = np.tile(rng.normal(size=(107, 512)), (15, 1)) + rng.normal(
        size=(107 * 15, 512)
    )
    rows = [(i, f"c{i % 107}", vector) for i, vector in enumerate(vectors.tolist())]
    source = write_tables(
        tmp_path, image_features=rows, class_names=[(f"c{n}", "") for n in range(107)]
    )
    assert (
        compute_accuracy(
            training.train_quick_classifier(spark, source, width=512).filter(
                "split = 'test'"
            )
        )
        > 0.95
    )
    assert (
        compute_accuracy(training.cross_validated_performance(spark, source, width=512))
        > 0.95
    )


def test_quick_model_predicts_held_out_examples(spark, sample, workspace):
    result_df = training.train_quick_classifier(spark, sample, workspace.path)
    assert to_sorted_tuples(result_df, "file_id") == sorted(
        (file_id,) for file_id in read_example_rows(sample)
    )
    assert_80_20_split(result_df, "true_label")
    assert compute_accuracy(result_df.filter("split = 'test'")) > 0.75
    train_labels = {
        label
        for (label,) in to_sorted_tuples(
            result_df.filter("split = 'train'"), "true_label"
        )
    }
    assert ModelRegistry(workspace).load("v1").labels == sorted(train_labels)


def test_invalid_features_are_quarantined(spark, tmp_path, workspace):
    valid = [(i, "ab"[i % 2], [i % 2 + i / 100] * 24) for i in range(10)]
    invalid = [
        (10, "a", None),
        (11, "a", [0.0] * 23),
        (12, "b", [0.0] * 23 + [float("nan")]),
        (13, "b", [None] * 24),
    ]
    source = write_tables(
        tmp_path,
        image_features=valid + invalid + invalid,
        class_names=[("a", "A"), ("b", "B")],
    )
    assert (
        compute_accuracy(training.train_quick_classifier(spark, source, workspace.path))
        == 1
    )
    errors = to_sorted_tuples(workspace.read("unusable_features"), "file_id", "error")
    assert errors == [
        (10, "no_features"),
        (11, "bad_features"),
        (12, "bad_features"),
        (13, "bad_features"),
    ]


def test_quick_model_is_robust_to_outliers_and_unscaled_features(spark, tmp_path):
    vectors = np.random.default_rng(1).normal(size=(300, 24)) * [1000, 0, *[0.1] * 22]
    vectors[:, 2] += np.arange(300) % 3
    vectors[:5] = 1e4
    rows = [(i, "abc"[i % 3], vector) for i, vector in enumerate(vectors.tolist())]
    source = write_tables(
        tmp_path, image_features=rows, class_names=[(label, label) for label in "abc"]
    )
    assert (
        compute_accuracy(
            training.train_quick_classifier(spark, source).filter("split = 'test'")
        )
        > 0.9
    )


def test_training_requires_at_least_two_classes(spark, one_class):
    with pytest.raises(TrainingError, match="at least two classes"):
        training.train_quick_classifier(spark, one_class)


def test_training_counts_uploads_and_records_publishable_iteration(
    spark, sample, workspace
):
    result_df = training.train_model(spark, sample, workspace.path, project_id="poses")
    unique_images = {}
    for image in sorted(
        read_image_rows(sample), key=lambda image: (image["label"], image["file_id"])
    ):
        if image["content"]:
            unique_images.setdefault(image["content"], image)
    examples_by_id = read_example_rows(sample)
    upload_counts = Counter(image["label"] for image in unique_images.values())
    example_counts = Counter(
        image["label"]
        for image in unique_images.values()
        if image["file_id"] in examples_by_id
    )
    labels = sorted({image["label"] for image in read_image_rows(sample)})
    expected = [
        (
            label,
            upload_counts[label],
            example_counts[label],
            example_counts[label] - example_counts[label] * 4 // 5,
        )
        for label in labels
    ]
    assert (
        to_sorted_tuples(result_df, "label", "uploaded", "examples", "held_out")
        == expected
    )
    rows = result_df.collect()
    micro_recall = sum(row.recall * row.held_out for row in rows) / sum(
        row.held_out for row in rows
    )
    assert micro_recall > 0.75 and [row.global_recall for row in rows] == pytest.approx(
        [micro_recall] * len(rows)
    )
    assert to_sorted_tuples(workspace.read("tags"), "tag_id", "label") == list(
        enumerate(labels)
    )
    assert (
        sum(ok for (ok,) in to_sorted_tuples(workspace.read("batch_report"), "ok"))
        == upload_counts.total()
    )
    assert (
        workspace.read("unusable_images").count()
        == upload_counts.total() - example_counts.total()
    )

    published_df = training.publish_model(
        spark, Inputs(run_infos=f"{workspace.path}/run_info"), workspace.path
    )
    assert to_sorted_tuples(published_df, "project_id") == [("poses",)]
    assert set(ModelRegistry(workspace).load("v1").labels) <= set(labels)


def test_failed_training_writes_run_info_without_iteration_id(
    spark, one_class, workspace
):
    with pytest.raises(TrainingError):
        training.train_model(spark, one_class, workspace.path, project_id="poses")
    assert [
        file.read_text() for file in Path(workspace.path, "run_info").glob("*.txt")
    ] == ["PROJECT_ID=poses\n"]


def test_publish_upserts_by_name_and_ignores_rejected_files(spark, tmp_path, workspace):
    def publish(name: str, info_id: int, body: str) -> list[tuple]:
        source = write_tables(
            tmp_path / f"{name}{info_id}", run_info_files=[(info_id, at(info_id), body)]
        )
        training.publish_model(spark, source, workspace.path, publish_name=name)
        return to_sorted_tuples(
            ModelRegistry(workspace).entries(), "publish_name", "iteration_id"
        )

    assert publish("v1", 2, "PROJECT_ID=p\nITERATION_ID=first") == [("v1", "first")]
    assert publish("v1", 1, "PROJECT_ID=p\nITERATION_ID=older") == [("v1", "first")]
    assert publish("v2", 3, "PROJECT_ID=p\nITERATION_ID=other") == [
        ("v1", "first"),
        ("v2", "other"),
    ]
    assert publish("v1", 4, "PROJECT_ID=p\nITERATION_ID=newer") == [
        ("v1", "newer"),
        ("v2", "other"),
    ]
    assert publish("v1", 5, "PROJECT_ID=p\n") == [("v1", "newer"), ("v2", "other")]
    assert to_sorted_tuples(
        workspace.read("rejected_run_infos"), "info_id", "reason"
    ) == [(5, "no_iteration_id")]


def test_all_model_types_round_trip_through_registry(items, workspace):
    registry = ModelRegistry(workspace)
    train_set = TrainingSet(filter_valid(items), 24)
    with pytest.raises(MissingOutputError, match="No model is published as 'best'"):
        registry.load("best")
    for candidate in [
        *default_candidates()[:2],
        make_spark_candidate("naive Bayes", NaiveBayes(modelType="gaussian")),
    ]:
        model = candidate.fit(train_set)
        registry.publish(model, "best")
        predictions_df = registry.load("best").predict(items)
        assert_rows(predictions_df, model.predict(items))
        for status, probs in to_sorted_tuples(predictions_df, "status", "probs"):
            assert (
                probs is None
                if status == "failed"
                else sum(dict(probs).values()) == pytest.approx(1)
            )
    with pytest.raises(MissingOutputError, match="No model is published as 'Best'"):
        registry.load("Best")


def test_quadratic_model_captures_signal_outside_principal_components(spark, workspace):
    vectors = np.random.default_rng(0).normal(size=(1200, 80))
    vectors[:, -1] = vectors[:, -1] / 100 + np.arange(1200) % 2 / 5
    rows = [(i, "ab"[i % 2], vector, None) for i, vector in enumerate(vectors.tolist())]
    wide_df = spark.createDataFrame(
        rows, "file_id bigint, label string, features array<double>, error string"
    )
    registry = ModelRegistry(workspace)
    train_set = TrainingSet(wide_df.filter("file_id < 1000"), 80)
    registry.publish(discriminant.fit_quadratic_discriminant(train_set.shapes), "wide")
    assert (
        compute_accuracy(
            registry.load("wide").predict(wide_df.filter("file_id >= 1000"))
        )
        == 1
    )


def test_logistic_regression_captures_feature_interactions_on_wide_input(
    spark, tmp_path
):
    signs = [(1.0, 1.0), (-1.0, -1.0), (1.0, -1.0), (-1.0, 1.0)] * 15
    rows = [
        (i, "ab"[x1 == x2], [x1, *[0.0] * 63, x2]) for i, (x1, x2) in enumerate(signs)
    ]
    source = write_tables(
        tmp_path, class_names=[("a", "A"), ("b", "B")], image_features=rows
    )
    trials_df = training.train_advanced_search(
        spark, source, width=65, candidates=[*map(logistic_candidate, (0.01, 0.1))]
    )
    assert to_sorted_tuples(trials_df, "accuracy") == [(1.0,), (1.0,)]
    assert to_sorted_tuples(
        training.train_advanced_search(spark, source, width=65).filter("chosen"),
        "accuracy",
    ) == [(1.0,)]


def test_search_selects_candidate_with_best_validation_accuracy(
    spark, sample, workspace
):
    trials = sorted(
        training.train_advanced_search(spark, sample, workspace.path).collect()
    )
    class_sizes = Counter(label for label, _ in read_example_rows(sample).values())
    train_size = sum(size * 4 // 5 for size in class_sizes.values())
    assert len({trial.settings for trial in trials}) == len(trials) >= 4
    assert {(trial.fit_examples, trial.validation_examples) for trial in trials} == {
        (train_size, class_sizes.total() - train_size)
    }
    (best_trial,) = [trial for trial in trials if trial.chosen]
    assert (
        best_trial == max(trials, key=lambda trial: trial.accuracy)
        and best_trial.accuracy > 0.85
    )
    validation_df = stratified_split(
        filter_valid(load_selected_items(spark, sample, 24))
    ).filter("split = 'test'")
    assert (
        compute_accuracy(ModelRegistry(workspace).load("v2").predict(validation_df))
        == best_trial.accuracy
    )


def test_cross_validation_returns_out_of_fold_predictions(spark, sample, workspace):
    result_df = training.cross_validated_performance(spark, sample, workspace.path)
    assert to_sorted_tuples(result_df, "file_id") == sorted(
        (file_id,) for file_id in read_example_rows(sample)
    )
    folds_df = workspace.read("folds")
    expected_df = discriminant.fit_default_model(
        folds_df.filter("fold != 1"), 24
    ).predict(folds_df.filter("fold = 1"))
    assert_rows(result_df.filter("fold = 1"), expected_df.select(result_df.columns))
    assert (
        workspace.read("performance").first().global_recall
        == compute_accuracy(result_df)
        > 0.75
    )


def test_cross_validation_accuracy_is_low_on_random_features(spark, awkward):
    assert compute_accuracy(training.cross_validated_performance(spark, awkward)) < 0.25


def objective_and_gradient(
    source: str, labels: list[str], parameters: np.ndarray
) -> tuple[float, np.ndarray]:
    examples = read_example_rows(source).values()
    design_matrix = np.array([[1, *features] for _, features in examples])
    one_hot = np.array(
        [[label == true_label for label in labels] for true_label, _ in examples]
    )
    logits = design_matrix @ parameters.T
    log_probs = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
    gradient = (np.exp(log_probs) - one_hot).T @ design_matrix / len(
        design_matrix
    ) + 0.001 * parameters
    return -log_probs[one_hot].mean() + 0.0005 * np.square(parameters).sum(), gradient


def test_interrupted_linear_fit_resumes_from_saved_parameters(
    spark, sample, workspace, monkeypatch
):
    objectives, next_point = [], softmax._next_point

    def fail_on_sixth_step(evaluate, point, history):
        objectives.append(point.objective)
        if len(objectives) == 6:
            raise OSError("stopped by the test")
        return next_point(evaluate, point, history)

    monkeypatch.setattr(softmax, "_next_point", fail_on_sixth_step)
    with pytest.raises(OSError):
        training.fit_linear_model_to_convergence(spark, sample, workspace.path)
    result = training.fit_linear_model_to_convergence(
        spark, sample, workspace.path
    ).first()
    assert (
        objectives[6] == pytest.approx(objectives[5])
        and result.rounds == len(objectives) - 1
    )
