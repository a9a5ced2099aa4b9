"""Tests for model search and its time budget enforcement."""

import time
from itertools import islice

import numpy as np
import pyarrow as pa
import pytest

from classgauge.models import mixtures
from classgauge.models.classifiers import TrainingError
from classgauge.models.discriminant import fit_quadratic_discriminant
from classgauge.models.registry import ModelRegistry
from classgauge.models.search import (
    HALVING_SCHEDULE,
    Candidate,
    TrainingSet,
    default_candidates,
    search,
)
from classgauge.operators.splits import filter_by_split
from classgauge.plans import training
from classgauge.runtime import checkpoint
from tests.support import compute_accuracy, to_sorted_tuples

WIDTH, HOUR = 3, 3600


@pytest.fixture(scope="module")
def examples(spark):
    """Return two classes with two clusters each, alternating along a line, plus a validation-only class."""
    cluster_ids = np.arange(1000) % 4
    features = (
        np.random.default_rng(0).normal(0, 0.1, (1000, WIDTH)) + cluster_ids[:, None]
    )
    labels = ["ab"[cluster_id % 2] for cluster_id in cluster_ids[:-1]]
    splits = ["train"] * 800 + ["test"] * 200
    columns = {
        "label": [*labels, "rare"],
        "split": splits,
        "error": pa.nulls(1000, pa.string()),
    }
    return checkpoint(
        spark.createDataFrame(
            pa.table({**columns, "features": features.tolist()})
        ).repartition(2)
    )


@pytest.fixture(scope="module")
def linear_model(examples):
    return default_candidates()[0].fit(
        TrainingSet(filter_by_split(examples, "train"), WIDTH)
    )


@pytest.fixture
def time_for(monkeypatch):
    """Expire the time budget after a number of steps, each an initial candidate or a successive halving round."""

    def set_step_limit(steps: int) -> None:
        in_budget = iter([True] * steps)
        monkeypatch.setattr(
            "classgauge.models.search._until",
            lambda _, __, func: next(in_budget, None) and func(),
        )

    return set_step_limit


def test_generated_mixture_settings_are_unique():
    assert (
        len(set(map(str, islice(mixtures.generate_mixture_settings(42), 5000)))) == 5000
    )


def test_batched_em_step_matches_weighted_means(examples):
    train_set = TrainingSet(filter_by_split(examples, "train"), WIDTH)
    qda = fit_quadratic_discriminant(train_set.shapes)
    initial_models = [
        mixtures.initialize_mixture(qda, mixtures.MixtureSettings(clusters, 1, 1))
        for clusters in (3, 2)
    ]
    updated_models, correct_counts = mixtures.improve_all(
        initial_models, [1, 1], examples, train_set.moments
    )
    assert correct_counts[1] == round(
        200
        * compute_accuracy(initial_models[1].predict(filter_by_split(examples, "test")))
    )
    projected = (
        np.array(
            [
                row
                for (row,) in to_sorted_tuples(
                    train_set.examples.filter("label = 'b'"), "features"
                )
            ]
        )
        @ qda.axes
    )
    for initial, updated in zip(initial_models, updated_models):
        components = zip(
            initial.means[initial.clusters :], initial.whitening[initial.clusters :]
        )
        distances = np.array(
            [
                np.square((projected - mean) @ whitening).sum(axis=1)
                for mean, whitening in components
            ]
        )
        weights = np.exp(-distances / 2 - np.logaddexp.reduce(-distances / 2))
        assert updated.means[initial.clusters :] == pytest.approx(
            weights @ projected / weights.sum(axis=1)[:, None], abs=1e-6
        )


def test_successive_halving_finds_clusters_and_refit_covers_all_classes(
    examples, workspace, monkeypatch
):
    model_counts = []
    improve_all = mixtures.improve_all
    monkeypatch.setattr(
        mixtures,
        "improve_all",
        lambda models, *args: model_counts.append(len(models))
        or improve_all(models, *args),
    )
    result = search(examples, WIDTH, refit=True)
    assert (
        max(trial.correct for trial in result.trials[:4]) < 160
        and result.best.correct == 199
    )
    assert model_counts == 2 * [
        num_models for num_models, passes in HALVING_SCHEDULE for _ in range(passes)
    ] + [1]
    assert {
        (trial.fit_examples, trial.validation_examples) for trial in result.trials
    } == {(800, 200)}
    assert result.validated.labels == ["a", "b"] and result.model.labels == [
        "a",
        "b",
        "rare",
    ]
    ModelRegistry(workspace).publish(result.model, "v2")
    assert (
        compute_accuracy(ModelRegistry(workspace).load("v2").predict(examples)) > 0.99
    )


def test_explicit_budget_continues_search_without_improvement(examples, time_for):
    time_for(4 + 2 * len(HALVING_SCHEDULE) + 1)
    result = search(examples, WIDTH, budget_hours=1)
    assert [trial.candidate_no for trial in result.trials] == list(
        range(1, 4 + 3 * 8 + 1)
    )


def test_budget_must_cover_required_candidates(spark, awkward, workspace, time_for):
    time_for(4)
    assert training.train_advanced_search(spark, awkward, workspace.path).count() == 4
    assert to_sorted_tuples(
        workspace.read("unfinished_candidates"), "candidate_no"
    ) == [(number,) for number in range(5, 13)]
    time_for(3)
    with pytest.raises(TrainingError, match="Only 3 candidates"):
        training.train_advanced_search(spark, awkward)


def test_timed_out_candidate_is_cancelled_in_time_for_refit(
    spark, examples, linear_model
):
    def fit_until_cancelled(_train_set):
        try:
            spark.range(10**15, numPartitions=1).filter(
                "sha2(string(id), 256) = ''"
            ).count()
        finally:
            events.append("cancelled")

    events = []
    quick = Candidate(
        "quick", lambda _: time.sleep(2) or events.append("fitted") or linear_model
    )
    result = search(
        examples,
        WIDTH,
        16 / HOUR,
        [quick, Candidate("endless", fit_until_cancelled), quick],
        refit=True,
    )
    assert [trial.candidate_no for trial in result.trials] == [1] and list(
        result.unfinished
    ) == [2, 3]
    assert events == ["fitted", "cancelled", "fitted"] and result.training_seconds <= 16
    with pytest.raises(TrainingError, match="budget"):
        search(examples, WIDTH, 0)


def test_refit_timeout_falls_back_to_validated_model_within_budget(
    examples, linear_model
):
    delays = iter([0, 60])
    start_time = time.monotonic()
    slow = Candidate("slow", lambda _: time.sleep(next(delays)) or linear_model)
    result = search(examples, WIDTH, 10 / HOUR, [slow], refit=True)
    assert (
        result.model is result.validated
        and 9 < result.training_seconds <= time.monotonic() - start_time <= 10
    )
