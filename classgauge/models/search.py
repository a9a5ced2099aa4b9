"""Advanced training: search candidate models within a time budget and keep the best by validation accuracy.

A few closed-form models are evaluated first. Generated mixtures are then evaluated in brackets of successive halving
(Jamieson and Talwalkar, 2016): all candidates share every pass over the examples, and after each round the worse half
is eliminated. The allocated resource is passes, so every candidate is fitted and validated on the same full datasets.
"""

import logging
import threading
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, wait
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import batched

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, Pipeline, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import PolynomialExpansion, StringIndexerModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classgauge.defaults import BUDGET_HOURS, SEED
from classgauge.functions.answers import is_correct
from classgauge.models import discriminant, mixtures
from classgauge.models.classifiers import (
    UNLIMITED_ITERATIONS,
    Classifier,
    Gaussians,
    SparkModel,
    TrainingError,
    require_two_classes,
)
from classgauge.operators.splits import filter_by_split
from classgauge.sources.store import Workspace

log = logging.getLogger(__name__)

# (number of candidates, number of passes) for each round of successive halving.
HALVING_SCHEDULE = ((8, 3), (4, 1), (2, 2))

_CANCEL_INTERVAL_SECONDS = 0.1
_TOLERANCE = 1e-3
# Reserve this multiple of the estimated duration for the final refit.
_TIME_SAFETY_FACTOR = 1.5
# Stop all work this long before the budget expires.
_MARGIN_SECONDS = 0.25


@dataclass
class TrainingSet:
    """Training examples with moments cached for all candidates. ``shared_seconds`` tracks their computation time."""

    examples: DataFrame
    width: int
    shared_seconds: float = 0.0

    @cached_property
    def moments(self) -> discriminant.Moments:
        return self._timed(
            partial(discriminant.class_moments, self.examples, self.width)
        )

    @cached_property
    def shapes(self) -> discriminant.ProjectedClassMoments:
        return self._timed(
            partial(discriminant.class_shapes, self.examples, self.moments)
        )

    def _timed[T](self, func: Callable[[], T]) -> T:
        start_time = time.monotonic()
        result = func()
        self.shared_seconds += time.monotonic() - start_time
        return result

    @property
    def size(self) -> int:
        return round(sum(total[0] for total in self.moments.sums.values()))


@dataclass(frozen=True)
class Candidate:
    """A model configuration and its fit function. A strict search fails if a ``required`` candidate times out."""

    settings: str
    fit: Callable[[TrainingSet], Classifier]
    required: bool = False


@dataclass(frozen=True)
class Trial:
    candidate_no: int
    settings: str
    fit_examples: int
    validation_examples: int
    correct: int


@dataclass(frozen=True)
class _ValidatedCandidate:
    """A validated model, a function to refit it on more examples, and its fit time on the training split."""

    trial: Trial
    model: Classifier
    fit: Callable[[TrainingSet], Classifier]
    fit_seconds: float

    @property
    def merit(self) -> tuple[int, int]:
        return self.trial.correct, -self.trial.candidate_no


@dataclass(frozen=True)
class SearchResult:
    """``validated`` is the ``best`` trial's model. ``model`` is its refit if one finished, otherwise the same model."""

    trials: Sequence[Trial]
    unfinished: dict[int, str]
    best: Trial
    validated: Classifier
    model: Classifier
    budget_seconds: float
    training_seconds: float


def make_spark_candidate(settings: str, *stages: Estimator | Transformer) -> Candidate:
    """Build a candidate from ``pyspark.ml`` stages that read ``features`` and ``label`` and output ``probability``."""

    def fit(training: TrainingSet) -> SparkModel:
        labels = sorted(training.moments.sums)
        require_two_classes(labels)
        indexed_df = StringIndexerModel.from_labels(
            labels, "label", "label_no"
        ).transform(training.examples)
        train_df = indexed_df.select(
            F.col("label_no").alias("label"),
            array_to_vector("features").alias("features"),
        )
        return SparkModel(
            labels, Pipeline(stages=list(stages)).fit(train_df), training.width
        )

    return Candidate(settings, fit)


def logistic_candidate(penalty: float) -> Candidate:
    """Build a logistic regression on degree-2 features, fitted to convergence. Its size is quadratic in the width."""
    estimator = LogisticRegression(
        family="multinomial",
        regParam=penalty,
        maxIter=UNLIMITED_ITERATIONS,
        tol=_TOLERANCE,
    )
    return make_spark_candidate(
        f"logistic regression on degree-2 terms, L2 {penalty:g}",
        PolynomialExpansion(degree=2, inputCol="features", outputCol="terms"),
        estimator.setFeaturesCol("terms"),
    )


def default_candidates() -> list[Candidate]:
    """Return the four required discriminant candidates that are evaluated first. They share two passes over the data."""

    def fit_linear(training: TrainingSet) -> Classifier:
        return discriminant.fit_linear_discriminant(training.moments)

    def make_quadratic_candidate(pooling: float) -> Candidate:
        settings = f"quadratic discriminant, pooling {pooling:g}"
        return Candidate(
            settings,
            lambda training: discriminant.fit_quadratic_discriminant(
                training.shapes, pooling
            ),
            True,
        )

    return [
        Candidate("linear discriminant", fit_linear, True),
        *map(make_quadratic_candidate, (4, 0.5, 1.5)),
    ]


def _until[T](spark: SparkSession, deadline: float, func: Callable[[], T]) -> T | None:
    """Return the result of ``func``, or None on timeout, abandoning its thread and cancelling its Spark jobs."""
    if time.monotonic() >= deadline:
        return None
    sc = spark.sparkContext
    job_tag = f"classgauge-search-{uuid.uuid4().hex}"
    future = Future()

    def run_tagged() -> None:
        try:
            sc.addJobTag(job_tag)
            future.set_result(func())
        except Exception as error:
            future.set_exception(error)

    def cancel_until_done() -> None:
        while not future.done():
            sc.cancelJobsWithTag(job_tag)
            time.sleep(_CANCEL_INTERVAL_SECONDS)

    threading.Thread(
        target=inheritable_thread_target(spark)(run_tagged), daemon=True
    ).start()
    if wait([future], deadline - time.monotonic()).done:
        return future.result()
    threading.Thread(target=cancel_until_done, daemon=True).start()
    return None


def _refit_mixture(
    model: Gaussians, pooling: float, training: TrainingSet
) -> Gaussians:
    """Refit a mixture by keeping its components and re-estimating their parameters on more examples."""
    examples = training.examples.withColumn("split", F.lit("train"))
    return mixtures.improve_all([model], [pooling], examples, training.moments)[0][0]


class _ModelSearch:
    def __init__(self, split_examples: DataFrame, width: int, end: float, refit: bool):
        self.examples = split_examples
        self.end = end
        self.refit = refit
        self.training = TrainingSet(filter_by_split(split_examples, "train"), width)
        self.offered: dict[int, str] = {}
        self.trials: dict[int, Trial] = {}
        self.leader: _ValidatedCandidate | None = None

    def try_each(self, candidates: Sequence[Candidate]) -> bool:
        """Fit and validate the candidates in order. Return False on timeout."""
        self.offered |= {
            number: candidate.settings for number, candidate in enumerate(candidates, 1)
        }
        for number, candidate in enumerate(candidates, 1):
            is_required = any(
                remaining.required for remaining in candidates[number - 1 :]
            )
            if not (
                result := self._in_time(
                    partial(self._contender, number, candidate), is_required
                )
            ):
                return False
            self._record(result)
        return True

    def race(self, bracket: Sequence[mixtures.MixtureSettings]) -> bool:
        """Run one successive halving bracket. Return False on timeout; completed rounds are still recorded."""
        settings_by_number = dict(enumerate(bracket, len(self.offered) + 1))
        self.offered |= {
            number: str(settings) for number, settings in settings_by_number.items()
        }
        rounds = self._stretches(settings_by_number)
        for _ in HALVING_SCHEDULE:
            if not (results := self._in_time(partial(next, rounds))):
                return False
            for result in results:
                self._record(result)
        return True

    def _in_time[T](self, func: Callable[[], T], is_required: bool = False) -> T | None:
        """Run ``func`` within the budget, reserving time to refit the best model unless ``is_required`` is set."""
        reserved_seconds = 0.0
        if self.refit and self.leader and not is_required:
            trial = self.leader.trial
            reserved_seconds = (
                _TIME_SAFETY_FACTOR
                * self.leader.fit_seconds
                * (1 + trial.validation_examples / max(trial.fit_examples, 1))
            )
        return _until(self.examples.sparkSession, self.end - reserved_seconds, func)

    def _record(self, result: _ValidatedCandidate) -> None:
        trial = result.trial
        if trial.correct >= self.trials.get(trial.candidate_no, trial).correct:
            self.trials[trial.candidate_no] = trial
        if self.leader is None or result.merit >= self.leader.merit:
            self.leader = result

    def _contender(self, number: int, candidate: Candidate) -> _ValidatedCandidate:
        start_time = time.monotonic() - self.training.shared_seconds
        model = candidate.fit(self.training)
        fit_seconds = time.monotonic() - start_time
        predictions = model.predict(filter_by_split(self.examples, "test"))
        total, correct = predictions.agg(F.count("*"), F.count_if(is_correct())).first()
        trial = Trial(number, candidate.settings, self.training.size, total, correct)
        return _ValidatedCandidate(trial, model, candidate.fit, fit_seconds)

    def _stretches(
        self, settings_by_number: dict[int, mixtures.MixtureSettings]
    ) -> Iterator[list[_ValidatedCandidate]]:
        """Yield each halving round's candidates, best first. The last pass of a round also validates them."""
        base_model = discriminant.fit_quadratic_discriminant(self.training.shapes)
        moments = self.training.moments
        models = {
            number: mixtures.initialize_mixture(base_model, settings)
            for number, settings in settings_by_number.items()
        }
        ranking, split_sizes = list(settings_by_number), (
            self.leader.trial.fit_examples,
            self.leader.trial.validation_examples,
        )
        for num_candidates, num_passes in HALVING_SCHEDULE:
            ranking = ranking[:num_candidates]
            poolings = [settings_by_number[number].pooling for number in ranking]
            for examples in [self.training.examples] * (num_passes - 1) + [
                self.examples
            ]:
                start_time = time.monotonic()
                current_models = [models[number] for number in ranking]
                updated_models, correct_counts = mixtures.improve_all(
                    current_models, poolings, examples, moments
                )
                models = dict(zip(ranking, updated_models))
            two_pass_seconds, results = 2 * (time.monotonic() - start_time), []
            for number, model, pooling, correct in zip(
                ranking, current_models, poolings, correct_counts
            ):
                trial = Trial(
                    number, str(settings_by_number[number]), *split_sizes, correct
                )
                results.append(
                    _ValidatedCandidate(
                        trial,
                        model,
                        partial(_refit_mixture, model, pooling),
                        two_pass_seconds,
                    )
                )
            results.sort(key=lambda result: result.merit, reverse=True)
            ranking = [result.trial.candidate_no for result in results]
            yield results


def search(
    split_examples: DataFrame,
    width: int,
    budget_hours: float | None = None,
    candidates: Sequence[Candidate] | None = None,
    refit: bool = False,
    seed: int = SEED,
    strict: bool = True,
) -> SearchResult:
    """Fit candidates on the ``train`` split and select the most accurate on ``test``; ties go to the earliest.

    With an explicit budget, successive halving brackets run until it is exhausted. Without one, the search stops
    after the first bracket with no improvement, which makes it reproducible, or after ``BUDGET_HOURS``.
    If ``candidates`` is given, only those are evaluated. The search fails if no candidate finishes or, if ``strict``,
    a required one doesn't.

    With ``refit``, time is reserved to refit the best model on both splits within the same budget.
    If the refit times out, the validated model is used instead.
    """
    hours = BUDGET_HOURS if budget_hours is None else budget_hours
    start_time = time.monotonic()
    budget_seconds = round(3600.0 * hours, 6)
    state = _ModelSearch(
        split_examples, width, start_time + budget_seconds - _MARGIN_SECONDS, refit
    )
    initial_candidates = candidates or default_candidates()
    should_continue = state.try_each(initial_candidates) and not candidates
    if (
        not state.trials
        or strict
        and any(
            candidate.required for candidate in initial_candidates[len(state.trials) :]
        )
    ):
        raise TrainingError(
            f"Only {len(state.trials)} candidates finished within the budget of {hours:g} hours."
        )

    brackets = batched(mixtures.generate_mixture_settings(seed), HALVING_SCHEDULE[0][0])
    while should_continue:
        previous_best = state.leader.trial.correct
        should_continue = state.race(next(brackets)) and (
            budget_hours is not None or state.leader.trial.correct > previous_best
        )

    best, refitted_model = state.leader, None
    if refit:
        refitted_model = _until(
            split_examples.sparkSession,
            state.end,
            partial(best.fit, TrainingSet(split_examples, width)),
        )
    elapsed_seconds = time.monotonic() - start_time
    if refit and refitted_model is None:
        log.warning(
            "No time was left to fit %s on all examples; the validated model stands.",
            best.trial.settings,
        )
    unfinished = {
        number: settings
        for number, settings in state.offered.items()
        if number not in state.trials
    }
    trials = [state.trials[number] for number in sorted(state.trials)]
    return SearchResult(
        trials,
        unfinished,
        best.trial,
        best.model,
        refitted_model or best.model,
        budget_seconds,
        elapsed_seconds,
    )


def write_trials(workspace: Workspace, result: SearchResult) -> DataFrame:
    """Write ``trials``, ``unfinished_candidates`` and ``budget_use``. Return ``trials``, with the best one flagged."""
    spark = workspace.spark
    trials_df = spark.createDataFrame(
        pa.Table.from_pylist([vars(trial) for trial in result.trials])
    ).withColumns(
        {
            "candidate_no": F.col("candidate_no").cast("int"),
            "accuracy": F.try_divide("correct", "validation_examples"),
            "chosen": F.col("candidate_no") == result.best.candidate_no,
        }
    )
    numbers = pa.array(list(result.unfinished), pa.int32())
    settings = pa.array(result.unfinished.values(), pa.string())
    budget_usage = {
        "budget_seconds": result.budget_seconds,
        "training_seconds": result.training_seconds,
        "candidates": pa.scalar(len(result.trials), pa.int32()),
        "refitted": result.model is not result.validated,
    }
    workspace.write_all(
        trials=trials_df,
        unfinished_candidates=spark.createDataFrame(
            pa.table({"candidate_no": numbers, "settings": settings})
        ),
        budget_use=spark.createDataFrame(pa.Table.from_pylist([budget_usage])),
    )
    return workspace.read("trials")
