"""Registry of saved model versions (*iterations*) and their publish names."""

import uuid

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from classgauge.models.classifiers import Classifier
from classgauge.operators.ordering import latest_rows
from classgauge.sources.merging import merge_partitions
from classgauge.sources.store import MissingOutputError, Workspace

DEFAULT_PROJECT = "default"

_VERSION_ORDER = ["written_at", "info_id"]


def _get_latest_entries(entries: DataFrame) -> DataFrame:
    return latest_rows(entries, ["project_id", "publish_name"], _VERSION_ORDER)


class ModelRegistry:
    """Stores a workspace's iterations and a table that maps each (project, publish name) to one of them."""

    def __init__(self, workspace: Workspace):
        self._workspace = workspace
        self._iterations = workspace.root / "iterations"
        self._table = workspace.table("published")

    def save_iteration(self, model: Classifier) -> str:
        """Save a model under a new iteration id and return that id."""
        iteration_id = str(uuid.uuid4())
        model.save(self._iterations / iteration_id)
        return iteration_id

    def publish_all(self, iterations_df: DataFrame, name: str) -> None:
        """Upsert each project's latest row of (``project_id``, ``iteration_id``, ``written_at``, ``info_id``)."""
        entries = iterations_df.select(
            "project_id",
            F.lit(name).alias("publish_name"),
            "iteration_id",
            *_VERSION_ORDER,
        )
        merge_partitions(
            self._table, entries, _get_latest_entries, "publish_name", touched=[name]
        )

    def publish(
        self, model: Classifier, name: str, project_id: str = DEFAULT_PROJECT
    ) -> None:
        """Save a model and publish it as ``name``, replacing the project's previous entry for that name."""
        entry_df = self._workspace.spark.range(1, numPartitions=1).select(
            F.lit(project_id).alias("project_id"),
            F.lit(self.save_iteration(model)).alias("iteration_id"),
            F.current_timestamp().alias("written_at"),
            F.lit(None).cast("bigint").alias("info_id"),
        )
        self.publish_all(entry_df, name)

    def entries(self) -> DataFrame:
        """Return one row per project and publish name."""
        return self._table.read()

    def lookup(self, name: str, project_id: str | None = None) -> Row:
        """Return the project's entry for ``name``, or the latest across all projects if ``project_id`` is None."""
        entry = None
        if self._table.exists():
            project_filter = (
                F.lit(True) if project_id is None else F.col("project_id") == project_id
            )
            matching_df = self.entries().filter(
                (F.col("publish_name") == name) & project_filter
            )
            entry = matching_df.orderBy(*map(F.desc, _VERSION_ORDER)).first()
        if entry is None:
            project_suffix = "" if project_id is None else f" by project {project_id!r}"
            raise MissingOutputError(
                f"No model is published as {name!r}{project_suffix} in {self._workspace.path}."
            )
        return entry

    def load(self, name: str, project_id: str | None = None) -> Classifier:
        """Load the published model that ``lookup`` resolves to."""
        return Classifier.load(
            self._iterations / self.lookup(name, project_id).iteration_id
        )
