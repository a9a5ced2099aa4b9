"""Test helpers for building small input tables and comparing results."""

import io
import math
import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from classgauge.sources.inputs import SCHEMAS


def at(minutes: float) -> datetime:
    """Return the timestamp `minutes` minutes after 2025-01-01 00:00 UTC."""
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def write_rows(path: Path, table: str, rows: list[tuple]) -> None:
    """Write tuples to a single Parquet file using the schema of the given input table."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write input tables to a directory and return its path for use as a job's source."""
    for name, rows in tables.items():
        write_rows(folder / f"{name}.parquet", name, rows)
    return str(folder)


def write_files(root: Path, files: dict[str, bytes]) -> str:
    """Write each file to its relative path under `root` and return the root path."""
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)


def read_rows(source: str, table: str) -> list[dict]:
    return pq.read_table(f"{source}/{table}.parquet").to_pylist()


def run_sql(source: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in the source directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(source) / f"{name}.parquet"
            if path.exists():
                path_glob = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE TABLE {name} AS SELECT * FROM read_parquet(?)",
                    [str(path_glob)],
                )
        if (documents_path := Path(source) / "documents.parquet").exists():
            connection.read_parquet(str(documents_path)).create_view("documents")
        return connection.sql(query).to_arrow_table()


def _sort_key(value: object) -> tuple:
    if isinstance(value, list | tuple):
        return 2, tuple(map(_sort_key, value))
    if isinstance(value, float):
        return (1, 0) if math.isnan(value) else (2, round(value, 7))
    return (0, 0) if value is None else (2, value)


def to_sorted_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, optionally selecting only the given columns."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return sorted(
        zip(*(table[name].to_pylist() for name in columns or table.column_names)),
        key=_sort_key,
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[tuple]
) -> None:
    """Assert that the rows match in any order, comparing doubles to nine digits and treating NaNs as equal."""
    actual_rows = to_sorted_tuples(actual)
    expected_rows = (
        sorted(expected, key=_sort_key)
        if isinstance(expected, list)
        else to_sorted_tuples(expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"got {actual_row}, wanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, wanted {len(expected_rows)}"


@contextmanager
def planned_as_if_large(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing and automatic broadcast joins so small inputs are planned like large ones."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in overrides:
            spark.conf.unset(key)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plan of every action run in the block."""
    store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_latest_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            store.executionsList().last().executionId()
            if store.executionsCount()
            else -1
        )

    previous_id = get_latest_execution_id()
    yield plans
    executions = map(
        store.execution, range(previous_id + 1, get_latest_execution_id() + 1)
    )
    plans += [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]


def count_shuffles(column: str, plans: list[str]) -> int:
    """Count the distinct shuffles in the plans whose input includes the given column."""
    exchange_pattern = rf"\) Exchange\n(Input.*\b{column}#.*)\nArguments: (\w+\(\w*)"
    return sum(len(set(re.findall(exchange_pattern, plan))) for plan in plans)


def count_scans(table: str, plans: list[str], column: str = "") -> int:
    """Count the distinct scans of an input table in the plans, optionally only those that read `column`."""
    scan_pattern = rf"Output \S+ \[(\w+#\d+).*\b{column}.*\nBatched.*\nLocation: .*/{table}\.parquet"
    return sum(len(set(re.findall(scan_pattern, plan))) for plan in plans)


def compute_accuracy(predictions: DataFrame) -> float:
    """Return the fraction of rows whose predicted label equals the true label."""
    pairs = to_sorted_tuples(predictions, "true_label", "predicted_label")
    return sum(
        true_label == predicted_label for true_label, predicted_label in pairs
    ) / len(pairs)


def read_image_rows(source: str, chosen: bool = True) -> list[dict]:
    """Read image rows and their labels without Spark. If `chosen`, keep only the classes in `class_names`."""
    selected_labels = {row["label"] for row in read_rows(source, "class_names")}
    images = []
    for row in read_rows(source, "image_files"):
        label, *path_parts = row["path"].split("/")
        is_image = (
            label
            and len(path_parts) == 1
            and path_parts[0].lower().endswith((".jpg", ".jpeg", ".png", ".bmp"))
        )
        if is_image and (label in selected_labels or not chosen):
            images.append(row | {"label": label, "file_name": path_parts[0]})
    return images


def read_example_rows(source: str) -> dict[int, tuple[str, list[float]]]:
    """Map file ID to (label, features) for each valid example of a selected class, without using Spark."""
    selected_labels = {row["label"] for row in read_rows(source, "class_names")}
    return {
        row["file_id"]: (row["label"], row["features"])
        for row in read_rows(source, "image_features")
        if row["label"] in selected_labels
        and len(row["features"] or []) == 24
        and all(value is not None and math.isfinite(value) for value in row["features"])
    }


def assert_80_20_split(df: DataFrame, label_col: str = "label") -> None:
    """Assert that exactly floor(0.8 * n) rows of each class are in the train split and the rest in the test split."""
    split_counts = Counter(to_sorted_tuples(df, label_col, "split"))
    for label, size in Counter(label for label, _ in split_counts.elements()).items():
        assert (split_counts[label, "train"], split_counts[label, "test"]) == (
            size * 4 // 5,
            size - size * 4 // 5,
        ), label
