"""Schemas and readers for input tables, backed by Parquet or by the equivalent raw files."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, StructType

from classgauge.functions.answers import PREDICTIONS_TYPE
from classgauge.operators.examples import FeatureSource
from classgauge.runtime import MAX_BROADCAST_BYTES, MAX_COLLECTED_ROWS
from classgauge.sources.files import Location
from classgauge.sources.tree import (
    file_contents,
    read_class_folders,
    read_file_tree,
    read_text_files,
)

SCHEMAS = {
    "class_names": "label string, display_name string",
    "image_files": "file_id bigint, path string, modified_at timestamp, content binary",
    "image_features": "file_id bigint, label string, features array<float>",
    "exported_models": "model string, tag_name string, bias double, weights array<double>",
    "picture_networks": (
        "network string, layer bigint, unit bigint, tag_name string, bias double, weights array<double>"
    ),
    "score_responses": (
        "response_id bigint, model string, file_id bigint, true_label string, created_at timestamp,"
        f" received_at timestamp, error string, predictions {PREDICTIONS_TYPE}"
    ),
    "saved_predictions": (
        "file_id bigint, run string, true_label string, predicted_label string, confidence double,"
        " scored_at timestamp"
    ),
    "upload_results": (
        "result_id bigint, project string, batch_id bigint, label string, file_id bigint, status string,"
        " uploaded_at timestamp"
    ),
    "prediction_csv_files": "csv_id bigint, run string, written_at timestamp, body string",
    "eval_summaries": "summary_id bigint, run string, written_at timestamp, body string",
    "run_info_files": "info_id bigint, written_at timestamp, body string",
}


@dataclass(frozen=True)
class Inputs:
    """Input locations for a job. Each field after ``tables`` overrides one table.

    If ``tree`` is set without ``tables`` or ``class_list``, every class directory is selected.
    """

    tables: str | None = None  # directory containing <table name>.parquet
    tree: str | None = None  # one image directory per class; overrides image_files
    class_list: str | None = (
        None  # CSV file with the header label,display_name; overrides class_names
    )
    prediction_csvs: str | None = None  # <run>/*.csv; overrides prediction_csv_files
    summaries: str | None = None  # <run>/*.json; overrides eval_summaries
    run_infos: str | None = None  # *.txt; overrides run_info_files
    features: FeatureSource | None = (
        None  # e.g. FeatureSource.pictures(); overrides image_features for the images
    )


InputSource = str | Inputs


def get_table_path(source: InputSource, name: str) -> str:
    """Return the path of a table's Parquet file or directory."""
    tables_dir = source.tables if isinstance(source, Inputs) else source
    if tables_dir is None:
        raise ValueError(f"This job reads {name}, but no folder of tables was given.")
    return f"{str(tables_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source: InputSource, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    match name, source:
        case "image_files", Inputs(tree=root) if root:
            return read_file_tree(spark, str(root))
        case "class_names", Inputs(class_list=path) if path:
            classes = spark.read.csv(str(path), SCHEMAS[name], header=True, escape='"')
            return classes.dropna(subset="label").dropDuplicates(["label"])
        case "class_names", Inputs(tables=None, tree=root) if root:
            return read_class_folders(spark, str(root))
        case "eval_summaries", Inputs(summaries=root) if root:
            return read_text_files(spark, str(root), "json", "summary_id")
        case "run_info_files", Inputs(run_infos=root) if root:
            return read_text_files(spark, str(root), "txt", "info_id").drop("run")
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(source, name))


def get_tree_root(source: InputSource) -> str | None:
    """Return the root of the directory tree that overrides ``image_files``, if any."""
    return str(source.tree) if isinstance(source, Inputs) and source.tree else None


def get_selected_folders(spark: SparkSession, source: InputSource) -> list[str] | None:
    """Return the class directories to scan, or None if all are needed or there are too many to collect."""
    if not is_class_list_broadcastable(spark, source):
        return None
    classes = read_table(spark, source, "class_names").take(MAX_COLLECTED_ROWS + 1)
    return (
        [row.label for row in classes] if len(classes) <= MAX_COLLECTED_ROWS else None
    )


class ContentColumn:
    """The column that represents an image in writes and shuffles: ``path`` for a directory tree, else ``content``."""

    def __init__(self, source: InputSource):
        self._tree = get_tree_root(source)
        self.column = "path" if self._tree else "content"

    def with_content(self, df: DataFrame) -> DataFrame:
        """Replace ``path`` with the file's bytes in ``content``. No-op unless the source is a directory tree."""
        if not self._tree:
            return df
        return df.withColumn(
            "content", file_contents(df.sparkSession, self._tree)
        ).drop("path")


def has_table(spark: SparkSession, source: InputSource, name: str) -> bool:
    has_tables = not isinstance(source, Inputs) or source.tables is not None
    return has_tables and Location(spark, get_table_path(source, name)).exists()


def is_class_list_broadcastable(spark: SparkSession, source: InputSource) -> bool:
    """Return whether the class list's files are small enough to broadcast, without triggering a Spark job."""
    inputs = source if isinstance(source, Inputs) else Inputs(source)
    path = inputs.class_list or (
        inputs.tables and get_table_path(source, "class_names")
    )
    return bool(path) and Location(spark, path).size() <= MAX_BROADCAST_BYTES


def read_features(spark: SparkSession, source: InputSource) -> FeatureSource:
    """Return the feature source for jobs that start from images, defaulting to the ``image_features`` table."""
    if isinstance(source, Inputs) and source.features:
        return source.features
    return FeatureSource(table=read_table(spark, source, "image_features"))


def _iter_field_names(data_type: DataType, prefix: str = "") -> Iterator[str]:
    if isinstance(data_type, ArrayType):
        yield from _iter_field_names(data_type.elementType, prefix)
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield prefix + field.name
            yield from _iter_field_names(field.dataType, f"{prefix}{field.name}.")


def validate_table(spark: SparkSession, source: InputSource, name: str) -> None:
    """Raise ``ValueError`` if the stored table is missing any declared field, including nested fields.

    A type mismatch already fails on read, but a missing field would silently be read as null.
    """
    actual_schema = spark.read.parquet(get_table_path(source, name)).schema
    missing = set(_iter_field_names(StructType.fromDDL(SCHEMAS[name]))) - set(
        _iter_field_names(actual_schema)
    )
    if missing:
        raise ValueError(f"{name} lacks {', '.join(sorted(missing))}.")
