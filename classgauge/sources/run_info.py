"""Write and parse run info files, the ``KEY=VALUE`` metadata passed from training to publishing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classgauge.sources.files import Location

PROJECT_KEY = "PROJECT_ID"
ITERATION_KEY = "ITERATION_ID"
_ASCII_WHITE_SPACE = " \t\n\r\x0b\x0c"


class RunInfoFile:
    """A new run info file for one training run. The iteration ID is recorded only after training completes."""

    def __init__(self, location: Location, project_id: str):
        self._file = location
        self._first_line = f"{PROJECT_KEY}={project_id}\n"
        location.write_bytes(self._first_line.encode())

    def record_iteration(self, iteration_id: str) -> None:
        self._file.write_bytes(
            f"{self._first_line}{ITERATION_KEY}={iteration_id}\n".encode(), rewrite=True
        )


def parse_run_infos(files_df: DataFrame) -> DataFrame:
    """Add ``project_id`` and ``iteration_id``, plus a rejection ``reason`` for files that can't be published."""
    lines = F.col("lines")

    def get_last_value(key: str) -> Column:
        last_match = F.try_element_at(
            F.filter(lines, lambda line: line.startswith(f"{key}=")), F.lit(-1)
        )
        return F.nullif(F.substr(last_match, F.lit(len(key) + 2)), F.lit(""))

    raw_lines = F.split(F.regexp_replace("body", r"\n\z", ""), "\n")
    reason = (
        F.when(F.col("body").isNull() | (F.col("body") == ""), "empty_file")
        .when(F.exists(lines, lambda line: ~line.contains("=")), "line_without_value")
        .when(F.col("project_id").isNull(), "no_project_id")
        .when(F.col("iteration_id").isNull(), "no_iteration_id")
    )
    return (
        files_df.withColumn(
            "lines",
            F.transform(
                raw_lines, lambda line: F.btrim(line, F.lit(_ASCII_WHITE_SPACE))
            ),
        )
        .withColumns(
            {
                "project_id": get_last_value(PROJECT_KEY),
                "iteration_id": get_last_value(ITERATION_KEY),
            }
        )
        .withColumn("reason", reason)
        .drop("lines")
    )
