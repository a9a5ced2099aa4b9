"""Column expressions for parsing and validating relative paths such as ``label/name.jpg``."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from classgauge.defaults import IMAGE_EXTENSIONS


def get_top_folder(path: Column) -> Column:
    """Return the top-level folder, or null for a file at the root."""
    return F.when(F.instr(path, "/") > 1, F.substring_index(path, "/", 1))


def get_file_name(path: Column) -> Column:
    """Return the last path segment unchanged."""
    return F.substring_index(path, "/", -1)


def get_extension(path: Column) -> Column:
    """Return the file extension with ASCII letters lowercased, or an empty string if the name has no dot."""
    file_name = get_file_name(path)
    extension = F.when(
        file_name.contains("."), F.substring_index(file_name, ".", -1)
    ).otherwise("")
    return F.translate(extension, string.ascii_uppercase, string.ascii_lowercase)


def is_in_class_folder(path: Column) -> Column:
    """Check whether the file is directly inside a top-level folder."""
    return path.rlike(r"\A[^/]++/[^/]++\z")


def has_image_extension(path: Column) -> Column:
    """Check whether the path has an image extension, ignoring case."""
    return path.rlike(rf"(?i)\.(?:{'|'.join(IMAGE_EXTENSIONS)})\z")


def is_image(path: Column) -> Column:
    """Check whether the path identifies a labelled image. The file content is not inspected."""
    return is_in_class_folder(path) & has_image_extension(path)


def is_valid_path(path: Column) -> Column:
    """Check that every segment is a valid file name: not empty, ``.`` or ``..``, no NUL, and at most 255 bytes."""

    def is_valid_segment(segment: Column) -> Column:
        return (
            ~segment.isin("", ".", "..")
            & ~segment.contains("\0")
            & (F.octet_length(segment) <= 255)
        )

    return F.forall(F.split(path, "/"), is_valid_segment)
