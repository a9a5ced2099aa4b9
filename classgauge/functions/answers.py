"""Column expressions for classifier predictions, as an array of (tag_name, probability) or a probability map."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from classgauge.functions.vectors import all_between

PREDICTIONS_TYPE = "array<struct<tag_name: string, probability: double>>"


def is_probability(value: Column) -> Column:
    """Check whether the value is in [0, 1]. False for NaN, since Spark orders it above every number."""
    return value.between(0.0, 1.0)


def is_usable_entry(entry: Column) -> Column:
    """Check whether a prediction entry has a non-null tag and a valid probability."""
    return entry["tag_name"].isNotNull() & is_probability(entry["probability"])


def to_probability_map(predictions: Column) -> Column:
    """Convert valid entries to a map, preserving order. A duplicate tag keeps its first position and last value.

    Most predictions need no cleaning. Array built-ins detect that case and skip the slower higher-order functions.
    """
    distinct_tags = F.array_except(predictions["tag_name"], F.array(F.lit(None)))
    is_clean = (F.size(distinct_tags) == F.size(predictions)) & all_between(
        predictions["probability"], 0.0, 1.0
    )

    def get_last_probability(tag: Column) -> Column:
        tag_entries = F.filter(
            predictions,
            lambda entry: (entry["tag_name"] == tag)
            & is_probability(entry["probability"]),
        )
        return F.element_at(tag_entries, -1)["probability"]

    valid_tags = F.array_distinct(F.filter(predictions, is_usable_entry)["tag_name"])
    cleaned_map = F.map_from_arrays(
        valid_tags, F.transform(valid_tags, get_last_probability)
    )
    return F.when(is_clean, F.map_from_entries(predictions)).otherwise(cleaned_map)


def top_probability(probs: Column) -> Column:
    """Return the highest probability in the map."""
    return F.array_max(F.map_values(probs))


def top_tag(probs: Column) -> Column:
    """Return the most probable tag, taking the first on ties."""
    position = F.array_position(F.map_values(probs), top_probability(probs))
    return F.get(F.map_keys(probs), position.cast("int") - 1)


def get_tag_probability(probs: Column, tag: Column) -> Column:
    """Return the tag's probability, or 0 if the tag is missing from the map."""
    return F.coalesce(F.try_element_at(probs, tag), F.lit(0.0))


def get_tag_rank(probs: Column, tag: Column) -> Column:
    """Return the tag's 1-based rank by descending probability, with ties in map order, or null if it is missing."""
    sort_keys = F.transform(
        F.map_entries(probs),
        lambda entry, index: F.struct(
            -entry["value"], index, entry["key"].alias("tag")
        ),
    )
    return F.nullif(F.array_position(F.sort_array(sort_keys)["tag"], tag), F.lit(0))


def is_correct() -> Column:
    """Check whether ``predicted_label`` equals ``true_label``. A missing prediction counts as incorrect."""
    return F.col("predicted_label").eqNullSafe(F.col("true_label"))


def is_misclassified() -> Column:
    """Check whether ``predicted_label`` differs from ``true_label``. Null if either is missing."""
    return F.col("predicted_label") != F.col("true_label")
