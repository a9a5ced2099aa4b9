"""Deterministic splits of labelled items. Items must have a ``label`` and a unique ``file_id``.

The random order comes from a seeded hash, so it doesn't depend on how rows are
ordered or partitioned, and a retried task produces the same assignment.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classgauge.defaults import NUM_FOLDS, SEED, TRAIN_RATIO
from classgauge.operators.ordering import SLICE_COLUMN, with_row_numbers
from classgauge.runtime import broadcast_if_small, get_salt_count


def _seeded_hash(key_col: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed).cast("bigint"), key_col)


def _place(seed: int) -> Column:
    return F.struct(_seeded_hash("file_id", seed).alias("draw"), "file_id")


def _hash_bucket(items: DataFrame, seed: int) -> Column:
    """Bucket by the hash's top bits, which split every class into several evenly sized slices per shuffle partition."""
    return F.shiftright(
        _seeded_hash("file_id", seed),
        64 - get_salt_count(items.sparkSession).bit_length(),
    )


def _split_name(is_train: Column) -> Column:
    return F.when(is_train, "train").otherwise("test")


def _validate_ratio(ratio: float) -> None:
    if not 0 < ratio < 1:
        raise ValueError(f"The training share must lie between 0 and 1, not {ratio}.")


def filter_by_split(items: DataFrame, split: str) -> DataFrame:
    """Return the items in the ``train`` or ``test`` split."""
    return items.filter(F.col("split") == split)


def class_cuts(items: DataFrame, ratio: float, seed: int) -> DataFrame:
    """Return each label's ``class_size`` and cutoff ``first_test``, the sort key of its first test item in hash order.

    Per-slice counts identify the slice that contains a class's cutoff, and only that slice is sorted.
    """
    _validate_ratio(ratio)
    sort_keys = items.select(
        "label",
        _place(seed).alias("place"),
        _hash_bucket(items, seed).alias(SLICE_COLUMN),
    )
    class_window = Window.partitionBy("label")
    preceding_count = F.sum("count").over(class_window.orderBy(SLICE_COLUMN)) - F.col(
        "count"
    )
    cutoff_slices = (
        sort_keys.groupBy("label", SLICE_COLUMN)
        .count()
        .withColumn("class_size", F.sum("count").over(class_window))
        .withColumn(
            "cut_rank", F.floor(F.col("class_size") * ratio) + 1 - preceding_count
        )
        .filter(F.col("cut_rank").between(1, F.col("count")))
    )
    cutoffs = (
        sort_keys.join(broadcast_if_small(cutoff_slices), ["label", SLICE_COLUMN])
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy("label", SLICE_COLUMN).orderBy("place")
            ),
        )
        .filter(F.col("rank") == F.col("cut_rank"))
        .select("label", "class_size", F.col("place").alias("first_test"))
    )
    return broadcast_if_small(cutoffs)


def apply_split_cutoffs(items: DataFrame, cutoffs: DataFrame, seed: int) -> DataFrame:
    """Add ``class_size`` and ``split`` by comparing each item's sort key with its class's cutoff."""
    return (
        items.join(cutoffs, "label")
        .withColumn("split", _split_name(_place(seed) < F.col("first_test")))
        .drop("first_test")
    )


def stratified_split(
    items: DataFrame, ratio: float = TRAIN_RATIO, seed: int = SEED
) -> DataFrame:
    """Add ``class_size`` and ``split``, assigning exactly ``floor(ratio * class_size)`` items per class to ``train``.

    The full rows are not shuffled. Their labels and ids are scanned three times, so
    checkpoint ``items`` first if it is expensive to compute.
    """
    return apply_split_cutoffs(items, class_cuts(items, ratio, seed), seed)


def stable_split(
    items: DataFrame, key_col: str, ratio: float = TRAIN_RATIO, seed: int = SEED
) -> DataFrame:
    """Add ``split`` by hashing ``key_col``. About ``ratio`` of the items go to ``train``, and assignments never change."""
    _validate_ratio(ratio)
    return items.withColumn(
        "split",
        _split_name(
            F.shiftrightunsigned(_seeded_hash(key_col, seed), 1) < int(ratio * 2**63)
        ),
    )


def assign_folds(
    items: DataFrame, num_folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a 1-based ``fold``. Within a class, fold sizes differ by at most one."""
    numbered_df = with_row_numbers(
        items, ["label"], [_place(seed)], slices=_hash_bucket(items, seed)
    )
    return numbered_df.select(
        *items.columns,
        ((F.col("position") - 1) % num_folds + 1).cast("int").alias("fold"),
    )


def count_split_sizes(items: DataFrame) -> DataFrame:
    """Count the ``train`` and ``test`` items per label."""
    return items.groupBy("label").agg(
        *(
            F.count_if(F.col("split") == split).alias(split)
            for split in ("train", "test")
        )
    )


def split_report(items: DataFrame, classes: DataFrame) -> DataFrame:
    """Report split sizes for each of ``classes``, including those with no items, plus a totals row."""
    count_cols = ("classes", "total", "train", "test")
    per_class = (
        classes.join(count_split_sizes(items), "label", "left")
        .fillna(0)
        .withColumns(
            {
                "classes": F.lit(1).cast("bigint"),
                "total": F.col("train") + F.col("test"),
            }
        )
        .select(F.lit("class").alias("row_kind"), "label", "display_name", *count_cols)
    )
    totals = per_class.agg(
        F.lit("total").alias("row_kind"),
        F.lit("TOTAL").alias("label"),
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols),
    )
    return per_class.unionByName(totals, allowMissingColumns=True)
