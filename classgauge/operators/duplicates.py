"""Detection of exact (byte-identical) duplicate images.

Content is hashed map-side and only digests are shuffled. A placeholder image can skew
a dataset heavily, so no step collects all copies of one image in a single task.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classgauge.runtime import MAX_BROADCAST_ROWS, checkpoint, get_salt_count

# Image upload statuses.
OK = "OK"
DUPLICATE = "OKDuplicate"
REJECTED = "Rejected"

# 2**14 registers give a standard error of 0.8%.
_HLL_PRECISION_BITS = 14
# Bloom filter size in 64-bit words. Gives a 3% false positive rate with 30 million dropped images.
_FILTER_WORDS = 2**22


def content_digest() -> Column:
    """Return the hex SHA-256 of ``content``, or null for null or empty content so that it never matches."""
    return F.when(F.length("content") > 0, F.sha2("content", 256))


def compute_fingerprints(images: DataFrame) -> DataFrame:
    """Return each image's ``file_id``, ``label`` and ``sha256``, reading the content only once."""
    return checkpoint(
        images.select("file_id", "label", content_digest().alias("sha256"))
    )


def rejected_images(fingerprints_df: DataFrame) -> DataFrame:
    """Return the images that can't be ingested, with the rejection ``reason``."""
    return fingerprints_df.filter(F.col("sha256").isNull()).select(
        "file_id", "label", F.lit("no_content").alias("reason")
    )


def _upload_order() -> Column:
    return F.struct("label", "file_id")


def _with_salted_aggregates(
    fingerprints_df: DataFrame, aggregates: Mapping[str, tuple[Callable, Column]]
) -> DataFrame:
    """Add sums or minima over all images with the same digest; null for images without content.

    Duplicates are salted into subgroups to avoid skew. Only the partial aggregates are merged in
    a single task, and the results are joined back on digest and salt.
    """
    salted_df = fingerprints_df.withColumn(
        "salt",
        F.pmod(
            F.xxhash64("file_id"), F.lit(get_salt_count(fingerprints_df.sparkSession))
        ),
    )
    partial_df = (
        salted_df.filter(F.col("sha256").isNotNull())
        .groupBy("sha256", "salt")
        .agg(
            *(
                agg_func(value).alias(name)
                for name, (agg_func, value) in aggregates.items()
            )
        )
    )
    digest_window = Window.partitionBy("sha256")
    merged_df = partial_df.withColumns(
        {
            name: agg_func(name).over(digest_window)
            for name, (agg_func, _) in aggregates.items()
        }
    )
    return salted_df.join(merged_df, ["sha256", "salt"], "left").drop("salt")


def deduplicate_by_content(fingerprints_df: DataFrame) -> DataFrame:
    """Keep the first image per digest, ordered by label then id, with its number of ``copies``."""
    per_digest = fingerprints_df.filter(F.col("sha256").isNotNull()).groupBy("sha256")
    originals_df = per_digest.agg(
        F.min(_upload_order()).alias("first"), F.count("*").alias("copies")
    )
    return originals_df.select("first.file_id", "first.label", "sha256", "copies")


def without_images(images: DataFrame, dropped: DataFrame) -> DataFrame:
    """Anti-join ``images`` against ``dropped``, shuffling as little content as possible.

    A small id list is broadcast directly. For a large one, a fixed-size Bloom filter is broadcast
    instead, and only the candidate matches go through an exact join.
    """
    dropped_ids_df = checkpoint(dropped.select("file_id"))
    if dropped_ids_df.count() <= MAX_BROADCAST_ROWS:
        return images.join(F.broadcast(dropped_ids_df), "file_id", "left_anti")
    word_index = F.pmod(F.xxhash64("file_id"), F.lit(_FILTER_WORDS))
    bitmask = F.expr(
        " | ".join(f"shiftleft(1L, hash(file_id, {seed}))" for seed in range(3))
    )
    bloom_df = F.broadcast(
        checkpoint(
            dropped_ids_df.groupBy(word_index.alias("word")).agg(
                F.bit_or(bitmask).alias("marked")
            )
        )
    )
    might_contain = (word_index == bloom_df["word"]) & (
        bloom_df["marked"].bitwiseAND(bitmask) == bitmask
    )
    false_positives_df = images.join(bloom_df, might_contain, "left_semi").join(
        dropped_ids_df, "file_id", "left_anti"
    )
    return images.join(bloom_df, might_contain, "left_anti").unionByName(
        false_positives_df
    )


def mark_duplicates(fingerprints_df: DataFrame) -> DataFrame:
    """Add each image's upload ``status``, its ``original_id`` and the number of ``copies``."""
    aggregated_df = _with_salted_aggregates(
        fingerprints_df,
        {"original": (F.min, _upload_order()), "copies": (F.sum, F.lit(1))},
    )
    original_id = F.col("original.file_id")
    status = (
        F.when(original_id.isNull(), REJECTED)
        .when(original_id == F.col("file_id"), OK)
        .otherwise(DUPLICATE)
    )
    return aggregated_df.withColumns(
        {"status": status, "original_id": original_id}
    ).drop("original")


def mark_leaks(split_fingerprints_df: DataFrame) -> DataFrame:
    """Add ``other_copies``, ``train_copies`` and ``leaked``, which flags test images duplicated in the train split."""
    train_flag = (F.col("split") == "train").cast("int")
    aggregated_df = _with_salted_aggregates(
        split_fingerprints_df,
        {"copies": (F.sum, F.lit(1)), "training": (F.sum, train_flag)},
    )
    counts_df = aggregated_df.withColumns(
        {
            "other_copies": F.coalesce(F.col("copies") - 1, F.lit(0)),
            "train_copies": F.coalesce(F.col("training") - train_flag, F.lit(0)),
        }
    )
    is_leaked = (F.col("split") == "test") & (F.col("train_copies") > 0)
    return counts_df.withColumn("leaked", is_leaked).drop("copies", "training")


def count_cross_class_duplicates(fingerprints_df: DataFrame) -> DataFrame:
    """For each pair of classes, count the images in one whose content was first ingested under the other."""
    per_content_df = (
        fingerprints_df.filter(F.col("sha256").isNotNull())
        .groupBy("sha256", "label")
        .count()
        .withColumn("original_label", F.min("label").over(Window.partitionBy("sha256")))
    )
    duplicates_df = (
        per_content_df.filter(F.col("label") != F.col("original_label"))
        .groupBy("original_label", "label")
        .agg(F.sum("count").alias("duplicates"), F.count("*").alias("contents"))
    )
    return duplicates_df.join(fingerprints_df.groupBy("label").count(), "label").select(
        "original_label",
        F.col("label").alias("duplicate_label"),
        "duplicates",
        "contents",
        (F.col("duplicates") / F.col("count")).alias("share"),
    )


def estimate_distinct(images: DataFrame) -> DataFrame:
    """Estimate distinct images per class and in total with HyperLogLog; only the sketches are shuffled."""
    per_class_df = checkpoint(
        images.filter(F.length("content") > 0)
        .groupBy("label")
        .agg(
            F.count("*").alias("images"),
            F.hll_sketch_agg(F.xxhash64("content"), _HLL_PRECISION_BITS).alias(
                "sketch"
            ),
        )
    )
    total_df = per_class_df.agg(
        F.lit("TOTAL").alias("label"),
        F.coalesce(F.sum("images"), F.lit(0)).alias("images"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    sketches_df = per_class_df.withColumn("row_kind", F.lit("class")).unionByName(
        total_df.withColumn("row_kind", F.lit("total"))
    )
    estimate = F.least(F.hll_sketch_estimate("sketch"), "images")
    return sketches_df.select(
        "row_kind", "label", "images", estimate.alias("distinct_images")
    )
