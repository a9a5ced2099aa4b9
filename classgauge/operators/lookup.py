"""A salted left join for skewed keys on the left side."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classgauge.runtime import get_salt_count

_HOT_KEY_FRACTION = 0.01


def look_up(
    df: DataFrame, dimension_df: DataFrame, join_key: str, dedup_key: str | None = None
) -> DataFrame:
    """Left-join a materialized ``df`` to a large ``dimension_df`` with unique keys.

    One shuffle-free pass finds up to 100 hot keys, including every key with over 1% of the rows.
    Only those keys are salted, so only their dimension rows are replicated. If ``dedup_key`` is given,
    rows are also deduplicated on it within the same shuffle.
    """
    (hot_keys,) = df.freqItems([join_key], _HOT_KEY_FRACTION).first()
    salt_count = F.when(
        F.col(join_key).isin(hot_keys), get_salt_count(df.sparkSession)
    ).otherwise(1)
    salt_source = (
        F.xxhash64(dedup_key) if dedup_key else F.monotonically_increasing_id()
    )
    left_df = df.withColumn("salt", F.pmod(salt_source, salt_count).cast("int"))
    right_df = dimension_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    joined_df = left_df.join(right_df, [join_key, "salt"], "left")
    return (
        joined_df.dropDuplicates([join_key, "salt", dedup_key])
        if dedup_key
        else joined_df
    ).drop("salt")
