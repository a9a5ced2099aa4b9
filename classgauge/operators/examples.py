"""Items for training and scoring: ``file_id``, ``label``, ``features``, and an ``error`` if the features are invalid."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classgauge.defaults import FEATURE_COUNT
from classgauge.functions.pictures import THUMBNAIL_SIDE
from classgauge.functions.vectors import get_vector_error
from classgauge.sources.pictures import with_thumbnails


def validate_features(df: DataFrame, width: int = FEATURE_COUNT) -> DataFrame:
    """Add an ``error`` column, set for rows whose ``features`` aren't exactly ``width`` finite numbers."""
    return df.withColumn("error", get_vector_error(F.col("features"), width))


def build_feature_items(
    features_df: DataFrame, width: int = FEATURE_COUNT
) -> DataFrame:
    """Deduplicate the feature table by ``file_id`` and validate its features."""
    return validate_features(features_df.dropDuplicates(["file_id"]), width)


def filter_valid(items_df: DataFrame) -> DataFrame:
    return items_df.filter(F.col("error").isNull())


def unusable(items_df: DataFrame) -> DataFrame:
    return items_df.filter(F.col("error").isNotNull())


@dataclass(frozen=True)
class FeatureSource:
    """Source of image features: either a ``table`` keyed by ``file_id`` or the images' own pixels."""

    width: int = FEATURE_COUNT
    table: DataFrame | None = None
    preparation: dict | None = None

    @classmethod
    def pictures(
        cls, side: int = THUMBNAIL_SIDE, plain: bool = False
    ) -> "FeatureSource":
        """Create a source that uses thumbnails as features. A saved model stores these arguments in ``preparation``."""
        return cls(side * side, preparation={"side": side, "plain": plain})

    def of(
        self, images_df: DataFrame, content_df: DataFrame | None = None
    ) -> DataFrame:
        """Add validated features to the images, looking up ``content`` in ``content_df`` if it is given."""
        if self.table is not None:
            vectors_df = self.table.select("file_id", "features").dropDuplicates(
                ["file_id"]
            )
            return validate_features(
                images_df.drop("content").join(vectors_df, "file_id", "left"),
                self.width,
            )
        if content_df is not None:
            # Decode before the join to avoid shuffling the raw bytes.
            return images_df.join(
                self.of(content_df.select("file_id", "content")), "file_id"
            )
        return with_thumbnails(images_df, **self.preparation)
