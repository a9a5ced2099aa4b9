"""Jobs that train directly on image files, without a precomputed feature table."""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from classgauge.defaults import BASE_NETWORK, FIRST_MODEL, SEED, TRAIN_RATIO
from classgauge.functions.answers import is_correct
from classgauge.functions.pictures import THUMBNAIL_SIDE
from classgauge.models.classifiers import Classifier, Network, TrainingError
from classgauge.models.discriminant import (
    class_moments,
    class_shapes,
    fit_quadratic_discriminant,
)
from classgauge.models.network import (
    export_network,
    import_network,
    collect_labels,
    init_random_network,
    train_network,
    fit_new_head,
)
from classgauge.models.onnx import to_onnx
from classgauge.models.registry import ModelRegistry
from classgauge.operators.classes import with_display_name
from classgauge.operators.comparison import compare_reports
from classgauge.operators.examples import FeatureSource, unusable, filter_valid
from classgauge.operators.metrics import class_report, confusion_counts
from classgauge.operators.splits import filter_by_split, stratified_split
from classgauge.plans.common import read_all_images, chosen_images, class_names
from classgauge.runtime import checkpoint, run_concurrently
from classgauge.sources.files import Location
from classgauge.sources.inputs import SCHEMAS, InputSource, has_table, read_table
from classgauge.sources.store import Workspace

_TUNED_MODEL_NAME = "tuned"
_SPLIT_METRICS_SCHEMA = "train_pictures bigint, test_pictures bigint, train_accuracy double, test_accuracy double"


def _decode_and_split(
    workspace: Workspace,
    images: DataFrame,
    features: FeatureSource,
    ratio: float,
    seed: int,
) -> DataFrame:
    """Decode each image once and assign every row a split; write decode failures to ``undecodable_images``."""
    items_df = features.of(images.select("file_id", "label", "content"))
    split_df, _ = run_concurrently(
        workspace.spark,
        partial(stratified_split, items_df, ratio, seed),
        partial(
            workspace.write, "undecodable_images", unusable(items_df).drop("features")
        ),
    )
    return split_df


def train_from_image_bytes(
    spark: SparkSession,
    source: InputSource,
    output: str | None = None,
    *,
    side: int = THUMBNAIL_SIDE,
    ratio: float = TRAIN_RATIO,
    seed: int = SEED,
) -> DataFrame:
    """Train on thumbnails of the training images and return a prediction for every image.

    The model is published as ``v1`` together with its thumbnail preprocessing settings.
    """
    workspace = Workspace(spark, output)
    features = FeatureSource.pictures(side)
    items_df = _decode_and_split(
        workspace, chosen_images(spark, source), features, ratio, seed
    )
    train_df = filter_valid(filter_by_split(items_df, "train"))
    model = fit_quadratic_discriminant(
        class_shapes(train_df, class_moments(train_df, features.width))
    )
    ModelRegistry(workspace).publish(
        replace(model, preparation=features.preparation), FIRST_MODEL
    )
    return model.predict(items_df).select(
        "file_id", "true_label", "split", "status", "predicted_label", "confidence"
    )


def extract_image_features(
    spark: SparkSession,
    source: InputSource,
    output: str | None = None,
    *,
    network: str = BASE_NETWORK,
) -> DataFrame:
    """Compute an embedding for every source image from the last hidden layer of a pretrained network.

    The embeddings are written to ``image_features.parquet``, so ``output`` can be used as the input
    directory of the training jobs. Files that can't be fully decoded are written to ``undecodable_images``.
    """
    workspace = Workspace(spark, output)
    images_df = read_all_images(spark, source).select("file_id", "label", "content")
    model = import_network(read_table(spark, source, "picture_networks"), network)
    items_df = FeatureSource.pictures(**model.preparation).of(images_df)
    embedding_col = (
        model.embedding(F.col("features")).cast("array<float>").alias("features")
    )
    embeddings_df, failed_df = run_concurrently(
        spark,
        partial(
            workspace.write,
            "image_features.parquet",
            filter_valid(items_df).select("file_id", "label", embedding_col),
        ),
        partial(
            workspace.write, "undecodable_images", unusable(items_df).drop("features")
        ),
    )
    status_col = F.when(F.isnull("error"), "ok").otherwise("failed").alias("status")
    return embeddings_df.unionByName(failed_df, allowMissingColumns=True).select(
        "file_id", "label", status_col, "features"
    )


def _load_pretrained_network(
    spark: SparkSession, source: InputSource, folder: str | None, name: str
) -> Network | None:
    if folder:
        model = Classifier.load(Location(spark, folder))
        if not (
            isinstance(model, Network) and model.preparation and len(model.layers) > 1
        ):
            raise TrainingError(f"{folder} holds no picture network.")
        return model
    if has_table(spark, source, "picture_networks"):
        return import_network(read_table(spark, source, "picture_networks"), name)
    return None


def _split_metric_columns(outcomes: DataFrame) -> dict[str, Column]:
    """Return the image count and accuracy of the train and test splits as literal columns."""
    split_filters = [F.col("split") == split for split in ("train", "test")]
    accuracy_cols = (
        F.try_divide(F.count_if(in_split & is_correct()), F.count_if(in_split))
        for in_split in split_filters
    )
    metrics_row = outcomes.agg(*map(F.count_if, split_filters), *accuracy_cols).first()
    return {
        field.name: F.lit(value).cast(field.dataType)
        for field, value in zip(StructType.fromDDL(_SPLIT_METRICS_SCHEMA), metrics_row)
    }


def _write_performance(
    workspace: Workspace,
    base: Network,
    tuned: Network,
    test: DataFrame,
    classes: DataFrame,
) -> None:
    def build_report(model: Network) -> DataFrame:
        return class_report(checkpoint(confusion_counts(model.predict(test), "model")))

    comparison_df = compare_reports(
        *run_concurrently(
            workspace.spark, partial(build_report, base), partial(build_report, tuned)
        )
    )
    metric_cols = (
        F.col(f"{metric}_{version}").alias(f"{metric}_{suffix}")
        for metric in ("f1", "accuracy")
        for version, suffix in (("v1", "pretrained"), ("v2", "tuned"))
    )
    performance_df = with_display_name(comparison_df, classes)
    workspace.write(
        "performance",
        performance_df.select("label", "display_name", "support", *metric_cols),
    )


def fine_tune_image_network(
    spark: SparkSession,
    source: InputSource,
    output: str | None = None,
    *,
    network: str = BASE_NETWORK,
    pretrained: str | None = None,
    side: int = THUMBNAIL_SIDE,
    hidden_units: int = 48,
    tolerance: float = 0.05,
    ratio: float = TRAIN_RATIO,
    seed: int = SEED,
) -> DataFrame:
    """Fine-tune a pretrained image network on the selected classes, export it, and return its units and accuracy.

    The base model is loaded from the ``pretrained`` directory, such as an earlier run's ``network``, or else from
    the ``network`` entry of the ``picture_networks`` table. If neither is available, a network sized by ``side``
    and ``hidden_units`` is pretrained on the unselected classes. The base model gets a new output layer, and then
    all weights are trained to ``tolerance`` on the train split of the decodable images. ``performance`` holds the
    test metrics before and after that last step.

    The network is exported as ``tuned`` to ``picture_networks.parquet`` and reloaded from there for evaluation.
    It is also saved in ``network``, along with a ``model.onnx``. The result is empty if there are no training images.
    """
    workspace = Workspace(spark, output)
    classes_df = class_names(spark, source)
    base_model = _load_pretrained_network(spark, source, pretrained, network)
    features = (
        FeatureSource.pictures(**base_model.preparation)
        if base_model
        else FeatureSource.pictures(side, plain=True)
    )
    items_df = features.of(
        chosen_images(spark, source).select("file_id", "label", "content")
    )
    workspace.write("undecodable_images", unusable(items_df).drop("features"))
    split_df = stratified_split(filter_valid(items_df), ratio, seed)
    train_df = filter_by_split(split_df, "train")
    export_table = workspace.table("picture_networks.parquet")
    if not (labels := collect_labels(train_df)):
        export_table.replace(spark.createDataFrame([], SCHEMAS["picture_networks"]))
        return spark.createDataFrame(
            [], f"{SCHEMAS['picture_networks']}, {_SPLIT_METRICS_SCHEMA}"
        ).drop("network")

    if base_model is None:
        pretrain_df = filter_valid(
            features.of(
                read_all_images(spark, source).join(classes_df, "label", "left_anti")
            )
        )
        base_model = train_network(
            init_random_network(
                pretrain_df, features.preparation, [hidden_units], seed
            ),
            pretrain_df,
            tolerance,
        )
    base_model = fit_new_head(base_model, train_df, labels)
    tuned_model = (
        train_network(base_model, train_df, tolerance)
        if len(labels) > 1
        else base_model
    )
    export_table.replace(export_network(spark, tuned_model, _TUNED_MODEL_NAME))
    with workspace.table("network").replacing_files() as path:
        tuned_model.save(Location(spark, path))
        (Location(spark, path) / "model.onnx").write_bytes(to_onnx(tuned_model))

    reloaded_model = replace(
        import_network(export_table.read(), _TUNED_MODEL_NAME),
        preparation=tuned_model.preparation,
    )
    metric_cols, _ = run_concurrently(
        spark,
        partial(_split_metric_columns, reloaded_model.predict(split_df)),
        partial(
            _write_performance,
            workspace,
            base_model,
            reloaded_model,
            filter_by_split(split_df, "test"),
            classes_df,
        ),
    )
    return export_table.read().drop("network").withColumns(metric_cols)
