import json
import re
import struct
from pathlib import Path

import numpy as np
import onnxruntime
import pytest

from classgauge.models.classifiers import Classifier
from classgauge.models.network import (
    MalformedNetworkError,
    export_network,
    import_network,
    init_random_network,
    train_network,
)
from classgauge.models.registry import ModelRegistry
from classgauge.operators.examples import FeatureSource, filter_valid
from classgauge.operators.splits import filter_by_split, stratified_split
from classgauge.plans import pictures
from classgauge.plans.common import chosen_images
from classgauge.sources.files import Location
from classgauge.sources.inputs import Inputs, read_table
from classgauge.sources.pictures import decoded
from tests.support import (
    assert_80_20_split,
    assert_rows,
    at,
    read_image_rows,
    get_physical_plan,
    read_rows,
    compute_accuracy,
    to_sorted_tuples,
    write_tables,
)

WIDTH, HEIGHT = 13, 7


def make_imageio_image(
    spark, file_type: str, pixel_type: str, progressive: bool = False
) -> tuple[bytes, np.ndarray]:
    """Encode a test image with Java ImageIO and return its bytes and the grayscale values ImageIO decodes from them."""
    java = spark._jvm.java
    image_io = spark._jvm.javax.imageio
    image = java.awt.image.BufferedImage(
        WIDTH, HEIGHT, getattr(java.awt.image.BufferedImage, pixel_type)
    )
    for y, x in np.ndindex(HEIGHT, WIDTH):
        level = 150 * ((x // 5 + y // 3) % 2)
        image.setRGB(
            x,
            y,
            -(1 << 24)
            | (level + 2 * x + 20) << 16
            | (level + 3 * y + 20) << 8
            | level + 40,
        )
    writer = image_io.ImageIO.getImageWritersByFormatName(file_type).next()
    stream = java.io.ByteArrayOutputStream()
    write_params = writer.getDefaultWriteParam()
    output = image_io.stream.MemoryCacheImageOutputStream(stream)
    if progressive:
        write_params.setProgressiveMode(image_io.ImageWriteParam.MODE_DEFAULT)
    writer.setOutput(output)
    writer.write(None, image_io.IIOImage(image, None, None), write_params)
    output.close()
    content = bytes(stream.toByteArray())
    decoded_image = image_io.ImageIO.read(java.io.ByteArrayInputStream(content))
    if "GRAY" in pixel_type:
        raster = decoded_image.getRaster()
        max_value = 2 ** decoded_image.getColorModel().getPixelSize() - 1
        return content, np.array(
            [
                [raster.getSample(x, y, 0) * 255 / max_value for x in range(WIDTH)]
                for y in range(HEIGHT)
            ]
        )
    packed_rgb = np.array(
        [[decoded_image.getRGB(x, y) for x in range(WIDTH)] for y in range(HEIGHT)]
    )
    return content, (packed_rgb[..., None] >> [16, 8, 0] & 255).mean(axis=2)


def grid_means(pixels: np.ndarray, grid_size: int) -> np.ndarray:
    """Average-pool the image to a square grid scaled to [0, 1], upsampling first so cells align with pixel boundaries."""
    upsampled = pixels.repeat(grid_size, axis=0).repeat(grid_size, axis=1)
    return (
        upsampled.reshape(grid_size, len(pixels), grid_size, -1)
        .mean(axis=(1, 3))
        .ravel()
        / 255
    )


def make_rle_bmp() -> tuple[bytes, np.ndarray]:
    palette = bytes([40, 40, 40, 0, 200, 200, 200, 0])
    rle_data = bytes([4, 1, 0, 0, 1, 1, 3, 0, 0, 1])
    header = struct.pack(
        "<2sI4xIIiiHHII8xII",
        b"BM",
        62 + len(rle_data),
        62,
        40,
        4,
        2,
        1,
        8,
        1,
        len(rle_data),
        2,
        2,
    )
    return header + palette + rle_data, np.array([[200, 40, 40, 40], [200] * 4])


def test_all_formats_decode_to_expected_grayscale_with_and_without_strips(
    spark, monkeypatch
):
    formats = [
        ("png", "TYPE_BYTE_GRAY", False),
        ("png", "TYPE_USHORT_GRAY", False),
        ("png", "TYPE_BYTE_BINARY", True),
        ("png", "TYPE_BYTE_INDEXED", False),
        ("png", "TYPE_INT_RGB", True),
        ("png", "TYPE_INT_ARGB", False),
        ("bmp", "TYPE_BYTE_BINARY", False),
        ("bmp", "TYPE_BYTE_INDEXED", False),
        ("bmp", "TYPE_USHORT_565_RGB", False),
        ("bmp", "TYPE_3BYTE_BGR", False),
        ("jpeg", "TYPE_BYTE_GRAY", False),
        ("jpeg", "TYPE_INT_RGB", False),
        ("jpeg", "TYPE_INT_RGB", True),
    ]
    contents, pixel_arrays = zip(
        *(make_imageio_image(spark, *image_format) for image_format in formats),
        make_rle_bmp(),
    )
    images_df = spark.createDataFrame(
        list(enumerate(contents)), "file_id bigint, content binary"
    )
    for strip_rows in (HEIGHT, 2):
        monkeypatch.setattr(
            "classgauge.sources.pictures.STRIP_PIXELS", strip_rows * WIDTH
        )
        thumbnails = to_sorted_tuples(
            FeatureSource.pictures(16, plain=True).of(images_df), "file_id", "features"
        )
        for (file_id, features), expected in zip(thumbnails, pixel_arrays, strict=True):
            assert features == pytest.approx(grid_means(expected, 16), abs=1 / 255), (
                file_id,
                strip_rows,
            )


def test_images_are_decoded_once_without_shuffle_or_python_udf(spark, sample):
    plan = get_physical_plan(
        filter_valid(decoded(chosen_images(spark, sample), 8, False))
    )
    assert plan.count("classgauge_thumbnail(") == 1 and not re.search(
        r"\bExchange\b|Python|Arrow", plan
    )


def test_corrupt_images_are_flagged_with_error(spark):
    valid = [
        make_imageio_image(spark, file_type, "TYPE_3BYTE_BGR")[0]
        for file_type in ("png", "jpeg", "bmp")
    ]
    # These inputs are intentionally corrupt.
    corrupt = [None, b"", b"<html>", b"BM" + bytes(60), b"\xff\xd8\xff\xd9"]
    corrupt += [
        content[:length]
        for content in valid
        for length in (12, len(content) // 2, len(content) - 9)
    ]
    images_df = spark.createDataFrame(
        list(enumerate(valid + corrupt)), "file_id bigint, content binary"
    )
    rows = to_sorted_tuples(
        FeatureSource.pictures(side=5).of(images_df), "file_id", "features", "error"
    )
    assert [error is None for *_, error in rows] == [True] * len(valid) + [False] * len(
        corrupt
    )
    thumbnails = [features for _, features, _ in rows if features]
    assert np.shape(thumbnails) == (3, 25) and np.ptp(thumbnails, axis=0).max() < 0.2


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_feature_extraction_handles_empty_input_and_null_content(spark, rows):
    features_df = FeatureSource.pictures().of(
        spark.createDataFrame(rows, "file_id bigint, content binary")
    )
    assert to_sorted_tuples(features_df) == [
        (1, None, "the file has no content")
    ] * len(rows)


def test_model_trains_on_pixels_and_is_saved_with_preprocessing_config(
    spark, sample, workspace
):
    result_df = pictures.train_from_image_bytes(spark, sample, workspace.path)
    assert to_sorted_tuples(result_df, "file_id") == sorted(
        (image["file_id"],) for image in read_image_rows(sample)
    )
    assert_80_20_split(result_df, "true_label")
    assert (
        compute_accuracy(result_df.filter("split = 'test' AND status = 'scored'")) > 0.7
    )
    failed_ids = to_sorted_tuples(result_df.filter("status = 'failed'"), "file_id")
    assert (
        to_sorted_tuples(workspace.read("undecodable_images"), "file_id") == failed_ids
    )
    model = ModelRegistry(workspace).load("v1")
    rescored_df = model.predict(
        FeatureSource.pictures(**model.preparation).of(chosen_images(spark, sample))
    )
    assert_rows(
        rescored_df.select("file_id", "predicted_label"),
        result_df.select("file_id", "predicted_label"),
    )


def test_training_supports_large_thumbnails(spark, sample):
    result_df = pictures.train_from_image_bytes(spark, sample, side=32)
    assert (
        compute_accuracy(result_df.filter("split = 'test' AND status = 'scored'")) > 0.6
    )


def test_extracted_features_match_second_tanh_layer_activations(
    spark, sample, tmp_path, workspace
):
    content, pixels = make_imageio_image(spark, "png", "TYPE_INT_RGB")
    units = read_rows(sample, "picture_networks")
    files = [
        (1, "a/1.jpg", at(0), content),
        (2, "b/2.png", at(0), content[:-20]),
        (3, "a/3.txt", at(0), content),
    ]
    source = write_tables(
        tmp_path,
        image_files=files,
        picture_networks=[tuple(unit.values()) for unit in units],
    )
    activations = grid_means(pixels, 16)
    for layer in (1, 2):
        rows = (
            row for row in units if (row["network"], row["layer"]) == ("base", layer)
        )
        layer_params = sorted(
            (row["unit"], row["bias"], row["weights"]) for row in rows
        )
        activations = np.tanh(
            [bias + np.dot(weights, activations) for _, bias, weights in layer_params]
        )
    valid_row, truncated_row = to_sorted_tuples(
        pictures.extract_image_features(spark, source, workspace.path)
    )
    assert valid_row == (
        1,
        "a",
        "ok",
        pytest.approx(activations, abs=1e-5),
    ) and truncated_row == (2, "b", "failed", None)
    assert to_sorted_tuples(read_table(spark, workspace.path, "image_features")) == [
        (1, "a", valid_row[3])
    ]


@pytest.mark.parametrize(
    ("column", "damaged", "problem"),
    [
        ("network", "if(layer = 3, 'other', network)", "layer is missing"),
        ("network", "if(layer = 1 AND unit = 5, 'other', network)", "unit is missing"),
        ("network", "if(layer = 1 AND unit = 63, 'other', network)", "wrong length"),
        ("tag_name", "if(layer = 3, 'same', '')", "tag repeats"),
        ("bias", "if(unit = 0, double('NaN'), bias)", "not finite"),
    ],
)
def test_import_rejects_malformed_network(spark, sample, column, damaged, problem):
    # Intentionally corrupt one column.
    network_df = read_table(spark, sample, "picture_networks").selectExpr(
        f"* EXCEPT ({column})", f"{damaged} AS {column}"
    )
    with pytest.raises(MalformedNetworkError, match=problem):
        import_network(network_df, "base")


def test_network_import_export_round_trip(spark, sample):
    network_df = read_table(spark, sample, "picture_networks").filter(
        "network = 'tuned'"
    )
    assert_rows(
        export_network(spark, import_network(network_df, "tuned"), "tuned").drop(
            "unit"
        ),
        network_df.drop("unit"),
    )


@pytest.mark.parametrize(
    ("count", "top_units"),
    [(1, []), (2, [("a", 1, 1, 1.0)])],
    ids=["none", "one class"],
)
def test_fine_tuning_handles_too_few_training_images(
    spark, sample, tmp_path, count, top_units
):
    content, _ = make_rle_bmp()
    files = [
        (file_id, f"a/{file_id}.png", at(0), content if file_id < count else b"")
        for file_id in range(5)
    ]
    units = [tuple(unit.values()) for unit in read_rows(sample, "picture_networks")]
    source = write_tables(
        tmp_path, image_files=files, class_names=[("a", "A")], picture_networks=units
    )
    output_layer_df = pictures.fine_tune_image_network(spark, source).filter(
        "layer = 3"
    )
    assert (
        to_sorted_tuples(
            output_layer_df,
            "tag_name",
            "train_pictures",
            "test_pictures",
            "test_accuracy",
        )
        == top_units
    )


def test_fine_tuning_pretrains_on_unlisted_classes_without_base_network(
    spark, sample, tmp_path, monkeypatch
):
    for table in ("image_files", "class_names"):
        (tmp_path / f"{table}.parquet").write_bytes(
            Path(sample, f"{table}.parquet").read_bytes()
        )
    initial_networks = []
    monkeypatch.setattr(
        pictures,
        "train_network",
        lambda network, *_: initial_networks.append(network) or network,
    )
    pictures.fine_tune_image_network(spark, str(tmp_path), side=6)
    assert (
        set(initial_networks[0].labels).isdisjoint(initial_networks[1].labels)
        and initial_networks[1].width == 36
    )


def test_network_is_fine_tuned_exported_and_reused_for_other_classes(
    spark, sample, workspace, tmp_path
):
    units = sorted(
        pictures.fine_tune_image_network(spark, sample, workspace.path).collect()
    )
    report = workspace.read("performance").first()
    model_dir = f"{workspace.path}/network"
    assert report.accuracy_tuned == units[0].test_accuracy > 0.7

    network = Classifier.load(Location(spark, model_dir))
    items_df = stratified_split(
        filter_valid(
            FeatureSource.pictures(**network.preparation).of(
                chosen_images(spark, sample)
            )
        )
    )
    for split in ("train", "test"):
        true_labels, activations = zip(
            *to_sorted_tuples(filter_by_split(items_df, split), "label", "features")
        )
        for layer in (1, 2, 3):
            tags, bias, weights = zip(
                *(unit[2:5] for unit in units if unit.layer == layer)
            )
            activations = (np.tanh if layer < 3 else np.array)(
                activations @ np.transpose(weights) + bias
            )
        is_correct = np.array(tags, object)[activations.argmax(axis=1)] == np.array(
            true_labels, object
        )
        assert (units[0][f"{split}_pictures"], units[0][f"{split}_accuracy"]) == (
            len(is_correct),
            pytest.approx(is_correct.mean()),
        )
    assert list(tags) == network.labels
    untrained = init_random_network(items_df, network.preparation, [64, 24], seed=1)
    from_scratch = train_network(
        untrained, filter_by_split(items_df, "train"), tolerance=0.05
    )
    assert report.accuracy_tuned > compute_accuracy(
        from_scratch.predict(filter_by_split(items_df, "test"))
    )

    features = np.array(
        [vector for _, vector in to_sorted_tuples(items_df, "file_id", "features")],
        np.float32,
    )
    spark_probs = [
        [value for _, value in probs]
        for _, probs in to_sorted_tuples(network.predict(items_df), "file_id", "probs")
    ]
    session = onnxruntime.InferenceSession(Path(model_dir, "model.onnx"))
    assert (
        np.abs(session.run(None, {"features": features})[0] - spark_probs).max() < 1e-4
    )
    assert (
        json.loads(session.get_modelmeta().custom_metadata_map["labels"])
        == network.labels
    )

    unlisted_labels = {
        image["label"] for image in read_image_rows(sample, chosen=False)
    } - set(network.labels)
    lines = ["label,display_name", *(f'"{label}",x' for label in unlisted_labels)]
    (tmp_path / "others.csv").write_text("\n".join(lines), "utf-8")
    source = Inputs(sample, class_list=str(tmp_path / "others.csv"))
    transfer_result = pictures.fine_tune_image_network(
        spark, source, pretrained=model_dir
    ).first()
    assert transfer_result.test_accuracy > 0.25
