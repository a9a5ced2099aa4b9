"""Decode images inside the scan task using the JVM's built-in ImageIO.

``Thumbnail.java`` is a Java UDF that converts image bytes to a thumbnail. It is compiled on first use with Janino,
which Spark bundles for code generation, and added to the session as a jar, so no build or install step is needed.
Neither the image bytes nor the decoded pixels are written, shuffled or sent to Python.
"""

import threading
import uuid
from importlib.resources import files
from pathlib import Path
from weakref import WeakSet
from zipfile import ZipFile

from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from classgauge.functions.pictures import get_image_error
from classgauge.runtime import checkpoint

# Images with more pixels than this are decoded in multiple strips.
STRIP_PIXELS = 2**24

_UDF_NAME = "classgauge_thumbnail"
_REGISTRATION_LOCK = threading.Lock()
_REGISTERED_SESSIONS: WeakSet[SparkSession] = WeakSet()


def _register_thumbnail_udf(spark: SparkSession) -> None:
    compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(files(__package__).joinpath("Thumbnail.java").read_text("utf-8"))
    # Spark distributes the jar from the SparkFiles directory to every executor, including those added later.
    jar_path = Path(SparkFiles.getRootDirectory(), f"classgauge-{uuid.uuid4().hex}.jar")
    with ZipFile(jar_path, "w") as archive:
        for class_name, bytecode in compiler.getBytecodes().items():
            archive.writestr(f"{class_name.replace('.', '/')}.class", bytes(bytecode))
    spark.sql(f'ADD JAR "{jar_path.resolve().as_uri()}"')
    # registerJavaFunction requires generic type signatures, which Janino doesn't emit.
    java_udf = compiler.getClassLoader().loadClass("classgauge.Thumbnail").newInstance()
    java_session = spark._jsparkSession
    java_session.udf().register(
        _UDF_NAME, java_udf, java_session.parseDataType(ArrayType(FloatType()).json())
    )


def thumbnail(spark: SparkSession, content: Column, side: int, plain: bool) -> Column:
    """Decode image bytes to ``side * side`` grayscale values in row-major order, or null if decoding fails.

    If ``plain`` is true, each value is the mean intensity of a grid cell, from 0 to 1. Otherwise the thumbnail is
    smoothed and standardized to zero mean and unit variance to reduce sensitivity to lighting.
    """
    with _REGISTRATION_LOCK:
        if spark not in _REGISTERED_SESSIONS:
            _register_thumbnail_udf(spark)
            _REGISTERED_SESSIONS.add(spark)
    return F.call_function(
        _UDF_NAME, content, F.lit(side), F.lit(plain), F.lit(STRIP_PIXELS)
    )


def decoded(images: DataFrame, side: int, plain: bool) -> DataFrame:
    """Replace ``content`` with thumbnail ``features`` and an ``error`` column. Supports streaming DataFrames."""
    valid_bytes = F.when(F.isnull("error"), F.col("content"))
    checked_df = images.withColumn("error", get_image_error(F.col("content")))
    # explode blocks predicate pushdown past the decoder, which would otherwise evaluate the UDF twice.
    df = checked_df.withColumn(
        "features",
        F.explode(F.array(thumbnail(images.sparkSession, valid_bytes, side, plain))),
    )
    error = F.coalesce(
        "error", F.when(F.isnull("features"), "the picture can't be decoded")
    ).alias("error")
    return df.select(*images.drop("content").columns, "features", error)


def with_thumbnails(images: DataFrame, side: int, plain: bool) -> DataFrame:
    """Decode the images and checkpoint the result so that later passes don't recompute it."""
    return checkpoint(decoded(images, side, plain))
