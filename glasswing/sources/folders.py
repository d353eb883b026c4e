"""Reading folders of image and text files, decoded by the tasks that read them.

Spark packs small files into tasks and, for text, splits large ones, so neither many
files nor a very large one is a problem.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glasswing.operators.text import EDGE_SPACE

# Decoded pixels take four times the room of their bytes, so tasks hand them on in small batches.
IMAGES_AT_ONCE = 16
# Spark reckons 4 MB for opening a file, so by itself it gives a task only a few small images.  A task gets about so many bytes or files.
TASK_BYTES, TASK_FILES = 64 << 20, 256
REPLACED, ESCAPE = "�", "\x01"
CLASS = r"([^/]+)/[^/]+$"


def path_part(path: Column, pattern: str) -> Column:
    """A part of a file's path, which Spark gives with special characters encoded."""
    return F.regexp_extract(F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), pattern, 1)


def with_images(real: DataFrame, folders: dict[str, str]) -> set[str]:
    """The class folders that hold an image, given the path of one file in each.

    Conditions on paths choose the files before any is opened, so all files of a folder are decoded only if that one holds no image.
    """
    place = F.col("_metadata.file_path")
    name = path_part(place, CLASS)
    named = lambda chosen: {r["class_name"] for r in real.where(chosen).select(name.alias("class_name")).distinct().collect()}
    shown = named(place.isin(*folders.values()))
    rest = folders.keys() - shown
    return shown | named(name.isin(*rest)) if rest else shown


def planes(data: bytes, height: int, width: int, channels: int) -> np.ndarray:
    """All red values row by row, then green, then blue, of interleaved blue-green-red(-alpha) or grey bytes."""
    pixels = np.frombuffer(data, np.uint8).reshape(height * width, channels)
    return np.broadcast_to(pixels[:, 2::-1] if channels > 1 else pixels, (height * width, 3)).T.ravel()


def read_images(spark: SparkSession, path: str) -> DataFrame:
    """``image_id, split, class_name, label, height, width, pixels`` of the images in ``path/<split>/<class>/<id>.<type>``.

    PNG, JPEG, GIF and BMP files are read.  ``pixels`` holds whole numbers from 0 to 255, one colour after another; a grey
    image repeats its values and transparency is left out.  ``label`` counts the class folders of all splits in
    code-point order.  Files that don't hold an image are left out.
    """
    files = spark.read.format("image").option("recursiveFileLookup", True).load(path)
    place, cores = F.col("_metadata.file_path"), spark.sparkContext.defaultParallelism
    # Paths and sizes come from the listing, no file is opened for them.
    folders = files.select(path_part(place, CLASS).alias("class_name"), place.alias("path"), "_metadata.file_size").coalesce(cores).groupBy(
        "class_name").agg(F.min("path").alias("first"), F.count("*").alias("files"), F.sum("file_size").alias("bytes")).collect()
    total = lambda column: sum(r[column] for r in folders)
    tasks = max(cores, math.ceil(total("files") / TASK_FILES), math.ceil(total("bytes") / TASK_BYTES))
    # Files that hold no image have no height.
    origin, real = F.col("image.origin"), files.where("image.height > 0")
    found = real.select(
        path_part(origin, r"([^/]*)\.[^./]*$").cast("long").alias("image_id"), path_part(origin, r"([^/]+)/[^/]+/[^/]+$").alias("split"),
        path_part(origin, CLASS).alias("class_name"), "image.height", "image.width", "image.nChannels", "image.data",
    ).coalesce(tasks)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, IMAGES_AT_ONCE) for b in batches for i in range(0, b.num_rows, IMAGES_AT_ONCE)):
            sizes = [batch.column(c).to_pylist() for c in ("height", "width", "nChannels")]
            values = [planes(data.as_py(), *size) for data, *size in zip(batch.column("data"), *sizes)]
            ends = np.cumsum([0, *map(len, values)])
            flat = np.concatenate([np.empty(0, np.uint8), *values]).astype(np.int32)
            kept = batch.columns[:5]
            yield pa.RecordBatch.from_arrays([*kept, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))], names=[*batch.schema.names[:5], "pixels"])

    images = found.mapInArrow(decoded, "image_id long, split string, class_name string, height int, width int, pixels array<int>")
    classes = sorted(with_images(real, {r["class_name"]: r["first"] for r in folders}))
    label = F.array_position(F.array(*map(F.lit, classes)).cast("array<string>"), F.col("class_name")) - 1
    return images.select("image_id", "split", "class_name", label.cast("int").alias("label"), "height", "width", "pixels")


def valid_text(raw: Column) -> Column:
    """Text without the bytes that aren't UTF-8.

    Spark marks such bytes by U+FFFD.  Where that character itself was written, it is put aside meanwhile.
    """
    replace = lambda text, old, new: F.replace(text, F.lit(old), F.lit(new))
    safe = replace(replace(raw, ESCAPE, ESCAPE + "0"), REPLACED, ESCAPE + "1")
    cleaned = replace(F.make_valid_utf8(safe), REPLACED, "")
    return replace(replace(cleaned, ESCAPE + "1", REPLACED), ESCAPE + "0", ESCAPE)


def read_reviews(spark: SparkSession, path: str) -> DataFrame:
    """``split, label, text``: one sample per non-blank line of the files ``path/<split>/<positive|negative>...``.

    Lines end at a line feed, a carriage return or both.  Bytes that aren't UTF-8 and white space around a line
    are dropped, everything else stays.  ``label`` is 1 for positive files, 0 for negative ones, else null.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(path).select("value", F.col("_metadata.file_path").alias("path"))
    name = path_part(F.col("path"), r"([^/]*)$")
    return lines.select(
        path_part(F.col("path"), r"([^/]+)/[^/]+$").alias("split"),
        F.when(name.startswith("positive"), 1).when(name.startswith("negative"), 0).alias("label"),
        F.regexp_replace(valid_text(F.col("value")), EDGE_SPACE, "").alias("text"),
    ).where("text != ''")
