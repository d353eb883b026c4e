"""Files read by Spark against plain decoding; all files are made up for the tests."""

from __future__ import annotations

import re
import struct
import zlib

import numpy as np

from glasswing.sources.folders import read_images, read_reviews


def png(pixels: np.ndarray, kind: int) -> bytes:
    """A PNG file of 8-bit values shaped (height, width, channels)."""
    part = lambda name, data: struct.pack(">I", len(data)) + name + data + struct.pack(">I", zlib.crc32(name + data))
    lines = b"".join(b"\0" + line.tobytes() for line in pixels)
    return b"\x89PNG\r\n\x1a\n" + part(b"IHDR", struct.pack(">IIBBBBB", pixels.shape[1], pixels.shape[0], 8, kind, 0, 0, 0)) + part(b"IDAT", zlib.compress(lines)) + part(b"IEND", b"")


def test_images_keep_every_pixel(spark, tmp_path):
    rng = np.random.default_rng(1)
    want, i = {}, 0
    for split, name in [("train", "Zebras"), ("train", "ants + bées"), ("val", "100% wool"), ("val", "Zebras")]:
        (tmp_path / split / name).mkdir(parents=True)
        for channels, kind in [(3, 2), (1, 0), (4, 6)]:
            x = rng.integers(0, 256, (2 + i % 3, 5, channels)).astype(np.uint8)
            (tmp_path / split / name / f"{i}.png").write_bytes(png(x, kind))
            colours = x[:, :, :3] if channels > 1 else np.repeat(x, 3, axis=2)
            want[i] = (split, name, ["100% wool", "Zebras", "ants + bées"].index(name), *x.shape[:2], colours.transpose(2, 0, 1).ravel().tolist())
            i += 1
    (tmp_path / "val" / "Zebras" / "99.png").write_bytes(b"not an image")
    found = {r["image_id"]: tuple(r)[1:] for r in read_images(spark, str(tmp_path)).collect()}
    # Transparency changes no colour.
    assert found == want


def test_labels_count_folders_that_hold_an_image(spark, tmp_path):
    image, other = png(np.zeros((1, 1, 3), np.uint8), 2), b"not an image"
    for name, files in {"ants": {"1.txt": other}, "bees": {"2.png": other, "3.png": image}, "cats": {"4.png": image}}.items():
        (tmp_path / "train" / name).mkdir(parents=True)
        for file, data in files.items():
            (tmp_path / "train" / name / file).write_bytes(data)
    assert {(r["image_id"], r["label"]) for r in read_images(spark, str(tmp_path)).collect()} == {(3, 0), (4, 1)}


def test_small_images_share_tasks(spark, tmp_path):
    (tmp_path / "train" / "ants").mkdir(parents=True)
    for i in range(40):
        (tmp_path / "train" / "ants" / f"{i}.png").write_bytes(png(np.full((2, 2, 3), i, np.uint8), 2))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4m")
    try:
        images = read_images(spark, str(tmp_path))
        assert images.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
        assert {r["image_id"]: r["pixels"] for r in images.collect()} == {i: [i] * 12 for i in range(40)}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_lines_equal_a_plain_reader(spark, tmp_path):
    files = {
        "train/positive-1.txt": "  Très bien \r\n\n second\rthird still third\x0b\n".encode() + b"bad \xff\xfe byte\xe2\x82\n\xff\n",
        "train/negative + 2.txt": "kept � mark, \x01 and \x010\n　 wide\x1c\n".encode() + b"\xf0\x9f" + "�after\nno end".encode(),
        "val/positive-3.txt": b"same\nsame\n" + b"word " * 300_000,
        "val/other.txt": b"",
        "val/unknown.txt": b"x",
    }
    want = []
    for name, data in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(data)
        split, file = name.split("/")
        label = 1 if file.startswith("positive") else 0 if file.startswith("negative") else None
        want += [(split, label, text) for line in re.split(b"\r\n|\r|\n", data) if (text := line.decode("utf-8", "ignore").strip())]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        found = [tuple(r) for r in read_reviews(spark, str(tmp_path)).collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(found, key=repr) == sorted(want, key=repr)
