"""Decoding PNG image bytes held in a table column.

Face images arrive as a binary column (a binary-file listing), so Spark's
``image`` source, which reads paths, does not apply.  The decoder handles every
kind of PNG -- grey, colour and palette images of any depth, with or without
transparency and interlacing -- with ``zlib`` and NumPy, and runs in an
Arrow-batched pandas UDF.  Anything else (empty, truncated or corrupt) is
reported as undecodable rather than dropped.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, StructField, StructType

from quarry.session import ship_package

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Samples per pixel and allowed bit depths by PNG colour type.
GREY, RGB, PALETTE, GREY_ALPHA, RGB_ALPHA = 0, 2, 3, 4, 6
SAMPLES = {GREY: 1, RGB: 3, PALETTE: 1, GREY_ALPHA: 2, RGB_ALPHA: 4}
DEPTHS = {GREY: (1, 2, 4, 8, 16), RGB: (8, 16), PALETTE: (1, 2, 4, 8), GREY_ALPHA: (8, 16), RGB_ALPHA: (8, 16)}
# The seven passes of an interlaced image: first column and row, and steps between columns and rows.
PASSES = ((0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2))

DECODED_SCHEMA = StructType(
    [
        StructField("width", IntegerType()),
        StructField("height", IntegerType()),
        StructField("channels", IntegerType()),
        StructField("data", BinaryType()),
    ]
)


def _paeth(a: int, b: int, c: int) -> int:
    p = a + b - c
    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
    if pa <= pb and pa <= pc:
        return a
    return b if pb <= pc else c


def _unfilter(raw: bytes, stride: int, height: int, bpp: int) -> np.ndarray:
    out = np.zeros((height, stride), dtype=np.uint8)
    prior = np.zeros(stride, dtype=np.uint8)
    for y in range(height):
        ftype = raw[y * (stride + 1)]
        line = np.frombuffer(raw, dtype=np.uint8, count=stride, offset=y * (stride + 1) + 1)
        if ftype == 0:
            cur = line.copy()
        elif ftype == 1:
            cur = np.cumsum(line.reshape(-1, bpp), axis=0, dtype=np.uint8).reshape(stride)
        elif ftype == 2:
            cur = line + prior
        elif ftype in (3, 4):
            cur = bytearray(stride)
            lb, pb = line.tolist(), prior.tolist()
            for i in range(stride):
                a = cur[i - bpp] if i >= bpp else 0
                b = pb[i]
                if ftype == 3:
                    cur[i] = (lb[i] + ((a + b) >> 1)) & 0xFF
                else:
                    c = pb[i - bpp] if i >= bpp else 0
                    cur[i] = (lb[i] + _paeth(a, b, c)) & 0xFF
            cur = np.frombuffer(bytes(cur), dtype=np.uint8)
        else:
            raise ValueError(f"unknown filter type {ftype}")
        out[y] = cur
        prior = out[y]
    return out


def _samples(raw: bytes, width: int, height: int, colour: int, depth: int, interlaced: bool) -> np.ndarray:
    """The image's samples as stored, in an array of height x width x samples per pixel."""
    per_pixel = SAMPLES[colour]
    if len(raw) * 8 < width * height * per_pixel * depth:  # before an array of the stated size is made
        raise ValueError("image data is cut short")
    image = np.zeros((height, width, per_pixel), np.uint16)
    at = 0
    for left, top, right, down in PASSES if interlaced else ((0, 0, 1, 1),):
        part = image[top::down, left::right]
        rows, columns = part.shape[:2]
        if not rows or not columns:
            continue
        stride = (columns * per_pixel * depth + 7) // 8
        size = rows * (stride + 1)
        if at + size > len(raw):
            raise ValueError("image data is cut short")
        lines = _unfilter(raw[at : at + size], stride, rows, max(1, per_pixel * depth // 8))
        at += size
        if depth == 16:
            lines = lines.view(">u2")
        elif depth < 8:
            bits = np.unpackbits(lines, axis=1).reshape(rows, -1, depth)
            lines = bits @ (1 << np.arange(depth - 1, -1, -1))
        part[...] = lines[:, : columns * per_pixel].reshape(rows, columns, per_pixel)
    if at != len(raw):
        raise ValueError("image data has the wrong length")
    return image


def decode_png(data: bytes | None) -> tuple[int, int, int, bytes | None]:
    """``(width, height, channels, pixels)``; ``(-1, -1, -1, None)`` when undecodable.

    Pixels are row by row from the top, left to right, channels interleaved R, G, B.  Grey images have one
    channel, all others three.  Samples of other depths are scaled to 8 bits; transparency is left out.
    """
    bad = (-1, -1, -1, None)
    if not data or not data.startswith(PNG_SIGNATURE):
        return bad
    try:
        pos, header, palette, idat = 8, None, b"", []
        while pos + 8 <= len(data):
            (length,) = struct.unpack(">I", data[pos : pos + 4])
            kind = data[pos + 4 : pos + 8]
            body = data[pos + 8 : pos + 8 + length]
            if len(body) != length:
                return bad
            if kind == b"IHDR":
                header = struct.unpack(">IIBBBBB", body)
            elif kind == b"PLTE":
                palette = body
            elif kind == b"IDAT":
                idat.append(body)
            elif kind == b"IEND":
                break
            pos += 12 + length
        if header is None or not idat:
            return bad
        width, height, depth, colour, _comp, _filt, interlace = header
        if depth not in DEPTHS.get(colour, ()) or interlace not in (0, 1) or width <= 0 or height <= 0:
            return bad
        image = _samples(zlib.decompress(b"".join(idat)), width, height, colour, depth, interlace == 1)
        if colour == PALETTE:
            colours = np.frombuffer(palette, np.uint8).reshape(-1, 3)
            if image.max() >= len(colours):
                return bad
            image = colours[image[:, :, 0]]
        else:
            if colour in (GREY_ALPHA, RGB_ALPHA):
                image = image[:, :, :-1]
            if depth != 8:
                top = (1 << depth) - 1
                image = (image.astype(np.uint32) * 255 + top // 2) // top
        return width, height, image.shape[2], image.astype(np.uint8).tobytes()
    except (zlib.error, ValueError, struct.error):
        return bad


@F.pandas_udf(DECODED_SCHEMA)
def _decode(contents: pd.Series) -> pd.DataFrame:
    rows = [decode_png(c) for c in contents]
    return pd.DataFrame(rows, columns=["width", "height", "channels", "data"])


def decode_image(content: str | Column) -> Column:
    """Column ``struct<width, height, channels, data>`` decoded from PNG bytes."""
    ship_package()
    return _decode(F.col(content) if isinstance(content, str) else content)


def grey_resized(width: int, height: int, channels: int, data: bytes, out_w: int, out_h: int) -> np.ndarray:
    """Nearest-pixel-centre resize to ``out_w x out_h`` and conversion to grey.

    Target pixel (x, y) takes source pixel (floor((x + 0.5) W / out_w),
    floor((y + 0.5) H / out_h)).  Colour becomes round(0.299 R + 0.587 G +
    0.114 B) with halves rounded up, computed in integers so it is exact.
    """
    img = np.frombuffer(data, dtype=np.uint8).reshape(height, width, channels)
    xs = ((2 * np.arange(out_w) + 1) * width) // (2 * out_w)
    ys = ((2 * np.arange(out_h) + 1) * height) // (2 * out_h)
    sub = img[ys][:, xs].astype(np.int64)
    if channels == 1:
        grey = sub[:, :, 0]
    else:
        grey = (299 * sub[:, :, 0] + 587 * sub[:, :, 1] + 114 * sub[:, :, 2] + 500) // 1000
    return grey.reshape(-1).astype(np.float64)


def grey_vector(width: Column, height: Column, channels: Column, data: Column, out_w: int = 50, out_h: int = 50) -> Column:
    """Column ``array<double>`` of ``out_w * out_h`` grey values, row by row."""
    ship_package()

    @F.pandas_udf("array<double>")
    def _grey(w: pd.Series, h: pd.Series, c: pd.Series, d: pd.Series) -> pd.Series:
        return pd.Series(
            [grey_resized(int(a), int(b), int(k), bytes(x), out_w, out_h) for a, b, k, x in zip(w, h, c, d)]
        )

    return _grey(width, height, channels, data)


#: Images whose pixels a task holds at once, however many files it reads together.
AT_ONCE = 64


def decoded_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Path, width, height, channels and data of every (path, content), ``AT_ONCE`` images at a time."""
    kinds = (pa.int32(), pa.int32(), pa.int32(), pa.binary())
    for whole in batches:
        for low in range(0, whole.num_rows, AT_ONCE):
            batch = whole.slice(low, AT_ONCE)
            columns = zip(*(decode_png(content) for content in batch.column("content").to_pylist()), strict=True)
            arrays = [pa.array(values, kind) for values, kind in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("path"), *arrays], ["path", "width", "height", "channels", "data"])


def grey_batches(batches: Iterator[pa.RecordBatch], out_w: int, out_h: int) -> Iterator[pa.RecordBatch]:
    """Path and grey values of every decodable (path, content), ``AT_ONCE`` images at a time."""
    for whole in batches:
        for low in range(0, whole.num_rows, AT_ONCE):
            batch, paths, vectors = whole.slice(low, AT_ONCE), [], []
            for path, content in zip(*(batch.column(c).to_pylist() for c in ("path", "content")), strict=True):
                width, height, channels, data = decode_png(content)
                if width > 0:
                    paths.append(path)
                    vectors.append(grey_resized(width, height, channels, data, out_w, out_h))
            yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(vectors, pa.list_(pa.float64()))], ["path", "pixels"])


def decoded_images(files: DataFrame) -> DataFrame:
    """``(path, width, height, channels, data)`` of ``files`` (path, content); -1 sizes and null data when undecodable."""
    ship_package(files.sparkSession)
    return files.select("path", "content").mapInArrow(decoded_batches, "path string, width int, height int, channels int, data binary")


def grey_images(files: DataFrame, out_w: int, out_h: int) -> DataFrame:
    """``(path, pixels)``: the decodable images of ``files`` (path, content) as ``out_w * out_h`` grey values, row by row."""
    ship_package(files.sparkSession)
    return files.select("path", "content").mapInArrow(lambda batches: grey_batches(batches, out_w, out_h), "path string, pixels array<double>")
