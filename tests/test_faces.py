import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest

from conftest import data_dir
from quarry.plans import faces
from quarry.sources import images
from quarry.sources.images import decode_png, grey_resized


def _paeth(a, b, c):
    p = a + b - c
    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
    return a if pa <= pb and pa <= pc else (b if pb <= pc else c)


def encode_png(pixels: np.ndarray, filters) -> bytes:
    """A made-up PNG writer for the tests: grey (h, w) or RGB (h, w, 3), each row
    filtered with the given filter type."""
    h, w = pixels.shape[:2]
    ch = 1 if pixels.ndim == 2 else 3
    rows = pixels.reshape(h, w * ch).astype(int)
    raw = bytearray()
    for y in range(h):
        f = filters[y % len(filters)]
        raw.append(f)
        prior = rows[y - 1] if y else np.zeros(w * ch, dtype=int)
        for i in range(w * ch):
            x, a = rows[y][i], rows[y][i - ch] if i >= ch else 0
            b, c = prior[i], prior[i - ch] if i >= ch else 0
            pred = [0, a, b, (a + b) // 2, _paeth(a, b, c)][f]
            raw.append((x - pred) & 0xFF)

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))

    colour = 0 if ch == 1 else 2
    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, colour, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(bytes(raw))) + chunk(b"IEND", b""))


def test_decode_round_trip_all_filters():
    rng = np.random.default_rng(3)
    for shape in [(5, 7), (6, 4, 3), (1, 1), (3, 9, 3)]:
        img = rng.integers(0, 256, size=shape, dtype=np.uint8)
        for filters in ([0], [1], [2], [3], [4], [0, 1, 2, 3, 4]):
            w, h, c, data = decode_png(encode_png(img, filters))
            assert (w, h, c) == (shape[1], shape[0], 1 if len(shape) == 2 else 3)
            assert np.array_equal(np.frombuffer(data, np.uint8).reshape(img.shape), img)


def plain_png(samples: np.ndarray, colour: int, depth: int, interlaced: bool, palette: bytes = b"") -> bytes:
    """A made-up PNG of unfiltered samples (h, w, samples per pixel), each written bit by bit."""
    # Which pass holds a pixel, by row and column.
    passes = ["16462646", "77777777", "56565656", "77777777", "36463646", "77777777", "56565656", "77777777"]
    h, w, _ = samples.shape
    raw = b""
    for number in "1234567" if interlaced else "0":
        for y in range(h):
            line = [samples[y, x] for x in range(w) if not interlaced or passes[y % 8][x % 8] == number]
            if line:
                bits = "".join(f"{int(v):0{depth}b}" for pixel in line for v in pixel)
                bits += "0" * (-len(bits) % 8)
                raw += b"\0" + int(bits, 2).to_bytes(len(bits) // 8, "big")
    chunks = [(b"IHDR", struct.pack(">IIBBBBB", w, h, depth, colour, 0, 0, interlaced)), (b"PLTE", palette), (b"IDAT", zlib.compress(raw)), (b"IEND", b"")]
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body)) for kind, body in chunks if body or kind == b"IEND"
    )


@pytest.mark.parametrize("interlaced", [False, True])
@pytest.mark.parametrize(
    "colour, depth", [(0, 1), (0, 2), (0, 4), (0, 8), (0, 16), (2, 8), (2, 16), (3, 1), (3, 2), (3, 4), (3, 8), (4, 8), (4, 16), (6, 8), (6, 16)]
)
def test_decode_every_kind(colour, depth, interlaced):
    rng = np.random.default_rng(colour * 100 + depth)
    for h, w in [(1, 1), (3, 2), (9, 13), (16, 8)]:
        samples = rng.integers(0, 2**depth, (h, w, {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}[colour]))
        palette = rng.integers(0, 256, (2**depth, 3)).astype(np.uint8) if colour == 3 else np.zeros((0, 3), np.uint8)
        if colour == 3:
            expected = palette[samples[:, :, 0]]
        else:
            expected = np.floor(samples[:, :, : 1 if colour in (0, 4) else 3] * 255 / (2**depth - 1) + 0.5).astype(np.uint8)
        width, height, channels, data = decode_png(plain_png(samples, colour, depth, interlaced, palette.tobytes()))
        assert (height, width, channels) == expected.shape and data == expected.tobytes()
    if colour == 3:
        assert decode_png(plain_png(samples | 1, colour, depth, interlaced, b"abc"))[0] == -1  # colours beyond the palette


def test_undecodable_inputs():
    good = encode_png(np.zeros((2, 2), dtype=np.uint8), [0])
    for bad in [b"", b"junk", good[:30], good[:8] + b"\x00" * 40]:
        assert decode_png(bad) == (-1, -1, -1, None)


def test_resize_fixture():
    img = np.arange(16, dtype=np.uint8).reshape(4, 4)
    assert grey_resized(4, 4, 1, img.tobytes(), 2, 2).tolist() == [5, 7, 13, 15]
    rgb = np.array([[[10, 20, 30], [255, 0, 0]]], dtype=np.uint8)
    got = grey_resized(2, 1, 3, rgb.tobytes(), 2, 1).tolist()
    assert got == [round(0.299 * 10 + 0.587 * 20 + 0.114 * 30), 76.0]


def test_center_and_axes_fixture(spark):
    df = spark.createDataFrame([([1.0, 2.0],), ([2.0, 4.0],), ([3.0, 6.0],)], "v array<double>")
    got = [r.centred for r in faces.center_vectors(df, "v").collect()]
    assert got == [[-1.0, -2.0], [0.0, 0.0], [1.0, 2.0]]
    axes = {(r.component, r.feature): r.loading for r in faces.principal_components(spark, faces.center_vectors(df, "v"), "centred", 1).collect()}
    assert axes[(0, 0)] == pytest.approx(0.447214, abs=1e-6)
    assert axes[(0, 1)] == pytest.approx(0.894427, abs=1e-6)


def test_face_jobs_on_tables(spark):
    d = data_dir("sf0.01")
    decoded = faces.decode_face_files(spark, d).collect()
    files = spark.read.parquet(f"{d}/face_files.parquet").count()
    assert len(decoded) == files
    for r in decoded:
        if r.width > 0:
            assert len(r.data) == r.width * r.height * r.channels and r.channels in (1, 3)
        else:
            assert r.data is None and r.height == -1 and r.channels == -1
    vecs = faces.face_pixel_vectors(spark, d).collect()
    assert len(vecs) == sum(r.width > 0 for r in decoded)
    assert all(len(r.pixels) == 2500 and 0 <= min(r.pixels) and max(r.pixels) <= 255 for r in vecs)
    centred = np.array([r.centred for r in faces.center_face_vectors(spark, d).collect()])
    assert np.abs(centred.sum(axis=0)).max() < 1e-6
    axes = faces.reduce_face_images(spark, d).collect()
    assert len(axes) == 25000
    m = np.zeros((2500, 10))
    for r in axes:
        m[r.feature, r.component] = r.loading
    assert np.allclose(m.T @ m, np.eye(10), atol=1e-8)
    cov = np.cov(centred, rowvar=False)
    vals, vecs_np = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    for c in range(10):
        gap = min(abs(vals[order[c]] - vals[order[j]]) for j in (c - 1, c + 1) if 0 <= j < len(vals))
        if gap > 1e-6 * vals[order[0]]:
            assert abs(abs(vecs_np[:, order[c]] @ m[:, c]) - 1) < 1e-6
        lead = m[np.argmax(np.abs(m[:, c])), c]
        assert lead > 0


def test_face_projection_matches_numpy(spark):
    d = data_dir("sf0.01")
    centred = {r.path: np.array(r.centred) for r in faces.center_face_vectors(spark, d).collect()}
    axes = np.zeros((2500, 10))
    for r in faces.reduce_face_images(spark, d).collect():
        axes[r.feature, r.component] = r.loading
    got = {r.path: np.array(r.coords) for r in faces.face_projection(spark, d).collect()}
    assert got.keys() == centred.keys()
    for p, x in centred.items():
        assert np.allclose(got[p], x @ axes, atol=1e-6)


def test_one_covariance_state_is_left_for_many_partitions(spark):
    x = np.random.default_rng(5).normal(100, 3, size=(1500, 4))
    df = spark.createDataFrame([(row.tolist(),) for row in x], "v array<double>").repartition(500)
    assert np.allclose(faces.covariance_matrix(df, "v"), np.cov(x.T))
    states = spark.sparkContext.parallelize([(1, 1, 1)] * 500, 500)
    merged = faces.merged_on_executors(states)
    assert merged.getNumPartitions() == 1 and merged.collect() == [(500, 500, 500)]


def test_most_similar_other_face(spark):
    d = data_dir("sf0.01")
    projected = faces.face_projection(spark, d).collect()
    coords = np.array([r.coords for r in projected])
    distances = np.linalg.norm(coords[:, None] - coords[None], axis=2)
    np.fill_diagonal(distances, np.inf)
    got = {r.path: r for r in faces.recognise_faces(spark, d).collect()}
    assert len(got) == len(projected)
    for face, row in zip(projected, distances, strict=True):
        found = got[face.path]
        assert found.nearest_path == projected[row.argmin()].path and abs(found.distance - row.min()) < 1e-6
        assert [found.subject, found.predicted_subject] == [p.split("/")[-2] for p in (face.path, found.nearest_path)]


def test_pixels_leave_a_task_in_small_batches():
    # Made-up images, and one file that is none.
    content = encode_png(np.arange(12, dtype=np.uint8).reshape(3, 4), [0])
    files = [content if i != 5 else b"no image" for i in range(150)]
    batch = pa.RecordBatch.from_pydict({"path": [f"a/{i}.png" for i in range(150)], "content": files})
    grey, decoded = list(images.grey_batches(iter([batch]), 4, 3)), list(images.decoded_batches(iter([batch])))
    assert [sum(b.num_rows for b in x) for x in (grey, decoded)] == [149, 150]
    assert max(b.num_rows for b in grey + decoded) <= images.AT_ONCE
    assert grey[0].column("pixels")[0].as_py() == list(range(12))
    assert decoded[0].column("width")[5].as_py() == -1 and decoded[0].column("data")[5].as_py() is None
