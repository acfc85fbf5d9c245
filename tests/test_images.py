import struct

import numpy as np
import pytest

from quarry.operators import images as I
from quarry.plans.images import ingest_images


def bitmap(pixels: np.ndarray) -> bytes:
    """An uncompressed 24-bit BMP file of rows of blue, green and red, written from the bottom up."""
    height, width, _ = pixels.shape
    line = lambda row: row.astype(np.uint8).tobytes() + b"\0" * (-3 * width % 4)
    data = b"".join(line(row) for row in pixels[::-1])
    return struct.pack("<2sIHHIIiiHHIIiiII", b"BM", 54 + len(data), 0, 0, 54, 40, width, height, 1, 24, 0, len(data), 2835, 2835, 0, 0) + data


def by_hand(pixels: np.ndarray) -> list[float]:
    """Each new pixel as a weighted mean of all old ones."""
    brightness = 0.114 * pixels[:, :, 0] + 0.587 * pixels[:, :, 1] + 0.299 * pixels[:, :, 2]
    kernel = lambda d: np.sinc(d) * np.sinc(d / 3) if abs(d) < 3 else 0.0
    height, width = brightness.shape
    rows, cols = height // 2, width // 2
    out = []
    for r in range(rows):
        for c in range(cols):
            weights = np.array([[kernel((i + 0.5) * rows / height - r - 0.5) * kernel((j + 0.5) * cols / width - c - 0.5)
                                 for j in range(width)] for i in range(height)])
            out.append((weights * brightness).sum() / weights.sum())
    low, high = min(out), max(out)
    return [255 * (v - low) / (high - low) for v in out]


def test_images_keep_their_label_and_all_pixels(spark, tmp_path):
    rng = np.random.default_rng(6)
    want = {}
    for i, (label, shape) in enumerate([("red apple", (8, 8, 3)), ("red apple", (9, 6, 3)), ("01", (8, 8, 3)), ("a+b%20=c", (16, 4, 3)), ("1", (8, 8, 3))]):
        pixels = rng.integers(0, 256, shape)
        (tmp_path / "in" / label).mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / label / f"{i}.bmp").write_bytes(bitmap(pixels))
        want[i] = (label.replace(" ", "_"), by_hand(pixels))
    (tmp_path / "in" / "1" / "77.bmp").write_bytes(b"no image")
    (tmp_path / "in" / "1" / "9.bmp").write_bytes(bitmap(np.full((8, 8, 3), 77)))
    want[9] = ("1", [0.0] * 16)
    found = {r.vec_id: (r.label, r.pixels) for r in ingest_images(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()}
    assert found.keys() == want.keys()
    for key, (label, pixels) in want.items():
        assert found[key][0] == label
        assert found[key][1] == pytest.approx(pixels, abs=1e-9)


def test_folder_without_images(spark, tmp_path):
    (tmp_path / "in").mkdir()
    assert ingest_images(spark, str(tmp_path / "in"), str(tmp_path / "out")).count() == 0


def test_weights_add_up():
    assert np.allclose(I.lanczos_weights(9, 4).sum(axis=1), 1)
    assert I.halved(np.full((1, 1), 5.0)).tolist() == [[5.0]]
