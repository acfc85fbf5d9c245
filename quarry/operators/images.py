"""Image files as short grey vectors: one channel, both sides halved, values stretched to 0-255."""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

#: Weights of blue, green and red in the brightness of a colour.
BLUE_GREEN_RED = np.array([0.114, 0.587, 0.299])
#: Grey levels that differ less than this come from rounding.
FLAT = 1e-9


def grey(data: bytes, height: int, width: int, channels: int) -> np.ndarray:
    """Brightness of each pixel of an uncompressed image with blue, green, red and maybe opacity, or with one channel."""
    pixels = np.frombuffer(data, np.uint8).reshape(height, width, channels).astype(float)
    return pixels[:, :, 0] if channels == 1 else pixels[:, :, :3] @ BLUE_GREEN_RED


@functools.lru_cache(maxsize=256)
def lanczos_weights(old: int, new: int) -> np.ndarray:
    """Share of each old pixel of a line in each new one: a windowed sinc of their distance, three new pixels wide."""
    distance = np.abs((np.arange(old) + 0.5) * new / old - (np.arange(new)[:, None] + 0.5))
    weights = np.where(distance < 3, np.sinc(distance) * np.sinc(distance / 3), 0.0)
    return weights / weights.sum(axis=1, keepdims=True)


def halved(image: np.ndarray) -> np.ndarray:
    height, width = image.shape
    return lanczos_weights(height, max(1, height // 2)) @ image @ lanczos_weights(width, max(1, width // 2)).T


def stretched(image: np.ndarray) -> np.ndarray:
    """Values spread linearly over 0-255; an image of one level becomes zeros."""
    low, high = image.min(), image.max()
    return (image - low) * (255 / (high - low)) if high - low > FLAT else np.zeros_like(image)


@F.pandas_udf(ArrayType(DoubleType()))
def _vector(data: pd.Series, height: pd.Series, width: pd.Series, channels: pd.Series) -> pd.Series:
    return pd.Series([stretched(halved(grey(*image))).ravel() for image in zip(data, height, width, channels)], dtype=object)


def image_vector(image: Column) -> Column:
    """Pixels of a halved and stretched grey image, row by row, from a column of Spark's image type."""
    return _vector(*[image.getField(name) for name in ("data", "height", "width", "nChannels")])
