"""Helpers shared by the corpus operators; stored tables and connected components are general ones."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from keelson.operators.linking import connected_components
from keelson.sources.tables import stored

__all__ = ["connected_components", "stored", "text_key", "texts", "word_codes"]


def text_key(text: str) -> Column:
    """64-bit hash of a text column; tells apart rows that share an id."""
    return F.xxhash64(F.col(text))


def texts(column: pa.ChunkedArray | pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of a string column."""
    return column.cast(pa.binary()).to_pylist()


def word_codes(words: list[bytes]) -> np.ndarray:
    """64-bit code of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
