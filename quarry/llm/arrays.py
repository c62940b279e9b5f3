"""Tables of vectors as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finite(vectors: DataFrame) -> DataFrame:
    """``(vec_id, embedding)`` of the rows whose vector is neither NULL nor empty and holds only finite numbers."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.select("vec_id", "embedding").where((F.size("embedding") > 0) & ~bad)


def matrix(vectors: pa.ListArray) -> np.ndarray:
    """Vectors of one length, without NULLs, as the rows of a matrix of doubles."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1).astype(float)
