"""What the operators on embeddings share: which vectors count, and their numbers as matrices inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_usable(vector: str) -> Column:
    """True for a vector that is not null and holds finite numbers only."""
    finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return F.coalesce(F.col(vector).isNotNull() & finite, F.lit(False))


def matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """One row of `width` doubles for each vector; a shorter vector counts as if zeros followed."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    numbers = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if (lengths == width).all():
        return numbers.reshape(-1, width)
    padded = np.zeros((len(lengths), width))
    starts = np.cumsum(lengths) - lengths
    padded[np.repeat(np.arange(len(lengths)), lengths), np.arange(len(numbers)) - np.repeat(starts, lengths)] = numbers
    return padded


def scaled(numbers: np.ndarray, scale: int, reach: int) -> np.ndarray:
    """floor(scale * x) as 64-bit integers, held within +-reach so that sums of squares stay exact."""
    return np.clip(np.floor(scale * numbers), -reach, reach).astype(np.int64)


def lists(rows: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as an Arrow column of lists."""
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], pa.array(rows.ravel()))


def stored(rows: DataFrame, folder: str) -> DataFrame:
    """`rows` written as Parquet and read back: later steps start from the files, whatever executors are lost."""
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
