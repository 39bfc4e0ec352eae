"""Vectors packed into blocks, for algorithms that pass over them many times.

A block holds the numbers of up to BLOCK_VECTORS vectors as one binary value,
so a pass hands whole NumPy matrices to the tasks and unpacks no rows. Only
sums of fixed size come back from a pass, one set per task.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Vectors per block; small enough that intermediate matrices stay in the processor's cache.
BLOCK_VECTORS = 2048


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column as a matrix with one row per vector; nulls within vectors become NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = pa.concat_arrays(vectors.chunks)
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(float, copy=False).reshape(len(vectors), -1)


def vector_blocks(df: DataFrame, vec_col: str) -> DataFrame:
    """The vectors of ``vec_col`` in blocks (columns block, dim)."""
    def pack(batches):
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch.column(0))
                blocks = [x[s:s + BLOCK_VECTORS].tobytes() for s in range(0, len(x), BLOCK_VECTORS)]
                yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.binary()), pa.array([x.shape[1]] * len(blocks), pa.int32())],
                                                 names=["block", "dim"])

    return df.select(vec_col).mapInArrow(pack, "block binary, dim int")


def block_sums(blocks: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part(vectors)``, an array of fixed size, over all blocks; empty without blocks."""
    def run(batches):
        total = None
        for batch in batches:
            for block, dim in zip(batch.column(0), batch.column(1)):
                found = part(np.frombuffer(block.as_buffer()).reshape(-1, dim.as_py()))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["sums"])

    parts = [np.frombuffer(row["sums"]) for row in blocks.mapInArrow(run, "sums binary").collect()]
    # Correctly rounded, hence the same in whatever order the tasks' sums arrive.
    return np.array([math.fsum(values) for values in zip(*parts)])
