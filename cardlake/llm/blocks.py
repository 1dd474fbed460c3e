"""Searching a table of vectors block by block.

Every vector lies in one block of bounded size.  A task reads a block, builds
an index of it, and then answers the queries that follow it, a batch at a
time.  Only queries are copied, once for each block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Vectors of a block: at most the first number; fewer, down to the second, if there are cores to spare.
LARGEST, SMALLEST = 1 << 18, 1 << 13

Answer = Callable[[pa.Table], pa.RecordBatch]


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Lists of one length as rows."""
    rows = column.combine_chunks()
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def search_blocks(index: DataFrame, queries: DataFrame, build: Callable[[pa.Table], Answer], schema: str) -> DataFrame:
    """Answers to all ``queries`` from every block of ``index``.

    Both tables have columns ``vec_id`` and ``vector``.  ``build`` gets a block
    and returns the function that answers a batch of queries.  Vectors are only
    searched for among those of their own length.
    """
    n_rows = index.count()
    cores = index.sparkSession.sparkContext.defaultParallelism
    n = max(1, -(-n_rows // LARGEST), min(cores, -(-n_rows // SMALLEST)))
    length, place = F.size("vector").alias("length"), F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias("block")
    every = F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("block")
    rows = index.select("*", length, place, F.lit(0).alias("asks")).unionByName(
        queries.select("*", length, every, F.lit(1).alias("asks")), allowMissingColumns=True
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        this, held, answer = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in ("length", "block", "asks")], axis=1)
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
            for start, end in zip(cuts, cuts[1:]):
                if end == start:
                    continue
                *block, asks = keys[start].tolist()
                if block != this:
                    this, held, answer = block, [], None
                if not asks:
                    held.append(batch.slice(start, end - start))
                elif held or answer:
                    answer = answer or build(pa.Table.from_batches(held))
                    held = []
                    yield answer(pa.Table.from_batches([batch.slice(start, end - start)]))

    # Sorted so that a block's vectors, in order of their ids, come before its queries.
    return rows.repartition(4 * n, "length", "block").sortWithinPartitions("length", "block", "asks", "vec_id").mapInArrow(search, schema)
