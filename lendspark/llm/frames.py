"""Small helpers that the text operators share."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import compress, repeat
from operator import is_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendspark.sources.scratch import new_location


def staged(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write df as Parquet in the shared scratch folder and read it back.

    Later steps then start from stored rows: nothing before is computed again when an executor
    is lost or a result is read twice.
    """
    spark = df.sparkSession
    path = new_location(spark, name)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def join_hot(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Join where one key may hold a large share of the left rows.

    Adaptive execution splits an oversized partition only if both sides come straight from a
    shuffle. An aggregated side would keep its own partitioning; the extra hash column makes
    Spark shuffle it again, which is cheap because it has one row per key.
    """
    digest = F.xxhash64(*on).alias("_digest")
    out = left.select("*", digest).join(right.select("*", digest), ["_digest", *on], how)
    return out.drop("_digest")


def running_total(df: DataFrame, order: str, value: str, name: str, block: int = 4096) -> DataFrame:
    """Add the sum of ``value`` over all rows before this one by ``order`` (whole numbers, unique).

    Sums run inside blocks of ``order`` and then over the few block totals, so that no task
    sorts every row.
    """
    blocks = df.withColumn("_block", F.floor(F.col(order) / block))
    totals = blocks.groupBy("_block").agg(F.sum(value).alias("_sum"))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("_block", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_base"))
    inside = Window.partitionBy("_block").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (blocks.join(totals, "_block")
            .withColumn(name, F.col("_base") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .drop("_block", "_base"))


def worker_memory(name: str, build: Callable[[], object]) -> object:
    """An object that a Python worker builds once and keeps until it needs another one.

    Only one is held, so a worker that lives through many operators doesn't gather all their memories.
    """
    memory = sys.__dict__.setdefault("_lendspark_worker_memory", {})
    if name not in memory:
        memory.clear()
        memory[name] = build()
    return memory[name]


def lean(run: Callable[[Iterator], Iterator], rows: int = 1000) -> Callable[[Iterator], Iterator]:
    """``run`` over batches of at most ``rows`` rows, in a Python worker that first drops its memory.

    Workers outlive an operator. One that needs no memory would else run beside what the operator
    before it left there, and hold thousands of texts in several forms at once.
    """
    def run_lean(batches):
        sys.__dict__.get("_lendspark_worker_memory", {}).clear()
        yield from run(batch.slice(at, rows) for batch in batches for at in range(0, batch.num_rows, rows))

    return run_lean


class Remembered(dict):
    """Results of a function of many arguments at once, kept for those seen lately.

    About ``limit`` results are held, in two halves: when the newer half is full it becomes the
    older one, and what is still asked for moves back. That bounds memory and changes no result.
    """

    def __init__(self, compute: Callable[[list], Sequence], limit: int = 400_000):
        super().__init__()
        self.compute, self.limit, self.older = compute, limit, {}

    def of(self, keys: list) -> list:
        """The result for each key; those that are missing are computed in one call."""
        found = list(map(self.get, keys))
        missing = list(compress(range(len(keys)), map(is_, found, repeat(None))))
        if missing:
            if len(self) > self.limit // 2:
                self.older = dict(self)
                self.clear()
            asked = [keys[i] for i in missing]
            older = list(map(self.older.get, asked))
            self.update((k, value) for k, value in zip(asked, older) if value is not None)
            new = list(set(compress(asked, map(is_, older, repeat(None)))))
            self.update(zip(new, self.compute(new)))
            for i, key in zip(missing, asked):
                found[i] = self[key]
        return found


def joined_parts(parts: pa.Array, codes: pa.Array, borders: np.ndarray) -> list[bytes]:
    """For each stretch of ``codes`` between two ``borders``, the parts (large binary) with those numbers, joined."""
    chosen = parts.take(codes)
    _, places, data = chosen.buffers()
    at = np.frombuffer(places, np.int64, len(chosen) + 1)[borders].tolist()
    data = memoryview(data or b"")
    return [bytes(data[a:b]) for a, b in zip(at, at[1:])]


def blocks_of(texts: list[str | None], size: int = 2_000_000):
    """Split a list of texts into runs of about ``size`` characters, to bound memory."""
    run, held = [], 0
    for t in texts:
        run.append(t or "")
        held += len(run[-1])
        if held > size:
            yield run
            run, held = [], 0
    if run:
        yield run
