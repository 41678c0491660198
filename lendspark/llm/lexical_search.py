"""Ranked lexical search: the documents that score highest for each query, exactly.

A document's score for a query is the sum of whole numbers over the query's terms. Each is a weight,
which falls with the number of documents that hold the term, times a part that rises with the
term's occurrences and falls with the document's length. Only terms of some query count, so
documents are stored as vectors over those. Each task puts its documents into ball
trees and searches them best-first, and what it has found prunes its later trees.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendspark.llm.ball_tree import BallTree
from lendspark.llm.frames import staged
from lendspark.sources.inputs import read_table

# ASCII letters (in lower case) and digits belong to terms, as does every other character above 127.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
PART = 1 << 20
NO_ID = 1 << 63  # ranks rows without doc_id behind all others of the same score


def term_lists(text: str | None) -> Iterator[list[bytes]]:
    """A text's terms in order, in lists of bounded size."""
    data, at = (text or "").encode().translate(TERM_BYTES), 0
    while at < len(data):
        end = data.find(b" ", at + PART) if len(data) - at > PART else -1
        end = len(data) if end < 0 else end
        yield data[at:end].split()
        at = end


def _query_blocks(queries: DataFrame, block_terms: int) -> Iterator[dict]:
    """The terms of each item; as many items at a time as hold ``block_terms`` terms."""
    block, held = {}, 0
    for row in queries.select("item_id", "text").orderBy("item_id").toLocalIterator():
        if held >= block_terms and row.item_id not in block:
            yield block
            block, held = {}, 0
        terms = set().union(*term_lists(row.text))
        held += len(terms)
        block[row.item_id] = block.get(row.item_id, set()) | terms
    yield block


def _vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Each document's number of terms, and its terms in the vocabulary with their occurrences."""
    def run(batches):
        for batch in batches:
            lengths, sizes, terms, counts = [], [0], [], []
            for text in batch["text"].to_pylist():
                n, found = 0, Counter()
                for part in term_lists(text):
                    n += len(part)
                    found.update(map(vocabulary.get, part))
                found.pop(None, None)
                lengths.append(n)
                sizes.append(sizes[-1] + len(found))
                terms += found.keys()
                counts += found.values()
            ends = pa.array(sizes, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(lengths, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(terms, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(counts, pa.int64()))], ["doc_id", "n", "terms", "counts"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, n long, terms array<int>, counts array<long>")


def term_groups(df: np.ndarray, groups: int) -> np.ndarray:
    """A group for each term: one of its own for the most common ones, the others share the rest."""
    rank = np.empty(len(df), np.int64)
    rank[np.argsort(-df, kind="stable")] = np.arange(len(df))
    own = groups // 2
    return np.where(rank < own, rank, own + rank % (groups - own))


def _search(docs: DataFrame, items: dict, k: int, tree_docs: int, groups: int) -> DataFrame:
    names = sorted(set().union(*items.values()))
    vocabulary = {t: i for i, t in enumerate(names)}
    vectors = staged(_vectors(docs, vocabulary), "term-vectors")
    n_docs, n_terms = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    df = np.zeros(len(names), np.int64)
    for row in vectors.select(F.explode("terms").alias("t")).groupBy("t").count().collect():  # at most the vocabulary
        df[row.t] = row["count"]
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(d) + 1))) for d in df], np.int64)
    wanted = [np.array(sorted(vocabulary[t] for t in terms), np.int64) for terms in items.values()]
    group = term_groups(df, groups)

    def tree(batch: pa.RecordBatch) -> BallTree:
        terms, counts = batch["terms"].flatten().to_numpy(), batch["counts"].flatten().to_numpy()
        sizes = np.diff(batch["terms"].offsets.to_numpy())
        length = np.array([50 + 50 * n * n_docs // n_terms for n in batch["n"].to_pylist()], np.int64)
        values = 1_000_000_000 * counts // (1000 * counts + 20 * np.repeat(length, sizes))
        values *= weight[terms]
        ids = [NO_ID if d is None else d for d in batch["doc_id"].to_pylist()]
        return BallTree(ids, np.cumsum(sizes) - sizes, terms.astype(np.int64), values, group, groups)

    def search(batches):
        best = [[] for _ in wanted]
        for batch in batches:
            for at in range(0, batch.num_rows, tree_docs):
                part = tree(batch.slice(at, tree_docs))
                for heap, terms in zip(best, wanted):
                    if len(terms):
                        part.search(terms, k, heap)
        rows = [(i, None if d == -NO_ID else -d, s) for i, heap in enumerate(best) for s, d in heap]
        number, ids, scores = zip(*rows) if rows else ((), (), ())
        task = [TaskContext.get().partitionId()] * len(rows)
        yield pa.RecordBatch.from_arrays([pa.array(task, pa.int64()), pa.array(number, pa.int32()), pa.array(ids, pa.int64()),
                                          pa.array(scores, pa.int64())], ["task", "item", "doc_id", "score"])

    found = vectors.where(F.size("terms") > 0).mapInArrow(search, "task long, item int, doc_id long, score long")
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    for part in ([F.floor(F.col("task") / 100)], []):  # the best of every hundred tasks, then the best of all
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy("item", *part).orderBy(*order))).where(F.col("rank") <= k)
    item_ids = list(items)
    name = F.element_at(F.lit(item_ids), F.col("item") + 1) if any(i is not None for i in item_ids) else F.lit(None)
    return found.select(name.cast("long").alias("item_id"), "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 50, tree_docs: int = 4096, groups: int = 2048,
                   block_terms: int = 200_000) -> DataFrame:
    """The k highest-scoring documents of each item: item_id, rank from 1, doc_id and score.

    ``docs`` needs doc_id and text, ``queries`` item_id and text. Only scores above 0 count; equal
    ones rank by doc_id, rows without one last. Repeated rows rank one behind the other. Rows that
    share an item_id make up one item. Missing and empty texts have no terms and are never found,
    and such items find nothing. Any number of queries works: the documents are searched once
    for every ``block_terms`` terms of the queries.
    """
    blocks = [_search(docs, b, k, tree_docs, groups) for b in _query_blocks(queries, block_terms)]
    return reduce(DataFrame.unionByName, blocks)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that come closest to each benchmark item."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), k=50)
