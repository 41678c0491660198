"""Exact de-duplication of documents by chunk recipes.

A text is cut into chunks where its own bytes say so, and described by the ordered list of its
chunks' identifiers, its recipe. Equal texts have equal recipes. An identifier is a 64-bit hash
of the chunk; all chunk contents are compared once, after equal ones are combined on the map
side, and should one hash ever stand for two contents, they get different identifiers. From
then on only recipes move, a few bytes for every two thousand of text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendspark.llm.frames import join_hot, lean, staged
from lendspark.sources.inputs import read_table

SHORTEST, USUAL_BITS, LONGEST = 256, 11, 65536


def cut_chunks(data: bytes) -> list[bytes]:
    """Cut bytes where a hash of the last four of them ends in ``USUAL_BITS`` zeros.

    Chunks have SHORTEST to LONGEST bytes, but the last may be shorter. An empty text has no chunk.
    """
    if len(data) <= SHORTEST:
        return [data] if data else []
    b = np.frombuffer(data, np.uint8).astype(np.uint32)
    word = b[:-3] | b[1:-2] << 8 | b[2:-1] << 16 | b[3:] << 24
    ends = np.flatnonzero(word * np.uint32(2654435761) >> np.uint32(32 - USUAL_BITS) == 0) + 4
    chunks, start = [], 0
    for end in [*ends.tolist(), len(data)]:
        while end - start > LONGEST:
            chunks.append(data[start:start + LONGEST])
            start += LONGEST
        if end - start >= SHORTEST or end == len(data) > start:
            chunks.append(data[start:end])
            start = end
    return chunks


def _normalised(texts: pa.Array) -> Iterator[bytes]:
    """UTF-8 bytes with A-Z lower-cased; a missing text is empty."""
    return ((t or "").encode().lower() for t in texts.to_pylist())


def exact_copies(docs: DataFrame, hash_bits: int = 64) -> DataFrame:
    """Group documents whose texts are equal but for the case of A-Z; the largest doc_id stays.

    Returns doc_id, keep_id, group_size, kept and text_sha256 for every row of ``docs``, which
    needs doc_id and text; other columns are ignored. A missing text counts as empty. Rows
    that share text and doc_id are one document: they are kept together. Rows without doc_id
    stay only in groups that have no doc_id at all. ``hash_bits`` shortens the chunk hash, which
    changes no result.
    """
    mask = (1 << hash_bits) - 1

    def describe(batches):
        for batch in batches:
            recipes, digests = [], []
            for data in _normalised(batch["text"]):
                ids = [xxhash.xxh64_intdigest(c) & mask for c in cut_chunks(data)]
                recipes.append(np.array(ids, ">u8").tobytes())
                digests.append(hashlib.sha256(data).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(recipes, pa.binary()), pa.array(digests, pa.string())],
                ["doc_id", "recipe", "text_sha256"])

    def contents(batches):
        for batch in batches:
            found = {c for data in _normalised(batch["text"]) for c in cut_chunks(data)}
            ids = np.array([xxhash.xxh64_intdigest(c) & mask for c in found], np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(ids.view(np.int64)), pa.array(list(found), pa.binary())],
                                             ["chunk_id", "chunk"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    recipes = staged(texts.mapInArrow(lean(describe), "doc_id long, recipe binary, text_sha256 string"), "recipes")
    chunks = texts.select("text").mapInArrow(contents, "chunk_id long, chunk binary").distinct()
    clashes = staged(chunks.groupBy("chunk_id").count().where("count > 1").select("chunk_id"), "chunk-clashes")
    if not clashes.isEmpty():
        recipes = _tell_apart(texts, recipes, chunks, clashes, mask)
    groups = recipes.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return join_hot(recipes, groups, ["recipe"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def _tell_apart(texts: DataFrame, recipes: DataFrame, chunks: DataFrame, clashes: DataFrame, mask: int) -> DataFrame:
    """Number the contents that share a hash, and add the numbers to the recipes that use them."""
    order = Window.partitionBy("chunk_id").orderBy("chunk")
    numbered = chunks.join(clashes, "chunk_id").withColumn("number", F.row_number().over(order))

    def places(batches):
        for batch in batches:
            rows = [(hashlib.sha256(data).hexdigest(), at, xxhash.xxh64_intdigest(c) & mask, c)
                    for data in set(_normalised(batch["text"])) for at, c in enumerate(cut_chunks(data))]
            sha, at, ids, found = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(sha, pa.string()), pa.array(at, pa.int64()),
                 pa.array(np.array(ids, np.uint64).view(np.int64)), pa.array(found, pa.binary())],
                ["text_sha256", "at", "chunk_id", "chunk"])

    used = texts.select("text").mapInArrow(places, "text_sha256 string, at long, chunk_id long, chunk binary")
    numbers = (used.distinct().join(numbered, ["chunk_id", "chunk"]).groupBy("text_sha256")
               .agg(F.sort_array(F.collect_list(F.struct("at", "number"))).cast("string").alias("numbers")))
    exact = F.concat("recipe", F.coalesce("numbers", F.lit("")).cast("binary"))
    return staged(join_hot(recipes, numbers, ["text_sha256"], "left").select(
        "doc_id", exact.alias("recipe"), "text_sha256"), "exact-recipes")


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are exact copies, and which of each group stays."""
    return exact_copies(read_table(spark, data_dir, "documents"))
