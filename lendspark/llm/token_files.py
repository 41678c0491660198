"""Token ids of a corpus in compact files, in the order of doc_id.

Documents are tokenised once and stored. Their ids are counted over the whole corpus, which gives
one canonical Huffman code with words of limited length. The documents are then sorted over the
files, and each file's ids are written in blocks of whole documents. A block can be read on its
own: it holds the code words, the bit offsets of its checkpoints, and its documents' ids and
lengths. The code's word lengths lie in a table beside the blocks and are all a reader needs.
Files are Parquet, so Spark commits them whole and any executor's work can be repeated.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.llm.byte_words import ByteWordEncoder
from lendspark.llm.frames import blocks_of, running_total, staged, worker_memory
from lendspark.llm.huffman import Code, code_lengths
from lendspark.sources.inputs import read_table
from lendspark.sources.scratch import new_location

BLOCK = ("file int, first_token long, tokens long, doc_ids array<long>, doc_tokens array<long>, "
         "checkpoints binary, data binary")
MAX_BITS = 18


def tokenised(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """(doc_id, tokens, ids) of every row; ids are little-endian numbers, ``end_id`` last."""
    def run(batches):
        encode = worker_memory(f"byte words {tokenizer}", lambda: ByteWordEncoder(tokenizer))
        for batch in batches:
            ids = [i for texts in blocks_of(batch["text"].to_pylist(), 8_000_000) for i in encode.all(texts, end_id)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(i) for i in ids], pa.int64()), pa.array([i.tobytes() for i in ids], pa.binary())],
                ["doc_id", "tokens", "ids"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, tokens long, ids binary")


def id_counts(tokens: DataFrame, kind: np.dtype, size: int) -> np.ndarray:
    """How often each id occurs in the whole corpus; ``size`` bounds what reaches the driver."""
    def count(batches):
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch["ids"].to_pylist()), kind), minlength=size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    counts = np.zeros(size, np.int64)
    for row in tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row.id] = row.n
    return counts


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = 0, file_tokens: int = 1 << 25,
                      block_tokens: int = 1 << 20) -> None:
    """Write the ids of every document, ``end_id`` after each, under ``path``; needs doc_id and text.

    Files follow ascending doc_id and hold about ``file_tokens`` ids each. A missing text is empty.
    Rows without doc_id come first; rows that share one are ordered by their ids. An empty table
    gives files without blocks.
    """
    encoder = ByteWordEncoder(tokenizer)
    kind, size = encoder.kind, encoder.size
    stored = tokenised(docs, tokenizer, end_id).withColumn("row", F.monotonically_increasing_id())
    stored = staged(stored, "tokens", "zstd")
    counts = id_counts(stored, kind, size)
    lengths = code_lengths(counts, MAX_BITS)
    used = np.flatnonzero(counts)
    spark = docs.sparkSession
    spark.createDataFrame([(int(i), int(lengths[i])) for i in used], "id int, bits int").coalesce(1).write.parquet(f"{path}/code")

    def pack(batches):
        code, file = Code(lengths, MAX_BITS), TaskContext.get().partitionId()
        waiting, held, first = [], 0, 0

        def block():
            ids = np.concatenate([np.frombuffer(i, kind) for _, i in waiting])
            data, marks = code.encode(ids)
            return pa.RecordBatch.from_pylist([{
                "file": file, "first_token": first, "tokens": len(ids), "doc_ids": [d for d, _ in waiting],
                "doc_tokens": [len(i) // kind.itemsize for _, i in waiting], "checkpoints": marks, "data": data}], SCHEMA)

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), batch["ids"]):
                waiting.append((doc_id, ids.as_py()))
                held += len(waiting[-1][1]) // kind.itemsize
                if held >= block_tokens:
                    yield block()
                    first, held, waiting = first + held, 0, []
        if waiting:
            yield block()

    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("ids"), F.col("row")]
    files = int(counts.sum()) // file_tokens + 1
    (stored.repartitionByRange(files, *order).sortWithinPartitions(*order).select("doc_id", "ids")
     .mapInArrow(pack, BLOCK).write.parquet(f"{path}/blocks", compression="none"))


SCHEMA = pa.schema([("file", pa.int32()), ("first_token", pa.int64()), ("tokens", pa.int64()),
                    ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())),
                    ("checkpoints", pa.binary()), ("data", pa.binary())])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files: doc_id, start (all ids before it), n_tokens and its ids.

    The ids are little-endian 32-bit numbers. Blocks are decoded independently of each other.
    """
    words = spark.read.schema("id int, bits int").parquet(f"{path}/code").collect()  # at most the vocabulary
    lengths = np.zeros(max((w.id for w in words), default=0) + 1, np.int64)
    for word in words:
        lengths[word.id] = word.bits
    only = words[0].id if words else 0

    def unpack(batches):
        code = Code(lengths, MAX_BITS, only)
        for batch in batches:
            for block in (b for i in range(len(batch)) for b in batch.slice(i, 1).to_pylist()):
                ids = code.decode(block["data"], block["checkpoints"], block["tokens"]).astype("<u4")
                ends = np.cumsum(block["doc_tokens"])
                starts = ends - block["doc_tokens"]
                n = len(ends)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block["file"]] * n, pa.int32()), pa.array(block["doc_ids"], pa.int64()),
                     pa.array(starts + block["first_token"]), pa.array(ends - starts),
                     pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())],
                    ["file", "doc_id", "start", "n_tokens", "ids"])

    blocks = spark.read.schema(BLOCK).parquet(f"{path}/blocks")
    sizes = blocks.groupBy("file").agg(F.sum("tokens").alias("_tokens"))
    before = running_total(sizes, "file", "_tokens", "_before").select("file", "_before")
    return (blocks.mapInArrow(unpack, "file int, doc_id long, start long, n_tokens long, ids binary")
            .join(F.broadcast(before), "file")  # one short row for each file of many millions of ids
            .select("doc_id", (F.col("start") + F.col("_before")).alias("start"), "n_tokens", "ids"))


def written_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents written as token files and read back: place, length and checksum of each one's ids."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = new_location(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), tokenizer, path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
