"""Packing tokenised documents into fixed windows at a steady source mixture.

Documents are tokenised once, stored, and dealt into buckets by hash. Each bucket's tokens by source
fix where it starts in the whole token stream and what every source is owed there. The buckets then fill their windows side by side: the turn goes round the sources by what they
are owed, and what a window leaves owed passes to the next window and the next bucket. A bucket
ends in the middle of a window and the next one goes on there, so only the last window is padded.
"""

from __future__ import annotations

import os
from collections import defaultdict, deque

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendspark.llm.byte_words import is_plain, looked_up, packed, plain_ids
from lendspark.llm.frames import Remembered, blocks_of, running_total, staged, worker_memory
from lendspark.sources.inputs import read_table

UNSIGNED = np.dtype(np.uint32)
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class WordEncoder:
    """Token ids of texts, by a lower-casing tokenizer that drops white space, so it never joins two words."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.words = Remembered(self._tokenise, 600_000)
        self.marks = tuple(self._tokenise([b".", b","]))

    def _tokenise(self, words: list[bytes]) -> list[bytes]:
        texts = [w.decode() for w in words]
        rest = [t for t in texts if not is_plain(t)]
        ids = {t: e.ids for t, e in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False))} if rest else {}
        return [packed(ids[t] if t in ids else plain_ids(self.model, t.lower()), UNSIGNED) for t in texts]

    def __call__(self, text: str | None, end_id: int) -> np.ndarray:
        """The text's ids, ``end_id`` last."""
        return self.all([text], end_id)[0]

    def all(self, texts: list[str | None], end_id: int) -> list[np.ndarray]:
        """The ids of many texts; a word that recurs in them is looked up once."""
        cased = pa.array([t or "" for t in texts], pa.large_string())
        # special tokens are told apart by case, other words are not
        split = pc.ascii_split_whitespace(pc.if_else(pc.match_substring(cased, "<|"), cased, pc.ascii_lower(cased)))
        end = end_id.to_bytes(4, "little")
        return [np.frombuffer(ids + end, "<u4") for ids in looked_up(split, self.words, self.marks)]


def fill_windows(queues: dict, owed: dict, shares: dict, at: int, window: int, grain: int):
    """Deal queued documents into windows; yields (document, start, length, position).

    ``queues`` has a deque of (document, length) for each source, ``owed`` the tokens each source
    lacks at stream position ``at``, and ``shares`` the part of each window that it is due. A
    source gets at least ``grain`` tokens at its turn, unless its document or the window ends.
    """
    begun = dict.fromkeys(queues, 0)
    while queues:
        room = window - at % window
        for source in queues:
            owed[source] += shares[source] * room
        while room and queues:
            source = max(queues, key=owed.__getitem__)
            document, length = queues[source][0]
            n = min(room, length - begun[source], max(grain, int(owed[source])))
            yield document, begun[source], n, at
            at, room = at + n, room - n
            owed[source] -= n
            begun[source] += n
            if begun[source] == length:
                queues[source].popleft()
                begun[source] = 0
                if not queues[source]:
                    del queues[source]


def pack(docs: DataFrame, tokenizer: str, end_id: int = 1, window: int = 2048, mixture: dict[str, float] | None = None,
         grain: int = 256, bucket_tokens: int = 1_000_000) -> DataFrame:
    """Pack every document into windows; needs doc_id, text and source.

    Returns a row for each piece: doc_id, start and length in the document's ids, the ids as
    little-endian 32-bit numbers, the document's number of tokens, and the piece's sequence_id and
    offset in it. ``mixture`` gives each source's share of a window; by default that is its share of
    all tokens, which lasts to the end. A source not in ``mixture`` fills what others leave. A
    missing text is empty and gives one piece with the end id; a missing source is one of its own.
    An empty table gives no piece.
    """
    short = np.dtype("<u2" if max(WordEncoder(tokenizer).tokenizer.get_vocab_size(), end_id) < 1 << 16 else "<u4")

    def tokenise(batches):
        encode = worker_memory(f"words {tokenizer}", lambda: WordEncoder(tokenizer))
        for batch in batches:
            ids = [i.astype(short) for texts in blocks_of(batch["text"].to_pylist(), 8_000_000) for i in encode.all(texts, end_id)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["source"], pa.array([len(i) for i in ids], pa.int64()),
                 pa.array([i.tobytes() for i in ids], pa.binary())], ["doc_id", "source", "tokens", "ids"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source"), "text")
    rows = staged(rows.mapInArrow(tokenise, "doc_id long, source string, tokens long, ids binary"), "tokens", "zstd")
    buckets = (rows.agg(F.sum("tokens")).first()[0] or 0) // bucket_tokens + 1
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "ids"), F.lit(buckets)))
    plan = staged(_plan(rows.groupBy("bucket", "source").agg(F.sum("tokens").alias("tokens")), mixture), "bucket-plan")

    def place(documents: pa.Table, plan: pa.Table) -> pa.Table:
        queues = defaultdict(deque)
        order = documents.select(["doc_id", "source", "ids"]).sort_by([("doc_id", "ascending"), ("ids", "ascending")])
        for doc_id, source, data in zip(*(c.to_pylist() for c in order.columns)):
            ids = np.frombuffer(data, short)
            queues[source].append(((doc_id, ids), len(ids)))
        due = {r["source"]: r for r in plan.to_pylist()}
        pieces = [(d, start, n, ids[start:start + n].astype("<u4").tobytes(), len(ids), at // window, at % window)
                  for (d, ids), start, n, at in fill_windows(
                      queues, {s: r["owed"] for s, r in due.items()}, {s: r["share"] for s, r in due.items()},
                      next(iter(due.values()))["first_token"], window, grain)]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        return pa.table([pa.array(c, k) for c, k in zip(zip(*pieces), kinds)], names=names)

    return rows.groupBy("bucket").cogroup(plan.groupBy("bucket")).applyInArrow(place, PIECES)


def _plan(counts: DataFrame, mixture: dict[str, float] | None) -> DataFrame:
    """For each bucket and source: the bucket's first token, the source's share and what it is owed there."""
    counts = staged(counts, "bucket-tokens")
    buckets = counts.groupBy("bucket").agg(F.sum("tokens").alias("_tokens"))
    buckets = running_total(buckets, "bucket", "_tokens", "first_token").drop("_tokens")
    if mixture is None:
        weights = counts.groupBy("source").agg(F.sum("tokens").alias("_weight"))
        total = counts.agg(F.sum("tokens")).first()[0] or 1
    else:
        pairs = F.explode(F.map_from_arrays(F.lit([f"={s}" for s in mixture]), F.lit([float(w) for w in mixture.values()])))
        weights, total = counts.sparkSession.range(1).select(pairs.alias("source", "_weight")), sum(mixture.values())
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    plan = (counts.withColumn("_used", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
            .join(weights, "source", "left").join(buckets, "bucket")
            .withColumn("share", F.coalesce(F.col("_weight") / total, F.lit(0.0))))
    return plan.select("bucket", "source", "first_token", "share", (F.col("share") * F.col("first_token") - F.col("_used")).alias("owed"))


def pack_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in windows of 2048 tokens, with a checksum of each piece's ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack(read_table(spark, data_dir, "documents"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
