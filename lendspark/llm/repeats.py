"""Removing passages that a corpus repeats, wherever they start.

A byte is removed if some string of a fixed length that covers it occurs at another place too. The
operator sorts suffixes to find those strings, one bucket at a time, and never the whole corpus.

The buckets come from the text itself. Two hashes of short byte runs each take their smallest
value inside every window of the wanted length; equal windows agree on both values, so equal
windows meet in one bucket. Neighbouring windows mostly share a bucket and travel as one
stretch. A bucket with one stretch holds no repeat and is dropped; one whose stretches are all equal
is repeated throughout. Elsewhere equal stretches are settled by counting too, and only one of each
kind is sorted with the others of its bucket.

There, every suffix is compared by its first and last bytes and by the rank of a suffix near by,
taken from a difference cover: a sample of positions such that any two suffixes both have a
sampled one at the same small distance. Those ranks are computed once for each block of buckets,
which settles ties of any length in bounded memory.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.llm.frames import join_hot, lean, staged
from lendspark.sources.inputs import read_table

GRAM = 32
PERIOD = 7
COVER = np.array([False, True, True, False, True, False, False])  # 1, 2 and 4: their differences are all those modulo 7
CROWD = 10_000  # different stretches in a bucket, some 2.5 MB, beyond which its windows get buckets of their own
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xFF51AFD7ED558CCD], np.uint64)
INVERSE = np.uint64(pow(int(MIX[2]), -1, 1 << 64))
BYTE = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
STRETCH = "bucket long, content long, key long, start int, windows int"


def _over(values: np.ndarray, width: int, join) -> np.ndarray:
    """``join`` of every ``width`` consecutive values."""
    n, out = 1, values
    while n * 2 <= width:
        out, n = join(out[:-n], out[n:]), n * 2
    return join(out[:len(out) - (width - n)], out[width - n:]) if n < width else out


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of every GRAM consecutive bytes."""
    factor, n, out = MIX[0], 1, BYTE[data]
    with np.errstate(over="ignore"):
        while n < GRAM:
            out, n, factor = out[:-n] * factor + out[n:], n * 2, factor * factor
        out ^= out >> np.uint64(31)
        out *= MIX[1]
    return out ^ out >> np.uint64(29)


def stretches(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bucket, content hash, start and number of windows of each stretch of a text's windows."""
    if len(data) < length:
        return (np.empty(0, np.int64),) * 4
    grams = _gram_hashes(np.frombuffer(data, np.uint8))
    with np.errstate(over="ignore"):
        width = length - GRAM + 1
        least = _over(grams, width, np.minimum)
        bucket = least ^ _over(grams * MIX[0], width, np.minimum) * MIX[1]
        # Where the smallest hash comes again, text may repeat within a bucket: a new stretch begins.
        again = grams[width:] == least[1:]
        start = np.flatnonzero(np.concatenate([[True], (bucket[1:] != bucket[:-1]) | again]))
        windows = np.diff(np.append(start, len(bucket)))
        # A prefix sum of grams times powers of an odd number; its inverse takes the start's power out.
        up, down = (np.multiply.accumulate(np.full(len(grams), f, np.uint64)) for f in (MIX[2], INVERSE))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(grams * up)])
        content = (sums[start + windows + width - 1] - sums[start]) * down[start]
    return bucket[start].view(np.int64), content.view(np.int64), start, windows


def _ranks(*keys: np.ndarray) -> np.ndarray:
    """Equal numbers for equal tuples, in sorted order."""
    order = np.lexsort(keys)
    new = np.zeros(len(order), bool)
    for k in keys:
        new[1:] |= k[order[1:]] != k[order[:-1]]
    out = np.empty(len(order), np.int64)
    out[order] = np.cumsum(new)
    return out


def repeated_windows(texts: list[bytes], windows: list[int], length: int) -> list[np.ndarray]:
    """For each text, which of its first ``windows`` windows occur at another place in ``texts``.

    Each text has ``windows + length - 1`` bytes, and ``length`` is at least 64.
    """
    block = np.frombuffer(b"".join(texts) + bytes(length + 16), np.uint8)
    n = len(block) - length - 16
    word = block[:-7].astype(np.uint64)
    for i in range(1, 8):
        word = word << np.uint64(8) | block[i:len(block) - 7 + i]
    # Ranks of the sampled suffixes, by their first ``sure`` bytes: doubling keeps to the sample.
    sample = np.flatnonzero(COVER[np.arange(len(word)) % PERIOD])
    place = np.full(len(word) + length, -1, np.int64)
    place[sample] = np.arange(len(sample))
    rank, done = _ranks(word[sample]), PERIOD
    sure = (length - PERIOD + 1) // PERIOD * PERIOD
    while done < sure:
        shift = min(done, sure - done)
        far = place[sample + shift]
        rank = _ranks(np.where(far < 0, -1, rank[far]), rank)
        done += shift
    starts = np.cumsum([0, *(len(t) for t in texts[:-1])])
    owner = np.repeat(np.arange(len(texts)), windows)
    at = np.arange(len(owner)) - np.repeat(np.cumsum([0, *windows[:-1]]), windows) + starts[owner]
    found = np.zeros(n, bool)
    for distance in range(PERIOD):
        here = at[COVER[(at + distance) % PERIOD]]
        keys = (word[here + length - 8], word[here + length - 15], rank[place[here + distance]], word[here])
        order = np.lexsort(keys)
        same = np.ones(max(len(order) - 1, 0), bool)
        for k in keys:
            same &= k[order[1:]] == k[order[:-1]]
        found[here[order[1:][same]]] = found[here[order[:-1][same]]] = True
    return [found[s:s + w] for s, w in zip(starts, windows)]


def _runs(flags: np.ndarray) -> list[tuple[int, int]]:
    """(start, end) of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def _sort_buckets(length: int, block_bytes: int):
    """A function over batches of (bucket, key, start, windows, text), sorted by bucket."""
    def settle(rows):
        distinct = {}
        for r in rows:
            distinct.setdefault(r[4], []).append(r)
        texts = list(distinct)
        for text, found in zip(texts, repeated_windows(texts, [distinct[t][0][3] for t in texts], length)):
            same = distinct[text]
            for start, end in [(0, same[0][3])] if len(same) > 1 else _runs(found):
                for r in same:
                    yield r[1], r[2] + start, end - start

    def run(batches):
        rows, held = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if held > block_bytes and row[0] != rows[-1][0]:
                    yield _spans(settle(rows))
                    rows, held = [], 0
                rows.append(row)
                held += len(row[4])
        if rows:
            yield _spans(settle(rows))

    return run


def _spans(found) -> pa.RecordBatch:
    columns = list(zip(*found)) or [(), (), ()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32()))],
                                      ["key", "start", "windows"])


def repeated_spans(texts: DataFrame, length: int = 200, crowd: int = CROWD, block_bytes: int = 1_000_000) -> DataFrame:
    """(key, start, windows): runs of windows of ``length`` bytes that occur elsewhere too.

    ``texts`` has a text and a whole number, key, that is its own. Windows never cross from one text to the next. Very
    crowded buckets are split into one bucket for each of their windows, which settles them by
    counting.
    """
    def deal(batches):
        for batch in batches:
            rows = [stretches((t or "").encode(), length) for t in batch["text"].to_pylist()]
            bucket, content, start, windows = (np.concatenate([*c, np.empty(0, np.int64)]) for c in zip(*rows)) if rows else [[]] * 4
            keys = np.repeat(batch["key"].to_numpy(), [len(r[0]) for r in rows])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                (bucket, content, keys, start, windows), (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32()))],
                ["bucket", "content", "key", "start", "windows"])

    dealt = texts.mapInArrow(lean(deal), STRETCH)
    n, low, high = F.count("*").alias("n"), F.min("content").alias("low"), F.max("content").alias("high")
    shared = dealt.groupBy("bucket").agg(n, low, high).where("n > 1").select("bucket", "n", (F.col("low") == F.col("high")).alias("equal"))
    met = staged(join_hot(dealt, shared, ["bucket"]), "shared-stretches")
    mixed = met.where("not equal")
    kinds = staged(mixed.groupBy("bucket", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("key", "start", "windows")).alias("one")), "kinds-of-stretches")
    copied = join_hot(mixed, kinds.where("copies > 1").select("bucket", "content"), ["bucket", "content"], "left_semi")
    whole = met.where("equal").union(copied.select(*met.columns)).select("key", "start", "windows")

    def cut(batches):
        for batch in batches:
            for key, text, parts in zip(*(batch[c].to_pylist() for c in ("key", "text", "parts"))):
                data = (text or "").encode()
                rows = []
                for p in parts:
                    begin, windows = p["start"], p["windows"]
                    if p["n"] <= crowd:
                        rows.append((p["bucket"], key, begin, windows, data[begin:begin + windows + length - 1]))
                        continue
                    for i in range(begin, begin + windows):
                        window = data[i:i + length]
                        rows.append((int.from_bytes(hashlib.blake2b(window, digest_size=8).digest(), "little", signed=True), key, i, 1, None))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    zip(*rows), (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()))],
                    ["bucket", "key", "start", "windows", "part"])

    different = kinds.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    parts = (join_hot(kinds.select("bucket", "one.*"), different, ["bucket"])
             .groupBy("key").agg(F.collect_list(F.struct("bucket", "n", "start", "windows")).alias("parts")))
    dealt_out = staged(texts.join(parts, "key").mapInArrow(
        lean(cut), "bucket long, key long, start int, windows int, part binary"), "mixed-stretches")
    sorted_buckets = dealt_out.where("part is not null").repartition("bucket").sortWithinPartitions("bucket")
    found = sorted_buckets.mapInArrow(_sort_buckets(length, block_bytes), "key long, start int, windows int")
    single = dealt_out.where("part is null").drop("part")
    twice = single.groupBy("bucket").count().where("count > 1").select("bucket")
    return whole.union(found).union(join_hot(single, twice, ["bucket"], "left_semi").select("key", "start", "windows"))


def remove_repeats(docs: DataFrame, length: int = 200, carry: tuple[str, ...] = ()) -> DataFrame:
    """Cut every repeated passage out of every text; needs a unique doc_id and text.

    Returns doc_id, the columns named in ``carry``, ``n_bytes``, ``spans`` with the (start, end) in
    UTF-8 bytes of each maximal removed run, ``kept`` with the remaining bytes and ``rest``, these
    as text without split characters. Texts are judged as they came, not by what is left. A
    missing text is empty, and a text shorter than ``length`` has nothing to remove. Rows without
    doc_id are told apart by their text, and repeated rows are copies of each other.
    """
    same = ["doc_id", *carry]

    def cut(batches):
        for batch in batches:
            spans, sizes, kept = [], [], []
            for text, found in zip(batch["text"].to_pylist(), batch["found"].to_pylist()):
                data, runs = (text or "").encode(), []
                for f in sorted(found or [], key=lambda f: f["start"]):
                    start, end = f["start"], f["start"] + f["windows"] + length - 1
                    if runs and start <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], end)
                    else:
                        runs.append([start, end])
                edges = [0, *(e for r in runs for e in r), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                spans.append([{"start": a, "end": b} for a, b in runs])
                sizes.append(len(data))
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            rest = [k.decode(errors="ignore") for k in kept]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in same), pa.array(sizes, pa.int64()), pa.array(spans, kind),
                 pa.array(kept, pa.binary()), pa.array(rest, pa.string())], [*same, "n_bytes", "spans", "kept", "rest"])

    doc_id = F.col("doc_id").cast("long")
    texts = docs.select(F.coalesce(doc_id, F.xxhash64("text")).alias("key"), doc_id.alias("doc_id"), "text", *carry)
    spans = staged(repeated_spans(texts.select("key", "text"), length).distinct(), "repeated-spans")
    found = spans.groupBy("key").agg(F.collect_list(F.struct("start", "windows")).alias("found"))
    schema = [f"`{name}` {kind}" for name, kind in texts.select(*same).dtypes]
    schema += ["n_bytes long", "spans array<struct<start int, end int>>", "kept binary", "rest string"]
    return texts.join(found, "key", "left").mapInArrow(lean(cut), ", ".join(schema))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without its repeated passages of 200 bytes and more."""
    out = remove_repeats(read_table(spark, data_dir, "documents"), 200)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return out.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))
