"""Phrases whose words occur together far more often than apart, per language.

Word occurrences are stored once, sorted by document and position; the end of a piece takes a
position of its own, so occurrences at adjacent positions always belong to one piece. Phrases
grow by a word at a time: two frequent phrases that overlap at adjacent positions are joined into
the next longer one, which is then counted over the corpus. Occurrences of rare phrases are left
out before that by a table of bits, one for each hash of a frequent phrase. Its size is
fixed; if a rare phrase shares a bit, it is merely counted too and then dropped by its count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendspark.llm.frames import staged
from lendspark.sources.inputs import read_table

END = b"\xff"  # a byte that no UTF-8 text has stands for the end of a piece
MARKS = b".,;:!?\n\v\f\r"
PIECES = bytes(END[0] if b in MARKS else 32 if b == 9 else b for b in bytes(range(256)).lower())
PART = 1 << 20
HELD = 1 << 18  # words held as Python objects at a time
CHUNK = 1 << 20  # occurrences grouped at a time in a task
FILTER_BITS = 1 << 26
BITMAP = 32768  # bits that one row of Spark's bitmap functions holds


def occurrences(docs: DataFrame) -> DataFrame:
    """(lang, n_words, words) of texts, long ones in parts; the end of a piece is a missing word."""
    def parts(text: str | None) -> Iterator[list[bytes]]:
        data, at = (text or "").encode().translate(PIECES), 0
        while at < len(data):
            end = data.find(END, at + PART) + 1 if len(data) - at > PART else 0
            end = end or len(data)
            yield data[at:end].replace(END, b" \xff ").split() + [END]
            at = end

    def relation(langs: list[str], lists: list[list[bytes]]) -> pa.RecordBatch:
        flat = pa.array([w for part in lists for w in part], pa.binary())
        ends = pc.equal(flat, END)
        starts = np.cumsum([0, *map(len, lists)])
        before = np.concatenate([[0], np.cumsum(~ends.to_numpy(zero_copy_only=False))])
        words = pc.if_else(ends, pa.scalar(None, pa.binary()), flat).cast(pa.string())
        return pa.RecordBatch.from_arrays(
            [pa.array(langs, pa.string()), pa.array(np.diff(before[starts]), pa.int64()),
             pa.ListArray.from_arrays(pa.array(starts, pa.int32()), words)], ["lang", "n_words", "words"])

    def run(batches):
        for batch in batches:
            langs, lists, held = [], [], 0
            for lang, text in zip(batch["lang"], batch["text"]):
                for part in parts(text.as_py()):
                    langs.append(lang.as_py())
                    lists.append(part)
                    held += len(part)
                    if held >= HELD:
                        yield relation(langs, lists)
                        langs, lists, held = [], [], 0
            yield relation(langs, lists)

    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    return rows.mapInArrow(run, "lang string, n_words long, words array<string>")


def phrase_hashes(lang: str, word_hashes: np.ndarray, codes: np.ndarray, length: int) -> np.ndarray:
    """A place in the bit table for the phrase of ``length`` words that starts at each position."""
    n = max(len(codes) - length + 1, 0)
    total = np.full(n, xxhash.xxh64_intdigest(lang), np.uint64)
    for i in range(length):
        total = total * np.uint64(0x9E3779B97F4A7C15) + word_hashes[codes[i:i + n]]
    return (total >> np.uint64(20)) % np.uint64(FILTER_BITS)


def _hashed(words: list[str]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64)


def frequent_bits(frequent: DataFrame, length: int) -> np.ndarray:
    """The bit table of frequent phrases; its size doesn't depend on their number."""
    def places(batches):
        for batch in batches:
            found = [phrase_hashes(lang, _hashed(phrase.split(" ")), np.arange(length), length)[0]
                     for lang, phrase in zip(batch["lang"].to_pylist(), batch["phrase"].to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64())], ["place"])

    table = np.zeros(FILTER_BITS // 8, np.uint8)
    rows = frequent.select("lang", "phrase").mapInArrow(places, "place long").select(
        F.floor(F.col("place") / BITMAP).alias("block"), (F.col("place") % BITMAP + 1).alias("bit"))
    for row in rows.groupBy("block").agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).toLocalIterator():
        at = row.block * BITMAP // 8
        table[at:at + BITMAP // 8] = np.frombuffer(row.bits, np.uint8)
    return table


def count_phrases(stored: DataFrame, length: int, shorter: np.ndarray | None) -> DataFrame:
    """(lang, phrase, a): how often each phrase of ``length`` words occurs, its parts being frequent."""
    shared = None if shorter is None else stored.sparkSession.sparkContext.broadcast(shorter)

    def grouped(lang: str, words: pa.Array) -> pa.RecordBatch:
        coded = words.dictionary_encode()
        names = coded.dictionary
        codes = coded.indices.fill_null(len(names)).to_numpy()
        whole = codes < len(names)
        if shared is None:
            at = np.flatnonzero(whole)
        else:
            hashes = np.append(_hashed(names.to_pylist()), np.uint64(0))
            place = phrase_hashes(lang, hashes, codes, length - 1).astype(np.int64)
            alive = (shared.value[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)
            for i in range(length - 1):
                alive &= whole[i:i + len(alive)]
            at = np.flatnonzero(alive[:-1] & alive[1:])
        group = np.zeros(len(at), np.int64)
        for i in range(length):
            _, first, group, n = np.unique(group * len(names) + codes[at + i], return_index=True, return_inverse=True, return_counts=True)
        columns = [names.take(pa.array(codes[at[first] + i])) for i in range(length)]
        phrases = pc.binary_join_element_wise(*columns, " ") if length > 1 else columns[0]
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), phrases, pa.array(n, pa.int64())], ["lang", "phrase", "a"])

    def run(batches):
        for batch in batches:
            langs, sizes = batch["lang"], batch["n_words"].to_numpy()
            for lang in langs.unique().to_pylist():
                rows = np.flatnonzero(pc.equal(langs, lang).to_numpy(zero_copy_only=False))
                chunk = np.cumsum(sizes[rows]) // CHUNK
                for cut in np.split(rows, np.flatnonzero(np.diff(chunk)) + 1):
                    words = batch["words"].take(pa.array(cut)).flatten()
                    if len(words) > words.null_count:
                        yield grouped(lang, words)

    return (stored.mapInArrow(run, "lang string, phrase string, a long")
            .groupBy("lang", "phrase").agg(F.sum("a").alias("a")))


def _words(first: Column | int, n: Column | int) -> Column:
    return F.array_join(F.slice("_words", first, n), " ")


def phrase_scores(counts: DataFrame) -> DataFrame:
    """Adds l, r and score of the weakest cut to each phrase of two words or more.

    ``counts`` has (lang, phrase, a) of all frequent phrases and words.
    """
    longer = counts.withColumn("_words", F.split("phrase", " ")).where(F.size("_words") > 1)
    cuts = longer.select("lang", "phrase", "a", "_words", F.explode(F.sequence(F.lit(1), F.size("_words") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", _words(1, F.col("cut")).alias("left"),
                       _words(F.col("cut") + 1, F.size("_words") - F.col("cut")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("a").alias(name)), ["lang", side])
    score = F.expr("(1000000 * cast(a AS decimal(16, 0)) * cast(a AS decimal(16, 0))) "
                   "div (cast(l AS decimal(19, 0)) * cast(r AS decimal(19, 0)))")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("_cut"))
    return weakest.select("lang", "phrase", "a", "_cut.l", "_cut.r", "_cut.score")


def outside_longer(scored: DataFrame, share: int = 50) -> DataFrame:
    """Leaves out phrases that occur inside one longer phrase at least ``share`` percent of the time."""
    split = scored.select("lang", "a", F.split("phrase", " ").alias("_words"))
    sizes = F.explode(F.sequence(F.lit(2), F.size("_words") - 1)).alias("_n")
    inner = split.where(F.size("_words") > 2).select("*", sizes)
    inner = inner.select("*", F.explode(F.sequence(F.lit(1), F.size("_words") - F.col("_n") + 1)).alias("_from"))
    inner = inner.groupBy("lang", _words(F.col("_from"), F.col("_n")).alias("phrase")).agg(F.max("a").alias("_longer"))
    return scored.join(inner, ["lang", "phrase"], "left").where(
        F.col("_longer").isNull() | (100 * F.col("_longer") < share * F.col("a"))).drop("_longer")


def collocations(docs: DataFrame, max_words: int = 3, min_count: int = 10, share: int = 50, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases: lang, rank, phrase, a, l, r, n and score; needs text and lang.

    a counts the phrase, l and r the two parts of its weakest cut, n all words of the language, and
    the score is a * a / (l * r) in millionths. Words are separated by spaces and tabs, pieces by
    punctuation marks and line ends; A-Z are lower-cased. A missing lang is ``und``. Missing and
    empty texts have no words, repeated rows count each time, and an empty table gives no phrase. Texts
    of any length are taken in parts that end with a piece.
    """
    stored = staged(occurrences(docs), "word-occurrences", "zstd")
    totals = stored.groupBy("lang").agg(F.sum("n_words").alias("n"))
    bits, levels = None, []
    for length in range(1, max_words + 1):
        if levels:
            bits = frequent_bits(levels[-1], length - 1)
        levels.append(staged(count_phrases(stored, length, bits).where(F.col("a") >= min_count), f"phrases-{length}"))
    counts = levels[0]
    for level in levels[1:]:
        counts = counts.unionByName(level)
    kept = staged(outside_longer(phrase_scores(counts), share), "scored-phrases")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    parts = kept.count() // 100_000 + 1
    kept = kept.withColumn("_part", F.pmod(F.xxhash64("phrase"), F.lit(parts)))
    for keys in (["lang", "_part"], ["lang"]):  # the best of each part, then the best of all
        kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= top)
    return kept.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 2000 phrases of two or three words in each language of the documents."""
    return collocations(read_table(spark, data_dir, "documents"))
