"""Quality rules for documents: counts of faults, and likeness to trusted text.

A text's words are split into runs of letters and of other signs, and these and their pairs
hash into a fixed number of bins. Two multinomials over the bins are counted: one from a trusted
target, one from the whole corpus. A document's score is the mean log ratio of the two over its
own n-grams, so length does not matter, and every document is held against the same threshold. All of it is built-in expressions: no document leaves the JVM.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.sources.inputs import read_table

BLANKS = "\t\n\x0b\x0c\r"
BINS = 8192
PLACE_BITS = 31  # an array has fewer than 2 ** 31 elements


def _words(text: Column) -> Column:
    """The words of a text; splitting at one plain character needs no regular expression."""
    spaced = reduce(lambda t, blank: F.replace(t, F.lit(blank), F.lit(" ")), BLANKS, F.coalesce(text, F.lit("")))
    return F.array_remove(F.split(spaced, " "), "")


def _runs(text: Column) -> Column:
    """The runs of letters, and of other signs, in the words of a text."""
    return _words(F.regexp_replace(text, r"[^\p{L}\p{M}\x20\x09-\x0D]+", " $0 "))


def count_faults(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words to rows with ``text``.

    n_repeat_words counts the words in those windows of three words that occur at least twice in the
    text, the first time included. A missing text has no words.
    """
    return _with_faults(docs.withColumn("_words", _words(F.col("text")))).drop("_words")


def _with_faults(docs: DataFrame) -> DataFrame:
    """``count_faults`` of rows that have their ``_words`` already."""
    text = F.coalesce("text", F.lit(""))
    window = lambda i: F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2))
    # Part of each window's hash with its place below it: plain numbers sort fast. Those that meet
    # there are compared by their whole hashes.
    keys = F.transform("_words", lambda w, i: F.shiftleft(window(i), PLACE_BITS).bitwiseOR(i.cast("long")))
    meets = lambda x, i: F.shiftright(x.bitwiseXOR(F.get("_keys", i)), PLACE_BITS) == 0
    near = F.filter("_keys", lambda x, i: meets(x, i + 1) | meets(x, i - 1))
    place = lambda x: x.bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).cast("int")
    same = F.filter("_near", lambda x, i: (x["h"] == F.get("_near", i - 1)["h"]) | (x["h"] == F.get("_near", i + 1)["h"]))
    places = F.array_distinct(F.flatten(F.transform(same, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2))))
    lines = F.filter(F.split(text, "\n"), lambda x: F.trim(x, F.lit(BLANKS + " ")) != "")
    return (docs.withColumns({"_keys": F.sort_array(keys), "_lines": lines})
            .withColumn("_near", F.sort_array(F.transform(near, lambda x: F.struct(window(place(x)).alias("h"), place(x).alias("i")))))
            .withColumns({
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": F.size(places).cast("long")}).drop("_keys", "_lines", "_near"))


def _bin(bins: int, *words: Column) -> Column:
    return F.pmod(F.xxhash64(*words), F.lit(bins)).cast("int")


def _counts(docs: DataFrame, bins: int) -> list[int]:
    """How often each bin occurs among the runs of ``text`` and the pairs of a run and the one before."""
    runs = docs.select(_runs(F.col("text")).alias("_runs"))
    before = F.concat(F.array(F.lit(None).cast("string")), F.slice("_runs", 1, F.greatest(F.size("_runs") - 1, F.lit(0))))
    # The outer form has no filter on the array that would compute it a second time.
    pairs = runs.select(F.inline_outer(F.arrays_zip(before.alias("before"), F.col("_runs").alias("run"))).alias("before", "run"))
    grams = pairs.where("run is not null").select(F.explode(F.array(_bin(bins, F.col("run")), _bin(bins, F.col("before"), F.col("run")))).alias("bin"))
    out = [0] * bins
    for r in grams.groupBy("bin").count().collect():  # at most ``bins`` rows
        out[r.bin] = r["count"]
    return out


def log_ratios(target: list[int], corpus: list[int]) -> list[float]:
    """Log of each bin's share in the target over its share in the corpus, one added to every count."""
    a, b = sum(target) + len(target), sum(corpus) + len(corpus)
    return [math.log((t + 1) / a) - math.log((c + 1) / b) for t, c in zip(target, corpus)]


def trusted_ratios(docs: DataFrame, trusted: DataFrame, bins: int = BINS) -> list[float]:
    """Each bin's log ratio of the trusted documents to all of ``docs``.

    ``trusted`` lists doc_id of trusted documents. Both counts cover every document. The list grows
    with the corpus, so the join sorts both sides whatever its size is.
    """
    target = docs.select("doc_id", "text").join(trusted.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi")
    return log_ratios(_counts(target, bins), _counts(docs, bins))


def _likeness(ratios: list[float]) -> Column:
    """The mean log ratio over the n-grams of ``_runs``; 0 if there are none."""
    table = F.split(F.lit(",".join(map(repr, ratios))), ",").cast("array<double>")  # one literal, not thousands
    start = F.struct(F.lit(None).cast("string").alias("before"), F.lit(0.0).alias("total"))
    ratio = lambda *words: F.get(table, _bin(len(ratios), *words))
    total = F.aggregate("_runs", start, lambda a, run: F.struct(
        run.alias("before"), (a["total"] + ratio(run) + ratio(a["before"], run)).alias("total")), lambda a: a["total"])
    return total / F.greatest(2 * F.size("_runs"), F.lit(1))


def judge_quality(docs: DataFrame, trusted: DataFrame, threshold: float = -0.5) -> DataFrame:
    """Fault counts, likeness and verdict of every document; needs doc_id and text.

    ``base_failed`` holds for texts of under 50 words and for those where over half the words
    are repeated; ``kept`` for all others whose likeness is at least ``threshold``. Missing and
    empty texts have no words and fail.
    """
    ratios = trusted_ratios(docs, trusted)
    words = docs.select("doc_id", "text", _words(F.col("text")).alias("_words"))
    scored = words.withColumn("_runs", _runs(F.col("text"))).withColumn("likeness", _likeness(ratios)).drop("_runs")
    counted = _with_faults(scored).drop("_words")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counted.drop("text").withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("likeness") >= threshold))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdicts on all documents; those labelled good are the trusted target."""
    trusted = read_table(spark, data_dir, "labels").where("quality = 1")
    return judge_quality(read_table(spark, data_dir, "documents"), trusted).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "likeness")
