"""Language of documents, word by word, also where a text switches language.

A conditional random field labels every word with a language; a document's language is the one
with the most probability over its words. It learns from whole documents of one language each,
cut into passages and joined in random order, so that it also learns how texts switch.
"""

from __future__ import annotations

import uuid
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendspark.llm.crf import Tagger, words_of
from lendspark.llm.frames import blocks_of, worker_memory
from lendspark.sources.inputs import read_table

UNKNOWN = "und"


def sample_languages(docs: DataFrame, rows: int, longest: int) -> list[tuple[str, str]]:
    """(lang, text) of up to ``rows`` different documents of every language, however rare it is.

    They are those with the smallest hash among texts up to ``longest`` bytes. Where a language has
    too few of these, longer texts follow, of which ``longest`` characters from the first letter on are read.
    """
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select(
        "lang", "text", F.xxhash64("doc_id", "text").alias("digest"), (F.octet_length("text") > longest).alias("long"))
    chosen = usable.select("lang", "long", "digest").distinct()
    for part in (["lang", F.pmod("digest", F.lit(16))], ["lang"]):  # first in parts, so that no task ranks a whole language
        order = Window.partitionBy(*part).orderBy("long", "digest")
        chosen = chosen.withColumn("place", F.row_number().over(order)).where(F.col("place") <= rows)
    found = usable.join(F.broadcast(chosen.select("lang", "digest")), ["lang", "digest"], "left_semi").dropDuplicates(["lang", "digest"])
    start = F.substring(F.regexp_replace("text", r"^\P{L}+", ""), 1, longest)
    return sorted(tuple(r) for r in found.select("lang", F.when(F.col("long"), start).otherwise(F.col("text"))).collect())


def learn_languages(docs: DataFrame, rows: int = 150, longest: int = 20_000, passage: int = 40, seed: int = 42) -> Tagger | None:
    """Learn from rows that have text and lang, up to ``rows`` of each language; None if there is no such row."""
    sample = sample_languages(docs, rows, longest)
    if not sample:
        return None
    labels = sorted({lang for lang, _ in sample})
    texts = [(labels.index(lang), words_of(text.lower())) for lang, text in sample]
    seen = {}
    for k, words in texts:
        for w in set(words):
            seen.setdefault(w, Counter())[k] += 1
    lexicon = {w: labels[c.most_common(1)[0][0]] for w, c in seen.items() if c.total() >= 5 and max(c.values()) >= 0.9 * c.total()}
    passages = [(k, words[i:i + passage]) for k, words in texts for i in range(0, len(words), passage)]
    passages = [passages[i] for i in np.random.default_rng(seed).permutation(len(passages))]
    joined = [passages[i:i + 8] for i in range(0, len(passages), 8)]
    return Tagger(labels, lexicon).fit([[w for _, ws in j for w in ws] for j in joined],
                                       [np.concatenate([np.full(len(ws), k) for k, ws in j]) for j in joined])


def label_languages(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """(doc_id, lang_pred, score, shares) of every row; needs doc_id and text.

    ``shares`` maps each language to its part of the words' probability, ``score`` is the largest.
    A text that is missing or has no letters is ``und`` with score 0 and no shares.
    """
    name = uuid.uuid4()

    def run(batches):
        model = worker_memory(f"languages {name}", lambda: tagger)
        for batch in batches:
            names, scores, shares = [], [], []
            for texts in blocks_of(batch["text"].to_pylist()):
                for found in model.chances([t.split() for t in texts]) if model else [()] * len(texts):
                    part = found.mean(axis=0) if len(found) else None
                    names.append(UNKNOWN if part is None else model.labels[int(part.argmax())])
                    scores.append(0.0 if part is None else min(1.0, float(part.max())))
                    shares.append([] if part is None else list(zip(model.labels, part.tolist())))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(shares, pa.map_(pa.string(), pa.float64()))], ["doc_id", "lang_pred", "score", "shares"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(run, "doc_id long, lang_pred string, score double, shares map<string,double>")


def fold_of(doc_id: Column, folds: int) -> Column:
    """A document's fold, by the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(fold_of(F.col("doc_id"), 3) == 1, F.lit(False))
    found = label_languages(docs, learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
