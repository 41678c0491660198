"""Toxic passages of documents, found word by word.

Labels exist for whole documents only. Words, and beginnings of words, that are common in toxic
documents and all but absent from clean ones label the words of the toxic ones. A conditional
random field learns from these words with their surroundings and gives every word of any text a
probability. A lone offensive word may be chance, so a document's score rests mostly on having two.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.llm.crf import Tagger, lower_case, words_of
from lendspark.llm.frames import blocks_of, worker_memory
from lendspark.llm.language import fold_of
from lendspark.sources.inputs import read_table

LABELS = ["clean", "toxic"]
RESULT = "doc_id long, score double, spans array<struct<start int, end int>>"


def _clues(word: str) -> set[str]:
    return {word, *(word[:n] + "*" for n in range(4, 9) if len(word) > n)}


def offensive_clues(toxic: list[list[str]], clean: list[list[str]], times: float = 20.0) -> set[str]:
    """Words and beginnings of words at least ``times`` as common in toxic texts, and in three or more."""
    bad, good = (Counter(c for words in texts for c in set().union(*map(_clues, set(words)))) for texts in (toxic, clean))
    return {c for c, n in bad.items() if n >= 3 and n / len(toxic) >= times * (good[c] + 1) / (len(clean) + 1)}


def learn_toxicity(docs: DataFrame, labels: DataFrame, rows: int = 1500, longest: int = 20_000) -> Tagger | None:
    """Learn from labelled documents; None unless there are some of both kinds.

    Reads, for either label, the ``rows`` labelled documents with the smallest hash of doc_id, and
    of those the texts of up to ``longest`` bytes.
    """
    texts = {}
    for toxic in (0, 1):
        chosen = labels.where(F.col("toxic") == toxic).select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
        found = docs.where(F.octet_length("text") <= longest).join(F.broadcast(chosen), "doc_id", "left_semi").select("text")
        texts[toxic] = [words_of(lower_case(t)) for t in sorted(r.text for r in found.collect())]
    clues = offensive_clues(texts[1], texts[0]) if texts[0] and texts[1] else set()
    if not clues:
        return None
    tags = [np.array([not clues.isdisjoint(_clues(w)) for w in words], int) for words in texts[1]]
    near = [np.flatnonzero(np.convolve(t, np.ones(21))[10:-10]) if t.any() else [] for t in tags]
    passages = [([words[i] for i in at], t[at]) for words, t, at in zip(texts[1], tags, near) if len(at)]
    passages += [(words, np.zeros(len(words), int)) for words in texts[0][::3] if words]
    return Tagger(LABELS, dict.fromkeys(clues, "toxic")).fit([p[0] for p in passages], [p[1] for p in passages])


def document_score(chances: np.ndarray, lone: float = 0.3) -> float:
    """The chance that at least two words are toxic; that of exactly one counts ``lone`` times.

    Only words more likely toxic than not take part, or else the likeliest one: the many tiny
    chances of a long text must not add up.
    """
    likely = chances[chances > 0.5]
    p = np.minimum(likely if len(likely) else np.sort(chances)[-1:], 1 - 1e-12)
    none = np.exp(np.log1p(-p).sum())
    one = none * (p / (1 - p)).sum()
    return float(np.clip(1 - none - (1 - lone) * one, 0, 1))


def find_toxicity(docs: DataFrame, tagger: Tagger | None, carry: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, score, spans) of every row, and its columns named in ``carry``; needs doc_id and text.

    ``spans`` lists start and end, in characters, of each run of words that are more likely toxic
    than not. A text that is missing or has no words scores 0, as does every text without a model.
    """
    name = uuid.uuid4()

    def run(batches):
        model = worker_memory(f"toxicity {name}", lambda: tagger)
        for batch in batches:
            scores, spans = [], []
            for texts in blocks_of(batch["text"].to_pylist()):
                for text, found in zip(texts, model.chances([t.split() for t in texts]) if model else [()] * len(texts)):
                    toxic = found[:, 1] if len(found) else np.zeros(0)
                    scores.append(document_score(toxic))
                    spans.append(_spans(text, toxic > 0.5) if (toxic > 0.5).any() else [])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(scores, pa.float64()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), *(batch[c] for c in carry)],
                ["doc_id", "score", "spans", *carry])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *(c for c in carry if c != "text"))
    schema = [RESULT, *(f"`{name}` {kind}" for name, kind in docs.select(*carry).dtypes)]
    return texts.mapInArrow(run, ", ".join(schema))


def _spans(text: str, toxic: np.ndarray) -> list[dict[str, int]]:
    out, joined = [], False
    for word, bad in zip(words_of.__self__.finditer(lower_case(text)), toxic):
        if bad and joined:
            out[-1]["end"] = word.end()
        elif bad:
            out.append({"start": word.start(), "end": word.end()})
        joined = bad
    return out


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labelled ones."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.coalesce(fold_of(F.col("doc_id"), 5) == 0, F.lit(False))
    found = find_toxicity(docs, learn_toxicity(docs, labels.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
