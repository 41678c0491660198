"""The stages over documents whose ids are missing or repeated, on texts made up here."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline


def prose(rng, n):
    return " ".join("".join(rng.choice(list("abcdefgh"), rng.integers(2, 7))) for _ in range(n))


def test_stages_decide_by_row_where_ids_are_missing_or_repeated(spark, tmp_path):
    rng = np.random.default_rng(6)
    # Made-up insults stand in for toxic words.
    toxic = lambda: f"{prose(rng, 40)} zorgface and quibblehead {prose(rng, 40)}"
    labelled = [(i, toxic() if i % 3 == 0 else prose(rng, 80)) for i in range(90)]
    twice, unnamed, alone, shared, other, near = (prose(rng, 90) for _ in range(6))
    rows = labelled + [(100, twice), (100, twice), (101, unnamed), (None, unnamed), (None, alone), (None, alone), (None, toxic()),
                       (102, shared), (102, other), (103, near), (103, near + " "), (None, near + "\n")]
    spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(90)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.withColumns({"score": F.lit("mine"), "spans": F.lit("mine")})  # named like results of a stage
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES[:4]):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{k}")
        docs = spark.read.parquet(f"{tmp_path}/{k}")
    got = Counter((r.doc_id, r.text.strip()) for r in docs.collect())
    kept = [(i, t) for i, t in labelled if i % 3]
    assert got == Counter(kept + [(100, twice), (101, unnamed), (None, alone), (102, shared), (102, other), (103, near)])
