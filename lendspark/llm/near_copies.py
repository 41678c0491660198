"""Near-duplicate documents by SimHash fingerprints.

A fingerprint takes, for each of 64 bits, the majority over the hashes of a text's word
shingles. Two documents are linked if their fingerprints differ in at most a few bits.

Links are found along the ring of the fingerprint's segments. If two fingerprints differ in
at most t bits over m segments, then from some segment on, every chain of l consecutive segments
(wrapping around) differs in at most l * t / m bits. While that budget is below one bit the
chain must be equal, so fingerprints are indexed by the longest such chain from each segment, and
only those that share one are compared. A pair is dropped as soon as a longer chain from there
exceeds its budget; the chain over the whole ring is the full bit count.

A chain that very many fingerprints share is split, so that no task forms all its pairs: two
fingerprints within t bits have a value between them that lies within t / 2 bits of both. Each
goes to the values around it, meets at most as many others there as there are bits, and is
compared with the smallest of them.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.llm.components import components
from lendspark.llm.frames import join_hot, lean, staged
from lendspark.sources.inputs import read_table

BITS = 64
SEED = 42
# For each byte value, its eight bits spread over the eight bytes of a word.
SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").copy().view(np.uint64)[:, 0]


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of a text's word shingles, repeats included; 0 if it has no word.

    A-Z are lower-cased; words are separated by spaces and the control characters 9 to 13. A
    text with fewer words than a shingle counts as one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], "<u8")
    octets = hashes.view(np.uint8).reshape(-1, 8)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 255):  # a count of up to 255 fits one byte of a word
        ones += SPREAD[octets[i:i + 255]].sum(axis=0, dtype=np.uint64).view(np.uint8)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint as a signed 64-bit number) of every row."""
    def run(batches):
        for batch in batches:
            values = np.array([fingerprint(t, shingle) for t in batch["text"].to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(values.view(np.int64))], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(lean(run), "doc_id long, fp long")


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def chain_mask(start: int, length: int, segments: int) -> int:
    """The bits of ``length`` consecutive segments from ``start`` on, around the ring."""
    edges = [BITS * i // segments for i in range(segments + 1)]
    return sum((1 << edges[i % segments + 1]) - (1 << edges[i % segments]) for i in range(start, start + length))


def _within_budgets(diff: Column, start: Column, max_distance: int, segments: int, equal: int) -> Column:
    """Whether every chain from ``start`` that is longer than the ``equal`` one keeps to its share of the distance."""
    def kept(i: int) -> Column:
        return reduce(Column.__and__, [F.bit_count(diff.bitwiseAND(F.lit(_signed(chain_mask(i, n, segments))))) <= n * max_distance // segments
                                       for n in range(equal + 1, segments + 1)])

    return reduce(Column.__or__, [(start == i) & kept(i) for i in range(segments)])


def _around(fp: Column, radius: int) -> Column:
    """The values within ``radius`` bits of a fingerprint."""
    flips = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(BITS), r)]
    return F.array(*[fp.bitwiseXOR(F.lit(_signed(f))) for f in flips])


def _links_around(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) that connect all given fingerprints within ``max_distance`` bits, through the values between them."""
    met = (prints.select(F.explode(_around(F.col("fp"), max_distance // 2)).alias("value"), F.struct("node", "fp").alias("one"))
           .groupBy("value").agg(F.collect_list("one").alias("all")).where(F.size("all") > 1))
    pairs = met.select(F.explode("all").alias("x"), F.array_min("all").alias("y"))
    within = F.bit_count(F.col("x.fp").bitwiseXOR(F.col("y.fp"))) <= max_distance
    return pairs.where((F.col("x.node") != F.col("y.node")) & within).select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))


def near_links(prints: DataFrame, max_distance: int = 2, segments: int = 5, crowd: int = 64) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_distance`` bits of each other.

    ``prints`` has one row (fp, node) for each different fingerprint. Chains shared by more than
    ``crowd`` fingerprints are split. There not every pair gets a link of its own, but linked
    fingerprints are always connected. ``max_distance`` is even.
    """
    if max_distance % 2 or not 0 < max_distance < segments:
        raise ValueError("max_distance must be even and below the number of segments")
    equal = next(n for n in range(segments, 0, -1) if n * max_distance < segments)
    chains = F.array(*[F.struct(F.lit(i).alias("start"), F.col("fp").bitwiseAND(F.lit(_signed(chain_mask(i, equal, segments)))).alias("chain"))
                       for i in range(segments)])
    indexed = prints.select("fp", "node", F.inline(chains))
    shared = indexed.groupBy("start", "chain").agg(F.count("*").alias("sharing")).where("sharing > 1")
    candidates = staged(join_hot(indexed, shared, ["start", "chain"]), "chain-candidates")

    groups = candidates.where(F.col("sharing") <= crowd).groupBy("start", "chain").agg(F.collect_list(F.struct("node", "fp")).alias("all"))
    pairs = groups.select("start", "all", F.explode("all").alias("x")).select("start", "x", F.explode("all").alias("y"))
    diff = F.col("x.fp").bitwiseXOR(F.col("y.fp"))
    close = pairs.where((F.col("x.node") > F.col("y.node")) & _within_budgets(diff, F.col("start"), max_distance, segments, equal))
    crowded = candidates.where(F.col("sharing") > crowd).select("fp", "node").distinct()
    return close.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).union(_links_around(crowded, max_distance)).distinct()


def near_copies(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """Fingerprint and component of every document; needs doc_id and text.

    component_id is the smallest doc_id that links lead to, the document's own included. Texts
    that are missing, empty or without words have fingerprint 0 and are linked like any other.
    Rows without doc_id get a fingerprint, and their group's component if it has any doc_id.
    """
    prints = staged(fingerprints(docs, shingle), "fingerprints")
    distinct = staged(prints.groupBy("fp").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    found = components(near_links(distinct.where("node is not null"), max_distance))
    named = staged(distinct.join(found, "node", "left").select(
        "fp", F.coalesce("component", "node").alias("component_id")), "fingerprint-components")
    return join_hot(prints, named, ["fp"]).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash groups of documents: 3-word shingles, at most 2 of 64 bits apart."""
    return near_copies(read_table(spark, data_dir, "documents"), shingle=3, max_distance=2)
