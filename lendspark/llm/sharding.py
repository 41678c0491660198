"""Sharding through a fixed number of virtual slots.

A record's key hashes to one of thousands of slots, for good. A small table maps slots to
shards, one set of rows for each version. Rebalancing edits that map: it moves whole slots from
the fullest shard to the emptiest until the shards' bytes are as near as slots allow, and
stores the result as the next version. Only the totals of the slots reach the driver.
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendspark.sources.inputs import read_table
from lendspark.sources.scratch import new_location
from lendspark.sources.store import TableStore

SLOTS = 4096
SLOT_MAP = "slot_map"


def slot_of(*key: str, slots: int = SLOTS) -> Column:
    """The virtual slot of a record, by a hash of its key columns."""
    return F.pmod(F.xxhash64(*key), F.lit(slots)).cast("int")


def rebalanced(shard_of: list[int], weights: list[int], shards: int) -> list[int]:
    """Move slots between shards until no move brings the fullest and emptiest shard closer.

    ``shard_of`` and ``weights`` have one entry for each slot. Slots whose shard is no longer
    below ``shards`` are dealt out first. Slots that need not move stay where they are.
    """
    out, held, total = list(shard_of), [[] for _ in range(shards)], [0] * shards
    homeless = []
    for slot, shard in enumerate(out):
        if shard < shards:
            held[shard].append((weights[slot], slot))
            total[shard] += weights[slot]
        else:
            homeless.append((weights[slot], slot))

    def put(weight, slot, shard):
        held[shard].insert(bisect_left(held[shard], (weight, slot)), (weight, slot))
        total[shard] += weight
        out[slot] = shard

    for slots in held:
        slots.sort()
    for weight, slot in sorted(homeless, reverse=True):
        put(weight, slot, total.index(min(total)))
    while True:
        full, empty = total.index(max(total)), total.index(min(total))
        gap = total[full] - total[empty]
        at = bisect_left(held[full], (gap / 2, 0))
        near = [held[full][i] for i in (at - 1, at) if 0 <= i < len(held[full]) and 0 < held[full][i][0] < gap]
        if not near:
            return out
        weight, slot = min(near, key=lambda x: abs(x[0] - gap / 2))
        held[full].remove((weight, slot))
        total[full] -= weight
        put(weight, slot, empty)


def current_map(store: TableStore) -> tuple[int, list[int]] | None:
    """The newest version of the stored slot map: its number and each slot's shard."""
    if not store.exists(SLOT_MAP):
        return None
    table = store.read(SLOT_MAP)
    version = table.agg(F.max("version")).first()[0]
    rows = table.where(F.col("version") == version).orderBy("slot").select("shard").collect()
    return version, [r.shard for r in rows]


def save_map(store: TableStore, version: int, shard_of: list[int]) -> None:
    """Store a version of the slot map beside the earlier ones."""
    shards = F.posexplode(F.lit(shard_of)).alias("slot", "shard")
    rows = store.spark.range(1).select(F.lit(version).alias("version"), shards)
    (store.append if store.exists(SLOT_MAP) else store.replace)(rows, SLOT_MAP)


def shard_by_slots(records: DataFrame, store: TableStore, size: Column, shards: int = 8,
                   key: tuple[str, ...] = ("doc_id",), slots: int = SLOTS) -> DataFrame:
    """Add virtual_slot, shard and the record's place in its shard to every record.

    The slot map in ``store`` is edited for the records' bytes and saved as a new version; a
    first run starts from slots dealt round. Places run from 0 without gaps, slot by slot and
    by key inside a slot. Rows with equal keys share a slot, also those whose key is missing. The
    records' own columns of the added names are kept as own_virtual_slot, own_shard and own_place.
    """
    added = ("virtual_slot", "shard", "place")
    records = records.withColumn("_size", size)
    records = records.withColumnsRenamed({c: f"own_{c}" for c in added})
    key = tuple(f"own_{c}" if c in added else c for c in key)
    keyed = records.withColumn("virtual_slot", slot_of(*key, slots=slots))
    totals = {r.virtual_slot: r for r in keyed.groupBy("virtual_slot").agg(
        F.sum("_size").alias("bytes"), F.count("*").alias("n")).collect()}  # at most ``slots`` rows
    version, before = current_map(store) or (0, [s % shards for s in range(slots)])
    shard_of = rebalanced(before, [totals[s].bytes if s in totals else 0 for s in range(slots)], shards)
    save_map(store, version + 1, shard_of)
    first, filled = [], [0] * shards
    for slot, shard in enumerate(shard_of):
        first.append(filled[shard])
        filled[shard] += totals[slot].n if slot in totals else 0
    inside = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(*key)) - 1
    return keyed.drop("_size").withColumns({"shard": F.get(F.lit(shard_of), F.col("virtual_slot")),
                           "place": F.get(F.lit(first), F.col("virtual_slot")).cast("long") + inside})


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    out = shard_by_slots(docs, TableStore(spark, new_location(spark, "shards")), F.col("size"), shards=8)
    return out.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"),
                      F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
