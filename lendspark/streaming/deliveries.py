"""Streaming jobs over delivery files as they land.

Delivery files land as Parquet files in one folder, one file per delivery, and are read with
Structured Streaming's file source. Each job keeps its progress in a checkpoint folder, so a
restart resumes after the last committed micro-batch:

* ``start_fact_append`` takes whole delivery files, up to 64 per micro-batch, and appends the
  newly issued loans of each to the fact. The append is tagged with the batch id, so a batch replayed after a
  crash between the append and the checkpoint commit adds nothing.
* ``start_dedup`` drops re-deliveries of a record seen within the last 30 days, comparing each
  micro-batch with the stored arrivals of that time.
* ``start_daily_status_counts`` counts rows per arrival day and status; every micro-batch's
  updated counts are stored under its batch id and the newest value per key wins.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType

from lendspark.functions.keys import row_digest
from lendspark.operators.loads import high_water_mark
from lendspark.operators.models import fct_loans
from lendspark.operators.staging import stage_loans
from lendspark.schema import DROP_COLUMNS, FACT_COLUMNS, RAW_COLUMNS
from lendspark.sources.store import TableStore


def delivery_stream(spark: SparkSession, landing: str, schema: StructType,
                    files_per_batch: int | None = 1) -> DataFrame:
    """Rows of landed delivery files, oldest file first, ``files_per_batch`` files per batch."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing).select(*DROP_COLUMNS, *RAW_COLUMNS)


def run_trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def batch_tag(spark: SparkSession, checkpoint: str, batch_id: int) -> str:
    """A name for a micro-batch that only a replay of it shares.

    Batch numbers start again with every new checkpoint, so the name includes the identity that
    Spark stores in the checkpoint.
    """
    stream = json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]
    return f"{stream}-{batch_id}"


# -- appending newly issued loans -----------------------------------------------------------------

def append_files(store: TableStore, batch: DataFrame, fact: str = "fct_loans",
                 loaded_at: str | None = None, tag: str | None = None) -> str | None:
    """Append the newly issued loans of several delivery files as if loaded one file at a time.

    Each file's rows are staged on their own (numbering restarts per file), and a row is
    appended when its issue_date is later than the fact's newest month before its file: the
    larger of the fact's mark and the newest month of earlier files in arrival order. The
    per-file marks come from one small aggregate with a row per file, which is broadcast.
    """
    files = ("file_name", "received_at")
    rows = fct_loans(stage_loans(batch.select(*files, *RAW_COLUMNS), loaded_at, within=files), keep=files)
    loaded = store.read(fact)
    if loaded.isEmpty():
        return None
    mark = high_water_mark(loaded)
    earlier = Window.orderBy("received_at", "file_name").rowsBetween(Window.unboundedPreceding, -1)
    marks = (rows.groupBy(*files).agg(F.max("issue_date").alias("_newest"))
             .select("file_name", F.greatest(mark, F.max("_newest").over(earlier))
                     .alias("_mark")))
    new = rows.join(F.broadcast(marks), "file_name").where(F.col("issue_date") > F.col("_mark"))
    return store.append(new.select(*FACT_COLUMNS), fact, tag=tag)


def start_fact_append(spark: SparkSession, landing: str, schema: StructType, store: TableStore,
                      checkpoint: str, fact: str = "fct_loans", loaded_at: str | None = None,
                      files_per_batch: int = 64, available_now: bool = True) -> StreamingQuery:
    """Append each delivery file's loans issued after the fact's newest month before it.

    The fact must exist. A micro-batch takes up to ``files_per_batch`` whole files, which
    bounds the broadcast table of per-file marks; the checkpoint commits them together, so a
    restart resumes at the first file whose micro-batch did not finish.
    """
    def load(batch: DataFrame, batch_id: int) -> None:
        append_files(store, batch, fact, loaded_at, tag=batch_tag(spark, checkpoint, batch_id))

    stream = delivery_stream(spark, landing, schema, files_per_batch=files_per_batch)
    writer = stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    return run_trigger(writer, available_now).start()


# -- dropping re-deliveries ---------------------------------------------------------------------

ARRIVALS = "delivery_arrivals"
REDELIVERY_DAYS = 30


def mark_redeliveries(batch: DataFrame, known: DataFrame, days: int = REDELIVERY_DAYS) -> DataFrame:
    """The arrivals of a batch, each marked as new or as the re-delivery of an earlier one.

    A row is a re-delivery if a copy with a smaller drop_id arrived at most ``days`` days before it.
    Copies that arrived at the same moment are combined before they are shuffled: only the one with
    the smallest drop_id can be new, and it stands for the others. So what a much-copied record
    brings to one task grows with its arrival times, not with its copies. ``known`` holds the
    arrivals of earlier batches: _digest, received_at and drop_id.
    """
    row = F.struct(*DROP_COLUMNS, *RAW_COLUMNS)
    heads = (batch.groupBy(row_digest().alias("_digest"), "received_at").agg(F.min_by(row, "drop_id").alias("_row"))
             .select("_digest", "received_at", F.col("_row.drop_id").alias("drop_id"), "_row"))
    both = heads.unionByName(known.select("_digest", "received_at", "drop_id"), allowMissingColumns=True)
    first = F.expr(f"min(drop_id) OVER (PARTITION BY _digest ORDER BY received_at "
                   f"RANGE BETWEEN INTERVAL {days} DAYS PRECEDING AND CURRENT ROW)")
    marked = both.withColumn("is_new", first == F.col("drop_id")).where(F.col("_row").isNotNull())
    return marked.select("_row.*", "_digest", F.to_date("received_at").alias("arrival_day"), "is_new")


def start_dedup(spark: SparkSession, landing: str, schema: StructType, store: TableStore, checkpoint: str,
                files_per_batch: int | None = 64, available_now: bool = True) -> StreamingQuery:
    """Store the arrivals of each micro-batch; ``clean_deliveries`` reads those that are new.

    A batch is compared with stored arrivals of the 30 days before its earliest row, so a file that
    comes late is treated like any other, and older arrivals are never read again. What was
    reported as new stays so, also if a copy with a smaller drop_id comes in a later batch. A batch
    is stored in one commit under its own tag: a restart neither loses nor repeats a row.
    """
    if not store.exists(ARRIVALS):
        empty = spark.createDataFrame([], schema)
        store.replace(mark_redeliveries(empty, empty.withColumn("_digest", F.lit(""))), ARRIVALS)

    def save(batch: DataFrame, batch_id: int) -> None:
        earliest = batch.agg(F.to_date(F.min("received_at"))).first()[0]
        if earliest is None:
            return
        recent = F.col("arrival_day") >= F.date_sub(F.lit(earliest), REDELIVERY_DAYS)
        store.append(mark_redeliveries(batch, store.read(ARRIVALS).where(recent)), ARRIVALS,
                     tag=batch_tag(spark, checkpoint, batch_id))

    stream = delivery_stream(spark, landing, schema, files_per_batch=files_per_batch)
    return run_trigger(stream.writeStream.foreachBatch(save).option("checkpointLocation", checkpoint), available_now).start()


def clean_deliveries(store: TableStore) -> DataFrame:
    """The delivered rows that are not re-deliveries, as they arrived."""
    return store.read(ARRIVALS).where("is_new").select(*DROP_COLUMNS, *RAW_COLUMNS)


# -- daily counts ---------------------------------------------------------------------------

def daily_status_counts(stream: DataFrame) -> DataFrame:
    """Rows per one-day arrival window and loan status; the window runs midnight to midnight."""
    return (stream.groupBy(F.window("received_at", "1 day").alias("w"), "loan_status")
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "loan_status", "n_rows"))


def start_daily_status_counts(spark: SparkSession, landing: str, schema: StructType, store: TableStore,
                              checkpoint: str, table: str = "daily_status_counts",
                              available_now: bool = True) -> StreamingQuery:
    """Keep every window's count, late rows included; each batch's updates go to the store."""
    counts = daily_status_counts(delivery_stream(spark, landing, schema, files_per_batch=None))
    if not store.exists(table):
        empty = spark.createDataFrame([], counts.schema.add("batch_id", LongType()))
        store.replace(empty, table)

    def save(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        store.append(rows, table, tag=batch_tag(spark, checkpoint, batch_id))

    writer = (counts.writeStream.outputMode("update").foreachBatch(save)
              .option("checkpointLocation", checkpoint))
    return run_trigger(writer, available_now).start()


def latest_counts(store: TableStore, table: str = "daily_status_counts") -> DataFrame:
    """The newest count of every (window, status) across the stored updates: counts only grow."""
    updates = store.read(table)
    newest = (updates.groupBy("window_start", "loan_status")
              .agg(F.max_by(F.struct("window_end", "n_rows"), "n_rows").alias("_v")))
    return newest.select("window_start", F.col("_v.window_end").alias("window_end"), "loan_status",
                         F.col("_v.n_rows").alias("n_rows"))


# ---------------------------------------------------------------------------------------------
# DuckDB statements of what the streams produce once every delivery file has landed.

def _duck_sql():
    from lendspark.operators.models import FCT_LOANS_SQL, FLAGS_SQL_COLUMNS
    from lendspark.operators.staging import DUCK_RAW_COLUMNS, DUCK_ROW_DIGEST, staged_sql
    from lendspark.schema import FACT_COLUMNS
    fact_cols = ", ".join(FACT_COLUMNS)
    keyed = ", ".join("md5(loan_id) AS " + k for k in ("borrower_id", "credit_profile_id", "product_id"))
    batch = f"""SELECT file_name, received_at, loan_id, {keyed}, issue_date, loan_amount, funded_amount,
  interest_rate, installment, outstanding_principal, total_payment, total_received_principal,
  total_received_interest, recoveries, is_default, is_fully_paid, is_late, is_current, risk_status
FROM (SELECT *, {FLAGS_SQL_COLUMNS} FROM ({staged_sql("loan_drops", ("file_name", "received_at"))}))"""
    append = f"""WITH base AS ({FCT_LOANS_SQL}), batch AS ({batch}),
m0 AS (SELECT max(issue_date) AS m FROM base),
files AS (SELECT file_name, received_at, max(issue_date) AS fm FROM batch GROUP BY 1, 2),
marks AS (SELECT file_name, CASE WHEN (SELECT m FROM m0) IS NULL THEN NULL ELSE greatest((SELECT m FROM m0),
    coalesce(max(fm) OVER (ORDER BY received_at, file_name ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
             (SELECT m FROM m0))) END AS hw FROM files)
SELECT {fact_cols} FROM base
UNION ALL SELECT {fact_cols} FROM batch JOIN marks USING (file_name) WHERE issue_date > hw"""
    dedup = f"""SELECT drop_id, file_name, received_at, {DUCK_RAW_COLUMNS} FROM (
  SELECT *, min(drop_id) OVER (PARTITION BY {DUCK_ROW_DIGEST} ORDER BY received_at
    RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND CURRENT ROW) AS first_id FROM loan_drops)
WHERE first_id = drop_id"""
    daily = """SELECT date_trunc('day', received_at) AS window_start,
  date_trunc('day', received_at) + INTERVAL 1 DAY AS window_end, loan_status, count(*) AS n_rows
FROM loan_drops GROUP BY 1, 2, 3"""
    return append, dedup, daily


STREAM_FACT_APPEND_SQL, STREAM_DEDUP_DELIVERIES_SQL, STREAM_DAILY_STATUS_COUNTS_SQL = _duck_sql()
