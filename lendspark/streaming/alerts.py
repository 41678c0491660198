"""Early warning: delivered rows that show a known loan in a worse repayment state than before.

Every different version of a loan is stored once, together with the alert it gave, if any. A
micro-batch is compared with the stored versions of its loans and stored in one commit under its own
tag, so a restart neither loses nor repeats an alert.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lendspark.functions.classify import risk_status
from lendspark.functions.keys import row_digest
from lendspark.functions.parsing import safe_double
from lendspark.operators.models import FLAGS_SQL_COLUMNS
from lendspark.operators.staging import DUCK_LOAN_HASH, DUCK_ROW_DIGEST, duck_staged_expr, loan_hash
from lendspark.sources.store import TableStore
from lendspark.streaming.deliveries import batch_tag, delivery_stream, run_trigger

VERSIONS = "loan_versions"
SEVERITY = {"current": 0, "paid": 0, "grace_period": 1, "late": 2, "default": 3}


def _severity(status: str) -> Column:
    return F.create_map(*[F.lit(v) for pair in SEVERITY.items() for v in pair])[F.col(status)]


def _versions(rows: DataFrame, received_at: Column, drop_id: Column) -> DataFrame:
    """The first sighting of each different record; copies are combined before they are shuffled."""
    seen = F.struct(received_at.cast("timestamp_ntz").alias("received_at"), drop_id.cast("long").alias("drop_id"),
                    risk_status("loan_status").alias("risk_status"),
                    (safe_double("funded_amnt") - safe_double("total_rec_prncp")).alias("unpaid_principal"))
    return rows.groupBy(loan_hash().alias("loan_hash"), row_digest().alias("_digest")).agg(F.min(seen).alias("_seen")).select(
        "loan_hash", "_digest", "_seen.*")


def known_loans(extract: DataFrame) -> DataFrame:
    """The versions that an export starts with; ``several`` marks loans that its records can't tell apart."""
    versions = _versions(extract, F.lit(None), F.lit(None))
    several = versions.groupBy("loan_hash").agg((F.count("*") > 1).alias("several"))
    return versions.join(several, "loan_hash").withColumns({"from_status": F.lit(None).cast("string"), "is_alert": F.lit(False)})


def judge_versions(batch: DataFrame, known: DataFrame) -> DataFrame:
    """The new versions in a batch, each with the status before it and whether it got worse.

    Re-deliveries of any earlier version, unknown statuses and loans marked ``several`` are passed over.
    """
    new = (_versions(batch, F.col("received_at"), F.col("drop_id")).where("risk_status <> 'unknown'")
           .join(known.select("loan_hash", "_digest"), ["loan_hash", "_digest"], "left_anti")
           .join(known.where("several").select("loan_hash"), "loan_hash", "left_anti").withColumn("_new", F.lit(True)))
    before = known.where("risk_status <> 'unknown'").join(new.select("loan_hash"), "loan_hash", "left_semi")
    both = new.unionByName(before.select(*new.columns[:-1], F.lit(False).alias("_new")))
    order = Window.partitionBy("loan_hash").orderBy("received_at", "drop_id")
    judged = both.withColumn("from_status", F.lag("risk_status").over(order)).where("_new").drop("_new")
    worse = F.coalesce(_severity("risk_status") > _severity("from_status"), F.lit(False))
    return judged.withColumns({"several": F.lit(False), "is_alert": worse})


def start_delinquency_alerts(landing: str, schema: StructType, store: TableStore, checkpoint: str, extract: DataFrame,
                             files_per_batch: int = 64, available_now: bool = True) -> StreamingQuery:
    """Judge the rows of landed delivery files; ``delinquency_alerts`` reads the alerts.

    ``extract`` holds the loans known before the first delivery and is stored on the first start.
    """
    if not store.exists(VERSIONS):
        store.replace(known_loans(extract), VERSIONS)

    def save(batch: DataFrame, batch_id: int) -> None:
        store.append(judge_versions(batch, store.read(VERSIONS)), VERSIONS, tag=batch_tag(store.spark, checkpoint, batch_id))

    stream = delivery_stream(store.spark, landing, schema, files_per_batch=files_per_batch)
    return run_trigger(stream.writeStream.foreachBatch(save).option("checkpointLocation", checkpoint), available_now).start()


def delinquency_alerts(store: TableStore) -> DataFrame:
    """One row for each delivered version that is worse than the one before it."""
    return store.read(VERSIONS).where("is_alert").select(
        "drop_id", "received_at", "loan_hash", "from_status", F.col("risk_status").alias("to_status"), "unpaid_principal")


_SEEN = (f"{DUCK_LOAN_HASH} AS loan_hash, {DUCK_ROW_DIGEST} AS digest, loan_status, "
         f"{duck_staged_expr('funded_amount', 'funded_amnt')} - {duck_staged_expr('total_received_principal', 'total_rec_prncp')} AS unpaid")
_RANK = "CASE {} WHEN 'grace_period' THEN 1 WHEN 'late' THEN 2 WHEN 'default' THEN 3 ELSE 0 END"
STREAM_DELINQUENCY_ALERTS_SQL = f"""WITH e AS (SELECT {_SEEN} FROM loan_extract),
v AS (SELECT drop_id, received_at, {_SEEN} FROM loan_drops UNION ALL SELECT NULL, NULL, * FROM e),
f AS (SELECT *, {FLAGS_SQL_COLUMNS} FROM v
  QUALIFY row_number() OVER (PARTITION BY loan_hash, digest ORDER BY received_at NULLS FIRST, drop_id) = 1),
p AS (SELECT *, lag(risk_status) OVER (PARTITION BY loan_hash ORDER BY received_at NULLS FIRST, drop_id) AS from_status
  FROM f WHERE risk_status <> 'unknown')
SELECT drop_id, received_at, loan_hash, from_status, risk_status AS to_status, unpaid AS unpaid_principal FROM p
WHERE drop_id IS NOT NULL AND from_status IS NOT NULL AND {_RANK.format("risk_status")} > {_RANK.format("from_status")}
  AND loan_hash NOT IN (SELECT loan_hash FROM e GROUP BY 1 HAVING count(DISTINCT digest) > 1)"""
