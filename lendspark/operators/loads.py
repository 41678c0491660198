"""Loading later deliveries into the loan fact, and auditing what a load does with them.

The fact is loaded in one of three ways:

* ``append`` keeps only batch rows issued strictly after the newest month already loaded (the
  high-water mark). Late rows, newer versions of loaded loans and rows without an issue month
  are skipped; ``late_rows_skipped`` lists them so that nothing is lost silently.
* ``upsert`` replaces fact rows by ``loan_id`` and inserts the rest, writing the new fact to a
  new segment that readers switch to on commit.
* ``full_refresh`` rebuilds the fact from every record received so far.

Every write goes through the table store, so a stopped run leaves the previous contents
readable and re-running it neither loses nor doubles rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendspark.functions.keys import row_digest
from lendspark.functions.parsing import parse_month, parse_month_date, year_month
from lendspark.operators.models import fct_loans
from lendspark.operators.staging import loan_hash, stage_loans
from lendspark.sources.inputs import raw_part
from lendspark.sources.store import TableStore
from lendspark.schema import RAW_COLUMNS

FACT = "fct_loans"


def batch_fact(batch_raw: DataFrame, loaded_at: str | None = None) -> DataFrame:
    """Fact rows of a batch staged on its own: numbering runs within the batch only."""
    return fct_loans(stage_loans(raw_part(batch_raw), loaded_at))


def high_water_mark(fact: DataFrame) -> Column:
    """Newest issue_date of a fact, as a scalar column (NULL when empty).

    The value stays in the plan: as a Python datetime it would shift with the session's time zone.
    """
    return fact.select(F.max("issue_date")).scalar()


def newer_fact(store: TableStore, batch_raw: DataFrame, loaded_at: str | None = None, name: str = FACT) -> DataFrame:
    """Fact rows of those batch rows that an append load takes.

    The issue month is part of the natural key, so leaving out older months first changes no number.
    """
    newer = parse_month("issue_d") > high_water_mark(store.read(name))
    return batch_fact(batch_raw.where(newer), loaded_at)


def append_new_issues(store: TableStore, batch: DataFrame, name: str = FACT,
                      tag: str | None = None) -> str | None:
    """Append batch rows issued after the fact's newest month; build in full if no fact exists.

    An existing but empty fact has no high-water mark, and nothing is appended to it.
    """
    if not store.exists(name):
        return store.replace(batch, name)
    fact = store.read(name)
    if fact.isEmpty():
        return None
    return store.append(batch.where(F.col("issue_date") > high_water_mark(fact)), name, tag=tag)


def upsert_by_key(store: TableStore, batch: DataFrame, name: str = FACT, key: str = "loan_id") -> str:
    """Replace fact rows by key and insert new keys, then switch the table to the result."""
    if not store.exists(name):
        return store.replace(batch, name)
    current = store.read(name)
    kept = current.join(batch.select(key).distinct(), key, "left_anti")
    return store.replace(kept.unionByName(batch), name)


def upsert_batch(drops: DataFrame) -> DataFrame:
    """Batch rows for an upsert: delivery rows reduced to the raw columns, exact repeats once."""
    return raw_part(drops).dropDuplicates(list(RAW_COLUMNS))


def full_refresh_raw(extract: DataFrame, drops: DataFrame) -> DataFrame:
    """Every record received so far: the export plus all delivery rows, repeats included."""
    return raw_part(extract).unionByName(raw_part(drops))


def late_rows_skipped(drops: DataFrame, high_water) -> DataFrame:
    """Delivery rows an append load skips: drop_id, file_name, raw issue_d and the reason.

    ``high_water`` is a scalar column or value: the newest issue month of the loaded fact.
    """
    d = parse_month_date("issue_d").cast("timestamp_ntz")
    mark = high_water if isinstance(high_water, Column) else F.lit(high_water)
    reason = (F.when(d.isNull(), "no_issue_date")
              .when(d <= mark.cast("timestamp_ntz"), "not_after_high_water"))
    return (drops.select("drop_id", "file_name", "issue_d", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def newest_issue_month_of(raw: DataFrame):
    """Scalar column: the newest parsable issue month of raw rows, as TIMESTAMP_NTZ."""
    return raw.select(F.max(parse_month_date("issue_d")).cast("timestamp_ntz")).scalar()


def fct_rebuild_reconciliation(full: DataFrame, incremental: DataFrame) -> DataFrame:
    """Rows and defaults per issue month in a full rebuild and in the incremental fact."""
    tagged = (full.select(year_month("issue_date").alias("year_month"), F.lit(True).alias("_full"), "is_default")
              .unionByName(incremental.select(year_month("issue_date").alias("year_month"),
                                              F.lit(False).alias("_full"), "is_default")))
    agg = tagged.groupBy("year_month").agg(
        F.count_if("_full").alias("full_rows"), F.count_if(~F.col("_full")).alias("incremental_rows"),
        F.count_if(F.col("_full") & F.col("is_default")).alias("full_defaults"),
        F.count_if(~F.col("_full") & F.col("is_default")).alias("incremental_defaults"))
    return agg.select("year_month", "full_rows", "incremental_rows",
                      (F.col("full_rows") - F.col("incremental_rows")).alias("missing_rows"),
                      "full_defaults", "incremental_defaults")


def first_deliveries(extract: DataFrame, drops: DataFrame) -> DataFrame:
    """The first delivered row of every loan that the export doesn't hold."""
    rows = drops.select(loan_hash().alias("_hash"), F.struct("received_at", "drop_id").alias("_order"), F.struct(*drops.columns).alias("_row"))
    first = rows.groupBy("_hash").agg(F.min_by("_row", "_order").alias("_row"))
    return first.join(extract.select(loan_hash().alias("_hash")).distinct(), "_hash", "left_anti").select("_row.*")


def drop_file_audit(drops: DataFrame, extract: DataFrame) -> DataFrame:
    """Per delivery file: rows, rows without an issue month, late rows, re-deliveries, known loans.

    A re-delivery repeats all 41 columns of a row with a smaller drop_id. Instead of a window
    per record, which would put every copy of a much-repeated record in one task, the first
    drop_id of each record is found by a grouped minimum and joined back. Known loans are found
    with a semi-join on the distinct natural-key hashes of the export.
    """
    d = parse_month_date("issue_d")
    rows = drops.select("drop_id", "file_name", "received_at", d.alias("_month"),
                        row_digest().alias("_digest"), loan_hash().alias("_hash"))
    first_copy = rows.groupBy("_digest").agg(F.min("drop_id").alias("_first"))
    known = extract.select(loan_hash().alias("_hash")).distinct().withColumn("_known", F.lit(True))
    mark = extract.select(F.max(parse_month_date("issue_d"))).scalar()
    flagged = (rows.join(first_copy, "_digest").join(known, "_hash", "left")
               .select("file_name", "received_at",
                       F.col("_month").isNull().alias("_nomonth"),
                       (F.col("_month") <= mark).alias("_late"),
                       (F.col("drop_id") > F.col("_first")).alias("_redelivered"),
                       F.coalesce(F.col("_known"), F.lit(False)).alias("_known")))
    return flagged.groupBy("file_name").agg(
        F.min("received_at").alias("received_at"), F.count(F.lit(1)).alias("n_rows"),
        F.count_if("_nomonth").alias("no_issue_month"), F.count_if("_late").alias("late_rows"),
        F.count_if("_redelivered").alias("redelivered_rows"), F.count_if("_known").alias("known_loan_rows"))


def status_transitions(extract: DataFrame, drops: DataFrame) -> DataFrame:
    """Roll-rate matrix from the export's status to the latest delivered status of each loan.

    A loan is a natural-key hash held by exactly one export row and at least one delivery row.
    Both sides are reduced to one row per hash by grouped aggregation (the latest delivery by
    ``max_by`` over drop_id), so a hash with many rows is combined map-side.
    """
    src = (extract.select(loan_hash().alias("loan_hash"), "loan_status")
           .groupBy("loan_hash").agg(F.count(F.lit(1)).alias("_n"), F.first("loan_status").alias("from_status"))
           .where(F.col("_n") == 1).drop("_n"))
    latest = (drops.select(loan_hash().alias("loan_hash"), "drop_id", "loan_status")
              .groupBy("loan_hash")
              .agg(F.max_by(F.struct(F.col("loan_status").alias("s")), "drop_id").alias("_latest"))
              .select("loan_hash", F.col("_latest.s").alias("to_status")))
    pairs = src.join(latest, "loan_hash").groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("n_loans"))
    per_from = Window.partitionBy("from_status")
    return pairs.withColumn("share_pct", F.try_divide(F.col("n_loans") * 100.0, F.sum("n_loans").over(per_from)))


# ---------------------------------------------------------------------------------------------
# DuckDB statements.

def _duck_sql():
    from lendspark.operators.models import FCT_LOANS_SQL, fact_sql
    from lendspark.operators.staging import (
        DUCK_LOAN_HASH,
        DUCK_RAW_COLUMNS,
        DUCK_ROW_DIGEST,
        STAGED_LOANS_SQL,
        duck_month,
    )
    existing = f"({FCT_LOANS_SQL})"
    batch = f"({fact_sql(STAGED_LOANS_SQL.replace('{source}', 'loan_drops'))})"
    incremental = (f"SELECT * FROM {existing} UNION ALL SELECT * FROM {batch} "
                   f"WHERE issue_date > (SELECT max(issue_date) FROM {existing})")
    union_raw = f"(SELECT {DUCK_RAW_COLUMNS} FROM loan_extract UNION ALL SELECT {DUCK_RAW_COLUMNS} FROM loan_drops)"
    full = fact_sql(STAGED_LOANS_SQL.replace("{source}", union_raw))
    recon = f"""WITH f AS (SELECT strftime(issue_date, '%Y-%m') AS ym, is_default FROM ({full})),
i AS (SELECT strftime(issue_date, '%Y-%m') AS ym, is_default FROM ({incremental})),
k AS (SELECT ym FROM f UNION SELECT ym FROM i)
SELECT k.ym AS year_month,
  (SELECT count(*) FROM f WHERE f.ym IS NOT DISTINCT FROM k.ym) AS full_rows,
  (SELECT count(*) FROM i WHERE i.ym IS NOT DISTINCT FROM k.ym) AS incremental_rows,
  (SELECT count(*) FROM f WHERE f.ym IS NOT DISTINCT FROM k.ym)
    - (SELECT count(*) FROM i WHERE i.ym IS NOT DISTINCT FROM k.ym) AS missing_rows,
  coalesce((SELECT count_if(is_default) FROM f WHERE f.ym IS NOT DISTINCT FROM k.ym), 0) AS full_defaults,
  coalesce((SELECT count_if(is_default) FROM i WHERE i.ym IS NOT DISTINCT FROM k.ym), 0) AS incremental_defaults
FROM k"""
    hw = f"(SELECT max({duck_month('issue_d')}) FROM loan_extract)"
    late = f"""SELECT drop_id, file_name, issue_d, reason FROM (
  SELECT drop_id, file_name, issue_d, CASE WHEN m IS NULL THEN 'no_issue_date'
    WHEN m <= {hw} THEN 'not_after_high_water' END AS reason
  FROM (SELECT *, {duck_month('issue_d')} AS m FROM loan_drops)) WHERE reason IS NOT NULL"""
    batch_keys = f"(SELECT md5(loan_id) FROM ({STAGED_LOANS_SQL.replace('{source}', 'loan_drops')}))"
    rel = "\nUNION ALL\n".join(
        f"SELECT '{k}' AS relationship, {k} AS from_field FROM ({incremental}) WHERE {k} IS NOT NULL "
        f"AND {k} NOT IN {batch_keys}" for k in ("borrower_id", "credit_profile_id", "product_id"))
    audit = f"""WITH d AS (SELECT drop_id, file_name, received_at, {duck_month('issue_d')} AS m,
    {DUCK_ROW_DIGEST} AS dg, {DUCK_LOAN_HASH} AS h FROM loan_drops),
f AS (SELECT dg, min(drop_id) AS first_id FROM d GROUP BY dg),
k AS (SELECT DISTINCT {DUCK_LOAN_HASH} AS h FROM loan_extract)
SELECT file_name, min(received_at) AS received_at, count(*) AS n_rows, count_if(m IS NULL) AS no_issue_month,
  count_if(coalesce(m <= {hw}, false)) AS late_rows, count_if(drop_id > first_id) AS redelivered_rows,
  count_if(k.h IS NOT NULL) AS known_loan_rows
FROM d JOIN f USING (dg) LEFT JOIN k ON d.h = k.h GROUP BY file_name"""
    trans = f"""WITH s AS (SELECT {DUCK_LOAN_HASH} AS h, min(loan_status) AS from_status FROM loan_extract
    GROUP BY 1 HAVING count(*) = 1),
t AS (SELECT h, loan_status AS to_status FROM (SELECT {DUCK_LOAN_HASH} AS h, loan_status,
    row_number() OVER (PARTITION BY {DUCK_LOAN_HASH} ORDER BY drop_id DESC) AS rn FROM loan_drops) WHERE rn = 1),
p AS (SELECT from_status, to_status, count(*) AS n_loans FROM s JOIN t USING (h) GROUP BY 1, 2)
SELECT from_status, to_status, n_loans,
  100.0 * n_loans / sum(n_loans) OVER (PARTITION BY from_status) AS share_pct FROM p"""
    return incremental, full, recon, late, rel, audit, trans


(INCREMENTAL_FCT_LOAD_SQL, FULL_REFRESH_FCT_LOANS_SQL, FCT_REBUILD_RECONCILIATION_SQL,
 LATE_ROWS_SKIPPED_SQL, CHECK_FACT_RELATIONSHIPS_SQL, DROP_FILE_AUDIT_SQL, STATUS_TRANSITIONS_SQL) = _duck_sql()
