"""Staging: type, rename and key raw loan rows.

``typed_loans`` is the projection alone and is what the reports use, since they never need
``loan_id``. ``stage_loans`` adds the key. The natural key (``loan_hash``) hashes the raw text
of twelve loan-term columns; rows that share it are numbered 1..k and the number joins the hash
in ``loan_id``, so every row keeps a unique, reproducible id.

Numbering is skew-safe. One hash may hold a large share of all rows, so rows are not sent to
one task per hash. Each row's salt is a prefix of its content digest; rows are counted per
(hash, salt), a running offset per hash is taken over those small counts, and rows are
numbered inside (hash, salt) from that offset. Ordering by digest within a hash gives the same
numbers as one window over the whole hash would, and identical rows, which share a digest,
are interchangeable.

Hardly any loan shares its hash with another. Which hashes are shared is found first, from the
hashes alone, and only rows that may share theirs are shuffled and numbered. Every other row is
the first of its hash and is typed where it is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendspark.functions.keys import row_digest, surrogate_key
from lendspark.functions.parsing import (
    parse_month,
    parse_percent,
    parse_term,
    safe_double,
    safe_int,
)
from lendspark.schema import (
    DOUBLE_COLUMNS,
    INT_COLUMNS,
    KEY_COLUMNS,
    MONTH_ABBREVIATIONS,
    MONTH_COLUMNS,
    NULL_KEY_TEXT,
    PERCENT_COLUMNS,
    RAW_COLUMNS,
    STAGED_FROM_RAW,
)

DEFAULT_LOADED_AT = "2024-01-01 00:00:00"

STAGED_COLUMNS: tuple[str, ...] = tuple(s for s, _ in STAGED_FROM_RAW)


def staged_expr(staged: str, raw: str) -> Column:
    """The staging expression of one column."""
    if staged == "term_months":
        return parse_term(raw)
    if staged in PERCENT_COLUMNS:
        return parse_percent(raw)
    if staged in DOUBLE_COLUMNS:
        return safe_double(raw)
    if staged in INT_COLUMNS:
        return safe_int(raw)
    if staged in MONTH_COLUMNS:
        return parse_month(raw)
    return F.col(raw).cast("string")


def loaded_at_column(raw: DataFrame, loaded_at: str | None) -> Column:
    if "_loaded_at" in raw.columns and loaded_at is None:
        return F.col("_loaded_at").cast("timestamp_ntz")
    return F.lit(loaded_at or DEFAULT_LOADED_AT).cast("timestamp_ntz")


def typed_loans(raw: DataFrame, loaded_at: str | None = None) -> DataFrame:
    """The 39 staged columns and _loaded_at, one row per raw row, without a key."""
    return raw.select(*[staged_expr(s, r).alias(s) for s, r in STAGED_FROM_RAW],
                      loaded_at_column(raw, loaded_at).alias("_loaded_at"))


def loan_hash() -> Column:
    """Natural key: MD5 over the raw text of the twelve loan-term columns."""
    return surrogate_key(*KEY_COLUMNS)


def number_records(records: DataFrame, keys: list[str], order: list[str], copies: str,
                   salt_chars: int = 3) -> DataFrame:
    """Give each distinct record the first rank of its copies within its key group.

    ``records`` holds one row per distinct record with its number of ``copies``; ranks run
    over copies in ``order`` (the digest first), so a record with c copies owns ranks
    start+1 .. start+c. A prefix of the digest is the salt, so one group is spread over up to
    16**salt_chars tasks.
    """
    salted = records.withColumn("_salt", F.substring(order[0], 1, salt_chars)).repartition(*keys, "_salt")
    sums = salted.groupBy(*keys, "_salt").agg(F.sum(copies).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*keys, "_salt", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    earlier = Window.partitionBy(*keys, "_salt").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (salted.join(offsets, [*keys, "_salt"])
            .withColumn("_start", F.col("_offset") + F.coalesce(F.sum(copies).over(earlier), F.lit(0)))
            .drop("_salt", "_offset"))


def expand_copies(numbered: DataFrame, copies: str, start: str, out: str, chunk: int) -> DataFrame:
    """One row per copy with its rank; a record with many copies is expanded by many tasks.

    Records with at most ``chunk`` copies are expanded where they are. Larger ones are first
    cut into chunks of ranks, which are spread over tasks before being expanded.
    """
    def ranks(lo: Column, hi: Column) -> Column:
        return F.explode(F.sequence(lo, hi)).alias("_k")

    small = numbered.where(F.col(copies) <= chunk).select("*", ranks(F.lit(1).cast("long"), F.col(copies)))
    big = (numbered.where(F.col(copies) > chunk)
           .select("*", F.explode(F.sequence(F.lit(0).cast("long"),
                                             ((F.col(copies) - 1) / chunk).cast("long"))).alias("_chunk"))
           .repartition("_chunk", start)
           .select("*", ranks(F.col("_chunk") * chunk + 1, F.least((F.col("_chunk") + 1) * chunk, F.col(copies))))
           .drop("_chunk"))
    return small.unionByName(big).withColumn(out, F.col(start) + F.col("_k")).drop("_k")


BITMAP = 32768  # bits that one row of Spark's bitmap functions holds


def shares_key(rows: DataFrame, keys: list[str], blocks: int = 2048) -> Column:
    """Whether another row may have the same values in ``keys``; never false for rows that share them.

    Shared keys are marked in a table of ``blocks`` * 32768 bits, whose size doesn't depend on their
    number. A key that merely shares a bit with one of them is taken for shared too.
    """
    place = F.pmod(F.xxhash64(*keys), F.lit(blocks * BITMAP))
    block, bit = F.floor(place / BITMAP), place % BITMAP
    shared = (rows.groupBy(F.xxhash64(*keys).alias("_key")).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
              .select(F.pmod("_key", F.lit(blocks * BITMAP)).alias("_place"))
              .select(F.floor(F.col("_place") / BITMAP).alias("_block"), (F.col("_place") % BITMAP).alias("_bit")))
    every = rows.sparkSession.range(blocks).select(F.col("id").alias("_block"), F.lit(None).cast("long").alias("_bit"))
    marked = shared.unionByName(every).groupBy("_block").agg(
        F.when(F.count("_bit") > 0, F.bitmap_construct_agg("_bit")).alias("_bits"))
    table = marked.agg(F.sort_array(F.collect_list(F.struct("_block", "_bits"))).alias("_all")).select("_all._bits").scalar()

    byte = F.substring(F.get(table, block.cast("int")), (F.floor(bit / 8) + 1).cast("int"), F.lit(1))
    return F.coalesce(F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int")) == 1, F.lit(False))


def stage_loans(raw: DataFrame, loaded_at: str | None = None, within: tuple[str, ...] = (),
                chunk: int = 100_000) -> DataFrame:
    """41 staged columns: loan_id, the 39 typed columns and _loaded_at; one row per raw row.

    ``within`` names columns, such as a delivery file, inside which numbering restarts as if
    each group were staged alone; they lead the output columns.

    Rows whose natural key no other row has are typed where they are read. Of the others, exact
    copies are interchangeable, so they are first combined into one row with a count (map-side,
    so a record copied very many times never reaches one task in full). Distinct records are numbered by digest within their natural key, typed once, and
    expanded back into their copies with consecutive numbers. The ranks equal a window over
    all rows ordered by the digest.
    """
    carry = ["_loaded_at"] if "_loaded_at" in raw.columns else []
    keys = [*within, "loan_hash"]
    keyed = raw.select(*within, loan_hash().alias("loan_hash"), *RAW_COLUMNS, *carry)
    # A random part that is always true keeps Spark from moving this test below the hash. There it would
    # name all key columns, and the optimizer's inferred constraints would multiply with each of them.
    shared = shares_key(keyed, keys) & (F.rand(0) >= 0)

    def typed(rows: DataFrame, *numbering: str) -> DataFrame:
        return rows.select(*keys, *numbering, *[staged_expr(s, r).alias(s) for s, r in STAGED_FROM_RAW],
                           loaded_at_column(rows, loaded_at).alias("_loaded_at"))

    # The raw columns are grouping keys (the digest already decides the group), which keeps
    # this a hash aggregation with only a counter per record.
    records = (keyed.where(shared).withColumn("_digest", row_digest(RAW_COLUMNS)).groupBy(*keys, "_digest", *carry, *RAW_COLUMNS)
               .agg(F.count(F.lit(1)).alias("_copies")))
    numbered = number_records(records, keys, ["_digest", *carry], "_copies")
    together = expand_copies(typed(numbered, "_copies", "_start"), "_copies", "_start", "_rank", chunk).drop("_copies", "_start")
    alone = typed(keyed.where(~shared)).withColumn("_rank", F.lit(1).cast("long"))
    return alone.unionByName(together).select(*within, surrogate_key("loan_hash", "_rank").alias("loan_id"),
                                              *STAGED_COLUMNS, "_loaded_at")


# ---------------------------------------------------------------------------------------------
# The same staging written as DuckDB SQL, used by the tests as an independent statement of
# what the Spark plans compute. {source} names a relation with the 41 raw columns.

def _duck_number(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*') "
            f"THEN TRY_CAST(trim({c}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END")


def _duck_int(c: str) -> str:
    return f"TRY_CAST(round({_duck_number(c)}) AS INTEGER)"


def _duck_month(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{{4}}') "
            f"THEN make_timestamp(CAST(substr({c}, 5, 4) AS BIGINT), "
            f"CAST((instr('{MONTH_ABBREVIATIONS}', substr({c}, 1, 3)) + 2) // 3 AS BIGINT), 1, 0, 0, 0) END")


def duck_staged_expr(staged: str, raw: str) -> str:
    if staged == "term_months":
        return _duck_int(f"trim(replace(CAST({raw} AS VARCHAR), 'months', ''))")
    if staged in PERCENT_COLUMNS:
        return _duck_number(f"replace(CAST({raw} AS VARCHAR), '%', '')")
    if staged in DOUBLE_COLUMNS:
        return _duck_number(raw)
    if staged in INT_COLUMNS:
        return _duck_int(raw)
    if staged in MONTH_COLUMNS:
        return _duck_month(raw)
    return raw


def duck_month(c: str) -> str:
    return _duck_month(c)


DUCK_LOAN_HASH = "md5(concat_ws('-', " + ", ".join(
    f"coalesce(CAST({c} AS VARCHAR), '{NULL_KEY_TEXT}')" for c in KEY_COLUMNS) + "))"

DUCK_ROW_DIGEST = "md5(concat_ws(chr(31), " + ", ".join(
    f'coalesce(CAST("{c}" AS VARCHAR), chr(30))' for c in RAW_COLUMNS) + "))"

DUCK_RAW_COLUMNS = ", ".join(f'"{c}"' for c in RAW_COLUMNS)

DUCK_TYPED_COLUMNS = ",\n    ".join(f"{duck_staged_expr(s, r)} AS {s}" for s, r in STAGED_FROM_RAW)

# Typed loans (no key) from {source}; _loaded_at is the fixed load time of the tests.
TYPED_LOANS_SQL = (
    "SELECT\n    " + DUCK_TYPED_COLUMNS +
    f",\n    TIMESTAMP '{DEFAULT_LOADED_AT}' AS _loaded_at\nFROM {{source}}"
)

def staged_sql(source: str, group_cols: tuple[str, ...] = ()) -> str:
    """Staged loans with loan_id from ``source``; numbering restarts within ``group_cols``.

    The grouping columns, for example a delivery file, lead the output columns.
    """
    lead = "".join(f"{c}, " for c in group_cols)
    return f"""
SELECT {lead}md5(loan_hash || '-' || CAST(rn AS VARCHAR)) AS loan_id, {", ".join(STAGED_COLUMNS)}, _loaded_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY {lead}loan_hash ORDER BY row_digest) AS rn
  FROM (
    SELECT {lead}{DUCK_LOAN_HASH} AS loan_hash, {DUCK_ROW_DIGEST} AS row_digest,
    {DUCK_TYPED_COLUMNS},
    TIMESTAMP '{DEFAULT_LOADED_AT}' AS _loaded_at
    FROM {source}
  )
)"""


# Staged loans with loan_id from {source}.
STAGED_LOANS_SQL = staged_sql("{source}")

# Matured raw rows of loan_extract with issue_date as DATE.
MATURED_LOANS_SQL = f"""
SELECT {DUCK_RAW_COLUMNS}, CAST({_duck_month("issue_d")} AS DATE) AS issue_date
FROM loan_extract
WHERE {_duck_month("issue_d")} <= (SELECT max({_duck_month("issue_d")}) FROM loan_extract) - INTERVAL 60 MONTH"""

STAGE_LOANS_SQL = STAGED_LOANS_SQL.replace("{source}", "loan_extract")
