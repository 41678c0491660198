"""Bringing late and updated loans into a fact that is otherwise only appended to.

An append load takes only loans issued after the newest loaded month, so the months before fall
behind the records received for them. The fact is kept in partitions by issue month. A backfill
compares each month's rows with the records received, and builds anew only the months that differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendspark.functions.classify import is_default
from lendspark.functions.parsing import parse_month, year_month
from lendspark.operators.loads import fct_rebuild_reconciliation
from lendspark.operators.models import fct_loans
from lendspark.operators.staging import stage_loans
from lendspark.sources.store import TableStore

MONTHLY_FACT = "fct_loans_by_month"
MONTH = "year_month"


def with_month(fact: DataFrame) -> DataFrame:
    """Fact rows with the issue month that partitions them; rows without a date share one partition."""
    return fact.withColumn(MONTH, year_month("issue_date"))


def read_monthly(store: TableStore, schema: StructType) -> DataFrame:
    """The partitioned fact; ``schema`` is that of its rows with their month."""
    return store.read_partitioned(MONTHLY_FACT, MONTH, schema)


def month_report(received: DataFrame, fact: DataFrame) -> DataFrame:
    """Rows and defaults of each issue month among the received records and in the fact.

    A full rebuild has one row per record, so its figures come from the records without building it.
    """
    rebuilt = received.select(parse_month("issue_d").alias("issue_date"), is_default("loan_status").alias("is_default"))
    return fct_rebuild_reconciliation(rebuilt, fact)


def backfill_months(store: TableStore, received: DataFrame, schema: StructType, loaded_at: str | None = None) -> list[str | None]:
    """Replace each month of the fact that lacks received records; returns those months.

    All rows of such a month are staged together, so they are numbered as in a full rebuild. A
    natural key includes the issue month and never spans two of them. All months switch in one
    commit, and a month that agrees is left alone, so another run writes nothing.
    """
    report = month_report(received, read_monthly(store, schema))
    behind = [r[MONTH] for r in report.where("missing_rows <> 0").select(MONTH).collect()]  # at most the calendar's months
    if behind:
        month = year_month(parse_month("issue_d"))
        named = [m for m in behind if m is not None]
        wanted = F.coalesce(month.isin(named), F.lit(None in behind)) if named else month.isNull()
        rows = with_month(fct_loans(stage_loans(received.where(wanted), loaded_at)))
        store.replace_partitions(rows.hint("rebalance", MONTH), MONTHLY_FACT, MONTH)
    return behind
