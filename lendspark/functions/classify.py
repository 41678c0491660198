"""Risk and repayment classifications of staged loans.

Rules are tried in order and the first match wins. Text comparisons are exact: no trimming or
case folding, so a label with an outer space or other case falls through to the default.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendspark.functions.parsing import first_integer
from lendspark.schema import (
    CURRENT_STATUSES,
    DEFAULT_STATUSES,
    FULLY_PAID_STATUSES,
    GRACE_STATUSES,
    LATE_STATUSES,
)

# Flag name, the statuses that set it, and the risk_status label it maps to.
STATUS_GROUPS: tuple[tuple[str, tuple[str, ...], str], ...] = (
    ("is_fully_paid", FULLY_PAID_STATUSES, "paid"),
    ("is_default", DEFAULT_STATUSES, "default"),
    ("is_late", LATE_STATUSES, "late"),
    ("is_in_grace_period", GRACE_STATUSES, "grace_period"),
    ("is_current", CURRENT_STATUSES, "current"),
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def status_flag(status: Column | str, values: Sequence[str]) -> Column:
    """True when the status is one of the values; never NULL."""
    return F.coalesce(_col(status).isin(*values), F.lit(False))


def status_flags(status: Column | str = "loan_status") -> list[Column]:
    """The five repayment flags, named, in output order."""
    return [status_flag(status, values).alias(name) for name, values, _ in STATUS_GROUPS]


def is_default(status: Column | str = "loan_status") -> Column:
    return status_flag(status, DEFAULT_STATUSES)


def risk_status(status: Column | str = "loan_status") -> Column:
    """paid, default, late, grace_period or current; unknown for anything else."""
    status = _col(status)
    expr = None
    for _, values, label in STATUS_GROUPS:
        cond = status.isin(*values)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise("unknown")


def employment_years(raw: Column | str) -> Column:
    """'n/a' NULL, '< 1 year' 0, '10+ years' 10, otherwise the first integer in the text."""
    raw = _col(raw)
    return (F.when(raw == "n/a", F.lit(None).cast("int"))
            .when(raw == "< 1 year", F.lit(0))
            .when(raw == "10+ years", F.lit(10))
            .otherwise(first_integer(raw)))


def employment_bucket(raw: Column | str, missing_as_unknown: bool = False) -> Column:
    """Employment-length bucket.

    Anything unmatched, a NULL length included, falls in '7-9 years', as the mart has always
    reported it; missing_as_unknown=True sends NULL to 'unknown' instead.
    """
    raw = _col(raw)
    years = first_integer(raw)
    expr = F.when(raw == "n/a", "unknown")
    if missing_as_unknown:
        expr = expr.when(raw.isNull(), "unknown")
    return (expr.when(raw == "< 1 year", "0-1 years")
            .when(years <= 3, "1-3 years")
            .when(years <= 6, "4-6 years")
            .when(raw == "10+ years", "10+ years")
            .otherwise("7-9 years"))


def credit_risk_tier(grade: Column | str = "grade") -> Column:
    grade = _col(grade)
    return (F.when(grade.isin("A", "B"), "low_risk")
            .when(grade.isin("C", "D"), "moderate_risk")
            .when(grade.isin("E", "F", "G"), "high_risk")
            .otherwise("unknown"))


def threshold_bucket(value: Column | str, bounds: Sequence[tuple[float, str]], top: str) -> Column:
    """NULL is 'unknown'; the first bound the value is below names the bucket; else top."""
    value = _col(value)
    expr = F.when(value.isNull(), "unknown")
    for bound, label in bounds:
        expr = expr.when(value < bound, label)
    return expr.otherwise(top)


def dti_bucket(dti: Column | str = "dti") -> Column:
    return threshold_bucket(dti, [(15, "low"), (30, "moderate"), (40, "high")], "very_high")


def utilization_bucket(util: Column | str = "revolving_utilization") -> Column:
    return threshold_bucket(util, [(30, "low"), (60, "moderate")], "high")


def net_loss(defaulted: Column | str = "is_default") -> Column:
    """Principal lost on a defaulted loan after recoveries, never negative; 0 for other loans."""
    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0.0))
    loss = F.greatest(z("funded_amount") - z("total_received_principal") - z("recoveries"), F.lit(0.0))
    return F.when(_col(defaulted), loss).otherwise(F.lit(0.0))
