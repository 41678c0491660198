"""Reproducible text keys for loan rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendspark.schema import NULL_KEY_TEXT, RAW_COLUMNS

# Separator and NULL marker of the row digest: control characters that loan text never holds.
DIGEST_SEPARATOR = "\x1f"
DIGEST_NULL = "\x1e"


def surrogate_key(*cols: Column | str) -> Column:
    """MD5 hex of the values' text joined by '-', NULL written as a fixed marker.

    The marker keeps (NULL, 'a') and ('a', NULL) apart; the unescaped separator means
    ('a-b', 'c') and ('a', 'b-c') give the same key, which callers number apart.
    """
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(NULL_KEY_TEXT))
             for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def row_digest(cols: Sequence[str] = RAW_COLUMNS) -> Column:
    """MD5 hex over the exact text of every given column; equal rows, NULLs included, share it."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit(DIGEST_NULL)) for c in cols]
    return F.md5(F.concat_ws(DIGEST_SEPARATOR, *parts))


def child_key(parent: Column | str) -> Column:
    """Dimension key derived from a loan_id: the MD5 hex of its text."""
    return surrogate_key(parent)
