"""Readers for the three raw loan tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.schema import RAW_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table stored as Parquet under data_dir."""
    return spark.read.parquet(table_path(data_dir, name))


def loan_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full loan export: 41 text columns, one row per loan record."""
    return read_table(spark, data_dir, "loan_extract").select(*RAW_COLUMNS)


def loan_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Later delivery rows: drop_id, file_name, received_at and the 41 raw columns."""
    return read_table(spark, data_dir, "loan_drops")


def extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed CSV export files: file_id, file_name, received_at, body."""
    return read_table(spark, data_dir, "extract_files")


def raw_part(df: DataFrame) -> DataFrame:
    """Reduce delivery rows, or any wider row set, to the 41 raw loan columns as text.

    Columns that are already text are selected as they are: a no-op cast would add an alias
    per column, and on unions those aliases multiply the optimizer's inferred constraints.
    """
    types = dict(df.dtypes)
    return df.select(*[F.col(c) if types.get(c) == "string" else F.col(c).cast("string").alias(c)
                       for c in RAW_COLUMNS])
