"""CSV loan exports: files on disk, and landed files held as text in a table.

Landed files arrive as rows of (file_id, file_name, received_at, body), one row per file, so a
file is already one unit of work. Records and fields are cut out of each body with Java regular
expressions inside the row, with no shuffle and no Python: a record is a run of unquoted text
and quoted fields up to a line break outside quotes, and a field is a quoted or unquoted run up
to the next comma. Columns are then taken by header name, so files may order their columns
differently or carry extra ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.schema import RAW_COLUMNS

# A quoted field: a quote opens it only where a field starts, and closes it only before a comma
# or a line end. Possessive repeats run in constant stack depth, however many quotes there are.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
# A CSV record: fields up to a line feed outside quoted ones. A field whose quote never closes is
# plain text up to the next comma or line feed, so the records after it stay whole.
_FIELD = rf'(?:{_QUOTED}(?=[,\r\n]|\z)|[^,\n]*+)'
RECORD_PATTERN = rf'{_FIELD}(?:,{_FIELD})*+'
# One field and its comma, matched from where the previous field ended.
FIELD_PATTERN = rf'\G({_QUOTED}(?=,)|[^,]*+),'


def split_records(body: Column) -> Column:
    """Array of the records of a CSV text, line ends and blank lines removed."""
    records = F.regexp_extract_all(body, F.lit(RECORD_PATTERN), 0)
    trimmed = F.transform(records, lambda r: F.regexp_replace(r, r"\r\z", ""))
    return F.filter(trimmed, lambda r: r != "")


def split_fields(record: Column) -> Column:
    """Array of a record's field values: quotes removed, doubled quotes undone, empty as NULL."""
    raw = F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(FIELD_PATTERN), 1)

    def clean(f: Column) -> Column:
        inner = F.replace(F.regexp_extract(f, r'^"([\s\S]*)"\z', 1), F.lit('""'), F.lit('"'))
        text = F.when(f.rlike(rf"^{_QUOTED}\z"), inner).otherwise(f)
        return F.when(text != "", text)

    return F.transform(raw, clean)


def parse_landed_files(files: DataFrame, max_records: int | None = None) -> DataFrame:
    """One row per record: file_id, record_no, the record text, its fields and the header's.

    record_no counts a file's records from 1 in file order; blank lines are not records. With
    ``max_records`` only the first records of each file are cut into fields.
    """
    recs = files.select("file_id", split_records(F.col("body")).alias("_recs"))
    body = F.slice("_recs", 2, F.greatest(F.size("_recs") - 1, F.lit(0)))
    if max_records is not None:
        body = F.slice(body, 1, max_records)
    headed = recs.select("file_id", split_fields(F.col("_recs")[0]).alias("_names"), body.alias("_body"))  # once per file
    exploded = headed.select("file_id", "_names", F.posexplode("_body").alias("_pos", "record"))
    return exploded.select("file_id", (F.col("_pos") + 1).cast("int").alias("record_no"), "record",
                           split_fields(F.col("record")).alias("_fields"), "_names")


def tag_landed_records(files: DataFrame, columns: Sequence[str] = RAW_COLUMNS,
                       max_records: int | None = None) -> DataFrame:
    """Every record of landed CSV files, parsed by header name and tagged for quarantine.

    Columns: file_id, record_no, ``columns`` taken by header name (NULL when the file lacks
    the column), raw_text, and quarantined, true when the record's field count differs from
    its header's. Quarantined records keep their text and have NULL columns.
    """
    parsed = parse_landed_files(files, max_records).withColumn("quarantined", F.size("_fields") != F.size("_names"))

    def pick(c: str) -> Column:
        at = F.array_position("_names", F.lit(c)).cast("int")
        return F.when(~F.col("quarantined") & (at > 0), F.element_at("_fields", F.greatest(at, F.lit(1)))).alias(c)

    return parsed.select("file_id", "record_no", *[pick(c) for c in columns],
                         F.when(F.col("quarantined"), F.col("record")).alias("raw_text"), "quarantined")


def ingest_landed_files(files: DataFrame, columns: Sequence[str] = RAW_COLUMNS,
                        max_records: int | None = None) -> tuple[DataFrame, DataFrame]:
    """(rows, quarantine) of landed CSV files; see ``tag_landed_records``."""
    tagged = tag_landed_records(files, columns, max_records)
    rows = tagged.where(~F.col("quarantined")).select("file_id", "record_no", *columns)
    quarantine = tagged.where("quarantined").select("file_id", "record_no", "raw_text")
    return rows, quarantine


def read_csv(spark: SparkSession, path: str, infer: bool = False, multi_line: bool = True) -> DataFrame:
    """CSV files with a header line, read as text by header name.

    Quoted fields may hold commas, doubled quotes and line breaks. Multi-line reading keeps a
    file in one task, so convert large exports to Parquet once and read that afterwards.
    """
    return (spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line)
            .option("mode", "PERMISSIVE").option("inferSchema", infer)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def csv_head(spark: SparkSession, path: str, n: int = 100_000) -> DataFrame:
    """The first n records of a CSV file, for a quick profile.

    Record order is file order only for one file read in one task (multi-line reading keeps a
    file whole); across several files the n records come from whichever files Spark reads first.
    """
    return read_csv(spark, path, multi_line=True).limit(n)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV with a header, keeping outer spaces in values, replacing the folder."""
    (df.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
