"""Parquet tables under one root folder, replaced and appended atomically.

A table is a folder of segments. Each write goes to a new segment folder and becomes visible
only once Spark's job commit has written its ``_SUCCESS`` marker, so a failed or interrupted
write never shows half its rows and never hides the previous contents. A replace starts a new
base segment; an append adds a segment after it. Readers take the newest committed base and
the committed appends that follow it.

Single partitions can be replaced too: such a segment holds whole partitions, and readers pass
over the rows that earlier segments have for them. All its partitions switch with its commit.

Appends may carry a tag (for example a streaming batch id). An append whose tag is already
committed after the current base is skipped, which makes re-running a batch after a restart
add nothing.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_SEGMENT = re.compile(r"^(\d{20})-([rap])-([A-Za-z0-9_.=-]+)$")

CODEC = "zstd"  # half the size of Spark's default for the tables' many hash keys

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"  # how Spark names the folder of rows without a value


@dataclass(frozen=True)
class Segment:
    name: str
    seq: int
    kind: str
    tag: str


class TableStore:
    """Named Parquet tables kept as committed segments under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file system -----------------------------------------------------------------------
    def _path(self, *parts: str):
        jvm = self.spark._jvm
        return jvm.org.apache.hadoop.fs.Path("/".join([self.root, *parts]))

    def _fs(self):
        conf = self.spark._jsc.hadoopConfiguration()
        return self._path().getFileSystem(conf)

    def location(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _segments(self, name: str) -> list[Segment]:
        fs = self._fs()
        table = self._path(name)
        if not fs.exists(table):
            return []
        found = []
        for status in fs.listStatus(table):
            if not status.isDirectory():
                continue
            m = _SEGMENT.match(status.getPath().getName())
            if m and fs.exists(self._path(name, m.group(0), "_SUCCESS")):
                found.append(Segment(m.group(0), int(m.group(1)), m.group(2), m.group(3)))
        return sorted(found, key=lambda s: s.seq)

    def live_segments(self, name: str) -> list[Segment]:
        """Committed segments that make up the table now: the newest base and later appends."""
        segs = self._segments(name)
        bases = [i for i, s in enumerate(segs) if s.kind == "r"]
        if not bases:
            return []
        return segs[bases[-1]:]

    def exists(self, name: str) -> bool:
        return bool(self.live_segments(name))

    def _partitions(self, name: str, segment: Segment, column: str) -> list[str]:
        """The partition values that a segment has rows for, as they stand in its folder names."""
        folders = [s.getPath().getName() for s in self._fs().listStatus(self._path(name, segment.name)) if s.isDirectory()]
        return [f.split("=", 1)[1] for f in folders if f.startswith(f"{column}=")]

    # -- reads -----------------------------------------------------------------------------
    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        segs = self.live_segments(name)
        if not segs:
            raise FileNotFoundError(f"table {name} does not exist under {self.root}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        paths = [self.location(name) + "/" + s.name for s in segs]
        if len(paths) == 1:
            return reader.parquet(paths[0])
        return reader.parquet(*paths)

    def read_partitioned(self, name: str, column: str, schema: StructType) -> DataFrame:
        """The rows of a table partitioned by the text ``column``, with replaced partitions left out.

        ``schema`` is the whole table's. Values must be plain text without characters that paths escape.
        """
        replaced, parts = [], []
        for segment in reversed(self.live_segments(name)):
            rows = self.spark.read.schema(schema).parquet(f"{self.location(name)}/{segment.name}").select(*schema.names)
            parts.append(rows.where(~F.coalesce(F.col(column), F.lit(NULL_PARTITION)).isin(replaced)) if replaced else rows)
            if segment.kind == "p":
                replaced += self._partitions(name, segment, column)
        if not parts:
            raise FileNotFoundError(f"table {name} does not exist under {self.root}")
        return reduce(DataFrame.unionByName, parts)

    # -- writes ----------------------------------------------------------------------------
    def _new_segment(self, name: str, kind: str, tag: str | None) -> str:
        tag = tag or uuid.uuid4().hex[:12]
        return f"{self.location(name)}/{time.time_ns():020d}-{kind}-{tag}"

    def replace(self, df: DataFrame, name: str, partition_by: Sequence[str] = (),
                sort_within: Sequence[str] = (), max_file_rows: int = 0) -> str:
        """Write df as the table's new contents; readers switch only after the commit.

        ``max_file_rows`` limits the rows of a file; 0 sets no limit.
        """
        path = self._new_segment(name, "r", None)
        if sort_within:
            df = df.sortWithinPartitions(*sort_within)
        writer = df.write.mode("errorifexists").option("compression", CODEC).option("maxRecordsPerFile", max_file_rows)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def replace_partitions(self, df: DataFrame, name: str, column: str) -> str:
        """Replace every partition of ``column`` that df has rows for; the others stay as they are."""
        path = self._new_segment(name, "p", None)
        df.write.mode("errorifexists").option("compression", CODEC).partitionBy(column).parquet(path)
        return path

    def append(self, df: DataFrame, name: str, tag: str | None = None, partition_by: Sequence[str] = ()) -> str | None:
        """Add df's rows to an existing table; skipped when the tag is already committed."""
        live = self.live_segments(name)
        if not live:
            raise FileNotFoundError(f"table {name} does not exist under {self.root}")
        if tag is not None and any(s.kind == "a" and s.tag == tag for s in live):
            return None
        path = self._new_segment(name, "a", tag)
        df.write.mode("errorifexists").option("compression", CODEC).partitionBy(*partition_by).parquet(path)
        return path
