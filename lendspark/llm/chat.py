"""Formatting conversations for training, whatever layout they come in.

A record's nested field names form its schema fingerprint. The fingerprint selects a
declarative mapping that says where the turns are, and every layout becomes the same list of
turns. A template then writes each turn as ``<turn>role``, a line break, the text and
``</turn>``. A string in a text or role that looks like one of these marks gets a backslash
after its ``<``, one more than it had, so taking one away restores it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<turn>", "</turn>"
TURNS = "array<struct<role string, text string>>"

# Each layout: the fields that tell it, and an SQL expression over the record that gives the turns.
LAYOUTS = {
    "OBJECT<messages: ARRAY<OBJECT<content, role>>>":
        "transform(variant_get(record, '$.messages', 'array<struct<role string, content string>>'), "
        "m -> named_struct('role', m.role, 'text', m.content))",
    "OBJECT<conversations: ARRAY<OBJECT<from, value>>>":
        "transform(variant_get(record, '$.conversations', 'array<struct<from string, value string>>'), "
        "m -> named_struct('role', decode(m.from, 'human', 'user', 'gpt', 'assistant', m.from), 'text', m.value))",
    "OBJECT<prompt, response>":
        "array(named_struct('role', 'user', 'text', variant_get(record, '$.prompt', 'string')), "
        "named_struct('role', 'assistant', 'text', variant_get(record, '$.response', 'string')))",
    "OBJECT<completion, prompt>":
        "array(named_struct('role', 'user', 'text', variant_get(record, '$.prompt', 'string')), "
        "named_struct('role', 'assistant', 'text', variant_get(record, '$.completion', 'string')))",
    "OBJECT<instruction, output>":
        "array(named_struct('role', 'user', 'text', variant_get(record, '$.instruction', 'string')), "
        "named_struct('role', 'assistant', 'text', variant_get(record, '$.output', 'string')))",
    "OBJECT<input, instruction, output>":
        "array(named_struct('role', 'user', 'text', concat_ws('\\n\\n', variant_get(record, '$.instruction', 'string'), "
        "nullif(variant_get(record, '$.input', 'string'), ''))), "
        "named_struct('role', 'assistant', 'text', variant_get(record, '$.output', 'string')))",
}


def field_paths(record: Column) -> Column:
    """The nested field names of a variant record, without the types of their values."""
    return F.regexp_replace(F.schema_of_variant(record), r": (?!OBJECT<|ARRAY<)[A-Z]+(\([0-9,]+\))?", "")


def canonical_turns(records: DataFrame, layouts: dict[str, str] = LAYOUTS) -> DataFrame:
    """Add ``turns``, an array of (role, text), to rows with a variant column ``record``.

    ``layouts`` maps field names, as ``field_paths`` writes them, to SQL expressions. A record
    of no known layout, or none at all, gets NULL; one with an empty list of turns gets that.
    """
    known = records.withColumn("_fingerprint", F.xxhash64(field_paths(F.col("record"))))
    turns = F.lit(None).cast(TURNS)
    for paths, expression in layouts.items():
        turns = F.when(F.col("_fingerprint") == F.xxhash64(F.lit(paths)), F.expr(expression).cast(TURNS)).otherwise(turns)
    return known.withColumn("turns", turns).drop("_fingerprint")


def conversation_records(rows: DataFrame) -> DataFrame:
    """One variant record of messages for each conv_id, from a table with a row for each turn.

    Turns are in order of ``turn``, and of role and text where it repeats. A missing text or role
    is empty. Rows without conv_id form one conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("content"))
    messages = F.transform(F.sort_array(F.collect_list(turn)),
                           lambda m: F.struct(m["role"].alias("role"), m["content"].alias("content")))
    return rows.groupBy("conv_id").agg(messages.alias("messages")).select(
        "conv_id", F.to_variant_object(F.struct("messages")).alias("record"))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*/?turn>)", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*/?turn>)", "<$1")


def format_turns(records: DataFrame, key: str = "conv_id", trained_role: str = "assistant") -> DataFrame:
    """(key, formatted, loss_spans) for each row of ``records`` with its ``turns``.

    loss_spans lists (start, length), in characters of ``formatted``, of every text of the
    trained role. Rows without turns give an empty text and no span.
    """
    role, text = (escape(F.coalesce(F.col(f"t.{x}"), F.lit(""))) for x in ("role", "text"))
    turns = records.select(key, F.posexplode_outer("turns").alias("at", "t")).select(
        key, "at", F.col("t.role").alias("role"), F.concat(F.lit(START), role, F.lit("\n")).alias("head"), text.alias("body"))
    piece = F.when(F.col("at").isNotNull(), F.concat("head", "body", F.lit(END))).otherwise("")
    so_far = Window.partitionBy(key).orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = turns.withColumn("piece", piece).withColumn("end", F.sum(F.length("piece")).over(so_far))
    span = F.when(F.col("role") == trained_role, F.struct(
        (F.col("end") - len(END) - F.length("body")).cast("int").alias("start"), F.length("body").alias("length")))
    parts = F.sort_array(F.collect_list(F.struct("at", "piece")))
    return placed.groupBy(key).agg(F.array_join(F.transform(parts, lambda p: p["piece"]), "").alias("formatted"),
                                   F.sort_array(F.collect_list(span)).alias("loss_spans"))


def read_back(formatted: DataFrame, key: str = "conv_id") -> DataFrame:
    """Counts and digests of what the formatted texts hold, to compare with their source.

    turns_sha256 covers role, line break, text and line break of every turn, loss_sha256 the
    texts under the loss mask, both with escapes undone.
    """
    out = F.col("formatted")
    turns = unescape(F.replace(F.replace(out, F.lit(START), F.lit("")), F.lit(END), F.lit("\n")))
    ends = F.length(out) - F.length(F.replace(out, F.lit(END), F.lit("")))
    masked = F.transform("loss_spans", lambda s: unescape(F.substring(out, s["start"] + 1, s["length"])))
    read = formatted.select(key, "formatted", (ends / len(END)).cast("long").alias("n_turns"), turns.alias("turns"),
                            F.array_join(masked, "").alias("loss"))
    return read.select(key, "n_turns", F.sha2("turns", 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))


def format_conversations(rows: DataFrame) -> DataFrame:
    """Format a table of conversation turns, and read back what the result holds."""
    return read_back(format_turns(canonical_turns(conversation_records(rows))))
