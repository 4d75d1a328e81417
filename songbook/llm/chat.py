"""Turn chat records of many layouts into one marked-up training format.

Chat data comes as prompt and completion pairs, instructions with outputs, or
message lists.  A record's layout is recognised by a hash of its nested field
paths.  The hash selects a declarative mapping that lists where the turns are.
Adding a layout means adding a line to ``LAYOUTS``.

Format: ``<turn:ROLE>\\nTEXT</turn>\\n`` for each turn.  Inside roles and texts
``\\`` becomes ``\\b``, ``<`` becomes ``\\l`` and ``>`` in roles ``\\g``, so no text can
look like a marker and reading back gives the exact original.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role:string,text:string>>"
SEGMENTS = "array<struct<text:string,learn:boolean>>"
END = "</turn>\n"


@dataclass(frozen=True)
class Layout:
    """An example record, and the turns in it.

    ``turns`` pairs a role with the path of its text.  ``messages`` instead
    names a list, with the fields that hold each message's role and text.
    """

    example: str
    turns: tuple[tuple[str, str], ...] = ()
    messages: tuple[str, str, str] | None = None


LAYOUTS = [
    Layout('{"prompt": "", "completion": ""}', (("user", "$.prompt"), ("assistant", "$.completion"))),
    Layout('{"instruction": "", "output": ""}', (("user", "$.instruction"), ("assistant", "$.output"))),
    Layout(
        '{"system": "", "instruction": "", "output": ""}',
        (("system", "$.system"), ("user", "$.instruction"), ("assistant", "$.output")),
    ),
    Layout('{"messages": [{"role": "", "content": ""}]}', messages=("$.messages", "role", "content")),
    Layout('{"conversation": {"turns": [{"from": "", "value": ""}]}}', messages=("$.conversation.turns", "from", "value")),
]


def layout_hash(record: Column) -> Column:
    """Hash of a JSON record's nested field paths; scalar types do not matter."""
    schema = F.schema_of_variant(F.try_parse_json(record))
    return F.xxhash64(F.regexp_replace(schema, r": [A-Z]+(\(\d+,\s*\d+\))?(?=[,>])", ""))


def _mapped(variant: Column, layout: Layout) -> Column:
    if layout.messages:
        path, role, text = layout.messages
        items = F.try_variant_get(variant, path, f"array<struct<`{role}`:string,`{text}`:string>>")
        turns = F.transform(items, lambda m: F.struct(m[role].alias("role"), m[text].alias("text")))
    else:
        turns = F.array(
            *[
                F.struct(F.lit(role).alias("role"), F.try_variant_get(variant, path, "string").alias("text"))
                for role, path in layout.turns
            ]
        )
    return turns.cast(TURNS)


def canonical_turns(record: Column, layouts: list[Layout] = LAYOUTS) -> Column:
    """The record's turns as (role, text); NULL for a layout without a mapping."""
    variant, found, out = F.try_parse_json(record), layout_hash(record), F.lit(None).cast(TURNS)
    for layout in layouts:
        out = F.when(found == layout_hash(F.lit(layout.example)), _mapped(variant, layout)).otherwise(out)
    return out


def escape(text: Column) -> Column:
    return F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\b")), F.lit("<"), F.lit("\\l"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\l"), F.lit("<")), F.lit("\\b"), F.lit("\\"))


def _segments(turn: Column) -> Column:
    role = F.replace(escape(turn["role"]), F.lit(">"), F.lit("\\g"))
    parts = [
        (F.concat(F.lit("<turn:"), role, F.lit(">\n")), F.lit(False)),
        (escape(turn["text"]), F.coalesce(turn["role"] == "assistant", F.lit(False))),
        (F.lit(END), F.lit(False)),
    ]
    return F.array(*[F.struct(text.alias("text"), learn.alias("learn")) for text, learn in parts])


def format_chats(records: DataFrame, layouts: list[Layout] = LAYOUTS) -> DataFrame:
    """One formatted text per conversation.

    ``records`` holds (conv_id, seq, record): JSON records that make up a
    conversation in ``seq`` order; records with equal ``seq`` follow each other by
    content.  Returns conv_id, ``formatted``, ``segments`` (the same text in
    pieces, marking those that a model learns from: assistant texts) and
    ``n_unmapped``, the number of records that could not be read or have an unknown
    layout; those add no turns.  NULL roles and texts count as empty.
    A NULL conv_id is one conversation.
    """
    turns = canonical_turns(F.col("record"), layouts)
    pieces = F.flatten(F.transform(F.coalesce(turns, F.array().cast(TURNS)), _segments)).cast(SEGMENTS)
    per_record = records.select(
        "conv_id", F.struct("seq", pieces.alias("segments")).alias("part"), turns.isNull().cast("long").alias("unmapped")
    )
    whole = per_record.groupBy("conv_id").agg(
        F.flatten(F.transform(F.sort_array(F.collect_list("part")), lambda p: p["segments"])).alias("segments"),
        F.sum("unmapped").alias("n_unmapped"),
    )
    formatted = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    return whole.select("conv_id", formatted.alias("formatted"), "segments", "n_unmapped")


def read_turns(formatted: Column) -> Column:
    """Read the turns back from a formatted text, exactly as they were."""

    def turn(part: Column) -> Column:
        head = F.instr(part, ">\n")
        role = F.replace(F.substring(part, F.lit(7), head - 7), F.lit("\\g"), F.lit(">"))
        body = F.substring(part, head + 2, F.length(part))
        return F.struct(unescape(role).alias("role"), unescape(body).alias("text"))

    parts = F.split(formatted, END, -1)
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def chat_digests(chats: DataFrame) -> DataFrame:
    """Sizes and digests of formatted chats, all read back from the output."""
    turns = read_turns(F.col("formatted"))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.transform(F.filter("segments", lambda s: s["learn"]), lambda s: unescape(s["text"]))
    return (
        chats.withColumn("turns", turns)
        .withColumn("learned", F.array_join(learned, ""))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
            F.length("learned").cast("long").alias("loss_chars"),
            F.sha2("learned", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )
