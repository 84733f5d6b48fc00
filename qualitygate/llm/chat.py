"""Chat conversations as training text, with typed content parts and a loss mask.

A message is a list of parts: text, image, audio or document.  Parts are
flattened in order.  Text is written as it is, with control strings escaped;
every attachment becomes a numbered placeholder, its reference is recorded, and
the tokens that the placeholder will expand to are counted.

    <|im_start|>user
    What is this? <|image:0|><|im_end|>
    <|im_start|>assistant
    A heron.<|im_end|>

Control strings start with ``<|``.  In texts, roles and references that start is
escaped by a backslash, and each backslash already standing between ``<`` and
``|`` gets one more, so unescaping gives back every text exactly.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
# Stands for a line break in a role, and between two text parts that follow each other.
LINE_BREAK, NEXT_TEXT = "<|nl|>", "<|part|>"
# Tokens of an attachment's placeholder: for the attachment, and for each unit of its size (tile, second, page).
EXPANSION = {"image": (1, 256), "audio": (2, 25), "document": (2, 700)}
PARTS = "array<struct<kind:string,text:string,ref:string,units:double>>"


def escaped(text: Column) -> Column:
    """A text in which nothing starts with ``<|``."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _plain(said: Column) -> Column:
    """What a message says, without escapes and marks between texts."""
    return F.array_join(F.transform(F.split(said, r"<\|part\|>"), unescaped), "")


def text_part(text: Column) -> Column:
    """The parts of a message that is one text."""
    none = F.lit(None).cast("string")
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), none.alias("ref"), F.lit(0.0).alias("units"))).cast(PARTS)


def _kind(part: Column) -> Column:
    return F.when(part["kind"].isin("text", *EXPANSION), part["kind"]).when(part["text"].isNotNull(), "text").otherwise("document")


def _expanded(part: Column, expansion: Mapping[str, tuple[int, int]]) -> Column:
    tokens = F.lit(0)
    for kind, (base, per_unit) in expansion.items():
        size = F.ceil(F.greatest(F.coalesce(part["units"], F.lit(1.0)), F.lit(0.0)) * per_unit)
        tokens = F.when(_kind(part) == kind, base + size).otherwise(tokens)
    return tokens.cast("long")


def _flattened(parts: Column) -> Column:
    """The parts of a message as one string, in order."""

    def visit(part: Column, at: Column) -> Column:
        after_text = (at > 0) & (_kind(F.get(parts, at - 1)) == "text")
        text = F.concat(F.when(after_text, NEXT_TEXT).otherwise(""), escaped(part["text"]))
        return F.when(_kind(part) == "text", text).otherwise(F.concat(F.lit("<|"), _kind(part), F.lit(":"), at.cast("string"), F.lit("|>")))

    return F.array_join(F.transform(parts, visit), "")


def _attachments(parts: Column, turn: Column, expansion: Mapping[str, tuple[int, int]]) -> Column:
    """Placeholder number, kind, reference and token count of every attachment of a message."""

    def record(part: Column, at: Column) -> Column:
        return F.struct(turn.alias("turn"), at.alias("part"), _kind(part).alias("kind"), part["ref"].alias("ref"), _expanded(part, expansion).alias("tokens"))

    return F.filter(F.transform(parts, record), lambda a: a["kind"] != "text")


def format_conversations(
    messages: DataFrame, trained_role: str = "assistant", expansion: Mapping[str, tuple[int, int]] = EXPANSION
) -> DataFrame:
    """One row per conversation from ``messages`` (conv_id, turn, role, parts).

    Returns ``formatted``; ``loss_spans`` (start from 0 and length, in code
    points) of what messages of ``trained_role`` say; ``attachments`` in order;
    and ``attachment_tokens``.

    A NULL text, role or list of parts is empty; a NULL part is left out.
    Messages are ordered by turn, NULL first; those of one turn by role and
    content, and repeated rows are repeated messages.  Rows without a
    conversation id form one conversation.  A part of an unknown kind is text if
    it has text, else a document.
    """
    given = F.filter(F.coalesce("parts", F.array().cast(PARTS)), lambda p: p.isNotNull())
    rows = messages.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), given.alias("parts"))
    head = F.concat(F.lit(START), F.replace(escaped(F.col("role")), F.lit("\n"), F.lit(LINE_BREAK)), F.lit("\n"))
    rows = rows.select("conv_id", "turn", "role", "parts", head.alias("head"), _flattened(F.col("parts")).alias("said"))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "said")
    size = F.char_length("head") + F.char_length("said") + len(END)
    rows = rows.withColumns({"at": F.row_number().over(in_order), "until": F.sum(size).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))})
    start = F.col("until") - len(END) - F.char_length("said")
    message = F.struct(
        "at",
        F.concat("head", "said", F.lit(END)).alias("written"),
        F.when(F.col("role") == trained_role, F.struct(start.alias("start"), F.char_length("said").cast("long").alias("length"))).alias("span"),
        _attachments(F.col("parts"), F.col("at") - 1, expansion).alias("attachments"),
    )
    talks = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(message)).alias("all"))
    attachments = F.flatten(F.col("all.attachments"))
    return talks.select(
        "conv_id",
        F.array_join("all.written", "").alias("formatted"),
        F.filter("all.span", lambda s: s.isNotNull()).alias("loss_spans"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("attachment_tokens"),
    )


def read_turns(formatted: Column) -> Column:
    """Role and text of every message of a formatted conversation, in order; attachments show as placeholders."""

    def read(message: Column) -> Column:
        end_of_role = F.locate("\n", message)
        role = F.replace(F.substr(message, F.lit(len(START) + 1), end_of_role - len(START) - 1), F.lit(LINE_BREAK), F.lit("\n"))
        return F.struct(unescaped(role).alias("role"), _plain(F.substr(message, end_of_role + 1)).alias("text"))

    messages = F.split(formatted, r"<\|im_end\|>\n")
    return F.transform(F.slice(messages, 1, F.size(messages) - 1), read)


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, without escapes."""
    said = F.transform(spans, lambda s: _plain(F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    return F.array_join(said, "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats conversations (conv_id, turn, role, text) and describes what reads back from the result."""
    messages = conversations.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts"))
    talks = format_conversations(messages)
    talks = talks.withColumns({"turns": read_turns(F.col("formatted")), "loss": loss_text(F.col("formatted"), F.col("loss_spans"))})
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return talks.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        "attachment_tokens",
    )
