"""Formatting conversations as training text.

A turn's content is a list of typed parts. One visitor flattens them in order:
text parts as they are, images, audio and documents as placeholders, with a
reference to the attachment and the number of tokens it takes once expanded.

The template writes a turn as ``[INST]role`` newline ``content</s>``. Control
strings inside a role or content are escaped by a backslash after their first
character (one more, where backslashes stand there already), so the template's
own marks are the only ones and ``parse_chats`` restores every text exactly.
Everything is SQL functions; a conversation is one row in the end, as training
needs it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "[INST]", "</s>"
#: What follows the first character, [ or <, of a control string.
REST = r"(?:/?INST\]|/?s>|\|)"
LEARNED = "assistant"

PART = "struct<kind:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"
ARRAY_OF_PARTS = f"array<{PART}>"
ATTACHMENT = "struct<kind:string,uri:string,tokens:long>"
TILE = 28  # pixels along each side of an image that one token covers
AUDIO_TOKENS = 25  # a second
PAGE_TOKENS = 800


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([\[<])(\\*+)(?={REST})", r"$1$2\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([\[<])\\(\\*+)(?={REST})", "$1$2")


def role_line(role: Column) -> Column:
    """A role as one line: backslashes are doubled, line breaks become a backslash and an n."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def read_role(line: Column) -> Column:
    parts = F.split(unescape(line), r"\\\\", -1)
    return F.array_join(F.transform(parts, lambda x: F.replace(x, F.lit("\\n"), F.lit("\n"))), "\\")


def expanded_tokens(part: Column) -> Column:
    """Tokens that an attachment takes: by tiles for images, seconds for audio, pages for documents."""
    tiles = F.ceil(part["width"] / TILE) * F.ceil(part["height"] / TILE)
    return F.coalesce(
        F.when(part["kind"] == "image", tiles)
        .when(part["kind"] == "audio", F.ceil(part["seconds"] * AUDIO_TOKENS))
        .when(part["kind"] == "document", part["pages"] * F.lit(PAGE_TOKENS)), F.lit(0)).cast("long")


def visit(state: Column, part: Column) -> Column:
    """Add one part to what is flattened so far: its text, or a placeholder and the attachment."""
    is_text = F.coalesce(part["kind"], F.lit("text")) == "text"
    placeholder = F.concat(F.lit("<|"), part["kind"], F.lit("|>"))
    attachment = F.struct(part["kind"].alias("kind"), part["uri"].alias("uri"), expanded_tokens(part).alias("tokens"))
    # Neighbouring texts are escaped as one, since a control string can be split over them.
    return F.struct(
        F.when(is_text, state["content"]).otherwise(F.concat(state["content"], escape(state["text"]), placeholder)).alias("content"),
        F.when(is_text, F.concat(state["text"], F.coalesce(part["text"], F.lit("")))).otherwise("").alias("text"),
        F.when(is_text, state["attachments"]).otherwise(F.concat(state["attachments"], F.array(attachment))).alias("attachments"))


def flatten_parts(turns: DataFrame) -> DataFrame:
    """Add ``content`` (escaped text and placeholders in order) and ``attachments`` from ``parts``, an array of ``PART``.

    A part without a kind is text; null parts and texts are empty.
    """
    empty = F.struct(F.lit("").alias("content"), F.lit("").alias("text"), F.array().cast(f"array<{ATTACHMENT}>").alias("attachments"))
    parts = F.filter(F.coalesce("parts", F.array().cast(ARRAY_OF_PARTS)), lambda x: x.isNotNull())
    return turns.withColumn("_flat", F.aggregate(parts, empty, visit)).withColumns(
        {"content": F.concat("_flat.content", escape(F.col("_flat.text"))), "attachments": F.col("_flat.attachments")}).drop("_flat")


def text_part(text: Column) -> Column:
    """A single text part, for turns that hold nothing else."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), *[
        F.lit(None).alias(x) for x in ("uri", "width", "height", "seconds", "pages")])).cast(ARRAY_OF_PARTS)


def format_chats(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``parts``).

    ``formatted``: the whole text in the order of the turns (null first, then by
    role and content). ``loss_turns``: the numbers, from 0, of the turns to learn:
    their content is under the loss mask, marks and roles are not. ``attachments``:
    all attachments in the order of their placeholders. ``attached_tokens``: their
    expanded tokens. Null roles are empty.
    """
    flat = flatten_parts(turns).withColumn("role", F.coalesce("role", F.lit("")))
    ordered = F.array_sort(F.collect_list(F.struct("turn", "role", "content", "attachments")))
    own = lambda x: F.concat(F.lit(OPEN), role_line(x["role"]), F.lit("\n"), x["content"], F.lit(CLOSE))
    attached = F.flatten("_turns.attachments")
    numbered = F.transform("_turns", lambda x, i: F.when(x["role"] == LEARNED, i))
    return flat.groupBy("conv_id").agg(ordered.alias("_turns")).select(
        "conv_id",
        F.array_join(F.transform("_turns", own), "").alias("formatted"),
        F.filter(numbered, lambda i: i.isNotNull()).alias("loss_turns"),
        attached.alias("attachments"),
        F.aggregate(attached, F.lit(0).cast("long"), lambda total, x: total + x["tokens"]).alias("attached_tokens"))


def parse_chats(chats: DataFrame) -> DataFrame:
    """Add ``turns`` (``role``, ``text``) and ``learned`` (the text under the loss mask), read back from ``formatted``.

    Placeholders stay in the text.
    """
    pieces = F.filter(F.split("formatted", CLOSE, -1), lambda x: x != "")
    turns = F.transform(pieces, lambda x: F.struct(
        read_role(F.substring_index(F.substr(x, F.lit(len(OPEN) + 1)), "\n", 1)).alias("role"),
        unescape(F.regexp_replace(x, r"\A[^\n]*+\n", "")).alias("text")))
    learned = F.transform("loss_turns", lambda i: F.get("turns", i)["text"])
    return chats.withColumn("turns", turns).withColumn("learned", F.array_join(learned, ""))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format plain-text conversations (``conv_id``, ``turn``, ``role``, ``text``) and describe what reads back.

    Turns and learned text are given by their lengths in code points and SHA-256 digests.
    """
    chats = parse_chats(format_chats(turns.withColumn("parts", text_part(F.col("text")))))
    lines = F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n")))
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
