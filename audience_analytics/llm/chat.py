"""Chat formatting that provably reads back as the conversation it was made from.

A formatted conversation is a row of turns, each

    <turn>ROLE line feed TEXT</turn> line feed

``parse_turns`` reads that grammar back. A turn is first written with its role and text as
they are. If the parser does not recover them from it, because they hold control strings or
something that reads as an escape, they are escaped and the turn is written and read again.
The escape is reversible for every text, so the second reading succeeds; a conversation
that still differs fails the query instead of reaching training data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audience_analytics.llm.text import filled

OPEN, CLOSE = "<turn>", "</turn>"
LEARNED_ROLE = "assistant"
# What is escaped, in the order of writing; reading goes in reverse. Each escape holds a
# backslash followed by its own sign, and backslashes of the source are replaced first.
TEXT_ESCAPES = [("\\", "\\-"), (OPEN, "<\\turn>"), (CLOSE, "<\\/turn>")]
ROLE_ESCAPES = [*TEXT_ESCAPES, ("\n", "\\n")]


def _replace_all(text: Column, pairs: list[tuple[str, str]]) -> Column:
    for old, new in pairs:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def escape(text: Column, escapes: list[tuple[str, str]] = TEXT_ESCAPES) -> Column:
    return _replace_all(text, escapes)


def unescape(text: Column, escapes: list[tuple[str, str]] = TEXT_ESCAPES) -> Column:
    return _replace_all(text, [(new, old) for old, new in reversed(escapes)])


def parse_turns(formatted: Column) -> Column:
    """Read formatted text back into an array of (role, text).

    A turn that breaks the grammar (no opening string, no line feed after the role, a control
    string inside) becomes a null element, and so does text after the last turn.
    """

    def turn(part: Column) -> Column:
        inner = F.substr(part, F.lit(len(OPEN) + 1))
        line_end = F.locate("\n", inner)
        valid = part.startswith(OPEN) & (line_end > 0) & ~inner.contains(OPEN) & ~inner.contains(CLOSE)
        role = unescape(F.substr(inner, F.lit(1), line_end - 1), ROLE_ESCAPES)
        text = unescape(F.substr(inner, line_end + 1))
        return F.when(valid, F.struct(role.alias("role"), text.alias("text")))

    parts = F.split(formatted, CLOSE + "\n", -1)
    whole = F.when(F.element_at(parts, -1) == "", F.slice(parts, F.lit(1), F.size(parts) - 1)).otherwise(parts)
    return F.transform(whole, turn)


def _segments(role: Column, text: Column) -> Column:
    """A written turn in three segments; only an assistant's text counts for the loss."""

    def segment(part: Column, in_loss: Column) -> Column:
        return F.struct(part.alias("text"), in_loss.alias("in_loss"))

    never = F.lit(False)
    return F.array(
        segment(F.concat(F.lit(OPEN), role, F.lit("\n")), never),
        segment(text, role == LEARNED_ROLE),
        segment(F.lit(CLOSE + "\n"), never),
    )


def joined(segments: Column) -> Column:
    """The text of segments, put together."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def _written(turn: Column) -> Column:
    """The turn as it is if it reads back, otherwise with role and text escaped."""
    plain = _segments(turn["role"], turn["text"])
    escaped = _segments(escape(turn["role"], ROLE_ESCAPES), escape(turn["text"]))
    source = F.array(F.struct(turn["role"].alias("role"), turn["text"].alias("text")))
    return F.when(parse_turns(joined(plain)).eqNullSafe(source), plain).otherwise(escaped)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Write each conversation of (conv_id, turn, role, text) rows as one training text.

    Turns follow ``turn``, a null turn first; equal turn numbers and repeated rows are all
    kept, ordered by role and text. Null roles and texts count as empty; rows with a null
    ``conv_id`` form one conversation. Other columns are ignored, an empty table gives an
    empty result. A conversation is one output value and is put together by one task.

    Returns ``conv_id``, ``formatted`` and ``segments``, an array of (text, in_loss) whose
    texts make up ``formatted``. Segments under the loss hold an assistant's text in its
    written form; ``unescape`` gives the text itself.
    """
    source = F.struct("turn", filled(F.col("role")).alias("role"), filled(F.col("text")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(source)).alias("turns"))
    written = grouped.withColumn("segments", F.flatten(F.transform("turns", _written)))
    formatted = written.withColumn("formatted", joined(F.col("segments")))
    recovered = parse_turns(F.col("formatted"))
    expected = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    checked = F.when(recovered.eqNullSafe(expected), F.col("formatted")).otherwise(
        F.raise_error(F.lit("a formatted conversation does not read back as its source"))
    )
    return formatted.select("conv_id", checked.alias("formatted"), "segments")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Digests of what formatted conversations hold, read back from the formatted text.

    Two formatters agree on a conversation when its digests agree, whatever their templates:
    ``turns_sha256`` covers role and text of every turn, each followed by a line feed, and
    ``loss_sha256`` the assistant texts under the loss, without anything between them.
    """
    turns = F.transform(
        parse_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    )
    in_loss = F.filter("segments", lambda s: s["in_loss"])
    read = formatted.select(
        "conv_id",
        turns.alias("turns"),
        F.array_join(F.transform(in_loss, lambda s: unescape(s["text"])), "").alias("loss"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
