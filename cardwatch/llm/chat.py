"""Chat transcripts as training text, with a loss mask.

A turn is written as ``<|im_start|>role``, a newline, its text and
``<|im_end|>`` with a newline. Each rendered turn is parsed again; where the
parser doesn't return the source exactly, because the content holds control
strings of its own, the content is escaped and the turn is rendered anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

START, END = "<|im_start|>", "<|im_end|>"
_CONTROL = r"<\|im_(start|end)\|>"


def escape(content: Column) -> Column:
    """Put one more backslash between each ``<`` and ``|`` that only backslashes part."""
    return F.regexp_replace(content, r"<(\\*)\|", r"<\\$1|")


def unescape(content: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(content, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    return F.replace(F.replace(escape(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END + "\n"))


def parse_turns(rendered: Column) -> Column:
    """The turns of a rendered transcript: an array of (role, text) with content unescaped.

    A stretch that breaks the grammar (control strings inside content, text
    outside turns) gives a null turn.
    """
    pieces = F.split(rendered, r"<\|im_end\|>\n")
    body = lambda piece: F.substring(piece, F.lit(len(START) + 1), F.length(piece))
    cut = lambda piece: F.locate("\n", body(piece))
    sound = lambda piece: (F.startswith(piece, F.lit(START)) & (F.regexp_count(piece, F.lit(_CONTROL)) == 1)
                           & (cut(piece) > 0))
    turn = lambda piece: F.struct(
        _unescape_role(F.substring(body(piece), F.lit(1), cut(piece) - 1)).alias("role"),
        unescape(F.substring(body(piece), cut(piece) + 1, F.length(piece))).alias("text"))
    last = F.element_at(pieces, -1)
    whole = F.when(last == "", F.slice(pieces, F.lit(1), F.size(pieces) - 1)).otherwise(pieces)
    return F.transform(whole, lambda piece: F.when(sound(piece), turn(piece)))


def format_chats(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text", trained_role: str = "assistant") -> DataFrame:
    """One training text per conversation.

    Returns ``id_col``, ``formatted`` and ``loss_spans``: start and end (code
    points, end exclusive) of the texts of ``trained_role`` in ``formatted``.
    :func:`parse_turns` returns the source turns exactly. Turns come in the order
    of ``turn_col`` (null first; ties by role, then text), repeated rows included.
    A null role or text counts as empty; rows with a null id form one
    conversation. Other columns are ignored.
    """
    source = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"),
                          F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    plain = source.withColumn("plain", _render(F.col("role"), F.col("text")))
    returned = parse_turns(F.col("plain"))
    same = F.coalesce(returned == F.array(F.struct("role", "text")), F.lit(False))
    escaped = _render(_escape_role(F.col("role")), escape(F.col("text")))
    order = Window.partitionBy("id").orderBy("turn", "role", "text")
    rendered = (plain.withColumn("rendered", F.when(same, F.col("plain")).otherwise(escaped))
                .withColumn("nth", F.row_number().over(order))
                .withColumn("end", F.sum(F.length("rendered")).over(order.rowsBetween(Window.unboundedPreceding, 0))))
    text_end = F.col("end") - len(END + "\n")
    written = F.when(same, F.length("text")).otherwise(F.length(escape(F.col("text"))))
    span = F.when(F.col("role") == trained_role, F.struct((text_end - written).alias("start"), text_end.alias("end")))
    pieces = rendered.select("id", F.struct("nth", "rendered", span.alias("span")).alias("piece"))
    joined = pieces.groupBy("id").agg(F.sort_array(F.collect_list("piece")).alias("pieces"))
    return joined.select(
        F.col("id").alias(id_col),
        F.array_join(F.col("pieces.rendered"), "").alias("formatted"),
        F.filter(F.col("pieces.span"), lambda s: s.isNotNull()).alias("loss_spans"))


def chat_digest(formatted: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """What can be read back from formatted chats: turns and trained text, as sizes and hashes."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    trained = F.transform("loss_spans", lambda s: unescape(
        F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))
    return (formatted.withColumn("turns", parse_turns(F.col("formatted")))
            .withColumn("trained", F.array_join(trained, ""))
            .select(id_col, F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                    F.length("trained").cast("long").alias("loss_chars"),
                    F.sha2("trained", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
