"""Chat formatting with Spark expressions.

A conversation becomes one training text plus a loss mask. Its turns are sorted,
neighbouring turns of one role share a block, and the blocks are concatenated:

    <|turn|>ROLE<|text|>FIRST<|next|>SECOND<|end|>

Control strings inside roles and texts (those of this template and of other
common chat templates) get a ``~`` after their first character, and one more if
they already have some, so that no text can open or close a turn and every text
can be restored exactly.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What follows the opening < or [ of a control string.
_TAIL = r"(?:\||/?s>|/?INST\]|</?SYS>)"
TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(?=~*{_TAIL})", "$1~")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])~(?=~*{_TAIL})", "$1")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, even where ``use`` reads it for every entry of an array."""
    return F.transform(F.array(value), use)[0]


def _running_sums(first: Column, values: Column) -> Column:
    """``first``, then the sum after each value: one entry more than ``values`` has."""
    return F.aggregate(values, F.array(first), lambda sums, v: F.array_append(sums, F.element_at(sums, -1) + v))


def _places(lengths: Column, run: int = 128) -> Column:
    """Where each piece starts when pieces of these lengths follow one another.

    Every step of a running sum copies the sums so far. Runs of ``run`` pieces keep
    those copies short, so the time grows with the number of pieces.
    """
    runs = _once(
        lengths, lambda all_: F.transform(F.sequence(F.lit(0), F.size(all_) - 1, F.lit(run)), lambda i: F.slice(all_, i + 1, run))
    )
    totals = F.transform(runs, lambda r: F.aggregate(r, F.lit(0), lambda total, n: total + n))
    placed = F.zip_with(
        runs, F.slice(_running_sums(F.lit(0), totals), 1, F.size(runs)), lambda r, first: F.slice(_running_sums(first, r), 1, F.size(r))
    )
    return F.flatten(placed)


def format_chats(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_spans.

    ``turns`` needs conv_id, turn, role and text; other columns are ignored.
    ``loss_spans`` lists start (from 0) and length, in characters of
    ``formatted``, of each text that ``trained_role`` wrote; markers are not in
    it. Null roles and texts count as empty. Turns are ordered by turn number,
    null last; rows that share a number follow by role, then text, and repeated
    rows are all kept. A conversation is one training text and so one row.
    """
    turn = F.struct(
        F.col("turn").isNull().alias("unplaced"),
        F.col("turn").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("t"))
    role_at = lambda i: F.get(F.col("t"), i)["role"]
    count = F.size("t")
    starts = F.filter(F.sequence(F.lit(0), count - 1), lambda i: (i == 0) | (role_at(i) != role_at(i - 1)))
    # Merged blocks: from each start up to the next one.
    merged = sorted_turns.withColumn("starts", starts).select(
        "conv_id",
        F.transform(
            "starts",
            lambda s, k: F.struct(
                role_at(s).alias("role"),
                F.transform(
                    F.slice("t", s + 1, F.coalesce(F.get("starts", k + 1), count) - s), lambda x: escape(x["text"])
                ).alias("texts"),
            ),
        ).alias("blocks"),
    )
    # Pieces of the output in order, each with its place in the loss mask.
    piece = lambda value, trained: F.struct(value.alias("value"), trained.alias("trained"))
    pieces = F.flatten(
        F.transform(
            "blocks",
            lambda b: F.concat(
                F.array(piece(F.concat(F.lit(TURN), escape(b["role"]), F.lit(TEXT)), F.lit(False))),
                F.flatten(
                    F.transform(
                        b["texts"],
                        lambda x, i: F.array(
                            piece(F.when(i == 0, "").otherwise(NEXT), F.lit(False)),
                            piece(x, b["role"] == trained_role),
                        ),
                    )
                ),
                F.array(piece(F.lit(END), F.lit(False))),
            ),
        )
    )
    lengths = F.transform("pieces", lambda p: F.length(p["value"]))
    spans = F.filter(
        F.zip_with(
            "pieces",
            _places(lengths),
            lambda p, at: F.struct(p["trained"].alias("trained"), at.alias("start"), F.length(p["value"]).alias("length")),
        ),
        lambda s: s["trained"],
    )
    spans = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["length"].alias("length")))
    return merged.select("conv_id", pieces.alias("pieces")).select(
        "conv_id",
        F.array_join(F.transform("pieces", lambda p: p["value"]), "").alias("formatted"),
        spans.alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The original turns, array<struct<role, text>>, restored from a formatted conversation."""
    blocks = F.slice(F.split(formatted, r"<\|turn\|>"), 2, F.length(formatted))
    return F.flatten(
        F.transform(
            F.transform(blocks, lambda b: F.split(F.replace(b, F.lit(END), F.lit("")), r"<\|text\|>")),
            lambda parts: F.transform(
                F.split(F.get(parts, F.lit(1)), r"<\|next\|>"),
                lambda x: F.struct(unescape(F.get(parts, F.lit(0))).alias("role"), unescape(x).alias("text")),
            ),
        )
    )


def read_trained_text(formatted: Column, loss_spans: Column) -> Column:
    """The text under the loss mask, restored, with nothing between its parts.

    Spans count characters. With four bytes for each character a span is found
    at once; in UTF-8 every span would be counted from the start of the text.
    """
    part = lambda wide, s: unescape(F.decode(F.substring(wide, s["start"] * 4 + 1, s["length"] * 4), "UTF-32"))
    return _once(
        F.encode(formatted, "UTF-32"), lambda wide: F.array_join(F.transform(loss_spans, lambda s: part(wide, s)), "")
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """What a reader of the formatted conversations gets back, as counts and digests per conversation."""
    restored = format_chats(turns).select(
        "conv_id",
        read_turns(F.col("formatted")).alias("turns"),
        read_trained_text(F.col("formatted"), F.col("loss_spans")).alias("trained"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return restored.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2(F.col("trained"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
