"""Rebuilds conversations from event logs and renders them for training.

An event has a conversation ``conv_id``, a position ``seq``, the number ``message`` of the message
it belongs to, a ``kind``, a ``role`` and a ``text``:

``text``
    adds to the message; the first piece opens it, streamed deltas follow.
``edit``
    replaces what the message held.
``regenerate``
    empties the message, to be written anew, and drops the later messages written before it.

Rendered turns look like ``<|turn|>role``, a line end, the text, ``<|end|>`` and a line end.
Control strings inside texts, those of other common templates too, get a backslash after their
first character, and backslashes are doubled, so that no text can open or end a turn.  Readers
undo both.

Null texts are empty, null roles too; line ends in roles become spaces.  Events with equal
positions are taken in the order of their kind, role and text.  Events without a conversation form
one.  Messages are numbered in the order they are shown.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackprep.llm.corpus import read_corpus

TURN, END = "<|turn|>", "<|end|>\n"
#: What starts or ends turns in common chat templates.
CONTROL = r"<(?=\||/?s>|/?(?:start|end)_of_turn>)|\[(?=/?INST\])"


def escape(text: Column) -> Column:
    """``text`` without anything that reads as a control string."""
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), CONTROL, r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def fold_events(events: DataFrame) -> DataFrame:
    """The final messages: ``conv_id``, ``message``, ``role`` and ``text``."""
    reset = F.max(F.when(F.col("kind").isin("edit", "regenerate"), F.col("seq")))
    piece = F.struct("seq", "kind", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    messages = events.repartition("conv_id").groupBy("conv_id", "message").agg(
        F.array_sort(F.collect_list(piece)).alias("pieces"),
        F.coalesce(reset, F.min("seq")).alias("since"),
        F.max("seq").alias("until"),
        F.max(F.when(F.col("kind") == "regenerate", F.col("seq"))).alias("redone"),
    )
    earlier = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    messages = messages.withColumn("dropped", F.coalesce(F.max("redone").over(earlier) > F.col("until"), F.lit(False)))
    live = F.filter("pieces", lambda piece: piece["seq"] >= F.col("since"))
    text = F.array_join(F.transform(live, lambda piece: piece["text"]), "")
    role = F.regexp_replace(F.get("pieces", F.lit(0))["role"], "[\r\n]", " ")
    return messages.filter(~F.col("dropped")).select("conv_id", "message", role.alias("role"), text.alias("text"))


def render(messages: DataFrame, learnt_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``formatted``, and ``loss``, the (start, length) in code points of
    every text of ``learnt_role``."""
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit("\n"))
    turns = messages.withColumns({"head": head, "body": escape(F.col("text"))})
    turn = F.concat("head", "body", F.lit(END))
    so_far = F.sum(F.length(turn)).over(Window.partitionBy("conv_id").orderBy("message"))
    turns = turns.withColumns({"turn": turn, "start": so_far - F.length(turn) + F.length("head")})
    learnt = F.when(F.col("role") == learnt_role, F.struct("start", F.length("body").alias("length")))
    return turns.groupBy("conv_id").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("message", "turn"))), lambda t: t["turn"]), ""
        ).alias("formatted"),
        F.array_sort(F.collect_list(learnt)).alias("loss"),
    )


def read_turns(formatted: Column) -> Column:
    """The (role, text) of every turn of a rendered conversation."""
    turns = F.array_remove(F.split(formatted, r"(?<=<\|end\|>\n)"), "")

    def read(turn: Column) -> Column:
        role = F.regexp_extract(turn, r"^<\|turn\|>([^\n]*)\n", 1)
        skipped = len(TURN) + F.length(role) + 1
        text = F.substring(turn, skipped + 1, F.length(turn) - skipped - len(END))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(turns, read)


def read_loss(formatted: Column, loss: Column) -> Column:
    """The text that is learnt: all of it in order, with nothing between."""
    spans = F.transform(loss, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"])))
    return F.array_join(spans, "")


def digest(rendered: DataFrame) -> DataFrame:
    """Counts and digests of what can be read back from rendered conversations."""
    turns = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = rendered.withColumns({"turns": turns, "learnt": read_loss(F.col("formatted"), F.col("loss"))})
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def finished_messages(turns: DataFrame) -> DataFrame:
    """Events for conversations whose rows (``conv_id``, ``turn``, ``role``, ``text``) are finished
    messages.  Null turns come first, equal ones in the order of their role and text."""
    number = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    return turns.select("conv_id", number.alias("seq"), number.alias("message"), F.lit("text").alias("kind"), "role", "text")


def format_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Render all of ``conversations`` and describe what is read back."""
    return digest(render(fold_events(finished_messages(read_corpus(spark, tables_dir, "conversations")))))
