"""Chat conversations as training windows of bounded length.

A long conversation is cut between turns into spans that fit a token budget.
Each span becomes one window: the system turn, a few turns of history from the
span before, then the span itself. History and system turns are repeated for
context only, so the loss mask covers each assistant text exactly once.

The template marks every turn as ``<|im_start|>role<|im_sep|>text<|im_end|>``.
Control strings inside roles and texts are broken up with a backslash code
that :func:`unescape` takes out again, so no text can open or close a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START, TURN_SEP, TURN_END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

#: First characters of strings that common chat formats treat as control tokens.
_CONTROL = r"(<(?=\||/?s>|<SYS>>|</SYS>>)|\[(?=/?INST\]))"


def escape(text: Column) -> Column:
    """Double backslashes and put ``\\z`` after the first character of control strings."""
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), _CONTROL, r"$1\\z")


def unescape(text: Column) -> Column:
    """Undo :func:`escape` exactly."""
    return F.regexp_replace(text, r"\\(\\)|\\z", "$1")


def estimated_tokens(text: Column) -> Column:
    """Tokens of a text, taken as one for every four bytes, plus the turn's marks."""
    return F.ceil(F.octet_length(text) / 4) + 4


def chat_windows(
    turns: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    budget: int = 2048,
    history_budget: int = 512,
) -> DataFrame:
    """One row per window: ``conversation``, ``window``, ``text``, ``repeated``, ``loss_spans``.

    ``window`` counts from 0, ``repeated`` is the number of leading turns
    that an earlier window holds already, and ``loss_spans`` lists the
    character ranges of ``text`` (``start`` from 0, ``length``) to train on.

    Null roles and texts count as empty. Turns are ordered by turn number,
    null first, then role and text; repeated rows are turns of their own.

    A system turn of more than half the ``budget`` less history is whole in the
    first window only; later ones hold its beginning, up to that half. So what
    is repeated stays in proportion to the conversation, however long the
    system turn is. An empty table gives no windows.

    With h = ``budget`` less history and the system turn so repeated, turns longer than h / 2
    tokens stand alone. The others join the span in which their prefix sum of
    tokens ends, in steps of h / 2, so a span never exceeds h.
    """
    ordered = Window.partitionBy("conv").orderBy("turn", "role", "text")
    whole = Window.partitionBy("conv")
    sized = (
        turns.select(
            F.col(conversation).alias("conv"), F.col(turn).alias("turn"),
            F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"),
        )
        .withColumn("tokens", estimated_tokens(F.col("text")))
        .withColumn("position", F.row_number().over(ordered))
        .withColumn("ends", F.sum("tokens").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("is_system", (F.col("position") == 1) & (F.col("role") == "system"))
        .withColumn("system_tokens", F.max(F.when(F.col("is_system"), F.col("tokens")).otherwise(0)).over(whole))
        .withColumn("repeated_tokens", F.least("system_tokens", F.lit(max((budget - history_budget) // 2, 1))))
        .withColumn("half", F.greatest(F.floor((budget - history_budget - F.col("repeated_tokens")) / 2), F.lit(1)))
        .withColumn("alone", F.col("tokens") > F.col("half"))
        .withColumn("step", F.ceil(F.col("ends") / F.col("half")))
    )
    before = lambda c: F.lag(c).over(ordered)
    starts = F.col("alone") | before("alone") | (before("step") != F.col("step"))
    spans = (
        sized.withColumn("starts", F.coalesce(starts & (F.col("position") > 1), F.lit(False)).cast("int"))
        .withColumn("window", F.sum("starts").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("windows", F.sum("starts").over(whole) + 1)
    )
    span_end = F.max("ends").over(Window.partitionBy("conv", "window"))
    spans = spans.withColumn("to_span_end", span_end - F.col("ends") + F.col("tokens"))

    # A turn appears in its own window, as history in the next, and the system turn in all.
    next_window = F.when(F.col("to_span_end") <= history_budget, F.col("window") + 1).otherwise(F.col("window"))
    last_window = F.when(F.col("is_system"), F.col("windows") - 1).otherwise(F.least(next_window, F.col("windows") - 1))
    shown = spans.select(
        "conv", "position", "role", "text", F.col("window").alias("home"), "is_system", "tokens", "repeated_tokens",
        F.explode(F.sequence("window", last_window)).alias("window"),
    )
    beginning = F.substring(F.col("text"), F.lit(1), F.floor(F.length("text") * F.col("repeated_tokens") / F.col("tokens")).cast("int"))
    shortened = F.col("is_system") & (F.col("window") > F.col("home")) & (F.col("repeated_tokens") < F.col("tokens"))
    shown = shown.withColumn("text", F.when(shortened, beginning).otherwise(F.col("text")))

    head = F.concat(F.lit(TURN_START), escape(F.col("role")), F.lit(TURN_SEP))
    in_window = Window.partitionBy("conv", "window").orderBy("position")
    pieces = (
        shown.withColumn("head", head)
        .withColumn("body", escape(F.col("text")))
        .withColumn("piece", F.concat("head", "body", F.lit(TURN_END)))
        .withColumn("offset", F.sum(F.length("piece")).over(in_window.rowsBetween(Window.unboundedPreceding, 0)) - F.length("piece"))
        .withColumn("trained", (F.col("home") == F.col("window")) & (F.col("role") == "assistant"))
        .withColumn("loss", F.when(F.col("trained"), F.struct(
            (F.col("offset") + F.length("head")).alias("start"), F.length("body").cast("long").alias("length"))))
    )
    packed = pieces.groupBy("conv", "window").agg(
        F.array_sort(F.collect_list(F.struct("position", "piece"))).alias("pieces"),
        F.array_sort(F.collect_list("loss")).alias("loss_spans"),
        F.count(F.when(F.col("home") != F.col("window"), 1)).alias("repeated"),
    )
    return packed.select(
        F.col("conv").alias(conversation), "window",
        F.array_join("pieces.piece", "").alias("text"), "repeated", "loss_spans",
    )


def window_turns(text: Column, repeated: Column) -> Column:
    """Read the turns that a window adds back from its text, as ``array<struct<role, text>>``."""
    marked = F.split(text, r"<\|im_end\|>")
    own = F.slice(marked, repeated + 1, F.greatest(F.size(marked) - 1 - repeated, F.lit(0)))
    return F.transform(own, lambda t: F.struct(
        unescape(F.substring_index(F.substring(t, len(TURN_START) + 1, 2**31 - 1), TURN_SEP, 1)).alias("role"),
        unescape(F.substring_index(t, TURN_SEP, -1)).alias("text"),
    ))


def trained_text(text: Column, loss_spans: Column) -> Column:
    """All text under a window's loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substring(text, s["start"].cast("int") + 1, s["length"].cast("int")))), "")


def conversation_digests(windows: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Per conversation, what its windows hold: counts and SHA-256 digests.

    ``turns_sha256`` covers role, newline, text, newline of every turn in
    order, ``loss_sha256`` all trained text. A digest needs its conversation
    in one value, so this report, unlike the windows, gathers them whole.
    """
    turns = window_turns(F.col("text"), F.col("repeated"))
    read = windows.select(
        F.col(conversation).alias("conv"), "window", F.length("text").cast("long").alias("chars"),
        F.size(turns).cast("long").alias("n"),
        F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("turns"),
        trained_text(F.col("text"), F.col("loss_spans")).alias("loss"),
    )
    whole = read.groupBy("conv").agg(
        F.array_sort(F.collect_list(F.struct("window", "turns", "loss"))).alias("parts"),
        F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
    )
    loss = F.array_join("parts.loss", "")
    return whole.select(
        F.col("conv").alias(conversation), "n_turns",
        F.sha2(F.array_join("parts.turns", ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
        "formatted_chars",
    )
