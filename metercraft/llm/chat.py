"""Turn conversations into training windows of a bounded number of tokens.

Turns keep their order and are never cut. Running token sums choose where a new
window begins. Each window has the conversation's system turn, as much of the
window before as the history budget allows, and then turns of its own. Only the
assistant's turns among the latter are under the loss mask, so each of them is
learned once.

A turn is written as ``<|turn|>role<|says|>text<|end|>``. Control strings inside
a role or text get a backslash after their first character, and one more if
they have some, so reading a window gives back exactly what was said.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW_TOKENS = 2048
HISTORY_TOKENS = 256
CHARACTERS_A_TOKEN = 4

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
# What follows the first character in: <| <s> </s> [INST] [/INST]
CONTROL_TAIL = r"(\||/?s>|/?INST\])"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL_TAIL, r"$1$2\\$3")


def tokens_at_most(text: Column) -> Column:
    """About how many tokens a text has: ordinary ASCII text by its length, and of all else each byte may be one."""
    plain = F.length(F.regexp_replace(text, r"[^\x00-\x7F]+", ""))
    return F.ceil(plain / CHARACTERS_A_TOKEN) + F.octet_length(text) - plain


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)\\" + CONTROL_TAIL, "$1$2$3")


def training_windows(conversations: DataFrame, window_tokens: int = WINDOW_TOKENS, history_tokens: int = HISTORY_TOKENS) -> DataFrame:
    """``(conv_id, window, text, loss, n_repeated)``, one row for each window.

    ``loss`` lists start and length, in characters, of the text to learn;
    ``n_repeated`` counts the turns at the front that earlier windows have too. A
    window is longer than the budget only if one of its turns is longer than half
    of it. A null role or text is empty. Turns of one number are ordered by role and
    text, and turns that repeat are kept.
    """
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    up_to_here = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    conversation = Window.partitionBy("conv_id")
    turns = conversations.select("conv_id", "turn", *[F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("role", "text")])
    turns = turns.withColumn("place", F.row_number().over(in_order))
    turns = turns.withColumn("tokens", tokens_at_most(F.col("text")) + 4)
    turns = turns.withColumn("is_system", (F.col("place") == 1) & (F.col("role") == "system"))

    # Turns that end within the same stretch of half a window go together; with the
    # part of the first one that lies before the stretch they still fit the window.
    system_tokens = F.max(F.when(F.col("is_system"), F.col("tokens")).otherwise(0)).over(conversation)
    turns = turns.withColumn("stretch", F.greatest(F.lit(1), F.floor((window_tokens - history_tokens - system_tokens) / 2)))
    turns = turns.withColumn("reach", F.sum(F.when(F.col("is_system"), 0).otherwise(F.col("tokens"))).over(up_to_here))
    turns = turns.withColumn("group", F.struct(F.floor((F.col("reach") - 1) / F.col("stretch")), F.col("tokens") > F.col("stretch")))
    is_next = (F.col("group") != F.lag("group").over(in_order)) & ~F.lag("is_system").over(in_order)
    turns = turns.withColumn("own_window", F.sum(F.when(is_next, 1).otherwise(0)).over(up_to_here))
    turns = turns.withColumn("last_window", F.max("own_window").over(conversation))
    window_reach = F.max("reach").over(Window.partitionBy("conv_id", "own_window"))
    is_history = (F.col("own_window") < F.col("last_window")) & (window_reach - F.col("reach") + F.col("tokens") <= history_tokens)
    appears_in = (
        F.when(F.col("is_system"), F.sequence(F.lit(0).cast("long"), F.col("last_window")))
        .when(is_history, F.array(F.col("own_window"), F.col("own_window") + 1))
        .otherwise(F.array("own_window"))
    )
    placed = turns.withColumn("appears_in", appears_in).select("*", F.explode("appears_in").alias("window"))

    head = F.concat(F.lit(TURN), escaped(F.col("role")), F.lit(SAYS))
    repeated = F.col("window") != F.col("own_window")
    said = placed.select("conv_id", "window", "place", "role", repeated.alias("repeated"), head.alias("head"), escaped(F.col("text")).alias("said"))
    said = said.withColumn("written", F.concat("head", "said", F.lit(END)))
    before = F.sum(F.length("written")).over(Window.partitionBy("conv_id", "window").orderBy("place")) - F.length("written")
    span = F.struct((before + F.length("head")).cast("int").alias("start"), F.length("said").alias("length"))
    said = said.withColumn("loss", F.when((F.col("role") == "assistant") & ~F.col("repeated"), span))
    windows = said.groupBy("conv_id", "window").agg(
        F.array_sort(F.collect_list(F.struct("place", "written"))).getField("written").alias("written"),
        F.array_sort(F.collect_list("loss")).alias("loss"),
        F.count_if("repeated").cast("int").alias("n_repeated"),
    )
    return windows.select("conv_id", F.col("window").cast("int").alias("window"), F.array_join("written", "").alias("text"), "loss", "n_repeated")


def read_turns(text: Column, n_repeated: Column) -> Column:
    """The turns that a window has first, as structs of role and text."""
    written = F.split(text, r"<\|turn\|>")
    own = F.slice(written, n_repeated + 2, F.size(written))
    parts = F.transform(own, lambda turn: F.split(turn, r"<\|(says|end)\|>"))
    return F.transform(parts, lambda part: F.struct(unescaped(part[0]).alias("role"), unescaped(part[1]).alias("text")))


def read_loss(text: Column, loss: Column) -> Column:
    """The text under a window's loss mask."""
    return F.array_join(F.transform(loss, lambda span: unescaped(F.substring(text, span["start"] + 1, span["length"]))), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations, and describe each one as read back from its windows."""
    windows = training_windows(conversations)
    turns = windows.withColumn("turns", read_turns(F.col("text"), F.col("n_repeated")))
    said = F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    learned = read_loss(F.col("text"), F.col("loss"))
    read = turns.select("conv_id", "window", F.size("turns").alias("turns"), said.alias("said"), learned.alias("learned"), F.length("text").alias("chars"))
    whole = read.groupBy("conv_id").agg(
        F.sum("turns").alias("n_turns"),
        F.array_sort(F.collect_list(F.struct("window", "said", "learned"))).alias("windows"),
        F.sum("chars").alias("formatted_chars"),
    )
    said, learned = F.array_join(F.col("windows.said"), ""), F.array_join(F.col("windows.learned"), "")
    return whole.select(
        "conv_id",
        "n_turns",
        F.sha2(said, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        "formatted_chars",
    )
