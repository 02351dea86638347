"""Conversations as training windows of a token budget.

Running sums of turn tokens place every turn in one window, so windows begin and
end at turns.  A window opens with the conversation's system turn and a limited
number of tokens of the turns before it; only assistant turns that are new in
the window are targets, so each is learned once.

A turn reads ``<turn:ROLE>``, a newline, the text, ``</turn>`` and a newline.
Inside texts and roles ``\\`` is written ``\\b`` and ``<`` is written ``\\l``, so
every ``<`` of the output belongs to the template and texts can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CLOSE = "</turn>\n"
#: Tokens of a window, and how many of them repeated turns may take.
BUDGET, HISTORY = 2048, 512
#: Turns of one conversation whose tokens are summed in one group.
TURNS_PER_GROUP = 256


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\b")), F.lit("<"), F.lit("\\l"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\l"), F.lit("<")), F.lit("\\b"), F.lit("\\"))


def turn_tokens(text: Column) -> Column:
    """Tokens of a turn at four bytes each, and four for its marks."""
    return F.ceil(F.octet_length(text) / 4) + 4


def _markup(role: Column, text: Column) -> Column:
    name = F.replace(escape(role), F.lit(">"), F.lit("\\g"))
    return F.concat(F.lit("<turn:"), name, F.lit(">\n"), escape(text), F.lit(CLOSE))


def _with_offsets(turns: DataFrame) -> DataFrame:
    """Add ``start``, the tokens before each turn, and ``total`` and ``system``, those of its conversation and system turn.

    Sums run within groups of neighbouring turns and then over the groups'
    totals, so a conversation of any length is spread over many tasks.
    """
    turns = turns.withColumn("part", F.floor(F.col("turn") / TURNS_PER_GROUP))
    in_order = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text")
    turns = turns.withColumn("sum", F.sum("tokens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    leads = (F.col("sum") == F.col("tokens")) & (F.col("role") == "system")
    parts = turns.groupBy("conv_id", "part").agg(F.sum("tokens").alias("of_part"), F.max(F.when(leads, F.col("tokens")).otherwise(0)).alias("lead"))
    whole = Window.partitionBy("conv_id")
    parts = parts.select(
        F.col("conv_id").alias("c"), F.col("part").alias("p"),
        (F.sum("of_part").over(whole.orderBy("part")) - F.col("of_part")).alias("before"),
        F.sum("of_part").over(whole).alias("total"), F.first("lead").over(whole.orderBy("part")).alias("system"),
    )
    same = turns.conv_id.eqNullSafe(parts.c) & turns.part.eqNullSafe(parts.p)
    return turns.join(parts, same).withColumn("start", F.col("before") + F.col("sum") - F.col("tokens")).drop(
        "c", "p", "part", "sum", "before"
    )


def format_conversations(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Format ``conv_id, turn, role, text`` rows as windows of at most ``budget`` tokens.

    Returns ``conv_id, window_start, n_context, text, loss``: the tokens before
    the window, how many leading turns are repeated, the formatted text, and the
    targets in it as an array of ``start, length`` in code points.

    Null texts and roles count as empty.  Turns go by ``turn`` (nulls first),
    then role and text; repeated rows stay.  Null conversation ids form one
    conversation.  The system turn opens every window, whatever its length, and
    leaves the rest of the budget to the others, at most a third of it to repeated
    turns.  A turn that exceeds this room by itself gets a window of its own,
    whole.  Other columns are not looked at.
    """
    turns = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    turns = _with_offsets(turns.withColumn("tokens", turn_tokens(F.col("text"))))
    room = F.greatest(F.lit(budget) - F.col("system"), F.lit(0))
    turns = turns.withColumn("history", F.least(F.lit(history), F.floor(room / 3)))
    half = F.greatest(F.floor((room - F.col("history")) / 2), F.lit(1))
    # Short turns that start in the same half of a body fill at most a whole body; a long one stands alone.
    span = Window.partitionBy("conv_id", F.floor(F.col("start") / F.col("half")), F.col("tokens") > F.col("half"))
    turns = turns.withColumn("half", half).withColumns({
        "first": F.min("start").over(span),
        "end": F.max(F.col("start") + F.col("tokens")).over(span),
        "opens": (F.col("start") == 0) & (F.col("role") == "system"),
    })
    again = (F.col("end") < F.col("total")) & (F.col("end") - F.col("start") <= F.col("history")) & ~F.col("opens")
    placed = turns.select(
        "conv_id", "start", _markup(F.col("role"), F.col("text")).alias("markup"),
        (F.length(escape(F.col("text")))).alias("length"), F.col("role"),
        F.explode(F.when(again, F.array("first", "end")).otherwise(F.array("first"))).alias("window_start"),
    )
    repeated = F.col("start") < F.col("window_start")
    target = ~repeated & (F.col("role") == "assistant")
    windows = placed.groupBy("conv_id", "window_start").agg(
        F.sort_array(F.collect_list(F.struct("start", "markup", "length", target.alias("target")))).alias("turns"),
        F.count_if(repeated).alias("n_context"),
    )
    opening = turns.filter("opens").select(F.col("conv_id").alias("c"), _markup(F.col("role"), F.col("text")).alias("opening"))
    windows = windows.join(opening, windows.conv_id.eqNullSafe(opening.c) & (F.col("window_start") > 0), "left")
    windows = windows.withColumn("opening", F.coalesce("opening", F.lit("")))
    begin = F.struct(F.length("opening").cast("long").alias("at"), F.array().cast("array<struct<start:bigint,length:bigint>>").alias("loss"))

    def step(acc: Column, turn: Column) -> Column:
        after = acc["at"] + F.length(turn["markup"])
        spot = F.struct((after - len(CLOSE) - turn["length"]).alias("start"), turn["length"].cast("long").alias("length"))
        return F.struct(after.alias("at"), F.when(turn["target"], F.concat(acc["loss"], F.array(spot))).otherwise(acc["loss"]).alias("loss"))

    return windows.select(
        "conv_id", "window_start",
        (F.col("n_context") + (F.col("opening") != "").cast("int")).alias("n_context"),
        F.concat("opening", F.array_join(F.col("turns.markup"), "")).alias("text"),
        F.aggregate("turns", begin, step, lambda acc: acc["loss"]).alias("loss"),
    )


def read_turns(text: Column) -> Column:
    """The turns of a formatted text as an array of ``role, text``, unescaped."""
    pieces = F.split(text, CLOSE)

    def parse(piece: Column) -> Column:
        role = F.substring_index(F.substring(piece, 7, 2**31 - 1), ">\n", 1)
        body = piece.substr(F.length(role) + 9, F.length(piece))
        return F.struct(unescape(F.replace(role, F.lit("\\g"), F.lit(">"))).alias("role"), unescape(body).alias("text"))

    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), parse)


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Read windows back: per conversation its turns, and all text under the loss mask, as digests.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars``.  A digest needs a conversation's text in one row.
    """
    new = F.slice(read_turns(F.col("text")), F.col("n_context") + 1, 2**31 - 1)
    line = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    read = windows.select("conv_id", "window_start", "text", "loss", new.alias("new")).select(
        "conv_id", "window_start", F.size("new").alias("n"), F.length("text").alias("chars"),
        F.array_join(F.transform("new", line), "").alias("turns"),
        F.array_join(F.transform("loss", lambda s: unescape(F.substring(F.col("text"), s["start"] + 1, s["length"]))), "").alias("loss"),
    )
    parts = F.sort_array(F.collect_list(F.struct("window_start", "turns", "loss")))
    whole = read.groupBy("conv_id").agg(F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"), parts.alias("parts"))
    loss = F.array_join(F.col("parts.loss"), "")
    return whole.select(
        "conv_id", "n_turns", F.sha2(F.array_join(F.col("parts.turns"), ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars",
    )
