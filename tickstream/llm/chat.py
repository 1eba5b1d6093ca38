"""Formats conversations as training windows, by built-in functions only.

Prefix sums of the turns' tokens cut a conversation at turns into spans that fit the budget. A span's window also has
the conversation's system turn and a limited stretch of the turns before it; these repeated turns are never trained on,
so that each assistant text is a target once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END, LINE = "<|im_start|>", "<|im_end|>", "<|line|>"

#: Words, numbers, marks and white space: about one token each.
TOKEN = r"[\p{L}\p{M}]{1,6}|\p{N}{1,3}|[^\s\p{L}\p{M}\p{N}]{1,3}|\s+(?=\s)"


def escape(text: Column) -> Column:
    """Put a tilde into every ``<|``, and one more where there are some: control strings can't occur in the result."""
    return F.regexp_replace(text, r"<(~*)\|", r"<~$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<~(~*)\|", r"<$1|")


def token_estimate(text: Column) -> Column:
    """Tokens of a text as its count of short word pieces; at least 1."""
    return F.greatest(F.regexp_count(text, F.lit(TOKEN)), F.lit(1)).cast("long")


def format_conversations(
    turns: DataFrame, span: int = 1024, history: int = 256, tokens: Column | None = None
) -> DataFrame:
    """Windows of all conversations.

    ``turns``: conv_id, turn, role, text; other columns are ignored. ``span``: most tokens of new turns in a window,
    unless a single turn is longer; ``history``: most tokens of earlier turns repeated before them; ``tokens``: a turn's
    tokens, by default estimated from its text.

    Returns conv_id, window (from 0), text, repeated (how many of the window's first turns are repeated) and targets
    (which of its turns, from 1, are trained on; the markers around a text are not). Turns go by turn number, nulls
    first, ties by role and text; repeated rows stay. Null roles and texts are empty. An empty table gives no window.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.select(
        "conv_id", "turn", role.alias("role"), text.alias("text"), (token_estimate(text) if tokens is None else tokens).alias("n")
    )
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        rows.withColumn("at", F.row_number().over(in_order))
        .withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0)))
        # Turns within one stretch of the prefix sum share a span; a turn that crosses into the next has its own.
        .withColumn("cell", F.struct(F.floor(F.col("start") / span), F.floor((F.col("start") + F.col("n") - 1) / span)))
    )
    by_place = Window.partitionBy("conv_id").orderBy("at")
    opens = F.coalesce(F.col("cell") != F.lag("cell").over(by_place), F.lit(True))
    reach = Window.partitionBy("conv_id").orderBy("start").rangeBetween(-history, 0)
    placed = placed.withColumn("opens", opens).withColumn("reach", F.min("at").over(reach))

    line = F.concat(
        F.lit(START), F.regexp_replace(escape(F.col("role")), "\n", LINE), F.lit("\n"), escape(F.col("text")), F.lit(END + "\n")
    )
    talks = placed.groupBy("conv_id").agg(
        F.array_sort(
            F.collect_list(F.struct("at", line.alias("line"), (F.col("role") == "assistant").alias("speaks"), (F.col("role") == "system").alias("rules")))
        ).alias("turns"),
        F.array_sort(F.collect_list(F.when(F.col("opens"), F.struct("at", "reach")))).alias("spans"),
    )
    windows = talks.select("conv_id", "turns", "spans", F.posexplode("spans").alias("window", "first"))
    after = F.coalesce(F.try_element_at("spans", F.col("window") + 2)["at"], F.size("turns") + 1)
    leads = F.col("turns")[0]["rules"] & (F.col("first.reach") > 1)
    system = F.when(leads, F.slice("turns", 1, 1)).otherwise(F.slice("turns", 1, 0))
    windows = windows.select(
        "conv_id",
        "window",
        F.concat(system, F.slice("turns", F.col("first.reach"), after - F.col("first.reach"))).alias("shown"),
        (F.col("first.at") - F.col("first.reach") + leads.cast("int")).alias("repeated"),
    )
    numbered = F.transform("shown", lambda t, i: F.when(t["speaks"] & (i >= F.col("repeated")), i + 1))
    return windows.select(
        "conv_id",
        "window",
        F.array_join(F.transform("shown", lambda t: t["line"]), "").alias("text"),
        "repeated",
        F.array_compact(numbered).alias("targets"),
    )


def read_conversations(windows: DataFrame) -> DataFrame:
    """Read windows back: conv_id, turns (array of role, text, target) in order, each turn once, and the windows' length."""
    parts = F.filter(F.split("text", r"<\|im_start\|>", -1), lambda part, i: i > 0)

    def turn(part: Column, i: Column) -> Column:
        role = F.regexp_replace(F.substring_index(part, "\n", 1), r"<\|line\|>", "\n")
        body = F.substr(part, F.instr(part, "\n") + 1, F.length(part) - F.instr(part, "\n") - len(END + "\n"))
        return F.struct(
            unescape(role).alias("role"), unescape(body).alias("text"), F.array_contains("targets", i + 1).alias("target")
        )

    new = F.filter(F.transform(parts, turn), lambda t, i: i >= F.col("repeated"))
    return (
        windows.select("conv_id", "window", new.alias("new"), F.length("text").alias("chars"))
        .groupBy("conv_id")
        .agg(F.array_sort(F.collect_list(F.struct("window", "new"))).alias("each"), F.sum("chars").alias("formatted_chars"))
        .select("conv_id", F.flatten(F.transform("each", lambda w: w["new"])).alias("turns"), "formatted_chars")
    )


def conversation_digests(talks: DataFrame) -> DataFrame:
    """Digests of conversations as read back: all turns, and the texts trained on."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join(F.transform(F.filter("turns", lambda t: t["target"]), lambda t: t["text"]), "")
    return talks.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long"),
    )
