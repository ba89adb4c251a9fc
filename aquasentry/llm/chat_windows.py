"""Chat formatting in budgeted windows.

A conversation becomes one or more training texts of whole turns.  Running
sums of turn tokens decide which turns go into which window; every window after
the first starts with the system turn and with the last few turns before it.
The loss mask covers each assistant text once, in the window that it belongs
to, and leaves out repeated turns.

Turns are written as ``<|role|>user<|text|>Hello<|end|>``.  Inside roles and
texts ``\\`` becomes ``\\\\`` and ``<|`` becomes ``<\\|``, so no text can end its
turn or begin another, and ``read_turns`` gives back what was put in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aquasentry.llm.running_sums import with_running_sum

ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>"
#: Turns whose numbers are dealt to one block of the running sums.
BLOCK_TURNS = 4096
#: Tokens counted for a turn's marks and role.
TURN_OVERHEAD = 4


def token_count(text: Column) -> Column:
    """An estimate of a text's tokens: words, and other characters one by one."""
    return F.regexp_count(text, F.lit(r"\w+|[^\w\s]")).cast("long")


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def chat_windows(turns: DataFrame, budget: int = 2048, history: int = 256) -> DataFrame:
    """Format conversations (``conv_id``, ``turn``, ``role``, ``text``) into windows.

    A window holds at most ``budget`` tokens, repeated turns included, unless
    a single turn with the system turn is longer; turns are never cut.  Up to
    ``history`` tokens of whole turns are repeated from the window before.
    Null roles and texts are empty ones; a null ``turn`` comes first; equal
    ``turn`` values are ordered by role and text, and repeated rows stay.
    Turns with a null ``conv_id`` are one conversation, whose id is null.

    Returns ``conv_id``, ``start`` (tokens before the window, which orders
    them), ``n_repeated`` (turns at its beginning that are repeated),
    ``formatted``, and ``loss``, the spans (``begin``, ``end``) of code points
    in ``formatted`` to learn from.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))
    # Inside a struct, null ids are equal to each other in joins too.
    rows = turns.select(F.struct("conv_id").alias("conv_id"), "turn", role, text)
    rows = rows.withColumn("tokens", token_count(F.col("text")) + TURN_OVERHEAD)
    rows = rows.withColumn("_block", F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(-(1 << 62))))
    order = [F.asc_nulls_first("turn"), F.col("role"), F.col("text")]
    rows = with_running_sum(rows, ["conv_id"], "_block", order, "tokens", "start").drop("_block", "turn")

    system = rows.where((F.col("start") == 0) & (F.col("role") == "system"))
    system = system.select("conv_id", F.col("text").alias("system_text"), F.col("tokens").alias("system_tokens"))
    rows = rows.join(system.select("conv_id", "system_tokens"), "conv_id", "left")

    # Cells of half the room: turns that begin in a cell fit one window, the last reaching into the next cell.
    # A turn longer than a cell is always the last to begin in it, and gets a window of its own.
    cell = F.greatest(F.lit(1), F.floor((budget - history - F.coalesce("system_tokens", F.lit(0))) / 2))
    rows = rows.withColumn("cell", F.floor(F.col("start") / cell)).withColumn("long", F.col("tokens") > cell)
    key = ["conv_id", "cell", "long"]
    windows = rows.groupBy(*key).agg(F.min("start").alias("first"), F.max(F.col("start") + F.col("tokens")).alias("last"))
    windows = windows.withColumn("next", F.lead("first").over(Window.partitionBy("conv_id").orderBy("first")))
    placed = rows.join(windows, key)

    piece = F.concat(F.lit(ROLE), escape(F.col("role")), F.lit(TEXT), escape(F.col("text")), F.lit(END))
    own = F.struct(F.col("first").alias("window"), F.lit(False).alias("repeated"), (F.col("role") == "assistant").alias("learn"))
    again = F.struct(F.col("next").alias("window"), F.lit(True).alias("repeated"), F.lit(False).alias("learn"))
    recent = F.col("next").isNotNull() & (F.col("last") - F.col("start") <= history) & ~((F.col("start") == 0) & (F.col("role") == "system"))
    placed = placed.withColumn("place", F.explode(F.when(recent, F.array(own, again)).otherwise(F.array(own))))
    pieces = placed.select("conv_id", "place.*", "start", piece.alias("piece"), F.length(escape(F.col("text"))).alias("size"))
    leading = windows.where("first > 0").join(system, "conv_id").select(
        "conv_id", F.col("first").alias("window"), F.lit(True).alias("repeated"), F.lit(False).alias("learn"), F.lit(-1).cast("long").alias("start"),
        F.concat(F.lit(f"{ROLE}system{TEXT}"), escape(F.col("system_text")), F.lit(END)).alias("piece"), F.lit(0).alias("size"),
    )
    grouped = pieces.unionByName(leading).groupBy("conv_id", "window").agg(F.array_sort(F.collect_list(F.struct("start", "piece", "repeated", "learn", "size"))).alias("parts"))
    return grouped.select(
        "conv_id.conv_id",
        F.col("window").alias("start"),
        F.size(F.filter("parts", lambda p: p["repeated"])).alias("n_repeated"),
        F.array_join(F.transform("parts", lambda p: p["piece"]), "").alias("formatted"),
        _loss_spans(F.col("parts")).alias("loss"),
    )


def _loss_spans(parts: Column) -> Column:
    """Where the texts to learn from lie in the joined parts."""
    none = F.expr("cast(array() as array<struct<begin: int, end: int>>)")

    def add(done: Column, part: Column) -> Column:
        stop = done["at"] + F.length(part["piece"])
        end = stop - len(END)
        span = F.array(F.struct((end - part["size"]).alias("begin"), end.alias("end")))
        return F.struct(stop.alias("at"), F.when(part["learn"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done["spans"])


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of (``role``, ``text``)."""
    parts = F.slice(F.split(formatted, r"<\|role\|>"), 2, 1 << 30)

    def turn(part: Column) -> Column:
        fields = F.split(part, r"<\|text\|>|<\|end\|>")
        return F.struct(unescape(fields[0]).alias("role"), unescape(fields[1]).alias("text"))

    return F.transform(parts, turn)


def read_loss(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask, unescaped."""
    return F.transform(loss, lambda s: unescape(F.substring(formatted, s["begin"] + 1, s["end"] - s["begin"])))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """One row per conversation, read back from its windows: turns, characters, and digests of all turns and of what is learned."""
    turns = F.slice(read_turns(F.col("formatted")), F.col("n_repeated") + 1, F.lit(1 << 30))
    read = windows.select("conv_id", "start", F.length("formatted").alias("size"), turns.alias("turns"), read_loss(F.col("formatted"), F.col("loss")).alias("learned"))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    part = F.struct("start", spoken.alias("turns"), F.array_join("learned", "").alias("learned"))
    whole = read.groupBy("conv_id").agg(F.sum(F.size("turns")).alias("n_turns"), F.sum("size").alias("formatted_chars"), F.array_sort(F.collect_list(part)).alias("parts"))
    turns_text, loss_text = F.array_join("parts.turns", ""), F.array_join("parts.learned", "")
    return whole.select(
        "conv_id",
        "n_turns",
        F.sha2(F.encode(turns_text, "UTF-8"), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(F.encode(loss_text, "UTF-8"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
