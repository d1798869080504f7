"""Format conversations for training as windows of a token budget, losing no turn.

The running sum of the turns' tokens cuts a conversation into spans of whole turns, each as long
as the budget allows. A window holds the system turn, a limited stretch of the turns before its
span as context, and the span itself. The loss mask covers the assistant turns of the span alone,
so each assistant text is a target once, however often it is repeated as context.

Turns are counted as written, with role and control strings, so a window never passes its budget,
but for one whose span is a single turn that does not fit beside the system turn. Every
``TURNS_PER_BLOCK`` turns a span starts without context, which spreads very long conversations
over many tasks.

Roles and texts are written between control strings; the same strings inside a text get a
backslash that reading takes away again. Null roles and texts count as empty, turns with equal
numbers are ordered by role and text, and a null conversation id is one conversation.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countersnap.llm.common import written

BUDGET = 2048
HISTORY = 256
TURNS_PER_BLOCK = 1000
VOCABULARY = "byte_bpe_50k.tiktoken"
START, END = "<|im_start|>", "<|im_end|>"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Long texts are counted in parts that end before a blank, where every word of SPLIT ends too.
PART = re.compile(r".{20000}.*?(?<!\s)(?=[ \n])|.+", re.S)


def escaped(text: Column) -> Column:
    """Every ``<|`` with a backslash between its characters (one more, if it has some)."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def count_tokens(turns: DataFrame, text: str, out: str, folder: str | None = None) -> DataFrame:
    """``turns`` with the number of tokens of ``text`` as ``out``; the vocabulary is read from
    ``folder``, or from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    sent, at = turns.sparkSession.sparkContext.broadcast(ranks), turns.columns.index(text)
    names = [*turns.columns, out]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = tiktoken.Encoding("turns", pat_str=SPLIT, mergeable_ranks=sent.value, special_tokens={})
        for batch in batches:
            sizes = [
                sum(len(coder.encode_ordinary(part)) for part in PART.findall(t)) for t in batch.column(at).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sizes, pa.int64())], names=names)

    return turns.mapInArrow(count, turns.withColumn(out, F.lit(0).cast("long")).schema)


_DEALT = "conv_id long, window long, nth long, turn long, role string, text string, tokens long, again boolean"


def _deal(budget: int, history: int):
    """Deal sorted turns to windows. Held between turns are only the last ones within ``history``."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                conv, block, size, system = row["conv_id"], row["block"], row["tokens"], row["system_tokens"] or 0
                if place != (conv, block):
                    place, nth, span, full, new, recent = (conv, block), 0, 0, system, 0, []
                    opened = False
                # Room for the opening system turn is set aside in every window, also in its own.
                opening = row["role"] == "system" and row["turn"] == row["system_turn"] and not opened
                opened |= opening
                added = 0 if opening else size
                if new and full + added > budget:
                    while recent and system + sum(t["tokens"] for t in recent) + added > budget:
                        recent.pop(0)
                    span, new, full = span + 1, 0, system + sum(t["tokens"] for t in recent)
                    out += [t | {"window": (block << 32) + span, "again": True} for t in recent]
                turn = {k: row[k] for k in ("conv_id", "turn", "role", "text", "tokens")} | {"nth": nth}
                out.append(turn | {"window": (block << 32) + span, "again": False})
                nth, new, full = nth + 1, new + 1, full + added
                if row["role"] != "system":
                    recent.append(turn)
                    while recent and sum(t["tokens"] for t in recent) > history:
                        recent.pop(0)
            yield pa.RecordBatch.from_pylist(out, schema=_DEALT_SCHEMA)

    return deal


_DEALT_SCHEMA = pa.schema([
    ("conv_id", pa.int64()), ("window", pa.int64()), ("nth", pa.int64()), ("turn", pa.int64()), ("role", pa.string()),
    ("text", pa.string()), ("tokens", pa.int64()), ("again", pa.bool_()),
])


def format_windows(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY, vocabulary: str | None = None) -> DataFrame:
    """One row per window: conv_id, window (a number that grows along the conversation), text,
    targets (start and length, in characters, of each assistant text that counts for the loss),
    context (how many of its first turns repeat earlier ones) and tokens.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.
    """
    role = F.regexp_replace(F.regexp_replace(escaped(F.col("role")), r"\\", r"\\\\"), "\n", r"\\n")
    head, body = F.concat(F.lit(START), role, F.lit("\n")), escaped(F.col("text"))
    shown = F.concat(head, body, F.lit(END + "\n"))
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    rows = written(count_tokens(rows.withColumn("shown", shown), "shown", "tokens", vocabulary).drop("shown"), "turns")
    systems = rows.where("role = 'system'").groupBy(F.col("conv_id").alias("s_id")).agg(
        F.min(F.struct("turn", "role", "text", "tokens")).alias("system")
    )
    of_system = F.col("conv_id").eqNullSafe(F.col("s_id"))
    sizes = systems.select("s_id", F.col("system.turn").alias("system_turn"), F.col("system.tokens").alias("system_tokens"))
    placed = rows.join(sizes, of_system, "left").drop("s_id").withColumn("block", F.floor(F.col("turn") / TURNS_PER_BLOCK))
    dealt = (
        placed.repartition("conv_id", "block").sortWithinPartitions("conv_id", "block", "turn", "role", "text")
        .mapInArrow(_deal(budget, history), _DEALT)
    )

    # The system turn opens every window but the one that it belongs to.
    own = F.min(F.when(~F.col("again") & (F.col("role") == "system"), F.col("turn"))).alias("own")
    opened = dealt.groupBy("conv_id", "window").agg(own).join(systems, of_system).where(
        "own is null or own > system.turn"
    ).select("conv_id", "window", F.lit(-1).cast("long").alias("nth"), "system.*", F.lit(True).alias("again"))
    dealt = dealt.unionByName(opened)

    turn = F.struct(
        (~F.col("again")).alias("new"), "nth", F.length(head).alias("head"), F.length(body).alias("length"),
        shown.alias("text"), (~F.col("again") & (F.col("role") == "assistant")).alias("target"), "tokens",
    )
    together = dealt.groupBy("conv_id", "window").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, length: int>>").alias("found"))

    def add(s: Column, t: Column) -> Column:
        here = F.struct((s["at"] + t["head"]).alias("start"), t["length"].alias("length"))
        return F.struct(
            (s["at"] + F.length(t["text"])).alias("at"),
            F.when(t["target"], F.array_append(s["found"], here)).otherwise(s["found"]).alias("found"),
        )

    return together.select(
        "conv_id", "window", F.array_join("turns.text", "").alias("text"),
        F.aggregate("turns", start, add)["found"].alias("targets"),
        F.size(F.filter("turns", lambda t: ~t["new"])).alias("context"),
        F.aggregate("turns", F.lit(0).cast("long"), lambda s, t: s + t["tokens"]).alias("tokens"),
    )


def read_windows(windows: DataFrame) -> DataFrame:
    """The turns and targets that formatted windows hold: conv_id, window, turns (role and text,
    without repeated context), targets (texts) and length of the window."""
    def turn(raw: Column) -> Column:
        role = F.substring_index(raw, "\n", 1)
        text = F.substring(raw, F.length(role) + 2, F.length(raw))
        plain = F.regexp_replace(F.regexp_replace(role, r"(?<!\\)((?:\\\\)*)\\n", "$1\n"), r"\\\\", r"\\")
        return F.struct(unescaped(plain).alias("role"), unescaped(text).alias("text"))

    raws = F.split(F.col("text"), r"<\|im_end\|>\n(?:<\|im_start\|>|$)", -1)
    first = F.substring(F.element_at(raws, 1), len(START) + 1, 1 << 30)
    raws = F.concat(F.array(first), F.slice(raws, F.lit(2), F.size(raws) - 2))
    return windows.select(
        "conv_id", "window",
        F.transform(F.slice(raws, F.col("context") + 1, F.size(raws)), turn).alias("turns"),
        F.transform("targets", lambda t: unescaped(F.substring(F.col("text"), t["start"] + 1, t["length"]))).alias("targets"),
        F.length("text").alias("length"),
    )


_DIGESTS = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Read windows back and digest each conversation: its turns, its loss targets, its length.

    The windows of a conversation pass in order, and only running digests are held.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None

        def out() -> pa.RecordBatch:
            conv, n, turns, chars, loss, length = now
            row = (conv, n, turns.hexdigest(), chars, loss.hexdigest(), length)
            return pa.RecordBatch.from_arrays(
                [pa.array([x], pa.string() if isinstance(x, str) else pa.int64()) for x in row],
                names=[c.split()[0] for c in _DIGESTS.split(", ")])

        for batch in batches:
            for row in batch.to_pylist():
                if now is None or now[0] != row["conv_id"]:
                    if now:
                        yield out()
                    now = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for t in row["turns"]:
                    now[1] += 1
                    now[2].update(f"{t['role']}\n{t['text']}\n".encode())
                for text in row["targets"]:
                    now[3] += len(text)
                    now[4].update(text.encode())
                now[5] += row["length"]
        if now:
            yield out()

    ordered = windows.repartition("conv_id").sortWithinPartitions("conv_id", "window")
    return read_windows(ordered).mapInArrow(digest, _DIGESTS)
