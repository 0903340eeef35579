"""Conversations as training text.

Messages form reply trees: each names the message it answers.  Pointer
doubling (self-joins that double the distance they span) gives every message
its depth and the mean score of its path in a logarithmic number of joins;
the best leaves of each tree are chosen, their paths are followed back to the
root in the same way, and each path is formatted as one conversation.

The format marks turns as ``<|im_start|>role``, newline, text,
``<|im_end|>``, newline.  Control strings inside roles and texts are escaped
reversibly, so no text can open or close a turn.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripforge.sources.sinks import materialize

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
# Strings that common chat templates read as control marks.
CONTROL = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_ESCAPE = re.compile("|".join(rf"(?<={re.escape(c[0])})\\*(?={re.escape(c[1:])})" for c in CONTROL))
_UNESCAPE = re.compile("|".join(rf"(?<={re.escape(c[0])})\\+(?={re.escape(c[1:])})" for c in CONTROL))


def escape(text: str) -> str:
    """Put a backslash after the first sign of every control string; one that
    has backslashes there already gets one more."""
    return _ESCAPE.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(lambda m: m[0][1:], text)


def format_turns(roles: list[str], texts: list[str], learn: str = "assistant") -> tuple[str, list[int], list[int]]:
    """One conversation and the spans (code points, end exclusive) of its loss
    mask: the texts of the ``learn`` role."""
    out, starts, ends, at = [], [], [], 0
    for role, text in zip(roles, texts, strict=True):
        head = f"{OPEN}{escape(role).replace(chr(92), chr(92) * 2).replace(chr(10), chr(92) + 'n')}\n"
        body = escape(text)
        if role == learn:
            starts.append(at + len(head))
            ends.append(at + len(head) + len(body))
        out += [head, body, CLOSE]
        at += len(head) + len(body) + len(CLOSE)
    return "".join(out), starts, ends


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    turns = []
    for part in formatted.split(CLOSE)[:-1] if formatted else []:
        role, text = part[len(OPEN) :].split("\n", 1)
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)
        turns.append((unescape(role), unescape(text)))
    return turns


def rows_as_replies(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn") -> DataFrame:
    """Messages of a table that lists each conversation by turn: every row
    answers the one before it.  Rows of one conversation are ordered by turn
    (null first), then role and text, so repeated turns keep a fixed order.
    """
    rows = turns.select(F.col(conv_col).cast("long").alias("tree"), F.col(turn_col).alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    place = F.row_number().over(Window.partitionBy("tree").orderBy("turn", "role", "text")).cast("long")
    return rows.withColumn("message", place).select("tree", "message", F.when(F.col("message") > 1, F.col("message") - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score"))


def chosen_paths(messages: DataFrame, paths: int = 1) -> DataFrame:
    """The messages on the ``paths`` best root-to-leaf paths of each tree, as
    (tree, leaf, depth, message).

    A path's score is the mean of its messages' scores (null: 0); ties go to
    the longer path, then to the smaller leaf.  A message whose parent is
    missing is a root.  Replies that run in a circle reach no root and are
    left out.  ``(tree, message)`` must be unique.
    """
    links = messages.select("tree", "message", "parent", F.coalesce("score", F.lit(0.0)).cast("double").alias("score"))
    known = links.select("tree", F.col("message").alias("parent"), F.lit(True).alias("known"))
    hop = materialize(
        links.join(known, ["tree", "parent"], "left").select(
            "tree", "message", F.when(F.col("known"), F.col("parent")).alias("up"), F.lit(1).cast("long").alias("depth"), F.col("score").alias("total")
        )
    )
    hops, most = [hop], hop.count()
    # Each join doubles the distance a hop spans, until every hop ends at a root.
    while (left := hop.where("up is not null").count()) and 1 << (len(hops) - 1) <= most:
        above = hop.select("tree", F.col("message").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"), F.col("total").alias("rest"))
        longer = hop.where("up is not null").join(above, ["tree", "up"]).select(
            "tree", "message", F.col("next").alias("up"), (F.col("depth") + F.col("more")).alias("depth"), (F.col("total") + F.col("rest")).alias("total")
        )
        # Hops that end at a root are done and join no more.
        hop = materialize(hop.where("up is null").unionByName(longer))
        hops.append(hop)
    rooted = hop.where("up is null") if left else hop
    answered = links.where("parent is not null").select("tree", F.col("parent").alias("message")).distinct()
    leaves = rooted.join(answered, ["tree", "message"], "left_anti")
    best = Window.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("depth")), F.desc("depth"), "message")
    path = leaves.withColumn("place", F.row_number().over(best)).where(F.col("place") <= paths).select("tree", F.col("message").alias("leaf"), "message")
    # Walk down the hops from the longest: a path's messages double each time.
    for h in reversed(hops[:-1]):
        up = h.where("up is not null").select("tree", "message", "up")
        path = materialize(path.unionByName(path.join(up, ["tree", "message"]).select("tree", "leaf", F.col("up").alias("message"))))
    return path.join(rooted.select("tree", "message", "depth"), ["tree", "message"]).select("tree", "leaf", "depth", "message")


def format_conversations(messages: DataFrame, paths: int = 1, learn: str = "assistant") -> DataFrame:
    """Each chosen path as one row: tree, leaf, ``formatted`` and the spans of
    its loss mask, ``loss_starts`` and ``loss_ends``.

    ``messages`` has the columns tree, message, parent, role, text and score;
    a null role or text is empty.  An empty table gives no rows.
    """
    texts = messages.select("tree", "message", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = (
        chosen_paths(messages, paths)
        .join(texts, ["tree", "message"])
        .groupBy("tree", "leaf")
        .agg(F.array_sort(F.collect_list(F.struct("depth", "role", "text"))).alias("turns"))
        .select("tree", "leaf", "turns.role", "turns.text")
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            done = [format_turns(list(r), list(t), learn) for r, t in zip(b["role"], b["text"], strict=True)]
            yield pd.DataFrame({"tree": b["tree"], "leaf": b["leaf"]} | {k: [d[i] for d in done] for i, k in enumerate(("formatted", "loss_starts", "loss_ends"))})

    return turns.mapInPandas(run, "tree long, leaf long, formatted string, loss_starts array<long>, loss_ends array<long>")
