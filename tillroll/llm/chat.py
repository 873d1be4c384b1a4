"""Chat conversations as prefix trees of tokens.

Conversations that begin with the same turns share them: each shared turn is
emitted once. A tree's tokens are laid out depth first. A row of the result is a
branch, the tokens that one conversation adds to those before it, with the
position of its first token and the intervals of earlier tokens in the tree
that it continues and may attend to.

A turn is written as ``<s>role``, a line break, the text and ``</s>``. Control
strings inside texts, including the instruction marks of other chat formats, get
a backslash after their first character, which reading removes.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from hashlib import blake2b

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm.staging import Stages, map_batches

_CONTROL = re.compile(r"([<\[])(\\*)(/?(?:s>|INST\]))")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(/?(?:s>|INST\]))")
_TURN = re.compile(r"<s>(.*?)\n(.*?)</s>", re.DOTALL)


def escape(text: str) -> str:
    """``text`` without control strings, so that no text can end its turn."""
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    return [(_unescape_role(r), unescape(t)) for r, t in _TURN.findall(formatted)]


@lru_cache(maxsize=2)
def lossless_tokenizer(path: str) -> Tokenizer:
    """A byte-level tokenizer that takes special tokens in texts for plain text."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


def _ordered(conversations: DataFrame) -> DataFrame:
    turn = F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))


def build_chat_trees(conversations: DataFrame, tokenizer: str) -> tuple[DataFrame, DataFrame]:
    """Merge ``conversations`` (conv_id, turn, role, text) into prefix trees.

    Returns branches and members. Branches, one for each distinct conversation:
    branch, tree, start (of its tokens in the tree), position (position id of
    the first one; the others count up), ids (little-endian unsigned 32-bit),
    loss (intervals of assistant texts within ids) and attends (intervals of the
    tree's tokens before it that belong to its conversation, each with the
    branch that holds them); within a branch, tokens attend to earlier ones.
    Members: conv_id and its branch.

    Turns are ordered by turn, then role and text; a null turn comes first. Null
    roles and texts are empty. A repeated row is a turn of its own. Rows without
    a conv_id form one conversation together.
    """
    stages = Stages(conversations.sparkSession, "chats")

    def encode(batch):
        coder = lossless_tokenizer(tokenizer)
        found = {k: [] for k in ("conv_id", "path", "lengths", "ids", "loss")}
        for conv, turns in zip(batch.column("conv_id").to_pylist(), batch.column("turns").to_pylist()):
            pieces = []
            for t in turns:
                pieces += [f"<s>{_escape_role(t['role'])}\n", escape(t["text"]), "</s>"]
            coded = [e.ids for e in coder.encode_batch(pieces, add_special_tokens=False)]
            ends = np.cumsum([0] + [len(c) for c in coded])
            key, path = b"", []
            for i in range(0, len(pieces), 3):
                key = blake2b(key + "".join(pieces[i : i + 3]).encode(), digest_size=16).digest()
                path.append(key)
            found["conv_id"].append(conv)
            found["path"].append(path)
            found["lengths"].append(np.diff(ends[::3]))
            found["ids"].append(np.array([i for c in coded for i in c], "<u4").tobytes())
            found["loss"].append(
                [
                    {"start": int(ends[3 * k + 1]), "end": int(ends[3 * k + 2])}
                    for k, t in enumerate(turns)
                    if t["role"] == "assistant"
                ]
            )
        return found

    spans = "array<struct<start: long, end: long>>"
    schema = f"conv_id long, path array<binary>, lengths array<long>, ids binary, loss {spans}"
    coded = stages.keep(map_batches(_ordered(conversations), encode, schema))
    leaf = F.element_at("path", -1).alias("leaf")

    # Sorted by path, a conversation adds to the tree what no earlier one has.
    ordered = (
        coded.select(leaf, "path", "lengths")
        .dropDuplicates(["leaf"])
        .repartitionByRange("path")
        .sortWithinPartitions("path")
        .withColumn("branch", F.monotonically_increasing_id())
    )
    ranked = stages.keep(ordered)
    nodes = ranked.select("branch", F.posexplode(F.arrays_zip("path", "lengths")).alias("depth", "node"))
    nodes = nodes.select("branch", "depth", F.col("node.path").alias("node"), "node.lengths")
    owners = nodes.groupBy("node").agg(F.min("branch").alias("owner"))
    upto = Window.partitionBy("branch").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    placed = nodes.join(owners, "node").withColumn(
        "position", F.coalesce(F.sum("lengths").over(upto), F.lit(0))
    )
    parts = stages.keep(
        placed.groupBy("branch", "owner").agg(
            F.min("position").alias("position"), F.sum("lengths").alias("length")
        )
    )

    # Offsets of branches in one long stream: within a range partition, plus all before it.
    own = parts.where("branch = owner").withColumn("range", F.shiftright("branch", 33))
    totals = own.groupBy("range").agg(F.sum("length").alias("total"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("range", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    inside = Window.partitionBy("range").orderBy("branch").rowsBetween(Window.unboundedPreceding, -1)
    streamed = stages.keep(
        own.join(bases, "range").select(
            F.col("branch").alias("owner"),
            F.col("position").alias("first"),
            (F.col("base") + F.coalesce(F.sum("length").over(inside), F.lit(0))).alias("offset"),
        )
    )
    begin = F.col("offset") + F.col("position") - F.col("first")
    interval = F.struct(
        begin.alias("start"), (begin + F.col("length")).alias("end"), F.col("owner").alias("branch")
    )
    shapes = (
        parts.join(streamed, "owner")
        .groupBy("branch")
        .agg(F.sort_array(F.collect_list(interval)).alias("intervals"))
        .withColumn("tree_start", F.col("intervals")[0]["start"])
        .select(
            "branch",
            F.col("intervals")[0]["branch"].alias("tree"),
            F.transform(
                "intervals",
                lambda i: F.struct(
                    (i["start"] - F.col("tree_start")).alias("start"),
                    (i["end"] - F.col("tree_start")).alias("end"),
                    i["branch"].alias("branch"),
                ),
            ).alias("intervals"),
        )
    )
    members = stages.keep(
        coded.select("conv_id", leaf).join(ranked.select("leaf", "branch"), "leaf").select("conv_id", "branch")
    )
    source = members.groupBy("branch").agg(F.min("conv_id").alias("conv_id"))
    joined = (
        shapes.join(source, "branch")
        .join(coded.select("conv_id", "ids", "loss").withColumnRenamed("conv_id", "_id"),
              F.col("conv_id").eqNullSafe(F.col("_id")))
        .drop("_id")
    )
    last = F.element_at("intervals", -1)
    position = F.aggregate(
        F.slice("intervals", 1, F.size("intervals") - 1),
        F.lit(0).cast("long"),
        lambda total, i: total + i["end"] - i["start"],
    )
    kept = F.filter("loss", lambda s: s["start"] >= F.col("position"))
    shifted = lambda s: F.struct(
        (s["start"] - F.col("position")).alias("start"), (s["end"] - F.col("position")).alias("end")
    )
    branches = joined.withColumn("position", position).select(
        "branch",
        "tree",
        last["start"].alias("start"),
        "position",
        F.expr("substring(ids, int(4 * position + 1))").alias("ids"),
        F.transform(kept, shifted).alias("loss"),
        F.slice("intervals", 1, F.size("intervals") - 1).alias("attends"),
    )
    return stages.keep(branches), members


def read_chat_trees(branches: DataFrame, tokenizer: str) -> DataFrame:
    """Restore the conversation of each branch from the tokens that it and its
    attention intervals name: branch, turns (role, text), loss_texts (the texts
    under the loss mask, in order) and formatted."""
    whole = F.struct(
        "start", (F.col("start") + F.length("ids") / 4).cast("long").alias("end"), "branch"
    )
    wanted = branches.select(
        "branch", F.explode(F.concat("attends", F.array(whole))).alias("part")
    ).select("branch", "part.start", "part.end", F.col("part.branch").alias("owner"))
    held = branches.select(
        F.col("branch").alias("owner"), F.col("start").alias("begin"), "ids", "loss"
    )
    low, high = F.col("start") - F.col("begin"), F.col("end") - F.col("begin")
    parts = (
        wanted.join(held, "owner")
        .withColumns({"low": low, "high": high})
        .select(
            "branch",
            F.struct(
                "start",
                F.expr("substring(ids, int(4 * low + 1), int(4 * (high - low)))").alias("ids"),
                F.transform(
                    F.filter("loss", lambda s: (s["start"] >= F.col("low")) & (s["end"] <= F.col("high"))),
                    lambda s: F.struct(
                        (s["start"] - F.col("low")).alias("start"), (s["end"] - F.col("low")).alias("end")
                    ),
                ).alias("loss"),
            ).alias("part"),
        )
    )
    gathered = parts.groupBy("branch").agg(F.sort_array(F.collect_list("part")).alias("parts"))

    def decode(batch):
        coder = lossless_tokenizer(tokenizer)
        plain = lambda ids: coder.decode(ids.tolist(), skip_special_tokens=False)
        found = {"branch": batch.column("branch"), "turns": [], "loss_texts": [], "formatted": []}
        for parts in batch.column("parts").to_pylist():
            ids = [np.frombuffer(p["ids"], "<u4") for p in parts]
            formatted = plain(np.concatenate(ids))
            found["formatted"].append(formatted)
            found["turns"].append([{"role": r, "text": t} for r, t in parse_turns(formatted)])
            found["loss_texts"].append(
                [unescape(plain(i[s["start"] : s["end"]])) for i, p in zip(ids, parts) for s in p["loss"]]
            )
        return found

    return map_batches(
        gathered,
        decode,
        "branch long, turns array<struct<role: string, text: string>>, "
        "loss_texts array<string>, formatted string",
    )


def conversation_digests(conversations: DataFrame, tokenizer: str) -> DataFrame:
    """Format ``conversations`` as prefix trees, read them back and describe what
    was read: conv_id, n_turns, turns_sha256 (each role and text followed by a
    line break), loss_chars, loss_sha256 (of the texts under the loss mask),
    formatted_chars and the branch."""
    branches, members = build_chat_trees(conversations, tokenizer)
    line = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    sha = lambda c: F.sha2(c.cast("binary"), 256)
    loss = F.array_join("loss_texts", "")
    digests = read_chat_trees(branches, tokenizer).select(
        "branch",
        F.size("turns").cast("long").alias("n_turns"),
        sha(F.array_join(F.transform("turns", line), "")).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        sha(loss).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    return members.join(digests, "branch").select("conv_id", *digests.columns[1:], "branch")
