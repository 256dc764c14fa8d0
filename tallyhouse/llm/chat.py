"""Reply trees as training conversations.

Messages answer one another and form trees.  Iterative self-joins list every
path from a root to a leaf, the best-scored paths are chosen, and each becomes
one formatted conversation with a loss mask over the assistant's words.

Format of a turn: ``### role: text</turn>`` and a line break.  In roles and
texts the characters that control strings are made of are written as codes
(backslash ``\\s``, ``#`` ``\\h``, ``<`` ``\\l``, and ``:`` ``\\c`` in roles),
so no text can imitate a turn and every text can be restored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.common import saved

OPEN, CLOSE = "### ", "</turn>\n"
CODES = [("\\", "\\s"), ("#", "\\h"), ("<", "\\l"), (":", "\\c")]


def escape(text: Column, codes: list[tuple[str, str]] = CODES[:3]) -> Column:
    for plain, code in codes:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    """Codes back to characters; the backslash comes last, so what it restores is not read as a code."""
    for plain, code in reversed(CODES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def reply_chain(turns: DataFrame) -> DataFrame:
    """Plain conversations (conv_id, turn, role, text) as reply trees without branches.

    Rows are ordered by turn, then role and text (nulls first); repeated rows
    stay separate messages.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = turns.select("conv_id", "role", "text", F.row_number().over(order).cast("long").alias("node"))
    parent = F.when(F.col("node") > 1, F.col("node") - 1)
    return numbered.select(F.col("conv_id").alias("tree"), "node", parent.alias("parent"), "role", "text", F.lit(0.0).alias("score"))


def leaf_paths(messages: DataFrame) -> DataFrame:
    """Each root-to-leaf path of the trees: one row (tree, leaf, node, up) per message, ``up`` counted from the leaf.

    Links to the 1st, 2nd, 4th, 8th ... ancestor are built by joining the links
    with themselves, and each doubles the part of the paths that is known, so
    the number of joins grows with the logarithm of the depth.  A parent that
    does not exist makes its message a root.
    """
    nodes = messages.select("tree", "node", "parent")
    present = nodes.select("tree", F.col("node").alias("parent")).distinct()
    links = saved(nodes.where("parent IS NOT NULL").join(present, ["tree", "parent"]).select("tree", "node", F.col("parent").alias("up_to")), "links")
    inner = links.select("tree", F.col("up_to").alias("node")).distinct()
    paths = nodes.join(inner, ["tree", "node"], "left_anti").select("tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("up"))
    step, left = 1, links.count()
    while left:
        more = paths.join(links, ["tree", "node"]).select("tree", "leaf", F.col("up_to").alias("node"), (F.col("up") + step).alias("up"))
        paths = saved(paths.unionByName(more), "paths")
        onward = links.select("tree", F.col("node").alias("up_to"), F.col("up_to").alias("_next"))
        links = saved(links.join(onward, ["tree", "up_to"]).select("tree", "node", F.col("_next").alias("up_to")), "links")
        step, before, left = step * 2, left, links.count()
        if left >= before:
            raise ValueError("some messages answer each other in a circle")
    return paths


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The ``branches`` best paths of each tree (tree, node, parent, role, text, score), formatted.

    A path's score is the sum of its messages'; ties go to the smaller leaf.
    Returns tree, leaf, formatted and loss_spans: start (from 0) and length, in
    characters, of the assistant texts.  Missing roles and texts count as
    empty; rows without a tree or node are left out.
    """
    messages = messages.where("tree IS NOT NULL AND node IS NOT NULL")
    paths = leaf_paths(messages).join(messages.select("tree", "node", "role", "text", "score"), ["tree", "node"])
    ranked = paths.groupBy("tree", "leaf").agg(F.sum(F.coalesce("score", F.lit(0.0))).alias("_score"))
    best = Window.partitionBy("tree").orderBy(F.desc("_score"), "leaf")
    chosen = ranked.withColumn("_place", F.row_number().over(best)).where(F.col("_place") <= branches)
    head = F.concat(F.lit(OPEN), escape(F.coalesce("role", F.lit("")), CODES), F.lit(": "))
    body = escape(F.coalesce("text", F.lit("")))
    turns = paths.join(chosen.select("tree", "leaf"), ["tree", "leaf"]).select(
        "tree", "leaf", "up", head.alias("head"), body.alias("body"), (F.col("role") == "assistant").alias("learn")
    )
    turns = turns.withColumn("turn", F.concat("head", "body", F.lit(CLOSE)))
    before = Window.partitionBy("tree", "leaf").orderBy(F.desc("up")).rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("turn")).over(before), F.lit(0)) + F.length("head")
    span = F.when(F.col("learn"), F.struct(start.alias("start"), F.length("body").cast("long").alias("length")))
    placed = turns.withColumn("span", span).withColumn("piece", F.struct((-F.col("up")).alias("order"), "turn", "span"))
    joined = placed.groupBy("tree", "leaf").agg(F.sort_array(F.collect_list("piece")).alias("pieces"))
    return joined.select(
        "tree", "leaf",
        F.array_join(F.transform("pieces", lambda p: p["turn"]), "").alias("formatted"),
        F.filter(F.transform("pieces", lambda p: p["span"]), lambda s: s.isNotNull()).alias("loss_spans"),
    )


def parse_turns(formatted: Column) -> Column:
    """The turns (role, text) read back from a formatted conversation."""
    pieces = F.split(formatted, CLOSE)

    def turn(piece: Column) -> Column:
        role = F.substring_index(F.substring(piece, len(OPEN) + 1, 2**31 - 1), ": ", 1)
        text = F.substring(piece, F.length(role) + len(OPEN) + 3, F.lit(2**31 - 1))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def learned_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, restored and joined in order."""
    cut = F.transform(spans, lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    return F.array_join(cut, "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What each formatted conversation holds when read back, as counts and digests, to check a formatting run."""
    read = conversations.withColumn("turns", parse_turns(F.col("formatted"))).withColumn(
        "learned", learned_text(F.col("formatted"), F.col("loss_spans"))
    )
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        F.col("tree").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(whole.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
