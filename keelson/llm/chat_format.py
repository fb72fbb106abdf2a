"""Chat formatting of reply trees.

A reply tree has messages that answer others.  Repeated self-joins double how far
each message sees towards the root, which gives every branch its length and
its score (the sum of its messages' scores) in a logarithmic number of steps.
The best branches of each tree are then laid out from root to leaf and written as
one conversation each.

In the template, control strings inside texts are broken up by a backslash after
their first character, so none can end a turn, and :func:`unescape` restores them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.common import stored

OPEN, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
# What follows the first character of a control string of the common templates.
CONTROL = r"(?=\||/?s>|/?INST\]|/?SYS>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, r"$1$2")


def threads(turns: DataFrame, tree: str, order: str, role: str, text: str) -> DataFrame:
    """Messages (tree, node, parent, score, role, text) of plain conversations: every row answers the one before.

    Rows go by ``order``, nulls first, then by role and text; repeated rows are turns of their own.
    """
    place = F.row_number().over(Window.partitionBy(tree).orderBy(order, role, text))
    return turns.withColumn("_node", place.cast("long")).select(
        F.col(tree).cast("long").alias("tree"), F.col("_node").alias("node"),
        F.when(F.col("_node") > 1, F.col("_node") - 1).alias("parent"), F.lit(0.0).alias("score"),
        F.col(role).alias("role"), F.col(text).alias("text"))


def branches(messages: DataFrame, best: int = 1) -> DataFrame:
    """(tree, branch, position, node) of the ``best`` root-to-leaf paths of each tree.

    A message whose parent is missing starts a branch; messages in a cycle and those
    that answer one belong to none.  Ties go to the smaller leaf.
    """
    hop = stored(messages.select("tree", "node", F.col("parent").alias("up"), F.coalesce("score", F.lit(0.0)).alias("total"),
                                 F.lit(1).cast("long").alias("length")), "replies")
    leaves = hop.join(hop.select("tree", F.col("up").alias("node")), ["tree", "node"], "left_anti").select("tree", "node")
    hops, left = [], None
    while left != (now := hop.where("up IS NOT NULL").count()) and now:
        # Every doubling takes some messages to their root; where none got there, only cycles are left.
        left = now
        hops.append(hop)
        above = hop.select("tree", F.col("node").alias("up"), F.col("up").alias("_up"), F.col("total").alias("_total"),
                           F.col("length").alias("_length"))
        further = hop.where("up IS NOT NULL").join(above, ["tree", "up"], "left").select(
            "tree", "node", F.col("_up").alias("up"), (F.col("total") + F.coalesce("_total", F.lit(0.0))).alias("total"),
            (F.col("length") + F.coalesce("_length", F.lit(0))).alias("length"))
        # Messages that have reached their root are done; a long branch doesn't make them join again.
        hop = stored(hop.where("up IS NULL").union(further.select(*hop.columns)), "replies")
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("total"), "node"))
    path = leaves.join(hop.where("up IS NULL"), ["tree", "node"]).withColumn("branch", rank).where(F.col("branch") <= best) \
        .select("tree", "branch", F.col("length").alias("position"), "node")
    for k, step in enumerate(hops):
        further = path.join(step.where("up IS NOT NULL").select("tree", "node", "up"), ["tree", "node"]) \
            .select("tree", "branch", F.col("position") - (1 << k), "up")
        path = stored(path.union(further), "branches")  # else every step would double the plan
    return path


def format_conversations(messages: DataFrame, best: int = 1, learned_role: str = LEARNED_ROLE) -> DataFrame:
    """(tree, branch, formatted, learned) with one conversation per chosen branch.

    ``messages`` has tree, node, parent, score, role and text; (tree, node) is its key, and
    of rows that repeat it one counts.  A null tree is a tree of its own; a null role or
    text is empty.  ``learned`` lists the places (start, length, in characters) of the
    ``learned_role``'s texts in ``formatted``: the loss mask.
    """
    none = F.lit(-(1 << 63))
    own = messages.select(F.coalesce("tree", none).alias("tree"), "node", "parent", "score",
                          F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")) \
        .dropDuplicates(["tree", "node"])
    turns = branches(own, best).join(own.select("tree", "node", "role", "text"), ["tree", "node"])
    head = F.concat(F.lit(OPEN), escape(F.col("role")), F.lit(MIDDLE))
    parts = turns.select("tree", "branch", "position", "role", head.alias("head"), escape(F.col("text")).alias("body"))
    so_far = Window.partitionBy("tree", "branch").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    size = F.length("head") + F.length("body") + len(END)
    start = F.coalesce(F.sum(size).over(so_far), F.lit(0)) + F.length("head")
    turn = F.struct("position", F.concat("head", "body", F.lit(END)).alias("turn"), F.when(
        F.col("role") == learned_role, F.struct(F.col("start").cast("int").alias("start"), F.length("body").alias("length"))).alias("span"))
    return parts.withColumn("start", start).groupBy("tree", "branch").agg(F.sort_array(F.collect_list(turn)).alias("t")).select(
        F.nullif("tree", none).alias("tree"), "branch", F.array_join("t.turn", "").alias("formatted"),
        F.array_compact("t.span").alias("learned"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation, unescaped."""
    pieces = F.filter(F.split(formatted, F.lit(r"\Q" + END + r"\E")), lambda p: p != "")
    return F.transform(pieces, lambda p: F.struct(
        unescape(F.substring_index(F.substring(p, len(OPEN) + 1, 1 << 30), MIDDLE, 1)).alias("role"),
        unescape(F.substring_index(p, MIDDLE, -1)).alias("text")))


def read_learned(formatted: Column, learned: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(learned, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def conversation_digests(turns: DataFrame, tree: str = "conv_id", order: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """Format plain conversations, read them back and digest what was found.

    Per conversation: its id, n_turns, turns_sha256 (role, line break, text, line
    break per turn), loss_chars and loss_sha256 (all text under the loss mask), and
    formatted_chars.
    """
    found = format_conversations(threads(turns, tree, order, role, text)).withColumns({
        "_turns": read_turns(F.col("formatted")), "_loss": read_learned(F.col("formatted"), F.col("learned"))})
    told = F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return found.select(
        F.col("tree").alias(tree), F.size("_turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("_loss").cast("long").alias("loss_chars"), F.sha2("_loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
