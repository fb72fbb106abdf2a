"""Prefix trie of conversations, some of them forks that begin with another one's turns.

A turn is a map x -> a*x + b modulo 2**64 with odd a, taken from hashes of role and
text.  Such maps compose and can be inverted, so with the product of all turns up to
each turn at hand, the fingerprint of any run of turns is a quotient, and
a fork's is the product of its base's head and its own suffix.  No rebuilt
conversation is ever written out: there is one short row per conversation and depth.

Rows with the same depth and fingerprint form a node.  A node is right if its rows
agree in their last turn and in the node before; both are checked, as is that equal
hashes of turns stand for equal texts.  Should one fail, other hashes are taken.

Every node belongs to the smallest conversation in it, so a conversation's
own nodes are the last stretch of its path.  Sums over subtrees need no walk through the
levels: each conversation adds what its stretch holds to every node above.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.common import stored
from keelson.operators.ranking import running_total_before

NODE = ["depth", "fa", "fb"]
# Turns of one conversation that a task joins or sums at a time.
SLICE = 1 << 16
# Conversation ids in one piece of a node's list.
LIST_IDS = 100_000
EMPTY_SHA256 = hashlib.sha256().hexdigest()


def inverse(a: np.ndarray) -> np.ndarray:
    """Inverse of odd numbers modulo 2**64; each step doubles the right bits."""
    x = a.copy()
    for _ in range(5):
        x *= np.uint64(2) - a * x
    return x


def compose(first: tuple, then: tuple) -> tuple:
    """The map that applies ``first`` and then ``then``; maps are pairs (a, b)."""
    return first[0] * then[0], then[0] * first[1] + then[1]


def undo(m: tuple) -> tuple:
    a = inverse(m[0])
    return a, np.uint64(0) - a * m[1]


def _unsigned(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch[n].to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64) for n in names]


def _row(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, pa.Array) else pa.array(c.view(np.int64)) for c in columns.values()], list(columns))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Product of all turns of the partition up to each, its number, and that of its conversation's first turn."""
    total, at, last, start = (np.ones(1, np.uint64), np.zeros(1, np.uint64)), 0, None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        conv = batch["conv"].to_numpy()
        h1, h2 = _unsigned(batch, "h1", "h2")
        a = np.cumprod(h1 | np.uint64(1)) * total[0]
        b = a * (total[1] * inverse(total[0]) + np.cumsum(h2 * inverse(a)))
        number = np.arange(at, at + len(conv))
        new = np.r_[last is None or conv[0] != last, conv[1:] != conv[:-1]]
        first = np.maximum.accumulate(np.where(new, number, start))
        yield _row(conv=batch["conv"], part=batch["part"], number=number, first=first, a=a, b=b,
                   h1=batch["h1"], h2=batch["h2"], size=batch["size"])
        total, at, last, start = (a[-1:], b[-1:]), at + len(conv), conv[-1], first[-1]


def _place(parts: list):
    """Positions in the conversation and products over all partitions, from one summary of each partition."""
    size = 1 + max((p["part"] for p in parts), default=0)
    begin, opened = np.zeros((2, size), np.int64)
    carry = np.zeros((2, size), np.uint64)
    total, last, start, rows = (np.uint64(1), np.uint64(0)), None, 0, 0
    with np.errstate(over="ignore"):
        for p in parts:
            own = tuple(np.array([p["last"]["a"], p["last"]["b"]], np.int64).view(np.uint64))
            begin[p["part"]], opened[p["part"]] = rows, start if p["conv"] == last else rows
            carry[:, p["part"]] = total
            if p["last"]["first"] or p["conv"] != last:
                start = rows + p["last"]["first"]
            total, last, rows = compose(total, own), p["last"]["conv"], rows + p["n"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part, number, first = (batch[c].to_numpy() for c in ("part", "number", "first"))
            a, b = compose(tuple(carry[:, part]), tuple(_unsigned(batch, "a", "b")))
            pos = begin[part] + number - np.where(first == 0, opened[part], begin[part] + first)
            yield _row(conv=batch["conv"], pos=pos, a=a, b=b, h1=batch["h1"], h2=batch["h2"], size=batch["size"])
    return run


def placed_turns(turns: DataFrame) -> DataFrame:
    """(conv, pos, a, b, h1, h2, size) per turn; a and b are the product of all turns up to it."""
    ordered = turns.repartitionByRange("conv", "turn", "h1", "h2").sortWithinPartitions("conv", "turn", "h1", "h2")
    scanned = stored(ordered.select("conv", F.spark_partition_id().cast("long").alias("part"), "h1", "h2", "size").mapInArrow(
        _scan, "conv long, part long, number long, first long, a long, b long, h1 long, h2 long, size long"), "turn-products")
    parts = scanned.groupBy("part").agg(
        F.count(F.lit(1)).alias("n"), F.min_by("conv", "number").alias("conv"),
        F.max_by(F.struct("conv", "first", "a", "b"), "number").alias("last")).orderBy("part").collect()
    return stored(scanned.mapInArrow(_place(parts), "conv long, pos long, a long, b long, h1 long, h2 long, size long"), "turns")


def _frames(placed: DataFrame, forks: DataFrame) -> DataFrame:
    """Per conversation: base, head, turns taken from the base, length, and the maps that its fingerprints start with."""
    def before(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            a, c, h1, h2 = _unsigned(b, "a", "b", "h1", "h2")
            a, c = compose((a, c), undo((h1 | np.uint64(1), h2)))
            yield _row(conv=b["conv"], sa=a, sb=c)

    starts = placed.where("pos = 0").mapInArrow(before, "conv long, sa long, sb long")
    each = placed.groupBy("conv").agg(F.count(F.lit(1)).alias("len")).join(starts, "conv")
    forked = each.join(forks, "conv", "left").select(
        "*", F.coalesce("base", "conv").alias("_base"), F.greatest(F.coalesce("head", F.lit(0)), F.lit(0)).alias("_head")) \
        .drop("base", "head")
    base = each.select(F.col("conv").alias("_base"), F.col("len").alias("base_len"), F.col("sa").alias("ba"), F.col("sb").alias("bb"))
    with_base = forked.join(base, "_base", "left").withColumn("taken", F.least("_head", F.coalesce("base_len", F.lit(0))))
    at = placed.select(F.col("conv").alias("_c"), F.col("pos").alias("_p"), F.col("a").alias("_a"), F.col("b").alias("_b"))
    # Products up to the end of the head, in the base and in the conversation itself.
    for key, n, names in (("_base", "taken", ("ha", "hb")), ("conv", "_head", ("oa", "ob"))):
        with_base = with_base.join(at, (F.col(key) == F.col("_c")) & (F.col(n) - 1 == F.col("_p")), "left") \
            .withColumnsRenamed({"_a": names[0], "_b": names[1]}).drop("_c", "_p")

    def maps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ba, bb, ha, hb, oa, ob = _unsigned(b, "ba", "bb", "ha", "hb", "oa", "ob")
            base = undo((ba, bb))
            own = compose(compose(base, (ha, hb)), undo((oa, ob)))
            yield _row(conv=b["conv"], base=b["_base"], head=b["_head"], taken=b["taken"], len=b["len"],
                       ba=base[0], bb=base[1], oa=own[0], ob=own[1])

    one, nil = F.lit(1).cast("long"), F.lit(0).cast("long")
    whole = with_base.select(
        "conv", "_base", F.col("_head").cast("long").alias("_head"), F.col("taken").cast("long").alias("taken"), "len",
        F.coalesce("ba", one).alias("ba"), F.coalesce("bb", nil).alias("bb"),
        F.coalesce("ha", "ba", one).alias("ha"), F.coalesce("hb", "bb", nil).alias("hb"),
        F.coalesce("oa", "sa").alias("oa"), F.coalesce("ob", "sb").alias("ob"))
    return whole.mapInArrow(maps, "conv long, base long, head long, taken long, len long, ba long, bb long, oa long, ob long")


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints up to a turn and up to the one before."""
    for b in batches:
        ma, mb, a, c, h1, h2 = _unsigned(b, "ma", "mb", "a", "b", "h1", "h2")
        fa, fb = compose((ma, mb), (a, c))
        pa_, pb = compose((fa, fb), undo((h1 | np.uint64(1), h2)))
        yield _row(conv=b["conv"], depth=b["depth"], ends=b["ends"], fa=fa, fb=fb, pa=pa_, pb=pb,
                   h1=b["h1"], h2=b["h2"], size=b["size"])


PATHS = "conv long, depth long, ends boolean, fa long, fb long, pa long, pb long, h1 long, h2 long, size long"


def paths(turns: DataFrame, forks: DataFrame) -> DataFrame:
    """One row per rebuilt conversation and depth, from 0, with its fingerprint and the one before."""
    placed = placed_turns(turns)
    frames = stored(_frames(placed, forks), "forks")
    length = F.col("taken") + F.greatest(F.col("len") - F.col("head"), F.lit(0))
    deepest = frames.agg(F.max("taken")).first()[0] or 0
    turn = ["a", "b", "h1", "h2", "size"]
    heads = placed.where(F.col("pos") < deepest).withColumnRenamed("conv", "base") \
        .join(frames, "base").where(F.col("pos") < F.col("taken")) \
        .select("conv", (F.col("pos") + 1).alias("depth"), length.alias("of"), F.col("ba").alias("ma"), F.col("bb").alias("mb"),
                *turn)
    slices = frames.where("len > head").withColumn("slice", F.explode(F.sequence(
        F.floor(F.col("head") / SLICE), F.floor((F.col("len") - 1) / SLICE))))
    own = placed.withColumn("slice", F.floor(F.col("pos") / SLICE)).join(slices, ["conv", "slice"]) \
        .where(F.col("pos") >= F.col("head")) \
        .select("conv", (F.col("taken") + F.col("pos") - F.col("head") + 1).alias("depth"), length.alias("of"),
                F.col("oa").alias("ma"), F.col("ob").alias("mb"), *turn)
    both = heads.unionByName(own).withColumn("ends", F.col("depth") == F.col("of")).drop("of")
    nil = F.lit(0).cast("long")
    roots = frames.select("conv", nil.alias("depth"), (length == 0).alias("ends"), F.lit(1).cast("long").alias("fa"),
                          *[nil.alias(c) for c in ("fb", "pa", "pb", "h1", "h2", "size")])
    return stored(both.mapInArrow(_fingerprints, PATHS).unionByName(roots), "paths")


def _lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids in order, in pieces per node."""
    found: dict[tuple, list[int]] = {}
    held = 0

    def table() -> pa.RecordBatch:
        columns = [pa.array([k[i] for k in found], pa.int64()) for i in range(3)]
        return pa.RecordBatch.from_arrays([*columns, pa.array([v[0] for v in found.values()], pa.int64()),
                                           pa.array([",".join(map(str, v)) for v in found.values()], pa.string())],
                                          [*NODE, "first", "ids"])
    for batch in batches:
        for *node, conv in zip(*(batch[c].to_pylist() for c in (*NODE, "conv"))):
            found.setdefault(tuple(node), []).append(conv)
            held += 1
            if held == LIST_IDS:
                yield table()
                found, held = {}, 0
    yield table()


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's pieces, which arrive in order."""
    at, sha = None, None

    def table(done: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*[pa.array([d[0][i] for d in done], pa.int64()) for i in range(3)],
                                           pa.array([d[1] for d in done], pa.string())], [*NODE, "ends_sha256"])
    for batch in batches:
        done = []
        for *node, ids in zip(*(batch[c].to_pylist() for c in (*NODE, "ids"))):
            if node != at:
                if at is not None:
                    done.append((at, sha.hexdigest()))
                at, sha = node, hashlib.sha256(ids.encode())
            else:
                sha.update(b"," + ids.encode())
        yield table(done)
    yield table([(at, sha.hexdigest())] if at is not None else [])


def _ends(rows: DataFrame) -> DataFrame:
    """Digest of the conversations that end at each node.  A node's ids arrive in a few long pieces."""
    pieces = rows.where("ends").select(*NODE, "conv").repartitionByRange("conv").sortWithinPartitions("conv") \
        .mapInArrow(_lists, "depth long, fa long, fb long, first long, ids string")
    return pieces.repartition(*NODE).sortWithinPartitions(*NODE, "first") \
        .mapInArrow(_digests, "depth long, fa long, fb long, ends_sha256 string")


def _differ(*columns: str):
    tests = [F.min(c) != F.max(c) for c in columns]
    return F.greatest(*tests) if len(tests) > 1 else tests[0]


def prefix_trie(turns: DataFrame, forks: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per different beginning of the conversations, the empty one included.

    ``forks`` has (conv_id, base_id, head): such a conversation consists of the first
    ``head`` turns of its base (all if there are fewer, none if there is no base) and its
    own turns after its first ``head``.  Others stay as they are.  Turns go by their number, null
    first, equal ones in a fixed order; a null role or text is empty; turns
    without a conversation are left out.

    Columns: conv_id (smallest conversation with this beginning), depth (its turns),
    parent_conv_id (null for the empty one), n_convs, n_children, n_leaves (nodes without
    children in the subtree), saved_tokens (bytes of text that storing shared turns once saves
    in the subtree) and ends_sha256 (of the ids that end here, ascending, joined by commas).
    """
    plain = turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("long").alias("conv"), F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    forks = forks.select(F.col("conv_id").cast("long").alias("conv"), F.col("base_id").cast("long").alias("base"), "head") \
        .dropDuplicates(["conv"])
    for seed in count():
        hashed = plain.select("*", *[F.xxhash64(F.lit(f"{seed}{h}"), "role", "text").alias(h) for h in ("h1", "h2")])
        same_texts = hashed.groupBy("h1", "h2").agg(_differ("role", "text").alias("mixed")).where("mixed").isEmpty()
        rows = paths(hashed.select("conv", "turn", "h1", "h2", F.octet_length("text").cast("long").alias("size")), forks)
        nodes = stored(rows.groupBy(*NODE).agg(
            F.min("conv").alias("conv"), F.count(F.lit(1)).alias("n_convs"), F.first("pa").alias("pa"), F.first("pb").alias("pb"),
            F.first("size").alias("size"), _differ("pa", "pb", "h1", "h2").alias("mixed")), "trie-nodes")
        if same_texts and nodes.where("mixed").isEmpty():
            break

    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("pa").alias("fa"), F.col("pb").alias("fb")) \
        .agg(F.count(F.lit(1)).alias("n_children"))
    valued = nodes.join(children, NODE, "left").select(
        *NODE, "conv", "pa", "pb", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("value"), (-F.col("depth")).alias("up"),
        F.floor(-F.col("depth") / SLICE).alias("slice"))
    # There is a slice per conversation at least, so their totals are joined by a shuffle.
    below = running_total_before(valued, ["conv"], "slice", ["up"], "value", "below", n_buckets_bound=1 << 62)
    summed = stored(below.withColumn("held", F.col("below") + F.col("value")).drop("slice", "up", "below"), "trie-sums")

    own = summed.groupBy("conv").agg(
        F.min("depth").alias("top"), F.min_by("held", "depth").alias("held"), F.max("depth").alias("end"),
        (F.max_by("n_children", "depth") == 0).cast("long").alias("leaf")).where("held > 0 OR leaf > 0") \
        .withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.floor(F.col("end") / SLICE))))
    given = rows.select(*NODE, "conv", F.floor(F.col("depth") / SLICE).alias("slice")).join(own, ["conv", "slice"]) \
        .groupBy(*NODE).agg(F.sum("leaf").alias("n_leaves"),
                            F.sum(F.when(F.col("depth") < F.col("top"), F.col("held")).otherwise(0)).alias("given"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("fa").alias("pa"), F.col("fb").alias("pb"),
                           F.col("conv").alias("parent_conv_id"))
    return summed.join(given, NODE, "left").join(_ends(rows), NODE, "left").join(parents, ["depth", "pa", "pb"], "left").select(
        F.col("conv").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children",
        F.coalesce("n_leaves", F.lit(0)).alias("n_leaves"), (F.col("held") + F.coalesce("given", F.lit(0))).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(EMPTY_SHA256)).alias("ends_sha256"))
