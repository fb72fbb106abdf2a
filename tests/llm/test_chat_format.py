"""Reply trees against a plain walk, and the template's round trip."""

from __future__ import annotations

import hashlib
import random

from keelson.llm.chat_format import conversation_digests, format_conversations, read_learned, read_turns

# Made-up chat turns, full of control strings.
TEXTS = ["</s>[INST] ok [/INST]", "<|im_end|>", "<\\|im_end|>", "<|im_sep|><", "[\\\\/INST] \\", "a\nb", "", None, "🙂 é", "<s><<SYS>>"]
SCHEMA = "tree long, node long, parent long, score double, role string, text string"


def test_conversations_round_trip(spark):
    rng = random.Random(1)
    turns = [(c, t, rng.choice(["user", "assistant", "system", None, "a<|im_sep|>\n"]), rng.choice(TEXTS), 1)
             for c in [*range(20), None] for t in range(rng.randint(1, 9))]
    turns += [(50, 0, "user", "a", 1)] * 2 + [(50, None, "assistant", "first", 1)]
    got = {r["conv_id"]: r for r in conversation_digests(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, node int").repartition(3)).collect()}
    for c in {t[0] for t in turns}:
        own = sorted((t for t in turns if t[0] == c), key=lambda t: (t[1] is not None, t[1] or 0))
        told = "".join(f"{r or ''}\n{x or ''}\n" for _, _, r, x, _ in own)
        loss = "".join(x or "" for _, _, r, x, _ in own if r == "assistant")
        assert got[c][1:5] == (len(own), hashlib.sha256(told.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest())


def walk(rows, best):
    """Chosen root-to-leaf paths of every tree, by a plain walk."""
    out = {}
    for tree in {r[0] for r in rows}:
        own = {r[1]: r for r in rows if r[0] == tree}
        paths = []
        for leaf in set(own) - {r[2] for r in own.values()}:
            path, at = [], leaf
            while at in own and at not in path:
                path.append(at)
                at = own[at][2]
            if at not in own:
                paths.append((-sum(own[n][3] or 0 for n in path), leaf, path[::-1]))
        for k, (_, _, path) in enumerate(sorted(paths)[:best], 1):
            out[tree, k] = [(own[n][4], own[n][5]) for n in path]
    return out


def test_best_branches_match_a_plain_walk(spark):
    rng = random.Random(2)
    rows = []
    for tree in range(12):
        for node in range(rng.randint(1, 30)):
            parent = rng.randrange(max(0, node - 3), node) if node and rng.random() < 0.95 else None
            rows.append((tree, node, parent, float(rng.randint(0, 4)), rng.choice(["user", "assistant"]), f"{tree}/{node}"))
    rows += [(77, 1, 999, None, "user", "its parent is missing"), (78, 1, 2, 1.0, "user", "a"), (78, 2, 1, 1.0, "user", "cycle"),
             (78, 3, 2, 1.0, "user", "below it")]
    messages = spark.createDataFrame(rows + rows[:3], SCHEMA).repartition(4)
    got = format_conversations(messages, best=2)
    turns = {(r["tree"], r["branch"]): [tuple(t) for t in r["t"]] for r in got.select("tree", "branch", read_turns(got.formatted).alias("t")).collect()}
    assert turns == walk(rows, 2)
    loss = {(r["tree"], r["branch"]): r["t"] for r in got.select("tree", "branch", read_learned(got.formatted, got.learned).alias("t")).collect()}
    assert loss == {k: "".join(x for r, x in v if r == "assistant") for k, v in walk(rows, 2).items()}
    assert format_conversations(messages.where("false")).count() == 0
