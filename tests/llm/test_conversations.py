import hashlib
import random

from hivewatch.llm.conversations import conversation_trie


def nodes(conversations):
    """The trie of ``conversations`` (id: turns), node by node from all beginnings."""
    beginnings = {tuple(turns[:depth]) for turns in conversations.values() for depth in range(len(turns) + 1)}
    inside = {b: sorted(c for c, turns in conversations.items() if tuple(turns[:len(b)]) == b) for b in beginnings}
    children = {b: [c for c in beginnings if len(c) == len(b) + 1 and c[:-1] == b] for b in beginnings}
    found = {}
    for b in beginnings:
        below = [c for c in beginnings if c[:len(b)] == b]
        saved = sum((len(inside[c]) - 1) * len((c[-1][1] or "").split()) for c in below if c)
        ends = ",".join(str(c) for c in inside[b] if len(conversations[c]) == len(b))
        found[inside[b][0], len(b)] = (
            inside[b[:-1]][0] if b else None, len(inside[b]), len(children[b]), sum(not children[c] for c in below),
            saved, hashlib.sha256(ends.encode()).hexdigest())
    return found


def test_trie_equals_all_beginnings(spark):
    # Invented turns: many conversations share openings of different lengths, and some are copies.
    draw = random.Random(2)
    conversations = {c: [(draw.choice(["user", "assistant"]), f"turn {'x ' * draw.randrange(3)}{draw.randrange(2)}")
                         for _ in range(draw.randrange(12))] for c in range(-5, 150)}
    opening = [("user", f"line {i}") for i in range(20)]
    conversations |= {c: opening[:c % 23] + [("", f"own {c % 7}")] * (c % 4) for c in range(200, 300)}
    conversations |= {c: opening for c in range(300, 330)} | {70_000: opening, 70_001: [], 70_002: [("", "")]}
    rows = [(c, i or None, role or None, text or None, 0) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost", 0)], "conv_id long, turn int, role string, text string, depth int")
    members = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    expected = nodes(conversations)
    for most in (10_000, 40):
        got = conversation_trie(turns, members, container_turns=most).collect()
        assert len(got) == len(expected)
        assert {(r.conv_id, r.depth): tuple(r)[2:] for r in got} == expected
    assert conversation_trie(turns.limit(0)).count() == 0
