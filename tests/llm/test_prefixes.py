"""The tree of conversation beginnings against a plain dictionary of prefixes."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from recoup.llm import prefixes


def _plain(conversations: dict[int, list[tuple[str, str]]]) -> Counter:
    members, children, ends = defaultdict(list), defaultdict(set), defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
            if depth:
                children[tuple(turns[: depth - 1])].add(turns[depth - 1])
        ends[tuple(turns)].append(conv)
    leaves, saved = Counter(), Counter()
    for node, convs in members.items():
        words = len(node[-1][1].encode().split()) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * words
    return Counter(
        (
            convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), len(children[node]), leaves[node], saved[node],
            hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest(),
        )
        for node, convs in members.items()
    )


@pytest.mark.parametrize("ranges", [1, 2, 9, 40])
def test_beginnings_equal_a_plain_prefix_tree(spark, ranges):
    # Invented turns; a third of the conversations are equal, many share beginnings, and one is long.
    draw = random.Random(ranges)
    turns = [("user", "hi there"), ("assistant", "hello"), ("user", ""), ("", "a b  c"), ("user", "hello")]
    made = {conv: draw.choices(turns, k=draw.randrange(1, 7)) for conv in range(2, 130)}
    made |= {conv: turns[:3] for conv in range(130, 190)} | {5: turns * 30, 1000: turns[:1]}
    rows = [(conv, at - 1 if at else None, role or None, text or None, "x") for conv, all_ in made.items() for at, (role, text) in enumerate(all_)]
    table = spark.createDataFrame([*rows, (None, 0, "user", "lost", "x")], "conv_id long, turn int, role string, text string, range string").repartition(3)
    lists = prefixes.turn_lists(table).unionByName(spark.createDataFrame([(7000, [])], "conv_id long, turns array<struct<hash: long, words: long>>"))
    before = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = prefixes.prefix_tree(lists).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before[0])
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before[1])
    assert Counter(map(tuple, found)) == _plain(made | {7000: []})


def test_no_conversations_and_only_empty_ones(spark):
    schema = "conv_id long, turns array<struct<hash: long, words: long>>"
    assert prefixes.prefix_tree(spark.createDataFrame([], schema)).count() == 0
    assert Counter(map(tuple, prefixes.prefix_tree(spark.createDataFrame([(4, []), (3, [])], schema)).collect())) == _plain({3: [], 4: []})
