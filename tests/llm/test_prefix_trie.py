"""Tests for the conversation prefix trie. All chat turns defined here are synthetic."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from hashlib import sha256

from shopshed.llm import jobs, prefix_trie
from shopshed.llm.prefix_trie import PrefixTrie, hash_turns
from shopshed.session import small_frame
from tests.llm.support import random_text, read_sample_table, with_conflicting_columns
from tests.support import sort_rows, physical_plan, sample_dir, sorted_tuples


def make_turns(spark, rows):
    input_df = small_frame(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return hash_turns(
        with_conflicting_columns(input_df).selectExpr("*", "1 AS depth", "1 AS place")
    )


def brute_force_trie(rows):
    conversations = defaultdict(list)
    ids_by_prefix = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    conversations.pop(None, None)
    for conv_id, turns in sorted(conversations.items()):
        path = tuple(turn[2:] for turn in sorted(turns))
        for depth in range(len(path) + 1):
            ids_by_prefix[path[:depth]].append(conv_id)
    children = defaultdict(list)
    for node in ids_by_prefix:
        children[node[:-1] if node else None].append(node)

    def collect_subtree(node):
        return [
            node,
            *(
                descendant
                for child in children[node]
                for descendant in collect_subtree(child)
            ),
        ]

    for node, ids in ids_by_prefix.items():
        saved_words = sum(
            (len(ids_by_prefix[n]) - 1) * len(re.findall("[^ \t-\r]+", n[-1][1]))
            for n in collect_subtree(node)
            if n
        )
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if len(conversations[conv_id]) == len(node)
        )
        parent_id = ids_by_prefix[node[:-1]][0] if node else None
        leaf_count = sum(not children[n] for n in collect_subtree(node))
        yield ids[0], len(node), parent_id, len(ids), len(
            children[node]
        ), leaf_count, saved_words, sha256(terminal_ids.encode()).hexdigest()


def make_edge_case_rows():
    rng = random.Random(5)
    messages = [
        ("user", "hi there"),
        ("user", None),
        (None, ""),
        ("bot", "a\xa0b\x0bc"),
        ("a", "b:c"),
        ("a:b", "c"),
    ]
    rows = [
        (conv_id * 997, rng.choice([turn] * 8 + [None, 0]), *rng.choice(messages))
        for conv_id in range(-20, 200)
        for turn in range(rng.randrange(1, 6))
    ]
    long_conv_rows = [
        (conv_id, turn, "user", random_text(turn, 50_000 if turn == 3 else 2))
        for conv_id in (1, 2)
        for turn in range(80)
    ]
    return [*rows, *rows[:9], *long_conv_rows, (None, 0, "user", "nobody's")]


def test_report_matches_hand_computed_example(spark):
    conversations = {
        3: ["a b", "c"],
        10: ["a b", "c"],
        9: ["a b", "c"],
        4: ["a b"],
        5: ["a b", "d e f"],
        1: ["z"],
    }
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, texts in conversations.items()
        for turn, text in enumerate(texts)
    ]
    report = {
        row[:7]: row[7]
        for row in sorted_tuples(jobs.build_trie_report(make_turns(spark, rows)))
    }
    expected_terminal_ids = {
        (1, 0, None, 6, 2, 3, 10): "",
        (1, 1, 1, 1, 0, 1, 0): "1",
        (3, 1, 1, 5, 2, 2, 10): "4",
        (3, 2, 3, 3, 0, 1, 2): "3,9,10",
        (5, 2, 3, 1, 0, 1, 0): "5",
    }
    assert report == {
        node: sha256(ids.encode()).hexdigest()
        for node, ids in expected_terminal_ids.items()
    }


def test_report_matches_brute_force_on_edge_case_rows(spark):
    assert sorted_tuples(
        jobs.build_trie_report(make_turns(spark, make_edge_case_rows()))
    ) == sort_rows(brute_force_trie(make_edge_case_rows()))


def test_long_conversation_plan_matches_brute_force(spark, as_if_large):
    assert sorted_tuples(
        jobs.build_trie_report(make_turns(spark, make_edge_case_rows()))
    ) == sort_rows(brute_force_trie(make_edge_case_rows()))


def test_duplicate_conversation_ids_are_listed_in_bounded_blocks(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "END_BLOCK_BITS", 4)
    rows = [(conv_id, 0, "user", "hello") for conv_id in range(-50, 500)]
    blocks = PrefixTrie(make_turns(spark, rows)).end_lists().collect()
    assert max(len(block.conv_ids) for block in blocks) == 16
    assert sorted_tuples(jobs.build_trie_report(make_turns(spark, rows))) == sort_rows(
        brute_force_trie(rows)
    )


def test_children_of_skewed_prefix_are_split_across_slices(spark, as_if_large):
    rows = [
        row
        for n in range(300)
        for row in ((n, 0, "system", "Be brief."), (n, 1, "user", f"question {n}"))
    ]
    report_df = jobs.build_trie_report(make_turns(spark, rows))
    assert "_row_slice" in physical_plan(report_df) and sorted_tuples(
        report_df
    ) == sort_rows(brute_force_trie(rows))


def test_conversation_without_turns_ends_at_root(spark):
    turns_df = make_turns(spark, [(1, 0, "user", "x"), (2, 0, "user", "x")]).where(
        "conv_id = 2 OR depth = 0"
    )
    assert sorted_tuples(jobs.build_trie_report(turns_df))[0] == (
        1,
        0,
        None,
        2,
        1,
        1,
        0,
        sha256(b"1").hexdigest(),
    )


def test_empty_table_has_no_nodes(spark):
    assert jobs.build_trie_report(make_turns(spark, [])).isEmpty()


def test_conversation_trie_job_matches_brute_force_on_sample_data(spark):
    rows = sorted_tuples(
        read_sample_table("conversations"), "conv_id", "turn", "role", "text"
    )
    assert sorted_tuples(
        jobs.conversation_trie(spark, sample_dir("sf0.01"))
    ) == sort_rows(brute_force_trie(rows))
