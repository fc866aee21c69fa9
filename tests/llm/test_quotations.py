"""Threading by quotes. All messages here are made up for the tests."""

import random
from collections import defaultdict

import pytest

from lodgelens.llm.quotations import conversations, quote_links, thread_messages
from lodgelens.llm.trees import preorder
from tests.comparing import assert_rows_equal
from tests.llm.corpus import with_conflicting_columns

MESSAGES_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
THREAD = [
    (1, 0, "ann", "Shall we meet on Monday? The hall is free all day.\nbring cake"),
    (1, 1, "bo", "Who has the key?"),
    (
        1,
        2,
        "cy",
        "On Friday, Ann wrote:\n> the HALL is\n> free all day!\nNot after six.",
    ),
    (1, 3, "di", "Pity."),
    (1, 4, "ed", " > Who has the key?\nI do, since 2 > 1."),
    (
        1,
        5,
        "flo",
        "> > bring cake\n> Not after six.\nFive, then.\n> Said by nobody.\nAgreed?",
    ),
    (2, 0, "gus", "> Who has the key?\nWrong thread."),
]


def test_links_quotes_to_source_messages_at_every_nesting_level(spark):
    links = quote_links(spark.createDataFrame(THREAD, MESSAGES_SCHEMA))
    expected = [
        (1, 3, 1, 1),
        (1, 5, 1, 2),
        (1, 6, 2, 1),
        (1, 6, 1, 3),
        (1, 6, 1, None),
        (2, 1, 1, None),
    ]
    assert_rows_equal(links.select("conv_id", "number", "level", "source"), expected)


def test_conversations_are_in_reply_order_without_quotes(spark):
    parts = conversations(
        spark.createDataFrame(THREAD, MESSAGES_SCHEMA), messages_per_part=3
    )
    assert_rows_equal(
        parts.select(
            "conv_id", "part", "messages.reply_to", "messages.depth", "transcript"
        ),
        [
            (
                1,
                0,
                [None, 1, 2],
                [0, 1, 2],
                f"ann: {THREAD[0][3]}\n\nbo: Who has the key?\n\ned: I do, since 2 > 1.",
            ),
            (
                1,
                1,
                [1, 3, 3],
                [1, 2, 2],
                "cy: Not after six.\n\ndi: Pity.\n\nflo: Five, then.\nAgreed?",
            ),
            (2, 0, [None], [0], "gus: Wrong thread."),
        ],
    )


@pytest.mark.usefixtures("as_if_large")
def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = "\n".join(f"Line {n}." for n in range(30_000))
    rows = [(None, 0, "a", long_text), (None, 0, "a", long_text), (None, 1, None, None)]
    rows += [
        (None, None, "b", "> Line 29999.\n>\nlast"),
        (7, 3, "a", ""),
        (7, 3, "b", ">"),
    ]
    messages = with_conflicting_columns(
        spark.createDataFrame(rows, MESSAGES_SCHEMA), "number", "conv", "digest"
    )
    assert_rows_equal(
        thread_messages(messages).select(
            "conv_id", "position", "turn", "reply_to", "text"
        ),
        [(None, 1, 0, None, long_text), (None, 2, 1, 1, ""), (None, 3, None, 1, "last")]
        + [(7, 1, 3, None, ""), (7, 2, 3, 1, "")],
    )


def test_short_and_long_conversations_handle_nulls_and_duplicates_consistently(spark):
    turns = [
        (0, "a", "First."),
        (0, "a", "First."),
        (1, None, None),
        (None, "b", "> first\nEnd"),
    ]
    rows = [(conv_id, *turn) for conv_id in (None, 1) for turn in turns] + [
        (1, 2, "c", "More.")
    ]
    parts = conversations(
        spark.createDataFrame(rows, MESSAGES_SCHEMA), messages_per_part=3
    )
    expected = [
        (None, 0, "a: First.\n\nunknown: \n\nb: End"),
        (1, 0, "a: First.\n\nunknown: \n\nc: More."),
        (1, 1, "b: End"),
    ]
    assert_rows_equal(parts.drop("messages"), expected)


def test_empty_input(spark):
    assert conversations(spark.createDataFrame([], MESSAGES_SCHEMA)).collect() == []


@pytest.mark.usefixtures("as_if_large")
def test_preorder_of_deep_wide_and_random_trees(spark):
    rng = random.Random(1)
    parent_fns = [
        lambda n: max(n - 2, 1),
        lambda n: 1,
        lambda n: rng.randrange(1, n),
        lambda n: n - 1,
    ]
    nodes, expected = [], []
    for tree, size in enumerate([64, 61, 50, 40, 1, 2, 3, 4, 5, 8, 9]):
        children = defaultdict(list)
        for node in range(1, size + 1):
            parent = parent_fns[tree % 4](node) if node > 1 else None
            children[parent].append(node)
            nodes.append((tree, node, parent))
        stack = [(1, 0)]
        for position in range(1, size + 1):
            node, depth = stack.pop()
            expected.append((tree, node, position, depth))
            stack += [(child, depth + 1) for child in reversed(children[node])]
    assert_rows_equal(
        preorder(spark.createDataFrame(nodes, "tree long, node long, parent long")),
        expected,
    )
