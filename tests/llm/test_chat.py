"""Test reply trees against a Python traversal, and template round trips, using synthetic turns."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.llm.corpus import LONG_TEXT, table, with_clashing_columns
from wakeline.llm.chat import (
    format_conversations,
    format_reply_trees,
    turns_to_reply_trees,
)
from wakeline.llm.chat_template import ChatTemplate

TEMPLATE = ChatTemplate()
MESSAGE_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"


def make_messages_df(spark, rows):
    return with_clashing_columns(table(spark, rows, MESSAGE_SCHEMA))


def make_turns_df(spark, rows):
    return with_clashing_columns(
        table(spark, rows, "conv_id long, turn long, role string, text string")
    )


def texts():
    return TEMPLATE.parse(F.col("formatted"))["text"]


def test_top_branches_match_exhaustive_traversal(spark):
    rng, rows, expected = random.Random(4), [], []
    for conv_id, lookback in enumerate((1, 2, 5, 70)):
        parents = [None] + [
            rng.randrange(max(0, n - lookback), n) for n in range(1, 70)
        ]
        scores = [float(rng.randrange(4)) for _ in parents]
        rows += [
            (conv_id, n, parent, "user", f"m{n}", scores[n])
            for n, parent in enumerate(parents)
        ]
        paths = [[leaf] for leaf in range(70) if leaf not in parents]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        ranked_paths = sorted(
            (-sum(scores[n] for n in p) / len(p), -len(p), p[-1], p) for p in paths
        )
        for rank, (neg_score, _, leaf, path) in enumerate(ranked_paths[:3], 1):
            expected.append((conv_id, leaf, rank, -neg_score, [f"m{n}" for n in path]))
    branches_df = format_reply_trees(make_messages_df(spark, rows), branches=3)
    assert_rows_equal(
        branches_df.select(
            "conv_id", "leaf_id", "branch_rank", "branch_score", texts()
        ),
        expected,
    )


def test_reply_trees_handle_cycles_orphans_nulls_and_duplicates(spark):
    rows = [
        *[
            (1, 1, 2, "user", "cycle", 0.0),
            (1, 2, 1, "user", "cycle", 0.0),
            (1, 3, 2, "user", "below", 9.0),
        ],
        *[(2, 5, 404, "user", "orphan", None), (2, 6, 5, None, None, float("nan"))],
        *[(None, 1, None, "user", "root", 0.0), (None, None, 1, "user", "no id", 0.0)],
        *[
            (3, 1, None, "user", "draft", 1.0),
            *[(3, 1, None, "user", "final", 2.0)] * 2,
        ],
        *[(4, 9, None, "user", "tie", 1.0), (4, 8, None, "user", LONG_TEXT, 1.0)],
        (5, 1, 1, "user", "replies to itself", 0.0),
    ]
    assert_rows_equal(
        format_reply_trees(make_messages_df(spark, rows)).select("conv_id", texts()),
        [
            (2, ["orphan", ""]),
            (None, ["root", "no id"]),
            (3, ["final"]),
            (4, [LONG_TEXT]),
        ],
    )


def test_formats_chat_and_computes_loss_mask(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 5, "assistant", "é😀</s>"),
        *[(1, 0, "user", "hi")] * 2,
    ]
    (chat,) = format_reply_trees(
        turns_to_reply_trees(make_turns_df(spark, rows))
    ).collect()
    assert chat.formatted == (
        "<|user|>\nhi</s>\n<|user|>\nhi</s>\n<|assistant|>\né😀<\\/s></s>\n<|user|>\nlast</s>\n"
    )
    assert [chat.formatted[start:][:length] for start, length in chat.loss_spans] == [
        "é😀<\\/s>"
    ]


def test_linear_conversations_match_reply_trees_and_shuffle_text_once(spark):
    rng = random.Random(7)
    rows = [
        (
            rng.choice([None, *range(60)]),
            rng.choice([None, *range(9)]),
            rng.choice([None, "user", "assistant"]),
            rng.choice([None, "", "</s>", f"m{n}"]),
        )
        for n in range(400)
    ]
    turns_df = make_turns_df(
        spark, [*rows, *rows[:20], (99, 0, "assistant", LONG_TEXT)]
    )
    chats_df = format_conversations(turns_df)
    trees_df = format_reply_trees(
        table(spark, turns_to_reply_trees(turns_df).collect(), MESSAGE_SCHEMA)
    )
    assert sorted(chats_df.collect(), key=str) == sorted(trees_df.collect(), key=str)
    plan = (
        chats_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert (
        plan.count("Exchange hashpartitioning") == 2
    ), "one for the turns and one for the steps"
    assert format_conversations(make_turns_df(spark, [])).collect() == []


def test_control_string_combinations_round_trip(spark):
    fragments = (
        "",
        "\\",
        "\n",
        "<",
        "|",
        ">",
        "/s>",
        "</s>",
        "<|user|>\n",
        "[INST]",
        "$1",
    )
    combinations = sorted({"".join(parts) for parts in product(fragments, repeat=3)})
    rows = [
        (conv_id, turn, role, text)
        for conv_id, text in enumerate(combinations)
        for turn, role in enumerate(("assistant", text, "assistant"))
    ]
    chats_df = format_reply_trees(turns_to_reply_trees(make_turns_df(spark, rows)))
    formatted = F.col("formatted")
    loss_text = TEMPLATE.loss_text(formatted, F.col("loss_spans"))
    assert_rows_equal(
        chats_df.select(
            TEMPLATE.parse(formatted)["role"][1],
            texts(),
            loss_text,
            formatted.contains("[INST]"),
        ),
        [(text, [text] * 3, text * 2, False) for text in combinations],
    )


def test_template_rejects_unescapable_control_string():
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(turn_end="#")
