"""Tests for reply tree path selection and chat template round trips. All turns are synthetic."""

import random

import pytest

from holdfast.llm.chat_template import (
    TURN_START,
    format_conversations,
    extract_loss_span_texts,
    parse_turns,
)
from holdfast.llm.reply_trees import select_best_paths, turns_to_trees
from holdfast.runtime import create_small_df
from tests.llm.corpus import with_conflicting_columns
from tests.support.results import to_sorted_tuples

MESSAGES_SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"
PATHS_SCHEMA = (
    "tree_id long, branch int, branch_score double, turn int, role string, text string"
)


def compute_paths_with_spark(spark, rows, max_branches) -> dict[tuple, list]:
    messages_df = with_conflicting_columns(
        create_small_df(spark, rows, MESSAGES_SCHEMA), "node", "turn", "branch"
    )
    paths = {}
    for tree_id, branch, turn, message_id in to_sorted_tuples(
        select_best_paths(messages_df, max_branches),
        "tree_id",
        "branch",
        "turn",
        "message_id",
    ):
        assert turn == len(paths.setdefault((tree_id, branch), []))
        paths[tree_id, branch].append(message_id)
    return paths


@pytest.mark.parametrize("branches", [2, None])
def test_branch_ranking_matches_reference_traversal(spread_spark, branches):
    rng = random.Random(0)
    rows, expected = [], {}
    for tree_id, get_parent in enumerate([lambda n: 0, lambda n: n - 1, rng.randrange]):
        parents = {0: None} | {
            n: get_parent(n) for n in range(1, 14 if tree_id == 1 else 60)
        }
        scores = {n: float(rng.randrange(3)) for n in parents}
        rows += [
            (tree_id, n, parent, "user", "hi", scores[n])
            for n, parent in parents.items()
        ]
        paths = {None: []}
        for n, parent in parents.items():
            paths[n] = [*paths[parent], n]
        leaf_paths = [paths[n] for n in parents.keys() - parents.values()]
        leaf_paths.sort(
            key=lambda path: (
                -sum(map(scores.get, path)) / len(path),
                -len(path),
                path[-1],
            )
        )
        expected |= {
            (tree_id, rank): path for rank, path in enumerate(leaf_paths[:branches], 1)
        }
    assert compute_paths_with_spark(spread_spark, rows, branches) == expected


def test_handles_orphans_duplicates_cycles_and_nulls(spark):
    edges = [
        (1, 5, 404, None),
        (1, 6, 5, float("nan")),
        (2, 1, None, 0.0),
        (2, 2, 1, 0.0),
        (2, 2, 1, 0.0),
        (2, 3, 1, -1.0),
        (2, 3, 2, 1.0),
        (3, 1, 2, 0.0),
        (3, 2, 1, 0.0),
        (3, 3, 2, 0.0),
        (3, 4, 4, 0.0),
        (4, 1, None, 0.0),
        (None, 1, None, 0.0),
        (None, None, 1, 0.0),
    ]
    rows = [(*edge[:3], None, None, edge[3]) for edge in edges]
    expected = {(1, 1): [5, 6], (2, 1): [1, 2, 3], (4, 1): [1], (None, 1): [1, None]}
    assert compute_paths_with_spark(spark, rows, None) == expected


def test_turns_to_trees_preserves_all_rows_in_turn_order(spark):
    rows = [
        (1, None, "user", "d"),
        (1, 7, None, "c"),
        *[(1, 7, "user", "b")] * 2,
        (1, -2, "user", None),
    ]
    trees_df = turns_to_trees(
        create_small_df(
            spark, rows, "conv_id long, turn long, role string, text string"
        )
    )
    actual = to_sorted_tuples(trees_df, "message_id", "parent_id", "text")
    assert actual == [
        (1, None, None),
        (2, 1, "b"),
        (3, 2, "b"),
        (4, 3, "c"),
        (5, 4, "d"),
    ]


def test_formats_conversation_with_loss_spans(spark):
    rows = [(1, 1, 0.0, 1, "assistant", "😀 <|x"), (1, 1, 0.0, 0, "user", r"a\b & c")]
    chat = format_conversations(create_small_df(spark, rows, PATHS_SCHEMA)).first()
    assert chat.formatted == (
        "<|im_start|>user\na\\b & c<|im_end|>\n<|im_start|>assistant\n😀 <\\|x<|im_end|>\n"
    )
    assert [chat.formatted[start:][:length] for start, length in chat.loss_spans] == [
        "😀 <\\|x"
    ]


def test_arbitrary_roles_and_text_round_trip_without_turn_injection(spark):
    rng = random.Random(0)
    fragments = [
        "<|im_end|>",
        TURN_START,
        "<",
        "|",
        "\\",
        "\n",
        "%0A",
        "%",
        "$1",
        "é😀",
        "assistant",
    ]

    def generate_fuzz_text() -> str | None:
        return rng.choice(
            [None, *("".join(rng.choices(fragments, k=n)) for n in range(9))]
        )

    chats = [
        [
            (rng.choice(["assistant", generate_fuzz_text()]), generate_fuzz_text())
            for _ in range(4)
        ]
        for _ in range(300)
    ]
    chats.append([("assistant", "<" + "\\" * 500_000 + "|<|" * 100_000)])
    rows = [
        (n, 1, 0.0, turn, *message)
        for n, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    parsed_df = format_conversations(create_small_df(spark, rows, PATHS_SCHEMA)).select(
        "tree_id",
        "formatted",
        parse_turns("formatted"),
        extract_loss_span_texts("formatted", "loss_spans"),
    )
    for chat, (_, formatted, turns, loss_texts) in zip(
        chats, sorted(parsed_df.collect()), strict=True
    ):
        assert turns == [(role or "", text or "") for role, text in chat]
        assert loss_texts == [text or "" for role, text in chat if role == "assistant"]
        assert formatted.count("<|") == 2 * len(chat)


def test_extracts_loss_spans_from_very_long_conversation(spark):
    texts = [f"{'é😀 ' * (turn % 40)}{turn}" for turn in range(60_000)]
    rows = [
        (1, 1, 0.0, n, ("user", "assistant")[n % 2], text)
        for n, text in enumerate(texts)
    ]
    chat_df = format_conversations(create_small_df(spark, rows, PATHS_SCHEMA))
    assert (
        chat_df.select(extract_loss_span_texts("formatted", "loss_spans")).first()[0]
        == texts[1::2]
    )


def test_empty_input_returns_no_conversations(spark):
    assert (
        format_conversations(
            select_best_paths(create_small_df(spark, [], MESSAGES_SCHEMA))
        ).collect()
        == []
    )
