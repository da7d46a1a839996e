"""Tests for chat log deduplication and rendering. All turns are synthetic."""

import random
from itertools import permutations

import pytest

from tabwright.llm.chat import format_chats
from tabwright.sources.tables import create_local_table
from tests.llm.corpora import with_conflicting_columns


def create_turns_df(spark, rows):
    schema = "conv_id long, turn long, role string, text string"
    return with_conflicting_columns(create_local_table(spark, rows, schema))


def render_chatml(messages):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages)


@pytest.mark.parametrize("turns_per_part", [4, 1024])
def test_removes_duplicate_and_prefix_conversations(spark, turns_per_part):
    rng = random.Random(6)
    messages = [
        ("user", "hi"),
        ("assistant", "hi"),
        ("assistant", "é 😀"),
        ("use", "rhi"),
    ]
    chats = [rng.choices(messages, k=rng.randint(1, 7)) for _ in range(150)]
    chats += [chat[: rng.randint(1, 9)] for chat in chats]
    rng.shuffle(chats)
    rows = [
        (conv_id, turn, *message)
        for conv_id, chat in enumerate(chats)
        for turn, message in zip(sorted(rng.sample(range(20), len(chat))), chat)
    ]
    expected = {
        (chats.index(chat), chats.count(chat)): render_chatml(chat)
        for chat in chats
        if not any(other[: len(chat)] == chat != other for other in chats)
    }
    result = format_chats(
        create_turns_df(spark, rows + rows[:99]), turns_per_part=turns_per_part
    )
    parts = result.toPandas().sort_values("part")
    assert parts.groupby(["conv_id", "n_copies"]).text.sum().to_dict() == expected
    assert parts.n_turns.max() <= turns_per_part


def test_renders_edge_case_turns_with_correct_loss_spans(spark):
    long_text = "😀" * 200_000
    rows = [(1, 2, "assistant", long_text), (1, 0, None, "b"), (1, 0, None, "a")]
    rows += [
        (1, 1, "assistant", None),
        (1, None, "system", "s"),
        (None, 0, "user", "lost"),
    ]
    (chat,) = format_chats(create_turns_df(spark, rows)).collect()
    assert chat.text in {
        render_chatml(
            [("system", "s"), *tied_turns, ("assistant", ""), ("assistant", long_text)]
        )
        for tied_turns in permutations([("unknown", "a"), ("unknown", "b")])
    }
    loss_texts = [chat.text[start:end] for start, end in chat.loss_spans]
    assert loss_texts == ["<|im_end|>\n", long_text + "<|im_end|>\n"]


def test_splits_tied_turns_into_bounded_parts_preserving_order(spark):
    rows = [(conv_id, 1, "user", str(n)) for conv_id in (1, 2) for n in range(2000)]
    turns = create_turns_df(spark, [*rows, (2, 2, "assistant", "last")])
    parts = format_chats(turns, turns_per_part=100).orderBy("part").collect()
    (full_chat,) = format_chats(turns, turns_per_part=5000).collect()
    assert (
        full_chat.conv_id == 2
        and "".join(part.text for part in parts) == full_chat.text
    )
    assert max(part.n_turns for part in parts) < 200


def test_empty_log_returns_no_rows(spark):
    assert format_chats(create_turns_df(spark, [])).isEmpty()
