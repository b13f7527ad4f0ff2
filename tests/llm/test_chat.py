"""Tests for chat formatting. All conversations are synthetic."""

from __future__ import annotations

import hashlib
import random

import pytest

from skyledger.llm.chat import ChatTemplate, format_conversations
from skyledger.llm.queries import chat_digests
from skyledger.sources.landed import read_landed
from tests.compare import get_physical_plan
from tests.llm.corpus import collect_by_id, with_conflicting_columns

DIGEST_COLUMNS = ("n_turns", "turns_sha256", "loss_chars", "loss_sha256")


def make_turns(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def expected_digests(conversation: list[tuple[str, str]]) -> tuple:
    transcript = "".join(f"{role}\n{text}\n" for role, text in conversation)
    loss_text = "".join(text for role, text in conversation if role == "assistant")
    transcript_hash, loss_hash = (
        hashlib.sha256(content.encode()).hexdigest()
        for content in (transcript, loss_text)
    )
    return len(conversation), transcript_hash, len(loss_text), loss_hash


def test_turns_are_sorted_merged_escaped_and_masked(spark):
    rows = [
        (1, 9, "assistant", "Bye"),
        (1, 0, "user", "🙂 a<b </s>"),
        (1, 4, "assistant", "<|end|>"),
    ]
    result = format_conversations(make_turns(spark, rows)).first()
    assert result.formatted == (
        "<|turn|>user<|text|>🙂 a<b <\\/s><|end|><|turn|>assistant<|text|><\\|end|><|more|>Bye<|end|>"
    )
    loss_texts = [
        result.formatted[start : start + length] for start, length in result.loss_spans
    ]
    assert (result.n_messages, loss_texts) == (2, ["<\\|end|>", "Bye"])


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("[INST]", "[/INST]", "{+}", "</s>", reserved=())],
)
def test_adversarial_texts_round_trip_in_short_and_long_conversations(
    spark, template, any_size
):
    rng = random.Random(1)
    fragments = [
        *template.controls,
        *(control[1:] for control in template.controls),
        *"<[{\\\\\n$é🙂",
        "\\E",
    ]

    def random_turn() -> tuple[str, str]:
        role = rng.choice(
            ["user", "assistant", "assistant", f"assistant{template.body}"]
        )
        return role, "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    conversations = {
        conv_id: [
            random_turn() for _ in range(400 if conv_id == 0 else rng.randint(1, 6))
        ]
        for conv_id in range(60)
    }
    rows = [
        (conv_id, 10 * index, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    actual = collect_by_id(
        chat_digests(make_turns(spark, rows), template, part_turns=16), *DIGEST_COLUMNS
    )
    assert actual == {
        conv_id: expected_digests(conversation)
        for conv_id, conversation in conversations.items()
    }


def test_handles_edge_case_rows(spark):
    long_text = "é<" * 500_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (1, 1, "user", "tie"),
        (1, 1, "assistant", "tie"),
    ]
    rows += [
        (2, 0, "assistant", "twice"),
        (2, 0, "assistant", "twice"),
        (None, 0, "assistant", long_text),
    ]
    assert collect_by_id(
        chat_digests(
            with_conflicting_columns(make_turns(spark, rows), "turns", "formatted")
        ),
        *DIGEST_COLUMNS,
    ) == {
        1: expected_digests(
            [("", ""), ("assistant", "tie"), ("user", "tie"), ("user", "last")]
        ),
        2: expected_digests([("assistant", "twice")] * 2),
        None: expected_digests([("assistant", long_text)]),
    }
    assert format_conversations(make_turns(spark, [])).isEmpty()


def test_rejects_markers_that_could_overlap():
    with pytest.raises(ValueError):
        ChatTemplate(reserved=("<<SYS>>",))


def test_plan_has_one_shuffle_and_no_python_udfs(spark, tiny_dir):
    plan = get_physical_plan(
        chat_digests(read_landed(spark, tiny_dir, "conversations"))
    )
    assert plan.count("- Exchange") == 1
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas", "RDD"))
