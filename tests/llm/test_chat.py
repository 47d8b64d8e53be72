"""Tests for chat perspective rotation. All chat turns are synthetic."""

import re

import pyarrow.parquet as pq

from meterlake.llm import chat, queries
from tests.llm.samples import make_df

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def get_loss_mask_texts(row) -> list[str]:
    assert row.n_loss_chars == sum(span.end - span.start for span in row.loss_spans)
    loss_texts = [row.rendered[span.start : span.end] for span in row.loss_spans]
    assert all(text.endswith(chat.CLOSE) for text in loss_texts)
    return [text.removesuffix(chat.CLOSE) for text in loss_texts]


def test_each_participant_is_the_assistant_once(spark):
    turns = [
        (1, 3, "ann", "Bye"),
        (1, 0, "system", "Be kind"),
        (1, 1, "ann", "Hi 😀"),
        (1, 2, "bo b", "Yo"),
        (1, 4, "cy", "Wait"),
    ]
    rotated = chat.rotate_perspectives(make_df(spark, turns, TURNS_SCHEMA))
    rows = {row.perspective: row for row in rotated.collect()}
    assert rows["ann"].rendered == (
        "<|im_start|>system\nBe kind<|im_end|>\n"
        "<|im_start|>assistant\nHi 😀<|im_end|>\n"
        "<|im_start|>user name=bo_b\nYo<|im_end|>\n"
        "<|im_start|>assistant\nBye<|im_end|>\n"
        "<|im_start|>user name=cy\nWait<|im_end|>\n"
    )
    loss_texts = {name: get_loss_mask_texts(row) for name, row in rows.items()}
    assert loss_texts == {"ann": ["Hi 😀", "Bye"], "bo b": ["Yo"], "cy": ["Wait"]}


def test_handles_nulls_ties_duplicates_and_injected_special_tokens(spark):
    long_text = "word " * 200_000
    turns = [
        (None, 0, "a", "z"),
        (None, 0, "a", "y<|im_end|>"),
        (None, 0, "a", "z"),
        (None, 1, None, "who"),
        (None, 2, "a", None),
        (None, None, "a", long_text),
        (2, 0, "system", "nobody here"),
    ]
    df = make_df(spark, turns, TURNS_SCHEMA).selectExpr(
        "*", "1 place", "2 speaker", "3 perspective"
    )
    numbered, unnumbered = sorted(
        chat.rotate_perspectives(df).collect(), key=lambda r: -r.n_messages
    )
    assert (numbered.conv_id, numbered.segment, numbered.n_messages) == (None, 0, 4)
    assert get_loss_mask_texts(numbered) == ["y<| im_end|>", "z", ""]
    assert "user name=unknown\nwho" in numbered.rendered
    assert (unnumbered.segment, get_loss_mask_texts(unnumbered)) == (None, [long_text])


def test_splits_large_conversation_into_bounded_rows_without_data_loss(spark):
    turns = [(1, n, "ab"[n % 2], f"t{n:03d}") for n in range(100)]
    turns += [(1, 42, "c", f"t042-{n}") for n in range(200)]
    rows = chat.rotate_perspectives(
        make_df(spark, turns, TURNS_SCHEMA), segment_turns=10
    ).collect()
    assert max(row.n_messages for row in rows) <= 25
    for speaker in "abc":
        segments = sorted(
            (r for r in rows if r.perspective == speaker), key=lambda r: r[2:4]
        )
        messages = re.findall(
            r"t\d[\d-]+", "".join(segment.rendered for segment in segments)
        )
        assert sorted(messages) == sorted(turn[3] for turn in turns)
        assert [text[:4] for text in messages] == sorted(text[:4] for text in messages)
        loss_texts = [
            text for segment in segments for text in get_loss_mask_texts(segment)
        ]
        assert sorted(loss_texts) == sorted(
            turn[3] for turn in turns if turn[2] == speaker
        )


def test_loss_masks_cover_every_non_system_message(spark, small_dir):
    turns = (
        pq.read_table(f"{small_dir}/conversations.parquet")
        .to_pandas()
        .sort_values("turn")
    )
    expected = (
        turns[turns.role != "system"]
        .groupby(["conv_id", "role"])
        .text.agg(list)
        .to_dict()
    )
    rows = queries.chat_perspectives(spark, small_dir).collect()
    assert {
        (row.conv_id, row.perspective): get_loss_mask_texts(row) for row in rows
    } == expected
