"""Tests for preference pair prompts, completions and loss masks. All turns are synthetic."""

import pytest
from tokenizers import Tokenizer

from rosterlint.llm.encoding import read_tokenizer_file
from rosterlint.llm.preferences import (
    ChatTemplate,
    format_labelled_turns,
    format_preferences,
    tokenize_preferences,
)
from tests.llm.corpora import add_conflicting_columns

BRACKET_TEMPLATE = ChatTemplate(header="[%s]", footer="$", escape=("[", "("))


def create_turns_df(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return add_conflicting_columns(
        df.selectExpr("*", "1 AS side", "2 AS part", "3 AS pair")
    )


def make_conversation(conv_id, *texts):
    return [
        (conv_id, n, ("user", "assistant")[n % 2], text) for n, text in enumerate(texts)
    ]


def get_trained_segments(row, side):
    return [row[side][start:end] for start, end in row[f"{side}_spans"]]


def test_format_preferences_returns_expected_pairs(spark):
    edge_case_turns = [
        (None, None, None, None),
        (None, 1, "user", "b"),
        *[(None, 1, "user", "a")] * 2,
    ]
    chosen = [
        *make_conversation(1, "q", "a", "more?", "😀 good", "thanks", "bye"),
        *make_conversation(2, "q", "same"),
        *make_conversation(3, "q", "a"),
        *make_conversation(4, "alone", "[user]"),
        *edge_case_turns,
        (None, 2, "assistant", "y" * 200_000),
    ]
    rejected = [
        *make_conversation(1, "q", "a", "more?", "bad", "thanks"),
        *make_conversation(2, "q", "same"),
        *make_conversation(3, "q"),
        *edge_case_turns[:3],
        (None, 2, "assistant", None),
    ]
    pairs_df = format_preferences(
        create_turns_df(spark, chosen[::-1]),
        create_turns_df(spark, rejected),
        BRACKET_TEMPLATE,
    )
    rows = {row.conv_id: row for row in pairs_df.collect()}
    assert {conv_id: row[1:6] for conv_id, row in rows.items()} == {
        1: (
            0,
            3,
            "[user]q$[assistant]a$[user]more?$",
            "[assistant]😀 good$[user]thanks$[assistant]bye$",
            "[assistant]bad$[user]thanks$",
        ),
        2: (0, 2, "[user]q$[assistant]same$", "", ""),
        3: (0, 1, "[user]q$", "[assistant]a$", ""),
        4: (0, 0, "", "[user]alone$[assistant](user]$", ""),
        None: (
            0,
            3,
            "[unknown]$[user]a$[user]b$",
            f"[assistant]{'y' * 200_000}$",
            "[assistant]$",
        ),
    }
    assert get_trained_segments(rows[1], "chosen") == ["😀 good$", "bye$"]
    assert get_trained_segments(rows[1], "rejected") == ["bad$"]
    assert get_trained_segments(rows[2], "chosen") == []


def test_unlabelled_turn_appears_in_both_chosen_and_rejected(spark):
    rows = [*make_conversation(1, "q", "good", "thanks"), (1, 1, "assistant", "bad")]
    label_expr = (
        "CASE text WHEN 'good' THEN true WHEN 'bad' THEN false END AS is_chosen"
    )
    (row,) = format_labelled_turns(
        create_turns_df(spark, rows).selectExpr("*", label_expr), BRACKET_TEMPLATE
    ).collect()
    assert row.prompt == "[user]q$"
    assert row.chosen == "[assistant]good$[user]thanks$"
    assert row.rejected == "[assistant]bad$[user]thanks$"


def test_parts_of_oversized_pair_concatenate_to_unsplit_pair(spark):
    texts = [f"t{n}" for n in range(200)]
    chosen_df = create_turns_df(spark, make_conversation(1, *texts))
    rejected_df = create_turns_df(
        spark, make_conversation(1, *texts[:91], "other", *texts[92:])
    )
    (unsplit,) = format_preferences(chosen_df, rejected_df).collect()
    parts = (
        format_preferences(chosen_df, rejected_df, part_bytes=200_000)
        .orderBy("part")
        .collect()
    )
    assert len(parts) == 9
    assert sum(part.n_prompt_turns for part in parts) == unsplit.n_prompt_turns == 91
    for column in ("prompt", "chosen", "rejected"):
        assert "".join(part[column] for part in parts) == unsplit[column]
    assert sum(
        (get_trained_segments(part, "rejected") for part in parts), []
    ) == get_trained_segments(unsplit, "rejected")


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_loss_masks_cover_only_assistant_tokens(spark, file):
    tokenizer = Tokenizer.from_buffer(read_tokenizer_file(file))
    chosen_df = create_turns_df(
        spark, make_conversation(1, "Why?", "Because.", "Really?", "Yes.")
    )
    pairs_df = format_preferences(
        chosen_df, create_turns_df(spark, make_conversation(1, "Why?"))
    )
    (row,) = tokenize_preferences(pairs_df, file).collect()
    trained_ids = [
        token_id
        for token_id, is_trained in zip(row.chosen_ids, row.chosen_mask)
        if is_trained
    ]
    assert trained_ids == tokenizer.encode("Because.<|endoftext|>Yes.<|endoftext|>").ids
    assert row.chosen_ids == tokenizer.encode(row.chosen).ids
    assert row.prompt_ids == tokenizer.encode("<|user|>\nWhy?<|endoftext|>").ids
    assert row.rejected_ids == row.rejected_mask == []


def test_empty_input_returns_no_pairs(spark):
    assert (
        format_preferences(
            create_turns_df(spark, []), create_turns_df(spark, [])
        ).collect()
        == []
    )
