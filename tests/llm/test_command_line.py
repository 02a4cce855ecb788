"""Tests that each CLI step reads a table and writes its operator's output."""

import json

import pytest
from pyspark.errors import AnalysisException

from rosterlint.llm.cli import main
from rosterlint.llm.queries import SENTENCEPIECE_MODEL, TOKENIZER
from tests.llm.corpora import make_documents, make_random_text

ROWS = [
    (1, make_random_text(1, 100), "en", "books"),
    (2, make_random_text(1, 100).upper(), None, "books"),
    (3, make_random_text(1, 99) + " end", "en", "web"),
    # Fake credential for testing.
    (4, "password=made-up-value", "en", "web"),
]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("corpus") / "documents")
    make_documents(spark, ROWS).write.parquet(path)
    return path


@pytest.fixture
def run(spark, corpus, tmp_path, capsys):
    def run_step(step: str, *options: str, source: str = corpus) -> list:
        main([step, source, str(tmp_path / step), *options])
        summary = json.loads(capsys.readouterr().out)
        rows = spark.read.parquet(summary["folder"]).collect()
        assert summary["written"] == len(rows)
        return rows

    return run_step


@pytest.mark.parametrize(
    ("command", "column", "expected"),
    [
        (f"count-tokens --model {SENTENCEPIECE_MODEL}", "doc_id", [1, 2, 3, 4]),
        ("identify-language", "lang_pred", ["en"] * 4),
        ("scan-credentials", "doc_id", [4]),
        ("drop-low-quality", "doc_id", [1, 2, 3]),
        ("drop-exact-copies", "doc_id", [2, 3, 4]),
        ("drop-near-copies", "doc_id", [1, 4]),
        ("cut-passages --window-words 50", "n_removed", [0, 0, 0, 99]),
        ("mix --weights books=1 --budget 5 --max-repeats 2", "doc_id", [1, 1, 2, 2]),
        (f"pack --tokenizer {TOKENIZER} --end-id 1 --length 4096", "sequence_id", [0]),
    ],
)
def test_document_steps_write_expected_output(run, command, column, expected):
    assert sorted(row[column] for row in run(*command.split())) == expected


def test_format_preferences_pairs_chosen_and_rejected_tables(spark, run, tmp_path):
    # Synthetic chat turns for testing.
    for side, answer in {"chosen": "Four.", "rejected": "Five."}.items():
        turns = [(1, 0, "user", "Two and two?"), (1, 1, "assistant", answer)]
        turns_df = spark.createDataFrame(
            turns, "conv_id long, turn int, role string, text string"
        )
        turns_df.write.parquet(str(tmp_path / side))
    options = "--rejected", str(tmp_path / "rejected"), "--tokenizer", TOKENIZER
    (pair,) = run("format-preferences", *options, source=str(tmp_path / "chosen"))
    assert (
        pair.n_prompt_turns == 1 and "Four." in pair.chosen and "Five." in pair.rejected
    )


def test_does_not_overwrite_existing_output(run):
    run("scan-credentials")
    with pytest.raises(AnalysisException, match="already exists"):
        run("scan-credentials")
