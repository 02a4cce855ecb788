"""Prepare a text corpus step by step. Each step reads a Parquet table and writes a new one."""

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from rosterlint.llm.credentials import scan_credentials
from rosterlint.llm.exact_copies import drop_exact_duplicates
from rosterlint.llm.language import LanguageModel
from rosterlint.llm.mixing import MixConfig, mix_sources
from rosterlint.llm.near_copies import drop_near_duplicates
from rosterlint.llm.packing import pack_documents
from rosterlint.llm.preferences import format_preferences, tokenize_preferences
from rosterlint.llm.quality import drop_low_quality
from rosterlint.llm.substrings import remove_repeated_passages
from rosterlint.llm.token_counts import count_tokens
from rosterlint.session import build_session
from rosterlint.sources.datasets import write_dataset


def main(argv: Sequence[str] | None = None) -> None:
    """Run one step and print its input and output row counts as a single line of JSON."""
    options = _build_parser().parse_args(argv)
    df = build_session().read.parquet(options.source)
    output_df = write_dataset(options.step(df, options), options.output)
    print(
        json.dumps(
            {"folder": options.output, "read": df.count(), "written": output_df.count()}
        )
    )


def _count_tokens(docs: DataFrame, options: Namespace) -> DataFrame:
    """Add each document's unigram token count."""
    return count_tokens(docs, options.model)


def _identify_language(docs: DataFrame, options: Namespace) -> DataFrame:
    """Predict each document's language using a model trained on rows with a `lang` label."""
    training_df = docs.sparkSession.read.parquet(options.learn_from or options.source)
    return LanguageModel.fit(training_df).predict(docs)


def _scan_credentials(docs: DataFrame, options: Namespace) -> DataFrame:
    """Report credential locations, one row per finding. Credential values are not written."""
    return scan_credentials(docs, options.reach).selectExpr(
        "doc_id", "inline(findings)"
    )


def _drop_low_quality(docs: DataFrame, options: Namespace) -> DataFrame:
    """Drop short or repetitive documents, and hosts where most documents fail a quality rule."""
    return drop_low_quality(docs, options.host, options.max_failure_rate)


def _drop_exact_duplicates(docs: DataFrame, options: Namespace) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def _drop_near_duplicates(docs: DataFrame, options: Namespace) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs, options.shingle_words, options.threshold)


def _remove_duplicate_passages(docs: DataFrame, options: Namespace) -> DataFrame:
    """Remove passages that also appear in a document with a smaller id."""
    return remove_repeated_passages(docs, options.window_words)


def _mix_sources(docs: DataFrame, options: Namespace) -> DataFrame:
    """Downsample or upsample documents to match the target source weights."""
    config = MixConfig(
        dict(options.weights), options.budget, options.max_repeats, options.seed
    )
    return mix_sources(docs, config)


def _pack_documents(docs: DataFrame, options: Namespace) -> DataFrame:
    """Tokenize the documents and pack them into padded training sequences."""
    return pack_documents(
        docs, options.tokenizer, options.end_id, options.length, options.pad_id
    )


def _format_preferences(chosen: DataFrame, options: Namespace) -> DataFrame:
    """Pair chosen and rejected chats as a prompt with two tokenized, masked completions."""
    rejected = chosen.sparkSession.read.parquet(options.rejected)
    return tokenize_preferences(format_preferences(chosen, rejected), options.tokenizer)


def source_weight(argument: str) -> tuple[str, float]:
    source, weight = argument.rsplit("=", 1)
    return source, float(weight)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="rosterlint.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="step")

    def add_command(
        name: str, step: Callable[[DataFrame, Namespace], DataFrame]
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=step.__doc__, description=step.__doc__
        )
        subparser.set_defaults(step=step)
        subparser.add_argument("source", help="a Parquet table")
        subparser.add_argument("output", help="a folder that does not exist yet")
        return subparser.add_argument

    add_option = add_command("count-tokens", _count_tokens)
    add_option("--model", required=True, help="a SentencePiece file")

    add_option = add_command("identify-language", _identify_language)
    add_option(
        "--learn-from", help="a Parquet table of text and lang, if not the source"
    )

    add_option = add_command("scan-credentials", _scan_credentials)
    add_option(
        "--reach",
        type=int,
        default=200,
        help="most characters between two linked parts",
    )

    add_option = add_command("drop-low-quality", _drop_low_quality)
    add_option(
        "--host", default="source", help="the column that names a document's host"
    )
    add_option("--max-failure-rate", type=float, default=0.5)

    add_command("drop-exact-copies", _drop_exact_duplicates)

    add_option = add_command("drop-near-copies", _drop_near_duplicates)
    add_option("--shingle-words", type=int, default=5)
    add_option(
        "--threshold", type=float, default=0.8, help="the Jaccard similarity that links"
    )

    add_option = add_command("cut-passages", _remove_duplicate_passages)
    add_option(
        "--window-words", type=int, default=13, help="the shortest passage that is cut"
    )

    add_option = add_command("mix", _mix_sources)
    add_option(
        "--weights",
        type=source_weight,
        nargs="+",
        required=True,
        metavar="SOURCE=WEIGHT",
    )
    add_option(
        "--budget",
        type=float,
        default=1.0,
        help="words of the mix per word of the corpus",
    )
    add_option("--max-repeats", type=int, default=3)
    add_option("--seed", type=int, default=0)

    add_option = add_command("pack", _pack_documents)
    add_option("--tokenizer", required=True, help="a file of the tokenizers library")
    add_option(
        "--end-id", type=int, required=True, help="the token that ends each document"
    )
    add_option("--length", type=int, default=2048)
    add_option("--pad-id", type=int, default=0)

    add_option = add_command("format-preferences", _format_preferences)
    add_option(
        "--rejected",
        required=True,
        help="the rejected turns; the source holds the chosen",
    )
    add_option("--tokenizer", required=True, help="a file of the tokenizers library")
    return parser
