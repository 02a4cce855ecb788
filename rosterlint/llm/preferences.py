"""Format chosen/rejected conversation pairs for preference training.

The common prefix of turns is rendered once as the prompt. The remaining turns on each side form its
completion, with a loss mask that restricts training to assistant responses.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlint.llm.arrays import sizes_to_offsets, positions_in_runs, unpack
from rosterlint.llm.encoding import TOKEN_ID, read_tokenizer_file, text_encoder
from rosterlint.llm.tasks import make_text_udf
from rosterlint.operators.joins import lookup_join

PART_BYTES = 16 * 1024 * 1024

_SIDES = "chosen", "rejected"
# Minimum estimated size of a turn, which also limits the number of turns per part.
_TURN_BYTES = 4096
_SPANS_TYPE = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `header` (with the role replacing `%s`), text and `footer`.

    To prevent special-token injection, `escape[0]` is replaced with `escape[1]` in roles and text.
    """

    header: str = "<|%s|>\n"
    footer: str = "<|endoftext|>"
    trained_roles: tuple[str, ...] = ("assistant",)
    escape: tuple[str, str] = ("<|", "< |")

    def render(self, turns: Column) -> Column:
        rendered = F.transform(
            turns, lambda turn: F.concat(self._head(turn), self._body(turn))
        )
        return F.array_join(rendered, "")

    def trained_spans(self, turns: Column) -> Column:
        """Return the code-point spans of `trained_roles` texts and footers in `render(turns)`."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc["end"] + F.length(self._head(turn))
            end = start + F.length(self._body(turn))
            appended = F.array_append(
                acc["spans"], F.struct(start.alias("start"), end.alias("end"))
            )
            spans = F.when(turn["role"].isin(*self.trained_roles), appended).otherwise(
                acc["spans"]
            )
            return F.struct(end.alias("end"), spans.alias("spans"))

        initial = F.struct(
            F.lit(0).alias("end"), F.array().cast(_SPANS_TYPE).alias("spans")
        )
        return F.aggregate(turns, initial, accumulate_spans)["spans"]

    def _head(self, turn: Column) -> Column:
        return F.format_string(self.header, self._escaped(turn["role"]))

    def _body(self, turn: Column) -> Column:
        return F.concat(self._escaped(turn["text"]), F.lit(self.footer))

    def _escaped(self, value: Column) -> Column:
        return F.replace(value, *map(F.lit, self.escape))


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Apply `format_labelled_turns` to chosen and rejected `(conv_id, turn, role, text)` tables."""
    columns = "conv_id", "turn", "role", "text"
    turns_df = chosen.selectExpr(*columns, "true AS is_chosen")
    turns_df = turns_df.union(rejected.selectExpr(*columns, "false"))
    return format_labelled_turns(turns_df, template, part_bytes)


def format_labelled_turns(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Format `(conv_id, turn, role, text)` rows into a preference pair for each `conv_id`.

    The `is_chosen` column gives each turn's side, with null meaning both. When both sides of a pair
    are co-located, they are shuffled as one row, so their shared content compresses well.

    part                          0, unless the pair exceeds roughly `part_bytes`; larger pairs are
                                  split by turn number, and concatenating their parts in order
                                  gives the full texts
    n_prompt_turns, prompt        the longest common prefix of turns, by number, role and text
    chosen, rejected              the remaining turns on each side
    chosen_spans, rejected_spans  `(start, end)` character ranges included in the loss

    Identical conversations become a prompt only, and a pair missing one side has an empty prompt.
    Null text defaults to an empty string, a null role defaults to `unknown`, and a null `conv_id`
    is treated as its own conversation. Rows are deduplicated. Turns are sorted by number (nulls
    first), role, then text. Other columns are ignored, and empty input produces no pairs.
    """
    side_aggs = [
        F.expr(f"sort_array(collect_set(if({side}, message, NULL))) AS {side}")
        for side in _SIDES
    ]
    parts_df = (
        _split_large_pairs(_normalize_turns(turns_df), part_bytes)
        .groupBy("pair", "is_cut", "part")
        .agg(*side_aggs)
    )
    first_mismatch_df = (
        parts_df.filter("is_cut AND chosen <> rejected").groupBy("pair").min("part")
    )
    parts_df = lookup_join(parts_df, first_mismatch_df.toDF("pair", "fork"), ["pair"])

    turn_matches = F.zip_with("chosen", "rejected", lambda a, b: a.eqNullSafe(b))
    prefix_length = F.array_position(F.array_append(turn_matches, False), False) - 1
    prompt_turns_expr = (
        F.when(F.col("part") > F.col("fork"), 0).otherwise(prefix_length).cast("int")
    )
    n_prompt_turns = F.col("n_prompt_turns")
    completions = {
        side: F.slice(side, n_prompt_turns + 1, F.size(side)) for side in _SIDES
    }
    return parts_df.withColumn("n_prompt_turns", prompt_turns_expr).select(
        "pair.conv_id",
        "part",
        n_prompt_turns,
        template.render(F.slice("chosen", 1, n_prompt_turns)).alias("prompt"),
        *[template.render(completions[side]).alias(side) for side in _SIDES],
        *[
            template.trained_spans(completions[side]).alias(f"{side}_spans")
            for side in _SIDES
        ],
    )


def tokenize_preferences(formatted_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add `prompt_ids`, `<side>_ids` and `<side>_mask` (1 for tokens included in the loss).

    `tokenizer_path` points to a `tokenizers` library file. Masked and unmasked segments are encoded
    separately, so no token crosses a mask boundary.
    """
    encode_udf = make_text_udf(
        formatted_df.sparkSession,
        partial(_encode_with_loss_mask, definition=read_tokenizer_file(tokenizer_path)),
        "struct<ids: array<int>, mask: array<tinyint>>",
    )
    columns = {"prompt_ids": encode_udf("prompt", F.array().cast(_SPANS_TYPE))["ids"]}
    for side in _SIDES:
        encoded = encode_udf(side, f"{side}_spans")
        columns |= {f"{side}_ids": encoded["ids"], f"{side}_mask": encoded["mask"]}
    return formatted_df.withColumns(columns)


def _normalize_turns(turns_df: DataFrame) -> DataFrame:
    return turns_df.selectExpr(
        "struct(conv_id) AS pair",
        "is_chosen IS NOT FALSE AS chosen",
        "is_chosen IS NOT TRUE AS rejected",
        "struct(turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text) AS message",
    )


def _split_large_pairs(turns_df: DataFrame, part_bytes: int) -> DataFrame:
    turn_number = F.col("message.turn").cast("double")
    estimated_bytes = F.greatest(F.octet_length("message.text"), F.lit(_TURN_BYTES))
    pair_stats_df = turns_df.groupBy("pair").agg(
        F.ceil(F.sum(estimated_bytes) / part_bytes).alias("n_parts"),
        F.min(turn_number).alias("first"),
        (F.max(turn_number) - F.min(turn_number) + 1).alias("range"),
    )
    part_idx = F.floor(
        (turn_number - F.col("first")) / F.col("range") * F.col("n_parts")
    )
    return lookup_join(
        turns_df, pair_stats_df.filter("n_parts > 1"), ["pair"]
    ).withColumns(
        {"is_cut": F.col("n_parts").isNotNull(), "part": F.coalesce(part_idx, F.lit(0))}
    )


def _encode_with_loss_mask(
    texts: pa.Array, spans: pa.Array, definition: bytes
) -> pa.Array:
    segments, segment_counts = [], []
    for text, loss_spans in zip(texts.to_pylist(), spans.to_pylist()):
        boundaries = [
            0,
            *(position for span in loss_spans for position in span.values()),
            len(text),
        ]
        segments += [text[start:end] for start, end in pairwise(boundaries)]
        segment_counts.append(len(boundaries) - 1)
    ids, segment_offsets = unpack(
        text_encoder(definition).encode(pa.array(segments)), TOKEN_ID
    )
    row_offsets = sizes_to_offsets(segment_counts)
    mask = np.repeat(positions_in_runs(row_offsets) % 2, np.diff(segment_offsets))
    token_offsets = segment_offsets[row_offsets].astype(np.int32)
    encoded = {
        "ids": pa.ListArray.from_arrays(token_offsets, ids.astype(np.int32)),
        "mask": pa.ListArray.from_arrays(token_offsets, mask.astype(np.int8)),
    }
    return pa.record_batch(encoded).to_struct_array()
