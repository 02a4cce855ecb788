"""Reassemble multiline CSV records, whose quoted values contain line breaks.

The quote state at the end of a line depends on all preceding lines, but files are read in parallel.
A line without quotes leaves the state unchanged. Any other line either toggles it or resets it to
a fixed value, so the state can be derived from a running toggle count and the latest reset.
Line text is shuffled only for the few lines that belong to multiline records.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlint.functions.csv_fields import ends_inside_quotes
from rosterlint.operators.joins import lookup_join
from rosterlint.operators.materialize import checkpoint, materialize
from rosterlint.operators.running import running_max, running_sum

# A quote still open after this many lines is treated as unmatched.
MAX_RECORD_LINES = 100_000

# Identifies a line's source file, even if files in different folders share a name.
FILE_KEY = "line_id - line_no"


def assemble_records(lines: DataFrame) -> DataFrame:
    """Merge lines, read with carriage returns preserved, into records numbered by their first line.

    An unclosed quote turns the rest of its file into one malformed record. If that exceeds
    `MAX_RECORD_LINES`, the lines are left as separate rows, so no data is lost.
    """
    spans = _spans(lines).filter(f"last_line - first_line < {MAX_RECORD_LINES}")
    span_lines = materialize(
        spans.selectExpr(
            "explode(sequence(first_line, last_line)) AS line_id", "first_line"
        )
    )
    if span_lines.rows:
        text_sql = "array_join(sort_array(collect_list(struct(line_id, line_text))).line_text, '\\n')"
        merged = (
            lookup_join(lines, span_lines, ["line_id"], "inner")
            .groupBy(F.col("first_line").alias("line_id"), "file_name")
            .agg(F.min("line_no").alias("line_no"), F.expr(text_sql).alias("line_text"))
        )
        lines = lookup_join(lines, span_lines, ["line_id"], "left_anti").unionByName(
            checkpoint(merged)
        )
    strip_cr_sql = "if(endswith(line_text, '\\r'), left(line_text, length(line_text) - 1), line_text)"
    return lines.withColumn("line_text", F.expr(strip_cr_sql))


def _spans(lines: DataFrame) -> DataFrame:
    """Return `(first_line, last_line)` for each multiline record."""
    text = F.col("line_text")
    # Lines get even positions. An end-of-file sentinel at the next odd one closes any open quote.
    quote_events = lines.filter(text.contains('"')).select(
        F.expr("2 * line_id AS place"),
        ends_inside_quotes(text).alias("opens"),
        ends_inside_quotes(F.concat(F.lit('"'), text)).alias("stays_open"),
    )
    file_ends = lines.groupBy(F.expr(FILE_KEY)).agg(
        F.expr("2 * max(line_id) + 1 AS place")
    )
    events = materialize(
        quote_events.filter("opens OR NOT stays_open").union(
            file_ends.selectExpr("place", "false", "false")
        ),
        {"openers": "opens"},
    )
    if not events.counts["openers"]:
        return events.frame.selectExpr(
            "place AS first_line", "place AS last_line"
        ).limit(0)

    toggle_counts = running_sum(
        events.frame, "place", F.expr("int(opens <> stays_open)"), "flips"
    )
    encoded_reset = F.expr(
        "if(opens = stays_open, 2 * place + (int(opens) + flips) % 2, NULL)"
    )
    states = running_max(toggle_counts, "place", encoded_reset, "setting").selectExpr(
        "place", "(coalesce(setting, 0) + flips) % 2 = 0 AS closes"
    )
    records = running_sum(checkpoint(states), "place", F.expr("int(closes)"), "closed")
    return (
        records.groupBy(F.expr("closed - int(closes)"))
        .agg(
            F.expr("min(place) div 2 AS first_line"),
            F.expr("max(place) div 2 AS last_line"),
        )
        .filter("first_line < last_line")
    )
