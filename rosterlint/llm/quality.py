"""Rule-based quality filtering for documents and the hosts they come from.

If most of a host's documents fail a rule, the whole host is rejected, including documents that
pass. To avoid rejecting a small host over a few bad pages, its failure rate is first shrunk
towards the mean across hosts, using a beta prior fitted to all hosts.

Only built-in functions are used, and no text is shuffled as long as host rates can be broadcast.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlint.llm.frames import unique_column_name, row_as_struct
from rosterlint.llm.words import split_words
from rosterlint.operators.joins import lookup_join
from rosterlint.operators.materialize import stage

# SQL predicates on the columns added by `measure`. Failing a base rule rejects the document itself.
# Failing any rule counts towards its host's failure rate.
BASE_RULES = {
    "too_short": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
}
HOST_RULES = {
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
}

_SYMBOL_PATTERN = "[#*$%&|<>]"
_NGRAM_SIZE = 3
# Lower and upper bounds on the prior's effective sample size, in documents.
_PRIOR_STRENGTHS = 2.0, 1000.0


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior on a host's failure rate, defined by its mean and effective sample size."""

    mean: float
    strength: float

    @classmethod
    def fit(cls, host_stats: DataFrame) -> "BetaPrior":
        """Fit the prior to host failure rates by method of moments, correcting for sampling noise.

        Hosts are weighted equally, so a very large host cannot dominate the prior.
        """
        failure_rate = F.col("host_failures") / F.col("host_documents")
        mean, variance, mean_inverse_size = host_stats.agg(
            F.avg(failure_rate),
            F.var_samp(failure_rate),
            F.avg(1 / F.col("host_documents")),
        ).first()
        min_strength, max_strength = _PRIOR_STRENGTHS
        if variance is None or mean_inverse_size == 1 or not 0 < mean < 1:
            return cls(mean or 0.0, min_strength)
        correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
            1 - mean_inverse_size
        )
        strength = 1 / correlation - 1 if correlation > 0 else max_strength
        return cls(mean, min(max(strength, min_strength), max_strength))

    def shrink(self, n_failures: Column, n_docs: Column) -> Column:
        """Return the posterior mean, rounded so summation order cannot affect host rejection."""
        return F.round(
            (n_failures + self.mean * self.strength) / (n_docs + self.strength), 9
        )


def measure(docs: DataFrame) -> DataFrame:
    """Add quality metrics computed over the full `text`, replacing columns of the same names.

    n_words, word_chars   number of words and their total length in code points
    n_symbols             number of characters from `#*$%&|<>`
    n_lines, n_dup_lines  number of non-blank lines, and how many duplicate an earlier line
    n_repeat_words        number of words covered by a trigram that occurs more than once

    All metrics are zero for null or empty text.
    """
    temp_cols = [
        unique_column_name(docs, name)
        for name in ("words", "lines", "hashed", "suspects")
    ]
    tokens, lines, ngram_hashes, candidates = map(F.col, temp_cols)
    text = F.coalesce("text", F.lit(""))
    temp_exprs = [
        split_words(text),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S")),
        _hash_ngrams(tokens),
        _find_candidate_ngrams(tokens, ngram_hashes),
    ]
    for name, expr in zip(temp_cols, temp_exprs):
        docs = docs.withColumn(name, expr)
    metrics = {
        "n_words": F.size(tokens),
        "word_chars": F.length(F.concat_ws("", tokens)),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(candidates),
    }
    return docs.withColumns({name: n.cast("long") for name, n in metrics.items()}).drop(
        *temp_cols
    )


def evaluate_quality_by_host(
    metrics: DataFrame, host: str = "source", max_failure_rate: float = 0.5
) -> DataFrame:
    """Add quality flags to the output of `measure`.

    failed_rules, base_failed  names of the failed rules, and whether any is a base rule
    host_failure_rate          smoothed fraction of the host's documents that fail any rule
    host_rejected              whether that rate is strictly greater than `max_failure_rate`
    kept                       neither `base_failed` nor `host_rejected`

    Every row is returned and counted, including duplicates. Rows with a null host have a null rate
    and can only be rejected by the base rules. Empty input produces empty output.

    The input is materialized once, so drop unneeded columns first.
    """
    rules = {**BASE_RULES, **HOST_RULES}
    violations = [F.when(F.expr(rule), F.lit(name)) for name, rule in rules.items()]
    flags = {
        "failed_rules": F.array_compact(F.array(*violations)),
        "base_failed": F.expr(" OR ".join(f"({rule})" for rule in BASE_RULES.values())),
    }
    flagged = stage(metrics.drop("host_failure_rate")).withColumns(flags)
    host_stats = stage(
        flagged.filter(F.col(host).isNotNull())
        .groupBy(host)
        .agg(
            F.count("*").alias("host_documents"),
            F.count_if(F.size("failed_rules") > 0).alias("host_failures"),
        )
    )
    rate = BetaPrior.fit(host_stats).shrink(
        F.col("host_failures"), F.col("host_documents")
    )
    joined = lookup_join(
        flagged, host_stats.select(host, rate.alias("host_failure_rate")), [host]
    )
    rejected = F.coalesce(F.col("host_failure_rate") > max_failure_rate, F.lit(False))
    return joined.withColumns(
        {"host_rejected": rejected, "kept": ~F.col("base_failed") & ~rejected}
    )


def drop_low_quality(
    docs: DataFrame, host: Column | str = "source", max_failure_rate: float = 0.5
) -> DataFrame:
    """Return the rows that pass `evaluate_quality_by_host`, unchanged.

    `host` may be a column name or an expression, such as one that extracts the host from a URL.
    """
    host_col = F.col(host) if isinstance(host, str) else host
    metrics = measure(
        docs.select(row_as_struct(), host_col.alias("host"), "text")
    ).drop("text")
    return (
        evaluate_quality_by_host(metrics, "host", max_failure_rate)
        .filter("kept")
        .select("document.*")
    )


def _ngram_at(tokens: Column, start: Column) -> list[Column]:
    return [F.get(tokens, start + offset) for offset in range(_NGRAM_SIZE)]


def _hash_ngrams(tokens: Column) -> Column:
    """Return sorted (32-bit hash, start) n-gram pairs, packed into longs for fast sorting."""

    def encode_ngram(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*_ngram_at(tokens, start)), 32).bitwiseOR(start)

    last_start = F.size(tokens) - _NGRAM_SIZE
    starts = F.when(last_start >= 0, F.sequence(F.lit(0), last_start)).otherwise(
        F.array()
    )
    return F.sort_array(F.transform(starts, encode_ngram))


def _find_candidate_ngrams(tokens: Column, ngram_hashes: Column) -> Column:
    """Return sorted `(phrase, start)` structs for the few n-grams with a duplicate hash."""

    def decode_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        phrase = F.concat_ws(" ", *_ngram_at(tokens, start))
        return F.struct(phrase.alias("phrase"), start.alias("start"))

    return F.sort_array(
        F.transform(
            _find_adjacent_duplicates(ngram_hashes, lambda n: F.shiftright(n, 32)),
            decode_ngram,
        )
    )


def _count_repeated_words(candidates: Column) -> Column:
    starts = _find_adjacent_duplicates(candidates, lambda ngram: ngram["phrase"])[
        "start"
    ]
    positions = F.transform(
        starts, lambda start: F.sequence(start, start + (_NGRAM_SIZE - 1))
    )
    return F.size(F.array_distinct(F.flatten(positions)))


def _find_adjacent_duplicates(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array that share a key with an adjacent element."""

    def is_duplicate(element: Column, index: Column) -> Column:
        prev_key = key(F.get(sorted_array, index - 1))
        next_key = key(F.get(sorted_array, index + 1))
        return (key(element) == prev_key) | (key(element) == next_key)

    return F.filter(sorted_array, is_duplicate)
