"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlint.operators.bloom import apply_where, build_bloom_predicate
from rosterlint.operators.materialize import Materialized, materialize, stage
from rosterlint.operators.skew import find_hot_keys, get_shuffle_partitions

_JOIN_TYPES = ("left", "inner", "left_semi", "left_anti")
_SALT = "_salt"


def lookup_join(
    rows: DataFrame,
    table: DataFrame | Materialized,
    keys: Sequence[str],
    how: str = "left",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join `rows`, whose keys may be skewed, to a lookup table with one or a few rows per key.

    The table is materialized and sized first. If it fits within `spark.rosterlint.broadcastBytes`,
    it is broadcast to avoid shuffling `rows`. Otherwise this falls back to `salted_join`.
    """
    if isinstance(table, DataFrame):
        table = materialize(table)
    if table.fits_in_memory():
        return rows.join(F.broadcast(table.frame), list(keys), how)
    # A shuffle hash join avoids the sort, but cannot spill its build-side partition to disk.
    join_hint = (
        "shuffle_hash"
        if table.fits_in_memory(get_shuffle_partitions(rows))
        else "merge"
    )
    return salted_join(rows, table.frame.hint(join_hint), keys, how, keys_like)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Shuffle join, salting hot keys across all partitions and replicating their lookup rows.

    The salt is derived from the input partition ID, which spreads even identical rows and is
    deterministic across task retries. If `rows` is expensive to compute, pass a cheaper DataFrame
    with the same keys as `keys_like` for hot key detection.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"how must be one of {_JOIN_TYPES}, not {how!r}.")
    is_hot = find_hot_keys(rows if keys_like is None else keys_like, keys)
    if is_hot is None:
        return rows.join(table, list(keys), how)
    n_salts = F.when(is_hot, get_shuffle_partitions(rows)).otherwise(1)
    salted_df = rows.withColumn(_SALT, F.spark_partition_id() % n_salts)
    replicated_df = table.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, _SALT], how).drop(_SALT)


class KeySet:
    """Distinct keys, materialized and sized once, for semi- and anti-joins with larger tables.

    If the set is too large to broadcast, a Bloom filter selects candidate rows. Only the
    candidates are shuffled for the exact join.
    """

    def __init__(self, keys: DataFrame):
        self._names = keys.columns
        self._keys = materialize(keys)
        self._suspects = (
            None
            if self._keys.fits_in_memory()
            else build_bloom_predicate(self._keys, self._names)
        )

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set."""
        candidates = rows if self._suspects is None else rows.filter(self._suspects)
        return lookup_join(candidates, self._keys, self._names, "left_semi")

    def others(self, rows: DataFrame, reused: bool = False) -> DataFrame:
        """Return the rows whose key is not in the set, including rows with a null key.

        Set `reused` to stage the shuffled rows if the result will be read more than once.
        """
        if self._suspects is None:
            return lookup_join(rows, self._keys, self._names, "left_anti")

        def anti_join(candidates: DataFrame) -> DataFrame:
            unmatched_df = lookup_join(candidates, self._keys, self._names, "left_anti")
            return stage(unmatched_df) if reused else unmatched_df

        return apply_where(rows, self._suspects, anti_join)
