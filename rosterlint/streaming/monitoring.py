"""Monitor the change feed with row-level checks.

No watermark is used, because late changes must always be counted. To deduplicate redelivered
changes, processed IDs are stored in a Parquet table partitioned by change date. Each batch reads
only the partitions for its own dates, and no state is held in memory between batches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType
from pyspark.sql.streaming import StreamingQuery

from rosterlint.hr.changes import is_delete
from rosterlint.hr.checks import ROW_RULES, issues_detail
from rosterlint.operators.joins import lookup_join
from rosterlint.operators.materialize import checkpoint, materialize
from rosterlint.operators.scoring import flag_counts
from rosterlint.schema import struct_of
from rosterlint.sources.filesystem import glob
from rosterlint.sources.layers import Version
from rosterlint.streaming.running import read_updated_table, start_update_stream

_SEEN = struct_of(change_id=LongType(), batch=LongType())
_EDITED_ON = "unix_date(to_date(changed_at)) AS day"
_ALERT = struct_of(
    change_id=LongType(),
    employee_id=StringType(),
    department=StringType(),
    risk_score=IntegerType(),
    total_issues=IntegerType(),
    issues_detail=StringType(),
)
_DAY = struct_of(
    change_date=DateType(),
    change_count=LongType(),
    **dict.fromkeys(ROW_RULES.names, LongType()),
)


def start_alerts(
    changes: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append one alert per change that row-level checks rate high-risk, tracking only those IDs."""
    upserts = ROW_RULES.audit(changes.filter(~is_delete()))
    high_risk = upserts.filter(F.col("risk_score") >= ROW_RULES.bands.high)
    alerts = high_risk.select("*", issues_detail()).selectExpr(
        *_ALERT.names, _EDITED_ON
    )
    return start_update_stream(alerts, folder, every, _append_alerts)


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return all alerts raised so far."""
    return read_updated_table(spark, folder, "alerts", _ALERT)


def start_daily_issue_counts(
    changes: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Count upserts and their issues by change date. Late arrivals update their original date."""
    upserts = ROW_RULES.flag(changes.filter(~is_delete()))
    flags = upserts.selectExpr("change_id", *ROW_RULES.names, _EDITED_ON)
    return start_update_stream(flags, folder, every, _update_daily_counts)


def read_daily_issue_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per date and issue type, with the fraction of that day's upserts affected."""
    daily_counts = _sum_daily_counts(read_updated_table(spark, folder, "days", _DAY))
    issues = daily_counts.unpivot(
        ["change_date", "change_count"], None, "issue_type", "issue_count"
    )
    rate = (F.col("issue_count") / F.col("change_count")).alias("issue_rate")
    return issues.select(
        "change_date", "issue_type", "change_count", "issue_count", rate
    )


def _append_alerts(alerts: DataFrame, tables: Version) -> None:
    tables.add("alerts", _deduplicate_changes(alerts, tables).drop("day"))


def _update_daily_counts(edits: DataFrame, tables: Version) -> None:
    by_date = _deduplicate_changes(edits, tables).groupBy(
        F.expr("date_from_unix_date(day) change_date")
    )
    counts = by_date.agg(
        F.count("*").alias("change_count"), *flag_counts(ROW_RULES.names)
    )
    tables.add("days", counts, _sum_daily_counts)


def _sum_daily_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("change_date").agg(
        *[F.sum(name).alias(name) for name in _DAY.names[1:]]
    )


def _deduplicate_changes(changes: DataFrame, tables: Version) -> DataFrame:
    """Deduplicate changes within and across batches, and record the new IDs as seen.

    Map-side deduplication before the shuffle prevents skew from heavily duplicated changes. Each ID
    is stored with its batch ID, so a retry ignores the IDs written by its own failed attempt.
    """
    spark = changes.sparkSession
    batch_id = tables.notes["batch"]
    seen_path = f"{tables.folder}/seen"
    incoming = materialize(changes.distinct())
    new_changes = incoming.frame
    days = ",".join(
        str(row.day) for row in new_changes.select("day").distinct().collect()
    )
    if partition_paths := days and glob(spark, f"{seen_path}/day={{{days}}}"):
        seen_ids = (
            spark.read.schema(_SEEN)
            .option("basePath", seen_path)
            .parquet(*partition_paths)
        )
        prior_ids = seen_ids.filter(F.col("batch") != batch_id)
        duplicate_ids = lookup_join(
            prior_ids, incoming.select("change_id"), ["change_id"], "left_semi"
        )
        new_changes = checkpoint(
            new_changes.join(duplicate_ids, "change_id", "left_anti")
        )
    new_ids = new_changes.select(
        "change_id", F.lit(batch_id).cast("long").alias("batch"), "day"
    )
    new_ids.hint("rebalance", "day").write.partitionBy("day").parquet(
        seen_path, mode="append"
    )
    return new_changes
