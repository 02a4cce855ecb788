"""SparkSession configuration for the audit jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Streaming jobs checkpoint in every micro-batch; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression takes several extra calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs run many short queries dominated by codegen compile time. Cache the compiled code,
    # and disable artifact isolation to avoid per-session class lookups during compilation.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and partition counts are left to the deployment."""
    builder = SparkSession.builder.appName("rosterlint")
    return builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()
