"""SparkSession setup for the CLI and local development."""

from pyspark.sql import SparkSession

# Jobs consist of many short stages. These settings preserve parallelism in small stages, reuse
# generated code across stages and speed up plan construction. None of them affects results.
DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Return the active SparkSession, or create one.

    The library works with any session, so the master, memory and shuffle partition count are
    left to ``spark-submit`` unless specified here.
    """
    builder = SparkSession.builder.appName("pricelake").config(
        map=DEFAULTS | (settings or {})
    )
    if master:
        builder = builder.master(master)
    return SparkSession.getActiveSession() or builder.getOrCreate()
