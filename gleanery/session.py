"""Build a Spark session with the settings the jobs are tuned for. The jobs also run on any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single loop iteration or micro-batch can compile more than the 100 classes that Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # The JVM does not JIT-compile methods over 8,000 bytes, which a stage that parses many cells exceeds. Above this
    # limit Spark falls back from whole-stage codegen to small per-operator methods, which run twice as fast.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "gleanery", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and cluster sizing come from spark-submit or `settings`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )
