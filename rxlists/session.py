"""Spark session setup for the CLI."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # A job runs dozens of plans that share generated code. These settings cache the compiled code
    # and avoid a per-session class loader and a verbose plan description at every AQE step.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session with ``DEFAULT_SETTINGS``, overridden by ``settings``.

    The master, resources and ``spark.checkpoint.dir`` come from the cluster configuration. Results
    do not depend on these settings, so the library also runs in a caller-provided session.
    """
    merged_settings = {**DEFAULT_SETTINGS, **(settings or {})}
    conf = SparkConf().setAppName("rxlists").setAll(list(merged_settings.items()))
    return SparkSession.builder.config(conf=conf).getOrCreate()
