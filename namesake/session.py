"""SparkSession factory with the recommended configuration for this library."""

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming state is never evicted, so use RocksDB to keep it off the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Return the active session or create one. The library also works with any other session.

    The Spark master and resources are configured through `extra_conf` or `spark-submit`.
    """
    if active_session := SparkSession.getActiveSession():
        return active_session
    builder = SparkSession.builder.appName("namesake")
    return builder.config(map=_SETTINGS | (extra_conf or {})).getOrCreate()
