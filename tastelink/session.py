"""Required and recommended Spark session settings for the operators."""

from __future__ import annotations

from pyspark.sql import SparkSession

SKEW_JOIN_CONFIGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.skewJoin.enabled",
)
# Without this, AQE skips all skew join optimizations in a plan if any of them adds a shuffle.
FORCE_SKEW_JOIN_CONFIG = "spark.sql.adaptive.forceOptimizeSkewedJoin"

SESSION_SETTINGS = {
    **dict.fromkeys([*SKEW_JOIN_CONFIGS, FORCE_SKEW_JOIN_CONFIG], "true"),
    "spark.sql.session.timeZone": "UTC",
    # Streaming state has a row per item, request or event, which can outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # The default codegen cache is too small for the number of stages in a job.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the call site of every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "tastelink") -> SparkSession.Builder:
    """Return a builder with the recommended settings. The caller sets master, memory and paths."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)


def prepare(spark: SparkSession) -> SparkSession:
    """Configure an existing session for a named query without overriding explicit settings."""
    if spark.conf.get(FORCE_SKEW_JOIN_CONFIG, None) is None:
        spark.conf.set(FORCE_SKEW_JOIN_CONFIG, "true")
    return spark


def require_skew_join_enabled(spark: SparkSession) -> None:
    """Raise if AQE skew join handling is disabled, which would send a hot join key to one task."""
    for config_key in SKEW_JOIN_CONFIGS:
        if spark.conf.get(config_key).lower() != "true":
            raise RuntimeError(
                f"{config_key} must be true, or hot keys cannot be split"
            )
