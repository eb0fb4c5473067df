"""SparkSession setup and the size limits that the library reads from the session config."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer Spark config entry with a default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Broadcast threshold for lookup tables, compared against their measured uncompressed size.
BROADCAST_BYTES = IntSetting("spark.rankloom.broadcastBytes", 64 * 2**20)
# Maximum number of keys that one block of rows looks up at a time.
BLOCK_KEYS = IntSetting("spark.rankloom.blockKeys", 2_000_000)
# Maximum size of model state held fully in memory: dense layers in a task, or solver arrays.
MODEL_BYTES = IntSetting("spark.rankloom.modelBytes", 512 * 2**20)
# Ordered groups are split into slices when their total row count exceeds this threshold.
SLICE_ROWS = IntSetting("spark.rankloom.sliceRows", 100_000)
SHUFFLE_PARTITIONS = IntSetting("spark.sql.shuffle.partitions", 200)

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Training and streaming jobs repeatedly reuse the same few hundred generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column operation slows down wide projections.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

WIDE_ROW_SETTINGS = {
    # The JVM does not JIT-compile methods larger than 8000 bytes, which whole-stage codegen
    # exceeds at around 60 columns. Fall back to per-operator execution for those stages.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Let each task keep one writer open per dataset split, to avoid sorting its rows by split.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Limit the rows buffered per scan batch, since an encoded row can hold thousands of ids.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
}


def tune_for_wide_rows(spark: SparkSession) -> SparkSession:
    """Apply `WIDE_ROW_SETTINGS` to a session without overriding explicitly set values."""
    for key, value in WIDE_ROW_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def create_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and resources come from `settings` or spark-submit."""
    options = {**SESSION_DEFAULTS, **(settings or {})}
    builder = SparkSession.builder.appName("rankloom").config(map=options)
    return tune_for_wide_rows(builder.getOrCreate())


def create_local_session(
    cores: int | str = "*", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session for development and tests."""
    local_defaults = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "12g",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    return create_session({**local_defaults, **(settings or {})})
