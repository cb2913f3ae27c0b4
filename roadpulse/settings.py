"""Size thresholds that control how work is partitioned. They affect query plans, never results."""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class IntSetting:
    """An integer setting that can be overridden with `key` in the Spark session config."""

    key: str
    default: int

    def of(self, df: DataFrame) -> int:
        return int(df.sparkSession.conf.get(self.key, str(self.default)))


# Maximum measured size of a broadcast lookup table. Larger tables use a salted shuffle join.
BROADCAST_BYTES = IntSetting("spark.roadpulse.broadcastBytes", 64 * 1024 * 1024)

# Maximum rows per key in one window partition or join task. Keys with more rows are split to avoid skew.
SLICE_ROWS = IntSetting("spark.roadpulse.sliceRows", 20_000)

# Rows per task, across all keys, when detecting consecutive runs. Larger inputs use more tasks.
TASK_ROWS = IntSetting("spark.roadpulse.taskRows", 1_000_000)

# Maximum values per group held in memory for an exact percentile. Larger groups use distributed ranking.
GROUP_VALUES = IntSetting("spark.roadpulse.groupValues", 1_000_000)

# Number of graph edges that one task processes at a time.
REGION_EDGES = IntSetting("spark.roadpulse.regionEdges", 200_000)
