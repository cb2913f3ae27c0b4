"""Run streaming jobs with checkpointing."""

import logging
import time
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from enum import Enum
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadpulse.scratch import scratch_scope

logger = logging.getLogger(__name__)

_POLL_INTERVAL_S = 0.05


class Until(Enum):
    """When a run ends."""

    STOPPED = "stopped"
    DRAINED = "drained"
    FIRST_BATCH = "first-batch"


_TRIGGERS = {
    Until.STOPPED: {"processingTime": "0 seconds"},
    Until.DRAINED: {"availableNow": True},
    # The first batch starts immediately, and the query is stopped long before the next trigger.
    Until.FIRST_BATCH: {"processingTime": "365 days"},
}


@dataclass(frozen=True)
class Stage:
    """A streaming query that calls `apply` on each micro-batch of `rows`."""

    name: str
    rows: DataFrame
    apply: Callable[[DataFrame], None]
    output_mode: str = "append"

    def start(self, progress_path: str, stop_condition: Until) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            start_time = time.monotonic()
            with scratch_scope(batch_df.sparkSession):
                self.apply(batch_df)
            logger.info(
                "%s/%s: batch %d took %.1f s",
                progress_path,
                self.name,
                batch_id,
                time.monotonic() - start_time,
            )

        writer = self.rows.writeStream.outputMode(self.output_mode).foreachBatch(
            process_batch
        )
        return (
            writer.option("checkpointLocation", f"{progress_path}/{self.name}")
            .trigger(**_TRIGGERS[stop_condition])
            .start()
        )


class StreamJob(ABC):
    """Base class for jobs that incrementally update the tables under `path` from a stream."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    @abstractmethod
    def apply(self, batch_df: DataFrame) -> None:
        """Apply one micro-batch to the tables. Must be idempotent, even after a partial failure."""

    def first_stage(self, source: DataFrame) -> Stage:
        return Stage("input", source, self.apply)

    def later_stages(self) -> list[Stage]:
        """Return the downstream stages that stream from the tables written by `apply`."""
        return []

    def run(
        self,
        source,
        stop_condition: Until = Until.DRAINED,
        progress_path: str | None = None,
    ) -> Self:
        """Run all stages, passing `source` to `first_stage` and resuming from the checkpoints at `progress_path`.

        If any stage fails, all queries are stopped and the exception is propagated.
        """
        progress_path = progress_path or f"{self.path}/_progress"
        queries: list[StreamingQuery] = []
        try:
            for stage in [self.first_stage(source), *self.later_stages()]:
                query = stage.start(progress_path, stop_condition)
                queries.append(query)
                if stop_condition is Until.DRAINED:
                    query.awaitTermination()
                while (
                    stop_condition is Until.FIRST_BATCH
                    and not query.lastProgress
                    and not query.awaitTermination(_POLL_INTERVAL_S)
                ):
                    pass
            while stop_condition is Until.STOPPED and not any(
                query.awaitTermination(_POLL_INTERVAL_S) for query in queries
            ):
                pass
        finally:
            for query in queries:
                query.stop()
        return self
