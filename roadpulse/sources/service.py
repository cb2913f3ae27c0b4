"""Poll the traffic service for each listed link and write the raw responses to the collector's landing table."""

import http.client
import itertools
import math
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.schemas import POLL_RESPONSE_SCHEMA
from roadpulse.scratch import materialize, scratch_scope
from roadpulse.sources.tables import DailyTable

# Request timeout and delays that respect the service's rate limit, in seconds.
TIMEOUT_S = 10
LINK_PAUSE_S = 0.2
CYCLE_PAUSE_S = 15

LINKS_PER_COLLECTOR = 26

HttpResponse = tuple[int | None, str | None]


def http_get(url: str, timeout_s: float) -> HttpResponse:
    """Return the response status and body, including for HTTP errors, or `(None, None)` if there is no response."""
    try:
        try:
            response = urllib.request.urlopen(url, timeout=timeout_s)
        except urllib.error.HTTPError as error_response:
            response = error_response
        with response:
            return response.status, response.read().decode("utf-8", "replace")
    except (OSError, http.client.HTTPException):
        return None, None


@dataclass(frozen=True)
class TrafficService:
    """Traffic service client. `url_template` has a `{link_id}` placeholder; `connections` caps concurrent tasks."""

    url_template: str
    connections: int = 8
    timeout_s: float = TIMEOUT_S
    link_pause_s: float = LINK_PAUSE_S
    fetch: Callable[[str, float], HttpResponse] = http_get

    def ask(self, link_id: str) -> tuple[int | None, str | None, float]:
        """Fetch one link and return the status, payload and fetch time. Sleeps before returning for rate limiting."""
        url = self.url_template.replace(
            "{link_id}", urllib.parse.quote(link_id, safe="")
        )
        response = (*self.fetch(url, self.timeout_s), time.time())
        time.sleep(self.link_pause_s)
        return response


def fetch_responses(polls: DataFrame, service: TrafficService) -> DataFrame:
    """Add the response to each poll (`poll_id`, `cycle_id`, `link_id`). Failed calls yield rows instead of raising."""
    response_type = pa.struct(
        [
            ("http_status", pa.int32()),
            ("payload", pa.string()),
            ("fetched_at", pa.float64()),
        ]
    )

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            responses = pa.array(
                [service.ask(link_id) for link_id in batch["link_id"].to_pylist()],
                response_type,
            )
            yield pa.record_batch(
                [*batch.columns, *responses.flatten()],
                [*batch.column_names, *response_type.names],
            )

    partitioned = polls.select("poll_id", "cycle_id", "link_id").repartitionByRange(
        service.connections, "cycle_id"
    )
    # Responses are non-deterministic, so materialize them before a downstream step can trigger recomputation.
    return materialize(
        partitioned.sortWithinPartitions("poll_id").mapInArrow(
            fetch_batches, POLL_RESPONSE_SCHEMA
        )
    )


def open_landing_table(spark: SparkSession, path: str) -> DailyTable:
    return DailyTable(spark, path, POLL_RESPONSE_SCHEMA, ["poll_id"], time="fetched_at")


def run_poll_cycles(
    service: TrafficService,
    links: DataFrame,
    landing_table: DailyTable,
    cycles: int | None = None,
    cycle_pause_s: float = CYCLE_PAUSE_S,
) -> None:
    """Poll all `links` (`link_id`, `poll_order`) `cycles` times, or indefinitely, appending results after each pass.

    Each group of `LINKS_PER_COLLECTOR` consecutive links shares a `cycle_id`. IDs resume after the highest stored.
    """
    n_links = links.count()
    last_poll_id, last_cycle_id = (
        max_id or 0
        for max_id in landing_table.read()
        .agg(F.max("poll_id"), F.max("cycle_id"))
        .first()
    )
    for iteration in itertools.islice(itertools.count(), cycles):
        if iteration:
            time.sleep(cycle_pause_s)
        polls = links.select(
            (F.col("poll_order") + last_poll_id).alias("poll_id"),
            (F.ceil(F.col("poll_order") / LINKS_PER_COLLECTOR) + last_cycle_id).alias(
                "cycle_id"
            ),
            "link_id",
        )
        with scratch_scope(links.sparkSession):
            landing_table.append(fetch_responses(polls, service))
        last_poll_id += n_links
        last_cycle_id += math.ceil(n_links / LINKS_PER_COLLECTOR)
