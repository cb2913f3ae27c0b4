"""API endpoints backed by a persisted store, for use by a web layer or the CLI."""

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.clock import MINUTE
from roadpulse.serving import cameras, readings, requests, rules
from roadpulse.sources.store import Store


class TrafficApi:
    """Traffic API endpoints. Out-of-range parameters raise `ValueError`; unknown links or cameras raise `NotFound`."""

    def __init__(self, store: Store):
        self._store = store

    def recent(
        self,
        minutes: int = rules.DEFAULT_MINUTES,
        skip: int = 0,
        limit: int = rules.DEFAULT_RECENT_LIMIT,
        now: float | None = None,
        one_per_link: bool = False,
    ) -> DataFrame:
        """Return a page of readings from the last `minutes`. `one_per_link` keeps each link's latest on that page."""
        now = time.time() if now is None else now
        page = readings.recent(
            self._store.traffic.since(now - minutes * MINUTE), minutes, skip, limit, now
        )
        return readings.deduplicate_by_link(page) if one_per_link else page

    def link(
        self,
        link_id: str,
        limit: int = rules.DEFAULT_HISTORY_LIMIT,
        one_per_link: bool = False,
    ) -> DataFrame:
        """Return the link's latest readings, extending the lookback to older days only until the page is full."""
        for lookback_readings in self._store.traffic.widening_tails():
            page = readings.get_link_history(lookback_readings, link_id, limit)
            n_found = page.count()
            if n_found == limit:
                break
        if n_found == 0:
            raise rules.NotFound(f"no data for link {link_id!r}")
        return readings.deduplicate_by_link(page) if one_per_link else page

    def stats(self) -> DataFrame:
        return readings.statistics(self._store.traffic.readings())

    def cctv_list(self) -> DataFrame:
        return rules.require_rows(
            cameras.build_list_response(self._store.cameras.read()), "the camera list"
        )

    def cctv_by_id(self, camera_id: str) -> DataFrame:
        return rules.require_rows(
            cameras.get_camera_by_id(self._store.cameras.read(), camera_id),
            f"camera {camera_id!r}",
        )

    def dashboard(self) -> DataFrame:
        """Return the full fused table as of its last refresh."""
        return self._store.dashboard.read()

    def overview(self, link_id: str) -> DataFrame:
        """Return a link's latest reading, road, incidents, rain, cameras and notices, using only the fused table."""
        link_overview = requests.build_link_overviews(
            self.dashboard().where(F.col("link_id") == link_id)
        )
        return rules.require_rows(link_overview, f"link {link_id!r}")
