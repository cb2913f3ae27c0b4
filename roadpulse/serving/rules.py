"""Defaults, limits and status codes for the serving API."""

from pyspark.sql import DataFrame

DEFAULT_MINUTES = 10
MIN_MINUTES = 1
MAX_MINUTES = 60
DEFAULT_RECENT_LIMIT = 100
MAX_RECENT_LIMIT = 500
DEFAULT_HISTORY_LIMIT = 50
MAX_HISTORY_LIMIT = 200

ENDPOINTS = ["recent", "link", "stats", "cctv_list", "cctv_by_id", "health"]

OK = 200
NOT_FOUND = 404


class NotFound(LookupError):
    """Raised when the requested link or camera has no rows."""


def check_range(
    name: str, value: int, min_value: int, max_value: int | None = None
) -> None:
    if value < min_value or (max_value is not None and value > max_value):
        allowed = (
            f"at least {min_value}"
            if max_value is None
            else f"from {min_value} to {max_value}"
        )
        raise ValueError(f"{name} must be {allowed}, not {value}")


def require_rows(df: DataFrame, resource: str) -> DataFrame:
    if df.isEmpty():
        raise NotFound(f"no data for {resource}")
    return df
