"""Structured Streaming jobs that keep output tables up to date.

Records can arrive arbitrarily late, so watermarks cannot be used to evict state. Unbounded state is instead kept in
day-partitioned tables, where each batch reads only the partitions it needs; Spark's state store holds only state that
stays small. All writes are keyed and idempotent, so batch retries and replays after checkpoint loss are safe.
"""
