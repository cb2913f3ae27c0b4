"""Directory layout of a table partitioned by day: `until=<last day>/append=<first day>_<id>/day=<day>/`.

Each append has its own directory, so a single rename commits all of its days and files. Appends are grouped by their
last day, so reading recent days does not list older appends. A compacted day is an append with a manifest of the
directories it replaces. Day partitions at the table root, as written by other programs, are also read.
"""

import datetime
import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession

from roadpulse.sources.files import child_names, move, read_text, write_text

_COMPACTED, _REPLACES = "compacted-", "_replaces"


class DayFolder(NamedTuple):
    day: datetime.date
    table: str
    name: str

    @property
    def path(self) -> str:
        return f"{self.table}/{self.name}"

    @property
    def parent(self) -> str:
        return self.path.rpartition("/")[0]


def _list_partition_dates(
    spark: SparkSession, folder: str, kind: str
) -> list[datetime.date]:
    return [
        datetime.date.fromisoformat(name[-10:])
        for name in child_names(spark, folder, f"{kind}=????-??-??")
    ]


def get_latest_day(spark: SparkSession, table: str) -> datetime.date | None:
    return max(_list_partition_dates(spark, table, "{until,day}"), default=None)


def _list_day_folders(
    spark: SparkSession, table: str, since: datetime.date
) -> list[DayFolder]:
    folders = [
        DayFolder(day, table, f"day={day}")
        for day in _list_partition_dates(spark, table, "day")
    ]
    for last_day in (
        day for day in _list_partition_dates(spark, table, "until") if day >= since
    ):
        for name in child_names(spark, f"{table}/until={last_day}"):
            first_day, append_dir = (
                datetime.date.fromisoformat(name.removeprefix("append=")[:10]),
                f"until={last_day}/{name}",
            )
            days = (
                [last_day]
                if first_day == last_day
                else _list_partition_dates(spark, f"{table}/{append_dir}", "day")
            )
            folders += (
                DayFolder(day, table, f"{append_dir}/day={day}") for day in days
            )
    return sorted(folder for folder in folders if folder.day >= since)


def _read_replaced_names(spark: SparkSession, folders: list[DayFolder]) -> set[str]:
    manifests = (
        read_text(spark, f"{folder.parent}/{_REPLACES}")
        for folder in folders
        if _COMPACTED in folder.name
    )
    return {name for manifest in manifests for name in manifest.splitlines()}


def day_folders(
    spark: SparkSession, table: str, since: datetime.date = datetime.date.min
) -> list[DayFolder]:
    """List the table's active partition directories from `since` onwards, oldest first."""
    folders = _list_day_folders(spark, table, since)
    replaced = _read_replaced_names(spark, folders)
    return [folder for folder in folders if folder.name not in replaced]


def commit_append(
    spark: SparkSession, staged: str, table: str, prefix: str = ""
) -> list[datetime.date]:
    """Commit the day partitions in `staged` to the table and return their dates."""
    days = _list_partition_dates(spark, staged, "day")
    if days:
        move(
            spark,
            staged,
            f"{table}/until={days[-1]}/append={days[0]}_{prefix}{uuid.uuid4().hex}",
        )
    return days


def commit_compaction(
    spark: SparkSession, staged: str, replaced: list[DayFolder]
) -> None:
    """Commit the single day partition in `staged`, superseding that day's `replaced` directories."""
    table, day = replaced[0].table, replaced[0].day
    # Archive leftovers from an interrupted compaction before replacing the directory whose manifest lists them.
    archive_replaced_folders(spark, table, day)
    write_text(
        spark, f"{staged}/{_REPLACES}", "\n".join(folder.name for folder in replaced)
    )
    commit_append(spark, staged, table, _COMPACTED)
    archive_replaced_folders(spark, table, day)


def archive_replaced_folders(
    spark: SparkSession, table: str, since: datetime.date = datetime.date.min
) -> None:
    """Move directories replaced by compaction to the table's `_retired` directory, which readers ignore."""
    folders = _list_day_folders(spark, table, since)
    replaced = _read_replaced_names(spark, folders)
    for folder in (folder for folder in folders if folder.name in replaced):
        is_entire_append = (
            folder.parent != table and len(child_names(spark, folder.parent)) == 1
        )
        archive_path = f"{table}/_retired/{folder.day}/{folder.name.replace('/', '-')}"
        move(spark, folder.parent if is_entire_append else folder.path, archive_path)
