"""Camera listing, lookup by id, and dashboard video slot assignment."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.schemas import CAMERA_COLUMNS

# The text that clients expect in a successful camera list response.
LIST_MESSAGE = "CCTV 스트림 목록 조회 성공"

VIDEO_SLOTS = 4


def get_camera_by_id(cameras: DataFrame, camera_id: str) -> DataFrame:
    return cameras.where(F.col("id") == camera_id).select(CAMERA_COLUMNS).limit(1)


def build_list_response(cameras: DataFrame) -> DataFrame:
    """Build a single-row response listing all cameras sorted by id, or an empty DataFrame if there are none."""
    camera_list = F.sort_array(F.collect_list(F.struct(*CAMERA_COLUMNS)))
    response = cameras.agg(
        F.lit(LIST_MESSAGE).alias("message"),
        camera_list.alias("data"),
        F.count("*").alias("n_cameras"),
    )
    return response.where("n_cameras > 0")


def publish_list_response(cameras: DataFrame, path: str) -> DataFrame:
    """Write the list response as UTF-8 JSON to the new directory `path`, then read it back and return it."""
    response = build_list_response(cameras).select("message", "data")
    response.write.json(path)
    reloaded = cameras.sparkSession.read.schema(response.schema).json(
        path, mode="FAILFAST"
    )
    return reloaded.withColumn("n_cameras", F.size("data").cast("bigint"))


def assign_video_slots(cameras: DataFrame) -> DataFrame:
    """Assign the first `VIDEO_SLOTS` cameras, ordered by id, to the dashboard's video slots."""
    slot = F.concat(F.lit("cctv"), F.row_number().over(Window.orderBy("id")))
    return (
        cameras.orderBy("id")
        .limit(VIDEO_SLOTS)
        .select(slot.alias("slot"), *CAMERA_COLUMNS)
    )
