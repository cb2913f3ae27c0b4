"""Input table schemas and store constraints."""

READING_SCHEMA = "link_id string, avg_speed double, travel_time int, timestamp double"
# The collector publishes travel times that overflow 32 bits unchanged; the store converts them to null.
PUBLISHED_READING_SCHEMA = (
    "link_id string, avg_speed double, travel_time bigint, timestamp double"
)
SPEED_SCHEMA = "link_id string, timestamp double, avg_speed double"
READING_COLUMNS = ["link_id", "avg_speed", "travel_time", "timestamp"]
# The timestamp comes first because it is nearly unique and roughly in arrival order, making sorts by key cheap.
READING_KEY = ["timestamp", "link_id"]

CAMERA_SCHEMA = "id string, name string, stream_url string, created_at timestamp"
CAMERA_COLUMNS = ["id", "name", "stream_url"]
CAMERA_LOAD_SCHEMA = "row_no bigint, id string, name string, stream_url string"

POLL_RESPONSE_SCHEMA = "poll_id bigint, cycle_id bigint, link_id string, http_status int, payload string, fetched_at double"
MESSAGE = "msg_offset bigint, topic string, msg_partition bigint, value binary, appended_at timestamp"
MESSAGE_KEY = ["topic", "msg_partition", "msg_offset", "appended_at"]

# Topics whose notices are keyed by link or district, mapped to their column prefix in the fused table.
LINK_FEEDS = {
    "cctv-stream": "camera",
    "smart-signal": "signal",
    "facility-updates": "facility",
    "public-transport-updates": "transit",
}
DISTRICT_FEEDS = {"local-events": "event", "floating-population": "population"}
FEEDS = LINK_FEEDS | DISTRICT_FEEDS
FUSED_LINK_SCHEMA = ", ".join(
    [
        f"{READING_SCHEMA}, road_name string, district string, open_incidents bigint, rain_mm double",
        *(
            f"{feed}_detail string, {feed}_at double, {feed}_count bigint"
            for feed in FEEDS.values()
        ),
        "cameras array<struct<id: string, name: string, stream_url: string>>",
    ]
)

# Maximum string lengths accepted by the store, in code points.
MAX_LINK_ID_LENGTH = 50
MAX_CAMERA_ID_LENGTH = 50
MAX_CAMERA_NAME_LENGTH = 100

TABLE_SCHEMAS = {
    "link_list_lines": "line_no bigint, line string",
    "poll_responses": POLL_RESPONSE_SCHEMA,
    "topic_messages": MESSAGE,
    "traffic_data": READING_SCHEMA,
    "cctv_streams": CAMERA_SCHEMA,
    "cctv_load_rows": CAMERA_LOAD_SCHEMA,
    "api_requests": (
        "request_id bigint, requested_at double, endpoint string, target_id string, "
        "window_minutes int, skip_rows int, limit_rows int"
    ),
    "road_links": (
        "link_id string, from_node bigint, to_node bigint, road_name string, district string, "
        "length_m int, speed_limit int"
    ),
    "incident_reports": (
        "report_id bigint, incident_id bigint, link_id string, kind string, "
        "started_at bigint, ended_at bigint, note string"
    ),
    "weather_forecasts": "district string, issued_at bigint, hour_start bigint, rain_mm double",
    "camera_links": "entry_id bigint, camera_id string, link_id string",
}
