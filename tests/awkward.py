"""A small synthetic test dataset with many edge cases and data skew on one hot link."""

import json
import math
import random

from roadpulse.schemas import DISTRICT_FEEDS, LINK_FEEDS
from tests.support import FRIDAY_EPOCH_S, make_response_xml, message, make_reading_json

HOT_LINK = "9000000100"
LINKS = [HOT_LINK, "a", "a ", "A", "", "0a", 'q"\\}', "길", "\U0001f697" * 50, "￮"]
DISTRICTS = ["north", "North", "", None]
SPAN_S = 4 * 86400

_EDGE_CASE_SPEEDS = [None, 0.0, -3.0, math.nan, math.inf, -math.inf, 1e12, 1e-7]
_EDGE_CASE_TRAVEL_TIMES = [None, 0, -5, 2**31 - 1]
_EDGE_CASE_PAYLOADS = [
    None,
    "",
    "<Flow><row>",
    make_response_xml(1, 2) + "tail",
    "<Flow><row/></Flow>",
    "<MESSAGE>only the root</MESSAGE>",
    "<R><a><MESSAGE> x &amp; <![CDATA[<y>]]></MESSAGE></a><MESSAGE>later</MESSAGE></R>",
    "<R><MESSAGE/></R>",
    "<R><row><prcs_trv_time>7</prcs_trv_time></row></R>",
    *(
        make_response_xml(speed, 9)
        for speed in ["", "5d", "-NaN", "+Infinity", " .5e1\n"]
    ),
    *(
        make_response_xml(30, travel_time)
        for travel_time in [0, -1, 2**31, 2**63, "3.0", "+007"]
    ),
]
_EDGE_CASE_MESSAGE_VALUES = [
    None,
    b"",
    b"{}",
    b"\xff\x00",
    b"[" + make_reading_json("a", 1.0, 1, 1.0) + b"]",
    make_reading_json("x" * 51, 1.0, 1, FRIDAY_EPOCH_S),
    make_reading_json(12, "3.5", 3.0, FRIDAY_EPOCH_S),
    make_reading_json("a", 1.0, 2**31, math.nan),
    make_reading_json("a", {"avg_speed": 4}, [1], FRIDAY_EPOCH_S + 0.25),
    make_reading_json("a", 5.0, 5, FRIDAY_EPOCH_S + 0.5)[:-1]
    + b', "avg_speed": "5.0", "travel_time": 5.0}',
    make_reading_json("a", "?", 5, FRIDAY_EPOCH_S + 0.75)[:-1] + b', "avg_speed": NaN}',
]


def _generate_timestamp(rng: random.Random, span_s: float = SPAN_S) -> float:
    """Return a random timestamp, usually five-minute aligned so that ties and exact boundaries are common."""
    return (
        FRIDAY_EPOCH_S
        + 300.0 * rng.randrange(int(span_s // 300) + 1)
        + rng.choice([0, 0, 0, 0.5, 171.123456])
    )


def _readings(rng: random.Random) -> list[tuple]:
    readings = []
    for i, link in enumerate(LINKS):
        timestamps = {
            _generate_timestamp(rng)
            for _ in range(900 if link == HOT_LINK else 300 if i < 6 else 3)
        }
        timestamps |= {
            _generate_timestamp(rng, 3600) + SPAN_S - 3600
            for _ in range(20 if i < 8 else 0)
        }
        speed, travel_time = 25.0, 60
        for timestamp in sorted(timestamps):
            if rng.random() < 0.3:
                speed = rng.choice([8.0, 19.5, 20.0, 25.25, 30.0, 64.0])
                travel_time = rng.choice([40, 60, 61, 200])
            use_edge_case_speed = i % 2 == 0 and rng.random() < 0.04
            use_edge_case_travel_time = rng.random() < 0.04
            reported_speed = (
                rng.choice(_EDGE_CASE_SPEEDS) if use_edge_case_speed else speed
            )
            reported_travel_time = (
                rng.choice(_EDGE_CASE_TRAVEL_TIMES)
                if use_edge_case_travel_time
                else travel_time
            )
            readings.append((link, reported_speed, reported_travel_time, timestamp))
    return [
        *readings,
        ("only nulls", None, None, FRIDAY_EPOCH_S + 1.0),
        ("before 1970", 20.125, 1, -0.5),
    ]


def _generate_polls(rng: random.Random) -> list[tuple]:
    polls = []
    for poll_id in rng.sample(range(1000), 300):
        payload = (
            rng.choice(_EDGE_CASE_PAYLOADS)
            if rng.random() < 0.6
            else make_response_xml(rng.randrange(90), poll_id + 1)
        )
        link = rng.choice([*LINKS[:4], "x" * 51, "unlisted"])
        status = rng.choice([200] * 8 + [399, 400, None])
        polls.append(
            (
                poll_id,
                poll_id // 40,
                link,
                status,
                payload,
                _generate_timestamp(rng, 7200) + SPAN_S - 3600,
            )
        )
    return polls + polls[:20] + polls[:1] * 100


def _generate_messages(rng: random.Random, readings: list[tuple]) -> list[tuple]:
    messages = []
    for offset in range(600):
        appended_at = FRIDAY_EPOCH_S + SPAN_S - 3000 + offset // 6 * 60
        link = rng.choice(LINKS)
        speed = rng.choice([12.0, 50.0, *_EDGE_CASE_SPEEDS])
        new_value = make_reading_json(
            link, speed, offset, appended_at - rng.randrange(-1, 4) * 300
        )
        duplicate_key_value = make_reading_json(
            HOT_LINK, float(offset + 1), 1, FRIDAY_EPOCH_S + SPAN_S - 2990
        )
        stored_value = make_reading_json(*rng.choice(readings))
        edge_case_value = rng.choice(_EDGE_CASE_MESSAGE_VALUES)
        value = rng.choice(
            [new_value] * 5
            + [duplicate_key_value] * 3
            + [stored_value, edge_case_value]
        )
        messages.append(message(offset // 3, value, appended_at, partition=offset % 3))
    for offset in range(150):
        appended_at = _generate_timestamp(rng, 7200) + SPAN_S - 5400
        location = {"link_id": rng.choice(LINKS), "district": rng.choice(DISTRICTS)}
        event = {**location, "detail": f"#{offset}", "timestamp": appended_at}
        value = rng.choice(
            [json.dumps(event).encode()] * 4
            + [rng.choice(_EDGE_CASE_MESSAGE_VALUES[:5])]
        )
        topic = rng.choice(
            [*LINK_FEEDS, *DISTRICT_FEEDS, "Realtime-Traffic", "", "_a/b=*{c}", "007"]
        )
        messages.append(message(offset, value, appended_at, topic=topic))
    rng.shuffle(messages)
    return messages


def _generate_roads(rng: random.Random) -> list[tuple]:
    nodes = [-7, *range(12), 2**62 + 1]
    roads = []
    for i, link in enumerate(
        [*LINKS[:-1], *(f"road {number}" for number in range(28))]
    ):
        endpoints = (i % 3, (i + 1) % 3) if i < 4 else rng.choices([*nodes, None], k=2)
        length = rng.choice([100, 250, 500, 500, 1000, 2000, 0, None]) if i > 3 else 500
        name = rng.choice(["East", "East ", "West", None])
        district = DISTRICTS[i % 4]
        roads.append(
            (
                link,
                *endpoints,
                name,
                district,
                length,
                rng.choice([30, 50, 50, 0, None]),
            )
        )
    return roads


def _generate_incident_reports(rng: random.Random) -> list[tuple]:
    reports = []
    for report_id in rng.sample(range(500), 160):
        start = int(_generate_timestamp(rng))
        end = rng.choice(
            [None, start - 300, start, start + 300, start + 3600, start + 200_000]
        )
        link = rng.choice(
            [HOT_LINK] * 6 + LINKS + [None, "unknown", f"road {rng.randrange(28)}"] * 2
        )
        kind = rng.choice(["collision", None])
        start = rng.choice([start] * 9 + [None])
        reports.append(
            (
                report_id,
                rng.randrange(90),
                link,
                kind,
                start,
                end,
                rng.choice(["note", None]),
            )
        )
    return reports + reports[:15]


def _generate_forecasts(rng: random.Random) -> list[tuple]:
    forecasts = []
    for hour in [*range(FRIDAY_EPOCH_S, FRIDAY_EPOCH_S + SPAN_S + 1, 3600)] * 9:
        issued_at = rng.choice(
            [hour - 7200, hour - 3600, hour - 3600, hour, hour + 600, hour + 3600, None]
        )
        rain = rng.choice([0.0, 0.0, 1.0, 2.5, 9.0, -1.0, math.nan, math.inf, None])
        forecasts.append(
            (
                rng.choice(DISTRICTS),
                issued_at,
                rng.choice([hour] * 9 + [hour + 1, None]),
                rain,
            )
        )
    return forecasts


def _generate_requests(rng: random.Random) -> list[tuple]:
    return [
        (
            request_id,
            _generate_timestamp(rng),
            rng.choice(
                ["recent", "link"] * 3
                + ["cctv_by_id", "stats", "health", "cctv_list", "Link", None]
            ),
            rng.choice([HOT_LINK] * 6 + LINKS + [None, "unknown", "1", "01"]),
            rng.choice([None, 1, 30, 60, 60, 60, 0, 61, 2**31 - 1]),
            rng.choice([None, None, 0, 1, 7, -1, 2**31 - 1]),
            rng.choice([None, None, 0, 1, 5, 200, 201, 500, 501, -1]),
        )
        for request_id in range(400)
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    readings = _readings(rng)
    rng.shuffle(readings)
    lines = [
        "",
        " \t\r",
        "　a ",
        "a",
        "A\r",
        HOT_LINK,
        HOT_LINK,
        "# remark",
        "in ner",
        "x" * 51,
        "only nulls",
    ]
    camera_ids = ["1", "10", "2", "01", "", "￮", "\U0001f697"]
    return {
        "traffic_data": readings,
        "poll_responses": _generate_polls(rng),
        "topic_messages": _generate_messages(rng, readings),
        "link_list_lines": list(zip(rng.sample(range(-5, 10**12), len(lines)), lines)),
        "road_links": _generate_roads(rng),
        "incident_reports": _generate_incident_reports(rng),
        "weather_forecasts": _generate_forecasts(rng),
        "api_requests": _generate_requests(rng),
        "cctv_streams": [
            (camera_id, f' "{camera_id}" ', "", None) for camera_id in camera_ids
        ],
        "cctv_load_rows": [
            (
                row_no,
                rng.choice(
                    ["1", "1 ", "3", "4", "5", "\U0001f697" * 50, "y" * 51, None]
                ),
                rng.choice([f"name {row_no}", "", "n" * 100, "n" * 101, None]),
                rng.choice(["url", "url", "", None]),
            )
            for row_no in rng.sample(range(200), 80)
        ],
        "camera_links": [
            (
                entry_id,
                rng.choice([*camera_ids, " 1", "unknown", None]),
                rng.choice([*LINKS[:6], "unpolled", None]),
            )
            for entry_id in range(60)
        ],
    }
