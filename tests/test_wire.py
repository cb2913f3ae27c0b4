"""All messages in this module, including the corrupted ones, are synthetic."""

import json
import math
import random
import struct

from pyspark.sql import functions as F

from roadpulse.functions.wire import (
    encode_reading,
    is_json_object,
    with_decoded_reading,
)
from roadpulse.schemas import READING_SCHEMA, READING_COLUMNS
from tests.support import assert_same_rows, collect_rows

MALFORMED_VALUES = [
    None,
    b"",
    b" ",
    b"text",
    b"null",
    b"7",
    b'"a"',
    b'[{"link_id": "a"}]',
    b'{"link_id": "a"',
    b"\xff\xfe{}",
]


def test_decoding_validates_each_field_independently(spark):
    cases = dict.fromkeys(
        [
            *MALFORMED_VALUES,
            b"{}",
            b'{"LINK_ID": "a"}',
            b'{"avg_speed": "x", "link_id": "a',
        ],
        (None,) * 4,
    ) | {
        b'{"timestamp": 4, "travel_time": -3, "avg_speed": 2e0, "link_id": " \\u00e9"}': (
            " é",
            2.0,
            -3,
            4.0,
        ),
        b'{"link_id": 12345678901234567890123}': (
            "12345678901234567890123",
            None,
            None,
            None,
        ),
        b'{"avg_speed": "20.5", "travel_time": 3}': (None, None, 3, None),
        b'{"avg_speed": NaN, "timestamp": -Infinity}': (
            None,
            math.nan,
            None,
            -math.inf,
        ),
        b'{"avg_speed": NaN, "travel_time": 3.0, "timestamp": Infinity}': (
            None,
            math.nan,
            None,
            math.inf,
        ),
        b'{"travel_time": 2147483648, "timestamp": 1741305600.1234567}': (
            None,
            None,
            None,
            1741305600.1234567,
        ),
        b'{"travel_time": "3", "avg_speed": true, "link_id": "a"}': (
            "a",
            None,
            None,
            None,
        ),
        b'{"extra": {"link_id": "b"}, "avg_speed": {"travel_time": 1}, "timestamp": 1}': (
            None,
            None,
            None,
            1.0,
        ),
        b'{"avg_speed": 1, "avg_speed": 2, "travel_time": 1, "travel_time": null}': (
            None,
            2.0,
            None,
            None,
        ),
        b'{"avg_speed": 1, "avg_speed": "1", "travel_time": 1, "travel_time": 3000000000}': (
            None,
        )
        * 4,
        b'{"avg_speed": "?", "avg_speed": 2, "_unread": "x"}': (None, 2.0, None, None),
    }
    decoded_df = with_decoded_reading(
        spark.createDataFrame(list(enumerate(cases)), "place int, value binary")
    )
    assert_same_rows(
        decoded_df.drop("value"),
        [(i, *reading) for i, reading in enumerate(cases.values())],
    )


def test_is_json_object_accepts_only_well_formed_objects(spark):
    objects = [
        b"{}",
        b' {"a": [NaN, -Infinity], "a": 1}\n',
        b'{"_unread": "x"}',
        '{"길": null}'.encode(),
    ]
    df = spark.createDataFrame(
        [(value,) for value in [*objects, *MALFORMED_VALUES, b'{"a": "\xff"}']],
        "value binary",
    )
    result_df = df.select(is_json_object(F.col("value").cast("string")))
    assert collect_rows(result_df) == [(True,)] * len(objects) + [(False,)] * (
        len(MALFORMED_VALUES) + 1
    )


def test_encoding_round_trip_is_lossless(spark):
    rng = random.Random(0)
    doubles = [struct.unpack("d", rng.randbytes(8))[0] for _ in range(2000)]
    doubles += [math.nan, math.inf, -math.inf, None, -0.0, 5e-324, 2e23]
    links = ["", " a ", '"}}', "\\", "\n\x00", "길\U0001f697", None]
    travel_times = [None, -(2**31), 2**31 - 1]
    readings = [
        (rng.choice(links), speed, rng.choice(travel_times), rng.choice(doubles))
        for speed in doubles
    ]
    messages_df = spark.createDataFrame(readings, READING_SCHEMA).select(
        encode_reading().alias("value")
    )

    assert repr(collect_rows(with_decoded_reading(messages_df).drop("value"))) == repr(
        readings
    )
    objects = [json.loads(row.value) for row in messages_df.collect()]
    assert repr(objects) == repr(
        [dict(zip(READING_COLUMNS, reading)) for reading in readings]
    )
