"""Parse the traffic service's XML responses.

About 90% of responses share a simple layout and take a fast path: a regex checks that they are well-formed, and their
fields are extracted in the JVM. The rest fall back to a full XML parser in an Arrow UDF. Spark's XML functions cannot
replace it: `from_xml` accepts text after the root element, and `xpath` fails the job on the first malformed document.
"""

from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# XML tags in service responses, and the default message for API errors that do not include one.
ROW = "row"
SPEED_TAG = "prcs_spd"
TRAVEL_TIME_TAG = "prcs_trv_time"
MESSAGE = "MESSAGE"
UNKNOWN_API_ERROR = "알 수 없는 API 오류"

_FIELDS = ["payload_fault", "api_message", "speed_text", "travel_time_text"]

_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_TAG_NAME_PATTERN = r"[A-Za-z]\w*+"
_TEXT_PATTERN = r"[\w \t\r\n.,:+\-가-힣]*+"
_SIMPLE_RESPONSE_PATTERN = _WHITESPACE_PATTERN.join(
    [
        r'\A(?:<\?xml version="1\.0" encoding="UTF-8"(?: standalone="yes")?\?>)?',
        rf"<(?<root>{_TAG_NAME_PATTERN})>",
        # Header elements before the row, containing text or text-only child elements.
        rf"(?:<(?!{ROW}>)(?<head>{_TAG_NAME_PATTERN})>{_TEXT_PATTERN}(?:<(?<item>{_TAG_NAME_PATTERN})>{_TEXT_PATTERN}</\k<item>>{_WHITESPACE_PATTERN})*+</\k<head>>{_WHITESPACE_PATTERN})*+",
        f"<{ROW}>",
        f"(?:<link_id>{_TEXT_PATTERN}</link_id>)?",
        f"<{SPEED_TAG}>{_TEXT_PATTERN}</{SPEED_TAG}>",
        f"<{TRAVEL_TIME_TAG}>{_TEXT_PATTERN}</{TRAVEL_TIME_TAG}>",
        f"</{ROW}>",
        r"</\k<root>>",
        r"\z",
    ]
)


def _parse_xml_payload(payload: str) -> dict[str, str]:
    try:
        root = ElementTree.XML(payload)
    except (ElementTree.ParseError, ValueError):
        return {"payload_fault": "malformed"}
    for first_row in root.iterfind(ROW):
        text_by_tag = {child.tag: child.text or "" for child in reversed(first_row)}
        return {
            "speed_text": text_by_tag.get(SPEED_TAG),
            "travel_time_text": text_by_tag.get(TRAVEL_TIME_TAG),
        }
    messages = (element.text or "" for child in root for element in child.iter(MESSAGE))
    return {
        "payload_fault": "api_error",
        "api_message": next(messages, UNKNOWN_API_ERROR),
    }


def _parse_xml_payloads(payloads: pa.Array) -> pa.Array:
    fields = [
        None if payload is None else _parse_xml_payload(payload)
        for payload in payloads.to_pylist()
    ]
    return pa.array(fields, pa.struct([(name, pa.string()) for name in _FIELDS]))


def _extract_element_text(tag: str) -> Column:
    return F.substring_index(F.substring_index("payload", f"<{tag}>", -1), "<", 1)


def with_payload_fields(responses: DataFrame) -> DataFrame:
    """Add the fields parsed from the `payload` column, without failing on invalid payloads.

    `payload_fault` is `malformed`, `api_error` (no row directly below the root; see `api_message`) or null.
    `speed_text` and `travel_time_text` come from the first row and are null where the element is missing.
    """
    is_simple = F.col("_plain")
    parse_xml_udf = F.arrow_udf(
        _parse_xml_payloads, ", ".join(f"{name} string" for name in _FIELDS)
    )
    return (
        responses.withColumn("_plain", F.col("payload").rlike(_SIMPLE_RESPONSE_PATTERN))
        .withColumn(
            "_read", parse_xml_udf(F.when(~is_simple, F.make_valid_utf8("payload")))
        )
        .select(
            *responses.columns,
            "_read.payload_fault",
            "_read.api_message",
            F.when(is_simple, _extract_element_text(SPEED_TAG))
            .otherwise(F.col("_read.speed_text"))
            .alias("speed_text"),
            F.when(is_simple, _extract_element_text(TRAVEL_TIME_TAG))
            .otherwise(F.col("_read.travel_time_text"))
            .alias("travel_time_text"),
        )
    )
