"""All payloads in this module, including the corrupted ones, are synthetic."""

import random
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from roadpulse.functions.payloads import UNKNOWN_API_ERROR, with_payload_fields
from roadpulse.ingest.polls import count_polls_by_cycle, parse_poll_responses
from roadpulse.schemas import POLL_RESPONSE_SCHEMA
from tests.support import make_response_xml, assert_same_rows, collect_rows

VALID_PAYLOAD = make_response_xml(20.5, 30)
ROW = VALID_PAYLOAD.removeprefix("<Flow>").removesuffix("</Flow>")


def _get_poll_outcomes(spark, responses):
    rows = [
        (poll_id, 1, "link", status, payload, 1.0)
        for poll_id, (status, payload) in enumerate(responses)
    ]
    return parse_poll_responses(
        spark.createDataFrame(rows, POLL_RESPONSE_SCHEMA)
    ).orderBy("poll_id")


def test_parses_valid_payloads(spark):
    cases = {
        VALID_PAYLOAD: (20.5, 30),
        f'<?xml version="1.0" encoding="UTF-8"?>\n<Any>\n {ROW}\n</Any>\n<!-- end -->': (
            20.5,
            30,
        ),
        f'<?xml version="1.0" encoding="EUC-KR"?><R><name>길</name>{ROW}</R>': (
            20.5,
            30,
        ),
        f"<R>{ROW}{ROW.replace('30', '0') * 500}</R>": (20.5, 30),
        f"<R><list>{ROW.replace('30', '1')}</list>{ROW}</R>": (20.5, 30),
        f"<R><prcs_spd>1</prcs_spd>{ROW}</R>": (20.5, 30),
        VALID_PAYLOAD.replace("</row>", "<prcs_spd>99</prcs_spd></row>"): (20.5, 30),
        VALID_PAYLOAD.replace("<row>", '<row n="1">'): (20.5, 30),
        make_response_xml("2<!-- c -->0<![CDATA[.5]]>", "&#51;0"): (20.5, 30),
        "<R><row><prcs_trv_time>5</prcs_trv_time></row></R>": (0.0, 5),
        make_response_xml(-1, 3_000_000_000): (-1.0, 3_000_000_000),
    }
    outcomes_df = _get_poll_outcomes(spark, [(200, payload) for payload in cases])
    assert collect_rows(
        outcomes_df.select("avg_speed", "travel_time", "reason", "payload")
    ) == [(*expected, None, None) for expected in cases.values()]


def test_rejected_polls_include_first_matching_reason_and_payload(spark):
    cases = {
        (None, VALID_PAYLOAD): ("network_error", None),
        (400, "<R><MESSAGE>no</MESSAGE></R>"): ("network_error", None),
        (200, None): ("network_error", None),
        (200, ""): ("malformed", None),
        (200, VALID_PAYLOAD[:-1]): ("malformed", None),
        (200, VALID_PAYLOAD + "<more/>"): ("malformed", None),
        (200, f"<R>a & b{ROW}</R>"): ("malformed", None),
        (200, f"<R>\x00{ROW}</R>"): ("malformed", None),
        (200, "<a>" * 50_000): ("malformed", None),
        (200, "<a>" * 50_000 + "</a>" * 50_000): ("api_error", UNKNOWN_API_ERROR),
        (200, ROW): ("api_error", UNKNOWN_API_ERROR),
        (200, VALID_PAYLOAD.replace("row", "ROW")): ("api_error", UNKNOWN_API_ERROR),
        (200, "<MESSAGE>root</MESSAGE>"): ("api_error", UNKNOWN_API_ERROR),
        (399, "<R><MESSAGE/></R>"): ("api_error", ""),
        (200, "<R><a><MESSAGE> 1 &lt; 2 </MESSAGE></a><MESSAGE>x</MESSAGE></R>"): (
            "api_error",
            " 1 < 2 ",
        ),
        (200, make_response_xml("", 0)): ("bad_number", None),
        (200, make_response_xml(1, 1.5)): ("bad_number", None),
        (200, make_response_xml(1, 0)): ("invalid_travel_time", None),
        (200, "<R><row/></R>"): ("invalid_travel_time", None),
    }
    outcomes_df = _get_poll_outcomes(spark, cases).select(
        "reason", "api_message", "payload"
    )
    assert collect_rows(outcomes_df) == [
        (*expected, payload) for (_, payload), expected in cases.items()
    ]


def _parse_with_dom(payload):
    try:
        root = minidom.parseString(payload).documentElement
    except (ExpatError, ValueError):
        return "malformed", None, None
    rows = [node for node in root.childNodes if node.nodeName == "row"]
    if not rows:
        return "api_error", None, None
    text_by_tag = {}
    for node in rows[0].childNodes:
        text_by_tag.setdefault(
            node.nodeName, (node.firstChild and node.firstChild.nodeValue) or ""
        )
    return None, text_by_tag.get("prcs_spd"), text_by_tag.get("prcs_trv_time")


def test_parsing_matches_dom_parser_on_fuzzed_payloads(spark):
    rng = random.Random(0)
    header = '<?xml version="1.0" encoding="UTF-8"?><R><n>1</n><RESULT><CODE>S-0</CODE><MESSAGE>정상</MESSAGE></RESULT>'
    valid_xml = header + ROW.replace("<row>", "<row><link_id>1</link_id>") + "</R>"
    fragments = [
        "",
        "",
        " ",
        "<",
        ">",
        "/",
        "&",
        "1",
        "x",
        ":",
        "\x0b",
        "]]>",
        "<b/>",
        "</R>",
        "<row>",
        ROW,
    ]
    payloads = set()
    for _ in range(20_000):
        start = rng.randrange(len(valid_xml) + 1)
        payloads.add(
            valid_xml[:start]
            + rng.choice(fragments)
            + valid_xml[start + rng.choice([0, 0, 1, 5, 8]) :]
        )
    parsed_df = with_payload_fields(
        spark.createDataFrame([(payload,) for payload in payloads], "payload string")
    )
    assert_same_rows(
        parsed_df.drop("api_message"),
        [(payload, *_parse_with_dom(payload)) for payload in payloads],
    )


def test_cycle_counts_ignore_duplicate_rows_but_include_repolled_links(spark):
    rows = [(1, 9, "a", 200, VALID_PAYLOAD, 1.5)] * 3 + [
        (2, 9, "a", 200, VALID_PAYLOAD, 2.5),
        (3, 9, "b", 500, None, 0.5),
    ]
    outcomes_df = parse_poll_responses(
        spark.createDataFrame(rows, POLL_RESPONSE_SCHEMA)
    )
    assert collect_rows(count_polls_by_cycle(outcomes_df)) == [(9, 3, 2, 0.5, 2.5)]
