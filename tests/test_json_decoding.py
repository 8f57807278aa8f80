"""Decoding untrusted lines and envelopes. All corrupted text here is made up for the tests."""

import json
import random
from datetime import datetime

import pytest

from farebox.operators import envelopes, records
from farebox.schemas import PICKUP
from tests.builders import (
    collect_column,
    envelope,
    lines,
    messages,
    record,
    collect_sorted_rows,
)

LINE_KINDS = {
    "{}": "record",
    ' {"a": NaN} ': "record",
    '{"VendorID": {"deep": [1, {"b": 2}]}, "fare_amount": [3]}': "record",
    "": "blank",
    " \t": "blank",
    '{"VendorID": 1': "broken",
    '{"VendorID": "1", "fare_amount": 2': "broken",
    '{"VendorID": 1} trailing': "broken",
    '{"VendorID": 1}{"VendorID": 2}': "broken",
    '{"VendorID": 1},{"VendorID": 2}': "broken",
    '{"VendorID": 1},null]': "broken",
    '{"VendorID": 1}]': "broken",
    '{"a":1},{"farebox_end_of_text":true}] junk': "broken",
    '[{"VendorID": 1}]': "broken",
    "{'VendorID': 1}": "broken",
    "null": "broken",
    "7": "broken",
    '"text"': "broken",
}

# For each JSON key, maps raw JSON literals to their expected decoded values.
FIELD_DECODING_CASES = {
    "VendorID": {
        "5": 5,
        "5.0": None,
        '"5"': None,
        "true": None,
        "3000000000": None,
        '""': None,
    },
    "fare_amount": {
        "5": 5.0,
        "-2e1": -20.0,
        "NaN": None,
        '"5"': None,
        '"Infinity"': None,
    },
    "store_and_fwd_flag": {'" y"': " y", '""': "", "1": None, "{}": None, "null": None},
    PICKUP: {
        '"2025-08-31T23:30:00.000001-04:00"': datetime(2025, 8, 31, 23, 30, 0, 1),
        '"2025-03-09 02:30:00Z"': datetime(2025, 3, 9, 2, 30),
        '"2025-08-05T10:00:00,5+0530"': datetime(2025, 8, 5, 10, 0, 0, 500000),
        '"2025-08-05T10:15+02:00"': datetime(2025, 8, 5, 10, 15),
        '"2025-08-05"': datetime(2025, 8, 5),
        '"2025-08"': None,
        '"2025-08-32T00:00:00"': None,
        '"2025-8-5"': None,
        '"08/05/2025 10:00"': None,
        "1754388000": None,
    },
}

EDGE_CASE_VALUES = [
    None,
    True,
    7,
    7.0,
    2**70,
    "7",
    "",
    "yellow",
    [],
    {},
    [1, [2]],
    {"records": [{}]},
]


def test_record_requires_exactly_one_complete_json_object(spark):
    parsed_df = records.parse_trip_lines(lines(spark, LINE_KINDS))
    assert dict(collect_sorted_rows(parsed_df, "line_text", "line_kind")) == LINE_KINDS


@pytest.mark.parametrize("key", FIELD_DECODING_CASES)
def test_type_mismatch_nulls_only_affected_column(spark, key):
    json_lines = [
        f'{{"extra": 1, "{key}": {value}, "mta_tax": 2}}'
        for value in FIELD_DECODING_CASES[key]
    ]
    parsed_df = records.parse_trip_lines(lines(spark, json_lines))
    assert collect_column(parsed_df, key.lower(), by="line_no") == list(
        FIELD_DECODING_CASES[key].values()
    )
    assert set(collect_sorted_rows(parsed_df, "extra", "mta_tax")) == {(1.0, 2.0)}


def test_json_keys_are_case_sensitive(spark):
    parsed_df = records.parse_trip_lines(
        lines(spark, [{"airport_fee": 1}, {"Airport_fee": 1}])
    )
    assert collect_column(parsed_df, "airport_fee", by="line_no") == [None, 1.0]


def generate_malformed_payloads(count: int) -> list[str]:
    """Generate envelopes with randomised field types and order, truncating some of them."""
    rng = random.Random(3)
    payloads = []
    for _ in range(count):
        rows = [
            rng.choice([record(), record(VendorID=[{}]), *EDGE_CASE_VALUES])
            for _ in range(3)
        ]
        fields = json.loads(envelope(records=rows[: rng.randint(0, 3)]))
        for name in rng.sample(list(fields), rng.randint(0, 2)):
            fields[name] = rng.choice(EDGE_CASE_VALUES)
        selected_keys = rng.sample(list(fields), len(fields) - (rng.random() < 0.1))
        payload = json.dumps(
            {name: fields[name] for name in selected_keys}, indent=rng.choice([None, 1])
        )
        truncate_at = rng.randrange(len(payload)) if rng.random() < 0.2 else None
        payloads.append(payload[:truncate_at])
    return payloads


def parse_payload(payload: str) -> dict:
    try:
        return json.loads(payload)
    except ValueError:
        return {}


def parse_header(payload: str) -> tuple:
    def get_field(name: str, expected_type: type):
        value = parse_payload(payload).get(name)
        return (
            value
            if type(value) is expected_type
            and not (expected_type is int and value >= 2**63)
            else None
        )

    rows = get_field("records", list)
    required = (
        get_field("dataset", str),
        get_field("month", str),
        get_field("batch_id", int),
    )
    required += (None if rows is None else len(rows),)
    return (
        *required,
        get_field("run_id", str),
        get_field("row_count", int),
        None not in required,
    )


@pytest.mark.parametrize(
    "decode",
    [
        envelopes.decode_envelopes,
        envelopes.decode_headers,
        envelopes.decode_trip_envelopes,
    ],
)
def test_headers_match_python_parser_on_malformed_envelopes(spark, decode):
    payloads = generate_malformed_payloads(600)
    header_columns = [
        "dataset",
        "source_month",
        "batch_id",
        "record_count",
        "run_id",
        "row_count",
    ]
    actual = collect_sorted_rows(
        decode(messages(spark, payloads)), "queue_offset", *header_columns, "usable"
    )
    assert actual == [
        (offset, *parse_header(payload)) for offset, payload in enumerate(payloads)
    ]


def test_invalid_array_element_does_not_affect_other_records(spark):
    payload = envelope(
        records=[record(VendorID=4), 7, record(VendorID="x"), record(VendorID=5)]
    )
    decoded_df = envelopes.decode_trip_envelopes(messages(spark, [payload]))
    trips = collect_sorted_rows(
        envelopes.unpack_trips(decoded_df, []), "line_no", "vendorid", "fare_amount"
    )
    assert trips == [(1, 4, 10.0), (2, None, None), (3, None, 10.0), (4, 5, 10.0)]


def test_verdict_reports_first_failed_check(spark):
    cases = [
        (None, "unreadable"),
        (envelope()[:-1], "unreadable"),
        (envelope(batch_id=1.0, dataset="bus"), "missing_field"),
        (envelope(dataset="Yellow", row_count=9), "unknown_dataset"),
        (envelope(row_count="1"), "count_mismatch"),
        (envelope(run_id=None, records=[]), "ok"),
    ]
    decoded_df = envelopes.decode_headers(
        messages(spark, [payload for payload, _ in cases])
    )
    validated_df = decoded_df.withColumn("verdict", envelopes.verdict())
    assert collect_column(validated_df, "verdict", by="queue_offset") == [
        verdict for _, verdict in cases
    ]


def test_select_run_filters_on_decoded_run_id(spark):
    escaped_id = envelope(run_id="run").replace('"run"', '"\\u0072un"')
    id_in_other_field = envelope(run_id="other", source_url="run")
    messages_df = messages(
        spark,
        [envelope(run_id="run"), envelope(run_id="run"), escaped_id, id_in_other_field],
    )
    assert collect_sorted_rows(
        envelopes.select_run(messages_df, "run"), "queue_offset"
    ) == [(0,), (1,), (2,)]
