"""Tests for flattening nested messages into tables."""

from siftline import Job, MessageLayout, publish_flat
from tests.compare import assert_rows_equal

JSON_FIELD_TYPES = {"a": "string", "n": "bigint"}
LAYOUT = MessageLayout("ref", "route", ("hop_no", "bank"), "details", JSON_FIELD_TYPES)

VALID_JSON_OBJECTS = {
    ' {"a": " x\\n\\u00e9", "n": -9223372036854775808}\n': (" x\né", -(2**63)),
    '{"a": "", "n": 9223372036854775808}': ("", None),
    '{"a": 1, "n": "2"}': (None, None),
    '{"a": {"b": 1, "b": 2}, "n": 1.0}': (None, None),
    '{"A": "x", "n": 3, "n": 3, "seal": [{}]}': (None, 3),
    "{}": (None, None),
}
# Intentionally malformed or non-object JSON.
INVALID_JSON_OBJECTS = ["", "[{}]", "null", '{"a": "x"', "{} x", "{}]", "{},{}"]
INVALID_JSON_OBJECTS += ["{'a': 1}", '{"n": NaN}', '{"n": 1,}']


def test_parses_typed_fields_and_quarantines_invalid_json_objects(spark, tmp_path):
    rows = [
        (text, [" b ", None], (" east ",), text)
        for text in [*VALID_JSON_OBJECTS, *INVALID_JSON_OBJECTS]
    ]
    schema = (
        "ref string, route array<string>, payee struct<branch: string>, details string"
    )
    messages_df = spark.createDataFrame(
        [*rows, rows[0], ("no route", None, ("",), "{")], schema
    )
    result = publish_flat(messages_df, LAYOUT, Job("wires", str(tmp_path)))
    assert_rows_equal(
        result.messages.read(spark),
        [(ref, *VALID_JSON_OBJECTS[ref], "EAST") for ref in VALID_JSON_OBJECTS],
    )
    assert_rows_equal(
        result.entries.read(spark),
        [(ref, *hop) for ref in VALID_JSON_OBJECTS for hop in [(1, "b"), (2, None)]],
    )
    assert_rows_equal(
        result.error_report.read(spark).select("details", "validation_errors"),
        [
            ("{", "Null values"),
            *[(text, "Malformed JSON") for text in INVALID_JSON_OBJECTS],
        ],
    )
