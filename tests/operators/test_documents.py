from pyspark.sql import functions as F

from tests.support.rows import make_df, values
from tests.support.sessions import get_query_plan
from trastienda.operators.documents import with_parsed_document

SCHEMA = "name string, done boolean, parts array<struct<id: string>>"

# Synthetic test data: valid bodies mapped to their parsed name, then deliberately malformed bodies.
VALID_BODIES = {
    '{"name": "a", "other": {"deep": [1]}}': "a",
    ' \n{"name": 12, "done": true, "parts": [null, {"id": 7}]} ': "12",
    '{"name": false, "done": null, "parts": null}': "false",
    '{"name": "{not nested}", "parts": [{"id": "[nor this]"}]}': "{not nested}",
    '{"other": "1 \\" -2", "done": true, "name": 12345678.50, "parts": [{"id": 1}]}': "12345678.50",
    '{"name": -1e3}': "-1e3",
    '{"name": "1.50"}': "1.50",
    '{"NAME": "a", "corrupt": "x", "_end": 5}': None,
    '{"name": "a", "_end_of_frame": "x"}': "a",
    '{"name": 1e999}': "1e999",
    '{"name": -1e999}': "-1e999",
    '{"name": "{a", "other": {"b": 1, "b": 2}}': "{a",
    "{}": None,
}
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "5",
    "[]",
    '[{"name": "a"}]',
    "<html></html>",
    '{"name": "a"',
    '{"parts": [{"id": "1"}',
    '{"name": "a"} trailing',
    '{"name": "a"}{"name": "b"}',
    '{"name": "a"},{"name": "b"}',
    '{"name": "a"}]}',
    "{'name': 'a'}",
    '{"other": NaN}',
    '{"name": {"first": "a"}}',
    '{"name": {"a": 1, "a": 2}}',
    '{"name": "a"},{"_end_of_frame":true}]} junk',
    '{"name": []}',
    '{"done": "true"}',
    '{"done": 1}',
    '{"parts": {}}',
    '{"parts": ""}',
    '{"parts": [1]}',
    '{"parts": [{"id": "1"}, {"id": ["2"]}]}',
]


def parse_test_bodies(spark):
    return with_parsed_document(
        make_df(spark, "body string", zip([*VALID_BODIES, *MALFORMED_BODIES])), SCHEMA
    )


def test_parses_only_single_objects_matching_schema(spark):
    valid_df = parse_test_bodies(spark).where(F.isnotnull("document"))
    assert dict(values(valid_df, "body", "document.name")) == VALID_BODIES


def test_distinguishes_json_null_from_malformed_json(spark):
    assert values(parse_test_bodies(spark).where("is_json_null"), "body") == ["null"]


def test_filters_do_not_reparse_json(spark):
    parsed_df = parse_test_bodies(spark)
    filtered_df = parsed_df.where("document.name = 'a' AND document.done")
    assert get_query_plan(filtered_df).count("from_json") == get_query_plan(
        parsed_df
    ).count("from_json")
