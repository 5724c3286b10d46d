"""Tests for JSON field profiling. All bodies, including the malformed ones, are synthetic."""

import json
import random
from collections import Counter, defaultdict

from tests.support.rows import assert_same_rows, make_df, at_minute, response
from trastienda.calls.fields import profile_fields

JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}
NON_OBJECT_BODIES = [
    None,
    "",
    "null",
    "[{}]",
    '"{}"',
    "{",
    "{}{}",
    "{},{}",
    "{}]",
    "{'a': 1}",
]
NON_OBJECT_BODIES += [
    '{"a": 1,}',
    '{"a": NaN}',
    '{"a": 01}',
    '{"a": "\n"}',
    "{} x",
    "<html>",
]
OBJECT_BODIES = [
    "{}",
    ' {\n"a" :\t[ [ ], [null, 1.50, "7", true] ] , "A": { } }\r\n',
    '{"a": {"lost": 1}, "a": [{"b": 1, "b": null}]}',
    '{"a.b": 1, "a": {"b": 2}, "a[]": 3, "": {"": 4}}',
    '{"\\u00f1\\"\\n": 1e999, "ñ\\"\\n": -0, "big": 1234567890123456789012345678901234567890123}',
    '{"deep":' * 40 + "[]" + "}" * 40,
    json.dumps({"wide": [{"n": number} for number in range(20_000)]}),
]


def nodes(value, path="$"):
    yield path, JSON_TYPE_NAMES.get(type(value), "number")
    if isinstance(value, dict):
        for name, member in value.items():
            yield from nodes(member, f"{path}.{name}")
    elif isinstance(value, list):
        for element in value:
            yield from nodes(element, f"{path}[]")


def reference_field_profile(service, bodies):
    counts = Counter()
    body_indices_by_node = defaultdict(set)
    for index, body in enumerate(bodies):
        for node in nodes(json.loads(body)):
            counts[node] += 1
            body_indices_by_node[node].add(index)
    for node, indices in body_indices_by_node.items():
        yield service, *node, counts[node], len(indices), at_minute(
            min(indices)
        ), at_minute(max(indices))


def random_json_value(rng, depth):
    if depth == 0 or rng.random() < 0.3:
        return rng.choice([None, True, 3, 2.5, "3", "", "{}"])
    members = [random_json_value(rng, depth - 1) for _ in range(rng.randrange(4))]
    return rng.choice([members, {rng.choice("abA"): member for member in members}])


def test_field_profile_matches_reference_implementation(spark, like_a_cluster):
    rng = random.Random(3)
    random_bodies = [json.dumps({"x": random_json_value(rng, 4)}) for _ in range(300)]
    edge_cases = [
        response(n, "k", body)
        for n, body in enumerate(OBJECT_BODIES + NON_OBJECT_BODIES)
    ]
    edge_cases += [
        response(900 + n, "k", "{}", http_status=s)
        for n, s in enumerate([None, 199, 300])
    ]
    tables = {
        "order": make_df(spark, "order_responses", edge_cases * 2),
        "user": make_df(
            spark, "user_responses", map(response, range(300), "k" * 300, random_bodies)
        ),
        "payment": make_df(spark, "payment_responses", []),
    }
    expected = [
        *reference_field_profile("order", OBJECT_BODIES),
        *reference_field_profile("user", random_bodies),
    ]
    assert_same_rows(profile_fields(tables), expected)
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
