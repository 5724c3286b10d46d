"""Profile the fields and types in remote service responses to detect schema drift.

The other jobs parse bodies with fixed schemas, which silently ignore new or renamed fields.
This profile traverses every body to its full depth and records when each field had each type.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.functions.http import is_success
from trastienda.operators.documents import parse_strict_json
from trastienda.operators.projection import compute_once
from trastienda.workspace import materialize, session_setting

_FIELDS_SCHEMA = "array<struct<field_path: string, json_type: string>>"
_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
# Few bodies are nested deeper than _USUAL_DEPTH; _PARSER_DEPTH is the limit of Spark's parser.
_USUAL_DEPTH, _PARSER_DEPTH = 8, 1000


def profile_fields(responses: Mapping[str, DataFrame]) -> DataFrame:
    """Return counts and first/last seen times per ``service``, ``field_path`` and ``json_type``.

    ``responses`` maps each service to its response table. Each 2xx response whose body is exactly
    one JSON object is counted once. Paths start with ``$``, followed by ``.name`` for a field and
    ``[]`` for an array element. If an object has duplicate keys, the last value is used.

    Bodies are never shuffled. Each is reduced to its *shape*, the list of its paths and types.
    Responses are counted by a hash of the shape, and only distinct shapes are exploded.
    """
    successful_responses = reduce(
        DataFrame.union,
        (
            df.where(is_success(F.col("http_status"))).select(
                F.lit(service).alias("service"), "response_id", "fetched_at", "body"
            )
            for service, df in responses.items()
        ),
    )
    shapes = _materialize_shapes(successful_responses)
    return (
        _count_responses_per_shape(shapes)
        .join(_count_values_per_shape(shapes), "digest")
        .groupBy("service", "field_path", "json_type")
        .agg(
            F.sum(F.col("n_values") * F.col("n_responses")).alias("value_count"),
            F.sum("n_responses").alias("response_count"),
            F.min("first_seen_at").alias("first_seen_at"),
            F.max("last_seen_at").alias("last_seen_at"),
        )
    )


def _materialize_shapes(responses: DataFrame) -> DataFrame:
    with session_setting(responses.sparkSession, _ALLOW_DUPLICATE_KEYS_CONF, "true"):
        return materialize(
            compute_once(responses, fields=_flatten_variant(parse_strict_json("body")))
            .where(F.get("fields", 0)["json_type"] == "object")
            .select(
                "service",
                "response_id",
                "fetched_at",
                F.to_json("fields").alias("shape"),
            )
            .withColumn("digest", F.unhex(F.sha2("shape", 256)))
        )


def _count_responses_per_shape(shapes: DataFrame) -> DataFrame:
    return (
        shapes.drop("shape")
        .distinct()
        .groupBy("service", "digest")
        .agg(
            F.count("*").alias("n_responses"),
            F.min("fetched_at").alias("first_seen_at"),
            F.max("fetched_at").alias("last_seen_at"),
        )
    )


def _count_values_per_shape(shapes: DataFrame) -> DataFrame:
    return (
        shapes.select("digest", "shape")
        .distinct()
        .select("digest", F.inline(F.from_json("shape", _FIELDS_SCHEMA)))
        .groupBy("digest", "field_path", "json_type")
        .agg(F.count("*").alias("n_values"))
    )


def _flatten_variant(value: Column) -> Column:
    """Return the path and type of a variant and all its nested values, in breadth-first order."""

    def make_loop_array(count: Column) -> Column:
        return F.array_repeat(F.lit(0), count)

    def finish_traversal(walk: Column) -> Column:
        extra_levels = F.when(F.size(walk["open"]) > 0, _PARSER_DEPTH).otherwise(0)
        return F.aggregate(make_loop_array(extra_levels), walk, _expand_next_level)[
            "found"
        ]

    root = F.array(_make_node(F.lit("$"), value))
    initial_state = F.struct(
        root.alias("open"), F.array().cast(_FIELDS_SCHEMA).alias("found")
    )
    return F.aggregate(
        make_loop_array(F.lit(_USUAL_DEPTH)),
        initial_state,
        _expand_next_level,
        finish_traversal,
    )


def _expand_next_level(walk: Column, _: Column) -> Column:
    """Record the ``open`` nodes in ``found`` and replace them with their children."""

    def unpack_node(node: Column) -> Column:
        members = node["value"].try_cast("map<string, variant>")
        elements = node["value"].try_cast("array<variant>")
        return node.withField("members", members).withField("elements", elements)

    def build_next_state(nodes: Column) -> Column:
        children = F.flatten(F.transform(nodes, _children))
        visited = F.concat(walk["found"], F.transform(nodes, _describe_node))
        return F.struct(children.alias("open"), visited.alias("found"))

    # Bind the nodes to a lambda variable so that each value is unpacked only once.
    return F.transform(
        F.array(F.transform(walk["open"], unpack_node)), build_next_state
    )[0]


def _describe_node(node: Column) -> Column:
    scalar_types = {"VOID": "null", "STRING": "string", "BOOLEAN": "boolean"}
    type_map = F.map_from_arrays(
        F.lit(list(scalar_types)), F.lit(list(scalar_types.values()))
    )
    json_type = (
        F.when(node["members"].isNotNull(), "object")
        .when(node["elements"].isNotNull(), "array")
        .when(node["value"].isNull(), "null")
        .otherwise(
            F.coalesce(type_map[F.schema_of_variant(node["value"])], F.lit("number"))
        )
    )
    return F.struct(node["path"].alias("field_path"), json_type.alias("json_type"))


def _children(node: Column) -> Column:
    def make_member_node(entry: Column) -> Column:
        return _make_node(
            F.concat(node["path"], F.lit("."), entry["key"]), entry["value"]
        )

    def make_element_node(value: Column) -> Column:
        return _make_node(F.concat(node["path"], F.lit("[]")), value)

    members = F.transform(F.map_entries(node["members"]), make_member_node)
    return F.coalesce(
        members, F.transform(node["elements"], make_element_node), F.array()
    )


def _make_node(path: Column, value: Column) -> Column:
    return F.struct(path.alias("path"), value.alias("value"))
