"""Role mining: cluster users into standard role bundles and measure how far each user deviates.

The distance between two role sets is their Hamming distance (the size of the symmetric difference).
Users with identical sets are aggregated, and only the bundles are collected between iterations.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trastienda.directory.exports import (
    ROLE_SEPARATOR,
    DirectoryExports,
    parse_directory_users,
    get_user_roles,
)
from trastienda.sinks.reports import Report, publish_report
from trastienda.workspace import materialize, write_and_reload

Bundle = tuple[str, ...]


def get_user_role_sets(exports: DirectoryExports) -> DataFrame:
    """Return the sorted, distinct ``roles`` of each user who has any in the latest export."""
    latest_export = exports.newest()
    user_roles = get_user_roles(
        parse_directory_users(latest_export.pages), latest_export.memberships
    )
    return user_roles.groupBy("user_id").agg(
        F.sort_array(F.collect_list("role_name")).alias("roles")
    )


def learn_bundles(users: DataFrame, count: int = 10) -> list[Bundle]:
    """Find up to ``count`` bundles that locally minimize the total distance to ``users``.

    Initializes with the most frequent role sets. Each iteration applies the best swap of a bundle
    for a candidate from :func:`_compute_majority_bundles`, until no swap reduces the total.
    """
    role_sets = materialize(users.groupBy("roles").agg(F.count("*").alias("users")))
    most_frequent = role_sets.orderBy(
        F.desc("users"), F.array_join("roles", ROLE_SEPARATOR)
    )
    bundles = [tuple(roles) for (roles,) in most_frequent.select("roles").take(count)]
    while len(bundles) == count:
        assigned = role_sets.withColumn("ranking", _ranking(bundles))
        gain, bundle_index, candidate = _find_best_swap(
            assigned, count, _compute_majority_bundles(assigned, bundles)
        )
        if gain <= 0:
            break
        bundles[bundle_index] = candidate
    return bundles


def assign_nearest_bundles(users: DataFrame, bundles: Sequence[Bundle]) -> DataFrame:
    """Assign each user to the nearest bundle and count their extra and missing roles."""
    bundle = F.get(_bundles_literal(bundles), F.get(_ranking(bundles), 0)["place"])
    return users.withColumn("bundle", bundle).select(
        "user_id",
        F.size("roles").alias("role_count"),
        F.array_join("bundle", ROLE_SEPARATOR).alias("bundle_roles"),
        F.size(F.array_except("roles", "bundle")).alias("extra_roles"),
        F.size(F.array_except("bundle", "roles")).alias("missing_roles"),
    )


def run_bundle_mining(
    exports: DirectoryExports, output_path: str, run_time: datetime, count: int = 10
) -> Report:
    """Publish ``role_bundles_<stamp>``: assignments in ``rows`` and user counts in ``bundles``."""

    def write_report(report_dir: str) -> None:
        users = materialize(get_user_role_sets(exports))
        assignments = write_and_reload(
            assign_nearest_bundles(users, learn_bundles(users, count)),
            f"{report_dir}/rows",
        )
        user_counts = assignments.groupBy("bundle_roles").agg(
            F.count("*").alias("user_count")
        )
        user_counts.write.parquet(f"{report_dir}/bundles")

    return publish_report(
        exports.pages.sparkSession, output_path, "role_bundles", run_time, write_report
    )


def _compute_majority_bundles(
    assigned: DataFrame, bundles: Sequence[Bundle]
) -> list[Bundle]:
    """Return each user group's majority roles, the set that minimizes the group's total distance.

    There is one group for all users of each bundle, and one for each subset of those users that
    differs from the bundle in a given role.
    """
    bundle_index = F.col("ranking")[0]["place"]
    bundle = _bundles_literal(bundles)[bundle_index]
    symmetric_diff = F.concat(
        F.array_except("roles", bundle), F.array_except(bundle, "roles")
    )
    # Null sentinels: a null difference forms the all-users group; a null role counts a group's users.
    differing_role = F.explode(F.array_append(symmetric_diff, None)).alias("disputed")
    role = F.explode(F.array_append("roles", None)).alias("role")
    group_keys = ["place", "disputed"]
    majority_sets = (
        assigned.select(bundle_index.alias("place"), differing_role, "roles", "users")
        .select(*group_keys, role, "users")
        .groupBy(*group_keys, "role")
        .agg(F.sum("users").alias("holders"))
        .withColumn("users", F.max("holders").over(Window.partitionBy(*group_keys)))
        .where(F.isnotnull("role") & (2 * F.col("holders") > F.col("users")))
        .groupBy(*group_keys)
        .agg(F.sort_array(F.collect_list("role")).alias("roles"))
    )
    return sorted(
        tuple(roles) for (roles,) in majority_sets.select("roles").distinct().collect()
    )


def _find_best_swap(
    assigned: DataFrame, bundle_count: int, candidates: Sequence[Bundle]
) -> tuple[int, int, Bundle]:
    """Return ``(gain, bundle index, candidate)`` for the swap that most reduces total distance."""
    nearest = F.col("ranking")[0]
    second_nearest = F.get("ranking", 1)

    def swap_gain(bundle_index: int) -> Column:
        fallback_distance = F.when(
            nearest["place"] == bundle_index, second_nearest
        ).otherwise(nearest)["distance"]
        return F.sum(
            F.col("users")
            * (nearest["distance"] - F.least(fallback_distance, "offered"))
        )

    gains_df = (
        assigned.select(
            "*", F.posexplode(_bundles_literal(candidates)).alias("number", "candidate")
        )
        .withColumn("offered", _hamming_distance(F.col("candidate")))
        .groupBy("number")
        .agg(F.array(*map(swap_gain, range(bundle_count))))
    )
    swaps = (
        (gain, bundle_index, candidates[candidate_index])
        for candidate_index, gains in gains_df.collect()
        for bundle_index, gain in enumerate(gains)
    )
    return max(swaps, default=(0, 0, ()))


def _ranking(bundles: Sequence[Bundle]) -> Column:
    """Build an array of each bundle's ``distance`` and index (``place``), sorted nearest first."""

    def score_bundle(bundle: Column, bundle_index: Column) -> Column:
        return F.struct(
            _hamming_distance(bundle).alias("distance"), bundle_index.alias("place")
        )

    return F.sort_array(F.transform(_bundles_literal(bundles), score_bundle))


def _hamming_distance(bundle: Column) -> Column:
    return (
        F.size("roles")
        + F.size(bundle)
        - 2 * F.size(F.array_intersect("roles", bundle))
    )


def _bundles_literal(bundles: Sequence[Bundle]) -> Column:
    return F.from_json(F.lit(json.dumps(bundles)), "array<array<string>>")
