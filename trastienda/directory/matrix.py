"""The user-by-role matrix, whose columns depend on the roles found."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.directory.exports import filter_role_entries
from trastienda.directory.listed_users import EXISTS
from trastienda.functions.text import fill_null, string_array_literal
from trastienda.operators.joins import salted_lookup_join
from trastienda.sinks.text_files import CsvLayout, write_csv
from trastienda.workspace import materialize

# The leading headers, the placeholder column used when no user has a role, and the cell marker.
LEADING_COLUMNS = {
    "Usuario": "usuario",
    "Estatus": "estatus",
    "Total_Roles": "total_roles",
}
NO_ROLES_COLUMN = "Sin_Roles_Encontrados"
CHECK_MARK = "✓"


def to_role_column_name(role_name: Column | str) -> Column:
    """Convert a role name to a header. Names that differ only in spaces and dots share a column."""
    return F.translate(role_name, " .", "__")


@dataclass(frozen=True)
class RoleMatrix:
    """One row per request with its role headers in ``holds``, plus a single row of all ``names``.

    Role names are kept as values and never become Spark column names, so any name is safe,
    including names that differ only in case or collide with a leading header.
    """

    rows: DataFrame
    role_columns: DataFrame

    @classmethod
    def of(cls, audit: DataFrame, current_memberships: DataFrame) -> RoleMatrix:
        """Build the matrix from a persisted ``audit`` and ``current_memberships``."""
        role_set = F.collect_set(to_role_column_name("role_name")).alias("holds")
        roles_by_user = (
            filter_role_entries(current_memberships).groupBy("user_id").agg(role_set)
        )
        requests = audit.select("seq", "user_id", *LEADING_COLUMNS.values())
        rows = materialize(
            salted_lookup_join(requests, roles_by_user, ["user_id"]).drop("user_id")
        )
        names = rows.select(F.explode("holds").alias("name")).distinct()
        sorted_names = F.when(F.count("*") > 0, F.sort_array(F.collect_list("name")))
        headers = names.agg(fill_null(sorted_names, [NO_ROLES_COLUMN]).alias("names"))
        return cls(rows, materialize(headers))

    def long_form(self) -> DataFrame:
        """Return the matrix in long format, with one row per request and role column."""
        exploded_names = F.posexplode("names").alias("place", "role_column")
        with_names = self.rows.withColumn("names", self.role_columns.scalar())
        return with_names.select("*", exploded_names).select(
            "seq",
            (F.col("place") + 1).alias("column_no"),
            *LEADING_COLUMNS.values(),
            "role_column",
            _cell_value(F.col("role_column")).alias("cell"),
        )

    def write_csv(self, path: str) -> None:
        """Write the matrix as a wide-format CSV, with one record per request in list order."""
        (role_headers,) = self.role_columns.first()
        leading = CsvLayout.of(LEADING_COLUMNS)
        cells = F.transform(string_array_literal(role_headers), _cell_value)
        layout = CsvLayout(
            leading.headings + role_headers, F.concat(leading.fields, cells)
        )
        write_csv(self.rows, layout, ["seq"], path)


def _cell_value(role_column: Column) -> Column:
    status = F.col("estatus")
    has_role = F.array_contains("holds", role_column)
    return F.when(status != EXISTS, status).when(has_role, CHECK_MARK).otherwise("")
