"""The daily sales extract and its preview."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, TimestampNTZType

from trastienda.functions.text import ELLIPSIS, abbreviate, fill_null, trim
from trastienda.functions.times import (
    epoch_seconds,
    format_timestamp_seconds,
    timestamp_ntz_literal,
)
from trastienda.sales.decryption import decrypt_rows
from trastienda.sales.keys import Decryptor, KeyRing
from trastienda.sales.views import ViewProfile, get_profile, union_views
from trastienda.sinks.dated_tables import read_partitions, replace_dates
from trastienda.sinks.reports import Report, publish_report
from trastienda.workspace import write_and_reload

# Preview layout: row limit, header separator, maximum cell width and null placeholder.
PREVIEW_ROWS = 10
PREVIEW_SEPARATOR = "-" * 80
PREVIEW_CELL_WIDTH = 30
PREVIEW_NULL = "NULL"


def decrypt_view(
    view_df: DataFrame, keys: KeyRing, profile: ViewProfile, strict: bool
) -> DataFrame:
    """Decrypt one view, pad its documents and select the profile's columns in order."""
    decryptor = Decryptor(keys, {profile.name: profile.protection})
    decrypted_df = decrypt_rows(union_views({profile.name: view_df}), decryptor, strict)
    return decrypted_df.select(*profile.columns)


def extract_day(
    view_df: DataFrame,
    keys: KeyRing,
    profile: ViewProfile,
    day: date,
    strict: bool = True,
) -> DataFrame:
    """Return the decrypted, deduplicated rows of one date partition."""
    partition_df = view_df.where(F.col("partition_date") == day)
    return decrypt_view(partition_df, keys, profile, strict).distinct()


def preview_candidates(df: DataFrame, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Keep the rows a preview needs: those with the latest ``limit`` distinct sale timestamps.

    Works on both encrypted and decrypted rows.
    """
    latest_times = (
        df.select("sale_date")
        .dropna()
        .distinct()
        .orderBy(F.desc("sale_date"))
        .take(limit)
    )
    if len(latest_times) < limit:
        return df
    return df.where(
        F.col("sale_date") >= timestamp_ntz_literal(latest_times[-1].sale_date)
    )


def render_preview(df: DataFrame, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Render the latest ``limit`` sales rows as numbered lines of tab-separated text."""
    sold_at = F.col("sale_date")
    cells = F.transform(F.array(*map(_cast_to_string, df.schema)), _format_preview_cell)
    text = trim(F.array_join(cells, "\t")).alias("text")
    latest_first = F.struct(sold_at.isNull(), -epoch_seconds(sold_at), text).alias(
        "entry"
    )
    header = F.lit(["\t".join(df.columns), PREVIEW_SEPARATOR])
    return (
        df.select(latest_first)
        .orderBy("entry")
        .limit(limit)
        .agg(
            F.concat(header, F.sort_array(F.collect_list("entry"))["text"]).alias(
                "lines"
            )
        )
        .select(F.posexplode("lines").alias("place", "line_text"))
        .select((F.col("place") + 1).alias("line_no"), "line_text")
    )


def run_extract(
    profile_name: str,
    view_df: DataFrame,
    keys: KeyRing,
    day: date,
    output: str,
    run_time: datetime,
    strict: bool = True,
) -> DataFrame:
    """Write one date partition to the ``<output>/extract_<profile>`` table and publish its preview.

    A rerun overwrites only that partition, and only on success. Returns the partition as stored.
    """
    profile = get_profile(profile_name)
    extract_df = extract_day(view_df, keys, profile, day, strict)
    table_path = f"{output}/extract_{profile.name}"
    replace_dates(extract_df, table_path, "partition_date", [day])
    stored_df = read_partitions(
        view_df.sparkSession, table_path, extract_df.schema, "partition_date", [day]
    )
    _publish_preview(preview_candidates(stored_df), profile, day, output, run_time)
    return stored_df


def run_preview(
    profile_name: str,
    view_df: DataFrame,
    keys: KeyRing,
    day: date,
    output: str,
    run_time: datetime,
) -> Report:
    """Publish ``preview_<profile>_<day>_<stamp>`` without writing the extract.

    Only the latest rows are decrypted, in non-strict mode. The report contains the preview as a
    single file in ``text``, and its numbered lines in ``rows``.
    """
    profile = get_profile(profile_name)
    candidates_df = preview_candidates(view_df.where(F.col("partition_date") == day))
    extract_df = extract_day(candidates_df, keys, profile, day, strict=False)
    return _publish_preview(extract_df, profile, day, output, run_time)


def _publish_preview(
    df: DataFrame, profile: ViewProfile, day: date, output: str, run_time: datetime
) -> Report:
    def write(folder: str) -> None:
        lines_df = (
            write_and_reload(render_preview(df), f"{folder}/rows")
            .coalesce(1)
            .sortWithinPartitions("line_no")
        )
        lines_df.select("line_text").write.text(f"{folder}/text")

    report_name = f"preview_{profile.name}_{day}"
    return publish_report(df.sparkSession, output, report_name, run_time, write)


def _cast_to_string(field: StructField) -> Column:
    value = F.col(field.name)
    return (
        format_timestamp_seconds(value)
        if field.dataType == TimestampNTZType()
        else value.cast("string")
    )


def _format_preview_cell(text: Column) -> Column:
    prefix_length = PREVIEW_CELL_WIDTH - len(ELLIPSIS)
    return fill_null(abbreviate(text, PREVIEW_CELL_WIDTH, prefix_length), PREVIEW_NULL)
