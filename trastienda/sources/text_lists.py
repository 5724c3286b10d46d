"""Read lists of order IDs or users from text files with one entry per line."""

from __future__ import annotations

import re
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.filesystem import Folder
from trastienda.functions.text import has_content, trim
from trastienda.operators.ordering import numbered

ORDER_LIST = "orders"
USER_LIST = "users"
COMMENT_PREFIX = "#"

# Hidden metadata files written alongside the data: checksums and commit markers.
_METADATA_FILE_PATTERN = re.compile(r"\..*\.crc|_SUCCESS|_(started|committed)_.*")
_GLOB_METACHARACTERS = re.compile(r"[\\*?\[\]{}]")


def is_request(line: Column | str, list_kind: str) -> Column:
    """Return whether a raw line is neither blank nor a comment. Only user lists support comments."""
    if list_kind == ORDER_LIST:
        return has_content(line)
    if list_kind == USER_LIST:
        return has_content(line) & ~trim(line).startswith(COMMENT_PREFIX)
    raise ValueError(f"unknown kind of list: {list_kind!r}")


def read_request_list(spark: SparkSession, path: str, list_kind: str) -> DataFrame:
    """Read a file, or a folder's files in name order, as one list.

    Returns ``list_kind``, the trimmed ``request_key`` and its position ``request_no``. Line order
    and duplicates are preserved regardless of how Spark partitions the files. The path is treated
    literally, never as a glob. Raises if the path is missing, or if Spark would skip any lines
    because they are in a hidden file.
    """
    _require_readable(Folder(spark, path))
    # Spark reports percent-encoded paths, which sort differently from the actual file names.
    file_path = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    requests = (
        spark.read.text(_GLOB_METACHARACTERS.sub(r"\\\g<0>", path))
        .where(is_request("value", list_kind))
        .select(
            trim("value").alias("request_key"),
            file_path.alias("file_path"),
            "_metadata.file_block_start",
            F.monotonically_increasing_id().alias("read_order"),
        )
    )
    numbered_df = numbered(
        requests, [], ["file_path", "file_block_start", "read_order"], "request_no"
    )
    return numbered_df.select(
        F.lit(list_kind).alias("list_kind"), "request_no", "request_key"
    )


def read_request_lines(
    spark: SparkSession,
    path: str,
    list_kind: str,
    tenant: str | None = None,
    list_id: int = 1,
) -> DataFrame:
    """Read a list file in the format of the ``request_lines`` table, so any job can consume it."""
    return read_request_list(spark, path, list_kind).select(
        F.col("request_no").alias("seq"),
        F.lit(list_id).cast("bigint").alias("list_id"),
        "list_kind",
        F.lit(tenant).cast("string").alias("tenant"),
        F.col("request_key").alias("line_text"),
    )


def _require_readable(source: Folder) -> None:
    if not source.exists():
        raise FileNotFoundError(f"no list at {source.path}")
    if PurePosixPath(source.path).name.startswith(("_", ".")):
        raise ValueError(
            f"Spark takes {source.path} for a hidden file and would read it as empty"
        )
    for name in source.names(hidden=True):
        if not _METADATA_FILE_PATTERN.fullmatch(name) and (source / name).size():
            raise ValueError(
                f"Spark takes {name} in {source.path} for hidden and would skip it"
            )
