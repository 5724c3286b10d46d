"""Main text extraction by diffing each web page against the pages with the nearest URLs.

Pages that are adjacent in a host's path order are assumed to share a template. Lines in the longest
common subsequence (LCS) of a page and its nearest neighbours are treated as template lines and
removed. Diffing cannot detect boilerplate that varies between pages, such as ads and comments, so
anything the markup identifies as boilerplate is removed first.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import compress, islice
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.llm.batches import Columns, make_arrow_udf, map_groups
from trastienda.llm.html_lines import Line, extract_page_lines
from trastienda.llm.texts import clean_text
from trastienda.operators.joins import lookup_join
from trastienda.operators.ordering import numbered
from trastienda.workspace import materialize, materialize_with_cleanup

# Capture groups: (1) the host without userinfo or port, (2) the path and query string.
_URL_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)[^/?#]*([^#]*)"


@dataclass(frozen=True)
class PageDiffConfig:
    """Settings for removing lines that a page shares with all ``partners`` nearest neighbours.

    Neighbours are selected from the ``reach`` pages on either side. Near-duplicates are skipped,
    since diffing against them would remove the main content. A near-duplicate contains this page's
    longest line and at least ``copy_share`` of its characters, or ``version_share`` if one path
    extends the other.

    Articles can legitimately share sentences, so lines marked up as article prose are removed only
    if their estimated probability of being shared by another page on the host is at least
    ``prose_share``. The estimate is ``pages sharing the line / (pages on the host + 1)``.

    Each task processes ``run_pages`` consecutive pages; this setting does not affect the results.
    """

    partners: int = 2
    reach: int = 8
    copy_share: float = 0.9
    version_share: float = 0.5
    prose_share: float = 0.8
    run_pages: int = 512

    def __post_init__(self) -> None:
        if not 0 < self.partners <= self.reach or self.run_pages < 1:
            raise ValueError("partners must be from 1 to reach, and run_pages positive")


def extract_main_text(
    pages: DataFrame, differencing: PageDiffConfig = PageDiffConfig()
) -> DataFrame:
    """Return each row's ``page_id``, ``url``, main ``text``, ``n_chars`` and ``n_template_lines``.

    Character references are decoded, whitespace is collapsed, and lines are joined with a space.
    Pages are never truncated, and null or empty HTML produces empty text. If a page's URL is null
    or has no host, or it is the only page on its host, it has no neighbours and only boilerplate
    identified by markup is removed.

    Pages on a host with identical lines are deduplicated to their first path before diffing, so
    copies and duplicate rows do not remove each other's content. Ties on path are broken by
    content, and ties on distance go to the earlier page. Other columns are ignored, and empty
    input produces empty output.
    """
    parsed = materialize(_parsed(pages))
    template_lines = materialize_with_cleanup(
        pages.sparkSession, partial(_find_template_lines, parsed, differencing)
    )
    deleted_indices = F.coalesce("deleted", F.array())
    content_indices = F.array_except(
        F.transform("lines", lambda _, index: index), deleted_indices
    )
    text = F.array_join(
        F.transform(content_indices, lambda index: F.col("lines")[index]["text"]), " "
    )
    return (
        lookup_join(parsed, template_lines, ["host", "content"])
        .withColumn("text", text)
        .select(
            "page_id",
            "url",
            "text",
            F.length("text").cast("bigint").alias("n_chars"),
            F.size(deleted_indices).cast("bigint").alias("n_template_lines"),
        )
    )


def longest_common_subsequence(source: list[int], other: list[int]) -> list[int]:
    """Return the indices in ``source`` of a longest common subsequence with ``other``."""
    common_lines = set(source) & set(other)
    indices = [index for index, line in enumerate(source) if line in common_lines]
    if not indices:
        return []
    left, right = (
        np.array([line for line in sequence if line in common_lines])
        for sequence in (source, other)
    )
    return [indices[index] for index in _align_sequences(left, right, 0)]


def _align_sequences(left: np.ndarray, right: np.ndarray, offset: int) -> list[int]:
    """Return LCS indices, searching only between the common prefix and suffix, which always align."""
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    trimmed = (
        sequence[prefix_len : len(sequence) - suffix_len] for sequence in (left, right)
    )
    start = offset + prefix_len
    end = offset + len(left)
    return [
        *range(offset, start),
        *_hirschberg_align(*trimmed, start),
        *range(end - suffix_len, end),
    ]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    size = min(len(left), len(right))
    return int(np.append(left[:size] != right[:size], True).argmax())


def _hirschberg_align(left: np.ndarray, right: np.ndarray, offset: int) -> list[int]:
    """Return LCS indices using Hirschberg's (1975) linear-space divide-and-conquer algorithm."""
    if not len(left) or not len(right):
        return []
    if len(left) == 1:
        return [offset] if left[0] in right else []
    middle = len(left) // 2
    forward_lengths = _compute_lcs_lengths(left[:middle], right)
    backward_lengths = _compute_lcs_lengths(left[middle:][::-1], right[::-1])
    split = np.argmax(forward_lengths + backward_lengths[::-1])
    return [
        *_align_sequences(left[:middle], right[:split], offset),
        *_align_sequences(left[middle:], right[split:], offset + middle),
    ]


def _compute_lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length of ``left`` and each prefix of ``right``."""
    lengths = np.zeros(len(right) + 1, np.int32)
    for line in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right == line))
        )
    return lengths


def _parsed(pages: DataFrame) -> DataFrame:
    def parse_batch(documents: pa.Array) -> list[list[Line]]:
        return [extract_page_lines(html) for html in documents.to_pylist()]

    parse_udf = make_arrow_udf(
        "array<struct<text: string, is_prose: boolean>>", lambda: parse_batch
    )
    hashes = F.transform("lines", lambda line: F.xxhash64(line.text))
    lengths = F.transform("lines", lambda line: F.length(line.text))
    return pages.select(
        "page_id",
        "url",
        F.nullif(F.lower(F.regexp_extract("url", _URL_PATTERN, 1)), F.lit("")).alias(
            "host"
        ),
        F.regexp_extract("url", _URL_PATTERN, 2).alias("path"),
        parse_udf(clean_text("html")).alias("lines"),
    ).withColumns(
        {"hashes": hashes, "lengths": lengths, "content": F.xxhash64("lines")}
    )


def _find_template_lines(parsed: DataFrame, differencing: PageDiffConfig) -> DataFrame:
    """Return the ``deleted`` line indices for each (``host``, ``content``) with template lines."""
    distinct_pages = (
        parsed.where(F.col("host").isNotNull() & (F.size("hashes") > 0))
        .groupBy("host", "content")
        .agg(
            F.min("path").alias("path"),
            F.first("hashes").alias("hashes"),
            F.first("lengths").alias("lengths"),
            F.first("lines.is_prose").alias("is_prose"),
        )
    )
    ranked_pages = numbered(distinct_pages, ["host"], ["path", "content"], "place")
    shared_lines = materialize(_find_shared_lines(ranked_pages, differencing))

    host_page_counts = ranked_pages.groupBy("host").agg(
        F.count("*").alias("host_pages")
    )
    line_page_counts = shared_lines.groupBy("host", "hash").agg(
        F.count_distinct("content").alias("pages")
    )
    site_wide_lines = lookup_join(line_page_counts, host_page_counts, ["host"]).where(
        F.col("pages") / (F.col("host_pages") + 1) >= differencing.prose_share
    )
    return (
        lookup_join(shared_lines, site_wide_lines, ["host", "hash"])
        .where(~F.col("is_prose") | F.col("pages").isNotNull())
        .groupBy("host", "content")
        .agg(F.collect_list("line").alias("deleted"))
    )


def _find_shared_lines(
    ranked_pages: DataFrame, differencing: PageDiffConfig
) -> DataFrame:
    """Find the lines that each page shares with its neighbours.

    To bound group size, each host is split into runs that also include ``reach`` pages of overlap
    on either side.
    """
    first_run, last_run = (
        F.floor((F.col("place") + offset) / differencing.run_pages)
        for offset in (-differencing.reach, differencing.reach)
    )
    return map_groups(
        ranked_pages.withColumn(
            "run", F.explode(F.sequence(first_run, last_run))
        ).groupBy("host", "run"),
        partial(_diff_page_group, differencing=differencing),
        "host string, content bigint, line int, hash bigint, is_prose boolean",
    )


def _diff_page_group(run: pa.Table, differencing: PageDiffConfig) -> Columns:
    pages = run.sort_by("place").to_pylist()
    radius = differencing.reach
    result = {name: [] for name in ("host", "content", "line", "hash", "is_prose")}
    for index, page in enumerate(pages):
        if page["place"] // differencing.run_pages != page["run"]:
            continue
        candidates = (
            pages[max(index - radius, 0) : index]
            + pages[index + 1 : index + 1 + radius]
        )
        by_distance = sorted(candidates, key=partial(_page_distance, page))
        non_duplicates = (
            other
            for other in by_distance
            if not _is_near_duplicate(page, other, differencing)
        )
        neighbours = islice(non_duplicates, differencing.partners)
        alignments = [
            set(longest_common_subsequence(page["hashes"], other["hashes"]))
            for other in neighbours
        ]
        shared_indices = sorted(set.intersection(*alignments)) if alignments else []
        result["host"] += [page["host"]] * len(shared_indices)
        result["content"] += [page["content"]] * len(shared_indices)
        result["line"] += shared_indices
        result["hash"] += [page["hashes"][line_index] for line_index in shared_indices]
        result["is_prose"] += [
            page["is_prose"][line_index] for line_index in shared_indices
        ]
    return result


def _page_distance(page: dict, other: dict) -> tuple[int, int]:
    """Return a sort key: longest common path prefix first, then smallest gap in path order."""
    return -len(commonprefix([page["path"], other["path"]])), abs(
        page["place"] - other["place"]
    )


def _is_near_duplicate(page: dict, other: dict, differencing: PageDiffConfig) -> bool:
    lengths = page["lengths"]
    other_hashes = set(other["hashes"])
    shared_lengths = list(
        compress(lengths, (line_hash in other_hashes for line_hash in page["hashes"]))
    )
    if max(shared_lengths, default=0) < max(lengths):
        return False
    first_path, second_path = sorted(
        row["path"].partition("?")[0].rstrip("/") for row in (page, other)
    )
    is_version = (
        second_path == first_path
        or bool(first_path)
        and second_path.startswith(f"{first_path}/")
    )
    threshold = differencing.version_share if is_version else differencing.copy_share
    return sum(shared_lengths) >= threshold * sum(lengths)
