"""Populate response tables by calling remote services from the executors.

The caller supplies the transport, which handles credentials and timeouts. Executors must be able
to unpickle it; they do not need this package installed.
"""

from __future__ import annotations

import logging
import math
import string
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trastienda.calls.responses import TIME_ORDER
from trastienda.filesystem import Folder
from trastienda.functions.http import THROTTLED, is_fault
from trastienda.functions.times import timestamp_ntz_literal
from trastienda.operators.ordering import numbered
from trastienda.operators.picking import latest_per_key
from trastienda.sinks.batch_logs import Batch, BatchLog
from trastienda.sources.calling import Paging, Transport, call_each
from trastienda.sources.pacing import Dispatcher, Pacing, FetchPart, PartSizer
from trastienda.workspace import (
    materialize,
    materialize_counting,
    read_parquet_paths,
    scratch_scope,
)

log = logging.getLogger(__name__)

# Cache states of a key's latest stored response.
MISSING = "missing"
EXPIRED = "expired"
FAULT = "fault"
FRESH = "fresh"

_CALL_SCHEMA = (
    "url string, http_status int, body string, error_text string, elapsed_ms int,"
    " fetched_at timestamp_ntz, attempt_no int, run_time timestamp_ntz, retry_at timestamp_ntz"
)
_RESPONSES_DIR = "responses"
# A batch is either a part (incremental calls) or a base (a compacted snapshot of earlier batches).
_PART, _BASE = "calls", "base"


def url_from_pattern(pattern: str) -> Column:
    """Build a URL from column placeholders: ``{name}`` as is, ``{name:encoded}`` URL-encoded."""
    parts = []
    for literal, column, format_spec, _ in string.Formatter().parse(pattern):
        parts.append(F.lit(literal))
        if format_spec not in (None, "", "encoded"):
            raise ValueError(f"unknown style {format_spec!r} in {pattern!r}")
        if column:
            parts.append(F.url_encode(column) if format_spec else F.col(column))
    return F.concat(*parts)


@dataclass(frozen=True)
class Service:
    """A remote service's URL pattern, transport and concurrency limit.

    ``paging`` is used only by jobs that fetch paginated responses.
    """

    url_pattern: str
    transport: Transport
    max_in_flight: int = 32
    paging: Paging = Paging()

    def __post_init__(self) -> None:
        if self.max_in_flight < 1:
            raise ValueError("max_in_flight must be at least 1")

    def urls(self, keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return each distinct key in ``keys_df`` with its ``url``."""
        return keys_df.groupBy(*key).agg(
            F.min(url_from_pattern(self.url_pattern)).alias("url")
        )


@dataclass(frozen=True)
class RefreshPolicy:
    """Determines which stored responses a run refetches. By default, none.

    ``retry_faults`` refetches service faults. ``max_age`` refetches those as well as any response
    older than ``max_age`` at ``run_time``, which is treated as UTC if it has no time zone.
    The run time identifies the run, so a restart never refetches the run's own responses.
    """

    run_time: datetime | None = None
    max_age: timedelta | None = None
    retry_faults: bool = False

    def __post_init__(self) -> None:
        if self.max_age is not None and (
            self.run_time is None or self.max_age < timedelta(0)
        ):
            raise ValueError("a max_age needs a run_time, and cannot be negative")

    def stamp(self) -> Column:
        """Return the run time in UTC, as recorded on the run's responses."""
        run_ts = self.run_time
        if run_ts is None:
            return F.lit(None).cast("timestamp_ntz")
        return timestamp_ntz_literal(
            run_ts.astimezone(UTC).replace(tzinfo=None) if run_ts.tzinfo else run_ts
        )

    def states(
        self, keys_df: DataFrame, responses_df: DataFrame, state_col: str
    ) -> DataFrame:
        """Return each distinct key with its cache state before this run in ``state_col``."""
        previous_df = _latest_response_per_key(
            responses_df.where(~self.is_own()), keys_df.columns
        )
        joined_df = keys_df.distinct().join(previous_df, keys_df.columns, "left")
        return joined_df.select(*keys_df.columns, self._state().alias(state_col))

    def is_due(self) -> Column:
        """Return whether a key, left-joined to its latest response, needs to be fetched."""
        include_faults = self.retry_faults or self.max_age is not None
        due_states = [MISSING, EXPIRED, FAULT] if include_faults else [MISSING]
        return self._state().isin(due_states) & ~self.is_own()

    def is_own(self) -> Column:
        """Return whether a response was fetched by the current run."""
        return F.isnotnull("run_time") & F.col("run_time").eqNullSafe(self.stamp())

    def _state(self) -> Column:
        state = F.when(F.isnull("response_id"), MISSING)
        if self.max_age is not None:
            state = state.when(
                F.col("fetched_at") < self.stamp() - F.lit(self.max_age), EXPIRED
            )
        return state.when(is_fault(F.col("http_status")), FAULT).otherwise(FRESH)


class ResponseStore:
    """A folder of response tables that share one :class:`Pacing` and therefore one quota."""

    def __init__(
        self, spark: SparkSession, path: str, pacing: Pacing = Pacing()
    ) -> None:
        self._folder = Folder(spark, path)
        self._dispatcher = Dispatcher(self._folder, pacing, self._calls_since)

    def table(
        self, name: str, key: Sequence[str], extra_columns: str = ""
    ) -> ResponseTable:
        """Return the named table. ``key`` lists string columns, and ``extra_columns`` is DDL."""
        return ResponseTable(self._folder / name, key, extra_columns, self._dispatcher)

    def _calls_since(self, since: datetime) -> DataFrame:
        """Read calls from all tables, skipping parts whose successor started before ``since``."""
        spark, recent_parts = self._folder.spark, []
        for name in self._folder.names():
            parts = _parts(BatchLog(spark, (self._folder / name).path))
            pairs = pairwise(parts)
            recent_parts += [
                part
                for part, next_part in pairs
                if next_part.name >= _batch_name(_PART, since)
            ]
            recent_parts += parts[-1:]
        return _read_batches(spark, recent_parts, _CALL_SCHEMA)


class ResponseTable:
    """One row per call, in the schema downstream jobs read. Use :meth:`ResponseStore.table`."""

    def __init__(
        self,
        folder: Folder,
        key: Sequence[str],
        extra_columns: str,
        dispatcher: Dispatcher,
    ) -> None:
        columns = [
            "response_id bigint",
            *(f"{name} string" for name in key),
            extra_columns,
            _CALL_SCHEMA,
        ]
        self.schema = StructType.fromDDL(", ".join(filter(None, columns)))
        self.dispatcher = dispatcher
        self._folder, self._key = folder, list(key)
        self._log = BatchLog(folder.spark, folder.path)

    def read(self) -> DataFrame:
        """Return the stored responses, excluding superseded ones dropped by :meth:`compact`."""
        return _read_batches(self._folder.spark, self._current_batches(), self.schema)

    def history(self) -> DataFrame:
        """Return the full call history, including ``url``, ``attempt_no`` and ``run_time``."""
        return _read_batches(self._folder.spark, _parts(self._log), self.schema)

    def append(self, responses_df: DataFrame) -> DataFrame:
        """Append responses, possibly recorded externally, as one part and return that part.

        Missing columns are filled with null. Response IDs must not collide with existing ones.
        """
        return self._add(_PART, responses_df)

    def compact(self, refresh: RefreshPolicy = RefreshPolicy()) -> None:
        """Write the latest response per key as a base snapshot, so reads skip earlier batches.

        Earlier batches remain as history, which the table's owner may delete. For a run in
        progress, the latest responses from before that run are also retained.
        """
        flagged_df = self.read().withColumn("is_own", refresh.is_own())
        self._add(_BASE, latest_per_key(flagged_df, [*self._key, "is_own"], TIME_ORDER))

    def next_id(self) -> int:
        """Return a ``response_id`` greater than any stored one."""
        if not self._log.batches():
            return 1
        return (self.read().agg(F.max("response_id")).first()[0] or 0) + 1

    def fetch_missing(
        self,
        keys_df: DataFrame,
        service: Service,
        refresh: RefreshPolicy = RefreshPolicy(),
    ) -> int:
        """Fetch each distinct key without a usable stored response and return the key count.

        A failed call is stored as a row with ``error_text``. Keys are fetched in URL order, and
        responses are committed one part at a time. A key that was still throttled when a run
        stopped resumes from its next attempt.
        """
        if len(self._current_batches()) > self.dispatcher.pacing.commits.max_parts:
            self.compact(refresh)
        with scratch_scope(self._folder.spark):
            pending_df, n_keys = materialize_counting(
                self._due(keys_df, service, refresh)
            )
            if n_keys:
                queue_df = materialize(
                    numbered(pending_df, [], ["url", *self._key], "call_no")
                )
                self._call_in_parts(
                    queue_df.withColumn("run_time", refresh.stamp()), n_keys, service
                )
        return n_keys

    def _current_batches(self) -> list[Batch]:
        batches = self._log.batches()
        base_indices = [
            i for i, batch in enumerate(batches) if batch.name.startswith(_BASE)
        ]
        return batches[max(base_indices, default=0) :]

    def _add(self, kind: str, responses_df: DataFrame) -> DataFrame:
        batch_df = responses_df.to(self.schema)
        now = self.dispatcher.pacing.clock.now()
        name = f"{_batch_name(kind, now)}-{uuid.uuid4().hex}"
        self._log.add(
            name, lambda folder: batch_df.write.parquet(f"{folder}/{_RESPONSES_DIR}")
        )
        return _read_batches(self._folder.spark, self._log.batches()[-1:], self.schema)

    def _due(
        self, keys_df: DataFrame, service: Service, refresh: RefreshPolicy
    ) -> DataFrame:
        """Return the keys to fetch, each with its ``url`` and starting ``attempt_no``."""
        attempt_no = F.col("attempt_no")
        max_attempts = self.dispatcher.pacing.attempts
        is_retryable = (F.col("http_status") == THROTTLED) & (attempt_no < max_attempts)
        next_attempt = F.when(refresh.is_due(), 1).when(is_retryable, attempt_no + 1)
        return (
            service.urls(keys_df, self._key)
            .join(_latest_response_per_key(self.read(), self._key), self._key, "left")
            .select(*self._key, "url", next_attempt.alias("attempt_no"))
            .where(attempt_no.isNotNull())
        )

    def _call_in_parts(
        self, queue_df: DataFrame, n_keys: int, service: Service
    ) -> None:
        pacing = self.dispatcher.pacing
        call_no = F.col("call_no")
        queue_df = queue_df.withColumn(
            "response_id", (call_no - 1) * pacing.attempts + self.next_id()
        )
        sizer, n_done = PartSizer(pacing.commits), 0
        while n_done < n_keys:
            part_size = min(sizer.next(n_keys), n_keys - n_done)
            n_lanes = min(self.dispatcher.lane_count(service.max_in_flight), part_size)
            keys_per_lane = math.ceil(part_size / n_lanes)
            requests_df = queue_df.where(
                call_no.between(n_done + 1, n_done + part_size)
            )
            part = FetchPart(
                requests_df.withColumn(
                    "lane", F.floor((call_no - n_done - 1) / keys_per_lane)
                ),
                n_lanes,
                keys_per_lane,
                service.max_in_flight,
                service.transport,
                partial(call_each, threads=service.max_in_flight // n_lanes),
                self.schema,
            )
            self.dispatcher.run_part(part, self.append)
            n_done += part_size
            log.info(
                "%s: %d of %d keys are answered", self._folder.path, n_done, n_keys
            )


def _latest_response_per_key(responses_df: DataFrame, key: Sequence[str]) -> DataFrame:
    projected_df = responses_df.select(
        *key, *TIME_ORDER, "http_status", "attempt_no", "run_time"
    )
    return latest_per_key(projected_df, key, TIME_ORDER)


def _batch_name(kind: str, started_at: datetime) -> str:
    return f"{kind}-{started_at:%Y%m%dT%H%M%S}"


def _parts(batch_log: BatchLog) -> list[Batch]:
    return [batch for batch in batch_log.batches() if batch.name.startswith(_PART)]


def _read_batches(
    spark: SparkSession, batches: Sequence[Batch], schema: StructType | str
) -> DataFrame:
    return read_parquet_paths(
        spark, [f"{batch.path}/{_RESPONSES_DIR}" for batch in batches], schema
    )
