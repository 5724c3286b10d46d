"""Rate-limit remote calls and commit their responses incrementally, in parts.

Each part is one Spark job. Between parts, the quota's slots are redistributed across tasks based
on the usage recorded in the call log, so the quota is also enforced across restarts.
"""

from __future__ import annotations

import json
import math
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trastienda.filesystem import Folder
from trastienda.functions.http import is_fault
from trastienda.sources.calling import (
    Breaker,
    Clock,
    Quota,
    Transport,
    Work,
    make_task_function,
)

# With fewer slots, one lane's retries would keep the others waiting for a whole period.
_MIN_SLOTS_PER_LANE = 25
_FIRST_PART_CALLS = 1000
_UNLOGGED_CALLS_FILE = "_unlogged_calls.json"


class FetchStopped(RuntimeError):
    """A fetch stopped early. Responses received so far are stored, and a restart resumes there."""


@dataclass(frozen=True)
class CommitPolicy:
    """Controls the number of calls per part, which bounds the work lost in a crash.

    A part targets a duration of ``interval`` and holds at most ``max_share`` of a fetch's calls,
    with its size then clamped between ``min_calls`` and ``max_calls``. A fetch first compacts its
    table if there are more than ``max_parts`` batches to read.
    """

    interval: timedelta = timedelta(minutes=1)
    max_share: float = 0.2
    min_calls: int = 20
    max_calls: int = 1_000_000
    max_parts: int = 64

    def __post_init__(self) -> None:
        if not 1 <= self.min_calls <= self.max_calls:
            raise ValueError("min_calls must be from 1 to max_calls")


@dataclass(frozen=True)
class Pacing:
    """Pacing settings for all of a job's calls. With no ``quota``, calls never wait or retry."""

    quota: Quota | None = None
    clock: Clock = Clock()
    commits: CommitPolicy = CommitPolicy()
    breaker: Breaker = Breaker()

    @property
    def attempts(self) -> int:
        """The maximum number of attempts per key."""
        return self.quota.attempts if self.quota else 1


class PartSizer:
    """Sizes each part from the previous part's throughput, at most doubling the size each time."""

    def __init__(
        self, commits: CommitPolicy, timer: Callable[[], float] = time.monotonic
    ) -> None:
        self._commits, self._timer = commits, timer
        self._size, self._started = 0, 0.0

    def next(self, n_calls: int) -> int:
        """Return the size of the part starting now, for a fetch of at least ``n_calls`` calls."""
        commits, now = self._commits, self._timer()
        growth_factor = commits.interval.total_seconds() / max(
            now - self._started, 1e-9
        )
        target_size = (
            int(self._size * min(growth_factor, 2)) if self._size else _FIRST_PART_CALLS
        )
        capped_size = min(
            target_size, math.ceil(n_calls * commits.max_share), commits.max_calls
        )
        self._size, self._started = max(capped_size, commits.min_calls), now
        return self._size


class QuotaTracker:
    """Tracks when each quota slot is available, keeping one timestamp per slot rather than per call.

    No slot is available during a Retry-After delay requested by a recent response.

    A crash loses the call log of the in-progress part, so each part first writes a reservation to
    ``folder`` with its maximum call count. An unsettled reservation counts as that many calls made
    at the current time.
    """

    def __init__(self, folder: Folder, quota: Quota, clock: Clock) -> None:
        self._folder = folder
        self._quota = quota
        self._clock = clock
        self._ends: list[datetime] = []
        self._retry_at = datetime.min

    def count(self, calls_df: DataFrame) -> None:
        """Count logged calls against the quota and wait until the latest call's end time."""
        end_time = F.col("fetched_at") + F.col("elapsed_ms") * F.lit(
            timedelta(milliseconds=1)
        )
        attempts_df = calls_df.where(F.isnotnull("attempt_no")).select(
            end_time.alias("end"), "retry_at"
        )
        latest_calls = (
            attempts_df.orderBy(F.desc("end")).limit(self._quota.calls).collect()
        )
        self._ends = sorted([*self._ends, *(call.end for call in latest_calls)])[
            -self._quota.calls :
        ]
        self._retry_at = max(
            [self._retry_at, *(call.retry_at for call in latest_calls if call.retry_at)]
        )
        if self._ends:
            self._clock.wait_until(self._ends[-1])

    def reserve(self, n_calls: int) -> list[datetime]:
        """Reserve slots for ``n_calls`` and return when each becomes available, earliest first."""
        quota, unlogged = self._quota, self._unlogged()
        n_slots = min(n_calls, quota.calls)
        self._note([*unlogged, (None, n_slots)])
        assumed_end_times = [
            timestamp for timestamp, count in unlogged for _ in range(count)
        ]
        end_times = sorted([*self._ends, *assumed_end_times])[-quota.calls :]
        unused_slots = [datetime.min] * min(quota.calls - len(end_times), n_slots)
        slot_times = [
            *unused_slots,
            *(end_time + quota.period for end_time in end_times),
        ][:n_slots]
        return [max(available_at, self._retry_at) for available_at in slot_times]

    def settle(self, calls_df: DataFrame, stop_times: Sequence[datetime]) -> None:
        """Replace the reservation with the logged calls and any calls interrupted by a stop."""
        self.count(calls_df)
        *earlier_entries, _ = self._unlogged()
        self._note([*earlier_entries, *((timestamp, 1) for timestamp in stop_times)])

    def _unlogged(self) -> list[tuple[datetime, int]]:
        """Return ``(timestamp, count)`` pairs for possible unlogged calls in the last period."""
        now = self._clock.now()
        if not (self._folder / _UNLOGGED_CALLS_FILE).exists():
            return []
        try:
            entries = json.loads(self._folder.read_text(_UNLOGGED_CALLS_FILE))
        except json.JSONDecodeError:
            return [(now, self._quota.calls)]
        parsed = [
            (datetime.fromisoformat(iso_ts) if iso_ts else now, count)
            for iso_ts, count in entries
        ]
        return [
            (timestamp, count)
            for timestamp, count in parsed
            if timestamp > now - self._quota.period
        ]

    def _note(self, unlogged: list[tuple[datetime | None, int]]) -> None:
        entries = [
            (timestamp and timestamp.isoformat(), count)
            for timestamp, count in unlogged
        ]
        self._folder.write_text(_UNLOGGED_CALLS_FILE, json.dumps(entries))


@dataclass(frozen=True)
class FetchPart:
    """A batch of calls whose responses are committed together.

    Each row of ``requests`` has a ``response_id`` and a ``lane`` less than ``n_lanes``. In each
    lane, ``work`` requests at most ``keys_per_lane`` URLs and yields records matching ``schema``.
    """

    requests: DataFrame
    n_lanes: int
    keys_per_lane: int
    max_in_flight: int
    transport: Transport
    work: Work
    schema: StructType


class Dispatcher:
    """Runs parts under one :class:`Pacing`. ``read_calls`` returns calls since a timestamp."""

    def __init__(
        self,
        folder: Folder,
        pacing: Pacing,
        read_calls: Callable[[datetime], DataFrame],
    ) -> None:
        speculation_enabled = (
            folder.spark.conf.get("spark.speculation", "false").lower() == "true"
        )
        if pacing.quota and speculation_enabled:
            raise ValueError(
                "a quota cannot hold while spark.speculation runs tasks twice"
            )
        self.spark, self.pacing = folder.spark, pacing
        self._folder, self._logged = folder, read_calls
        self._faults_in_a_row = 0

    def lane_count(self, max_in_flight: int) -> int:
        """Return the number of parallel tasks to distribute the calls across."""
        quota = self.pacing.quota
        n_cores = self.spark.sparkContext.defaultParallelism
        max_lanes_by_quota = (
            max(quota.calls // _MIN_SLOTS_PER_LANE, 1) if quota else n_cores
        )
        return min(max_in_flight, n_cores, max_lanes_by_quota)

    def run_part(
        self, part: FetchPart, write_responses: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Make the calls and write the responses, then raise if there was a stop or an outage."""
        pacing, n_lanes = self.pacing, part.n_lanes
        max_calls = n_lanes * part.keys_per_lane * pacing.attempts
        slots = self._ledger.reserve(max_calls) if pacing.quota else []
        schema = StructType([*part.schema]).add("stop_reason", "string")
        task_fn = make_task_function(
            part.work,
            pacing.breaker.guarding(part.transport),
            pacing.clock,
            pacing.quota,
            [slots[lane::n_lanes] for lane in range(n_lanes)],
            to_arrow_schema(schema),
        )
        stop_metrics = Observation()
        call_metrics = Observation()
        n_faults = F.count_if(is_fault(F.col("http_status"))).alias("n_faults")
        stopped_at = F.col("fetched_at").cast("string")
        stop_event = F.when(
            F.isnotnull("stop_reason"), F.array(stopped_at, "stop_reason")
        )
        stored_df = write_responses(
            part.requests.repartitionById(n_lanes, F.col("lane").cast("int"))
            .sortWithinPartitions("response_id")
            .mapInArrow(task_fn, schema)
            .observe(stop_metrics, F.to_json(F.collect_list(stop_event)).alias("stops"))
            .where(F.isnull("stop_reason"))
            .drop("stop_reason")
            .observe(call_metrics, F.count("*").alias("n_calls"), n_faults)
        )
        stops = json.loads(stop_metrics.get["stops"])
        if pacing.quota:
            self._ledger.settle(
                stored_df, [datetime.fromisoformat(iso_ts) for iso_ts, _ in stops]
            )
        if stops:
            raise FetchStopped("; ".join(sorted({reason for _, reason in stops})))
        self._stop_at_outage(**call_metrics.get)

    def _stop_at_outage(self, n_calls: int, n_faults: int) -> None:
        consecutive_faults = (
            self._faults_in_a_row + n_faults if n_faults == n_calls else 0
        )
        is_outage = self.pacing.breaker.is_outage(consecutive_faults)
        self._faults_in_a_row = 0 if is_outage else consecutive_faults
        if is_outage:
            raise FetchStopped(f"the last {consecutive_faults} calls have all failed")

    @cached_property
    def _ledger(self) -> QuotaTracker:
        quota = self.pacing.quota
        clock = self.pacing.clock
        tracker = QuotaTracker(self._folder, quota, clock)
        tracker.count(self._logged(clock.now() - quota.period))
        return tracker
