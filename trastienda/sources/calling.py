"""How a task makes its share of the calls to a remote service.

This module travels to the executors with the tasks that run it, so they do not need the package.
"""

from __future__ import annotations

import json
import math
import sys
import time
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from email.utils import parsedate_to_datetime
from itertools import islice
from queue import PriorityQueue
from threading import Lock
from typing import Any, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext, cloudpickle

from trastienda.functions.http import THROTTLED

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class HttpResponse(NamedTuple):
    """What a call brought. ``retry_after`` is the header of that name: seconds, or an HTTP date."""

    status: int | None
    body: str | None
    error_text: str | None = None
    retry_after: str | float | None = None


Transport = Callable[[str], HttpResponse | tuple]
"""Takes a URL and returns an :class:`Answer`, or a plain tuple that starts as one does.

It raises an exception if there is no answer, and ``SystemExit`` to stop the whole run, say because
its credentials have run out.
"""

Record = dict[str, Any]

_MAX_CALLS_IN_MEMORY = 1000
_RECORDS_PER_BATCH = 200


class Clock:
    """The system's time in UTC. Every task works on its own copy of a replacement."""

    def now(self) -> datetime:
        return datetime.now(UTC).replace(tzinfo=None)

    def sleep(self, duration: timedelta) -> None:
        time.sleep(duration.total_seconds())

    def wait_until(self, moment: datetime) -> None:
        while (now := self.now()) < moment:
            self.sleep(moment - now)


@dataclass(frozen=True)
class Quota:
    """A service takes at most ``calls`` in any ``period``, and answers 429 when it has too many.

    Such a call is made up to ``attempts`` times in all. The wait before the second attempt is
    ``first_wait``, and it doubles each time. An answer that asks for a longer wait gets it, up to
    one ``period``.
    """

    calls: int = 10_000
    period: timedelta = timedelta(minutes=10)
    attempts: int = 5
    first_wait: timedelta = timedelta(seconds=1)

    def __post_init__(self) -> None:
        if min(self.calls, self.attempts) < 1 or self.period <= timedelta(0):
            raise ValueError("a quota's calls, period and attempts must be positive")

    def wait_before(self, attempt_no: int) -> timedelta:
        return (
            self.first_wait * 2 ** (attempt_no - 2) if attempt_no > 1 else timedelta(0)
        )

    def retry_at(
        self, retry_after: str | float | None, now: datetime
    ) -> datetime | None:
        """The end of the wait that an answer asks for. A header that cannot be read asks none."""
        seconds = (
            0 if retry_after is None else _parse_retry_after(str(retry_after), now)
        )
        if not seconds > 0:
            return None
        return now + timedelta(seconds=min(seconds, self.period.total_seconds()))


@dataclass(frozen=True)
class Breaker:
    """When a run stops by itself, sooner than spend its keys in vain. By default, never.

    An outage stops it once ``max_faults`` calls in a row have been faults. They are counted over
    all tasks, in parts that brought nothing else, and are stored like any fault. One of the
    ``refusals``, such as 401, stops it too. That answer says nothing about its key and would serve
    all later runs, so it is not stored, and a restart asks again.
    """

    max_faults: int | None = None
    refusals: Collection[int] = ()

    def __post_init__(self) -> None:
        if self.max_faults is not None and self.max_faults < 1:
            raise ValueError("max_faults must be at least 1")

    def is_outage(self, n_faults: int) -> bool:
        return self.max_faults is not None and n_faults >= self.max_faults

    def guarding(self, transport: Transport) -> Transport:
        """The transport, made to stop the run at a refusal."""

        def guarded(url: str) -> HttpResponse:
            answer = HttpResponse(*transport(url))
            if answer.status in self.refusals:
                raise SystemExit(
                    f"the service refuses to answer (HTTP {answer.status})"
                )
            return answer

        return guarded


@dataclass(frozen=True)
class Paging:
    """How a page leads to the next.

    Unless it is the last, a page's body has a cursor in the field ``cursor_field``. ``next_url``
    may use the list's first ``url``, the ``cursor``, or the cursor URL-``encoded``.
    """

    cursor_field: str = "next"
    next_url: str = "{url}?cursor={encoded}"

    def url_of(self, first_url: str, cursor: str) -> str:
        """The first page has the empty cursor."""
        if not cursor:
            return first_url
        return self.next_url.format(
            url=first_url, cursor=cursor, encoded=quote(cursor, safe="")
        )

    def read(self, answer: Record) -> tuple[bool, str | None]:
        """Whether the answer is a page at all, and its cursor if it is not the last."""
        if not 200 <= (answer["http_status"] or 0) <= 299:
            return False, None
        try:
            page = json.loads(answer["body"] or "")
        except (ValueError, RecursionError):
            return False, None
        if not isinstance(page, dict):
            return False, None
        cursor = page.get(self.cursor_field)
        if cursor is None or cursor == "":
            return True, None
        return (True, str(cursor)) if type(cursor) in (str, int) else (False, None)


class Lane:
    """One task's way to a service, which all its threads share.

    A quota of ``n`` calls is ``n`` *slots*, each of which rests for one period after a call has
    ended. Every slot belongs to one lane, so the quota holds over all tasks though they never
    talk to each other. The whole lane waits after a throttled call, and when an answer asks it to.
    """

    def __init__(
        self,
        transport: Transport,
        clock: Clock,
        quota: Quota | None,
        free_at: Iterable[datetime],
    ) -> None:
        self.stops: list[Record] = []
        self._transport = transport
        self._clock = clock
        self._quota = quota
        self._slots: PriorityQueue[datetime] = PriorityQueue()
        self._turn, self._noting = Lock(), Lock()
        self._retry_at = datetime.min
        for moment in free_at:
            self._slots.put(moment)

    def call(self, url: str, first_attempt: int = 1) -> list[Record]:
        """The answer to each attempt. Once the lane is stopped, it makes no more."""
        answers = []
        for attempt_no in range(
            first_attempt, (self._quota.attempts if self._quota else 1) + 1
        ):
            if not self._take_slot(attempt_no):
                break
            try:
                answers.append({**self._ask(url), "attempt_no": attempt_no})
            except (SystemExit, KeyboardInterrupt) as signal:
                self.stop(str(signal) or type(signal).__name__)
                break
            finally:
                self._rest_slot()
            if answers[-1]["http_status"] != THROTTLED:
                break
        return answers

    def stop(self, reason: str) -> None:
        """Make no more calls. The one that led to this may have reached the service just now."""
        self.stops.append({"stop_reason": reason, "fetched_at": self._clock.now()})

    def _take_slot(self, attempt_no: int) -> bool:
        """Wait until a call may be made. Tells whether the lane is still going by then."""
        if self._quota:
            backed_off = self._clock.now() + self._quota.wait_before(attempt_no)
            with self._turn:
                if not self.stops:
                    self._clock.wait_until(max(backed_off, self._slots.get()))
                    # Calls that are still in flight may lengthen this wait.
                    while self._clock.now() < self._retry_at:
                        self._clock.wait_until(self._retry_at)
        return not self.stops

    def _rest_slot(self) -> None:
        if self._quota:
            self._slots.put(self._clock.now() + self._quota.period)

    def _ask(self, url: str) -> Record:
        started = self._clock.now()
        try:
            answer = HttpResponse(*self._transport(url))
        except Exception as failure:
            answer = HttpResponse(None, None, str(failure) or type(failure).__name__)
        ended = self._clock.now()
        if retry_at := self._quota and self._quota.retry_at(answer.retry_after, ended):
            with self._noting:
                self._retry_at = max(self._retry_at, retry_at)
        return {
            "url": url,
            "http_status": answer.status,
            "body": answer.body,
            "error_text": answer.error_text,
            "elapsed_ms": max(
                math.ceil((ended - started) / timedelta(milliseconds=1)), 0
            ),
            "fetched_at": started,
            "retry_at": retry_at,
        }


Work = Callable[[Lane, Iterator[Record]], Iterator[Record]]
"""Turns a task's requests into one record per call."""


def call_each(lane: Lane, requests: Iterator[Record], threads: int) -> Iterator[Record]:
    """Call each request's ``url``, counting from its ``attempt_no`` and its ``response_id``."""
    with ThreadPoolExecutor(threads) as pool:
        for portion in _chunk_records(requests, _MAX_CALLS_IN_MEMORY):
            answers = pool.map(
                lambda one: lane.call(one["url"], one["attempt_no"]), portion
            )
            for request, attempts in zip(portion, answers, strict=True):
                for response_id, answer in enumerate(attempts, request["response_id"]):
                    yield {**request, **answer, "response_id": response_id}


def follow_pages(
    lane: Lane, requests: Iterator[Record], paging: Paging
) -> Iterator[Record]:
    """Follow each request's list from its ``page_no`` and ``cursor``, for ``n_pages`` at most."""
    for request in requests:
        response_id = request["response_id"]
        cursor = request["cursor"]
        seen = set()
        for page_no in range(
            request["page_no"], request["page_no"] + request["n_pages"]
        ):
            page = {**request, "page_no": page_no, "cursor": cursor}
            seen.add(cursor)
            answers = lane.call(paging.url_of(request["url"], cursor))
            cursor = None
            for answer in answers:
                is_good, cursor = paging.read(answer)
                link = {
                    "response_id": response_id,
                    "next_cursor": cursor,
                    "is_good": is_good,
                }
                yield {**page, **answer, **link}
                response_id += 1
            if cursor in seen:
                lane.stop(f"the pages of {request['list_name']} lead in a circle")
            if cursor is None:
                break


def make_task_function(
    work: Work,
    transport: Transport,
    clock: Clock,
    quota: Quota | None,
    slots_by_lane: Sequence[Sequence[datetime]],
    schema: pa.Schema,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """What each task runs. A lane that was stopped ends with records of its ``stop_reason``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        free_at = slots_by_lane[task.partitionId()]
        if quota and task.attemptNumber():
            # The lost attempt may have used any of these slots a moment ago.
            free_at = [clock.now() + quota.period] * len(free_at)
        lane = Lane(transport, clock, quota, free_at)
        requests = (request for batch in batches for request in batch.to_pylist())
        for records in _chunk_records(work(lane, requests), _RECORDS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(records, schema)
        if lane.stops:
            yield pa.RecordBatch.from_pylist(lane.stops, schema)

    return run


def _parse_retry_after(retry_after: str, now: datetime) -> float:
    with suppress(ValueError):
        return float(retry_after)
    with suppress(ValueError, OverflowError):
        # An HTTP date is always in UTC.
        return (
            parsedate_to_datetime(retry_after).replace(tzinfo=None) - now
        ).total_seconds()
    return 0


def _chunk_records(records: Iterator[Record], size: int) -> Iterator[list[Record]]:
    while portion := list(islice(records, size)):
        yield portion
