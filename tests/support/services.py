"""Fake remote services and a fake clock, pickled by value so that Spark tasks can use them."""

from __future__ import annotations

import json
import sys
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

from pyspark import cloudpickle

from trastienda.sources.calling import Clock, Transport

cloudpickle.register_pickle_by_value(sys.modules[__name__])

START = datetime(2025, 6, 1)
# This response fits no table schema, so the task that receives it fails and loses all it fetched.
CRASH_RESPONSE = ("not a status", None)


class FakeClock(Clock):
    """A clock that advances only when ``sleep`` is called."""

    def __init__(self, start: datetime = START) -> None:
        self._now = start

    def now(self) -> datetime:
        return self._now

    def sleep(self, duration: timedelta) -> None:
        self._now += duration


class CallRecorder:
    """Records every call the service receives, whether or not the response is persisted."""

    def __init__(self, log_dir: Path) -> None:
        self._file = log_dir / "calls.log"
        self.forget()

    def watching(self, transport: Transport, clock: Clock = Clock()) -> Transport:
        def recording_transport(url: str) -> tuple:
            with self._file.open("a") as log:
                log.write(f"{clock.now().isoformat()} {url}\n")
            return transport(url)

        return recording_transport

    def forget(self) -> None:
        self._file.write_text("")

    def urls(self) -> list[str]:
        return sorted(url for _, url in self._calls())

    def repeated(self) -> set[str]:
        return {url for url, count in Counter(self.urls()).items() if count > 1}

    def times(self, url: str | None = None) -> list[datetime]:
        return sorted(
            timestamp
            for timestamp, called_url in self._calls()
            if url in (None, called_url)
        )

    def _calls(self) -> list[tuple[datetime, str]]:
        lines = (line.split(" ", 1) for line in self._file.read_text().splitlines())
        return [(datetime.fromisoformat(timestamp), url) for timestamp, url in lines]


def max_calls_in_window(timestamps: Iterable[Any], period: Any) -> int:
    """Return the maximum number of timestamps in any half-open window of length ``period``."""
    sorted_times = sorted(timestamps)
    return max(
        bisect_left(sorted_times, start + period) - i
        for i, start in enumerate(sorted_times)
    )


def stop(url: str) -> tuple:
    raise SystemExit("the token has run out")


def one_user(url: str) -> tuple[int, str]:
    """Respond to any request with a single user whose only role is named after the URL."""
    return 200, json.dumps({"id": "u1", "value": [{"id": "u1", "displayName": url}]})


def make_stub_transport(
    responses: Mapping[str, tuple | Callable], otherwise: tuple = (404, None)
) -> Transport:
    """Build a transport that maps each URL to a canned response or a delegate transport."""

    def transport(url: str) -> tuple:
        response = responses.get(url, otherwise)
        return response(url) if callable(response) else response

    return transport


def make_paginated_responses(
    url: str, pages: Sequence[list], mark: str = "c"
) -> dict[str, tuple]:
    """Build cursor-paginated responses for the given pages of entries, keyed by URL."""
    cursors = [f"{mark}{page_no}" for page_no in range(2, len(pages) + 1)]
    urls = [url, *(f"{url}?cursor={cursor}" for cursor in cursors)]
    return {
        page_url: (200, json.dumps({"value": entries, "next": cursor}))
        for page_url, entries, cursor in zip(urls, pages, [*cursors, None], strict=True)
    }
