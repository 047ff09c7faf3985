"""Continuous lake updates using long-running streaming queries."""

from __future__ import annotations

import threading
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import timedelta
from functools import partial

from pyspark.sql.streaming import StreamingQuery

from tellerlake.plans.feeds import FEEDS, Feed
from tellerlake.plans.medallion.lake import Lake
from tellerlake.session import run_in_parallel
from tellerlake.sources.location import Location


class ContinuousLoad:
    """Runs a bronze and a silver stream per feed, and refreshes gold whenever silver has changed.

    Entering a `with` block loads any pending files, then starts the streams, which run until the block exits.
    `every` is their trigger interval. Gold polls at the same interval unless `gold_every` overrides it.
    """

    def __init__(
        self,
        lake: Lake,
        base_path: str,
        every: timedelta,
        gold_every: timedelta | None = None,
    ):
        self._lake = lake
        self._landing = Location(lake.spark, base_path)
        self._every = every
        self._gold_every = gold_every or every
        self._queries: list[StreamingQuery] = []
        self._stopping = threading.Event()
        self._gold_writer = threading.Lock()
        self._background = ThreadPoolExecutor(max_workers=1)
        self._watch: Future | None = None

    def __enter__(self) -> ContinuousLoad:
        self._lake.load(self._landing.uri)
        try:
            run_in_parallel(
                self._lake.spark, (partial(self._start_streams, feed) for feed in FEEDS)
            )
        except BaseException:
            self._stop()
            raise
        self._watch = self._background.submit(self._keep_gold_fresh)
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        self._stop()
        if exc_value is None:
            self._watch.result()

    def wait(self) -> None:
        """Block until a stream or a refresh fails, and raise its error."""
        self._watch.result()

    def catch_up(self) -> None:
        """Block until every file that has landed so far is reflected in gold."""
        for query in self._queries:
            query.processAllAvailable()
        self._refresh_gold()

    def _start_streams(self, feed: Feed) -> None:
        bronze = self._lake.bronze[feed]
        self._queries.append(
            bronze.follow(bronze.watch(self._landing / feed.name), self._every)
        )
        self._queries.append(
            self._lake.silver[feed].follow(bronze.table.backlog(), self._every)
        )

    def _keep_gold_fresh(self) -> None:
        while not self._stopping.wait(self._gold_every.total_seconds()):
            for query in self._queries:
                if error := query.exception():
                    raise error
            self._refresh_gold()

    def _refresh_gold(self) -> None:
        with self._gold_writer:
            self._lake.refresh_gold()

    def _stop(self) -> None:
        self._stopping.set()
        self._background.shutdown()
        for query in self._queries:
            query.stop()
