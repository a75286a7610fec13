"""Recovery drill: interrupt a job after a given number of table writes, to prove that a restart
on the same checkpoint finishes the work without losing or repeating rows."""

from __future__ import annotations

import threading

from .feed_job import Sink, parquet_sink


class Interrupted(RuntimeError):
    pass


class InterruptAfter:
    """A sink that performs `writes` table writes and then fails every later one until disarmed."""

    def __init__(self, writes: int, inner: Sink = parquet_sink):
        self.remaining = writes
        self.inner = inner
        self.armed = True
        self._lock = threading.Lock()

    def __call__(self, df, root, table, batch):
        with self._lock:
            stop = self.armed and self.remaining <= 0
            self.remaining -= 1
        if stop:
            raise Interrupted(f"interrupted before writing {table} of batch {batch}")
        self.inner(df, root, table, batch)

    def disarm(self):
        self.armed = False
