"""Rate limiting that keeps a job within a service's requests-per-minute quota without coordination between tasks.

The quota is divided evenly among a fixed number of tasks, and each task enforces its share with a token bucket.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from typing import NamedTuple, Protocol

from pyspark.sql import SparkSession

SECONDS_PER_MINUTE = 60


class Clock(Protocol):
    """The subset of the ``time`` module used for rate limiting."""

    def monotonic(self) -> float: ...

    def sleep(self, seconds: float, /) -> None: ...


class QuotaShares(NamedTuple):
    tasks: int
    per_minute: int


def divide_quota(
    spark: SparkSession, requests_per_minute: int, tasks: int | None = None
) -> QuotaShares:
    """Split the quota evenly across ``tasks`` (default: one per core), using fewer tasks if the quota is too small.

    If speculative execution is enabled, half of the quota is reserved for speculative task attempts.
    """
    sc = spark.sparkContext
    concurrent_attempts = (
        2 if sc.getConf().get("spark.speculation", "false").lower() == "true" else 1
    )
    if requests_per_minute < concurrent_attempts:
        raise ValueError(
            f"A quota must allow at least {concurrent_attempts} requests per minute"
        )
    tasks = min(
        tasks or sc.defaultParallelism, requests_per_minute // concurrent_attempts
    )
    return QuotaShares(tasks, requests_per_minute // concurrent_attempts // tasks)


class TokenBucket:
    """Thread-safe rate limiter that allows at most ``requests_per_minute`` calls in any one-minute window.

    The bucket holds up to one second's worth of tokens and starts empty, so a retried task can't begin with a burst.
    """

    def __init__(self, requests_per_minute: int, clock: Clock):
        self._capacity = max(requests_per_minute // SECONDS_PER_MINUTE, 1)
        self._seconds_per_token = SECONDS_PER_MINUTE / (
            requests_per_minute - self._capacity + 1
        )
        self._clock, self._lock = clock, threading.Lock()
        self._tokens = 0.0
        self._filled_at = clock.monotonic()

    def take(self) -> None:
        """Acquire a token, blocking until one is available."""
        with self._lock:
            self._refill()
            if self._tokens < 1:
                self._clock.sleep((1 - self._tokens) * self._seconds_per_token)
                self._refill()
            self._tokens -= 1

    def guard(self, client: Callable) -> Callable:
        """Wrap ``client`` so that each call acquires a token first."""

        def wrapper(*args):
            self.take()
            return client(*args)

        return wrapper

    def _refill(self) -> None:
        now = self._clock.monotonic()
        self._tokens = min(
            self._tokens + (now - self._filled_at) / self._seconds_per_token,
            self._capacity,
        )
        self._filled_at = now
