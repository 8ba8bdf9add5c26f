"""Marking the library's entry points, so that the command line can offer them."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

Job = TypeVar("Job", bound=Callable)

JOBS: dict[str, Callable] = {}


def job(function: Job) -> Job:
    """Register a function that takes a session as a job under its own name. The function itself is unchanged."""
    JOBS[function.__name__] = function
    return function
