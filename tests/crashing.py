"""Fault injection helpers for crashing a job at a chosen point."""

from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException


class SimulatedCrash(Exception):
    """A failure injected by a test."""


@contextmanager
def crash_after(n_calls: int, *methods: tuple[type, str]):
    """Patch `methods` to raise SimulatedCrash as soon as a combined total of `n_calls` calls have completed."""
    calls = []

    def inject_crash(method):
        def wrapper(*args, **kwargs):
            method(*args, **kwargs)
            calls.append(method)
            if len(calls) == n_calls:
                raise SimulatedCrash

        return wrapper

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        (SimulatedCrash, StreamingQueryException)
    ):
        for cls, name in methods:
            patch.setattr(cls, name, inject_crash(getattr(cls, name)))
        yield
    assert len(calls) == n_calls
