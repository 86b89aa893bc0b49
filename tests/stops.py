"""Fault injection helpers that crash a job between warehouse writes."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

import pytest

from periapsis.sources.table import Table


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stopped(table: Table, method: str, when: str = "after") -> Iterator[None]:
    """Inject a crash 'before' or 'after' the first call to a table method and assert that the block fails."""
    original = getattr(table, method)

    def inject_crash(*args, **kwargs):
        if when == "after":
            original(*args, **kwargs)
        raise SimulatedCrash("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(table, method, inject_crash)
        yield


@contextmanager
def stopped_in_commit(table: Table, partition_date: date) -> Iterator[None]:
    """Crash the first write after the partition is dropped but before it is replaced; assert that the block fails."""

    def inject_crash(*args, **kwargs):
        table._drop([partition_date])
        raise SimulatedCrash("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(table, "_write", inject_crash)
        yield
