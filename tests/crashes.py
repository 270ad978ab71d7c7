"""Fault injection: crash a job immediately after one of its table writes."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from pricelake.sources.append_table import AppendTable
from pricelake.sources.versioned_table import VersionedTable


@contextmanager
def stopped_after(writes: int) -> Iterator[None]:
    """Inject a failure after ``writes`` completed table writes and assert that the block raises it."""
    write_counter = count(1)

    def inject_failure(write_fn):
        def wrapper(*args):
            write_fn(*args)
            if next(write_counter) == writes:
                raise RuntimeError("stopped on purpose")

        return wrapper

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match="on purpose"
    ):
        monkeypatch.setattr(
            VersionedTable, "_write", inject_failure(VersionedTable._write)
        )
        monkeypatch.setattr(AppendTable, "append", inject_failure(AppendTable.append))
        yield
