"""Fault injection that simulates a node failure partway through a write."""

import itertools
from collections.abc import Callable, Iterator
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrameWriter

_INJECTED_FAILURE_MESSAGE = "stopped on purpose by the test"


class WriteMonitor:
    """Counts Parquet writes and injects failures. Jobs that write under different folders may run concurrently."""

    def __init__(self, monkeypatch: pytest.MonkeyPatch):
        self._countdowns: dict[Path, Iterator[int]] = {}
        original_write = DataFrameWriter.parquet

        def wrapper(writer, path, *args, **kwargs):
            target = Path(urlparse(path).path)
            existing_files = set(target.rglob("part-*.parquet"))
            original_write(writer, path, *args, **kwargs)
            if any(
                next(self._countdowns[folder]) == 0
                for folder in target.parents
                if folder in self._countdowns
            ):
                for file in sorted(
                    set(target.rglob("part-*.parquet")) - existing_files
                )[::2]:
                    file.unlink()
                raise RuntimeError(_INJECTED_FAILURE_MESSAGE)

        monkeypatch.setattr(DataFrameWriter, "parquet", wrapper)

    def count(self, folder: Path, job: Callable[[], object]) -> int:
        """Run `job` to completion and return the number of writes under `folder`."""
        self._countdowns[folder] = itertools.count(1)
        job()
        return next(self._countdowns.pop(folder)) - 1

    def stop_in(
        self, write_number: int, folder: Path, job: Callable[[], object]
    ) -> None:
        """Run `job` and fail it on write `write_number` (1-based) under `folder`, leaving partial output."""
        self._countdowns[folder] = itertools.count(1 - write_number)
        with pytest.raises(Exception, match=_INJECTED_FAILURE_MESSAGE):
            job()
        del self._countdowns[folder]

    def stop_until_done(
        self, write_number: int, folder: Path, job: Callable[[], object]
    ) -> int:
        """Fail `job` on write `write_number`, then one write later per retry until it succeeds. Return the failure count."""
        for failure_count in itertools.count():
            self._countdowns[folder] = itertools.count(1 - write_number - failure_count)
            try:
                job()
                return failure_count
            except RuntimeError as error:
                assert _INJECTED_FAILURE_MESSAGE in str(error)
            finally:
                del self._countdowns[folder]
