"""Count how many times a job scans each Parquet table."""

from collections import Counter
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame


class ScanRecorder:
    """Records the Parquet scans in each action's physical plan, excluding scans that only populate a cache."""

    def __init__(self, monkeypatch: pytest.MonkeyPatch):
        self._tables: list[str] = []
        for action in ("collect", "count", "isEmpty"):
            monkeypatch.setattr(
                DataFrame, action, self._watched(getattr(DataFrame, action))
            )
        monkeypatch.setattr(
            DataFrameWriter, "parquet", self._watched(DataFrameWriter.parquet)
        )

    def take(self) -> Counter[str]:
        """Return the scan count per table since the last call, and reset the counts."""
        tables, self._tables = self._tables, []
        return Counter(tables)

    def _watched(self, action: Callable) -> Callable:
        def wrapper(target, *args, **kwargs):
            df = target._df if isinstance(target, DataFrameWriter) else target
            leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
            for leaf in map(leaves.apply, range(leaves.size())):
                if leaf.nodeName().startswith("Scan parquet"):
                    paths = leaf.relation().location().rootPaths().mkString(",")
                    self._tables.append(
                        paths.rpartition("/")[2].removesuffix(".parquet")
                    )
            return action(target, *args, **kwargs)

        return wrapper
