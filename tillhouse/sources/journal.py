"""The `<name>.journal` directory next to a stored table, holding a small JSON status file and staged data."""

import json
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import Folder, SharedPath, table_path


class Journal:
    def __init__(self, spark: SparkSession, folder: Folder, name: str):
        self._spark = spark
        self._root = table_path(folder, name).removesuffix("parquet") + "journal"
        self._file = SharedPath(spark, self.path("status"))
        try:
            self._note = json.loads(self._file.read_text())
        except json.JSONDecodeError:
            # The status file is missing, or its first write was interrupted. Later writes are atomic.
            self._note = {}

    def get(self, key: str, default: Any = None) -> Any:
        return self._note.get(key, default)

    def update(self, **entries: Any) -> None:
        """Atomically update the given status entries. A value of None removes the entry."""
        self.restart(**{**self._note, **entries})

    def restart(self, **entries: Any) -> None:
        """Replace the entire status with `entries`."""
        status = {key: value for key, value in entries.items() if value is not None}
        self._file.write_text(json.dumps(status))
        self._note = status

    def path(self, name: str) -> str:
        return f"{self._root}/{name}"

    def put(self, name: str, df: DataFrame) -> DataFrame:
        """Stage `df` under `name`, overwriting any existing data, and read it back."""
        df.write.parquet(self.path(name), mode="overwrite")
        return self._spark.read.schema(df.schema).parquet(self.path(name))
