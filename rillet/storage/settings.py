"""Write-once settings persisted with a model or directory."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession

from rillet.storage.files import FileStore


class ImmutableSetting:
    """A write-once JSON value stored in ``<folder>/<name>.json``."""

    def __init__(self, spark: SparkSession, folder: str, name: str) -> None:
        self._files = FileStore(spark, folder)
        self._name = name
        self._value = None

    def get(self) -> Any:
        """Return the stored value, or ``None`` if it has not been set."""
        if self._value is None and self._files.exists(f"{self._name}.json"):
            self._value = json.loads(self._files.read(f"{self._name}.json"))
        return self._value

    def fix(self, value: Any) -> Any:
        """Store and return ``value``. Raise ``ValueError`` if it conflicts with the stored value.

        Passing ``None`` writes nothing and returns the stored value, if any.
        """
        if value is not None and self.get() is None:
            self._files.publish(f"{self._name}.json", json.dumps(value).encode())
        if value is not None and self.get() != value:
            raise ValueError(
                f"{self._files.root} has {self._name} {self.get()}, not {value}"
            )
        return self.get()
