"""Parquet tables with atomic commits, so that interrupted writes can be retried safely."""

import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col
from pyspark.sql.types import StructType

from fitloom.functions.literals import in_covering_ranges
from fitloom.sources.folders import Journal, get_folder_size

MAX_PARTS = 16
MAX_SOUGHT_VALUES = 100_000
MAX_KEY_RANGES = 512
MAX_BROADCAST_KEYS = 1_000_000
SORTED_WRITE_OPTIONS = {"parquet.page.row.count.limit": "1000"}


class StoredTable:
    """A table of immutable Parquet folders (parts), with a journal that tracks the active ones.

    Nothing is overwritten or deleted. A write is committed when its journal entry appears, so
    readers never see partial writes and a failed write leaves the table unchanged. Each commit can
    include metadata as ``notes``, for example to tell a restarted job where to resume.

    Setting ``sorted_by`` to an integer column lets lookups avoid a full table scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_parts: int = MAX_PARTS,
        sorted_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self._max_parts = max_parts
        self._sorted_by = sorted_by
        self._journal = Journal(spark, f"{path}/_journal")

    def exists(self) -> bool:
        return self._journal.latest() is not None

    def create(self, schema: StructType) -> None:
        """Start the table without rows, unless it exists already."""
        if not self.exists():
            self._journal.append(
                {"parts": [], "schema": schema.jsonValue(), "notes": {}}
            )

    def notes(self) -> dict[str, Any]:
        """Return the metadata stored with the latest commit."""
        entry = self._journal.latest()
        return entry["notes"] if entry else {}

    def folders(self) -> list[str]:
        """Return the paths of the active parts. Other data folders under the table path are no longer read."""
        return self._paths(self._journal.require_latest()["parts"])

    def read(self) -> DataFrame:
        entry = self._journal.require_latest()
        return self._combine(entry["parts"], entry["schema"])

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Semi-join the table with ``keys_df`` on all of its columns. Callers should cache ``keys_df``.

        Range filters on the sort column skip Parquet pages in the widest gaps between key values.
        Above ``MAX_SOUGHT_VALUES`` keys, a single min/max range is used instead. The keys are
        broadcast unless there are more than ``MAX_BROADCAST_KEYS``.
        """
        entry = self._journal.require_latest()
        key_count = keys_df.count()
        df = self._scan(entry["parts"], entry["schema"])
        if self._sorted_by and key_count <= MAX_SOUGHT_VALUES:
            lookup_values = (
                value for (value,) in keys_df.select(self._sorted_by).collect()
            )
            df = df.filter(
                in_covering_ranges(self._sorted_by, lookup_values, MAX_KEY_RANGES)
            )
        elif self._sorted_by:
            key_bounds = keys_df.agg(
                F.min(self._sorted_by), F.max(self._sorted_by)
            ).first()
            df = df.filter(col(self._sorted_by).between(*key_bounds))
        return df.join(
            broadcast(keys_df) if key_count <= MAX_BROADCAST_KEYS else keys_df,
            keys_df.columns,
            "left_semi",
        )

    def replace(self, df: DataFrame, **notes: Any) -> DataFrame:
        """Replace the table's contents with ``df`` and return the rows read back from storage."""
        parts = [self._write(df)]
        schema = df.schema.jsonValue()
        self._journal.append({"parts": parts, "schema": schema, "notes": notes})
        return self._scan(parts, schema)

    def append(self, df: DataFrame, **notes: Any) -> None:
        """Append ``df`` as a new part, compacting the most recent parts if ``max_parts`` is exceeded."""
        entry = self._journal.latest()
        schema = df.schema.jsonValue()
        parts = [*(entry["parts"] if entry else []), self._write(df)]
        if len(parts) > self._max_parts:
            # Compact an old part only once the newer parts together reach its size. This limits
            # write amplification from small appends to a large table.
            sizes = [part["bytes"] for part in parts]
            compaction_start = next(
                (i for i in range(len(parts) - 2) if sizes[i] <= sum(sizes[i + 1 :])),
                len(parts) - 2,
            )
            parts = [
                *parts[:compaction_start],
                self._write(self._combine(parts[compaction_start:], schema)),
            ]
        self._journal.append({"parts": parts, "schema": schema, "notes": notes})

    def _write(self, df: DataFrame) -> dict[str, Any]:
        part_name = f"rows-{uuid.uuid4().hex}"
        if self._sorted_by:
            df.orderBy(self._sorted_by).write.options(**SORTED_WRITE_OPTIONS).parquet(
                f"{self.path}/{part_name}"
            )
        else:
            df.write.parquet(f"{self.path}/{part_name}")
        return {
            "folder": part_name,
            "bytes": get_folder_size(self.spark, f"{self.path}/{part_name}"),
        }

    def _paths(self, parts: list[dict]) -> list[str]:
        return [f"{self.path}/{part['folder']}" for part in parts]

    def _scan(self, parts: list[dict], schema: dict) -> DataFrame:
        return self.spark.read.schema(StructType.fromJson(schema)).parquet(
            *self._paths(parts)
        )

    def _combine(self, parts: list[dict], schema: dict) -> DataFrame:
        return self._scan(parts, schema)


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key, where updates write only the affected keys.

    Each write must contain at most one row per key. ``merge`` reduces rows from multiple writes to
    one per key and must be order-independent: it can keep the latest row, making ``append`` an upsert,
    or sum the rows. It is applied on read and during compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[DataFrame], DataFrame],
        max_parts: int = MAX_PARTS,
        sorted_by: str | None = None,
    ):
        super().__init__(spark, path, max_parts, sorted_by)
        self._merge = merge

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the given keys, filtering before the merge."""
        return self._merge(super().look_up(keys_df))

    def select(self, *columns: str) -> DataFrame:
        """Return the current rows, reading only ``columns``. These must include all columns the merge needs."""
        entry = self._journal.require_latest()
        return self._merge(self._scan(entry["parts"], entry["schema"]).select(*columns))

    def _combine(self, parts: list[dict], schema: dict) -> DataFrame:
        df = self._scan(parts, schema)
        return self._merge(df) if len(parts) > 1 else df
