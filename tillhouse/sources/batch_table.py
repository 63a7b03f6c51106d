"""Tables with atomic writes, shared by streaming, backfill and compaction jobs.

Delta provides this natively. For plain file formats, each write is staged in its own directory and
committed by a rename. ``added_`` directories contain new rows. A ``merged_`` directory contains
rewritten rows and a manifest of the earlier parts that remain active. Files are never deleted.
"""

import re
from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.operators.reshape import create_empty_df
from tillhouse.schemas import as_schema
from tillhouse.sources import files

COMPACTION_INTERVAL = 10

Transform = Callable[[DataFrame], DataFrame]

_PART_NAME_PATTERN = re.compile(r"(added|merged)_(-?\d+)_(\d+)")


class BatchTable:
    """A file-based table. Data from a regular Spark write to ``path`` forms its initial rows.

    If ``schema`` is omitted, it is inferred from the files, so reads fail until the first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = path
        self.file_format = file_format
        self.schema = as_schema(schema) if schema else None

    def exists(self) -> bool:
        """Return whether the table has any committed writes."""
        return bool(self._entries())

    def last_batch_id(self) -> int:
        """Return the latest committed batch ID, or -1 if there is none."""
        return _parse_part_name(["", *self._entries()][-1])[0]

    def parts(self) -> list[str]:
        """List the active files and directories relative to ``path``, one per partition."""
        return self._parts(self._entries())

    def read(self, parts: Sequence[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given parts, unaffected by later writes."""
        parts = self.parts() if parts is None else parts
        if not parts:
            if self.schema is None:
                raise FileNotFoundError(f"nothing has been written to {self.path}")
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.option("recursiveFileLookup", True)
        return reader.load(
            [f"{self.path}/{part}" for part in parts], self.file_format, self.schema
        )

    def read_last(self) -> DataFrame:
        """Read only the rows from the latest write."""
        return self.read(self._entries()[-1:])

    def add(self, df: DataFrame) -> None:
        """Append rows before or between streaming batches without advancing the batch ID."""
        batch_id, revision, _ = _parse_part_name(["", *self._entries()][-1])
        self._reveal(self._stage(df), f"added_{batch_id}_{revision + 1}")

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch, skipping the write if a restart replays the latest batch."""
        last_batch_id = self.last_batch_id()
        if batch_id < last_batch_id:
            raise ValueError(
                f"{self.path} holds batch {last_batch_id}; {batch_id} is of another checkpoint"
            )
        if batch_id == last_batch_id:
            # Spark commits the state of a replayed batch only if its rows are consumed.
            df.write.format("noop").mode("append").save()
        else:
            self._reveal(self._stage(df), f"added_{batch_id}_0")

    def rewrite(
        self,
        transform: Transform,
        parts: Sequence[str] | None = None,
        verify: Callable[[DataFrame, DataFrame], None] | None = None,
        **options: object,
    ) -> None:
        """Rewrite some or all parts with ``transform``, preserving concurrently appended batches.

        ``verify`` receives the original and staged DataFrames and can raise to abort the commit.
        """
        entries = self._entries()
        active_parts = self._parts(entries)
        replaced_parts = set(active_parts if parts is None else parts)
        original_df = self.read(sorted(replaced_parts))
        staging_dir = self._stage(transform(original_df), **options)
        if verify:
            verify(original_df, self.read([staging_dir]))
        manifest = "\n".join(
            part for part in active_parts if part not in replaced_parts
        )
        files.write_text(self.spark, f"{self.path}/{staging_dir}/_kept", manifest)
        batch_id, revision, _ = _parse_part_name(["", *entries][-1])
        self._reveal(staging_dir, f"merged_{batch_id}_{revision + 1}")

    def fold(self, transform: Transform, every: int = COMPACTION_INTERVAL) -> None:
        """Compact in tiers of ``every`` batches or prior merges, leaving older parts untouched."""
        batch_count, tier_size = self.last_batch_id() + 1, 1
        while batch_count and batch_count % (tier_size * every) == 0:
            tier_size *= every
        recent_parts = [
            part
            for part in self.parts()
            if _parse_part_name(part)[0] >= batch_count - tier_size
        ]
        if len(recent_parts) > 1:
            self.rewrite(transform, recent_parts)

    def superseded(self) -> list[str]:
        """List the paths made obsolete by a rewrite."""
        obsolete_parts = set(self._leaves(self._entries())) - set(self.parts())
        return [f"{self.path}/{part}" for part in sorted(obsolete_parts)]

    def _stage(self, df: DataFrame, **options: object) -> str:
        if files.exists(self.spark, f"{self.path}/{{_spark_metadata,_delta_log}}"):
            raise ValueError(f"{self.path} holds another kind of table")
        staging_dir = f"_staged/{uuid4().hex}"
        df.write.save(f"{self.path}/{staging_dir}", self.file_format, **options)
        return staging_dir

    def _reveal(self, staging_dir: str, name: str) -> None:
        files.reveal(self.spark, f"{self.path}/{staging_dir}", f"{self.path}/{name}")

    def _entries(self) -> list[str]:
        names = files.list_names(self.spark, self.path)
        return sorted(
            (name for name in names if not name.startswith(("_", "."))),
            key=_parse_part_name,
        )

    def _parts(self, entries: list[str]) -> list[str]:
        for index, name in reversed(list(enumerate(entries))):
            if name.startswith("merged_"):
                retained_parts = files.read_text(
                    self.spark, f"{self.path}/{name}/_kept"
                ).splitlines()
                return retained_parts + self._leaves(entries[index:])
        return entries

    def _leaves(self, entries: list[str]) -> list[str]:
        leaves = []
        for name in entries:
            is_merged = name.startswith("merged_")
            children = (
                files.list_names(self.spark, f"{self.path}/{name}") if is_merged else []
            )
            leaves += [f"{name}/{part}" for part in children if "=" in part] or [name]
        return leaves


def _parse_part_name(name: str) -> tuple[int, int, bool]:
    """Parse a part name into ``(batch_id, revision, is_append)``. Plain files sort first."""
    match = _PART_NAME_PATTERN.match(name)
    return (
        (int(match[2]), int(match[3]), match[1] == "added") if match else (-1, 0, True)
    )
