"""Output stores that stay readable if a job is interrupted at any point.

Both stores write a completion marker to a directory only after Spark has committed it, and readers
skip unmarked directories. Neither deletes data: replaced data stays on disk, hidden from readers,
until its owner expires it. Each store assumes a single writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, max_by, regexp_extract_all, struct
from pyspark.sql.types import StructType

from whenabouts.sources.filesystem import FileSystem
from whenabouts.sources.scratch import temporary_tables
from whenabouts.sources.tables import create_empty_table

# The completion marker is an empty file, suffixed with the number of the run that wrote the directory.
FINISHED_MARKER_PREFIX = "_FINISHED-"

# Maximum lines per file. Text stores read each file whole, so files must stay small.
TEXT_FILE_LINES = 250_000

SHARD_NAME = re.compile(r"[A-Za-z0-9_.-]+")


def _finished(fs: FileSystem, folders: str) -> list[tuple[str, int]]:
    """Return ``(path, run_no)`` for each completed directory matching the ``folders`` glob, in order."""
    markers = (
        path.rpartition(f"/{FINISHED_MARKER_PREFIX}")
        for path in fs.glob(f"{folders}/{FINISHED_MARKER_PREFIX}*")
    )
    return [(folder, int(run_no)) for folder, _, run_no in markers]


class ShardedStore:
    """A store partitioned into ``shard=<name>`` directories, each committed and overwritten independently.

    ``schema`` is a DDL string that includes ``shard``. Set ``arranged`` if the input partitions are
    already sorted by shard: each partition then writes one file per shard, preserving row order.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        file_format: str = "parquet",
        arranged: bool = False,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = StructType.fromDDL(schema)
        self.file_format = file_format
        self.arranged = arranged
        self._fs = FileSystem(spark, root)

    def folder(self, shard: str) -> str:
        return f"{self.root}/shard={shard}"

    def finished(self) -> dict[str, int]:
        """Map each completed shard to the number of the run that wrote it."""
        return {
            folder.rpartition("=")[2]: run_no
            for folder, run_no in _finished(self._fs, self.folder("*"))
        }

    def last_run(self) -> int:
        """Return the number of the latest run that wrote to the store, or 0 if there is none."""
        markers = _finished(self._fs, self.folder("*")) or _finished(
            self._fs, self.root
        )
        return max((run_no for _, run_no in markers), default=0)

    def read(self) -> DataFrame:
        """Read all completed shards as one DataFrame. Filtering on ``shard`` prunes partitions."""
        folders = [self.folder(shard) for shard in self.finished()]
        if not folders:
            return create_empty_table(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.root)
        if self.file_format != "text":
            return reader.load(folders, self.file_format).select(self.schema.names)
        # Read whole files, because the line reader would strip a leading U+FEFF.
        (text_col,) = set(self.schema.names) - {"shard"}
        lines = explode(regexp_extract_all(text_col, lit("([^\n]*+)\n")))
        return (
            reader.text(folders, wholetext=True)
            .withColumn(text_col, lines)
            .select(self.schema.names)
        )

    def write(
        self,
        shards: Sequence[str],
        build_df: Callable[[list[str]], DataFrame],
        *,
        resume: bool = False,
        shards_per_job: int | None = None,
        run_no: int | None = None,
    ) -> list[str]:
        """Write the given shards, leaving all others untouched, and return the names of those written.

        Args:
            build_df: Returns the rows for a subset of the shards. Empty shards are also marked complete.
            resume: Skip completed shards instead of overwriting them. They are assumed to come
                from the same input and settings.
            shards_per_job: Commit this many shards at a time, so an interruption loses less work. By
                default a single Spark job writes them all.
            run_no: Run number for the completion markers. Defaults to the store's next run number.
        """
        if invalid_shards := [
            shard for shard in shards if not SHARD_NAME.fullmatch(shard)
        ]:
            raise ValueError(f"not usable as folder names: {invalid_shards}")
        pending = sorted(set(shards) - set(self.finished() if resume else ()))
        last_run = self.last_run()
        run_no = run_no or last_run + 1
        if not pending and not last_run:
            self._fs.touch(f"{self.root}/{FINISHED_MARKER_PREFIX}{run_no}")
        group_size = shards_per_job or len(pending) or 1
        for start in range(0, len(pending), group_size):
            group = pending[start : start + group_size]
            with temporary_tables():
                self._write_group(group, build_df(group), run_no)
        return pending

    def retire(self, shards: Iterable[str]) -> None:
        """Soft-delete shards. As with overwritten shards, their files stay on disk."""
        archive_id = f"retired-{uuid.uuid4().hex[:12]}"
        for shard in shards:
            self._set_aside(shard, archive_id)

    def _set_aside(self, shard: str, archive_id: str) -> None:
        if self._fs.exists(self.folder(shard)):
            self._fs.make_folder(f"{self.root}/_replaced/{archive_id}")
            self._fs.move(
                self.folder(shard), f"{self.root}/_replaced/{archive_id}/shard={shard}"
            )

    def _write_group(self, shards: list[str], df: DataFrame, run_no: int) -> None:
        attempt_id = f"run-{run_no}-{uuid.uuid4().hex[:12]}"
        staging_dir = f"{self.root}/_staging/{attempt_id}"
        df = df.select(self.schema.names)
        max_records = 0
        if not self.arranged:
            # Rebalancing writes a small shard as one file and splits a large one across tasks by byte size.
            df = df.hint("rebalance", "shard")
            max_records = TEXT_FILE_LINES if self.file_format == "text" else 0
        df.write.save(
            staging_dir,
            self.file_format,
            partitionBy="shard",
            maxRecordsPerFile=max_records,
        )

        def commit_shard(shard: str) -> None:
            source_dir = f"{staging_dir}/shard={shard}"
            target_dir = self.folder(shard)
            self._set_aside(shard, attempt_id)
            if self._fs.exists(source_dir):
                self._fs.move(source_dir, target_dir)
            elif self.file_format == "text":
                self._fs.touch(f"{target_dir}/part-00000.txt")
            self._fs.touch(f"{target_dir}/{FINISHED_MARKER_PREFIX}{run_no}")

        with ThreadPoolExecutor(max_workers=8) as pool:
            list(pool.map(commit_shard, shards))


class Version(NamedTuple):
    folder: str
    is_full: bool
    run_no: int


class VersionedTable:
    """A merge-on-read Parquet table supporting overwrite and upsert, with one version directory per write.

    An upsert writes only the changed rows, so its cost scales with the batch rather than the table.
    Reads merge these deltas into the latest full snapshot, and periodic compaction writes a new one.

    Args:
        key: Primary key columns. Required only for upserts.
        newest_by: Ordering columns. For each key, the row with the greatest values is kept
            regardless of write order. Ties go to the later write.
        max_changes: Maximum number of deltas on top of a snapshot before compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        key: Sequence[str] = (),
        newest_by: Sequence[str] = (),
        max_changes: int = 16,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = StructType.fromDDL(schema)
        self.key = list(key)
        self.newest_by = list(newest_by)
        self.max_changes = max_changes
        self._fs = FileSystem(spark, root)

    def live_versions(self) -> list[Version]:
        """Return the committed versions that make up the current table, oldest first.

        Earlier versions are never read and can be expired.
        """
        versions: list[Version] = []
        for folder in self._newest_first():
            versions += [
                Version(folder, folder.endswith("-full"), run_no)
                for _, run_no in _finished(self._fs, folder)
            ]
            if versions and versions[-1].is_full:
                break
        return versions[::-1]

    def last_run(self) -> int:
        """Return the number of the latest run that wrote to the table, or 0 if there is none."""
        return max((version.run_no for version in self.live_versions()), default=0)

    def read(self) -> DataFrame:
        dfs = [
            self.spark.read.schema(self.schema).parquet(v.folder)
            for v in self.live_versions()
        ]
        if len(dfs) <= 1:
            return (
                dfs[0].select(self.schema.names)
                if dfs
                else create_empty_table(self.spark, self.schema)
            )
        union_df = reduce(
            DataFrame.unionByName,
            (df.withColumn("_age", lit(i)) for i, df in enumerate(dfs)),
        )
        latest_row = max_by(struct(*self.schema.names), struct(*self.newest_by, "_age"))
        return (
            union_df.groupBy(self.key)
            .agg(latest_row.alias("winner"))
            .select("winner.*")
        )

    def replace(
        self,
        df: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        run_no: int | None = None,
    ) -> None:
        self._add_version("full", df, partition_by, run_no)

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert ``df``, which must have unique keys, and return the rows as written.

        This operation is idempotent.
        """
        if not self.key:
            raise ValueError(f"{self.root} has no key to upsert by")
        folder = self._add_version("changes", df)
        if (
            sum(not version.is_full for version in self.live_versions())
            > self.max_changes
        ):
            self.replace(self.read())
        return self.spark.read.schema(self.schema).parquet(folder)

    def _newest_first(self) -> Iterator[str]:
        """Iterate over all version directories, including uncommitted ones, newest first."""
        return self._fs.glob_backwards(f"{self.root}/v[0-9]*-{{full,changes}}")

    def _add_version(
        self,
        kind: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        run_no: int | None = None,
    ) -> str:
        version_no = 1 + next(
            (
                int(path.rpartition("/v")[2].partition("-")[0])
                for path in self._newest_first()
            ),
            0,
        )
        folder = f"{self.root}/v{version_no:010d}-{kind}"
        df.select(self.schema.names).write.partitionBy(*partition_by).parquet(folder)
        self._fs.touch(
            f"{folder}/{FINISHED_MARKER_PREFIX}{run_no or self.last_run() + 1}"
        )
        return folder
