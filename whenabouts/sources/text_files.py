"""Read and write the inputs as plain text files.

A dump uses one of two layouts. In the nested layout, each shard is a directory named ``<shard>`` or
``shard=<shard>``. In the flat layout, all files share one directory and a shard is a file name
prefix, so a file may belong to several shards. In both, a shard's files are ordered by name,
ignoring ``.gz``, and a large file may be a directory of numbered part files, as written by Spark.

A U+FEFF at the start of a file is a byte order mark (BOM) and is stripped on read. Anywhere else it
is data. If a file's first line starts with U+FEFF, the writers escape it by prepending another.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from fnmatch import fnmatchcase
from functools import cached_property
from glob import has_magic
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    isnull,
    lag,
    lit,
    lpad,
    monotonically_increasing_id,
    octet_length,
    replace,
    shiftright,
    substring,
    substring_index,
    when,
    xxhash64,
)

from whenabouts.sources import schemas
from whenabouts.sources.filesystem import FileSystem
from whenabouts.sources.scratch import materialize
from whenabouts.sources.tables import create_empty_table

ALL_SHARDS = ("*",)
BYTE_ORDER_MARK = "\ufeff"
GZIP_SUFFIX = ".gz"


@dataclass(frozen=True)
class TextDump:
    """A dump stored as text files under ``root``. Exposes ``sparkSession`` so it can substitute for a DataFrame."""

    sparkSession: SparkSession
    root: str
    flat: bool = False

    def shards(self, patterns: Sequence[str] = ALL_SHARDS) -> list[str]:
        """The shards whose names match one of the patterns. A flat dump takes plain prefixes."""
        if not self.flat:
            return match_shards(self._folders, patterns)
        if any(map(has_magic, patterns)):
            raise ValueError(
                "the shards of a flat dump must be named by plain prefixes"
            )
        return sorted(set(patterns))

    def scan(self, shards: Sequence[str]) -> DataFrame:
        """Read the shards in a single pass, using the dump table schema.

        Spark packs file splits into tasks by size, not in order, so each split is treated as a
        separate file: ``file_name`` gets a suffix that sorts by the split's offset in its file.
        ``line_id`` is unique and increasing within a split, but depends on that packing. Materialize
        anything derived from it before using it in two branches of a plan.
        """
        if self.flat:
            paths = self._prefix_patterns(shards)
            file_name = self._name_below_root(1)
            shard = explode(_match_prefixes(file_name, shards))
        else:
            paths = [self._folders[shard] for shard in shards]
            shard = replace(self._name_below_root(1), lit("shard="))
            file_name = replace(self._name_below_root(2), lit("file_name="))
        if not paths:
            return create_empty_table(self.sparkSession, schemas.DUMP_LINES)
        base_name = replace(
            concat(file_name, lit(" ")), lit(f"{GZIP_SUFFIX} "), lit(" ")
        )
        part_name = col("_metadata.file_name")
        sort_keys = [
            lpad(octet_length(part_name), 3, "0"),
            part_name,
            lpad("_metadata.file_block_start", 15, "0"),
        ]
        lines_df = self.sparkSession.read.text(paths, recursiveFileLookup=True).select(
            shard.alias("shard"),
            concat(base_name, concat_ws(" ", *sort_keys)).alias("file_name"),
            col("value").alias("line"),
        )
        lines_df = lines_df.where("shard IS NOT NULL") if self.flat else lines_df
        return lines_df.select(monotonically_increasing_id().alias("line_id"), "*")

    def index(self, shards: Sequence[str]) -> DataFrame:
        """Number each shard's lines from 0 across its files, returning ``shard, pos, file_name, line``.

        Offsets come from a cumulative sum of per-split row counts, which avoids sorting the lines.
        """
        lines_df = materialize(self.scan(shards))
        splits_df = lines_df.groupBy("shard", "file_name").agg(
            F.min("line_id").alias("first"), count("*").alias("size")
        )
        lines_before = F.sum("size").over(
            Window.partitionBy("shard").orderBy("file_name")
        ) - col("size")
        offsets_df = materialize(
            splits_df.select(
                "shard", "file_name", (lines_before - col("first")).alias("shift")
            )
        )
        return lines_df.join(offsets_df, ["shard", "file_name"]).select(
            "shard",
            (col("line_id") + col("shift")).alias("pos"),
            substring_index("file_name", " ", 1).alias("file_name"),
            "line",
        )

    def as_table(self, shards: Sequence[str]) -> DataFrame:
        """Return the shards as a dump table with deterministic line IDs that are safe to persist.

        A shard's IDs start at a 63-bit hash of its name, regardless of which other shards are read.
        """
        line_id = shiftright(xxhash64("shard"), 1) + col("pos")
        return self.index(shards).select(
            line_id.alias("line_id"), "shard", "file_name", "line"
        )

    @cached_property
    def _qualified_root(self) -> str:
        matches = FileSystem(self.sparkSession, self.root).glob(self.root)
        if len(matches) != 1:
            raise FileNotFoundError(f"{self.root} must be one existing folder")
        return matches[0].rstrip("/")

    @cached_property
    def _folders(self) -> dict[str, str]:
        paths = FileSystem(self.sparkSession, self.root).glob(
            f"{self._qualified_root}/[!_.]*"
        )
        return {path.rpartition("/")[2].removeprefix("shard="): path for path in paths}

    def _prefix_patterns(self, prefixes: Sequence[str]) -> list[str]:
        """Return non-overlapping glob patterns covering the prefixes, omitting any that match no files."""
        prefix_set = set(prefixes)
        minimal_prefixes = (
            prefix
            for prefix in prefix_set
            if prefix_set.isdisjoint(prefix[:end] for end in range(len(prefix)))
        )
        patterns = (
            f"{self._qualified_root}/{prefix}*" for prefix in sorted(minimal_prefixes)
        )
        return list(filter(FileSystem(self.sparkSession, self.root).glob, patterns))

    def _name_below_root(self, level: int) -> Column:
        depth = self._qualified_root.count("/") + 1 + level
        return substring_index(
            substring_index("_metadata.file_path", "/", depth), "/", -1
        )


def match_shards(names: Collection[str], patterns: Sequence[str]) -> list[str]:
    """Return the names matching any pattern. Raise ``ValueError`` if a pattern other than ``*`` has no match."""
    name_set = set(names)
    matches = {
        pattern: (
            [name for name in name_set if fnmatchcase(name, pattern)]
            if has_magic(pattern)
            else name_set & {pattern}
        )
        for pattern in patterns
    }
    if unmatched := [
        pattern
        for pattern, matched_names in matches.items()
        if not matched_names and pattern != "*"
    ]:
        raise ValueError(f"no shard matches {', '.join(unmatched)}")
    return sorted(
        {name for matched_names in matches.values() for name in matched_names}
    )


def write_dump_files(dump_df: DataFrame, root: str) -> TextDump:
    """Write a dump table as text in the nested layout, deduplicating rows and writing nulls as empty lines.

    The text is range-partitioned in a single shuffle, so a large file is written in parallel as part files.
    """
    sort_cols = ["shard", "file_name", "line_id"]
    lines_df = dump_df.select(*sort_cols, coalesce("line", lit("")).alias("line"))
    first_lines_df = dump_df.groupBy("shard", "file_name").agg(
        F.min("line_id").alias("line_id"), lit(True).alias("is_first")
    )
    bom_lines_df = lines_df.where(_starts_with_bom()).join(
        first_lines_df, sort_cols, "left"
    )
    lines_df = lines_df.where(~_starts_with_bom()).unionByName(
        bom_lines_df, allowMissingColumns=True
    )

    sorted_df = (
        lines_df.repartitionByRange(*sort_cols)
        .distinct()
        .sortWithinPartitions(*sort_cols)
    )
    # The lower 33 bits of this ID are the row number within the partition.
    flagged_df = sorted_df.withColumn(
        "opens_task", monotonically_increasing_id() % 2**33 == 0
    )
    text_df = flagged_df.select(
        "shard", "file_name", _escape_leading_bom(col("is_first") | col("opens_task"))
    )
    text_df.write.option("maxRecordsPerFile", 0).partitionBy("shard", "file_name").text(
        root
    )
    return TextDump(dump_df.sparkSession, root)


def write_flat_dump_files(dump_df: DataFrame, root: str, compress: Column) -> TextDump:
    """Write a dump table in the flat layout, one file per ``file_name``, gzipped where ``compress`` is true."""
    spark = dump_df.sparkSession
    staging_dir = f"{root}-staging"
    lines_df = dump_df.select(
        "file_name", "line_id", coalesce("line", lit("")).alias("line")
    )
    # Duplicates are adjacent within each sorted file, so deduplication needs no extra shuffle.
    file_window = Window.partitionBy("file_name").orderBy("line_id", "line")
    lagged_df = lines_df.withColumns(
        {f"last_{name}": lag(name).over(file_window) for name in ("line_id", "line")}
    )
    deduped_df = lagged_df.where(
        "NOT (line_id <=> last_line_id AND line <=> last_line)"
    )
    for codec, condition in (("gzip", compress), ("none", ~compress)):
        sorted_df = deduped_df.where(condition).sortWithinPartitions(
            "file_name", "line_id"
        )
        writer = sorted_df.select(
            "file_name", _escape_leading_bom(isnull("last_line"))
        ).write.option("maxRecordsPerFile", 0)
        writer.partitionBy("file_name").text(
            f"{staging_dir}/{codec}", compression=codec
        )

    def publish_file(path: str) -> None:
        name = path.split("/")[-2].removeprefix("file_name=")
        fs.move(
            path, f"{root}/{name}{GZIP_SUFFIX if path.endswith(GZIP_SUFFIX) else ''}"
        )

    fs = FileSystem(spark, root)
    fs.make_folder(root)
    with ThreadPoolExecutor(max_workers=8) as pool:
        list(pool.map(publish_file, fs.glob(f"{staging_dir}/*/file_name=*/part-*")))
    return TextDump(spark, root, flat=True)


def read_triple_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Recursively read text files from the paths matching ``pattern``, returning ``file_name, line``."""
    return spark.read.text(pattern, recursiveFileLookup=True).selectExpr(
        "_metadata.file_name", "value AS line"
    )


def write_triple_files(triples_df: DataFrame, root: str) -> str:
    """Write a triple table as text, partitioned by file name, and return the glob pattern to read it back."""
    lines_df = triples_df.select("file_name", coalesce("line", lit("")).alias("line"))
    # The few lines that start with a BOM go to a separate part file in each directory.
    row_number = F.row_number().over(Window.partitionBy("file_name").orderBy("line"))
    bom_lines_df = lines_df.where(_starts_with_bom()).withColumn("place", row_number)
    union_df = lines_df.where(~_starts_with_bom()).unionByName(
        bom_lines_df, allowMissingColumns=True
    )
    text_df = union_df.sortWithinPartitions("file_name", "place").select(
        "file_name", _escape_leading_bom(col("place") == 1)
    )
    text_df.write.option("maxRecordsPerFile", 0).partitionBy("file_name").text(root)
    return f"{root}/*"


def _match_prefixes(name: Column, prefixes: Sequence[str]) -> Column:
    """Return an array of the prefixes matching ``name``, using one lookup per prefix length (null on a miss)."""
    by_length = groupby(sorted(prefixes, key=len), len)
    lookups = (
        (substring(name, 1, length), list(candidates))
        for length, candidates in by_length
    )
    return array(
        [when(prefix.isin(candidates), prefix) for prefix, candidates in lookups]
    )


def _starts_with_bom() -> Column:
    return col("line").startswith(BYTE_ORDER_MARK)


def _escape_leading_bom(is_first_line: Column) -> Column:
    return when(
        is_first_line & _starts_with_bom(), concat(lit(BYTE_ORDER_MARK), "line")
    ).otherwise(col("line"))
