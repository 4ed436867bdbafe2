"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from whenabouts import DEFAULTS
from whenabouts.plans.definitions import resolve_definition_steps
from whenabouts.sources import schemas

TITLE = DEFAULTS.title_marker
FILLER = DEFAULTS.filler_marker
TABLES = {
    "dump_lines": schemas.DUMP_LINES,
    "dump_chunks": schemas.DUMP_CHUNKS,
    "infobox_triples": schemas.TRIPLES,
}
ALL_TABLES = TABLES | {"year_searches": schemas.YEAR_RANGES}


def make_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_dump(
    spark: SparkSession, shards: Mapping[str, Sequence[str | None]], id_step: int = 1
) -> DataFrame:
    """Build a dump DataFrame with one file per shard. A large ``id_step`` puts each line in its own block."""
    ids = count(step=id_step)
    rows = [
        (next(ids), shard, "file", line)
        for shard, lines in shards.items()
        for line in lines
    ]
    return table(spark, rows, schemas.DUMP_LINES)


def make_date_triple(name: str, date: str) -> str:
    return f'<{DEFAULTS.resource_prefix}{name}> {DEFAULTS.date_predicate} "{date}" .'


def make_triples(spark: SparkSession, dates: Iterable[tuple[str, str]]) -> DataFrame:
    return table(
        spark,
        [("file", make_date_triple(name, date)) for name, date in dates],
        schemas.TRIPLES,
    )


def write_files(root: Path, files: Mapping[str, Sequence[str]]) -> str:
    for name, lines in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(root)


def write_tables(output_dir: Path, **rows_by_table: Iterable[Sequence]) -> str:
    """Write all input tables to ``output_dir`` and return its path. Unspecified tables are written empty."""
    for name, schema in ALL_TABLES.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def list_scratch_tables(spark: SparkSession) -> set[Path]:
    return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/table-*"))


def get_file_mtimes(root: Path) -> dict[Path, int]:
    """Return the modification time of every file under ``root``, to verify that nothing was rewritten."""
    return {path: path.stat().st_mtime_ns for path in root.rglob("*") if path.is_file()}


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    original_options = {name: spark.conf.get(name, None) for name in options}
    for name, value in options.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_options.items():
            spark.conf.unset(name)
            if value is not None:
                spark.conf.set(name, value)


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a normalised multiset for comparison across engines."""
    if isinstance(rows, DataFrame):
        rows = (row.values() for row in rows.toArrow().to_pylist())
    return Counter(tuple(map(_normalise_value, row)) for row in rows)


def _normalise_value(value: object) -> object:
    if isinstance(value, list):
        return tuple(value)
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return round(value, 9) if isinstance(value, float) else value


class SqlReference:
    """Run the reference SQL definitions in DuckDB against a directory of tables, materialising each once."""

    def __init__(self, data_dir: str) -> None:
        self.data_dir = data_dir
        self.db = duckdb.connect()
        for name in ALL_TABLES:
            self.db.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)

    def __getitem__(self, name: str) -> duckdb.DuckDBPyRelation:
        for step, statement in resolve_definition_steps(name).items():
            self.db.execute(f"CREATE TABLE IF NOT EXISTS {step} AS {statement}")
        return self.db.table(name)

    def rows(self, name: str, columns: str = "*") -> list[tuple]:
        return self[name].project(columns).fetchall()


@contextmanager
def shuffled_bytes(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the shuffle write bytes of each stage run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stage_bytes = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stage_bytes
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    tracked_stages = (stage for stage in sorted(stages) if tracker.getStageInfo(stage))
    stage_bytes += [
        jvm_sc.statusStore().lastStageAttempt(stage).shuffleWriteBytes()
        for stage in tracked_stages
    ]
