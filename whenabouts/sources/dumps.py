"""Shard-level access to a dump stored as either a table or text files."""

from __future__ import annotations

from collections.abc import Sequence
from glob import has_magic

from pyspark.sql import DataFrame

from whenabouts.settings import DEFAULTS, Settings
from whenabouts.sources.tables import filter_shards
from whenabouts.sources.text_files import ALL_SHARDS, TextDump, match_shards

Dump = DataFrame | TextDump


def resolve_shard_names(
    dump: Dump, patterns: Sequence[str] = ALL_SHARDS, settings: Settings = DEFAULTS
) -> list[str]:
    """Return the shard names matching any glob pattern. Skips the table scan if all patterns are literal."""
    if isinstance(dump, TextDump):
        names = dump.shards(patterns)
    elif any(map(has_magic, patterns)):
        names = [
            row.shard
            for row in dump.select("shard").distinct().take(settings.max_shards + 1)
        ]
    else:
        names = list(patterns)
    if len(names) > settings.max_shards:
        raise ValueError(
            f"more than {settings.max_shards} shards; raise max_shards, or group the files into fewer"
        )
    return match_shards(names, patterns)


def read_shard_lines(dump: Dump, shards: Sequence[str]) -> DataFrame:
    """Read the given shards as a dump table, without reading the text files of other shards."""
    return (
        dump.as_table(shards)
        if isinstance(dump, TextDump)
        else filter_shards(dump, shards)
    )
