"""Input schema definitions and validation."""

from __future__ import annotations

from pyspark.sql.types import (
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

DUMP_LINES = (
    StructType()
    .add("line_id", LongType())
    .add("shard", StringType())
    .add("file_name", StringType())
    .add("line", StringType())
)
DUMP_CHUNKS = (
    StructType()
    .add("chunk_id", LongType())
    .add("exported_at", TimestampType())
    .add("chunk", StringType())
)
TRIPLES = StructType().add("file_name", StringType()).add("line", StringType())
YEAR_RANGES = StructType().add("from_year", LongType()).add("to_year", LongType())


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def check_schema(actual: StructType, expected: StructType, source: str) -> None:
    """Validate a schema, raising a ``SchemaError`` that lists all mismatches. Extra columns are allowed.

    ``TimestampNTZType`` is accepted in place of ``TimestampType`` and is read as UTC.
    """
    actual_types = {
        f.name: TimestampType() if f.dataType == TimestampNTZType() else f.dataType
        for f in actual
    }
    errors = []
    for field in expected:
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            errors.append(
                f"{field.name} is {actual_types[field.name].simpleString()}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(f"{source}: {'; '.join(errors)}")
