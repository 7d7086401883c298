"""Detect files that lack declared columns, which Spark would otherwise silently read as nulls."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from tallyhouse.functions.columns import summarize
from tallyhouse.sources.schemas import Table

# Sentinel value, by type, for a column that is missing from a file. Booleans have no unused value and stay null.
MISSING_COLUMN_SENTINELS = {
    "long": "-9223372036854775783L",
    "integer": "-2147483629",
    "short": "-32749S",
    "decimal": "-99999.9973BD",
    "double": "-1.7976931348623E308D",
    "string": "'<absent column>'",
    "date": "DATE'0001-02-03'",
    "timestamp_ntz": "TIMESTAMP_NTZ'0001-02-03 04:05:06'",
}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from an extract or has the wrong type."""


def schema_with_sentinels(table: Table) -> StructType:
    """Return the table's schema with ``MISSING_COLUMN_SENTINELS`` as the Parquet defaults for missing columns."""

    def with_sentinel_default(field: StructField) -> StructField:
        sentinel = MISSING_COLUMN_SENTINELS.get(field.dataType.typeName())
        metadata = (
            {"EXISTS_DEFAULT": f"CAST({sentinel} AS {field.dataType.simpleString()})"}
            if sentinel
            else {}
        )
        return StructField(field.name, field.dataType, metadata=metadata)

    return StructType([with_sentinel_default(field) for field in table.schema])


def build_sentinel_checks(table: Table) -> dict[str, str]:
    """Map each column to a SQL predicate that is true when the column holds its missing-column sentinel."""
    return {
        field.name: f"{field.name} <=> {MISSING_COLUMN_SENTINELS.get(field.dataType.typeName(), 'NULL')}"
        for field in table.schema
    }


def fail_on_sentinels(table: Table, sentinel_df: DataFrame) -> DataFrame:
    """Return the rows with a lazy check that fails the task on any sentinel, naming the missing column."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN raise_error('{table.name}.{name} is missing in a file')"
        for name, condition in build_sentinel_checks(table).items()
    )
    first_column, *other_columns = table.columns
    return sentinel_df.selectExpr(
        f"CASE {when_clauses} ELSE {first_column} END AS {first_column}", *other_columns
    )


def find_missing_columns(table: Table, sentinel_df: DataFrame) -> list[str]:
    """Return an error for each column that holds its sentinel in every row of a file, naming one such file."""
    all_sentinel_exprs = {
        name: f"bool_and({condition})"
        for name, condition in build_sentinel_checks(table).items()
    }
    per_file_df = summarize(
        sentinel_df.selectExpr("*", "_metadata.file_path AS _file"),
        ["_file"],
        **all_sentinel_exprs,
    )
    file_by_column = (
        summarize(
            per_file_df,
            **{name: f"min(IF({name}, _file, NULL))" for name in all_sentinel_exprs},
        )
        .first()
        .asDict()
    )
    return [
        f"{table.name}.{name} is missing in {file}"
        for name, file in file_by_column.items()
        if file
    ]
