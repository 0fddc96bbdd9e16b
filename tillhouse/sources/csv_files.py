"""Read and write CSV for data exchange: UTF-8, a header row, quotes escaped by doubling and no trimming.

Quoted fields may contain line breaks, which limits Spark's reader to one task per file. That is fine for the part
files written here. External files can be arbitrarily large, so they are always split into records in parallel first.
Part files may be gzipped. Gzip is not splittable, so each gzipped file is read by a single task.
"""

from __future__ import annotations

import csv
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    assert_true,
    coalesce,
    col,
    concat,
    from_csv,
    inline,
    isnull,
    lit,
    raise_error,
    rtrim,
    to_json,
    when,
)

from tillhouse.sources.csv_records import split_records
from tillhouse.sources.files import Location
from tillhouse.sources.schemas import (
    ID,
    MONEY,
    TEXT,
    TIME,
    ExtractError,
    to_ddl,
    quoted,
)

DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}
READ_OPTIONS = {
    **DIALECT,
    "multiLine": True,
    "mode": "FAILFAST",
    "enforceSchema": False,
}

# Spark reads a quoted empty string as null unless nullValue is set to something else. A Unicode noncharacter
# is a safe sentinel because it doesn't occur in real text.
SENTINEL_TEXT = "\ufdd0"
# Required format for each type. A cast alone would accept '1900' as a timestamp or silently round amounts.
TYPE_PATTERNS = {
    **dict.fromkeys((ID, "int", "smallint"), r"\A-?[0-9]+\z"),
    MONEY: r"\A-?[0-9]+(?:\.[0-9]{1,2}0*)?\z",
    TIME: r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z",
    "boolean": r"\A(?i:true|false)\z",
}


def write_csv(
    df: DataFrame, folder: str, *partition_by: str, compression: str | None = None
) -> None:
    """Write ``df`` to a new folder, with nulls as empty fields, empty strings quoted and arrays as JSON."""
    if json_columns := {
        name: to_json(quoted(name))
        for name, data_type in df.dtypes
        if data_type.startswith("array")
    }:
        df = df.withColumns(json_columns)
    df.write.options(**DIALECT).partitionBy(list(partition_by)).csv(
        folder, compression=compression
    )


def read_written_csv(spark: SparkSession, folders: list[str], schema: str) -> DataFrame:
    """Read back exactly what :func:`write_csv` wrote."""
    return (
        spark.read.schema(schema)
        .options(**READ_OPTIONS, nullValue=SENTINEL_TEXT)
        .csv(folders)
    )


def read_csv_text(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read a CSV file or a folder of part files as string columns named by the header.

    Empty strings become null and blank lines are skipped. Malformed quotes or a wrong field count fail the read.
    """
    first_line = next(
        (line for file in Location(spark, path).files() if (line := file.first_line())),
        None,
    )
    if first_line is None:
        raise ExtractError(f"{table}: no CSV file with a header at {path}")
    header_line = first_line.removeprefix("\ufeff").removesuffix("\r")
    header = next(csv.reader([header_line]))
    if len({name.lower() for name in header}) < len(header):
        raise ExtractError(f"{table}: the header names a column twice")
    return _parse_records(table, split_records(spark, table, path, header_line), header)


def read_typed_csv(
    spark: SparkSession, table: str, path: str, schema: Mapping[str, str]
) -> DataFrame:
    """Read and cast the columns in ``schema`` by name, ignoring column order and extra columns in the file.

    A missing file or column raises immediately. A value of the wrong type fails lazily, when a job evaluates it.
    """
    raw_df = read_csv_text(spark, table, path)
    if missing := [name for name in schema if name not in raw_df.columns]:
        raise ExtractError(f"{table}: missing column {', '.join(missing)}")
    return raw_df.select(
        *(
            _parse_column(table, name, data_type).alias(name)
            for name, data_type in schema.items()
        )
    )


def _parse_records(table: str, records: DataFrame, header: list[str]) -> DataFrame:
    non_empty_records = records.select(
        rtrim("record", lit("\r")).alias("record")
    ).filter("record != ''")
    options = {name: str(value) for name, value in DIALECT.items()} | {
        "columnNameOfCorruptRecord": SENTINEL_TEXT
    }
    fields = from_csv(
        "record", to_ddl(dict.fromkeys([*header, SENTINEL_TEXT], TEXT)), options
    )
    error_message = concat(
        lit(f"{table}: a record doesn't fit the header: "), col(SENTINEL_TEXT)
    )
    parsed = non_empty_records.select(inline(array(fields)))
    return parsed.filter(
        assert_true(isnull(SENTINEL_TEXT), error_message).isNull()
    ).drop(SENTINEL_TEXT)


def _parse_column(table: str, name: str, data_type: str) -> Column:
    raw_value = col(quoted(name))
    if data_type == TEXT:
        return raw_value
    parsed_value = when(
        raw_value.rlike(TYPE_PATTERNS[data_type]), raw_value.try_cast(data_type)
    )
    error_message = concat(
        lit(f"{table}: column {name} is not of type {data_type}: "), raw_value
    )
    return when(
        raw_value.isNotNull(), coalesce(parsed_value, raise_error(error_message))
    )
