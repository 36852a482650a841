"""File sinks and sources: Parquet, JSON, text and CSV with exact round trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import ArrayType, MapType, StructType

from textlens.sources.tables import check_files

# Timestamps without time zone, written to the microsecond.
TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def texts_frame(
    spark: SparkSession, texts, id_col: str = "text_id", text_col: str = "text"
) -> DataFrame:
    """A two-column table ``(id, text)`` from literal texts, ids numbered from 0 in order.

    This is how a caller hands a few texts (one request, a test, a notebook)
    to the table operators; nulls are kept as null texts. Data already in
    files should be read with the table readers instead.
    """
    rows = [(i, None if t is None else str(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, f"{id_col} bigint, {text_col} string")


def user_table_name(user: str | None, name: str) -> str:
    """Upper-cased user followed by the upper-cased name; a missing user counts as ''."""
    return (user or "").upper() + name.upper()


def write_user_parquet(df: DataFrame, location: str, user: str | None, name: str) -> tuple[str, str]:
    """Overwrite ``<location>/<USER><NAME>.parquet``; returns ``(name, path)``."""
    table_name = user_table_name(user, name)
    path = f"{location.rstrip('/')}/{table_name}.parquet"
    df.write.mode("overwrite").parquet(path)
    return table_name, path


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """JSON lines, one object per row; null fields are left out and read back as null."""
    df.write.mode(mode).option("timestampNTZFormat", TIMESTAMP_NTZ_FORMAT).json(path)


def read_json(spark: SparkSession, path: str, schema: StructType, multi_line: bool = False) -> DataFrame:
    """Read JSON with a declared schema; fields not in it are ignored.

    With ``multi_line`` every file is one JSON document (an object or an array
    of objects) that may span many lines.
    """
    return (
        spark.read.schema(schema)
        .option("multiLine", multi_line)
        .option("recursiveFileLookup", True)
        .option("timestampNTZFormat", TIMESTAMP_NTZ_FORMAT)
        .json(path)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (``value``); LF, CR LF and lone CR all end a line."""
    return spark.read.option("recursiveFileLookup", True).text(path)


def append_lines(values: Column, df: DataFrame, path: str) -> None:
    """Append one line per row to a text folder (never overwriting)."""
    df.select(values.alias("value")).write.mode("append").text(path)


def scalar_columns(df: DataFrame) -> DataFrame:
    """Drop array, map and struct columns."""
    nested = (ArrayType, MapType, StructType)
    return df.select(*[f.name for f in df.schema.fields if not isinstance(f.dataType, nested)])


_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_NTZ_FORMAT,
}


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    """Overwrite a CSV folder with a header; nested columns are dropped first.

    Values holding quotes, separators or line breaks are quoted, so the folder
    reads back exactly with :func:`read_csv`. ``single_file`` merges the
    output into one file and should be kept for small results.
    """
    flat = scalar_columns(df)
    if single_file:
        flat = flat.coalesce(1)
    flat.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
    return flat


# When reading, an unquoted empty field is null and a quoted empty field ("") is ''.
# The parser reports unquoted empties as the null marker, which no real value equals.
_READ_NULL_MARKER = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS)
        .option("nullValue", _READ_NULL_MARKER)
        .option("multiLine", True)
        .csv(path)
    )


def read_checked(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet with a declared schema, refusing it if any file's stored schema differs."""
    check_files(spark, path, schema)
    return spark.read.schema(schema).parquet(path)
