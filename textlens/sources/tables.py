"""Reading input tables with their declared schema."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from textlens.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """Raised when stored files do not carry the declared schema."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _shape(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name.lower(), f.dataType.simpleString()) for f in schema.fields]


def check_schema(found: StructType, declared: StructType, where: str) -> None:
    if _shape(found) != _shape(declared):
        raise SchemaMismatch(
            f"{where}: stored schema {found.simpleString()} "
            f"differs from declared {declared.simpleString()}"
        )


def stored_files(spark: SparkSession, path: str) -> DataFrame:
    """``(path, modificationTime, length)`` of every data file under ``path``; no content is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return files.select("path", "modificationTime", "length")


def check_files(spark: SparkSession, path: str, declared: StructType) -> None:
    """Refuse a Parquet folder if the schema stored in any of its files differs from ``declared``.

    Only footers are read, several at a time.
    """
    names = [r["path"] for r in stored_files(spark, path).select("path").collect()]
    with ThreadPoolExecutor(16) as pool:
        for name, schema in zip(names, pool.map(lambda n: spark.read.parquet(n).schema, names)):
            check_schema(schema, declared, name)


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, check: bool = False
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema.

    With ``check=True`` the footers of all files are compared with the declared
    schema first (a metadata read, no data scan) and a mismatch raises.
    """
    path = table_path(data_dir, name)
    declared = SCHEMAS.get(name)
    if declared is None:
        return spark.read.parquet(path)
    if check:
        check_files(spark, path, declared)
    return spark.read.schema(declared).parquet(path)
