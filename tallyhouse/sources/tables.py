"""Source tables read with their declared schema, columns bound by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class SchemaMismatch(ValueError):
    """A source table lacks a declared column or has it with another type."""


# Errors of reading a folder that was never written.
NOTHING_THERE = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """An empty typed table, known to be empty when a query is planned, so that it costs no tasks."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]).where("false")


def conform(df: DataFrame, schema: StructType, table: str = "source") -> DataFrame:
    """Bind ``df`` to ``schema`` by column name.

    A missing declared column fails with its name; a column of another type
    fails too; extra columns are dropped. Values are not touched.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in actual]
    if missing:
        raise SchemaMismatch(f"{table}: missing declared column(s) {', '.join(missing)}")
    wrong = [f"{f.name} ({actual[f.name].simpleString()} instead of {f.dataType.simpleString()})"
             for f in schema.fields if actual[f.name] != f.dataType]
    if wrong:
        raise SchemaMismatch(f"{table}: column type mismatch: {', '.join(wrong)}")
    return df.select(*[F.col(f.name) for f in schema.fields])


def read_source(spark: SparkSession, path: str, schema: StructType, table: str | None = None) -> DataFrame:
    """Read a Parquet source and bind it to ``schema`` by name.

    Parquet files split into many tasks on their own, so the scan runs in
    parallel; filters and the column list reach the scan.
    """
    return conform(spark.read.parquet(path), schema, table or path)


def schema_report(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """One row per declared and per undeclared column with its status.

    ``status`` is ``ok``, ``missing``, ``type_mismatch`` or ``extra``. Only the
    table's schema is read, never its rows.
    """
    spark = df.sparkSession
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    rows = []
    for f in schema.fields:
        expected = f.dataType.simpleString()
        got = actual.get(f.name)
        status = "missing" if got is None else ("ok" if got == expected else "type_mismatch")
        rows.append((table_name, f.name, expected, got, status))
    declared = {f.name for f in schema.fields}
    rows += [(table_name, name, None, typ, "extra") for name, typ in actual.items() if name not in declared]
    return spark.createDataFrame(
        rows, "table_name STRING, column_name STRING, expected_type STRING, actual_type STRING, status STRING")
