"""Explicit schemas, checked readers and idempotent writers.

The log, the catalogue and the submission template are read with fixed
schemas. Parquet and headered CSV are both accepted; in either case the
stored column names are checked against the schema before any data is read,
so a renamed or missing column fails fast instead of turning into NULLs.

Writers overwrite their target path, so a job that is stopped and rerun
replaces its output instead of appending a second copy.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

EVENT_LOG_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType(), False),
        T.StructField("session_id", T.StringType(), False),
        T.StructField("timestamp", T.LongType(), False),
        T.StructField("step", T.IntegerType(), False),
        T.StructField("action_type", T.StringType(), False),
        T.StructField("reference", T.StringType(), True),
        T.StructField("platform", T.StringType(), False),
        T.StructField("city", T.StringType(), False),
        T.StructField("device", T.StringType(), False),
        T.StructField("current_filters", T.StringType(), True),
        T.StructField("impressions", T.StringType(), True),
        T.StructField("prices", T.StringType(), True),
    ]
)

ITEM_METADATA_SCHEMA = T.StructType(
    [
        T.StructField("item_id", T.LongType(), False),
        T.StructField("properties", T.StringType(), True),
    ]
)

SUBMISSION_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType(), False),
        T.StructField("session_id", T.StringType(), False),
        T.StructField("timestamp", T.LongType(), False),
        T.StructField("step", T.IntegerType(), False),
    ]
)


def _format_of(path: str, fmt: str | None) -> str:
    if fmt:
        return fmt
    return "csv" if path.rstrip("/").endswith(".csv") else "parquet"


def read_table(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str | None = None
) -> DataFrame:
    """Read ``path`` with ``schema``, after checking its stored column names.

    Columns the schema does not name are ignored; a column the schema needs but
    the file lacks raises ``ValueError``. Only file metadata is touched by the
    check.
    """
    fmt = _format_of(path, fmt)
    if fmt == "csv":
        header = spark.read.option("header", True).csv(path).columns
    else:
        header = spark.read.format(fmt).load(path).columns
    missing = [f.name for f in schema.fields if f.name not in header]
    if missing:
        raise ValueError(f"{path} lacks columns {missing}; found {header}")
    if fmt == "csv":
        df = (
            spark.read.option("header", True)
            .option("mode", "FAILFAST")
            .option("quote", '"')
            .option("escape", '"')
            .schema(T.StructType([_loose(schema, c) for c in header]))
            .csv(path)
        )
    else:
        df = spark.read.format(fmt).load(path)
    cols = []
    for field in schema.fields:
        cols.append(df[field.name].cast(field.dataType).alias(field.name))
    return df.select(*cols)


def _loose(schema: T.StructType, name: str) -> T.StructField:
    """Field for a CSV header column: typed if the schema names it, else text."""
    for field in schema.fields:
        if field.name == name:
            return T.StructField(name, field.dataType, True)
    return T.StructField(name, T.StringType(), True)


def read_event_log(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """One split of the action log (train or test), with the fixed schema."""
    return read_table(spark, path, EVENT_LOG_SCHEMA, fmt)


def read_item_metadata(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The item catalogue: one row per hotel and its pipe-delimited properties."""
    return read_table(spark, path, ITEM_METADATA_SCHEMA, fmt)


def read_submission_template(
    spark: SparkSession, path: str, fmt: str | None = None
) -> DataFrame:
    """The targets to answer; extra columns of the file are ignored."""
    return read_table(spark, path, SUBMISSION_SCHEMA, fmt)


def write_table(
    df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet"
) -> None:
    """Write ``df`` to ``path``, replacing whatever a previous run left there."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Headered, comma-separated output with no index column.

    The answer is a directory of part files, as Spark writes it; rows are not
    funnelled through one task.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """What ``write_csv`` wrote."""
    reader = spark.read.schema(schema).option("header", True)
    return reader.option("quote", '"').option("escape", '"').csv(path)


def exists(spark: SparkSession, name: str) -> bool:
    """Whether there is a file or folder ``name``, on any storage that Spark reads."""
    path = spark._jvm.org.apache.hadoop.fs.Path(name)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def is_file(spark: SparkSession, name: str) -> bool:
    """Whether ``name`` is one file and not a folder of files."""
    path = spark._jvm.org.apache.hadoop.fs.Path(name)
    system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return system.exists(path) and system.getFileStatus(path).isFile()


def stored_bytes(spark: SparkSession, name: str) -> int:
    """Size of the file ``name``, or of all files in the folder ``name``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(name)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(path).getLength()


def data_path(spark: SparkSession, data_dir: str, table: str) -> str:
    """Location of ``table`` under ``data_dir``: parquet if present, else CSV."""
    parquet = os.path.join(data_dir, f"{table}.parquet")
    csv = os.path.join(data_dir, f"{table}.csv")
    if not exists(spark, parquet) and exists(spark, csv):
        return csv
    return parquet
