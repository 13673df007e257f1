"""Reading raw and layered tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from almoner.session import use_utc
from almoner.tables import BY_NAME, Table


def _conform_column(df: DataFrame, name: str, dtype: T.DataType) -> Column:
    if name not in df.columns:
        return F.lit(None).cast(dtype).alias(name)
    current = df.schema[name].dataType
    if current == dtype:
        return F.col(name)
    return F.col(name).try_cast(dtype).alias(name)


def conform_schema(df: DataFrame, table: str | Table) -> DataFrame:
    """Bind a frame to a table's declared columns by name.

    Values that cannot be read as the declared type, and columns the input lacks,
    become NULL; extra input columns are dropped. Timestamps without a time zone
    are read as UTC.
    """
    spec = BY_NAME[table] if isinstance(table, str) else table
    return df.select(*[_conform_column(df, n, t) for n, t in spec.columns])


def table_path(root: str, name: str) -> str:
    """Raw tables are stored as ``<root>/<name>.parquet`` (a file or a folder of parts)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table, read with its declared schema: a column that older files lack is NULL in their rows only."""
    use_utc(spark)
    return spark.read.schema(BY_NAME[name].schema).parquet(table_path(root, name))


def scan_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a silver or gold table back; an explicit schema lets an empty table be read."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    return scan_parquet(spark, path) if path_exists(spark, path) else None


class RawTables:
    """Lazy access to the raw tables under one folder, e.g. ``RawTables(spark, root).donations``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        use_utc(spark)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in BY_NAME:
            raise AttributeError(name)
        return read_raw(self.spark, self.root, name)
