"""Small helpers shared by the corpus operators: row identity, stored steps, free column names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.session import job_dir


#: Folders that ``stored`` has made in this process, by the identity of the table that reads them.
_folders: dict[int, str] = {}


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the cluster's shared folder and read it back.

    Later steps then start from files that outlive any executor instead of recomputing ``df``.
    """
    path = job_dir(df.sparkSession, name) + "/data"
    df.write.option("compression", "zstd").parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[id(table)] = path
    return table


def release(*tables: DataFrame) -> None:
    """Delete the files of ``tables``, which ``stored`` has returned and no later step reads.

    Spark deletes the shuffle files of finished steps when the driver collects its garbage, which it is asked to do.
    """
    spark = tables[0].sparkSession
    for table in tables:
        path = spark._jvm.org.apache.hadoop.fs.Path(_folders.pop(id(table)))
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    spark._jvm.System.gc()


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it (in any case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def row_key(*columns: str) -> Column:
    """One 64-bit key for the values of a row; nulls count as values, equal rows share the key."""
    parts = [part for c in columns for part in (F.col(c), F.col(c).isNull())]
    return F.xxhash64(*parts)


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
