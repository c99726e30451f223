"""Table writers: partitioned writes, partition replacement and lineage cuts.

Without a transactional table format, a job that replaces a table it also reads writes
a new version beside the old one.  Readers take the newest version that is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learnlytics.session import ensure_checkpoint_dir


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and drop its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> None:
    writer = df.write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace exactly the partitions present in ``df``; other partitions stay."""
    (df.write.mode("overwrite").format("parquet")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).save(path))


def read_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def _files(spark: SparkSession, path: str):
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def current_version(spark: SparkSession, path: str) -> int:
    """Number of the newest complete version of a versioned table; 0 if there is none.

    Spark marks a finished write with a ``_SUCCESS`` file, so a stopped write doesn't count.
    """
    jpath, fs = _files(spark, path)
    if not fs.exists(jpath):
        return 0
    names = [s.getPath().getName() for s in fs.listStatus(jpath)]
    done = [int(n.removeprefix("version=")) for n in names
            if n.startswith("version=") and path_exists(spark, f"{path}/{n}/_SUCCESS")]
    return max(done, default=0)


def read_version(spark: SparkSession, path: str, schema) -> DataFrame:
    """The newest complete version of a versioned table; empty if there is none."""
    version = current_version(spark, path)
    return read_parquet(spark, f"{path}/version={version}", schema) if version else spark.createDataFrame([], schema)


def replace_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as the next version of the table at ``path``.

    Earlier versions stay as they are, so ``df`` may be computed from the current one,
    and a write that stops midway leaves the current one in place.  The next write
    takes the place of what a stopped one left.
    """
    write_table(df, f"{path}/version={current_version(df.sparkSession, path) + 1}")
