"""Shared pieces: reading the document table, derived tables in shared storage, text batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.session import checkpoint_subdir

#: Bits of the bitmap of ``likely_in`` (16 MB).
MARKS = 1 << 27
#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def store(df: DataFrame, name: str, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    Later steps then start from files that outlive any executor, and a table that
    several branches read is computed once.

    Name ``rows_per_file`` for rows of megabytes: Parquet's writers and readers hold a
    hundred rows or more of a file in memory at once, however large they are.
    """
    path = checkpoint_subdir(df.sparkSession, name)
    df.write.options(compression="zstd", maxRecordsPerFile=rows_per_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_slices(texts: list[str], most_chars: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Cut a batch into runs of rows of about ``most_chars`` characters (one row at least)."""
    start, held = 0, 0
    for i, text in enumerate(texts):
        if held and held + len(text) > most_chars:
            yield start, i
            start, held = i, 0
        held += len(text)
    if start < len(texts):
        yield start, len(texts)


def size_slices(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Cut rows of these sizes into runs of about ``most`` together (one row at least)."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
        yield start, end
        start = end


def likely_in(rows: DataFrame, needed: DataFrame, *keys: str) -> DataFrame:
    """Rows whose ``keys`` may be in ``needed``: all that are, and few others.

    The keys are marked in a bitmap of ``MARKS`` bits, which travels to every task, so most
    other rows stay out of the shuffle.
    """
    mark = F.pmod(F.xxhash64(*keys), F.lit(MARKS))
    part, bit = F.bitmap_bucket_number(mark), F.bitmap_bit_position(mark)
    bitmap = needed.groupBy(part.alias("_part")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (bit / 8).cast("int") + 1, 1)), 16, 10).cast("int")
    return (rows.join(F.broadcast(bitmap), part == F.col("_part"))
            .filter(F.getbit(byte, (bit % 8).cast("int")) == 1).select(rows.columns))


def group_key(column: str) -> Column:
    """A never-null key that keeps code point order and puts null last."""
    return F.coalesce(F.concat(F.lit("0"), F.col(column)), F.lit("1"))
