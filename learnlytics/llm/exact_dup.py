"""Exact duplicates by composable polynomial fingerprints.

A text is cut into chunks of fixed size.  Each chunk is a polynomial of its bytes, taken at
a few points modulo a prime.  Chunk values don't depend on each other, so many are computed
at once.  Shifting each by the length of the text behind it and adding them up gives the
fingerprint of the whole, however long it is.

Equal fingerprints are no proof.  Texts that share one are compared chunk by chunk: the
smallest and the largest chunk at each place must be the same.  Tasks compare what they hold
first, so thousands of copies cost the shuffle no more than one copy for each task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.llm.common import likely_in, read_table, size_slices, store

PRIME = (1 << 31) - 1
CHUNK = 1 << 16
#: Where polynomials are evaluated: any four numbers below the prime.
POINTS = (1_203_984_211, 764_513_909, 1_899_120_587, 318_274_003)
#: Runs of white space other than a single space.
GAPS = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
KEYS = ["n_bytes", "key_a", "key_b"]


def power(point: int, exponents: np.ndarray) -> np.ndarray:
    """``point`` to each of the powers, modulo the prime."""
    out, exponents = np.ones(len(exponents), np.int64), exponents.copy()
    while exponents.any():
        out = np.where(exponents & 1, out * point % PRIME, out)
        point, exponents = point * point % PRIME, exponents >> 1
    return out


def fingerprints(data: np.ndarray, sizes: np.ndarray, points: tuple[int, ...] = POINTS) -> np.ndarray:
    """One row for each text of ``data`` (the bytes of all texts) with its value at each point."""
    n_chunks = -(-sizes // CHUNK)
    text = np.repeat(np.arange(len(sizes)), n_chunks)
    ends = np.cumsum(sizes)
    number = np.arange(len(text)) - np.repeat(np.cumsum(n_chunks) - n_chunks, n_chunks)
    starts = (ends - sizes)[text] + number * CHUNK
    stops = np.minimum(starts + CHUNK, ends[text])
    out = np.zeros((len(sizes), len(points)), np.int64)
    values = np.empty((len(points), len(text)), np.int64)
    tables = [power(point, np.arange(CHUNK)) for point in points]
    for a, b in size_slices(stops - starts, 1 << 20):
        low, high = starts[a], stops[b - 1]
        bytes_ = data[low:high] + np.int64(1)
        behind = np.repeat(stops[a:b], (stops - starts)[a:b]) - np.arange(low + 1, high + 1)
        for k, table in enumerate(tables):
            values[k, a:b] = np.add.reduceat(bytes_ * table[behind], starts[a:b] - low) % PRIME
    for k, point in enumerate(points):
        np.add.at(out[:, k], text, values[k] * power(point, ends[text] - stops) % PRIME)
    return out % PRIME


def _fingerprinted(texts: DataFrame, points: tuple[int, ...], keep: bool) -> DataFrame:
    """Replaces the last column, a binary text, by its fingerprint; ``keep`` keeps the text too."""
    names = texts.columns if keep else texts.columns[:-1]
    schema = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in texts.schema if f.name in names),
                        *(f"{key} long" for key in KEYS)])

    def run(batches):
        for batch in batches:
            column = batch.columns[-1]
            sizes = pc.binary_length(column).to_numpy().astype(np.int64)
            values = np.zeros((len(sizes), len(points)), np.int64)
            for a, b in size_slices(sizes, 1 << 22):
                whole = b"".join(column.slice(a, b - a).to_numpy(zero_copy_only=False))
                values[a:b] = fingerprints(np.frombuffer(whole, np.uint8), sizes[a:b], points)
            half = len(points) // 2
            keys = [(values[:, k] << 31) + values[:, k + half] for k in range(half)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(names)], pa.array(sizes), *map(pa.array, keys)],
                                             names=[*names, *KEYS])

    return texts.mapInArrow(run, schema)


def _mixed_fingerprints(docs: DataFrame, repeated: DataFrame, points: tuple[int, ...]) -> DataFrame:
    """Those of the repeated fingerprints that different texts share."""
    texts = likely_in(_fingerprinted(docs.select("normal"), points, keep=True), repeated, *KEYS)
    chunks = F.transform(F.sequence(F.lit(0), F.floor(F.col("n_bytes") / CHUNK).cast("int")),
                         lambda i: F.substring("normal", i * CHUNK + 1, F.lit(CHUNK)))
    return (texts.select(*KEYS, F.posexplode(chunks).alias("at", "chunk")).groupBy(*KEYS, "at")
            .agg(F.min("chunk").alias("low"), F.max("chunk").alias("high"))
            .filter("low <> high").select(KEYS).distinct())


def find_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", points: tuple[int, ...] = POINTS) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    Texts are equal if they are the same after each run of ASCII white space became one
    space.  A null text equals an empty one.  The row with the smallest ``doc_id`` stays; a
    null id comes last.  Of rows that repeat an id and its text, one stays.  An even number of
    ``points`` is expected.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"),
                       F.regexp_replace(F.coalesce(F.col(text), F.lit("")), GAPS, " ").cast("binary").alias("normal"))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.sha2("normal", 256).alias("text_sha256"), "normal")
    every = store(_fingerprinted(rows, points, keep=False), "fingerprints")
    repeated = every.groupBy(*KEYS).count().filter("count > 1")
    mixed = store(_mixed_fingerprints(docs, repeated, points), "mixed-fingerprints")
    # different texts of one fingerprint are told apart by another kind of hash
    every = every.join(mixed.withColumn("mixed", F.lit(True)), KEYS, "left").withColumn(
        "part", F.when(F.col("mixed"), F.col("text_sha256")).otherwise(""))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row"))
    # from a stored table, the join can split a group of very many copies over tasks
    groups = store(every.groupBy(*KEYS, "part").agg(F.count("*").alias("group_size"), first.alias("first")), "copy-groups")
    return every.join(groups, [*KEYS, "part"]).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"),
        "text_sha256")


def distinct_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, which of the documents with its text stays."""
    return find_copies(read_table(spark, base_dir, "documents"))
