"""Token-id files: documents encoded, compressed with a shared frequency table, and read back.

A store is a folder with two Parquet tables.  ``frequencies`` has the table shared by all
blocks.  ``blocks`` has one row for each run of whole documents in ascending id order, of
about a quarter of a million tokens: the ids and token counts of its documents, the position of its
first token in the corpus, the compressed stream, its checkpoints, and a checksum of the
token ids.  Each block decodes on its own.
"""

from __future__ import annotations

import contextlib
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.llm import rans
from learnlytics.llm.common import read_table, size_slices, store
from learnlytics.llm.pieces import byte_level_encoder
from learnlytics.session import checkpoint_subdir

BLOCK_TOKENS = 1 << 18
#: Bytes of text encoded at a time.
SLICE = 1 << 21
RAW = "part int, block int, offset long, doc_ids array<long>, lengths array<int>, ids binary"
BLOCKS = ("part int, block int, start long, doc_ids array<long>, lengths array<int>, n_lanes int, stream binary, "
          "states binary, positions array<long>, crc32 long")


def single_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The rows of all batches, one in memory at a time."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


@contextlib.contextmanager
def small_batches(spark: SparkSession, most_bytes: int = 1 << 24) -> Iterator[None]:
    """Send rows to Python in batches of fewer bytes, as a block is a long row."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, most_bytes)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _tokenize(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Blocks of uncompressed ids in ascending doc_id order; ``offset`` counts the part's earlier ids."""
    def run(batches) -> Iterator[pa.RecordBatch]:
        encoder, part, block, offset = byte_level_encoder(tokenizer_path), TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            texts = batch.column(1).fill_null("")
            for a, b in size_slices(pc.binary_length(texts).to_numpy(), SLICE):
                ids, n = encoder(texts.slice(a, b - a))
                ids, n = np.insert(ids, np.cumsum(n), end_id), n + 1
                ends = np.cumsum(n)
                for c, d in size_slices(n, BLOCK_TOKENS):
                    mine = ids[ends[c] - n[c]:ends[d - 1]]
                    row = ([part], [block], [offset], [batch.column(0).slice(a + c, d - c)], [n[c:d]], [mine.tobytes()])
                    yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(row, kinds)], names=names)
                    block, offset = block + 1, offset + len(mine)

    names = ["part", "block", "offset", "doc_ids", "lengths", "ids"]
    kinds = (pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary())
    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(run, RAW)


def _count(blocks: DataFrame) -> np.ndarray:
    """How often each id occurs; the driver gets one row for each token of the vocabulary."""
    def run(batches):
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                now = np.bincount(np.frombuffer(ids.as_buffer(), np.uint32))
                total = np.pad(total, (0, max(0, len(now) - len(total))))
                total[:len(now)] += now
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"token": pa.array(seen, pa.int32()), "n": pa.array(total[seen], pa.int64())})

    found = blocks.select("ids").mapInArrow(run, "token int, n long").groupBy("token").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(found["token"].max()) + 1 if len(found) else 1, np.int64)
    counts[found["token"]] = found["n"]
    return counts


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Write the token ids of ``docs`` (doc_id, text) as a store at ``path``.

    Every document ends with ``end_id``; a null text has that id only.  Documents with
    equal ids stand next to each other, ordered by text.
    """
    spark = docs.sparkSession
    with small_batches(spark):
        raw = store(_tokenize(docs.select("doc_id", "text"), tokenizer_path, end_id), "token-ids")
        counts = _count(raw)
    spark.createDataFrame([(int(t), int(counts[t])) for t in np.flatnonzero(counts)], "token int, n long").coalesce(1).write.parquet(
        f"{path}/frequencies")
    table = rans.make_table(counts)
    # one row for each task of the tokenizing stage
    sizes = raw.groupBy("part").agg(F.sum(F.octet_length("ids") / 4).cast("long").alias("n")).orderBy("part").toPandas()
    starts = dict(zip(sizes["part"].tolist(), (sizes["n"].cumsum() - sizes["n"]).tolist()))

    def run(batches):
        for row in single_rows(batches):
            ids = np.frombuffer(row["ids"], np.uint32)
            stream, states, positions = rans.encode(ids, table)
            yield pa.RecordBatch.from_pylist([{
                "part": row["part"], "block": row["block"], "start": starts[row["part"]] + row["offset"],
                "doc_ids": row["doc_ids"], "lengths": row["lengths"], "n_lanes": states.shape[1],
                "stream": stream.tobytes(), "states": states.tobytes(), "positions": positions.tolist(),
                "crc32": zlib.crc32(row["ids"])}], schema=schema)

    schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("lengths", pa.list_(pa.int32())), ("n_lanes", pa.int32()), ("stream", pa.binary()),
                        ("states", pa.binary()), ("positions", pa.list_(pa.int64())), ("crc32", pa.int64())])
    with small_batches(spark):
        raw.mapInArrow(run, BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")


def read_tokens(spark: SparkSession, path: str, digest_only: bool = False) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32, ids) of every document of a store.

    ``digest_only`` leaves ``ids`` null.  A block that doesn't match its checksum raises an error.
    """
    # the table has at most one row for each token of the vocabulary
    found = spark.read.parquet(f"{path}/frequencies").toPandas()
    counts = np.zeros(int(found["token"].max()) + 1 if len(found) else 1, np.int64)
    counts[found["token"]] = found["n"]
    table = rans.make_table(counts)

    def run(batches):
        for row in single_rows(batches):
            lengths = np.array(row["lengths"], np.int64)
            states = np.frombuffer(row["states"], np.uint64).reshape(-1, row["n_lanes"])
            ids = rans.decode(np.frombuffer(row["stream"], np.uint32), states, row["positions"], int(lengths.sum()), table)
            if zlib.crc32(ids) != row["crc32"]:
                raise ValueError(f"checksum of block {row['part']}/{row['block']} doesn't match")
            ends = np.cumsum(lengths)
            each = [ids[e - n:e] for e, n in zip(ends, lengths)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - lengths), pa.array(lengths),
                 pa.array([zlib.crc32(x) for x in each], pa.int64()),
                 pa.nulls(len(each), pa.list_(pa.int32())) if digest_only
                 else pa.array([x.view(np.int32) for x in each], pa.list_(pa.int32()))],
                names=["doc_id", "start", "n_tokens", "ids_crc32", "ids"])

    return spark.read.parquet(f"{path}/blocks").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long, ids array<int>")


def tokenized_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token ids, read the files back, and report each document's place and checksum."""
    path = checkpoint_subdir(spark, "token-store")
    write_tokens(read_table(spark, base_dir, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 2)
    return read_tokens(spark, path, digest_only=True).drop("ids")
