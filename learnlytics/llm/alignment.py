"""Align the tokens of two tokenizers over the same texts.

Tokens and bytes form a sparse incidence matrix: a token's row holds the bytes that it
covers.  The product of one tokenizer's matrix with the transpose of the other's links every
two tokens that overlap, with the number of bytes they share.  Places where tokens of both
end cut the bytes into groups, and the same product over groups links the tokens that
together spell the same bytes.

Corpus-wide counts of linked ids come from slices of documents.  A slice sends each pair of
ids once, with its number of documents, and gets the pair's corpus-wide count back once.
Common pairs so cost no more rows than slices.
"""

from __future__ import annotations

import functools
import hashlib
import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnlytics.llm.common import read_table, size_slices, store
from learnlytics.llm.pieces import byte_level_encoder, sentencepiece_encoder, take_ragged

#: Bytes of text whose links are counted together.
SLICE = 1 << 21
#: Slices in one file; each takes several megabytes.
SLICES_PER_FILE = 4
ID_BITS = 32


class Csr(NamedTuple):
    """A sparse matrix of ones: row i has them in columns[starts[i]:starts[i + 1]]."""

    starts: np.ndarray
    columns: np.ndarray
    width: int


def transpose(m: Csr) -> Csr:
    rows = np.repeat(np.arange(len(m.starts) - 1), np.diff(m.starts))
    order = np.argsort(m.columns, kind="stable")
    return Csr(np.append(0, np.cumsum(np.bincount(m.columns, minlength=m.width))), rows[order], len(m.starts) - 1)


def multiply(a: Csr, b: Csr) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, column, value) of the product, row by row.

    Each entry (i, k) of ``a`` adds row k of ``b`` to row i of the product.
    """
    sizes = np.diff(b.starts)[a.columns]
    rows = np.repeat(np.repeat(np.arange(len(a.starts) - 1), np.diff(a.starts)), sizes)
    cells = rows * b.width + b.columns[take_ragged(b.starts[a.columns], sizes)]
    if (cells[1:] < cells[:-1]).any():
        cells.sort()
    first = np.flatnonzero(np.append(True, cells[1:] != cells[:-1])[:len(cells)])
    return *np.divmod(cells[first], max(b.width, 1)), np.diff(np.append(first, len(cells)))


class Alignment(NamedTuple):
    """Links between tokens by their places: overlaps with shared bytes, and tokens that share a group."""

    overlaps: tuple[np.ndarray, np.ndarray, np.ndarray]
    links: tuple[np.ndarray, np.ndarray]
    group_a: np.ndarray
    group_b: np.ndarray


def align(sizes_a: np.ndarray, sizes_b: np.ndarray) -> Alignment:
    """Align two runs of tokens, given by their sizes in bytes, that spell the same bytes."""
    ends_a, ends_b = np.cumsum(sizes_a), np.cumsum(sizes_b)
    n_bytes = int(sizes_a.sum())
    over_bytes = [Csr(np.append(0, ends), np.arange(n_bytes), n_bytes) for ends in (ends_a, ends_b)]
    overlaps = multiply(over_bytes[0], transpose(over_bytes[1]))
    cuts = ends_a[np.append(ends_b, -1)[np.searchsorted(ends_b, ends_a)] == ends_a]
    group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
    over_groups = [Csr(np.arange(len(g) + 1), g, len(cuts)) for g in (group_a, group_b)]
    return Alignment(overlaps, multiply(over_groups[0], transpose(over_groups[1]))[:2], group_a, group_b)


def row_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums over runs of these sizes, 0 for empty ones."""
    return np.diff(np.append(0, np.cumsum(values))[np.append(0, np.cumsum(sizes))])


class Spelling:
    """The bytes of each id of a tokenizer."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.array([len(t) for t in tokens])
        self.starts, self.data = np.cumsum(self.sizes) - self.sizes, np.frombuffer(b"".join(tokens), np.uint8)

    def __call__(self, ids: np.ndarray) -> np.ndarray:
        return self.data[take_ragged(self.starts[ids], self.sizes[ids])]


class Aligner:
    """Encodes texts with both tokenizers and aligns the tokens."""

    def __init__(self, byte_level_path: str, sentencepiece_path: str):
        self.encoders = byte_level_encoder(byte_level_path, True, True), sentencepiece_encoder(sentencepiece_path)
        tokens = [e.token_bytes() for e in self.encoders]
        self.spelling = [Spelling(t) for t in tokens]
        # how each id is written, with the sign behind it: within its side, and at the end of it
        self.written = np.array([f"{i}{sign}" for t, end in zip(tokens, "|;") for sign in ("," + end) for i in range(len(t))], object)
        self.offsets = np.cumsum([0, len(tokens[0]), len(tokens[0]), len(tokens[1])])

    def encode(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """(ids, ids of each text) of both tokenizers; none for texts that either spells otherwise."""
        coded = [e(texts) for e in self.encoders]
        data = np.frombuffer(b"".join(pc.binary_join_element_wise(" ", texts, "").cast(pa.binary()).to_numpy(zero_copy_only=False)), np.uint8)
        sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
        good = sizes > 1
        for (ids, n), spelling in zip(coded, self.spelling):
            good &= row_sums(spelling.sizes[ids], n) == sizes
        kept = data[np.repeat(good, sizes)]
        same = good.copy()
        for (ids, n), spelling in zip(coded, self.spelling):
            same[good] &= row_sums(spelling(ids[np.repeat(good, n)]) != kept, sizes[good]) == 0
        return [(ids[np.repeat(same, n)].astype(np.int64), np.where(same, n, 0)) for ids, n in coded]

    def write_groups(self, ids: list[np.ndarray], found: Alignment, tokens: np.ndarray) -> list[str]:
        """The groups of each text as "a1,a2|b1;a3|b2,b3", for texts of so many tokens of both kinds."""
        last = [np.append(g[1:] != g[:-1], True)[:len(g)] for g in (found.group_a, found.group_b)]
        codes = np.concatenate([i + self.offsets[2 * side + end.astype(int)] for side, (i, end) in enumerate(zip(ids, last))])
        order = np.argsort(np.concatenate([2 * found.group_a, 2 * found.group_b + 1]), kind="stable")
        written, ends = self.written[codes[order]].tolist(), np.cumsum(tokens).tolist()
        return ["".join(written[a:b])[:-1] for a, b in zip([0, *ends], ends)]


@functools.cache
def load_aligner(byte_level_path: str, sentencepiece_path: str) -> Aligner:
    return Aligner(byte_level_path, sentencepiece_path)


#: A slice of documents: lists of one value for each document, the links of all documents one after
#: the other (place in ``pairs`` and how often), and the distinct pairs of linked ids.
SLICES = ("slice long, doc_id array<long>, n_a array<int>, n_b array<int>, n_groups array<int>, n_overlaps array<long>, "
          "n_links array<long>, groups_sha256 array<string>, n_cells array<int>, cell_pair array<int>, cell_n array<int>, "
          "pairs array<long>, pair_docs array<int>")


ALIGNED = T.StructType([T.StructField(name, T.StringType() if name == "groups_sha256" else T.LongType()) for name in (
    "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_overlaps")])


def _align_slice(doc_ids: pa.Array, texts: pa.Array, aligner: Aligner) -> dict:
    (ids_a, n_a), (ids_b, n_b) = aligner.encode(texts)
    found = align(aligner.spelling[0].sizes[ids_a], aligner.spelling[1].sizes[ids_b])
    doc = np.repeat(np.arange(len(texts)), n_a)
    at_a, at_b = found.links
    pairs, pair = np.unique((ids_a[at_a] << ID_BITS) + ids_b[at_b], return_inverse=True)
    cells, cell_n = np.unique(doc[at_a] * max(len(pairs), 1) + pair, return_counts=True)
    cell_doc, cell_pair = np.divmod(cells, max(len(pairs), 1))
    count = functools.partial(np.bincount, minlength=len(texts))
    first = np.append(True, found.group_a[1:] != found.group_a[:-1])[:len(doc)]
    written = aligner.write_groups([ids_a, ids_b], found, n_a + n_b)
    return {"doc_id": doc_ids, "n_a": n_a, "n_b": n_b, "n_groups": count(doc[first]), "n_overlaps": count(doc[found.overlaps[0]]),
            "n_links": count(doc[at_a]), "groups_sha256": [hashlib.sha256(w.encode()).hexdigest() if w else "" for w in written],
            "n_cells": count(cell_doc), "cell_pair": cell_pair, "cell_n": cell_n, "pairs": pairs,
            "pair_docs": np.bincount(cell_pair, minlength=len(pairs))}


def align_tokenizers(docs: DataFrame, byte_level_path: str, sentencepiece_path: str, doc_id: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """How the tokens of two tokenizers match in every row of ``docs``.

    Texts are read with a space before them and special tokens as plain text.  The columns:
    doc_id; n_a and n_b, tokens of the byte-level and the sentencepiece tokenizer; n_groups,
    shortest stretches where both end; n_overlaps, pairs of tokens that share bytes; n_links,
    pairs that share a group; n_best, links whose pair of ids is in as many documents as any
    with that byte-level id; count_sum, documents with the pair summed over links;
    groups_sha256, digest of the ids of all groups.  A text that is null or empty, or that a
    tokenizer changes, has no tokens: its counts are 0 and its digest is empty.  Rows that
    repeat an id count as documents of their own.
    """
    schema = docs.sparkSession.createDataFrame([], SLICES).schema
    names = schema.names[1:]

    def run(batches):
        aligner, at = load_aligner(byte_level_path, sentencepiece_path), TaskContext.get().partitionId() << 32
        kinds = dict(zip(names, (pa.list_(k) for k in (
            pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.int32(),
            pa.int64(), pa.int32()))))
        for batch in batches:
            texts = batch.column(1).fill_null("")
            for a, b in size_slices(pc.binary_length(texts).to_numpy(), SLICE):
                found = _align_slice(batch.column(0).slice(a, b - a), texts.slice(a, b - a), aligner)
                yield pa.RecordBatch.from_arrays([pa.array([at]), *(pa.array([found[n]], kinds[n]) for n in names)], names=["slice", *names])
                at += 1

    slices = store(docs.select(F.col(doc_id).cast("long"), text).mapInArrow(run, schema), "aligned-slices", SLICES_PER_FILE)
    pairs = slices.select("slice", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("pair_docs").alias("docs"))))
    first = F.shiftright("pair", ID_BITS)
    counts = store(pairs.groupBy("pair").agg(F.sum("docs").alias("docs")).withColumn("first", first), "pair-counts")
    most = counts.groupBy("first").agg(F.max("docs").alias("most"))
    known = counts.join(most, "first").select("pair", "docs", (F.col("docs") == F.col("most")).alias("best"))
    back = pairs.select(F.col("slice").alias("of"), "pair").join(known, "pair")

    def total(one: pa.Table, found: pa.Table) -> pa.Table:
        row = {name: one[name].combine_chunks().flatten() for name in names}
        found = found.take(pc.sort_indices(found, sort_keys=[("pair", "ascending")]))  # the order of ``pairs``
        pair, n, sizes = (row[name].to_numpy() for name in ("cell_pair", "cell_n", "n_cells"))
        for name, value in (("n_best", found["best"].to_numpy().astype(np.int64)), ("count_sum", found["docs"].to_numpy())):
            row[name] = pa.array(row_sums(n * value[pair], sizes))
        return pa.table([row[f.name].cast(pa.string() if f.name == "groups_sha256" else pa.int64()) for f in ALIGNED],
                        names=ALIGNED.names)

    return slices.groupBy("slice").cogroup(back.groupBy("of")).applyInArrow(total, ALIGNED)


def aligned_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of the two 50,000 and 32,000 id vocabularies match in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokenizers(read_table(spark, base_dir, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
