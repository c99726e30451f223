"""Exact duplicates, importance resampling and tokenizer alignment against plain versions of the same rules."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from learnlytics.llm import alignment, exact_dup, importance, pieces
from learnlytics.llm.common import store

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_LEVEL, SENTENCEPIECE = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"
SCHEMA = "doc_id long, text string, keep_id string, rank string, slice string, row string, part string, score string"
#: Made up for the tests: parts of texts at which tokenizers differ.
PARTS = [" ", "  ", "\n", "\t", "a", "the", "The", "é", "ß", "22", "!", ".", "'s", "'ll", "<|endoftext|>", " ", "中文", "🙂", "\x1c",
         "\x85", "привет", "²", "×", "▁", "\x00", "Zug", "reader", "\r\n"]


def mixed_texts(n: int, seed: int = 2) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 14))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    long = " ".join(random.Random(5).choices(["market", "weather", "of", "the", "old", "river"], k=60_000))
    texts = [None, "", " ", "\t \n", "one  two", "one two", "one\ntwo ", "one two ", *mixed_texts(60), *mixed_texts(20), long,
             long.replace(" ", "\n", 1), long[:-1], *(f"The river {w} the old market. " * 8 for w in ("of", "by", "of"))]
    made = [(i, t) for i, t in enumerate(texts)]
    return [*made, made[5], (5, "other text"), (None, "one two"), (None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, *["clash"] * 6) for i, t in rows], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("plain, space", [(False, False), (True, True)])
def test_encoders_equal_their_libraries(plain, space):
    texts = mixed_texts(4000)
    library = Tokenizer.from_file(BYTE_LEVEL)
    library.encode_special_tokens = plain
    expected = [library.encode(" " * space + t, add_special_tokens=False).ids for t in texts]
    model = pieces.sentencepiece_encoder(SENTENCEPIECE)
    for encoder, want in ((pieces.byte_level_encoder(BYTE_LEVEL, plain, space), expected), (model, model.model.encode(texts))):
        for _ in range(2):  # the second time from what is remembered
            ids, sizes = encoder(pa.array(texts))
            assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == want


def test_fingerprints_of_chunks_make_up_the_whole():
    rng = np.random.default_rng(3)
    sizes = np.array([0, 1, exact_dup.CHUNK, 3 * exact_dup.CHUNK + 5, 0])
    data = rng.integers(0, 256, sizes.sum(), np.uint8)
    got = exact_dup.fingerprints(data, sizes)
    for text, values in zip(np.split(data, np.cumsum(sizes)[:-1]), got):
        for point, value in zip(exact_dup.POINTS, values.tolist()):
            expected = 0
            for byte in text.tolist():
                expected = (expected * point + byte + 1) % exact_dup.PRIME
            assert value == expected


@pytest.mark.parametrize("points", [exact_dup.POINTS, (1, 1, 1, 1)])
def test_copies_share_the_first_document(docs, no_docs, rows, points):
    """At the point 1, all texts of the same bytes in another order have one fingerprint."""
    normal = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    groups = collections.defaultdict(list)
    for i, t in rows:
        groups[normal(t)].append(i)
    expected = sorted((str(i), str(min((x for x in groups[normal(t)] if x is not None), default=None)), len(groups[normal(t)]),
                       hashlib.sha256(normal(t).encode()).hexdigest()) for i, t in rows)
    got = exact_dup.find_copies(docs, points=points).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in got) == expected
    assert sum(r.kept for r in got) == len(groups) and all(r.doc_id == r.keep_id for r in got if r.kept)
    assert exact_dup.find_copies(no_docs, points=points).count() == 0


@pytest.mark.parametrize("most", [1, 3])
def test_importance_scores_and_ranks(spark, docs, no_docs, rows, most):
    target = spark.createDataFrame([("The old RIVER by the market",), (None,)], "text string")
    words = lambda t: [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if w]
    runs = lambda w: [" ".join(w[i:i + n]) for n in range(1, most + 1) for i in range(len(w) - n + 1)]
    grams = lambda t: runs(words(t))
    bucket = lambda g: zlib.crc32(g.encode()) % 50
    s, t = (collections.Counter(bucket(g) for x in texts for g in grams(x)) for texts in ([t for _, t in rows], ["The old RIVER by the market"]))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 50) / ((s[b] + 1) * (t.total() + 50))))
    expected = []
    for i, text in rows:
        found = grams(text)
        weight = sum(gain(bucket(g)) for g in found) // max(len(found), 1)
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected.append((i, len(found), weight, score, len(words(text)) >= 2))
    drawn = sorted((e for e in expected if e[4]), key=lambda e: (-e[3], e[0] is None, e[0]))
    drawn = drawn[:len(drawn) * 30 // 100]
    got = importance.resample(docs, target, 30, most, 50, 2, 7).collect()
    key = lambda r: tuple(map(str, r))
    assert sorted(map(key, (r[:4] for r in got))) == sorted(map(key, (e[:4] for e in expected)))
    assert [tuple(r[:4]) for r in sorted((r for r in got if r.rank), key=lambda r: r.rank)] == [e[:4] for e in drawn]
    assert sorted(r.rank for r in got if r.rank) == list(range(1, len(drawn) + 1))
    assert importance.resample(no_docs, target).count() == 0 and importance.resample(docs, target.limit(0)).count() == len(rows)


def test_sparse_products():
    rng = np.random.default_rng(1)
    a, b = rng.random((9, 7)) < 0.3, rng.random((5, 7)) < 0.3
    sparse = lambda m: alignment.Csr(np.append(0, np.cumsum(m.sum(1))), np.nonzero(m)[1], m.shape[1])
    dense = np.zeros((9, 5), int)
    row, column, value = alignment.multiply(sparse(a), alignment.transpose(sparse(b)))
    dense[row, column] = value
    assert (dense == a.astype(int) @ b.T.astype(int)).all()


def test_large_rows_are_stored_a_few_to_a_file(spark):
    stored = store(spark.range(10, numPartitions=1), "few", 4)
    assert stored.count() == 10 and len(stored.inputFiles()) == 3


def test_alignment_stores_few_slices_to_a_file(docs, monkeypatch):
    monkeypatch.setattr(alignment, "SLICE", 1)
    found = alignment.align_tokenizers(docs.coalesce(1), BYTE_LEVEL, SENTENCEPIECE)
    rows = [pq.read_metadata(f.removeprefix("file://")).num_rows for f in found.inputFiles() if "aligned-slices" in f]
    assert len(rows) > 1 and max(rows) == alignment.SLICES_PER_FILE


def test_aligned_tokens(docs, no_docs, rows):
    a, b = pieces.byte_level_encoder(BYTE_LEVEL, True, True), pieces.sentencepiece_encoder(SENTENCEPIECE)
    bytes_a, bytes_b = a.token_bytes(), b.token_bytes()
    found, count = [], collections.Counter()
    for i, text in rows:
        ids = [a.whole(text or "").tolist(), b.whole(text or "").tolist()]
        spelled = [[table[t] for t in side] for table, side in zip((bytes_a, bytes_b), ids)]
        if not text or {b"".join(s) for s in spelled} != {f" {text}".encode()}:
            found.append((i, 0, 0, [], 0))
            continue
        spans = [[(sum(map(len, s[:k])), sum(map(len, s[:k + 1]))) for k in range(len(s))] if len(s) < 999 else None for s in spelled]
        if None in spans:
            spans = [list(zip([0, *np.cumsum([len(t) for t in s])[:-1].tolist()], np.cumsum([len(t) for t in s]).tolist())) for s in spelled]
        cuts = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        groups = [([], []) for _ in cuts]
        for side in (0, 1):
            for t, end in zip(ids[side], np.searchsorted(cuts, [e for _, e in spans[side]]).tolist()):
                groups[end][side].append(t)
        found.append((i, len(ids[0]), len(ids[1]), groups, sum(
            1 for x in spans[0] for y in spans[1] if x[0] < y[1] and y[0] < x[1]) if len(spans[0]) < 999 else None))
        count.update({(x, y) for g in groups for x in g[0] for y in g[1]})
    best = collections.Counter()
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    expected = []
    for i, n_a, n_b, groups, overlaps in found:
        links = [(x, y) for g in groups for x in g[0] for y in g[1]]
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        expected.append((str(i), n_a, n_b, len(groups), len(links), sum(count[p] == best[p[0]] for p in links), sum(count[p] for p in links),
                         hashlib.sha256(text.encode()).hexdigest() if text else "", overlaps))
    got = [(str(r[0]), *r[1:]) for r in alignment.align_tokenizers(docs, BYTE_LEVEL, SENTENCEPIECE).collect()]
    got = sorted(got)
    for mine, want in zip(got, sorted(expected, key=lambda e: e[:8])):
        assert mine[:8] == want[:8] and want[8] in (None, mine[8])
    assert len(got) == len(expected) and alignment.align_tokenizers(no_docs, BYTE_LEVEL, SENTENCEPIECE).count() == 0
