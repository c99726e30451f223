"""Every stage of the corpus pipeline on small rows made for the tests, null and repeated ids among them."""

from __future__ import annotations

import collections
import random

import pytest

import corpus_pipeline

VOICES = {"xx": "abcdefg", "yy": "opqrstu"}


def prose(seed: int, n: int, lang: str = "xx") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(VOICES[lang]) for _ in range(6)) for _ in range(n))


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    item = prose(900, 40)
    near = prose(901, 200)
    rows = [(i, prose(i, 60, "xy"[i % 2] * 2), "xy"[i % 2] * 2, f"s{i % 3}") for i in range(60)]
    rows += [(None, prose(101, 60), "xx", None), (None, prose(102, 60), "xx", "s1"), (7, prose(103, 60), None, "s1"),  # ids null or taken
             (200, near, "xx", "s0"), (201, near + " extra", "xx", "s0"), (202, near, "xx", "s1"), rows[3],  # copies
             (300, f"{prose(104, 30)} {item} {prose(105, 30)}", "xx", "s2"),  # holds a benchmark item
             (400, "12 !? 34", None, "s2"), (401, None, None, "s2")]  # no language
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_drops_what_it_should(spark, base):
    docs = spark.read.parquet(f"{base}/documents.parquet")
    key = lambda df: collections.Counter((r.doc_id, r.text) for r in df.collect())
    before = key(docs)
    for name, stage in corpus_pipeline.STAGES[:3]:
        after = stage(spark, docs, base)
        assert after.columns == docs.columns
        gone, before = before - key(after), key(after)
        if name == "language":
            assert {i for i, _ in gone} == {400, 401}
        elif name == "near duplicates":
            assert {i for i, _ in gone} <= {200, 201, 202, 3} and sum(gone.values()) == 3
        else:
            assert {i for i, _ in gone} == {300}
        docs = after
    mixed = corpus_pipeline.to_target_mixture(spark, docs, base)
    assert mixed.columns == docs.columns and not key(mixed) - before - before
    shards = corpus_pipeline.to_shards(spark, mixed, base).collect()
    assert collections.Counter((r.doc_id, r.text) for r in shards) == key(mixed)
    places = collections.defaultdict(list)
    for r in shards:
        places[r.shard].append(r.slot)
    assert len(places) == 8 and all(sorted(s) == list(range(len(s))) for s in places.values())
    assert max(map(len, places.values())) - min(map(len, places.values())) <= 1


def test_no_documents_give_no_shards(spark, base, tmp_path):
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{base}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
