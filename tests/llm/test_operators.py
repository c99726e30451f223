"""The training-data operators on small made-up rows, against plain Python versions of the same rules."""

from __future__ import annotations

import collections
import os
import random
import re
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from learnlytics.llm import chat, decontaminate, html_text, language, mixing, near_dup, quality_rules, rans, sharding, templates
from learnlytics.llm import token_store

SCHEMA = "doc_id long, text string, lang string, source string, size string, kept string"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = [a + b for a in "ba ce di fo gu ka le mi no pu".split() for b in "ra se ti vo xu la".split()]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: null and empty texts, repeated rows, near copies, a long text, and columns named like results."""
    base = prose(1, 120).split()
    rows = [(1, " ".join(base)), (2, " ".join(base)), (2, " ".join(base)), (3, " ".join([*base[:-2], "x", "y"])), (4, None), (5, ""),
            (6, "  \t\n"), (7, "one two"), (8, "ONE two"), (9, "12 34 !"), (10, prose(2, 30_000)), (11, " ".join(["a b c"] * 40)),
            *((20 + i, prose(20 + i, 60 + i)) for i in range(40))]
    made = [(i, t, None if i % 7 == 0 else "xx", None if i % 5 == 0 else f"s{i % 3}", "clash", "clash") for i, t in rows]
    return spark.createDataFrame(made, SCHEMA).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_token_store_round_trip(spark, docs, no_docs, tmp_path):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    token_store.write_tokens(docs, f"{tmp_path}/t", TOKENIZER, 2)
    got = token_store.read_tokens(spark, f"{tmp_path}/t").orderBy("start").collect()
    expected = [(r.doc_id, [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2])
                for r in docs.orderBy("doc_id", "text").collect()]
    assert [(r.doc_id, r.ids) for r in got] == expected
    assert [r.start for r in got] == [0, *np.cumsum([len(i) for _, i in expected])[:-1]]
    assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in got)
    token_store.write_tokens(no_docs, f"{tmp_path}/none", TOKENIZER, 2)
    assert token_store.read_tokens(spark, f"{tmp_path}/none").count() == 0


def test_coder_starts_at_checkpoints():
    ids = np.random.default_rng(1).zipf(1.3, 700_001).clip(max=50_000).astype(np.uint32)
    table = rans.make_table(np.bincount(ids))
    coded = rans.encode(ids, table)
    assert len(coded[1]) > 2
    for begin, end in ((0, len(ids)), (600_000, 600_010), (len(ids) - 1, len(ids))):
        assert (rans.decode(*coded, len(ids), table, begin, end) == ids[begin:end]).all()


def test_languages_and_mixtures(spark, docs, no_docs):
    rng = random.Random(3)
    make = lambda letters, n: " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(n))
    rows = [(make(x, 60), x) for x in ("abcde", "fghij", "klmno") for _ in range(30)]
    model = language.train(spark.createDataFrame([*rows, (None, "abcde"), ("abc", None)], "text string, lang string"))
    shares = language.infer([make("abcde", 40), make("fghij", 60) + " " + make("klmno", 30), "12 !?", ""], model)
    assert shares[0].tolist() == pytest.approx([1, 0, 0])
    assert shares[1].tolist() == pytest.approx([0, 2 / 3, 1 / 3], abs=0.06)
    assert not shares[2:].any()
    out = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert [out[i].lang_pred for i in (4, 5, 6, 9)] == ["und"] * 4
    assert language.identify(no_docs, language.train(no_docs)).count() == 0


def test_chat_round_trip_and_mask(spark):
    # made up for the test: texts that hold control strings, also escaped ones
    turns = [("user", "a <|turn|> \U0001f600"), ("assistant", "\n \U0001f600 <|text|>x<\\|end|> "), ("assistant", None),
             ("assistant", " y<|endoftext|>"), (None, "z")]
    rows = [(1, i, r, t) for i, (r, t) in enumerate(turns)] + [(2, 0, "user", "")]
    out = {r.conv_id: r for r in chat.format_conversations(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), TOKENIZER).collect()}
    assert chat.parse(out[1].formatted) == [(r or "", t or "") for r, t in turns]
    mask = np.array(out[1].loss_mask)
    assert chat.loss_text(out[1].formatted, out[1].token_start, out[1].token_end, mask) == "".join(
        t or "" for r, t in turns if r == "assistant")
    assert not any(out[2].loss_mask)


def test_recurring_templates_stay_in_one_document(spark, docs, no_docs):
    line = "Page {} of this long report was printed for {} readers today"
    passage = prose(77, 60)
    made = [(100 + i, f"{prose(100 + i, 20)}\n{line.format(i, 'many')}\n{passage}") for i in range(6)]
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(made, "doc_id long, text string"))
    out = {r.doc_id: r for r in templates.drop_template_lines(rows).collect()}
    assert out[100].text == made[0][1] and out[100].n_dropped == 0
    assert all(out[i].text == t.split("\n")[0] for i, t in made[1:])
    assert out[4].text is None and out[10].n_dropped == 0
    assert templates.drop_template_lines(no_docs).count() == 0


def test_lines_repeated_in_two_documents_stay_in_one(spark):
    passage = prose(78, 60)
    rows = spark.createDataFrame([(i, f"{prose(200 + i, 20)}\n{passage}") for i in range(2)], "doc_id long, text string")
    assert {r.doc_id: r.n_dropped for r in templates.drop_template_lines(rows).collect()} == {0: 0, 1: 1}


@pytest.mark.parametrize("kinds", [2, 20])
def test_variable_words_of_a_template_are_found(spark, kinds):
    line = "Posted by our reporter {} in {} on the news desk of this paper"
    made = [(i, line.format(WORDS[i % kinds], WORDS[-1 - i // 20 % kinds])) for i in range(400)]
    other = [(1000 + i, f"Posted by {prose(i, 10)}") for i in range(300)]
    out = templates.drop_template_lines(spark.createDataFrame(made + other, "doc_id long, text string")).collect()
    assert sum(r.n_dropped for r in out if r.doc_id < 400) == 399 and not any(r.n_dropped for r in out if r.doc_id >= 1000)


def test_templates_of_very_long_lines_are_found_in_time(spark):
    word = lambda k: "w" + "".join(chr(97 + k // 26 ** j % 26) for j in range(3))
    made = [(i, " ".join("xyz"[i] if k == 5 else word(k) for k in range(15_000))) for i in range(3)]
    start = time.monotonic()
    out = {r.doc_id: r.n_dropped for r in templates.drop_template_lines(spark.createDataFrame(made, "doc_id long, text string")).collect()}
    assert out == {0: 0, 1: 1, 2: 1}
    assert time.monotonic() - start < 60  # work in proportion to the square of a line's words takes minutes


def test_repeated_lines_of_numbers_stay_in_one_document(spark):
    contact = "Tel. 030 1234 567 Fax 030 1234 568"  # made up for the test
    other = "Tel. 040 {0} 11{0} Fax 040 {0} 12{0}"
    rows = spark.createDataFrame([(i, f"{contact}\n{other.format(i)}") for i in range(5)], "doc_id long, text string")
    out = {r.doc_id: r.text for r in templates.drop_template_lines(rows).collect()}
    assert out == {0: f"{contact}\n{other.format(0)}", **{i: other.format(i) for i in range(1, 5)}}


def _components(rows: list[tuple[int, str]], k: int, percent: int) -> dict[int, int]:
    sets = {}
    for i, text in rows:
        w = [x.lower() for x in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        sets[i] = {tuple(w[j:j + k]) for j in range(max(len(w) - k + 1, 1))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def test_near_duplicates_equal_brute_force(spark, docs, no_docs):
    rng, base, chain = random.Random(5), prose(500, 90).split(), prose(501, 60).split()
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    for i in range(120):  # a large group of near copies, some only linked over others, and a chain of small edits
        copy = list(base)
        for _ in range(rng.randrange(8)):
            copy[rng.randrange(90)] = f"new{rng.random()}"
        rows.append((1000 + i, " ".join(copy)))
        chain[i % 60] = f"step{i}"
        rows.append((2000 + i, " ".join(chain)))
    for k, percent in ((3, 85), (5, 80)):
        out = near_dup.find_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), k, percent).collect()
        expected = _components(rows, k, percent)
        assert {r.doc_id: r.component_id for r in out} == expected
        assert all(r.kept == (r.doc_id == r.component_id) for r in out) and len(out) == len(rows)
    assert near_dup.find_near_duplicates(no_docs).count() == 0


def test_copies_in_a_large_family_are_found(spark):
    """Texts that all share three quarters of their shingles, too many for one leaf, with a near copy of some."""
    rng = random.Random(6)

    def edited(words, n, name):
        new = list(words)
        for at in rng.sample(range(len(words)), n):
            new[at] = f"{name}-{at}"
        return new

    base, rows, copies = prose(7, 400).split(), [], []
    for i in range(1400):
        own = edited([f"{w}{k}" for k, w in enumerate(base)], 10, f"own{i}")
        rows.append((i, " ".join(own)))
        if i % 14 == 0:
            rows.append((5000 + i, " ".join(edited(own, 9, f"copy{i}"))))
            a, b = (set(near_dup.shingle_sets([text], 3)[0].tolist()) for _, text in rows[-2:])
            if 100 * len(a & b) >= 85 * len(a | b):
                copies.append(i)
    out = near_dup.find_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85)
    component = {r.doc_id: r.component_id for r in out.collect()}
    assert len(copies) > 80
    assert sum(component[5000 + i] == component[i] for i in copies) >= near_dup.RECALL * len(copies)


def test_mix_meets_targets(spark, no_docs):
    rows = [(i, prose(i, 5 + i % 20), ["a", "b", None, "c"][min(i % 7, 3)]) for i in range(4000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = mixing.mix(frame, [3, 1, 2]).join(frame.select("doc_id", "source"), "doc_id").collect()
    taken, target, size = collections.Counter(), {}, {}
    for r in out:
        taken[r.source] += r.taken
        target[r.source], size[r.source] = r.target, r.source_size
        assert r.taken in (0, r.size, 2 * r.size)
    # the same water filling, step by step
    weight, open_, budget, expected = {"a": 3, "b": 1, "c": 2, None: 3}, set(size), 1.5 * sum(size.values()), {}
    while full := {s for s in open_ if budget * weight[s] / sum(weight[x] for x in open_) > 2 * size[s]}:
        expected |= {s: 2 * size[s] for s in full}
        budget, open_ = budget - sum(2 * size[s] for s in full), open_ - full
    expected |= {s: budget * weight[s] / sum(weight[x] for x in open_) for s in open_}
    assert target == pytest.approx(expected)
    assert all(abs(taken[s] - target[s]) <= 25 for s in target)
    assert mixing.mix(no_docs, [1]).count() == 0


def test_mix_of_odd_rows(docs):
    assert mixing.mix(docs, [3, 1, 2]).count() == docs.count()


def test_shards_match_the_mixture(spark, docs, no_docs):
    rows = [(i, "x" * (i % 9), "big" if i % 3 else f"s{i % 12}") for i in range(5003)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = sharding.interleave(frame, 8).join(frame.select("doc_id", "source"), "doc_id").collect()
    shards = collections.defaultdict(list)
    mixture = collections.Counter((r.shard, r.source) for r in out)
    for r in out:
        shards[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    assert {len(s) for s in shards.values()} <= {5003 // 8, 5003 // 8 + 1}
    # rounding each source to whole rows shifts a cut by half a row for each source at most
    of_source = collections.Counter(r.source for r in out)
    for source, n in of_source.items():
        assert all(abs(mixture[i, source] - n / 8) <= 1 + len(of_source) * n / 5003 for i in range(8))
    assert sharding.interleave(docs, 8).select("shard", "slot").distinct().count() == docs.count()
    assert sharding.interleave(no_docs, 8).count() == 0


def test_quality_counts_equal_plain_python(docs):
    for r in quality_rules.text_counts(docs.select("doc_id", "text")).collect():
        text = r.text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        seen = collections.Counter(zip(w, w[1:], w[2:]))
        repeated = {i + j for i, t in enumerate(zip(w, w[1:], w[2:])) if seen[t] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (
            len(w), sum(map(len, w)), len(repeated), len(lines) - len(set(lines)))


def test_cutoffs_limit_false_rejections(spark):
    rng = random.Random(9)
    good = [(i, prose(i, 60) + " #" * min(int(rng.expovariate(1.5)), 9), "xx") for i in range(3000)]
    bad = [(5000 + i, prose(i, 60).replace(" ", "### "), "xx") for i in range(50)]
    frame = spark.createDataFrame(good + bad, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(0, 3000, 2)], "doc_id long, quality int")
    out = {r.doc_id: r.kept for r in quality_rules.judge(frame, labels).collect()}
    assert not any(out[i] for i, _, _ in bad)
    assert sum(not out[i] for i in range(1, 3000, 2)) <= 0.02 * 1500
    assert quality_rules.allowed_rejections(10, 0.02, 0.01) == -1


@pytest.mark.parametrize("body, text", [
    ("<nav><a href=/>Home</a></nav><article><h1>A &amp; b</h1><p><b>One.<br><p>Two  \n x</article><footer>c</footer>", "A & b\nOne.\nTwo x"),
    ("<div class='cookie-notice'>We use the cookies of all and it is the end of that for you</div><main><p>Hi</main>", "Hi"),
    ("<article><p>x</p><div id=comments><p>me too</p></div><form>name<input></form></article>", "x"),
    ("<script>var a='<p>no</p>'</script><p>The story of the man who was in the house and is now on the hill</p>",
     "The story of the man who was in the house and is now on the hill"),
    ("<nav><a href=/>Home</a></nav><h1>Notes</h1><p>It rained.</p><p>We stayed in.</p><footer>c</footer>", "Notes\nIt rained.\nWe stayed in."),
    ("<nav>Меню</nav><p>Вчера вечером в городе шёл сильный дождь, и все жители остались дома у окна.</p><p>今天天气很好。</p>",
     "Вчера вечером в городе шёл сильный дождь, и все жители остались дома у окна.\n今天天气很好。"),
    ("<div class='has-sidebar'><p>One.</p><div class='elementor-widget'><p>Two.</p></div><div class='site-footer'>c</div></div>", "One.\nTwo."),
    ("<div class='widget'><article class='post comments-open'><p>One.</p><div class='share'>Send</div></article></div>", "One."),
    ("<article>One.</article><div class='sidebar'><article>Other news</article></div>", "One."),
    ("<div><p>One.</p><div class='related-posts'><article>Other news</article></div></div>", "One."),
    ("<!-- a --><article>cut <p title='a>b'>off", "cut\noff"), ("", ""), ("<html>", "")])
def test_main_text(body, text):
    assert html_text.main_text(body) == text


def test_benchmark_items_are_found_with_edits(spark, docs, no_docs):
    items = [(i, prose(900 + i, 30)) for i in range(20)] + [(97, " "), (98, None), (99, "Which one?")]
    words = items[3][1].split()
    edited = " ".join([*words[:9], "new", *words[10:20], *words[21:]])
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(
        [(300, f"{prose(1, 50)} {items[5][1].upper()}\n{prose(2, 9)}"), (301, f"{prose(3, 20)} {edited}"),
         (302, "so which\tone? this one"), (303, "which one")], "doc_id long, text string"))
    bench = spark.createDataFrame(items, "item_id long, text string")
    leaks = decontaminate.find_leaks(rows, bench)
    found = {r.doc_id: [x.item_id for x in r.leaks] for r in leaks.collect() if r.leaks}
    assert found == {300: [5], 301: [3], 302: [99]}
    assert {r.doc_id for r in leaks.filter(~decontaminate.is_clean("leaks")).collect()} == {300, 301}
    blocks = decontaminate.find_leaks(rows, bench, block_chars=500)
    assert {r.doc_id: [x.item_id for x in r.leaks] for r in blocks.collect() if r.leaks} == found
    assert decontaminate.find_leaks(no_docs, bench).count() == 0


def test_benchmark_items_are_found_wherever_the_edits_are():
    rng = random.Random(8)
    items = [(i, prose(700 + i, n)) for i, n in enumerate([8, 15, 40, 40, 59] * 8)]
    index = decontaminate.build_index([text for _, text in items], 0.2)
    for pick in (lambda n, k: range(k), lambda n, k: range(n - k, n), lambda n, k: rng.sample(range(n), k)):
        texts = []
        for _, text in items:
            words = text.split()
            for at in pick(len(words), len(words) // 5):
                words[at] = "zzzz"
            texts.append(f"{prose(5, 30)} {' '.join(words)} {prose(6, 30)}")
        found = decontaminate._leaks(texts, items, index)
        assert all(i in [item for item, *_ in leaks] for (i, _), leaks in zip(items, found))


def test_benchmark_items_are_found_with_edits_in_most_words():
    rng = random.Random(9)
    items = [(i, prose(300 + i, rng.randrange(15, 60))) for i in range(300)]
    index = decontaminate.build_index([text for _, text in items], 0.2)
    texts = []
    for _, text in items:
        chars = list(text)
        for at in rng.sample(range(len(chars)), len(chars) // 5):
            chars[at] = rng.choice("abcdefghijklmnopqrstuvwxyz")
        texts.append(f"{prose(5, 30)} {''.join(chars)} {prose(6, 30)}")
    found = decontaminate._leaks(texts, items, index)
    hits = sum(i in [item for item, *_ in leaks] for (i, _), leaks in zip(items, found))
    assert hits >= 0.9 * len(items)
    # all that is reported is within the limit, as a plain comparison confirms
    for text, leaks in zip(texts, found):
        assert all(decontaminate.best_distance(items[i][1], text) == d <= len(items[i][1]) // 5 for i, d, _ in leaks)


def test_edit_distance_equals_table():
    rng = random.Random(2)
    for _ in range(200):
        a, b = ("".join(rng.choice("abc") for _ in range(rng.randrange(1, 12))) for _ in range(2))
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a, 1):
            row = [i, *row[1:]], row
            now, before = row
            for j, y in enumerate(b, 1):
                now[j] = min(before[j] + 1, now[j - 1] + 1, before[j - 1] + (x != y))
            row = now
        assert decontaminate.best_distance(a, b) == min(row)


def test_shards_of_large_tables(spark):
    total, n = 400_000_001, 8
    firsts = [-(-k * total // n) for k in range(n)]
    places = sorted({p for f in firsts for p in (f - 1, f, f + 1) if p >= 0} | {total - 1})
    got = sharding.cut(spark.createDataFrame([(p,) for p in places], "place long").withColumn("p", F.col("place")), total, n).collect()
    for r in got:
        shard = max(k for k in range(n) if firsts[k] <= r.p)
        assert (r.shard, r.slot) == (shard, r.p - firsts[shard])


def test_linked_headings_and_deep_pages():
    page = "<body><nav><a href=x>Menu</a></nav><article><h1><a href='/a'>My title</a></h1><p>Short text.</p></article></body>"
    assert html_text.main_text(page) == "My title\nShort text."
    start = time.perf_counter()
    deep = "<div><b>" * 50_000 + "The text at the bottom of the page." + "</i></div>" * 50_000
    assert html_text.main_text(f"<article>{deep}</article>") == "The text at the bottom of the page."
    assert time.perf_counter() - start < 5
