"""Find benchmark items in documents, also with edits.

A random walk reads a text character by character; at each step, the character read and a
random table decide whether it moves on (CGK embedding).  Walks over two texts that differ
by an edit mostly meet again, so few edits in the texts leave few differences between the
characters read.  A sample of these is a key that edited copies often share.

One walk over a whole item would seldom survive many edits, so walks start anew at every
word of an item and of a document.  Each shared key tells where the item would start in
the document.  A window of the item's size is a candidate if enough keys of several
independent walks agree on it, wherever in the item they are.  The text around it is then
compared with the item by exact edit distance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnlytics.llm.common import read_table, text_slices

#: Independent walks from each word, their steps, and the share of steps that a key samples.
WALKS, STEPS, SAMPLED = 3, 24, 0.5
#: An item is searched for where one in this many of its keys agree, and this many at least.
NEEDED, LEAST = 20, 3
#: Characters of a document that are looked up at a time.
PIECE = 1 << 20
LEAKS = T.ArrayType(T.StructType([T.StructField("item_id", T.LongType()), T.StructField("distance", T.IntegerType()),
                                  T.StructField("short", T.BooleanType())]))

_RNG = np.random.Generator(np.random.PCG64(8))
#: A random number for each walk and character.  Its bit k tells whether step k moves on from that character.
_MARKS = _RNG.integers(0, 1 << 32, (WALKS, 256), np.uint32)
_TAKEN = _RNG.random((WALKS, STEPS)) < SAMPLED


@dataclass
class Index:
    """The keys of all items, sorted, and for each item what a candidate needs."""

    keys: np.ndarray
    items: np.ndarray  # the item of each key
    at: np.ndarray  # the place of its walk's start in the item
    table: np.ndarray  # which values of the 20 top bits occur among the keys
    sizes: np.ndarray  # characters of each item
    needed: np.ndarray  # keys that have to agree on a place
    slack: np.ndarray  # characters by which they may differ


def _codes(texts: list[str]) -> tuple[str, np.ndarray, np.ndarray]:
    """(all texts in one string, their character codes modulo 256 with room for the last walk, start of each text)."""
    every = "\n".join(texts) + "\n"
    codes = np.frombuffer((every + "\n" * STEPS).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint8)
    return every, codes, np.cumsum([0, *(len(t) + 1 for t in texts)])


def _starts(codes: np.ndarray) -> np.ndarray:
    """Places where a word starts."""
    gap = (codes == 32) | (codes == 10)
    return np.flatnonzero(~gap & np.concatenate([[True], gap[:-1]]))


def _keys(codes: np.ndarray, starts: np.ndarray, walk: int) -> np.ndarray:
    marks = _MARKS[walk].take(codes)
    at, key = starts.copy(), np.full(len(starts), walk, np.uint32)
    for step, taken in enumerate(_TAKEN[walk]):
        mark = marks.take(at)
        if taken:
            key *= np.uint32(0x9E3779B1)
            key += mark
        mark >>= np.uint32(step)
        mark &= np.uint32(1)
        at += mark
    return (key ^ key >> np.uint32(15)) * np.uint32(0x85EBCA6B)


def build_index(items: list[str], most: float) -> Index:
    """Index of normalized items for ``candidates`` with up to ``most`` edits a character.

    ``NEEDED`` and ``LEAST`` are set for recall: with a fifth of their characters replaced at
    random, 95 % of items of 15 to 60 words keep that many keys.
    """
    _, codes, bounds = _codes(items)
    starts = _starts(codes)
    owner = np.searchsorted(bounds, starts, "right") - 1
    keys = np.concatenate([_keys(codes, starts, walk) for walk in range(WALKS)])
    order = np.argsort(keys, kind="stable")
    keys, owners = keys[order], np.tile(owner, WALKS)[order]
    table = np.zeros(1 << 20, bool)
    table[keys >> np.uint32(12)] = True
    sizes = np.diff(bounds) - 1
    needed = np.maximum(LEAST, WALKS * np.bincount(owner, minlength=len(items)) // NEEDED)
    return Index(keys, owners, np.tile(starts - bounds[owner], WALKS)[order], table, sizes, needed, (most * sizes).astype(int))


def candidates(codes: np.ndarray, index: Index) -> set[tuple[int, int, int]]:
    """(place of a shared key, item, place where the item would start) of all candidates."""
    found = set()
    overlap = int((index.sizes + index.slack).max()) * 2
    for begin in range(0, len(codes) - STEPS, PIECE):
        piece = codes[begin:begin + PIECE + overlap + STEPS]
        starts = _starts(piece[:-STEPS])
        places, hits = [], []
        for walk in range(WALKS):
            key = _keys(piece, starts, walk)
            live = np.flatnonzero(index.table[key >> np.uint32(12)])
            low, high = np.searchsorted(index.keys, key[live]), np.searchsorted(index.keys, key[live], "right")
            n = high - low
            places.append(np.repeat(starts[live], n))
            hits.append(np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n))
        place, hit = np.concatenate(places), np.concatenate(hits)
        item, start = index.items[hit], place - index.at[hit]
        order = np.argsort((item << 32) + start, kind="stable")
        place, item, start = place[order], item[order], start[order]
        last = np.arange(len(item)) + index.needed[item] - 1
        here = np.flatnonzero(last < len(item))
        last = last[here]
        here = here[(item[last] == item[here]) & (start[last] - start[here] <= index.slack[item[here]])]
        found.update(zip((place[here] + begin).tolist(), item[here].tolist(), (start[here] + begin).tolist()))
    return found


def best_distance(item: str, text: str) -> int:
    """Smallest edit distance between ``item`` and any part of ``text`` (bit-parallel, one column a character)."""
    size = len(item)
    where: dict[str, int] = {}
    for i, char in enumerate(item):
        where[char] = where.get(char, 0) | 1 << i
    full, top = (1 << size) - 1, 1 << size - 1
    up, down, score, best = full, 0, size, size
    for char in text:
        equal = where.get(char, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        rise, fall = down | ~(diagonal | up) & full, up & diagonal
        score += bool(rise & top) - bool(fall & top)
        best = min(best, score)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | ~(diagonal | rise) & full, rise & diagonal
    return best


def may_hold(item: str, text: str, edits: int) -> bool:
    """Cheap test before the exact one: an edit destroys at most three trigrams of the item."""
    grams = [item[i:i + 3] for i in range(len(item) - 2)]
    return sum(map(text.__contains__, grams)) >= len(grams) - 3 * edits


def _normal(text: str) -> str:
    return " ".join(text.lower().split())


def _leaks(texts: list[str], items: list[tuple[int, str]], index: Index) -> list[list[tuple[int, int, bool]]]:
    out: list[list[tuple[int, int, bool]]] = [[] for _ in texts]
    every, codes, bounds = _codes([_normal(t) for t in texts])
    near: dict[tuple[int, int], set[int]] = {}
    for at, item, start in candidates(codes, index):
        near.setdefault((int(np.searchsorted(bounds, at, "right")) - 1, item), set()).add(start)
    for (row, item), starts in sorted(near.items()):
        item_id, text = items[item]
        limit, best = int(index.slack[item]), len(text) + 1
        stretches: list[list[int]] = []
        for start in sorted(starts):
            if stretches and start <= stretches[-1][1] + limit:
                stretches[-1][1] = start
            else:
                stretches.append([start, start])
        for first, last in stretches:
            around = every[max(first - limit, bounds[row]):min(last + len(text) + 2 * limit, bounds[row + 1] - 1)]
            if may_hold(text, around, limit):
                best = min(best, best_distance(text, around))
        if best <= limit:
            out[row].append((item_id, best, False))
    return out


def _short_leaks(text: str, items: dict[str, list[int]], sizes: list[int]) -> list[tuple[int, int, bool]]:
    """Items that stand in the text word for word."""
    words = _normal(text).split(" ")
    runs = {" ".join(words[i:i + n]) for n in sizes for i in range(len(words) - n + 1)}
    return [(i, 0, True) for run in sorted(runs & items.keys()) for i in items[run]]


def find_leaks(docs: DataFrame, items: DataFrame, text: str = "text", leaks: str = "leaks", most_edits: float = 0.2,
               min_words: int = 8, block_chars: int = 1 << 24) -> DataFrame:
    """All columns of ``docs`` plus the items found in the text, with their edit distance.

    An item is found if some part of the text differs from it by at most ``most_edits``
    of the item's length, ignoring case and kinds of white space.  Edits at that limit
    that are spread over all words hide up to one item in ten; fewer edits hide fewer.
    ``items`` has item_id and text.  Ordinary prose can hold items under ``min_words`` words
    by chance.  They are found word for word only, and marked as short (see ``is_clean``).
    Null and empty items are left out, and a null or empty text holds nothing.  Items travel to
    the tasks in blocks of about ``block_chars`` characters, one pass over the documents
    for each block.
    """
    docs = docs.drop(leaks)
    at = docs.columns.index(text)
    usable = items.filter(F.col("text").isNotNull()).select("item_id", "text")
    n_blocks = 1 + int(usable.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars
    out = docs.withColumn(leaks, F.array().cast(LEAKS))
    for block in range(n_blocks):
        rows = usable.filter(F.pmod(F.xxhash64("text"), F.lit(n_blocks)) == block).collect()
        known = sorted({(r["item_id"], _normal(r["text"])) for r in rows} - {(r["item_id"], "") for r in rows},
                       key=lambda r: (str(r[0]), r[1]))
        if known:
            out = _add_leaks(out, at, known, min_words, most_edits)
    return out


def is_clean(leaks: str) -> Column:
    """Whether a document holds no item, other than short ones that prose can hold by chance."""
    return ~F.exists(leaks, lambda leak: ~leak["short"])


def _add_leaks(docs: DataFrame, at: int, items: list[tuple[int, str]], min_words: int, most: float) -> DataFrame:
    """Append what one block of items finds in column ``at`` to the last column."""
    long = [(i, t) for i, t in items if t.count(" ") >= min_words - 1]
    index = build_index([t for _, t in long], most) if long else None
    short: dict[str, list[int]] = {}
    for i, t in items:
        if t.count(" ") < min_words - 1:
            short.setdefault(t, []).append(i)
    sizes = sorted({t.count(" ") + 1 for t in short})

    def run(batches):
        for batch in batches:
            texts = [x or "" for x in batch.column(at).to_pylist()]
            new = [x for a, b in text_slices(texts, 1 << 18) for x in _leaks(texts[a:b], long, index)] if long else [[] for _ in texts]
            if short:
                new = [n + _short_leaks(t, short, sizes) for n, t in zip(new, texts)]
            old = batch.columns[-1].to_pylist()
            both = [[*(o or []), *({"item_id": i, "distance": d, "short": s} for i, d, s in n)] for o, n in zip(old, new)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(both, batch.schema.types[-1])],
                                             names=batch.schema.names)

    return docs.mapInArrow(run, docs.schema)


def decontaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, whether it is free of benchmark items, and the items found."""
    found = find_leaks(read_table(spark, base_dir, "documents").select("doc_id", "text"),
                       read_table(spark, base_dir, "benchmark"))
    return found.select("doc_id", is_clean("leaks").alias("kept"), "leaks")
