"""Language identification by multilingual mixture inference.

A document is a mixture of languages.  Its letters are cut into stretches of 64;
each language gives a stretch a likelihood from its letter trigrams, and
expectation-maximisation finds the proportions that explain all stretches best.
The language set grows while one more language raises the log-likelihood by more
than its penalty, so a plain document ends with a single language.

The model is a table of trigram log-probabilities, ``2**GRAM_BITS`` rows by one
column for each language.  Its size depends on neither documents nor vocabulary.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnlytics.llm.common import read_table, text_slices

GRAM_BITS = 16
STRETCH = 64
UNKNOWN = "und"
SPACE = 32


@dataclass
class LanguageModel:
    languages: list[str]
    log_prob: np.ndarray  # float32, trigram bucket x language


@functools.cache
def _fold() -> np.ndarray:
    """Lower-case letter for each code point that is a letter; space for all others."""
    table = np.full(0x110000, SPACE, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            table[code] = ord(char.lower()[0])
    return table


def _trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the trigram around each letter, and the row each letter is from."""
    codes = np.frombuffer((" " + " ".join(texts) + " ").encode("utf-32-le", "replace"), np.uint32)
    folded = _fold()[codes]
    at = np.flatnonzero(folded != SPACE)
    mixed = (folded[at - 1] * np.uint32(0x9E3779B1) + folded[at] * np.uint32(0x85EBCA6B)
             + folded[at + 1] * np.uint32(0xC2B2AE35))
    mixed ^= mixed >> np.uint32(15)
    grams = (mixed * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - GRAM_BITS)
    ends = np.cumsum([len(t) + 1 for t in texts])
    return grams, np.searchsorted(ends, at, side="right") if len(texts) > 1 else np.zeros(len(at), np.int64)


def train(docs: DataFrame, text: str = "text", lang: str = "lang", max_docs: int = 20_000,
          seed: int = 7) -> LanguageModel:
    """Count letter trigrams by language over a random sample of about ``max_docs`` labelled rows.

    Rows with a null text or language teach nothing.  Without any labelled row the
    model knows no language and predicts ``und`` for every text.
    """
    labelled = docs.filter(F.col(lang).isNotNull() & F.col(text).isNotNull())
    total = labelled.count()
    if total > max_docs:
        labelled = labelled.sample(fraction=max_docs / total, seed=seed)

    def count(batches):
        held: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, langs = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for a, b in text_slices(texts):
                grams, rows = _trigrams(texts[a:b])
                cuts = np.searchsorted(rows, np.arange(b - a + 1))
                for k in range(b - a):
                    counts = held.setdefault(langs[a + k], np.zeros(1 << GRAM_BITS, np.int64))
                    np.add.at(counts, grams[cuts[k]:cuts[k + 1]], 1)
        for name, counts in held.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(seen), pa.string()),
                                              "gram": pa.array(seen, pa.int32()), "n": pa.array(counts[seen])})

    found = (labelled.select(text, lang).repartition(8).mapInArrow(count, "lang string, gram int, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    names = sorted(found["lang"].unique())
    counts = np.full((1 << GRAM_BITS, len(names)), 0.5)
    if names:
        counts[found["gram"], found["lang"].map({x: i for i, x in enumerate(names)})] += found["n"]
    return LanguageModel(names, np.log(counts / counts.sum(0)).astype(np.float32))


def _mixtures(evidence: np.ndarray, rows: np.ndarray, n_rows: int, allowed: np.ndarray,
              rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Proportions of the allowed languages in each row, and the row's log-likelihood, by EM."""
    top = evidence.max(1, keepdims=True)
    likelihood = np.exp(evidence - top)
    weight = allowed / allowed.sum(1, keepdims=True)
    starts = np.searchsorted(rows, np.arange(n_rows))
    size = np.bincount(rows, minlength=n_rows)[:, None]
    for _ in range(rounds):
        share = likelihood * weight[rows] + 1e-300
        share /= share.sum(1, keepdims=True)
        weight = np.where(allowed, np.add.reduceat(share, starts) / size, 0)
    fit = np.log((likelihood * weight[rows]).sum(1) + 1e-300) + top[:, 0]
    return weight, np.add.reduceat(fit, starts)


def infer(texts: list[str], model: LanguageModel, penalty: float = 6.0) -> np.ndarray:
    """Language proportions (one row for each text); all zero where a text has no letter."""
    out = np.zeros((len(texts), len(model.languages)))
    grams, rows = _trigrams(texts)
    if not len(grams) or not model.languages:
        return out
    present, first = np.unique(rows, return_index=True)
    dense = np.repeat(np.arange(len(present)), np.diff([*first, len(rows)]))
    begins = np.flatnonzero((np.arange(len(rows)) - first[dense]) % STRETCH == 0)
    # every letter takes part in three trigrams, so a third of their sum is one letter's evidence
    evidence = np.add.reduceat(model.log_prob[grams], begins).astype(np.float64) / 3
    rows, n = dense[begins], len(present)
    weight, _ = _mixtures(evidence, rows, n, np.ones((n, len(model.languages)), bool))
    # languages enter in the order of their share; the first is the best single one
    single = np.add.reduceat(evidence, np.searchsorted(rows, np.arange(n)))
    rank = np.argsort(-(weight + 1e-9 * (single - single.max(1, keepdims=True))), axis=1)
    allowed = np.zeros_like(weight, bool)
    allowed[np.arange(n), single.argmax(1)] = True
    best, fit, open_rows = allowed.astype(float), single.max(1), np.arange(n)
    for k in range(1, len(model.languages)):
        trial = np.zeros((len(open_rows), weight.shape[1]), bool)
        np.put_along_axis(trial, rank[open_rows, :k + 1], True, 1)
        mine = np.isin(rows, open_rows)
        local = np.searchsorted(open_rows, rows[mine])
        mix, now = _mixtures(evidence[mine], local, len(open_rows), trial)
        better = now - fit[open_rows] > penalty
        open_rows, mix, now = open_rows[better], mix[better], now[better]
        if not len(open_rows):
            break
        best[open_rows], fit[open_rows] = mix, now
    # a short text that fits several languages nearly as well gets a lower score
    sure = np.exp(single - single.max(1, keepdims=True))
    out[present] = best * np.where(best == best.max(1, keepdims=True), 1 / sure.sum(1, keepdims=True), 1)
    return out


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", pred: str = "lang_pred",
             score: str = "score") -> DataFrame:
    """All columns of ``docs`` plus the leading language and its share of the text (0 to 1).

    The share is lowered where a short text fits several languages.  A text that is
    null or has no letter gets ``und`` and 0.  Columns already named like the new
    ones are replaced.
    """
    docs = docs.drop(pred, score)
    at = docs.columns.index(text)
    schema = T.StructType([*docs.schema.fields, T.StructField(pred, T.StringType()), T.StructField(score, T.DoubleType())])

    def predict(batches):
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            texts = [x or "" for x in batch.column(at).to_pylist()]
            shares = [infer(texts[a:b], model) for a, b in text_slices(texts)]
            share = np.concatenate(shares) if shares else np.zeros((0, len(model.languages)))
            share = np.column_stack([share, np.zeros(len(share))])
            best = share.max(1)
            chosen = np.where(best > 0, share.argmax(1), len(model.languages))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names[chosen], pa.string()), pa.array(np.minimum(best, 1.0))],
                names=[*batch.schema.names, pred, score])

    return docs.mapInArrow(predict, schema)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them.

    Documents whose crc32 of the id leaves remainder 2 by 4 are held out of training.
    """
    docs = read_table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train(docs.filter(~held_out))
    return (identify(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))
