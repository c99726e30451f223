"""Quality rules with risk-controlled thresholds.

Each rule rejects documents in which some share (of symbols, capitals, repeated words
or repeated lines) exceeds a cutoff.  Cutoffs come from labelled good documents, one
for each rule and stratum.  A cutoff is the strictest for which an exact binomial test
still shows that at most ``risk`` of the stratum's good documents are rejected.  Risk and
error level are divided among the rules, and the error level also among the strata
(Bonferroni), so the promise holds for all of them together.  A stratum with too few
labels to prove it gets no cutoff, and its documents stay.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.llm.common import WORD, group_key, read_table, store

#: Shares are compared in steps of one thousandth.
STEPS = 1000
RULES = ["symbols", "capitals", "repeated_words", "repeated_lines"]


def _next(values: Column) -> Column:
    """The same array, each element replaced by the one after it."""
    return F.slice(values, F.lit(2), F.greatest(F.size(values) - 1, F.lit(0)))


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds the counts that the rules need; a null text counts as empty.

    ``n_repeat_words`` counts the words in three-word windows found twice or more.  To
    find them, window hashes with their position in the low bits are sorted, which
    brings equal windows together.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(WORD))
    letters = F.array_join("_words", "")
    docs = docs.withColumn("_words", F.regexp_extract_all(whole, F.lit(WORD), 0)).withColumn("_lines", lines)
    docs = docs.select(
        "*", F.size("_words").cast("long").alias("n_words"), F.length(letters).cast("long").alias("word_chars"),
        (F.length(whole) - F.length(F.regexp_replace(whole, r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        (F.length(letters) - F.length(F.regexp_replace(letters, r"\p{Lu}+", ""))).cast("long").alias("n_capitals"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        # position bits: enough for the longest array index
        F.length(F.bin(F.size("_words"))).alias("_bits"))
    two = F.zip_with("_words", _next(F.col("_words")), lambda a, b: F.xxhash64(a, b))
    three = F.zip_with(two, _next(_next(F.col("_words"))), lambda ab, c: F.when(c.isNotNull(), F.xxhash64(ab, c)))
    packed = F.transform(F.filter(three, lambda h: h.isNotNull()),
                         lambda h, i: F.call_function("shiftleft", h, F.col("_bits")).bitwiseOR(i.cast("long")))
    docs = docs.withColumn("_windows", F.sort_array(packed))
    same = lambda a, b: F.call_function("shiftright", a.bitwiseXOR(b), F.col("_bits")) == 0
    pairs = F.filter(F.zip_with("_windows", _next(F.col("_windows")), lambda a, b: F.when(same(a, b), F.array(a, b))),
                     lambda pair: pair.isNotNull())
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_bits")) - 1
    docs = docs.withColumn("_repeats", F.sort_array(F.array_distinct(F.transform(
        F.flatten(pairs), lambda w: w.bitwiseAND(mask)))))
    # a window adds the words that the next repeated window does not cover
    covered = F.zip_with("_repeats", _next(F.col("_repeats")), lambda a, b: F.coalesce(F.least(b - a, F.lit(3)), F.lit(3)))
    return (docs.withColumn("n_repeat_words", F.aggregate(covered, F.lit(0).cast("long"), lambda s, x: s + x))
            .drop("_words", "_lines", "_bits", "_windows", "_repeats"))


def rule_steps() -> dict[str, Column]:
    """Each rule's share in steps, rounded up, so that 0 means none at all."""
    share = lambda part, whole: F.ceil(STEPS * F.least(F.lit(1.0), F.col(part) / F.greatest(F.col(whole), F.lit(1)))).cast("int")
    return {"symbols": share("n_symbols", "word_chars"), "capitals": share("n_capitals", "word_chars"),
            "repeated_words": share("n_repeat_words", "n_words"), "repeated_lines": share("n_dup_lines", "n_lines")}


def allowed_rejections(n: int, risk: float, error: float) -> int:
    """The most rejections in ``n`` trials that still prove a rate of at most ``risk``; -1 if none does.

    Exact: the largest k for which a binomial count with rate ``risk`` is at most k with
    a probability of at most ``error``.
    """
    total, k = 0.0, -1
    while k < n:
        j = k + 1
        total += math.exp(math.lgamma(n + 1) - math.lgamma(j + 1) - math.lgamma(n - j + 1)
                          + j * math.log(risk) + (n - j) * math.log1p(-risk))
        if total > error:
            break
        k = j
    return k


def fit_cutoffs(good: DataFrame, stratum: str, risk: float = 0.02, error: float = 0.05) -> dict[tuple[str, str], int]:
    """Cutoff in steps for each (stratum, rule), from labelled good documents with their counts.

    The driver sees a histogram only: one row for each stratum, rule and step in use.
    """
    each = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), s.alias("step")) for r, s in rule_steps().items())))
    cells = (good.select(F.col(stratum).alias("stratum"), each.alias("r")).groupBy("stratum", "r.rule", "r.step").count()
             .collect())
    histograms: dict[tuple[str, str], dict[int, int]] = {}
    for c in cells:
        histograms.setdefault((c["stratum"], c["rule"]), {})[c["step"]] = c["count"]
    strata = {s for s, _ in histograms}
    cutoffs = {}
    for key, steps in histograms.items():
        allowed = allowed_rejections(sum(steps.values()), risk / len(RULES), error / (len(RULES) * len(strata)))
        if allowed < 0:
            continue
        above = 0
        for step in sorted(steps, reverse=True):
            above += steps[step]
            if above > allowed:
                cutoffs[key] = step
                break
        else:
            cutoffs[key] = 0
    return cutoffs


def passes(cutoffs: dict[tuple[str, str], int], stratum: str) -> Column:
    """True where no share exceeds the cutoff of its rule and stratum."""
    verdict = F.lit(True)
    for rule, step in rule_steps().items():
        known = [x for (s, r), cut in cutoffs.items() if r == rule for x in (F.lit(s), F.lit(cut))]
        if known:
            verdict &= step <= F.coalesce(F.try_element_at(F.create_map(*known), F.col(stratum)), F.lit(STEPS))
    return verdict


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts and verdict for every document; cutoffs by language from documents labelled as good.

    Documents under 50 words, or more than half of repeated words, fail without any
    cutoff.  ``docs`` has doc_id, text and lang; ``labels`` has doc_id and quality
    (1: good).  A null language is a stratum of its own.
    """
    counted = store(text_counts(docs.select("doc_id", "text", group_key("lang").alias("stratum"))).drop("text"), "quality")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    good = labels.filter("quality = 1").select("doc_id").distinct()
    cutoffs = fit_cutoffs(counted.filter(~failed).join(good, "doc_id", "left_semi"), "stratum")
    return counted.withColumn("base_failed", failed).withColumn("kept", ~failed & passes(cutoffs, "stratum"))


def judged_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
