"""Drop lines that recur across documents, word for word or as a template.

A line that stands word for word in two documents is a repeat, whatever its words are.
Templates join lines that differ in a few words, which takes more documents to tell.

Lines are sorted into a tree of fixed depth: first by their number of words, then by
their leading words.  A leaf that few documents reach holds no recurring template.  In
the other leaves, a word that fewer documents have at its position than the line's other
words is a variable field and becomes a wildcard, as does every word with a digit.  Lines equal after that share a
template.  Repeats and templates are dropped from all documents but the one with the
smallest id, so a text that exists only in copies is not lost.

Lines travel as hashes.  Their words are read again only for leaves that can hold a
template.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.llm.common import read_table, store

WILDCARD = "<*>"


def _lines(docs: DataFrame, doc_id: str, text: str, depth: int, min_words: int) -> DataFrame:
    """(doc_id, row, pos, masked, exact, line, leaf): the lines long enough to count, and their place in the tree.

    ``exact`` is the hash of the line itself, ``line`` that of the masked line.
    """
    masked = F.when(F.col("line").rlike("[0-9]"), F.regexp_replace("line", r"[^ 0-9]*[0-9][^ ]*", WILDCARD)).otherwise(F.col("line"))
    gaps = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" "), F.lit("")))  # masks have no spaces
    return (docs.filter(F.col(text).isNotNull())
            .select(F.col(doc_id).alias("doc_id"), F.xxhash64(doc_id, text).alias("row"), F.split(text, "\n").alias("lines"))
            .select("doc_id", "row", F.posexplode("lines").alias("pos", "line"))
            .withColumn("line", F.trim("line")).withColumn("gaps", gaps).filter(F.col("gaps") >= min_words - 1)
            .select("doc_id", "row", "pos", "gaps", masked.alias("masked"), F.xxhash64("line").alias("exact"))
            .select("doc_id", "row", "pos", "masked", "exact", F.xxhash64("masked").alias("line"),
                    F.xxhash64("gaps", F.substring_index("masked", " ", depth)).alias("leaf")))


def _but_first(found: DataFrame, min_docs: int) -> DataFrame:
    """(row, pos) of what ``min_docs`` documents share by ``template``, without the document of the smallest id."""
    recurring = (found.groupBy("template", "row").agg(F.min("doc_id").alias("doc_id")).groupBy("template")
                 .agg(F.count("*").alias("docs"), F.min(F.struct("doc_id", "row")).alias("keeper"))
                 .filter(F.col("docs") >= min_docs))
    return found.join(recurring, "template").filter(F.col("row") != F.col("keeper.row")).select("row", "pos")


def find_template_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", depth: int = 2, min_docs: int = 3,
                        min_words: int = 5, most_variable: float = 0.25, least_share: float = 0.8,
                        broadcast_leaves: int = 4_000_000) -> DataFrame:
    """(row, pos): the lines to drop, by document row (hash of id and text) and position from 0.

    Lines of ``min_words`` words (as parted by spaces) count.  The same line in two documents
    is a repeat.  A template of different lines needs ``min_docs`` documents, and at most
    ``most_variable`` of its words variable.  A word is variable if fewer than ``min_docs``
    documents have it at its place, or fewer than ``least_share`` of those that have the line's
    median word.  Up to ``broadcast_leaves`` leaves or repeats, of
    8 bytes each, are sent to every task when lines are read again; beyond that the lines are
    shuffled.
    """
    found = _lines(docs, doc_id, text, depth, min_words)
    # most lines have no masked words, and their two hashes are the same
    other = F.when(F.col("line") != F.col("exact"), F.col("line"))
    lines = store(found.withColumn("line", other).drop("masked"), "template-lines").withColumn("line", F.coalesce("line", "exact"))
    repeated = store(lines.groupBy("exact").agg(F.min("row").alias("low"), F.max("row").alias("high"))
                     .filter("low <> high").select("exact"), "repeated-lines")
    few = repeated.count() <= broadcast_leaves
    repeats = lines.join(F.broadcast(repeated) if few else repeated, "exact").select(
        "doc_id", "row", "pos", F.col("exact").alias("template"))
    leaves = store(lines.select("leaf", "row").distinct().groupBy("leaf").count().filter(F.col("count") >= min_docs)
                   .select("leaf"), "template-leaves")
    few = leaves.count() <= broadcast_leaves
    distinct = store(found.join(F.broadcast(leaves) if few else leaves, "leaf").groupBy("leaf", "line", "row")
                     .agg(F.min("masked").alias("masked")).groupBy("leaf", "line")
                     .agg(F.count("*").alias("docs"), F.min("masked").alias("masked"))
                     .select("leaf", "line", "docs", F.split("masked", " ").alias("words")), "template-candidates")
    # a word at its place in a leaf is one hash
    words = distinct.select("leaf", "line", "docs", F.posexplode("words").alias("at", "word")).select(
        "line", "docs", "at", F.xxhash64("leaf", "at", "word").alias("word"), (F.col("word") == WILDCARD).alias("masked"))
    support = words.groupBy("word").agg(F.sum("docs").alias("support"))
    # all documents of a template have its fixed words, and most words of a template are fixed
    usual = F.sort_array(F.transform("words", lambda w: w["support"]))[(F.size("words") / 2).cast("int")]
    variable = lambda w, usual: (w["support"] < F.greatest(F.lit(min_docs), least_share * usual)) | w["masked"]
    # as the item of an array, the median is computed once for a line, not again for each of its words
    pattern = F.transform(F.array(usual), lambda usual: F.transform(
        "words", lambda w: F.when(~variable(w, usual), w["word"])))[0]
    templates = (words.join(support, "word").select("line", F.struct("at", "word", "masked", "support").alias("word"))
                 .groupBy("line").agg(F.sort_array(F.collect_list("word")).alias("words"))
                 .select("line", F.size("words").alias("n"), F.array_compact(pattern).alias("fixed"))
                 .filter(F.col("n") - F.size("fixed") <= most_variable * F.col("n"))
                 .select("line", F.xxhash64("fixed").alias("fixed")))
    found = store(lines.select("doc_id", "row", "pos", "leaf", "line").join(templates, "line")
                  .select("doc_id", "row", "pos", F.xxhash64("leaf", "fixed").alias("template")), "template-hits")
    return _but_first(found, min_docs).union(_but_first(store(repeats, "repeats"), 2))


def drop_template_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """(doc_id, text, n_lines, n_dropped) for every row, without the lines that recur.

    A null text stays null, with no lines.  Repeated rows count as one document and
    keep the same lines.
    """
    dropped = find_template_lines(docs, doc_id, text, **options).groupBy("row").agg(F.collect_set("pos").alias("dropped"))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(doc_id, text).alias("row"))
    lines = F.split("text", "\n")
    kept = F.array_join(F.filter(lines, lambda _, i: ~F.array_contains("dropped", i)), "\n")
    return rows.join(dropped, "row", "left").select(
        "doc_id", F.when(F.col("dropped").isNull(), F.col("text")).otherwise(kept).alias("text"),
        F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))


def documents_without_templates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    return drop_template_lines(read_table(spark, base_dir, "documents"))
