"""Forum jobs: thread statistics, reply trees, influence, double posts, near
duplicates and text cleanup for sharing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.functions.text import (EMAIL_PATTERN, ENTITY_PATTERN, PHONE_PATTERN, TAG_PATTERN,
                                        count_matches, strip_html)
from learnlytics.functions.time import seconds_between
from learnlytics.operators.graph import pagerank, tree_depth
from learnlytics.operators.sessions import gap_sessions
from learnlytics.operators.similarity import exact_jaccard, minhash_candidates
from learnlytics.session import new_run_dir
from learnlytics.sources import read_table
from learnlytics.sources.sinks import cut_lineage, read_parquet, write_table

# ---------------------------------------------------------------- threads

FORUM_THREAD_STATS_SQL = """
SELECT thread_id,
       max(course_id) FILTER (WHERE post_id = thread_id) AS course_id,
       count(*)::BIGINT AS n_posts, count(DISTINCT learner_id)::BIGINT AS n_participants,
       min(posted_ts) AS first_ts, max(posted_ts) AS last_ts,
       (epoch_us(min(posted_ts) FILTER (WHERE post_id <> thread_id))
        - epoch_us(max(posted_ts) FILTER (WHERE post_id = thread_id))) / 1e6 AS first_reply_s,
       sum(upvotes)::BIGINT AS total_upvotes
FROM forum_posts GROUP BY thread_id
"""


def thread_stats(posts: DataFrame) -> DataFrame:
    is_root = F.col("post_id") == F.col("thread_id")
    agg = posts.groupBy("thread_id").agg(
        F.max(F.when(is_root, F.struct("course_id", "posted_ts"))).alias("_root"),
        F.count(F.lit(1)).alias("n_posts"), F.count_distinct("learner_id").alias("n_participants"),
        F.min("posted_ts").alias("first_ts"), F.max("posted_ts").alias("last_ts"),
        F.min(F.when(~is_root, F.col("posted_ts"))).alias("_first_reply"),
        F.sum("upvotes").cast("bigint").alias("total_upvotes"))
    return agg.select("thread_id", F.col("_root.course_id").alias("course_id"), "n_posts", "n_participants",
                      "first_ts", "last_ts", seconds_between("_root.posted_ts", "_first_reply").alias("first_reply_s"),
                      "total_upvotes")


def forum_thread_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return thread_stats(read_table(spark, base_dir, "forum_posts"))


FORUM_REPLY_DEPTH_SQL = """
WITH RECURSIVE walk(post_id, cur, parent, depth) AS (
  SELECT post_id, post_id, parent_id, 0 FROM forum_posts
  UNION ALL
  SELECT w.post_id, p.post_id, p.parent_id, w.depth + 1
  FROM walk w JOIN forum_posts p ON p.post_id = w.parent
),
ends AS (SELECT * FROM walk WHERE parent IS NULL)
SELECT f.post_id, CAST(e.depth AS INTEGER) AS depth, e.post_id IS NULL AS broken, e.cur AS root_id
FROM forum_posts f LEFT JOIN ends e ON e.post_id = f.post_id
"""


def reply_depth(posts: DataFrame) -> DataFrame:
    return tree_depth(posts.select("post_id", "parent_id"), "post_id", "parent_id")


def forum_reply_depth(spark: SparkSession, base_dir: str) -> DataFrame:
    return reply_depth(read_table(spark, base_dir, "forum_posts"))


def reply_edges(posts: DataFrame) -> DataFrame:
    """(src, dst, weight): replier to the author of the parent post, self-replies left out."""
    parents = posts.select(F.col("post_id").alias("parent_id"), F.col("learner_id").alias("dst"))
    return (posts.filter(F.col("parent_id").isNotNull()).select("parent_id", F.col("learner_id").alias("src"))
            .join(parents.hint("merge"), "parent_id")
            .filter(F.col("src") != F.col("dst"))
            .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight")))


def helper_rank(posts: DataFrame) -> DataFrame:
    edges = reply_edges(posts)
    ranks = pagerank(edges)
    inbound = edges.groupBy("dst").agg(F.sum("weight").alias("in_weight"))
    return (ranks.join(inbound.withColumnRenamed("dst", "node").hint("merge"), "node", "left")
            .select(F.col("node").alias("learner_id"), "rank",
                    F.coalesce("in_weight", F.lit(0)).cast("bigint").alias("in_weight")))


def forum_helper_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    return helper_rank(read_table(spark, base_dir, "forum_posts"))


# ---------------------------------------------------------------- double submissions

COLLAPSE_DOUBLE_POSTS_SQL = """
WITH o AS (SELECT post_id, body, posted_ts,
                  lag(posted_ts) OVER g AS prev_ts, learner_id, course_id, title
           FROM forum_posts WINDOW g AS (PARTITION BY learner_id, course_id, title, body ORDER BY posted_ts, post_id)),
d AS (SELECT *, body IS NOT NULL AND prev_ts IS NOT NULL AND posted_ts - prev_ts <= INTERVAL 60 SECOND AS is_duplicate FROM o),
r AS (SELECT *, sum(CASE WHEN is_duplicate THEN 0 ELSE 1 END) OVER
                 (PARTITION BY learner_id, course_id, title, body ORDER BY posted_ts, post_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM d)
SELECT post_id, first_value(post_id) OVER (PARTITION BY learner_id, course_id, title, body, run
                                           ORDER BY posted_ts, post_id) AS canonical_post_id, is_duplicate
FROM r
"""


def double_posts(posts: DataFrame, window_s: int = 60) -> DataFrame:
    """Flag posts that repeat the same learner's same text in the same course within
    ``window_s`` seconds of the previous copy; each run of copies points at its
    first post.

    A run is a gap session over the identical text, so a bot posting one text all
    day is cut by hour like any busy key.  The first post of a run is the one with
    the smallest id at the run's first instant.  Posts without a body or time are
    never duplicates.
    """
    keys = ["learner_id", "course_id", "title", "body"]
    has = F.col("body").isNotNull() & F.col("posted_ts").isNotNull()
    runs = gap_sessions(posts.filter(has).select(*keys, "posted_ts", "post_id"), keys, "posted_ts", window_s)
    firsts = (runs.filter(F.col("posted_ts") == F.col("session_start"))
              .groupBy(*keys, "session_start").agg(F.min("post_id").alias("canonical_post_id"))
              .select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("session_start").alias("_start"),
                      "canonical_post_id"))
    same_run = runs["session_start"] == firsts["_start"]
    for k in keys:
        same_run = same_run & runs[k].eqNullSafe(firsts[f"_{k}"])
    tagged = (runs.join(firsts, same_run)
              .select("post_id", "canonical_post_id",
                      (~F.col("post_id").eqNullSafe(F.col("canonical_post_id"))).alias("is_duplicate")))
    alone = posts.filter(~has).select("post_id", F.col("post_id").alias("canonical_post_id"),
                                      F.lit(False).alias("is_duplicate"))
    return tagged.unionByName(alone)


def collapse_double_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return double_posts(read_table(spark, base_dir, "forum_posts"))


# ---------------------------------------------------------------- near duplicates

def with_shingles(posts: DataFrame, text: str, out: str, size: int = 5) -> DataFrame:
    """Add ``out``: distinct runs of ``size`` consecutive words of the lower-cased text.

    The words are a column of their own, so each shingle is a slice of it rather
    than a fresh split of the whole text.
    """
    words = posts.withColumn("_w", F.filter(F.split(F.lower(F.col(text)), r"\s+"), lambda w: F.length(w) > 0))
    n = F.size("_w") - size + 1
    grams = F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
                        lambda i: F.array_join(F.slice(F.col("_w"), i, size), " "))
    return words.withColumn(out, F.when(n >= 1, F.array_distinct(grams))
                            .otherwise(F.array().cast("array<string>"))).drop("_w")


def near_duplicates(posts: DataFrame, threshold: float = 0.7, bands: int = 10, rows: int = 5) -> DataFrame:
    """Pairs of posts whose 5-word shingle sets have Jaccard similarity at least
    ``threshold`` (MinHash candidates, each verified exactly).

    Posts with the very same shingle set are grouped first, so MinHash and the
    exact check run once per distinct set: a text pasted thousands of times costs
    one signature, not thousands of band collisions.  Pairs inside a group have
    similarity 1; pairs across two similar groups take the groups' similarity.
    """
    # kept once: otherwise each use of ``sh`` repeats the word split inside its lambdas
    sets = cut_lineage(with_shingles(posts.filter(F.col("body").isNotNull()).select("post_id", "body"), "body", "sh")
                       .select("post_id", "sh"))
    members = (sets.filter(F.size("sh") > 0)
               .select("post_id", F.array_sort("sh").alias("_s"))
               .withColumn("_h", F.xxhash64("_s")))
    groups = members.groupBy("_h", "_s").agg(F.min("post_id").alias("rep"))
    members = cut_lineage(members.join(groups, ["_h", "_s"]).select("post_id", "rep").dropDuplicates())
    reps = cut_lineage(groups.select(F.col("rep").alias("post_id"), F.col("_s").alias("sh")))

    cand = minhash_candidates(reps, "post_id", "sh", bands, rows)
    sa = reps.select(F.col("post_id").alias("id_a"), F.col("sh").alias("sa"))
    sb = reps.select(F.col("post_id").alias("id_b"), F.col("sh").alias("sb"))
    _, jac = exact_jaccard("sa", "sb")
    similar = (cand.join(sa, "id_a").join(sb, "id_b").select("id_a", "id_b", jac.alias("jaccard"))
               .filter(F.col("jaccard") >= threshold))

    ma = members.select(F.col("post_id").alias("x"), F.col("rep").alias("id_a"))
    mb = members.select(F.col("post_id").alias("y"), F.col("rep").alias("id_b"))
    across = (similar.join(ma, "id_a").join(mb, "id_b")
              .select(F.least("x", "y").alias("post_a"), F.greatest("x", "y").alias("post_b"), "jaccard"))
    within = (ma.join(mb, ma["id_a"] == mb["id_b"]).filter(F.col("x") < F.col("y"))
              .select(F.col("x").alias("post_a"), F.col("y").alias("post_b"), F.lit(1.0).alias("jaccard")))
    return across.unionByName(within).filter(F.col("post_a") != F.col("post_b")).distinct()


def near_duplicate_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return near_duplicates(read_table(spark, base_dir, "forum_posts"))


# ---------------------------------------------------------------- text for sharing

FORUM_PLAIN_TEXT_SQL = """
WITH s AS (SELECT post_id, body,
                  replace(replace(replace(replace(replace(replace(
                    regexp_replace(body, '<[^>]*>', '', 'g'),
                    '&nbsp;', ' '), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&') AS t
           FROM forum_posts WHERE body IS NOT NULL)
SELECT post_id, trim(regexp_replace(t, '\\s+', ' ', 'g')) AS body_text,
       CAST(length(trim(regexp_replace(t, '\\s+', ' ', 'g'))) AS INTEGER) AS text_len,
       regexp_matches(body, '<[^>]*>') OR regexp_matches(body, '&(nbsp|amp|lt|gt|quot|#39);') AS had_html
FROM s
"""


def plain_text(posts: DataFrame) -> DataFrame:
    body = F.col("body")
    text = strip_html(body)
    return posts.filter(body.isNotNull()).select(
        "post_id", text.alias("body_text"), F.length(text).cast("int").alias("text_len"),
        (body.rlike(TAG_PATTERN) | body.rlike(ENTITY_PATTERN)).alias("had_html"))


def forum_plain_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return plain_text(read_table(spark, base_dir, "forum_posts"))


def redacted(posts: DataFrame) -> DataFrame:
    """Posts with e-mail addresses, then phone numbers, masked in the body (counted there) and in any title."""
    body = F.col("body")
    if "title" in posts.columns:
        title = F.regexp_replace("title", EMAIL_PATTERN, "[email]")
        posts = posts.withColumn("title", F.regexp_replace(title, PHONE_PATTERN, "[phone]"))
    no_email = F.regexp_replace(body, EMAIL_PATTERN, "[email]")
    return (posts.filter(body.isNotNull())
            .withColumn("n_emails", count_matches(body, EMAIL_PATTERN))
            .withColumn("_b", no_email)
            .withColumn("n_phones", count_matches(F.col("_b"), PHONE_PATTERN))
            .withColumn("body_redacted", F.regexp_replace(F.col("_b"), PHONE_PATTERN, "[phone]"))
            .drop("_b", "body"))


def redact_forum_pii(spark: SparkSession, base_dir: str) -> DataFrame:
    path = new_run_dir(spark, "forum_posts_redacted")
    write_table(redacted(read_table(spark, base_dir, "forum_posts")), path)
    return read_parquet(spark, path).select("post_id", "body_redacted", "n_emails", "n_phones")
