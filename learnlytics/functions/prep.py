"""Cleaning steps that many jobs share, each defined once.

* clean events: clickstream inside the reporting span, action codes normalized,
  one row per event_id (re-deliveries differ only in ``ingest_ts``);
* valid attempts: quiz attempts with a score in [0, max_score], once each;
* settled payment rows and the final state of each payment;
* experiment exposures: one arm per learner and experiment, contaminated
  learners (seen in two arms) set apart.

Deduplication groups by the table's promised identity columns, with a map-side
partial step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnlytics.functions.text import norm_code, norm_upper
from learnlytics.functions.time import in_span

# The clickstream's known action codes, in the platform's order.
ACTION_TYPES = ["video_play", "video_pause", "video_seek", "video_complete", "page_view",
                "quiz_start", "quiz_submit", "forum_view", "download", "search"]
VIDEO_ACTIONS = ["video_play", "video_pause", "video_seek", "video_complete"]
# Longest plausible single watch, in seconds (one day).
MAX_DURATION_S = 86_400.0

# Payment states in the order a payment moves through them; on equal
# ``updated_ts`` the later state wins.
PAY_STATUS_ORDER = ["failed", "pending", "succeeded", "refunded"]


def earliest_delivery(rows: DataFrame) -> DataFrame:
    """One row per event_id: the delivery with the smallest ``ingest_ts``.

    Rows equal in both are copies, so each column can be picked by itself.  Spark then
    hashes the events, unless a column is text or nested: those make it sort.
    """
    rest = [c for c in rows.columns if c not in ("event_id", "ingest_ts")]
    return (rows.groupBy("event_id")
            .agg(F.min("ingest_ts").alias("ingest_ts"), *[F.min_by(c, "ingest_ts").alias(c) for c in rest])
            .select(*rows.columns))


def clean_events(activity: DataFrame, *columns: str) -> DataFrame:
    """The named columns of clickstream rows inside the span, one row per event_id (the earliest delivery).

    ``action_type`` is one of ``ACTION_TYPES``, or 'other'.  It travels as a number, which
    Spark can aggregate by hashing.
    """
    rows = activity.filter(in_span("event_ts"))
    known = F.array(*[F.lit(a) for a in ACTION_TYPES])
    if "action_type" in columns:
        rows = rows.withColumn("action_type", F.array_position(known, norm_code("action_type")).cast("int"))
    events = earliest_delivery(rows.select("event_id", "ingest_ts", *columns)).select(*columns)
    if "action_type" in columns:
        events = events.withColumn("action_type", F.coalesce(F.get(known, F.col("action_type") - 1), F.lit("other")))
    return events


def is_video(action: Column | str = "action_type") -> Column:
    action = F.col(action) if isinstance(action, str) else action
    return action.startswith("video_")


def plausible_duration(col: str = "duration_s") -> Column:
    return F.col(col).between(0.0, MAX_DURATION_S)


def valid_attempts(quiz_attempts: DataFrame) -> DataFrame:
    """Distinct quiz attempts whose score lies in [0, max_score], with ``frac``."""
    return (quiz_attempts
            .filter(F.col("score").isNotNull() & (F.col("score") >= 0)
                    & (F.col("score") <= F.col("max_score")))
            .dropDuplicates(["attempt_id"])
            .withColumn("frac", F.col("score") / F.col("max_score")))


def status_rank(col: str = "pay_status") -> Column:
    rank = F.lit(None).cast("int")
    for i, status in reversed(list(enumerate(PAY_STATUS_ORDER))):
        rank = F.when(F.col(col) == status, F.lit(i)).otherwise(rank)
    return rank


def distinct_payment_rows(payments: DataFrame) -> DataFrame:
    """Payment rows once each (a payment's rows are equal when their status is)."""
    return payments.dropDuplicates(["payment_id", "pay_status"])


def final_payment_rows(payments: DataFrame, *cols: str) -> DataFrame:
    """One row per payment_id: its latest row, ties to the later status.

    Written as a ``max`` of a struct ordered by (updated_ts, status rank), so it is a
    plain aggregation with a map-side partial step instead of a sorted window.
    """
    keep = [c for c in cols if c not in ("payment_id",)]
    latest = F.max(F.struct(F.col("updated_ts"), status_rank().alias("_rank"),
                            *[F.col(c) for c in keep if c != "updated_ts"]))
    out = payments.groupBy("payment_id").agg(latest.alias("_last"))
    return out.select("payment_id", *[F.col(f"_last.{c}").alias(c) for c in keep])


def settled_usd_rows(payments: DataFrame) -> DataFrame:
    """Distinct succeeded or refunded payment rows, currency normalized."""
    return (distinct_payment_rows(payments)
            .filter(F.col("pay_status").isin("succeeded", "refunded"))
            .withColumn("currency", norm_upper("currency")))


def exposures(assignments: DataFrame) -> DataFrame:
    """One row per (experiment, learner_id): arm, first exposure, contamination.

    ``variant`` is the learner's arm when all their rows agree, else null with
    ``contaminated`` true.
    """
    return (assignments.dropDuplicates()
            .groupBy("experiment", "learner_id")
            .agg(F.count_distinct("variant").alias("_n_variants"),
                 F.min("variant").alias("_variant"),
                 F.min("assigned_ts").alias("first_ts"))
            .select("experiment", "learner_id", "first_ts",
                    (F.col("_n_variants") > 1).alias("contaminated"),
                    F.when(F.col("_n_variants") == 1, F.col("_variant")).alias("variant")))
