"""Which active learners will leave within four weeks, with a back-test."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.functions.prep import earliest_delivery
from learnlytics.functions.time import epoch_day, in_span
from learnlytics.plans.models import write_metrics
from learnlytics.session import new_run_dir
from learnlytics.sources import read_table
from learnlytics.sources.sinks import cut_lineage

HORIZON = 28
BACK_TEST, TODAY = dt.date(2026, 6, 3), dt.date(2026, 7, 1)
#: Earlier scoring days, four weeks apart, that a model learns from.
TRAINING_DAYS = 4
#: Events are counted over these numbers of days before a scoring day.
SPANS = (3, 7, 14, 28, 56, 112)
FEATURES = [f"{what}_{d}" for d in SPANS for what in ("events", "days")] + ["idle", "known_for"]


def _day(date: dt.date) -> int:
    return (date - dt.date(1970, 1, 1)).days


def learners_as_of(activity: DataFrame, scoring_days: list[int]) -> DataFrame:
    """(as_of, learner_id, features, last_known, returns): learners active in the four weeks before each day.

    Features count only events that had happened and arrived by then.  ``returns`` is the first
    day on which it was known that the learner came back within four weeks, or null.
    """
    events = earliest_delivery(activity.filter(in_span("event_ts")).select("event_id", "ingest_ts", "learner_id", "event_ts"))
    # an event that arrives during a day is known from the next day on
    daily = cut_lineage(events.groupBy("learner_id", epoch_day("event_ts").alias("day"),
                                       (F.greatest(epoch_day("event_ts"), epoch_day("ingest_ts")) + 1).alias("known"))
                        .agg(F.count("*").alias("n")))
    rows = daily.withColumn("as_of", F.explode(F.array(*map(F.lit, scoring_days))))
    ago = F.col("as_of") - F.col("day")
    before = (ago > 0) & (F.col("known") <= F.col("as_of"))
    by_day = rows.groupBy("as_of", "learner_id", "day").agg(
        F.coalesce(F.sum(F.when(before, F.col("n"))), F.lit(0)).alias("n"), F.min("known").alias("known"))
    seen = F.col("n") > 0
    within = lambda d: seen & (ago <= d)
    counts = [x for d in SPANS for x in (F.log1p(F.sum(F.when(within(d), F.col("n")).otherwise(0))).alias(f"events_{d}"),
                                         F.log1p(F.count_if(within(d))).alias(f"days_{d}"))]
    back = (ago <= 0) & (ago > -HORIZON)
    return (by_day.groupBy("as_of", "learner_id")
            .agg(*counts, F.log1p(F.min(F.when(seen, ago))).alias("idle"), F.log1p(F.max(F.when(seen, ago))).alias("known_for"),
                 F.min(F.when(back, F.col("known"))).alias("returns"))
            .filter(F.col(f"days_{HORIZON}") > 0))


def churn_risk(activity: DataFrame, model_dir: str | None = None) -> tuple[DataFrame, dict[str, float]]:
    """(as_of, learner_id, churned, p_churn) for the back-test's day and today, and the back-test's quality.

    Each day has a model of its own, fitted on earlier days whose four weeks were over by then.
    Without such rows every probability is one half.
    """
    days = [_day(BACK_TEST), _day(TODAY)]
    earliest = days[0] - HORIZON * TRAINING_DAYS
    rows = cut_lineage(learners_as_of(activity, list(range(earliest, days[1] + 1, HORIZON))))
    scored = []
    for day in days:
        known = (rows.filter(F.col("as_of").between(day - HORIZON * TRAINING_DAYS, day - HORIZON))
                 .withColumn("label", (F.col("returns").isNull() | (F.col("returns") > day)).cast("double")))
        here = rows.filter(F.col("as_of") == day)
        if known.isEmpty():
            scored.append(here.withColumn("p_churn", F.lit(0.5)))
            continue
        model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                                 LogisticRegression(regParam=1e-3, maxIter=100)]).fit(known)
        if model_dir:
            model.write().save(f"{model_dir}/as_of={day}")
        scored.append(model.transform(here).withColumn("p_churn", vector_to_array("probability")[1]).select(*rows.columns, "p_churn"))
    churned = F.when(F.col("as_of") < days[1], F.col("returns").isNull())
    out = cut_lineage(scored[0].unionByName(scored[1]).select(
        F.date_from_unix_date("as_of").alias("as_of"), "learner_id", churned.alias("churned"), "p_churn"))
    test = out.filter(F.col("churned").isNotNull()).withColumn("label", F.col("churned").cast("double"))
    means = test.agg(F.count("*").alias("learners"), F.avg("label").alias("share_churned"), F.avg("p_churn").alias("mean_p_churn")).first()
    if not means["learners"]:
        return out, {"learners": 0.0}
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_churn").evaluate(test)
    return out, {**means.asDict(), "roc_auc": auc}


def learner_churn_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save the models and the back-test's quality beside them."""
    run = new_run_dir(spark, "learner_churn_risk")
    rows, metrics = churn_risk(read_table(spark, base_dir, "activity"), f"{run}/models")
    write_metrics(spark, f"{run}/metrics", metrics)
    return rows
