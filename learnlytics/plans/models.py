"""Models: completion classifier, learner segments and rating prediction, each trained and scored with Spark ML on distributed data.

Every runner saves its model (or factors) under a fresh folder of the output
root and writes its quality figures next to it as ``metrics``.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnlytics.functions.prep import clean_events, valid_attempts
from learnlytics.functions.time import epoch_day
from learnlytics.operators.sampling import hash_split
from learnlytics.plans.courses import latest_ratings
from learnlytics.plans.learners import course_features
from learnlytics.session import new_run_dir
from learnlytics.sources import read_table
from learnlytics.sources.sinks import cut_lineage, read_parquet, write_table


def write_metrics(spark: SparkSession, path: str, metrics: dict[str, float]) -> None:
    rows = [(k, float(v)) for k, v in metrics.items()]
    spark.createDataFrame(rows, "metric string, value double").coalesce(1).write.mode("overwrite").json(path)


# ---------------------------------------------------------------- completion classifier

NUMERIC_FEATURES = ["list_price_usd", "n_events", "n_active_days", "video_seconds", "n_attempts", "mean_frac_f",
                    "n_posts", "n_enrollments"]


def fit_completion_model(enrollments: DataFrame, courses: DataFrame, activity: DataFrame, quiz_attempts: DataFrame,
                     forum_posts: DataFrame, model_dir: str | None = None, seed: int = 17) -> tuple[DataFrame, float]:
    """Gradient-boosted trees on enrollment, course and behaviour features.

    About 20% of learners (by a hash of learner_id) are held out whole.  Returns
    (enroll_id, label, p_complete) for held-out enrollments and their ROC AUC.
    """
    feats = (course_features(enrollments, activity, quiz_attempts, forum_posts, courses)
             .drop("completed", "course_level", "list_price_usd"))
    rows = (enrollments.select("enroll_id", "learner_id", "course_id", "completed",
                               F.coalesce("source", F.lit("unknown")).alias("source"))
            .join(feats, ["learner_id", "course_id"], "left")
            .join(courses.select("course_id", "course_level", "list_price_usd"), "course_id", "left")
            .withColumn("mean_frac_f", F.coalesce("mean_frac", F.lit(-1.0)))
            .fillna(0, subset=[c for c in NUMERIC_FEATURES if c != "mean_frac_f"])
            .withColumn("label", F.col("completed").cast("double"))
            .withColumn("split", hash_split(enrollments, "learner_id", 0.2, seed)))
    rows = cut_lineage(rows)
    pipe = Pipeline(stages=[
        StringIndexer(inputCols=["course_level", "source"], outputCols=["level_ix", "source_ix"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["level_ix", "source_ix"], outputCols=["level_oh", "source_oh"]),
        VectorAssembler(inputCols=NUMERIC_FEATURES + ["level_oh", "source_oh"], outputCol="features",
                        handleInvalid="keep"),
        GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=5, seed=seed)])
    model = pipe.fit(rows.filter(F.col("split") == "train"))
    if model_dir:
        model.write().overwrite().save(model_dir)
    scored = model.transform(rows.filter(F.col("split") == "test"))
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(scored)
    return (scored.select("enroll_id", F.col("completed").alias("label"),
                          vector_to_array("probability")[1].alias("p_complete")), auc)


def completion_model(spark: SparkSession, base_dir: str) -> DataFrame:
    run = new_run_dir(spark, "completion_model")
    preds, auc = fit_completion_model(*[read_table(spark, base_dir, t) for t in
                                    ("enrollments", "courses", "activity", "quiz_attempts", "forum_posts")],
                                  model_dir=f"{run}/model")
    write_metrics(spark, f"{run}/metrics", {"heldout_roc_auc": auc})
    return preds


# ---------------------------------------------------------------- learner segments

def segment_features(activity: DataFrame, enrollments: DataFrame, quiz_attempts: DataFrame) -> DataFrame:
    """learner_id, z1..z4: log activity, log active days, log enrollments and mean
    score fraction, each standardized over learners with a clean event."""
    ev = clean_events(activity, "learner_id", "event_ts").groupBy("learner_id").agg(
        F.log1p(F.count(F.lit(1))).alias("x1"), F.log1p(F.count_distinct(epoch_day("event_ts"))).alias("x2"))
    en = enrollments.groupBy("learner_id").agg(F.count(F.lit(1)).alias("_ne"))
    qa = valid_attempts(quiz_attempts).groupBy("learner_id").agg(F.avg("frac").alias("_mf"))
    x = (ev.join(en, "learner_id", "left").join(qa, "learner_id", "left")
         .select("learner_id", "x1", "x2", F.log1p(F.coalesce("_ne", F.lit(0))).alias("x3"),
                 F.coalesce("_mf", F.lit(0.0)).alias("x4")))
    x = cut_lineage(x)
    m = x.agg(*[F.avg(f"x{i}").alias(f"m{i}") for i in range(1, 5)],
              *[F.stddev_samp(f"x{i}").alias(f"s{i}") for i in range(1, 5)]).first()
    return x.select("learner_id", *[
        (F.col(f"x{i}") - m[f"m{i}"]) / F.lit(m[f"s{i}"] if m[f"s{i}"] else 1.0) for i in range(1, 5)]
    ).toDF("learner_id", "z1", "z2", "z3", "z4")


def _nearest(centers: list[list[float]]):
    """Index of the nearest center, as a column expression (no Python per row)."""
    dists = [sum((F.col(f"z{j + 1}") - F.lit(c[j])) ** 2 for j in range(4)) for c in centers]
    best = F.lit(0)
    best_d = dists[0]
    for i in range(1, len(centers)):
        best = F.when(dists[i] < best_d, F.lit(i)).otherwise(best)
        best_d = F.least(best_d, dists[i])
    return best


def segments(z: DataFrame, k: int = 5, seed: int = 11, max_rounds: int = 100) -> DataFrame:
    """k-means on z1..z4, then Lloyd rounds until no learner changes segment, so
    every learner ends nearest to the mean of its own segment."""
    z = cut_lineage(z)
    vec = VectorAssembler(inputCols=["z1", "z2", "z3", "z4"], outputCol="features").transform(z)
    model = KMeans(k=k, seed=seed, maxIter=100, tol=0.0).fit(vec)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    assigned = cut_lineage(z.withColumn("segment", _nearest(centers)))
    for _ in range(max_rounds):
        means = assigned.groupBy("segment").agg(*[F.avg(f"z{j}").alias(f"z{j}") for j in range(1, 5)]).collect()
        centers = [[r[f"z{j}"] for j in range(1, 5)] for r in sorted(means, key=lambda r: r["segment"])]
        nxt = cut_lineage(assigned.withColumn("_prev", F.col("segment")).withColumn("segment", _nearest(centers)))
        moved = nxt.filter(F.col("segment") != F.col("_prev")).limit(1).count()
        assigned = nxt.drop("_prev")
        if moved == 0:
            break
    else:
        raise RuntimeError(f"learners still change segment after {max_rounds} rounds")
    return assigned.select("learner_id", F.col("segment").cast("int"), "z1", "z2", "z3", "z4")


def learner_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    z = segment_features(*[read_table(spark, base_dir, t) for t in ("activity", "enrollments", "quiz_attempts")])
    return segments(z)


def segment_agreement(runs: DataFrame, seeds: list[int], k: int = 5) -> DataFrame:
    """How many learners each segment of one run shares with each of another, and the runs' adjusted Rand index.

    ``runs`` has one row per seed and learner.  The index is 1 for equal runs, whatever their
    segments' numbers, and about 0 for unrelated ones.
    """
    spark = runs.sparkSession
    wide = runs.groupBy("learner_id").pivot("seed", seeds).agg(F.first("segment"))
    pairs = [(a, b) for a in seeds for b in seeds if a < b]
    both = F.explode(F.array(*(F.struct(F.lit(a).alias("seed_a"), F.lit(b).alias("seed_b"), F.col(str(a)).alias("segment_a"),
                                        F.col(str(b)).alias("segment_b")) for a, b in pairs)))
    keys = ["seed_a", "seed_b", "segment_a", "segment_b"]
    counts = wide.select(both.alias("p")).select("p.*").groupBy(*keys).agg(F.count("*").alias("n"))
    cells = spark.createDataFrame([(a, b, i, j) for a, b in pairs for i in range(k) for j in range(k)],
                                  ", ".join(f"{key} int" for key in keys))
    table = cells.join(counts, keys, "left").withColumn("n_learners", F.coalesce("n", F.lit(0)).cast("long"))
    # pairs of learners that are together in both runs, in either one, and at all
    choose = lambda n: n * (n - 1) / 2
    runs_of = lambda *more: Window.partitionBy("seed_a", "seed_b", *more)
    size = lambda side: F.sum("n_learners").over(runs_of(side))
    # each row of a segment carries its whole size, so its pairs are shared out among its k rows
    table = table.withColumn("of_a", choose(size("segment_a")) / k).withColumn("of_b", choose(size("segment_b")) / k)
    total = lambda c: F.sum(c).over(runs_of())
    together, of_a, of_b = total(choose(F.col("n_learners"))), total("of_a"), total("of_b")
    expected = F.coalesce(F.try_divide(of_a * of_b, choose(total("n_learners"))), F.lit(0.0))
    index = F.coalesce(F.try_divide(together - expected, (of_a + of_b) / 2 - expected), F.lit(1.0))
    return table.select(*keys, "n_learners", index.alias("ari"))


def learner_segments_stability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Segment the learners with five seeds, store each run, and compare the stored runs."""
    z = cut_lineage(segment_features(*[read_table(spark, base_dir, t) for t in ("activity", "enrollments", "quiz_attempts")]))
    path, seeds = new_run_dir(spark, "learner_segments_stability"), [1, 2, 3, 4, 5]
    for seed in seeds:
        write_table(segments(z, seed=seed).select("learner_id", "segment"), f"{path}/seed={seed}")
    return segment_agreement(read_parquet(spark, path), seeds)


# ---------------------------------------------------------------- rating prediction

def rating_model(ratings: DataFrame, enrollments: DataFrame, courses: DataFrame, rounds: int = 10,
                 lam_course: float = 25.0, lam_learner: float = 5.0) -> tuple[DataFrame, dict[str, float]]:
    """Global mean plus regularized learner and course offsets, fitted by
    alternating grouped averages; the learner's grade in the course (implicit
    feedback from enrollments) adjusts the prediction through a fitted slope.

    Only ratings with stars 1 to 5 take part; of those, each learner's latest
    rating of a course.  Test set: those whose rating_id ends in 0.
    """
    latest = latest_ratings(ratings.filter(F.col("stars").between(1, 5)))
    grades = (enrollments.groupBy("learner_id", "course_id")
              .agg(F.max("final_grade").alias("grade"), F.max(F.col("completed").cast("int")).alias("done")))
    data = cut_lineage(latest.join(grades, ["learner_id", "course_id"], "left")
                       .withColumn("test", F.pmod("rating_id", F.lit(10)) == 0)
                       .withColumn("stars_d", F.col("stars").cast("double")))
    train = data.filter(~F.col("test"))
    mu = train.agg(F.avg("stars_d")).first()[0]
    bu = train.select("learner_id").distinct().withColumn("bu", F.lit(0.0))
    bc = None
    for _ in range(rounds):
        t = train.join(bu, "learner_id")
        bc = cut_lineage(t.groupBy("course_id").agg(
            (F.sum(F.col("stars_d") - mu - F.col("bu")) / (F.count(F.lit(1)) + lam_course)).alias("bc")))
        t = train.join(bc, "course_id")
        bu = cut_lineage(t.groupBy("learner_id").agg(
            (F.sum(F.col("stars_d") - mu - F.col("bc")) / (F.count(F.lit(1)) + lam_learner)).alias("bu")))

    def base(df):
        return (df.join(bu, "learner_id", "left").join(bc, "course_id", "left")
                .withColumn("_b", mu + F.coalesce("bu", F.lit(0.0)) + F.coalesce("bc", F.lit(0.0))))
    # slope of the residual on the centred grade, for pairs with a grade
    resid = base(train).filter(F.col("grade").isNotNull())
    gmean = resid.agg(F.avg("grade")).first()[0] or 0.0
    fit = resid.agg(F.covar_pop(F.col("grade"), F.col("stars_d") - F.col("_b")).alias("c"),
                    F.var_pop("grade").alias("v")).first()
    slope = (fit["c"] / fit["v"]) if fit["v"] else 0.0
    adj = F.when(F.col("grade").isNotNull(), F.lit(slope) * (F.col("grade") - gmean)).otherwise(F.lit(0.0))
    test = base(data.filter(F.col("test")))
    pred = test.select("rating_id", "stars", "course_id",
                       F.least(F.lit(5.0), F.greatest(F.lit(1.0), F.col("_b") + adj)).alias("predicted"))
    course_mean = train.groupBy("course_id").agg(F.avg("stars_d").alias("_cm"))
    scored = pred.join(course_mean, "course_id", "left").withColumn(
        "_baseline", F.coalesce("_cm", F.lit(mu)))
    err = scored.agg(F.sqrt(F.avg((F.col("predicted") - F.col("stars")) ** 2)).alias("rmse"),
                     F.sqrt(F.avg((F.col("_baseline") - F.col("stars")) ** 2)).alias("baseline_rmse")).first()
    metrics = {"rmse": err["rmse"] or math.nan, "baseline_rmse": err["baseline_rmse"] or math.nan}
    return scored.select("rating_id", "stars", "predicted"), metrics


def rating_prediction(spark: SparkSession, base_dir: str) -> DataFrame:
    run = new_run_dir(spark, "rating_prediction")
    preds, metrics = rating_model(*[read_table(spark, base_dir, t) for t in ("ratings", "enrollments", "courses")])
    write_metrics(spark, f"{run}/metrics", metrics)
    return preds
