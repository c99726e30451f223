"""Review text: normalization, frequent words and a sentiment model."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnlytics.functions.text import collapse_ws, nfkc_lower
from learnlytics.operators.sampling import hash_split
from learnlytics.plans.courses import kept_ratings
from learnlytics.session import new_run_dir
from learnlytics.sources import read_table
from learnlytics.sources.sinks import cut_lineage

# A word: a maximal run of Unicode letters and decimal digits.
WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def normalized_reviews(ratings: DataFrame) -> DataFrame:
    """rating_id, course_id, review_norm (NFKC, lower case, single spaces), n_words, n_chars."""
    norm = collapse_ws(nfkc_lower(F.col("review")))
    out = (ratings.filter(F.col("review").isNotNull())
           .select("rating_id", "course_id", norm.alias("review_norm"))
           .filter(F.length("review_norm") > 0))
    return out.select("rating_id", "course_id", "review_norm",
                      F.size(F.split("review_norm", " ")).cast("int").alias("n_words"),
                      F.length("review_norm").cast("int").alias("n_chars"))


def normalize_review_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalized_reviews(read_table(spark, base_dir, "ratings"))


def top_words(ratings: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words of each course's reviews (ties by word)."""
    words = (ratings.filter(F.col("review").isNotNull())
             .select("course_id", F.explode(F.regexp_extract_all(nfkc_lower(F.col("review")),
                                                                  F.lit(WORD_PATTERN), 0)).alias("word")))
    counts = words.groupBy("course_id", "word").agg(F.count(F.lit(1)).alias("n"))
    # one row per distinct word of a course: the window sorts a course's vocabulary
    w = Window.partitionBy("course_id").orderBy(F.desc("n"), "word")
    return (counts.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
            .select("course_id", "rank", "word", "n"))


def review_top_words(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_words(read_table(spark, base_dir, "ratings"))


def sentiment_model(ratings: DataFrame, model_dir: str | None = None, seed: int = 5) -> tuple[DataFrame, float]:
    """Logistic regression on TF-IDF of the review text, predicting 4 or 5 stars.

    Trains on each learner's latest rating of a course (stars 1 to 5, with text);
    about 20% of learners are held out by a hash of learner_id.  Returns held-out
    predictions (rating_id, label, p_positive) and their ROC AUC.
    """
    data = (kept_ratings(ratings).filter(F.col("review").isNotNull() & F.col("review").rlike(r"\S"))
            .select("rating_id", "learner_id", nfkc_lower(F.col("review")).alias("text"),
                    (F.col("stars") >= 4).cast("double").alias("label")))
    data = cut_lineage(data.withColumn("split", hash_split(data, "learner_id", 0.2, seed)))
    pipe = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{Nd}]+", toLowercase=False),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=1 << 18),
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(maxIter=50, regParam=0.01, elasticNetParam=0.0)])
    model = pipe.fit(data.filter(F.col("split") == "train"))
    if model_dir:
        model.write().overwrite().save(model_dir)
    scored = model.transform(data.filter(F.col("split") == "test"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label").evaluate(scored)
    out = scored.select("rating_id", (F.col("label") == 1.0).alias("label"),
                        vector_to_array("probability")[1].alias("p_positive"))
    return out, auc


def review_sentiment_model(spark: SparkSession, base_dir: str) -> DataFrame:
    run = new_run_dir(spark, "review_sentiment")
    preds, auc = sentiment_model(read_table(spark, base_dir, "ratings"), f"{run}/model")
    spark.createDataFrame([("roc_auc", float(auc))], "metric string, value double").write.json(f"{run}/metrics")
    return preds
