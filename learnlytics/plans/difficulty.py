"""How hard quizzes are, after allowing for the ability of the learners who took them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.sources import read_table
from learnlytics.sources.sinks import cut_lineage


def _by_learner(cells: DataFrame) -> DataFrame:
    """One row for each learner with the quizzes taken, how often, and the summed results.

    A learner has one entry for each quiz at most, so rows stay as short as the catalogue.
    """
    cell = F.struct("quiz", "n", "total")
    return (cells.groupBy("learner_id").agg(F.collect_list(cell).alias("taken"))
            .select("taken.quiz", "taken.n", "taken.total"))


def _left_over(learners: DataFrame, ease: np.ndarray | None, n_quizzes: int) -> np.ndarray:
    """By quiz, the sum of what is left of each attempt once its learner's best ability is taken off.

    Attempts count with their results, or with the ease of their quiz if that is given.
    """
    def run(batches):
        out = np.zeros(n_quizzes)
        for learner in batches:
            sizes = learner["quiz"].map(len).to_numpy()
            quiz, n, total = (np.concatenate(learner[k].to_numpy()) for k in ("quiz", "n", "total"))
            value = total if ease is None else n * ease[quiz]
            starts = np.cumsum(sizes) - sizes
            # abilities are held back by their own square, as if by one more attempt with result 0
            ability = np.add.reduceat(value, starts) / (np.add.reduceat(n, starts) + 1)
            np.add.at(out, quiz, value - n * np.repeat(ability, sizes))
        yield pd.DataFrame({"quiz": np.arange(n_quizzes), "value": out})

    found = learners.mapInPandas(run, "quiz int, value double").groupBy("quiz").agg(F.sum("value").alias("value")).collect()
    out = np.zeros(n_quizzes)
    for quiz, value in found:
        out[quiz] = value
    return out


def solve_ease(learners: DataFrame, counts: np.ndarray, tolerance: float = 1e-11, most_steps: int = 500) -> np.ndarray:
    """Expected result of a learner with ability 0 in each quiz, by conjugate gradients.

    The unknowns are the common mean, and how each quiz departs from it.  Only departures are
    held back.  Each step is one pass over the learners; the driver holds numbers by quiz.
    """
    size = len(counts)
    scale = np.append(counts.sum() / 2, counts + 1)  # near the diagonal, which speeds up the search

    def apply(x: np.ndarray) -> np.ndarray:
        each = _left_over(learners, x[0] + x[1:], size)
        return np.append(each.sum(), each + x[1:])

    each = _left_over(learners, None, size)
    rest = np.append(each.sum(), each)
    x, first = np.zeros(size + 1), np.sqrt(rest @ (rest / scale))
    ahead = rest / scale
    way, power = ahead, rest @ ahead
    for _ in range(most_steps):
        if np.sqrt(power) <= tolerance * first:
            return x[0] + x[1:]
        pushed = apply(way)
        step = power / (way @ pushed)
        x, rest = x + step * way, rest - step * pushed
        ahead = rest / scale
        power, before = rest @ ahead, power
        way = ahead + power / before * way
    raise RuntimeError(f"no solution after {most_steps} steps")


def adjusted_difficulty(quiz_attempts: DataFrame) -> DataFrame:
    """One row for each quiz with valid attempts: its plain mean result, and that of a learner with ability 0.

    The common mean m, an ability a of each learner and an ease d of each quiz minimize the
    squared errors of m + a + d over all attempts, plus all squared a and d.  Exact repeats of a
    row count once.  Attempts without a learner belong to one unknown learner.
    """
    valid = (quiz_attempts.filter((F.col("max_score") > 0) & F.col("score").between(0, F.col("max_score"))).distinct()
             .withColumn("frac", F.col("score") / F.col("max_score")))
    keys = ["course_id", "quiz_no"]
    cells = cut_lineage(valid.groupBy(*keys, "learner_id").agg(F.count("*").alias("n"), F.sum("frac").alias("total")))
    # one row for each quiz of the catalogue
    quizzes = (cells.groupBy(*keys).agg(F.sum("n").alias("n_attempts"), F.count("learner_id").alias("n_learners"),
                                        (F.sum("total") / F.sum("n")).alias("mean_frac"))
               .orderBy(*keys).toPandas())
    spark = quiz_attempts.sparkSession
    schema = ("course_id long, quiz_no int, n_attempts long, n_learners long, mean_frac double, adjusted_frac double")
    if quizzes.empty:
        return spark.createDataFrame([], schema)
    rows = list(quizzes.astype(object).where(quizzes.notna(), None).itertuples(index=False, name=None))
    numbers = spark.createDataFrame([(r[0] and int(r[0]), r[1] and int(r[1]), i) for i, r in enumerate(rows)], "c long, q int, quiz int")
    same = F.col("course_id").eqNullSafe(F.col("c")) & F.col("quiz_no").eqNullSafe(F.col("q"))
    learners = cut_lineage(_by_learner(cells.join(F.broadcast(numbers), same)))
    ease = solve_ease(learners, quizzes["n_attempts"].to_numpy(float))
    return spark.createDataFrame([(r[0] and int(r[0]), r[1] and int(r[1]), int(r[2]), int(r[3]), float(r[4]), float(e))
                                  for r, e in zip(rows, ease)], schema)


def quiz_difficulty_adjusted(spark: SparkSession, base_dir: str) -> DataFrame:
    return adjusted_difficulty(read_table(spark, base_dir, "quiz_attempts"))
