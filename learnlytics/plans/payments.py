"""Payments: current state, currency conversion, revenue, refunds and conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnlytics.functions.prep import (distinct_payment_rows, final_payment_rows,
                                        settled_usd_rows, status_rank)
from learnlytics.functions.text import norm_code, norm_upper
from learnlytics.functions.time import SPAN_LAST_DAY, date_lit, month_start, utc_date
from learnlytics.operators.calendar import carry_forward_daily
from learnlytics.session import new_run_dir
from learnlytics.sources import read_table
from learnlytics.sources.sinks import read_version, replace_table

# ---------------------------------------------------------------- exchange rates

FX_RATES_DAILY_FILLED_SQL = """
WITH q AS (
  SELECT upper(trim(currency, ' \t\n\r')) AS currency, rate_date,
         coalesce(avg(usd_per_unit) FILTER (WHERE quote_source = 'restated'),
                  avg(usd_per_unit) FILTER (WHERE quote_source <> 'restated')) AS rate
  FROM fx_rates GROUP BY 1, 2),
f AS (SELECT currency, min(rate_date) AS lo FROM q GROUP BY 1),
cal AS (SELECT currency, lo + CAST(i AS INTEGER) AS day
        FROM f, range(0, DATE '2026-06-30' - lo + 1) t(i))
SELECT cal.currency, cal.day, q.rate AS usd_per_unit, q.rate_date <> cal.day AS is_filled,
       q.rate_date AS source_date
FROM cal ASOF JOIN q ON cal.currency = q.currency AND cal.day >= q.rate_date
"""


def daily_quotes(fx_rates: DataFrame) -> DataFrame:
    """One quote per (currency, rate_date): the restated one if any, else the mean."""
    restated = F.col("quote_source") == "restated"
    return (fx_rates.withColumn("currency", norm_upper("currency"))
            .groupBy("currency", "rate_date")
            .agg(F.coalesce(F.avg(F.when(restated, F.col("usd_per_unit"))),
                            F.avg(F.when(~restated, F.col("usd_per_unit")))).alias("usd_per_unit")))


def filled_rates(fx_rates: DataFrame, last_day: str = SPAN_LAST_DAY) -> DataFrame:
    """Daily rate per currency up to ``last_day``, carrying the last quote forward."""
    cal = carry_forward_daily(daily_quotes(fx_rates), ["currency"], "rate_date", date_lit(last_day))
    return cal.select("currency", "day", "usd_per_unit",
                      (F.col("day") != F.col("source_date")).alias("is_filled"), "source_date")


def fx_rates_daily_filled(spark: SparkSession, base_dir: str) -> DataFrame:
    return filled_rates(read_table(spark, base_dir, "fx_rates"))


def rate_calendar(fx_rates: DataFrame) -> DataFrame:
    """Daily rates for conversion: through the span end, or the last quote if later.

    Days after a currency's calendar use its last day (no later quote exists).
    The calendar has one row per currency and day, a bounded dimension.
    """
    quotes = daily_quotes(fx_rates)
    end = F.greatest(date_lit(SPAN_LAST_DAY), F.max("rate_date").over(Window.partitionBy("currency")))
    cal = carry_forward_daily(quotes.withColumn("_end", end), ["currency"], "rate_date", F.col("_end"))
    return cal.select("currency", "day", "usd_per_unit", F.col("_end").alias("cal_end"))


def with_usd(rows: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Add ``day`` (UTC date of updated_ts) and ``usd`` (null when no rate applies).

    USD rows keep their amount; other currencies use the latest daily quote on or
    before ``day``; rows with a null currency or no earlier quote get a null.
    """
    cal = rate_calendar(fx_rates)
    ends = cal.groupBy("currency").agg(F.max("cal_end").alias("cal_end"))
    rows = rows.withColumn("day", utc_date("updated_ts"))
    keyed = (rows.join(ends, "currency", "left")
             .withColumn("_lookup", F.least("day", "cal_end")))
    rates = cal.select("currency", F.col("day").alias("_lookup"), "usd_per_unit")
    joined = keyed.join(rates, ["currency", "_lookup"], "left")
    amount = F.col("amount").cast("double")
    usd = (F.when(F.col("currency") == "USD", amount)
           .when(F.col("usd_per_unit").isNotNull(), amount * F.col("usd_per_unit")))
    return joined.withColumn("usd", usd).drop("_lookup", "cal_end", "usd_per_unit")


USD_ROWS_SQL = """
WITH q AS (
  SELECT upper(trim(currency, ' \t\n\r')) AS currency, rate_date,
         coalesce(avg(usd_per_unit) FILTER (WHERE quote_source = 'restated'),
                  avg(usd_per_unit) FILTER (WHERE quote_source <> 'restated')) AS rate
  FROM fx_rates GROUP BY 1, 2),
p AS (SELECT DISTINCT payment_id, learner_id, course_id, amount,
             upper(trim(currency, ' \t\n\r')) AS currency, pay_status, method, created_ts, updated_ts,
             (updated_ts AT TIME ZONE 'UTC')::DATE AS day
      FROM payments WHERE pay_status IN ('succeeded', 'refunded'))
SELECT p.*, CASE WHEN p.currency = 'USD' THEN p.amount::DOUBLE
                 WHEN q.rate IS NOT NULL THEN p.amount::DOUBLE * q.rate END AS usd
FROM p ASOF LEFT JOIN q ON p.currency = q.currency AND p.day >= q.rate_date
"""

# ---------------------------------------------------------------- revenue

DAILY_REVENUE_USD_SQL = f"""
WITH u AS ({USD_ROWS_SQL})
SELECT day, course_id,
       coalesce(sum(usd) FILTER (WHERE pay_status = 'succeeded'), 0) AS gross_usd,
       coalesce(sum(usd) FILTER (WHERE pay_status = 'refunded'), 0) AS refunds_usd,
       coalesce(sum(usd), 0) AS net_usd,
       count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE usd IS NULL)::BIGINT AS unconverted
FROM u GROUP BY day, course_id
"""


def daily_revenue(payments: DataFrame, fx_rates: DataFrame) -> DataFrame:
    u = with_usd(settled_usd_rows(payments), fx_rates)
    gross = F.coalesce(F.sum(F.when(F.col("pay_status") == "succeeded", F.col("usd"))), F.lit(0.0))
    refunds = F.coalesce(F.sum(F.when(F.col("pay_status") == "refunded", F.col("usd"))), F.lit(0.0))
    return (u.groupBy("day", "course_id")
            .agg(gross.alias("gross_usd"), refunds.alias("refunds_usd"),
                 F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("usd").isNull()).alias("unconverted"))
            .select("day", "course_id", "gross_usd", "refunds_usd",
                    (F.col("gross_usd") + F.col("refunds_usd")).alias("net_usd"), "n_rows", "unconverted"))


def daily_revenue_usd(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_revenue(read_table(spark, base_dir, "payments"), read_table(spark, base_dir, "fx_rates"))


CUMULATIVE_COURSE_REVENUE_SQL = f"""
WITH u AS ({USD_ROWS_SQL}),
d AS (SELECT course_id, day, sum(usd) AS net_usd FROM u WHERE usd IS NOT NULL GROUP BY 1, 2)
SELECT course_id, day, net_usd,
       sum(net_usd) OVER (PARTITION BY course_id ORDER BY day) AS cumulative_usd
FROM d
"""


def cumulative_revenue(payments: DataFrame, fx_rates: DataFrame) -> DataFrame:
    u = with_usd(settled_usd_rows(payments), fx_rates).filter(F.col("usd").isNotNull())
    daily = u.groupBy("course_id", "day").agg(F.sum("usd").alias("net_usd"))
    # one row per course and day: the running window sorts at most the calendar
    w = Window.partitionBy("course_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("course_id", "day", "net_usd", F.sum("net_usd").over(w).alias("cumulative_usd"))


def cumulative_course_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return cumulative_revenue(read_table(spark, base_dir, "payments"), read_table(spark, base_dir, "fx_rates"))


REVENUE_BY_COUNTRY_MONTH_SQL = f"""
WITH u AS ({USD_ROWS_SQL})
SELECT date_trunc('month', u.day)::DATE AS month,
       coalesce(upper(trim(l.country, ' \t\n\r')), 'unknown') AS country,
       sum(u.usd) AS net_usd,
       count(DISTINCT u.learner_id) FILTER (WHERE u.pay_status = 'succeeded')::BIGINT AS n_payers
FROM u LEFT JOIN learners l ON u.learner_id = l.learner_id
WHERE u.usd IS NOT NULL
GROUP BY 1, 2
"""


def revenue_by_country(payments: DataFrame, fx_rates: DataFrame, learners: DataFrame) -> DataFrame:
    u = with_usd(settled_usd_rows(payments), fx_rates).filter(F.col("usd").isNotNull())
    countries = learners.select("learner_id", norm_upper("country").alias("country"))
    return (u.join(countries, "learner_id", "left")
            .groupBy(month_start("updated_ts").alias("month"),
                     F.coalesce("country", F.lit("unknown")).alias("country"))
            .agg(F.sum("usd").alias("net_usd"),
                 F.count_distinct(F.when(F.col("pay_status") == "succeeded", F.col("learner_id")))
                 .alias("n_payers")))


def revenue_by_country_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue_by_country(*[read_table(spark, base_dir, t) for t in ("payments", "fx_rates", "learners")])


# ---------------------------------------------------------------- payment state and refunds

FINAL_PAYMENT_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM payments)
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY updated_ts DESC,
  CASE pay_status WHEN 'failed' THEN 0 WHEN 'pending' THEN 1 WHEN 'succeeded' THEN 2
                  WHEN 'refunded' THEN 3 END DESC) = 1
"""

REFUND_RATE_BY_COURSE_SQL = f"""
WITH f AS ({FINAL_PAYMENT_SQL})
SELECT f.course_id, c.title, count(*)::BIGINT AS n_settled,
       count(*) FILTER (WHERE f.pay_status = 'refunded')::BIGINT AS n_refunded,
       (count(*) FILTER (WHERE f.pay_status = 'refunded')) / count(*) AS refund_rate
FROM f LEFT JOIN courses c ON f.course_id = c.course_id
WHERE f.pay_status IN ('succeeded', 'refunded')
GROUP BY f.course_id, c.title
"""


def refund_rates(payments: DataFrame, courses: DataFrame) -> DataFrame:
    final = final_payment_rows(payments, "course_id", "pay_status")
    settled = final.filter(F.col("pay_status").isin("succeeded", "refunded"))
    per_course = settled.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("n_settled"),
        F.count_if(F.col("pay_status") == "refunded").alias("n_refunded"))
    return (per_course.join(courses.select("course_id", "title"), "course_id", "left")
            .select("course_id", "title", "n_settled", "n_refunded",
                    (F.col("n_refunded") / F.col("n_settled")).alias("refund_rate")))


def refund_rate_by_course(spark: SparkSession, base_dir: str) -> DataFrame:
    return refund_rates(read_table(spark, base_dir, "payments"), read_table(spark, base_dir, "courses"))


REFUND_RECONCILIATION_SQL = f"""
WITH e AS (SELECT learner_id, course_id,
                  bool_or(lower(trim(status, ' \t\n\r')) = 'refunded') AS enrolled_refunded
           FROM enrollments GROUP BY 1, 2),
p AS (SELECT learner_id, course_id, bool_or(pay_status = 'refunded') AS paid_refunded
      FROM ({FINAL_PAYMENT_SQL}) GROUP BY 1, 2),
j AS (SELECT coalesce(e.learner_id, p.learner_id) AS learner_id,
             coalesce(e.course_id, p.course_id) AS course_id,
             coalesce(e.enrolled_refunded, false) AS enrolled_refunded,
             coalesce(p.paid_refunded, false) AS paid_refunded
      FROM e FULL OUTER JOIN p ON e.learner_id = p.learner_id AND e.course_id = p.course_id)
SELECT * FROM j WHERE enrolled_refunded <> paid_refunded
"""


def reconcile_refunds(enrollments: DataFrame, payments: DataFrame) -> DataFrame:
    e = (enrollments.groupBy("learner_id", "course_id")
         .agg(F.bool_or(norm_code("status") == "refunded").alias("enrolled_refunded")))
    p = (final_payment_rows(payments, "learner_id", "course_id", "pay_status")
         .groupBy("learner_id", "course_id")
         .agg(F.bool_or(F.col("pay_status") == "refunded").alias("paid_refunded")))
    j = e.join(p, ["learner_id", "course_id"], "full_outer")
    er = F.coalesce("enrolled_refunded", F.lit(False))
    pr = F.coalesce("paid_refunded", F.lit(False))
    return j.select("learner_id", "course_id", er.alias("enrolled_refunded"),
                    pr.alias("paid_refunded")).filter(F.col("enrolled_refunded") != F.col("paid_refunded"))


def refund_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    return reconcile_refunds(read_table(spark, base_dir, "enrollments"), read_table(spark, base_dir, "payments"))


CURRENT_PAYMENT_STATE_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM payments),
n AS (SELECT payment_id, count(*) AS n_events FROM d GROUP BY 1),
f AS ({FINAL_PAYMENT_SQL})
SELECT f.payment_id, f.learner_id, f.course_id, f.amount, upper(trim(f.currency, ' \t\n\r')) AS currency,
       f.pay_status, f.method, f.created_ts, f.updated_ts, n.n_events::BIGINT AS n_events
FROM f JOIN n USING (payment_id)
"""

PAYMENT_STATE_COLUMNS = ["payment_id", "learner_id", "course_id", "amount", "currency", "pay_status",
                         "method", "created_ts", "updated_ts", "n_events"]

# Stored current-state table: the contract columns plus the statuses seen so far,
# which makes a merge idempotent when events are replayed.
PAYMENT_STATE_SCHEMA = T.StructType([
    T.StructField("payment_id", T.LongType()), T.StructField("learner_id", T.LongType()),
    T.StructField("course_id", T.LongType()), T.StructField("amount", T.DecimalType(14, 2)),
    T.StructField("currency", T.StringType()), T.StructField("pay_status", T.StringType()),
    T.StructField("method", T.StringType()), T.StructField("created_ts", T.TimestampType()),
    T.StructField("updated_ts", T.TimestampType()),
    T.StructField("seen_statuses", T.ArrayType(T.StringType()))])


def merge_payment_events(current: DataFrame, events: DataFrame) -> DataFrame:
    """New current-state rows from the stored state and a batch of payment events.

    The state row of a payment competes with the batch's rows under the same order
    (latest ``updated_ts``, ties to the later status), so merging a batch twice or
    in any order gives the same state.
    """
    batch = (distinct_payment_rows(events)
             .withColumn("currency", norm_upper("currency"))
             .withColumn("seen_statuses", F.array("pay_status")))
    both = current.select(*PAYMENT_STATE_SCHEMA.fieldNames()).unionByName(
        batch.select(*PAYMENT_STATE_SCHEMA.fieldNames()))
    cols = [c for c in PAYMENT_STATE_SCHEMA.fieldNames() if c not in ("payment_id", "seen_statuses")]
    latest = F.max(F.struct(F.col("updated_ts").alias("_ts"), status_rank().alias("_rank"),
                            *[F.col(c) for c in cols]))
    merged = (both.groupBy("payment_id")
              .agg(latest.alias("_l"), F.array_distinct(F.flatten(F.collect_list("seen_statuses")))
                   .alias("seen_statuses")))
    return merged.select("payment_id", *[F.col(f"_l.{c}").alias(c) for c in cols], "seen_statuses")


def payment_state_view(state: DataFrame) -> DataFrame:
    return state.select(*PAYMENT_STATE_COLUMNS[:-1], F.size("seen_statuses").cast("bigint").alias("n_events"))


def apply_payment_events(spark: SparkSession, table_path: str, events: DataFrame) -> None:
    """Merge a batch of payment events into the current-state table at ``table_path``."""
    current = read_version(spark, table_path, PAYMENT_STATE_SCHEMA)
    replace_table(merge_payment_events(current, events), table_path)


def current_payment_state(spark: SparkSession, base_dir: str) -> DataFrame:
    table = new_run_dir(spark, "current_payments") + "/state"
    apply_payment_events(spark, table, read_table(spark, base_dir, "payments"))
    return payment_state_view(read_version(spark, table, PAYMENT_STATE_SCHEMA))


# ---------------------------------------------------------------- signup conversion

SIGNUP_PAYMENT_CONVERSION_SQL = """
WITH c AS (SELECT DISTINCT l.learner_id FROM learners l JOIN payments p ON p.learner_id = l.learner_id
           WHERE p.pay_status = 'succeeded' AND p.created_ts >= l.signup_ts
             AND p.created_ts <= l.signup_ts + INTERVAL 30 DAY)
SELECT date_trunc('month', l.signup_ts AT TIME ZONE 'UTC')::DATE AS month,
       coalesce(l.referrer, 'unknown') AS referrer, count(*)::BIGINT AS n_learners,
       count(c.learner_id)::BIGINT AS n_converted, count(c.learner_id) / count(*) AS rate
FROM learners l LEFT JOIN c ON l.learner_id = c.learner_id
GROUP BY 1, 2
"""


def signup_conversion(learners: DataFrame, payments: DataFrame, days: int = 30) -> DataFrame:
    ok = payments.filter(F.col("pay_status") == "succeeded").select(
        F.col("learner_id").alias("_pl"), "created_ts")
    l = learners.select("learner_id", "signup_ts", "referrer")
    cond = ((l["learner_id"] == ok["_pl"]) & (ok["created_ts"] >= l["signup_ts"])
            & (ok["created_ts"] <= l["signup_ts"] + F.make_interval(days=F.lit(days))))
    converted = l.join(ok, cond, "left_semi").select("learner_id", F.lit(1).alias("_c"))
    return (l.join(converted, "learner_id", "left")
            .groupBy(month_start("signup_ts").alias("month"),
                     F.coalesce("referrer", F.lit("unknown")).alias("referrer"))
            .agg(F.count(F.lit(1)).alias("n_learners"), F.count("_c").alias("n_converted"))
            .withColumn("rate", F.col("n_converted") / F.col("n_learners")))


def signup_payment_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    return signup_conversion(read_table(spark, base_dir, "learners"), read_table(spark, base_dir, "payments"))
