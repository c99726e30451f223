"""Raw tables of the course platform, read from Parquet with declared schemas.

Declaring the schema keeps a job's input stable when a file arrives with extra
columns or in a different column order, and lets a streaming read start without
inference.  Reading goes through ``spark.read`` so column pruning and filter
pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_S = T.StringType()
_B = T.BooleanType()
_TS = T.TimestampType()
_DT = T.DateType()


def _schema(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "courses": _schema(
        ("course_id", _L), ("title", _S), ("subject", _S), ("course_level", _S),
        ("list_price_usd", _D), ("weekly_hours", _D), ("launch_date", _DT),
        ("retired_date", _DT), ("tags", T.ArrayType(_S, True))),
    "fx_rates": _schema(
        ("rate_date", _DT), ("currency", _S), ("usd_per_unit", _D), ("quote_source", _S)),
    "learners": _schema(
        ("learner_id", _L), ("signup_ts", _TS), ("display_name", _S), ("email", _S),
        ("country", _S), ("birth_year", _I), ("education", _S), ("referrer", _S)),
    "enrollments": _schema(
        ("enroll_id", _L), ("learner_id", _L), ("course_id", _L), ("enrolled_ts", _TS),
        ("completed_ts", _TS), ("final_grade", _D), ("status", _S), ("source", _S),
        ("completed", _B)),
    "activity": _schema(
        ("event_id", _L), ("learner_id", _L), ("course_id", _L), ("event_ts", _TS),
        ("ingest_ts", _TS), ("action_type", _S), ("duration_s", _D), ("device", _S),
        ("client", _schema(("os", _S), ("app_version", _S))), ("payload", _S)),
    "quiz_attempts": _schema(
        ("attempt_id", _L), ("learner_id", _L), ("course_id", _L), ("quiz_no", _I),
        ("attempt_no", _I), ("submitted_ts", _TS), ("score", _D), ("max_score", _D),
        ("time_spent_s", _I)),
    "ratings": _schema(
        ("rating_id", _L), ("learner_id", _L), ("course_id", _L), ("stars", _I),
        ("review", _S), ("rated_ts", _TS)),
    "forum_posts": _schema(
        ("post_id", _L), ("thread_id", _L), ("parent_id", _L), ("learner_id", _L),
        ("course_id", _L), ("posted_ts", _TS), ("title", _S), ("body", _S), ("lang", _S),
        ("upvotes", _I)),
    "payments": _schema(
        ("payment_id", _L), ("learner_id", _L), ("course_id", _L),
        ("amount", T.DecimalType(14, 2)), ("currency", _S), ("pay_status", _S),
        ("method", _S), ("created_ts", _TS), ("updated_ts", _TS)),
    "experiment_assignments": _schema(
        ("learner_id", _L), ("experiment", _S), ("variant", _S), ("assigned_ts", _TS),
        ("surface", _S)),
    "profile_changes": _schema(
        ("learner_id", _L), ("seq", _L), ("op", _S), ("changed_ts", _TS), ("country", _S),
        ("email", _S), ("marketing_opt_in", _B)),
    "customer": _schema(
        ("c_custkey", _L), ("c_name", _S), ("c_nationkey", _I), ("c_acctbal", _D),
        ("c_mktsegment", _S)),
    "orders": _schema(
        ("o_orderkey", _L), ("o_custkey", _L), ("o_orderstatus", _S), ("o_totalprice", _D),
        ("o_orderdate", T.TimestampNTZType()), ("o_orderpriority", _S)),
}

# The platform's own raw tables, in the order reports list them.
PLATFORM_TABLES = [
    "courses", "fx_rates", "learners", "enrollments", "activity", "quiz_attempts",
    "ratings", "forum_posts", "payments", "experiment_assignments", "profile_changes",
]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table; known tables get their declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, n) for n in names]
