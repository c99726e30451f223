"""Stored tables keep their rows when a write stops, a batch repeats, or only some days are rebuilt."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from functools import partial

import pytest
from pyspark.sql import functions as F

from learnlytics.plans import courses, forum, learners, payments, profiles, reach
from learnlytics.plans.payments import PAYMENT_STATE_SCHEMA, apply_payment_events
from learnlytics.sources.sinks import read_version, replace_table
from learnlytics.sources.tables import read_table


def test_stopped_replacement_keeps_the_table(spark, tmp_path):
    path = f"{tmp_path}/t"
    replace_table(spark.range(100), path)
    stops = spark.range(10).select(F.when(F.col("id") == 7, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        replace_table(stops, path)
    assert read_version(spark, path, "id long").count() == 100
    replace_table(read_version(spark, path, "id long").filter("id < 5"), path)
    assert read_version(spark, path, "id long").count() == 5


def test_repeated_payment_batch_changes_nothing(spark, tiny, tmp_path):
    events = read_table(spark, tiny, "payments")
    apply_payment_events(spark, f"{tmp_path}/p", events)
    once = {str(r) for r in read_version(spark, f"{tmp_path}/p", PAYMENT_STATE_SCHEMA).collect()}
    apply_payment_events(spark, f"{tmp_path}/p", events.filter("payment_id % 2 = 0"))
    assert {str(r) for r in read_version(spark, f"{tmp_path}/p", PAYMENT_STATE_SCHEMA).collect()} == once


@pytest.mark.parametrize("job", [
    courses.course_catalogue_export,
    forum.redact_forum_pii, learners.clean_learners, learners.learner_snapshot, payments.current_payment_state, profiles.merge_profile_changes, reach.course_reach_from_daily_summaries])
def test_cluster_without_a_warehouse_keeps_tables_in_shared_storage(spark, tiny, monkeypatch, job):
    get, default = spark.conf.get, f"file:{os.getcwd()}/spark-warehouse"
    monkeypatch.setattr(spark.sparkContext, "master", "spark://cluster:7077")
    monkeypatch.setattr(spark.conf, "get", lambda key, *other: default if key == "spark.sql.warehouse.dir" else get(key, *other))
    shared = get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    shared = "/" + shared.removeprefix("file:").strip("/")
    files = job(spark, tiny).inputFiles()
    assert files and all(f.removeprefix("file://").startswith(f"{shared}/tables/") for f in files)
