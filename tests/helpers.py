"""Helpers for building small test inputs and comparing results."""

import json
import math
import uuid
from datetime import datetime, timedelta, timezone

from grouplect.sources.capture import LINES_SCHEMA, MEMBERSHIP_SCHEMA, TARGETS_SCHEMA

START_TIME = datetime(2025, 3, 3, tzinfo=timezone.utc)


def at(seconds):
    """Return the timestamp ``seconds`` after ``START_TIME`` (midnight UTC on a Monday)."""
    return START_TIME + timedelta(seconds=seconds)


def make_post_line(
    user_id, text="", post_id=None, second=None, source=None, **overrides
):
    """Build a post's JSON line. For a repost, ``source`` is the original (post ID, author ID)."""
    record = {"text": text, "user": {"id_str": user_id}}
    if post_id is not None:
        record["id_str"] = post_id
    if second is not None:
        record["created_at"] = at(second).strftime("%a %b %d %H:%M:%S %z %Y")
    if source is not None:
        author = {"id_str": source[1]}
        record["retweeted_status"] = {"id_str": source[0], "text": text, "user": author}
    return json.dumps(record | overrides)


def make_df(spark, data, schema):
    """Create a DataFrame from literal rows without using a Python worker."""
    names = [column.split()[0] for column in schema.split(", ")]
    records_json = json.dumps(
        [dict(zip(names, row)) for row in data], default=datetime.isoformat
    )
    return spark.sql(
        "SELECT inline(from_json(?, ?))", [records_json, f"ARRAY<STRUCT<{schema}>>"]
    )


def make_lines_df(spark, texts, file_path="f"):
    return make_df(
        spark, [(i, file_path, text) for i, text in enumerate(texts)], LINES_SCHEMA
    )


def make_posts_df(spark, authors_and_texts):
    data = [(i, *post) for i, post in enumerate(authors_and_texts)]
    return make_df(spark, data, "line_id BIGINT, user_id STRING, text STRING")


def make_membership_df(spark, group_by_user):
    return make_df(spark, group_by_user.items(), MEMBERSHIP_SCHEMA)


def make_targets_df(spark, target_keywords):
    return make_df(spark, target_keywords, TARGETS_SCHEMA)


def rows(df, *columns):
    """Collect the rows as sorted tuples, with timestamps normalized to UTC."""
    return arrow_rows((df.select(*columns) if columns else df).toArrow())


def arrow_rows(arrow_table):
    columns = [
        [_normalize_value(value) for value in column.to_pylist()]
        for column in arrow_table.columns
    ]
    return sorted(zip(*columns), key=_sort_key)


def measure_shuffle_write_rows(spark, action):
    """Run ``action`` and return its result and the total number of shuffle records written."""
    result, status_store, stage_ids = _run_with_stage_metrics(spark, action)
    return result, sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


def measure_max_shuffle_read(spark, action):
    """Run ``action`` and return its result and the largest per-task shuffle read in bytes."""
    result, status_store, stage_ids = _run_with_stage_metrics(spark, action)
    task_lists = [status_store.taskList(stage_id, 0, 10_000) for stage_id in stage_ids]
    tasks = [
        task_list.apply(i) for task_list in task_lists for i in range(task_list.size())
    ]
    read_metrics = [task.taskMetrics().get().shuffleReadMetrics() for task in tasks]
    return result, max(
        metrics.localBytesRead() + metrics.remoteBytesRead() for metrics in read_metrics
    )


def _run_with_stage_metrics(spark, action):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return result, status_store, stage_ids


def assert_same_rows(actual, expected):
    """Assert that the rows are equal, ignoring row order and floating-point rounding."""
    if actual == expected:
        return
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), (actual_row, expected_row)


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.replace(tzinfo=value.tzinfo or timezone.utc).astimezone(
            timezone.utc
        )
    return value


def _sort_key(row):
    return [(value is not None, value) for value in row]


def _is_close(a, b):
    if isinstance(a, float) and b is not None:
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b
