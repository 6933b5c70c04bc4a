"""Kept activity masks, retention from them, and the live daily table's reading of its own dates.

Players and events are made up for the tests.
"""

import datetime as dt
import os

from pyspark.sql import functions as F

from builders import REGISTRY, event_row
from playpulse.functions.params import ParamRegistry
from playpulse.operators import activity
from playpulse.plans import jobs, report_queries
from playpulse.schema import RAW_EVENT
from playpulse.streaming.daily import DailyActivityUpdater, read_daily_table
from reference import data_dir


def events(spark, days):
    """One event for each ``(user, date)``, in the shard of its date."""
    rows = [
        event_row(n, user, 1, f"{day} 12:00:00", "screen_view", source_table="events_" + day.replace("-", ""))
        for n, (user, day) in enumerate(days)
    ]
    return spark.createDataFrame(rows, RAW_EVENT)


# u2's two days lie in different blocks of a mask, and so do the two of "old".
DAYS = [
    ("u1", "2025-11-20"), ("u1", "2025-11-21"), ("u1", "2025-11-27"), ("u1", "2025-11-27"),
    ("u2", "2026-01-10"), ("u2", "2026-02-09"), ("u3", "2025-11-23"), (None, "2025-11-24"), ("old", "1969-12-31"), ("old", "1970-01-01"),
]


def test_activity_of_each_user(spark):
    found = {r[0]: tuple(r[1:]) for r in activity.user_activity(activity.day_masks(events(spark, DAYS))).collect()}
    assert found == {
        "u1": (dt.date(2025, 11, 20), 3, True, True, False),
        "u2": (dt.date(2026, 1, 10), 2, False, False, True),
        "u3": (dt.date(2025, 11, 23), 1, False, False, False),
        "old": (dt.date(1969, 12, 31), 2, True, False, False),
    }


def test_masks_hold_every_day_of_a_block(spark):
    first = dt.date(1970, 1, 1) + dt.timedelta(63 * 324)
    days = [("u", str(first + dt.timedelta(n))) for n in range(63)]
    (mask,) = activity.day_masks(events(spark, days)).collect()
    assert (mask.block, mask.days) == (324, 2**63 - 1)
    (last,) = activity.user_activity(activity.day_masks(events(spark, days[-1:]))).collect()
    assert last.first_date == first + dt.timedelta(62)


def test_no_events_give_no_users(spark):
    assert [tuple(r) for r in activity.retention(activity.day_masks(events(spark, DAYS).limit(0))).collect()] == [
        (1, 0, 0, 0.0), (7, 0, 0, 0.0), (30, 0, 0, 0.0),
    ]


def test_kept_masks_equal_those_of_all_events(spark, scratch):
    every = events(spark, [d for d in DAYS if d[0] != "old"])
    late = F.col("source_table") > "events_20251121"
    activity.refresh_masks(every.where(~late), f"{scratch}/kept")
    # The second run is offered new shards only, so it can't read the old events again.
    kept = activity.refresh_masks(every.where(late), f"{scratch}/kept")
    assert sorted(kept.collect()) == sorted(activity.day_masks(every).collect())
    assert sorted(activity.refresh_masks(every, f"{scratch}/kept").collect()) == sorted(kept.collect())


def test_live_daily_table_reads_only_the_dates_of_a_batch(spark, scratch):
    registry = ParamRegistry({(scope, key): kind for scope, key, kind in REGISTRY})
    update = DailyActivityUpdater(registry, f"{scratch}/state", f"{scratch}/daily")
    update(events(spark, [("u1", "2025-11-20"), ("u1", "2025-11-21")]), 0)
    # A damaged file of another date would fail the next batch if that read it.
    (folder,) = os.scandir(f"{scratch}/state/event_date=2025-11-20")
    for file in os.scandir(folder.path):
        if file.name.endswith(".parquet"):
            with open(file.path, "wb") as f:
                f.write(b"no longer a table")
    for _ in range(2):  # the second call is a replay
        update(events(spark, [("u1", "2025-11-21"), ("u2", "2025-11-21")]), 1)
    assert {str(r.event_date): (r.unique_users, r.unique_sessions) for r in read_daily_table(spark, f"{scratch}/daily").collect()} == {
        "2025-11-20": (1, 1), "2025-11-21": (2, 2),
    }


def test_retention_job_equals_retention_of_all_events(spark, scratch):
    base = data_dir("odd")
    assert jobs.refresh_retention(spark, base, folder=f"{scratch}/days").collect() == report_queries.retention(spark, base).collect()
