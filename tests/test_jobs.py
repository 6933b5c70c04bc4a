"""The batch jobs write exactly what the individual queries return."""

from pyspark.sql import functions as F

from playpulse.plans import event_queries as ev
from playpulse.plans import jobs
from playpulse.plans import mart_queries as mq
from playpulse.plans import report_queries as rq
from reference import data_dir


def same_rows(a, b):
    cols = [c for c in a.columns if dict(a.dtypes)[c].startswith("array") is False]
    a, b = a.select(*cols), b.select(*cols)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_build_marts_writes_the_marts(spark, scratch):
    base = data_dir("sf0.001")
    summary = {r["table"]: r for r in jobs.build_marts(spark, base, f"{scratch}/marts").collect()}
    assert set(summary) == {"sessions", "users", "users_meta", "questions", "ads", "daily", "technical", "most_active"}
    expected = {
        "sessions": mq.sessions_mart(spark, base),
        "users": mq.users_mart(spark, base),
        "users_meta": mq.users_meta(spark, base),
        "questions": mq.questions_mart(spark, base),
        "ads": ev.ads_mart(spark, base),
        "daily": mq.daily_mart(spark, base),
        "most_active": rq.most_active_users(spark, base),
    }
    for name, df in expected.items():
        written = spark.read.parquet(summary[name]["path"])
        assert written.columns == df.columns, name
        assert summary[name]["rows"] == df.count(), name
        assert same_rows(written, df), name


def test_report_datasets_write_the_reports(spark, scratch):
    base = data_dir("sf0.001")
    summary = {r["table"]: r for r in jobs.report_datasets(spark, base, f"{scratch}/reports").collect()}
    for name, fn in (
        ("kpi_summary", rq.kpi_summary),
        ("retention", rq.retention),
        ("item_matrix", rq.item_matrix),
        ("daily_series", rq.daily_series),
        ("churn_last_events", rq.churn_last_events),
    ):
        assert same_rows(spark.read.parquet(summary[name]["path"]), fn(spark, base)), name


def test_bi_projection_renames_and_labels(spark):
    base = data_dir("sf0.001")
    bi = jobs.bi_projection(spark, base)
    for name in ("event_name", "ga_session_id", "inferred_session_id", "app_info_version", "question_index", "spent_to"):
        assert name in bi.columns
    for raw in ("event_timestamp", "user_id", "batch_page_id", "privacy_info_ads_storage", "event_label", "event_server_timestamp_offset"):
        assert raw not in bi.columns
    names = {r[0] for r in bi.select("event_name").distinct().collect()}
    assert "Session Started" in names and "session_start" not in names
    assert bi.where(F.col("ga_session_id").isNotNull() & (F.col("inferred_session_id") != F.col("ga_session_id"))).count() == 0
