"""KPI and report-dataset queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playpulse.operators import daily, enrich, kpis, questions, reports, sessions, users
from playpulse.plans.context import Inputs
from playpulse.sources.tables import daily_events


def retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of all users active exactly 1, 7 and 30 days after their first day."""
    return kpis.retention(daily_events(Inputs(spark, base_dir).raw))


def kpi_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last date, days covered, total users and users per active day."""
    return kpis.kpi_volume(Inputs(spark, base_dir).events_with("tutorial_video"))


def kpi_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long sessions, per day, per user, and their mean duration in minutes."""
    i = Inputs(spark, base_dir)
    return kpis.kpi_sessions(i.events_with("ga_session_id", "tutorial_video"), i.config)


def kpi_ads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rewarded ads watched, per user, per user per day and per long session."""
    i = Inputs(spark, base_dir)
    return kpis.kpi_ads(i.events_with("ga_session_id", "tutorial_video"), i.config)


def kpi_stability(spark: SparkSession, base_dir: str) -> DataFrame:
    """App exceptions, and exceptions and ad load failures per long session."""
    i = Inputs(spark, base_dir)
    return kpis.kpi_stability(i.events_with("ga_session_id", "tutorial_video"), i.config)


def kpi_tutorial(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percentage of users who completed the tutorial."""
    i = Inputs(spark, base_dir)
    return kpis.kpi_tutorial(i.events_with("tutorial_video"), i.config)


def kpi_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """All twenty headline KPIs as one row."""
    i = Inputs(spark, base_dir)
    return kpis.kpi_summary(i.events_with("ga_session_id", "tutorial_video"), i.config)


def _ratios(i: Inputs) -> DataFrame:
    return questions.question_ratios(i.events, i.vocab, i.config)


def wrong_answer_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean per-session wrong answers per start by character, tier and question (long form)."""
    return reports.ratio_matrix(_ratios(Inputs(spark, base_dir)), "wrong_answer_ratio")


def wrong_answer_heatmap(spark: SparkSession, base_dir: str) -> DataFrame:
    """The wrong-answer matrix in display form: characters as rows (case-insensitive order),
    one zero-filled column ``T<tier>-Q<index>`` per question present."""
    long = reports.ratio_matrix(_ratios(Inputs(spark, base_dir)), "wrong_answer_ratio")
    return reports.wide_matrix(long, "wrong_answer_ratio", reports.heatmap_columns(long))


def ads_heatmap(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rewarded-ads matrix in display form: characters as rows (case-insensitive order),
    one zero-filled column ``T<tier>-Q<index>`` per question present."""
    long = reports.ratio_matrix(_ratios(Inputs(spark, base_dir)), "ads_watch_ratio")
    return reports.wide_matrix(long, "ads_watch_ratio", reports.heatmap_columns(long))


def question_dropoff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Players who started, completed and never got past each question, by character."""
    i = Inputs(spark, base_dir)
    return questions.question_dropoff(i.events, i.vocab, i.config)


def ads_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean per-session rewarded ads per start by character, tier and question (long form)."""
    return reports.ratio_matrix(_ratios(Inputs(spark, base_dir)), "ads_watch_ratio")


def item_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean per-session use of each item by character, tier and question (long form)."""
    return reports.item_matrix(_ratios(Inputs(spark, base_dir)))


def daily_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users, sessions, rewarded ads and new users per date, in long form."""
    i = Inputs(spark, base_dir)
    return reports.daily_series(daily.daily_activity(i.events, i.config))


def session_duration_histogram(spark: SparkSession, base_dir: str, bin_minutes: float = 1.0) -> DataFrame:
    """Long sessions counted in minute bins of the given width."""
    i = Inputs(spark, base_dir)
    return reports.session_duration_histogram(i.events, bin_minutes, i.config)


def churn_last_events(spark: SparkSession, base_dir: str, as_of: str = "2026-04-13", threshold: int = 7) -> DataFrame:
    """Users idle more than a threshold before a date, counted by their last meaningful event."""
    i = Inputs(spark, base_dir)
    return reports.churn_last_events(users.user_last_event(i.events, i.config), as_of, threshold)


def session_exit_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long sessions counted by their last meaningful event."""
    i = Inputs(spark, base_dir)
    measures = sessions.long_sessions(sessions.session_measures(i.events, i.vocab, i.config), i.config)
    return reports.session_exit_events(measures)


def most_active_users(spark: SparkSession, base_dir: str, top_n: int = 100) -> DataFrame:
    """Top users by total time in sessions longer than ten seconds, ranked."""
    i = Inputs(spark, base_dir)
    return reports.most_active_users(i.events, top_n, i.config)


def newest_users(spark: SparkSession, base_dir: str, top_n: int = 100) -> DataFrame:
    """The users whose first activity is most recent, ranked."""
    return reports.newest_users(Inputs(spark, base_dir).events, top_n)


def latest_technical_events(spark: SparkSession, base_dir: str, top_n: int = 100) -> DataFrame:
    """The most recent app exceptions and ad load failures, ranked."""
    i = Inputs(spark, base_dir)
    tech = enrich.technical_events(i.events, i.vocab, keep_order=True, config=i.config)
    return reports.latest_technical_events(tech, top_n)
