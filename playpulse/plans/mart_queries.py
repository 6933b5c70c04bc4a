"""Session, user, question and daily queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playpulse.operators import daily, questions, sessions, users
from playpulse.plans.context import Inputs

SK = ("user_pseudo_id", "ga_session_id")


def session_duration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every session's duration in seconds, minutes and hours, and its first and last event time."""
    i = Inputs(spark, base_dir)
    return sessions.session_duration(i.events_with("ga_session_id"), i.config)


def _long(i: Inputs, *columns: str) -> DataFrame:
    return sessions.long_session_view(i.events, i.vocab, columns, i.config)


def session_base(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions over 15 seconds: rounded duration, ten-minute flag and start time."""
    return _long(Inputs(spark, base_dir), "session_duration_seconds", "passed_10_min", "session_start_time")


def session_questions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per long session: characters played, their order, mean tier and new characters bought."""
    return _long(
        Inputs(spark, base_dir), "customer_character_count", "character_list", "average_tier", "bought_new_customer"
    )


def session_wrong_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per long session: mean wrong answers per completed question."""
    return _long(Inputs(spark, base_dir), "average_wrong_answers")


def session_wheel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per long session: daily-wheel impressions, skips and spins."""
    return _long(Inputs(spark, base_dir), "Wheel_Impression", "Wheel_Skips", "Wheel_Spins")


def session_ads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per long session: rewarded ads watched."""
    return _long(Inputs(spark, base_dir), "Ads_Watched_Count")


def gold_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per long session: starting, earned and spent gold, the balance change and the doll-debt flag."""
    return _long(
        Inputs(spark, base_dir), "gold_starting", "gold_gained", "gold_spent", "gold_delta", "is_depted_for_doll"
    )


def energy_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per long session: energy earned and spent and the balance change."""
    return _long(Inputs(spark, base_dir), "energy_gained", "energy_spent", "energy_delta")


def session_consumables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per long session: potions, incenses and amulets bought."""
    return _long(Inputs(spark, base_dir), "Potions_Bought", "Incenses_Bought", "Amulets_Bought")


def session_energy_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per long session: AliCin, cauldron and coffee uses bought outside the board."""
    return _long(Inputs(spark, base_dir), "AliCin_Used", "Cauldron_Used", "Coffee_Used")


def session_last_event(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per long session: the last meaningful event and its time."""
    return _long(Inputs(spark, base_dir), "last_event_name", "last_event_time")


def session_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each session over 15 seconds: how long it lasted and what the player did last."""
    return _long(
        Inputs(spark, base_dir), "session_duration_seconds", "session_start_time", "last_event_name", "last_event_time"
    )


def sessions_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 27-column session table of all long sessions."""
    i = Inputs(spark, base_dir)
    return sessions.sessions_mart(i.events, i.vocab, i.config)


def user_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: first date, sessions, characters, first-seen country, install source, device, language and versions."""
    i = Inputs(spark, base_dir)
    return users.user_profile(i.events, i.vocab)


def user_playtime(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: total minutes over all sessions and the ten-minute flag."""
    i = Inputs(spark, base_dir)
    return users.user_playtime(i.events_with("ga_session_id"), i.config)


def user_event_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: ads, answers, game ends, uninstalls, tutorial and second-session flags and wheel activity."""
    i = Inputs(spark, base_dir)
    return users.user_event_counts(i.events, i.vocab, i.config)


def user_last_event(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: date and label of the last meaningful event."""
    i = Inputs(spark, base_dir)
    return users.user_last_event(i.events, i.config)


def user_conversion_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: whether each onboarding flag was ever reported true."""
    i = Inputs(spark, base_dir)
    return users.user_conversion_flags(i.events, i.config)


def user_video_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: tutorial video views, tutorial completion and whether the welcome video played."""
    i = Inputs(spark, base_dir)
    return users.user_video_flags(i.events, i.config)


def user_milestones(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: independent 0/1 milestones (answers, characters, sessions, days, ten minutes)."""
    i = Inputs(spark, base_dir)
    return users.user_milestones(i.events, i.vocab, i.config)


def users_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 23-column user table."""
    i = Inputs(spark, base_dir)
    return users.users_mart(users.user_measures(i.events, i.vocab, i.config))


def users_meta(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 21-column user meta table: conversion flags, milestones, video flags and start version."""
    i = Inputs(spark, base_dir)
    return users.users_meta(users.user_measures(i.events, i.vocab, i.config))


def user_lifecycle(spark: SparkSession, base_dir: str, as_of: str = "2026-04-13") -> DataFrame:
    """Per user as of a date: first and last seen, activity, churn, retention and activity flags and status."""
    i = Inputs(spark, base_dir)
    return users.user_lifecycle(i.events_with("ga_session_id"), as_of, i.config)


def question_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per player, session and question: starts, completions, wrong answers, ads, scroll opens and items used."""
    i = Inputs(spark, base_dir)
    return questions.question_counts(i.events, i.vocab, i.config)


def question_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per player, session and question: wrong answers, ads, items and scroll opens per start."""
    i = Inputs(spark, base_dir)
    return questions.question_ratios(i.events, i.vocab, i.config)


def questions_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """The question table: counts and per-start ratios with the readable question address."""
    i = Inputs(spark, base_dir)
    return questions.questions_mart(i.events, i.vocab, i.config)


def daily_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC date: users, new users, platform users, uninstalls, sessions, rewarded ads and questions."""
    i = Inputs(spark, base_dir)
    return daily.daily_activity(i.events, i.config)


def daily_ad_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC date: events by ad network, unit and instance value (long form)."""
    return daily.daily_ad_breakdown(Inputs(spark, base_dir).events)


def daily_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily table: daily activity plus one zero-filled column per ad network, unit and instance value."""
    i = Inputs(spark, base_dir)
    return daily.daily_mart(i.events, i.config)


def cumulative_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC date: users, their running sum, users first seen that day and distinct users so far."""
    return daily.cumulative_users(Inputs(spark, base_dir).events)


def approx_daily_unique_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct users and sessions per UTC date (HyperLogLog++, 1% relative error)."""
    return daily.approx_daily_unique_users(Inputs(spark, base_dir).events)
