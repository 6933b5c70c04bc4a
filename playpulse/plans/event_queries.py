"""Per-event queries: flattening, typing, time, progress, codes and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playpulse.operators import enrich, flatten
from playpulse.plans.context import Inputs
from playpulse.sources.tables import read_table


def extract_params(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each registered event parameter as a typed ``event_params__<key>`` column."""
    i = Inputs(spark, base_dir)
    return flatten.extract_params(i.raw, i.registry)


def flatten_structs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Device, geo, app, privacy and traffic-source fields as columns."""
    return flatten.flatten_structs(read_table(spark, base_dir, "raw_events"))  # with any further fields


def flatten_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """One wide row per event: scalars, struct fields and one column per parameter key seen."""
    i = Inputs(spark, base_dir)
    return flatten.flatten_events(i.raw, i.tables.param_registry)


def discover_params(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every parameter key of the three bags with entry, row and slot counts."""
    i = Inputs(spark, base_dir)
    return flatten.discover_params(i.raw, i.tables.param_registry)


def filter_since(spark: SparkSession, base_dir: str, start_date: str = "2026-03-16") -> DataFrame:
    """Daily-shard events at or after UTC midnight of the start date."""
    return flatten.display_columns(flatten.filter_since(Inputs(spark, base_dir).raw, start_date))


def recode_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Display labels for the event name and the coded parameters."""
    i = Inputs(spark, base_dir)
    return enrich.recode_values(i.raw, i.vocab)


def event_time_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """UTC timestamps, UTC date and time of day, and unit conversions (seconds, hours) of each event's epoch fields."""
    i = Inputs(spark, base_dir)
    return enrich.event_time_columns(i.raw, i.registry)


def local_time_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Turkish weekday and weekend label (UTC), and local time, hour and daypart from the device's zone offset."""
    i = Inputs(spark, base_dir)
    return enrich.local_time_features(i.raw, i.config)


def forward_fill_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Character, tier and question counter carried forward through each session in event order."""
    i = Inputs(spark, base_dir)
    return enrich.forward_fill_progress(i.raw, i.registry)


def question_position(spark: SparkSession, base_dir: str) -> DataFrame:
    """Question index, cumulative index and readable address from the forward-filled progress."""
    i = Inputs(spark, base_dir)
    return enrich.question_position(i.raw, i.registry, i.vocab, i.config)


def mini_game_code_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Maze gender, hand and level, buff type and flags, and earned-buff type decoded from mini-game codes."""
    return enrich.mini_game_code_fields(Inputs(spark, base_dir).raw)


def spend_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each currency spend classified as doll, permanent, consumable, board or key item (first matching rule)."""
    i = Inputs(spark, base_dir)
    return enrich.spend_category(i.raw, i.config)


def event_dwell(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seconds from each session event to the session's next event (0 for the last)."""
    i = Inputs(spark, base_dir)
    return enrich.event_dwell(i.raw, i.registry)


def inferred_sessions(spark: SparkSession, base_dir: str, gap_minutes: float = 30.0) -> DataFrame:
    """Each known user's events with a session: the exported id, else a new session after an inactivity gap."""
    i = Inputs(spark, base_dir)
    return enrich.inferred_sessions(i.raw, i.registry, gap_minutes)


def invalid_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation report: events whose own progress is complete but whose tier is outside 1-4."""
    i = Inputs(spark, base_dir)
    return enrich.invalid_progress(i.raw, i.registry)


def technical_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """App exceptions and ad load failures with device, build and ad fields and the event just before."""
    i = Inputs(spark, base_dir)
    return enrich.technical_events(i.events, i.vocab, config=i.config)


def ad_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ad loads, displays, rewards, closes, clicks and load failures with their attributes (missing ones labelled)."""
    i = Inputs(spark, base_dir)
    return enrich.ad_events(i.events, i.config)


def ads_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ad events with the question each happened at, its weekday and daypart."""
    i = Inputs(spark, base_dir)
    return enrich.ads_mart(i.events, i.vocab, i.config)


def complete_param_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    """The parameter registry with every unregistered key of the data added, typed by its values."""
    i = Inputs(spark, base_dir)
    return flatten.complete_param_registry(i.raw, i.tables.param_registry)


def enrich_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The wide enriched event table."""
    i = Inputs(spark, base_dir)
    return enrich.enrich_events(i.raw, i.registry, i.vocab, i.config)
