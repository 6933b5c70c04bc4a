"""Shared inputs of the ready-made queries."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from playpulse.config import DEFAULT, GameConfig
from playpulse.functions.params import ParamRegistry
from playpulse.functions.vocab import Vocabulary
from playpulse.operators.base import event_frame
from playpulse.operators.flatten import filter_since
from playpulse.sources.shards import landable_rows, read_landed
from playpulse.sources.tables import Tables


class Inputs:
    """Tables of one export folder, the parameter registry, the vocabulary and the config.

    Events come from the export, or from the table ``landed`` that landing its shards wrote.
    With ``since``, events before that date and shards dated before it are left out; in a
    landed table those shards aren't read.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        config: GameConfig = DEFAULT,
        landed: str | None = None,
        since: dt.date | str | None = None,
    ):
        self.landed = landed
        self.since = dt.date.fromisoformat(since) if isinstance(since, str) else since
        self.spark = spark
        self.base_dir = base_dir
        self.config = config
        self.tables = Tables(spark, base_dir)

    @cached_property
    def raw(self) -> DataFrame:
        rows = read_landed(self.spark, self.landed) if self.landed else self.tables.raw_events()
        if self.since is None:
            return rows.drop("shard_date")
        return filter_since(landable_rows(rows, self.since), self.since).drop("shard_date")

    @cached_property
    def registry(self) -> ParamRegistry:
        return ParamRegistry.from_table(self.tables.param_registry)

    @cached_property
    def vocab(self) -> Vocabulary:
        return Vocabulary(self.tables.label_maps)

    @cached_property
    def events(self) -> DataFrame:
        """Daily-shard rows with typed parameters, UTC date and event label."""
        return event_frame(self.raw, self.registry, self.vocab)

    def events_with(self, *keys: str) -> DataFrame:
        """The same rows with these parameters only and without labels."""
        return event_frame(self.raw, self.registry, keys=keys)

    @cached_property
    def wide_events(self) -> DataFrame:
        """The same rows, for jobs that keep every parameter."""
        return event_frame(self.raw, self.registry, self.vocab, wide=True)
