"""Session grain: durations and every per-session measure, in one aggregate.

All measures are conditional aggregates of a single ``groupBy(user, session)`` over the
session's rows. The forward fill of game progress that the character measures need is
a window over the same key, so window and aggregate share one exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playpulse.config import DEFAULT, GameConfig
from playpulse.functions.order import ORDER_COLUMNS
from playpulse.functions.rounding import rnd
from playpulse.functions.codes import spend_fields
from playpulse.functions.vocab import Vocabulary
from playpulse.operators.base import duration_aggregates, session_rows
from playpulse.operators.ordered import ordered_scan

SK = ("user_pseudo_id", "ga_session_id")
PROGRESS = ("character_name", "current_tier", "current_qi")


def fill_progress(df: DataFrame, columns=()) -> DataFrame:
    """Add ``ff_<c>`` to session rows: each progress column carried forward within the session, in event order.

    The scan is bucketed by time (see :mod:`playpulse.operators.ordered`), so a session with
    a huge number of rows is still spread over many tasks. With ``columns``, only those and the keys,
    order and progress are kept, and written once for the scan. Without, all columns stay for
    Spark to prune, the scan too if nothing reads its result.
    """
    own = dict.fromkeys([*SK, *ORDER_COLUMNS, *PROGRESS, *columns]) if columns else ["*"]
    copies = df.select(*own, *[F.col(c).alias("ff_" + c) for c in PROGRESS])
    return ordered_scan(copies, SK, fill=["ff_" + c for c in PROGRESS], store=bool(columns))


def n(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def zsum(value: Column, cond: Column) -> Column:
    """Sum of ``value`` over rows meeting ``cond``; 0 for NULL values and empty sums."""
    return F.coalesce(F.sum(F.when(cond, value)), F.lit(0.0))


def consumable_item(config: GameConfig = DEFAULT) -> Column:
    """The consumable word of a spend row, if its first-match category is consumable."""
    fields = spend_fields(F.col("spent_to"), F.col("where_its_spent"), config)
    return fields["shop_consumable_item"]


def energy_item_label(vocab: Vocabulary) -> Column:
    return vocab.known_label(F.col("spent_to"), "spent_to")


def outside_board(config: GameConfig = DEFAULT) -> Column:
    return F.coalesce(~F.col("where_its_spent").isin(*config.board_places), F.lit(True))


def item_counts(vocab: Vocabulary, config: GameConfig = DEFAULT, names: dict | None = None) -> list[Column]:
    """Counts of consumables bought and energy items used, over spend rows."""
    spend = F.col("event_name") == F.lit("spend_virtual_currency")
    item = consumable_item(config)
    label = energy_item_label(vocab)
    names = names or {}
    out = []
    for key, words in config.consumable_counts:
        out.append(n(spend & item.isin(*words)).alias(names.get(key, key)))
    for key, lab in config.energy_item_labels:
        out.append(n(spend & (label == F.lit(lab)) & outside_board(config)).alias(names.get(key, key)))
    return out


SESSION_ITEM_NAMES = {
    "potion": "Potions_Bought",
    "incense": "Incenses_Bought",
    "amulet": "Amulets_Bought",
    "alicin": "AliCin_Used",
    "cauldron": "Cauldron_Used",
    "coffee": "Coffee_Used",
}


def session_measures(ev: DataFrame, vocab: Vocabulary, config: GameConfig = DEFAULT) -> DataFrame:
    """One row per session (both keys non-NULL) with every session measure, before any length filter.

    ``ev`` is :func:`playpulse.operators.base.event_frame` output.
    """
    s = fill_progress(session_rows(ev))
    name = F.col("event_name")
    qs = name == F.lit("question_started")
    qc = name == F.lit("question_completed")
    ff_label = vocab.label(F.col("ff_character_name"), "character_name")
    wheel = vocab.label(F.col("mini_game_ri"), "mini_game_ri")
    currency = vocab.label(F.col("currency_name"), "currency_name")
    earn = name == F.lit("earn_virtual_currency")
    spend = name == F.lit("spend_virtual_currency")
    not_noise = F.coalesce(~name.isin(*config.session_noise_events), F.lit(True))
    ordered_label = F.struct(*[F.col(c) for c in ORDER_COLUMNS], ff_label.alias("label"))
    agg = s.groupBy(*SK).agg(
        *duration_aggregates(config),
        F.count_if(qs).alias("n_question_started"),
        F.size(F.collect_set(F.when(qs, ff_label))).alias("n_characters"),
        F.array_sort(F.collect_list(F.when(qs & ff_label.isNotNull(), ordered_label))).alias("characters_in_order"),
        F.avg(F.when(qs, F.col("ff_current_tier"))).alias("avg_tier"),
        F.avg(F.when(qc, F.coalesce(F.col("answered_wrong"), F.lit(0)))).alias("avg_wrong"),
        n(wheel == F.lit(config.wheel_impression_value)).alias("Wheel_Impression"),
        n(wheel == F.lit(config.wheel_skip_value)).alias("Wheel_Skips"),
        F.count_if(name == F.lit("ad_rewarded")).alias("Ads_Watched_Count"),
        zsum(F.col("gold"), name == F.lit("start_currencies")).alias("gold_starting"),
        zsum(F.col("earned_amount"), earn & (currency == F.lit(config.gold_label))).alias("gold_gained"),
        zsum(F.col("spent_amount"), spend & (currency == F.lit(config.gold_label))).alias("gold_spent"),
        zsum(F.col("earned_amount"), earn & (currency == F.lit(config.energy_label))).alias("energy_gained"),
        zsum(F.col("spent_amount"), spend & (currency == F.lit(config.energy_label))).alias("energy_spent"),
        *item_counts(vocab, config, SESSION_ITEM_NAMES),
        F.max_by(
            F.struct(F.col("event_label").alias("name"), F.col("event_timestamp").alias("ts")),
            F.struct(not_noise.alias("k"), *[F.col(c) for c in ORDER_COLUMNS]),
        ).alias("last_event"),
    )
    has_qs = F.col("n_question_started") > 0
    return agg.select(
        *SK,
        "duration_us",
        "first_us",
        "last_us",
        F.when(has_qs, F.col("n_characters").cast("bigint")).alias("customer_character_count"),
        F.when(has_qs, F.transform("characters_in_order", lambda x: x["label"])).alias("character_list"),
        F.coalesce(F.col("avg_tier"), F.lit(0.0)).alias("average_tier"),
        F.when(has_qs, (F.col("n_characters") / 3).cast("bigint")).alias("bought_new_customer"),
        F.coalesce(F.col("avg_wrong"), F.lit(0.0)).alias("average_wrong_answers"),
        "Wheel_Impression",
        "Wheel_Skips",
        (F.col("Wheel_Impression") - F.col("Wheel_Skips")).alias("Wheel_Spins"),
        "Ads_Watched_Count",
        "gold_starting",
        "gold_gained",
        "gold_spent",
        (F.col("gold_gained") - F.col("gold_spent")).alias("gold_delta"),
        F.when(
            (F.col("gold_spent") > F.col("gold_starting") + F.col("gold_gained"))
            & (F.col("gold_spent") >= F.lit(config.doll_debt_min_spend)),
            F.lit(1),
        )
        .otherwise(F.lit(0))
        .alias("is_depted_for_doll"),
        "energy_gained",
        "energy_spent",
        (F.col("energy_gained") - F.col("energy_spent")).alias("energy_delta"),
        *SESSION_ITEM_NAMES.values(),
        F.col("last_event.name").alias("last_event_name"),
        F.timestamp_micros(F.col("last_event.ts")).alias("last_event_time"),
    )


def long_sessions(measures: DataFrame, config: GameConfig = DEFAULT) -> DataFrame:
    """Sessions whose duration exceeds the long-session threshold."""
    return measures.where(F.col("duration_us") > F.lit(int(config.long_session_seconds * 1_000_000)))


def with_session_times(measures: DataFrame) -> DataFrame:
    return measures.select(
        "*",
        rnd(F.col("duration_us") / F.lit(1e6), 2).alias("session_duration_seconds"),
        (F.col("duration_us") >= F.lit(600_000_000)).alias("passed_10_min"),
        F.timestamp_micros("first_us").alias("session_start_time"),
    )


def session_duration(ev: DataFrame, config: GameConfig = DEFAULT) -> DataFrame:
    """Every session's duration in seconds, minutes and hours, and its first and last event time."""
    agg = session_rows(ev).groupBy(*SK).agg(*duration_aggregates(config))
    d = F.col("duration_us")
    return agg.select(
        *SK,
        rnd(d / F.lit(1e6), 3).alias("session_duration_seconds"),
        rnd(d / F.lit(6e7), 2).alias("session_duration_minutes"),
        rnd(d / F.lit(3.6e9), 3).alias("session_duration_hours"),
        F.timestamp_micros("first_us").alias("session_start_time"),
        F.timestamp_micros("last_us").alias("session_end_time"),
    )


SESSIONS_MART_COLUMNS = (
    "ga_session_id",
    "user_pseudo_id",
    "session_duration_seconds",
    "passed_10_min",
    "session_start_time",
    "customer_character_count",
    "character_list",
    "average_tier",
    "average_wrong_answers",
    "Wheel_Impression",
    "Wheel_Skips",
    "Wheel_Spins",
    "Ads_Watched_Count",
    "gold_starting",
    "gold_gained",
    "gold_spent",
    "gold_delta",
    "is_depted_for_doll",
    "Potions_Bought",
    "Incenses_Bought",
    "Amulets_Bought",
    "AliCin_Used",
    "Cauldron_Used",
    "Coffee_Used",
    "last_event_name",
    "last_event_time",
    "bought_new_customer",
)


def sessions_mart(ev: DataFrame, vocab: Vocabulary, config: GameConfig = DEFAULT) -> DataFrame:
    """The session table: all measures of sessions over the long-session threshold."""
    m = with_session_times(long_sessions(session_measures(ev, vocab, config), config))
    return m.fillna(0, "bought_new_customer").select(*SESSIONS_MART_COLUMNS)


def long_session_view(ev: DataFrame, vocab: Vocabulary, columns, config: GameConfig = DEFAULT) -> DataFrame:
    """Selected measures of the long sessions, keyed by (user, session)."""
    m = with_session_times(long_sessions(session_measures(ev, vocab, config), config))
    return m.select(*SK, *columns)
