"""Question grain: per player, session and question counts and per-start ratios.

Progress is carried forward within each session first (one window over the session key);
the aggregate that follows groups by a superset of that key, so the window and the
aggregate share one exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playpulse.config import DEFAULT, GameConfig
from playpulse.functions.codes import question_index
from playpulse.functions.rounding import rnd, safe_ratio
from playpulse.functions.vocab import Vocabulary
from playpulse.operators.base import session_rows
from playpulse.operators.enrich import question_columns, tells_progress, with_filled_progress
from playpulse.operators.sessions import fill_progress, item_counts, n

QUESTION_KEYS = ("user_pseudo_id", "ga_session_id", "character_name", "current_tier", "current_question_index")
ITEM_NAMES = {
    "potion": "potions_bought",
    "incense": "incense_bought",
    "amulet": "amulet_bought",
    "alicin": "alicin_used",
    "coffee": "coffee_used",
    "cauldron": "cauldron_used",
}
COUNT_COLUMNS = (
    "question_started",
    "potions_bought",
    "incense_bought",
    "amulet_bought",
    "alicin_used",
    "coffee_used",
    "cauldron_used",
    "scroll_opened",
    "answered_correct",
    "answered_wrong",
    "ads_watched",
)
RATIO_COLUMNS = (
    "wrong_answer_ratio",
    "ads_watch_ratio",
    "alicin_use_ratio",
    "coffee_use_ratio",
    "cauldron_use_ratio",
    "scroll_use_ratio",
)


#: Events that are counted by question.
COUNTED_EVENTS = ("question_started", "question_completed", "spend_virtual_currency", "menu_opened", "ad_rewarded")


def question_counts(ev: DataFrame, vocab: Vocabulary, config: GameConfig = DEFAULT) -> DataFrame:
    """Counts per (user, session, character label, tier, question index), NULL keys dropped.

    A question begins with an event that tells the player's progress. So all events but these and
    the counted ones are left out before the rows are ordered.
    """
    needed = session_rows(ev).where(tells_progress() | F.col("event_name").isin(*COUNTED_EVENTS))
    s = fill_progress(needed, ("menu_name", "answered_wrong", "spent_to", "where_its_spent"))
    keyed = s.select(
        "*",
        vocab.label(F.col("ff_character_name"), "character_name").alias("q_character"),
        F.col("ff_current_tier").alias("q_tier"),
        question_index(F.col("ff_character_name"), F.col("ff_current_tier"), F.col("ff_current_qi"), config).alias("q_index"),
    ).where(F.col("q_character").isNotNull() & F.col("q_tier").isNotNull() & F.col("q_index").isNotNull())
    name = F.col("event_name")
    qc = name == F.lit("question_completed")
    menu = vocab.known_label(F.col("menu_name"), "menu_name")
    agg = keyed.groupBy("user_pseudo_id", "ga_session_id", "q_character", "q_tier", "q_index").agg(
        F.count_if(name == F.lit("question_started")).alias("question_started"),
        *item_counts(vocab, config, ITEM_NAMES),
        n((name == F.lit("menu_opened")) & (menu == F.lit(config.scroll_menu_label))).alias("scroll_opened"),
        F.count_if(qc).alias("answered_correct"),
        F.coalesce(F.sum(F.when(qc, F.coalesce(F.col("answered_wrong"), F.lit(0)))), F.lit(0)).cast("bigint").alias("answered_wrong"),
        F.count_if(name == F.lit("ad_rewarded")).alias("ads_watched"),
    )
    return agg.select(
        "user_pseudo_id",
        "ga_session_id",
        F.col("q_character").alias("character_name"),
        F.col("q_tier").alias("current_tier"),
        F.col("q_index").alias("current_question_index"),
        *COUNT_COLUMNS,
    )


def with_ratios(counts: DataFrame) -> DataFrame:
    starts = F.col("question_started")

    def ratio(col):
        return rnd(safe_ratio(F.col(col), starts), 3)

    return counts.select(
        "*",
        ratio("answered_wrong").alias("wrong_answer_ratio"),
        ratio("ads_watched").alias("ads_watch_ratio"),
        ratio("alicin_used").alias("alicin_use_ratio"),
        ratio("coffee_used").alias("coffee_use_ratio"),
        ratio("cauldron_used").alias("cauldron_use_ratio"),
        ratio("scroll_opened").alias("scroll_use_ratio"),
    )


def question_ratios(ev: DataFrame, vocab: Vocabulary, config: GameConfig = DEFAULT) -> DataFrame:
    return with_ratios(question_counts(ev, vocab, config)).select(*QUESTION_KEYS, "question_started", *RATIO_COLUMNS)


def questions_mart(ev: DataFrame, vocab: Vocabulary, config: GameConfig = DEFAULT) -> DataFrame:
    """Counts and ratios with the readable question address."""
    q = with_ratios(question_counts(ev, vocab, config))
    address = F.concat(
        F.col("character_name"),
        F.lit(" - T: "),
        F.col("current_tier").cast("string"),
        F.lit(" - Q: "),
        F.col("current_question_index").cast("string"),
    )
    return q.select(address.alias("question_address"), *QUESTION_KEYS, *COUNT_COLUMNS, *RATIO_COLUMNS)


def question_dropoff(ev: DataFrame, vocab: Vocabulary, config: GameConfig = DEFAULT) -> DataFrame:
    """Per character and question: players who started it, completed it, and stopped there.

    A player stopped at a question that they started and never completed if no later question
    of that character has a start or completion of theirs, in any session.
    """
    rows = with_filled_progress(ev.where(F.col("user_pseudo_id").isNotNull()))
    started, completed = (F.col("event_name") == F.lit("question_" + k) for k in ("started", "completed"))
    attempts = rows.where(started | completed).select(
        vocab.label(F.col("character_name"), "character_name").alias("character_name"),
        "user_pseudo_id",
        question_columns(vocab, config)[1],
        started.alias("started"),
        completed.alias("completed"),
    )
    keys = ["character_name", "cumulative_question_index"]
    per_user = attempts.dropna(subset=keys).groupBy(*keys, "user_pseudo_id").agg(
        F.max("started").alias("started"), F.max("completed").alias("completed")
    )
    furthest = F.max(keys[1]).over(Window.partitionBy("character_name", "user_pseudo_id"))  # one row per question
    stopped = F.col("started") & ~F.col("completed") & (F.col(keys[1]) == F.col("furthest"))
    return per_user.withColumn("furthest", furthest).groupBy(*keys).agg(
        F.count_if("started").alias("players_started"),
        F.count_if("completed").alias("players_completed"),
        F.count_if(stopped).alias("players_stopped"),
    )
