"""Decoding game codes: question positions, mini-game codes and spend categories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from playpulse.config import DEFAULT, GameConfig


def _per_tier(tier: Column, character: Column, config: GameConfig, pick) -> Column:
    """A ``when`` chain over tiers 1..n, with per-character tier sizes first."""
    expr = None
    for code, sizes in config.character_tier_sizes:
        for t, value in enumerate(pick(sizes), start=1):
            cond = (character == F.lit(code)) & (tier == F.lit(t))
            expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    for t, value in enumerate(pick(config.tier_sizes), start=1):
        cond = tier == F.lit(t)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr


def question_index(character: Column, tier: Column, counter: Column, config: GameConfig = DEFAULT) -> Column:
    """Ordinal of the question within its tier from the countdown counter; NULL outside tiers."""
    size = _per_tier(tier, character, config, lambda sizes: sizes)
    return (size + F.lit(1) - counter).cast("bigint")


def cumulative_question_index(character: Column, tier: Column, index: Column, config: GameConfig = DEFAULT) -> Column:
    """Question index counted from the first tier."""
    offset = _per_tier(tier, character, config, config.tier_offsets)
    return (index + offset).cast("bigint")


def question_address(label: Column, tier: Column, index: Column) -> Column:
    """``<character label> - T: <tier> - Q: <index>``; NULL when any part is NULL."""
    return F.concat(label, F.lit(" - T: "), tier.cast("string"), F.lit(" - Q: "), index.cast("string"))


def _token(tokens: Column, i: int) -> Column:
    return F.get(tokens, F.lit(i))


def mini_game_fields(ri: Column) -> dict:
    """Maze, buff and earned-buff fields of a mini-game code, split on ``_``."""
    tokens = F.split(ri, "_", -1)
    is_maze = ri.startswith("maze_hand")
    is_buff = ri.startswith("buff")
    is_earned = ri.startswith("earned_buff")
    hand_token = _token(tokens, 2)
    pattern = r"^(Woman|Man)Hand(.+)$"
    gender = F.nullif(F.regexp_extract(hand_token, pattern, 1), F.lit(""))

    def flag(i):
        return F.coalesce(F.lower(_token(tokens, i)) == F.lit("true"), F.lit(False))

    earned = F.nullif(F.regexp_extract(_token(tokens, 2), r"^[\p{L}\p{N}]+", 0), F.lit(""))
    return {
        "maze_gender": F.when(is_maze, gender),
        "maze_hand": F.when(is_maze & gender.isNotNull(), F.regexp_extract(hand_token, pattern, 2)),
        "maze_level": F.when(is_maze, _token(tokens, 5)),
        "buff_type": F.when(is_buff, _token(tokens, 1)),
        "buff_gift": F.when(is_buff, flag(3)),
        "buff_gold": F.when(is_buff, flag(5)),
        "earned_buff_type": F.when(is_earned, earned),
    }


def _alternation(words) -> str:
    return "(" + "|".join(words) + ")"


def spend_fields(spent_to: Column, where_spent: Column, config: GameConfig = DEFAULT) -> dict:
    """Spend category by ordered first-match rules, and the item column the matching rule sets."""
    s, w = spent_to, where_spent
    is_doll = s.contains(config.doll_word)
    permanent = F.nullif(F.regexp_extract(s, _alternation(config.permanent_words), 1), F.lit(""))
    consumable = F.nullif(F.regexp_extract(s, _alternation(config.consumable_words), 1), F.lit(""))
    is_permanent = ~is_doll & permanent.isNotNull()
    is_consumable = ~is_doll & permanent.isNull() & consumable.isNotNull()
    earlier = F.coalesce(is_doll | permanent.isNotNull() | consumable.isNotNull(), F.lit(False))
    is_board = (
        ~earlier
        & F.coalesce(s != F.lit(config.board_exempt_value), F.lit(True))
        & F.coalesce(w.isin(*config.board_places), F.lit(False))
    )
    is_key = ~earlier & ~is_board & (s == F.lit(config.key_code))
    category = (
        F.when(is_doll, F.lit("Doll"))
        .when(is_permanent, F.lit("Permanent Item"))
        .when(is_consumable, F.lit("Consumable Item"))
        .when(is_board, F.lit("Board Item"))
        .when(is_key, F.lit("Key"))
    )
    return {
        "spend_category": category,
        "doll_name": F.when(is_doll, F.trim(F.substring_index(s, config.doll_word, 1))),
        "shop_permanent_item": F.when(is_permanent, permanent),
        "shop_consumable_item": F.when(is_consumable, consumable),
        "board_item": F.when(is_board, s),
    }


def is_true_text(value: Column, config: GameConfig = DEFAULT) -> Column:
    """Free-text flag is true (``true``, ``1``, ``yes``, ``y`` in any case, untrimmed)."""
    return F.coalesce(F.lower(value).isin(*config.true_texts), F.lit(False))
