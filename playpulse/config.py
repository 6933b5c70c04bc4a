"""Game vocabulary, thresholds and rules, in one frozen object.

Every operator takes a :class:`GameConfig` so that a different game (other event
codes, tier sizes or item words) is a new config, not a code change.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class GameConfig:
    # Events that end a session's measured duration are excluded from its end time.
    duration_excluded_events: tuple[str, ...] = ("app_remove", "app_update", "app_clear_data")
    session_start_event: str = "session_start"
    # Session marts keep sessions longer than this many seconds.
    long_session_seconds: float = 15.0
    # The most-active ranking sums sessions longer than this many seconds.
    active_session_seconds: float = 10.0
    ten_minutes_seconds: float = 600.0

    # Events that do not count as "what the player did last".
    session_noise_events: tuple[str, ...] = (
        "user_engagement",
        "screen_view",
        "earn_virtual_currency",
        "firebase_campaign",
        "app_remove",
        "app_clear_data",
        "app_update",
        "start_currencies",
    )
    # The per-user list keeps currency earnings as meaningful.
    user_noise_events: tuple[str, ...] = (
        "user_engagement",
        "screen_view",
        "firebase_campaign",
        "app_remove",
        "app_clear_data",
        "app_update",
        "start_currencies",
    )

    # Questions per tier (tiers 1-4); the countdown counter becomes size + 1 - counter.
    tier_sizes: tuple[int, ...] = (16, 12, 12, 10)
    # Characters whose tiers have other sizes.
    character_tier_sizes: tuple[tuple[str, tuple[int, ...]], ...] = (("t", (12, 12, 12, 10)),)

    # Turkish weekday names, Monday first.
    weekday_names: tuple[str, ...] = (
        "Pazartesi",
        "Salı",
        "Çarşamba",
        "Perşembe",
        "Cuma",
        "Cumartesi",
        "Pazar",
    )
    weekend_label: str = "Hafta Sonu"
    weekday_label: str = "Hafta İçi"
    # Dayparts by local hour: (first hour, last hour, label); Gece wraps midnight.
    dayparts: tuple[tuple[int, int, str], ...] = (
        (6, 10, "Sabah"),
        (11, 13, "Öğle"),
        (14, 16, "Öğleden Sonra"),
        (17, 22, "Akşam"),
    )
    night_label: str = "Gece"

    # Spend classification, first match wins (case-sensitive).
    doll_word: str = "doll"
    permanent_words: tuple[str, ...] = (
        "dreamcatcher",
        "catcollar",
        "library1",
        "library2",
        "bugspray",
        "schedule",
        "crystal",
        "horseshoe",
    )
    consumable_words: tuple[str, ...] = ("potion", "ıncense", "amulet", "incense")
    board_places: tuple[str, ...] = ("board", "board_item")
    board_exempt_value: str = "Crystal Ball"
    key_code: str = "key"
    # Consumable words counted per session: column -> words.
    consumable_counts: tuple[tuple[str, tuple[str, ...]], ...] = (
        ("potion", ("potion",)),
        ("incense", ("incense", "ıncense")),
        ("amulet", ("amulet",)),
    )
    # Energy items, matched on their display label (spent_to map).
    energy_item_labels: tuple[tuple[str, str], ...] = (
        ("alicin", "AliCin"),
        ("cauldron", "Cauldron"),
        ("coffee", "Coffee"),
    )

    gold_label: str = "Gold"
    energy_label: str = "Energy"
    wheel_impression_value: str = "Daily Spin"
    wheel_skip_value: str = "spin_skipped"
    scroll_menu_label: str = "Scroll Menu"
    tutorial_video_value: str = "tutorial_video"
    welcome_video_value: str = "wecolme_video"
    doll_debt_min_spend: float = 2000.0

    # Onboarding flags reported as free text, and the texts that mean true (lower case).
    onboarding_flags: tuple[str, ...] = (
        "pp_accepted",
        "video_start",
        "video_finished",
        "entered",
        "shown",
        "opened",
        "return",
        "closed",
        "drag",
    )
    true_texts: tuple[str, ...] = ("true", "1", "yes", "y")

    # Ad events of the advertising table (ad_impression is revenue, not an ad action).
    ad_events: tuple[str, ...] = (
        "ad_loaded",
        "ad_displayed",
        "ad_rewarded",
        "ad_closed",
        "ad_clicked",
        "ad_load_failed",
    )
    technical_events: tuple[str, ...] = ("app_exception", "ad_load_failed")
    missing_ad_attribute: str = "Unknown/Missing"

    retention_days: tuple[int, ...] = (1, 7, 30)
    churn_idle_days: int = 14
    new_user_days: int = 7
    active_idle_days: int = 7
    status_labels: dict = field(
        default_factory=lambda: {
            "churned": "Bırakmış",
            "new": "Yeni",
            "active": "Aktif",
            "dormant": "dormant",
        }
    )
    inferred_session_gap_minutes: float = 30.0

    def tier_offsets(self, sizes: tuple[int, ...]) -> tuple[int, ...]:
        """Questions before each tier: prefix sums of the tier sizes."""
        out, total = [], 0
        for size in sizes:
            out.append(total)
            total += size
        return tuple(out)


DEFAULT = GameConfig()
