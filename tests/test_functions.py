"""Column functions on odd values."""

from pyspark.sql import functions as F

from playpulse.functions.codes import mini_game_fields, question_index, spend_fields
from playpulse.functions.params import last_entry, param, slot_value, typed_columns_from_bags
from playpulse.functions.rounding import rnd, safe_ratio
from playpulse.functions.time import daypart, weekday_name, weekend_label
from playpulse.functions.vocab import Vocabulary
from playpulse.schema import PARAM_BAG


def bag_frame(spark, entries):
    return spark.createDataFrame([(entries,)], f"event_params {PARAM_BAG.simpleString()}")


def test_parameter_slots_and_conversions(spark):
    entries = [
        ("n", ("2.0", None, None, None)),
        ("frac", ("2.5", None, None, None)),
        ("word", ("abc", None, None, None)),
        ("code", (None, 627, None, None)),
        ("empty", ("", None, None, None)),
        ("tier", (None, None, None, 3.0)),
        ("dup", ("first", None, None, None)),
        ("dup", ("second", None, None, None)),
        ("none", (None, None, None, None)),
        (None, ("null key", None, None, None)),
    ]
    row = bag_frame(spark, entries).select(
        param("n", "bigint").alias("n"),
        param("frac", "bigint").alias("frac"),
        param("frac", "double").alias("frac_d"),
        param("word", "bigint").alias("word"),
        param("code", "string").alias("code"),
        param("empty", "string").alias("empty"),
        param("tier", "bigint").alias("tier"),
        param("dup").alias("dup"),
        param("none").alias("none"),
        param("missing", "double").alias("missing"),
    ).collect()[0]
    assert row["n"] == 2 and row["frac"] is None and row["frac_d"] == 2.5 and row["word"] is None
    assert row["code"] == "627" and row["empty"] == "" and row["tier"] == 3
    assert row["dup"] == "second" and row["none"] is None and row["missing"] is None


def test_rounding_is_half_even_on_the_scaled_value(spark):
    df = spark.createDataFrame([(1.015,), (0.125,), (2.5,), (None,)], "x double")
    got = [r[0] for r in df.select(rnd(F.col("x"), 2)).collect()]
    assert got[0] == 1.01 and got[1] == 0.12 and got[3] is None
    assert df.select(rnd(F.col("x"), 0)).collect()[2][0] == 2.0
    ratio = spark.createDataFrame([(1, 0), (1, None), (2, 3)], "a int, b int").select(safe_ratio(F.col("a"), F.col("b"), 2))
    assert [r[0] for r in ratio.collect()] == [0.0, 0.0, 0.67]


def test_dayparts_at_every_boundary(spark):
    hours = [0, 5, 6, 10, 11, 13, 14, 16, 17, 22, 23, None]
    df = spark.createDataFrame([(h,) for h in hours], "h int")
    got = [r[0] for r in df.select(daypart(F.col("h"))).collect()]
    assert got == ["Gece", "Gece", "Sabah", "Sabah", "Öğle", "Öğle", "Öğleden Sonra", "Öğleden Sonra", "Akşam", "Akşam", "Gece", None]


def test_weekday_names_and_weekend(spark):
    df = spark.sql("SELECT explode(sequence(DATE'2026-03-02', DATE'2026-03-08')) AS d")
    rows = df.select(weekday_name(F.col("d")), weekend_label(F.col("d"))).collect()
    assert [r[0] for r in rows] == ["Pazartesi", "Salı", "Çarşamba", "Perşembe", "Cuma", "Cumartesi", "Pazar"]
    assert [r[1] for r in rows] == ["Hafta İçi"] * 5 + ["Hafta Sonu"] * 2


def test_question_index_by_tier_and_character(spark):
    rows = [("t", 1, 12), ("mi", 1, 12), ("mi", 2, 10), ("mi", 3, 1), ("mi", 4, 1), ("mi", 0, 1), ("mi", 5, 1), ("mi", None, 1), ("mi", 1, None)]
    df = spark.createDataFrame(rows, "c string, t bigint, q bigint")
    got = [r[0] for r in df.select(question_index(F.col("c"), F.col("t"), F.col("q"))).collect()]
    assert got == [1, 5, 3, 12, 10, None, None, None, None]


def test_mini_game_codes_including_truncated_ones(spark):
    codes = [
        "maze_hand_WomanHandRight_maze_level_7",
        "maze_hand_ManHandThumb_maze",
        "maze_hand_",
        "buff_DoubleXGold_gift_false_gold_TRUE",
        "buff_FreeXHint_gift_True",
        "earned_buff_FreeXHint_2",
        "earned_buff_",
        "card_game",
    ]
    df = spark.createDataFrame([(c,) for c in codes], "ri string")
    fields = mini_game_fields(F.col("ri"))
    rows = df.select(*[v.alias(k) for k, v in fields.items()]).collect()
    assert (rows[0].maze_gender, rows[0].maze_hand, rows[0].maze_level) == ("Woman", "Right", "7")
    assert (rows[1].maze_gender, rows[1].maze_hand, rows[1].maze_level) == ("Man", "Thumb", None)
    assert (rows[2].maze_gender, rows[2].maze_hand) == (None, None)
    assert (rows[3].buff_type, rows[3].buff_gift, rows[3].buff_gold) == ("DoubleXGold", False, True)
    assert (rows[4].buff_type, rows[4].buff_gift, rows[4].buff_gold) == ("FreeXHint", True, False)
    assert rows[5].earned_buff_type == "FreeXHint" and rows[6].earned_buff_type is None
    assert all(v is None for v in rows[7])


def test_spend_rules_first_match_wins(spark):
    rows = [
        ("vela doll", "shop"), ("crystal", "board"), ("lantern_potion_pack", "shop"), ("ıncense", "shop"),
        (None, "board"), ("Crystal Ball", "board"), ("key", "shop"), ("Key", "shop"), ("tile_7", "board_item"), ("", None),
    ]
    df = spark.createDataFrame(rows, "s string, w string")
    f = spend_fields(F.col("s"), F.col("w"))
    got = df.select(*[v.alias(k) for k, v in f.items()]).collect()
    assert (got[0].spend_category, got[0].doll_name) == ("Doll", "vela")
    assert (got[1].spend_category, got[1].shop_permanent_item) == ("Permanent Item", "crystal")
    assert (got[2].spend_category, got[2].shop_consumable_item) == ("Consumable Item", "potion")
    assert got[3].shop_consumable_item == "ıncense"
    assert (got[4].spend_category, got[4].board_item) == ("Board Item", None)
    assert got[5].spend_category is None and got[6].spend_category == "Key" and got[7].spend_category is None
    assert (got[8].spend_category, got[8].board_item) == ("Board Item", "tile_7") and got[9].spend_category is None


def test_vocabulary_of_any_size_and_unlisted_codes(spark):
    labels = spark.createDataFrame(
        [("event_name", f"code_{i}", f"Label {i}") for i in range(6000)] + [("menu_name", "scroll_menu", "Scroll Menu")],
        "map_name string, code string, label string",
    )
    vocab = Vocabulary(labels)
    df = spark.createDataFrame([("code_5999", "scroll_menu"), ("other", None), ("z", "Scroll Menu")], "event_name string, menu_name string")
    got = vocab.recode(df, {"event_name": "event_name", "menu_name": "menu_name"}).collect()
    assert [tuple(r) for r in got] == [("Label 5999", "Scroll Menu"), ("other", None), ("z", "Scroll Menu")]
    known = df.select(vocab.known_label(F.col("menu_name"), "menu_name").alias("label")).collect()
    assert [r.label for r in known] == ["Scroll Menu", None, None]


def test_both_bag_lookups_agree_on_null_and_repeated_keys(spark):
    value = "struct<string_value:string,int_value:bigint,float_value:double,double_value:double>"

    def text(s):
        return (s, None, None, None)

    rows = [([("a", text("x")), (None, text("lost")), ("b", text("1")), ("b", text("5d")), ("c", text(" 7.0 ")), ("d", (None, None, None, 9.3e18))],)]
    df = spark.createDataFrame(rows, f"bag array<struct<key:string,value:{value}>>")
    wanted = [("a", "string", "a"), ("b", "bigint", "b"), ("c", "bigint", "c"), ("d", "bigint", "d")]
    one = df.select(*[slot_value(last_entry("bag", k), t).alias(n) for k, t, n in wanted]).first()
    typed = typed_columns_from_bags(df, [("bag", *w) for w in wanted])
    assert tuple(one) == tuple(typed.select("a", "b", "c", "d").first()) == ("x", None, 7, None)


def test_numbers_become_plain_text(spark):
    value = "struct<string_value:string,int_value:bigint,float_value:double,double_value:double>"
    numbers = {1e25: "1" + "0" * 25 + ".0", 1.5e-19: "0." + "0" * 18 + "15", -1.25e9: "-1250000000.0", 1.2345678e7: "12345678.0", 0.5: "0.5", -1.234e-5: "-0.00001234"}
    numbers |= {12345678.25: "12345678.25"}
    df = spark.createDataFrame([(x, [("k", (None, None, None, x))]) for x in numbers], f"x double, bag array<struct<key:string,value:{value}>>")
    assert {r.x: r.text for r in df.select("x", param("k", "string", "bag").alias("text")).collect()} == numbers
