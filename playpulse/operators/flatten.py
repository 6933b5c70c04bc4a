"""Flattening the nested export: typed parameters, struct fields and parameter discovery."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from playpulse.functions.params import ParamRegistry, distinct_names, typed_columns_from_bags
from playpulse.schema import EVENT_KEY_COLUMNS, STRUCT_COLUMNS
from playpulse.sources.tables import daily_events

# Preferred column order of the typed parameters; other registered keys follow by name.
PARAM_ORDER = (
    "ga_session_id",
    "ga_session_number",
    "current_tier",
    "current_qi",
    "answered_wrong",
    "engagement_time_msec",
    "previous_first_open_count",
    "spent_amount",
    "earned_amount",
    "gold",
    "time_spent",
    "character_name",
    "currency_name",
    "spent_to",
    "where_its_spent",
    "where_its_earned",
    "how_its_earned",
    "menu_name",
    "mini_game_ri",
    "mini_game_name",
    "ad_shown_where",
    "ad_id",
    "ad_unit_id",
    "ad_network",
    "ad_placement",
    "ad_reward_type",
    "ad_instance",
    "ad_error_code",
    "pp_accepted",
    "video_start",
    "video_finished",
    "entered",
    "shown",
    "opened",
    "return",
    "closed",
    "drag",
    "tutorial_video",
    "wecolme_video",
    "fatal",
    "firebase_error",
    "firebase_event_origin",
    "session_engaged",
)


def ordered_keys(keys) -> list[str]:
    keys = list(keys)
    known = [k for k in PARAM_ORDER if k in keys]
    return known + sorted(k for k in keys if k not in PARAM_ORDER)


def key_columns() -> list[Column]:
    return [F.col(c) for c in EVENT_KEY_COLUMNS]


def extract_params(raw: DataFrame, registry: ParamRegistry, scope: str = "event") -> DataFrame:
    """One typed column ``event_params__<key>`` per registered key, for each daily-shard row."""
    ev = daily_events(raw)
    bag = "event_params" if scope == "event" else "user_properties"
    prefix = "event_params__" if scope == "event" else "user_properties__"
    keys = [(bag, k, registry.type_of(k, scope), prefix + k) for k in ordered_keys(registry.keys(scope))]
    narrow = ev.select(*key_columns(), bag)
    return typed_columns_from_bags(narrow, keys).drop(bag)


def struct_field_columns(df: DataFrame, structs=STRUCT_COLUMNS) -> list[Column]:
    """``<struct>__<field>`` for each field of the given struct columns, following the input schema."""
    out = []
    for name in structs:
        dtype = df.schema[name].dataType
        if isinstance(dtype, StructType):
            out.extend(F.col(f"{name}.{f.name}").alias(f"{name}__{f.name}") for f in dtype.fields)
    return out


def flatten_structs(raw: DataFrame) -> DataFrame:
    """Device, geo, app, privacy and traffic-source fields as one column each."""
    ev = daily_events(raw)
    return ev.select(*key_columns(), *struct_field_columns(ev, ("device", "geo", "app_info", "privacy_info", "traffic_source")))


def display_columns(df: DataFrame) -> DataFrame:
    """Scalar columns as they are and struct fields as ``<struct>__<field>``, in schema order;
    array columns are left out (they stay in any written table)."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, StructType):
            cols.extend(F.col(f"{f.name}.{g.name}").alias(f"{f.name}__{g.name}") for g in f.dataType.fields)
        elif isinstance(f.dataType, ArrayType):
            continue
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def filter_since(raw: DataFrame, start_date: dt.date | str = "2026-03-16") -> DataFrame:
    """Daily-shard rows at or after UTC midnight of ``start_date``, on their own event time.

    The cut is a comparison of the raw epoch column with a constant, so it reaches the
    Parquet scan as a pushed filter.
    """
    if isinstance(start_date, str):
        start_date = dt.date.fromisoformat(start_date)
    start_us = int(dt.datetime(start_date.year, start_date.month, start_date.day, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    return daily_events(raw).where(F.col("event_timestamp") >= F.lit(start_us))


BAG_SCOPES = (("event", "event_params"), ("user", "user_properties"), ("item", "item_params"))


def _slot_match(same, slot: str):
    def match(e):
        return same(e) & e["value"][slot].isNotNull()

    return match


def _key_stats(bag: str, scope: str) -> Column:
    """Per distinct key of a row's bag: entries and non-NULL slot counts (NULL keys included)."""
    b = F.coalesce(F.col(bag), F.array())

    def stats(k):
        def same(e):
            return e["key"].eqNullSafe(k)

        return F.struct(
            F.lit(scope).alias("scope"),
            k.alias("param_key"),
            F.size(F.filter(b, same)).alias("entries"),
            *[
                F.size(F.filter(b, _slot_match(same, slot))).alias(slot)
                for slot in ("string_value", "int_value", "float_value", "double_value")
            ],
        )

    return F.transform(F.array_distinct(F.transform(b, lambda e: e["key"])), stats)


def discover_params(raw: DataFrame, registry_table: DataFrame) -> DataFrame:
    """Every parameter key seen in the three bags, with entry, row and slot counts.

    Each row contributes one record per distinct key it holds, so ``rows_with_key`` is a
    plain count and the whole job is a single partial-aggregated ``groupBy``.
    """
    ev = daily_events(raw)
    per_row = F.concat(*[_key_stats(bag, scope) for scope, bag in BAG_SCOPES])
    exploded = ev.select(F.explode(per_row).alias("s")).select("s.*")
    counts = exploded.groupBy("scope", "param_key").agg(
        F.sum("entries").alias("entries"),
        F.count("*").alias("rows_with_key"),
        F.sum("string_value").alias("string_values"),
        F.sum("int_value").alias("int_values"),
        F.sum("float_value").alias("float_values"),
        F.sum("double_value").alias("double_values"),
    )
    reg = registry_table.select(
        F.col("param_scope").alias("r_scope"), F.col("param_key").alias("r_key")
    ).distinct().withColumn("registered", F.lit(True))
    joined = counts.join(
        reg, (counts["scope"] == reg["r_scope"]) & (counts["param_key"] == reg["r_key"]), "left"
    )
    return joined.select(
        "scope",
        "param_key",
        *[F.col(c).cast("bigint").alias(c) for c in ("entries", "rows_with_key", "string_values", "int_values", "float_values", "double_values")],
        F.coalesce(F.col("registered"), F.lit(False)).alias("registered"),
    )


def _is_whole(x: Column) -> Column:
    """Whether a double has no fraction and fits a bigint."""
    return ~F.isnan(x) & (x >= F.lit(-(2.0**63))) & (x < F.lit(2.0**63)) & (x == F.floor(x))


def _number_kind(value: Column) -> Column:
    """2 for a bag value that is a whole number of the bigint range, 1 for another number, 0 for text."""
    text, whole = value["string_value"], value["int_value"]
    text_whole = text.rlike(r"\A[+-]?[0-9]+(\.0+)?\z") & F.substring_index(text, ".", 1).try_cast("bigint").isNotNull()
    kind = F.when(text.isNotNull(), F.when(text_whole, 2).when(text.rlike(r"\A[+-]?[0-9]+(\.[0-9]+)?\z"), 1).otherwise(0))
    kind = kind.when(whole.isNotNull(), 2)
    for slot in ("float_value", "double_value"):
        kind = kind.when(value[slot].isNotNull(), F.when(_is_whole(value[slot]), 2).otherwise(1))
    return kind


def complete_param_registry(raw: DataFrame, registry_table: DataFrame) -> DataFrame:
    """The registry and a row for each unregistered key of the three bags (``is_new``).

    A new key is ``bigint`` if all its values are whole numbers, ``double`` if all are numbers,
    else ``string``. Every entry counts, also one that a later entry of its row replaces.
    """
    ev = daily_events(raw)
    entries = [ev.select(F.lit(scope).alias("param_scope"), F.explode(bag).alias("e")) for scope, bag in BAG_SCOPES]
    found = entries[0].unionByName(entries[1]).unionByName(entries[2])
    kinds = found.groupBy("param_scope", F.col("e.key").alias("param_key")).agg(F.min(_number_kind(F.col("e.value"))).alias("kind"))
    known = registry_table.select("param_scope", "param_key", "value_type", F.lit(False).alias("is_new"))
    new = kinds.where(F.col("param_key").isNotNull()).join(known, ["param_scope", "param_key"], "left_anti")
    value_type = F.when(F.col("kind") == 2, "bigint").when(F.col("kind") == 1, "double").otherwise("string")
    return known.unionByName(new.select("param_scope", "param_key", value_type.alias("value_type"), F.lit(True).alias("is_new")))


# Scalars kept by the wide flattening; every other top-level scalar (the export table name) is dropped.
LISTED_SCALARS = (
    "event_date",
    "event_timestamp",
    "event_name",
    "event_previous_timestamp",
    "event_value_in_usd",
    "event_bundle_sequence_id",
    "event_server_timestamp_offset",
    "user_id",
    "user_pseudo_id",
    "user_first_touch_timestamp",
    "stream_id",
    "platform",
    "is_active_user",
    "batch_event_index",
    "batch_page_id",
    "batch_ordering_id",
)
BAG_PREFIX = {"event": "event_params__", "user": "user_properties__", "item": "item_params__"}
BAG_OF = {scope: bag for scope, bag in BAG_SCOPES}


def _inferred_type(r) -> str:
    if r.string_values == 0 and r.float_values == 0 and r.double_values == 0 and r.int_values > 0:
        return "bigint"
    if r.string_values == 0 and (r.float_values > 0 or r.double_values > 0):
        return "double"
    return "string"


def flatten_events(raw: DataFrame, registry_table: DataFrame, registry: ParamRegistry | None = None) -> DataFrame:
    """One wide row per daily-shard event: the listed scalars, one column per struct field
    and one column per parameter key seen in any bag (``<bag>__<key>``).

    Registered keys take their registered type; other keys take the type their stored
    slots imply (bigint for int-only, double for float/double-only, else string). Of keys that
    are equal but for case, the later ones by name get a number.
    """
    if registry is None:
        registry = ParamRegistry.from_table(registry_table)
    found = (
        discover_params(raw, registry_table)
        .where(F.col("param_key").isNotNull())
        .orderBy("scope", "param_key")
        .collect()
    )
    ev = daily_events(raw)
    cols = [F.col(c) for c in LISTED_SCALARS if c in ev.columns]
    cols += struct_field_columns(ev)
    out = ev.select(*cols, *[F.col(bag) for _, bag in BAG_SCOPES])

    def place(r) -> tuple:
        known = r.scope == "event" and r.param_key in PARAM_ORDER
        return list(BAG_OF).index(r.scope), PARAM_ORDER.index(r.param_key) if known else len(PARAM_ORDER), r.param_key

    found = sorted(found, key=place)
    names = distinct_names([BAG_PREFIX[r.scope] + r.param_key for r in found], out.columns)
    types = [registry.types.get((r.scope, r.param_key)) or _inferred_type(r) for r in found]
    wanted = [(BAG_OF[r.scope], r.param_key, kind, name) for r, kind, name in zip(found, types, names, strict=True)]
    return typed_columns_from_bags(out, wanted).drop(*BAG_OF.values())
