"""Declared schema of the nested event export.

Reading with an explicit schema (instead of inference) keeps every job's input
stable: a shard that lacks a field still yields a typed NULL column, and JSON or
streaming sources can be parsed without a schema-inference pass over the data.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

PARAM_VALUE = StructType(
    [
        StructField("string_value", StringType()),
        StructField("int_value", LongType()),
        StructField("float_value", DoubleType()),
        StructField("double_value", DoubleType()),
    ]
)

# A parameter bag: a list of {key, value} entries whose value sits in one typed slot.
PARAM_BAG = ArrayType(
    StructType([StructField("key", StringType()), StructField("value", PARAM_VALUE)])
)

DEVICE = StructType(
    [
        StructField("category", StringType()),
        StructField("operating_system", StringType()),
        StructField("operating_system_version", StringType()),
        StructField("language", StringType()),
        StructField("is_limited_ad_tracking", StringType()),
        StructField("mobile_brand_name", StringType()),
        StructField("mobile_model_name", StringType()),
        StructField("mobile_marketing_name", StringType()),
        StructField("time_zone_offset_seconds", LongType()),
    ]
)

GEO = StructType(
    [
        StructField("country", StringType()),
        StructField("continent", StringType()),
        StructField("city", StringType()),
        StructField("region", StringType()),
    ]
)

APP_INFO = StructType(
    [
        StructField("version", StringType()),
        StructField("install_source", StringType()),
        StructField("id", StringType()),
    ]
)

PRIVACY_INFO = StructType(
    [
        StructField("ads_storage", StringType()),
        StructField("analytics_storage", StringType()),
        StructField("uses_transient_token", StringType()),
    ]
)

TRAFFIC_SOURCE = StructType(
    [
        StructField("name", StringType()),
        StructField("medium", StringType()),
        StructField("source", StringType()),
    ]
)

ITEMS = ArrayType(
    StructType(
        [
            StructField("item_id", StringType()),
            StructField("item_name", StringType()),
            StructField("item_category", StringType()),
            StructField("quantity", LongType()),
            StructField("price", DoubleType()),
        ]
    )
)

RAW_EVENT = StructType(
    [
        StructField("event_date", StringType()),
        StructField("event_timestamp", LongType()),
        StructField("event_name", StringType()),
        StructField("event_params", PARAM_BAG),
        StructField("event_previous_timestamp", LongType()),
        StructField("event_value_in_usd", DoubleType()),
        StructField("event_bundle_sequence_id", LongType()),
        StructField("event_server_timestamp_offset", LongType()),
        StructField("user_id", StringType()),
        StructField("user_pseudo_id", StringType()),
        StructField("privacy_info", PRIVACY_INFO),
        StructField("user_properties", PARAM_BAG),
        StructField("user_first_touch_timestamp", LongType()),
        StructField("device", DEVICE),
        StructField("geo", GEO),
        StructField("app_info", APP_INFO),
        StructField("traffic_source", TRAFFIC_SOURCE),
        StructField("stream_id", StringType()),
        StructField("platform", StringType()),
        StructField("items", ITEMS),
        StructField("item_params", PARAM_BAG),
        StructField("is_active_user", BooleanType()),
        StructField("batch_event_index", LongType()),
        StructField("batch_page_id", LongType()),
        StructField("batch_ordering_id", LongType()),
        StructField("source_table", StringType()),
    ]
)

STRUCT_COLUMNS = ("privacy_info", "device", "geo", "app_info", "traffic_source")
ARRAY_COLUMNS = ("event_params", "user_properties", "items", "item_params")
JSON_COLUMNS = STRUCT_COLUMNS + ARRAY_COLUMNS

# Columns that identify an event row in every per-event output.
EVENT_KEY_COLUMNS = (
    "event_timestamp",
    "user_pseudo_id",
    "event_name",
    "event_bundle_sequence_id",
    "batch_event_index",
)
