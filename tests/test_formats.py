"""JSON decoding, exact round trips, CSV exports and header conforming."""

import os

from pyspark.sql import functions as F

from playpulse.schema import RAW_EVENT
from playpulse.sources import files
from playpulse.sources.tables import daily_events, read_raw_events
from reference import data_dir


def sample(spark):
    return daily_events(read_raw_events(spark, os.path.join(data_dir("sf0.001"), "raw_events.parquet")))


def test_jsonl_roundtrip_is_exact(spark, scratch):
    ev = sample(spark)
    back = files.jsonl_roundtrip(ev, f"{scratch}/jsonl")
    assert back.exceptAll(ev).count() == 0 and ev.exceptAll(back).count() == 0


def test_json_lines_are_compressed(spark, scratch):
    files.jsonl_roundtrip(sample(spark), f"{scratch}/jsonl", rows_per_file=100)
    written = [n for n in os.listdir(f"{scratch}/jsonl") if n.startswith("part-")]
    assert len(written) > 1 and all(n.endswith(".json.gz") for n in written)


def test_parquet_roundtrip_nulls_only_empty_structs(spark, scratch):
    ev = sample(spark)
    back = files.parquet_roundtrip(ev, f"{scratch}/pq")
    expected = files.null_empty_structs(ev)
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_json_decoding_of_bad_texts(spark):
    # Made-up JSON texts: valid, escaped non-ASCII, truncated, empty, the word null, and NULL.
    texts = [
        ('{"country": "T\\u00fcrkiye", "city": "\\u0130stanbul"}', '[{"key": "a", "value": {"int_value": 5}}]'),
        ('{"country": "Türkiye", "unknown": 1}', '[{"key": "a", "value": {"string_value": "x"}}]'),
        ('{"country": "Tü', '[{"key": "a", "val'),
        ("", ""),
        ("null", "null"),
        ('{"country": "X"}] junk', '[{"key": "a", "value": {"int_value": 5}}]]'),
        (None, None),
    ]
    df = spark.createDataFrame(texts, "geo string, event_params string")
    types = {f.name: f.dataType for f in RAW_EVENT.fields}
    out = df.select(
        files.decode_json_column(F.col("geo"), types["geo"]).alias("geo"),
        files.decode_json_column(F.col("event_params"), types["event_params"]).alias("event_params"),
    ).collect()
    assert out[0]["geo"]["country"] == "Türkiye" and out[0]["geo"]["city"] == "İstanbul"
    assert out[0]["event_params"][0]["value"]["int_value"] == 5
    assert out[1]["geo"]["country"] == "Türkiye" and out[1]["geo"]["region"] is None
    for i in (2, 3, 4, 5):
        assert out[i]["geo"] is not None and all(v is None for v in out[i]["geo"])
        assert out[i]["event_params"] is None
    assert out[6]["geo"] is None and out[6]["event_params"] is None


def test_decode_export_matches_schema(spark, scratch):
    json_events = spark.read.parquet(os.path.join(data_dir("sf0.001"), "json_events.parquet"))
    decoded = files.write_decoded(json_events, f"{scratch}/decoded")
    assert decoded.schema == RAW_EVENT
    assert decoded.count() == json_events.count()


def test_conform_adds_drops_and_orders(spark):
    df = spark.createDataFrame([(1, "a", 2.0)], "x int, y string, z double")
    out = files.conform(df, ["z", "missing", "x"])
    assert out.columns == ["z", "missing", "x"]
    assert dict(out.dtypes)["missing"] == "string"
    assert out.collect()[0] == (2.0, None, 1)


def test_csv_writes_arrays_as_json(spark, scratch):
    df = spark.createDataFrame([(1, ["T", "Mi"])], "n int, character_list array<string>")
    files.write_csv(df, f"{scratch}/csv")
    back = files.read_csv(spark, f"{scratch}/csv").collect()[0]
    assert back["character_list"] == '["T","Mi"]'
