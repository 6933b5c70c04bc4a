"""Laws and cross-checks for the queries whose result SQL cannot state exactly."""

import os

from pyspark.sql import functions as F

from builders import write_tables
from playpulse.operators.daily import pivot_column_names
from playpulse.plans import event_queries as ev
from playpulse.plans import jobs
from playpulse.plans import mart_queries as mq
from playpulse.plans import report_queries as rq
from reference import data_dir

KEY = ["event_timestamp", "user_pseudo_id", "event_name", "event_bundle_sequence_id", "batch_event_index"]


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_approximate_counts_are_within_five_percent(spark):
    base = data_dir("sf0.01")
    approx = mq.approx_daily_unique_users(spark, base).alias("a")
    exact = mq.daily_activity(spark, base).alias("e")
    rows = approx.join(exact, "event_date", "full").collect()
    assert rows
    for r in rows:
        assert r["approx_unique_users"] is not None and r["unique_users"] is not None
        assert abs(r["approx_unique_users"] - r["unique_users"]) <= 0.05 * r["unique_users"]
        assert abs(r["approx_unique_sessions"] - r["unique_sessions"]) <= 0.05 * max(r["unique_sessions"], 1)


def test_daily_mart_is_activity_plus_zero_filled_breakdown(spark):
    base = data_dir("sf0.01")
    mart = mq.daily_mart(spark, base)
    activity = mq.daily_activity(spark, base)
    assert same_rows(mart.select(*activity.columns), activity)
    rows = mq.daily_ad_breakdown(spark, base).collect()
    names = {(b, v): name for b, v, name in pivot_column_names(sorted({(r.breakdown, r.value) for r in rows}))}
    breakdown = {(r.event_date, names[(r.breakdown, r.value)]): r.events for r in rows}
    pivot_cols = [c for c in mart.columns if c not in activity.columns]
    assert pivot_cols and all(c.split("_")[0] in ("nwk", "unt", "ins") for c in pivot_cols)
    for r in mart.collect():
        for c in pivot_cols:
            assert r[c] == breakdown.get((r["event_date"], c), 0)


def test_enriched_table_agrees_with_per_event_queries(spark):
    base = data_dir("sf0.001")
    enriched = ev.enrich_events(spark, base)
    pos = ev.question_position(spark, base)
    assert same_rows(enriched.select(*KEY, "question_index", "cumulative_question_index", "question_address"), pos)
    inferred = ev.inferred_sessions(spark, base)
    assert same_rows(
        enriched.where(F.col("user_pseudo_id").isNotNull()).select(*KEY, "inferred_session_id", "is_inferred"), inferred
    )
    durations = mq.session_duration(spark, base)
    per_row = enriched.where(F.col("ga_session_id").isNotNull() & F.col("user_pseudo_id").isNotNull()).select(
        "user_pseudo_id", "ga_session_id", "session_duration_seconds", "session_start_time", "session_end_time"
    ).distinct()
    assert same_rows(per_row, durations.drop("session_duration_minutes", "session_duration_hours"))


def test_flattened_parameters_agree_with_typed_extraction(spark):
    base = data_dir("sf0.001")
    flat = ev.flatten_events(spark, base)
    typed = ev.extract_params(spark, base)
    shared = [c for c in typed.columns if c in flat.columns]
    assert len(shared) > 20
    assert same_rows(flat.select(*shared), typed.select(*shared))


def test_renaming_labels_changes_labels_only(spark, scratch):
    base = data_dir("sf0.001")
    renamed = f"{scratch}/renamed"
    os.makedirs(renamed)
    for t in ("raw_events", "param_registry"):
        spark.read.parquet(f"{base}/{t}.parquet").write.parquet(f"{renamed}/{t}.parquet")
    labels = spark.read.parquet(f"{base}/label_maps.parquet")
    labels.withColumn("label", F.concat(F.col("label"), F.lit(" (renamed)"))).write.parquet(f"{renamed}/label_maps.parquet")
    before = ev.recode_values(spark, base)
    after = ev.recode_values(spark, renamed)
    cols = ["event_name", "currency_name", "spent_to", "mini_game_ri", "menu_name", "where_its_spent", "character_name"]
    undo = after.select(*[F.regexp_replace(F.col(c), r" \(renamed\)$", "").alias(c) if c in cols else F.col(c) for c in after.columns])
    assert same_rows(undo, before)


def test_kpis_on_empty_input(spark, scratch):
    base = write_tables(spark, f"{scratch}/empty", [])
    k = rq.kpi_summary(spark, base).collect()
    assert len(k) == 1
    row = k[0]
    assert row["from_date"] is None and row["to_date"] is None
    assert all(row[c] == 0 for c in row.asDict() if c not in ("from_date", "to_date"))
    assert mq.sessions_mart(spark, base).count() == 0
    assert [r["retention_pct"] for r in rq.retention(spark, base).collect()] == [0.0, 0.0, 0.0]


def test_subject_views_hold_their_filters(spark):
    base = data_dir("sf0.001")
    summary = {r["view"]: r for r in jobs.subject_views(spark, base).collect()}
    assert set(summary) == {
        "sessions", "players", "character", "questions", "mini_games", "crystal_and_energy", "shop_and_gold", "ads", "technical",
    }
    views = {name: spark.read.parquet(r["path"]) for name, r in summary.items()}
    assert views["sessions"].where(F.col("inferred_session_id").isNull()).count() == 0
    assert views["shop_and_gold"].where(F.col("currency_name") != "Gold").count() == 0
    assert views["ads"].where(F.col("ad_unit_id").isNull()).count() == 0
    assert "user_status" in views["players"].columns


def test_csv_exports_follow_their_headers(spark):
    base = data_dir("sf0.001")
    headers = spark.read.parquet(f"{base}/export_headers.parquet")
    out = {r["export_name"]: r for r in jobs.csv_mart_export(spark, base).collect()}
    for name, r in out.items():
        expected = [x.column_name for x in headers.where(F.col("export_name") == name).orderBy("position").collect()]
        written = spark.read.option("header", True).csv(r["path"]).columns
        assert written == expected if name in jobs.CONFORMED else written and not expected
        assert r["rows"] > 0


def test_heatmap_is_the_zero_filled_pivot_of_the_matrix(spark):
    base = data_dir("sf0.001")
    long = {
        (r.character_name, f"T{r.current_tier}-Q{r.current_question_index}"): r.wrong_answer_ratio
        for r in rq.wrong_answer_matrix(spark, base).collect()
    }
    wide = rq.wrong_answer_heatmap(spark, base)
    rows = wide.collect()
    names = [r.character_name for r in rows]
    assert names == sorted(names, key=lambda n: (n.lower(), n))
    cells = [c for c in wide.columns if c != "character_name"]
    assert {k[1] for k in long} == set(cells)
    for r in rows:
        for c in cells:
            assert r[c] == long.get((r.character_name, c), 0.0)
