"""Batch jobs: enrich once, write the marts, the report datasets and the file exports.

Each job first writes the columns that it needs of the typed event frame as a table in
its work folder. That cuts the lineage, so every mart scans a narrow, already-typed table
instead of re-parsing the nested export, and a lost executor recomputes from the written
table instead of from the raw files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.functions.params import distinct_names, quoted, typed_columns_from_bags
from playpulse.operators import activity, bi, daily, enrich, flatten, kpis, questions, refresh, reports, sessions, users
from playpulse.plans.context import Inputs
from playpulse.sources import files, shards
from playpulse.sources.tables import remove_path, work_dir


def kept(df: DataFrame, path: str) -> DataFrame:
    """Write a frame that several results need, and read it back (a lineage cut)."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


#: What the marts and reports take of the typed events, besides the onboarding flags.
EVENT_COLUMNS = (
    *("event_timestamp", "event_bundle_sequence_id", "batch_event_index", "event_name", "event_label", "utc_date"),
    *("user_pseudo_id", "event_previous_timestamp", "event_server_timestamp_offset", "platform", "device", "geo", "app_info"),
    *("ga_session_id", "character_name", "current_tier", "current_qi", "answered_wrong", "menu_name", "mini_game_ri"),
    *("currency_name", "spent_to", "where_its_spent", "earned_amount", "spent_amount", "gold", "tutorial_video", "wecolme_video"),
    *("ad_id", "ad_unit_id", "ad_network", "ad_placement", "ad_reward_type", "ad_instance", "ad_error_code"),
)
#: The fields that they take of the structs among these.
STRUCT_FIELDS = {
    "device": (
        *("mobile_marketing_name", "operating_system", "operating_system_version", "language"),
        *("is_limited_ad_tracking", "time_zone_offset_seconds"),
    ),
    "geo": ("country",),
    "app_info": ("install_source", "version"),
}


def materialise_events(i: Inputs, path: str) -> DataFrame:
    """The columns of the typed event frame that marts and reports take, written once."""
    columns = dict.fromkeys([*EVENT_COLUMNS, *i.config.onboarding_flags])
    parts = {c: F.struct(*[f"{c}.{field}" for field in fields]).alias(c) for c, fields in STRUCT_FIELDS.items()}
    return kept(i.wide_events.select(*[parts.get(c, c) for c in columns]), path)


def mart(i: Inputs, name: str, ev: DataFrame, measures: DataFrame | None = None, written: bool = False) -> DataFrame:
    """One mart over typed events; ``measures`` are the user measures, if they are there already.
    ``written`` tells that the events are read from a table of theirs."""
    cfg, vocab = i.config, i.vocab
    if name in ("users", "users_meta") and measures is None:
        measures = users.user_measures(ev, vocab, cfg)
    marts = {
        "sessions": lambda: sessions.sessions_mart(ev, vocab, cfg),
        "users": lambda: users.users_mart(measures),
        "users_meta": lambda: users.users_meta(measures),
        "questions": lambda: questions.questions_mart(ev, vocab, cfg),
        "ads": lambda: enrich.ads_mart(ev, vocab, cfg),
        "daily": lambda: daily.daily_mart(ev, cfg),
        "technical": lambda: enrich.technical_events(ev, vocab, config=cfg, written=written),
        "most_active": lambda: reports.most_active_users(ev, 100, cfg),
    }
    if name not in marts:
        raise ValueError(f"unknown mart {name!r}; expected one of {sorted(marts)}")
    return marts[name]()


def mart_frames(i: Inputs, work: str) -> dict[str, DataFrame]:
    """All marts as lazy frames over an event table and user measures written to ``work``."""
    ev = materialise_events(i, f"{work}/events")
    measures = kept(users.user_measures(ev, i.vocab, i.config), f"{work}/users")
    return {name: mart(i, name, ev, measures, written=True) for name in CONTROL_COLUMNS}


def _union(parts) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _write_all(frames: dict[str, DataFrame], root: str, spark: SparkSession) -> DataFrame:
    parts = []
    for name, df in frames.items():
        path = f"{root}/{name}"
        rows = kept(df, path).agg(F.count("*").alias("rows"))
        parts.append(rows.select(F.lit(name).alias("table"), "rows", F.lit(path).alias("path")))
    return _union(parts)


def build_marts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the sessions, users, users-meta, questions, ads, daily, technical and most-active
    tables; returns one row per table with its row count and location."""
    i, work = Inputs(spark, base_dir), work_dir(spark, "marts-work")
    written = _write_all(mart_frames(i, work), out_dir or work_dir(spark, "marts"), spark)
    remove_path(spark, work)
    return written


#: The column of each mart whose total tells whether two builds agree.
CONTROL_COLUMNS = {
    "sessions": "Ads_Watched_Count",
    "users": "total_questions_answered",
    "users_meta": "second_day_active",
    "questions": "question_started",
    "ads": "current_question_index",
    "daily": "unique_users",
    "technical": "event_server_delay_seconds",
    "most_active": "total_session_seconds",
}


def _landed_since(spark: SparkSession, base_dir: str, start_date: str, landed: str | None, work: str) -> Inputs:
    """The events and shards since a date, from a table of landed shards; without one, those shards are landed first."""
    if landed is None:
        landed = f"{work}/landed"
        shards.write_shards(shards.landable_rows(Inputs(spark, base_dir).raw, start_date), landed)
    return Inputs(spark, base_dir, landed=landed, since=start_date)


def marts_since(
    spark: SparkSession,
    base_dir: str,
    start_date: str = "2026-03-16",
    landed: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Build every mart from the events and shards since a date; one row per mart with a control total.

    ``landed`` is a table of landed shards; without one, the shards since the date are landed first.
    """
    work, out = work_dir(spark, "marts-work"), out_dir or work_dir(spark, "marts")
    _write_all(mart_frames(_landed_since(spark, base_dir, start_date, landed, work), work), out, spark)
    remove_path(spark, work)
    return _union(
        spark.read.parquet(f"{out}/{name}").agg(F.count("*").alias("row_count"), F.sum(column).cast("double").alias("total"))
        .select(F.lit(name).alias("mart"), "row_count", F.coalesce("total", F.lit(0.0)).alias("control_total"))
        for name, column in CONTROL_COLUMNS.items()
    )


def mart_since(
    spark: SparkSession,
    base_dir: str,
    name: str = "ads",
    start_date: str = "2026-03-16",
    landed: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Write one mart from the events and shards since a date, as ``marts_since`` does, and no other; returns it.

    Only the columns that the mart needs are read, and no event table is written for it.
    """
    work, out = work_dir(spark, "mart-work"), out_dir or work_dir(spark, "marts")
    i = _landed_since(spark, base_dir, start_date, landed, work)
    written = kept(mart(i, name, i.events), f"{out}/{name}")
    remove_path(spark, work)
    return written


#: How the columns of each bag's parameters begin in the complete event table.
NEW_PREFIX = {"event": "event_params__", "user": "user__", "item": "item_params__"}


def complete_event_table(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the enriched event table with a typed column for every parameter key of the data, declared or not.

    Returns what the undeclared ones hold: for each key and event, the rows with a value and the
    number of different values, counted in the written table.
    """
    i, out = Inputs(spark, base_dir), out_dir or work_dir(spark, "complete-events")
    registry = flatten.complete_param_registry(i.raw, i.tables.param_registry).where("is_new")
    new = registry.orderBy("param_scope", "param_key").collect()  # one row for each column that it adds
    # Plain names until the end: keys can hold any character.
    columns = [f"new_param_{n}" for n in range(len(new))]
    wanted = [(flatten.BAG_OF[r.param_scope], r.param_key, r.value_type, c) for r, c in zip(new, columns, strict=True)]
    declared = {f"event_params__{k}": k for k in i.registry.keys() if f"event_params__{k}" not in enrich.EVENT_TABLE}
    names = distinct_names([NEW_PREFIX[r.param_scope] + r.param_key.replace(".", "__") for r in new], [*enrich.EVENT_TABLE, *declared])
    more = declared | dict(zip(names, columns, strict=True))
    shown = {*enrich.EVENT_TABLE.values(), *more.values()}
    enriched = enrich.enriched_rows(typed_columns_from_bags(i.raw, wanted), i.registry, i.vocab, i.config, shown.__contains__)
    table = kept(enrich.event_table(enriched, more), out)

    def value(name: str, kind: str) -> Column:
        return (quoted(name) + 0.0 if kind == "double" else quoted(name)).cast("string")  # 0.0 and -0.0 are one value

    cells = [F.struct(F.lit(n).alias("column"), value(c, r.value_type).alias("value")) for n, (r, c) in enumerate(zip(new, names, strict=True))]
    schema = "column int, param_scope string, param_key string"
    keys = spark.createDataFrame([(n, r.param_scope, r.param_key) for n, r in enumerate(new)], schema)
    held = table.select("event_name", F.inline(F.array(*cells) if cells else F.from_json(F.lit("[]"), "array<struct<column:int,value:string>>")))
    values = held.where("value is not null").groupBy("column", "event_name", "value").agg(F.count("*").alias("rows"))
    counts = values.groupBy("column", "event_name").agg(F.sum("rows").alias("filled_rows"), F.count("*").alias("distinct_values"))
    return counts.join(F.broadcast(keys), "column").select("param_scope", "param_key", "event_name", "filled_rows", "distinct_values")


def report_frames(i: Inputs, work: str, as_of: str) -> dict[str, DataFrame]:
    """The report datasets as lazy frames over an event table and question ratios written to ``work``."""
    cfg, vocab = i.config, i.vocab
    ev = materialise_events(i, f"{work}/events")
    ratios = kept(questions.question_ratios(ev, vocab, cfg), f"{work}/ratios")
    long = sessions.long_sessions(sessions.session_measures(ev, vocab, cfg), cfg)
    newest = reports.newest_users(ev)
    theirs = ev.join(newest.select("user_pseudo_id"), "user_pseudo_id", "left_semi")
    return {
        "kpi_summary": kpis.kpi_summary(ev, cfg),
        "retention": kpis.retention(ev, cfg.retention_days),
        "newest_users": users.with_measures(newest, users.user_measures(theirs, vocab, cfg)),
        "latest_technical_events": reports.latest_technical_events(
            enrich.technical_events(ev, vocab, keep_order=True, config=cfg, written=True)
        ),
        "most_active_users": reports.most_active_users(ev, 100, cfg),
        "wrong_answer_matrix": reports.ratio_matrix(ratios, "wrong_answer_ratio"),
        "ads_matrix": reports.ratio_matrix(ratios, "ads_watch_ratio"),
        "item_matrix": reports.item_matrix(ratios),
        "daily_series": reports.daily_series(daily.daily_activity(ev, cfg)),
        "cumulative_users": daily.cumulative_users(ev),
        "session_duration_histogram": reports.session_duration_histogram(ev, 1.0, cfg),
        "churn_last_events": reports.churn_last_events(users.user_last_event(ev, cfg), as_of),
        "session_exit_events": reports.session_exit_events(long),
    }


def report_datasets(spark: SparkSession, base_dir: str, out_dir: str | None = None, as_of: str = "2026-04-13") -> DataFrame:
    """Write the KPI record, top lists and each chart's table; one summary row per dataset.
    Churn is counted as of a date."""
    i, work = Inputs(spark, base_dir), work_dir(spark, "reports-work")
    written = _write_all(report_frames(i, work, as_of), out_dir or work_dir(spark, "reports"), spark)
    remove_path(spark, work)
    return written


#: Report page -> its datasets: the report dataset each shows, and the columns that number its rows.
PAGES = {
    "index": {},
    "users": {
        "users_per_day": ("users", ["event_date"]),
        "new_users_per_day": ("new_users", ["event_date"]),
        "user_last_event": ("churn_last_events", ["last_event_name"]),
        "new_users": ("newest_users", ["rank"]),
    },
    "sessions": {
        "sessions_per_day": ("sessions", ["event_date"]),
        "session_duration_histogram": ("session_duration_histogram", ["bin_start"]),
        "session_last_event": ("session_exit_events", ["last_event_name"]),
    },
    "questions": {
        "wrong_answer_matrix": ("wrong_answer_matrix", [*reports.MATRIX_KEYS]),
        "ads_matrix": ("ads_matrix", [*reports.MATRIX_KEYS]),
        "item_matrix": ("item_matrix", ["item", *reports.MATRIX_KEYS]),
    },
    "ads": {"ads_per_day": ("ads", ["event_date"])},
    "technical": {"latest_technical_events": ("latest_technical_events", ["rank"])},
}


def report_pages(spark: SparkSession, base_dir: str, out_dir: str | None = None, as_of: str = "2026-04-13") -> DataFrame:
    """Write the datasets of each report page as tables ``<page>_<dataset>``; returns all their cells."""
    data, out = work_dir(spark, "reports"), out_dir or work_dir(spark, "pages")
    report_datasets(spark, base_dir, data, as_of)

    def dataset(name: str) -> DataFrame:
        if name in dict(reports.SERIES):
            series = spark.read.parquet(f"{data}/daily_series")
            return series.where(F.col("series") == F.lit(name)).select("event_date", "value")
        return spark.read.parquet(f"{data}/{name}")

    cells = []
    for page, shown in PAGES.items():
        for name, (source, keys) in {"kpis": ("kpi_summary", ["from_date"]), **shown}.items():
            table = kept(dataset(source), f"{out}/{page}_{name}")
            cells.append(reports.cells(table, keys).select(F.lit(page).alias("page"), F.lit(name).alias("dataset"), "*"))
    remove_path(spark, data)
    return _union(cells)


def item_heatmaps(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write a zero-filled heatmap per item, characters by questions; returns all their cells."""
    i, out, work = Inputs(spark, base_dir), out_dir or work_dir(spark, "heatmaps"), work_dir(spark, "heatmaps-work")
    long = kept(reports.item_matrix(questions.question_ratios(i.events, i.vocab, i.config)), work)
    columns, cells = reports.heatmap_columns(long), []
    for item, _ in reports.ITEM_RATIOS:
        wide = reports.wide_matrix(long.where(F.col("item") == F.lit(item)), "mean_ratio", columns)
        cells.append(reports.heatmap_cells(kept(wide, f"{out}/{item}")).select(F.lit(item).alias("item"), "*"))
    remove_path(spark, work)
    return _union(cells)


def event_table_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the enriched event table as headed CSV files; returns it read back."""
    i, out = Inputs(spark, base_dir), out_dir or work_dir(spark, "event-table")
    shown = {*enrich.EVENT_TABLE.values()}
    table = enrich.event_table(enrich.enriched_rows(i.raw, i.registry, i.vocab, i.config, shown.__contains__))
    files.write_csv(table, out)
    return files.read_csv(spark, out, table.schema)


def refresh_sessions(spark: SparkSession, base_dir: str, cut_date: str = "2026-03-31", folder: str | None = None) -> DataFrame:
    """Bring the session table kept in ``folder`` up to the shards of a date, then to all shards;
    returns it with what the second step did to each session."""
    i, folder = Inputs(spark, base_dir), folder or work_dir(spark, "session-table")
    offered = shards.landable_rows(i.raw)
    refresh.refresh_sessions(offered.where(F.col("shard_date") <= F.lit(cut_date).cast("date")), i.registry, folder, i.config)
    return refresh.refresh_sessions(offered, i.registry, folder, i.config)


def refresh_retention(spark: SparkSession, base_dir: str, cut_date: str = "2026-03-31", folder: str | None = None) -> DataFrame:
    """Bring the masks of active days kept in ``folder`` up to the shards of a date, then to all shards;
    returns the retention that they give. The second step reads no event of the first."""
    i, folder = Inputs(spark, base_dir), folder or work_dir(spark, "active-days")
    offered = shards.landable_rows(i.raw)
    activity.refresh_masks(offered.where(F.col("shard_date") <= F.lit(cut_date).cast("date")), folder)
    return activity.retention(activity.refresh_masks(offered, folder), i.config.retention_days)


#: Exports with a target header; the other marts are written as they are.
CONFORMED = ("sessions", "daily", "technical", "users_meta")


def csv_mart_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every mart as headed CSV, conformed to its target header if it has one (arrays as
    JSON); returns per export the rows and columns read back from the files."""
    i, work, root = Inputs(spark, base_dir), work_dir(spark, "csv-work"), out_dir or work_dir(spark, "csv")
    parts = []
    for name, df in mart_frames(i, work).items():
        path = f"{root}/{name}"
        if name in CONFORMED:
            df = files.conform(df, files.header_columns(i.tables.export_headers, name))
        files.write_csv(df, path)
        back = files.read_csv(spark, path)
        parts.append(
            back.agg(F.count("*").alias("rows")).select(
                F.lit(name).alias("export_name"), "rows", F.lit(len(back.columns)).alias("columns"), F.lit(path).alias("path")
            )
        )
    remove_path(spark, work)
    return _union(parts)


def bi_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """The enriched events renamed and ordered for BI tools."""
    i = Inputs(spark, base_dir)
    return bi.bi_projection(enrich.enrich_events(i.raw, i.registry, i.vocab, i.config, bi.is_shown))


def subject_views(spark: SparkSession, base_dir: str, out_dir: str | None = None, as_of: str = "2026-04-13") -> DataFrame:
    """Write the nine subject views of the BI table, players as of a date; one row per view with its size."""
    i, work = Inputs(spark, base_dir), work_dir(spark, "views-work")
    table = bi.bi_projection(enrich.enrich_events(i.raw, i.registry, i.vocab, i.config, bi.is_in_a_view))
    table = kept(table.select(*[c for c in table.columns if bi.is_in_a_view(c)]), work)
    views = bi.subject_views(table, users.user_lifecycle(i.events, as_of, i.config))
    written = _write_all(views, out_dir or work_dir(spark, "views"), spark).withColumnRenamed("table", "view")
    remove_path(spark, work)
    return written
