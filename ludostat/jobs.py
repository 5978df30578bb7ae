"""One function per job or query, each taking a session and the folder of input tables.

Every function reads the raw tables it needs from ``<tables_root>/<name>.parquet``
and returns a DataFrame. Jobs that write (refreshes, sinks, streams) keep their
files in a fresh folder under the session's checkpoint folder, which on a cluster
is shared storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludostat.operators import profile, quality
from ludostat.operators.numbering import ensure_checkpoint_dir
from ludostat.plans import active_games, agreement, analysis, catalog, ccu, enrichment, reduced, refresh, repair, served_views, star, trends, views
from ludostat.schemas import LOAD_ORDER
from ludostat.sources import catalog_files, csv_repair, csv_text, files, keyed_json, one_file
from ludostat.sources.tables import read_table


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one job's files, under the session's checkpoint folder."""
    ensure_checkpoint_dir(spark)
    return f"{spark.sparkContext.getCheckpointDir().rstrip('/')}/ludostat-{name}-{uuid.uuid4().hex}"


def _written(df: DataFrame, table: str) -> DataFrame:
    """Store ``df`` as ``table`` in a new folder and continue from the stored rows."""
    folder = f"{work_folder(df.sparkSession, 'tables')}/{table}"
    files.write_table(df, folder)
    return df.sparkSession.read.parquet(folder)


def _shards(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "catalog_shards")


def _versions(spark: SparkSession, root: str) -> DataFrame:
    return catalog.latest_game_versions(_shards(spark, root))


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return catalog.clean_catalog(_shards(spark, root))


def _star(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return star.build_star(_clean(spark, root))


def warehouse(spark: SparkSession, root: str, k: int = enrichment.DEFAULT_K) -> dict[str, DataFrame]:
    """All eight warehouse tables built in one plan from the raw catalog and recorded calls."""
    tables = _star(spark, root)
    top = enrichment.top_k_games(tables["fact_game_statistics"], k)
    # At most k games are looked up, so only their calls are de-duplicated and parsed.
    calls = read_table(spark, root, "store_responses").join(F.broadcast(top.select("game_id")), "game_id", "left_semi")
    tables["fact_achievements"] = enrichment.mean_completion(enrichment.final_response(calls))
    return tables


# scanning and cleaning


def scan_keyed_json(spark: SparkSession, root: str) -> DataFrame:
    """All records of the readable files; the unreadable ones go to a quarantine table."""
    parsed = keyed_json.parsed_files(_shards(spark, root))
    _written(keyed_json.rejected(parsed).where("reason = 'bad_json'"), "unreadable_files")
    return keyed_json.numbered_records(parsed)


def game_key_column(spark: SparkSession, root: str) -> DataFrame:
    """Every record's game id; records with bad keys are also stored in a quarantine table."""
    rows = keyed_json.with_game_key(keyed_json.scan_keyed_json(_shards(spark, root)))
    _written(rows.filter(~F.col("key_ok")), "bad_key_records")
    return rows.select("src_pos", "record_key", "game_id", "key_ok")


def latest_game_versions(spark: SparkSession, root: str) -> DataFrame:
    return _versions(spark, root)


def sentinels_to_null(spark: SparkSession, root: str) -> DataFrame:
    return catalog.sentinels_to_null(_versions(spark, root))


def fill_unknown(spark: SparkSession, root: str) -> DataFrame:
    return catalog.fill_unknown(_versions(spark, root))


def clean_list_fields(spark: SparkSession, root: str) -> DataFrame:
    return catalog.clean_list_fields(_versions(spark, root))


def first_developer_publisher(spark: SparkSession, root: str) -> DataFrame:
    return catalog.first_developer_publisher(_versions(spark, root))


def zero_scores_to_null(spark: SparkSession, root: str) -> DataFrame:
    return catalog.zero_scores_to_null(_versions(spark, root))


def parse_release_date(spark: SparkSession, root: str) -> DataFrame:
    return catalog.release_dates(_versions(spark, root))


def clean_catalog(spark: SparkSession, root: str) -> DataFrame:
    return _clean(spark, root)


def duplicate_game_keys(spark: SparkSession, root: str) -> DataFrame:
    keyed = keyed_json.with_game_key(keyed_json.scan_keyed_json(_shards(spark, root)))
    return catalog.duplicate_game_keys(keyed)


def catalog_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return keyed_json.catalog_quarantine(_shards(spark, root))


# star schema


def dim_games(spark: SparkSession, root: str) -> DataFrame:
    return _written(star.dim_games(_clean(spark, root)), "dim_games")


def dim_developers(spark: SparkSession, root: str) -> DataFrame:
    return _written(star.dim_developers(_clean(spark, root)), "dim_developers")


def dim_publishers(spark: SparkSession, root: str) -> DataFrame:
    return _written(star.dim_publishers(_clean(spark, root)), "dim_publishers")


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    return _written(star.dim_date(_clean(spark, root)), "dim_date")


def dim_genres(spark: SparkSession, root: str) -> DataFrame:
    return _written(star.dim_genres(_clean(spark, root)), "dim_genres")


def bridge_game_genres(spark: SparkSession, root: str) -> DataFrame:
    return _written(_star(spark, root)["bridge_game_genres"], "bridge_game_genres")


def fact_game_statistics(spark: SparkSession, root: str) -> DataFrame:
    return _written(_star(spark, root)["fact_game_statistics"], "fact_game_statistics")


# enrichment


def top_k_games(spark: SparkSession, root: str, k: int = enrichment.DEFAULT_K) -> DataFrame:
    return enrichment.top_k_games(_star(spark, root)["fact_game_statistics"], k)


def final_response(spark: SparkSession, root: str) -> DataFrame:
    return enrichment.final_response(read_table(spark, root, "store_responses"))


def mean_completion(spark: SparkSession, root: str) -> DataFrame:
    return enrichment.mean_completion(final_response(spark, root))


def fact_achievements(spark: SparkSession, root: str) -> DataFrame:
    """The achievement fact, from the raw calls of the most played games, which are stored first."""
    top = top_k_games(spark, root).select("game_id")
    used = _written(read_table(spark, root, "store_responses").join(F.broadcast(top), "game_id", "left_semi"), "raw_responses")
    return _written(enrichment.mean_completion(enrichment.final_response(used)), "fact_achievements")


def enrichment_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return enrichment.enrichment_outcomes(read_table(spark, root, "store_responses"))


# views and analyses


def dashboard_view(spark: SparkSession, root: str) -> DataFrame:
    return views.dashboard_view(warehouse(spark, root))


def genre_view(spark: SparkSession, root: str) -> DataFrame:
    return views.genre_view(warehouse(spark, root))


def popularity_view(spark: SparkSession, root: str) -> DataFrame:
    return views.popularity_view(_star(spark, root))


def achievements_view(spark: SparkSession, root: str) -> DataFrame:
    return views.achievements_view(warehouse(spark, root))


def developer_view(spark: SparkSession, root: str) -> DataFrame:
    return views.developer_view(warehouse(spark, root))


def publisher_view(spark: SparkSession, root: str) -> DataFrame:
    return views.publisher_view(_star(spark, root))


def release_year_view(spark: SparkSession, root: str) -> DataFrame:
    return views.release_year_view(_star(spark, root))


def genre_year_trend(spark: SparkSession, root: str) -> DataFrame:
    return views.genre_year_trend(_star(spark, root))


def top_games_per_genre(spark: SparkSession, root: str) -> DataFrame:
    return views.top_games_per_genre(_star(spark, root))


def price_vs_players(spark: SparkSession, root: str) -> DataFrame:
    return analysis.price_vs_players(_star(spark, root)["fact_game_statistics"])


def players_price_fit(spark: SparkSession, root: str) -> DataFrame:
    return analysis.players_price_fit(_star(spark, root)["fact_game_statistics"])


def price_band_players(spark: SparkSession, root: str) -> DataFrame:
    return analysis.price_band_players(_star(spark, root)["fact_game_statistics"])


def _stored(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, root, f"stored_{t}") for t in LOAD_ORDER}


def stored_warehouse_views(spark: SparkSession, root: str) -> DataFrame:
    """The four analytical views over the tables of a stored warehouse."""
    return views.analytical_views(_stored(spark, root))


def warehouse_repair(spark: SparkSession, root: str) -> DataFrame:
    """Repair a stored warehouse, check it and publish it; each game's references after the repair."""
    wh = refresh.Warehouse(spark, work_folder(spark, "warehouse"))
    return repair.repair_warehouse(wh, _stored(spark, root), "repair")


# integrity checks


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_primary_key(warehouse(spark, root))


def check_unique_names(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_unique_names(warehouse(spark, root))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_not_null(warehouse(spark, root))


def check_foreign_key(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_foreign_key(warehouse(spark, root))


def warehouse_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.integrity_report(warehouse(spark, root))


def conform_schema(spark: SparkSession, root: str) -> DataFrame:
    """Store the eight tables in a database of their own under the declared layout; the columns as stored."""
    database = f"ludostat_{uuid.uuid4().hex}"
    refresh.create_tables(spark, database, f"{work_folder(spark, 'database')}")
    refresh.fill_tables(spark, database, warehouse(spark, root))
    return refresh.layout_rows(spark, database)


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    return ccu.orphan_references(
        _clean(spark, root), read_table(spark, root, "store_responses"), read_table(spark, root, "ccu_samples")
    )


# CSV exports


def scan_csv(spark: SparkSession, root: str) -> DataFrame:
    return csv_text.scan_csv(read_table(spark, root, "csv_exports"))


def check_csv_alignment(spark: SparkSession, root: str) -> DataFrame:
    return csv_text.check_csv_alignment(read_table(spark, root, "csv_exports"))


def csv_catalog_import(spark: SparkSession, root: str) -> DataFrame:
    """Store the typed records and, as a table of its own, what the import sets aside."""
    records = _written(csv_text.csv_catalog_records(read_table(spark, root, "csv_exports")), "csv_records")
    _written(csv_text.set_aside(records), "csv_quarantine")
    return _written(csv_text.imported(records), "csv_catalog")


def csv_record_repair(spark: SparkSession, root: str) -> DataFrame:
    """Store the typed import with the shifted records that could be recovered; every shifted record."""
    rows = _written(csv_text.scan_csv(read_table(spark, root, "csv_exports")), "csv_fields")
    repairs = _written(csv_repair.repaired_records(rows), "csv_repairs")
    records, recovered = csv_text.typed_records(rows), repairs.where("repaired")
    _written(csv_text.set_aside(records).join(recovered, ["file_id", "record_no"], "left_anti"), "csv_quarantine")
    _written(csv_text.imported(records).unionByName(recovered.drop("repaired")), "csv_catalog")
    return repairs


def csv_json_agreement(spark: SparkSession, root: str) -> DataFrame:
    return agreement.csv_json_agreement(read_table(spark, root, "csv_exports"), _clean(spark, root))


# profiling


def _flags(spark: SparkSession, root: str) -> DataFrame:
    return catalog.missing_field_flags(_versions(spark, root))


REPORTED_FIELDS = catalog.SCALAR_FIELDS + catalog.LIST_FIELDS


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    return profile.null_counts_from_flags(_flags(spark, root), REPORTED_FIELDS)


def null_fractions(spark: SparkSession, root: str) -> DataFrame:
    return profile.null_fractions_from_flags(_flags(spark, root), REPORTED_FIELDS)


def drop_sparse_columns(spark: SparkSession, root: str) -> DataFrame:
    return profile.sparse_column_report(_flags(spark, root), REPORTED_FIELDS)


def reduced_catalog(spark: SparkSession, root: str) -> DataFrame:
    table, names = reduced.write_reduced_catalog(_versions(spark, root), work_folder(spark, "reduced"))
    return reduced.field_values(table, names)


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile.table_profile(_clean(spark, root))


def head_rows(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return _clean(spark, root).select("src_pos", "game_id", "name").orderBy("src_pos").limit(n)


def select_by_type(spark: SparkSession, root: str, kind: str = "text") -> DataFrame:
    """The columns of the cleaned catalog of one kind, from its profile pass."""
    clean = _clean(spark, root)
    wanted = [name for _, name in profile.columns_of_kind(clean, kind)]
    prof = profile.table_profile(clean)
    return prof.filter(F.col("column_name").isin(wanted)).select(
        "ordinal", "column_name", F.lit(kind).alias("kind")
    )


# player counts


def _samples(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ccu_samples")


def ccu_daily_peaks(spark: SparkSession, root: str) -> DataFrame:
    return ccu.ccu_daily_peaks(_samples(spark, root))


def ccu_sample_quality(spark: SparkSession, root: str) -> DataFrame:
    return ccu.ccu_sample_quality(_samples(spark, root))


def ccu_top_games_daily(spark: SparkSession, root: str) -> DataFrame:
    return ccu.ccu_top_games_daily(ccu.ccu_daily_peaks(_samples(spark, root)))


def approx_daily_active_games(spark: SparkSession, root: str) -> DataFrame:
    return ccu.daily_active_games(_samples(spark, root))


def active_games_rolling(spark: SparkSession, root: str) -> DataFrame:
    """Summarize all samples by day, then count each period's games from the summaries."""
    folder = work_folder(spark, "active-games")
    active_games.add_samples(_samples(spark, root), folder)
    return active_games.active_games(active_games.daily_summaries(spark, folder))


def approx_ccu_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return ccu.ccu_percentiles(_samples(spark, root))


def approx_heavy_games(spark: SparkSession, root: str) -> DataFrame:
    return ccu.heavy_games(_samples(spark, root))


def genre_player_trend(spark: SparkSession, root: str) -> DataFrame:
    return trends.genre_player_trend(_clean(spark, root), _samples(spark, root))


def players_by_price_period(spark: SparkSession, root: str) -> DataFrame:
    keyed = keyed_json.with_game_key(keyed_json.scan_keyed_json(_shards(spark, root))).filter("key_ok")
    return trends.players_by_price_period(_written(trends.price_periods(keyed), "price_history"), _samples(spark, root))


def peak_ccu_merge(spark: SparkSession, root: str) -> DataFrame:
    """Load the game fact, then raise its peaks to what the live samples show."""
    wh = refresh.Warehouse(spark, work_folder(spark, "warehouse"))
    refresh.truncate_reload(wh, "fact_game_statistics", _star(spark, root)["fact_game_statistics"], "catalog")
    return refresh.merge_observed_peaks(wh, _samples(spark, root), "samples")


# jobs that write


def catalog_star_build(spark: SparkSession, root: str) -> DataFrame:
    wh = refresh.Warehouse(spark, work_folder(spark, "warehouse"))
    return refresh.catalog_star_build(wh, _shards(spark, root), "run")


def catalog_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Build and publish the star schema from the catalog files in ``folder``; the games with their source file."""
    wh = refresh.Warehouse(spark, work_folder(spark, "warehouse"))
    shards = catalog_files.read_catalog_files(spark, folder)
    refresh.publish_catalog(wh, shards, "run")
    games = catalog.clean_versions(catalog.latest_game_versions(shards), keep=("shard_id", "exported_at"))
    return games.select(
        "game_id", "shard_id", "exported_at", "name", "release_date", "developer_name", "publisher_name", "genres",
        "price", "discount", "peak_ccu",
    )


def catalog_from_one_file(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Build and publish the star schema from one catalog file of any size; its games.

    A file that is not exactly one valid JSON object raises ``CatalogFileError``, and the tables
    published before in the warehouse at ``root`` stay.
    """
    wh = refresh.Warehouse(spark, root or work_folder(spark, "warehouse"))
    run_id = uuid.uuid4().hex
    shards = one_file.read_large_catalog(spark, path, f"{wh.root}/runs/{run_id}")
    refresh.publish_catalog(wh, shards, run_id, all_readable=True)
    return catalog.clean_catalog(shards).select(
        "game_id", "src_pos", "name", "release_date", "about_the_game", "developer_name", "publisher_name", "genres",
        "price", "discount", "peak_ccu",
    )


def achievement_enrichment(spark: SparkSession, root: str) -> DataFrame:
    wh = refresh.Warehouse(spark, work_folder(spark, "warehouse"))
    refresh.catalog_star_build(wh, _shards(spark, root), "run")
    return refresh.achievement_enrichment(wh, read_table(spark, root, "store_responses"), "run")


def warehouse_reload(spark: SparkSession, root: str) -> DataFrame:
    wh = refresh.Warehouse(spark, work_folder(spark, "warehouse"))
    refresh.catalog_star_build(wh, _shards(spark, root), "run")
    refresh.achievement_enrichment(wh, read_table(spark, root, "store_responses"), "run")
    return refresh.warehouse_reload(wh, "run")


def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    wh = refresh.Warehouse(spark, work_folder(spark, "warehouse"))
    return refresh.full_refresh(wh, _shards(spark, root), read_table(spark, root, "store_responses"), "run")


def refresh_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """A refresh stopped after its first stage, then started again with the same run id."""
    wh = refresh.Warehouse(spark, work_folder(spark, "warehouse"))
    shards, responses = _shards(spark, root), read_table(spark, root, "store_responses")
    refresh.full_refresh(wh, shards, responses, "run", stop_after="catalog_star_build")
    return refresh.full_refresh(wh, shards, responses, "run")


def publish_views(spark: SparkSession, root: str) -> DataFrame:
    wh = refresh.Warehouse(spark, work_folder(spark, "warehouse"))
    refresh.full_refresh(wh, _shards(spark, root), read_table(spark, root, "store_responses"), "run")
    return refresh.publish_views(wh)


def sql_views_after_reload(spark: SparkSession, root: str) -> DataFrame:
    """The genre view as another session reads it after two loads, the second with achievement calls."""
    wh = refresh.Warehouse(spark, work_folder(spark, "warehouse"))
    calls = read_table(spark, root, "store_responses")
    for version, known in (("without-calls", calls.where("false")), ("with-calls", calls)):
        refresh.full_refresh(wh, _shards(spark, root), known, version)
        served_views.serve_views(wh)
    return spark.newSession().table("genre_view")


def csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    return files.csv_round_trip(star.dim_games(_clean(spark, root)), work_folder(spark, "csv"))


def tables_round_trip(spark: SparkSession, root: str) -> DataFrame:
    return files.tables_round_trip(_star(spark, root), work_folder(spark, "tables"))


def truncate_reload(spark: SparkSession, root: str) -> DataFrame:
    """Load dim_genres into a warehouse twice; the stored rows equal one load."""
    wh = refresh.Warehouse(spark, work_folder(spark, "warehouse"))
    genres = star.dim_genres(_clean(spark, root))
    refresh.truncate_reload(wh, "dim_genres", genres, "v1")
    return refresh.truncate_reload(wh, "dim_genres", genres, "v2")
