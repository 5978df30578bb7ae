"""The daily refresh: build, enrich, check, load and publish, restartable at any point.

Storage layout under a warehouse root (any Hadoop-compatible path):

- ``runs/<run_id>/staged/<table>/<attempt>``: each staged table of a refresh run. An
  attempt folder counts only once Spark committed it (``_SUCCESS``); a restarted run
  reuses a committed attempt instead of rebuilding it.
- ``tables/<table>/<attempt>``: loaded tables, conformed to the declared layout.
- ``manifests/<run_id>``: one small table naming the loaded folder of each warehouse
  table. Readers take the newest committed manifest, so switching from the old set
  of tables to the new one is a single commit and nobody sees a mix.

Nothing is ever overwritten in place; every write goes to a new attempt folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludostat.operators.quality import integrity_report
from ludostat.plans import catalog, ccu, enrichment, star, views
from ludostat.schemas import DEPENDENTS, FOREIGN_KEYS, LOAD_ORDER, WAREHOUSE_LAYOUT
from ludostat.sources import keyed_json, store_api
from ludostat.sources.files import (
    bucket_of,
    buckets_of_path,
    buckets_path,
    is_committed,
    kept,
    list_folders,
    new_folder,
    write_buckets,
    write_table,
)
from ludostat.sources.one_file import CatalogFileError

VIEW_BUILDERS = {
    "dashboard_view": views.dashboard_view,
    "genre_view": views.genre_view,
    "popularity_view": views.popularity_view,
    "achievements_view": views.achievements_view,
}


# Live player counts change the game fact between loads, so it is stored in buckets of game_id.
FACT_BUCKETS = 16


class IntegrityError(RuntimeError):
    """A staged warehouse failed its checks; nothing was published."""


class ReloadError(RuntimeError):
    """A staged table was missing or unusable; the previous tables were kept."""


class Warehouse:
    """A warehouse root folder with staged runs, loaded tables and manifests."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # staged tables of one run
    def _stage_parent(self, run_id: str, table: str) -> str:
        return f"{self.root}/runs/{run_id}/staged/{table}"

    def staged_folder(self, run_id: str, table: str) -> str | None:
        parent = self._stage_parent(run_id, table)
        for name in list_folders(self.spark, parent):
            folder = f"{parent}/{name}"
            if is_committed(self.spark, folder):
                return folder
        return None

    def staged(self, run_id: str, table: str) -> DataFrame | None:
        folder = self.staged_folder(run_id, table)
        return None if folder is None else self.spark.read.parquet(folder)

    def stage(self, run_id: str, table: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the run's staged ``table`` unless a committed copy exists."""
        existing = self.staged(run_id, table)
        if existing is not None:
            return existing
        folder = new_folder(self._stage_parent(run_id, table), "attempt")
        write_table(df, folder)
        return self.spark.read.parquet(folder)

    # manifests and loaded tables
    def manifest_versions(self) -> list[str]:
        """Published versions in the order of their commits."""
        return list(self._manifests())

    def _manifests(self) -> dict[str, str]:
        """Each published version's manifest folder, named ``<commit number>-<version>``."""
        parent = f"{self.root}/manifests"
        folders = [f for f in sorted(list_folders(self.spark, parent)) if is_committed(self.spark, f"{parent}/{f}")]
        return {f.partition("-")[2]: f"{parent}/{f}" for f in folders}

    def manifest(self, version: str | None = None) -> list:
        """One version's tables in load order, by default the last committed one's."""
        manifests = self._manifests()
        chosen = version if version is not None else next(reversed(manifests), None)
        if chosen not in manifests:
            return []
        return self.spark.read.parquet(manifests[chosen]).orderBy("load_order").collect()

    def current_tables(self) -> dict[str, DataFrame]:
        """The published tables; empty tables of the declared layout before any load."""
        rows = self.manifest()
        if not rows:
            return {t: empty_table(self.spark, t) for t in LOAD_ORDER}
        return {r["table_name"]: self.spark.read.parquet(r["path"]) for r in rows}

    def write_manifest(self, version: str, entries: list[tuple[str, int, str, str, int | None]]) -> None:
        df = self.spark.createDataFrame(
            entries, "table_name string, load_order int, path string, status string, row_count bigint"
        )
        manifests = self._manifests()
        if version in manifests:
            raise ReloadError(f"version {version} has been published already")
        last = next(reversed(manifests.values()), "/0-").rpartition("/")[2]
        commit = int(last.partition("-")[0]) + 1
        df.coalesce(1).write.mode("errorifexists").parquet(f"{self.root}/manifests/{commit:012d}-{version}")


def empty_table(spark: SparkSession, table: str) -> DataFrame:
    ddl = ", ".join(f"{c} {t}" for c, t in WAREHOUSE_LAYOUT[table])
    return spark.createDataFrame([], ddl)


def conform_schema(df: DataFrame, table: str) -> DataFrame:
    """Columns by name, in declared order and type; values that do not fit raise.

    The fit check counts values that are present but fail the cast, in one pass.
    """
    layout = WAREHOUSE_LAYOUT[table]
    missing = [c for c, _ in layout if c not in df.columns]
    if missing:
        raise ValueError(f"{table} lacks columns {missing}")
    misfits = df.agg(*[
        F.count_if(F.col(c).isNotNull() & F.col(c).try_cast(t).isNull()).alias(c) for c, t in layout
    ]).first()
    bad = [c for c, _ in layout if misfits[c]]
    if bad:
        raise ValueError(f"{table}: values of {bad} do not fit the declared types")
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in layout])


def create_tables(spark: SparkSession, database: str, location: str) -> None:
    """Create the database and each warehouse table that it lacks, with the declared layout."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    for table, layout in WAREHOUSE_LAYOUT.items():
        columns = ", ".join(f"{c} {t}" for c, t in layout)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{table} ({columns}) USING parquet LOCATION '{location}/{table}'")


def fill_tables(spark: SparkSession, database: str, tables: dict[str, DataFrame]) -> None:
    """Append each table's rows to its stored table, by column name.

    All values are checked against the declared types before the first row is written.
    """
    fitting = {table: conform_schema(kept(tables[table], table), table) for table in LOAD_ORDER}
    for table, df in fitting.items():
        columns = spark.table(f"{database}.{table}").columns
        df.select(*columns).write.insertInto(f"{database}.{table}")


def layout_rows(spark: SparkSession, database: str) -> DataFrame:
    """(table_name, ordinal, column_name, data_type) of every column of the stored warehouse tables."""
    rows = []
    for table in LOAD_ORDER:
        for i, f in enumerate(spark.table(f"{database}.{table}").schema.fields, start=1):
            rows.append((table, i, f.name, f.dataType.simpleString()))
    return spark.createDataFrame(rows, "table_name string, ordinal int, column_name string, data_type string")


STAR_AND_QUARANTINE = star.STAR_TABLES + ["catalog_quarantine"]


def catalog_star_build(
    wh: Warehouse, files: DataFrame, run_id: str, parse: Callable[[DataFrame], DataFrame] = keyed_json.parsed_files
) -> DataFrame:
    """Stage the seven star tables (and the scan's quarantine) of a run; row counts.

    A table already committed for this run is reused, so a stopped build resumes. ``parse`` reads
    the files' bodies, once for all tables.
    """
    missing = [t for t in STAR_AND_QUARANTINE if wh.staged_folder(run_id, t) is None]
    if missing:
        parsed = parse(files)
        tables = star.build_star(catalog.clean_versions(catalog.latest_of_parsed(parsed)))
        tables["catalog_quarantine"] = keyed_json.rejected(parsed)
        for t in STAR_AND_QUARANTINE:
            if t in missing:
                wh.stage(run_id, t, tables[t])
    counts = [(t, wh.staged(run_id, t).count()) for t in star.STAR_TABLES]
    return wh.spark.createDataFrame(counts, "table_name string, row_count bigint")


def publish_catalog(wh: Warehouse, files: DataFrame, run_id: str, all_readable: bool = False) -> None:
    """Build and publish the star schema of catalog files, before any game has been looked up.

    With ``all_readable`` a single unreadable body stops the job, and nothing is published.
    """
    catalog_star_build(wh, files, run_id)
    if all_readable and not wh.staged(run_id, "catalog_quarantine").where("reason = 'bad_json'").isEmpty():
        raise CatalogFileError("a part of the catalog is not valid JSON; nothing was published")
    wh.stage(run_id, "fact_achievements", empty_table(wh.spark, "fact_achievements"))
    warehouse_reload(wh, run_id)


def achievement_enrichment(wh: Warehouse, responses: DataFrame, run_id: str, k: int = enrichment.DEFAULT_K) -> DataFrame:
    """Stage fact_achievements for the run's top-k games, from recorded calls.

    The recorded calls of the selected games are staged once ("raw_responses") and the
    fact is derived from that staged copy, so a rerun never depends on calls changing.
    """
    fact = wh.staged(run_id, "fact_game_statistics")
    if fact is None:
        raise FileNotFoundError(f"fact_game_statistics has not been built for run {run_id}")
    top = enrichment.top_k_games(fact, k)
    used = responses.join(F.broadcast(top.select("game_id")), "game_id", "left_semi")
    raw = wh.stage(run_id, "raw_responses", used)
    completion = enrichment.mean_completion(enrichment.final_response(raw))
    return wh.stage(run_id, "fact_achievements", enrichment.fact_achievements(top, completion))


def staged_warehouse(wh: Warehouse, run_id: str) -> dict[str, DataFrame]:
    out = {}
    for t in LOAD_ORDER:
        df = wh.staged(run_id, t)
        if df is not None:
            out[t] = df
    return out


def integrity_gate(wh: Warehouse, run_id: str) -> DataFrame:
    """Run every check over the staged tables; raise when any check fails."""
    tables = staged_warehouse(wh, run_id)
    absent = [t for t in LOAD_ORDER if t not in tables]
    if absent:
        raise ReloadError(f"run {run_id} has no staged {absent}")
    report = wh.stage(run_id, "integrity_report", integrity_report(tables))
    failed = [r["check_name"] for r in report.filter(~F.col("passed")).select("check_name").collect()]
    if failed:
        raise IntegrityError(f"run {run_id} failed checks {failed}; nothing was published")
    return report


def _load(wh: Warehouse, table: str, df: DataFrame) -> str:
    """Write a table's rows to a new folder; the path to read them from."""
    parent = f"{wh.root}/tables/{table}"
    if table == "fact_game_statistics" and (buckets := write_buckets(df, parent, "game_id", FACT_BUCKETS)):
        return buckets_path(parent, buckets)
    folder = new_folder(parent, "attempt")
    write_table(df, folder)
    return folder


def warehouse_reload(wh: Warehouse, run_id: str, continue_on_error: bool = False) -> DataFrame:
    """Load the eight staged tables of a run and publish them as one switch.

    Every staged table is checked before anything is replaced. By default a missing or
    failing table aborts the reload and the previous tables stay published; with
    ``continue_on_error`` the others load, and a bad table keeps its old rows unless a
    parent it references was reloaded, in which case it is emptied with that parent.
    """
    if run_id in wh.manifest_versions():
        return _report(wh, run_id)
    checked: dict[str, tuple[str, DataFrame | None]] = {}
    for t in LOAD_ORDER:
        df = wh.staged(run_id, t)
        if df is None:
            checked[t] = ("missing", None)
            continue
        try:
            checked[t] = ("loaded", conform_schema(df, t))
        except Exception:
            checked[t] = ("failed", None)
    bad = {t: s for t, (s, _) in checked.items() if s != "loaded"}
    if bad and not continue_on_error:
        raise ReloadError(f"reload of run {run_id} aborted, previous tables kept: {bad}")
    previous = {r["table_name"]: r for r in wh.manifest()}
    entries = []
    for order, t in enumerate(LOAD_ORDER, start=1):
        status, df = checked[t]
        if status == "loaded":
            try:
                folder = _load(wh, t, df)
                entries.append((t, order, folder, status, wh.spark.read.parquet(folder).count()))
                continue
            except Exception:
                if not continue_on_error:
                    raise
                status = "failed"
                checked[t] = (status, None)
        parents = [p for c, _, p, _ in FOREIGN_KEYS if c == t]
        emptied = any(checked[p][0] == "loaded" for p in parents) or t not in previous
        if emptied:
            folder = new_folder(f"{wh.root}/tables/{t}", "attempt")
            write_table(empty_table(wh.spark, t), folder)
        else:
            folder = previous[t]["path"]
        entries.append((t, order, folder, status, None))
    wh.write_manifest(run_id, entries)
    return _report(wh, run_id)


def _report(wh: Warehouse, version: str) -> DataFrame:
    rows = [(r["table_name"], r["load_order"], r["status"], r["row_count"]) for r in wh.manifest(version)]
    return wh.spark.createDataFrame(rows, "table_name string, load_order int, status string, row_count bigint")


def publish_views(wh: Warehouse) -> DataFrame:
    """Create or replace the four views over the current tables; rows each returns now."""
    tables = wh.current_tables()
    counts = []
    for name, build in VIEW_BUILDERS.items():
        df = build(tables)
        df.createOrReplaceTempView(name)
        counts.append((name, wh.spark.table(name).count()))
    return wh.spark.createDataFrame(counts, "view_name string, row_count bigint")


REFRESH_STAGES = ["catalog_star_build", "achievement_enrichment", "warehouse_integrity_report", "warehouse_reload"]


def full_refresh(
    wh: Warehouse,
    files: DataFrame,
    responses: DataFrame,
    run_id: str,
    k: int = enrichment.DEFAULT_K,
    stop_after: str | None = None,
    parse: Callable[[DataFrame], DataFrame] = keyed_json.parsed_files,
) -> DataFrame:
    """The daily refresh as one entry point; returns the reload report.

    Rerunning a run id resumes it: staged tables and recorded calls already committed
    are reused, and a run that was already published returns its report unchanged.
    ``stop_after`` ends the run after the named stage (for staged operation).
    """
    if run_id not in wh.manifest_versions():
        catalog_star_build(wh, files, run_id, parse)
        if stop_after == "catalog_star_build":
            return _report(wh, run_id)
        achievement_enrichment(wh, responses, run_id, k)
        if stop_after == "achievement_enrichment":
            return _report(wh, run_id)
        integrity_gate(wh, run_id)
        if stop_after == "warehouse_integrity_report":
            return _report(wh, run_id)
        warehouse_reload(wh, run_id)
    publish_views(wh)
    return _report(wh, run_id)


def refresh_changed_files(
    wh: Warehouse, files: DataFrame, responses: DataFrame, run_id: str, k: int = enrichment.DEFAULT_K
) -> DataFrame:
    """The daily refresh over the files present now, parsing only contents that are new to this warehouse.

    Tables and views equal those of ``full_refresh`` over the same files: a game whose newest record
    is gone shows the one before, and a game without any is gone.
    """
    return full_refresh(wh, files, responses, run_id, k, parse=lambda rows: keyed_json.parsed_by_content(rows, f"{wh.root}/parsed"))


def refresh_with_live_lookups(
    wh: Warehouse,
    files: DataFrame,
    run_id: str,
    k: int = enrichment.DEFAULT_K,
    addresses: Callable[[DataFrame], DataFrame] = store_api.achievement_urls,
    **calling: Callable,
) -> DataFrame:
    """The daily refresh with its achievement lookups made now, one for each of the k most played games.

    ``addresses`` adds each game's ``url``; ``calling`` goes to ``store_api.look_up``. Calls are
    recorded with the run, so a stopped refresh that is started again makes only the missing ones.
    """
    catalog_star_build(wh, files, run_id)
    top = enrichment.top_k_games(wh.staged(run_id, "fact_game_statistics"), k)
    calls = store_api.look_up(addresses(top), f"{wh.root}/runs/{run_id}/calls", **calling)
    return full_refresh(wh, files, calls, run_id, k)


def truncate_reload(wh: Warehouse, table: str, df: DataFrame, version: str) -> DataFrame:
    """Replace one published table's rows (its dependents emptied with it), as a switch.

    The new rows are written and conformed first; only then is a manifest committed
    that points at them, so a failed insert leaves the earlier rows published.
    """
    folder = _load(wh, table, conform_schema(df, table))
    previous = {r["table_name"]: r for r in wh.manifest()}
    emptied = set(DEPENDENTS.get(table, []))
    entries = []
    for order, t in enumerate(LOAD_ORDER, start=1):
        if t == table:
            entries.append((t, order, folder, "loaded", wh.spark.read.parquet(folder).count()))
        elif t in emptied or t not in previous:
            f = new_folder(f"{wh.root}/tables/{t}", "attempt")
            write_table(empty_table(wh.spark, t), f)
            entries.append((t, order, f, "emptied" if t in emptied else "created", 0))
        else:
            p = previous[t]
            entries.append((t, order, p["path"], p["status"], p["row_count"]))
    wh.write_manifest(version, entries)
    return wh.spark.read.parquet(folder)


def merge_observed_peaks(wh: Warehouse, samples: DataFrame, version: str) -> DataFrame:
    """Raise each published game's peak_ccu to its highest valid live sample, as a switch.

    Only the buckets of the game fact that hold a game with a new peak are written; the others and
    all other tables keep their files. Merging the same samples again writes nothing. Returns one
    row per game with its peak before, the observed one and the new one.
    """
    table = "fact_game_statistics"
    previous = {r["table_name"]: r for r in wh.manifest()}
    parent, folders = f"{wh.root}/tables/{table}", buckets_of_path(previous[table]["path"])
    fact = wh.spark.read.parquet(previous[table]["path"])
    merged = kept(ccu.peak_ccu_merge(fact, samples), "merged-peaks")
    raised = merged.where("not peak_ccu <=> catalog_peak_ccu").select("game_id", F.col("peak_ccu").alias("_new"))
    touched = [r[0] for r in raised.select(bucket_of("game_id", FACT_BUCKETS)).distinct().collect()]
    if touched:
        old = wh.spark.read.parquet(buckets_path(parent, {b: folders[b] for b in touched}))
        new = old.join(raised, "game_id", "left").withColumn("peak_ccu", F.coalesce("_new", "peak_ccu")).drop("_new")
        folders |= write_buckets(new.select(*old.columns), parent, "game_id", FACT_BUCKETS)
    paths = {t: r["path"] for t, r in previous.items()} | {table: buckets_path(parent, folders) if folders else previous[table]["path"]}
    wh.write_manifest(version, [(t, r["load_order"], paths[t], r["status"], r["row_count"]) for t, r in previous.items()])
    return merged
