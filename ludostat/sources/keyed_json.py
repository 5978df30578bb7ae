"""Keyed JSON catalog files: one object ``{"<key>": {record}, ...}`` per file.

Each file is one row holding the whole body. The body is parsed into a map whose
entries keep file order and repeated keys, then exploded with positions, so every
(file, key) pair becomes a row. A file is the unit of work: files are spread over
tasks, and a single file never needs more than one task's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludostat.functions.json_values import accept_repeated_keys
from ludostat.operators.numbering import running_offset
from ludostat.sources.files import is_committed, kept, list_folders, new_folder, write_table

_ENTRIES = "_entries"


def parse_catalog_files(files: DataFrame, body: str = "body") -> DataFrame:
    """Add ``_entries`` (key/value pairs in file order) and ``readable`` to each file row.

    Values are re-serialized as compact JSON text. A body that is not exactly one valid
    JSON object, white space around it aside, is unreadable and has no entries.
    """
    accept_repeated_keys(files.sparkSession)
    # Inside a list, a second value after the object shows up as a second element.
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    listed = F.concat(F.lit("["), F.col(body), F.lit("]"))
    objects = F.from_json(listed, "array<map<string,variant>>", strict)
    readable = (F.size(objects) == 1) & F.get(objects, 0).isNotNull()
    # Read as text, a record keeps the order of its fields; only strings and null need the typed value.
    texts = F.from_json(listed, "array<map<string,string>>", strict)
    entries = F.zip_with(
        F.map_entries(F.get(texts, 0)),
        F.map_entries(F.get(objects, 0)),
        lambda text, typed: F.struct(
            text["key"].alias("key"),
            F.when(F.schema_of_variant(typed["value"]).isin("STRING", "VOID"), F.to_json(typed["value"]))
            .otherwise(text["value"])
            .alias("value"),
        ),
    )
    return files.withColumn("readable", F.coalesce(readable, F.lit(False))).withColumn(
        _ENTRIES, F.when(F.col("readable"), entries)
    )


def spread_files(files: DataFrame) -> DataFrame:
    """Spread file rows over at least as many tasks as the session's shuffle width.

    A table of whole files can sit in a handful of Parquet row groups, which would
    parse every body in a few tasks; hashing on shard_id spreads them evenly. Inputs
    that already have enough partitions are left as they are.
    """
    spark = files.sparkSession
    width = int(spark.conf.get("spark.sql.shuffle.partitions", "8"))
    if files.rdd.getNumPartitions() >= width:
        return files
    return files.repartition(width, "shard_id")


def parsed_files(files: DataFrame) -> DataFrame:
    """Every file parsed once and stored: shard_id, file_name, exported_at, readable and its entries."""
    return kept(parse_catalog_files(spread_files(files.select("shard_id", "file_name", "exported_at", "body"))).drop("body"), "parsed-files")


def parsed_by_content(files: DataFrame, folder: str) -> DataFrame:
    """What ``parsed_files`` returns, parsing only files whose content no earlier call has seen.

    Parsed contents are stored in ``folder`` under their SHA-256, so a file that comes back, moves or is
    copied is not parsed again, and one with new content under its old name is.
    """
    spark = files.sparkSession
    listed = files.withColumn("digest", F.sha2(F.col("body").cast("binary"), 256))
    earlier = [f"{folder}/{name}" for name in list_folders(spark, folder) if is_committed(spark, f"{folder}/{name}")]
    new = listed.select("digest", "body", "shard_id").dropDuplicates(["digest"])
    if earlier:
        new = new.join(spark.read.parquet(*earlier).select("digest"), "digest", "left_anti")
    latest = new_folder(folder, "parsed")
    write_table(parse_catalog_files(spread_files(new)).select("digest", "readable", _ENTRIES), latest)
    known = spark.read.parquet(*earlier, latest)
    return listed.select("shard_id", "file_name", "exported_at", "digest").join(known, "digest").drop("digest")


def scan_keyed_json(files: DataFrame) -> DataFrame:
    """One row per (file, key) pair of every readable file, in file order."""
    return numbered_records(parsed_files(files))


def numbered_records(parsed: DataFrame) -> DataFrame:
    """One row per entry of parsed files, in file order.

    ``pos`` is the 1-based place of the pair in its body; ``src_pos`` numbers all rows
    1..n by (exported_at, shard_id, pos). Files are numbered first (one row per file,
    weighted by its pair count), so records themselves are never globally sorted.
    """
    sizes = parsed.select("shard_id", "exported_at", F.coalesce(F.size(_ENTRIES), F.lit(0)).alias("_pairs"))
    offsets = running_offset(sizes, ["exported_at", "shard_id"], "_offset", weight="_pairs").select(
        "shard_id", "_offset"
    )
    pairs = parsed.select("shard_id", "exported_at", F.posexplode(_ENTRIES).alias("_p", "_kv"))
    return pairs.join(offsets, "shard_id").select(
        "shard_id",
        "exported_at",
        (F.col("_p") + 1).cast("int").alias("pos"),
        (F.col("_offset") + F.col("_p") + 1).cast("long").alias("src_pos"),
        F.col("_kv.key").alias("record_key"),
        F.col("_kv.value").alias("record"),
    )


def with_game_key(rows: DataFrame) -> DataFrame:
    """Add ``game_id`` (the key as a 64-bit integer) and ``key_ok``.

    Only one or more ASCII digits and nothing else are a valid key; leading zeros are
    allowed, and a value beyond 64 bits is invalid.
    """
    gid = F.when(F.col("record_key").rlike(r"^[0-9]+\z"), F.col("record_key").try_cast("long"))
    return rows.withColumn("game_id", gid).withColumn("key_ok", F.col("game_id").isNotNull())


def unreadable_files(files: DataFrame) -> DataFrame:
    """Quarantine rows for files whose body is not one valid JSON object."""
    return _unreadable(parse_catalog_files(files))


def _unreadable(parsed: DataFrame) -> DataFrame:
    reason, key = F.lit("bad_json").alias("reason"), F.lit(None).cast("string").alias("record_key")
    return parsed.filter(~F.col("readable")).select("shard_id", "file_name", reason, key)


def rejected(parsed: DataFrame) -> DataFrame:
    """Everything that parsed files lose to quarantine: unreadable files and records with bad keys."""
    keys = parsed.select("shard_id", "file_name", F.explode(_ENTRIES).alias("_kv")).select("*", F.col("_kv.key").alias("record_key"))
    bad = with_game_key(keys).filter(~F.col("key_ok"))
    return _unreadable(parsed).unionByName(bad.select("shard_id", "file_name", F.lit("bad_key").alias("reason"), "record_key"))


def catalog_quarantine(files: DataFrame) -> DataFrame:
    """Everything the catalog scan rejects: unreadable files and records with bad keys."""
    return rejected(parsed_files(files))


# Reference SQL (DuckDB) over the raw catalog_shards table, used to test the scan above.
_READABLE_SQL = "CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END"
_PLAIN_KEY_SQL = "(regexp_full_match(record_key, '[0-9]+') AND TRY_CAST(record_key AS BIGINT) IS NOT NULL)"

GAME_KEY_COLUMN_SQL = f"""
WITH files AS (
  SELECT shard_id, exported_at, json_keys(body) AS ks FROM catalog_shards WHERE {_READABLE_SQL}),
pairs AS (
  SELECT shard_id, exported_at, unnest(ks) AS record_key, generate_subscripts(ks, 1) AS pos FROM files),
numbered AS (
  SELECT row_number() OVER (ORDER BY exported_at, shard_id, pos) AS src_pos, record_key FROM pairs)
SELECT CAST(src_pos AS BIGINT) AS src_pos, record_key,
       CASE WHEN {_PLAIN_KEY_SQL} THEN TRY_CAST(record_key AS BIGINT) END AS game_id,
       {_PLAIN_KEY_SQL} AS key_ok
FROM numbered
"""

CATALOG_QUARANTINE_SQL = f"""
SELECT shard_id, file_name, 'bad_json' AS reason, CAST(NULL AS VARCHAR) AS record_key
FROM catalog_shards WHERE NOT {_READABLE_SQL}
UNION ALL
SELECT shard_id, file_name, 'bad_key' AS reason, record_key FROM (
  SELECT shard_id, file_name, unnest(json_keys(body)) AS record_key FROM catalog_shards WHERE {_READABLE_SQL})
WHERE NOT {_PLAIN_KEY_SQL}
"""

CATALOG_GAME_IDS_SQL = f"""
SELECT DISTINCT TRY_CAST(record_key AS BIGINT) AS game_id FROM (
  SELECT unnest(json_keys(body)) AS record_key FROM catalog_shards WHERE {_READABLE_SQL})
WHERE {_PLAIN_KEY_SQL}
"""

SCAN_KEYED_JSON_SQL = f"""
WITH files AS (
  SELECT shard_id, exported_at, json_keys(body) AS ks, json_extract(body, '$.*') AS vs
  FROM catalog_shards WHERE {_READABLE_SQL}),
pairs AS (
  SELECT shard_id, exported_at, ks, vs, generate_subscripts(ks, 1) AS pos FROM files)
SELECT shard_id, exported_at, CAST(pos AS INTEGER) AS pos,
       CAST(row_number() OVER (ORDER BY exported_at, shard_id, pos) AS BIGINT) AS src_pos,
       ks[pos] AS record_key, CAST(vs[pos] AS VARCHAR) AS record
FROM pairs
"""

KEYED_RECORDS_SQL = f"""
SELECT *, TRY_CAST(record_key AS BIGINT) AS game_id FROM ({SCAN_KEYED_JSON_SQL}) WHERE {_PLAIN_KEY_SQL}
"""

LATEST_GAME_VERSIONS_SQL = f"""
WITH keyed AS ({KEYED_RECORDS_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY src_pos DESC) AS rn,
         count(*) OVER (PARTITION BY game_id) AS n
  FROM keyed)
SELECT game_id, src_pos, shard_id, exported_at, CAST(n AS INTEGER) AS versions, record FROM ranked WHERE rn = 1
"""
