"""SQL users in other sessions see each load at once, in all four views."""

from catalog_rows import RESPONSE_SCHEMA, SHARD_SCHEMA, golden_catalog_body, golden_responses, shard_rows
from ludostat.plans import refresh
from ludostat.plans.served_views import last_served, serve_views


def test_other_sessions_follow_each_load(spark, tmp_path):
    files = spark.createDataFrame(shard_rows([golden_catalog_body()]), SHARD_SCHEMA)
    calls = spark.createDataFrame(golden_responses(), RESPONSE_SCHEMA)
    wh = refresh.Warehouse(spark, str(tmp_path / "warehouse"))
    reader = spark.newSession()
    spark.sql("CREATE DATABASE IF NOT EXISTS served_test")
    try:
        refresh.full_refresh(wh, files, calls.where("false"), "run-9", k=4)
        serve_views(wh, "served_test")
        read = lambda view: reader.sql(f"SELECT * FROM served_test.{view}")
        assert read("achievements_view").count() == 0
        assert read("genre_view").where("avg_achievement_pct is not null").count() == 0

        refresh.full_refresh(wh, files, calls, "run-10", k=4)
        assert read("achievements_view").count() == 0  # published, not served yet
        serve_views(wh, "served_test")
        assert last_served(wh) == "run-10"
        for view, build in refresh.VIEW_BUILDERS.items():
            expected = build(wh.current_tables())
            assert read(view).columns == expected.columns
            assert sorted(map(str, read(view).collect())) == sorted(map(str, expected.collect()))
        assert read("achievements_view").count() == 3
        serve_views(wh, "served_test")
        assert read("achievements_view").count() == 3
    finally:
        spark.sql("DROP DATABASE served_test CASCADE")
