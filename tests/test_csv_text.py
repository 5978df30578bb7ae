"""CSV files held as text: records, fields, alignment and the typed import."""

import csv
import io

from ludostat.sources import csv_text, files

HEADER = "AppID,Name,Release date,Required age,Price,Discount,Peak CCU,Achievements,Average playtime forever,Developers,Publishers,Genres,About the game"


def test_fields_match_python_csv(spark):
    content = 'a,b,c\n1,"x, ""y""\nz",\n2,,""\r\n3,4\n5,6,7,8\n'
    df = spark.createDataFrame([(1, content)], "file_id long, content string")
    got = [(r["record_no"], r["fields"]) for r in csv_text.scan_csv(df).orderBy("record_no").collect()]
    expected = list(csv.reader(io.StringIO(content, newline="")))[1:]
    assert [len(f) for _, f in got] == [len(e) for e in expected]
    assert got[0] == (1, ["1", 'x, "y"\nz', None])
    assert got[1] == (2, ["2", None, ""])


def test_shifted_rows_are_flagged(spark):
    content = "h1,h2,h3\na,b,c\na,b,c,d\na,b\n"
    df = spark.createDataFrame([(9, content)], "file_id long, content string")
    got = sorted(tuple(r) for r in csv_text.check_csv_alignment(df).collect())
    assert got == [(9, 2, 4, 3), (9, 3, 2, 3)]


def test_catalog_import(spark):
    content = (
        HEADER + "\n"
        '60,"Alpha, the ""Game""","Jan 6, 2023",18,1.99,0,13,0,4733,Dev A,Pub A,"Action,RPG","Line one\n\nline two"\n'
        "70,NA,Feb 30, 2020,0,x,0,0,0,0,D,P,Indie,text\n"
        "app_80,N/A,\"Jan 1, 2020\",0,0,0,0,0,0,D,P,Indie,\n"
        '90,NULL,"Jan 1, 2020",0,0.00,0,0,0,0,D,P,,\r\n'
    )
    df = spark.createDataFrame([(1, content)], "file_id long, content string")
    got = {r["record_no"]: r for r in csv_text.csv_catalog_import(df).collect()}
    assert set(got) == {1, 4}
    a = got[1]
    assert a["game_id"] == 60 and a["name"] == 'Alpha, the "Game"' and str(a["release_date"]) == "2023-01-06"
    assert a["genres"] == ["Action", "RPG"] and a["about_the_game"] == "Line one\n\nline two"
    assert got[4]["name"] == "NULL" and got[4]["genres"] is None and got[4]["price"] == 0.0
    q = sorted(tuple(r) for r in csv_text.csv_catalog_quarantine(df).collect())
    assert q == [(1, 2, "field_count"), (1, 3, "bad_app_id")]


def test_csv_round_trip_keeps_text(spark, tmp_path):
    rows = [(1, 'q "x", y', 0, "line\nbreak"), (2, "  edge  ", 18, ""), (3, "NA", None, None), (4, "N/A", 1, "NULL")]
    df = spark.createDataFrame(rows, "game_id long, name string, required_age int, about_the_game string")
    back = files.csv_round_trip(df, str(tmp_path))
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)
