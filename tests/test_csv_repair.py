"""Recovered CSV records against trying every way to join or split their fields."""

import re
from datetime import date, datetime
from itertools import combinations

from ludostat.sources import csv_repair, csv_text

HEADER = ["AppID", "Name", "Release date", "Required age", "Price", "Discount", "Peak CCU", "Achievements",
          "Average playtime forever", "Developers", "Publishers", "Genres", "About the game"]
# Made-up records with lost or surplus commas.
RECORDS = [
    "10,Alpha, the Game,2020-01-02,0,1.5,0,3,4,5,Dev,Pub,Indie,text",
    '20,Alpha,Jan 2, 2020,0,1.5,0,3,4,5,Dev,Pub,Indie,text',
    "30,A,B, C,Jan 2, 2020,0,1.5,0,3,4,5,Dev,Pub,Indie,text",
    "40,Alpha,2020-01-02,0,1.5,0,3,4,5,Dev,Pub,Indie,one,two",
    "50,,,2020-01-02,0,1.5,0,3,4,5,Dev,Pub,,",
    "60,Alpha2020-01-02,0,1.5,0,3,4,5,Dev,Pub,Indie,text",
    "70,Alpha,2020-01-02,0,1.5,0,3,4,5,Dev,Pub,In",
    "80,Alpha,2020-01-02,0,1.5,0,3,4,5,Dev,Pub,Indie",
    "90,Alpha,2020-01-0218,1.5,0,3,4,5,Dev,Pub,Indie,text",
    "100,Alpha,2020-01-02,0,1.5,0,3,45,Dev,Pub,Indie,text",
    "110,Alpha,2020-01-02,0,1.5,0,3,4,5x,Dev,Pub,Indie,text,",
    "x,Alpha,B,2020-01-02,0,1.5,0,3,4,5,Dev,Pub,Indie,text",
    "120,Alpha,2020-01-02,0,1.5",
    "130",
]


def _is_date(text):
    for form in ("%b %d, %Y", "%Y-%m-%d"):
        try:
            datetime.strptime(text, form)
            return re.fullmatch(r"[A-Z][a-z]{2} \d{1,2}, \d{4}|\d{4}-\d\d-\d\d", text) is not None
        except ValueError:
            pass
    return False


def _fits(cells):
    number = re.compile(r"[+-]?\d+(\.\d+)?")
    return re.fullmatch(r"\d+", cells[0]) and _is_date(cells[2]) and all(number.fullmatch(cells[i]) for i in range(3, 9))


def _repairs(fields):
    n, width = len(fields), len(HEADER)
    if n > width:
        for cuts in combinations(range(1, n), width - 1):
            edges = [0, *cuts, n]
            yield [",".join(fields[a:b]) for a, b in zip(edges, edges[1:])]
    elif n == width - 1:
        for i, text in enumerate(fields):
            for p in range(1, len(text)):
                yield [*fields[:i], text[:p], text[p:], *fields[i + 1 :]]


def test_only_certain_repairs_are_made(spark):
    content = "\n".join([",".join(HEADER), *RECORDS])
    rows = csv_text.scan_csv(spark.createDataFrame([(1, content)], "file_id long, content string"))
    got = {r["record_no"]: r for r in csv_repair.repaired_records(rows).collect()}
    outcomes = []
    for number, record in enumerate(RECORDS, start=1):
        fields = record.split(",")
        if len(fields) == len(HEADER):
            assert number not in got
            continue
        fitting = [cells for cells in _repairs(fields) if _fits(cells)]
        row = got[number]
        assert row["repaired"] == (len(fitting) == 1), record
        if row["repaired"]:
            cells = fitting[0]
            assert (row["game_id"], row["name"], row["price"]) == (int(cells[0]), cells[1] or None, float(cells[4]))
            assert row["release_date"] == date(2020, 1, 2) and row["about_the_game"] == (cells[12] or None)
        else:
            assert row["game_id"] is None and row["genres"] is None
        outcomes.append(row["repaired"])
    assert True in outcomes and False in outcomes


def test_a_text_full_of_commas_is_left_in_doubt(spark):
    record = "10,Alpha,2020-01-02,0,1.5,0,3,4,5,Dev,Pub,Indie," + "a," * 3000
    rows = csv_text.scan_csv(spark.createDataFrame([(1, ",".join(HEADER) + "\n" + record)], "file_id long, content string"))
    assert [r["repaired"] for r in csv_repair.repaired_records(rows).collect()] == [False]


def test_records_under_an_unknown_header_stay(spark):
    rows = csv_text.scan_csv(spark.createDataFrame([(1, "a,b\n1,2,3\n1\n")], "file_id long, content string"))
    assert [r["repaired"] for r in csv_repair.repaired_records(rows).collect()] == [False, False]
