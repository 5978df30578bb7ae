"""Boilerplate lines: drop what a site repeats on too many of its pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludostat.llm.storage import stored

RATIO = 0.05
# How sure the count must be that a line's ratio is above the limit, in standard deviations.
CERTAINTY = 2.0
# A page with less than this part of its characters in lines of its own is a near copy of another.
LEAST_OWN = 0.25
# A page that would keep less than this part of its characters is a copied page, not a frame around a text.
LEAST_LEFT = 0.1


# A line's key is 48 bits of its hash, then its length, up to this.
LONGEST = 0xFFFF


def _key(line: Column) -> Column:
    size = F.least(F.length(F.trim(line)), F.lit(LONGEST)).cast("long")
    return F.xxhash64(F.trim(line)).bitwiseAND(F.lit(~LONGEST)).bitwiseOR(size)


def _size(key: Column) -> Column:
    return key.bitwiseAND(F.lit(LONGEST))


def _least_ratio(found: Column, total: Column) -> Column:
    """The lower end of Wilson's interval for a ratio, which few pages leave wide and many narrow."""
    part, square = found / total, F.lit(CERTAINTY**2) / total
    return (part + square / 2 - CERTAINTY * F.sqrt((part * (1 - part) + square / 4) / total)) / (1 + square)


def _distinct_pages(docs: DataFrame) -> DataFrame:
    """``host, page, lines``: the keys of each page's distinct lines; pages with the same lines are one, whatever their order."""
    lines = F.filter(F.split("text", "\n"), lambda x: F.trim(x) != "")
    keys = F.array_sort(F.array_distinct(F.transform(lines, _key)))
    pages = docs.where("host is not null and text is not null").select("host", keys.alias("lines"))
    return pages.withColumn("page", F.xxhash64("host", "lines")).dropDuplicates(["host", "page"])


def boilerplate_lines(docs: DataFrame, ratio: float = RATIO) -> DataFrame:
    """``host, boilerplate``: hashes of the lines found on more than ``ratio`` of a host's pages.

    Only pages with a text of their own are counted, so neither copies nor near copies of a page
    make its text boilerplate. One rule serves hosts of all sizes: the ratio must be above the
    limit with certainty, for which a few pages suffice where a host has few. A line counts once a
    page however often the page repeats it; two pages alone prove nothing. Blank lines never count.
    """
    pages = stored(_distinct_pages(docs), "pages")
    own = (
        pages.select("host", "page", F.explode("lines").alias("line"))
        .groupBy("host", "line")
        .agg(F.count("*").alias("pages"), F.min("page").alias("page"))
        .where("pages = 1")
        .groupBy("host", "page")
        .agg(F.sum(_size(F.col("line"))).alias("own"))
    )
    characters = F.aggregate("lines", F.lit(0).cast("long"), lambda n, line: n + _size(line))
    counted = pages.join(own, ["host", "page"]).where(F.col("own") >= LEAST_OWN * characters)
    counts = (
        counted.select("host", F.explode("lines").alias("line"))
        .groupBy("host", "line")
        .agg(F.count("*").alias("pages"))
        .where("pages > 2")
    )
    totals = counted.groupBy("host").agg(F.count("*").alias("total"))
    return (
        counts.join(totals, "host")
        .where(_least_ratio(F.col("pages"), F.col("total")) > ratio)
        .groupBy("host")
        .agg(F.collect_list("line").alias("boilerplate"))
    )


def without_boilerplate(docs: DataFrame, host: str = "source", ratio: float = RATIO) -> DataFrame:
    """``docs`` with boilerplate lines cut from ``text``, plus n_lines and n_dropped.

    At most ``1 / ratio`` times a page's mean number of lines can be boilerplate on one
    host, so a host's list stays short whatever its size. Remaining lines keep their order
    and white space. A page that consists of boilerplate but for less than ``LEAST_LEFT`` of
    its characters stays whole, so its text is not lost with all its copies. A null text
    stays null with zero lines; pages without a host stay as they are. Columns of ``docs``
    named n_lines or n_dropped are replaced; all others pass through.
    """
    found = stored(
        boilerplate_lines(docs.select(F.col(host).cast("string").alias("host"), F.col("text").cast("string")), ratio),
        "boilerplate",
    )
    row = docs.select(F.struct("*").alias("row"), F.col(host).cast("string").alias("host"), F.split("text", "\n").alias("lines"))
    cut = row.join(found, "host", "left").withColumn(
        "left",
        F.when(F.col("boilerplate").isNull(), F.col("lines")).otherwise(
            F.filter("lines", lambda x: ~F.array_contains("boilerplate", _key(x)))
        ),
    )
    characters = lambda c: F.length(F.trim(F.array_join(c, "")))
    cut = cut.withColumn(
        "left", F.when(characters("left") < LEAST_LEFT * characters("lines"), F.col("lines")).otherwise(F.col("left"))
    )
    names = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    size = lambda c: F.coalesce(F.array_size(c), F.lit(0))
    out = cut.select(
        *[F.col("row").getField(c).alias(c) for c in names],
        F.array_join("left", "\n").alias("text"),
        size("lines").alias("n_lines"),
        (size("lines") - size("left")).alias("n_dropped"),
    )
    return out.select(*docs.columns, *[c for c in ("n_lines", "n_dropped") if c not in docs.columns])
