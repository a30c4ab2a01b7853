"""Page types learned from URLs: pieces of the path that vary too much become ``*``.

URLs form a tree of path pieces. It is walked level by level for all URLs at once: a
piece is replaced where the URLs that agree so far go on in more ways than ``limit``.
URLs leave the walk as soon as no more than ``limit`` of them agree, since nothing
below can vary more than that. So it takes as many rounds as the busy part of the site
is deep, and each has fewer URLs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.labels import without_query
from ..workspace import stored

#: How many different pieces may follow the same start before they become ``*``.
PIECE_LIMIT = 50


def _host(page: Column) -> Column:
    """Scheme, host and port of a page with a path, else the whole page."""
    return F.regexp_extract(page, r"(?s)^(.*?://[^/]*(?=/)|.*)", 1)


def page_templates(urls: DataFrame, url: str = "url", limit: int = PIECE_LIMIT) -> DataFrame:
    """``page, template`` for each distinct URL without its query (see ``without_query``).

    Repeated rows count once and null URLs are left out. Empty pieces, as of doubled or
    trailing slashes, stay and don't count as different.
    """
    page = without_query(F.col(url)).alias("page")
    pages = urls.select(page).where("page IS NOT NULL").distinct().withColumn("known", _host(F.col("page")))
    walk = stored(pages.withColumn("rest", F.expr("substr(page, length(known) + 1)")), "pages")
    done = [walk.where("rest = ''").select("page", F.col("known").alias("template"))]
    walk = walk.where("rest <> ''").withColumn("piece", F.regexp_extract("rest", "^/([^/]*)", 1))
    while not walk.isEmpty():
        # One row per start and piece before anything is counted, so a busy start is spread over tasks.
        ways = walk.groupBy("known", "piece").agg(F.count("*").alias("pages"))
        starts = ways.groupBy("known").agg(F.sum("pages").alias("pages"), F.count(F.when(F.col("piece") != "", 1)).alias("ways"))
        busy = stored(starts.where(F.col("pages") > limit).select("known", (F.col("ways") > limit).alias("varies")), "busy-starts")
        met = walk.join(busy, "known", "left")
        kept = F.when(F.col("varies") & (F.col("piece") != ""), "*").otherwise(F.col("piece"))
        step = stored(
            met.select(
                "page",
                F.when(F.col("varies").isNull(), F.concat("known", "rest")).otherwise(F.concat("known", F.lit("/"), kept)).alias("known"),
                F.when(F.col("varies").isNull(), "").otherwise(F.expr("substr(rest, length(piece) + 2)")).alias("rest"),
            ),
            "pages",
        )
        done.append(step.where("rest = ''").select("page", F.col("known").alias("template")))
        walk = step.where("rest <> ''").withColumn("piece", F.regexp_extract("rest", "^/([^/]*)", 1))
    return reduce(DataFrame.unionByName, done)
