"""How visitors move between the kinds of pages that a site has."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.labels import page_kind, without_query
from ..operators import attribution, paths
from ..operators.templates import page_templates
from ..workspace import stored
from .inputs import hits

#: Share of all sessions, in percent, that must hold a path.
PATH_PERCENT = 2

#: Each section keeps a sample of 2**16 client hashes, for a standard error of 0.4 %.
SKETCH_SIZE = 16


def url_templates(spark: SparkSession, folder: str) -> DataFrame:
    """The page type of every URL: its path with ``*`` for pieces that vary too much to tell types apart."""
    urls = hits(spark, folder, columns=("url",)).select("url").distinct()
    return urls.join(page_templates(urls), without_query(F.col("url")) == F.col("page")).select("url", "template")


def page_hits(spark: SparkSession, folder: str, columns: tuple[str, ...]) -> DataFrame:
    """Hits with ``columns`` and the ``template`` of their URL.

    There are far fewer pages than hits, so Spark can broadcast them, or else split busy pages in the join.
    """
    # Read for the templates and then with them; the lines are parsed once.
    found = stored(hits(spark, folder, columns=tuple(dict.fromkeys([*columns, "url"]))), "page-hits")
    templates = page_templates(found)
    return found.join(templates, without_query(F.col("url")) == F.col("page")).select("log_file", "line_no", *columns, "template")


def frequent_click_paths(spark: SparkSession, folder: str, percent: int = PATH_PERCENT) -> DataFrame:
    """Sequences of page types that at least ``percent`` of all sessions follow, whatever they visit in between."""
    visits = page_hits(spark, folder, ("client_ip", "ts_ms", "ts", "url"))
    found = paths.common_paths(paths.session_pages(visits, "template"), percent)
    return found.select(F.array_join("pages", " ").alias("path"), F.size("pages").alias("pages"), "sessions")


def checkout_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """How many checkouts would be lost if a page type went away, for each page type visited before one.

    Steps between page types are counted over all sessions. Only these counts reach the
    driver, where the chain is solved; sites have few page types, however busy they are.
    """
    visits = page_hits(spark, folder, ("client_ip", "ts_ms", "ts", "url")).withColumn("goal", page_kind(F.col("url")) == "checkout")
    counted, sessions = attribution.goal_steps(visits, "template", "goal")
    steps = [tuple(row) for row in stored(counted, "page-steps").collect()]
    succeeded = sum(count for *_, end, count in steps if end == attribution.SUCCESS)
    _, effects = attribution.removal_effects(steps)
    found = spark.createDataFrame(list(effects.items()), "page string, effect double")
    return sessions.join(found, "page", "left").select(
        F.col("page").alias("template"),
        "sessions",
        F.round("effect", 9).alias("removal_effect"),
        F.round(F.col("effect") * succeeded, 9).alias("lost_checkouts"),
    )


def audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many clients visit either or both of any two page types, estimated.

    Clients are never compared: each page type keeps a Theta sketch of its clients, half
    a megabyte at most, and the few sketches are combined pair by pair.
    """
    visits = page_hits(spark, folder, ("client_ip",))
    sketches = stored(visits.groupBy("template").agg(F.theta_sketch_agg("client_ip", SKETCH_SIZE).alias("clients")), "section-clients")
    pairs = sketches.alias("a").join(sketches.alias("b"), F.col("a.template") < F.col("b.template"))
    return pairs.select(
        F.col("a.template").alias("section_a"),
        F.col("b.template").alias("section_b"),
        F.theta_sketch_estimate(F.theta_union("a.clients", "b.clients", SKETCH_SIZE)).cast("double").alias("either_clients"),
        F.theta_sketch_estimate(F.theta_intersection("a.clients", "b.clients")).cast("double").alias("both_clients"),
    )
