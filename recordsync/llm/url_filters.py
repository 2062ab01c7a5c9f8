"""URL filter: plain host and path rules, and for the rest what the link graph says about a host.

Trust starts at hosts whose pages the rules allow and follows links; distrust
starts at hosts whose pages they block and follows links backwards, because a
page that links to a bad host speaks against itself.  Both are personalised
PageRanks over the same host graph.  Everything is built from DataFrame
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from recordsync.llm.tables import run_folder, table, written

#: (host, path, verdict): a rule fits its host and all hosts below it, where the url's path starts with the rule's.
RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block")]
#: A link between a host and the host one label above it, as a share of an ordinary link.
PARENT_WEIGHT = 0.5


def url_host(url: Column) -> Column:
    """From the first ``://`` to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty where there is none."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def parent_hosts(host: Column) -> Column:
    """The host and every host above it: a.b.c, b.c, c."""
    labels = F.split(host, r"\.", -1)
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda k: F.array_join(F.slice(labels, k, F.size(labels) - k + 1), "."))


def rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Each host's rules, longest first."""
    above = hosts.select("host", F.explode(parent_hosts(F.col("host"))).alias("rule_host"))
    rules = rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict")
    found = F.struct(F.length(F.concat("rule_host", "rule_path")).alias("size"),
                     F.concat("rule_host", "rule_path").alias("rule"), F.col("rule_path").alias("path"), "verdict")
    return (above.join(rules, "rule_host").groupBy("host")
            .agg(F.sort_array(F.collect_set(found), asc=False).alias("rules")))


def host_links(pages: DataFrame) -> DataFrame:
    """Weighted edges ``src, dst`` between different hosts: absolute links in the pages, and hosts' own hierarchy."""
    targets = F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(r"(?i)\bhref\s*=\s*[\"']?([a-z]+://[^\s\"'>]+)"), 1)
    links = (pages.select(F.col("host").alias("src"), F.explode(F.array_distinct(F.transform(targets, url_host))).alias("dst"))
             .groupBy("src", "dst").agg(F.count("*").cast("double").alias("weight")))
    known = links.select(F.explode(F.array("src", "dst")).alias("host")).union(pages.select("host")).distinct()
    above = known.select(F.col("host").alias("low"), F.explode(F.filter(
        parent_hosts(F.col("host")), lambda h: h.contains("."))).alias("high"))
    # One step up at a time, through hosts that have no page of their own too; a bare top-level name links nothing.
    steps = above.select("high").distinct().select(
        F.col("high").alias("low"), F.regexp_replace("high", r"\A[^.]*\.", "").alias("high")).where("high like '%.%'")
    hierarchy = steps.select(F.explode(F.array(F.struct(F.col("low").alias("src"), F.col("high").alias("dst")),
                                               F.struct(F.col("high").alias("src"), F.col("low").alias("dst"))))
                             .alias("e")).select("e.*", F.lit(PARENT_WEIGHT).alias("weight"))
    return (links.union(hierarchy).where("src != dst and src != '' and dst != ''")
            .groupBy("src", "dst").agg(F.sum("weight").alias("weight")))


def propagate(edges: DataFrame, seeds: DataFrame, folder: str, damping: float = 0.85, tolerance: float = 1e-3) -> DataFrame:
    """Trust and distrust per host by personalised PageRank.

    Steps go on until four of them move no more than ``tolerance`` of all rank
    and reach no further host.

    ``seeds`` has ``host, trusted, blocked`` with nonnegative weights.  Distrust
    walks the reversed edges.  Both walks are kinds of one rank table, so a step
    is one join and one sum.
    """
    both = (edges.select(F.lit("trust").alias("kind"), F.col("src").alias("host"), F.col("dst").alias("next"), "weight")
            .union(edges.select(F.lit("distrust"), "dst", "src", "weight")))
    total = both.groupBy("kind", "host").agg(F.sum("weight").alias("total"))
    steps = written(both.join(total, ["kind", "host"]).select("kind", "host", "next", (F.col("weight") / F.col("total")).alias("share")),
                    f"{folder}/steps")
    starts = seeds.select("host", F.explode(F.create_map(F.lit("trust"), "trusted", F.lit("distrust"), "blocked")).alias("kind", "seed"))
    starts = starts.where("seed > 0")
    sums = starts.groupBy("kind").agg(F.sum("seed").alias("all_seeds"))
    start = written(starts.join(F.broadcast(sums), "kind")  # two rows
                    .select("kind", "host", (F.col("seed") / F.col("all_seeds")).alias("rank")), f"{folder}/start")
    again = start.select("kind", "host", (F.col("rank") * (1 - damping)).alias("rank"))
    ranks, settled, k = start, False, 0
    while not settled:
        before, k = ranks, k + 4
        for _ in range(4):
            moved = ranks.join(steps, ["kind", "host"]).select("kind", F.col("next").alias("host"), (F.col("rank") * F.col("share") * damping).alias("rank"))
            ranks = moved.union(again).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        ranks = written(ranks, f"{folder}/ranks-{k}")
        both_ranks = ranks.select("kind", "host", "rank", F.lit(1).alias("now")).union(before.select("kind", "host", -F.col("rank"), F.lit(0)))
        changes = both_ranks.groupBy("kind", "host").agg(F.abs(F.sum("rank")).alias("change"), F.min("now").alias("is_new"))
        change, reached = changes.agg(F.coalesce(F.sum("change"), F.lit(0.0)), F.coalesce(F.sum("is_new"), F.lit(0))).first()
        settled = change <= tolerance and not reached
    return ranks.groupBy("host").agg(F.coalesce(F.sum(F.when(F.col("kind") == "trust", F.col("rank"))), F.lit(0.0)).alias("trust"),
                                     F.coalesce(F.sum(F.when(F.col("kind") == "distrust", F.col("rank"))), F.lit(0.0)).alias("distrust"))


def filter_urls(pages: DataFrame, rules: DataFrame, folder: str, max_distrust_share: float = 0.5) -> DataFrame:
    """Judge every row of ``page_id, url, html``.

    The longest fitting rule decides.  Where none fits, a host is blocked if
    distrust makes up more than ``max_distrust_share`` of its trust and distrust
    together; a host that neither reaches is allowed, as are rows without a
    host.  Null urls and urls without ``://`` have an empty host and path.
    Repeated rows get equal verdicts; other columns are ignored; an empty table
    gives an empty one.
    """
    url = F.col("url").cast("string")
    pages = pages.select(F.col("page_id").cast("long"), url_host(url).alias("host"), url_path(url).alias("path"),
                         F.col("html").cast("string"))
    hosts = pages.select("host").distinct()
    by_host = written(hosts.join(rules_by_host(hosts, rules), "host", "left"), f"{folder}/rules")
    path = F.col("path")
    judged = (pages.join(by_host, "host")
              .withColumn("found", F.get(F.filter("rules", lambda r: path.startswith(r["path"])), F.lit(0))))
    seeds = judged.groupBy("host").agg(F.count_if(F.col("found.verdict") == "allow").cast("double").alias("trusted"),
                                       F.count_if(F.col("found.verdict") == "block").cast("double").alias("blocked"))
    ranks = propagate(host_links(pages), seeds, folder)
    share = F.try_divide("distrust", F.col("trust") + F.col("distrust"))
    standing = written(ranks.select("host", "trust", "distrust", F.when(share > max_distrust_share, "block").otherwise("allow").alias("host_verdict")),
                       f"{folder}/hosts")
    return judged.drop("html").join(standing, "host", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", "host_verdict", F.lit("allow")).alias("verdict"), "trust", "distrust")


def url_filter(spark: SparkSession, tables_dir: str, rules: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """Judge every page's url."""
    table_of_rules = spark.createDataFrame(rules or RULES, "host string, path string, verdict string")
    return filter_urls(table(spark, tables_dir, "pages"), table_of_rules, run_folder(spark, "url_filter"))
