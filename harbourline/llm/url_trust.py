"""Judge urls by rules and, where no rule fits, by the trust that reaches their host over links.

Hosts form a graph: a page links its host to the hosts it names in absolute
links, and a host and its parent domain are linked both ways. Trust starts at
hosts that rules allow and follows the links; distrust starts at hosts that
rules block and runs against them, to whoever points at blocked hosts. Both are
personalised PageRank. A blocked page counts by the share of its host's pages
that rules block, so a rule for one path says little about the rest of a site. A
host is blocked if distrust reaches it by more than ``threshold`` times its trust
and is also large for the number of its pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harbourline.sources.storage import new_run_dir, write_table

LINK = r"""(?i)href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
DAMPING = 0.85
STEPS = 12
#: Distrust that blocks a host, in blocked pages for each of its pages.
MIN_DISTRUST = 0.1
STEPS_PER_TABLE = 4


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?`` or ``#``, with A to Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """The path from the host's end up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _domains(host: Column) -> Column:
    """The host and every domain above it."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``rule`` and ``rule_verdict`` of the longest rule that fits, null for none.

    ``urls`` has ``host`` and ``path``; ``rules`` has ``rule``, a host followed by a
    path such as ``example.org/en/``, and ``verdict``. A rule fits its host and
    all subdomains when the path starts with the rule's. Rules meet each distinct
    host once.
    """
    rules = rules.select("rule", "verdict", F.substring_index("rule", "/", 1).alias("domain"),
                         F.regexp_extract("rule", r"(?s)^[^/]*(.*)$", 1).alias("start"))
    fitting = (urls.select("host").distinct().select("host", F.explode(_domains(F.col("host"))).alias("domain")).join(rules, "domain")
               .groupBy("host").agg(F.collect_list(F.struct(F.length("rule").alias("length"), "rule", "verdict", "start")).alias("rules")))
    best = F.array_max(F.filter("rules", lambda r: F.startswith(F.col("path"), r["start"])))
    return (urls.join(fitting, "host", "left").withColumn("best", best)
            .withColumns({"rule": F.col("best.rule"), "rule_verdict": F.col("best.verdict")}).drop("rules", "best"))


def host_links(pages: DataFrame) -> DataFrame:
    """Distinct links ``src, dst`` between hosts, from the pages' html and between hosts and their parent domains."""
    linked = F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))))
    named = pages.select(url_host(F.col("url")).alias("src"), linked.alias("dst")).distinct()
    named = named.select("src", url_host(F.concat(F.lit("://"), F.col("dst"))).alias("dst"))
    hosts = pages.select(url_host(F.col("url")).alias("host")).distinct().union(named.select("dst")).distinct()
    domains = hosts.select(F.slice(_domains(F.col("host")), F.lit(1), F.size(F.split("host", r"\.")) - 1).alias("d"))
    steps = F.zip_with("d", F.slice("d", F.lit(2), F.size("d")), lambda a, b: F.struct(a.alias("src"), b.alias("dst")))
    up = domains.select(F.explode(steps).alias("step")).select("step.src", "step.dst").distinct()
    links = named.unionByName(up).unionByName(up.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return links.filter("src <> dst AND src <> '' AND dst <> ''").distinct()


def propagate(links: DataFrame, seeds: DataFrame, steps: int = STEPS) -> DataFrame:
    """Personalised PageRank of ``trust`` along and ``distrust`` against the links, one row per host reached.

    ``seeds`` has ``kind`` (trust or distrust), ``host`` and ``mass``; each kind's mass is
    scaled to one. Every few steps the ranks are written to the shared folder,
    so that a lost executor does not repeat earlier steps.
    """
    spark = links.sparkSession
    folder = new_run_dir(spark, "url_trust")
    both = links.select(F.lit("trust").alias("kind"), "src", "dst").unionByName(
        links.select(F.lit("distrust").alias("kind"), F.col("dst").alias("src"), F.col("src").alias("dst")))
    degree = both.groupBy("kind", "src").agg((DAMPING / F.count("*")).alias("share"))
    edges = write_table(both.join(degree, ["kind", "src"]), f"{folder}/links")
    total = seeds.groupBy("kind").agg(F.sum("mass").alias("total"))
    start = write_table(seeds.join(F.broadcast(total), "kind").select("kind", "host", (F.col("mass") / F.col("total")).alias("rank")), f"{folder}/seeds")
    ranks = start
    for step in range(1, steps + 1):
        passed = ranks.withColumnRenamed("host", "src").join(edges, ["kind", "src"]).select("kind", F.col("dst").alias("host"), (F.col("rank") * F.col("share")).alias("rank"))
        restart = start.withColumn("rank", F.col("rank") * (1 - DAMPING))
        ranks = passed.unionByName(restart).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        if step % STEPS_PER_TABLE == 0:
            ranks = write_table(ranks, f"{folder}/ranks{step}")
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0)).alias(kind)
    return ranks.groupBy("host").agg(of("trust"), of("distrust"))


def judge_urls(pages: DataFrame, rules: DataFrame, threshold: float = 1.0, min_distrust: float = MIN_DISTRUST) -> DataFrame:
    """``page_id, host, path, rule, verdict, trust, distrust`` for every page.

    A null url or one without ``://`` has an empty host and path. Hosts that
    neither trust nor distrust reaches are allowed, and so are those with less
    distrust than ``min_distrust`` blocked pages for each page.
    """
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    matched = write_table(match_rules(urls, rules), new_run_dir(pages.sparkSession, "url_rules"))
    allowed = F.count_if(F.col("rule_verdict") == "allow").cast("double")
    blocked = F.count_if(F.col("rule_verdict") != "allow").cast("double")
    hosts = matched.groupBy("host").agg(F.count("*").alias("pages"), allowed.alias("trust"), blocked.alias("blocked"))
    hosts = hosts.withColumn("distrust", F.col("blocked") * F.col("blocked") / F.col("pages"))
    seeds = hosts.unpivot("host", ["trust", "distrust"], "kind", "mass").filter("mass > 0")
    scores = propagate(host_links(pages), seeds)
    # Distrust is a share of all blocked pages; back in pages it compares with the host's size.
    total = hosts.agg(F.sum("distrust").alias("total"))
    sizes = hosts.select("host", "pages").crossJoin(F.broadcast(total))
    scores = scores.join(sizes, "host").withColumn("much", F.col("distrust") * F.col("total") >= min_distrust * F.col("pages"))
    by_trust = F.when(F.col("much") & (F.col("distrust") > threshold * F.col("trust")), "block").otherwise("allow")
    return matched.join(scores, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("rule_verdict", by_trust).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"))
