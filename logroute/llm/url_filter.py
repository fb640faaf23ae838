"""Block and allow decisions for web pages that also reach the pages' other addresses.

A blocked page often lives on under an address that no rule names: the address redirects
to it, or names it as its canonical address.  Addresses joined by such links, in any
number of steps, form a group, and a decision about one of them counts for all:

* a rule that fits a page's own address decides first;
* else the page is blocked if a rule blocks an address of its group and no rule allows one;
* else it is allowed.

Links come from the pages (`<link rel="canonical">`, `<meta http-equiv="refresh">`) and
from a table of redirects if there is one.  Their targets need not be among the pages.
Schemes and fragments don't tell addresses apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logroute.llm.frames import join_hot, settled
from logroute.llm.graphs import components
from logroute.operators.rules import small_side

ALLOW, BLOCK = "allow", "block"


def host_of(url: Column) -> Column:
    """What lies between `://` and the next `/`, `?` or `#`, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to `?` or `#`; else empty."""
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address_of(url: Column) -> Column:
    """Host, path and query: what a server sees of a url.  NULL without `://`."""
    query = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*[^?#]*(\?[^#]*)", 1)
    return F.when(F.contains(url, F.lit("://")), F.concat(host_of(url), path_of(url), query))


def _absolute(link: Column, url: Column) -> Column:
    """A link of the page at `url` as a whole url."""
    site = F.concat(F.lit("http://"), host_of(url))
    folder = F.regexp_extract(path_of(url), "(?s)^(.*/)", 1)
    return (
        F.when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), F.concat(F.lit("http:"), link))
        .when(link.startswith("/"), F.concat(site, link))
        .when(F.length(folder) > 0, F.concat(site, folder, link))
        .otherwise(F.concat(site, F.lit("/"), link))
    )


def alias_links(pages: DataFrame) -> DataFrame:
    """`url, target` for every canonical and refresh link in the pages' html.

    Comments and scripts don't count.  Attributes may stand in any order and case.
    """
    read = F.regexp_replace("html", r"(?is)<!--.*?-->|<script\b.*?</script>", " ")
    tags = F.regexp_extract_all(read, F.lit(r"(?i)<(?:link|meta)\b[^>]*>"), F.lit(0))
    tags = pages.where(F.contains(F.col("url"), F.lit("://"))).select("url", F.explode(tags).alias("tag"))
    canonical = F.col("tag").rlike(r"""(?is)^<link\b.*\brel\s*=\s*["']?canonical\b""")
    refresh = F.col("tag").rlike(r"""(?is)^<meta\b.*\bhttp-equiv\s*=\s*["']?refresh\b""")
    link = F.when(canonical, F.regexp_extract("tag", r"""(?i)\bhref\s*=\s*["']?\s*([^"'\s>]+)""", 1)).when(
        refresh, F.regexp_extract("tag", r"""(?i)\burl\s*=\s*["']?\s*([^"'\s>]+)""", 1)
    )
    links = tags.select("url", F.replace(link, F.lit("&amp;"), F.lit("&")).alias("link")).where("link <> ''")
    return links.select("url", _absolute(F.col("link"), F.col("url")).alias("target"))


def best_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """The rule that decides each address: `host, path, rule, rule_verdict`, none for others.

    A rule fits its host and the hosts below it, if the path begins with the rule's.  The
    longest rule wins; of equally long ones that with the longer host, then an allowing one.

    Each address looks up the endings of its host, and the beginnings of its path that are
    as long as some rule of that host, so the work follows the addresses' lengths and not
    the number of rules.
    """
    rules = rules.select(
        F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict")
    ).where("rule_host IS NOT NULL AND rule_path IS NOT NULL AND rule_verdict IN ('allow', 'block')")
    rules = rules.groupBy("rule_host", "rule_path").agg(F.min("rule_verdict").alias("rule_verdict"))
    lengths = rules.groupBy("rule_host").agg(F.collect_set(F.length("rule_path")).alias("lengths"))
    labels = F.split("host", r"\.")
    endings = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    asked = addresses.select("host", "path").distinct().select("host", "path", F.explode(endings).alias("rule_host"))
    asked = asked.join(small_side(lengths), "rule_host").select("host", "path", "rule_host", F.explode("lengths").alias("_n"))
    asked = asked.where(F.length("path") >= F.col("_n")).withColumn("rule_path", F.expr("left(path, _n)"))
    found = asked.join(small_side(rules), ["rule_host", "rule_path"])
    rank = F.struct(
        F.length(F.concat("rule_host", "rule_path")), F.length("rule_host"), (F.col("rule_verdict") == ALLOW).cast("int")
    )
    best = found.groupBy("host", "path").agg(F.max_by(F.struct("rule_host", "rule_path", "rule_verdict"), rank).alias("best"))
    return best.select("host", "path", F.concat("best.rule_host", "best.rule_path").alias("rule"), "best.rule_verdict")


def judge_pages(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """`page_id, host, path, rule, verdict` and `aliases_decide` for every row of `pages`.

    `pages` has `page_id, url, html`, `rules` has `host, path, verdict` (allow or block) and
    `redirects`, if given, `url, target`.  Other columns are ignored.  `rule` is the rule
    that fits the page itself, NULL if none does; `aliases_decide` says that the verdict is
    that of the page's group.

    A url that is null or has no `://` gets an empty host and path, no group and `allow`.
    Rows that repeat are judged alike and all returned; null html holds no links; an empty
    table gives an empty result.
    """
    url = F.col("url")
    rows = pages.select(
        "page_id", host_of(url).alias("host"), path_of(url).alias("path"), address_of(url).alias("address")
    )
    links = alias_links(pages)
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))
    ends = links.select(F.struct("url").alias("a"), F.struct(F.col("target").alias("url")).alias("b"))
    ends = settled(ends.where(address_of(F.col("a.url")).isNotNull() & address_of(F.col("b.url")).isNotNull()))

    groups = components(ends.select(address_of(F.col("a.url")).alias("a"), address_of(F.col("b.url")).alias("b")))
    linked = ends.select(F.explode(F.array("a.url", "b.url")).alias("url"))
    linked = linked.select(host_of(url).alias("host"), path_of(url).alias("path"), address_of(url).alias("node")).distinct()
    decided = settled(best_rules(rows.select("host", "path").union(linked.select("host", "path")), rules))
    members = groups.join(linked, "node").join(decided, ["host", "path"], "left")
    opinions = members.groupBy("component").agg(
        F.bool_or(F.coalesce(F.col("rule_verdict") == ALLOW, F.lit(False))).alias("allowed"),
        F.bool_or(F.coalesce(F.col("rule_verdict") == BLOCK, F.lit(False))).alias("blocked"),
    )
    blocked = join_hot(groups, opinions.where("blocked AND NOT allowed"), "component", "node")
    blocked = blocked.select(F.col("node").alias("address"), F.lit(True).alias("group_blocked"))

    rows = rows.withColumn("_place", F.concat("host", "path"))
    decided = decided.select(F.concat("host", "path").alias("_place"), "rule", "rule_verdict")
    judged = join_hot(rows, decided, "_place", "page_id", "left")
    judged = join_hot(judged, blocked, "address", "page_id", "left")
    by_group = F.col("rule").isNull() & F.coalesce("group_blocked", F.lit(False))
    verdict = F.when(by_group, BLOCK).otherwise(F.coalesce("rule_verdict", F.lit(ALLOW)))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), by_group.alias("aliases_decide"))
