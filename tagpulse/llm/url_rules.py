"""URL filters: site rules and pattern rules, found through their rarest literal token.

A pattern is written as in public block lists: ``||`` stands for the start of
the host or of any parent domain, ``*`` for anything, ``^`` for a separator.
Every run of letters and digits that must stand alone in a matching URL is a
token of the rule; the rule is indexed by the one that fewest URLs hold.  The
tokens of a URL fetch its candidate rules, and only those run their regular
expression.  All work on the URLs is done by Spark's own functions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: (verdict, host and start of the path): for the host and its subdomains; the longest rule that fits wins.
SITE_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]

#: (verdict, pattern): for URLs that no site rule fits; allow goes before block.
PATTERN_RULES = [
    ("block", "||casino-*."),
    ("block", "-casino."),
    ("block", "||cheap-pills."),
    ("block", "||free-bets."),
    ("block", "||spam-*."),
    ("block", "/porn/"),
    ("block", "-xxx."),
    ("block", "/viagra^"),
    ("block", "/wp-login.php"),
    ("block", "||doubleclick.net^"),
]

_TOKEN = "[A-Za-z0-9]+"


def tokens(pattern: str) -> list[str]:
    """The runs of letters and digits that stand alone in every URL the pattern matches."""
    body = pattern.removeprefix("||")
    fixed = pattern != body
    found = []
    for m in re.finditer(_TOKEN, body):
        before, after = body[: m.start()][-1:], body[m.end() :][:1]
        if (before or "*" * (not fixed)) != "*" and (after or "*") != "*":
            found.append(m[0])
    return sorted(set(found))


def regex(pattern: str) -> str:
    """The pattern as a regular expression over host and rest of a URL."""
    body = pattern.removeprefix("||")
    signs = {"*": ".*", "^": "(?:[^A-Za-z0-9_.%-]|$)"}
    inner = "".join(signs.get(c) or (c if c.isalnum() else "\\" + c) for c in body)
    return ("^(?:[^/?#]*\\.)?" if body != pattern else "") + inner


def split_url(url: Column) -> dict[str, Column]:
    """``host`` (A-Z lower-cased), ``path`` and ``rest``, all after the host; empty without ``://`` or for null."""
    at = F.instr(url, "://")
    tail = F.when(at > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return {
        "host": F.translate(F.regexp_extract(tail, "^[^/?#]*", 0), upper, lower),
        "path": F.regexp_extract(tail, "^[^/?#]*([^?#]*)", 1),
        "rest": F.regexp_replace(tail, "^[^/?#]*", ""),
    }


def rule_table(spark, site_rules, pattern_rules) -> DataFrame:
    rules = [(v, r, "||" + r, True) for v, r in site_rules] + [(v, p, p, False) for v, p in pattern_rules]
    rows = [
        F.struct(
            F.lit(v).alias("verdict"), F.lit(r).alias("rule"), F.lit(site).alias("site"), F.lit(regex(p)).alias("regex"),
            F.array(*map(F.lit, tokens(p) or [""])).alias("tokens"),
        )
        for v, r, p, site in rules
    ]
    return spark.range(1).select(F.inline(F.array(*rows)))


def judge(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", site_rules=SITE_RULES, pattern_rules=PATTERN_RULES
) -> DataFrame:
    """One row for each page: id, ``host``, ``path``, ``rule``, ``pattern`` and ``verdict``.

    ``rule`` is the longest site rule that fits, else null and the pattern rules
    decide (``pattern`` names the one); what none matches is allowed, null and
    malformed URLs too.  Repeated rows and null ids give a row each.  Each
    distinct URL is judged once, so one that very many pages share costs no more.
    """
    rows = pages.select(pages[id_col].alias("id"), pages[url_col].alias("url"))
    parts = split_url(F.col("url"))
    target = F.concat(parts["host"], parts["rest"])
    urls = rows.select("url").where(F.instr("url", "://") > 0).distinct().withColumn("target", target)
    words = F.array_distinct(F.concat(F.regexp_extract_all("target", F.lit(_TOKEN), F.lit(0)), F.array(F.lit(""))))
    held = urls.select("url", "target", F.explode(words).alias("token"))

    rules = rule_table(pages.sparkSession, site_rules, pattern_rules)
    wanted = rules.select("*", F.explode("tokens").alias("token")).drop("tokens")
    often = held.join(wanted.select("token").distinct(), "token").groupBy("token").count()
    rarest = Window.partitionBy("regex", "verdict").orderBy(F.coalesce("count", F.lit(0)), "token")
    index = wanted.join(often, "token", "left").withColumn("n", F.row_number().over(rarest)).where("n = 1").drop("n", "count")

    # Site rules before patterns, longer before shorter, allow before block.
    best = F.max(F.struct(
        "site", F.when(F.col("site"), F.length("rule")).otherwise(0).alias("size"), (F.col("verdict") == "allow").alias("allow"), "rule", "verdict"
    ))
    found = held.join(index, "token").where(F.expr("target rlike regex")).groupBy("url").agg(best.alias("best"))
    return rows.join(found, "url", "left").select(
        F.col("id").alias(id_col),
        parts["host"].alias("host"),
        parts["path"].alias("path"),
        F.when(F.col("best.site"), F.col("best.rule")).alias("rule"),
        F.when(~F.col("best.site"), F.col("best.rule")).alias("pattern"),
        F.coalesce("best.verdict", F.lit("allow")).alias("verdict"),
    )
