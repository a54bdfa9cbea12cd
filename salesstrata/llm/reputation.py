"""URL filtering by fixed rules and by the reputation of hosts.

Pages with a known outcome vote for their host.  A host with few votes leans
on its registered domain, the domain on its suffix and the suffix on all
pages: each level is a beta prior for the next, and how tightly it binds is
estimated from how much the outcomes differ below it.  A page is blocked when
even the upper end of what its host's outcomes allow is too low.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from functools import cache
from pathlib import Path

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesstrata.llm.tables import stored

ALLOW, BLOCK = "allow", "block"

# A host is blocked if its share of good pages lies below LEAST_GOOD with a
# distance of SIGMAS standard deviations.
LEAST_GOOD = 0.5
SIGMAS = 1.64

LEVELS = ["suffix", "domain", "host"]


def _lower(value: Column) -> Column:
    return F.translate(value, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host`` and ``path`` of ``url``; both are empty without ``://``."""
    start = F.instr("url", "://")
    rest = F.when(start > 0, F.substring(F.col("url"), start + 3, F.length("url"))).otherwise("")
    return pages.withColumn("host", _lower(F.regexp_extract(rest, r"^([^/?#]*)", 1))).withColumn(
        "path", F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    )


def matching_rule(rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of the rules ``(verdict, "host/path")`` that fits ``host`` and ``path``, as a struct.

    A rule fits its host and all subdomains where the path starts with its
    own.  Of rules of equal length the first in the list wins.
    """
    found = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(slash + path)
        found.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*found, F.lit(None).cast("struct<rule:string,verdict:string>"))


def read_suffixes(lines: Iterable[str]) -> frozenset[str]:
    """The rules of a public suffix list, also in the ASCII form that URLs use."""
    rules = {line.split()[0] for line in lines if line.strip() and not line.startswith("//")}
    return frozenset(rules | {".".join(p if p.isascii() else f"xn--{p.encode('punycode').decode()}" for p in r.split(".")) for r in rules})


@cache
def public_suffixes() -> frozenset[str]:
    """The rules of the public suffix list that comes with this package."""
    return read_suffixes(Path(__file__).with_name("public_suffix_list.dat").read_text("utf-8").splitlines())


def domain_and_suffix(host: str, suffixes: Collection[str]) -> tuple[str, str]:
    """The registered domain of a host and the suffix that it is registered under."""
    domain, tail = host, host
    while "." in tail:
        above = tail.partition(".")[2]
        if f"!{tail}" in suffixes:
            return tail, above
        if tail in suffixes or f"*.{above}" in suffixes:
            break
        domain, tail = tail, above
    return domain, tail


def _parents(suffixes: Collection[str]) -> dict[str, Column]:
    def parents(hosts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([domain_and_suffix(h, suffixes) for h in hosts], columns=["domain", "suffix"])

    found = F.pandas_udf(parents, "domain string, suffix string")("host")
    return {"domain": found["domain"], "suffix": found["suffix"]}


def reputations(pages: DataFrame, good: Column, suffixes: Collection[str]) -> DataFrame:
    """``host, expected, upper`` for every host of ``pages``.

    ``good`` is true or false for a page with a known outcome and null for
    the others.  ``expected`` is the estimated share of good pages and
    ``upper`` the upper end of what the outcomes allow.  Without any outcome
    all hosts are expected to be good.
    """
    hosts = pages.groupBy("host").agg(F.count(good).alias("n"), F.count_if(good).alias("x")).withColumns(_parents(suffixes))
    # A row for each host, from which all levels are counted without reading the pages again.
    tables = {"host": stored(hosts, "hosts")}
    for child, parent in (("host", "domain"), ("domain", "suffix")):
        keys = [k for k in LEVELS[: LEVELS.index(parent) + 1]]
        tables[parent] = tables[child].groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("x").alias("x"))
    n, x = tables["suffix"].agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("x"), F.lit(0))).first()
    above = None
    for name in LEVELS:
        table = tables[name]
        if above is None:
            table = table.withColumn("prior", F.lit((x + 1) / (n + 1)))
        else:
            table = table.join(above, LEVELS[LEVELS.index(name) - 1])
        bound = F.lit(_strength(table))
        a = F.col("prior") * bound + F.col("x")
        total = bound + F.col("n")
        table = table.withColumn("expected", a / total).withColumn(
            "upper", F.col("expected") + SIGMAS * F.sqrt(F.col("expected") * (1 - F.col("expected")) / (total + 1))
        )
        above = table.select(name, F.col("expected").alias("prior"))
    return table.select("host", "expected", "upper")


def _strength(table: DataFrame) -> float:
    """How many outcomes the prior is worth, from the spread of the outcomes around it."""
    mean = F.col("n") * F.col("prior")
    spread = F.col("prior") * (1 - F.col("prior"))
    excess, scale = table.agg(
        F.sum((F.col("x") - mean) ** 2 - F.col("n") * spread), F.sum(F.col("n") * (F.col("n") - 1) * spread)
    ).first()
    alike = min(0.9, max(0.001, excess / scale)) if scale else 0.5
    return 1 / alike - 1


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]], suffixes: Collection[str] | None = None) -> DataFrame:
    """``page_id, host, path, rule, verdict, expected`` for every page.

    A fitting rule decides; its verdicts are also the outcomes from which the
    hosts of all other pages are judged.  A null URL has an empty host and
    path.  Only ``page_id`` and ``url`` are read, and repeated rows each get a
    result.  ``suffixes`` are the rules of a public suffix list, by default
    those of ``public_suffixes``.
    """
    found = with_host_and_path(pages.select("page_id", "url")).withColumn("found", matching_rule(rules))
    hosts = reputations(found, F.col("found.verdict") == ALLOW, public_suffixes() if suffixes is None else suffixes)
    by_host = F.when(F.col("upper") < LEAST_GOOD, BLOCK).otherwise(ALLOW)
    return found.join(hosts, "host").select(
        "page_id", "host", "path", "found.rule", F.coalesce("found.verdict", by_host).alias("verdict"), "expected"
    )
