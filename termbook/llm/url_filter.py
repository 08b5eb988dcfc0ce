"""Judging URLs by rules and by the reputation of their hosts, with built-in functions only.

A host's rate of bad pages is estimated by empirical Bayes. Its labelled pages are binomial draws
from a rate that has a beta prior centred on its registered domain, whose own prior is centred on
its suffix, and that on the whole crawl. How firmly each level holds to the one above is estimated
from how much its members differ. A host with few labels thus takes after its domain, and one bad
page condemns nobody: a host is blocked only if a lower bound on its rate is too high.

Pages are counted per host before anything is joined, and their contents are never read.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Sequence
from functools import cache
from importlib.resources import files
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    translate,
    when,
)

from termbook.operators.joins import join_group_summary
from termbook.workspace import materialize, materialize_with_metrics

# A prior counts as at least and at most so many labelled pages.
_PRIOR_PAGES = (2, 1000)


class Rule(NamedTuple):
    """A ``verdict`` for ``host`` and all its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@cache
def public_suffixes() -> frozenset[str]:
    """All rules of the bundled Public Suffix List, those of other scripts in Punycode too."""

    def as_ascii(label: str) -> str:
        return label if label.isascii() else f"xn--{label.encode('punycode').decode()}"

    lines = (
        files(__package__)
        .joinpath("public_suffix_list.dat")
        .read_text("utf-8")
        .splitlines()
    )
    rules = {
        line.split()[0] for line in lines if line.strip() and not line.startswith("//")
    }
    return frozenset(
        rules | {".".join(map(as_ascii, rule.split("."))) for rule in rules}
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    suffixes: Collection[str] | None = None,
) -> DataFrame:
    """A ``verdict`` for every row of ``(page_id, url, bad)``, where ``bad`` is null if unlabelled.

    The longest ``rule`` that fits decides; in a tie the longer host, and then ``block``. Without
    one, a page is blocked if its host's rate of bad pages exceeds ``max_bad_rate`` with the given
    ``confidence``. The result also has ``host``, ``path``, the posterior mean ``bad_rate`` and its
    lower bound ``bad_rate_low``, by Wilson's formula on the posterior's counts.

    Registered domains follow from ``suffixes``, by default :func:`public_suffixes`. As in that
    list, a leading ``*`` stands for any label, and ``!`` marks a name that is no suffix after all.

    A URL that is null or lacks ``://`` has an empty host and path, and all these count as one host.
    Rows with null or repeated ids are judged and counted like any other, and further columns are
    ignored. Without any labels only rules block.
    """
    suffixes = public_suffixes() if suffixes is None else suffixes
    located = pages.select("page_id", col("bad").cast("int"), *_parse_host_and_path())
    hosts = located.groupBy("host").agg(
        expr("count(bad) AS labelled"), expr("coalesce(sum(bad), 0) AS bad")
    )
    z = NormalDist().inv_cdf(confidence)
    margin = f"{z}D * sqrt(rate * (1 - rate) * weight + {z * z / 4}D)"
    reputations = _compute_posteriors(
        _with_domain_and_suffix(hosts, suffixes)
    ).selectExpr(
        "host",
        "rate AS bad_rate",
        f"(rate * weight + {z * z / 2}D - {margin}) / (weight + {z * z}D) AS bad_rate_low",
    )
    judged = join_group_summary(located, reputations, "host").withColumn(
        "fit", _match_best_rule(rules)
    )
    by_reputation = when(col("bad_rate_low") > max_bad_rate, "block").otherwise("allow")
    verdict = coalesce("fit.verdict", by_reputation).alias("verdict")
    return judged.select(
        "page_id", "host", "path", "fit.rule", verdict, "bad_rate", "bad_rate_low"
    )


def _parse_host_and_path() -> list[Column]:
    url = coalesce("url", lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    lowered = translate(
        host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return [lowered.alias("host"), path.alias("path")]


def _match_best_rule(rules: Sequence[Rule]) -> Column:
    def precedence(rule: Rule) -> tuple:
        return len(rule.host + rule.path), len(rule.host), rule.verdict == "block"

    dotted = concat(lit("."), "host")
    best = when(lit(False), lit(None).cast("struct<rule: string, verdict: string>"))
    for verdict, host, path in sorted(rules, key=precedence, reverse=True):
        if verdict not in ("allow", "block"):
            raise ValueError(f"a rule must allow or block, not {verdict!r}")
        fit = struct(lit(host + path).alias("rule"), lit(verdict).alias("verdict"))
        best = best.when(
            dotted.endswith(f".{host}") & col("path").startswith(path), fit
        )
    return best


def _with_domain_and_suffix(hosts: DataFrame, suffixes: Collection[str]) -> DataFrame:
    """Add ``domain`` and ``suffix``, ignoring login and port. An IP address is its own domain."""
    name = regexp_replace("host", r"^.*@|\.?(:\d*)?$", "")
    named = hosts.withColumn("name", name).withColumns(
        {
            "labels": _count_suffix_labels(suffixes),
            "ip": col("name").rlike(r"^[\d.]+$|^\["),
        }
    )
    return named.selectExpr(
        *hosts.columns,
        "IF(ip, name, substring_index(name, '.', -labels - 1)) AS domain",
        "IF(ip, '', substring_index(name, '.', -labels)) AS suffix",
        "'' AS crawl",
    )


def _count_suffix_labels(suffixes: Collection[str]) -> Column:
    """How many labels the suffix of ``name`` has: an exception decides, else the longest rule."""
    endings = defaultdict(list)
    for rule in sorted(suffixes):
        is_exception = rule.startswith("!")
        ending = rule.removeprefix("!").removeprefix("*.")
        quoted = "'" + ending.replace("\\", "\\\\").replace("'", "\\'") + "'"
        length = rule.count(".") + 1 - is_exception
        endings[is_exception, length, ending.count(".") + 1].append(quoted)
    labels = lit(1)
    for (_, length, compared), listed in sorted(endings.items()):
        # As SQL, thousands of literals reach the JVM in one call.
        fits = expr(f"substring_index(name, '.', -{compared}) IN ({', '.join(listed)})")
        labels = when(fits, length).otherwise(labels)
    return labels


def _compute_posteriors(hosts: DataFrame) -> DataFrame:
    """Each host's beta posterior, as its mean ``rate`` and the ``weight`` of pages behind it."""
    hosts = materialize(hosts)

    def totals(*levels: str) -> DataFrame:
        sums = expr("sum(labelled) AS labelled"), expr("sum(bad) AS bad")
        return hosts.groupBy(*levels).agg(*sums)

    known = _with_posterior(
        totals("crawl").withColumn("prior", lit(0.5)), _PRIOR_PAGES[0]
    )
    for parent, level in (
        ("crawl", "suffix"),
        ("suffix", "domain"),
        ("domain", "host"),
    ):
        nodes = join_group_summary(
            totals(parent, level), known.select(parent, "rate", "weight"), parent
        )
        # A node's own pages are taken out of its parent's posterior, so that they count only once.
        prior = "(rate * weight - bad) / (weight - labelled)"
        nodes, moments = materialize_with_metrics(
            nodes.selectExpr(
                level, "labelled", "bad", f"least(greatest({prior}, 0), 1) AS prior"
            ),
            excess="sum(IF(labelled > 1, (bad * (bad - 1) / (labelled - 1) - 2 * bad * prior)"
            " / labelled + prior * prior, 0))",
            widest="sum(IF(labelled > 1, prior * (1 - prior), 0))",
        )
        known = _with_posterior(
            nodes,
            _estimate_prior_strength(moments["excess"] or 0, moments["widest"] or 0),
        )
    return known


def _estimate_prior_strength(excess: float, widest: float) -> float:
    """The strength of a beta prior by the method of moments.

    ``excess`` sums unbiased estimates of how far the true rates lie from their prior means,
    squared. A prior worth k pages lets them vary by one part in k + 1 of the ``widest`` possible
    variance.
    """
    fewest, most = _PRIOR_PAGES
    if not widest:
        return fewest
    return most if excess <= 0 else min(max(widest / excess - 1, fewest), most)


def _with_posterior(nodes: DataFrame, prior_pages: float) -> DataFrame:
    weight = col("labelled") + float(prior_pages)
    rate = (col("bad") + col("prior") * prior_pages) / weight
    return nodes.withColumns({"rate": rate, "weight": weight})
