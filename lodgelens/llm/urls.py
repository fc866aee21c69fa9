"""URL classification using host and path rules and an arbitrarily large blocklist."""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.llm.bloom import BITS_PER_KEY, BlockedBloomFilter
from lodgelens.llm.storage import store
from lodgelens.operators.joins import salted_join

_URL_PARTS = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_TRACKING_PARAM = r"^(?:$|(?:utm_\w+|gclid|fbclid)=)"
"""Matches empty query parameters and tracking parameters."""


class UrlRule(NamedTuple):
    """Rule that allows or blocks a path prefix on a lowercase host and its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` to ``/``, ``?`` or ``#``, lowercasing ASCII only."""
    return F.translate(_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host to ``?`` or ``#``."""
    return _part(url, 2)


def canonical_url(url: Column | str) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, leading ``www.``, default port, trailing dot or slash, fragment
    and tracking parameters, and sorts the remaining query parameters.
    """
    host = F.regexp_replace(url_host(url), r"^(?:.*@)?(?:www\.)?|\.?(?::80|:443)?$", "")
    path = F.regexp_replace(url_path(url), "/$", "")
    params = F.filter(
        F.split(_part(url, 3), "&"), lambda param: ~param.rlike(_TRACKING_PARAM)
    )
    query = F.nullif(F.array_join(F.sort_array(params), "&"), F.lit(""))
    return F.when(_part(url, 1) != "", F.concat_ws("?", F.concat(host, path), query))


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    bits_per_url: float = BITS_PER_KEY,
) -> DataFrame:
    """Assign an allow or block ``verdict`` to each ``url`` in ``pages``.

    The longest matching ``rule`` applies, with ties broken by list order. If no rule matches, a
    page is blocked when it is ``listed``, meaning its ``canonical_url`` equals that of a blocklist
    ``url``. A Bloom filter rules out most pages map-side. Only ``possible_hit`` rows are shuffled
    for an exact join, so the verdict doesn't depend on the filter's size.

    A null URL, or one without ``://``, has an empty ``host`` and ``path`` and is never listed. Rows
    are classified independently, including duplicates and rows with a null ``page_id``.
    """
    blocked_urls = store(
        blocklist.select(canonical_url("url").alias("canonical_url"))
        .distinct()
        .dropna()
    )
    parsed = pages.select(
        "page_id",
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        canonical_url("url").alias("canonical_url"),
    )
    bloom = BlockedBloomFilter(blocked_urls, "canonical_url", bits_per_url)
    probed = store(bloom.probe(parsed, "canonical_url", "possible_hit"))

    hits = probed.filter("possible_hit")
    lookup = blocked_urls.withColumn("listed", F.lit(True)).hint("shuffle_hash")
    verified = store(
        hits.groupBy("canonical_url").count().join(lookup, "canonical_url", "left")
    )
    flagged = (
        salted_join(
            hits, verified.drop("count"), ["canonical_url"], "left", key_counts=verified
        )
        .unionByName(probed.filter("NOT possible_hit"), allowMissingColumns=True)
        .fillna({"listed": False})
    )
    blocklist_verdict = F.when(F.col("listed"), "block").otherwise("allow")
    return flagged.withColumn("ruling", _best_matching_rule(rules)).select(
        *("page_id", "host", "path", "ruling.rule"),
        F.coalesce("ruling.verdict", blocklist_verdict).alias("verdict"),
        *("canonical_url", "listed", "possible_hit"),
    )


def _part(url: Column | str, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS, group)


def _best_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the name and verdict of the longest rule matching ``host`` and ``path``, or null."""
    dotted_host = F.concat(F.lit("."), "host")
    matches = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
