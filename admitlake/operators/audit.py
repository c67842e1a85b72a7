"""Screening page urls against each host's robots rules."""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitlake.functions.robots import RobotsCache
from admitlake.functions.urls import url_host, url_scheme
from admitlake.session import ship_package

# Rules tables up to this many bytes of host and robots text are broadcast;
# a row carries a whole robots file, so the bound is on bytes, not rows.
BROADCAST_RULE_BYTES = 64 << 20

AUDIT_SCHEMA = (
    "page_id long, agent string, url string, host string, valid boolean, "
    "robots_txt string, allowed boolean, crawl_delay double"
)


def _verdicts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cache = RobotsCache()
    for pdf in batches:
        allowed, delay = [], []
        for valid, txt, agent, url in zip(pdf["valid"], pdf["robots_txt"], pdf["agent"], pdf["url"]):
            if not valid:
                allowed.append(None)
                delay.append(None)
                continue
            a, d = cache.verdict(txt, agent, url)
            allowed.append(a)
            delay.append(d)
        pdf = pdf.assign(allowed=pd.array(allowed, dtype="boolean"),
                         crawl_delay=pd.array(delay, dtype="Float64"))
        yield pdf


def audit_urls(pages: DataFrame, crawl_rules: DataFrame, agents: list[str] = ("*",),
               broadcast_bytes: int = BROADCAST_RULE_BYTES, broadcast_hosts: int = 1_000_000) -> DataFrame:
    """One row per page and agent: whether the url is valid (scheme and
    host), whether the host's robots rules allow it for the agent (NULL for
    invalid urls; a host without rules allows all), the agent's crawl delay,
    and whether every valid url of the host is allowed for that agent.

    The rules table holds one row per host; joining it carries each host's
    text to its urls, so Python never needs the pages grouped by host (a host
    holding most pages would otherwise become one task).  The per-host flag is
    an aggregate, combined map-side, joined back on (host, agent).  The rules
    are broadcast when their text size is within ``broadcast_bytes``, the
    per-host flags when their row count is within ``broadcast_hosts`` per
    agent; larger sides are joined by a shuffle, where adaptive execution
    splits the partition of a host holding most pages.
    """
    ship_package(pages.sparkSession)
    url = F.col("url")
    scheme, host = url_scheme(url), url_host(url)
    base = pages.select(
        "page_id", "url",
        F.when(host != "", host).alias("host"),
        ((scheme != "") & (host != "")).alias("valid"),
    )
    rules = crawl_rules.select(F.lower(F.col("host")).alias("host"), "robots_txt")
    rule_bytes = rules.agg(
        F.sum(F.coalesce(F.octet_length("host"), F.lit(0)) + F.coalesce(F.octet_length("robots_txt"), F.lit(0)))
    ).first()[0] or 0
    if rule_bytes <= broadcast_bytes:
        # One row per host, measured: broadcast, so the pages of a host holding
        # most urls are never gathered into one task by a shuffle on host.
        rules = F.broadcast(rules)
    # The agent list is a parameter of a few names: each url row fans out to it.
    rows = base.withColumn("agent", F.explode(F.array(*[F.lit(a) for a in agents]))).join(
        rules, "host", "left"
    )
    # The verdicts are read twice (per-host flag and rows): written once.
    judged = rows.select("page_id", "agent", "url", "host", "valid", "robots_txt").mapInPandas(
        _verdicts, AUDIT_SCHEMA
    ).drop("robots_txt").checkpoint()
    per_host = (
        judged.where(F.col("valid"))
        .groupBy("host", "agent")
        .agg(F.bool_and("allowed").alias("host_all_allowed"))
    )
    if per_host.count() <= broadcast_hosts * max(1, len(agents)):
        per_host = F.broadcast(per_host)
    return judged.join(per_host, ["host", "agent"], "left").select(
        "page_id", "agent", "url", "host", "valid", "allowed", "crawl_delay",
        F.when(F.col("valid"), F.col("host_all_allowed")).alias("host_all_allowed"),
    )
