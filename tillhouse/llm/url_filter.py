"""URL filtering by explicit rules, falling back to the host's link graph reputation when no rule matches.

Trust propagates forward along links from trusted seeds (TrustRank). Distrust propagates backward from blocked seeds
to hosts that link to them (Anti-TrustRank). Both are personalised PageRank, computed with built-in functions only.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    get,
    greatest,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    split,
    startswith,
    struct,
    transform,
    translate,
    when,
)

from tillhouse.llm.groups import (
    explode_salts,
    is_hub,
    join_groups,
    edge_salt,
    summarize_groups,
)
from tillhouse.llm.texts import text_or_empty
from tillhouse.session import materialize, materialize_and_observe

URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
LINK_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)
# Maximum number of labels in a domain name.
MAX_LABELS = 127
# Weight of the bidirectional edge between a host and its parent domain, relative to a hyperlink.
PARENT_DOMAIN_WEIGHT = 0.25


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_terms: Sequence[str] = (),
    max_distrust: float = 0.15,
    damping: float = 0.85,
) -> DataFrame:
    """Classify ``pages`` (page_id, url, html) using ``rules`` (host, path, verdict: 'allow' or 'block').

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the host's ``trust`` and ``distrust``.

    A rule matches its host and all subdomains by path prefix. The longest match takes precedence, and ties resolve
    to 'block'. Unmatched URLs get their host's verdict. A host is a blocked seed if a token of its name is in
    ``blocked_terms``; otherwise a host-wide rule (path '/') makes it a trusted or blocked seed. Any other host is
    blocked if its distrust is at least ``max_distrust`` and exceeds its trust. Seeds start with a score of 1.

    A URL that is null or has no '://' gets an empty host and path, is excluded from the graph and is allowed. Null
    HTML has no links. Every row is classified, including duplicates and null ids. Empty input returns no rows.
    """
    url = text_or_empty("url")
    targets = regexp_extract_all(text_or_empty("html"), lit(LINK_HOST_PATTERN))
    parsed = materialize(
        pages.select(
            "page_id",
            _ascii_lower(regexp_extract(url, URL_PARTS_PATTERN, 1)).alias("host"),
            regexp_extract(url, URL_PARTS_PATTERN, 2).alias("path"),
            array_distinct(transform(targets, _ascii_lower)).alias("targets"),
        )
    )
    links = parsed.filter("host != ''").select(
        col("host").alias("source"), explode("targets").alias("target")
    )
    distinct_hosts = parsed.select(
        explode(array_append("targets", col("host"))).alias("host")
    ).distinct()
    hosts = materialize(_with_seed(_with_rules(distinct_hosts, rules), blocked_terms))
    edges = links.withColumn("weight", lit(1.0)).unionByName(
        _build_parent_domain_edges(hosts)
    )
    seeds = hosts.filter("seed IS NOT NULL").selectExpr(
        "host", "seed = 'allow' AS trusted"
    )
    scores = propagate_trust(edges, seeds, damping)

    reputation = (
        summarize_groups(parsed, "host", "page_id")
        .join(hosts, "host")
        .join(scores, "host", "left")
    )
    scored_pages = join_groups(
        parsed.drop("targets"),
        reputation.fillna(0.0, ["trust", "distrust"]),
        "host",
        "page_id",
    )
    matched_rule = get(
        F.filter("rules", lambda rule: startswith("path", rule["path"])), 0
    )
    is_distrusted = (col("distrust") >= max_distrust) & (col("distrust") > col("trust"))
    verdict = coalesce(
        matched_rule["verdict"], "seed", when(is_distrusted, "block").otherwise("allow")
    )
    return scored_pages.select(
        "page_id",
        "host",
        "path",
        matched_rule["rule"].alias("rule"),
        verdict.alias("verdict"),
        "trust",
        "distrust",
    )


def propagate_trust(
    edges: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each ``host`` reachable from ``seeds`` (host, trusted) over ``edges``.

    Edges have a ``source``, a ``target`` and a ``weight``; they are deduplicated and self-loops are dropped. Seeds
    start with a mass of 1. In each iteration a host propagates ``damping`` times the mass it just received, split by
    edge weight. If its weights sum to less than 1, the remainder is not propagated. A host's score is its cumulative
    mass. Iteration stops once every host receives less than ``tolerance``. Each iteration is materialized, so losing
    an executor recomputes at most one. Edges of hubs, such as a host that most others link to, are salted to avoid skew.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "The walk only ends with a damping from 0 to under 1 and a positive tolerance"
        )
    distinct_edges = (
        edges.filter("source != target")
        .groupBy("source", "target")
        .agg(F.max("weight").alias("weight"))
    )
    directed_edges = distinct_edges.selectExpr(
        "stack(2, named_struct('host', source, 'trusted', true), target,"
        " named_struct('host', target, 'trusted', false), source) AS (giver, taker)",
        "weight",
    )
    aggregates = F.sum("weight").alias("total"), count("*").alias("degree")
    source_stats = materialize(
        summarize_groups(directed_edges, "giver", "taker", *aggregates)
    )
    damped_weight = (damping * col("weight") / greatest("total", lit(1.0))).alias(
        "share"
    )
    transitions = join_groups(directed_edges, source_stats, "giver", "taker").select(
        "giver.*", "taker", damped_weight, edge_salt("taker", "degree")
    )
    transitions = materialize(transitions)
    hubs = materialize(
        source_stats.filter(is_hub("degree")).select("giver.*", "degree")
    )

    deltas = [seeds.select("host", "trusted").distinct().withColumn("mass", lit(1.0))]
    max_delta = 1.0
    while max_delta is not None and max_delta >= tolerance:
        salted = (
            deltas[-1]
            .join(hubs, ["host", "trusted"], "left")
            .select("*", explode_salts("degree"))
        )
        contributions = transitions.join(salted, ["host", "trusted", "_part"]).groupBy(
            col("taker").alias("host"), "trusted"
        )
        delta, max_delta = materialize_and_observe(
            contributions.agg(expr("sum(mass * share) AS mass")), F.max("mass")
        )
        deltas.append(delta)
    scores = (
        F.round(
            F.sum(when(col("trusted") == trusted, col("mass")).otherwise(0.0)), 9
        ).alias(name)
        for name, trusted in (("trust", True), ("distrust", False))
    )
    return reduce(DataFrame.unionByName, deltas).groupBy("host").agg(*scores)


def _ascii_lower(name: Column) -> Column:
    return translate(name, ascii_uppercase, ascii_lowercase)


def _domain_suffixes() -> Column:
    """Return the domain suffixes of ``host``, from the top-level domain to the full hostname."""
    depth = f"least(size(split(host, '[.]')), {MAX_LABELS})"
    return expr(
        f"transform(sequence(1, {depth}), labels -> substring_index(host, '.', -labels))"
    )


def _with_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the ``rules`` that match each host's domain suffixes, sorted by descending precedence."""
    rule_name = concat(_ascii_lower(col("host")), "path")
    entry = struct(
        length(rule_name).alias("length"), "verdict", rule_name.alias("rule"), "path"
    )
    valid_rules = rules.filter(col("host") != "").dropna(subset=["path", "verdict"])
    valid_rules = valid_rules.select(
        _ascii_lower(col("host")).alias("domain"), entry.alias("entry")
    ).distinct()
    matches = hosts.select("host", explode(_domain_suffixes()).alias("domain")).join(
        valid_rules, "domain", "left"
    )
    return matches.groupBy("host").agg(
        sort_array(collect_list("entry"), asc=False).alias("rules")
    )


def _with_seed(hosts: DataFrame, blocked_terms: Sequence[str]) -> DataFrame:
    has_blocked_term = arrays_overlap(
        split("host", "[^a-z]+"), lit(list(blocked_terms)).cast("array<string>")
    )
    host_rule = get(F.filter("rules", lambda rule: rule["path"].isin("", "/")), 0)
    return hosts.withColumn(
        "seed", when(has_blocked_term, "block").otherwise(host_rule["verdict"])
    )


def _build_parent_domain_edges(hosts: DataFrame) -> DataFrame:
    """Build bidirectional edges between each domain and its parent, excluding top-level domains and IP addresses."""
    suffixes = hosts.filter(col("host").rlike(r"[.][^.0-9][^.]*\z")).select(
        posexplode(_domain_suffixes())
    )
    pairs = suffixes.filter("pos >= 2").selectExpr(
        "col AS child", "substring(col, instr(col, '.') + 1) AS parent"
    )
    edges = pairs.selectExpr(
        "stack(2, child, parent, parent, child) AS (source, target)"
    )
    return edges.withColumn("weight", lit(PARENT_DOMAIN_WEIGHT))
