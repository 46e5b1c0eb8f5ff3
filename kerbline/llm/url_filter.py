"""URL allowlist and blocklist filtering with alias propagation, using only built-in functions.

A blocked page is often reachable at other URLs. Redirects and canonical links group these aliases
into connected components, and a block propagates to the whole component unless one of its members
is explicitly allowed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.llm.corpus import ascii_lower, or_empty, materialize
from kerbline.operators.components import component_members
from kerbline.operators.skew import lookup_join, salted_join

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:"
_INERT_MARKUP = r"(?is)<!--.*?(?:-->|\z)|<(script|style|textarea)\b.*?(?:</\1|\z)"
_CANONICAL_TAG = r"""(?i)<link(?=[^<>]*\srel\s*=\s*["']?canonical["'\s/>])\s[^<>]*>"""
_REFRESH_TAG = (
    r"""(?i)<meta(?=[^<>]*\shttp-equiv\s*=\s*["']?refresh["'\s/>])\s[^<>]*>"""
)
_CANONICAL_TARGET = r"""(?i)\shref\s*=\s*["']?\s*([^"'\s>]+)"""
_REFRESH_TARGET = r"""(?i)\burl\s*=\s*["']?\s*([^"'\s>]+)"""


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_by`` per page.

    ``rules`` has ``action`` (allow or block), ``host`` and ``path``. A rule matches URLs on its host
    or any subdomain by path prefix. The longest rule takes precedence, and ties resolve to allow.

    A URL that matches a rule gets that rule's verdict. An unmatched URL is blocked if one of its
    aliases is explicitly blocked and none is explicitly allowed; ``blocked_by`` is the
    lexicographically smallest blocked alias. Aliases come from canonical links and meta refreshes
    in ``html`` and from ``redirects`` (url, target), and need not appear in ``pages``. Matching
    ignores the scheme, the fragment and the case of the host.

    A URL that is null or lacks ``://`` has an empty host and path, has no aliases and is allowed.
    Null HTML produces no links. A null rule path is treated as empty. Rules without a host or a
    valid action are ignored, as are extra columns. Duplicate rows are preserved, and any input may
    be empty.
    """
    url = F.col("url")
    page_targets = materialize(
        pages.select(
            "page_id", url, _extract_link_targets(F.col("html")).alias("targets")
        )
    )
    links = page_targets.select(url, F.explode("targets").alias("target"))
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))
    edges = links.select(
        _normalise_url(url).alias("a"), _resolve_url(url, F.col("target")).alias("b")
    )
    edges = materialize(edges.withColumn("b", _normalise_url(F.col("b")))).dropna()

    page_addresses = page_targets.select(
        "page_id", _normalise_url(url).alias("address")
    )
    addresses = (
        page_addresses.select("address")
        .union(edges.select("a"))
        .union(edges.select("b"))
    )
    rule_matches = materialize(
        _match_best_rules(materialize(addresses.dropna().distinct()), rules)
    )
    members = materialize(component_members(edges, collapse_in_tasks=False))
    propagated_blocks = _propagate_blocks(
        members.toDF("address", "component"), rule_matches
    )
    verdicts = materialize(
        rule_matches.unionByName(propagated_blocks, allowMissingColumns=True)
    )
    return salted_join(page_addresses, verdicts, ["address"], "left").select(
        "page_id",
        _extract_host(F.col("address")).alias("host"),
        _extract_path(F.col("address")).alias("path"),
        "rule",
        F.coalesce("verdict", F.lit(ALLOW)).alias("verdict"),
        F.substring("blocked_by", len("://") + 1, F.length("blocked_by")).alias(
            "blocked_by"
        ),
    )


def _extract_host(url: Column) -> Column:
    return ascii_lower(F.regexp_extract(or_empty(url), _HOST_AND_PATH, 1))


def _extract_path(url: Column) -> Column:
    return F.regexp_extract(or_empty(url), _HOST_AND_PATH, 2)


def _normalise_url(url: Column) -> Column:
    """Strip the scheme name and fragment and lowercase the host; return null if ``://`` is absent."""
    path_and_query = F.regexp_extract(url, r"://[^/?#]*([^#]*)", 1)
    return F.when(
        url.contains("://"), F.concat(F.lit("://"), _extract_host(url), path_and_query)
    )


def _extract_link_targets(html: Column) -> Column:
    """Extract the unresolved targets of the first canonical link and first meta refresh."""
    cleaned_html = F.regexp_replace(html, _INERT_MARKUP, "")
    targets = [
        F.when(
            html.rlike(tag),
            F.regexp_extract(F.regexp_extract(cleaned_html, tag, 0), target, 1),
        )
        for tag, target in (
            (_CANONICAL_TAG, _CANONICAL_TARGET),
            (_REFRESH_TAG, _REFRESH_TARGET),
        )
    ]
    decoded = (F.replace(target, F.lit("&amp;"), F.lit("&")) for target in targets)
    return F.array_remove(F.array(*map(or_empty, decoded)), "")


def _resolve_url(base: Column, target: Column) -> Column:
    """Resolve a possibly relative ``target`` against the ``base`` URL."""
    authority = F.concat(F.lit("://"), _extract_host(base))
    base_dir = F.regexp_extract(_extract_path(base), r"(?s)^/(.*/)?", 1)
    relative = F.when(target.startswith("/"), F.substring(target, 2, F.length(target)))
    relative = relative.otherwise(F.concat(base_dir, target))
    path = _remove_dot_segments(F.regexp_extract(relative, r"^[^?#]*", 0))
    query = F.regexp_extract(target, r"^[^?#]*(\?[^#]*)", 1)
    return (
        F.when(target.rlike(f"{_SCHEME}//"), target)
        .when(target.rlike(f"{_SCHEME}|^#|^$"), F.lit(None))
        .when(target.startswith("//"), F.concat(F.lit(":"), target))
        .when(target.startswith("?"), F.concat(authority, _extract_path(base), query))
        .otherwise(F.concat(authority, F.lit("/"), path, query))
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(stack: Column, segment: Column) -> Column:
        popped = F.slice(stack, 1, F.greatest(F.size(stack) - 1, F.lit(0)))
        pushed = F.array_append(stack, segment)
        return (
            F.when(segment == "..", popped)
            .when(segment == ".", stack)
            .otherwise(pushed)
        )

    segments = F.split(F.regexp_replace(path, r"(^|/)(\.\.?)\z", "$1$2/"), "/")
    return F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
    )


def _match_best_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence ``rule`` and its ``verdict`` for each matching address.

    Addresses are joined on each domain suffix, then on a path prefix of each length used by that
    domain's rules. Both are equi-joins, so the cost does not grow with the number of rules per host.
    """
    rules = rules.filter(
        F.col("action").isin(ALLOW, BLOCK) & (F.col("host") != "")
    ).select(
        ascii_lower(F.col("host")).alias("domain"),
        or_empty("path").alias("prefix"),
        "action",
    )
    rules = materialize(
        rules.groupBy("domain", "prefix").agg(F.min("action").alias("verdict"))
    )
    max_labels = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    hosts = addresses.withColumn("host", _extract_host(F.col("address")))
    domains = (
        F.substring_index("host", ".", -num_labels)
        for num_labels in range(1, max_labels + 1)
    )
    by_domain = hosts.withColumn(
        "domain", F.explode(F.array_distinct(F.array(*domains)))
    )
    prefix_lengths = rules.groupBy("domain").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )
    by_prefix = (
        lookup_join(by_domain, prefix_lengths, ["domain"])
        .withColumn("length", F.explode("lengths"))
        .withColumn("prefix", F.left(_extract_path(F.col("address")), F.col("length")))
    )
    rule = F.concat("domain", "prefix")
    precedence = F.struct(
        (-F.length(rule)).alias("brevity"), "verdict", rule.alias("rule")
    )
    return (
        lookup_join(by_prefix, rules, ["domain", "prefix"])
        .groupBy("address")
        .agg(F.min(precedence).alias("best"))
        .select("address", "best.rule", "best.verdict")
    )


def _propagate_blocks(members: DataFrame, rule_matches: DataFrame) -> DataFrame:
    """Block unmatched addresses whose component has a blocked member and no allowed member."""
    member_verdicts = materialize(members.join(rule_matches, "address", "left"))
    verdict = F.col("verdict")
    blocked_components = (
        member_verdicts.groupBy("component")
        .agg(
            F.min(F.when(verdict == BLOCK, F.col("address"))).alias("blocked_by"),
            F.count_if(verdict == ALLOW).alias("allowed"),
        )
        .filter(F.col("blocked_by").isNotNull() & (F.col("allowed") == 0))
    )
    blocked_aliases = lookup_join(
        member_verdicts.filter(verdict.isNull()), blocked_components, ["component"]
    )
    return blocked_aliases.select(
        "address", F.lit(BLOCK).alias("verdict"), "blocked_by"
    )
