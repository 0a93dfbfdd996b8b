"""Apply allow and block rules to web pages by their URLs and URL aliases.

A blocklist is easy to bypass with a redirect, so URLs connected by redirects and canonical links are grouped, and
a block on one member propagates to the others. Implemented entirely with built-in DataFrame functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.components import connected_components
from orderloom.operators.joins import lookup_join, salted_join
from orderloom.operators.skew import KeySketch
from orderloom.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)(\?[^#]*)?"
_TRACKING_PARAMETER = r"^(?:$|utm_\w+=|gclid=|fbclid=)"
# Tags inside HTML comments and scripts are ignored.
_INERT_MARKUP = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"
_LINK_OR_META_TAG = r"(?i)<(?:link|meta)\s[^<>]*+>"
_CANONICAL = r"""(?is)^<link(?=.*?\srel\s*=\s*["']?canonical\b).*?\shref\s*=\s*["']?\s*([^"'\s>]+)"""
_REFRESH = r"""(?is)^<meta(?=.*?\shttp-equiv\s*=\s*["']?refresh\b).*?[;,]\s*url\s*=\s*["']?([^"'\s>]+)"""


def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_by`` for each row of ``pages``.

    ``pages`` has ``page_id``, ``url`` and ``html``; ``rules`` has ``host``, ``path`` and ``verdict``;
    ``redirects``, from a crawler's log, has ``url`` and ``target``.

    A rule matches its host and all subdomains by path prefix. The longest matching rule wins, with ties going to
    allow. A page with no matching rule is blocked if one of its aliases is, and ``blocked_by`` names that rule;
    however, an explicit allow on any alias takes precedence. Aliases are URLs connected by redirects, refresh
    tags and canonical links, whether crawled or not, compared after applying :func:`normalize_url`.

    A URL that is null or lacks ``://`` has an empty host and path and no aliases, and is allowed. Null HTML has
    no links. Duplicate rows get the same verdict. Rules containing nulls and any extra columns are ignored.
    """
    parsed = materialize(
        pages.select(
            "page_id", "url", extract_link_targets(F.col("html")).alias("targets")
        )
    )
    raw_links = parsed.select("url", F.explode("targets").alias("target"))
    if redirects is not None:
        raw_links = raw_links.union(redirects.select("url", "target"))
    links = materialize(
        raw_links.withColumn(
            "target", resolve_url(F.col("url"), F.col("target"))
        ).distinct()
    )

    all_urls = _add_url_columns(
        parsed.select("url").union(links.select("url")).union(links.select("target"))
    )
    distinct_urls = materialize(
        all_urls.filter("host != ''").select("host", "path", "address").distinct()
    )
    rule_matches = materialize(
        _match_rules(distinct_urls.select("host", "path").distinct(), rules)
    )
    edges = links.withColumns(
        {name: normalize_url(F.col(name)) for name in links.columns}
    ).dropna()
    roots = connected_components(edges).toDF("address", "root")

    # Rule matches and alias groups scale with the number of pages, so use shuffle joins.
    sketch = KeySketch(all_urls, ["host", "path"], ["address"])

    def join_rules_and_roots(df: DataFrame) -> DataFrame:
        with_rules = salted_join(df, rule_matches, ["host", "path"], sized_by=sketch)
        with_roots = salted_join(with_rules, roots, ["address"], sized_by=sketch)
        return with_roots.withColumn("root", F.coalesce("root", "address"))

    group_verdicts = (
        join_rules_and_roots(distinct_urls)
        .groupBy("root")
        .agg(F.min("verdict").alias("verdict"), F.min("rule").alias("blocked_by"))
    )
    blocked_groups = materialize(
        group_verdicts.filter(F.col("verdict") == BLOCK).drop("verdict")
    )
    inherited_rule = F.when(F.col("rule").isNull(), F.col("blocked_by"))
    verdict = F.coalesce(
        "verdict", F.when(inherited_rule.isNull(), ALLOW).otherwise(BLOCK)
    )
    joined = salted_join(
        materialize(
            join_rules_and_roots(_add_url_columns(parsed)).drop("url", "targets")
        ),
        blocked_groups,
        ["root"],
    )
    return joined.select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        inherited_rule.alias("blocked_by"),
    )


def normalize_url(url: Column) -> Column:
    """Normalize a URL so that conventionally equivalent variants compare equal. Return null if it has no host.

    Strips the scheme, ``www.`` or ``m.``, a default port, a trailing slash or index page, tracking parameters and
    the fragment.
    """
    host = F.regexp_replace(
        _extract_host(url), r"^(?:www|m)\.(?=.*\.)|:(?:80|443)$", ""
    )
    path = F.regexp_replace(_extract_url_part(url, 2), r"/(?:index\.html?)?$", "")
    parameters = F.filter(
        F.split(F.substr(_extract_url_part(url, 3), F.lit(2)), "&"),
        lambda param: ~param.rlike(_TRACKING_PARAMETER),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.when(host != "", F.concat_ws("?", F.concat(host, path), query))


def extract_link_targets(html: Column) -> Column:
    """Extract the unresolved target URLs from a page's canonical links and meta refresh tags."""
    tags = F.regexp_extract_all(
        F.regexp_replace(html, _INERT_MARKUP, ""), F.lit(_LINK_OR_META_TAG), 0
    )
    patterns = _CANONICAL, _REFRESH
    targets = F.transform(
        tags,
        lambda tag: F.concat(
            *(F.regexp_extract(tag, pattern, 1) for pattern in patterns)
        ),
    )
    return F.transform(
        F.array_remove(targets, ""),
        lambda target: F.replace(target, F.lit("&amp;"), F.lit("&")),
    )


def resolve_url(base: Column, target: Column) -> Column:
    """Resolve ``target`` against ``base`` to an absolute URL. Return null if it is not a web URL."""
    origin, base_path = F.regexp_extract(
        base, r"(?s)^.*?://[^/?#]*", 0
    ), _extract_url_part(base, 2)
    target_path = F.regexp_extract(target, "^[^?#]*", 0)
    merged_path = F.when(target_path == "", base_path).when(
        target_path.startswith("/"), target_path
    )
    merged_path = merged_path.otherwise(
        F.concat(F.regexp_replace(base_path, "/[^/]*$", ""), F.lit("/"), target_path)
    )

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_replace(acc, "/[^/]*$", "")
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.concat(acc, F.lit("/"), segment))
        )

    resolved_path = F.aggregate(
        F.split(F.substr(merged_path, F.lit(2)), "/"), F.lit(""), apply_segment
    )
    return (
        F.when(
            target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"),
            F.when(target.rlike("(?i)^https?://"), target),
        )
        .when(target.startswith("//"), F.concat(F.lit("https:"), target))
        .when(
            origin != "",
            F.concat(
                origin, resolved_path, F.substr(target, F.length(target_path) + 1)
            ),
        )
    )


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PATTERN, group_index), F.lit(""))


def _lower_ascii(text: Column | str) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _extract_host(url: Column) -> Column:
    return _lower_ascii(_extract_url_part(url, 1))


def _add_url_columns(df: DataFrame) -> DataFrame:
    url = F.col("url")
    return df.withColumns(
        {
            "host": _extract_host(url),
            "path": _extract_url_part(url, 2),
            "address": normalize_url(url),
        }
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best matching ``rule`` and its ``verdict`` for each ``host`` and ``path`` that has a match.

    Host suffixes are the join key, so the cost per URL does not grow with the size of the rule list.
    """
    is_valid_verdict = F.col("verdict").isin(ALLOW, BLOCK)
    validated_verdict = F.when(is_valid_verdict, F.col("verdict")).otherwise(
        F.raise_error(F.lit("a rule's verdict must be allow or block"))
    )
    valid_rules = (
        rules.select("host", "path", "verdict")
        .dropna()
        .select(_lower_ascii("host"), "path", validated_verdict)
    )
    distinct_rules = materialize(
        valid_rules.toDF("domain", "prefix", "verdict").distinct()
    )
    max_labels = (
        distinct_rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    )
    domains = F.array_distinct(
        F.array(*[F.substring_index("host", ".", -n) for n in range(1, max_labels + 1)])
    )
    candidates = urls.withColumn("domain", F.explode(domains))
    matches = lookup_join(
        candidates,
        distinct_rules,
        ["domain"],
        "inner",
        condition=F.startswith("path", "prefix"),
    )
    rule = F.concat("domain", "prefix")
    best_match = F.min(F.struct(-F.length(rule), "verdict", rule.alias("rule"))).alias(
        "deciding"
    )
    return (
        matches.groupBy("host", "path")
        .agg(best_match)
        .select("host", "path", "deciding.rule", "deciding.verdict")
    )
