"""URL filtering against an arbitrarily large list of allow and block patterns.

Each rule is indexed by one literal token that every matching URL must contain, choosing the least frequent one in
the input URLs. Joining on tokens yields a few candidate rules per URL, and only their regexes are evaluated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showbill.distributed.joins import broadcast_if_small, skew_join
from showbill.llm.corpus import lower_ascii, string_or_empty
from showbill.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_RULE_LINE_PATTERN = rf"^\s*({ALLOW}|{BLOCK})\s+([^/\s]+)(\S*)\s*$"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_TOKEN_PATTERN = r"[A-Za-z0-9]+"
# Skip tokens next to a wildcard or at the end of a pattern, since they may match only part of a URL token.
_WHOLE_TOKEN_PATTERN = r"(?<![A-Za-z0-9*])[A-Za-z0-9]+(?=[^A-Za-z0-9*])"
# Added to every URL's tokens as the join key for rules without a literal token.
_CATCH_ALL_TOKEN = ""


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, key: str = "page_id"
) -> DataFrame:
    """Classify `pages(key, url)` using `rules(host, path, verdict)`, returning key, host, path, rule and verdict.

    The host follows the URL's first `://` and is ASCII-lowercased; the path ends before any `?` or `#`. A rule
    matches its host and all subdomains when its path is a prefix of the URL's path. In a rule, `*` matches any
    sequence of characters within the host or the path. The longest matching rule wins, and block rules win ties.

    A URL that is null or lacks `://` has an empty host and path. If no rule matches, `rule` is null and the
    verdict is `default`. Each row of `pages` produces one output row, even with a null or duplicate key. A null
    rule path is treated as empty. Rules without a host or verdict are ignored, as are any extra columns. Either
    table may be empty, and there is no limit on URL length.
    """
    url_parts = [
        F.regexp_extract(string_or_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    ]
    parsed = pages.select(
        F.col(key).alias("key"),
        lower_ascii(url_parts[0]).alias("host"),
        url_parts[1].alias("path"),
    )
    distinct_urls = parsed.select("host", "path").distinct()
    tokens = distinct_urls.withColumn(
        "token", F.explode(_extract_url_tokens(F.concat("host", "path")))
    )

    candidates = skew_join(
        tokens, broadcast_if_small(index_rules(rules, tokens)), "token"
    )
    matches = candidates.where(
        F.regexp_like(F.concat("host", "path"), F.col("expression"))
    )
    precedence = F.struct(
        F.length("rule"), F.col("verdict") == BLOCK, "rule", "verdict"
    )
    best_matches = matches.groupBy("host", "path").agg(
        F.max(precedence).alias("winner")
    )

    verdict = F.coalesce("winner.verdict", F.lit(default)).alias("verdict")
    classified = skew_join(parsed, best_matches, ["host", "path"], "left")
    return classified.select(
        F.col("key").alias(key), "host", "path", "winner.rule", verdict
    )


def parse_rules(lines: DataFrame) -> DataFrame:
    """Parse rules such as `block example.org/ads/` from a text file's `lines(value)`, skipping non-matching lines."""
    verdict, host, path = (
        F.regexp_extract("value", _RULE_LINE_PATTERN, group) for group in (1, 2, 3)
    )
    rules = lines.where(F.col("value").rlike(_RULE_LINE_PATTERN))
    return rules.select(
        host.alias("host"), path.alias("path"), verdict.alias("verdict")
    )


def index_rules(rules: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return each distinct rule with its regex, keyed by its least frequent literal token in `tokens(token)`."""
    valid_rules = rules.where((F.length("host") > 0) & F.col("verdict").isNotNull())
    host = lower_ascii("host")
    path = string_or_empty("path")
    compiled = valid_rules.select(
        F.concat(host, path).alias("rule"),
        _rule_regex(host, path).alias("expression"),
        "verdict",
    )

    literal_token = F.explode_outer(
        F.regexp_extract_all("rule", F.lit(_WHOLE_TOKEN_PATTERN), 0)
    )
    rule_tokens = compiled.withColumn("token", literal_token).fillna(
        {"token": _CATCH_ALL_TOKEN}
    )
    with_counts = skew_join(
        rule_tokens, tokens.groupBy("token").count(), "token", "left"
    ).fillna({"count": 0})
    rarest_token = F.min_by("token", F.struct("count", "token")).alias("token")
    return materialize(
        with_counts.groupBy("rule", "expression", "verdict").agg(rarest_token)
    )


def _extract_url_tokens(url: Column) -> Column:
    return F.array_append(
        F.array_distinct(F.regexp_extract_all(url, F.lit(_TOKEN_PATTERN), 0)),
        _CATCH_ALL_TOKEN,
    )


def _rule_regex(host: Column, path: Column) -> Column:
    """Build a rule's regex for matching against a URL's concatenated host and path."""

    def glob_to_regex(glob: Column, wildcard: str) -> Column:
        return F.replace(
            F.regexp_replace(glob, r"[\p{Punct}&&[^*]]", r"\\$0"),
            F.lit("*"),
            F.lit(wildcard),
        )

    return F.concat(
        F.lit(r"(?s)\A(?:[^/]*\.)?"),
        glob_to_regex(host, "[^/]*"),
        F.lit(r"(?=/|\z)"),
        glob_to_regex(path, ".*"),
    )
