"""URL allowlists and blocklists whose matching cost does not grow with the length of the lists.

Each rule is a regular expression, indexed by whichever of its literal tokens occurs in the fewest
URLs. An equi-join on a URL's tokens finds its candidate rules, and only those are evaluated.
Everything runs in built-in Spark functions.

Rules are matched against a URL's `address`: the lower-cased host, the path and the query. A token
is a maximal run of ASCII letters and digits in the address.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionflow.operators.joins import skew_join
from sessionflow.runtime import materialize

_URL = r"://([^/?#]*)([^?#]*)([^#]*)"
_HOST_OR_SUBDOMAIN = r"^(?:[^/?]*\.)?"
_SEPARATOR = r"(?:[^\w.%-]|\z)"
_TOKEN = "[a-z0-9]+"
_DELIMITER = "[^a-z0-9*]"


def compile_site_rules(rules: DataFrame) -> DataFrame:
    """Compile rows of `host`, `path` and `verdict` to site rules, which override pattern rules.

    A rule matches its host and all subdomains if its path is a case-sensitive prefix of the URL's
    path. A null path is treated as empty.
    """
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    regex = F.concat(
        F.lit(_HOST_OR_SUBDOMAIN),
        _escape_regex(host),
        F.lit("(?![^/?])"),
        _escape_regex(path),
    )
    delimited = F.concat(
        F.lit("."), host, F.coalesce(F.nullif(path, F.lit("")), F.lit("/"))
    )
    return _compile_rules(rules, F.concat(host, path), "site", regex, delimited)


def compile_pattern_rules(rules: DataFrame) -> DataFrame:
    """Compile rows of Adblock-style `pattern` and `verdict`. Matching is case-insensitive.

    `*` matches anything, and `^` matches a separator or the end. A leading `||` anchors a pattern
    at the host or one of its labels, and `|` anchors it at either end of the address.
    """
    pattern = F.col("pattern")
    body = _escape_regex(F.regexp_replace(pattern, r"^\|\|?|\|\z", ""))
    body = F.replace(
        F.replace(body, F.lit(r"\*"), F.lit(".*")), F.lit(r"\^"), F.lit(_SEPARATOR)
    )
    anchor = F.when(pattern.startswith("||"), _HOST_OR_SUBDOMAIN).when(
        pattern.startswith("|"), "^"
    )
    regex = F.concat_ws(
        "", F.lit("(?is)"), anchor, body, F.when(pattern.endswith("|"), r"\z")
    )
    return _compile_rules(rules, pattern, "pattern", regex, pattern)


def compile_host_word_rules(rules: DataFrame) -> DataFrame:
    """Compile rows of `word` and `verdict` to pattern rules that match whole tokens of the host.

    For example, `bets` matches `free-bets.example`, but not `alphabets.example` or a path.
    Matching is case-insensitive.
    """
    word = _ascii_lower(F.col("word"))
    regex = F.concat(
        F.lit("^[^/?]*(?<![a-z0-9])"), _escape_regex(word), F.lit("(?![a-z0-9])")
    )
    return _compile_rules(
        rules, word, "pattern", regex, F.concat(F.lit("."), word, F.lit("."))
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `rule_kind` and `verdict` for each row of `pages`.

    The host runs from the first `://` to `/`, `?` or `#`, and the path continues to `?` or `#`.
    Both are empty if `url` is null or has no `://`.

    If several compiled `rules` match, precedence goes to site rules, then the longest rule, then
    block rules, then the lexicographically last. If none match, the rule is null and the verdict
    is `default`. Null and duplicate ids are preserved, rules with a null text or verdict are
    ignored, and empty input gives empty output.
    """
    host, path, query = (
        F.regexp_extract(F.concat_ws("", "url"), _URL, n) for n in (1, 2, 3)
    )
    parsed_urls = pages.select(
        "page_id",
        _ascii_lower(host).alias("host"),
        path.alias("path"),
        query.alias("query"),
    ).withColumn("address", F.concat("host", "path", "query"))
    # Add the empty token to every URL: it is the join key for rules without a complete token.
    tokens = F.array_union(
        _extract_tokens(F.col("address"), _TOKEN), F.array(F.lit(""))
    )
    postings = (
        parsed_urls.select("address").distinct().withColumn("token", F.explode(tokens))
    )

    precedence = [
        F.col("rule_kind") == "site",
        F.length("rule"),
        F.col("verdict") == "block",
    ]
    best_matches = (
        postings.join(build_rule_index(rules, postings), "token")
        .filter(F.regexp_like("address", "regex"))
        .groupBy("address")
        .agg(
            F.max(F.struct(*precedence, "rule", "rule_kind", "verdict")).alias("winner")
        )
    )
    verdict = F.coalesce("winner.verdict", F.lit(default)).alias("verdict")
    classified = skew_join(parsed_urls, best_matches, "address", "left")
    return classified.select(
        "page_id", "host", "path", "winner.rule", "winner.rule_kind", verdict
    )


def build_rule_index(rules: DataFrame, postings: DataFrame) -> DataFrame:
    """Index each rule by its least frequent `token` in `postings`.

    The index is materialized so that Spark knows its size and broadcasts it only if it is small.
    """
    rule_tokens = rules.withColumn("token", F.explode("tokens"))
    token_counts = (
        postings.join(rule_tokens, "token", "left_semi").groupBy("token").count()
    )
    rarest_token = F.min(F.struct(F.coalesce("count", F.lit(0)), "token"))["token"]
    index = (
        skew_join(rule_tokens, token_counts, "token", "left")
        .groupBy("rule", "rule_kind", "verdict", "regex")
        .agg(rarest_token.alias("token"))
    )
    return materialize(index, "url-rules")


def _compile_rules(
    rules: DataFrame, rule_text: Column, kind: str, regex: Column, delimited: Column
) -> DataFrame:
    """Build the compiled rule rows with their indexable tokens.

    A token next to a wildcard or an unanchored end may be part of a longer token in the URL, so it
    cannot be indexed.
    """
    tokens = _extract_tokens(delimited, f"(?<={_DELIMITER}){_TOKEN}(?={_DELIMITER})")
    return rules.select(
        rule_text.alias("rule"),
        F.lit(kind).alias("rule_kind"),
        "verdict",
        regex.alias("regex"),
        F.when(F.size(tokens) > 0, tokens)
        .otherwise(F.array(F.lit("")))
        .alias("tokens"),
    ).dropna()


def _extract_tokens(text: Column, regex: str) -> Column:
    return F.regexp_extract_all(_ascii_lower(text), F.lit(regex), 0)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _escape_regex(text: Column) -> Column:
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")
