"""URL allowlists and blocklists, implemented with DataFrame functions only.

Evaluating every rule's regex against every URL does not scale to long lists. However, a matching
URL must contain each of the rule's literal tokens in full. Each rule is therefore indexed by its
least frequent token across the URLs, and only the candidates found by a token join are evaluated.

A rules table has the columns ``name``, ``verdict``, ``is_site``, ``regex`` and ``tokens``. Create
them with ``build_site_rules`` or ``build_pattern_rules`` and combine them with ``unionByName``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.llm.frames import ascii_lower, store, sanitize_text
from flightlake.operators.joins import broadcast_if_small
from flightlake.sources.workspace import create_local_df

# Patterns for gambling, adult, spam and advertising sites, and for pages without prose.
UNWANTED_PATTERNS = (
    *("^casino^", "^casinos^", "^poker^", "^bets^", "^betting^"),
    *("^adult^*.*/", "^porn^", "^xxx^", "^escort^*.*/"),
    *("^spam^*.*/", "^cheap^pills^", "^viagra^", "^payday^loans^"),
    *("^ads^*.*/", "^adserver^", "^tracker^*.*/", "/redirect?*^url="),
    *("/wp-login.php^", "/wp-admin/", "/checkout/", "?add-to-cart=", "&add-to-cart="),
)

# Added to every URL's tokens, so rules without a literal token are evaluated against all URLs.
_WILDCARD_TOKEN = ""


def build_site_rules(rules: DataFrame) -> DataFrame:
    """Build site rules from the ``verdict``, ``host`` and ``path`` columns.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. A null
    path is treated as empty. Rules with a null host or verdict are dropped.
    """
    host = ascii_lower(F.col("host"))
    path = sanitize_text("path")
    regex = F.concat(
        F.lit(r"\A(?:[^/?]*\.)?"),
        _escape_regex(host),
        F.lit("(?![^/?])"),
        _escape_regex(path),
    )
    glob_pattern = F.concat(F.lit("."), host, F.lit("/"), path, F.lit("*"))
    return _build_rules(rules, F.concat(host, path), True, regex, glob_pattern)


def build_pattern_rules(rules: DataFrame) -> DataFrame:
    """Build rules from ``verdict`` and ``pattern`` that match anywhere in host, path and query.

    ``*`` matches any sequence; ``^`` matches the start, the end or any character other than an
    ASCII letter or digit. Matching ignores ASCII case. Rules with a null pattern or verdict are
    dropped.
    """
    regex = _escape_regex(F.col("pattern"))
    for wildcard, replacement in {r"\*": ".*", r"\^": r"(?:[^a-z0-9]|\A|\z)"}.items():
        regex = F.replace(regex, F.lit(wildcard), F.lit(replacement))
    glob_pattern = F.concat(F.lit("*"), "pattern", F.lit("*"))
    return _build_rules(
        rules, F.col("pattern"), False, F.concat(F.lit("(?is)"), regex), glob_pattern
    )


def build_unwanted_rules(spark: SparkSession) -> DataFrame:
    """Build block rules for ``UNWANTED_PATTERNS``."""
    rows = [("block", pattern) for pattern in UNWANTED_PATTERNS]
    return build_pattern_rules(
        create_local_df(spark, rows, "verdict string, pattern string")
    )


def classify_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``site_rule``, ``pattern_rule`` and ``verdict``.

    The host follows the first ``://`` and is ASCII-lowercased; the path follows the host. Among
    matching rules, site rules take precedence over patterns, then longer rules over shorter ones,
    then ``block`` over ``allow``. The best match is named in the corresponding rule column. If no
    rule matches, a URL is allowed only if it has a host.

    A null URL, or one without ``://``, has an empty host and path. URLs are never truncated.
    Rows are deduplicated on id and URL, and null ids are kept. Other columns are ignored. Empty
    input returns an empty DataFrame.
    """
    url = F.regexp_extract(sanitize_text("url"), "://([^#]*)", 1)
    parsed = pages.select("page_id", "url", url.alias("address")).select(
        *("page_id", "url"),
        ascii_lower(F.regexp_extract("address", r"\A[^/?]*", 0)).alias("host"),
        F.regexp_extract("address", r"(?s)[/?].*", 0).alias("rest"),
    )
    normalized_url = F.concat("host", "rest")
    url_tokens = F.regexp_extract_all(
        ascii_lower(normalized_url), F.lit("[a-z0-9]+"), 0
    )
    tokens = parsed.withColumn(
        "token", F.explode(F.array_union(url_tokens, F.array(F.lit(_WILDCARD_TOKEN))))
    )

    rule_index = store(index_rules(rules, tokens.select("token")))
    candidates = tokens.join(broadcast_if_small(rule_index), "token", "left").filter(
        F.col("regex").isNotNull() | (F.col("token") == _WILDCARD_TOKEN)
    )
    priority = F.struct("is_site", F.length("name").alias("length"), "verdict", "name")
    best_matches = candidates.groupBy(*parsed.columns).agg(
        F.max(F.when(F.regexp_like(normalized_url, F.col("regex")), priority)).alias(
            "winner"
        )
    )
    default_verdict = F.when(F.col("host") == "", "block").otherwise("allow")
    return best_matches.select(
        *("page_id", "host", F.substring_index("rest", "?", 1).alias("path")),
        F.when(F.col("winner.is_site"), F.col("winner.name")).alias("site_rule"),
        F.when(~F.col("winner.is_site"), F.col("winner.name")).alias("pattern_rule"),
        F.coalesce("winner.verdict", default_verdict).alias("verdict"),
    )


def _escape_regex(text: Column) -> Column:
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")


def _build_rules(
    rules: DataFrame, name: Column, is_site: bool, regex: Column, glob_pattern: Column
) -> DataFrame:
    """Build a rules table, skipping possibly partial tokens next to ``*`` in ``glob_pattern``."""
    token_regex = F.lit("(?<![a-z0-9*])[a-z0-9]+(?![a-z0-9*])")
    return rules.select(
        *(
            name.alias("name"),
            "verdict",
            F.lit(is_site).alias("is_site"),
            regex.alias("regex"),
        ),
        F.regexp_extract_all(ascii_lower(glob_pattern), token_regex, 0).alias("tokens"),
    ).dropna()


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each rule by its ``token`` found in the fewest URLs, preferring the longest on ties."""
    rule_tokens = rules.withColumn(
        "token", F.explode(F.array_append("tokens", _WILDCARD_TOKEN))
    ).drop("tokens")
    distinct_tokens = broadcast_if_small(rule_tokens.select("token").distinct())
    counts = (
        url_tokens.join(distinct_tokens, "token", "left_semi").groupBy("token").count()
    )
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    return (
        rule_tokens.join(counts, "token", "left")
        .groupBy("name", "verdict", "is_site", "regex")
        .agg(F.min(sort_key)["token"].alias("token"))
    )
