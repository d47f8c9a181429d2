"""URL filtering with allow and block rules on host suffixes and path prefixes.

Each URL is expanded into candidate ``<host suffix><path prefix>`` lookup expressions. These are joined to the rules
on a four-byte SHA-256 prefix, and matches are confirmed against the full digest. The work per URL therefore does not
grow with the number of rules.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import stored

VERDICTS = ("allow", "block")
# Per-rule overhead (digest and bookkeeping) on top of its text. Rule sets over the broadcast limit use a shuffle join.
BYTES_PER_RULE = 100
BROADCAST_BYTES = 64 << 20


def host_of(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return _ascii_lower(_url_part(url, 1))


def path_of(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``, without normalizing it."""
    return _url_part(url, 2)


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, matched ``rule`` (host and path, or null) and ``verdict``.

    ``rules`` has columns ``verdict`` (allow or block), ``host`` and ``path``. A rule matches its host and all
    subdomains if its path, which must be empty or start with ``/``, is a prefix of the URL's path. The longest rule
    takes precedence, then block over allow, then the lexicographically last. Unmatched pages get ``default``.

    A null URL or one without ``://`` has an empty host and path, and matches no rule. A null rule path is treated as
    empty; rules with a missing host, an invalid path or an invalid verdict are ignored. Duplicate rows and null ids
    are preserved, and long URLs are expanded only to the lengths that occur in the rules. Other columns are ignored.
    If ``pages`` is empty so is the result, and if ``rules`` is empty every page gets the default.
    """
    if default not in VERDICTS or not 1 <= prefix_bytes <= 7:
        raise ValueError(
            f"default must be one of {VERDICTS}, and prefix_bytes between 1 and 7"
        )
    rules = stored(_valid_rules(rules), "url-rules")
    label_counts, path_lengths, size_bytes = rules.agg(
        F.collect_set(F.size(F.split("host", r"\."))),
        F.collect_set(F.length("path")),
        F.sum(F.octet_length("host") + F.octet_length("path") + BYTES_PER_RULE),
    ).first()
    hashed_rules = _with_digest(
        rules.select(F.concat("host", "path").alias("rule"), "verdict"),
        "rule",
        prefix_bytes,
    )
    hashed_rules = (
        F.broadcast(hashed_rules)
        if (size_bytes or 0) <= BROADCAST_BYTES
        else hashed_rules
    )

    urls = pages.select(
        F.struct(
            "page_id", host_of("url").alias("host"), path_of("url").alias("path")
        ).alias("page")
    )
    candidates = _with_digest(
        _lookup_expressions(urls, label_counts, path_lengths),
        "expression",
        prefix_bytes,
    )
    matches = candidates.join(hashed_rules, "prefix").filter(
        "expression_digest = rule_digest"
    )
    best_matches = matches.groupBy("page").agg(
        F.max(F.struct(F.length("rule"), "verdict", "rule")).alias("winner")
    )
    verdict = F.coalesce("winner.verdict", F.lit(default))
    return urls.join(best_matches, "page", "left").select(
        "page.*", "winner.rule", verdict.alias("verdict")
    )


def _valid_rules(rules: DataFrame) -> DataFrame:
    normalized = rules.select(
        "verdict",
        _ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
    )
    is_well_formed = F.col("host").rlike(r"\A[^/]+\z") & F.col("path").rlike(
        r"\A(/|\z)"
    )
    return normalized.filter(
        is_well_formed & F.col("verdict").isin(*VERDICTS)
    ).distinct()


def _lookup_expressions(
    urls: DataFrame, label_counts: list[int], path_lengths: list[int]
) -> DataFrame:
    """Explode each page into host suffix and path prefix combinations, limited to the lengths used by the rules."""
    host = F.col("page.host")
    path = F.col("page.path")
    by_host = urls.withColumn(
        "labels", F.explode(F.lit(label_counts).cast("array<int>"))
    )
    suffixes = by_host.filter(F.col("labels") <= F.regexp_count(host, F.lit(r"\.")) + 1)
    by_path = suffixes.withColumn(
        "chars", F.explode(F.lit(path_lengths).cast("array<int>"))
    )
    expression = F.concat(
        F.expr("substring_index(page.host, '.', -labels)"), F.left(path, F.col("chars"))
    )
    return by_path.filter(F.col("chars") <= F.length(path)).select(
        "page", expression.alias("expression")
    )


def _with_digest(df: DataFrame, column: str, prefix_bytes: int) -> DataFrame:
    digest = F.sha2(column, 256)
    prefix = F.conv(F.left(digest, F.lit(2 * prefix_bytes)), 16, 10).cast("long")
    return df.withColumns({"prefix": prefix, f"{column}_digest": F.unhex(digest)})


def _url_part(url: Column | str, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group), F.lit(""))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
