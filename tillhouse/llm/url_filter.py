"""URL allow and block rules, matched by a join on hash prefixes. Runs entirely in the JVM."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_join, filter_not_null
from tillhouse.operators.reshape import build_struct
from tillhouse.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    default_verdict: str = ALLOW,
    id_column: str = "page_id",
    url_column: str = "url",
    prefix_bits: int = 32,
) -> DataFrame:
    """Return each page's id with its ``host``, ``path``, best matching ``rule`` and ``verdict``.

    ``rules`` has a ``host``, a ``path`` and a ``verdict`` of allow or block. A rule matches its
    host and all subdomains if its path is a prefix of the URL's path. The longest rule takes
    precedence, with ties broken by longer host, then block over allow. Pages with no matching rule
    get ``default_verdict``.

    The host is what follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased;
    the path runs from there to ``?`` or ``#``. A null URL or one without ``://`` has an empty host
    and path and matches no rule. Rules without a host or a known verdict are ignored, and a null
    rule path matches every path. Duplicate pages are preserved, other columns are ignored, and
    either input may be empty.
    """
    url = F.col(url_column)
    parsed_df = pages.select(
        F.col(id_column).alias("id"), _extract_host(url), _extract_path(url)
    )
    matches_df = _match_rules(parsed_df.select("host", "path"), rules, prefix_bits)
    return skew_join(parsed_df, matches_df, ["host", "path"], "left").select(
        F.col("id").alias(id_column),
        "host",
        "path",
        "rule",
        F.coalesce("verdict", F.lit(default_verdict)).alias("verdict"),
    )


def drop_blocked(
    pages: DataFrame,
    rules: DataFrame,
    default_verdict: str = ALLOW,
    url_column: str = "url",
) -> DataFrame:
    """Return the pages that ``judge_urls`` allows, with all their columns."""
    url = F.col(url_column)
    parsed_df = pages.select(
        F.struct("*").alias("row"), _extract_host(url), _extract_path(url)
    )
    matches_df = _match_rules(parsed_df.select("host", "path"), rules)
    joined_df = skew_join(parsed_df, matches_df, ["host", "path"], "left")
    return joined_df.filter(
        F.coalesce("verdict", F.lit(default_verdict)) == ALLOW
    ).select("row.*")


def _match_rules(
    urls_df: DataFrame, rules: DataFrame, prefix_bits: int = 32
) -> DataFrame:
    """Return the best ``rule`` and its ``verdict`` for each distinct matched host and path."""
    hashed_rules_df = materialize(
        _add_hash_columns(_rank_rules(rules), "rule", "rule_digest", prefix_bits)
    )
    # Safe to collect: the size of each set is bounded by the length of the longest rule.
    label_counts, path_lengths = hashed_rules_df.agg(
        F.collect_set("label_count"), F.collect_set("path_length")
    ).first()

    expressions = _build_lookup_expressions(sorted(label_counts), sorted(path_lengths))
    exploded_df = urls_df.distinct().withColumn("expression", F.explode(expressions))
    probes_df = _add_hash_columns(
        exploded_df, "expression", "digest", prefix_bits
    ).drop("expression")
    # A conditional instead of a filter keeps the join outer, so the exploded side is never broadcast.
    match_precedence = F.when(
        F.col("digest") == F.col("rule_digest"), F.col("standing")
    )
    return (
        skew_join(probes_df, hashed_rules_df, ["prefix"], "left")
        .groupBy("host", "path")
        .agg(F.max(match_precedence).alias("best"))
        .filter(F.col("best").isNotNull())
        .select("host", "path", "best.rule", "best.verdict")
    )


def _rank_rules(rules: DataFrame) -> DataFrame:
    """Return the valid rules, each with a ``standing`` struct that sorts by precedence."""
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    verdict = F.col("verdict")
    rule = F.concat(host, path)
    valid_rules_df = filter_not_null(rules, "host").filter(
        (host != "")
        & verdict.isin(ALLOW, BLOCK)
        & ((path == "") | path.startswith("/"))
    )
    precedence = build_struct(
        length=F.length(rule),
        host_length=F.length(host),
        blocks=verdict == BLOCK,
        rule=rule,
        verdict=verdict,
    )
    return valid_rules_df.select(
        rule.alias("rule"),
        F.size(F.split(host, r"\.")).alias("label_count"),
        F.length(path).alias("path_length"),
        precedence.alias("standing"),
    ).distinct()


def _build_lookup_expressions(
    label_counts: list[int], path_lengths: list[int]
) -> Column:
    """Build all host suffix and path prefix combinations, limited to lengths used by the rules."""
    suffixes = F.transform(
        F.lit(label_counts).cast("array<int>"),
        lambda count: F.call_function(
            "substring_index", F.col("host"), F.lit("."), -count
        ),
    )
    prefixes = F.transform(
        F.lit(path_lengths).cast("array<int>"),
        lambda length: F.left(F.col("path"), length),
    )
    return F.flatten(
        F.transform(
            F.array_distinct(suffixes),
            lambda suffix: F.transform(
                F.array_distinct(prefixes), lambda p: F.concat(suffix, p)
            ),
        )
    )


def _add_hash_columns(
    df: DataFrame, input_column: str, digest_column: str, prefix_bits: int
) -> DataFrame:
    """Add a column's SHA-256 digest, and its first ``prefix_bits`` bits (up to 32) as a number."""
    leading_bits = F.conv(F.hex(F.substring(digest_column, 1, 4)), 16, 10).cast("long")
    hashed_df = df.withColumn(digest_column, F.unhex(F.sha2(input_column, 256)))
    return hashed_df.withColumn("prefix", F.shiftright(leading_bits, 32 - prefix_bits))


def _extract_host(url: Column) -> Column:
    return _ascii_lower(
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 1)
    ).alias("host")


def _extract_path(url: Column) -> Column:
    return F.regexp_extract(
        F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 2
    ).alias("path")


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
