"""URL filtering with a host/path allow and block list and association rules mined from labels.

FP-growth finds frequent token itemsets among blocked URLs. Itemsets that meet the confidence
threshold become rules unless a proper subset is at least as confident (as in CBA: Liu et al.,
1998). Rules are matched through an inverted index keyed on each rule's rarest token, so a URL is
checked against only a few candidates. Everything runs on Spark built-ins.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable, Iterator

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlake.operators.joins import salted_join, union_by_name
from plantlake.session import materialize, spread

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_url_part(url: Column | str, group_index: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, group_index), F.lit(""))


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and ``/``, ``?`` or ``#``."""
    return _lower_ascii(_extract_url_part(url, 1))


def extract_path(url: Column | str) -> Column:
    """Extract the path up to ``?`` or ``#``. Like the host, it is empty if there is no ``://``."""
    return _extract_url_part(url, 2)


def tokenize_url(url: Column | str) -> Column:
    """Return the distinct alphabetic tokens in the host, path and query, e.g. ``host:casino``."""

    def tokenize_part(group_index: int, tag: str) -> Column:
        words = F.regexp_extract_all(
            F.lower(_extract_url_part(url, group_index)), F.lit(r"\p{L}+"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{tag}:"), word))

    return F.array_distinct(
        F.concat(
            tokenize_part(1, "host"),
            tokenize_part(2, "path"),
            tokenize_part(3, "query"),
        )
    )


def create_url_list(
    spark: SparkSession, entries: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a small DataFrame of ``verdict``, ``host`` and ``path``. Use a table for long lists."""
    rows = F.array(*(F.struct(*map(F.lit, entry)) for entry in entries))
    schema = "array<struct<verdict: string, host: string, path: string>>"
    return spark.range(1, numPartitions=1).select(F.inline(rows.cast(schema)))


def match_url_list(urls: DataFrame, url_list: DataFrame) -> DataFrame:
    """Return each distinct ``url`` that matches a list entry, with its ``rule`` and ``verdict``.

    An entry matches its host and all subdomains if its path is a prefix of the URL's path (null
    matches any path). The longest entry takes precedence, and ties resolve to block. Entries with
    no host or with a verdict other than allow or block are ignored.
    """
    entries = url_list.filter(
        F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != "")
    ).select(
        _lower_ascii(F.col("host")).alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
        "verdict",
    )
    max_labels = entries.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    host_suffixes = F.transform(
        F.sequence(F.lit(-max_labels), F.lit(-1)),
        lambda label_index: F.call_function(
            "substring_index", F.col("host"), F.lit("."), label_index
        ),
    )
    parsed = urls.select(
        "url", extract_host("url").alias("host"), extract_path("url").alias("path")
    )
    url_domains = parsed.select(
        "url", "path", F.explode(F.array_distinct(host_suffixes)).alias("domain")
    )
    rule = F.concat("domain", "prefix").alias("rule")
    return (
        salted_join(url_domains, entries, "domain", salt="url", how="inner")
        .filter(F.col("path").startswith(F.col("prefix")))
        .groupBy("url")
        .agg(F.max(F.struct(F.length(rule), "verdict", rule)).alias("best"))
        .select("url", "best.rule", "best.verdict")
    )


def _match_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row of ``baskets`` to every rule whose ``items`` are a subset of its ``tokens``."""
    exploded = baskets.withColumn("token", F.explode("tokens"))
    candidates = salted_join(
        exploded, rules, "token", salt=F.struct(*baskets.columns), how="inner"
    )
    return candidates.filter(F.size(F.array_except("items", "tokens")) == 0)


def _filed(itemsets: DataFrame, token_counts: DataFrame) -> DataFrame:
    """Return the distinct ``items``, each with its rarest ``token`` as the inverted index key."""
    exploded = itemsets.select("items", F.explode("items").alias("token"))
    rarest_token = F.min(F.struct("urls", "token")).token
    return (
        exploded.join(token_counts, "token")
        .groupBy("items")
        .agg(rarest_token.alias("token"))
    )


def _grow_itemsets(
    baskets: DataFrame, min_count: int, examples: DataFrame, token_counts: DataFrame
) -> Iterator[DataFrame]:
    """Yield candidate ``items`` found in at least ``min_count`` baskets, one size at a time.

    A token that excludes no additional allowed URLs cannot raise the confidence of an itemset or
    any of its supersets, so pruning those itemsets loses no rules.
    """
    baskets = materialize(baskets.groupBy("tokens").count(), "long-baskets")
    allowed = examples.filter(~F.col("blocked"))
    candidates = baskets.select(F.explode("tokens").alias("last"), "count")
    candidates = candidates.select(F.array("last").alias("items"), "count")
    prev_level = None
    while True:
        itemset_counts = candidates.groupBy("items").agg(F.sum("count").alias("freq"))
        level = materialize(
            _filed(itemset_counts.filter(F.col("freq") >= min_count), token_counts),
            "itemsets",
        )
        false_positives = (
            _match_rules(allowed, level)
            .groupBy("items")
            .agg(F.sum("urls").alias("errors"))
        )
        level = level.join(false_positives, "items", "left").fillna(0, "errors")
        if prev_level is not None:
            subsets = F.explode(
                F.transform("items", lambda token: F.array_remove("items", token))
            )
            subset_errors = prev_level.select(
                F.col("items").alias("part"), F.col("errors").alias("before")
            )
            level = (
                salted_join(
                    level.withColumn("part", subsets),
                    subset_errors,
                    "part",
                    salt="items",
                )
                .groupBy("items", "token", "errors")
                .agg(F.count_if(F.col("errors") < F.col("before")).alias("useful"))
                .filter(F.col("useful") == F.size("items"))
            )
        prev_level = materialize(level, "itemsets")
        if prev_level.isEmpty():
            return
        yield prev_level.select("items")
        extendable = prev_level.filter(F.col("errors") > 0).select("items", "token")
        suffix_tokens = F.filter(
            "tokens", lambda token: token > F.element_at("items", -1)
        )
        supersets = F.transform(
            suffix_tokens, lambda token: F.concat("items", F.array(token))
        )
        candidates = _match_rules(spread(baskets, "tokens"), extendable)
        candidates = candidates.select(F.explode(supersets).alias("items"), "count")


def _mine_frequent_itemsets(
    baskets: DataFrame,
    examples: DataFrame,
    token_counts: DataFrame,
    min_count: int,
    basket_tokens: int,
) -> DataFrame:
    """Return a superset of the candidate ``items`` found in at least ``min_count`` baskets.

    FP-growth enumerates every subset of a frequent basket regardless of size, so long baskets are
    mined level-wise instead. The support threshold is split between short and long baskets: any
    globally frequent itemset meets the local threshold in at least one of the two groups.
    """
    is_long = F.size("tokens") > basket_tokens
    n_short, n_long = baskets.agg(F.count_if(~is_long), F.count_if(is_long)).first()
    long_threshold = min(n_long, min_count // 2)
    short_threshold = min_count - long_threshold
    fp_growth = FPGrowth(
        itemsCol="tokens",
        minSupport=(short_threshold - 0.5) / max(n_short, short_threshold),
    )
    itemset_dfs = [fp_growth.fit(baskets.filter(~is_long)).freqItemsets]
    if n_long > long_threshold:
        itemset_dfs += _grow_itemsets(
            baskets.filter(is_long), long_threshold + 1, examples, token_counts
        )
    return union_by_name(*itemset_dfs).select(F.sort_array("items").alias("items"))


def _generate_candidate_rules(
    examples: DataFrame, min_count: int, basket_tokens: int
) -> DataFrame:
    """Return the ``items`` that may be frequent among blocked URLs, each with its rarest ``token``,
    ``support`` and ``confidence``."""
    tokens = examples.select("url", "blocked", F.explode("tokens").alias("token"))
    token_counts = tokens.groupBy("token").agg(
        F.count("*").alias("urls"), F.count_if("blocked").alias("support")
    )
    token_counts = materialize(
        token_counts.filter(F.col("support") >= min_count), "url-tokens"
    )
    # A token found only in blocked URLs has confidence 1, so no superset can improve on it.
    is_blocked_only = F.col("support") == F.col("urls")
    ambiguous_tokens = F.sort_array(
        F.collect_list(F.when(~is_blocked_only, F.col("token")))
    ).alias("uncertain")
    url_baskets = (
        salted_join(tokens, token_counts, "token", salt="url", how="inner")
        .groupBy("url", "blocked")
        .agg(F.sort_array(F.collect_list("token")).alias("tokens"), ambiguous_tokens)
    )
    url_baskets = materialize(url_baskets.drop("url"), "baskets")
    blocked_baskets = url_baskets.filter(F.col("blocked") & (F.size("uncertain") > 0))
    blocked_baskets = blocked_baskets.select(F.col("uncertain").alias("tokens"))
    # URLs with the same frequent tokens match the same rules, so group them and match only once.
    basket_counts = url_baskets.groupBy("tokens", "blocked").agg(
        F.count("*").alias("urls")
    )
    basket_counts = materialize(basket_counts, "alike-urls")
    itemsets = _mine_frequent_itemsets(
        blocked_baskets, basket_counts, token_counts, min_count, basket_tokens
    )
    blocked_only = token_counts.filter(is_blocked_only).select(
        F.array("token").alias("items")
    )
    support = F.sum(F.when(F.col("blocked"), F.col("urls")).otherwise(0))
    return (
        _match_rules(
            spread(basket_counts, "tokens"),
            _filed(union_by_name(itemsets, blocked_only), token_counts),
        )
        .groupBy("items", "token")
        .agg(support.alias("support"), (support / F.sum("urls")).alias("confidence"))
    )


def mine_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.002,
    min_count: int = 5,
    min_confidence: float = 0.9,
    basket_tokens: int = 10,
) -> DataFrame:
    """Mine block rules, returning ``items``, ``support``, ``confidence`` and the index ``token``.

    ``labelled_urls`` has a ``url`` and a boolean ``blocked``. Duplicates and rows with a null in
    either column are dropped. A rule must match at least a ``min_support`` fraction of the blocked
    URLs, and no fewer than ``min_count``. All tokens of all URLs are considered, and rule length is
    unbounded. URLs with more than ``basket_tokens`` frequent tokens bypass FP-growth, which does
    not affect the result.
    """
    examples = labelled_urls.select("url", "blocked").dropna().distinct()
    examples = materialize(
        examples.withColumn("tokens", tokenize_url("url")), "labelled-urls"
    )
    support_threshold = max(
        1, min_count, math.ceil(min_support * examples.filter("blocked").count())
    )
    candidates = _generate_candidate_rules(examples, support_threshold, basket_tokens)
    meets_thresholds = (F.col("support") >= support_threshold) & (
        F.col("confidence") >= min_confidence
    )
    rules = materialize(candidates.filter(meets_thresholds), "url-rules")
    supersets = rules.select(
        F.col("items").alias("tokens"), F.col("confidence").alias("whole")
    )
    subset_matches = _match_rules(supersets, rules).filter(
        F.size("items") < F.size("tokens")
    )
    redundant = subset_matches.filter(F.col("confidence") >= F.col("whole"))
    return rules.join(
        redundant.select(F.col("tokens").alias("items")), "items", "left_anti"
    )


def classify_urls(pages: DataFrame, url_list: DataFrame, rules: DataFrame) -> DataFrame:
    """Classify each row's ``url`` by the list, or block it if only a mined rule matches.

    Returns ``page_id``, ``host``, ``path``, the list's ``rule`` or null, ``verdict``, and the most
    confident matching ``mined_rule`` (ties broken by higher support) with its ``confidence``.
    A URL that is null or has no ``://`` gets an empty host and path and is allowed. Null ids and
    duplicate rows are preserved, extra columns are ignored, and empty input produces empty output.
    """
    pages = pages.select("page_id", "url")
    urls = materialize(pages.select("url").dropna().distinct(), "urls")
    rule_priority = F.struct(
        "confidence", "support", F.array_join("items", " ").alias("mined_rule")
    )
    mined_matches = (
        _match_rules(urls.withColumn("tokens", tokenize_url("url")), rules)
        .groupBy("url")
        .agg(F.max(rule_priority).alias("best"))
        .select("url", "best.mined_rule", "best.confidence")
    )
    all_matches = match_url_list(urls, url_list).join(mined_matches, "url", "full")
    fallback_verdict = F.when(F.col("mined_rule").isNull(), ALLOW).otherwise(BLOCK)
    return salted_join(pages, all_matches, "url", salt="page_id").select(
        "page_id",
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
        "rule",
        F.coalesce("verdict", fallback_verdict).alias("verdict"),
        "mined_rule",
        "confidence",
    )
