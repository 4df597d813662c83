"""Allow or block URLs using explicit rules and association rules mined from labelled URLs."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    forall,
    isnull,
    length,
    lit,
    lower,
    max_by,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from farestage.operators.spreading import spread
from farestage.scratch import keeps_only_result, materialize

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_WORD_PATTERN = r"\p{L}{2,}"


def host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, or an empty string if the URL has no ``://``.

    The host is everything from the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def path(url: Column) -> Column:
    """Extract the path up to ``?`` or ``#``, or an empty string if the URL has no ``://``."""
    return _extract_url_part(url, 2)


def url_tokens(url: Column) -> Column:
    """Tokenize a URL's host, path and query into distinct words prefixed with the part name."""

    def tokenize_part(part_name: str, group: int) -> Column:
        words = regexp_extract_all(
            lower(_extract_url_part(url, group)), lit(_WORD_PATTERN), 0
        )
        return transform(words, lambda word: concat(lit(f"{part_name}:"), word))

    return array_distinct(
        concat(
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


@keeps_only_result
def mine_block_rules(
    labelled: DataFrame,
    *,
    min_support: float = 0.002,
    min_urls: int = 5,
    min_confidence: float = 0.8,
    max_rule_tokens: int = 3,
    mined_tokens: int = 10,
) -> DataFrame:
    """Mine token sets that predict unwanted URLs from ``url`` and the boolean label ``unwanted``.

    A rule has up to ``max_rule_tokens`` tokens, which must co-occur in at least a ``min_support``
    fraction of the unwanted URLs and in at least ``min_urls`` of them. A token that reaches
    ``min_confidence`` on its own becomes a rule directly, and FP-growth combines the rest. The cost
    of FP-growth doubles with each token that URLs share, so for URLs with more than
    ``mined_tokens`` tokens the subsets are counted directly. That threshold only affects
    performance. ``support`` (the number of unwanted URLs) and ``confidence`` are computed over all
    labelled URLs. A rule is kept if it reaches ``min_confidence`` and no shorter rule subsumes it.

    Returns one row per rule: its sorted ``tokens``, the rarest of them as ``token``, ``support``
    and ``confidence``. Rows with a null URL or label are ignored, URLs are deduplicated per label,
    and empty input yields no rules.
    """
    examples = materialize(
        labelled.select("url", "unwanted")
        .dropna()
        .distinct()
        .withColumn("url_tokens", url_tokens(col("url")))
    )
    n_unwanted = examples.filter("unwanted").count()
    min_count = max(min_support * n_unwanted, min_urls, 1)
    count_aggs = [count_if("unwanted").alias("support"), count("*").alias("urls")]
    confidence = col("support") / col("urls")
    occurrences = examples.select(
        "url", "unwanted", explode("url_tokens").alias("token")
    )
    frequent_tokens = materialize(
        occurrences.groupBy("token")
        .agg(*count_aggs)
        .filter(col("support") >= min_count)
    )
    is_confident = confidence >= min_confidence
    rule_columns = ["tokens", "token", "support", confidence.alias("confidence")]
    itemset_counts = frequent_tokens.withColumn("tokens", array("token"))
    rules = itemset_counts.filter(is_confident).select(rule_columns)
    baskets = materialize(
        occurrences.join(frequent_tokens.filter(~is_confident), "token", "semi")
        .groupBy("url", "unwanted")
        .agg(sort_array(collect_list("token")).alias("items"))
        .filter(F.size("items") > 1)
    )
    basket_counts = materialize(baskets.groupBy("items").agg(*count_aggs))
    # A frequent itemset must reach this support ratio in the short baskets or in the long ones.
    # Subtract 0.5 so that rounding cannot drop an itemset that is exactly at the threshold.
    support_ratio = min(
        (min_count - 0.5) / max(baskets.filter("unwanted").count(), 1), 1.0
    )
    is_short = F.size("items") <= mined_tokens
    fp_growth = FPGrowth(
        minSupport=support_ratio,
        numPartitions=labelled.sparkSession.sparkContext.defaultParallelism,
    )
    itemsets = fp_growth.fit(baskets.filter(col("unwanted") & is_short)).freqItemsets
    short_basket_itemsets = materialize(
        itemsets.filter(F.size("items").between(2, max_rule_tokens)).select(
            sort_array("items").alias("tokens")
        )
    )
    long_baskets = basket_counts.filter(~is_short & (col("support") > 0))
    min_long_basket_count = support_ratio * (
        long_baskets.agg(F.sum("support")).first()[0] or 0
    )
    subsets = _extend_itemsets(
        long_baskets.withColumn("tokens", array().cast("array<string>"))
    )
    sum_aggs = [F.sum(name).alias(name) for name in ("support", "urls")]
    for size in range(2, max_rule_tokens + 1):
        # Only frequent itemsets that are not already rules can be extended into new rules.
        extendable = subsets.join(
            itemset_counts.filter(~is_confident), "tokens", "semi"
        )
        subsets = _extend_itemsets(spread(extendable, xxhash64("tokens", "items")))
        long_basket_itemsets = subsets.groupBy("tokens").agg(
            F.sum("support").alias("support")
        )
        candidates = materialize(
            long_basket_itemsets.filter(col("support") >= min_long_basket_count)
            .select("tokens")
            .union(short_basket_itemsets.filter(F.size("tokens") == size))
            .withColumn("token", explode("tokens"))
            .join(frequent_tokens, "token")
            .groupBy("tokens")
            .agg(min_by("token", struct("urls", "token")).alias("token"))
        )
        if candidates.isEmpty():
            break
        itemset_counts = materialize(
            _match_token_rules(
                basket_counts.withColumnRenamed("items", "url_tokens"), candidates
            )
            .groupBy("tokens", "token")
            .agg(*sum_aggs)
            .filter(col("support") >= min_count)
        )
        rules = rules.union(itemset_counts.filter(is_confident).select(rule_columns))
    rules = materialize(rules)
    subset_matches = _match_token_rules(
        rules.select("tokens", "tokens").toDF("whole", "url_tokens"), rules
    )
    redundant_rules = subset_matches.filter(col("tokens") != col("whole")).select(
        "whole"
    )
    return rules.join(redundant_rules.toDF("tokens"), "tokens", "anti")


def classify_urls(pages: DataFrame, listed: DataFrame, mined: DataFrame) -> DataFrame:
    """Assign a verdict to each ``page_id`` and ``url``, with listed rules overriding mined rules.

    A ``listed`` rule (``host``, ``path``, ``verdict``) matches URLs on its host or any subdomain
    whose path starts with the rule's path. The longest match wins; ties go to the longer host, then
    to ``block``. If no listed rule matches, a URL is blocked when it contains all tokens of a rule
    from :func:`mine_block_rules`.

    Returns one row per input row: ``page_id``, ``host``, ``path``, ``rule`` (the listed host and
    path), ``verdict``, and the matching ``mined_rule`` with the highest ``confidence``. A null URL,
    or one without ``://``, has an empty host and path and is allowed. URLs may be of any length,
    null ids and duplicate rows are classified as usual, listed rules containing a null are ignored,
    and any of the inputs may be empty.
    """
    url = coalesce(col("url").cast("string"), lit(""))
    page_urls = pages.select("page_id", url.alias("url"))
    fallback_verdict = when(isnull("mined"), ALLOW).otherwise(BLOCK)
    return page_urls.join(
        _find_matching_rules(page_urls, listed, mined), "url", "left"
    ).select(
        "page_id",
        host(url).alias("host"),
        path(url).alias("path"),
        "listed.rule",
        coalesce("listed.verdict", fallback_verdict).alias("verdict"),
        array_join("mined.tokens", " ").alias("mined_rule"),
        "mined.confidence",
    )


@keeps_only_result
def _find_matching_rules(
    rows: DataFrame, listed: DataFrame, mined: DataFrame
) -> DataFrame:
    urls = materialize(rows.select("url").distinct())
    mined_matches = (
        _match_token_rules(urls.withColumn("url_tokens", url_tokens(col("url"))), mined)
        .groupBy("url")
        .agg(F.max(struct("confidence", "support", "tokens")).alias("mined"))
    )
    return _match_longest_listed_rule(urls, listed).join(mined_matches, "url", "full")


def _match_longest_listed_rule(urls: DataFrame, listed: DataFrame) -> DataFrame:
    domain = translate("host", ascii_uppercase, ascii_lowercase).alias("domain")
    rules = materialize(
        listed.select(domain, col("path").alias("prefix"), "verdict").dropna()
    )
    max_labels = rules.agg(F.max(F.size(split("domain", r"\.")))).first()[0] or 1
    host_suffixes = array(
        *(substring_index("host", ".", -n - 1) for n in range(max_labels))
    )
    rule = concat("domain", "prefix")
    priority = struct(length(rule), length("domain"), col("verdict") == BLOCK)
    return (
        urls.withColumn("host", host(col("url")))
        .select("url", explode(array_distinct(host_suffixes)).alias("domain"))
        .join(rules, "domain")
        .filter(path(col("url")).startswith(col("prefix")))
        .groupBy("url")
        .agg(max_by(struct(rule.alias("rule"), "verdict"), priority).alias("listed"))
    )


def _extend_itemsets(subsets: DataFrame) -> DataFrame:
    """Extend each subset's ``tokens`` by one, emitting a row for each of its remaining ``items``."""
    return subsets.select("*", posexplode("items").alias("at", "token")).select(
        array_append("tokens", col("token")).alias("tokens"),
        F.slice("items", col("at") + 2, F.size("items")).alias("items"),
        "support",
    )


def _match_token_rules(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Join distinct rows to the rules whose tokens all appear in their ``url_tokens``.

    The inverted index keys each rule by its rarest token. Tokens that appear in no rule are dropped
    first, so that a very long URL does not copy them into every lookup.
    """
    passthrough_columns = [name for name in rows.columns if name != "url_tokens"]
    rows_with_id = materialize(rows.withColumn("row", monotonically_increasing_id()))
    rule_tokens = materialize(rules.select(explode("tokens").alias("token")).distinct())
    matches = (
        rows_with_id.select("row", explode("url_tokens").alias("token"))
        .join(rule_tokens, "token", "semi")
        .groupBy("row")
        .agg(collect_list("token").alias("present"))
        .withColumn("token", explode("present"))
        .join(rules, "token")
        .filter(forall("tokens", lambda token: array_contains("present", token)))
    )
    return matches.join(rows_with_id, "row").select(
        *passthrough_columns, *rules.columns
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)
