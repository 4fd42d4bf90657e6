"""URL filtering by a curated list and by association rules mined from labelled URLs.

Each URL is tokenised by host, path and query. FP-growth finds the frequent itemsets among blocked URLs.
Each itemset is then counted over all labelled URLs, and kept as a rule if it meets the support and
confidence thresholds and none of its subsets is already a rule. The rules are checked against a size
limit and broadcast as an inverted index, so pages are classified without a shuffle.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, combinations, product
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from adhorizon.llm.frames import batched_udf, stage_to_storage, with_struct_fields

# Capture groups: host, path and query.
URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# Longer tokens are replaced by their hash.
MAX_TOKEN_CHARS = 64


class CuratedRule(NamedTuple):
    """A curated rule that matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


class MinedRule(NamedTuple):
    """An association rule that blocks URLs containing all of ``tokens``.

    ``support`` is the number of matching labelled URLs that were blocked, and ``confidence`` is the fraction.
    """

    tokens: tuple[str, ...]
    support: int
    confidence: float


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds and size limits for rule mining.

    A rule has at most ``max_tokens`` tokens, and its support must reach both ``min_urls`` and the fraction
    ``min_support`` of the labelled URLs. FP-growth enumerates every subset of a frequent itemset, so URLs
    with more than ``basket_size`` frequent tokens are mined with Apriori instead; the rules are the same.
    More than ``max_sets`` rules, or candidates in one step, raises an error suggesting a higher support.
    """

    min_support: float = 0.005
    min_urls: int = 5
    min_confidence: float = 0.95
    max_tokens: int = 3
    basket_size: int = 12
    max_sets: int = 1_000_000

    def check_size(self, n_sets: int) -> None:
        """Raise ``ValueError`` if the number of itemsets exceeds the broadcast limit ``max_sets``."""
        if n_sets > self.max_sets:
            raise ValueError(
                f"At least {n_sets} token sets are frequent; raise min_support or max_sets."
            )


def _extract_url_part(group_index: int) -> Column:
    return F.regexp_extract(F.coalesce("url", F.lit("")), URL_PATTERN, group_index)


def url_tokens() -> Column:
    """Return the distinct lower-case words and numbers of ``url``, prefixed by URL part, e.g. ``host:casino``."""

    def tokenise(group_index: int, prefix: str) -> Column:
        words = F.regexp_extract_all(
            F.lower(_extract_url_part(group_index)), F.lit(r"\p{L}+|\p{N}+"), 0
        )
        tokens = F.transform(
            words,
            lambda word: F.when(F.length(word) <= MAX_TOKEN_CHARS, word).otherwise(
                F.md5(word)
            ),
        )
        return F.transform(tokens, lambda token: F.concat(F.lit(f"{prefix}:"), token))

    return F.array_distinct(
        F.concat(tokenise(1, "host"), tokenise(2, "path"), tokenise(3, "query"))
    )


def with_curated_rule(pages: DataFrame, rules: Sequence[CuratedRule]) -> DataFrame:
    """Add the ``host`` and ``path`` of ``url``, and the longest matching ``rule`` and its ``verdict`` (null if none).

    A null URL, or one without ``://``, has an empty host and path. Block rules win ties on length.
    """
    pages = pages.withColumns(
        {
            "host": F.translate(_extract_url_part(1), ascii_uppercase, ascii_lowercase),
            "path": _extract_url_part(2),
        }
    )
    longest_first = sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
    )
    matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in longest_first
    ]
    return with_struct_fields(
        pages,
        F.coalesce(*matches, F.lit(None).cast("struct<rule: string, verdict: string>")),
    )


def _find_contained_sets(
    spark: SparkSession, itemsets: Sequence[Sequence[str]], tokens: Column
) -> Column:
    """Return the sorted indices of the itemsets contained in ``tokens``. Each itemset is keyed by its rarest token."""
    token_counts = Counter(token for itemset in itemsets for token in itemset)
    postings = defaultdict(list)
    for i, itemset in enumerate(itemsets):
        postings[min(itemset, key=token_counts.get)].append((i, frozenset(itemset)))
    index = spark.sparkContext.broadcast(dict(postings))

    def match_itemsets(row_tokens: list[str]) -> list[int]:
        token_set = set(row_tokens)
        return sorted(
            i
            for token in row_tokens
            for i, itemset in index.value.get(token, ())
            if itemset <= token_set
        )

    return batched_udf(match_itemsets, "array<int>")(tokens)


def _compute_support_and_confidence(
    urls: DataFrame, items: Column, min_urls: int, *extra_aggs: Column
) -> DataFrame:
    """Compute ``support`` and ``confidence`` for each ``item`` that occurs in at least ``min_urls`` blocked URLs."""
    return (
        urls.withColumn("item", F.explode(items))
        .groupBy("item")
        .agg(
            F.count_if("blocked").alias("support"),
            F.avg(F.col("blocked").cast("int")).alias("confidence"),
            *extra_aggs,
        )
        .filter(F.col("support") >= min_urls)
    )


def _collect_bounded(itemsets: DataFrame, config: MiningConfig) -> list[Row]:
    """Collect ``itemsets`` to the driver after checking the row count against the broadcast limit."""
    itemsets = stage_to_storage(itemsets, "frequent-sets")
    config.check_size(itemsets.count())
    return itemsets.collect()


def _mine_itemsets_fp_growth(
    baskets: DataFrame, n_baskets: int, min_urls: int, config: MiningConfig
) -> Iterator[Row]:
    if n_baskets >= min_urls:
        model = FPGrowth(minSupport=(min_urls - 0.5) / n_baskets).fit(baskets)
        yield from _collect_bounded(
            model.freqItemsets.filter(F.size("items") <= config.max_tokens), config
        )


def _mine_itemsets_apriori(
    baskets: DataFrame, n_baskets: int, min_urls: int, config: MiningConfig
) -> Iterator[Row]:
    """Mine frequent itemsets level-wise, extending each by a basket's later tokens (Agrawal and Srikant, VLDB 1994)."""
    itemsets = (
        baskets.groupBy(F.col("items").alias("rest"))
        .count()
        .withColumn("items", F.array().cast("array<string>"))
    )
    for _ in range(config.max_tokens if n_baskets >= min_urls else 0):
        itemsets = itemsets.selectExpr(
            "*", "posexplode(rest) AS (skip, token)"
        ).selectExpr(
            "array_append(items, token) AS items",
            "slice(rest, skip + 2, size(rest)) AS rest",
            "count",
        )
        supports = itemsets.groupBy("items").agg(F.sum("count").alias("support"))
        frequent_itemsets = stage_to_storage(
            supports.filter(F.col("support") >= min_urls), "extended-sets"
        )
        yield from _collect_bounded(frequent_itemsets, config)
        itemsets = itemsets.join(F.broadcast(frequent_itemsets), "items", "left_semi")


def _find_candidate_itemsets(
    baskets: DataFrame, min_urls: int, config: MiningConfig
) -> list[tuple[str, ...]]:
    """Return candidate itemsets of size two or more, including all that occur in at least ``min_urls`` baskets.

    The support threshold is split between short and long baskets, so that a frequent itemset meets at
    least one of the two lower thresholds.
    """
    is_long = F.size("items") > config.basket_size
    n_short, n_long = baskets.agg(F.count_if(~is_long), F.count_if(is_long)).first()
    min_short_urls = min_urls - min(n_long, min_urls // 2)
    itemsets = chain(
        _mine_itemsets_fp_growth(
            baskets.filter(~is_long), n_short, min_short_urls, config
        ),
        _mine_itemsets_apriori(
            baskets.filter(is_long), n_long, min_urls - min_short_urls + 1, config
        ),
    )
    return sorted(
        {tuple(sorted(row["items"])) for row in itemsets if len(row["items"]) > 1}
    )


def mine_rules(
    labelled_urls: DataFrame, config: MiningConfig = MiningConfig()
) -> list[MinedRule]:
    """Mine all block rules from rows of ``url`` and ``blocked``, sorted by descending confidence.

    Every row counts with all its tokens, including duplicate rows; rows with a null label are ignored.
    Returns no rules if there are too few blocked URLs.
    """
    tokenised = labelled_urls.filter("blocked IS NOT NULL").select(
        url_tokens().alias("tokens"), "blocked"
    )
    urls = stage_to_storage(
        tokenised.withColumn("digest", F.xxhash64("tokens")), "labelled-urls"
    )
    min_urls = max(config.min_urls, math.ceil(config.min_support * urls.count()), 1)

    # Single-token rules are excluded from larger rules. Tokens that occur in exactly the same URLs are mined as one.
    rules = []
    tokens_by_fingerprint = defaultdict(list)
    url_set_fingerprint = F.sum(F.col("digest").cast("decimal(20, 0)")).alias("holders")
    for row in _collect_bounded(
        _compute_support_and_confidence(
            urls, F.col("tokens"), min_urls, url_set_fingerprint
        ),
        config,
    ):
        if row.confidence >= config.min_confidence:
            rules.append(MinedRule((row.item,), row.support, row.confidence))
        else:
            tokens_by_fingerprint[row.holders].append(row.item)
    equivalent_tokens = {
        min(tokens): tokens for tokens in tokens_by_fingerprint.values()
    }

    basket = F.sort_array(
        F.array_intersect("tokens", F.split(F.lit(" ".join(equivalent_tokens)), " "))
    )
    candidates = _find_candidate_itemsets(
        urls.filter("blocked").select(basket.alias("items")), min_urls, config
    )
    stats = _compute_support_and_confidence(
        urls,
        _find_contained_sets(urls.sparkSession, candidates, F.col("tokens")),
        min_urls,
    )
    confident_itemsets = {
        candidates[row.item]: row
        for row in stats.collect()
        if row.confidence >= config.min_confidence
    }
    for tokens, row in confident_itemsets.items():
        if not any(
            subset in confident_itemsets
            for size in range(2, len(tokens))
            for subset in combinations(tokens, size)
        ):
            token_groups = [equivalent_tokens[token] for token in tokens]
            config.check_size(len(rules) + math.prod(map(len, token_groups)))
            rules += [
                MinedRule(tuple(sorted(itemset)), row.support, row.confidence)
                for itemset in product(*token_groups)
            ]
    return sorted(
        rules, key=lambda rule: (-rule.confidence, -rule.support, rule.tokens)
    )


def classify_urls(
    pages: DataFrame,
    curated_rules: Sequence[CuratedRule],
    mined_rules: Sequence[MinedRule],
) -> DataFrame:
    """Add the columns of ``with_curated_rule``, plus ``mined_rule`` with the tokens of the first matching mined rule.

    Curated rules take precedence. If none matches, ``verdict`` is ``block`` when a mined rule matches and
    ``allow`` otherwise, including for null and malformed URLs. Each row is classified only by its full
    ``url``, so duplicate rows get the same verdict. Other columns pass through; empty input gives empty output.
    """
    first_match = F.get(
        _find_contained_sets(
            pages.sparkSession, [rule.tokens for rule in mined_rules], url_tokens()
        ),
        0,
    )
    rule_names = F.split(
        F.lit("\n".join(" ".join(rule.tokens) for rule in mined_rules)), "\n"
    )
    classified = with_curated_rule(pages, curated_rules).withColumn(
        "mined_rule", F.get(rule_names, first_match)
    )
    return classified.withColumn(
        "verdict", F.expr("coalesce(verdict, IF(mined_rule IS NULL, 'allow', 'block'))")
    )
