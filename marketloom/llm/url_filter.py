"""URL filtering by allow/block rules, falling back to a classifier over host and path words.

Host names are split into words by :mod:`.segmentation`, so ``cheappillsonline`` matches on its
component words while ``essex`` does not match on a substring. Multinomial naive Bayes then scores
the host and path words. Words and weights are joined as DataFrames, never collected, and each
distinct host and path is processed once, regardless of how many URLs share it.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exp,
    explode,
    expr,
    flatten,
    least,
    length,
    lit,
    log,
    lower,
    make_valid_utf8,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from marketloom.functions.columns import alias_columns
from marketloom.llm.frames import join_results, stored
from marketloom.llm.segmentation import LETTERS, segment
from marketloom.llm.urls import extract_host, extract_path

ALLOW, BLOCK = "allow", "block"

# Host keywords that indicate a gambling, pill, adult, piracy or spam site.
SPAM_WORDS = """
    betting casino casinos cialis escort escorts gambling jackpot keygen payday pills poker porn
    roulette spam viagra warez xxx
""".split()

# Additional spam, advertising and tracking keywords. Many are substrings of harmless words, such
# as "roads" and "alphabet", so they only match standalone words in the unsegmented host.
STANDALONE_SPAM_WORDS = """
    ads adserver adult adverts adware baccarat bet bets blackjack bookmaker erotic hentai levitra
    lottery lotto nsfw nude nudes popunder porno slots sportsbook torrents wager
""".split()

# Host keywords that indicate an education, news, healthcare or public service site.
TRUSTED_WORDS = """
    academy care college docs edu education encyclopedia gov hospital journal learning library
    museum news research school science university wiki
""".split()


@dataclass(frozen=True)
class UrlModel:
    """A naive Bayes model in log-odds of blocking: a ``prior`` and a ``token, weight`` table."""

    prior: float
    weights: DataFrame


def extract_visible_text(html: Column) -> Column:
    """Strip HTML tags, approximating the visible text well enough for word counts."""
    return regexp_replace(html, r"<[^<>]*+>", " ")


def tokenize_urls(urls: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Return ``host, path, host_words, path_words`` for each distinct host and path in ``url``.

    Words are lowercased letter sequences; host words are further segmented.
    """
    host_paths = stored(urls.select(*alias_columns(**_host_path_columns())).distinct())
    names = stored(
        host_paths.select("host")
        .distinct()
        .select("host", posexplode(_extract_words("host")).alias("position", "name"))
    )
    sorted_segments = sort_array(collect_list(struct("position", "words")))
    hosts = (
        names.join(stored(segment(names, word_counts)), "name")
        .groupBy("host")
        .agg(flatten(sorted_segments["words"]).alias("host_words"))
    )
    with_host_words = join_results(
        host_paths, stored(hosts), {"host": col("host")}, {"host_words": array()}
    )
    return stored(with_host_words.withColumn("path_words", _extract_words("path")))


def label_by_seed_words(
    tokenized: DataFrame,
    seed_words: Sequence[str] = SPAM_WORDS,
    standalone_words: Sequence[str] = STANDALONE_SPAM_WORDS,
    trusted_words: Sequence[str] = TRUSTED_WORDS,
) -> DataFrame:
    """Add a weakly supervised ``label`` to unlabelled URLs, leaving ambiguous ones null.

    In order of precedence, a host is labelled block if it matches ``seed_words``, allow if it
    matches ``trusted_words``, and block if it matches ``standalone_words``. Matching no list is
    inconclusive, so such a URL is labelled allow only if an initial model, trained on blocked URLs
    versus the rest, gives it a block probability of at most 0.5.

    A model fitted to these labels also learns words that co-occur with the seed words.
    """

    def contains_any(words: Column, keywords: Sequence[str]) -> Column:
        return arrays_overlap(words, lit(list(keywords)).cast("array<string>"))

    keyword_label = (
        when(contains_any(col("host_words"), seed_words), BLOCK)
        .when(
            contains_any(
                array_union("host_words", _extract_words("host")), trusted_words
            ),
            ALLOW,
        )
        .when(contains_any(_extract_words("host"), standalone_words), BLOCK)
    )
    initial_model = fit_url_model(
        tokenized.withColumn("label", keyword_label.otherwise(ALLOW))
    )
    label = keyword_label.when(col("block_probability") <= 0.5, ALLOW)
    labelled = _with_block_probability(tokenized, initial_model).withColumn(
        "label", label
    )
    return stored(labelled.drop("block_probability"))


def fit_url_model(labelled: DataFrame, *, smoothing: float = 1.0) -> UrlModel:
    """Fit naive Bayes to tokenized rows whose ``label`` is 'allow' or 'block', ignoring the rest.

    Each word gets ``smoothing`` pseudocounts, split in proportion to class size. An equal split
    would bias every rare word towards the minority class. If a class has no words, all weights are
    0 and predictions use only the prior.
    """
    class_counts = [
        count_if(col("label") == label).alias(label) for label in (BLOCK, ALLOW)
    ]
    n_blocked, n_allowed = labelled.agg(*class_counts).first()
    token_counts = stored(_with_tokens(labelled).groupBy("token").agg(*class_counts))
    block_total, allow_total = token_counts.agg(F.sum(BLOCK), F.sum(ALLOW)).first()
    weight = lit(0.0)
    if block_total and allow_total:
        floor = smoothing / (block_total + allow_total)
        weight = log(
            (col(BLOCK) / block_total + floor) / (col(ALLOW) / allow_total + floor)
        )
    prior = math.log((n_blocked + 1) / (n_allowed + 1))
    return UrlModel(prior, token_counts.select("token", weight.alias("weight")))


def classify_urls(
    urls: DataFrame,
    tokenized: DataFrame,
    rules: DataFrame,
    model: UrlModel,
    *,
    threshold: float = 0.9,
) -> DataFrame:
    """Add ``host, path, host_words, block_probability, rule, verdict`` to rows with a ``url``.

    ``tokenized`` is the output of :func:`tokenize_urls` for these URLs. ``rules`` has columns
    ``host, path, verdict``. A rule matches its host and all subdomains by path prefix. Precedence
    goes to the longest host plus path, then the longer host, then 'block'. A null rule path matches
    every path, and rules with a null host or verdict are ignored. If no rule matches, ``rule`` is
    null and the URL is blocked when the model's probability exceeds ``threshold``.

    A null URL, or one without ``://``, has an empty host and path and is scored by the prior. All
    rows are returned, including duplicates.
    """
    join_keys = ["host", "path"]
    model_verdict = when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    classified = (
        _with_block_probability(tokenized, model)
        .join(_select_best_matching_rules(tokenized, rules), join_keys, "left")
        .withColumn("verdict", coalesce("verdict", model_verdict))
        .select(*join_keys, "host_words", "block_probability", "rule", "verdict")
    )
    parsed_urls = urls.withColumns(_host_path_columns())
    return join_results(
        parsed_urls, stored(classified), {name: col(name) for name in join_keys}
    )


def _with_block_probability(tokenized: DataFrame, model: UrlModel) -> DataFrame:
    hashed = tokenized.withColumn("place_hash", xxhash64("host", "path"))
    # Sum as decimals so that row order cannot change a verdict.
    weight_sums = (
        _with_tokens(hashed)
        .join(model.weights, "token")
        .groupBy("place_hash")
        .agg(F.sum(col("weight").cast("decimal(8,5)")).cast("double").alias("evidence"))
    )
    log_odds = model.prior + coalesce("evidence", lit(0.0))
    return (
        hashed.join(weight_sums, "place_hash", "left")
        .withColumn("block_probability", 1 / (1 + exp(-log_odds)))
        .drop("place_hash", "evidence")
    )


def _select_best_matching_rules(host_paths: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``host, path, rule, verdict`` with the best rule for each matched host and path."""
    valid_rules = stored(
        rules.dropna(subset=["host", "verdict"]).select(
            extract_host(concat(lit("://"), "host")).alias("domain"),
            coalesce("path", lit("")).alias("prefix"),
            "verdict",
        )
    )
    max_depth = valid_rules.agg(F.max(_count_host_labels("domain"))).first()[0] or 1
    depths = sequence(lit(1), least(_count_host_labels("host"), lit(max_depth)))
    rule = concat("domain", "prefix")
    precedence = struct(length(rule), length("domain"), "verdict", rule.alias("rule"))
    return (
        host_paths.select("host", "path", explode(depths).alias("depth"))
        .withColumn("domain", expr("substring_index(host, '.', -depth)"))
        .join(valid_rules, "domain")
        .filter(col("path").startswith(col("prefix")))
        .groupBy("host", "path")
        .agg(F.max(precedence).alias("winner"))
        .select("host", "path", "winner.rule", "winner.verdict")
    )


def _host_path_columns() -> dict[str, Column]:
    url = make_valid_utf8("url")
    return {"host": extract_host(url), "path": extract_path(url)}


def _with_tokens(tokenized: DataFrame) -> DataFrame:
    """Explode tokens, deduplicated per URL so that one very long URL cannot dominate its class."""
    tokens = array_union("host_words", "path_words")
    return tokenized.withColumn("token", explode(tokens))


def _extract_words(column: str) -> Column:
    return regexp_extract_all(lower(column), lit(LETTERS), 0)


def _count_host_labels(column: str) -> Column:
    return size(split(column, r"\."))
