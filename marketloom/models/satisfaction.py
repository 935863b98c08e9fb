"""Customer satisfaction models based on delivery time and review comment text."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exp,
    explode,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    regr_intercept,
    regr_r2,
    regr_slope,
    size,
    upper,
    when,
    zip_with,
)

from marketloom.functions.dates import to_calendar_date
from marketloom.functions.text import strip
from marketloom.models.holdout import TEST_DAYS, is_recent
from marketloom.sources.scratch import materialize, materialize_and_observe

WORST_HAPPY_SCORE = 3


def regress_score_on_delivery(
    deliveries: DataFrame, group_col: str = "customer_state"
) -> DataFrame:
    """Fit a least-squares regression of ``review_score`` on ``delivery_days`` for each group."""
    x = col("delivery_days")
    y = col("review_score")
    x_varies = F.min(x) < F.max(x)
    y_varies = F.min(y) < F.max(y)
    return (
        deliveries.filter(y.isNotNull())
        .groupBy(group_col)
        .agg(
            count("*").alias("n_orders"),
            when(x_varies, regr_slope(y, x)).alias("slope"),
            when(x_varies, regr_intercept(y, x)).alias("intercept"),
            when(x_varies & y_varies, regr_r2(y, x)).alias("r_squared"),
        )
    )


def score_comments(reviews: DataFrame, test_days: int = TEST_DAYS) -> DataFrame:
    """Predict the probability that a review is negative from its comment text.

    Only reviews with a score, a date and a comment are included. A Naive Bayes model is trained on
    those before the last ``test_days``, using unigrams and bigrams to distinguish 'not good' from
    'good'. Term weights are joined as a table, so the vocabulary size is not capped.
    """
    comment = col("review_comment_message")
    review_date = to_calendar_date("review_creation_date")
    is_train = ~col("is_test")
    is_negative = col("is_negative")
    labelled_df, base_rate = materialize_and_observe(
        reviews.dropna(subset=["review_score", "review_creation_date"])
        .filter(strip(comment) != "")
        .select(
            "order_id",
            "review_creation_date",
            "review_score",
            (col("review_score") < WORST_HAPPY_SCORE).alias("is_negative"),
            is_recent(review_date, reviews, test_days).alias("is_test"),
            _tokenize(comment).alias("words"),
            monotonically_increasing_id().alias("review"),
        ),
        avg(when(is_train, is_negative.cast("int"))),
    )
    metadata_df = labelled_df.drop("words")
    if base_rate in (None, 0, 1):
        fallback_probability = lit(0.5 if base_rate is None else base_rate)
        return metadata_df.withColumn("p_negative", fallback_probability).drop("review")

    distinct_terms = array_distinct(concat("words", _build_bigrams(col("words"))))
    terms_df = labelled_df.select("*", explode(distinct_terms).alias("term"))
    # Sum as decimals so identical comments get identical scores regardless of row order.
    log_ratios_df = (
        terms_df.join(_fit_term_weights(terms_df.filter(is_train)), "term")
        .groupBy("review")
        .agg(F.sum(col("weight").cast("decimal(8,5)")).cast("double").alias("evidence"))
    )
    log_odds = math.log(base_rate / (1 - base_rate)) + coalesce("evidence", lit(0.0))
    return (
        metadata_df.join(log_ratios_df, "review", "left")
        .withColumn("p_negative", 1 / (1 + exp(-log_odds)))
        .drop("review", "evidence")
    )


def _fit_term_weights(terms_df: DataFrame) -> DataFrame:
    """Compute each term's log-likelihood ratio (negative vs. other) with Laplace smoothing."""
    is_negative = col("is_negative")
    # Materialize so adaptive query execution (AQE) can split join partitions skewed by common terms.
    counts_df = materialize(
        terms_df.groupBy("term").agg(
            count_if(is_negative).alias("negative"),
            count_if(~is_negative).alias("other"),
        )
    )
    smoothed = {name: col(name) + 1 for name in ("negative", "other")}
    negative_total, other_total = counts_df.agg(*map(F.sum, smoothed.values())).first()
    weight = log(smoothed["negative"] / negative_total) - log(
        smoothed["other"] / other_total
    )
    return counts_df.select("term", weight.alias("weight"))


def _tokenize(text: Column) -> Column:
    """Split text into lowercase words and individual symbols.

    Uppercasing first makes the German sharp s and 'SS' equivalent.
    """
    return regexp_extract_all(lower(upper(text)), lit(r"(?U)\w+|\S"), 0)


def _build_bigrams(tokens: Column) -> Column:
    next_tokens = F.slice(tokens, 2, size(tokens))
    return array_compact(
        zip_with(tokens, next_tokens, lambda a, b: concat(a, lit(" "), b))
    )
