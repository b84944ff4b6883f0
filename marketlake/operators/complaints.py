"""Words that mark bad reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.expressions import lenient_score
from marketlake.session import workspace

LOW_SCORE = 2


def letter_words(c: str) -> Column:
    """The distinct words of a text in lower case: runs of letters and combining marks in any script."""
    return F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce(F.col(c), F.lit(""))), F.lit(r"[\p{L}\p{M}]+"), F.lit(0)))


def review_complaint_words(reviews: DataFrame) -> DataFrame:
    """How much more often each word appears in reviews with a low score than reviews are low overall.

    Rows equal in review and order are one review. Only reviews with a numeric score and at
    least one word count. Returns ``word``, ``reviews`` with it, ``low_reviews`` among them, and ``lift``
    (NULL if no review is low). Every word has a row, however common or rare.
    """
    # Copies are equal, so the least text and score are those of any of them.
    once = reviews.groupBy("review_id", "order_id").agg(
        *(F.min(c).alias(c) for c in ("review_score", "review_comment_title", "review_comment_message")))
    counted = once.select(
        (lenient_score("review_score") <= LOW_SCORE).alias("low"),
        F.array_union(letter_words("review_comment_title"), letter_words("review_comment_message")).alias("words"),
    ).where(F.col("low").isNotNull() & (F.size("words") > 0))
    # One entry without a word counts the review itself, so the texts are read once.
    workspace(reviews.sparkSession)
    words = (counted.select("low", F.explode(F.array_append("words", F.lit(None).cast("string"))).alias("word"))
             .groupBy("word").agg(F.count(F.lit(1)).alias("reviews"), F.count_if("low").alias("low_reviews"))
             .checkpoint())
    every = words.where("word IS NULL").first()
    share = every.low_reviews / every.reviews if every and every.low_reviews else None
    return words.where("word IS NOT NULL").withColumn(
        "lift", F.col("low_reviews") / F.col("reviews") / F.lit(share).cast("double"))


REVIEW_COMPLAINT_WORDS_SQL = r"""
WITH r AS (SELECT DISTINCT ON (review_id, order_id) * FROM order_reviews),
w AS (
  SELECT TRY_CAST(trim(review_score) AS DOUBLE) <= 2 AS low, list_distinct(list_concat(
    regexp_extract_all(lower(coalesce(review_comment_title, '')), '[\p{L}\p{M}]+'),
    regexp_extract_all(lower(coalesce(review_comment_message, '')), '[\p{L}\p{M}]+'))) AS words
  FROM r),
c AS (SELECT * FROM w WHERE low IS NOT NULL AND len(words) > 0),
t AS (SELECT avg(CAST(low AS INT)) AS share FROM c)
SELECT word, count(*) AS reviews, count(*) FILTER (WHERE low) AS low_reviews,
  count(*) FILTER (WHERE low) / count(*) / nullif((SELECT share FROM t), 0) AS lift
FROM (SELECT low, unnest(words) AS word FROM c) GROUP BY word"""
