"""Scoring and labelling expressions shared by several analyses."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, crc32, lit, log2, when

# Case-folded emoticon tokens that indicate a post's sentiment.
HAPPY_TOKENS = [":)", ":-)", ";)", ":d"]
SAD_TOKENS = [":(", ":-(", ":'("]

HAPPY = 1
SAD = 0


def log_popularity(ratio: Column) -> Column:
    """Return log2 of a fraction of authors, rounded to four decimals. Use the raw ratio to rank."""
    return F.round(log2(ratio), 4)


def author_fold(user_id: Column, n_folds: int) -> Column:
    """Deterministically hash each author to a fold from 0 to ``n_folds - 1``."""
    return (crc32(user_id.cast("binary")) % n_folds).cast("int")


def tone_label(tokens: Column) -> Column:
    """Return ``HAPPY`` or ``SAD`` if a post has emoticons of only that sentiment, otherwise null."""
    has_happy = arrays_overlap(tokens, lit(HAPPY_TOKENS))
    has_sad = arrays_overlap(tokens, lit(SAD_TOKENS))
    return when(has_happy & ~has_sad, HAPPY).when(has_sad & ~has_happy, SAD)
