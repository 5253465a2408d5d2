"""Exact token counts, with a fast path for single-token words."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from grouplect.llm.arrays import Texts, segment_sums
from grouplect.llm.runtime import Columns, make_text_udf, with_struct_fields
from grouplect.llm.tokenizer import Tokenizer, load_tokenizer

_COUNTS_SCHEMA = "n_bytes BIGINT, n_tokens BIGINT, n_whole_tokens BIGINT"


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add each text's UTF-8 ``n_bytes`` and ``n_tokens``, matching the tokenizer library's count.

    Pre-tokens listed by ``find_single_token_strings`` count as one token without being encoded;
    ``n_whole_tokens`` reports how many there were. Only the others go through the merge step.
    BOS and EOS tokens are not counted, and no shuffle is needed.

    A null or empty text has 0 bytes and tokens, and long texts are never truncated. Rows are
    counted independently, including duplicates, and empty input gives empty output. Other columns
    pass through, null or not, unless an output column of the same name overwrites them.
    """
    spark = docs.sparkSession
    tokenizer = load_tokenizer(spark, tokenizer_path)
    broadcast = spark.sparkContext.broadcast(
        (tokenizer, find_single_token_strings(tokenizer))
    )
    count_udf = make_text_udf(
        spark,
        lambda texts: _count_batch_tokens(Texts.of(texts), *broadcast.value),
        _COUNTS_SCHEMA,
    )
    return with_struct_fields(docs, count_udf("text"))


def find_single_token_strings(tokenizer: Tokenizer) -> pa.Array:
    """Return the vocabulary strings that encode to exactly one token on their own.

    Being in the vocabulary is not enough: an entry may only be used inside words, or may be
    unreachable given the merge order.
    """
    strings = sorted(set(tokenizer.vocabulary_strings()))
    token_counts = tokenizer.encode_each(strings).sizes
    single_tokens = [
        text.encode() for text, count in zip(strings, token_counts) if count == 1
    ]
    return pa.array(single_tokens, pa.large_binary())


def _count_batch_tokens(
    texts: Texts, tokenizer: Tokenizer, single_tokens: pa.Array
) -> Columns:
    pre_tokens = tokenizer.cut(texts)
    is_single_token = pc.is_in(pre_tokens.to_arrow(), single_tokens).to_numpy(
        zero_copy_only=False
    )
    to_merge = pre_tokens.where(~is_single_token)
    n_single = np.diff(pre_tokens.bounds - to_merge.bounds)
    return (
        np.diff(texts.bounds),
        n_single + segment_sums(tokenizer.merge(to_merge).sizes, to_merge.bounds),
        n_single,
    )
