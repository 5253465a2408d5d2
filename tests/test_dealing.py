"""Test that the partition count scales with input size, keeping partition sizes bounded."""

import pytest
from pyspark.sql.functions import spark_partition_id
from grouplect.operators import dealing, text, vocabulary
from tests.helpers import rows


@pytest.fixture
def one_split(spark, tmp_path, monkeypatch):
    """Return posts read from a single file that is 40 times the target task size."""
    posts_dir = tmp_path / "odd name 100%"
    posts_df = spark.range(4000, numPartitions=1)
    posts_df.selectExpr("string(id % 2000) AS user_id", "'word' AS text").write.parquet(
        str(posts_dir)
    )
    monkeypatch.setattr(
        dealing, "TASK_BYTES", next(posts_dir.glob("*.parquet")).stat().st_size // 40
    )
    return spark.read.parquet(str(posts_dir))


def test_large_split_is_repartitioned_before_tokenizing(one_split, monkeypatch):
    partition_sizes = []

    def token_rows_spy(posts, with_marker):
        partition_sizes.extend(
            rows(posts.groupBy(spark_partition_id()).count(), "count")
        )
        return text.token_rows(posts, with_marker)

    monkeypatch.setattr(vocabulary, "token_rows", token_rows_spy)
    author_tokens = rows(vocabulary.distinct_author_tokens(one_split))
    assert author_tokens == sorted((str(user), "word") for user in range(2000))
    assert max(partition_sizes) <= (100,)
