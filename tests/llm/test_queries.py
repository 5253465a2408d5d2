"""Test the predefined queries against their reference SQL on sample, edge-case and empty data."""

import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pytest

from grouplect.llm import queries, sql
from tests.helpers import arrow_rows, assert_same_rows

SQL_BY_QUERY = {
    queries.archived_pages: sql.ARCHIVED_PAGES_SQL,
    queries.benchmark_overlap: sql.BENCHMARK_OVERLAP_SQL,
    queries.near_duplicates: sql.NEAR_DUPLICATES_SQL,
    queries.quality_report: sql.BASE_QUALITY_SQL,
    queries.language_scores: sql.UNIGRAM_SCORES_SQL,
}


def run_sql(statement, corpus_dir):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
        doc_ids = [
            doc_id
            for (doc_id,) in connection.sql("SELECT doc_id FROM documents").fetchall()
        ]
        held_out = [
            doc_id for doc_id in doc_ids if zlib.crc32(str(doc_id).encode()) % 10 == 0
        ]
        connection.register(
            "held_out_ids", pa.table({"doc_id": pa.array(held_out, pa.int64())})
        )
        return connection.sql(statement).to_arrow_table()


@pytest.fixture(scope="module")
def results(request, spark):
    """Run all selected cases concurrently, since each one is too small to use all the cores."""
    selected_items = request.session.items
    cases = [
        item.callspec.params for item in selected_items if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["query"], case["corpus"]): pool.submit(
                lambda query, corpus_dir: query(spark, corpus_dir).toArrow(),
                case["query"],
                request.getfixturevalue(case["corpus"]),
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
@pytest.mark.parametrize("corpus", ["sample_capture", "odd_corpus", "empty_corpus"])
def test_query_matches_reference_sql(request, results, corpus, query):
    expected = run_sql(SQL_BY_QUERY[query], request.getfixturevalue(corpus))
    actual = results[query, corpus].result().select(range(expected.num_columns))
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(arrow_rows(actual), arrow_rows(expected))
    assert actual.num_rows > 0 or corpus == "empty_corpus"
