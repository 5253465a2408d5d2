"""Detect and remove test set passages from training documents."""

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    sha2,
    struct,
    unhex,
)

from grouplect.llm.arrays import Texts, segment_sums
from grouplect.llm.runtime import (
    Columns,
    column,
    stored,
    make_text_udf,
    with_struct_fields,
)
from grouplect.llm.spans import SPANS_TYPE, Spans, decode_segments
from grouplect.llm.suffix_automaton import SuffixAutomaton
from grouplect.operators.relational import skew_join
from grouplect.storage.scratch import release

# Matches a word character after ASCII lowercasing: a-z, a digit, or any non-ASCII character.
WORD_CHAR = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"

# Bytes of item text per automaton. An automaton uses about 10x this much memory on each executor.
AUTOMATON_BYTES = 4 << 20

_CONTAMINATION_SCHEMA = (
    "n_words BIGINT, n_hit BIGINT, longest_match INT, item_ids ARRAY<STRING>, "
    f"hit_spans {SPANS_TYPE}, clean_text STRING"
)

# Intermediate results that earlier automata pass to the final one.
_HIT_COLUMNS = ("longest_match", "item_ids", "hit_spans")


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window: int = 13,
    max_hit_percent: int = 5,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Add columns describing the overlap between each document's ``text`` and the test ``items``.

    Items have ``item_id`` and ``text``. Texts are compared word by word, ignoring punctuation and
    ASCII case, by streaming them through a suffix automaton built from the items. A word is a *hit*
    if it is part of a match of at least ``window`` words, or of an entire shorter item. The added
    columns are ``n_words``, ``n_hit``, ``longest_match`` (among the hits), ``item_ids`` (sorted
    strings), ``hit_spans`` (byte offsets), ``clean_text`` (the text without those spans) and
    ``contaminated`` (whether the hits reach ``max_hit_percent`` of the words).

    A single automaton needs no shuffle. Items beyond ``automaton_bytes`` are split across
    additional automata, with identical results. Each one rescans the texts and materializes only
    its hits, which are joined to the documents in the final pass, so the corpus is never rewritten.

    Null or empty texts have no words and are left unchanged, and long texts are not truncated.
    Duplicate documents get the same result. Items with no words match nothing, rows with the same
    ``item_id`` count as one item, and a null ID is treated as an empty string. With no items there
    are no hits, and empty input returns no rows. Other columns pass through unless an output column
    of the same name overwrites them.
    """
    spark = docs.sparkSession
    automata = map(
        spark.sparkContext.broadcast, _build_automata(items, window, automaton_bytes)
    )
    automaton, hit_tables = next(automata), []
    for next_automaton in automata:
        hit_tables.append(_materialize_hits(docs, automaton))
        automaton.destroy()
        automaton = next_automaton
    annotated = with_struct_fields(
        _join_hits(docs, hit_tables), _contamination_column(spark, automaton)
    )
    meets_threshold = 100 * col("n_hit") >= max_hit_percent * col("n_words")
    return annotated.withColumns(
        {
            "clean_text": coalesce("clean_text", "text"),
            "contaminated": (col("n_hit") > 0) & meets_threshold,
        }
    )


def _build_automata(
    items: DataFrame, window: int, max_bytes: int
) -> Iterator[SuffixAutomaton]:
    """Yield at least one automaton, buffering only the items of the one being built."""

    def build() -> SuffixAutomaton:
        return SuffixAutomaton(
            ids, Texts.from_bytes(texts).lower().words(WORD_CHAR), window
        )

    normalized_items = items.dropna(subset="text").select(
        coalesce(col("item_id").cast("string"), lit("")), col("text").cast("binary")
    )
    ids, texts, n_bytes = [], [], 0
    for item_id, text in normalized_items.toLocalIterator():
        if ids and n_bytes + len(text) > max_bytes:
            yield build()
            ids, texts, n_bytes = [], [], 0
        ids.append(item_id)
        texts.append(bytes(text))
        n_bytes += len(item_id) + len(text) + 1
    yield build()


def _materialize_hits(docs: DataFrame, automaton: Broadcast) -> DataFrame:
    """Materialize the hits of each distinct matching text, keyed by its ``digest``."""
    texts = _join_hits(docs.select("text"), [])
    matched = with_struct_fields(
        texts, _contamination_column(docs.sparkSession, automaton)
    ).where("n_hit > 0")
    return stored(matched.select(_text_digest(), *_HIT_COLUMNS).distinct(), "hits")


def _join_hits(docs: DataFrame, hit_tables: list[DataFrame]) -> DataFrame:
    """Add each text's hits from all tables, or nulls. Each table has at most one row per text."""
    if not hit_tables:
        return with_struct_fields(
            docs, lit(None).cast(f"STRUCT<{_CONTAMINATION_SCHEMA}>")
        )
    array_aggs = [
        flatten(collect_list(name)).alias(name) for name in ("item_ids", "hit_spans")
    ]
    by_digest = reduce(DataFrame.union, hit_tables).groupBy("digest")
    hits = stored(
        by_digest.agg(F.max("longest_match").alias("longest_match"), *array_aggs),
        "hits",
    )
    release(*hit_tables)
    keyed = docs.select(
        _text_digest(),
        struct(*map(column, docs.drop(*_HIT_COLUMNS).columns)).alias("row"),
    )
    return skew_join(keyed, hits, "digest", "left").select("row.*", *_HIT_COLUMNS)


def _text_digest() -> Column:
    return unhex(sha2("text", 256)).alias("digest")


def _contamination_column(spark: SparkSession, automaton: Broadcast) -> Column:
    search_udf = make_text_udf(
        spark,
        lambda *columns: _search_texts(automaton.value, *columns),
        _CONTAMINATION_SCHEMA,
    )
    return search_udf("text", *_HIT_COLUMNS)


def _search_texts(
    automaton: SuffixAutomaton,
    text_column: pa.Array,
    previous_longest: pa.Array,
    previous_item_ids: pa.Array,
    previous_spans: pa.Array,
) -> Columns:
    """Match texts against this automaton and merge the hits with those of previous automata."""
    texts = Texts.of(text_column)
    words = texts.lower().words(WORD_CHAR)
    states, lengths = automaton.match(words)
    windows, sizes = automaton.windows(states, lengths)

    last_words = np.flatnonzero(sizes)
    rows = np.searchsorted(words.bounds, last_words, "right") - 1
    starts = words.starts[last_words - sizes[last_words] + 1]
    ends = words.ends[last_words]
    hits = Spans(rows, starts - texts.bounds[rows], ends - texts.bounds[rows])
    hits = hits.merged(Spans.of(previous_spans))
    first_word, end_word = np.searchsorted(
        words.starts, texts.bounds[hits.rows] + hits[1:]
    )

    longest = previous_longest.fill_null(0).to_numpy().copy()
    np.maximum.at(longest, rows, lengths[last_words])
    row_hit_ranges = pairwise(np.searchsorted(last_words, words.bounds).tolist())
    item_ids = [
        sorted(
            automaton.items_with(set(windows[last_words[start:end]])).union(
                previous_ids or ()
            )
        )
        for (start, end), previous_ids in zip(
            row_hit_ranges, previous_item_ids.to_pylist()
        )
    ]
    return (
        np.diff(words.bounds),
        segment_sums(end_word - first_word, hits.bounds(len(texts))),
        longest,
        item_ids,
        hits.to_arrow(len(texts)),
        [decode_segments(segments) for segments in hits.remainders(texts)],
    )
