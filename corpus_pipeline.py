"""From raw documents to packed training sequences, in five stages.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the corpus's Parquet tables.
All but the last preserve the input columns, regardless of their names, with ``text`` cleaned and
``n_chars`` recomputed. Nulls in other columns pass through, long texts are never truncated, and
empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from grouplect.llm.decontamination import find_contamination
from grouplect.llm.near_dedup import drop_near_duplicates
from grouplect.llm.quality import assess_quality
from grouplect.llm.queries import pack_texts, read_table
from grouplect.llm.runtime import column, stored
from grouplect.llm.substring_dedup import remove_repeated_substrings
from grouplect.session import build_session
from grouplect.storage.scratch import release


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines and documents that fail the quality rules, including null and empty documents."""
    return _restore_input_columns(
        assess_quality(_nest_passthrough_columns(docs)).where("kept"), like=docs
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, the lowest ``doc_id``. Texts with no words are kept."""
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of repeated passages and drop documents left blank as a result."""
    deduped_df = remove_repeated_substrings(_nest_passthrough_columns(docs))
    return _restore_input_columns(
        deduped_df.where(
            (deduped_df.n_removed == 0) | deduped_df.clean_text.rlike(r"\S")
        ),
        like=docs,
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop contaminated documents and strip benchmark passages from the rest. Null texts are kept."""
    flagged_df = find_contamination(
        _nest_passthrough_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _restore_input_columns(flagged_df.where("NOT contaminated"), like=docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into training sequences. A null or empty text yields only an end token."""
    return pack_texts(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, location: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet.

    Outputs are written under ``location``, one directory per stage, or to temporary storage if
    no location is given.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        previous_docs = docs
        docs = stage(spark, docs, sf_dir)
        if location:
            docs.write.parquet(f"{location}/{name}.parquet")
        docs = read_table(spark, location, name) if location else stored(docs, name)
        release(previous_docs)
    return docs


def _nest_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Nest all columns except ``text`` in a struct so operator outputs cannot overwrite them."""
    passthrough = struct(*map(column, docs.drop("text").columns))
    return docs.select("doc_id", "text", passthrough.alias("others"))


def _restore_input_columns(result_df: DataFrame, like: DataFrame) -> DataFrame:
    updated_columns = {
        "text": col("clean_text"),
        "n_chars": length("clean_text").cast("bigint"),
    }
    return result_df.select(
        *[
            updated_columns.get(name, col("others")[name]).alias(name)
            for name in like.columns
        ]
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "sf_dir", metavar="CORPUS", help="folder with documents and benchmark"
    )
    parser.add_argument(
        "location", metavar="OUTPUT", help="new folder for every stage's result"
    )
    run(build_session("corpus-pipeline"), **vars(parser.parse_args()))
