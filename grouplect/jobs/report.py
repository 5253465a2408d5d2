"""Main job: compute counts, rankings and target support from a manifest of raw files."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, row_number

from grouplect.defaults import DEFAULT_GROUP, MIN_USERS, TOP_OVERALL, TOP_PER_GROUP
from grouplect.operators.groups import assign_groups_for_aggregation
from grouplect.operators.ingest import classify_lines
from grouplect.operators.popularity import relative_popularity, top_tokens_per_group
from grouplect.operators.support import target_support
from grouplect.operators.text import token_rows
from grouplect.operators.vocabulary import top_tokens_overall, vocabulary_totals
from grouplect.sources.lookups import load_membership, load_targets
from grouplect.sources.manifest import scan_manifest
from grouplect.storage.files import Folder
from grouplect.storage.scratch import materialize

_ENTRY_COLUMNS = {
    "section": "string",
    "group_id": "int",
    "rank": "int",
    "item": "string",
    "n": "bigint",
    "popularity": "double",
}

# Format string for each report section, in display order.
_SECTION_FORMATS = {
    "lines": "Lines read: {n}",
    "users": "Distinct authors: {n}",
    "group_posts": "Posts of group {group_id}: {n}",
    "tokens": "Distinct tokens: {n}",
    "frequent_tokens": "Frequent tokens: {n}",
    "overall": "Overall  #{rank:<3}{n:>10} authors  {item}",
    "group_top": "Group {group_id}  #{rank:<3}{popularity:>10.4f}  {item}",
    "support": "{item} is most favoured by group {group_id}",
}


@dataclass(frozen=True)
class ReportSettings:
    """Default group for non-members, token frequency threshold and top-k ranking sizes."""

    default_group: int = DEFAULT_GROUP
    min_users: int = MIN_USERS
    top_overall: int = TOP_OVERALL
    top_per_group: int = TOP_PER_GROUP


def run_report(
    spark: SparkSession,
    manifest_path: str,
    membership_path: str,
    targets_path: str,
    output_path: str,
    settings: ReportSettings = ReportSettings(),
    expand_globs: bool = False,
) -> DataFrame:
    """Analyse the manifest's files, write the report to a new Parquet folder and return it."""
    if Folder(spark, output_path).exists():
        raise FileExistsError(f"{output_path} exists already")
    membership = load_membership(spark, membership_path)
    targets = load_targets(spark, targets_path)
    report = build_report(
        scan_manifest(spark, manifest_path, expand_globs), membership, targets, settings
    )
    report.write.parquet(output_path)
    return spark.read.schema(report.schema).parquet(output_path)


def build_report(
    lines: DataFrame,
    membership: DataFrame,
    targets: DataFrame,
    settings: ReportSettings = ReportSettings(),
) -> DataFrame:
    """Return one row per report entry, numbered within its ``section``. Unused columns are null."""
    counts = materialize(
        _aggregate_report_counts(lines, membership, settings.default_group), "tally"
    )
    group_totals = counts.where(col("token").isNull())
    group_tokens = counts.where(col("token").isNotNull())

    token_users = group_tokens.groupBy("token").agg(
        F.sum("group_users").alias("n_users")
    )
    overall_top = top_tokens_overall(
        token_users, settings.min_users, settings.top_overall
    )
    scored_tokens = relative_popularity(group_tokens, settings.min_users)
    group_top = materialize(
        top_tokens_per_group(scored_tokens, settings.top_per_group), "group-top"
    )
    support = target_support(group_top, targets, settings.default_group)

    corpus_totals = group_totals.agg(
        F.sum("n_lines").alias("lines"), F.sum("group_users").alias("users")
    )
    vocabulary_sizes = vocabulary_totals(token_users, settings.min_users)
    sections = [
        _unpivot_to_sections(corpus_totals.fillna(0)),
        _unpivot_to_sections(vocabulary_sizes.toDF("tokens", "frequent_tokens")),
        _to_report_section(
            group_totals.where("n_posts > 0"),
            "group_posts",
            group_id="group_id",
            n="n_posts",
        ),
        _to_report_section(
            overall_top, "overall", rank="rank", item="token", n="n_users"
        ),
        _to_report_section(
            group_top,
            "group_top",
            group_id="group_id",
            rank="rank",
            item="token",
            popularity="popularity",
        ),
        _to_report_section(support, "support", group_id="group_id", item="target_name"),
    ]
    section_window = Window.partitionBy("section").orderBy("group_id", "rank", "item")
    section_col, *value_cols = _ENTRY_COLUMNS
    entries = reduce(DataFrame.unionByName, sections)
    return entries.select(
        section_col, row_number().over(section_window).alias("entry_no"), *value_cols
    )


def format_report(entries: Iterable[Row]) -> Iterator[str]:
    """Yield the report entries as formatted lines of text, in display order."""
    section_order = list(_SECTION_FORMATS)
    for entry in sorted(
        entries, key=lambda row: (section_order.index(row.section), row.entry_no)
    ):
        yield _SECTION_FORMATS[entry.section].format(**entry.asDict())


def _aggregate_report_counts(
    lines: DataFrame, membership: DataFrame, default_group: int
) -> DataFrame:
    """Compute all counts for the report in a single pass over the files.

    Returns one row per group and token. Each group's marker row, which has a null token, holds
    its line, post and author totals. Non-post lines count towards the default group.
    """
    labelled = assign_groups_for_aggregation(
        classify_lines(lines, ["user_id", "text"]), membership, default_group
    )
    return (
        token_rows(labelled, with_marker=True)
        .groupBy("group_id", "user_id", "token")
        .agg(count("*").alias("n_lines"), count("user_id").alias("n_posts"))
        .groupBy("group_id", "token")
        .agg(
            count("user_id").alias("group_users"),
            F.sum("n_lines").alias("n_lines"),
            F.sum("n_posts").alias("n_posts"),
        )
    )


def _to_report_section(
    df: DataFrame, section: str | Column, **column_mapping: str
) -> DataFrame:
    """Project ``df`` onto the entry schema; ``column_mapping`` maps entry to source columns."""
    exprs = {"section": lit(section)} | {
        name: col(source) for name, source in column_mapping.items()
    }
    columns = [
        exprs.get(name, lit(None)).cast(dtype) for name, dtype in _ENTRY_COLUMNS.items()
    ]
    return df.select(columns).toDF(*_ENTRY_COLUMNS)


def _unpivot_to_sections(totals: DataFrame) -> DataFrame:
    return _to_report_section(
        totals.unpivot([], totals.columns, "name", "n"), col("name"), n="n"
    )
