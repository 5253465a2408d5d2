"""Test manifest scanning, lookup table loading and scratch storage."""

import gzip
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException

from grouplect.sources.export import export_capture, restore_file_paths
from grouplect.sources.lookups import MembershipError, load_membership
from grouplect.sources.manifest import scan_manifest
from grouplect.storage.scratch import (
    CHECKPOINT_DIR,
    WAREHOUSE_DIR,
    materialize,
    release,
    create_scratch_folder,
)
from tests.helpers import make_lines_df, make_membership_df, rows, make_df


def test_file_listed_twice_is_read_twice(spark, tmp_path):
    (tmp_path / "a.txt").write_text(" one \n\n")
    (tmp_path / "b,c.txt").write_text("two")
    (tmp_path / "unlisted.txt").write_text("three")
    (tmp_path / "list").write_text(f"a.txt\n \t\n  a.txt \r\nfile:{tmp_path}/b*.txt\n")
    scanned = rows(scan_manifest(spark, f"{tmp_path}/list", globs=True))
    assert [(Path(path).name, line) for path, line in scanned] == [
        *[("a.txt", "")] * 2,
        *[("a.txt", " one ")] * 2,
        ("b,c.txt", "two"),
    ]


@pytest.mark.parametrize("name", ["missing.txt", "_missing.txt", "l*"])
def test_missing_file_raises(spark, tmp_path, name):
    (tmp_path / "list").write_text(name)
    with pytest.raises((AnalysisException, FileNotFoundError), match=name.rstrip("*")):
        scan_manifest(spark, f"{tmp_path}/list")


def test_export_round_trip_preserves_lines(spark, tmp_path):
    texts = ["\ufeff{}", "", " ", '"a",\\', "\0\x0b\x85 😀", "\ufeff", "same", "same"]
    manifest = make_df(spark, [("../x",)], "listed_path STRING")
    lines = make_lines_df(spark, texts, "../x")
    manifest_path = export_capture(lines, manifest, f"{tmp_path}/export")
    scanned = restore_file_paths(scan_manifest(spark, manifest_path), manifest_path)
    assert rows(scanned) == sorted(("../x", text) for text in texts)
    assert [path.name for path in tmp_path.iterdir()] == ["export"]


@pytest.mark.parametrize("file_format", ["parquet", "orc", "csv", "json"])
def test_membership_formats_preserve_ids_as_strings(spark, tmp_path, file_format):
    members = {"007": 0, "7": 1, "99999999999999999999": 6}
    path = f"{tmp_path}/members.{file_format}"
    make_membership_df(spark, members).write.save(path, file_format, header=True)
    assert dict(rows(load_membership(spark, path))) == members


def test_lookup_format_is_inferred_from_file_extension(spark, tmp_path):
    (tmp_path / "members.jsonl").write_text('{"user_id": "007", "group_id": 1}')
    (tmp_path / "members.csv.gz").write_bytes(gzip.compress(b"user_id,group_id\n007,1"))
    assert all(
        rows(load_membership(spark, str(p))) == [("007", 1)] for p in tmp_path.iterdir()
    )


@pytest.mark.parametrize("bad_rows", ["z,1\nz,2", "z,", ",1"])
def test_conflicting_or_null_membership_is_rejected(spark, tmp_path, bad_rows):
    (tmp_path / "members.csv").write_text(f"user_id,group_id\na,0\na,0\n{bad_rows}")
    with pytest.raises(MembershipError):
        load_membership(spark, f"{tmp_path}/members.csv")


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized = materialize(spark.range(3), "numbers")
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    assert rows(materialized) == [(0,), (1,), (2,)]
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized.inputFiles()
    )


def test_scratch_folder_does_not_fall_back_to_local_path_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    conf = {WAREHOUSE_DIR: "file:/home/ada/spark-warehouse"}
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        create_scratch_folder(SimpleNamespace(conf=conf, sparkContext=context), "rows")


def test_release_deletes_files_only_for_original_materialized_df(spark):
    materialized = materialize(spark.range(3), "numbers")
    files = [Path(urlparse(uri).path) for uri in materialized.inputFiles()]
    release(materialized.select("id"), spark.read.parquet(*materialized.inputFiles()))
    assert all(file.exists() for file in files)
    release(materialized)
    assert not any(file.exists() for file in files)
