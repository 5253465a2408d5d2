"""Test raw file import: line order, stable IDs and downstream use. All lines are synthetic."""

import gzip

import pytest
from grouplect.jobs.importing import import_raw_files
from tests.helpers import rows


def test_line_numbers_are_sequential_regardless_of_input_splits(spark, tmp_path):
    files = {
        "B": [f"line {i}" for i in range(5000)],
        "_a[1].gz": ["", "same", "same"],
        "empty": [],
        "é +%": ["last"],
    }
    for name, lines in files.items():
        content = "".join(f"{line}\n" for line in lines).encode()
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    manifest = [*files, "B"]
    (tmp_path / "forwards").write_text("\n".join(manifest))
    (tmp_path / "backwards").write_text("\n".join(manifest[::-1]))
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "4k")

    imported = rows(
        import_raw_files(
            small_split_session, f"{tmp_path}/backwards", f"{tmp_path}/one"
        )
    )
    assert [row[1:] for row in imported] == [
        (name, copy_no + 1, line_no, line)
        for name, lines in files.items()
        for copy_no in range(manifest.count(name))
        for line_no, line in enumerate(lines, 1)
    ]
    assert len({row[0] for row in imported}) == len(imported)
    for output_dir in ("one", "two"):
        reimported_df = import_raw_files(
            spark, f"{tmp_path}/forwards", f"{tmp_path}/{output_dir}"
        )
        assert rows(reimported_df) == imported
    with pytest.raises(FileExistsError):
        import_raw_files(spark, f"{tmp_path}/empty", f"{tmp_path}/one")
