"""Test the report job end to end on a synthetic capture with hand-computed expected results."""

import gzip

import pytest

from grouplect import cli
from grouplect.jobs.report import ReportSettings, run_report
from grouplect.plans.catalog import QUERIES
from grouplect.sources.lookups import MembershipError
from tests.helpers import make_post_line, rows

LINES = [
    make_post_line("u1", "Vote Ada vote", "1"),
    make_post_line("u1", "ada wins solo", "2"),
    make_post_line("u2", "ada rally", "3"),
    make_post_line("u3", "vote @TeamBob", "4"),
    make_post_line("u4", "@teambob rally ada wins", "5"),
    make_post_line("u5", "vote cyd", "6"),
    make_post_line("u6", "vote cyd"),
    '{"limit":{"track":3}}',
    '{"delete":{"status":{"id_str":"1"}}}',
    '{"id_str":"10","text":"cut of',
    '{"id_str":"11"}',
]


@pytest.fixture
def paths(tmp_path):
    (tmp_path / "first.jsonl").write_text("\n".join(LINES[:4]))
    (tmp_path / "second.jsonl.gz").write_bytes(
        gzip.compress("\n".join(LINES[4:]).encode())
    )
    contents = {
        "manifest.txt": f" first.jsonl\t\r\n\n{tmp_path}/second.jsonl.gz",
        "membership.csv": "user_id,group_id\nu1,0\nu2,0\nu3,1\nu4,1\nu9,2\nu1,0",
        "targets.csv": "target_name,keyword\nA,ada\nB,bob\nC,cyd\nR,rally\nV,vote",
    }
    for name, content in contents.items():
        (tmp_path / name).write_text(content)
    return [str(tmp_path / name) for name in [*contents, "report"]]


def section(report, name, *columns):
    entries = rows(report.where(report.section == name), "entry_no", *columns)
    assert [entry[0] for entry in entries] == list(range(1, len(entries) + 1))
    return [entry[1:] for entry in entries]


def test_report_matches_expected_results(spark, paths):
    report = run_report(spark, *paths, ReportSettings(min_users=2, top_overall=4))

    for name, n in {"lines": 11, "users": 6, "tokens": 7, "frequent_tokens": 6}.items():
        assert section(report, name, "n") == [(n,)]
    assert section(report, "group_posts", "group_id", "n") == [(0, 3), (1, 2), (7, 2)]
    assert section(report, "overall", "item", "n") == [
        ("vote", 4),
        ("ada", 3),
        ("@teambob", 2),
        ("cyd", 2),
    ]
    assert section(report, "group_top", "group_id", "item", "popularity") == [
        (0, "ada", -0.585),
        (0, "rally", -1),
        (0, "wins", -1),
        (0, "vote", -2),
        (1, "@teambob", 0),
        (1, "rally", -1),
        (1, "wins", -1),
        (1, "ada", -1.585),
        (1, "vote", -2),
        (7, "cyd", 0),
        (7, "vote", -1),
    ]
    top_group_by_target = dict(section(report, "support", "item", "group_id"))
    assert top_group_by_target == {"A": 0, "B": 1, "C": 7, "R": 0, "V": 0}
    assert rows(spark.read.parquet(paths[-1])) == rows(report)


def test_manifest_paths_are_treated_as_literals(spark, paths, tmp_path):
    names = [
        "a.jsonl",
        "_b.jsonl",
        ".c.jsonl",
        "d[1].jsonl",
        "e {f} %20+?",
        "_g h%+.gz",
        "_i/j",
    ]
    for i, name in enumerate([*names, "d1.jsonl"]):
        content = b"\n" * 2**i
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    (tmp_path / "_manifest").write_text("\n".join(names))
    report = run_report(spark, f"{tmp_path}/_manifest", *paths[1:])
    assert section(report, "lines", "n") == [(2 ** len(names) - 1,)]


def test_job_fails_when_user_is_in_multiple_groups(spark, paths, tmp_path):
    (tmp_path / "membership.csv").write_text("user_id,group_id\nsilent,0\nsilent,1")
    with pytest.raises(MembershipError, match="silent"):
        run_report(spark, *paths)
    assert not (tmp_path / "report").exists()


def test_existing_output_is_not_overwritten(spark, paths, tmp_path):
    (tmp_path / "report").mkdir()
    (tmp_path / "report" / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        run_report(spark, *paths)
    assert (tmp_path / "report" / "notes.txt").read_text() == "keep"


def test_report_command(spark, paths, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    options = [
        f"--{o}={p}"
        for o, p in zip(["manifest", "membership", "targets", "output"], paths)
    ]
    cli.main(
        ["report", *options, "--min-users=2", "--top-per-group=1", "--default-group=9"]
    )
    output_lines = capsys.readouterr().out.splitlines()
    assert output_lines[:2] == ["Lines read: 11", "Distinct authors: 6"]
    assert "Posts of group 9: 2" in output_lines
    assert {"B is most favoured by group 1", "R is most favoured by group 9"} <= set(
        output_lines
    )


def test_every_query_is_listed_and_documented(capsys):
    cli.main(["list"])
    query_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert query_names == list(QUERIES)
    assert all(query.__doc__ for query in QUERIES.values())
