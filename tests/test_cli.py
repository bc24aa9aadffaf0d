import pytest

from curbcast import cli
from curbcast.plans.catalog import JOBS
from tests.support import collect_sorted_tuples


@pytest.fixture
def run(spark, awkward_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_job(*args: str):
        cli.main([*args, "--data", awkward_dir, "--save", str(tmp_path / "result")])
        return spark.read.parquet(str(tmp_path / "result"))

    return run_job


def test_list_prints_every_job_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


def test_span_output_and_set_flags_are_passed_to_job(run, tmp_path):
    flags = [
        "--start",
        "2026-04-02 17:05",
        "--end",
        "2026-04-02 17:06",
        "--set",
        "floors=[1]",
    ]
    assert collect_sorted_tuples(
        run("busy_zone_selection", *flags, "--output", str(tmp_path))
    ) == [(1, "7", 1, 1)]
    assert (tmp_path / "busy_zones").is_dir()


def test_timeline_flags_override_study_defaults(run):
    assert (
        run("wape_overall", "--end", "2022-04-01", "--cutoff", "2022-03-31")
        .first()
        .n_rows
        == 3 * 24
    )


@pytest.mark.parametrize(
    "arguments",
    [
        ["zone_list", "--cutoff", "2024-01-01"],
        ["wape_overall", "--end", "2023-01-01"],
        ["monthly_file_reload"],
    ],
)
def test_invalid_job_arguments_are_rejected(run, arguments):
    with pytest.raises(SystemExit):
        run(*arguments)
