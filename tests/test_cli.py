"""Tests for the command-line interface. Call file contents are synthetic."""

import pytest
from pyspark.sql import DataFrame

from brokerlake.catalog import JOBS
from brokerlake.cli import main
from brokerlake.sources.call_files import HEADER
from tests.building import write_feed
from tests.comparing import collect_sorted_rows
from tests.small_firm import FEEDS


@pytest.fixture
def query(spark, tmp_path):
    """Provide a function that runs the `sql` command and returns the sorted result rows."""

    def run_query(store_dir: str, sql: str) -> list[tuple]:
        main(["sql", store_dir, sql, "--parquet", str(tmp_path / "answer")])
        return collect_sorted_rows(spark.read.parquet(str(tmp_path / "answer")))

    return run_query


def test_jobs_command_lists_every_job_with_description(capsys):
    main(["jobs"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == JOBS.keys()
    assert {job.__annotations__["return"] for job in JOBS.values()} == {DataFrame}


def test_run_writes_result_as_csv(small_dir, tmp_path):
    main(["run", "monthly_salary_expense", small_dir, "--csv", str(tmp_path / "out")])
    (part_file,) = (tmp_path / "out").glob("*.csv")
    assert part_file.read_text() == "month,total_salaries\n1,773.6\n"


def test_run_writes_tables_to_store_directory(small_dir, tmp_path, query, capsys):
    main(["run", "dim_sales_team", small_dir, "--store", str(tmp_path / "store")])
    assert "1003" in capsys.readouterr().out
    assert query(str(tmp_path / "store"), "FROM dim_sales_team") == [(1001,), (1003,)]


def test_append_calls_updates_marts_idempotently(loaded, tmp_path, query):
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "desk.csv").write_text(
        f"{HEADER}\nBo,05/03/2024,Tiny Mills,10$,2002,3\n"
    )
    for _ in range(2):
        main(["append-calls", str(tmp_path / "files"), loaded.root.path])
    march_sql = "SELECT highest_paid(3) AS broker, salary FROM mart_broker_salaries WHERE month = 3"
    assert query(loaded.root.path, march_sql) == [(1002, 105.0)]


def test_stream_processes_available_input_and_terminates(
    published_dir, tmp_path, query
):
    write_feed(tmp_path / "inbox" / "calls.parquet", "raw_calls", FEEDS["raw_calls"])
    main(
        [
            "stream",
            "call-load",
            str(tmp_path / "inbox"),
            str(tmp_path / "out"),
            "--warehouse",
            published_dir,
        ]
    )
    assert query(
        str(tmp_path / "out"), "SELECT sum(cost) AS cost FROM clean_calls"
    ) == [(17_956,)]


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["run", "call_fees", "feeds", "--store", "somewhere"], "stores no tables"),
        (["stream", "payroll", "inbox", "out"], "needs --warehouse"),
        (["append-calls", "files", "nowhere"], "no loaded warehouse"),
        (
            [
                "--conf",
                "spark.sql.adaptive.enabled=true",
                "compact",
                "nowhere",
                "calls",
            ],
            "has no table calls",
        ),
    ],
)
def test_invalid_arguments_exit_with_error_message(spark, arguments, message):
    with pytest.raises(SystemExit, match=message):
        main(arguments)
