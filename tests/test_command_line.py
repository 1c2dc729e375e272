"""The CLI passes directory paths and options to a job.

All names, addresses and numbers in these tests are synthetic.
"""

import pytest

from rolodisc import __main__ as command_line
from rolodisc.plans.directory_lookups import find_example_clients
from tests.support import assert_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda _: spark)


def test_options_are_strings_unless_marked_as_json(
    spark, make_tables, tmp_path, capsys
):
    input_dir = make_tables(
        tracks=[(1, "Ebb", 30, 1), (2, "Flow", 29, 1)],
        directory_clients=[(1, "Ann", "Lee", None)],
        phones=[(1, 1, "555 0101")],
    ).folder
    result_dir = str(tmp_path / "result")
    command_line.main(
        [
            "tracks_at_least",
            input_dir,
            "--option=seconds:=30",
            "--result-dir",
            result_dir,
        ]
    )
    assert_rows(spark.read.parquet(result_dir), [("Ebb",)])

    command_line.main(["find_clients", input_dir, "--option", "phone=555"])
    assert "Ann" in capsys.readouterr().out


def test_search_without_terms_returns_no_rows(spark, test_data, tmp_path):
    input_dir = str(test_data / "sf0.01")
    result_dir = str(tmp_path / "result")
    command_line.main(["find_clients", input_dir, "--result-dir", result_dir])
    assert spark.read.parquet(result_dir).isEmpty()
    assert not find_example_clients(spark, input_dir).isEmpty()


def test_write_job_requires_output_dir(empty_dir, capsys):
    with pytest.raises(SystemExit):
        command_line.main(["add_phones", empty_dir])
    assert "add_phones needs --output-dir" in capsys.readouterr().err
