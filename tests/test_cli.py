"""End-to-end tests for the command-line interface."""

import pandas
import pytest

from lossbook.cli import main
from lossbook.queries.catalog import QUERIES
from tests.brute_force import read_table

pytestmark = pytest.mark.usefixtures("spark")


def test_run_then_month_end_then_sql(sample_dir, tmp_path, capsys):
    for name in ("application_csv", "pos_cash_csv"):
        (tmp_path / name).mkdir()
        for file_name, lines in (
            read_table(sample_dir, name).sort_values("line_no").groupby("file_name")
        ):
            (tmp_path / name / file_name).write_text("\n".join(lines.line_text))
    datamart_arg = f"--datamart={tmp_path}/datamart"
    application_feed_arg = f"--application-feed={sample_dir}/application_feed.parquet"

    main(
        [
            "run",
            datamart_arg,
            f"--applications={tmp_path}/application_csv",
            f"--loan-months={tmp_path}/pos_cash_csv",
        ]
    )
    assert "ecl_coverage_ratio_pct" in capsys.readouterr().out
    main(["score", datamart_arg, application_feed_arg])
    main(
        [
            "month-end",
            datamart_arg,
            application_feed_arg,
            f"--loan-feed={sample_dir}/pos_cash_feed.parquet",
        ]
    )
    statement = """
        SELECT count(*) AS same_pd, (SELECT count(*) FROM chart_stress_test) AS scenarios
        FROM application_scores JOIN ecl_results USING (sk_id_curr, pd) JOIN v_exposure USING (sk_id_curr)
    """
    main(["sql", datamart_arg, statement, f"--output={tmp_path}/answer"])

    num_applicants = read_table(sample_dir, "application_feed").sk_id_curr.nunique()
    assert pandas.read_parquet(tmp_path / "answer").to_dict("records") == [
        {"same_pd": num_applicants, "scenarios": 4}
    ]


def test_query_prints_result(sample_dir, capsys):
    main(["query", "class_weights", f"--data={sample_dir}"])
    assert "train_clients" in capsys.readouterr().out


def test_stream_processes_message_backlog(awkward_dir, tmp_path, capsys):
    inbox = f"{awkward_dir}/pos_cash_feed.parquet"
    main(["stream", "vintage", f"--location={tmp_path}", f"--inbox={inbox}"])
    assert "only showing top 50 rows" in capsys.readouterr().out


def test_list_describes_every_query(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_missing_datamart_exits_with_error_message(tmp_path):
    with pytest.raises(SystemExit, match="No datamart found"):
        main(["sql", f"--datamart={tmp_path}", "SELECT 1"])
