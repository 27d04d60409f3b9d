"""Test the CLI using the shared Spark session."""

import pytest

from roadlens import cli
from tests.seven_crashes import EXPECTED_REPORT, read_report, write_inputs


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "SESSION_DEFAULTS", {})


def test_runs_single_analysis_from_config_file(tmp_path):
    yaml = pytest.importorskip("yaml")
    inputs = {name: str(path) for name, path in write_inputs(tmp_path).items()}
    config_path = tmp_path / "report.yaml"
    config_path.write_text(
        yaml.dump({"input_paths": inputs, "output_path": str(tmp_path / "out")})
    )
    cli.main(["report", "--config", str(config_path), "--analysis", "8"])
    assert read_report(tmp_path / "out") == {8: EXPECTED_REPORT[8]}


def test_load_report_and_query_end_to_end(spark, tmp_path):
    tables_dir, report_dir, result_dir = (
        tmp_path / name for name in ("tables", "report", "result")
    )
    csv_args = [f"--csv={name}={path}" for name, path in write_inputs(tmp_path).items()]
    cli.main(["run", "load_tables", *csv_args, f"--output={tables_dir}"])
    cli.main(["report", f"--tables={tables_dir}", f"--output={report_dir}"])
    assert read_report(report_dir) == EXPECTED_REPORT
    cli.main(
        [
            "run",
            "largest_state",
            f"--tables={tables_dir}",
            f"--output={result_dir}",
            "--format=json",
        ]
    )
    assert spark.read.json(str(result_dir)).collect() == [("Ohio", 5)]


def test_query_does_not_overwrite_existing_folder(awkward, tmp_path):
    inputs = write_inputs(tmp_path)
    with pytest.raises(SystemExit):
        cli.main(
            ["run", "largest_state", f"--tables={awkward}", f"--output={tmp_path}"]
        )
    assert set(tmp_path.iterdir()) == set(inputs.values())


@pytest.mark.parametrize(
    "arguments",
    [
        "report --tables t --output o --analysis 0",
        "report --tables t",
        "run no_such_query --tables t",
        "run table_sizes --csv unit",
        "run table_sizes --tables t --set k=3",
    ],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit, match="2"):
        cli.main(arguments.split())
