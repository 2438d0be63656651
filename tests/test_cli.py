import pandas as pd
import pytest

from helioframe import jobs
from helioframe.cli import main


def test_list_prints_all_jobs_with_descriptions_and_options(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines[::2]] == jobs.__all__
    assert all(line.endswith(".") for line in lines[1::2])
    assert "top_ghi_readings [count=10]" in lines


def test_run_prints_result(spark, small_dir, capsys):
    main(["run", "humidity_band_summary", "--tables", small_dir])
    assert "|50-70 " in capsys.readouterr().out


@pytest.mark.parametrize(
    ("file_format", "read"), [("csv", pd.read_csv), ("parquet", pd.read_parquet)]
)
def test_run_passes_options_and_writes_result(
    spark, small_dir, tmp_path, file_format, read
):
    output_args = ["--output", str(tmp_path), "--format", file_format]
    main(
        [
            "run",
            "prepared_preview",
            "--tables",
            small_dir,
            "--set",
            "count=3",
            *output_args,
        ]
    )
    assert (
        sum(len(read(part_file)) for part_file in tmp_path.glob(f"*.{file_format}"))
        == 3
    )


@pytest.mark.parametrize(
    ("option", "message"),
    [("rows=3", "no option 'rows'"), ("count=many", "not a valid value")],
)
def test_run_rejects_invalid_option_before_starting_job(option, message):
    with pytest.raises(SystemExit, match=message):
        main(["run", "prepared_preview", "--tables", "nowhere", "--set", option])
