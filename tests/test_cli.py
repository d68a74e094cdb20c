from tidemark import cli


def test_lists_every_job_with_its_purpose(capsys):
    assert cli.main(["list"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    names = {line.split(":", 1)[0] for line in lines}
    assert {"employees_current", "employee_scd", "daily_run", "stream_current_upsert",
            "extract_column_profile"} <= names
    assert all(": " in line and line.split(": ", 1)[1] for line in lines)


def test_runs_a_job(spark, sf001, tmp_path, capsys):
    out = str(tmp_path / "fresh")
    assert cli.main(["run", "extract_freshness", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["newest", "age_seconds", "status"]
    assert cli.main(["run", "no_such_job", sf001]) == 2
