"""The command-line entry point."""

from __future__ import annotations

from gatehouse.__main__ import available_jobs, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "envelope_load:" in out and "readings_report:" in out
    assert "envelope_load" in available_jobs() and "measurement_rows" in available_jobs()


def test_runs_a_job(spark, small_dir, scratch):
    assert main(["readings_report", small_dir, f"{scratch}/out"], spark=spark) == 0
    assert spark.read.parquet(f"{scratch}/out").count() == \
        spark.read.parquet(f"{small_dir}/readings.parquet").join(
            spark.read.parquet(f"{small_dir}/sensors.parquet"), "sensorID").join(
            spark.read.parquet(f"{small_dir}/data_types.parquet"), "dataTypeID").join(
            spark.read.parquet(f"{small_dir}/plot_labels.parquet"), "plotLabelID").count()


def test_passes_parameters(spark, small_dir, scratch):
    assert main(["readings_preview", small_dir, f"{scratch}/p", "--param", "n=5"], spark=spark) == 0
    assert spark.read.parquet(f"{scratch}/p").count() == 5
    assert main(["network_filter", small_dir, f"{scratch}/n", "--param", "network=4412"], spark=spark) == 0
    assert {r.networkID for r in spark.read.parquet(f"{scratch}/n").collect()} == {"4412"}


def test_load_settings_as_parameters(spark, small_dir, scratch):
    args = ["measurement_rows", small_dir, f"{scratch}/m", "--param", "network=4412", "--param", 'prefixes=["li"]']
    assert main(args, spark=spark) == 0
    rows = spark.read.parquet(f"{scratch}/m").collect()
    assert rows and {r.networkID for r in rows} == {"4412"}
