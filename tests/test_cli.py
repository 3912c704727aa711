from conftest import data_dir
from quarry.__main__ import main
from quarry.jobs import JOBS


def test_catalogue_and_run(spark, tmp_path, capsys):
    assert all(name == job.__name__ for name, job in JOBS.items())
    assert main(["--list"]) == 0
    assert "median_of_numbers" in capsys.readouterr().out.split()
    out = str(tmp_path / "totals")
    assert main(["artist_play_totals", data_dir("sf0.001"), "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["artist_id", "total"] and written.count() > 0
