import os

import numpy as np
import pytest
from conftest import data_dir

from quarry.functions.text import decoded_parent
from quarry.operators.aggregates import column_stats
from quarry.plans import posts
from quarry.sources import files
from quarry.sources.sinks import append_parquet, write_files
from quarry.sources.tables import read_table
from test_faces import encode_png


def test_text_and_whole_files(spark, tmp_path):
    # Made-up files in a scratch folder.
    root = tmp_path / "corpus"
    for label, name, text in [("sport", "1", "puck ice\ngame\n"), ("a+b c", "2", "x"), ("sport", "_3", "hidden")]:
        (root / label).mkdir(parents=True, exist_ok=True)
        (root / label / name).write_text(text)
    lines = files.scan_text_lines(spark, str(root / "sport" / "1"), min_partitions=2)
    assert sorted(r.value for r in lines.collect()) == ["game", "puck ice"]
    whole = files.scan_whole_files(spark, str(root / "*" / "*"))
    got = sorted((r.label, r.text) for r in whole.select(decoded_parent("path").alias("label"), "text").collect())
    assert got == [("a+b c", "x"), ("sport", "puck ice\ngame\n")]


def test_spark_image_source(spark, tmp_path):
    img = np.arange(12, dtype=np.uint8).reshape(3, 4)
    (tmp_path / "imgs").mkdir()
    (tmp_path / "imgs" / "a.png").write_bytes(encode_png(img, [0]))
    (tmp_path / "imgs" / "b.png").write_bytes(b"not an image")
    rows = {os.path.basename(r.path): r for r in files.scan_images(spark, str(tmp_path / "imgs")).collect()}
    assert (rows["a.png"].width, rows["a.png"].height, rows["a.png"].channels) == (4, 3, 1)
    assert bytes(rows["a.png"].data) == img.tobytes()
    assert rows["b.png"].width == -1


def test_json_delimited_views_rows(spark, tmp_path):
    # Made-up records in scratch files.
    p = tmp_path / "people.json"
    p.write_text('{"name": "Ann", "age": 6}\n{"name": "Bo"}\n')
    people = files.scan_json(spark, str(p), "name string, age long")
    assert sorted(map(tuple, people.collect()), key=str) == [("Ann", 6), ("Bo", None)]
    out = str(tmp_path / "users")
    append_parquet(people, ["name", "age"], out)
    append_parquet(people, ["name", "age"], out)
    assert spark.read.parquet(out).count() == 4
    d = tmp_path / "scores.txt"
    d.write_text("b x\nc\nd 4 extra\n")
    loaded = files.read_delimited(spark, str(d), "name string, score int")
    assert sorted(map(tuple, loaded.collect())) == [("b", None), ("c", None), ("d", 4)]
    sales = files.table_from_rows(spark, [("2019-7-4", 1, 300), ("2019-7-4", 1, 25)], "day string, id int, amount int")
    total = files.sql_on_views(spark, "SELECT sum(amount) AS s FROM sales WHERE id = 1", sales=sales).first().s
    assert total == 325
    renamed = files.project_rename(sales, {"day": "date", "amount": "value"})
    assert renamed.columns == ["date", "value"]


def test_column_stats(spark):
    df = spark.createDataFrame([(1, 10.0), (3, None), (5, 30.0)], "a long, b double")
    rows = {r.column: r for r in column_stats(df, ["a", "b"]).collect()}
    assert rows["a"].n == 3 and rows["a"].mean == 3.0 and abs(rows["a"].stdev - (8 / 3) ** 0.5) < 1e-12
    assert rows["b"].n == 2 and rows["b"].min == 10.0 and rows["b"].max == 30.0 and rows["b"].stdev == 10.0


def test_one_file_per_row_keeps_names_and_texts(spark, tmp_path):
    # Made-up posts; the names look encoded or hidden but are meant as they stand.
    texts = {
        "corpus/train/misc%20trades/a b+c": "x\r\ny\n\n", "corpus/test/100% wool/é#&?.txt": "", "corpus/train/k=v/_1": "été", "top": "\n", "a/.b": "z",
    }
    rows = spark.createDataFrame([*texts.items(), ("none", None)], "path string, text string").repartition(3)
    folder = str(tmp_path / "files")
    for _ in range(2):  # a second run leaves the same files
        assert write_files(rows, folder) == 6
        assert {r.path: r.text for r in files.scan_named_files(spark, f"file://{folder}/").collect()} == texts | {"none": ""}
    for name in ("../out", None, "a//b"):
        with pytest.raises(Exception, match="not the name of a file"):
            write_files(spark.createDataFrame([(name, "x")], "path string, text string"), folder)


def test_post_files_equal_their_table(spark):
    table = read_table(spark, data_dir("sf0.01"), "post_files").collect()
    got = posts.scan_whole_post_files(spark, data_dir("sf0.01")).collect()
    assert sorted((r.path, r.text) for r in got) == sorted((r.path, r.text) for r in table)
    assert all(r.path.split("/")[1:3] == [r.split, r.topic] for r in got)
