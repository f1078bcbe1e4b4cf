from pyspark.sql import functions as F
from pyspark.sql import Window

from sitegap.operators.ranking import global_rank
from sitegap.sources.scores_csv import export_scores_csv, read_scores_text, scan_scores_csv
from sitegap.sources.schemas import SCORES


def test_csv_round_trip_keeps_text_exact(spark, scratch):
    rows = [("88a", "Pizza, \"NY\" style", 3, 4.5, 100, 1500.0, 88.1, 40.1, -75.2, "02134"),
            ("88b", "", 1, None, None, None, None, 41.0, -74.0, None),
            ("88c", "Café\nBar", 2, 3.0, 5, 900.5, 12.5, 40.0, -75.0, "")]
    df = spark.createDataFrame(rows, SCORES)
    export_scores_csv(df, f"{scratch}/out")
    back = scan_scores_csv(spark, f"{scratch}/out")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
    text = read_scores_text(spark, f"{scratch}/out").collect()
    assert [r.h3_index for r in text] == ["88a", "88c", "88b"]  # best score first, null last
    assert text[0].dominant_zip == "02134" and text[1].dominant_zip == "" and text[2].dominant_zip is None


def test_scan_missing_file_names_it(spark, scratch):
    import pytest
    with pytest.raises(FileNotFoundError, match="nowhere"):
        scan_scores_csv(spark, f"{scratch}/nowhere")


def test_global_rank_matches_single_window(spark):
    df = spark.range(0, 5000).select((F.col("id") % 3).alias("g"), ((F.col("id") * 7919) % 1000).alias("v"),
                                     F.col("id"))
    order = [F.col("v").desc(), F.col("id").asc()]
    got = global_rank(df, ["g"], order, "rank").select("g", "id", "rank")
    want = df.select("g", "id", F.row_number().over(Window.partitionBy("g").orderBy(*order)).alias("rank"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
