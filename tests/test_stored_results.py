import pytest
from pyspark.sql import functions as F

from sitegap.operators.ranking import global_rank
from sitegap.plans import jobs
from sitegap.sources.archives import parse_lines


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_scores_csv_gives_back_exactly_the_scores(spark, folder, request):
    data = request.getfixturevalue(folder)
    want, got = jobs.score_markets(spark, data), jobs.scan_scores_csv(spark, data)
    assert want.count() == got.count() > 0
    assert want.exceptAll(got).count() == 0


def test_ranks_stay_dense_with_extra_columns(spark):
    rows = spark.range(0, 60000, 1, 12).select("id", (F.rand(3) * 500).cast("int").alias("v"), F.uuid().alias("extra"))
    ranked = global_rank(rows, [], [F.col("v").desc(), F.col("id").asc()])
    low, high, distinct = ranked.agg(F.min("rank"), F.max("rank"), F.count_distinct("rank")).first()
    assert (low, high, distinct) == (1, 60000, 60000)


def test_a_line_is_a_listing_only_if_it_is_one_whole_object(spark):
    # Made-up lines, some deliberately broken.
    lines = ['{"business_id":"a","stars":4}', '{"business_id":"a"} xyz', '{"business_id":"a"},{"business_id":"b"}',
             '["a"]', "", '{"business_id":"a"', '{"business_id":"a","stars":"4.5"}']
    rows = spark.createDataFrame([(1, i, x) for i, x in enumerate(lines)], "archive_id long, line_no long, line string")
    got = {r.line_no: r for r in parse_lines(rows).collect()}
    assert [got[i].parsed for i in range(len(lines))] == [True, False, False, False, False, False, True]
    assert got[0].stars == 4 and got[6].stars is None and got[6].bad_fields == ["stars"]


def test_listings_are_scanned_once_by_reports(spark, sf001):
    plan = jobs.dashboard_report(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "business_id" not in plan and "categories" not in plan
