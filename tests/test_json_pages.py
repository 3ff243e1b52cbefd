import pytest
from pyspark.sql import functions as F

from faregate.plans import images
from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark


def test_scheduled_file_manifest(spark, tables_dir, odd_dir):
    from faregate.plans import schedule

    for d in (tables_dir, odd_dir):
        got = rows_of_spark(schedule.scheduled_file_manifest(spark, d))
        assert len(got) == 18
        assert_same_rows(got, rows_of_duck(duck(d), schedule.SCHEDULED_FILE_MANIFEST_SQL))


def test_polls_with_text_after_the_object_have_no_count(spark):
    # Made-up responses: one good, three with something after the object.
    bodies = ['{"pull_count": 5}', '{"pull_count": 5} x', '{"pull_count": 5}{}', '{"pull_count": 5}]']
    polls = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = polls.select(images.numeric_pull_count(F.col("body")), images.json_field_or_default(F.col("body"), "pull_count", "none")).collect()
    assert [tuple(r) for r in got] == [(5, "5")] + [(None, "none")] * 3
