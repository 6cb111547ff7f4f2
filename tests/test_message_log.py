"""The message log in other shapes, and messages that used to stop a job.  All messages are made up."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from starloom import jobs
from starloom.functions.messages import is_object, parse_datetime_lenient, parse_json
from tests.compare import assert_same_bag

LOG_JOBS = [
    "cdc_apply", "console_upsert", "json_decode", "parse_datetime_lenient", "split_keyed_lines", "stream_append", "stream_document_sink", "topic_read",
]


@pytest.fixture(scope="module")
def log_in_parts(spark, sf001, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("log"))
    spark.read.parquet(os.path.join(sf001, "mensagens.parquet")).repartition(3).write.parquet(os.path.join(folder, "mensagens.parquet"))
    return folder


@pytest.mark.parametrize("name", LOG_JOBS)
def test_a_folder_of_part_files_is_read_like_one_file(spark, sf001, log_in_parts, name):
    assert_same_bag(getattr(jobs, name)(spark, log_in_parts), sf001, jobs.reference_sql(name))


@pytest.mark.parametrize("name", ["column_defaults", "stream_upsert", "stream_bad_records", "streaming_analytics"])
def test_other_log_jobs_find_the_same_number_of_rows(spark, sf001, log_in_parts, name):
    job = getattr(jobs, name)
    assert job(spark, log_in_parts).count() == job(spark, sf001).count()


def test_times_in_any_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    raws = {
        "1750000000000000": None, "99999999999999999999": None, "1750000000": 1750000000, "2025-11-02 03:30:00": 1762065000,
        "09/03/2025 02:30:00": 1741498200, "2025-11-02T03:30:00Z": 1762054200, "02/11/2025": 1762052400, "31/02/2025": None, "soon": None,
    }
    try:
        for zone in ("America/New_York", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.createDataFrame([(r,) for r in raws], "raw string")
            got = df.select("raw", F.unix_timestamp(parse_datetime_lenient(F.col("raw"), F.lit("STRING"))).alias("t")).collect()
            assert {r.raw: r.t for r in got} == raws
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_objects_may_repeat_a_field(spark):
    df = spark.createDataFrame([('{"a":1,"a":2}',), ("{oops",)], "v string")
    assert [r[0] for r in df.select(is_object(parse_json(F.col("v")))).collect()] == [True, False]


def test_nothing_may_follow_a_value(spark):
    # Made-up texts.
    good = ['{"a":1}', ' {"a":[1,2]}\n', "{}", "[1]", '"x"', "null", "7", '{"a":"]}{["}']
    bad = ['{"a":1} x', '{"a":1}]', '{"a":1}}', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1}],[2', '1,"v":2', "", " ", "{'a':1}", '{"a":', "1 2"]
    df = spark.createDataFrame([(t,) for t in good + bad], "t string")
    assert [r[0] for r in df.select(parse_json("t").isNotNull()).collect()] == [True] * len(good) + [False] * len(bad)
    assert df.where("t = 'null'").select(F.schema_of_variant(parse_json("t"))).first()[0] == "VOID"
