"""Details of posts and words that reports rely on, with made-up rows where the tables have none."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

from pyspark.sql import functions as F

import pytest

from geomood import schemas
from geomood.functions import text
from geomood.operators import corpus, weather
from geomood.plans import status_reports
from geomood.sources import raw
from geomood.sources.tables import read_table
from test_comparisons import START, statuses


def test_closed_classes_are_no_content_words(spark):
    words = ("that's let's who's everybody nobody anyone none many few several per despite except throughout onto "
             "besides till versus everything somebody whomever beneath both each whatever herself").split()
    made = spark.createDataFrame([(i, f"We saw {w} there.") for i, w in enumerate(words)], "id long, text string")
    kept = {r.token.lower() for r in corpus.content_words(made).collect()}
    assert kept == {"saw"}


def test_a_later_delivery_may_bring_the_location(spark, tmp_path):
    located = statuses(spark, [(1, 7, 0, -33.85, 151.25), (2, 7, 1, -33.85, 151.25)])
    earlier = (located.where("id = 1").withColumn("geo", F.lit(None).cast(schemas.POINT))
               .withColumn("received_at", F.lit(START)))
    located.unionByName(earlier).write.parquet(f"{tmp_path}/statuses.parquet")
    counted = status_reports.sentiment_by_language(spark, str(tmp_path)).agg(F.sum("posts")).first()[0]
    assert counted == 2


def test_status_archive_reads_back_every_value(spark, data_root, workdir):
    stored = read_table(spark, f"{data_root}/odd", "statuses")
    raw.write_status_archive(stored, f"{workdir}/archive")
    read = raw.read_status_archive(spark, f"{workdir}/archive")
    assert read.schema.simpleString() == stored.select(*read.columns).schema.simpleString()
    assert Counter(map(str, read.collect())) == Counter(map(str, stored.select(*read.columns).collect()))


def test_language_shares_equal_counting_enriched_statuses(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    lang = {r.id: r.lang for r in read_table(spark, data_dir, "statuses").collect()}
    classes = {r.id: r.sentiment for r in status_reports.status_batch_job(spark, data_dir).collect()}
    pairs = Counter((lang[i], c) for i, c in classes.items())
    totals = Counter(lang[i] for i in classes)
    got = {(r.lang, r.sentiment): (r.posts, r.share) for r in status_reports.sentiment_by_language(spark, data_dir).collect()}
    assert got == {(name, c): (n, pytest.approx(n / totals[name])) for (name, c), n in pairs.items()}


def test_weather_documents_are_rejected_for_the_first_reason(spark):
    """Made-up documents, each with one fault more than the next."""
    good = '{"stationId":"01","key":["2024-06-15"],"value":{"location":[1,2.5],"maxTemperature":"3","rainfall":0,"maxwindspeed":1,"mslp":1e3}}'
    faults = {"[1]": "not_json", good[:-1]: "not_json", good.replace('"01"', "1").replace("[1,", "["): "bad_station",
              good.replace('["2024-06-15"]', "[]").replace("[1,", "["): "bad_key", good.replace("[1,", "["): "bad_location",
              good.replace('"rainfall":0', '"rainfall":null'): "bad_measure", good.replace(',"mslp":1e3', ""): "bad_measure"}
    lines = spark.createDataFrame([(line,) for line in [*faults, *faults, good, f"  {good}\t"]], "line string")
    got = Counter(map(tuple, weather.weather_doc_rejects(lines).collect()))
    assert got == Counter({fault: 2 for fault in faults.items()})


def test_lemmas_without_tags_equal_lemmas_by_tag(spark, data_root):
    tokens = status_reports.corpus_tokens(spark, f"{data_root}/odd").select("token").distinct()
    made = spark.createDataFrame([("Running",), ("studies",), ("agreed",), ("Children",), ("that’s",), ("#Tags",)], "token string")
    words = tokens.union(made).withColumn("low", text.look_up_form(F.col("token")))
    tag = text.tag(F.col("token"), F.col("low"), F.lit(1))
    both = words.select(
        "token", text.is_content_tag(tag).alias("by_tag"), text.is_content_token(F.col("token"), F.col("low")).alias("content"),
        text.lemma(F.col("token"), tag, F.col("low")).alias("lemma"),
        text.content_lemma(F.col("token"), F.col("low")).alias("plain"))
    assert both.count() > 50
    assert both.where("by_tag <> content or (content and lemma <> plain)").collect() == []
