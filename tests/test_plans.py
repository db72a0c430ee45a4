"""Plan properties the jobs rely on, and the caller-model hook.

Sentences built inside the tests are made up for them.
"""

from __future__ import annotations

import pandas as pd

from geomood.operators import corpus
from geomood.plans import status_reports as S
from geomood.plans import weather_reports as W


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_runs_in_the_jvm_without_shuffle(spark, data_root):
    statuses = spark.read.parquet(f"{data_root}/sf0.001/statuses.parquet").repartition(16)
    posts = S.st.enriched_geotagged_posts(statuses)
    plan = _plan(posts)
    assert "Python" not in plan and "ArrowEval" not in plan
    # The only exchange is the explicit repartition above.
    assert plan.count("Exchange") == 1


def test_enrichment_spreads_its_input_only_when_asked(spark, data_root):
    statuses = spark.read.parquet(f"{data_root}/sf0.001/statuses.parquet")
    assert "Exchange" not in _plan(S.st.enriched_geotagged_posts(statuses))
    plan = _plan(S.st.enriched_geotagged_posts(statuses, partitions=8))
    assert plan.count("RoundRobinPartitioning") == 1


def test_terms_are_extracted_once(spark, data_root):
    assert _plan(S.term_occurrences(spark, f"{data_root}/sf0.001")).count("regexp_extract_all") == 1


def test_status_reports_prune_columns_and_push_filters(spark, data_root):
    plan = _plan(S.hashtag_daily_counts(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<id:bigint,text:string,created_at:string,received_at:timestamp>" in plan
    plan = _plan(S.english_geotagged_statuses(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(lang), EqualTo(lang,en), IsNotNull(geo)]" in plan


def test_station_join_keeps_both_sides_narrow(spark, data_root):
    plan = _plan(W.weather_station_join(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<id:string,name:string,lat:string,lon:string>" in plan
    assert "BroadcastHashJoin" in plan or "SortMergeJoin" in plan


def test_caller_model_scores_sentences(spark):
    sentences = spark.createDataFrame([(1, 1, "good"), (1, 2, "bad day")],
                                      "id bigint, sentence_no int, sentence string")

    def model(texts: pd.Series) -> pd.Series:
        return texts.str.len() % 5

    got = {r.sentence_no: r["class"] for r in corpus.score_sentences_with(sentences, model).collect()}
    assert got == {1: 4, 2: 2}
