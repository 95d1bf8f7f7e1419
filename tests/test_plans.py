"""Physical plan checks: work stays JVM-side, filters reach the scan, top-k
is not a full sort."""

from __future__ import annotations

from marketflow.plans import goods as G
from marketflow.plans import metrics as MP
from marketflow.plans import mirror as MIR
from marketflow.plans import popularity as PP
from marketflow.plans import search as SP


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_row_paths(spark, small):
    for df in (G.moderation_rejects(spark, small), SP.search_hit_counts(spark, small),
               PP.count_searches(spark, small), MP.normalize_metrics(spark, small)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_topic_filter_reaches_the_scan(spark, small):
    plan = _plan(MIR.mirror_partition_summary(spark, small))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,topic-to-mirror)]" in plan


def test_top_k_is_planned_without_a_full_sort(spark, small):
    plan = _plan(PP.top_searches(spark, small))
    assert "TakeOrderedAndProject" in plan


def test_document_is_parsed_once(spark, small):
    plan = _plan(G.moderation_rejects(spark, small))
    assert plan.count("parseJson") == 1


def test_spread_only_reshuffles_under_split_input(spark):
    from marketflow.sources.tables import spread
    cores = spark.sparkContext.defaultParallelism
    one = spark.range(100).coalesce(1)
    assert spread(one).rdd.getNumPartitions() == cores
    many = spark.range(1000).repartition(cores * 2)
    assert spread(many) is many
