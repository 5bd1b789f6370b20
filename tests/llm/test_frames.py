from collections import Counter

from pyspark.sql import functions as F

from dwellmap.llm.frames import (
    drop_documents,
    salted_join,
    keep_documents,
    select_keyed_texts,
    aggregate_labels,
    sample_labelled_texts,
    screen,
)
from tests.llm.support import count_values
from tests.support import make_df


def test_salted_join_spreads_skewed_key_across_partitions_without_losing_rows(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(6000).selectExpr("id", "IF(id % 3 = 0, -1, id) AS key")
    group_sizes = skewed_df.groupBy("key").agg(F.expr("count(*) AS size"))
    joined = salted_join(skewed_df, group_sizes, ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    actual = count_values(joined, "size", "task")
    assert actual.total() == 6000
    partition_counts = [n for (size, _), n in actual.items() if size == 2000]
    assert (
        sum(partition_counts) == 2000
        and len(partition_counts) >= 3
        and min(partition_counts) > 400
    )


def test_screen_keeps_all_matches_and_few_false_positives_without_shuffling_input(
    spark,
):
    target_keys = spark.range(0, 300_000, 3).select(F.xxhash64("id"))
    candidates, rejected = screen(spark.range(300_000), "xxhash64(id)", target_keys)
    assert (
        rejected.filter("id % 3 = 0").isEmpty()
        and 199_990 < rejected.count() <= 200_000
    )
    assert candidates.count() + rejected.count() == 300_000
    plan = candidates._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_keep_and_drop_documents_are_complementary_on_edge_cases(docs):
    selected = select_keyed_texts(docs).filter("length(text) % 2 = 0")
    matched = count_values(keep_documents(docs, selected), "*")
    unmatched = count_values(drop_documents(docs, selected), "*")
    assert (
        matched + unmatched == count_values(docs, "*")
        and matched.total() == selected.count()
    )


def test_aggregate_labels_ignores_nulls_and_prefers_positive_on_conflict(spark):
    label_rows = [(1, 0), (1, 1), (2, None), (None, 1), (3, 0), (3, 0)]
    labels = aggregate_labels(
        make_df(spark, "doc_id bigint, toxic int", label_rows), "toxic"
    )
    assert count_values(labels, "doc_id", "label") == Counter([(1, True), (3, False)])


def test_labelled_sample_respects_size_limit(spark):
    ids = spark.range(2000).toDF("doc_id")
    assert (
        sample_labelled_texts(ids, ids.withColumn("label", F.lit(True)), 50).count()
        == 50
    )
