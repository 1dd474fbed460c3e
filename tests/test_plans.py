"""Physical plan shapes that keep the jobs fast at scale."""

from __future__ import annotations

import pytest

from cardlake.plans import queries as q


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def test_dedup_limits_groups_before_the_shuffle(spark, folder):
    df = q.clean_transactions(spark, folder)

    text = df._jdf.queryExecution().executedPlan().toString()
    # The adaptive plan shows its initial form until run; check the optimised logical plan too.
    optimised = df._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in text or "WindowGroupLimit" in optimised


def test_records_move_once_for_dedup_and_label_join(spark, folder):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        text = plan_text(q.join_fraud_labels(spark, folder))
    finally:
        spark.conf.set(key, before)
    assert "SortMergeJoin" in text
    assert text.count("Exchange hashpartitioning") == 2  # the records and the labels


def test_merchant_codes_are_broadcast(spark, folder):
    df = q.join_merchants(spark, folder)
    df.collect()
    assert "BroadcastHashJoin" in df._jdf.queryExecution().executedPlan().toString()


def test_distinct_counts_need_no_expand(spark, folder):
    df = q.business_type_counts(spark, folder)
    df.collect()
    assert "Expand" not in df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, folder):
    df = q.load_fraud_labels(spark, folder).select("id")
    assert "struct<id:string>" in df._jdf.queryExecution().executedPlan().toString()


def test_card_velocity_windows_share_one_exchange_by_card_and_day(spark, folder):
    plan = plan_text(q.card_velocity(spark, folder))
    velocity_exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning(card_id" in line]
    assert len(velocity_exchanges) == 1
    assert "__day" in velocity_exchanges[0]


def test_inputs_are_not_moved_before_parsing(spark, folder):
    assert "Exchange" not in plan_text(q.parse_date(spark, folder))


def test_reports_scan_five_columns_and_aggregate_instead_of_sorting(spark, folder):
    text = plan_text(q.fraud_rate_by_hour(spark, folder))
    assert "ReadSchema: struct<id:string,date:string,amount:string,mcc:string,errors:string>" in text
    assert "Window" not in text


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
def test_narrowed_dedup_equals_full_dedup_projection(spark, data_dir, dataset):
    from cardlake.operators.cleaning import clean_key_dates, clean_transactions
    from cardlake.sources.tables import read_inputs

    loaded = read_inputs(spark, f"{data_dir}/{dataset}").transactions
    full = clean_transactions(loaded).select("id", "mcc", "amount", "date")
    narrow = clean_key_dates(loaded)
    assert narrow.count() == full.count()
    assert narrow.exceptAll(full).count() == 0


def test_records_put_in_order_by_one_task_stay_few(spark, monkeypatch):
    """Partitions are not joined again by their compressed size, so no task sorts more records than it has memory for."""
    from pyspark.sql import functions as F

    from cardlake.operators import cleaning

    monkeypatch.setattr(cleaning, "RECORDS_PER_TASK", 100, raising=False)
    loaded = spark.range(4000).select(
        F.col("id").cast("string").alias("id"), F.lit("2024-01-01 10:00:00").alias("date"), F.lit("$5.00").alias("amount"),
        F.lit("5411").alias("mcc"), F.lit(None).cast("string").alias("errors"))
    sizes = [r["count"] for r in cleaning.clean_by_id(loaded).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 4000 and max(sizes) < 200
