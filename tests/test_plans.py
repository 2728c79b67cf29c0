"""Physical plans keep the properties the library relies on at scale."""

from __future__ import annotations

import contextlib
import io
import os
import re

from data_dirs import tables_dir
from tidemark.operators.summary import daily_summary
from tidemark.plans import reports, runs
from tidemark.plans.changefeed import ledger_of, topic_records


def formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_net_revenue_plan_is_jvm_only_with_partial_top1(spark):
    df = reports.net_revenue_slice(spark, tables_dir("sf0.01"))
    text = formatted(df)
    assert "Python" not in text
    assert "WindowGroupLimit" in text and "Partial" in text
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,paycore.public.transactions)]" in text
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in text


def test_json_is_parsed_only_in_the_generator(spark):
    """Filters on parsed fields stay above the generator, so no filter runs the parser."""
    text = formatted(reports.latest_valid_change(spark, tables_dir("sf0.01")))
    lines = [line for line in text.splitlines() if "from_json(" in line]
    assert len(lines) == 1 and lines[0].startswith("Arguments: inline(")


def test_summary_aggregate_has_one_exchange_after_the_ledger(spark):
    ledger = ledger_of(topic_records(spark, tables_dir("sf0.01")))
    def exchanges(df):
        return len(re.findall(r"^\(\d+\) Exchange", formatted(df), re.M))

    assert exchanges(daily_summary(ledger)) - exchanges(ledger) == 1


def test_gold_date_slice_reads_only_its_partitions(spark):
    df = runs.gold_date_slice(spark, tables_dir("sf0.01"))
    text = formatted(df)
    assert "PartitionFilters" in text and "transaction_date" in text.split("PartitionFilters")[1][:200]


def test_net_revenue_slice_writes_nothing(spark):
    root = spark.sparkContext.getCheckpointDir().replace("file:", "")
    before = sum(len(f) for _, _, f in os.walk(root))
    reports.net_revenue_slice(spark, tables_dir("sf0.01")).collect()
    after = sum(len(f) for _, _, f in os.walk(root))
    assert before == after
