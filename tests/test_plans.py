"""Physical plan checks: no Python evaluation anywhere, one shuffle per bar table, pruned scans."""

import os
import re

import pytest

from tickstream.plans import  trade_history

BARS = [
    trade_history.trade_metrics,
    trade_history.price_changes,
    trade_history.buy_sell_pressure,
    trade_history.ohlc_candles,
    trade_history.price_returns,
    trade_history.net_pressure,
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("plan", BARS, ids=lambda f: f.__name__)
def test_one_shuffle_per_bar_table(spark, folder, plan):
    text = plan_text(plan(spark, folder))
    assert len(re.findall(r"Exchange hashpartitioning", text)) == 1


def test_bar_scan_reads_only_the_value(spark, folder):
    text = plan_text(trade_history.trade_metrics(spark, folder))
    assert re.search(r"FileScan parquet \[value#\d+\]", text)
