"""Repair of quarantined values. All trades here are made up, but for those of the stored tables."""

import datetime as dt
import json
import os

import pytest
from tests.test_strict_cases import records
from tickstream.operators.repair import repaired_trades
from tickstream.operators.topic import quarantine_rejects

GOOD = {
    "event_id": "e", "event_type": "trade", "symbol": "X", "price": 1.5, "quantity": 2.0, "trade_time": 1777852800000,
    "timestamp": "2026-05-04T00:00:00+00:00", "buyer_is_maker": True, "trade_id": 1,
}


@pytest.mark.parametrize(
    "change, field, value",
    [
        ({"price": "2.5e1"}, "price", 25.0),
        ({"quantity": "-0"}, "quantity", 0.0),
        ({"trade_time": "5"}, "trade_time", 5),
        ({"trade_id": "9000000000000000000"}, "trade_id", 9 * 10**18),
        ({"timestamp": "1777852800.25"}, "event_time", dt.datetime(2026, 5, 4, 0, 0, 0, 250000)),
        ({"timestamp": "0", "price": "3"}, "event_time", dt.datetime(1970, 1, 1)),
        ({"price": " 1"}, None, None),
        ({"price": "01"}, None, None),
        ({"price": "NaN"}, None, None),
        ({"price": "1.5\n"}, None, None),
        ({"trade_time": "5.0"}, None, None),
        ({"trade_time": 5.0}, None, None),
        ({"trade_id": "99999999999999999999"}, None, None),
        ({"timestamp": "253402300800"}, None, None),
        ({"timestamp": 1777852800}, None, None),
        ({"timestamp": "1777852800.1234567"}, None, None),
        ({"price": "1", "symbol": None}, None, None),
        ({"price": "1", "buyer_is_maker": "yes"}, None, None),
    ],
)
def test_values(spark, change, field, value):
    rejected = quarantine_rejects(records(spark, json.dumps(GOOD | change)))
    assert rejected.count() == 1
    got = repaired_trades(rejected).collect()
    assert [r[field] for r in got] == [value] if field else got == []
