"""Topic files with made-up trades, landed one after another."""

import datetime as dt
import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def trade(trade_id, seconds):
    ts = START + dt.timedelta(seconds=seconds)
    value = {
        "event_id": f"e{trade_id}", "event_type": "trade", "symbol": "BTC", "price": 100.0, "quantity": 1.0,
        "trade_time": int(ts.timestamp() * 1000), "timestamp": ts.isoformat(timespec="microseconds"),
        "buyer_is_maker": False, "trade_id": trade_id,
    }
    return json.dumps(value).encode()


def land(files, folder=None, first_offset=0, arrivals=None):
    """Write a ``wire_records.parquet`` folder: a file for each list of (partition, event second).

    A record arrives as many seconds after the start as its offset, or at its event time if ``arrivals`` is "event".
    """
    folder = folder or tempfile.mkdtemp(prefix="landed-")
    table = os.path.join(folder, "wire_records.parquet")
    os.makedirs(table, exist_ok=True)
    offset = first_offset
    for rows in files:
        records = []
        for partition, seconds in rows:
            arrival = START.replace(tzinfo=None) + dt.timedelta(seconds=seconds if arrivals == "event" else offset)
            records.append((b"BTC", trade(offset, seconds), "market-trades", partition, offset, arrival, 0))
            offset += 1
        names = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
        types = [pa.binary(), pa.binary(), pa.string(), pa.int32(), pa.int64(), pa.timestamp("us"), pa.int32()]
        columns = [pa.array(c, t) for c, t in zip(zip(*records, strict=True), types, strict=True)]
        path = os.path.join(table, f"part-{offset:05d}.parquet")
        pq.write_table(pa.table(dict(zip(names, columns, strict=True))), path)
        # a file stream admits files in modification-time order
        os.utime(path, (1_700_000_000 + offset, 1_700_000_000 + offset))
    return folder
