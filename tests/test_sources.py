"""Topic decoding and the all-sources report."""

import datetime as dt

from tagpulse import schemas
from tagpulse.plans import  report
from tagpulse.sources import feeds

T0 = dt.datetime(2024, 3, 3, tzinfo=dt.timezone.utc)


def test_topic_lines_decode_and_skip_tombstones(spark):
    # Made-up message values, including invalid UTF-8 byte sequences.
    values = [
        b"plain",
        "déjà".encode("utf-8"),
        b"bad\xffbyte",
        b"cut\xe2\x82",
        b"two\xe2\x82\xe2\x82x",
        None,
    ]
    rows = [(None, v, "questions-live", 0, 10 + i, T0, 0) for i, v in enumerate(values)]
    messages = spark.createDataFrame(rows, schemas.TOPIC_MESSAGES)
    got = {r.offset: r.value for r in feeds.topic_lines(messages).collect()}
    assert got == {
        10: "plain",
        11: "déjà",
        12: "bad�byte",
        13: "cut�",
        14: "two��x",
    }


def _brute_force_key_mismatch(folder):
    import collections
    import re

    import pyarrow.parquet as pq

    table = pq.read_table(f"{folder}/topic_messages.parquet", columns=["key", "value", "topic", "partition", "offset"])
    found = collections.Counter()
    for r in table.to_pylist():
        if r["key"] is None or r["value"] is None:
            continue
        key = r["key"].decode("utf-8", "replace")
        line_id = re.sub(",+$", "", r["value"].decode("utf-8", "replace")).split(",")[0]
        if key != line_id:
            found[(r["topic"], r["partition"], r["offset"], key, line_id)] += 1
    return sorted((*k, n) for k, n in found.items())
