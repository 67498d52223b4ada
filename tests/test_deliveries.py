"""Export files delivered again."""

from __future__ import annotations

import tempfile

from vitalis.sources.deliveries import DeliveredReadings
from vitalis.sources.warehouse import CommittedAppends


def lines(spark, **files):
    """Made-up export files."""
    rows = [(f"{name}.csv", n, line) for name, text in files.items() for n, line in enumerate(text.split("|"), 1)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_updated_files_replace_all_that_they_brought(spark):
    delivered = DeliveredReadings(CommittedAppends(spark, f"{tempfile.mkdtemp(prefix='vitalis-deliveries-')}/lines"))
    state = lambda: (sorted((r.file_name, r.line_no, r.AGE) for r in delivered.readings().collect()),
                     sorted((r.file_name, r.line_no) for r in delivered.quarantined().collect()))
    first = lines(spark, a="PATIENT_NUM,AGE|1,30|2,31", b="PATIENT_NUM,AGE|3,40|4|5,41", c="AGE|7")
    delivered.deliver(first, 1)
    assert state() == ([("a.csv", 2, 30), ("a.csv", 3, 31), ("b.csv", 2, 40), ("b.csv", 4, 41), ("c.csv", 2, 7)], [("b.csv", 3)])
    # b loses its malformed line and changes a value; nothing is left of c but its header.
    second = lines(spark, b="AGE,PATIENT_NUM|50,3", c="AGE")
    delivered.deliver(second, 2)
    want = ([("a.csv", 2, 30), ("a.csv", 3, 31), ("b.csv", 2, 50)], [])
    assert state() == want
    # Repeated deliveries, the older one included, change nothing.
    delivered.deliver(second, 2)
    delivered.deliver(first, 1)
    assert state() == want
    # One that stopped halfway has no commit marker.
    table = delivered.table
    table.read().limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table.path}/append-0")
    assert state() == want
