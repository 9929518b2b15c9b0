"""Merging the files of an event table that is still written and read."""

import datetime as dt

from featureflow.sinks.merged import MergedEventTable
from featureflow.sources.tables import data_files, read_table_stream
from featureflow.streaming.runner import run_available
from tests.support import land_files

SCHEMA = "id long, at timestamp, tags array<string>, fs_year int, fs_month int, fs_day int"


def _slices(spark, n):
    day = dt.datetime(2025, 12, 1)
    for i in range(n):
        rows = [(i * 10 + j, day + dt.timedelta(hours=i), ["x"], 2025, 12, 1 + i // 4) for j in range(3)]
        yield spark.createDataFrame([*rows, rows[0], (i, None, None, None, None, None)], SCHEMA)


def test_every_row_is_read_once_while_files_are_merged(spark, scratch):
    frames = list(_slices(spark, 7))
    table = MergedEventTable(spark, f"{scratch}/table", frames[0].schema)
    for i, frame in enumerate(frames):
        source = land_files(spark, [frame], f"{scratch}/in", start=i)
        stream = read_table_stream(spark, source, schema=frame.schema)
        run_available(table.writer(stream, f"{scratch}/ckpt", merge_every=2))
        assert table.read().count() == 5 * (i + 1)
    table.merge()
    table.merge()
    all_rows = frames[0]
    for frame in frames[1:]:
        all_rows = all_rows.union(frame)
    got = table.read()
    assert got.exceptAll(all_rows).count() == 0 and all_rows.exceptAll(got).count() == 0
    found = table.summary("id").collect()
    assert {(r.fs_day, r.row_count, r.files_left) for r in found} == {(1, 16, 1), (2, 12, 1), (None, 7, 1)}
    assert all(r.files_written > 1 for r in found)
    # Files that were replaced two merges ago are gone.
    assert not data_files(spark, f"{scratch}/table/rows/fs_set=batch-{0:012d}")


def test_a_batch_that_was_merged_is_not_written_again(spark, scratch):
    frame = next(_slices(spark, 1))
    source = land_files(spark, [frame], f"{scratch}/in")
    for checkpoint in ("first", "lost"):  # the second run knows nothing of the first one's progress
        table = MergedEventTable(spark, f"{scratch}/table", frame.schema)
        run_available(table.writer(read_table_stream(spark, source, schema=frame.schema), f"{scratch}/{checkpoint}", merge_every=1))
        assert table.read().count() == 5
