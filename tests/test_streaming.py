"""The streaming jobs end in the batch result and survive a rerun."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException
from cartwise.plans.prepare import ingest
from cartwise.plans.purchases import item_support_by_segment
from cartwise.sources.tables import SCHEMAS, read_table
from cartwise.streaming import common
from cartwise.streaming.ingest import ingest_stream, stream_ingest_export
from cartwise.streaming.item_counts import stream_item_basket_counts
from cartwise.streaming.scoring import fixed_rules


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_stream_ingest_equals_batch_ingest_and_rerun_adds_nothing(spark, small_dir):
    batch = rows(ingest(read_table(spark, small_dir, "export_lines"))[0])
    first = rows(stream_ingest_export(spark, small_dir))
    again = rows(stream_ingest_export(spark, small_dir))
    assert first == batch
    assert again == batch


def test_stream_item_counts_equal_batch_support(spark, small_dir):
    streamed = stream_item_basket_counts(spark, small_dir).select(
        "segment_code", "item_code", "baskets", "support", "segment_baskets")
    assert rows(streamed) == rows(item_support_by_segment(spark, small_dir))


def test_a_scoring_stream_keeps_the_rules_of_its_first_start(spark, small_dir, tmp_path):
    first = rows(fixed_rules(spark, small_dir, str(tmp_path)))
    assert first
    # a later start must not mine: there are no tables in this folder
    assert rows(fixed_rules(spark, str(tmp_path / "none"), str(tmp_path))) == first


def export_file(spark, folder, *lines):
    """Add a file of made-up export lines ``(row_no, quantity)``."""
    day = dt.datetime(2024, 1, 1)
    made = {"export_file": "f", "sheet_name": "s", "invoice": "i", "stock_code": "c", "invoice_date": day, "price": 1.0}
    rows = [tuple({**made, "row_no": n, "quantity": q}.get(c) for c in SCHEMAS["export_lines"].fieldNames()) for n, q in lines]
    spark.createDataFrame(rows, SCHEMAS["export_lines"]).coalesce(1).write.mode("append").parquet(folder)


def test_late_copies_are_dropped_and_a_stopped_batch_is_done_again(spark, tmp_path, monkeypatch):
    source, root = str(tmp_path / "in"), str(tmp_path / "out")
    stream = lambda: spark.readStream.schema(SCHEMAS["export_lines"]).parquet(source)
    numbers = lambda found: [sorted(r.row_no for r in part.collect()) for part in found]
    export_file(spark, source, (1, 5), (1, 5), (2, 0))
    assert numbers(ingest_stream(spark, stream(), root)) == [[1], [2]]

    def stop_after_writing(df, path, batch_id):
        common.write_batch(df, path, batch_id)
        raise RuntimeError("stopped halfway")

    export_file(spark, source, (1, 5), (2, 0), (3, 7))
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr("cartwise.streaming.ingest.write_batch", stop_after_writing)
        ingest_stream(spark, stream(), root)
    export_file(spark, source, (3, 7), (4, 1))
    assert numbers(ingest_stream(spark, stream(), root)) == [[1, 3, 4], [2]]


def test_small_files_share_a_batch(spark, tmp_path):
    for n in range(4):
        export_file(spark, str(tmp_path / "export_lines.parquet"), (n, 5), (n + 1, 5))
    for name, size, batches in (("whole", {}, 1), ("split", {"batch_size": 1}, 4)):
        found = ingest_stream(spark, common.table_stream(spark, str(tmp_path), "export_lines", **size), str(tmp_path / name))[0]
        assert sorted(r.row_no for r in found.collect()) == [0, 1, 2, 3, 4]
        assert len(list((tmp_path / name / "lines").glob("batch_id=*"))) == batches
