"""CSV chunks that are easy to lose records from. All rows are made up for the test."""

from __future__ import annotations

import datetime

import pyarrow as pa
import pytest

from pricelens.functions.batches import pieces as small_batches
from pricelens.session import BATCH_BYTES, bound_batches
from pricelens.sources import csv_files
from pricelens.sources.csv_files import numbered_records, split_records
from pricelens.streaming.ingest import table_files


def test_long_fields_and_lone_carriage_returns_lose_nothing():
    long = "x" * 200_000
    assert split_records(f'a,{long}\nb,"1\r\n2"\r\nc\rd,3\n\ne,4') == [
        ["a", long], ["b", "1\r\n2"], ["c\rd", "3"], ["e", "4"]]


@pytest.mark.parametrize("bodies", [
    ["h,h\na,1\nb,", "2\nc,3\n", "d,4\n"],
    ['h,h\na,1\nb,"', '2"\nc,3\n', "d,4"],
    ["h,h\na,1\n", "b,2\nc", ",3\nd,", "", "4\n"],
])
def test_records_may_span_chunks(spark, bodies):
    now = datetime.datetime(2025, 1, 6)
    rows = [(i, "f.csv", i, now, body) for i, body in enumerate(bodies)]
    chunks = spark.createDataFrame(
        [*rows, rows[1]], "chunk_id long, file_path string, chunk_no int, written_at timestamp, body string")
    found = {r.record_no: r.fields for r in numbered_records(chunks).collect()}
    assert found == {1: ["a", "1"], 2: ["b", "2"], 3: ["c", "3"], 4: ["d", "4"]}


def chunks_of(spark, bodies):
    now = datetime.datetime(2025, 1, 6)
    return spark.createDataFrame([(i, "f.csv", i, now, body) for i, body in enumerate(bodies)],
                                 "chunk_id long, file_path string, chunk_no int, written_at timestamp, body string")


@pytest.mark.parametrize("size", [1, 7, 40])
def test_files_cut_anywhere_keep_records_in_their_chunks(spark, monkeypatch, size):
    monkeypatch.setattr(csv_files, "BLOCK", 5)
    lines = ["h,h\r\n", *['a,"1, ""x""\n2"\r\n', '5" b,c"d\n', "\n", '"e"f,\rg\n', '"",\n'] * 6, "last,1"]
    text, want, at = "".join(lines), [], 0
    for line in lines:
        want += [(at // size, fields) for fields in split_records(line)]
        at += len(line)
    rows = numbered_records(chunks_of(spark, [text[k:k + size] for k in range(0, len(text), size)])).collect()
    assert [(r.chunk_no, r.fields) for r in sorted(rows, key=lambda r: r.record_no)] == want[1:]
    assert sorted(r.record_no for r in rows) == list(range(1, len(want)))


def test_an_unclosed_quote_gathers_no_later_chunks(spark):
    bodies = ["h,h\na,1\n", 'b,"2\n', *[f"c{i},3\n" for i in range(30)]]
    rows = numbered_records(chunks_of(spark, bodies)).collect()
    found = {r.record_no: (r.chunk_no, r.fields) for r in rows}
    assert found == {1: (0, ["a", "1"]), 2: (1, ["b", '"2']),
                     **{i + 3: (i + 2, [f"c{i}", "3"]) for i in range(30)}}


def test_captures_may_be_a_folder(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/page_snapshots.parquet")
    assert table_files(spark, scratch) == (f"{scratch}/page_snapshots.parquet", "*.parquet")


def test_a_large_batch_of_chunks_is_parsed_in_small_pieces():
    n, body = 3000, "a,1\n" * 250
    batch = pa.RecordBatch.from_pydict({
        "chunk_id": list(range(n)), "file_path": ["f.csv"] * n, "chunk_no": pa.array(range(1, n + 1), pa.int32()),
        "written_at": [datetime.datetime(2025, 1, 6)] * n, "body": [body] * n, "start": [csv_files.RECORD] * n,
        "piece_of": pa.nulls(n, pa.int32())})
    parsed = list(csv_files._parse_batches([batch]))
    assert max(part.num_rows for part in parsed) <= 300_000
    found = pa.Table.from_batches(parsed).select(["chunk_id", "rec_index"]).to_pydict()
    assert list(zip(found["chunk_id"], found["rec_index"])) == [(c, i) for c in range(n) for i in range(250)]


def test_pieces_keep_every_row_whatever_its_text():
    texts = ["", None, "x" * 50, "", "é" * 4, None, "y", ""]
    batch = pa.RecordBatch.from_pydict({"n": list(range(8)), "t": texts})
    cut = list(small_batches([batch, batch.slice(0, 0), batch.slice(2, 3)], "t", size=10))
    assert len(cut) > 3
    assert [n for part in cut for n in part["n"].to_pylist()] == [*range(8), 2, 3, 4]


def test_tasks_get_chunks_in_small_batches(spark, monkeypatch):
    def watched(batches, text):
        for batch in batches:
            assert batch.nbytes < 4 << 20
            yield from small_batches([batch], text)

    monkeypatch.setattr(csv_files, "small_batches", watched)
    chunks = spark.range(0, 3000, 1, 1).selectExpr(
        "id AS chunk_id", "'f.csv' AS file_path", "int(id + 1) AS chunk_no", "timestamp'2025-01-06' AS written_at",
        "concat(repeat('x', 4000), '\n') AS body").coalesce(1)
    monkeypatch.setattr(csv_files, "spread", lambda df: df)
    assert csv_files.chunk_records(chunks).count() == 3000


def test_a_batch_size_of_the_session_is_kept(spark):
    own = spark.newSession()
    own.conf.set(BATCH_BYTES, "7m")
    bound_batches(own)
    assert own.conf.get(BATCH_BYTES) == "7m"
