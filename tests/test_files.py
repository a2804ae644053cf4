"""CSV landing files, validation and the listing sinks."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os

import duckdb
import pytest

from pricelens.functions.text import NULL_TOKENS
from pricelens.plans import files
from pricelens.sources import csv_files, sinks
from pricelens.sources.schemas import LISTING_CSV_CHUNKS, LISTING_COLUMNS

T0 = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)
HEADER = ",".join(LISTING_COLUMNS) + "\n"


def brute_force_records(data_dir: str) -> dict:
    """Every file rebuilt from its chunks and read with Python's csv module."""
    chunks = duckdb.sql(f"SELECT DISTINCT chunk_id, file_path, chunk_no, body FROM "
                        f"'{data_dir}/listing_csv_chunks.parquet'").fetchall()
    by_file: dict = {}
    for _, path, no, body in chunks:
        by_file.setdefault(path, []).append((no, body))
    out = {}
    for path, parts in by_file.items():
        text = "".join(b for _, b in sorted(parts))
        recs = [r for r in csv.reader(io.StringIO(text, newline="")) if r][1:]
        for i, rec in enumerate(recs, start=1):
            out[(path, i)] = rec
    return out


def test_scan_raw_csv_equals_whole_file_reading(spark, sf001):
    want = brute_force_records(sf001)
    got = {(r.file_path, r.record_no): r for r in files.scan_raw_csv(spark, sf001).collect()}
    assert set(got) == set(want)
    for key, rec in want.items():
        row = got[key]
        for i, name in enumerate(LISTING_COLUMNS):
            raw = rec[i] if i < len(rec) else None
            value = None if raw is None or raw in NULL_TOKENS else raw
            if name == "scraping_date":
                try:
                    value = dt.date.fromisoformat(value) if value and len(value) == 10 else None
                except ValueError:
                    value = None
            assert row[name] == value, (key, name, row[name], value)


def chunk_frame(spark, rows):
    return spark.createDataFrame(rows, LISTING_CSV_CHUNKS)


def test_quotes_line_breaks_crlf_and_truncated_records(spark):
    # Made-up listing text for the test.
    body0 = (HEADER + 'Acme,"Model ""X"", 8GB",P1,8 GB,128 GB,$1,ebay,laptops,2025-01-02,'
             'discount\r\nAcme,"two\nlines",P2,N/A,,$2,ebay,laptops,2025-01-03,no discount\n')
    body1 = "Acme,short,P3\nAcme,M,P4,8 GB,1 TB,$4,flipkart,laptops,2025-13-01,maybe\n"
    rows = [(1, "landing/w0/ebay_laptops.csv", 0, T0, body0),
            (2, "landing/w0/ebay_laptops.csv", 1, T0, body1),
            (2, "landing/w0/ebay_laptops.csv", 1, T0, body1)]
    chunks = chunk_frame(spark, rows)
    scanned = csv_files.typed_listing(csv_files.numbered_records(chunks))
    got = {r.record_no: r for r in scanned.collect()}
    assert sorted(got) == [1, 2, 3, 4]
    assert got[1].model == 'Model "X", 8GB' and got[1].scraping_date == dt.date(2025, 1, 2)
    assert got[2].model == "two\nlines" and got[2].ram is None and got[2].storage is None
    assert got[3].processor == "P3" and got[3].price is None and got[3].n_fields == 3
    assert got[4].scraping_date is None
    reasons = {r.record_no: r.reason for r in
               scanned.withColumn("reason", csv_files.validation_reason(scanned)).collect()}
    assert reasons == {1: None, 2: None, 3: "fields", 4: "file"}


def test_record_numbers_span_blocks(spark):
    rows = [(10 + i, "landing/w1/ebay_tablets.csv", i, T0,
             (HEADER if i == 0 else "") + "".join(
                 f"B,M{i}-{j},P,8 GB,1 TB,$1,ebay,tablets,2025-01-01,discount\n"
                 for j in range(i % 3)))
            for i in range(2600)]
    scanned = csv_files.numbered_records(chunk_frame(spark, rows))
    nos = sorted(r.record_no for r in scanned.select("record_no").collect())
    assert nos == list(range(1, sum(i % 3 for i in range(2600)) + 1))


def test_append_writes_nothing_for_an_empty_batch(spark, scratch):
    from pricelens.sources.schemas import EXTRACTED_LISTINGS

    out = os.path.join(scratch, "raw")
    empty = spark.createDataFrame([], EXTRACTED_LISTINGS)
    assert sinks.append_listings(empty, out) is False
    assert not os.path.exists(out)
    row = (1, 0, "r", "u", "b", "m", "p", "8 GB", "1 TB", "$1", "ebay", "laptops",
           dt.date(2025, 1, 1), "discount")
    batch = spark.createDataFrame([row], EXTRACTED_LISTINGS)
    sinks.append_listings(batch, out)
    sinks.append_listings(batch.withColumn("page_id", batch.page_id + 1), out)
    back = sinks.read_listings(spark, out, EXTRACTED_LISTINGS).collect()
    assert sorted(r.page_id for r in back) == [1, 2]
    assert os.path.isdir(os.path.join(out, "website=ebay", "category=laptops"))


def test_overwrite_replaces_only_written_categories(spark, scratch):
    from pricelens.sources.schemas import CLEAN_LISTINGS

    out = os.path.join(scratch, "clean")

    def rows(category, price):
        return spark.createDataFrame([(1, "b", "m", "p", "8 gb", "1 gb", price, "ebay", category,
                                       dt.date(2025, 1, 1), "discount")], CLEAN_LISTINGS)

    sinks.overwrite_categories(rows("laptops", 1.0).unionByName(rows("tablets", 2.0)), out)
    sinks.overwrite_categories(rows("laptops", 3.0), out)
    got = {(r.category, r.price) for r in sinks.read_clean(spark, out).collect()}
    assert got == {("laptops", 3.0), ("tablets", 2.0)}
    assert [r.price for r in sinks.read_clean(spark, out, "tablets").collect()] == [2.0]


def test_ledger_versions(spark, scratch):
    path = os.path.join(scratch, "ledger")
    assert sinks.read_ledger(spark, path).count() == 0
    one = spark.createDataFrame([("r", "ebay", "laptops", "u")], sinks.LEDGER_SCHEMA)
    assert sinks.write_ledger(spark, one, path) == 0
    assert sinks.write_ledger(spark, one.limit(0), path) == 1
    assert sinks.read_ledger(spark, path).count() == 0


def test_ledger_grows_by_appending(spark, scratch):
    path = os.path.join(scratch, "it's a ledger")
    visits = spark.createDataFrame([("r", "ebay", "laptops", f"u{k}") for k in range(50)] + [(None, "ebay", None, "u")],
                                   sinks.LEDGER_SCHEMA)
    sinks.append_visits(spark, visits.filter("url < 'u3'"), path)
    before = {f.path: f.stat().st_mtime_ns for f in os.scandir(os.path.join(path, os.listdir(path)[0]))
              if f.name.startswith("part-")}
    for _ in range(2):  # the same merge twice, as after a crash
        sinks.append_visits(spark, visits, path)
    assert len(os.listdir(path)) == 1 and all(os.stat(f).st_mtime_ns == t for f, t in before.items())
    assert sorted(map(str, sinks.read_ledger(spark, path).collect())) == sorted(map(str, visits.collect()))


def test_clean_raw_files_matches_cleaning_of_whole_files(spark, sf001, scratch):
    from pricelens.operators import cleaning as ops
    from pricelens.sources.tables import read_fx_rates

    chunks = duckdb.sql(f"SELECT DISTINCT chunk_id, file_path, chunk_no, written_at, body FROM "
                        f"'{sf001}/listing_csv_chunks.parquet'").fetchall()
    rows = []
    for chunk_id, path, no, written, body in chunks:
        recs = [r for r in csv.reader(io.StringIO(body, newline="")) if r]
        site, category = os.path.basename(path)[:-4].split("_")
        for i, rec in enumerate(recs):
            if no == 0 and i == 0:
                continue
            rec = (rec + [None] * 10)[:10]
            date = rec[8]
            try:
                date = dt.date.fromisoformat(date) if date and len(date) == 10 else None
            except ValueError:
                date = None
            rows.append((written, chunk_id, i, *rec[:6], site, category, date, rec[9]))
    schema = ("written_at timestamp, chunk_id long, rec_index int, brand string, model string, "
              "processor string, ram string, storage string, price string, website string, "
              "category string, scraping_date date, promotion string")
    expected = ops.clean_listings(spark.createDataFrame(rows, schema),
                                  read_fx_rates(spark, sf001),
                                  order=("written_at", "chunk_id", "rec_index"),
                                  distinct_key=None).drop("written_at", "chunk_id", "rec_index")
    out = os.path.join(scratch, "clean-files")
    got = files.clean_raw_files(spark, sf001, out)
    assert sorted(map(tuple, got.collect())) == sorted(
        map(tuple, expected.select(*got.columns).collect()))
    assert sorted(d for d in os.listdir(out) if d.startswith("category=")) == [
        "category=laptops", "category=smartphones", "category=tablets"]


def test_a_quoted_field_may_continue_into_the_next_chunk(spark):
    # Made-up listing text: the first flush is cut inside a quoted model name.
    body0 = HEADER + 'Acme,"Pulse 12,\n'
    body1 = ' 8GB",P1,8 GB,128 GB,$1,ebay,laptops,2025-01-02,discount\nAcme,M,P2\n'
    body2 = "Acme,N,P3,8 GB,1 TB,$4,ebay,laptops,2025-01-03,no discount\n"
    rows = [(1, "landing/w0/ebay_laptops.csv", 0, T0, body0),
            (2, "landing/w0/ebay_laptops.csv", 1, T0, body1),
            (3, "landing/w0/ebay_laptops.csv", 2, T0, body2),
            (3, "landing/w0/ebay_laptops.csv", 2, T0, body2)]
    scanned = csv_files.typed_listing(csv_files.numbered_records(chunk_frame(spark, rows)))
    got = {r.record_no: (r.model, r.processor, r.n_fields) for r in scanned.collect()}
    assert got == {1: ("Pulse 12,\n 8GB", "P1", 10), 2: ("M", "P2", 3), 3: ("N", "P3", 10)}


def test_clean_table_round_trip(spark, sf0001, scratch):
    from pricelens.plans import cleaning

    want = sorted(map(tuple, cleaning.clean_listings(spark, sf0001).collect()))
    out = os.path.join(scratch, "clean")
    assert sorted(map(tuple, files.sink_clean_overwrite(spark, sf0001, out).collect())) == want
    for category in ("smartphones", "laptops", "tablets"):
        got = files.scan_clean_category(spark, sf0001, category, clean_path=out).collect()
        assert sorted(map(tuple, got)) == [r for r in want if r[8] == category]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validation_equals_python_checks(spark, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    want = {}
    for (path, no), rec in brute_force_records(data).items():
        site, category = os.path.basename(path)[:-4].split("_", 1)
        fields = [None if v in NULL_TOKENS else v for v in rec]
        padded = (fields + [None] * 10)[:10]
        date = padded[8]
        try:
            ok_date = date is not None and len(date) == 10 and bool(dt.date.fromisoformat(date))
        except ValueError:
            ok_date = False
        if len(rec) != 10:
            want[(path, no)] = "fields"
        elif padded[6] != site or padded[7] != category:
            want[(path, no)] = "file"
        elif not ok_date:
            want[(path, no)] = "date"
        elif padded[9] not in ("discount", "no discount"):
            want[(path, no)] = "promotion"
    got = {(r.file_path, r.record_no): r.reason
           for r in files.validate_raw_csv(spark, data).collect()}
    assert got == want


def test_cleaning_reads_the_records_that_passed(spark, sf0001, scratch):
    # Made-up listing text: the second record has too few fields, the third an unknown promotion.
    body = HEADER + ("Acme,M1,P1,8 GB,1 TB,$400,ebay,laptops,2025-01-02,discount\nAcme,M2\n"
                     "Acme,M3,P1,8 GB,1 TB,$400,ebay,laptops,2025-01-02,maybe\n")
    chunk_frame(spark, [(1, "landing/w0/ebay_laptops.csv", 0, T0, body)]).write.parquet(
        f"{scratch}/listing_csv_chunks.parquet")
    failed = files.validate_raw_csv(spark, scratch, f"{scratch}/bad", f"{scratch}/good")
    assert {(r.record_no, r.reason) for r in failed.collect()} == {(2, "fields"), (3, "promotion")}
    clean = files.clean_raw_files(spark, sf0001, f"{scratch}/clean", f"{scratch}/good")
    assert [(r.model, r.price) for r in clean.collect()] == [("m1", 400.0)]


def test_extraction_appends_its_listings(spark, sf0001, scratch):
    from pricelens.plans import pages

    want = sorted(map(repr, pages.extract_all_sites(spark, sf0001, f"{scratch}/raw").collect()))
    assert want == sorted(map(repr, sinks.read_listings(spark, f"{scratch}/raw").collect()))
    assert any(d.startswith("website=") for d in os.listdir(f"{scratch}/raw"))


def broken(path: str, fields: list[str]) -> bool:
    """Whether a record breaks the listing format, by the file's name and its fields."""
    site, _, category = os.path.basename(path).removesuffix(".csv").rpartition("_")
    try:
        day = len(fields) == 10 and len(fields[8]) == 10 and dt.date.fromisoformat(fields[8])
    except ValueError:
        day = None
    return not (day and (fields[6], fields[7]) == (site, category) and fields[9] in ("discount", "no discount"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_file_is_accounted_for(spark, folder, scratch):
    from pricelens.plans.reference_sql import CLEAN_LISTINGS_SQL

    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    want: dict = {}
    for (path, _), fields in brute_force_records(data).items():
        file = want.setdefault(path, [0, 0, 0, None, None])
        bad = broken(path, fields)
        file[0] += 1
        file[1 + (not bad)] += 1
        if not bad:
            day = dt.date.fromisoformat(fields[8])
            file[3:] = [min(file[3] or day, day), max(file[4] or day, day)]
    for _ in range(2):
        rows = files.load_valid_files(spark, data, scratch).collect()
        assert {r.file_path: [r.records, r.quarantined, r.passed, r.first_date, r.last_date] for r in rows} == want
    passed = spark.read.parquet(f"{scratch}/passed/version-000001").toPandas()
    passed = passed.sort_values(["written_at", "chunk_id", "rec_index"]).reset_index(drop=True)
    passed["src_order"] = passed.index
    con = duckdb.connect()
    con.register("raw_listings", passed)
    con.execute(f"CREATE VIEW fx_rates AS SELECT * FROM '{data}/fx_rates.parquet'")
    clean = con.execute(f"SELECT file_path, count(*) FROM ({CLEAN_LISTINGS_SQL}) JOIN "
                        "(SELECT src_order, file_path FROM raw_listings) USING (src_order) GROUP BY ALL").fetchall()
    assert {r.file_path: r.clean_rows for r in rows if r.clean_rows} == dict(clean)
    assert spark.read.parquet(f"{scratch}/clean").count() == sum(r.clean_rows for r in rows)


def test_a_file_without_records_is_listed(spark, scratch):
    # Made-up files: one with only a header, one whose only record is cut short.
    rows = [(1, "landing/w0/ebay_laptops.csv", 0, T0, HEADER), (2, "landing/w0/ebay_tablets.csv", 0, T0, HEADER + "a,b\n")]
    chunk_frame(spark, rows).write.parquet(f"{scratch}/listing_csv_chunks.parquet")
    spark.createDataFrame([], "priority int, marker string, usd_rate double").write.parquet(f"{scratch}/fx_rates.parquet")
    found = files.load_valid_files(spark, scratch, f"{scratch}/out").orderBy("file_path").collect()
    assert [tuple(r)[1:] for r in found] == [(0, 0, 0, 0, None, None), (1, 1, 0, 0, None, None)]
