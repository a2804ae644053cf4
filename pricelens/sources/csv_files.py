"""The raw listing CSV files, stored as appended chunks.

A file is the concatenation of its chunks in ``chunk_no`` order; the first
chunk starts with the header line. Quoted fields may hold commas, line breaks
and doubled quotes. A chunk's complete records are parsed where it is read,
wherever the file was cut; only the pieces of a record that spans chunks are
brought together. Where in a record a chunk starts follows from the chunks
before it: each is reduced to the state it leaves for every state it may start
in, and these are followed in two levels (blocks of chunks, then chunks inside
a block). Record numbers, counted after the header, are summed the same way, so
no file is gathered in one task however large it grows. A quote that the rest
of its file never closes is text.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.functions.batches import pieces as small_batches
from pricelens.functions.text import null_token_to_null
from pricelens.operators.joins import join_small
from pricelens.session import bound_batches, materialize, ship_library
from pricelens.sources.schemas import LISTING_COLUMNS
from pricelens.sources.tables import read_table, spread

HEADER = LISTING_COLUMNS
RECORD_SCHEMA = T.StructType([
    T.StructField("chunk_id", T.LongType()), T.StructField("file_path", T.StringType()),
    T.StructField("chunk_no", T.IntegerType()), T.StructField("written_at", T.TimestampType()),
    T.StructField("rec_index", T.IntegerType()), T.StructField("is_header", T.BooleanType()),
    T.StructField("fields", T.ArrayType(T.StringType()))])
PARSED_SCHEMA = T.StructType([*RECORD_SCHEMA.fields, T.StructField("piece", T.StringType()),
                              T.StructField("piece_of", T.IntegerType())])
_ARROW_FIELDS = pa.list_(pa.string())
# Chunks per block in the two-level record numbering.
BLOCK = 1024
# A carriage return that ends no line, and the noncharacter that stands for it while parsing.
LONE_CR = re.compile(r"\r(?!\n)")
CR_MARK = "\ufdd0"
# Stands for a quote that is never closed while parsing.
QUOTE_MARK = "\ufdd1"
# Where a text may start: before the file's header, at a record, at a later field, inside an
# unquoted field, inside a quoted one, or after a quote that closes a field or is the first of two.
BEGIN, RECORD, FIELD, PLAIN, QUOTED, QUOTE = range(6)
# The shortest text that leads from a record's start to each of these.
LEADS = ("", "", ",", "x", '"', '""')
# A quoted field up to its closing quote or the end of the text.
QUOTED_FIELD = re.compile(r'(?:\A|(?<=[,\n]))"[^"]*+(?:""[^"]*+)*+("|\Z)')


def split_records(body: str) -> list[list[str]]:
    """CSV records of one text; blank lines are not records.

    Fields may have any length. Records end at LF or CRLF; a lone CR is text.
    """
    csv.field_size_limit(sys.maxsize)
    marked = LONE_CR.sub(CR_MARK, body)
    reader = csv.reader(io.StringIO(marked, newline="\n"), strict=False)
    if CR_MARK not in marked and QUOTE_MARK not in marked:
        return [rec for rec in reader if rec]
    return [[field.replace(CR_MARK, "\r").replace(QUOTE_MARK, '"') for field in rec]
            for rec in reader if rec]


def record_ends(body: str, start: int) -> tuple[int, int, int]:
    """The state after a text that starts in ``start``, and where its first and last record end.

    Both positions are 0 when no record ends in the text.
    """
    if start == BEGIN and not body.strip("\r\n"):
        return BEGIN, 0, 0
    text = LEADS[start] + body
    first = last = -1
    at, after = 0, None
    for quoted in QUOTED_FIELD.finditer(text):
        first = text.find("\n", at, quoted.start()) if first < 0 else first
        last = max(last, text.rfind("\n", at, quoted.start()))
        at, after = quoted.end(), QUOTE if quoted[1] else QUOTED
    first = text.find("\n", at) if first < 0 else first
    last = max(last, text.rfind("\n", at))
    if after is None or at < len(text):
        after = {"": RECORD, "\n": RECORD, ",": FIELD}.get(text[-1:], PLAIN)
    if first < 0:
        return after, 0, 0
    return after, first + 1 - len(LEADS[start]), last + 1 - len(LEADS[start])


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Complete records of every chunk, and the pieces of records that span chunks.

    A piece has ``piece`` set and names in ``piece_of`` the chunk its record starts in.
    A few chunks are parsed at a time, as their fields take far more memory than their text.
    """
    for batch in small_batches(batches, "body"):
        out = {n: [] for n in PARSED_SCHEMA.names}

        def add(chunk, index, header, fields, piece=None, piece_of=None):
            values = (chunk["chunk_id"], chunk["file_path"], chunk["chunk_no"], chunk["written_at"],
                      index, header, fields, piece, piece_of)
            for column, value in zip(out.values(), values):
                column.append(value)

        for chunk in batch.to_pylist():
            body, start = chunk["body"] or "", chunk["start"]
            after, first, last = record_ends(body, start)
            if after == BEGIN:
                continue
            if start > RECORD:
                add(chunk, None, False, None, body[:first] if first else body, chunk["piece_of"])
                if not first:
                    continue
            index = -1 if start == BEGIN else 0
            for fields in split_records(body[first if start > RECORD else 0:last]):
                add(chunk, index, index < 0, fields)
                index += 1
            if last < len(body):
                add(chunk, index, index < 0, None, body[last:], chunk["chunk_no"])
        types = [pa.int64(), pa.string(), pa.int32(), batch.schema.field("written_at").type, pa.int32(),
                 pa.bool_(), _ARROW_FIELDS, pa.string(), pa.int32()]
        yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(out.values(), types)],
                                         names=list(out))


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def _ways(bodies: pa.Array) -> pa.Array:
    """For every start state the state after the text, plus 8 when a record ends in it."""
    found = []
    for body in bodies:
        ends = [record_ends(body.as_py() or "", start) for start in range(len(LEADS))]
        found.append([after + 8 * (first > 0) for after, first, _ in ends])
    return pa.array(found, pa.list_(pa.int32()))


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def _follow(ways: pa.Array, starts: pa.Array) -> pa.Array:
    """The states before each of a row's texts and after the last."""
    found = []
    for row, state in zip(ways, starts.to_pylist()):
        states = [state]
        for way in row.as_py():
            states.append(way[states[-1]] % 8)
        found.append(states)
    return pa.array(found, pa.list_(pa.int32()))


@F.arrow_udf(T.IntegerType())
def _state_after(bodies: pa.Array, starts: pa.Array) -> pa.Array:
    return pa.array([record_ends(body.as_py() or "", start)[0]
                     for body, start in zip(bodies, starts.to_pylist())], pa.int32())


def _leaves_open(chunks: DataFrame) -> F.Column:
    """Whether the next chunk starts elsewhere than at a record, if this one starts at one."""
    start = F.when(F.col("chunk_no") == 0, BEGIN).otherwise(RECORD)
    return _state_after("body", start) != RECORD


def chunk_records(chunks: DataFrame) -> DataFrame:
    """Every CSV record of every file, copies of a chunk removed.

    ``rec_index`` counts a chunk's records from 0; a header has -1. A record
    that spans chunks belongs to the chunk it starts in. When every chunk ends
    with a record (the usual case, checked first) nothing but copies is looked
    for; otherwise the pieces of spanning records are joined, record by record.
    """
    ship_library()
    bound_batches(chunks.sparkSession)
    chunks = spread(chunks)
    if chunks.filter(_leaves_open(chunks)).isEmpty():
        start = F.when(F.col("chunk_no") == 0, BEGIN).otherwise(RECORD)
        parsed = chunks.withColumns({"start": start, "piece_of": F.lit(None).cast("int")}) \
            .mapInArrow(_parse_batches, PARSED_SCHEMA)
        return parsed.select(*RECORD_SCHEMA.names).dropDuplicates(["chunk_id", "rec_index"])
    starts, unclosed = chunk_starts(chunks)
    if not unclosed.isEmpty():
        chunks = _unclosed_as_text(chunks, unclosed)
        starts, _ = chunk_starts(chunks)
    parsed = materialize(join_small(chunks, starts, "chunk_id").mapInArrow(_parse_batches, PARSED_SCHEMA))
    whole = parsed.filter(F.col("piece").isNull()).select(*RECORD_SCHEMA.names)
    pieces = F.array_sort(F.collect_list(F.struct("chunk_no", "chunk_id", "written_at", "rec_index",
                                                  "is_header", "piece")))
    joined = (parsed.filter(F.col("piece").isNotNull()).dropDuplicates(["chunk_id", "piece_of"])
              .groupBy("file_path", "piece_of").agg(pieces.alias("p"))
              .select(F.col("p")[0]["chunk_id"].alias("chunk_id"), "file_path",
                      F.col("piece_of").alias("chunk_no"), F.col("p")[0]["written_at"].alias("written_at"),
                      F.col("p")[0]["rec_index"].alias("rec_index"),
                      F.col("p")[0]["is_header"].alias("is_header"),
                      F.explode(_split(F.array_join("p.piece", ""))).alias("fields")))
    return whole.dropDuplicates(["chunk_id", "rec_index"]).unionByName(joined)


@F.arrow_udf(T.ArrayType(T.ArrayType(T.StringType())))
def _split(texts: pa.Array) -> pa.Array:
    return pa.array([split_records(t) for t in texts.to_pylist()], pa.list_(_ARROW_FIELDS))


def _unclosed_as_text(chunks: DataFrame, files: DataFrame) -> DataFrame:
    """Mark the last quote of the given files as text."""
    last = (join_small(chunks.filter(F.contains("body", F.lit('"'))), files, "file_path", "left_semi")
            .groupBy("file_path").agg(F.max("chunk_no").alias("_last")))
    rest = F.substring_index("body", '"', -1)
    marked = F.concat(F.substring("body", F.lit(1), F.length("body") - F.length(rest) - 1),
                      F.lit(QUOTE_MARK), rest)
    return join_small(chunks, last, "file_path", "left").withColumn(
        "body", F.when(F.col("chunk_no") == F.col("_last"), marked).otherwise(F.col("body"))).drop("_last")


def prefix_over_chunks(chunks: DataFrame, value: str, out: str, how=F.sum) -> DataFrame:
    """Add ``out``: ``how`` (sum or max) of ``value`` over the file's earlier chunks.

    Two levels, so no file meets in one task: inside blocks of ``BLOCK``
    chunks, then over the per-block results. Null when there is no earlier
    chunk with a value.
    """
    blocked = chunks.withColumn("_block", F.floor(F.col("chunk_no") / BLOCK))
    in_block = Window.partitionBy("file_path", "_block").orderBy("chunk_no") \
        .rowsBetween(Window.unboundedPreceding, -1)
    blocked = blocked.withColumn("_in_block", how(value).over(in_block))
    blocks = blocked.groupBy("file_path", "_block").agg(how(value).alias("_whole"))
    before = Window.partitionBy("file_path").orderBy("_block") \
        .rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", how("_whole").over(before))
    joined = blocked.join(blocks.select("file_path", "_block", "_before"),
                          ["file_path", "_block"])
    combined = (F.coalesce(F.col("_before"), F.lit(0)) + F.coalesce(F.col("_in_block"), F.lit(0))
                if how is F.sum else F.greatest(F.col("_before"), F.col("_in_block")))
    return joined.withColumn(out, combined).drop("_block", "_in_block", "_before")


def record_offsets(records: DataFrame) -> DataFrame:
    """Per chunk: how many data records precede it in its file."""
    counts = (records.filter(~F.col("is_header"))
              .groupBy("chunk_id", "file_path", "chunk_no").agg(F.count(F.lit(1)).alias("n")))
    return prefix_over_chunks(counts, "n", "offset").select("chunk_id", "offset")


def chunk_starts(chunks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Where in a record each chunk starts, and the files that end inside a quoted field.

    The first has ``(chunk_id, start, piece_of)``: the state at the chunk's
    start and the number of the chunk in which the record open there starts.
    """
    ways = materialize(chunks.select("chunk_id", "file_path", "chunk_no", _ways("body").alias("ways"))
                       .dropDuplicates(["chunk_id"]))
    blocks = (ways.groupBy("file_path", F.floor(F.col("chunk_no") / BLOCK).alias("block"))
              .agg(F.array_sort(F.collect_list(F.struct("chunk_no", "chunk_id", "ways"))).alias("c")))
    through = F.array(*[F.element_at(_follow("c.ways", F.lit(k)), -1) for k in range(len(LEADS))])
    files = (blocks.select("file_path", "block", F.col("c")[0]["chunk_no"].alias("no"), through.alias("ways"))
             .groupBy("file_path").agg(F.array_sort(F.collect_list(F.struct("block", "no", "ways"))).alias("b"))
             .withColumn("start", F.when(F.col("b")[0]["no"] == 0, BEGIN).otherwise(RECORD))
             .withColumn("states", _follow("b.ways", "start")))
    files = materialize(files.select("file_path", "b.block", "states"))
    of_block = files.select("file_path", F.posexplode("block").alias("k", "block"), "states") \
        .select("file_path", "block", F.get("states", F.col("k")).alias("start"))
    starts = (blocks.join(of_block, ["file_path", "block"])
              .withColumn("states", _follow("c.ways", "start"))
              .select("file_path", "states", F.posexplode("c").alias("k", "c"))
              .select("file_path", "c.*", F.get("states", F.col("k")).alias("start")))
    begins = (F.col("start") <= RECORD) | (F.get("ways", F.col("start")) >= 8)
    starts = prefix_over_chunks(starts.withColumn("_begins", F.when(begins, F.col("chunk_no"))),
                                "_begins", "piece_of", how=F.max)
    unclosed = files.filter(F.element_at("states", -1) == QUOTED).select("file_path")
    return starts.select("chunk_id", "start", "piece_of"), unclosed


def numbered_records(chunks: DataFrame) -> DataFrame:
    """Data records (header removed) with ``record_no`` counted per file from 1."""
    records = chunk_records(chunks)
    data = records.filter(~F.col("is_header"))
    with_offset = join_small(data, record_offsets(records), "chunk_id")
    return with_offset.withColumn(
        "record_no", (F.col("offset") + F.col("rec_index") + 1).cast("long")).drop("offset")


def typed_listing(records: DataFrame) -> DataFrame:
    """The ten listing columns from raw fields: text with null tokens, an ISO date.

    Records with fewer than ten fields get nulls for the missing ones.
    """
    cols = {}
    for i, name in enumerate(HEADER):
        raw = null_token_to_null(F.try_element_at(F.col("fields"), F.lit(i + 1)))
        cols[name] = iso_date(raw) if name == "scraping_date" else raw
    return records.withColumns(cols).withColumn("n_fields", F.size("fields"))


def iso_date(text) -> F.Column:
    """``yyyy-MM-dd`` text as a date; anything else (or an invalid day) is null."""
    valid = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.when(valid, F.try_to_date(text, "yyyy-MM-dd"))


def scan_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV records as typed listing rows, numbered per file."""
    chunks = read_table(spark, data_dir, "listing_csv_chunks")
    return typed_listing(numbered_records(chunks))


def file_pair(path) -> tuple:
    """``(website, category)`` named by a ``<website>_<category>.csv`` file path."""
    pattern = r"([^/]+)_([^/_]+)\.csv$"
    return (F.nullif(F.regexp_extract(path, pattern, 1), F.lit("")),
            F.nullif(F.regexp_extract(path, pattern, 2), F.lit("")))


def validation_reason(rows: DataFrame) -> F.Column:
    """The first check a record fails: fields, file, date, promotion; null when valid."""
    site, category = file_pair(F.col("file_path"))
    wrong_file = (~F.col("website").eqNullSafe(site)) | (~F.col("category").eqNullSafe(category))
    raw_date = null_token_to_null(F.try_element_at(F.col("fields"), F.lit(9)))
    return (F.when(F.col("n_fields") != len(HEADER), F.lit("fields"))
            .when(wrong_file, F.lit("file"))
            .when(iso_date(raw_date).isNull(), F.lit("date"))
            .when(~F.coalesce(F.col("promotion").isin("discount", "no discount"), F.lit(False)),
                  F.lit("promotion")))
