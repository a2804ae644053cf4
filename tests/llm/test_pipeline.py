"""Every stage of the corpus pipeline on small made-up documents with odd rows and column names."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline
from pricelens.llm.sampling import sample_per_group

# The last columns are named like columns that stages use themselves.
SCHEMA = ("doc_id long, text string, lang string, source string, copy string, copies int, _kept string, id string, "
          "row string, kept boolean, score double, component_id long, tokens long")
CLASHING = ("a", 7, "b", "c", "d", False, 0.5, 3, 4)


def made_up_documents() -> list[tuple]:
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    passage = " ".join(rng.choices(words, k=30))
    texts: list[str | None] = [" ".join(rng.choices(words, k=80)) for _ in range(60)]
    texts[10] = texts[3]
    texts[20], texts[21] = f"{texts[20]} {passage}", f"{passage} {texts[21]}"
    texts += [None, "", "word", " ".join(rng.choices(words, k=60_000)), "### $$$ WIN " * 30]
    rows = [(i, t, None if i % 9 == 8 else "en" if i % 5 else "fr", "s", *CLASHING) for i, t in enumerate(texts)]
    return [*rows, rows[5]]  # one row stands there twice


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_documents(), SCHEMA).repartition(3)


@pytest.fixture()
def data_dir(spark, scratch):
    labels = [(i, int(i != 64), 0) for i in (*range(0, 60, 2), 64)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    return scratch


@pytest.mark.parametrize("name, stage", pipeline.STAGES)
def test_no_documents(spark, data_dir, name, stage):
    assert stage(spark, spark.createDataFrame([], SCHEMA), data_dir).count() == 0


def kept_rows(stage, spark, docs, data_dir) -> Counter:
    found = stage(spark, docs, data_dir)
    assert found.columns == docs.columns
    rows = found.collect()
    assert all(tuple(r)[4:] == CLASHING for r in rows)
    return Counter(tuple(r) for r in rows)


def test_quality_keeps_whole_rows(spark, docs, data_dir):
    rows = Counter(made_up_documents())
    found = kept_rows(pipeline.keep_good_documents, spark, docs, data_dir)
    assert found <= rows and {r[0] for r in found} >= set(range(60)) and 64 not in {r[0] for r in found}


def test_one_of_each_group_of_copies_stays(spark, docs, data_dir):
    expected = Counter(r for r in made_up_documents() if r[0] != 10)
    assert kept_rows(pipeline.keep_one_of_near_duplicates, spark, docs, data_dir) == expected


def test_only_repeated_passages_are_cut(spark, docs, data_dir):
    found = kept_rows(pipeline.cut_repeated_passages, spark, docs, data_dir)
    texts = {r[0]: r[1] for r in made_up_documents()}
    changed = {r[0]: r[1] for r in found if r[1] != texts[r[0]]}
    assert found.total() == len(made_up_documents()) and set(changed) == {10, 21}
    assert changed[10] == "" and changed[21] == " ".join(texts[21].split()[30:])


def test_mixing_only_repeats_rows(spark, docs, data_dir):
    found = kept_rows(pipeline.mix_languages, spark, docs, data_dir)
    assert set(found) == set(made_up_documents()) and found.total() >= len(made_up_documents())


def test_every_document_gets_tokens(spark, docs, data_dir):
    found = pipeline.tokenize(spark, docs, data_dir).collect()
    assert len(found) == len(made_up_documents())
    assert {r.doc_id for r in found if not r.token_ids} == {60, 61}


def test_samples_hold_the_smallest_numbers_of_each_group(spark):
    rows = spark.range(5000).selectExpr("id", "if(id < 4900, 'large', if(id < 4990, 'small', null)) AS g")
    found = Counter(r.g for r in sample_per_group(rows, "id", "g", 95).collect())
    assert found == {"large": 95, "small": 90, None: 10}
