"""Corpus operators on small made-up rows, against plain Python versions."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from pricelens.llm import (jaccard_join, jobs, language_id, mixing, quality_classifier, quality_rules,
                           substring_dedup, toxicity, vector_dedup, warc)
from pricelens.llm.bpe import BpeCodec
from pricelens.session import work_path

SCHEMA = "doc_id long, text string, lang string, source string, id string, tile int, n int"
BLANK = rb"[^\x20\x09-\x0D]+"


def made_up_texts() -> list[str | None]:
    """Invented word salad with copies, near copies, shared passages and odd texts."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeo", k=rng.randint(2, 6))) for _ in range(400)]
    base = [rng.choices(words, k=rng.randint(1, 160)) for _ in range(40)]
    passage = rng.choices(words, k=30)
    out: list[str | None] = [" ".join(b) for b in base]
    for b in base[:20]:
        edited = list(b)
        for _ in range(len(b) // 40):
            edited[rng.randrange(len(b))] = "changed"
        out += [" ".join(edited), " ".join(b).upper(), " ".join([*b[:10], *passage, *b[10:]])]
    odd = [None, "", " \t\n", "one", "one", "a b c", "ab " * 500, "x" * 50_000, "née ça va 漢字\r\nok",
           "line\nline\n\nline", "a" + "\x00" + "b c"]
    return out + odd


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 3 else "fr", None if i % 7 else "s", "x", 1, 2)
            for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text: str | None) -> list[bytes]:
    return re.findall(BLANK, (text or "").encode())


def test_bpe_matches_the_tokenizers_library(spark, docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    reference, codec = Tokenizer.from_file(path), BpeCodec(spark, path)
    texts = [*made_up_texts(), "a<|endoftext|>b  <|endof", "it's 12  \n x"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    rows = rows.select("i", codec.encode(rows.text).alias("ids"))
    for i, ids, text in rows.select("i", "ids", codec.decode(rows.ids)).collect():
        assert ids == reference.encode(texts[i] or "", add_special_tokens=False).ids
        assert text == (texts[i] or "")


def test_near_duplicates_match_all_pairs(docs, empty):
    texts = made_up_texts()
    sets = []
    for t in texts:
        w = [x.lower() for x in words_of(t)]
        sets.append({tuple(w[i:i + 5]) for i in range(max(len(w) - 4, min(len(w), 1)))})
    component = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    found = jaccard_join.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {
        i: (len(s), c) for i, (s, c) in enumerate(zip(sets, component))}
    assert jaccard_join.near_duplicates(empty).count() == 0


def test_repeated_passages_match_a_window_walk(docs, empty):
    seen: dict[tuple, int] = {}
    expected = {}
    for i, text in enumerate(made_up_texts()):
        w = words_of(text)
        gone = {p for k in range(len(w) - 12) if seen.get(tuple(w[k:k + 13]), i) < i
                for p in range(k, k + 13)}
        for k in range(len(w) - 12):
            seen.setdefault(tuple(w[k:k + 13]), i)
        if gone:
            expected[i] = len(w), len(gone), b" ".join(x for p, x in enumerate(w) if p not in gone).decode()
    found = substring_dedup.shortened_documents(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found} == expected
    whole = substring_dedup.remove_repeats(docs)
    assert whole.columns == docs.columns and whole.count() == docs.count()
    assert substring_dedup.remove_repeats(empty).count() == 0


def test_repeated_passages_are_cut_once(docs):
    plan = substring_dedup.shortened_documents(docs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython [cut(") == 1


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((6, 16))
    vectors = [(c + rng.standard_normal(16) * s).tolist() for c in centres for s in (0, 0, .02, .05, .3)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0], [1e200] * 16]
    rows = [(i, v, None if i == 3 else i % 2) for i, v in enumerate([*vectors, *odd])]
    found = vector_dedup.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    links = {i: set() for i, _, _ in rows}
    for i, a, x in rows[:len(vectors)]:
        for j, b, y in rows[:len(vectors)]:
            if i != j and x is not None and x == y:
                if np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= 0.93:
                    links[i].add(j)
    reach = dict.fromkeys(links)
    for i in sorted(links):
        reach[i] = min([i, *(reach[j] for j in links[i] if reach[j] is not None)])
    assert {r.vec_id: r.n_links for r in found} == {i: len(x) for i, x in links.items()}
    assert all(r.kept == (r.component_id == r.vec_id) for r in found)
    assert {r.vec_id: r.component_id for r in found} == reach


def test_quality_rule_counts(docs, empty):
    found = {r.doc_id: r for r in quality_rules.quality_verdicts(docs).collect()}
    for i, text in enumerate(made_up_texts()):
        w = re.findall(BLANK.decode(), text or "")
        grams = [tuple(w[k:k + 3]) for k in range(len(w) - 2)]
        repeated = {p for k, g in enumerate(grams) if grams.count(g) > 1 for p in (k, k + 1, k + 2)}
        lines = [x for x in (text or "").split("\n") if re.search(BLANK.decode(), x)]
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(w) < 50 or 2 * len(repeated) > len(w))
        assert not (row.base_failed and row.kept)
    assert quality_rules.quality_verdicts(empty).count() == 0


def test_languages_from_few_documents(spark, empty):
    # Sentences made up for the test.
    known = {"en": "the cat sat on the mat and the dog ran with the ball ",
             "de": "der hund und die katze sind nicht im haus geblieben "}
    rows = [(i, text * 3, lang) for i, (lang, text) in enumerate(known.items())]
    model = language_id.train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([("the dog sat",), ("die katze und der hund",), ("12 !",), (None,), ("",)], "t string")
    found = [r[0] for r in asked.select(model.predict(asked.t, spark).alias("p")).collect()]
    assert [r.lang for r in found] == ["en", "de", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in found)
    nothing = language_id.train_language_model(empty)
    assert asked.select(nothing.predict(asked.t, spark).alias("p")).first().p.lang == "und"


def test_many_languages_keep_three_bytes_of_context():
    # Two made-up languages differ only in whether a letter repeats the third one before it.
    rng = random.Random(3)

    def chain(repeats: float) -> str:
        bits = [0, 1, 0]
        for _ in range(3000):
            bits.append(bits[-3] ^ (rng.random() > repeats))
        return "".join("ab"[b] for b in bits)

    others = {f"x{k}": ["".join(chr(0x400 + 60 * k + rng.randrange(60)) for _ in range(5000))] for k in range(18)}
    model = language_id.LanguageModel({"same": [chain(0.9)], "other": [chain(0.1)], **others})
    for name, repeats in (("same", 0.9), ("other", 0.1)):
        found, _ = language_id.codes(pa.array([chain(repeats)[:300]], pa.large_string()))
        assert model.languages[language_id.code_lengths(model.levels, found).sum(0).argmin()] == name


def test_toxicity_finds_labelled_stems(spark, docs, empty):
    # Made-up marker words stand for insults.
    rng = random.Random(2)
    plain = ["harbour", "window", "garden", "letter", "morning", "silver"]
    rows = [(i, " ".join(rng.choices(plain, k=20) + ["zorbling" + rng.choice("abc")] * (i % 4 == 0)), int(i % 4 == 0))
            for i in range(200)]
    known = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = toxicity.toxicity_scores(known, known.filter("doc_id < 120")).collect()
    assert all((r.score >= 0.7) == (r.doc_id % 4 == 0) for r in found)
    assert toxicity.toxicity_scores(docs, known).count() == docs.count()
    assert toxicity.toxicity_scores(empty, known).count() == 0
    assert toxicity.toxicity_scores(docs, known.limit(0)).count() == docs.count()


def test_toxicity_sees_words_behind_punctuation_and_keeps_every_stem(spark):
    # Made-up marker words stand for insults.
    assert {b"idiot", b"moron\xe2\x80\x9d", b"(idiot"} <= toxicity.distinct_words("(Idiot \u201cmoron\u201d idiot -- _x")
    marks = [f"{a}{b}{c}z" for a in "bcdfghjk" for b in "aeiou" for c in "lmnprstv"]
    rows = [(" ".join(marks) if i % 2 else "plain words", i % 2) for i in range(80)]
    found = toxicity.find_stems(spark.createDataFrame(rows, "text string, toxic int"), "text", "toxic")
    assert set(found) == {m.encode() for m in marks} and len(marks) > 300


def test_voters_that_repeat_each_other_add_little():
    # Invented votes: the second and third voter copy the first; the fourth is independent.
    rng = np.random.default_rng(8)
    toxic = rng.random(4000) < 0.3
    first, fourth = (rng.random(4000) < np.where(toxic, 0.6, 0.1) for _ in range(2))
    votes = np.stack([first, first, first, fourth], 1).astype(float)
    labels = np.where(np.arange(4000) < 2000, toxic, -1)
    patterns, where = np.unique(np.column_stack([votes, labels]), axis=0, return_inverse=True)
    posterior = toxicity.fit_votes(patterns[:, :4], np.bincount(where.ravel()).astype(float), patterns[:, 4])
    found = {tuple(p[:4]): x for p, x in zip(patterns, posterior) if p[4] < 0}
    assert abs(found[1, 1, 1, 0] - found[0, 0, 0, 1]) < 0.1 < found[1, 1, 1, 1] - found[1, 1, 1, 0]


def test_held_out_labels_do_not_move_a_score(spark, tmp_path):
    # Made-up marker words stand for insults.
    rng = random.Random(5)
    plain = ["harbour", "window", "garden", "letter", "morning", "silver"]
    rows = [(i, " ".join(rng.choices(plain, k=12) + ["zorbling"] * (i % 4 == 0))) for i in range(160)]
    scores = []
    for flip in (0, 1):
        data = str(tmp_path / str(flip))
        spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{data}/documents.parquet")
        labels = [(i, int(i % 4 == 0) ^ (flip if zlib.crc32(str(i).encode()) % 3 == 1 else 0)) for i, _ in rows]
        spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{data}/labels.parquet")
        found = jobs.document_toxicity(spark, data).collect()
        assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in found)
        assert all(r.predicted == (r.doc_id % 4 == 0) for r in found)
        scores.append({r.doc_id: round(r.score, 9) for r in found})
    assert scores[0] == scores[1] and len(scores[0]) == 160


def test_quality_sees_wording(spark):
    # Invented texts of the same shape; only the words differ.
    rng = random.Random(6)
    good, bad = ["river", "stone", "field", "cloud"], ["cheap", "offer", "order", "deals"]
    rows = [(i, " ".join(rng.choices(good if i % 2 else bad, k=40)), "en", "s") for i in range(200)]
    pages = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, quality int")
    scores = quality_classifier.quality_scores(pages, labels).collect()
    assert len(scores) == 200 and all((r.score >= 0.5) == (r.doc_id % 2 == 1) for r in scores)


def test_quality_by_co_training(spark, docs, empty):
    good, bad = "A plain sentence about the harbour. ", "### $$$ WIN!!! ### "
    rows = [(i, (bad if i % 4 == 0 else good) * (3 + i % 5), "en", "s") for i in range(160)]
    pages = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(80)], "doc_id long, quality int")
    scores = quality_classifier.quality_scores(pages, labels).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 4 != 0) for r in scores)
    assert quality_classifier.quality_scores(docs, labels.limit(0)).filter("score = 1").count() == docs.count()
    assert quality_classifier.quality_scores(empty, labels).count() == 0


def test_mixing_meets_the_targets(spark, empty):
    rows = [(i, "river stone water " * 20 if i % 5 else "fleuve pierre eau " * 20, "en" if i % 5 else "fr")
            for i in range(100)]
    pages = spark.createDataFrame([*rows, (100, None, None)], "doc_id long, text string, lang string")
    found = mixing.mixing_rates(pages, pages, {"en": 0.5, "fr": 0.5}).collect()
    tokens = {lang: sum(r.tokens * r.rate for r in found if (r.doc_id % 5 == 0) == (lang == "fr"))
              for lang in ("en", "fr")}
    assert tokens["en"] == pytest.approx(tokens["fr"], rel=0.02)
    assert {r.gap for r in found} == {found[0].gap} and found[0].gap <= 0.001
    assert min(r.copies for r in found) >= 1 and len(found) == 101
    assert mixing.mixing_rates(empty, pages).count() == 0
    assert mixing.mixing_rates(pages, empty).filter("rate = 1").count() == 101


def test_warc_round_trip(spark):
    same = "<p>" + "é" * 600
    pages = [(1, "http://a.example/ x\r\n", same), (2, None, same), (3, "http://b.example", None),
             (4, "", "short"), (5, "http://c.example", "short"), (9, "http://d.example", same), (9, "http://d.example", same)]
    folder = work_path(spark, "warc-test")
    manifest = warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"), folder,
                               "2025-01-06T00:00:00Z", file_bytes=400)
    assert manifest.agg({"records": "sum"}).first()[0] == len(pages) and manifest.count() > 1
    found = sorted((r.id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, r.payload)
                   for r in warc.read_warc(spark, folder).collect())
    expected = []
    for i, _, html in pages:
        data = (html or "").encode()
        refers = 9 if html == same and i != 9 else None
        expected.append((i, "revisit" if refers else "response", refers, len(data),
                         hashlib.sha1(data).hexdigest(), None if refers else html or ""))
    assert found == sorted(expected)
