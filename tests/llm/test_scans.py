"""License phrases and benchmark passages, against plain Python."""

import pytest
from pyspark.sql import functions as F

from tidemark.llm.decontaminate import covered_words, drop_contaminated, find_overlaps
from tidemark.llm.license_scan import NOTICES, scan_licenses
from tests.llm.brute import documents, sentence, words

TEXTS = [
    (1, None), (2, ""), (3, "-- !!"), (4, "Released under the MIT license."), (5, "UNDER THE MIT LICENSE under the mit license"),
    (6, "apache license, version 2"), (7, "cc by nc cc-by-nc"), (8, "under the MIT. License? ümlaut"), (9, "under the mıt license"),
    (10, NOTICES["bsd"].replace("source and", "source or else in")), (5, "under the mit license"), (None, "cc by nc"),
    (12, sentence(1, 5000) + " apache license version 2 " + sentence(2, 5000)),
]
PHRASES = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}


def test_license_phrases_are_found_where_their_words_stand(spark):
    rows = scan_licenses(documents(spark, TEXTS)).collect()
    found = sorted((r.doc_id or 0, r.n_words, [(s.start, s.label) for s in r.spans if s.exact]) for r in rows)
    expected = []
    for doc, text in TEXTS:
        w = words(text)
        expected.append((doc or 0, len(w), sorted((i, label) for label, phrase in PHRASES.items() for i in range(len(w))
                                                  if w[i:i + len(phrase.split())] == phrase.split())))
    assert found == sorted(expected)


def test_a_notice_with_changed_words_is_still_one_span(spark):
    row = scan_licenses(documents(spark, TEXTS)).where("doc_id = 10").first()
    assert [(s.start, s.label, s.exact) for s in row.spans] == [(0, "bsd", False)]
    assert 0.6 <= row.spans[0].share < 1


def test_licenses_are_found_by_name(spark):
    texts = ["This work is licensed under the GNU General Public License, version 3.", "GNU Lesser General Public License", "BSD 3-Clause",
             "a general public license"]
    rows = scan_licenses(documents(spark, list(enumerate(texts)))).orderBy("doc_id").collect()
    assert [[(s.start, s.label, s.exact, s.share) for s in r.spans] for r in rows] == [
        [(6, "gpl", False, 1.0)], [(0, "lgpl", False, 1.0)], [(0, "bsd", False, 1.0)], []]


@pytest.mark.parametrize("terms, labels", [
    ("Attribution", ["cc-by"]), ("Attribution-NonCommercial", ["cc-by-nc"]), ("Attribution-NonCommercial-ShareAlike", ["cc-by-nc-sa"]),
    ("Attribution-NoDerivatives", ["cc-by-nd"])])
def test_only_the_best_of_similar_licenses_is_reported(spark, terms, labels):
    text = f"This work is licensed under a Creative Commons {terms} 4.0 International License. GNU General Public License"
    row = scan_licenses(documents(spark, [(1, text)])).first()
    assert [s.label for s in row.spans] == [*labels, "gpl"]


ITEMS = [("a", sentence(5, 30)), ("b", sentence(5, 12)), ("c", "only four words here"), ("d", None), ("e", " .. "), ("a", sentence(9, 11))]


@pytest.mark.parametrize("items", [ITEMS, []])
def test_benchmark_windows_are_found_in_documents(spark, items):
    texts = [*TEXTS, (20, "x " + sentence(5, 30) + " y"), (21, sentence(5, 9)), (22, "Only FOUR words, here; only four words here"),
             (23, sentence(9, 11) + " " + sentence(9, 11)), (24, sentence(5, 12) + " z " + sentence(5, 30)), (20, "only four words")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    windows = {}
    for item, text in items:
        w = words(text)
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if w else 0):
            windows.setdefault(tuple(w[i:i + n]), set()).add(item)
    expected = []
    for doc, text in texts:
        w, hit, ids = words(text), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in windows:
                    hit |= set(range(i, i + n))
                    ids |= windows[tuple(w[i:i + n])]
        expected.append((doc or 0, len(w), len(hit), sorted(ids)))
    docs = documents(spark, texts)
    found = find_overlaps(docs, benchmark).select("doc_id", "n_words", covered_words(F.col("runs")).alias("n"), "items").collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n, sorted(r["items"])) for r in found) == sorted(expected)
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == sorted(e[0] for e in expected if not e[2])
