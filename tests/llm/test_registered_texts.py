"""Rearranged documents, the manifest of digests and repeated lines: every returned column against plain Python."""

import hashlib
import re
import zlib

import pytest

from tests.llm.brute import documents, sentence
from tidemark.llm import fill_in_middle, merkle, queries, repeated_lines

MENU = "Home | Products | Company | Contact | Terms of use"
TEXTS = [
    (1, None), (2, ""), (3, "a"), (4, "Some Words, and ümläuts — 漢字 🙂 too.\n"), (5, "holds a <P> marker"), (6, "x" * 30000 + " 1 2 3"),
    (7, f"{MENU}\nseven\n\t {MENU.upper()}\r\n"), (8, f" {MENU}\n\n{sentence(1, 20000)}"), (9, MENU), (10, f"ten\n{MENU}\n{MENU}"),
    (11, f"\n{MENU} \x0b\nÄ{MENU}"), (12, f"Ä{MENU}\nä{MENU}"), (13, f"{MENU}!"), *[(i, sentence(i, i % 40)) for i in range(14, 60)],
]
SOURCES = [None, "web", "web", "Web", "é", "z", ""]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with the table ``documents``: 59 rows, 35 of them from one source."""
    folder = str(tmp_path_factory.mktemp("texts"))
    rows = [(i, t, None if i % 3 else "en", "web" if i > 25 else SOURCES[i % 7], None if i == 4 else len(t or "")) for i, t in TEXTS]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(5) \
        .write.parquet(f"{folder}/documents.parquet")
    return folder, rows


def rearranged(doc_id, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    h = [int(hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_documents_are_rearranged_and_restored(spark, tables):
    folder, rows = tables
    found = {tuple(r) for r in queries.rearranged_documents(spark, folder).collect()}
    expected = set()
    for doc_id, text, *_ in rows:
        *about, output = rearranged(doc_id, text)
        expected.add((doc_id, *about, sha(output), sha(text or "")))
    assert found == expected
    assert {r[2] for r in found} == {"plain", "psm", "spm"}


def test_rearranged_texts_of_odd_rows(spark):
    texts = [(70, "one two"), (70, "one two"), (70, "three"), (None, "four five six"), (71, "b" * 70000 + "-" * 20000)]
    found = fill_in_middle.whole_texts(fill_in_middle.arrange(documents(spark, texts))).collect()
    expected = [(i, *rearranged("null" if i is None else i, t)[1::3]) for i, t in texts]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    empty = fill_in_middle.arrange(documents(spark, texts).limit(0))
    assert fill_in_middle.verify(empty).collect() == []


def parents(nodes):
    """Runs of 16 (digest, leaves below), hashed; remembers each leaf's siblings as (before, after)."""
    out = []
    for i in range(0, len(nodes), 16):
        run = nodes[i:i + 16]
        for j, (_, below) in enumerate(run):
            for path in below:
                path.append(("".join(d for d, _ in run[:j]), "".join(d for d, _ in run[j + 1:])))
        out.append((sha("".join(d for d, _ in run)), [p for _, below in run for p in below]))
    return out


def test_manifest_proves_every_document(spark, tables):
    folder, rows = tables

    def leaf(doc_id, text, lang, source, n):
        values = [None if v is None else str(v) for v in (doc_id, source, lang, n, text)]
        return sha("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))

    by_source, paths, subroots = {}, {}, {}
    for row in sorted(rows, key=lambda r: r[0]):
        by_source.setdefault(row[3], []).append(row)
    tops = []
    for source in sorted(by_source, key=lambda s: (s is not None, (s or "").encode())):
        nodes = [(leaf(*r), [paths.setdefault(r[0], [])]) for r in by_source[source]]
        while len(nodes) > 1:
            nodes = parents(nodes)
        tops.append(nodes[0])
        subroots[source] = nodes[0][0]
    while len(tops) > 1:
        tops = parents(tops)
    root, expected = tops[0][0], set()
    for row in rows:
        tampered = zlib.crc32(str(row[0]).encode()) % 5 == 0 and row[1] is not None
        digest = leaf(row[0], lower(row[1]), *row[2:]) if tampered else leaf(*row)
        for before, after in paths[row[0]]:
            digest = sha(before + digest + after)
        proof = sha("".join(before + after for before, after in paths[row[0]]))
        expected.add((row[0], leaf(*row), subroots[row[3]], root, proof, digest, digest == root))
    found = {tuple(r) for r in queries.manifest_proofs(spark, folder).collect()}
    assert found == expected
    assert {r[-1] for r in found} == {True, False}


def test_manifest_of_odd_rows(spark):
    rows = [(None, "s", "a"), (1, "s", "b"), (1, "s", "b"), (2, None, "c")]
    table = spark.createDataFrame(rows, "id long, path string, digest string")
    found = merkle.prove(table, group="path", order="id", leaf="digest")
    proved = found.select("id", "digest", "root", merkle.fold(found.digest, found.path).alias("again")).collect()
    assert sorted((r.digest for r in proved)) == ["a", "b", "b", "c"]
    assert {r.again for r in proved} == {r.root for r in proved} == {sha("c" + sha("abb"))}
    assert merkle.prove(table.limit(0), group="path", order="id", leaf="digest").collect() == []


def without_repeated(rows, min_docs=5):
    """(id, lines, dropped lines, kept text) of each document, from all lines of all."""
    def key(line):
        return lower(line.strip(" \t\n\x0b\x0c\r"))
    holders = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders.setdefault(key(line), set()).add(doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), [])) < min_docs or max(holders[key(x)]) == doc_id]
        yield doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)


@pytest.mark.parametrize("most_common", [repeated_lines.MOST_COMMON, 1])  # looked up before the shuffle, or sorted
def test_repeated_lines_stay_in_one_document(spark, tables, monkeypatch, most_common):
    monkeypatch.setattr(repeated_lines, "MOST_COMMON", most_common)
    folder, rows = tables
    found = {tuple(r) for r in queries.documents_without_repeated_lines(spark, folder).collect()}
    expected = {(d, n, k, sha(text)) for d, n, k, text in without_repeated([r[:2] for r in rows])}
    assert found == expected
    assert sum(k > 0 for _, _, k, _ in found) == 4


def test_repeated_lines_of_odd_rows(spark):
    texts = [(None, f"{MENU}\nx"), (1, MENU), (1, MENU), (2, f"a\n{MENU}\nb"), (3, None)]
    docs = documents(spark, texts).withColumnsRenamed({"row": "keep", "id": "doc", "words": "n_dropped"})
    kept = repeated_lines.drop_repeated_lines(docs, min_docs=3)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id or 0), r.text) for r in kept.where("text IS NOT NULL").collect()) == [(0, "x"), (1, ""), (1, ""), (2, f"a\n{MENU}\nb")]
    assert kept.where("text IS NULL").count() == 1
    assert repeated_lines.drop_repeated_lines(docs.limit(0)).collect() == []
