"""Every column that the older text jobs return for whole tables, against plain Python, and the corpus pipeline end to end."""

import base64
import hashlib
import math
import os
import random
import re
import zlib
from array import array

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.brute import sentence, words
from tidemark.llm import license_scan, queries

ITEM = "what is the tallest mountain of the northern range and who first climbed it alone"  # a made-up benchmark question
PASSAGE = sentence(777, 60)
ENGLISH, SPANISH = "the of and to in that was with from they house water", "el de la que los una por con para agua casa pueblo"


def prose(seed, vocabulary, n=120):
    rng = random.Random(seed)
    return " ".join(rng.choice(vocabulary.split()) + (str(seed) if rng.random() < 0.2 else "") for _ in range(n))


DOCUMENTS = [
    (1, None, None), (2, "", "en"), (3, "12 ½ !", None), (4, f"{ITEM.upper()}!", "en"), (5, f"{prose(5, ENGLISH)} {PASSAGE} end", "en"),
    (6, f"{prose(6, ENGLISH)} {PASSAGE} fin", "en"), (7, f"Under the MIT License; CC-BY-NC. {prose(7, ENGLISH)}", "en"),
    (8, f"{prose(8, SPANISH)} {PASSAGE}", "es"), (9, f"Apache License, Version 2.0. {ITEM}", None), (10, "two words", None),
    (11, "Two  words", None), *[(i, prose(i // 2 * 2, ENGLISH if i % 4 < 2 else SPANISH) + " more" * (i % 2), "en" if i % 4 < 2 else "es")
                                for i in range(12, 72)],
]
PAGES = [(1, "http://a.example/1", None), (2, "http://a.example/2", "<p>Café &amp; bar</p>"), (3, "http://b.example/", "<p>Café &amp; bar</p>"),
         (4, "http://b.example/4", ""), (5, "http://b.example/5", "<nav><a href='/'>Home</a></nav><article><p>One\n  line.</p><p>Two.</p></article>")]
BENCHMARK = [("q1", ITEM), ("q2", None), ("q3", "two words"), ("q4", "never seen anywhere"), ("q5", ITEM)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")

    write("documents", [(i, text, lang, "web", len(text or "")) for i, text, lang in DOCUMENTS],
          "doc_id long, text string, lang string, source string, n_chars long")
    write("pages", PAGES, "page_id long, url string, html string")
    write("benchmark", BENCHMARK, "item_id string, text string")
    rng = random.Random(3)
    write("embeddings", [(i, [rng.uniform(-1, 1) for _ in range(6)]) for i in range(120)] + [(150, None), (200, [math.nan] * 6)],
          "vec_id long, embedding array<float>")
    return folder


def rows_of(table, *columns):
    return sorted((tuple(r) for r in table.select(*columns).collect()), key=str)


def test_repeated_passages(spark, tables):
    seen, want = set(), []
    for i, text, _ in DOCUMENTS:
        data = (text or "").encode()
        strings = [data[at:at + 50] for at in range(len(data) - 49)]
        gone = [False] * len(data)
        for at, string in enumerate(strings):
            if string in seen:
                gone[at:at + 50] = [True] * 50
        seen.update(strings)
        runs = sum(now and not before for now, before in zip(gone, [False, *gone]))
        kept = bytes(b for b, cut in zip(data, gone) if not cut)
        want.append((i, len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    assert any(row[3] for row in want)
    assert rows_of(queries.repeated_passages(spark, tables), "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == sorted(want, key=str)


def test_archived_pages(spark, tables):
    first, want = {}, []
    for page, _, html in PAGES:
        data = (html or "").encode()
        response = first.setdefault(data, page)
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        want.append((page, len(data), digest, *(("response", None) if response == page else ("revisit", response))))
    found = queries.archived_pages(spark, tables)
    assert rows_of(found, "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to") == sorted(want, key=str)


def test_nearest_vectors(spark, tables):
    vectors = {r.vec_id: [math.floor(256 * x) for x in r.embedding] for r in spark.read.parquet(f"{tables}/embeddings.parquet").collect()
               if r.vec_id < 150}
    want = []
    for query in (0, 50, 100):
        scores = sorted((-sum(a * b for a, b in zip(vectors[query], v)), i) for i, v in vectors.items() if i != query)
        want += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)]
    assert rows_of(queries.nearest_vectors(spark, tables), "query_id", "rank", "vec_id", "score") == sorted(want, key=str)


def test_near_duplicate_groups(spark, tables):
    sets = {}
    for i, text, _ in DOCUMENTS:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(found[at:at + 4]) for at in range(max(len(found) - 3, 1))} if found else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    want = [(i, len(sets[i]), group[i], group[i] == i) for i in sets]
    assert len(set(group.values())) < len(sets) - 20
    assert rows_of(queries.near_duplicate_groups(spark, tables), "doc_id", "n_shingles", "component_id", "kept") == sorted(want, key=str)


def test_document_fluency_scores_every_document(spark, tables):
    found = {r.doc_id: r for r in queries.document_fluency(spark, tables).collect()}
    assert {i: r.n_words for i, r in found.items()} == {i: len(words(text)) for i, text, _ in DOCUMENTS}
    assert all((r.score is None) == (r.n_words == 0) for r in found.values())


def test_packed_pieces(spark, tables):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = {i: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1] for i, text, _ in DOCUMENTS}
    found = queries.packed_pieces(spark, tables).orderBy("doc_id", "start").collect()
    ends = dict.fromkeys(ids, 0)
    for r in found:
        piece = ids[r.doc_id][r.start:r.start + r.length]
        assert (r.start, r.length, r.doc_tokens, r.offset) == (ends[r.doc_id], len(piece), len(ids[r.doc_id]), 0)
        assert r.ids_crc32 == zlib.crc32(array("I", piece).tobytes()) and r.length.bit_count() == 1
        ends[r.doc_id] += r.length
    assert ends == {i: len(tokens) for i, tokens in ids.items()}
    assert len({r.sequence_id for r in found}) == len(found)


def test_predicted_languages(spark, tables):
    found = {r.doc_id: r for r in queries.predicted_languages(spark, tables).collect()}
    assert {i: r.held_out for i, r in found.items()} == {i: zlib.crc32(str(i).encode()) % 4 == 2 for i, *_ in DOCUMENTS}
    assert {i for i, r in found.items() if r.lang_pred == "und"} == {1, 2, 3}
    assert all(0 <= r.score <= 1 for r in found.values())
    held_out = [(found[i].lang_pred, lang) for i, _, lang in DOCUMENTS if i >= 12 and found[i].held_out]
    assert held_out and sum(a == b for a, b in held_out) >= 0.9 * len(held_out)


def test_page_texts(spark, tables):
    want = [(1, ""), (2, "Café & bar"), (3, "Café & bar"), (4, ""), (5, "One line. Two.")]
    urls = {page: url for page, url, _ in PAGES}
    assert rows_of(queries.page_texts(spark, tables), "page_id", "url", "text", "n_chars") == [(i, urls[i], t, len(t)) for i, t in want]


def test_license_labels(spark, tables):
    found = {r.doc_id: r for r in queries.license_labels(spark, tables).collect()}
    assert len(found) == len(DOCUMENTS)
    for i, text, _ in DOCUMENTS:
        has, r = words(text), found[i]
        places = [(at, label) for label, phrase in license_scan.PHRASES.items() for at in range(len(has))
                  if has[at:at + len(phrase.split())] == phrase.split()]
        starts, labels = [at for at, _ in places], {label for _, label in places}
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(has), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted(labels)) and labels <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert found[7].base_labels == "cc-by-nc,mit" and found[9].base_labels == "apache-2"


def test_benchmark_overlap(spark, tables):
    want = []
    for i, text, _ in DOCUMENTS:
        has, hit, items = words(text), set(), set()
        for item, question in BENCHMARK:
            asked = words(question)
            size = min(len(asked), 10)
            windows = {tuple(asked[at:at + size]) for at in range(len(asked) - size + 1)} if size else set()
            for at in range(len(has) - size + 1):
                if tuple(has[at:at + size]) in windows:
                    hit.update(range(at, at + size))
                    items.add(item)
        want.append((i, len(has), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit)))
    assert {row[0] for row in want if row[5]} == {4, 9, 10, 11}
    found = queries.benchmark_overlap(spark, tables)
    assert rows_of(found, "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == sorted(want, key=str)


def test_corpus_pipeline(spark, tables):
    """Letterless texts, second copies and benchmark documents go, repeated passages are cut, all else is packed whole."""
    found = corpus_pipeline.run(spark, tables).select("doc_id", "start", "length", "doc_tokens").orderBy("doc_id", "start").collect()
    kept = {r.doc_id: r.doc_tokens for r in found}
    pairs = {i for i, *_ in DOCUMENTS if i >= 12}
    assert len(kept.keys() & pairs) == len(pairs) // 2 == len({i // 2 for i in kept.keys() & pairs})
    assert not kept.keys() & {1, 2, 3, 4, 9, 10, 11} and {5, 6, 7, 8} <= kept.keys()
    assert kept[6] < kept[5] - 60  # the passage of 60 words stays in the first document only
    for i, tokens in kept.items():
        assert sum(r.length for r in found if r.doc_id == i) == tokens
