"""Near-duplicates and repeated passages, against plain Python."""

from tests.llm.brute import documents, sentence
from tidemark.llm.near_dups import drop_near_duplicates, near_duplicates
from tidemark.llm.suffix_dedup import LENGTH, drop_repeated_passages, joined, remove_repeated_passages, sorted_passages


def changed(text, *places):
    out = text.split()
    for place in places:
        out[place] = "changed"
    return " ".join(out)


BASE = sentence(3, 200)
TEXTS = [(1, None), (2, ""), (3, " \n\t"), (4, "Two words"), (5, "two  WORDS"), (6, BASE), (7, BASE.upper()), (8, changed(BASE, 50)),
         (9, changed(BASE, 50, 120)), (10, changed(BASE, 50, 120, 170)), (11, changed(BASE, 10, 30, 50, 70, 120, 170)),
         (12, sentence(4, 200)), (13, "a b c"), (None, BASE), (12, sentence(4, 200)), (30, sentence(8, 20_000)),
         *[(100 + i, changed(BASE, i, (i * 37) % 200, (i * 53) % 200)) for i in range(40)]]


def test_components_of_near_duplicates(spark):
    sets = {}
    for doc, text in TEXTS:
        w = (text or "").lower().split()
        if doc is not None:
            sets[doc] = {tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set()
    group = {doc: doc for doc in sets}
    for _ in sets:  # the smallest id spreads along links
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    rows = near_duplicates(documents(spark, TEXTS), shingle_words=4).collect()
    assert len(rows) == len(TEXTS)
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in rows if r.doc_id is not None} == \
        {(doc, len(s), group[doc], group[doc] == doc) for doc, s in sets.items()}
    assert [(r.component_id, r.kept) for r in rows if r.doc_id is None] == [(None, None)]


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, TEXTS)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert {1, 2, 3, 4, 6, 12, 13, 30, None} <= set(ids) and not {5, 7, 8} & set(ids)


def test_passages_of_smaller_ids_are_cut_to_the_byte(spark):
    passage = "ü This passage stands in several documents, word for word, and more. "
    texts = [*TEXTS[:20], (40, "x" * 49), (41, "x" * 49), (42, "y" * 50), (43, "y" * 51), (44, "z" * 500), (45, "a" + "z" * 120 + "b"),
             (46, "start " + passage + "end"), (47, passage), (48, passage[3:60] + "?"), (49, "abc" + passage + sentence(60, 30) + passage)]
    first = {}
    for doc, text in texts:
        data, doc = (text or "").encode(), 10 ** 9 if doc is None else doc
        for i in range(len(data) - LENGTH + 1):
            first[data[i:i + LENGTH]] = min(doc, first.get(data[i:i + LENGTH], doc))
    expected = []
    for doc, text in texts:
        data = (text or "").encode()
        cut = bytearray(len(data))
        for i in range(len(data) - LENGTH + 1):
            if first[data[i:i + LENGTH]] < (10 ** 9 if doc is None else doc):
                cut[i:i + LENGTH] = b"\1" * LENGTH
        expected.append((doc or 0, bytes(b for b, c in zip(data, cut) if not c), sum(cut), sum(1 for r in bytes(cut).split(b"\0") if r)))
    docs = documents(spark, texts)
    assert sorted((r.doc_id or 0, bytes(r._kept), r._removed, r._spans) for r in remove_repeated_passages(docs).collect()) == sorted(expected)
    for most_strings in (0, 3):  # anchors with more strings are spread by their passages
        spread = remove_repeated_passages(docs, most_strings)
        assert sorted((r.doc_id or 0, bytes(r._kept), r._removed, r._spans) for r in spread.collect()) == sorted(expected)
    left = drop_repeated_passages(docs)
    assert left.columns == docs.columns and left.where("doc_id = 47").isEmpty()


def test_passages_are_sorted_to_their_length():
    strings = [b"z" * 130, b"", BASE.encode()[:300], b"\0" * 60, b"a" * 49, BASE.encode()[100:220], b"z" * 51, b"z" * 49 + b"y"]
    for length in (8, 21, LENGTH):
        ranks = {}
        for string, start, rank in zip(*(x.tolist() for x in sorted_passages(joined(strings), length))):
            ranks[string, start] = rank
        passages = {(i, at): s[at:at + length] for i, s in enumerate(strings) for at in range(len(s) - length + 1)}
        assert ranks.keys() == passages.keys()
        first = {passages[place]: rank for place, rank in ranks.items()}
        assert all(first[passages[place]] == rank for place, rank in ranks.items())
        assert sorted(first, key=first.get) == sorted(first) and len(set(first.values())) == len(first)


def test_columns_with_the_names_of_results_and_genuine_replacement_characters(spark):
    passage = "ü This passage stands in two documents, word for word, ü"
    texts = [(1, passage), (2, f"a\ufffdb{passage[1:-1]}ü\ufffd"), (3, "alone")]
    docs = documents(spark, texts).withColumnsRenamed({"row": "_block", "h": "_kept", "id": "_removed", "words": "copy"})
    cut, kept = drop_repeated_passages(docs), drop_near_duplicates(docs)
    assert cut.columns == kept.columns == docs.columns
    assert {(r.doc_id, r.text, r._kept) for r in cut.collect()} == {(1, passage, 2), (2, "a\ufffdb\ufffd", 2), (3, "alone", 2)}
    assert kept.count() == 3


def test_one_common_passage_in_all_documents(spark):
    """Short texts that consist mostly of one passage: links must be those of all pairs."""
    common = sentence(1, 36)
    texts = [(i, " ".join([sentence(500 + i // 3, i % 13), common, sentence(900 + i % 5, i % 11), f"own{i}" if i % 2 else ""])) for i in range(1, 150)]
    sets = {i: {tuple(t.split()[k:k + 4]) for k in range(len(t.split()) - 3)} for i, t in texts}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    found = {r.doc_id: r.component_id for r in near_duplicates(documents(spark, texts), shingle_words=4).collect()}
    assert found == group and len(set(group.values())) > 3


def test_empty_tables(spark):
    docs = documents(spark, [(1, "x")]).where("false")
    assert near_duplicates(docs).isEmpty() and remove_repeated_passages(docs).isEmpty()
