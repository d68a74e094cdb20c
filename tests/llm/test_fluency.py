"""Language-model scores against counts in plain Python."""

import math
import random
from collections import Counter

import pytest

from tests.llm.brute import documents, sentence, words
from tidemark.llm.fluency import BACKOFF, hashed_words, score_documents


def brute_scores(texts):
    padded = [["", ""] + words(text) for text in texts]
    grams = {n: Counter(tuple(t[i - n + 1:i + 1]) for t in padded for i in range(2, len(t))) for n in (1, 2, 3)}
    before = {n: Counter(tuple(t[i - n:i]) for t in padded for i in range(2, len(t))) for n in (1, 2)}
    total = sum(grams[1].values())

    def chance(t, i):
        for n in (3, 2):
            gram = tuple(t[i - n + 1:i + 1])
            if grams[n][gram] > 1:
                return BACKOFF ** (3 - n) * (grams[n][gram] - 1) / (before[n - 1][gram[:-1]] - 1)
        return BACKOFF ** 2 * max(grams[1][(t[i],)] - 1, 0.5) / total

    return [sum(math.log(chance(t, i)) for i in range(2, len(t))) / (len(t) - 2) if len(t) > 2 else None for t in padded]


@pytest.mark.parametrize("block_bytes", [4000, 1 << 20])
def test_scores_equal_plain_counts(spark, block_bytes):
    texts = [sentence(1, 60), sentence(1, 60), sentence(2, 40) + " " + sentence(1, 20), "One", "one", "only here", None, "", " ?! ",
             "a a a a a", "the cat sat on the mat", "The cat, the cat sat!", "w1 " * 5000]
    rows = [(i, text) for i, text in enumerate(texts)]
    got = {r.doc_id: r for r in score_documents(documents(spark, rows), block_bytes).collect()}
    assert [got[i].n_words for i in range(len(texts))] == [len(words(t)) for t in texts]
    for i, want in enumerate(brute_scores(texts)):
        assert got[i].score == (want if want is None else pytest.approx(want)), texts[i]


def test_repeated_rows_and_empty_tables(spark):
    rows = [(1, "to be or not to be"), (1, "to be or not to be"), (None, "to be")]
    got = score_documents(documents(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.n_words) for r in got) == [(0, 2), (1, 6), (1, 6)]
    assert score_documents(documents(spark, rows).limit(0)).count() == 0


def test_hashed_words_are_the_words_of_a_text():
    texts = ["One", "one", None, "", " ?! ", "The cat, the CAT sat!", "abcdefgh abcdefghi", f"{'x' * 32} {'x' * 33} {'X' * 33}", "\u00c9t\u00e9 [a]Z_z \u65e5\u672c\u8a9e" * 9]
    hashes, sizes = hashed_words([text if text is None else text.encode() for text in texts])
    want = [word for text in texts for word in words(text)]
    assert sizes.tolist() == [len(words(text)) for text in texts]
    assert len(set(zip(want, hashes.tolist()))) == len(set(want)) == len(set(hashes.tolist()))


def files_on_disk(spark):
    """The sizes of the files that the session keeps between the stages of its jobs."""
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().iterator()
    sizes = {}
    while files.hasNext():
        file = files.next()
        sizes[file.getPath()] = file.length()
    return sizes


def test_phrases_of_one_block_alone_take_little_disk(spark):
    draw = random.Random(5)
    texts = [" ".join(f"w{int(draw.paretovariate(0.6)) % 50_000}" for _ in range(500)) for _ in range(1000)]
    docs = documents(spark, list(enumerate(texts)))
    before = files_on_disk(spark)
    scored = score_documents(docs, 1 << 18)
    assert len(scored.collect()) == len(texts)
    written = sum(size for path, size in files_on_disk(spark).items() if path not in before)
    assert 0 < written < 3 * sum(map(len, texts))
