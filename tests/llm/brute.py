"""Small documents for the text jobs, with odd rows among them, and plain Python helpers."""

import re

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, row long, h long, id long, words string"  # extra columns with clashing names


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def sentence(seed, n):
    return " ".join(f"w{(seed * 7919 + i * i * 31 + i) % 997}" for i in range(n))


def documents(spark, texts):
    """One row per (id, text)."""
    return spark.createDataFrame([(i, t, None, 1, 2, 3, "x") for i, t in texts], SCHEMA).repartition(3)
