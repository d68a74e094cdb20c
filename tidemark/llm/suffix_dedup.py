"""Remove passages that an earlier document already has, exactly to the byte.

A passage is any string of ``LENGTH`` bytes.  Its *anchor*, the least hashed run of
``ANCHOR`` bytes within it, depends on its text alone, so equal passages have equal
anchors.  Neighbouring passages that share their anchor form one string of text.

1. Blocks of documents report their anchors; those found in one document only drop out.
2. Each block sends its remaining strings to ranges of anchors.
3. Each range builds a suffix array of its different strings, sorted to a depth of
   ``LENGTH`` by doubling: the ranks at one depth, taken in pairs, give those at twice the
   depth.  Suffixes that share a rank in the end share a repeated passage.  The smallest
   document id of each goes back to the blocks.
4. The blocks cut what these ids say from their documents.

Copies collapse within a block: a string that very many documents share reaches a range
at most once from each block.  A string that is the only one with its anchor everywhere
has nothing to be compared with, so only its hash goes there, not its text.  An anchor with
very many strings, as the edges of a common line have, would burden one range: its passages
are spread over all ranges by hashes of their own bytes, so equal ones still meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LENGTH, ANCHOR = 50, 16
#: Text in a block of documents; there are as many ranges of anchors as blocks.
BLOCK_BYTES = 4 << 20
#: Most strings of one anchor that are sorted together: about a block of text.
MOST_STRINGS = BLOCK_BYTES // (2 * LENGTH)
#: Text whose anchors are looked for at once: small enough for a processor's cache.
_STEP = 1 << 18
_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))
_BYTES = np.random.default_rng(50).integers(0, 2 ** 64, 256, dtype=np.uint64)
_LAST, _ALL = np.iinfo(np.int64).max, 2 ** 40


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as one number."""
    return np.lib.stride_tricks.as_strided(data[:8].view(np.uint64), (len(data) - 7,), (1,))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _B
    return x ^ (x >> np.uint64(29))


def anchored_strings(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Strings of passages with a common anchor, in texts that lie one after the other and end at ``ends``.

    Returns, per string, the anchor's hash, the first passage's start, the number of
    passages and a hash of the whole string.
    """
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none.astype(np.uint64), none, none, none.astype(np.uint64)
    words = _words(data)
    runs = _mixed(words[:-8] * _A + words[8:] * _C)
    span, n = LENGTH - ANCHOR + 1, len(data) - LENGTH + 1
    places = np.arange(len(runs), dtype=np.uint64)
    least = (runs & ~np.uint64(2 ** 32 - 1)) | places
    width = 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:n], least[span - width:span - width + n])
    anchor = (least & np.uint64(2 ** 32 - 1)).astype(np.int64)
    within = np.ones(n, bool)
    for end in ends:  # passages never reach into the next text
        within[max(0, end - LENGTH + 1):end] = False
    new = within.copy()
    new[1:] &= (anchor[1:] != anchor[:-1]) | ~within[:-1]
    starts = np.flatnonzero(new)
    stops = np.flatnonzero(within & np.append(new[1:] | ~within[1:], True)) + 1
    powers = np.full(len(data), _A, np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * powers, dtype=np.uint64)])
    inverse = np.full(len(data), pow(int(_A), -1, 2 ** 64), np.uint64)
    inverse[0] = 1
    inverse = np.multiply.accumulate(inverse)
    whole = _mixed((sums[stops + LENGTH - 1] - sums[starts]) * inverse[starts] + (stops - starts).astype(np.uint64) * _C)
    return runs[anchor[starts]], starts, stops - starts, whole


class Block:
    """The strings of a block of documents: per string its document's row, place, passages and hashes."""

    def __init__(self, table: pa.Table):
        self.texts = [(t or "").encode("utf-8", "replace") for t in table["text"].to_pylist()]
        self.ids = table["doc_id"].fill_null(_LAST).to_numpy()
        parts, row = [], 0
        while row < len(self.texts):
            stop, size = row, 0
            while stop < len(self.texts) and (stop == row or size + len(self.texts[stop]) <= _STEP):
                size += len(self.texts[stop])
                stop += 1
            ends = np.cumsum([len(t) for t in self.texts[row:stop]])
            anchors, starts, passages, whole = anchored_strings(np.frombuffer(b"".join(self.texts[row:stop]), np.uint8), ends)
            rows = np.searchsorted(ends, starts, "right")
            parts.append((anchors, row + rows, starts - np.concatenate([[0], ends])[rows], passages, whole))
            row = stop
        self.anchors, self.rows, self.starts, self.passages, self.whole = map(np.concatenate, zip(*parts))
        self.keys, self.heavy = self.anchors, np.zeros(len(self.anchors), bool)

    def split(self, anchors: np.ndarray) -> None:
        """Make every passage with one of these anchors a string of its own, whose key is the hash of its bytes."""
        heavy = np.isin(self.anchors, anchors)
        if not heavy.any():
            return
        times = np.where(heavy, self.passages, 1)
        string = np.repeat(np.arange(len(times)), times)
        self.heavy, self.anchors, self.rows, self.whole = heavy[string], self.anchors[string], self.rows[string], self.whole[string]
        self.starts = self.starts[string] + np.arange(len(string)) - np.repeat(np.cumsum(times) - times, times)
        self.passages = np.where(self.heavy, 1, self.passages[string])
        data, firsts = np.frombuffer(b"".join(self.texts), np.uint8), np.cumsum([0, *map(len, self.texts)])
        at = firsts[self.rows[self.heavy]] + self.starts[self.heavy]
        powers = np.full(LENGTH, _A, np.uint64)
        powers[0] = 1
        total = np.full(len(at), _C, np.uint64)
        for i, power in enumerate(np.multiply.accumulate(powers)):
            total += _BYTES[data[at + i]] * power
        self.whole[self.heavy] = _mixed(total)
        self.keys = np.where(self.heavy, self.whole, self.anchors)


def joined(strings: list[bytes]) -> np.ndarray:
    """Strings one after the other, each closed by an end mark (0)."""
    data = np.frombuffer(b"\0".join([*strings, b""]), np.uint8) + np.uint8(1)  # no byte of UTF-8 text is 255
    data[np.cumsum([len(s) + 1 for s in strings]) - 1] = 0
    return data


def sorted_passages(data: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort the suffixes of joined strings by their first ``length`` bytes, at least 8, and name their passages.

    Returns, for each passage of ``length`` bytes, the number of its string, its start in the
    string and its rank, which only equal passages share.
    """
    ends = np.flatnonzero(data == 0)
    sizes = np.diff(ends, prepend=-1)
    left = np.repeat(ends.astype(np.int32), sizes) - np.arange(len(data), dtype=np.int32)  # bytes before the end mark
    rank = np.zeros(len(data), np.int64)
    at = np.flatnonzero(left >= 8)
    key, group, depth = _words(np.append(data, np.zeros(8, np.uint8)))[at].byteswap(), np.zeros(len(at), np.int64), 8
    while len(at):
        order = np.argsort(key)
        key, at, group = key[order], at[order], group[order]
        places, new = np.arange(len(at)), np.diff(key, prepend=~key[:1]) != 0
        # A group keeps the ranks from its own on, so that those of other groups stay as they are.
        before = np.maximum.accumulate(np.where(np.diff(group, prepend=-1) != 0, places, 0))
        group = group + np.maximum.accumulate(np.where(new, places, 0)) - before
        rank[at] = group
        if depth == length:
            break
        # A suffix that is like no other at this depth needs no further sorting.
        more = min(depth, length - depth)
        depth += more
        further = np.flatnonzero(~(new & np.append(new[1:], True)) & (left[at] >= depth))
        at, group = at[further], group[further]
        key = group << 32 | rank[at + more]
    passages = np.flatnonzero(left >= length)
    string = np.repeat(np.arange(len(ends)), sizes)[passages]
    return string, passages - (ends - sizes + 1)[string], rank[passages]


def _blobs(**columns) -> pa.Table:
    return pa.table({name: pa.array([x.tobytes() if isinstance(x, np.ndarray) else x for x in values],
                                    pa.binary() if name[0] == "_" else pa.int64()) for name, values in columns.items()})


def _split(keys: np.ndarray, ranges: int) -> Iterator[tuple[int, np.ndarray]]:
    """The places of the keys of each range."""
    of = (keys % np.uint64(ranges)).astype(np.int64)
    order = np.argsort(of, kind="stable")
    cuts = np.flatnonzero(np.diff(of[order], prepend=-1, append=-1))
    return ((int(of[order[a]]), order[a:b]) for a, b in zip(cuts[:-1], cuts[1:])) if len(order) else iter(())


def _report_anchors(ranges: int):
    def work(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        block = Block(table)
        order = np.lexsort((block.ids[block.rows], block.anchors))
        anchors, ids, whole = block.anchors[order], block.ids[block.rows][order], block.whole[order]
        first = np.flatnonzero(np.diff(anchors, prepend=~anchors[:1]) != 0)
        last = np.append(first[1:], len(anchors)) - 1
        several, anchors, strings = ids[first] != ids[last], anchors[first], (last - first + 1).astype(np.int32)
        whole = _only(whole, first)
        parts = list(_split(anchors, ranges))
        return _blobs(range=[r for r, _ in parts], block=[key[0].as_py()] * len(parts), _anchors=[anchors[at] for _, at in parts],
                      _several=[several[at] for _, at in parts], _whole=[whole[at] for _, at in parts],
                      _strings=[strings[at] for _, at in parts])
    return work


def _only(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The value that each group has throughout, or 0; groups begin at ``first``."""
    if not len(first):
        return values[:0]
    low = np.minimum.reduceat(values, first)
    return np.where(low == np.maximum.reduceat(values, first), low, np.uint64(0))


def _repeated_anchors(most_strings: int):
    def work(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x, np.uint64) for x in table["_anchors"].to_pylist()]
        several = np.frombuffer(b"".join(table["_several"].to_pylist()), bool)
        anchors, whole = np.concatenate(parts), np.frombuffer(b"".join(table["_whole"].to_pylist()), np.uint64)
        strings = np.frombuffer(b"".join(table["_strings"].to_pylist()), np.int32)
        order = np.argsort(anchors, kind="stable")
        first = np.flatnonzero(np.diff(anchors[order], prepend=~anchors[order[:1]]) != 0)
        size = np.diff(np.append(first, len(anchors)))
        good, alone, heavy = (np.empty(len(anchors), bool) for _ in range(3))
        good[order] = np.repeat((size > 1) | several[order[first]], size)
        only = _only(whole[order], first) != 0
        alone[order] = np.repeat(only, size)
        heavy[order] = np.repeat(~only & (np.add.reduceat(strings[order], first, dtype=np.int64) > most_strings), size)
        cuts = np.cumsum([len(p) for p in parts])[:-1]
        goods = np.split(good, cuts)
        chosen = lambda flags: [p[g] for p, g in zip(np.split(flags, cuts), goods)]
        return _blobs(block=table["block"].to_pylist(), _anchors=[p[g] for p, g in zip(parts, goods)],
                      _alone=chosen(alone), _heavy=chosen(heavy))
    return work


def _collect_strings(ranges: int):
    def work(key: tuple[pa.Scalar, ...], table: pa.Table, repeated: pa.Table) -> pa.Table:
        out = {name: [] for name in ("range", "block", "_text", "_whole", "_first", "_several", "_alone", "_heavy")}
        if table.num_rows and repeated.num_rows:
            block = Block(table)
            known = np.frombuffer(b"".join(repeated["_anchors"].to_pylist()), np.uint64)
            order = np.argsort(known)
            block.split(known[np.frombuffer(b"".join(repeated["_heavy"].to_pylist()), bool)])
            known, alone = known[order], np.frombuffer(b"".join(repeated["_alone"].to_pylist()), bool)[order]
            place = np.minimum(np.searchsorted(known, block.anchors), max(len(known) - 1, 0))
            at = np.flatnonzero(known[place] == block.anchors) if len(known) else np.zeros(0, np.int64)
            alone = alone[place] | block.heavy if len(known) else block.heavy
            at = at[np.lexsort((block.ids[block.rows[at]], block.whole[at]))]
            new = np.flatnonzero(np.diff(block.whole[at], prepend=~block.whole[at[:1]]) != 0)
            first, last = at[new], at[np.append(new[1:], len(at))[:len(new)] - 1]
            for r, own in _split(block.keys[first], ranges):
                own = own[np.argsort(alone[first[own]], kind="stable")]  # those to be sorted come first
                chosen = first[own]
                lone = alone[chosen]
                strings = [block.texts[row][start:start + n + LENGTH - 1] for row, start, n in zip(
                    block.rows[chosen[~lone]], block.starts[chosen[~lone]], block.passages[chosen[~lone]])]
                ids = block.ids[block.rows[chosen]]
                for name, value in zip(out, (r, key[0].as_py(), joined(strings) if strings else b"", block.whole[chosen], ids,
                                             ids != block.ids[block.rows[last[own]]], lone,
                                             np.where(block.heavy[chosen], block.anchors[chosen], np.uint64(0)))):
                    out[name].append(value)
        return _blobs(**out)
    return work


def _compare_strings(table: pa.Table) -> pa.Table:
    """For each block, the runs of passages in its strings that some document of the block must lose."""
    column = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind)
    whole, ids, several, alone, heavy = (column(name, kind) for name, kind in (
        ("_whole", np.uint64), ("_first", np.int64), ("_several", bool), ("_alone", bool), ("_heavy", np.uint64)))
    # Blocks often send the same strings: each is sorted once.
    _, one, which = np.unique(whole, return_index=True, return_inverse=True)
    least = np.full(len(one), _LAST)
    np.minimum.at(least, which, ids)
    chosen = np.zeros(len(whole), bool)
    chosen[one] = True
    data = column("_text", np.uint8)
    data = data[np.repeat(chosen[~alone], np.diff(np.flatnonzero(data == 0), prepend=-1))]
    string, start, name = sorted_passages(data)
    string = which[np.flatnonzero(chosen & ~alone)][string]
    first = np.full(len(data), _LAST)
    np.minimum.at(first, name, least[string])
    first = first[name]
    new = np.flatnonzero((np.diff(string, prepend=-1) != 0) | (np.diff(first, prepend=-1) != 0))
    count = np.diff(np.append(new, len(string)))
    lone = which[np.flatnonzero(chosen & alone)]  # one run stands for all passages of such a string
    string, start, count, first = (np.append(x, y) for x, y in (
        (string[new], lone), (start[new], np.zeros(len(lone), np.int64)), (count, np.full(len(lone), _ALL)), (first[new], least[lone])))
    order = np.argsort(string, kind="stable")
    low, high = (np.searchsorted(string[order], which, side) for side in ("left", "right"))
    sent = np.repeat(np.arange(len(which)), high - low)
    run = order[np.arange(len(sent)) - np.repeat(np.cumsum(high - low) - high, high - low)]
    lost = (first[run] < ids[sent]) | several[sent]
    sent, run = sent[lost], run[lost]
    sizes = np.cumsum([len(x) // 8 for x in table["_whole"].to_pylist()])
    cuts = np.searchsorted(sent, sizes)[:-1]
    parts = [np.split(x, cuts) for x in (whole[sent], start[run], count[run], first[run], heavy[sent])]
    return _blobs(block=table["block"].to_pylist(), _whole=parts[0], _start=parts[1], _count=parts[2], _first=parts[3],
                  _heavy=[np.unique(x[x != 0]) for x in parts[4]])


def _cut_documents(table: pa.Table, repeated: pa.Table) -> pa.Table:
    kept, removed, spans = [], [], []
    if table.num_rows:
        block = Block(table)
        column = lambda name, kind: np.frombuffer(b"".join(repeated[name].to_pylist()), kind)
        block.split(np.unique(column("_heavy", np.uint64)))
        whole = column("_whole", np.uint64)
        order = np.argsort(whole, kind="stable")
        start, count, first = (column(name, np.int64)[order] for name in ("_start", "_count", "_first"))
        low, high = (np.searchsorted(whole[order], block.whole, side) for side in ("left", "right"))
        string = np.repeat(np.arange(len(low)), high - low)
        entry = np.arange(len(string)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[string]
        rows = block.rows[string]
        good = first[entry] < block.ids[rows]
        string, entry, rows = string[good], entry[good], rows[good]
        begin = block.starts[string] + start[entry]
        order = np.argsort(rows, kind="stable")
        cuts = np.searchsorted(rows[order], np.arange(len(block.texts) + 1))
        begin, end = begin[order], (begin + np.minimum(count[entry], block.passages[string]) + LENGTH - 1)[order]
        for row, text in enumerate(block.texts):
            own = slice(cuts[row], cuts[row + 1])
            change = np.zeros(len(text) + 1, np.int64)
            np.add.at(change, begin[own], 1)
            np.add.at(change, end[own], -1)
            keep = np.cumsum(change)[:-1] == 0
            kept.append(np.frombuffer(text, np.uint8)[keep].tobytes())
            removed.append(len(text) - len(kept[-1]))
            spans.append(int(np.count_nonzero(np.diff(keep.astype(np.int8), prepend=1) == -1)))
    return table.drop_columns(["_block"]).append_column("_kept", pa.array(kept, pa.binary())) \
        .append_column("_removed", pa.array(removed, pa.int64())).append_column("_spans", pa.array(spans, pa.int64()))


def remove_repeated_passages(docs: DataFrame, most_strings: int = MOST_STRINGS) -> DataFrame:
    """``docs`` (``doc_id``, a long, ``text`` and any others) without passages that smaller ids have.

    Removes every byte that lies in a string of ``LENGTH`` bytes which also starts in a
    document with a smaller id, judged on the texts as they came.  Returns all columns and
    ``_kept`` (the remaining bytes; a cut may fall within a character), ``_removed`` (how many
    bytes went) and ``_spans`` (in how many runs).  A null text is empty.  Rows that repeat an
    id don't take from each other; a null id counts as the greatest.  The results take the place of given columns of their names.
    """
    docs = docs.drop("_block", "_kept", "_removed", "_spans")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    rows = docs.withColumn("_block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks))).repartition(blocks, "_block")
    anchors = rows.groupBy("_block").applyInArrow(_report_anchors(blocks), "range long, block long, _anchors binary, _several binary, _whole binary, _strings binary")
    repeated = anchors.groupBy("range").applyInArrow(
        _repeated_anchors(most_strings), "block long, _anchors binary, _alone binary, _heavy binary")
    parts = rows.groupBy("_block").cogroup(repeated.groupBy("block")).applyInArrow(
        _collect_strings(blocks), "range long, block long, _text binary, _whole binary, _first binary, _several binary, _alone binary, _heavy binary")
    passages = parts.groupBy("range").applyInArrow(_compare_strings, "block long, _whole binary, _start binary, _count binary, _first binary, _heavy binary")
    schema = T.StructType([*docs.schema.fields, T.StructField("_kept", T.BinaryType()), T.StructField("_removed", T.LongType()),
                           T.StructField("_spans", T.LongType())])
    return rows.groupBy("_block").cogroup(passages.groupBy("block")).applyInArrow(_cut_documents, schema)


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns, each text without the passages that smaller ids have.

    Characters that a cut split go too, and so do documents of which nothing is left.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    found = remove_repeated_passages(docs.select("doc_id", "text", *[F.col(c).alias(f"column{i}") for i, c in enumerate(others)]))
    kept, split, own, standing_in = F.col("_kept").cast("string"), F.lit("\ufffd"), F.lit("\ufffd"), F.lit("\ufdd0")
    # a split character reads as U+FFFD; those that the text had itself are set aside meanwhile
    mended = F.replace(F.replace(F.make_valid_utf8(F.replace(kept, own, standing_in)), split, F.lit("")), standing_in, own)
    left = F.when(F.is_valid_utf8(kept), kept).otherwise(mended)
    return found.withColumn("text", F.when(F.col("_removed") == 0, F.col("text")).otherwise(left)) \
        .where("_removed = 0 or text != ''") \
        .select(*[F.col(f"column{others.index(c)}").alias(c) if c in others else c for c in docs.columns])
