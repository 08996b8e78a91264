"""Remove long strings that an earlier document already has, byte for byte.

The corpus is indexed by its suffixes. Only suffixes that start a *run* are kept:
neighbouring strings of ``LENGTH`` bytes that share the same smallest inner
fingerprint. Equal strings have equal smallest fingerprints, so sampling loses no
match, and the index has one entry per 18 bytes of text or so.

Documents are held in blocks, and the index in tables by fingerprint. A block sends
each table its entries, packed and without places, and gets one mark per entry back
in the same order. A run that an earlier document has whole is covered at once. Where
documents only share its fingerprint, as at the ends of a copied passage, the block
sends the text of the run, and the table sorts all strings in it. The texts are
shuffled once, because all three steps of a block start from the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortclimate.llm.keys import KEY, document_key

LENGTH, INNER = 50, 16
BLOCK_BYTES = 1 << 22
_WINDOW = LENGTH - INNER + 1
_CHUNK = 1 << 20  # strings that are fingerprinted at once, whatever the length of a text
_BASE = 0x9E3779B97F4A7C15
_WHOLE = 6  # bytes kept of the fingerprint of a whole run; those of its inner string come on top
_COVERED, _OPEN = 1, 2
_ENTRIES = "block long, part long, ids binary, counts binary, inner binary, whole binary"
_TEXTS = "block long, part long, ids binary, counts binary, lengths binary, text binary"
_MARKS = "block long, part long, step int, marks binary"
_CUT = f"{KEY[0]} long, {KEY[1]} long, n_bytes long, n_removed long, n_spans long, kept binary"


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   batches: int | None = None) -> DataFrame:
    """One row per input row: document key, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``.

    A byte goes if it lies in a string of ``LENGTH`` bytes that also starts in a
    document with a smaller id, judged on the texts as they came in. ``kept``
    holds the other bytes, ``n_spans`` counts the runs of removed ones. Ids are
    integers. Documents with the same id are not earlier than each other, and
    one without an id is neither earlier nor later than any. Null counts as empty.
    ``batches`` is the number of blocks, by default one per ``BLOCK_BYTES`` of text.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = batches or size // BLOCK_BYTES + 1
    # Tables keep pace with the text, but a small corpus has enough of them for every core.
    parts = max(size >> 26, min(size >> 23, 64)) + 1
    texts = docs.select(*document_key(doc_id, text), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("bytes"))
    texts = texts.withColumn("block", F.pmod(F.xxhash64(*KEY), F.lit(blocks))).groupBy("block")

    entries = texts.applyInArrow(lambda rows: _Block(rows, parts).entries(), _ENTRIES)
    runs = entries.groupBy("part").applyInArrow(_judged_runs, _MARKS)
    open_runs = texts.cogroup(runs.groupBy("block")).applyInArrow(
        lambda rows, marks: _Block(rows, parts).open_texts(marks), _TEXTS)
    strings = open_runs.groupBy("part").applyInArrow(_judged_strings, _MARKS)
    return texts.cogroup(runs.unionByName(strings).groupBy("block")).applyInArrow(
        lambda rows, marks: _Block(rows, parts).cut(marks), _CUT)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


class _Fingerprints:
    """Fingerprints of any string of a piece of text, from sums over its bytes."""

    powers = np.cumprod(np.full(_CHUNK + LENGTH, _BASE, dtype=np.uint64))
    inverses = np.cumprod(np.full(_CHUNK + LENGTH, pow(_BASE, -1, 1 << 64), dtype=np.uint64))

    def __init__(self, piece: np.ndarray):
        terms = (piece.astype(np.uint64) + np.uint64(1)) * self.powers[:len(piece)]
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)))

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return _mixed((self.sums[ends] - self.sums[starts]) * self.inverses[starts])


def _pieces(text: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Overlapping pieces that together hold every string once."""
    for at in range(0, len(text) - LENGTH + 1, _CHUNK):
        yield at, text[at:at + _CHUNK + LENGTH - 1]


def _each(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts`` consecutive places from each start on."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


class _Block:
    """The documents of a block, one after the other, and their runs in order of table and place."""

    def __init__(self, rows: pa.Table, parts: int):
        self.rows = rows.sort_by([(key, "ascending") for key in KEY])
        texts = self.rows["bytes"].to_pylist()
        self.block = self.rows["block"][0].as_py() if len(texts) else 0
        self.ends = np.cumsum([len(text) for text in texts], dtype=np.int64)
        self.text = np.frombuffer(b"".join(texts), dtype=np.uint8)
        found = [self._runs(at, piece) for at, piece in _pieces(self.text)]
        starts, counts, inner, whole = (np.concatenate(column) for column in zip(*found)) if found else (
            np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64))
        document = np.searchsorted(self.ends, starts, side="right")
        known = self.rows[KEY[0]].is_valid().to_numpy()[document]
        ids = self.rows[KEY[0]].fill_null(0).to_numpy()[document]
        part = (inner % np.uint64(parts)).astype(np.int64)
        order = np.flatnonzero(known)
        order = order[np.argsort(part[order], kind="stable")]
        self.starts, self.counts, self.inner, self.whole, self.ids, self.part = (
            column[order] for column in (starts, counts, inner, whole, ids, part))

    def _runs(self, at: int, piece: np.ndarray) -> tuple[np.ndarray, ...]:
        """Start, number of strings and fingerprints of the runs that start in a piece."""
        prints, n = _Fingerprints(piece), len(piece)
        least, width = prints.of(slice(0, n - INNER + 1), slice(INNER, n + 1)), 1
        while 2 * width <= _WINDOW:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        rest = _WINDOW - width
        least = np.minimum(least[:len(least) - rest], least[rest:])
        # No string reaches into the next document.
        inside = np.ones(len(least) + 1, dtype=bool)
        near = self.ends[np.searchsorted(self.ends, at):np.searchsorted(self.ends, at + n, side="right")] - at
        for back in range(1, LENGTH):
            last = near - back
            inside[last[(last >= 0) & (last < len(least))]] = False
        inside = inside[:-1]
        starts = np.flatnonzero(np.concatenate(
            ([True], (least[1:] != least[:-1]) | (inside[1:] != inside[:-1]))))
        ends = np.append(starts[1:], len(least))
        starts, ends = starts[inside[starts]], ends[inside[starts]]
        # Smallest values are small, so they are mixed again to spread over the tables.
        return starts + at, ends - starts, _mixed(least[starts]), prints.of(starts, ends + LENGTH - 1)

    def _packed(self, chosen: np.ndarray, columns: Callable[[np.ndarray], dict]) -> list[dict]:
        """One row per table with the chosen runs: their documents' ids, how many each has, and more columns."""
        part = self.part[chosen]
        edges = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1], [True]))) if len(part) else [0]
        rows = []
        for low, high in zip(edges[:-1], edges[1:]):
            runs = chosen[low:high]
            ids = self.ids[runs]
            first = np.flatnonzero(np.concatenate(([True], ids[1:] != ids[:-1])))
            rows.append({"block": self.block, "part": int(part[low]), "ids": ids[first].tobytes(),
                         "counts": np.diff(first, append=len(ids)).astype(np.uint32).tobytes(), **columns(runs)})
        return rows

    def entries(self) -> pa.Table:
        rows = self._packed(np.arange(len(self.starts)), lambda runs: {
            "inner": (self.inner[runs] >> np.uint64(32)).astype(np.uint32).tobytes(),
            "whole": self.whole[runs].view(np.uint8).reshape(-1, 8)[:, :_WHOLE].tobytes()})
        return _table(rows, ("ids", "counts", "inner", "whole"))

    def open_texts(self, marks: pa.Table) -> pa.Table:
        """The texts of the runs whose strings must be compared one by one."""
        rows = self._packed(np.flatnonzero(_joined(marks, 1) == _OPEN), lambda runs: {
            "lengths": (self.counts[runs] + LENGTH - 1).astype(np.uint32).tobytes(),
            "text": self.text[_each(self.starts[runs], self.counts[runs] + LENGTH - 1)].tobytes()})
        return _table(rows, ("ids", "counts", "lengths", "text"))

    def cut(self, marks: pa.Table) -> pa.Table:
        """The documents without the strings that are marked."""
        run_marks = _joined(marks, 1)
        covered, opened = run_marks == _COVERED, run_marks == _OPEN
        single = _each(self.starts[opened], self.counts[opened])[_joined(marks, 2) == _COVERED]
        change = np.zeros(len(self.text) + 1, dtype=np.int32)
        for starts, lengths in ((self.starts[covered], self.counts[covered] + LENGTH - 1), (single, LENGTH)):
            np.add.at(change, starts, 1)
            np.add.at(change, starts + lengths, -1)
        gone = np.cumsum(change[:-1]) > 0
        removed, spans, kept = [], [], []
        for low, high in zip(np.concatenate(([0], self.ends[:-1])), self.ends):
            own = gone[low:high]
            removed.append(int(np.count_nonzero(own)))
            spans.append(int(np.count_nonzero(own[1:] & ~own[:-1])) + int(own[:1].sum()))
            kept.append(self.text[low:high][~own].tobytes())
        sizes = np.diff(self.ends, prepend=0)
        return pa.table({**{key: self.rows[key] for key in KEY}, "n_bytes": sizes,
                         "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64()),
                         "kept": pa.array(kept, pa.binary())})


def _table(rows: list[dict], packed: tuple[str, ...]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema(
        [("block", pa.int64()), ("part", pa.int64()), *((name, pa.binary()) for name in packed)]))


def _joined(marks: pa.Table, step: int) -> np.ndarray:
    """The marks of a step for all runs or strings of a block, in the order in which it sent them."""
    rows = sorted((row["part"], row["marks"]) for row in marks.to_pylist() if row["step"] == step)
    return np.frombuffer(b"".join(row[1] for row in rows), dtype=np.uint8)


def _column(rows: pa.Table, name: str, dtype) -> np.ndarray:
    return np.frombuffer(b"".join(rows[name].to_pylist()), dtype=dtype)


def _sent_back(rows: pa.Table, marks: np.ndarray, sizes: np.ndarray, step: int) -> pa.Table:
    ends = np.cumsum(sizes)
    sent = [marks[end - size:end].tobytes() for end, size in zip(ends, sizes)]
    return pa.table({"block": rows["block"], "part": rows["part"], "step": pa.array([step] * len(ends), pa.int32()),
                     "marks": pa.array(sent, pa.binary())})


def _judged_runs(rows: pa.Table) -> pa.Table:
    """Mark runs that an earlier document has whole, and those that may share a part with one."""
    ids = np.repeat(_column(rows, "ids", np.int64), _column(rows, "counts", np.uint32))
    inner = _column(rows, "inner", np.uint32)
    whole = np.zeros((len(inner), 8), dtype=np.uint8)
    whole[:, :_WHOLE] = _column(rows, "whole", np.uint8).reshape(-1, _WHOLE)
    whole = whole.view(np.uint64)[:, 0]
    order = np.lexsort((ids, whole, inner))
    ids, inner, whole = ids[order], inner[order], whole[order]
    new_inner = np.concatenate(([True], inner[1:] != inner[:-1]))
    new_whole = new_inner | np.concatenate(([True], whole[1:] != whole[:-1]))
    covered = ids[np.flatnonzero(new_whole)][np.cumsum(new_whole) - 1] < ids
    groups, group = np.flatnonzero(new_inner), np.cumsum(new_inner) - 1
    several = (np.add.reduceat(new_whole, groups, dtype=np.int64) > 1) & (
        np.minimum.reduceat(ids, groups) < np.maximum.reduceat(ids, groups))
    marks = np.zeros(len(ids), dtype=np.uint8)
    marks[order] = np.where(covered, _COVERED, np.where(several[group], _OPEN, 0))
    return _sent_back(rows, marks, np.array([len(row) // 4 for row in rows["inner"].to_pylist()]), 1)


def _judged_strings(rows: pa.Table) -> pa.Table:
    """Mark the strings of runs that an earlier document has."""
    lengths = _column(rows, "lengths", np.uint32).astype(np.int64)
    strings = lengths - LENGTH + 1
    text = _column(rows, "text", np.uint8)
    places = _each(np.cumsum(lengths) - lengths, strings)
    ids = np.repeat(np.repeat(_column(rows, "ids", np.int64), _column(rows, "counts", np.uint32)), strings)
    prints = np.empty(len(places), dtype=np.uint64)
    for at, piece in _pieces(text):
        low, high = np.searchsorted(places, (at, at + _CHUNK))
        here = places[low:high] - at
        prints[low:high] = _Fingerprints(piece).of(here, here + LENGTH)
    order = np.lexsort((ids, prints))
    ids, prints = ids[order], prints[order]
    new = np.concatenate(([True], prints[1:] != prints[:-1]))
    marks = np.zeros(len(ids), dtype=np.uint8)
    marks[order] = np.where(ids[np.flatnonzero(new)][np.cumsum(new) - 1] < ids, _COVERED, 0)
    lengths_of = (np.frombuffer(row, np.uint32).astype(np.int64) for row in rows["lengths"].to_pylist())
    return _sent_back(rows, marks, np.array([int((row - LENGTH + 1).sum()) for row in lengths_of]), 2)
