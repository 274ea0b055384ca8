"""Rearrange texts so that a model learns to fill in their middle.

A text is cut after two of its lines, and its middle goes to the end:
``<P>prefix<S>suffix<M>middle`` or, suffix first, ``<S>suffix<P>prefix<M>middle``.

Texts are never handled one by one.  The bytes of many texts lie in one array;
a difference array says where the distance to a byte's new place changes, its
running sum is every byte's distance, and one scatter moves all bytes.  The way
back is a gather by the same distances.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchflow.llm.columns import free_name

# Marks before the prefix, the suffix and the middle, all of one length.
MARKS = ("<P>", "<S>", "<M>")
CODES = np.array([list(m.encode()) for m in MARKS], np.uint8)
WIDTH = CODES.shape[1]

# Bytes of text that are moved at a time; a longer text is moved by itself.
BLOCK = 1 << 20

FORMS = np.array(["plain", "psm", "spm"])
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = range(3)


def blocks(texts: pa.Array):
    """Numbers, bytes and edges of consecutive texts, about ``BLOCK`` bytes at a time; null is empty."""
    texts = pa.concat_arrays([texts.fill_null("")]).cast(pa.large_string())
    edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    for rows in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(edges[1:] // BLOCK)) + 1):
        if len(rows):
            own = edges[rows[0]:rows[-1] + 2]
            yield rows, data[own[0]:own[-1]], own - own[0]


def as_texts(data: np.ndarray, edges: np.ndarray) -> pa.Array:
    """The texts between ``edges`` of ``data``."""
    texts = pa.Array.from_buffers(pa.large_string(), len(edges) - 1, [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(data)])
    return texts.cast(pa.string())


def distances(size: int, starts: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """New place of each of ``size`` bytes, given the first byte and the shift of consecutive sections; a section may be empty."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, np.diff(shifts, prepend=0))
    return np.arange(size) + np.cumsum(change[:size])


def places_of(mark: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Where a mark stands in ``data``."""
    at = np.flatnonzero(data[:max(len(data) - WIDTH + 1, 0)] == mark[0])
    for i in range(1, WIDTH):
        at = at[data[at + i] == mark[i]]
    return at


def sections(form: np.ndarray, start: np.ndarray, prefix: np.ndarray, middle: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """Where prefix, middle and suffix stand in outputs that begin at ``start``, given their lengths."""
    mark = np.where(form == PLAIN, 0, WIDTH)
    in_order = np.stack([start + mark, start + mark + prefix, start + mark + prefix + middle])
    first = np.stack([start + mark, start + 3 * mark + prefix + suffix, start + 2 * mark + prefix])
    last = np.stack([start + 2 * mark + suffix, start + 3 * mark + prefix + suffix, start + mark])
    return np.select([form == PLAIN, form == PREFIX_FIRST], [in_order, first], last)


def rearrange(texts: pa.Array, cut: pa.Array, other: pa.Array, plain: pa.Array, suffix_first: pa.Array) -> pa.Array:
    """Rearranged texts, cut after the lines that the random numbers ``cut`` and ``other`` choose."""
    found = []
    for rows, data, edges in blocks(texts):
        start, end = edges[:-1], edges[1:]
        ends = np.flatnonzero(data == ord("\n")) + 1
        before = np.searchsorted(ends, start, "right")  # line ends in earlier texts
        closed = np.searchsorted(ends, end, "right") - before
        lines = closed + ((end > start) & (data[end - 1] != ord("\n")) if len(data) else 0)
        draws = np.sort([np.asarray(c.take(pa.array(rows))) % (lines + 1) for c in (cut, other)], axis=0)
        # The place of line end k of a text; its last line may have none.
        low, high = (np.where(d == 0, start, np.where(d > closed, end, np.append(ends, 0)[np.minimum(before + d - 1, len(ends))])) for d in draws)
        marked = np.concatenate([places_of(mark, data) for mark in CODES])
        owner = np.searchsorted(end, marked, "right")
        marked = np.bincount(owner[marked + WIDTH <= end[owner]], minlength=len(rows)) > 0
        form = np.where(np.asarray(suffix_first.take(pa.array(rows)).cast("int8")) == 1, SUFFIX_FIRST, PREFIX_FIRST)
        form[marked | (end == start) | (np.asarray(plain.take(pa.array(rows)).cast("int8")) == 1)] = PLAIN

        size = end - start + np.where(form == PLAIN, 0, 3 * WIDTH)
        out_edges = np.concatenate([[0], np.cumsum(size)])
        places = sections(form, out_edges[:-1], low - start, high - low, end - high)
        out = np.empty(out_edges[-1], np.uint8)
        bounds = np.stack([start, low, high])
        out[distances(len(data), bounds.T.ravel(), (places - bounds).T.ravel())] = data
        for place, mark in zip((places[0], places[2], places[1]), CODES):
            out[(place[form != PLAIN] - WIDTH)[:, None] + np.arange(WIDTH)] = mark

        letters = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])
        found.append(pa.StructArray.from_arrays([
            pa.array(lines, pa.int64()), pa.array(FORMS[form].tolist(), pa.string()), as_texts(out, out_edges),
            pa.array(letters[low] - letters[start], pa.int64(), mask=form == PLAIN),
            pa.array(letters[high] - letters[low], pa.int64(), mask=form == PLAIN),
        ], ["n", "form", "output", "prefix_chars", "middle_chars"]))
    return pa.concat_arrays(found)


def put_back(outputs: pa.Array, forms: pa.Array) -> pa.Array:
    """The texts from which outputs of the given forms were made."""
    found = []
    for rows, data, edges in blocks(outputs):
        start, end = edges[:-1], edges[1:]
        form = np.array([*map(FORMS.tolist().index, forms.take(pa.array(rows)).to_pylist())])
        # A rearranged text has each mark once; the marks of its own that a plain one may have don't count.
        prefix, suffix, middle = (np.where(form == PLAIN, start, 0) for _ in MARKS)
        for place, mark in zip((prefix, suffix, middle), CODES):
            at = places_of(mark, data)
            owner = np.searchsorted(end, at, "right")
            own = form[owner] != PLAIN
            place[owner[own]] = at[own] + WIDTH
        first = form == SUFFIX_FIRST
        sizes = np.stack([np.where(first, middle - WIDTH, suffix - WIDTH) - prefix, end - middle, np.where(first, prefix - WIDTH, middle - WIDTH) - suffix])
        sizes[:, form == PLAIN] = np.stack([end - start, 0 * end, 0 * end])[:, form == PLAIN]
        text_edges = np.concatenate([[0], np.cumsum(sizes.sum(axis=0))])
        bounds = text_edges[:-1] + np.stack([0 * sizes[0], sizes[0], sizes[0] + sizes[1]])
        places = np.stack([prefix, middle, suffix])
        found.append(as_texts(data[distances(text_edges[-1], bounds.T.ravel(), (places - bounds).T.ravel())], text_edges))
    return pa.concat_arrays(found)


def draws(doc_id: Column, seed: int) -> list[Column]:
    """Four random numbers below 2 ** 32 that depend on a document's id only; ids that are null share theirs."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first: int = 50) -> DataFrame:
    """``docs`` with every text rearranged: n (its lines), form, output, prefix_chars and middle_chars are added.

    ``percent`` % of the texts are rearranged, ``suffix_first`` % of those with
    the suffix first (form ``spm``, else ``psm``).  The others, empty and null texts, and texts that hold a
    mark stay as they are: form ``plain``, lengths null.  Lines end at line
    feeds and stay whole.  All rows and columns stay; columns with the names of
    the new ones are replaced.  Reruns give the same result.
    """
    cut, other, rare, first = draws(docs["doc_id"], seed)
    move = F.arrow_udf(rearrange, "n long, form string, output string, prefix_chars long, middle_chars long").asNondeterministic()
    name = free_name(docs, "moved")
    new = ["n", "form", "output", "prefix_chars", "middle_chars"]
    moved = docs.withColumn(name, move(docs["text"], cut, other, rare % 100 >= percent, first % 100 < suffix_first))
    return moved.select(*[c for c in docs.columns if c.lower() not in new], f"{name}.*")


def restored_text(output: Column, form: Column) -> Column:
    """The original text, from a rearranged one and its form alone."""
    return F.arrow_udf(put_back, "string")(output, form)
