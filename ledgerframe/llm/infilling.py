"""Turns texts into fill-in-the-middle examples, and back.

A text is cut at two random places into prefix, middle and suffix, which are
written in another order with a marker before each.  The bytes of many texts
move at once: each part's shift is noted where the part begins, a running sum
hands it to every byte, and one scatter writes all outputs.  Gathering by the
same kind of shifts restores the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerframe.llm.tokens import slices, text_bytes
from ledgerframe.llm.words import characters_before, word_bounds

PREFIX, SUFFIX, MIDDLE = MARKERS = [np.frombuffer(m, np.uint8) for m in (b"<P>", b"<S>", b"<M>")]
FORMS = np.array(["plain", "psm", "spm"])
PLAIN, PSM, SPM = range(3)


def new_places(size: int, begins: np.ndarray, moved: np.ndarray) -> np.ndarray:
    """Where each of ``size`` bytes goes, if the parts that begin at ``begins``, in order, are moved to ``moved``."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, begins, np.diff(moved - begins, prepend=0))
    return np.arange(size) + np.cumsum(steps[:-1])


def marker_places(data: np.ndarray, marker: np.ndarray) -> np.ndarray:
    return np.flatnonzero((data[:-2] == marker[0]) & (data[1:-1] == marker[1]) & (data[2:] == marker[2]))


def draws(seed: int, ids: list[int | None]) -> np.ndarray:
    """Four random 32-bit numbers for each id, always the same ones; a null id draws as ''."""
    digests = (sha256(f"{seed}:{'' if i is None else i}".encode()).digest()[:16] for i in ids)
    return np.frombuffer(b"".join(digests), ">u4").reshape(-1, 4).astype(np.int64)


def cut_texts(data: np.ndarray, starts: np.ndarray, draw: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's number of tokens, and the two places where it is cut; a token is a word with the white space before it."""
    begins, ends = word_bounds(data)
    first = np.searchsorted(begins, starts)
    words, text_ends = np.diff(first), starts[1:] - 1
    last = np.where(words > 0, np.append(ends, 0)[first[1:] - 1], starts[:-1])
    tokens = words + (last < text_ends)  # white space at the end is one more
    bounds = []
    for before in np.sort(draw[:, :2] % (tokens + 1)[:, None], axis=1).T:
        inside = np.append(ends, 0)[np.minimum(first[:-1] + before - 1, len(ends))]
        bounds.append(np.select([before == 0, before <= words], [starts[:-1], inside], text_ends))
    return tokens, *bounds


def rearranged(data: np.ndarray, starts: np.ndarray, one: np.ndarray, two: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all outputs, and where each begins, with the end.  Every text keeps the line feed behind it."""
    begin, end, cut = starts[:-1], starts[1:] - 1, form != PLAIN
    out_starts = starts + 9 * np.concatenate([[0], np.cumsum(cut)])
    out, suffix_size = out_starts[:-1], end - two
    prefix = out + np.choose(form, [0, 3, 6 + suffix_size])
    suffix = out + np.choose(form, [two - begin, 6 + one - begin, 3])
    middle = out + np.where(cut, 9 + one - begin + suffix_size, one - begin)
    parts = np.stack([begin, one, two, end], axis=1).ravel()
    moved = np.stack([prefix, middle, suffix, out_starts[1:] - 1], axis=1).ravel()
    output = np.empty(out_starts[-1], np.uint8)
    output[new_places(len(data), parts, moved)] = data
    for marker, place in zip(MARKERS, (prefix, suffix, middle)):
        output[(place[cut] - 3)[:, None] + np.arange(3)] = marker
    return output, out_starts


def restored(output: np.ndarray, out_starts: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts, and where each begins, from outputs and their forms alone."""
    cut, end = form != PLAIN, out_starts[1:] - 1
    prefix, suffix, middle = (np.where(cut, end, out_starts[:-1]) for _ in MARKERS)
    for marker, place in zip(MARKERS, (prefix, suffix, middle)):
        found = marker_places(output, marker)
        text = np.searchsorted(out_starts, found, "right") - 1
        place[text[cut[text]]] = found[cut[text]] + 3
    starts = out_starts - 9 * np.concatenate([[0], np.cumsum(cut)])
    begin = starts[:-1]
    one = begin + np.choose(form, [0, suffix - 3 - prefix, middle - 3 - prefix])
    two = np.where(cut, one + end - middle, begin)
    parts = np.stack([begin, one, two, starts[1:] - 1], axis=1).ravel()
    source = np.stack([prefix, middle, suffix, end], axis=1).ravel()
    return output[new_places(starts[-1], parts, source)], starts


def _strings(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Texts from their bytes, without the line feed behind each."""
    offsets, data = starts - np.arange(len(starts)), np.delete(data, starts[1:] - 1)
    return pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, percent_spm: int = 80) -> DataFrame:
    """One row for each document: doc_id, n (its tokens), form, prefix_chars, middle_chars and output.

    ``percent`` of the texts are cut, and ``percent_spm`` of those begin with the
    suffix (form spm), the others with the prefix (psm).  The rest stay as they
    are (plain, sizes null), as do empty texts and those that hold a marker.  A
    null text counts as empty.  Rows that share a doc_id are cut by the same draws.
    """

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch)):
            data, starts = text_bytes(part["text"])
            draw = draws(seed, part["doc_id"].to_pylist())
            tokens, one, two = cut_texts(data, starts, draw)
            form = np.where(draw[:, 2] % 100 >= percent, PLAIN, np.where(draw[:, 3] % 100 < percent_spm, SPM, PSM))
            form[tokens == 0] = PLAIN
            for marker in MARKERS:
                form[np.searchsorted(starts, marker_places(data, marker), "right") - 1] = PLAIN
            output = _strings(*rearranged(data, starts, one, two, form))
            chars = characters_before(data)
            sizes = [pa.array(chars[b] - chars[a], mask=form == PLAIN) for a, b in ((starts[:-1], one), (one, two))]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(tokens), pa.array(FORMS[form]), *sizes, output],
                names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(transform, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restore_texts(examples: DataFrame) -> DataFrame:
    """Adds the column ``restored``: the original texts, from the columns ``form`` and ``output``."""

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, "output")):
            form = np.searchsorted(FORMS, part["form"].to_pylist())  # they are in alphabetical order
            yield part.append_column("restored", _strings(*restored(*text_bytes(part["output"]), form)))

    return examples.mapInArrow(restore, StructType([*examples.schema, StructField("restored", StringType())]))


def infilling_digests(docs: DataFrame) -> DataFrame:
    """Per document, how it was cut, and SHA-256 digests of the example and of the text restored from it."""
    examples = restore_texts(fill_in_middle(docs))
    digests = [F.sha2(column, 256).alias(f"{column}_sha256") for column in ("output", "restored")]
    return examples.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
