"""Token ids of whole texts, by a vocabulary file of the ``tokenizers`` library.

The vocabulary splits text at white space before anything else, so a text's ids
are those of its words in a row.  Each distinct word is encoded once in a
worker; the ids of all texts are then gathered with array operations.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes handled at once; they bound a worker's memory. One text is never cut.
SLICE_BYTES = 8 << 20
# Words whose ids a worker remembers before it starts anew.
KNOWN_WORDS = 500_000

LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
# Words of these characters alone need no Unicode normalisation, and hold no
# apostrophe (which starts a contraction) and no "<" (which may start a special token).
PLAIN = re.compile(rf"[{LETTERS}0-9!-&(-/:;=-@\[-`{{-~]+")
PARTS = re.compile(rf"[{LETTERS}]+|[0-9]|[^{LETTERS}0-9]+")


def slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts a batch into runs of rows whose texts have ``most`` bytes together, or one row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(ends):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + most, "right")))
        yield batch.slice(first, last - first)
        first = last


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, each ended by a line feed, and where each begins, with the end.

    A null text counts as empty.
    """
    large = pa.large_string()
    ended = pc.binary_join_element_wise(pc.fill_null(texts.cast(large), ""), pa.scalar("\n", large), pa.scalar("", large))
    starts = np.frombuffer(ended.buffers()[1], np.int64)[ended.offset : ended.offset + len(ended) + 1]
    return np.frombuffer(ended.buffers()[2], np.uint8)[starts[0] : starts[-1]], starts - starts[0]


MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)  # odd, so that it has an inverse modulo 2^64
INVERSE = np.uint64(pow(int(MULTIPLIER), -1, 1 << 64))


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spreads 64-bit numbers so that each bit depends on all bits."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes = (hashes ^ (hashes >> np.uint64(shift))) * np.uint64(factor)
    return hashes ^ (hashes >> np.uint64(31))


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins, and its hash; white space and control characters end words.

    ``data`` ends with a line feed.  Words may be empty.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    begins = np.concatenate([[0], np.flatnonzero(data <= 32)[:-1] + 1])
    rising = np.cumprod(np.full(len(data), MULTIPLIER))
    falling = np.cumprod(np.full(len(data), INVERSE))[begins]
    signs = np.where(data <= 32, np.uint64(0), data.astype(np.uint64) + np.uint64(1)) * rising
    return begins, np.add.reduceat(signs, begins) * falling


def distinct_words(data: np.ndarray, ends: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Distinct words, each with the character that ends it, and the number of each word in turn."""
    bounds = np.concatenate([[0], ends]).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(ends), pa.py_buffer(bounds), pa.py_buffer(data)).dictionary_encode()
    return words.dictionary, words.indices.to_numpy()


class Encoder:
    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.split = self.tokenizer.model.tokenize
        shown = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        characters = filter(PLAIN.fullmatch, map(chr, range(256)))
        self.shown = {ord(c): shown(c.lower())[0][0] for c in characters}
        self.known: dict[str, tuple[int, ...]] = {}

    def part(self, part: str) -> tuple[int, ...]:
        """Ids of a run of letters, a digit or a run of other signs, in plain lower-case characters."""
        ids = self.known.get(part)
        if ids is None:
            ids = self.known[part] = tuple([t.id for t in self.split(part.translate(self.shown))])
        return ids

    def word(self, word: str) -> tuple[int, ...]:
        if not PLAIN.fullmatch(word):
            return tuple(self.tokenizer.encode(word, add_special_tokens=False).ids)
        word = word.lower()
        if word.isalpha():
            return self.part(word)
        if word[:-1].isalpha() and not word[-1].isdigit():  # a word and the mark behind it
            return self.part(word[:-1]) + self.part(word[-1])
        return tuple(chain.from_iterable(map(self.part, PARTS.findall(word))))

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by ``end``, and where each text's ids begin, with the end."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        data, starts = text_bytes(texts)
        ends = np.flatnonzero((data == 32) | (data == 10)) + 1
        words, which = distinct_words(data, ends)
        ids = [self.word(w[:-1]) for w in words.to_pylist()]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.uint32, sizes.sum())
        firsts = (np.cumsum(sizes) - sizes)[which]
        sizes = sizes[which]
        after = np.cumsum(sizes)
        out = flat[np.repeat(firsts - (after - sizes), sizes) + np.arange(sizes.sum())]
        text_ends = after[np.searchsorted(ends, starts[1:])]
        return np.insert(out, text_ends, end), np.concatenate([[0], text_ends + np.arange(1, len(texts) + 1)])


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> Encoder:
    """The worker's encoder for a vocabulary, given as the file's content."""
    return Encoder(vocabulary)
