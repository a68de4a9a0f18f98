"""Scores texts with a hierarchical Pitman-Yor language model.

The model is a tree of Chinese restaurants.  Each two words in a row have one for
the words that follow them; each table there sends a customer to the restaurant
of the later word alone, and that one to the restaurant of all words.  Each new
table there orders a word from a speller, which writes it byte by byte.  The
speller has a restaurant for each context of three bytes, which shares the
parent of two bytes with others, and so on up to the uniform choice.  Gibbs
sweeps seat all customers anew given everybody else, and a word's probability
behind the words before it is the average over the later sweeps.

Texts are read once, in blocks.  Words are dealt over buckets, which number them by
frequency, and runs of three words over parts by their middle word, so that
a run's restaurant and its parent share a part.  A very frequent word has several
restaurants, each for some of the words before it, in parts of their own.
Blocks, parts and buckets send each other packed arrays, a few bytes for each run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.storage import brief_shuffles, discard, staged
from ledgerframe.llm.tokens import distinct_words, mixed, slices, text_bytes, word_hashes

BLOCK_BYTES = 16 << 20
PART_WORDS = 1 << 20  # words of training texts in a part, on average
FREQUENT = 1 << 20  # customers from which a word has several restaurants
SWEEPS, KEPT = 4, 2
STRENGTH = 1.0

# White space becomes a line feed and A-Z lower case; other bytes stay.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[[9, 10, 11, 12, 13, 32]] = 10
FOLD[65:91] += 32

# What a block, part or bucket gets from a sender: packed arrays, and numbers to be summed over all rows.
PARCEL = "owner long, sender long, kind string, arrays array<binary>, sums array<long>"
FIELDS = pa.schema([("owner", pa.int64()), ("sender", pa.int64()), ("kind", pa.string()), ("arrays", pa.list_(pa.binary())), ("sums", pa.list_(pa.int64()))])


def held_out(doc_id="doc_id"):
    """A seventh of all documents, told by their id, that the model never learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 7 == 2


def packed(values: np.ndarray) -> bytes:
    """Numbers below 2^32, or 4-byte floats, compressed with bytes of equal weight together."""
    values = values if values.dtype == np.float32 else values.astype(np.uint32)
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, 4).T)
    return len(values).to_bytes(8, "little") + pa.Codec("zstd", 1).compress(planes, asbytes=True)


def unpacked(data: bytes, kind: type = np.uint32) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.Codec("zstd").decompress(data[8:], 4 * size), np.uint8).reshape(4, size)
    values = np.ascontiguousarray(planes.T).view(kind).ravel()
    return values if kind == np.float32 else values.astype(np.int64)


def steps(rising: np.ndarray) -> bytes:
    """Packs numbers that never fall."""
    return packed(np.diff(rising, prepend=0))


def risen(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data))


def parcels(rows: list[tuple]) -> pa.Table:
    """Rows of owner, sender, kind, arrays and, if any, sums."""
    columns = zip(*[(*row, None)[:5] for row in rows], strict=True) if rows else [[]] * 5
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, FIELDS, strict=True)], schema=FIELDS)


def received(table: pa.Table) -> dict[str, list[tuple[int, list[bytes]]]]:
    """The parcels of one owner by kind, in the order of their senders."""
    found: dict[str, list] = {}
    for row in sorted(table.select(["sender", "kind", "arrays"]).to_pylist(), key=lambda row: row["sender"]):
        found.setdefault(row["kind"], []).append((row["sender"], row["arrays"]))
    return found


def totals(parcels: DataFrame, kind: str, size: int) -> list[int]:
    row = parcels.where(F.col("kind") == kind).agg(*[F.sum(F.col("sums")[i]) for i in range(size)]).first()
    return [int(x or 0) for x in row]


def _blocks(docs: DataFrame, buckets: int) -> DataFrame:
    """For each block its texts as numbers of words, and for each bucket the block's words with training counts.

    A text's end is the empty word.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for part in (part for batch in batches for part in slices(batch, most=BLOCK_BYTES)):
            data, starts = text_bytes(part["text"])
            data = FOLD[data]
            ends = np.flatnonzero(data == 10) + 1
            sizes = np.diff(ends, prepend=0) - 1
            last = np.zeros(len(ends), bool)
            last[np.searchsorted(ends, starts[1:])] = True
            words, which = distinct_words(data, ends)
            empty = words.index(pa.scalar("\n", pa.large_string())).as_py()
            if empty < 0:
                words, empty = pa.concat_arrays([words, pa.array(["\n"], pa.large_string())]), len(words)
            # Empty words between white space go; each text gets one at its end.
            place = np.repeat(np.arange(len(ends)), (sizes > 0).astype(int) + last)
            final = last[place] & (np.append(place[1:], -1) != place)
            codes = np.where(final, empty, which[place])
            bounds = np.searchsorted(place, np.concatenate([[0], np.flatnonzero(last) + 1]))
            held = part["held"].to_numpy(zero_copy_only=False)
            counts = np.bincount(codes[np.repeat(~held, np.diff(bounds))], minlength=len(words))

            # Words are numbered bucket by bucket, so that answers in a row fit them.
            letters = text_bytes(pc.binary_slice(words.cast(pa.large_binary()), 0, -1).cast(pa.large_string()))[0]
            bucket = (mixed(word_hashes(np.where(letters == 10, 0, letters + np.uint16(33)))[1]) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            number = np.empty(len(order), np.int64)
            number[order] = np.arange(len(order))
            words, counts = words.take(pa.array(order)), counts[order]
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            doc_ids = pc.fill_null(part["doc_id"], 0).to_numpy().tobytes()
            nulls = part["doc_id"].is_null().to_numpy(zero_copy_only=False)
            rows = [(block, -1, "texts", [doc_ids, packed(nulls), packed(np.diff(bounds)), packed(held), packed(number[codes])])]
            for b in np.flatnonzero(np.diff(cuts)):
                own = slice(cuts[b], cuts[b + 1])
                rows.append((int(b), block, "words", [joined(words[own]), packed(counts[own])]))
            yield from parcels(rows).to_batches()
            block += 1

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce(held_out(), F.lit(False)).alias("held"))
    return texts.mapInArrow(read, PARCEL)


def joined(words: pa.LargeStringArray) -> bytes:
    """Words that end with a line feed, in a row and compressed."""
    starts = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
    letters = words.buffers()[2].slice(starts[0], starts[-1] - starts[0])
    return len(letters).to_bytes(8, "little") + pa.compress(letters, "zstd", asbytes=True)


def split(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of joined words, and where each word ends."""
    letters = np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd"), np.uint8)
    return letters, np.flatnonzero(letters == 10) + 1


def spelled_words(data: bytes) -> pa.Array:
    """Joined words as an array, without line feeds."""
    letters, ends = split(data)
    words = pa.LargeStringArray.from_buffers(len(ends), pa.py_buffer(np.concatenate([[0], ends]).astype(np.int64)), pa.py_buffer(letters))
    return pc.binary_slice(words.cast(pa.large_binary()), 0, -1).cast(pa.large_string())


def _numbered(blocks: DataFrame, buckets: int) -> DataFrame:
    """Each bucket's words, the most frequent first, and for each block the places and counts of its own."""

    def number(key: tuple, table: pa.Table) -> pa.Table:
        bucket, sent = key[0].as_py(), received(table)["words"]
        letters = np.concatenate([split(arrays[0])[0] for _, arrays in sent])
        words, which = distinct_words(letters, np.flatnonzero(letters == 10) + 1)
        counts = [unpacked(arrays[1]) for _, arrays in sent]
        known = np.bincount(which, np.concatenate(counts), len(words)).astype(np.int64)
        order = np.argsort(-known, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        ranked = known[order]
        often = int((ranked >= FREQUENT).sum())
        rows = [(bucket, -1, "bucket", [joined(words.take(pa.array(order))), packed(ranked)], [int(known.sum()), int((known > 0).sum())])]
        if often:
            rows.append((bucket, -1, "often", [], [int(n) for n in ranked[:often]]))
        for (block, _), mine in zip(sent, np.split(which, np.cumsum([len(c) for c in counts])[:-1]), strict=True):
            rows.append((block, bucket, "places", [packed(place[mine]), packed(known[mine])]))
        return parcels(rows)

    return blocks.where("kind = 'words'").groupBy("owner").applyInArrow(number, PARCEL)


def _encoded(blocks: DataFrame, numbered: DataFrame, buckets: int, total: int, known: int) -> DataFrame:
    """Each block's words by numbers that hold everywhere, its texts as places among them, counts and base scores."""

    def encode(table: pa.Table) -> pa.Table:
        block, sent = table["owner"][0].as_py(), received(table)
        doc_ids, nulls, sizes, held, codes = sent["texts"][0][1]
        ids = np.concatenate([unpacked(places) * buckets + bucket for bucket, (places, _) in sent["places"]])
        counts = np.concatenate([unpacked(counts) for _, (_, counts) in sent["places"]])
        codes, lengths = unpacked(codes), unpacked(sizes)
        begins = np.cumsum(lengths) - lengths
        n_known = np.add.reduceat((counts > 0)[codes].astype(np.int64), begins)
        base = np.add.reduceat(np.log10((counts + 1) / (total + known + 1))[codes], begins)
        order = np.argsort(ids)
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        return parcels([(block, -1, "encoded", [doc_ids, nulls, sizes, held, steps(ids[order]), packed(rank[codes]), packed(n_known), base.tobytes()])])

    both = blocks.where("kind = 'texts'").unionByName(numbered.where("kind = 'places'"))
    return both.groupBy("owner").applyInArrow(encode, PARCEL)


@dataclass
class Runs:
    """The distinct runs of three words in a block, ordered by part, middle word, first word and last word.

    ``which`` has the run that each word of the texts ends.
    """

    part: np.ndarray
    words: tuple[np.ndarray, np.ndarray, np.ndarray]
    which: np.ndarray

    @staticmethod
    def of(ids: np.ndarray, codes: np.ndarray, sizes: np.ndarray, often: dict[int, int], parts: int) -> Runs:
        """The runs in texts of ``sizes`` words, given as places among the rising ``ids``."""
        # Ends stand before each text, as behind it.
        middle, first, bits = np.roll(codes, 1), np.roll(codes, 2), len(ids).bit_length()
        first[np.cumsum(sizes) - sizes] = codes[-1]
        pair, pairs = (middle << bits) | first, None
        if 3 * bits > 63:
            pairs, pair = np.unique(pair, return_inverse=True)
        runs, which = np.unique((pair << bits) | codes, return_inverse=True)
        pair, last = runs >> bits, runs & ((1 << bits) - 1)
        pair = pair if pairs is None else pairs[pair]
        middle, first = pair >> bits, pair & ((1 << bits) - 1)

        spread = mixed(ids.astype(np.uint64) + np.uint64(1))
        part = (spread % np.uint64(parts)).astype(np.uint32)[middle]
        for word in np.flatnonzero(np.isin(ids, list(often))):
            own = slice(*np.searchsorted(middle, [word, word + 1]))
            part[own] = (spread[word] + spread[first[own]] % np.uint64(often[int(ids[word])])) % np.uint64(parts)
        order = np.argsort(part.astype(np.min_scalar_type(parts)), kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        return Runs(part[order], (ids[middle[order]], ids[first[order]], ids[last[order]]), rank[which])


def _sent_runs(encoded: DataFrame, often: dict[int, int], parts: int) -> DataFrame:
    """Each block's runs with training counts, for each part."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.select(["owner", "arrays"]).to_pylist()):
            sizes, held, ids, codes = (f(a) for f, a in zip((unpacked, unpacked, risen, unpacked), row["arrays"][2:6], strict=True))
            runs = Runs.of(ids, codes, sizes, often, parts)
            counts = np.bincount(runs.which[np.repeat(held == 0, sizes)], minlength=len(runs.part))
            cuts = np.searchsorted(runs.part, np.arange(parts + 1))
            for part in np.flatnonzero(np.diff(cuts)):
                middle, first, last = (words[cuts[part] : cuts[part + 1]] for words in runs.words)
                arrays = [steps(middle), packed(first), packed(last), packed(counts[cuts[part] : cuts[part + 1]])]
                yield from parcels([(int(part), row["owner"], "runs", arrays)]).to_batches()

    return encoded.mapInArrow(send, PARCEL)


def seat(customers: np.ndarray, urge: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """How many tables each dish's customers take, sampled as they come in.

    ``urge`` is the weight of a new table for the dish.  The chance hardly changes
    while a dish's customers double, so each doubling is drawn at once.
    """
    tables = np.minimum(customers, 1).astype(np.int64)
    seated = tables.copy()
    while (more := np.minimum(customers - seated, seated)).any():
        old = seated + more / 2 - discount * tables
        tables += rng.binomial(more, urge / (urge + np.maximum(old, 1e-9)))
        seated += more
    return tables


def discount_of(once: int, twice: int) -> float:
    """A discount that suits how many dishes have one customer and how many two."""
    return min(0.95, max(0.05, once / max(once + 2 * twice, 1)))


@dataclass
class Speller:
    """Chances of a byte after three others, of which the 31 most frequent are told apart.

    ``levels`` has, for contexts of none to three bytes, each context's share of
    new tables, and the seen cells (context and byte) with the share of old ones.
    """

    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]

    @cached_property
    def chances(self) -> list[np.ndarray]:
        """Chances of all cells by length of context, of fixed size whatever the corpus."""
        found = [np.full(256, 1 / 256, np.float32)]
        for new, cells, old in self.levels:
            parents = np.tile(found[-1].reshape(-1, 256), (max(1, 256 * len(new) // len(found[-1])), 1))
            chance = (new[:, None] * parents).ravel()
            chance[cells] += old
            found.append(chance)
        return found[1:]

    def __getstate__(self) -> dict:
        return {"levels": self.levels}  # tasks get the small form

    @staticmethod
    def seated(cells: np.ndarray, counts: np.ndarray, before: Speller | None, rng: np.random.Generator) -> Speller:
        """Seats the customers of all contexts, the longest first; each table sends one to the parent."""
        uniform, levels = np.full(256, 1 / 256), []
        for size in (3, 2, 1, 0):
            context, parent = cells >> 8, cells & ((1 << (5 * max(size - 1, 0) + 8)) - 1)
            discount, dishes = discount_of(int((counts == 1).sum()), int((counts == 2).sum())), np.bincount(context, minlength=1 << 5 * size)
            guess = uniform[cells & 255] if not (before and size) else before.chances[size - 1][parent]
            tables = seat(counts, (STRENGTH + discount * dishes[context]) * guess, discount, rng)
            levels.append((size, cells, counts, tables, discount))
            sent = np.bincount(parent, tables).astype(np.int64)
            cells = np.flatnonzero(sent)
            counts = sent[cells]
        shares = []
        for size, cells, counts, tables, discount in reversed(levels):
            context, contexts = cells >> 8, 1 << 5 * size
            total = np.bincount(context, counts, contexts) + STRENGTH
            new = (STRENGTH + discount * np.bincount(context, tables, contexts)) / total
            old = (counts - discount * tables) / total[context]
            shares.append((new.astype(np.float32), cells.astype(np.int32), old.astype(np.float32)))
        return Speller(shares)


def spelled(words: pa.Array, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the words and their ends behind the classes of three bytes before it, as one number; where words begin.

    Before a word stand line feeds, as at its end.
    """
    data, starts = text_bytes(words)
    place = np.arange(len(data)) - np.repeat(starts[:-1], np.diff(starts))
    cells = data.astype(np.int64)
    for back in (1, 2, 3):
        cells |= np.where(place >= back, classes[np.roll(data, back)], classes[10]).astype(np.int64) << (3 + 5 * back)
    return cells, starts[:-1]


def byte_classes(words: DataFrame) -> np.ndarray:
    """Numbers 1 to 31 for the bytes most frequent in the buckets' learned words, 0 for all others."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(256, np.int64)
        for text, known in (arrays for batch in batches for arrays in batch["arrays"].to_pylist()):
            letters, ends = split(text)
            total += np.bincount(letters[np.repeat(unpacked(known) > 0, np.diff(ends, prepend=0))], minlength=256)
        yield pa.RecordBatch.from_arrays([pa.array(range(256)), pa.array(total)], names=["byte", "n"])

    rows = words.select("arrays").mapInArrow(count, "byte long, n long").groupBy("byte").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "byte")
    classes = np.zeros(256, np.uint8)
    for number, row in enumerate(rows.limit(31).collect(), 1):
        classes[row.byte] = number
    return classes


def spelling(words: pa.Array, classes: np.ndarray, speller: Speller) -> np.ndarray:
    """The speller's probability of each word."""
    cells, starts = spelled(words, classes)
    return np.exp(np.add.reduceat(np.log(speller.chances[-1][cells]), starts, dtype=np.float64))


def _speller_customers(seats: DataFrame, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often the words' tables order each byte behind three others."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 23, np.int64)
        for text, _, _, tables in (arrays for batch in batches for arrays in batch["arrays"].to_pylist()):
            cells, starts = spelled(spelled_words(text), classes)
            np.add.at(total, cells, np.repeat(unpacked(tables), np.diff(np.append(starts, len(cells)))))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["cell", "n"])

    # At most 2^23 rows, however large the corpus; texts use about a hundredth.
    rows = seats.select("arrays").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).orderBy("cell").toPandas()
    return rows["cell"].to_numpy(np.int64), rows["n"].to_numpy(np.int64)


def chances(customers: np.ndarray, tables: np.ndarray, room: np.ndarray, parents: np.ndarray, discount: float) -> np.ndarray:
    """Probability of each dish in its restaurant ``room``, whose parent restaurant thinks ``parents``."""
    all_customers, all_tables = np.bincount(room, customers), np.bincount(room, tables)
    return (customers - discount * tables + (STRENGTH + discount * all_tables[room]) * parents) / (STRENGTH + all_customers[room])


def seated(customers: np.ndarray, tables: np.ndarray, room: np.ndarray, parents: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """New tables of all dishes, given the last sweep's.  A single customer always has one."""
    found, several = np.minimum(customers, 1), np.flatnonzero(customers > 1)
    urge = (STRENGTH + discount * np.bincount(room, tables)[room[several]]) * parents[several]
    found[several] = seat(customers[several], urge, discount, rng)
    return found


@dataclass
class Part:
    """Restaurants of two words and their parents of one, with all dishes.

    ``counts``, ``room`` and ``parent`` belong to runs of three words: training
    count, restaurant, and the pair of its last two words.  ``pair_room`` and
    ``pair_word`` belong to pairs: restaurant, and place among ``words``.
    """

    counts: np.ndarray
    room: np.ndarray
    parent: np.ndarray
    pair_room: np.ndarray
    pair_word: np.ndarray
    words: np.ndarray

    @staticmethod
    def gathered(middle: np.ndarray, first: np.ndarray, last: np.ndarray, counts: np.ndarray, buckets: int) -> tuple[Part, np.ndarray]:
        """The part of the runs that all blocks sent, and the place there of each run sent."""
        rooms, room = np.unique((middle << 32) | first, return_inverse=True)
        runs, which = np.unique((room << 32) | last, return_inverse=True)
        room, last = runs >> 32, runs & 0xFFFFFFFF
        pairs, parent = np.unique((rooms[room] >> 32 << 32) | last, return_inverse=True)
        # Words in the order of buckets, as their answers come.
        words = np.unique(pairs & 0xFFFFFFFF)
        words = words[np.argsort(words % buckets, kind="stable")]
        order = np.argsort(words)
        pair_word = order[np.searchsorted(words, pairs & 0xFFFFFFFF, sorter=order)]
        pair_room = np.cumsum(np.diff(pairs >> 32, prepend=pairs[0] >> 32) > 0)
        return Part(np.bincount(which, counts, len(runs)).astype(np.int64), room, parent, pair_room, pair_word, words), which

    def pack(self) -> list[bytes]:
        # Runs and pairs are in the order of their middle words, so a pair's place is near the first of its restaurant.
        begins = np.searchsorted(self.pair_room, np.arange(self.pair_room[-1] + 1))
        middle = self.pair_room[self.parent]
        return [packed(self.counts), steps(self.room), steps(middle), packed(self.parent - begins[middle]), steps(self.pair_room), packed(self.pair_word), packed(self.words)]

    @staticmethod
    def unpack(arrays: list[bytes]) -> Part:
        counts, room, middle, parent, pair_room, pair_word, words = (f(a) for f, a in zip((unpacked, risen, risen, unpacked, risen, unpacked, unpacked), arrays, strict=True))
        begins = np.searchsorted(pair_room, np.arange(pair_room[-1] + 1))
        return Part(counts, room, parent + begins[middle], pair_room, pair_word, words)

    def customers(self, tables: np.ndarray) -> np.ndarray:
        """Customers of pairs, one for each table of a run."""
        return np.bincount(self.parent, tables, len(self.pair_room)).astype(np.int64)

    def orders(self, part: int, tables: np.ndarray, buckets: int) -> list[tuple]:
        """For each bucket its words here, with a customer for each table of a pair."""
        sent = np.bincount(self.pair_word, tables, len(self.words)).astype(np.int64)
        cuts = np.searchsorted(self.words % buckets, np.arange(buckets + 1))
        return [(int(b), part, "orders", [steps(self.words[cuts[b] : cuts[b + 1]] // buckets), packed(sent[cuts[b] : cuts[b + 1]])]) for b in np.flatnonzero(np.diff(cuts))]


def _gathered(runs: DataFrame, buckets: int) -> DataFrame:
    """All parts, with one table for each dish, and the place of each block's runs there."""

    def gather(key: tuple, table: pa.Table) -> pa.Table:
        number, sent = key[0].as_py(), received(table)["runs"]
        columns = [np.concatenate([f(arrays[i]) for _, arrays in sent]) for i, f in enumerate((risen, unpacked, unpacked, unpacked))]
        part, which = Part.gathered(*columns, buckets)
        sizes = [int.from_bytes(arrays[1][:8], "little") for _, arrays in sent]
        places = [steps(w) for w in np.split(which, np.cumsum(sizes)[:-1])]
        tables = np.minimum(part.counts, 1)
        customers = part.customers(tables)
        single = [int((c == n).sum()) for c in (part.counts, customers) for n in (1, 2)]
        rows = [(number, -1, "part", part.pack()), (number, -1, "seats0", [packed(tables), packed(np.minimum(customers, 1))], single)]
        rows += [(number, block, "sent", [place]) for (block, _), place in zip(sent, places, strict=True)]
        return parcels(rows + part.orders(number, np.minimum(customers, 1), buckets))

    return runs.groupBy("owner").applyInArrow(gather, PARCEL)


def _words_seated(words: DataFrame, orders: DataFrame, sweep: int, discount: float, tables: int, classes: np.ndarray, speller: Speller | None, seed: int) -> DataFrame:
    """The restaurant of all words: each bucket's words with customers and tables."""

    def take(key: tuple, table: pa.Table) -> pa.Table:
        bucket, sent = key[0].as_py(), received(table)
        text, known = sent["bucket"][0][1]
        customers = np.zeros(int.from_bytes(known[:8], "little"), np.int64)
        for _, (places, more) in sent.get("orders", []):
            customers[risen(places)] += unpacked(more)
        found = np.minimum(customers, 1)
        if speller:
            several = np.flatnonzero(customers > 1)
            urge = (STRENGTH + discount * tables) * spelling(spelled_words(text), classes, speller)[several]
            found[several] = seat(customers[several], urge, discount, np.random.default_rng([seed, sweep, bucket]))
        sums = [int(x) for x in (customers.sum(), found.sum(), (customers == 1).sum(), (customers == 2).sum())]
        return parcels([(bucket, -1, "seated", [text, known, packed(customers), packed(found)], sums)])

    return words.unionByName(orders).groupBy("owner").applyInArrow(take, PARCEL)


def _thoughts(seats: DataFrame, orders: DataFrame, sweep: int, discount: float, room: tuple[int, int], classes: np.ndarray, speller: Speller) -> DataFrame:
    """For each part the probabilities of its words in the restaurant of all words."""

    def think(key: tuple, table: pa.Table) -> pa.Table:
        bucket, sent = key[0].as_py(), received(table)
        text, _, customers, tables = sent["seated"][0][1]
        new = (STRENGTH + discount * room[1]) * spelling(spelled_words(text), classes, speller)
        chance = ((unpacked(customers) - discount * unpacked(tables) + new) / (STRENGTH + room[0])).astype(np.float32)
        return parcels([(part, bucket, f"thoughts{sweep}", [packed(chance[risen(places)])]) for part, (places, _) in sent.get("orders", [])])

    return seats.unionByName(orders).groupBy("owner").applyInArrow(think, PARCEL)


def _last_seats(part: Part, sent: dict, sweep: int, discounts: list[float]) -> tuple[np.ndarray, ...]:
    """A sweep's tables of runs and pairs, and probabilities of pairs and of their words."""
    tables, pair_tables = map(unpacked, sent[f"seats{sweep}"][0][1])
    words = np.concatenate([unpacked(arrays[0], np.float32) for _, arrays in sent[f"thoughts{sweep}"]]).astype(np.float64)[part.pair_word]
    return tables, pair_tables, chances(part.customers(tables), pair_tables, part.pair_room, words, discounts[1]), words


def _swept(state: DataFrame, sweep: int, discounts: list[float], buckets: int, seed: int) -> DataFrame:
    """Seats all customers of the parts anew, given the last sweep."""

    def sweep_part(key: tuple, table: pa.Table) -> pa.Table:
        number, sent = key[0].as_py(), received(table)
        part, rng = Part.unpack(sent["part"][0][1]), np.random.default_rng([seed + 1, sweep, number])
        tables, pair_tables, pairs, words = _last_seats(part, sent, sweep - 1, discounts)
        tables = seated(part.counts, tables, part.room, pairs[part.parent], discounts[0], rng)
        pair_tables = seated(part.customers(tables), pair_tables, part.pair_room, words, discounts[1], rng)
        return parcels([(number, -1, f"seats{sweep}", [packed(tables), packed(pair_tables)]), *part.orders(number, pair_tables, buckets)])

    return state.groupBy("owner").applyInArrow(sweep_part, PARCEL)


def _run_scores(state: DataFrame, kept: list[int], discounts: list[float]) -> DataFrame:
    """For each block the log10 probabilities of its runs, as multiples of -2^-16."""

    def judge(key: tuple, table: pa.Table) -> pa.Table:
        number, sent = key[0].as_py(), received(table)
        part, found = Part.unpack(sent["part"][0][1]), 0
        for sweep in kept:
            tables, _, pairs, _ = _last_seats(part, sent, sweep, discounts)
            found = found + chances(part.counts, tables, part.room, pairs[part.parent], discounts[0]) / len(kept)
        score = np.rint(-65536 * np.log10(np.clip(found, 1e-300, 1)))
        return parcels([(block, number, "scores", [packed(score[risen(places)])]) for block, (places,) in sent["sent"]])

    return state.groupBy("owner").applyInArrow(judge, PARCEL)


def score_texts(docs: DataFrame, seed: int = 1) -> DataFrame:
    """One row for each document, with log10 probabilities of its whole text and end.

    ``base_score`` is that of single words with one added to each count, ``score``
    the model's, ``perplexity`` the model's by word.  Also held_out, n_tokens,
    n_known and train_tokens.  A null text counts as empty: its end is its only
    token.  A row that is there twice counts, and returns, twice.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with brief_shuffles(spark):
        blocks = staged(_blocks(docs, buckets), "text-blocks")
        numbered = staged(_numbered(blocks, buckets), "numbered-words")
        words = numbered.where("kind = 'bucket'")
        total, known = totals(numbered, "bucket", 2)
        encoded = staged(_encoded(blocks, numbered, buckets, total, known), "encoded-texts")
        discard(blocks)
        # At most one word for each FREQUENT words of text.
        often = {place * buckets + row.owner: 1 + n // FREQUENT for row in numbered.where("kind = 'often'").collect() for place, n in enumerate(row.sums)}
        classes = byte_classes(words)

        parts = 1 + total // PART_WORDS
        gathered = staged(_gathered(_sent_runs(encoded, often, parts), buckets), "parts")
        once, twice, pairs_once, pairs_twice = totals(gathered, "seats0", 4)
        discounts = [discount_of(once, twice), discount_of(pairs_once, pairs_twice)]
        part = gathered.where("kind = 'part'")
        rng, speller, discount, room = np.random.default_rng(seed), None, 0.5, (0, 0)
        seats, thoughts = [gathered.where("kind = 'seats0'")], []
        orders = gathered.where("kind = 'orders'")
        for sweep in range(SWEEPS):
            if sweep:
                swept = staged(_swept(part.unionByName(seats[-1]).unionByName(thoughts[-1]), sweep, discounts, buckets, seed), "seats")
                seats.append(swept.where(F.col("kind") == f"seats{sweep}"))
                orders = swept.where("kind = 'orders'")
            seated_words = staged(_words_seated(words, orders, sweep, discount, room[1], classes, speller, seed), "seated-words")
            customers, tables, once, twice = totals(seated_words, "seated", 4)
            room, discount = (customers, tables), discount if sweep else discount_of(once, twice)
            speller = Speller.seated(*_speller_customers(seated_words, classes), speller, rng)
            thoughts.append(_thoughts(seated_words, orders, sweep, discount, room, classes, speller))

        state = gathered.where("kind IN ('part', 'sent')")
        for sweep in range(SWEEPS - KEPT, SWEEPS):
            state = state.unionByName(seats[sweep]).unionByName(thoughts[sweep])
        scores = staged(_run_scores(state, list(range(SWEEPS - KEPT, SWEEPS)), discounts), "run-scores")
        discard(gathered)

    def add_up(table: pa.Table) -> pa.Table:
        sent = received(table)
        doc_ids, nulls, sizes, _, ids, codes, n_known, base = sent["encoded"][0][1]
        sizes = unpacked(sizes)
        scores = np.concatenate([unpacked(arrays[0]) for _, arrays in sent["scores"]])
        words = scores[Runs.of(risen(ids), unpacked(codes), sizes, often, parts).which]
        score = np.add.reduceat(words, np.cumsum(sizes) - sizes) / -65536
        doc_ids = pa.array(np.frombuffer(doc_ids, np.int64), mask=unpacked(nulls) > 0)
        return pa.table({"doc_id": doc_ids, "n_tokens": sizes, "n_known": unpacked(n_known), "base_score": np.frombuffer(base), "score": score})

    summed = encoded.unionByName(scores).groupBy("owner").applyInArrow(add_up, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return summed.select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        "base_score", "score", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )
