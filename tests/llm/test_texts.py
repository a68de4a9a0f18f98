"""Operators on texts against plain versions of the same rules. All texts are made up for the tests."""

import array
import hashlib
import random
import re
import tempfile
import zlib
from collections import Counter
from math import log10
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from tokenizers import Tokenizer
from tokenizers.models import WordLevel

from ledgerframe.llm import language_model, line_dedup, near_duplicates, packing, quality, queries, secrets, token_files
from ledgerframe.llm.decontamination import find_leaks
from tests.conftest import data_dir
from tests.helpers import duckdb_rows

SCHEMA = "doc_id long, text string, version string, source string"  # extra columns with names the operators use inside
WORDS = [a + b for a in "ka lo mi ra su te vo".split() for b in "n r s nd st".split()]


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "v", None) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Odd texts, one very long, and a boilerplate line in most."""
    rng = random.Random(1)
    line = "All of this line is boilerplate, and it is long enough."
    rows = [None, "", " ", "\n\n", "a\x00b İ ß don't <|endoftext|> 12.5 日本", f"  {line.upper()}\t\n{line}\nx", sentence(rng, 30_000)]
    rows += [f"{sentence(rng, rng.randint(1, 400))}\n{line}" for _ in range(30)]
    return list(enumerate(rows))


def test_lines_like_sql(spark, texts, tmp_path):
    spark.createDataFrame(texts, "doc_id long, text string").toPandas().to_parquet(tmp_path / "documents.parquet")
    want = duckdb_rows(str(tmp_path), line_dedup.LINE_DIGESTS_SQL)
    assert sorted(map(tuple, line_dedup.line_digests(frame(spark, texts)).collect())) == sorted(want)
    assert line_dedup.line_digests(frame(spark, [])).count() == 0


def test_line_held_by_most_documents(spark):
    """More holders than slices, so that both ways of ranking decide."""
    line = "x" * 40
    kept = line_dedup.dedup_lines(frame(spark, [(i, f"{line}\n{i}\n{line}") for i in range(700)])).collect()
    assert {r.doc_id: r.text for r in kept} == {i: str(i) if i < 699 else f"{line}\n699\n{line}" for i in range(700)}


def plain_lines(rows):
    """(doc_id, lines, dropped lines, digest of the rest) by the plain rule."""
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\f\r"))
    holders = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or i == max(holders[key(x)])]
        yield i, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()


def test_lines_like_a_plain_version(spark):
    rng = random.Random(3)
    shared = [f"{word} \u00c4\U0001f600 " * 9 for word in "abcdef"]
    lines = [*shared, *(f"\t{x.upper()} " for x in shared), "short", "", "z" * 39, " " * 50]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randrange(12)))) for i in range(60)] + [(60, None), (61, ""), (62, "\n\n")]
    rows.append((63, "\n".join(f"{shared[n % 6]}\n{n}" for n in range(20_000))))  # a dropped run on every other line
    rows += [(i, "\n".join(shared)) for i in range(64, 70)]
    rows += rows[:3]
    extra = frame(spark, rows).selectExpr("*", "1 AS n_dropped", "2 AS runs", "3 AS __lines")
    assert sorted(map(tuple, line_dedup.line_digests(extra).collect())) == sorted(plain_lines(rows))


def _ids(texts, end):
    tokenizer = Tokenizer.from_str(queries.vocabulary())
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [end] for i, t in texts}


def _crc(ids):
    return zlib.crc32(array.array("I", ids).tobytes())


def test_packing(spark, texts):
    ids, sequences, seen = _ids(texts, 1), {}, Counter()
    for r in packing.pack_documents(frame(spark, texts), queries.vocabulary()).collect():
        assert (r.ids_crc32, r.doc_tokens) == (_crc(ids[r.doc_id][r.start : r.start + r.length]), len(ids[r.doc_id]))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        seen[r.doc_id] += r.length
    assert seen == {i: len(x) for i, x in ids.items()}
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 2048


def test_patterns_hold_all_items_with_little_room_left():
    rng = np.random.default_rng(1)
    counts = np.bincount(rng.integers(1, 257, 20_000), minlength=257)
    plan = packing.plan_patterns(counts)
    assert (sum(items * n for items, n in plan) == counts).all()
    assert all((items * np.arange(257)).sum() <= 256 for items, _ in plan)
    assert sum(n for _, n in plan) <= 1.01 * (counts * np.arange(257)).sum() / 256


def test_token_files_round_trip(spark, texts, scratch):
    token_files.write_token_files(frame(spark, texts), queries.vocabulary(), 2, f"{scratch}/ids")
    ids, at = _ids(texts, 2), 0
    assert {r.doc_id: list(r.ids) for r in token_files.read_token_files(spark, f"{scratch}/ids").collect()} == ids
    for r in token_files.token_file_digests(spark, f"{scratch}/ids").orderBy("doc_id").collect():
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(ids[r.doc_id]), _crc(ids[r.doc_id]))
        at += r.n_tokens


def test_token_files_refuse_ids_they_cannot_hold(spark, scratch):
    wide = Tokenizer(WordLevel({"a": 1 << 16}, unk_token="a")).to_str()
    for vocabulary, end in [(queries.vocabulary(), 1 << 16), (wide, 2)]:
        with pytest.raises(ValueError):
            token_files.write_token_files(frame(spark, [(1, "a")]), vocabulary, end, f"{scratch}/files")


@pytest.mark.parametrize("counts", [[0], [0, 7], [1, 1], [1 << i for i in range(40)], [5] * 3000])
def test_codes_are_limited_and_complete(counts):
    bits = token_files.code_lengths(np.array(counts))
    used = bits[bits > 0].astype(float)
    assert (bits > 0).sum() == np.count_nonzero(counts) and bits.max() <= 16
    assert len(used) < 2 or (2.0**-used).sum() == 1


def test_secrets(spark):
    # Made-up credentials.
    rows = {
        0: None, 1: "no secret here", 2: 'API_KEY = "abcdef12" token:short', 3: "AKIA" + "B" * 16 + " " + "0a" * 12,
        4: "x9Kq2LmZ7vTp4RwY8sNd1BhG", 5: "id 123e4567-e89b-12d3-a456-426614174000", 6: "é passwd=é secret==abcdef",
    }
    found = {r.doc_id: r for r in secrets.secret_digests(frame(spark, rows.items())).collect()}
    spans = {i: r.spans for i, r in found.items()}
    assert spans == {0: "", 1: "", 2: "assign:0:19", 3: "access:0:20,hex:21:45", 4: "entropy:0:24", 5: "", 6: "assign:11:25"}
    assert found[4].base_sha256 == hashlib.sha256(b"").hexdigest()


def plain_secrets(text):
    """Spans of assignments, access keys and hex keys, straight from their definitions."""
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, m.end()) for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def test_secrets_like_a_plain_version(spark):
    """All credentials here are random and made up for the test."""
    rng = random.Random(5)
    parts = ["password", "PassWD", "secret", "token", "api_key", "APIKEY", '"', "'", " ", "  ", ":", "=", "\n", "\u00e9", "AKIA", "AKIA" + "Q7" * 8, "0a" * 12, "f" * 23, "abc", "x1y2z3", "-", "."]
    rows = [(i, "".join(rng.choices(parts, k=rng.randrange(60)))) for i in range(2000)] + [(2000, None), (2001, "ab " * 300_000 + "token=abc123")]
    got = {r.doc_id: r for r in secrets.secret_digests(frame(spark, rows)).collect()}
    for i, text in rows:
        found = plain_secrets(text or "")
        listed = ",".join(f"{('assign', 'access', 'hex')[kind]}:{a}:{b}" for a, kind, b in found)
        numbers = tuple(sum(kind == k for _, k, _ in found) for kind in range(3))
        assert (got[i].n_assign, got[i].n_access, got[i].n_hex, got[i].base_sha256) == (*numbers, hashlib.sha256(listed.encode()).hexdigest())


@pytest.mark.parametrize("block", [near_duplicates.BLOCK, 1500])  # whole buckets, or a dozen texts in a task
def test_near_duplicates_like_all_pairs(spark, block):
    rng = random.Random(2)
    base = [sentence(rng, 120).split() for _ in range(6)]
    rows = [(0, None), (1, ""), (2, "two words"), (3, "two  words\n"), (4, None)]
    for i in range(5, 120):  # groups of near copies with one to eight changed words
        words = list(base[i % 6])
        for _ in range(rng.randint(1, 8)):
            words[rng.randrange(len(words))] = rng.choice(WORDS)
        rows.append((i, " ".join(words)))

    def runs(text):
        words = (text or "").split()
        return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()

    bags, group = [runs(t) for _, t in rows], list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if bags[a] and 10 * (bags[a] & bags[b]).total() >= 8 * (bags[a] | bags[b]).total():
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    got = near_duplicates.near_duplicate_groups(frame(spark, rows), block).collect()
    assert len(got) == len(rows) and {r.doc_id: r.group_id for r in got} == dict(enumerate(group))


def test_near_duplicates_of_repeated_rows_and_long_texts(spark):
    rng = random.Random(8)
    one, two, long = sentence(rng, 50), sentence(rng, 50), sentence(rng, 40_000)
    rows = [(1, one), (1, one), (2, two), (3, one), (3, two), (4, long), (5, long + " end"), (6, None), (None, one), (7, sentence(rng, 50))]
    got = near_duplicates.near_duplicate_groups(frame(spark, rows)).collect()
    assert sorted((r.doc_id, r.group_id, r.kept) for r in got) == [
        (1, 1, True), (2, 1, False), (3, 1, False), (4, 4, True), (5, 4, False), (6, 6, True), (7, 7, True),
    ]
    assert near_duplicates.near_duplicate_groups(frame(spark, [])).count() == 0


def found_leaks(spark, texts, items):
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    return {(r.doc_id, r.item_id): r.share for r in find_leaks(frame(spark, texts.items()), benchmark).collect()}


def test_leaks_with_other_values(spark):
    item = "If Anna drives 60 km every day and then rests, how far does Anna drive in 5 days altogether?"
    other = "after lunch Anna walks along 60 km of road and then Anna rests for 5 days at home"
    reworded = other.replace("60", "75").replace("5", "8")
    texts = {
        0: f"before {item} after", 1: item.replace("Anna", "Boris").replace("60", "75").replace("km", "miles"),
        2: item.replace("Anna", "Boris", 1), 3: "nothing of the kind is asked here, nor anywhere else in this text", 4: None, 5: "",
        6: reworded.replace("Anna", "Boris"), 7: sentence(random.Random(9), 50_000) + " " + item,
        8: reworded.replace("Anna", "Boris", 1).replace("Anna", "Clara"),
    }
    got = found_leaks(spark, texts, {7: item, 8: None, 9: "too short", 10: other})
    # Text 2 has one value changed; text 8 has all changed, with two names for one.
    assert set(got) == {(0, 7), (1, 7), (2, 7), (6, 10), (7, 7)}


def test_leaks_with_a_few_changes_in_a_long_question(spark):
    rng = random.Random(10)
    item = " ".join([sentence(rng, 30), "Anna has 5 of 12 km", sentence(rng, 30), "and Anna needs 5 more km", sentence(rng, 20)])
    texts = {0: item, 1: item.replace("5", "6", 1), 2: item.replace("Anna", "Maria", 1), 3: item.replace("km", "miles", 1), 4: item.replace("km", "miles")}
    got = found_leaks(spark, texts, {1: item})
    assert {doc for doc, _ in got} == set(texts) and got[0, 1] == got[4, 1] == 1 and min(got.values()) > 0.8


def test_leaks_need_consistent_units(spark):
    item = "take 3 km there then 4 km back or walk 5 km more"
    texts = {0: item.replace("km", "miles"), 1: item.replace("km", "miles", 1).replace("km", "yards", 1).replace("km", "feet")}
    assert {doc for doc, _ in found_leaks(spark, texts, {1: item})} == {0}


@pytest.mark.parametrize("n", [2, 5, 7, 9, 13, 15, 22])
def test_leaks_of_short_questions(spark, n):
    words = random.Random(n).sample(WORDS, n)
    changed = words[: n // 2] + ["changed"] + words[n // 2 + 1 :]
    texts = {0: " ".join(["so", *words, "and"]), 1: " ".join(changed), 2: " ".join(words[::-1])}
    assert {doc for doc, _ in found_leaks(spark, texts, {1: " ".join(words)})} == ({0, 1} if n > 6 else {0})


def test_leaks_of_empty_tables(spark):
    assert not found_leaks(spark, {}, {1: "a b c d e f g h"})
    one = spark.createDataFrame([(1, "a b c d e f g h")], "item_id long, text string")
    assert find_leaks(frame(spark, [(1, "a b")]), one.limit(0)).count() == 0


def test_leaks_in_other_case(spark):
    item = "If Anna drives 60 km every day and then Boris rests, how far does Anna drive in 5 days altogether?"
    texts = {0: f"BEFORE {item.upper()} AFTER", 1: item.lower(), 2: item.upper().replace("60", "75"), 3: item.upper()[:40], 4: sentence(random.Random(7), 40).upper()}
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    got = {r.doc_id: r.share for r in find_leaks(frame(spark, texts.items()), benchmark).collect()}
    assert got == {0: 1, 1: 1, 2: 1}


def test_quality_on_held_out_labels(spark):
    rng = random.Random(3)
    rows = [(i, sentence(rng, 60) if i % 3 else " ".join(w + "$$$" for w in sentence(rng, 60).split())) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)], "doc_id long, quality int")
    scores = [r for r in quality.score_quality(frame(spark, [*rows, (400, None)]), labels).collect()]
    held_out = [r for r in scores if r.held_out and r.doc_id < 400]
    assert len(scores) == 401 and sum(r.predicted == (r.doc_id % 3 > 0) for r in held_out) >= 0.95 * len(held_out)
    assert all(r.score == 0.5 for r in quality.score_quality(frame(spark, rows[:3]), labels.limit(0)).collect())


def test_language_model(spark, texts):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for i, t in texts}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in words}
    counts = Counter(w for i, ws in words.items() if not held[i] for w in ws)
    got = {r.doc_id: r for r in language_model.score_texts(frame(spark, texts)).collect()}
    for i, ws in words.items():
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[i], len(ws), sum(w in counts for w in ws), counts.total())
        assert r.base_score == pytest.approx(sum(log10((counts[w] + 1) / (counts.total() + len(counts) + 1)) for w in ws))


def test_language_model_beats_single_words_on_held_out_texts(spark):
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet")
    held_out = language_model.score_texts(docs).where("held_out").selectExpr("sum(score) AS score", "sum(base_score) AS base").first()
    assert held_out.score > held_out.base


def test_language_model_spells_words_that_only_held_out_texts_have(spark):
    rng = random.Random(5)
    held = [i for i in range(200) if zlib.crc32(str(i).encode()) % 7 == 2]
    unseen = "qxzjwqxzjwqxzjwqxzjw"  # made up for the test
    rows = [(i, unseen if i == held[0] else sentence(rng, 50)) for i in range(200)]
    got = {r.doc_id: r for r in language_model.score_texts(frame(spark, rows)).collect()}
    assert got[held[0]].n_known == 1 and got[held[0]].score < -20


def test_language_model_minds_the_order_of_words(spark):
    rng = random.Random(6)
    follows = {w: rng.sample(WORDS, 2) for w in WORDS}

    def chain(n):
        words = [rng.choice(WORDS)]
        while len(words) < n:
            words.append(rng.choice(follows[words[-1]]))
        return words

    held = [i for i in range(300) if zlib.crc32(str(i).encode()) % 7 == 2][:2]
    rows = {i: chain(60) for i in range(300)}
    rows[held[1]] = rng.sample(rows[held[0]], 60)
    got = {r.doc_id: r for r in language_model.score_texts(frame(spark, [(i, " ".join(ws)) for i, ws in rows.items()])).collect()}
    assert got[held[0]].base_score == pytest.approx(got[held[1]].base_score)
    assert got[held[0]].score > got[held[1]].score + 20 and got[held[0]].perplexity < 4


def test_language_model_stages_few_bytes_a_word(spark, monkeypatch):
    # Small limits deal the words over many parts, and the frequent ones over several restaurants.
    monkeypatch.setattr(language_model, "PART_WORDS", 30_000)
    monkeypatch.setattr(language_model, "FREQUENT", 5_000)
    rng = np.random.default_rng(8)
    rows = [(i, " ".join(f"w{n}" for n in rng.zipf(1.3, 1000) % 50_000)) for i in range(200)]
    before = spark.sparkContext.getCheckpointDir()
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerframe-test-"))
    folder = urlparse(spark.sparkContext.getCheckpointDir()).path
    try:
        got = language_model.score_texts(frame(spark, rows)).collect()
    finally:
        spark.sparkContext.setCheckpointDir(before)
    assert len(got) == 200 and all(r.n_tokens == 1001 and r.score > r.base_score for r in got if not r.held_out)
    assert sum(f.stat().st_size for f in Path(folder).rglob("*.parquet")) < 15 * 200 * 1001


def test_language_model_of_few_texts(spark):
    assert language_model.score_texts(frame(spark, [(1, "a")]).limit(0)).count() == 0
    held = next(i for i in range(100) if zlib.crc32(str(i).encode()) % 7 == 2)
    row = language_model.score_texts(frame(spark, [(held, "a b")])).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0) and row.score < 0


@pytest.mark.parametrize("ids", [np.arange(40) * 7, np.arange(1 << 21) * 3])
def test_runs_of_words_and_their_restaurants(ids):
    rng = np.random.default_rng(9)
    sizes = rng.integers(1, 9, 300)
    codes = rng.integers(1, 40, sizes.sum())
    codes[np.cumsum(sizes) - 1] = 0  # ends
    runs = language_model.Runs.of(ids, codes, sizes, {int(ids[5]): 4}, 11)
    expected = [([0, 0, *text][i + 1], [0, 0, *text][i], w) for text in np.split(codes, np.cumsum(sizes)[:-1]) for i, w in enumerate(text)]
    middle, first, last = runs.words
    assert [tuple(x) for x in np.stack([middle, first, last], 1)[runs.which]] == [tuple(ids[list(x)]) for x in expected]
    homes = {(m, f): set() for m, f in zip(middle, first, strict=True)}
    for m, f, part in zip(middle, first, runs.part, strict=True):
        homes[m, f].add(part)
    assert all(len(parts) == 1 for parts in homes.values()) and np.all(np.diff(runs.part) >= 0)
    assert {len({p for (m, _), ps in homes.items() if m == word for p in ps}) > 1 for word in ids[1:40] if word != ids[5]} == {False}
    assert len({p for (m, _), ps in homes.items() if m == ids[5] for p in ps}) > 1


def test_chances_behind_each_word_sum_to_one():
    rng = np.random.default_rng(10)
    room, parents = np.repeat(np.arange(5), 20), np.tile(rng.dirichlet(np.ones(20)), 5)
    customers = rng.integers(0, 30, 100)
    tables = language_model.seated(customers, np.minimum(customers, 1), room, parents, 0.4, rng)
    assert np.all((np.minimum(customers, 1) <= tables) & (tables <= customers))
    assert np.bincount(room, language_model.chances(customers, tables, room, parents, 0.4)) == pytest.approx(np.ones(5))


def test_pipeline_keeps_clean_documents(spark):
    import corpus_pipeline

    packed = corpus_pipeline.run(spark, data_dir("sf0.001"))
    assert packed.where("length > 0").select("doc_id").distinct().count() > 100
