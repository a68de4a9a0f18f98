"""Infilling examples, quality rules and whitening against plain versions. All texts and vectors are made up for the tests."""

import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from ledgerframe.llm import infilling, quality_rules, whitening

SCHEMA = "doc_id long, text string, form string, n int, output string, failed string"  # extra columns with names the operators use inside
WORD = r"[^\x20\x09-\x0D]+"


def frame(spark, rows):
    return spark.createDataFrame([(i, text, "x", 7, None, "x") for i, text in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    odd = [None, "", " ", "\n\n", "a", "a b  ", " é 日本\x1c\x00", "<P>x y", "a <S> b", "x<M>", "<P <S <M", "P>S>M>", "a b " * 60, "same\nsame\n\nsame "]
    signs = ["a", "b ", "é ", "日", " ", "\n", "\t", "<", "P", "S", ">", "#", "\x0b", "\x85"]
    odd += ["".join(rng.choices(signs, k=rng.randint(0, 200))) for _ in range(300)]
    odd.append(" ".join(rng.choices(["ka", "lo", "mi", "<", "ra\n"], k=200_000)))
    return [*enumerate(odd), (None, "no id at all"), (5, "a b  "), (5, "an id that is there twice")]


def plain_example(i, text):
    text = text or ""
    tokens = re.findall(rf"[\x20\x09-\x0D]*{WORD}|[\x20\x09-\x0D]+", text)
    digest = sha256(f"42:{'' if i is None else i}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]
    one, two = sorted(x % (len(tokens) + 1) for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return i, len(tokens), "plain", None, None, text, text
    prefix, middle, suffix = ("".join(part) for part in (tokens[:one], tokens[one:two], tokens[two:]))
    form, output = ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if h[3] % 100 < 80 else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")
    return i, len(tokens), form, len(prefix), len(middle), output, text


def test_infilling_examples_and_back(spark, rows):
    got = infilling.restore_texts(infilling.fill_in_middle(frame(spark, rows))).collect()
    want = [plain_example(*row) for row in rows]
    assert Counter(map(tuple, got)) == Counter(want)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert infilling.infilling_digests(frame(spark, [])).count() == 0


def test_infilling_digests(spark):
    r = infilling.infilling_digests(frame(spark, [(1, None)])).first()
    assert r.output_sha256 == r.restored_sha256 == sha256(b"").hexdigest()


def plain_measures(text):
    words = re.findall(WORD, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD, line)]
    windows = list(zip(words, words[1:], words[2:]))
    times = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if times[window] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines), len(lines) - len(set(lines)), len(repeated)


def test_rule_ledger(spark, rows):
    got = quality_rules.judged(quality_rules.rule_ledger(frame(spark, rows))).collect()
    assert Counter((r.doc_id, *r[1:7]) for r in got) == Counter((i, *plain_measures(text)) for i, text in rows)
    for r in got:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert r.kept == (r.failed == 0) and not (r.kept and r.base_failed)
    assert quality_rules.rule_ledger(frame(spark, [])).count() == 0


def test_rules_leave_plain_prose_alone(spark):
    rng = random.Random(5)
    prose = " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(1, 9))) for _ in range(200))
    got = {r.doc_id: (r.kept, r.only_rule) for r in quality_rules.judged(quality_rules.rule_ledger(frame(spark, [(1, prose), (2, prose.replace(" ", " #")), (3, "few")]))).collect()}
    assert got == {1: (True, None), 2: (False, "symbols"), 3: (False, "few words")}


def test_ablations_count_what_each_rule_decides(spark):
    failed = [0, 1, 1, 2, 3, 3, 3, 8, 9]
    ledger = spark.createDataFrame([(f,) for f in failed], "failed long")
    got = {(r.policy, r.rule): (r.rejected, r.rejected_alone) for r in quality_rules.rule_ablations(ledger).collect()}
    want = {}
    for policy, rules in quality_rules.POLICIES.items():
        mask = quality_rules.rule_bits(rules)
        for rule in rules:
            bit = quality_rules.rule_bits([rule])
            hit = [f & mask for f in failed if f & bit]
            if hit:
                want[policy, rule] = len(hit), hit.count(bit)
    assert got == want


@pytest.mark.parametrize("rank", [0, 1, 7, 30])
def test_axes_like_a_dense_solver(rank):
    rng = np.random.default_rng(rank)
    half = rng.normal(size=(30, rank)) * 10.0 ** -rng.uniform(0, 3, rank)
    matrix = half @ half.T
    values, axes = whitening.principal_axes(matrix)
    assert len(values) == rank and (np.diff(values) <= 0).all()
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:rank], rtol=1e-9)
    assert np.allclose(axes.T @ axes, np.eye(rank), atol=1e-9) and np.allclose(axes * values @ axes.T, matrix, atol=1e-13)


def vectors_frame(spark, rows):
    return spark.createDataFrame([(i, v, 1, "y") for i, v in rows], "vec_id long, embedding array<float>, n int, x string")


def test_whitened_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(400, 6)) * [5, 4, 3, 2, 1, 0.5] + 3).astype(np.float32)
    vectors[100:300] = vectors[0]  # copies count once in the fit, but all have places
    odd = [None, [], [None] + [1.0] * 5, [float("nan")] * 6, [float("inf")] * 6, [1.0] * 5]
    rows = [*enumerate(vectors.tolist()), *((1000 + i, v) for i, v in enumerate(odd)), (None, vectors[1].tolist())]
    got = whitening.whiten(vectors_frame(spark, rows)).collect()
    assert {r.vec_id for r in got} == {*range(400), None} and len(got) == 4 * 401

    x = np.floor(256 * vectors.astype(float)).astype(int)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    place = {(r.vec_id, r.component): r for r in got}
    for c in range(1, 5):
        want = (x - sums / n) @ axes[:, -c] / np.sqrt(values[-c])
        found = np.array([place[i, c].whitened for i in range(400)])
        assert np.allclose(found * np.sign(found @ want), want, atol=1e-9)
        assert place[0, c].explained == pytest.approx(values[-c] / values.sum())
    assert all(place[i, 1].deviation == ((n * x[i] - sums) ** 2).sum() and place[i, 1].n == n for i in range(400))
    assert got[0].identity_error < 1e-9


def test_vectors_without_spread_have_no_places(spark):
    assert whitening.whiten(vectors_frame(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).count() == 0
    assert whitening.whiten(vectors_frame(spark, [])).count() == 0
    assert {r.component for r in whitening.whiten(vectors_frame(spark, [(1, [1.0, 2.0]), (2, [3.0, 2.0])])).collect()} == {1}
