"""Url rules against SQL, and embedding links against all pairs."""

import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest

from ledgerframe.llm import embeddings, url_filter
from tests.helpers import duckdb_rows


def test_url_rules_like_sql(spark, tmp_path):
    urls = [
        None, "", "no scheme", "http://NET", "http://net/", "https://a.Example.NET/en/x?y", "http://example.net/en", "ftp://x.org/fr/#a",
        "http://xorg/fr/", "http://example.com/de/", "http://a.b.example.com/de/q", "http://example.com?/de/", "x://y://net/",
    ]
    pages = spark.createDataFrame([(i, u, "path") for i, u in enumerate(urls * 2)], "page_id long, url string, host string")
    pages.toPandas().to_parquet(tmp_path / "pages.parquet")
    got = url_filter.judge_urls(pages, url_filter.BLOCK, url_filter.ALLOW).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, duckdb_rows(str(tmp_path), url_filter.URL_VERDICTS_SQL)))


def test_cascade_is_exact(spark):
    keys = np.random.default_rng(1).integers(-(2**62), 2**62, (5000, 2))
    universe = spark.createDataFrame(pa.table({"h1": keys[:, 0], "h2": keys[:, 1]}).to_pandas())
    levels = url_filter.build_cascade(universe, len(keys), keys[:300])
    assert (url_filter.in_cascade(levels, keys) == (np.arange(5000) < 300)).all() and len(levels) > 1


def plain_verdict(url, block, allow):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.split("[/?#]", rest)[0].translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))
    path = re.split("[?#]", rest[len(host) :])[0]
    fits = []
    for rule in {*block, *allow}:
        of, start = rule.split("/", 1)
        if (host == of or host.endswith("." + of)) and path.startswith("/" + start):
            fits.append((len(rule), rule))
    rule = max(fits)[1] if fits else None
    return rule, "block" if rule in block else "allow"


def test_urls_like_plain_rules(spark):
    """Many rules, so that urls without a key for a rule would pass some filter by chance."""
    rng = random.Random(3)
    hosts = [f"h{i}.{top}" for i in range(40) for top in ("x", "y.z")]
    block = [f"{h}/" for h in hosts[:60:2]] + ["r4.b4.c/", "z4.y/"]
    allow = [f"{h}/a{i % 3}/" for i, h in enumerate(hosts[:60:3])]
    urls = [None, "http://x", "http://", "http://c/", "https://r4.b4.c", "http://w.Z4.y/a?b"]
    urls += [f"http://{rng.choice(['', 'sub.'])}{rng.choice(hosts)}/{rng.choice(['', 'a0/', 'a1/b', 'a2'])}" for _ in range(400)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = url_filter.judge_urls(pages, block, allow).collect()
    assert {r.page_id: (r.rule, r.verdict) for r in got} == {i: plain_verdict(url, block, allow) for i, url in enumerate(urls)}


@pytest.mark.parametrize("sizes", [{}, {"shard": 500 * 128, "block": 700 * 128}])  # one graph for each label, or several
def test_links_like_all_pairs(spark, sizes):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 16))
    vectors = centres[rng.integers(0, 40, 1500)] + rng.normal(size=(1500, 16)) * 0.12
    vectors[700:760] = vectors[700]  # exact copies
    labels = np.where(np.arange(1500) < 1300, 1, 2)
    rows = [(i, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(vectors, labels))]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16]
    rows += [(1500 + i, v, 1) for i, v in enumerate(odd)] + [(1505, vectors[0].tolist(), None)]
    got = {r.vec_id: r for r in embeddings.link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), **sizes).collect()}

    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (np.einsum("id,jd->ij", unit, unit) >= 0.98) & (labels[:, None] == labels)
    component = np.arange(1500)
    while (new := np.where(near, component, 1500).min(axis=1)).tolist() != component.tolist():
        component = new
    assert [got[i].n_links for i in range(1500)] == (near.sum(axis=1) - 1).tolist()
    assert [got[i].component_id for i in range(1500)] == component.tolist()
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(1500, 1506))
