"""Links embeddings of one label that point in nearly the same direction.

Vectors are dealt into shards of bounded size.  Each shard is indexed as a
hierarchical navigable small-world graph, and every vector of the label queries
every shard.  A beam search finds the neighbourhood, from where all vectors
within the limit are followed along the graph.  In each shard a part of the
queries is audited against a full scan, and the beam widens until none misses.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.components import components
from ledgerframe.llm.storage import staged

SHARD, BLOCK = 16 << 20, 64 << 20  # bytes of the vectors in a graph, and of the queries that a task puts to it
NEIGHBOURS = 12
AUDITED = 0.1


class Graph:
    """Unit vectors in layers; each layer keeps about a twelfth of the one below."""

    def __init__(self, vectors: np.ndarray, seed: int = 1):
        self.vectors = vectors
        heights = np.random.default_rng(seed).geometric(1 - 1 / NEIGHBOURS, len(vectors)) - 1
        self.order = np.argsort(-heights, kind="stable")  # tallest first, so that every layer starts at the same vector
        self.layers = []
        for height in range(int(heights.max()), -1, -1):
            self.layers.append(np.full((len(vectors), 2 * NEIGHBOURS), -1))
            self.made: list[tuple[int, int]] = []
            nodes, linked = self.order[heights[self.order] >= height], 1
            while linked < len(nodes):  # in doubling batches, each found through the graph so far
                batch = nodes[linked : 2 * linked]
                for node, near in zip(batch, self.search(vectors[batch], 2 * NEIGHBOURS)):
                    self._link(node, near[near >= 0])
                linked += len(batch)
        # The lowest layer's links as first made, in both directions. Layers drop
        # links to stay narrow; these still lead from any vector to those like it.
        a, b = np.array(self.made, np.int64).reshape(-1, 2).T
        a, b = np.append(a, b), np.append(b, a)
        self.around = np.split(b[np.argsort(a, kind="stable")], np.cumsum(np.bincount(a, minlength=len(vectors)))[:-1])

    def _diverse(self, node: int, near: np.ndarray, most: int) -> np.ndarray:
        """The nearest first, but none that lies nearer to one already taken than to the node."""
        near = near[np.argsort(-(self.vectors[near] @ self.vectors[node]), kind="stable")]
        to_node, among = self.vectors[near] @ self.vectors[node], self.vectors[near] @ self.vectors[near].T
        free, taken = np.ones(len(near), bool), []
        while len(taken) < most and free.any():
            taken.append(int(free.argmax()))
            free &= among[:, taken[-1]] <= to_node
            free[taken[-1]] = False
        return np.append(near[taken], np.delete(near, taken))[:most]

    def _link(self, node: int, near: np.ndarray) -> None:
        layer = self.layers[-1]
        chosen = self._diverse(node, near[near != node], NEIGHBOURS)
        layer[node, : len(chosen)] = chosen
        self.made += [(node, other) for other in chosen]
        for other in chosen:
            links = np.append(layer[other][layer[other] >= 0], node)
            if len(links) > layer.shape[1]:
                links = self._diverse(other, links, layer.shape[1])
            layer[other, : len(links)] = links

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """The nearest ``beam`` vectors that a search from the top layer reaches, -1 where fewer."""
        rows = np.arange(len(queries))[:, None]
        best = np.full((len(queries), 1), self.order[0])
        for layer in self.layers:
            # All that a layer finds are entries to the next, so that no island is missed.
            seen = np.zeros((len(queries), len(self.vectors) + 1), bool)
            seen[rows, best] = seen[:, -1:] = True  # the last column stands for no vector
            ids, near = np.full((len(queries), beam), -1), np.full((len(queries), beam), -np.inf)
            ids[:, : best.shape[1]] = best
            near[:, : best.shape[1]] = np.where(best < 0, -np.inf, np.einsum("qnd,qd->qn", self.vectors[best], queries))
            done = ids < 0
            while not done.all():
                active = np.flatnonzero(~done.all(axis=1))
                at = np.where(done[active], -np.inf, near[active]).argmax(axis=1)
                done[active, at] = True
                links = layer[ids[active, at]]
                new = ~seen[active[:, None], links]
                seen[active[:, None], links] = True
                close = np.where(new, np.einsum("qnd,qd->qn", self.vectors[links], queries[active]), -np.inf)
                all_ids, all_near = np.hstack([ids[active], np.where(new, links, -1)]), np.hstack([near[active], close])
                top = np.argsort(-all_near, axis=1, kind="stable")[:, :beam]
                ids[active], near[active] = np.take_along_axis(all_ids, top, 1), np.take_along_axis(all_near, top, 1)
                done[active] = np.take_along_axis(np.hstack([done[active], ~new]), top, 1)
            best = ids
        return best

    def within(self, query: np.ndarray, near: np.ndarray, least: float) -> np.ndarray:
        """All vectors at least so similar that links lead to from ``near`` or from those around it."""
        seen = np.zeros(len(self.vectors), bool)
        reached, found = near, [near[:0]]
        while len(reached):
            reached = np.concatenate([reached, *(self.around[i] for i in reached)])
            reached = np.unique(reached[~seen[reached]])
            seen[reached] = True
            reached = reached[self.vectors[reached] @ query >= least]
            found.append(reached)
        return np.concatenate(found)


def similar(vectors: np.ndarray, queries: np.ndarray, least: float) -> list[np.ndarray]:
    """For each query, the vectors of a shard whose cosine with it is at least ``least``; all have length 1."""
    graph, beam = Graph(vectors), 16
    audited = queries[np.random.default_rng(2).permutation(len(queries))[: max(50, int(AUDITED * len(queries)))]]
    truth = [int((vectors @ query >= least).sum()) for query in audited]

    def found(asked: np.ndarray) -> list[np.ndarray]:
        near = np.vstack([graph.search(asked[i : i + 1000], beam) for i in range(0, len(asked), 1000)])
        return [graph.within(q, n[n >= 0], least) for q, n in zip(asked, near)]

    # The audited queries alone find the beam, so that all others search once.
    while beam < len(vectors):
        if [len(f) for f in found(audited)] == truth:
            return found(queries)
        beam *= 2
    return [np.flatnonzero(vectors @ q >= least) for q in queries]  # a beam as wide as the shard sees all of it


def _forest(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """As few of the links as keep connected what all links connect."""
    root: dict[int, int] = {}

    def top(x: int) -> int:
        while root.setdefault(x, x) != x:
            root[x] = x = root[root[x]]
        return x

    kept = []
    for x, y in zip(a.tolist(), b.tolist()):
        if (p := top(x)) != (q := top(y)):
            root[max(p, q)] = min(p, q)
            kept.append((x, y))
    return kept


def link_embeddings(embeddings: DataFrame, least: float = 0.98, shard: int = SHARD, block: int = BLOCK) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each vector.

    ``n_links`` counts other vectors of the same label with a cosine of at least
    ``least``; ``component_id`` is the smallest vec_id reachable by links.  Vectors
    without label, null, zero, or with null or non-finite components link with
    nothing.  Rows that share a vec_id return one row each.  A label whose vectors
    fit in ``shard`` bytes is one graph, built once; larger ones have several, and
    each is built anew for every ``block`` bytes of queries.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("label").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = rows.where(finite & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    # Equal vectors are one, with a weight; so are vectors of other lengths kept apart.
    copies = usable.groupBy("label", F.size("embedding").alias("size"), "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("weight"))
    vectors = staged(copies, "vectors")
    totals = vectors.groupBy("label", "size").agg(F.count("*").alias("n"))
    dealt = vectors.join(totals, ["label", "size"])
    shards, blocks = (F.ceil(8 * F.col("size") * F.col("n") / most).cast("int") for most in (shard, block))
    place = F.xxhash64("id")
    key = ["label", "size", "shard", "block"]
    stored = dealt.withColumn("shard", F.pmod(place, shards)).withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1)))
    asking = dealt.withColumn("block", F.pmod(F.hash("id"), blocks)).withColumn("shard", F.explode(F.sequence(F.lit(0), shards - 1)))

    def unit(table: pa.Table) -> np.ndarray:
        flat = table["embedding"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
        flat = flat / np.abs(flat).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
        return flat / np.sqrt((flat * flat).sum(axis=1, keepdims=True))

    def ask(stored: pa.Table, queries: pa.Table) -> pa.Table:
        ids, weights, asked = (t.to_numpy() for t in (stored["id"], stored["weight"], queries["id"]))
        found = similar(unit(stored), unit(queries), least) if len(ids) and len(asked) else [np.zeros(0, int)] * len(asked)
        number = [int(weights[f].sum()) for f in found]
        forest = _forest(np.repeat(asked, [len(f) for f in found]), ids[np.concatenate([*found, np.zeros(0, int)]).astype(int)])
        a, b = np.array(forest, np.int64).reshape(-1, 2).T
        nothing = [None] * len(a)
        return pa.table({"a": pa.array(np.append(asked, a)), "b": pa.array([None] * len(asked) + b.tolist(), pa.int64()), "n": pa.array(number + nothing, pa.int64())})

    columns = [*key, "id", "weight", "embedding"]
    stored, asking = stored.select(columns).toDF(*columns), asking.select(columns).toDF(*columns)  # columns of their own
    grouped = stored.groupBy(key).cogroup(asking.groupBy(key))
    answers = staged(grouped.applyInArrow(ask, "a long, b long, n long"), "vector-links")
    links = answers.where("n IS NOT NULL").groupBy("a").agg((F.sum("n") - 1).alias("n_links"))
    groups = components(answers.where("b IS NOT NULL").select("a", "b"))

    known = usable.join(vectors, ["label", "embedding"]).select("vec_id", "id").distinct()
    known = known.join(links, known["id"] == links["a"]).join(groups, known["id"] == groups["node"], "left")
    known = known.select(F.col("vec_id").alias("__id"), "n_links", F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "vec_id")
    return rows.join(known, rows["vec_id"] == F.col("__id"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept")
    )
