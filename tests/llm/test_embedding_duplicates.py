import numpy as np

from icebed.llm import embedding_duplicates as module
from icebed.llm.embedding_duplicates import duplicate_embeddings, embedding_duplicates
from icebed.sources.tables import read_table


def brute(rows):
    """(links, component) of each vector by comparing all pairs."""
    good = [r for r in rows if r[2] is not None and r[1] and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])]
    out = {r[0]: [0, r[0]] for r in rows}
    for kind in {(r[2], len(r[1])) for r in good}:
        part = sorted((r for r in good if (r[2], len(r[1])) == kind), key=lambda r: r[0])
        x = np.array([r[1] for r in part], np.float64)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        near = x @ x.T >= 0.93
        group = np.arange(len(part))
        while True:
            new = np.array([group[row].min() for row in near])
            if (new == group).all():
                break
            group = new
        for k, r in enumerate(part):
            out[r[0]] = [int(near[k].sum()) - 1, part[group[k]][0]]
    return out


def recall(got, want):
    whole = sum(w[0] for w in want.values())
    return sum(min(got[k][0], want[k][0]) for k in want) / whole if whole else float(not any(g[0] for g in got.values()))


def test_clusters_copies_and_odd_vectors(table):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 24))
    rows = []
    for i in range(3000):
        c = 0 if i % 5 == 0 else i % 40  # one group is much larger than any beam
        rows.append((i, (centres[c] + rng.normal(size=24) * 0.15).tolist(), i % 2))
    rows += [(4000 + i, rows[7][1], 1) for i in range(300)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0] * 24, [nan] * 24, [inf] + [1.0] * 23, [None] + [1.0] * 23, [1.0] * 3, [1.0] * 3]
    rows += [(5000 + i, v, 1) for i, v in enumerate(odd)] + [(6000, rows[7][1], None)]
    got = {r.k: (r.n_links, r.component) for r in embedding_duplicates(
        table("k long, v array<double>, l int, id string", [(*r, "x") for r in rows]), "k", "v", "l").collect()}
    want = brute(rows)
    assert set(got) == set(want) and all(got[k][0] <= want[k][0] for k in want)
    assert recall(got, want) > 0.99 and np.mean([got[k][1] == want[k][1] for k in want]) > 0.99


def test_large_label_is_looked_up_in_bounded_blocks(table, monkeypatch):
    monkeypatch.setattr(module, "SHARD_ROWS", 100)
    rng, sizes, deal = np.random.default_rng(2), [], module.look_up_jobs

    def counted(dealt):
        jobs = deal(dealt)
        sizes.extend(r["count"] for r in jobs.groupBy("kind", "target", "block").count().collect())
        return jobs

    monkeypatch.setattr(module, "look_up_jobs", counted)
    centres = rng.normal(size=(300, 24))
    rows = [(i, (centres[i % 300] + rng.normal(size=24) * 0.15).tolist(), 1) for i in range(1500)]
    got = {r.k: (r.n_links, r.component) for r in embedding_duplicates(table("k long, v array<double>, l int", rows), "k", "v", "l").collect()}
    want = brute(rows)
    assert max(sizes) < 1.5 * (1 + module.BLOCK_SHARDS) * 100
    assert recall(got, want) > 0.99 and np.mean([got[k][1] == want[k][1] for k in want]) > 0.99


def test_stored_tables(spark, sf_mid, odd):
    for folder in (sf_mid, odd):
        rows = [(r.vec_id, r.embedding, r.label) for r in read_table(spark, folder, "embeddings").collect()]
        got = {r.vec_id: (r.n_links, r.component_id) for r in duplicate_embeddings(spark, folder).collect()}
        assert recall(got, brute(rows)) > 0.99


def test_empty_table(table):
    assert embedding_duplicates(table("k long, v array<float>, l int", []), "k", "v", "l").count() == 0
