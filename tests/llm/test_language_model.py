import math
import zlib
from collections import Counter

import numpy as np

from icebed.llm import language_model
from icebed.llm.language_model import FREQUENT, Counts, Network, score_documents
from icebed.sources.tables import read_table


def expected(rows):
    split = {k: (t or "").encode().lower().split() + [None] for k, t in rows}
    train = Counter(w for k, ws in split.items() if zlib.crc32(str(k).encode()) % 7 != 2 for w in ws)
    n, v = sum(train.values()), len(train)
    return {k: (len(ws), sum(w in train for w in ws), n, sum(math.log10((train[w] + 1) / (n + v + 1)) for w in ws))
            for k, ws in split.items()}


def test_counts_base_score_and_held_out_gain(spark, sf_mid, odd):
    for folder in (sf_mid, odd):
        want = expected([(r.doc_id, r.text) for r in read_table(spark, folder, "documents").collect()])
        got = {r.doc_id: r for r in score_documents(spark, folder).collect()}
        assert set(got) == set(want)
        for k, (n, known, total, base) in want.items():
            r = got[k]
            assert (r.n_tokens, r.n_known, r.train_tokens) == (n, known, total) and abs(r.base_score - base) < 1e-6 * n + 1e-6
        held = [r for r in got.values() if r.held_out]
        assert sum(r.score for r in held) > sum(r.base_score for r in held) and all(r.score < 0 for r in held)


def small_network():
    rng = np.random.default_rng(0)
    frequent = rng.integers(1, 50, FREQUENT)
    return Network(Counts(np.zeros(1, np.uint64), np.zeros(1), np.zeros(1), frequent, np.ones((64, 2), np.int64), 1, 1))


def test_one_step_sums_to_one_and_streams_do_not_mix():
    net, symbols = small_network(), np.arange(FREQUENT + 64)
    h = np.random.default_rng(1).normal(size=(1, 32)).astype(np.float32)
    assert abs(np.exp(net.log_probability(np.repeat(h, len(symbols), 0), symbols)).sum() - 1) < 1e-4
    texts = [np.random.default_rng(k).integers(0, FREQUENT + 64, 1 + 37 * k % 301) for k in range(600)]
    ends = np.cumsum([0, *map(len, texts)])
    alone = [net.score(t, np.array([0, len(t)]))[0] for t in texts[:20]]
    assert np.allclose(net.score(np.concatenate(texts), ends)[:20], alone, rtol=1e-4)


def test_empty_table_and_texts(table, folder_of):
    docs = table("doc_id long, text string, score int", [(1, None, 0), (2, "", 0), (3, "A b a", 0)])
    got = {r.doc_id: r for r in score_documents(docs.sparkSession, folder_of(documents=docs)).collect()}
    assert [got[k].n_tokens for k in (1, 2, 3)] == [1, 1, 4] and got[1].score == got[2].score
    assert score_documents(docs.sparkSession, folder_of(documents=docs.limit(0))).count() == 0


def test_network_learns_from_every_training_document(table, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_TOKENS", 3000)
    # Each document has a word of its own, whose weights move only if the document is learned from; 0 is the end token.
    docs = table("doc_id long, text string", [(k, f"w{k} w{k} w{k}") for k in range(2000)])
    counts = language_model.gather_counts(language_model.count_words(docs, "text"))
    network = Network(counts)
    before = network.w["input"].copy()
    language_model.train_network(network, counts, docs, "doc_id", "text")
    moved = (network.w["input"] != before).any(1)
    assert moved[1:2001].all() and np.isfinite(network.w["input"]).all()
