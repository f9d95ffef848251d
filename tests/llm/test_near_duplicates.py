import random

from icebed.llm.near_duplicates import duplicate_documents, near_duplicates
from icebed.sources.tables import read_table


def shingles(text, n):
    w = (text or "").encode().lower().split()
    return frozenset(tuple(w[i:i + n]) for i in range(len(w) - n + 1)) if len(w) >= n else frozenset([tuple(w)] if w else [])


def brute(rows, n):
    """Component of each document by comparing all pairs."""
    sets = {doc: shingles(text, n) for doc, text in rows}
    root = {doc: doc for doc in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    docs = sorted(sets)
    for i, a in enumerate(docs):
        for b in docs[i + 1:]:
            p, q = sets[a], sets[b]
            if 100 * min(len(p), len(q)) >= 80 * max(len(p), len(q)) > 0 and 100 * len(p & q) >= 80 * len(p | q):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {doc: (len(sets[doc]), find(doc)) for doc in docs}


def test_equals_brute_force_on_edited_copies(table):
    # Texts made up for the test: a few bases with more and more words changed.
    rng = random.Random(11)
    word = lambda: rng.choice("abcdefgh") + rng.choice("xyz") * rng.randrange(1, 9)
    rows = []
    for size in (1, 2, 3, 5, 8, 12, 30, 200):
        base = [word() for _ in range(size)]
        for k in range(25):
            edited = [word() if rng.random() < k / 250 else w for w in base]
            rows.append(" ".join(edited[:size - k % 3] if size > 4 else edited).replace("a", rng.choice("aA")))
    rows = list(enumerate([None, "", "  \t", "the", "the", "THE", *rows, " ".join(word() for _ in range(20000))]))
    docs = table("doc_id long, text string, n int, doc string, value int", [(*r, 1, "x", 2) for r in rows])
    for n in (2, 5):
        got = {r.doc: (r.n, r.component) for r in near_duplicates(docs, words=n).collect()}
        assert got == brute(rows, n)


def test_equals_brute_force_on_stored_tables(spark, sf_small, sf_mid, odd):
    for folder in (sf_small, sf_mid, odd):
        rows = [(r.doc_id, r.text) for r in read_table(spark, folder, "documents").collect()]
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in duplicate_documents(spark, folder).collect()}
        assert got == brute(rows, 2)


def test_empty_table(table):
    assert near_duplicates(table("doc_id long, text string", [])).count() == 0
