import hashlib
import random

import pytest

from icebed.llm.periodic_runs import lyndon_words, periodic_runs, run_report, word_runs


def brute_runs(seq, shortest, repeats):
    """Every run, by trying all periods at all places."""
    n, found = len(seq), {}
    for p in range(1, n // repeats + 1):
        a = 0
        while a + p < n:
            b = a + p
            while b < n and seq[b] == seq[b - p]:
                b += 1
            if b - a >= max(shortest, repeats * p):
                found.setdefault((a, b - a), p)  # the smallest period comes first
            a = b - p + 1
    return sorted((a, n, p) for (a, n), p in found.items())


def sequences():
    rng = random.Random(5)
    for _ in range(1500):
        letters = rng.choice((1, 2, 3, 5))
        parts = []
        for _ in range(rng.randrange(5)):
            unit = [rng.randrange(letters) for _ in range(rng.randrange(1, 9))]
            parts += unit * rng.randrange(1, 7) + unit[:rng.randrange(4)]
        yield parts + [rng.randrange(letters) for _ in range(rng.randrange(6))]


def test_lyndon_words_equal_brute_force():
    for seq in sequences():
        length, group = lyndon_words(seq)
        words = [tuple(seq[i:i + k]) for i, k in enumerate(length)]
        for i in range(len(seq)):
            end = next((j for j in range(i + 1, len(seq)) if seq[j:] < seq[i:]), len(seq))
            assert length[i] == end - i
        assert len(set(group)) == len(set(words)) == len(set(zip(group, words)))


def test_runs_equal_brute_force():
    for seq in sequences():
        for shortest, repeats in ((3, 3), (8, 3), (12, 4)):
            assert word_runs(seq, shortest, repeats) == brute_runs(seq, shortest, repeats)


def rows():
    """Texts made up for the test: prose with and without repeated phrases."""
    rng = random.Random(8)
    out = [None, "", " \t\n", "one", "no " * 23, "no " * 24, "No no " * 12, " na na" * 30, "x " * 30000]
    for k in range(150):
        words = [f"w{rng.randrange(1 + k)}" for _ in range(rng.randrange(200))]
        for _ in range(k % 4):
            at, unit = rng.randrange(len(words) + 1), [f"w{rng.randrange(9)}" for _ in range(rng.randrange(1, 30))]
            words[at:at] = unit * rng.randrange(2, 9) + unit[:rng.randrange(9)]
        out.append(rng.choice((" ", "\n", " \x0b")).join(words))
    return list(enumerate(out))


def test_documents_equal_brute_force(table):
    docs = table("doc_id long, text string, runs int, doc string", [(*r, 1, "x") for r in rows()])
    got = {r.doc: r for r in periodic_runs(docs).collect()}
    assert len(got) == len(rows())
    for doc, text in rows():
        words = (text or "").encode().split()
        runs = brute_runs(words, 24, 3) if len(set(words)) > 1 else [(0, len(words), 1)] * (len(words) >= 24)
        gone = {i for a, n, p in runs for i in range(a + p, a + n)}
        assert [tuple(r) for r in got[doc].runs] == runs
        assert got[doc].n_words == len(words)
        assert got[doc].collapsed.encode() == b" ".join(w for i, w in enumerate(words) if i not in gone)


def test_report_takes_the_run_with_most_periods(table):
    text = " ".join(["a"] * 24 + ["b", "c"] * 24 + ["d"] * 24)
    twice = table("doc_id long, text string", [(1, text), (1, text), (2, None)])
    one, again, none = sorted(run_report(twice).collect(), key=lambda r: r.doc_id)
    assert one == again
    assert (one.n_runs, one.start, one.length, one.period, one.exponent_milli) == (3, 0, 24, 1, 24000)
    assert one.runs_sha256 == hashlib.sha256(b"0,24,1\n24,48,2\n72,24,1\n").hexdigest()
    assert one.collapsed_sha256 == hashlib.sha256(b"a b c d").hexdigest()
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(none)[1:] == (0, None, None, None, None, empty, empty)


def test_empty_table_and_bad_parameters(table):
    none = table("doc_id long, text string", [])
    assert run_report(none).count() == 0
    with pytest.raises(ValueError):
        periodic_runs(none, repeats=2)
