import itertools
import random

from icebed.llm.toxicity import maximal_segments, score_documents


def test_segments_equal_recursive_definition():
    rng = random.Random(2)

    def split(scores, a, b):
        """The best segment of scores[a:b], then those left and right of it."""
        spans = [(-round(sum(scores[i:j]), 9), j - i, i, j) for i, j in itertools.combinations(range(a, b + 1), 2)]
        best = min(spans, default=(0,))
        if best[0] >= 0:
            return []
        return split(scores, a, best[2]) + [(best[2], best[3] - 1)] + split(scores, best[3], b)

    for _ in range(300):
        hits = {i: rng.uniform(0.1, 3) for i in range(14) if rng.random() < 0.4}
        got = maximal_segments(sorted(hits.items()), -0.5)
        assert [g[1:] for g in got] == split([hits.get(i, -0.5) for i in range(14)], 0, 14)


# Texts, toxic words and labels are made up for the test.
def test_held_out_texts_and_odd_rows(table, folder_of):
    rng = random.Random(4)
    plain = [f"word{i}" for i in range(60)]
    rows, labels = [], []
    for i in range(600):
        words, toxic = [rng.choice(plain) for _ in range(rng.randrange(5, 80))], int(i % 4 == 0)
        if toxic:
            words[2:2] = ["Grumble" + rng.choice("abcd") + ",", "FROMPISH!"]
        rows.append((i, " ".join(words), "x"))
        labels.append((i, toxic))
    rows += [(1000, None, None), (1001, "", "x"), (1002, rows[0][1], "x"), (1003, "word1 " * 30000, "x")]
    labels += [(1000, None), (1001, 1), (1002, 1), (5000, 1)]
    docs = table("doc_id long, text string, score string", rows)
    folder = folder_of(documents=docs, labels=table("doc_id long, toxic int", labels))
    got = {r.doc_id: r for r in score_documents(docs.sparkSession, folder).collect()}
    assert len(got) == len(rows)
    assert all(got[i].predicted == t for i, t in labels[:600]) and any(got[i].held_out for i in range(600))
    assert {got[i].predicted for i in (1000, 1001, 1003)} == {0} and got[1002].score == got[0].score
    assert [(s.first, s.last) for s in got[4].segments] == [(2, 3)]
    unlabelled = folder_of(documents=docs, labels=table("doc_id long, toxic int", []))
    assert {r.score for r in score_documents(docs.sparkSession, unlabelled).collect()} == {0.0}


def test_scan_takes_linear_time():
    # Totals that keep falling leave every segment open for those behind it.
    def steps(n):
        class Counted(float):
            calls = 0

            def __add__(self, other):
                return Counted(float(self) + other)

            __radd__ = __add__

            def __ge__(self, other):
                Counted.calls += 1
                return float(self) >= other

        found = maximal_segments([(10 * i, Counted(1.0)) for i in range(n)], -0.5)
        assert len(found) == n
        rising = maximal_segments([(i * (i + 1) // 2, Counted(1.0 + i % 3)) for i in range(n)], -0.5)
        assert rising == sorted(rising, key=lambda s: s[1])
        return Counted.calls

    assert steps(20_000) <= 11 * steps(2_000) + 100
