import random
from collections import Counter

import pytest

from icebed.llm.spelling_variants import LETTERS, merged_lists, near_words, spelling_variants


LOWER = {k: k + 32 for k in range(65, 91)}


def edits(word, letters):
    """Every other word at edit distance one."""
    out = {word[:i] + word[i + 1:] for i in range(len(word))}
    for i in range(len(word) + 1):
        out |= {word[:i] + c + word[i:] for c in letters} | {word[:i] + c + word[i + 1:] for c in letters if i < len(word)}
    return out - {word}


def brute(texts):
    counts = Counter(w for t in texts for w in LETTERS.findall((t or "").translate(LOWER)))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    letters, form, out = sorted(set("".join(counts))), {}, {}
    near = {w: sorted((-counts[x], x) for x in edits(w, letters) if x in counts) for w in counts}
    for w, found in near.items():
        if found and -found[0][0] >= 2 * counts[w]:
            form[w] = found[0][1]
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        out[w] = (form.get(w), root, n, len(near[w]), counts.get(form.get(w)))
    return out


def test_near_words_share_a_list():
    rng = random.Random(2)
    word = lambda n: "".join(rng.choice("abé") for _ in range(n))
    for _ in range(300):
        extended = {word(2) for _ in range(rng.randrange(9))}
        one = word(rng.choice((5, 6, 7, 8, 63, 64, 65, 130)))
        for other in edits(one, "abéz"):
            assert merged_lists(one, extended) & merged_lists(other, extended)


def texts():
    """Words made up for the test, many with slips, and chains of ever rarer variants."""
    rng = random.Random(4)
    base = ["".join(rng.choice("aeinorsté×") for _ in range(rng.randrange(4, 12))) for _ in range(60)]
    out = [None, "", "1234 --", "Ab " * 5, " ".join(["chain"] * 48 + ["chains"] * 24 + ["chainss"] * 12 + ["chainsss"] * 6 + ["Chainssss"] * 3)]
    for _ in range(200):
        words = [rng.choice(base[:rng.randrange(1, 61)]) for _ in range(60)]
        out.append(rng.choice((" ", "1", "-")).join(rng.choice(sorted(edits(w, "aE"))) if rng.random() < 0.3 else w for w in words))
    return [*out, "letters" * 100, *["letters" * 100 + "x"] * 3]


def test_equals_brute_force(table):
    docs = table("text string, word string, n int", [(t, "x", 1) for t in texts()])
    got = {r.word: tuple(r)[1:] for r in spelling_variants(docs).collect()}
    assert got == brute(texts())
    assert got["chainssss"][:2] == ("chainsss", "chain")


def test_large_tables_are_not_broadcast(table, capsys):
    docs = table("text string", [(t,) for t in texts()])
    spelling_variants(docs).explain()
    words = table("word string, n long", [("letter", 9), ("letters", 3)])
    near_words(words.checkpoint(), set()).explain()
    plans = capsys.readouterr().out
    assert plans.count("SortMergeJoin") == 3 and "Broadcast" not in plans


def test_empty_table_and_bad_parameters(table):
    none = table("text string", [])
    assert spelling_variants(none).count() == 0
    with pytest.raises(ValueError):
        spelling_variants(none, ratio=1)
