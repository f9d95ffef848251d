import random

import pytest

from icebed.llm import secrets

# All keys, passwords and texts in this file are made up for the tests.
LETTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"


def made_up_key(rng, n=32):
    return "x7Q" + "".join(rng.choice(LETTERS) for _ in range(n - 3))


@pytest.fixture(scope="module")
def corpus(spark):
    rng, words = random.Random(8), ["surface", "measure", "order", "glacier", "number", "under", "station", "report"]
    rows, keys = [], {}
    for i in range(400):
        line = " ".join(rng.choice(words) for _ in range(30))
        if i % 4 == 0:
            keys[i] = made_up_key(rng)
            line += f" api_key = \"{keys[i]}\" " + rng.choice(words)
        elif i % 4 == 1:
            line += f" order {rng.randrange(10**17, 10**18)} under report/{'-'.join(rng.choices(words, k=3))}2"
        rows.append((i, line))
    return rows, keys


def test_values_of_secret_names_are_candidates_whatever_their_form():
    values = lambda text: [text[a:b] for a, b in secrets.candidate_spans(text)]
    assert values('password = "Tr0ub4dor&3"; pwd: x') == ["Tr0ub4dor&3", "x"]
    assert values("{'access_key': 'é'} token=>abc,") == ["é", "abc"]
    assert values("db_password=0123456789abcdefgh; 0123456789abcdefgh") == ["0123456789abcdefgh"] * 2
    assert values("my secret plan: none, a token of it") == []
    assert secrets.describe("pwd=é", 4, 5, {}, secrets.transition_model({}))[0] == 1.0


def test_finds_and_removes_secrets_and_survives_odd_rows(table, corpus):
    rows, keys = corpus
    odd = [(1000, None), (1001, ""), (1002, "\t\n"), (1003, rows[0][1]), (1004, "glacier " * 40000 + rows[4][1]), (1005, "İ pwd='ß'")]
    docs = table("doc_id long, text string, features int, label string", [(*r, 1, "x") for r in rows + odd])
    found = secrets.scan_secrets(docs, ["doc_id"]).checkpoint()
    secret = {(r.doc_id, r.value) for r in found.where("secret").collect()}
    want = {*keys.items(), (1003, keys[0]), (1004, keys[4])}
    assert want <= secret and {d for d, _ in secret - want} <= {1005}
    clean = {r.doc_id: r for r in secrets.redact(docs, found, "doc_id").collect()}
    assert len(clean) == len(rows + odd) and clean[1000].text is None and clean[1].text == rows[1][1]
    assert clean[0].text == rows[0][1].replace(keys[0], secrets.MARKER) and clean[1004].text.count(secrets.MARKER) == 1


def test_quality_on_held_out_findings(table, corpus):
    docs = table("doc_id long, text string", corpus[0])
    candidates = secrets.find_candidates(docs, ["doc_id"], secrets.corpus_dictionary(docs)).checkpoint()
    got = {r.evidence: r for r in secrets.held_out_quality(secrets.seed_findings(candidates)).collect()}
    assert got[True].secrets == got[False].secrets > 0
    assert min(got[True].precision, got[True].recall, got[False].precision, got[False].recall) >= 0.9


def test_empty_and_candidate_free_tables(table):
    for rows in ([], [(1, "plain words only")], [(1, "order 123456789012345678")]):
        found = secrets.scan_secrets(table("doc_id long, text string", rows), ["doc_id"])
        assert found.where("secret").count() == 0


def test_dictionary_holds_the_words_that_make_up_the_corpus(table):
    docs = table("doc_id long, text string", [(1, "glacier " * 990), (2, "of the ice " * 50), (3, " ".join(f"q{c}uartz" for c in "abcdefghij"))])
    assert secrets.corpus_dictionary(docs) == {"glacier": 990}
    assert secrets.corpus_dictionary(docs.limit(0)) == {}
