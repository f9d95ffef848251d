import hashlib
import random
import re

import pytest

from icebed.llm.exact_duplicates import duplicate_documents, exact_duplicates, split_buckets
from icebed.sources.tables import read_table


def brute(rows):
    groups = {}
    for doc, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc))
    return {doc: (min(same)[1], len(same), hashlib.sha256(body.encode()).hexdigest()) for body, same in groups.items() for _, doc in same}


def rows():
    """Texts made up for the test: many copies of a few, with other blanks between the words."""
    rng = random.Random(3)
    words = [["é", "a b", "xy", " ", "😀"][:k % 6] for k in range(40)]
    texts = [rng.choice((" ", "\n", "\t \x0b", "")).join(rng.choice(words)) for _ in range(600)]
    return list(enumerate([None, "", " \r\n", "a b", "ab", "long " * 50000, *texts]))


@pytest.mark.parametrize("key_bits", [63, 2, 0])
def test_equals_brute_force_even_when_keys_collide(table, key_bits):
    docs = table("doc_id long, text string, entry int, key string, doc int", [(*r, 1, "x", 2) for r in rows()]).repartition(7)
    got = {r.doc: (r.keep, r.copies, r.digest) for r in exact_duplicates(docs, bucket_bytes=500, key_bits=key_bits).collect()}
    assert got == brute(rows())


def test_equals_brute_force_on_stored_tables(spark, sf_small, sf_mid, odd):
    for folder in (sf_small, sf_mid, odd):
        stored = [(r.doc_id, r.text) for r in read_table(spark, folder, "documents").collect()]
        got = duplicate_documents(spark, folder).collect()
        assert {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in got} == brute(stored)
        assert all(r.kept == (r.doc_id == r.keep_id) for r in got)


def test_repeated_rows_and_empty_table(table):
    twice = table("id string, text string", [("b", "x y"), ("b", "x y"), ("a", "xy")])
    assert sorted((r.doc, r.keep, r.copies) for r in exact_duplicates(twice, "id").collect()) == [("a", "b", 3), ("b", "b", 3), ("b", "b", 3)]
    assert exact_duplicates(table("doc_id long, text string", [])).count() == 0


def test_only_overfull_buckets_are_split():
    assert split_buckets({}, 3, 10) == (0, [0])
    assert split_buckets({0: 5, 7: 5}, 3, 10) == (0, [0])
    depth, directory = split_buckets({0: 9, 1: 9, 6: 1}, 3, 10)
    # The lower half is split down to single prefixes; the upper half stays one bucket.
    assert depth == 3 and len(set(directory[4:])) == 1 and directory[0] != directory[1]
    rng = random.Random(1)
    sizes = {k: rng.randrange(100) for k in range(256)}
    depth, directory = split_buckets(sizes, 8, 400)
    held = {}
    for k, n in sizes.items():
        held[directory[k >> (8 - depth)]] = held.get(directory[k >> (8 - depth)], 0) + n
    assert max(held.values()) <= 400 and len(held) < 130
