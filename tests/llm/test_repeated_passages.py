import hashlib
import random

from icebed.llm import repeated_passages
from icebed.llm.repeated_passages import deduplicate_documents
from icebed.sources.tables import read_table


def brute(rows):
    seen, out = set(), {}
    for doc, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(data[i:i + 100])
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        out[doc] = (len(data), sum(gone), sum(part != b"" for part in bytes(gone).split(b"\0")), hashlib.sha256(kept).hexdigest())
    return out


def test_equals_brute_force(table, folder_of, spark, sf_small, odd):
    rng = random.Random(9)
    word = lambda n: "".join(rng.choice("abé \n") for _ in range(n))
    shared = [word(n) for n in (60, 99, 100, 101, 180, 700)]
    # Texts made up for the test: shared passages, periodic texts and copies.
    rows = [(i, word(rng.randrange(150)) + rng.choice(shared) + word(rng.randrange(150)) + rng.choice(shared)) for i in range(80)]
    rows += [(100, None), (101, ""), (102, "ab" * 400), (103, "x" * 5000), (104, "y" + "ab" * 90), (105, rows[3][1]), (-7, rows[3][1])]
    built = folder_of(documents=table("doc_id long, text string, spans int", [(*r, 0) for r in rows]))
    for folder in (built, sf_small, odd):
        want = brute([(r.doc_id, r.text) for r in read_table(spark, folder, "documents").collect()])
        assert {r[0]: tuple(r[1:]) for r in deduplicate_documents(spark, folder).collect()} == want


def test_frequent_short_passage_between_different_words(table, folder_of, spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "SHARD_STRETCHES", 20)
    rng, by_digest, later = random.Random(4), [], repeated_passages.later_strings
    monkeypatch.setattr(repeated_passages, "later_strings", lambda found, scratch: by_digest.append(found.count()) or later(found, scratch))
    word = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    # Texts made up for the test: one line of 80 bytes between words that differ, or agree in some texts.
    line, near = word(80), [word(30) for _ in range(5)]
    rows = [(i, word(90) + (rng.choice(near) if i % 3 else word(30)) + line + word(90)) for i in range(150)]
    built = folder_of(documents=table("doc_id long, text string", rows))
    assert {r[0]: tuple(r[1:]) for r in deduplicate_documents(spark, built).collect()} == brute(rows)
    assert by_digest and by_digest[0] >= 150


def test_empty_table(table, folder_of, spark):
    assert deduplicate_documents(spark, folder_of(documents=table("doc_id long, text string", []))).count() == 0
