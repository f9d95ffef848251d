import glob
import random
import zlib

from icebed.llm.resharding import balance_documents, reshard, transfers
from icebed.workspace import checkpoint_root


def test_affected_shards_are_written_with_their_texts(table, folder_of, spark):
    rows = [(k, None if k == 5 else "é" * (k * 37 % 200), f"s{k % 5}") for k in range(400)] + [(7, "again", "s1")]
    before = set(glob.glob(f"{checkpoint_root(spark)}/shards-*"))
    got = balance_documents(spark, folder_of(documents=table("doc_id long, text string, source string", rows))).collect()
    data = [(k, (t or "").encode()) for k, t, _ in rows]
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in got) == sorted((k, len(t) + 1, zlib.crc32(t)) for k, t in data)
    (path,) = set(glob.glob(f"{checkpoint_root(spark)}/shards-*")) - before
    written = spark.read.parquet(path).select("document.*", "shard", "slot").collect()
    assert sorted(map(str, (tuple(r)[:3] for r in written))) == sorted(map(str, rows))
    assert {(r.doc_id, r.shard, r.slot) for r in written} == {(r.doc_id, r.shard, r.slot) for r in got}
    for k in range(16):
        slots = sorted(r.slot for r in got if r.shard == k)
        assert slots == list(range(len(slots)))


def test_empty_table(table, folder_of, spark):
    assert balance_documents(spark, folder_of(documents=table("doc_id long, text string, source string", []))).count() == 0


def fewest(sizes, capacities):
    """Bytes that cannot stay: what an old shard holds beyond the new capacity of the same number."""
    return sum(max(0, n - (capacities[i] if 0 <= i < len(capacities) else 0)) for i, n in sizes.items())


def test_transfers_fill_the_capacities_and_move_the_fewest_bytes():
    rng = random.Random(12)
    for _ in range(300):
        sizes = {i: rng.randrange(1, 50) for i in rng.sample(range(-1, 8), rng.randrange(1, 8))}
        cuts = sorted(rng.randrange(sum(sizes.values()) + 1) for _ in range(rng.randrange(6)))
        capacities = [b - a for a, b in zip([0, *cuts], [*cuts, sum(sizes.values())])]
        flow = transfers(sizes, capacities)
        assert all(sum(n for (i, _), n in flow.items() if i == k) == size for k, size in sizes.items())
        assert all(sum(n for (_, j), n in flow.items() if j == k) == size for k, size in enumerate(capacities))
        assert sum(n for (i, j), n in flow.items() if i != j) == fewest(sizes, capacities)


def test_shards_follow_their_shares_and_rows_stay_where_they_can(table, spark, tmp_path):
    rng = random.Random(13)
    rows = [(k, rng.choice((10, 100, 1000)) + rng.randrange(10), rng.choice((0, 0, 0, 1, 2, 5, None))) for k in range(5000)]
    shares = [2.0, 1.0, 1.0, 0.5]
    same, changed = reshard(table("id long, size long, old int", rows), str(tmp_path / "new"), "size", "old", shares, ["id"])
    got = [*same.collect(), *spark.read.schema(same.schema).parquet(str(tmp_path / "new")).collect()]
    assert sorted((r.id, r.size, r.old) for r in got) == rows and changed == [0, 1, 2, 3, 5]
    whole = sum(r[1] for r in rows)
    sizes = {i: sum(n for _, n, old in rows if (-1 if old is None else old) == i) for i in (-1, 0, 1, 2, 5)}
    for k, share in enumerate(shares):
        assert abs(sum(r.size for r in got if r.shard == k) - whole * share / sum(shares)) < 0.005 * whole
    moved = sum(r.size for r in got if r.old != r.shard)
    assert moved < fewest(sizes, [whole * x / sum(shares) for x in shares]) + 0.01 * whole


def test_shards_that_keep_their_rows_are_not_written(table, spark, tmp_path):
    rows = [(k, 7, k % 2 if k < 200 else 2 + k % 3) for k in range(500)]
    same, changed = reshard(table("id long, size long, old int", rows), str(tmp_path / "new"), "size", "old", [1.0, 1.0, 1.5, 1.5], ["id"])
    assert changed == [2, 3, 4] and {r.shard for r in same.collect()} == {0, 1}
    assert sorted(r.slot for r in same.where("shard = 1").collect()) == list(range(100))
