import zlib
from collections import Counter

from causeway.llm import sharding
from rows import ODD_TEXTS, documents, with_odd_columns


def test_slots_are_gapless_and_growth_moves_rows_only_to_the_new_shard(spark, monkeypatch):
    monkeypatch.setattr(sharding, "SLOTS_PER_BLOCK", 300)
    texts = [f"text {i % 700}" for i in range(4_000)]
    rows = sharding.shard_documents(documents(spark, texts)).collect()
    assert len(rows) == 4_000
    for shard in range(16):
        own = sorted(r.slot for r in rows if r.shard == shard)
        assert own == list(range(len(own))) and 150 < len(own) < 360
    moved = [r for r in rows if r.grown_shard != r.shard]
    assert {r.grown_shard for r in moved} == {16} and 150 < len(moved) < 330
    assert all(r.text_crc32 == zlib.crc32(texts[r.doc_id].encode()) and r.size == len(texts[r.doc_id]) + 1 for r in rows)


def test_shares_follow_weights_and_changes_stay_in_their_subtree(spark):
    keys = spark.range(20_000)
    before = [sharding.Shard(0, 0, 0), sharding.Shard(0, 1, 1), sharding.Shard(1, 0, 2, 2.0), sharding.Shard(1, 0, 3, 4.0)]
    after = [*before[:3], before[3]._replace(weight=8.0)]
    rows = sharding.place(sharding.place(keys, ["id"], before, "a"), ["id"], after, "b").collect()
    share = Counter(r.a for r in rows)
    for shard in before:
        assert abs(share[shard.shard] / 20_000 - shard.weight / 8) < 0.02
    moved = {(r.a, r.b) for r in rows if r.a != r.b}
    assert moved and all(b in (2, 3) for _, b in moved)  # only into the region that grew
    assert all(a != 3 for a, _ in moved)


def test_odd_rows(spark):
    docs = with_odd_columns(documents(spark, ODD_TEXTS), "shard", "slot", "law", "_block")
    repeated = docs.unionByName(docs).unionByName(docs.selectExpr("cast(null as long) doc_id", "* except (doc_id)"))
    rows = sharding.shard_documents(repeated).collect()
    assert len(rows) == 3 * len(ODD_TEXTS)
    assert {(r.size, r.text_crc32) for r in rows if r.doc_id == 0} == {(1, 0)}
    for shard in {r.shard for r in rows}:
        own = sorted(r.slot for r in rows if r.shard == shard)
        assert own == list(range(len(own)))
    assert sharding.shard_documents(docs.limit(0)).count() == 0
