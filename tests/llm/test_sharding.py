"""Shards of tables where many texts have copies."""

import pytest

from meterline.llm import sharding


@pytest.mark.parametrize("grouped", [5000, 9990])
def test_groups_stay_whole_while_shards_have_room(spark, grouped):
    rows = [(i, f"text {i // 5 if i < grouped else i}") for i in range(10_000)]
    placed = sharding.shard_rows(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    shards, slots = {}, {}
    for r in placed:
        slots.setdefault(r.shard, set()).add(r.slot)
        if r.doc_id < grouped:
            shards.setdefault(r.doc_id // 5, set()).add(r.shard)
    assert [slots[s] for s in range(40)] == [set(range(250))] * 40
    cut = sum(len(s) > 1 for s in shards.values())
    assert cut == 0 if grouped == 5000 else cut < 40
