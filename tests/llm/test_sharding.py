"""Tests for slot maps, slot map versioning and shard assignment."""

from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from pricelake.llm import queries
from pricelake.llm.sharding import SlotLoads, SlotMap, shard_documents, write_shards
from tests.llm.made_up import EDGE_CASE_TEXTS, make_documents_df, generate_text


def assert_balanced_and_contiguous(rows, num_shards, tolerance):
    sizes = Counter()
    for row in rows:
        assert row["size"] == len((row.text or "").encode()) + 16
        sizes[row.shard] += row["size"]
    assert sorted(sizes) == list(range(num_shards))
    assert max(sizes.values()) <= (1 + tolerance) * min(sizes.values())
    for shard, count in Counter(row.shard for row in rows).items():
        assert sorted(row.position for row in rows if row.shard == shard) == list(
            range(count)
        )


def test_rebalancing_keeps_data_movement_near_minimum():
    sizes = np.random.RandomState(0).randint(500, 1500, 8192)
    loads = SlotLoads(sizes, sizes)
    initial_map = SlotMap.balanced(loads, 40)
    assert (initial_map.rebalanced(loads, 40).shard_of == initial_map.shard_of).all()
    for num_shards in (39, 41):
        rebalanced_map = initial_map.rebalanced(loads, num_shards)
        shard_sizes = np.bincount(rebalanced_map.shard_of, sizes)
        assert rebalanced_map.version == 2 and len(shard_sizes) == num_shards
        assert np.ptp(shard_sizes) <= 0.01 * shard_sizes.mean()
        assert (
            sizes[rebalanced_map.shard_of != initial_map.shard_of].sum()
            <= 1.1 * sizes.sum() / 40
        )


def test_slot_map_versions_and_shards_round_trip(spark, as_if_large, tmp_path):
    texts = (
        [generate_text(n, n % 50) for n in range(2000)]
        + [generate_text(0, 30)] * 1000
        + EDGE_CASE_TEXTS
    )
    rows = [*enumerate(texts), (None, "a"), (None, None), (5, texts[5]), (5, "other")]
    docs_df = make_documents_df(spark, rows, "shard position slot first")
    maps_dir = str(tmp_path / "maps")
    before = shard_documents(docs_df, 6, maps_dir, slots=1024).collect()
    resharded_df = shard_documents(docs_df, 7, maps_dir)
    write_shards(resharded_df, str(tmp_path / "shards"))
    after = spark.read.parquet(str(tmp_path / "shards")).collect()

    assert_balanced_and_contiguous(before, 6, 0.011)
    assert_balanced_and_contiguous(after, 7, 0.011)
    assert Counter(
        (row.doc_id, row.text) for row in after if row.slot == "mine"
    ) == Counter(rows)
    old_map = SlotMap.load(spark, maps_dir, 1)
    new_map = SlotMap.load(spark, maps_dir)
    assert all(row.shard == old_map.shard_of[row.virtual_slot] for row in before)
    assert all(row.shard == new_map.shard_of[row.virtual_slot] for row in after)
    with pytest.raises(FileExistsError):
        old_map.save(spark, maps_dir)


@pytest.mark.parametrize("rows", [[], [(1, "x" * 3_000_000), (2, None)]])
def test_fewer_rows_than_shards(spark, tmp_path, rows):
    sharded_df = shard_documents(
        make_documents_df(spark, rows), 5, str(tmp_path)
    ).select("shard", "position")
    assert sorted(sharded_df.collect()) == [(shard, 0) for shard in range(len(rows))]


def test_shard_assignments_on_sample_tables(spark, sample_tables):
    docs_df = queries.read_table(spark, sample_tables, "documents")
    assignments_df = queries.shard_assignments(spark, sample_tables).withColumnRenamed(
        "slot", "position"
    )
    rows = assignments_df.join(docs_df, "doc_id").collect()
    assert len(rows) == docs_df.count()
    assert all(row.text_crc32 == crc32(row.text.encode()) for row in rows)
    assert_balanced_and_contiguous(rows, 40, 0.011)
