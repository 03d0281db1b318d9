"""Tests for packed shuffle payloads and the entity blocks that receive rating lists in them."""

import numpy as np
import pyarrow as pa
import pytest

from reelward.operators import parcels
from reelward.operators.collaborative.blocks import EntityBlocks, TaskLimits
from reelward.operators.collaborative.kernels import arrays, shipping
from reelward.sources.workspace import materialize


@pytest.mark.parametrize(
    "values",
    [
        [-128, 127],
        [128, 0],
        [2**31, -(2**63)],
        [0.5, np.nan, 5.0],
        [0.1, 4.5],
        [1e300, np.inf],
    ],
)
def test_packing_is_lossless(values):
    values = np.array(values)
    ones = np.ones(1, values.dtype)
    payloads = [
        parcels.pack({"a": ones, "b": parcels.narrowed(array)})
        for array in (ones, values)
    ]
    unpacked = parcels.upcast_to_64_bit(parcels.concat_packed_arrays(payloads, "b"))
    np.testing.assert_array_equal(unpacked, np.append(ones, values), strict=True)


@pytest.mark.parametrize("scale", [1, -1, 2**60])
def test_group_by_handles_negative_and_large_keys(scale):
    keys = np.array([3, 0, 3, 1, 0, 3]) * scale
    group_ids, unique_indices = arrays.group_by(keys)
    assert list(keys[unique_indices]) == sorted(set(keys)) and list(
        keys[unique_indices][group_ids]
    ) == list(keys)


def test_replicated_ratings_use_under_five_bytes_each():
    rng = np.random.default_rng(1)
    rating_lists = {
        "context": np.arange(500),
        "other": list(rng.integers(1_000_000, size=(500, 80))),
        "rating": list(rng.integers(1, 11, (500, 80)) / 2),
        "blocks": [[0, 1, 2]] * 500,
    }
    packed = pa.Table.from_batches(shipping.send_lists([pa.record_batch(rating_lists)]))
    assert packed["block"].to_pylist() == [0, 1, 2] and packed.nbytes < 5 * 3 * 500 * 80


def test_small_chunks_do_not_increase_task_count(spark):
    ratings = materialize(
        spark.range(6_000).selectExpr("id div 10 AS entity", "id % 97 context")
    )

    def count_entries(lookups, rating_lists):
        lookup_indices, _ = arrays.join_entries(lookups, rating_lists, "context")
        entities, counts = np.unique(
            lookups["entity"].to_numpy()[lookup_indices], return_counts=True
        )
        return pa.table(
            {
                "entity": entities,
                "n": counts,
                "step": np.full(len(counts), len(lookup_indices)),
            }
        )

    limits = TaskLimits(entity_work=1_000, block_work=5_000)
    blocks = EntityBlocks(ratings, ratings.toDF("other", "context"), "context", limits)
    result_df = blocks.run(count_entries, "entity long, n long, step long")
    entity_ids, entry_counts, chunk_sizes, partition_ids = zip(
        *result_df.selectExpr("*", "spark_partition_id()").collect()
    )
    assert sorted(entity_ids) == list(range(600))
    assert sum(entry_counts) == (np.bincount(np.arange(6_000) % 97) ** 2).sum()
    assert (
        max(chunk_sizes) < 6_000
        and len(set(partition_ids)) == spark.sparkContext.defaultParallelism
    )


def test_rating_lists_round_trip_in_under_three_bytes_per_rating():
    rng, unpacked = np.random.default_rng(2), {}
    other_ids = [rng.choice(1_000_000, 150, replace=False) for _ in range(500)]
    other_ids += [np.array([2**63 - 1, -(2**63), 0]), np.array([], int)]
    ratings = [rng.integers(1, 11, len(ids)) / 2 for ids in other_ids]
    rating_lists = pa.record_batch(
        {"context": np.arange(502), "other": other_ids, "rating": ratings}
    )
    with_blocks = rating_lists.append_column("blocks", [[0]] * 502)
    (typical_batch,), (edge_case_batch,) = (
        shipping.send_lists([part]) for part in (with_blocks[:500], with_blocks[500:])
    )
    assert typical_batch.nbytes < 3 * 500 * 150

    def capture_lists(lookups, received):
        for row in received.to_pylist():
            unpacked[row["context"]] = dict(zip(row["other"], row["rating"]))
        return lookups

    lookups = pa.record_batch({"entity": np.arange(502), "context": np.arange(502)})
    packed = [
        typical_batch,
        edge_case_batch,
        *shipping.send_reads([lookups.append_column("block", [0] * 502)]),
    ]
    list(
        shipping.run_block(
            packed, capture_lists, lookups.schema, rating_lists.schema, 10_000
        )
    )
    assert unpacked == {i: dict(zip(other_ids[i], ratings[i])) for i in range(501)}


def test_small_lookup_payloads_have_low_overhead():
    columns = {
        name: np.arange(1_000) * 1_000 for name in ("entity", "context", "target")
    }
    columns |= {
        name: np.full(1_000, 4.5) for name in ("rating", "hub0", "hub1", "hub2")
    }
    lookups = pa.record_batch({**columns, "block": np.arange(1_000) % 100})
    packed = pa.Table.from_batches(shipping.send_reads([lookups]))
    assert len(packed) == 100 and packed.nbytes < 100 * 1_500
    assert sorted(
        parcels.concat_packed_arrays(packed["parcel"].to_pylist(), "target")
    ) == list(columns["target"])


def test_entries_are_shuffled_as_packed_payloads_not_rows(spark, capsys):
    columns = (
        "id % 50 * 999 AS context",
        "id AS other",
        "if(id % 3 = 0, NULL, id / 7) AS rating",
    )
    entries = materialize(spark.range(600).selectExpr(*columns))
    lookups = materialize(
        spark.range(40, 60).selectExpr("id % 7 AS entity", "id * 999 AS context")
    )

    def get_matched_entries(lookups, rating_lists):
        _, entry_indices = arrays.join_entries(lookups, rating_lists, "context")
        return pa.table(
            {
                name: arrays.flatten_field(rating_lists, name)[entry_indices]
                for name in ("other", "rating")
            }
        )

    result_df = EntityBlocks(lookups, entries, "context", TaskLimits()).run(
        get_matched_entries, "other long, rating double"
    )
    expected = [(n, n / 7 if n % 3 else np.nan) for n in range(600) if n % 50 >= 40]
    np.testing.assert_array_equal(sorted(result_df.collect()), expected)
    result_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_only_higher_prunes_entries_at_or_below_lowest_lookup_entity(spark):
    entries = materialize(
        spark.range(400).selectExpr("id div 20 AS context", "id % 20 AS other")
    )
    lookups = materialize(spark.range(20).selectExpr("id AS entity", "id AS context"))
    blocks = EntityBlocks(lookups, entries, "context", TaskLimits())
    result_df = blocks.run(
        lambda _, rating_lists: rating_lists,
        "context long, other array<long>",
        only_higher=True,
    )
    assert dict(result_df.collect()) == {n: list(range(n + 1, 20)) for n in range(19)}


def test_block_assignment_of_packed_lookups_preserves_nulls():
    entity = np.random.default_rng(3).integers(2_000, size=40_000)
    lookups = pa.record_batch(
        {"entity": entity, "target": pa.array(entity, mask=entity % 2 == 0)}
    )
    block_map = {
        "entity": np.arange(1_000),
        "block": np.arange(1_000) % 7,
        "task": [0] * 1_000,
    }
    packed = [
        *shipping.send_reads([lookups.append_column("task", entity * 0)], "task"),
        *shipping.send_rows([pa.record_batch(block_map)], is_list=True),
    ]
    assert sum(batch.nbytes for batch in packed) < 4 * len(lookups)
    assigned = pa.Table.from_batches(shipping.place_reads(packed, lookups.schema, 7))
    assert assigned.drop_columns("block") == pa.table(lookups).sort_by("entity")
    pairs = np.unique([assigned["entity"], assigned["block"]], axis=1)
    assert list(pairs[0]) == list(range(2_000)) and list(pairs[1, :1_000]) == list(
        block_map["block"]
    )
    assert set(pairs[1, 1_000:]) == set(range(7))
