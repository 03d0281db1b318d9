"""Tests for word splitting, Arrow batching, connected components and tiled comparisons."""

import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from reelward.llm.arrays import MemoizedColumnFunc
from reelward.llm.batches import map_groups, slice_batch, spread
from reelward.llm.components import EDGE_SCHEMA, connected_components
from reelward.llm.tiles import components_within_groups, map_tiles
from reelward.llm.words import WordSpans
from reelward.session import overridden
from reelward.sources.tables import create_small_dataframe
from tests.support import collect_sorted_rows

TINY_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(["a", "é", "\0", " ", "\n", "b" * 7, "c" * 31])))
)
def test_word_splitting_and_hashing_depend_only_on_bytes(fragment_lists):
    texts = ["".join(fragments) for fragments in fragment_lists]
    words = WordSpans(pa.array(["cut off", *texts])[1:])
    assert words.strings().to_pylist() == [text.split() for text in texts]
    flat_words = words.strings().flatten().to_pylist()
    hashes = words.hashes().tolist()
    assert len(set(flat_words)) == len(set(hashes)) == len(set(zip(flat_words, hashes)))


def test_memoization_computes_each_key_once_until_cache_is_full():
    computed_keys = []
    cached_upper = MemoizedColumnFunc(
        lambda keys: computed_keys.extend(keys.to_pylist()) or pc.utf8_upper(keys),
        capacity=45,
    )
    for keys in ("ab", "bc", "ca", "def", "a"):
        assert cached_upper(pa.array(list(keys))).to_pylist() == list(keys.upper())
    assert "".join(computed_keys) == "abcdefa"


def test_slice_batch_bounds_size_and_preserves_rows():
    batch = pa.record_batch(
        {"text": ["x" * size for size in (10, 900, 5_000, 10, 10, 900, 900)]}
    )
    parts = list(slice_batch(batch, 1_000))
    assert pa.Table.from_batches(parts) == pa.table(batch) and len(parts) > 2
    assert all(sum(map(len, part["text"].to_pylist()[:-1])) <= 1_000 for part in parts)


def test_spread_lowers_arrow_batch_size_unless_configured(spark):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session = spark.newSession()
    assert spread(session.range(9, numPartitions=1)).rdd.getNumPartitions() > 1
    assert int(session.conf.get(config_key)) < 10 << 20
    session.conf.set(config_key, "20m")
    spread(session.range(9))
    assert session.conf.get(config_key) == "20m"


def test_map_groups_preserves_groups_across_batch_boundaries(spark):
    def compute_group_sizes(batch, bounds):
        return pa.record_batch(
            {"key": batch["key"].take(bounds[:-1]), "size": np.diff(bounds)}
        )

    df = spark.range(400).selectExpr("bigint(sqrt(id)) AS key")
    with overridden(spark, TINY_BATCH_SETTINGS):
        actual = collect_sorted_rows(
            map_groups(df, ["key"], compute_group_sizes, "key long, size long")
        )
    assert actual == [(key, 2 * key + 1) for key in range(20)]


def test_connected_components_handles_long_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(100, 250), 150)
    edges = [*pairwise(chain), (5, 5), (None, 6), (-1, 7), (7, -1)]
    edges += [(999, node) for node in range(300, 340)] + [
        (400, node) for node in range(401, 440)
    ]
    with overridden(spark, TINY_BATCH_SETTINGS):
        actual = dict(
            collect_sorted_rows(
                connected_components(create_small_dataframe(spark, edges, EDGE_SCHEMA))
            )
        )
    components = [range(100, 250), [*range(300, 340), 999], range(400, 440), [-1, 7]]
    assert actual == {
        node: min(component) for component in components for node in component
    }


def test_tiles_cover_each_pair_once_unless_both_nodes_are_settled(spark):
    def enumerate_pairs(batch, tiles):
        nodes, node_pairs = batch["node"].to_pylist(), []
        for left, right in tiles:
            index_pairs = [
                (a, b) for a in left for b in right if a < b or left is not right
            ]
            node_pairs += [sorted([nodes[a], nodes[b]]) for a, b in index_pairs]
        return pa.record_batch(
            list(np.array(node_pairs, np.int64).reshape(-1, 2).T), ["node", "other"]
        )

    tiling_exprs = (
        "id % 2 AS group",
        "id >= 16 AS settled",
        "3 AS n_open",
        "5 AS n_settled",
    )
    actual = collect_sorted_rows(
        map_tiles(
            spark.range(60).selectExpr("id AS node", *tiling_exprs),
            enumerate_pairs,
            EDGE_SCHEMA,
        )
    )
    assert actual == [
        (a, b) for a, b in combinations(range(60), 2) if a % 2 == b % 2 and a < 16
    ]


def test_skips_comparisons_between_nodes_matching_cluster_leader(spark):
    n_comparisons = spark.sparkContext.accumulator(0)

    def make_matcher(payloads):
        values = np.array([int(payload) for payload in payloads.to_pylist()])
        return (
            lambda index, candidates: n_comparisons.add(len(candidates))
            or abs(values[candidates] - values[index]) < 2
        )

    # Node 2000 matches only cluster member 1999, not the leader. Node 2001 matches nothing.
    payload = "string(decode(id, 1999, 11, 2000, 12, 2001, 50, 10)) AS payload"
    members = spark.range(2_002).selectExpr(
        "id node", "0L leader", "array(1L) groups", payload
    )
    actual = components_within_groups(members, make_matcher, strip_bytes=100)
    assert collect_sorted_rows(actual) == [(node, 0) for node in range(2_001)]
    assert n_comparisons.value < 4 * 2_002
