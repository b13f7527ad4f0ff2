from __future__ import annotations

import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import count, expr, spark_partition_id

from skyledger.llm.components import connected_components, local_connected_components
from skyledger.llm.groups import with_group_aggregates
from tests.llm.corpus import collect_by_id, brute_force_components


@given(st.sets(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_local_connected_components_match_brute_force(edges):
    left, right = np.array(list(edges), int).reshape(-1, 2).T
    expected = brute_force_components(
        {node: node for node in range(20)}, lambda a, b: bool({(a, b), (b, a)} & edges)
    )
    assert local_connected_components(20, left, right).tolist() == [
        expected[node][1] for node in range(20)
    ]


def test_labels_shuffled_chain_and_star_with_min_node_id(spark):
    chain = random.Random(1).sample(range(-20, 60), 80)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 140)),
        (900, 900),
        (100, 500),
    ]
    actual = collect_by_id(
        connected_components(spark.createDataFrame(edges, "node long, other long")),
        "component",
    )
    assert actual == dict.fromkeys(range(-19, 60), -20) | dict.fromkeys(
        [*range(101, 140), 500], 100
    )


def test_group_aggregates_spread_hot_key_across_tasks(spark):
    session = spark.newSession()
    settings = {
        "adaptive.enabled": "false",
        "autoBroadcastJoinThreshold": "-1",
        "shuffle.partitions": "16",
    }
    for key, value in settings.items():
        session.conf.set(f"spark.sql.{key}", value)
    skewed_df = session.range(9_000).withColumn("key", expr("if(id < 6000, -1, id)"))
    result = with_group_aggregates(skewed_df, ["key"], ["id"], size=count("*"))
    partition_counts = result.groupBy("size", spark_partition_id()).count().collect()
    assert {row.size for row in partition_counts} == {1, 6_000}
    assert (
        sum(row["count"] for row in partition_counts) == 9_000
        and max(row["count"] for row in partition_counts) < 1_200
    )
