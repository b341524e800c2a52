"""Tests comparing the distributed operators with brute-force results on small random and handcrafted inputs."""

import itertools
import random
import statistics
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from cabinmart.operators import graphs, intervals
from cabinmart.operators.diff import diff_by_key
from cabinmart.operators.hilbert import sort_by_hilbert_curve
from cabinmart.operators.running import exact_median, with_global_rank
from cabinmart.runtime import materialize
from tests import brute_force
from tests.compare import assert_same_rows, collect_by_key, to_sorted_tuples

BASE_TIME = datetime(2025, 1, 1)


def generate_random_edges(num_nodes, num_edges, seed):
    rng = random.Random(seed)
    return [
        (rng.randrange(num_nodes), rng.randrange(num_nodes)) for _ in range(num_edges)
    ]


def test_connected_components(spark):
    chain = [(node, node + 1) for node in range(1000, 1200)]
    star = [(2000, node) for node in range(1900, 2100)]
    edges = [
        *generate_random_edges(300, 160, seed=1),
        *chain,
        *chain,
        *star,
        (-(2**63), 2**63 - 1),
    ]

    labels = collect_by_key(
        graphs.connected_components(spark.createDataFrame(edges, ["source", "target"])),
        "node",
        "component",
    )

    components = {
        frozenset(node for node in labels if labels[node] == label)
        for label in labels.values()
    }
    assert components == {
        component
        for component in brute_force.connected_components(edges)
        if len(component) > 1
    }


def test_shortest_path_lengths(spark):
    cycle = [(100 + node, 100 + (node + 1) % 40) for node in range(40)]
    edges = [*generate_random_edges(25, 40, seed=2), *cycle, (110, 125), (3, 100)]

    path_lengths_df = graphs.shortest_path_lengths(
        spark.createDataFrame(edges, ["source", "target"])
    )

    assert_same_rows(path_lengths_df, brute_force.fewest_hops(edges))


def test_page_rank_is_distributed_and_deletes_intermediate_files(spark, monkeypatch):
    plans, written_files = [], []

    def materialize_spy(df):
        plans.append(df._jdf.queryExecution().analyzed().toString())
        materialized_df = materialize(df)
        written_files.append(Path(urlparse(materialized_df.inputFiles()[0]).path))
        return materialized_df

    monkeypatch.setattr(graphs, "materialize", materialize_spy)
    weights = Counter([*generate_random_edges(12, 60, seed=3), (0, 99), (98, 0)])
    edges_df = spark.createDataFrame(
        [(*edge, weight) for edge, weight in weights.items()],
        ["source", "target", "weight"],
    )

    scores = collect_by_key(graphs.page_rank(edges_df), "node", "score")

    assert scores == pytest.approx(brute_force.page_rank(weights), abs=1e-9)
    assert not any("Hint" in plan or "Repartition 1," in plan for plan in plans)
    assert [file.exists() for file in written_files] == [False] * (
        len(written_files) - 1
    ) + [True]


@pytest.fixture(scope="module")
def spans():
    """Return (key, owner, start hour, end hour) for adjacent, nested, duplicate, multi-week and multi-year intervals."""
    rng = random.Random(4)
    random_spans = []
    for _ in range(150):
        start = rng.randrange(-300, 1200)
        random_spans.append(
            (
                rng.randrange(3),
                rng.randrange(120),
                start,
                start + rng.choice([1, 1, 2, 5, 9, 30]),
            )
        )
    return [
        *random_spans,
        *random_spans[:5],
        (0, 500, 100, 700),
        (1, 501, -9000, 11000),
        (3, 1, 0, 2),
        (3, 2, 2, 4),
        (4, 1, 0, 744),
    ]


def hour_to_timestamp(hour):
    return BASE_TIME + timedelta(hours=hour)


def create_intervals_df(spark, spans):
    rows = [
        (key, owner, hour_to_timestamp(start), hour_to_timestamp(end))
        for key, owner, start, end in spans
    ]
    return spark.createDataFrame(
        rows, "key int, owner int, start timestamp_ntz, end timestamp_ntz"
    )


def get_covered_hours(spans):
    return sorted(
        {(key, hour) for key, _, start, end in spans for hour in range(start, end)}
    )


def test_covered_time_per_month(spark, spans):
    monthly_intervals_df = intervals.split_by_month(
        intervals.to_disjoint_intervals(create_intervals_df(spark, spans), "key")
    )

    covered_hours = Counter()
    for row in monthly_intervals_df.collect():
        covered_hours[row.key, row.month_start] += (row.end - row.start) / timedelta(
            hours=1
        )
    assert covered_hours == Counter(
        (key, hour_to_timestamp(hour).date().replace(day=1))
        for key, hour in get_covered_hours(spans)
    )


def test_find_gaps(spark, spans):
    expected = [
        (key, hour_to_timestamp(hour + 1), hour_to_timestamp(next_hour))
        for (key, hour), (next_key, next_hour) in itertools.pairwise(
            get_covered_hours(spans)
        )
        if key == next_key and next_hour > hour + 1
    ]

    assert_same_rows(
        intervals.find_gaps(create_intervals_df(spark, spans), "key"), expected
    )


def test_find_overlaps(spark, spans):
    max_overlaps = {}
    for (key, owner, start, end), (
        other_key,
        other_owner,
        other_start,
        other_end,
    ) in itertools.permutations(spans, 2):
        overlap_hours = min(end, other_end) - max(start, other_start)
        if (
            key == other_key
            and owner < other_owner
            and overlap_hours > max_overlaps.get((key, owner, other_owner), 0)
        ):
            max_overlaps[key, owner, other_owner] = overlap_hours

    overlaps_df = intervals.find_overlaps(
        create_intervals_df(spark, spans), "key", "owner"
    )

    assert_same_rows(
        overlaps_df, [(*pair, hours * 60.0) for pair, hours in max_overlaps.items()]
    )


def test_exact_median(spark):
    rng = random.Random(5)
    rows = [
        (rng.randrange(30), rng.choice([None, *range(-9, 9)]), rng.randrange(1, 4))
        for _ in range(150)
    ]
    values_by_key = {}
    for key, value, weight in rows:
        if value is not None:
            values_by_key.setdefault(key, []).extend([value] * weight)

    weighted_df = spark.createDataFrame(rows, "key int, value int, weight int")
    medians_df = exact_median(
        weighted_df, ["key"], "value", block_width=4, weight=F.col("weight")
    )

    assert collect_by_key(medians_df, "key", "median") == {
        key: statistics.median(values) for key, values in values_by_key.items()
    }


def test_global_rank_across_partitions(spark, set_sql):
    set_sql({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(1000).withColumn(
        "value", F.expr("if(id % 3 = 0, 0, id * 7919 % 101)")
    )

    ranked_df = with_global_rank(df, [F.col("value").desc(), F.col("id")])

    sorted_rows = sorted(df.collect(), key=lambda row: (-row.value, row.id))
    assert collect_by_key(ranked_df, "id", "rank", "ranked_rows") == {
        row.id: (rank, 1000) for rank, row in enumerate(sorted_rows, 1)
    }


def test_diff_by_key(spark):
    rng = random.Random(6)

    def generate_rows(count):
        return [
            (rng.choice([None, *range(90)]), *rng.choices([None, 1, 2], k=2))
            for _ in range(count)
        ]

    common_rows = generate_rows(40)
    before = common_rows + generate_rows(60)
    after = common_rows + generate_rows(60)
    expected = []
    for key in {row[0] for row in before + after}:
        old, new = ([row for row in rows if row[0] == key] for rows in (before, after))
        if Counter(old) != Counter(new):
            change_type = "changed" if old and new else "removed" if old else "added"
            is_one_to_one = len(old) == len(new) == 1
            changed_columns = (
                ",".join(
                    name for name, i in (("a", 2), ("b", 1)) if old[0][i] != new[0][i]
                )
                if is_one_to_one
                else None
            )
            delta = sum(row[2] or 0 for row in new) - sum(row[2] or 0 for row in old)
            expected.append(
                (key, change_type, len(old), len(new), changed_columns, delta)
            )

    snapshot_dfs = (
        spark.createDataFrame(rows, "key int, b int, a int") for rows in (before, after)
    )

    assert_same_rows(diff_by_key(*snapshot_dfs, ["key"], ["a"]), expected)


def test_hilbert_curve_visits_every_cell_in_unit_steps(spark):
    cells = list(itertools.product(range(8), repeat=3))
    boundaries = dict.fromkeys("xyz", list(range(1, 8)))

    path = sort_by_hilbert_curve(
        spark.createDataFrame(cells, list(boundaries)), boundaries, tasks=4
    ).collect()

    assert to_sorted_tuples(path) == cells
    assert all(
        sum(abs(a - b) for a, b in zip(cell, next_cell)) == 1
        for cell, next_cell in itertools.pairwise(path)
    )
