"""Test SimHash fingerprints and near-duplicate groups against a brute-force pairwise comparison."""

import random
import re

import pytest

from adhorizon.llm.queries import simhash_groups
from adhorizon.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    to_sorted_tuples,
    make_documents_df,
    preserves_extra_columns,
    make_documents,
    edge_case_documents,
    random_text,
    read_rows,
    with_clashing_columns,
)
from tests.support.compare import records

COLUMNS = ("doc_id", "fingerprint", "component_id")


def corpus() -> list[dict]:
    base_text = random_text(1, 900)
    near_duplicates = [f"{base_text} {random_text(seed, 1)}" for seed in range(30)]
    null_id_duplicate = {"doc_id": None, "text": base_text, "source": None}
    return [
        *make_documents(
            [
                *near_duplicates,
                base_text.replace("b", "B"),
                random_text(2, 90),
                "two words",
            ],
            10,
        ),
        null_id_duplicate,
        *edge_case_documents(),
    ]


def test_simhash_groups_match_brute_force(spark, corpus_dir):
    expected = brute_force.near_duplicate_groups(read_rows(corpus_dir, "documents"))
    expected = [row | {"fingerprint": f"{row['fingerprint']:016x}"} for row in expected]
    assert to_sorted_tuples(
        records(simhash_groups(spark, corpus_dir)), *COLUMNS
    ) == to_sorted_tuples(expected, *COLUMNS)


def test_groups_edge_case_rows_and_keeps_one_row_per_group(spark):
    docs_df = with_clashing_columns(make_documents_df(spark, corpus()))
    expected = brute_force.near_duplicate_groups(corpus())
    groups = [
        row | {"fingerprint": row["fingerprint"] % 2**64}
        for row in records(find_near_duplicate_groups(docs_df))
    ]
    assert to_sorted_tuples(groups, *COLUMNS) == to_sorted_tuples(expected, *COLUMNS)

    deduplicated = records(drop_near_duplicates(docs_df))
    assert list(deduplicated[0]) == docs_df.columns and preserves_extra_columns(
        deduplicated
    )
    representatives = {
        (row["doc_id"], row["fingerprint"])
        for row in expected
        if row["doc_id"] == row["component_id"]
    }
    assert len(deduplicated) == len(representatives) < len(expected) - 25
    assert {
        (row["doc_id"], brute_force.fingerprint(row["text"])) for row in deduplicated
    } == representatives


@pytest.mark.parametrize("max_distance", [1, 3, 4])
def test_splitting_hot_segment_into_blocks_preserves_connected_components(
    spark, max_distance
):
    rng = random.Random(max_distance)
    fingerprints = [rng.getrandbits(64) for _ in range(15)]
    fingerprints += [
        fingerprints[0] >> 20 << 20 | rng.getrandbits(14) for _ in range(60)
    ]
    for _ in range(250):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    signed_df = spark.createDataFrame(
        [(value - (value >> 63 << 64),) for value in set(fingerprints)],
        "fingerprint bigint",
    )
    edges = {
        frozenset(vertex % 2**64 for vertex in edge)
        for edge in build_fingerprint_edges(signed_df, max_distance, 8).collect()
    }
    expected = brute_force.connected_components(
        set(fingerprints), lambda a, b: (a ^ b).bit_count() <= max_distance
    )
    assert (
        brute_force.connected_components(
            set(fingerprints), lambda a, b: frozenset((a, b)) in edges
        )
        == expected
    )


def test_drop_near_duplicates_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_only_hot_keys_are_broadcast(spark, written_plans, tmp_path):
    find_near_duplicate_groups(make_documents_df(spark, corpus())).write.parquet(
        str(tmp_path / "groups")
    )
    broadcasts = re.findall(
        r"BroadcastExchange.*\n(?:.*Project.*\n)?(.*)", "\n".join(written_plans)
    )
    assert broadcasts and all(
        re.search(r"Filter .*size#\d+L > ", source) for source in broadcasts
    )


def test_retained_documents_are_not_broadcast(spark, written_plans, tmp_path):
    drop_near_duplicates(make_documents_df(spark, corpus())).write.parquet(
        str(tmp_path / "kept")
    )
    assert "Broadcast" not in written_plans[-1]
