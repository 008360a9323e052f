from __future__ import annotations

import random
from collections.abc import Iterable
from itertools import combinations

import pytest
import xxhash

from cartlake.llm import queries
from cartlake.llm.pigeonring import choose_key_segments, spanning_links
from cartlake.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpora import make_documents, generate_text, rows_with_duplicates
from tests.support import assert_same_rows, create_df, read_table


def simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def near_groups(fingerprints: set[int], max_distance: int) -> dict[int, frozenset]:
    return connected_components(
        fingerprints,
        (
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if (a ^ b).bit_count() <= max_distance
        ),
    )


def expected_group_assignments(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    components = near_groups({value for _, value in fingerprints}, 4)
    rows_with_id = [
        (doc_id, value) for doc_id, value in fingerprints if doc_id is not None
    ]
    return [
        (
            i,
            value,
            min(
                (j for j, other in rows_with_id if other in components[value]),
                default=None,
            ),
        )
        for i, value in fingerprints
    ]


@pytest.mark.parametrize(
    ("distance", "options"),
    [
        (4, {}),
        (4, {"capacity": 16}),
        (0, {}),
        (1, {}),
        (9, {}),
        (4, {"key_segments": 3, "capacity": 16}),
        (4, {"key_segments": 4}),
        (1, {"key_segments": 4}),
        (9, {"key_segments": 3}),
    ],
)
def test_spanning_links_yield_same_components_as_brute_force(spark, distance, options):
    rng, fingerprints = random.Random(distance), set()

    def flip_random_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    for _ in range(400):
        fingerprints |= {
            base := rng.getrandbits(64),
            flip_random_bits(base, distance),
            flip_random_bits(base, distance + 1),
        }
    fingerprints |= {flip_random_bits(0, rng.randint(0, 5)) for _ in range(300)}
    signed_rows = [(value - (value >> 63 << 64),) for value in fingerprints]
    edges = spanning_links(
        create_df(spark, "fingerprint long", signed_rows), distance, **options
    ).collect()
    assert connected_components(
        fingerprints, ((a % 2**64, b % 2**64) for a, b in edges)
    ) == near_groups(fingerprints, distance)


def test_key_segments_increase_with_fingerprint_count():
    assert [
        choose_key_segments(count, 4) for count in (0, 10**8, 10**10, 10**13)
    ] == [2, 2, 3, 4]


def test_near_duplicate_groups_match_brute_force(spark):
    words = generate_text(7, 3000).split()
    rows = [
        *rows_with_duplicates(),
        *((500 + i, " ".join(words[20 * i :])) for i in range(30)),
    ]
    actual = near_duplicate_groups(make_documents(spark, rows)).collect()
    assert_same_rows(
        [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual],
        expected_group_assignments(rows),
    )
    assert (
        len({row.component_id for row in actual})
        < len({row.fingerprint for row in actual}) - 5
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text_a, text_b, text_c = (generate_text(seed, 300) for seed in range(3))
    rows = [
        (5, text_a),
        (3, text_a, "b"),
        (3, text_a, "a"),
        (None, text_a),
        (4, text_b),
        (4, text_b),
        (None, text_c),
    ]
    rows += [(8, None), (9, "")]
    deduped_df = drop_near_duplicates(make_documents(spark, rows))
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [(3, text_a), (4, text_b), (None, text_c), (8, None)],
    )


def test_near_duplicates_query_returns_hex_fingerprints(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    expected = expected_group_assignments(
        [(row["doc_id"], row["text"]) for row in read_table(data_dir, "documents")]
    )
    assert_same_rows(
        queries.near_duplicates(spark, data_dir),
        [(i, f"{value:016x}", c) for i, value, c in expected],
    )
