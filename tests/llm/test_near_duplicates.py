import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from casewatch.llm import queries
from casewatch.llm.arrays import lengths_to_offsets, splitmix64
from casewatch.llm.darts import dart_minhash
from casewatch.llm.near_duplicates import (
    LshConfig,
    drop_near_duplicates,
    find_near_duplicate_clusters,
)
from casewatch.llm.shingles import WeightedSets, build_shingle_sets, find_spanning_edges
from casewatch.sources import scratch
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    generate_text,
    with_clashing_columns,
)
from tests.support.datasets import collect_dicts, collect_sorted_tuples


def weighted_shingles(text):
    words = (text or "").lower().split()
    counts = Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def weighted_jaccard(left, right):
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection / (sum(left.values()) + sum(right.values()) - intersection)


def brute_force_components(texts):
    """Return the lowest index in each text's connected component."""
    shingle_sets, inverted_index, labels = (
        [weighted_shingles(text) for text in texts],
        defaultdict(list),
        list(range(len(texts))),
    )
    for i, weights in enumerate(shingle_sets):
        for shingle in weights:
            inverted_index[shingle].append(i)
    for a, b in {
        pair
        for group in set(map(tuple, inverted_index.values()))
        for pair in combinations(group, 2)
    }:
        if (
            labels[a] != labels[b]
            and weighted_jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8 - 1e-12
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


def collect_class_ids(df):
    return [
        class_id
        for _, class_id in collect_sorted_tuples(df.select("doc_id", "class_id"))
    ]


def make_weighted_sets(*rows):
    elements = splitmix64(
        np.array([element for row in rows for element in row], np.uint64)
    )
    weights = np.array([weight for row in rows for weight in row.values()], float)
    return WeightedSets(
        elements, weights, lengths_to_offsets([len(row) for row in rows])
    )


@pytest.mark.parametrize(
    "one, other",
    [
        ({1: 1}, {1: 3}),
        ({1: 0.3, 2: 7.5}, {1: 1.2, 2: 6, 3: 0.1}),
        (dict.fromkeys(range(900), 1), dict.fromkeys(range(100, 1000), 1)),
        ({n: 1 + n % 5 for n in range(30_000)}, dict.fromkeys(range(30_000), 2.5)),
        ({1: 1}, {2: 1}),
    ],
)
def test_minhash_collision_rate_approximates_weighted_jaccard(one, other):
    signatures = dart_minhash(make_weighted_sets(one, other), 4000)
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(
        weighted_jaccard(one, other), abs=0.03
    )


def test_signature_is_independent_of_batch():
    texts = [
        "",
        "one",
        generate_text(1, 300),
        "ha " * 500,
        *(generate_text(seed, 20) for seed in range(60)),
    ]
    batch_signatures = dart_minhash(build_shingle_sets(pa.array(texts), 5), 120)
    for text, signature in zip(texts, batch_signatures):
        assert (
            dart_minhash(build_shingle_sets(pa.array([text]), 5), 120) == signature
        ).all()


def test_similarity_threshold_is_inclusive():
    words = [f"w{n}" for n in range(105)]
    assert list(
        find_spanning_edges(
            build_shingle_sets(
                pa.array([" ".join(words[:84]), " ".join(words[:104])]), 5
            ),
            0.8,
        )
    )
    assert not list(
        find_spanning_edges(
            build_shingle_sets(pa.array([" ".join(words[:84]), " ".join(words)]), 5),
            0.8,
        )
    )


def test_query_clusters_match_brute_force(spark, corpus):
    texts = [
        row["text"]
        for row in sorted(corpus["documents"], key=lambda row: row["doc_id"])
    ]
    assert collect_class_ids(
        queries.near_duplicate_clusters(spark, corpus.folder)
    ) == brute_force_components(texts)


def test_tiling_large_lsh_buckets_preserves_clusters(spark, monkeypatch):
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", 0)
    original = generate_text(1, 200)
    variants = [apply_random_edits(original, seed, 1 + seed % 9) for seed in range(60)]
    edited_variants = [
        apply_random_edits(text, 100 + seed, 4) for seed, text in enumerate(variants)
    ]
    boilerplate = [
        f"{original} {generate_text(200 + seed // 2, 90)} {generate_text(300 + seed, 30)}"
        for seed in range(20)
    ]
    texts = [original, *variants, *edited_variants, *boilerplate]
    expected = brute_force_components(texts)
    assert 10 < len(set(expected)) < 100
    lsh_config = LshConfig(bands=8, band_rows=1, tile_texts=6)
    assert (
        collect_class_ids(
            find_near_duplicate_clusters(documents(spark, texts), lsh_config)
        )
        == expected
    )


def test_transitive_near_duplicates_form_one_cluster(spark):
    chain = [generate_text(2, 120)]
    for seed in range(25):
        chain.append(apply_random_edits(chain[-1], seed, 2))
    assert (
        weighted_jaccard(weighted_shingles(chain[0]), weighted_shingles(chain[-1]))
        < 0.2
    )
    assert set(
        collect_class_ids(find_near_duplicate_clusters(documents(spark, chain)))
    ) == {0}


def test_clusters_and_deduplicates_edge_case_rows(spark):
    shared_prefix_text = LONG_TEXT[:150_000] + generate_text(3, 30_000)
    docs = with_clashing_columns(
        documents(
            spark,
            [
                *EDGE_CASE_ROWS,
                (8, apply_random_edits(LONG_TEXT, 1, 500)),
                (9, shared_prefix_text),
            ],
        )
    )
    assert collect_sorted_tuples(find_near_duplicate_clusters(docs)) == [
        (None, None, 1, True),
        (None, 7, 2, False),
        (-(2**63), -(2**63), 1, True),
        *((doc_id, 1, 3, doc_id == 1) for doc_id in (1, 2, 3)),
        (4, 4, 1, True),
        *((doc_id, 5, 3, doc_id == 5) for doc_id in (5, 5, 6)),
        (7, 7, 1, True),
        (7, 7, 2, True),
        (8, 8, 2, True),
        (9, 9, 1, True),
        (2**63 - 1, 8, 2, False),
    ]
    deduplicated_rows = collect_dicts(drop_near_duplicates(docs))
    input_rows = collect_dicts(docs)
    assert Counter(row["doc_id"] for row in deduplicated_rows) == Counter(
        [None, -(2**63), 1, 4, 5, 7, 7, 8, 9]
    )
    assert all(row in input_rows for row in deduplicated_rows)


def test_empty_input(spark):
    assert find_near_duplicate_clusters(documents(spark, [])).isEmpty()
