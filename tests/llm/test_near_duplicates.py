import random
from itertools import combinations

import numpy as np
import pytest

from tests.compare import assert_rows, to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_component_ids,
    make_edge_case_documents,
    prose,
)
from weirhouse.llm.arrays import lengths_to_offsets
from weirhouse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from weirhouse.llm.set_sketch import estimate_similarity, sketch_sets


def compute_sketches(hash_sets: list[np.ndarray]) -> np.ndarray:
    return sketch_sets(
        np.concatenate(hash_sets),
        lengths_to_offsets([len(hashes) for hashes in hash_sets]),
        160,
    )


def test_union_sketch_equals_elementwise_max_of_sketches():
    hashes = np.random.PCG64(0).random_raw(5_000)
    *subset_sketches, union_sketch = compute_sketches(
        [hashes[:0], hashes[:1], hashes[1:40], hashes[30:], hashes]
    )
    assert not subset_sketches[0].any() and subset_sketches[1].all()
    assert (np.maximum.reduce(subset_sketches) == union_sketch).all()


@pytest.mark.parametrize(
    "left_size, right_size, shared", [(90, 90, 80), (80, 100, 80), (50, 70, 20)]
)
def test_joint_estimate_is_unbiased_and_no_worse_than_register_match_rate(
    left_size, right_size, shared
):
    unions = np.random.PCG64(1).random_raw((500, left_size + right_size - shared))
    left = compute_sketches([*unions[:, :left_size]])
    right = compute_sketches([*unions[:, -right_size:]])
    true_jaccard = shared / unions.shape[1]
    estimates, log_odds = estimate_similarity(
        left, right, np.full(500, left_size), np.full(500, right_size), true_jaccard
    )
    assert estimates.mean() == pytest.approx(true_jaccard, abs=0.005)
    assert estimates.std() <= 1.01 * (left == right).mean(axis=1).std()
    assert -0.01 < log_odds.min() and log_odds.max() < np.log(
        SimilarityConfig.dismissal_odds
    )


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def extract_shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[start : start + 4]) for start in range(max(len(words) - 3, 1))}
        if words
        else set()
    )


def test_groups_match_brute_force_reference(spark, many_partitions):
    rng = random.Random(0)
    tokens = [str(n) for n in range(14)]
    threshold_texts = [" ".join(tokens[:end]) for end in (9, 11, 13)]
    texts = [
        *EDGE_CASE_TEXTS,
        apply_random_edits(EDGE_CASE_TEXTS[-1], 500, rng),
        *threshold_texts,
        prose(1, 150),
    ]
    for _ in range(120):
        texts.append(apply_random_edits(rng.choice(texts[15:]), rng.randint(0, 5), rng))
    texts += [f"{prose(2, 100)} {prose(100 + n, 10 + n % 12)}" for n in range(60)]
    rng.shuffle(texts)
    shingles = [extract_shingles(text) for text in texts]
    pairs = combinations(range(len(shingles)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if shingles[a]
        and 9 * len(shingles[a] & shingles[b])
        >= 4 * (len(shingles[a]) + len(shingles[b]))
    ]
    expected = [
        (n, len(shingles[n]), group_id, group_id == n)
        for n, group_id in reference_component_ids(range(len(shingles)), edges).items()
    ]
    assert_rows(
        find_near_duplicate_groups(
            documents(spark, texts), resemblance=SimilarityConfig(4, block_rows=16)
        ),
        expected,
    )


def test_removes_duplicate_rows_and_preserves_all_columns(spark):
    docs = make_edge_case_documents(spark)
    assert to_sorted_rows(drop_near_duplicates(docs)) == to_sorted_rows(
        docs.distinct().where("doc_id IS DISTINCT FROM 6")
    )
    assert drop_near_duplicates(docs.limit(0)).collect() == []
