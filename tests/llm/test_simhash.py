import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from haulwatt.llm import jobs, simhash
from haulwatt.llm.components import connected_components
from tests.llm.corpus import (
    document,
    make_df,
    lower_ascii,
    count_row_values,
    make_edge_case_documents,
    generate_prose,
)
from tests.support import values


def reference_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, 1 if words else 0))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def edited(text, seed):
    words, rng = text.split(" "), random.Random(seed)
    words[rng.randrange(len(words))] = "changed"
    return " ".join(words)


def test_groups_match_all_pairs_comparison(spark, corpus):
    revisions = [generate_prose("base", 700)]
    for step in range(40):
        revisions.append(edited(revisions[-1], step))
    texts = [
        *revisions,
        *[generate_prose("copy", 30)] * 20,
        *(generate_prose(seed, 30) for seed in range(20)),
    ]
    rows = [
        *make_edge_case_documents(),
        *(document(500 - i, text) for i, text in enumerate(texts)),
    ]
    fingerprints = [reference_fingerprint(row["text"]) for row in rows]
    components = reference_connected_components(
        fingerprints, find_pairs_within_distance(set(fingerprints), 2)
    )
    assert max(map(len, components.values())) > 5

    def get_component_id(fingerprint):
        ids = (
            row["doc_id"]
            for row, other in zip(rows, fingerprints)
            if other in components[fingerprint]
        )
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    expected = Counter(
        (row["doc_id"], f"{fp:016x}", get_component_id(fp))
        for row, fp in zip(rows, fingerprints)
    )
    result = jobs.simhash_groups(spark, corpus(documents=rows))
    assert count_row_values(result, "doc_id", "fingerprint", "component_id") == expected


@pytest.mark.parametrize("distance", [0, 2, 3])
def test_blocking_preserves_components_without_emitting_all_pairs(spark, distance):
    rng = random.Random(distance)
    dense_cluster = {
        sum(1 << 7 * bit for bit in range(9) if mask >> bit & 1) for mask in range(512)
    }
    centres = [rng.getrandbits(64) for _ in range(30)]
    perturbed = {
        c ^ sum(1 << bit for bit in rng.sample(range(64), flips))
        for c in centres
        for flips in range(5)
    }
    fingerprints = [fingerprint - 2**63 for fingerprint in dense_cluster | perturbed]
    edges = simhash.link_fingerprints(
        spark.createDataFrame(zip(fingerprints), "fingerprint long"), distance
    )
    edges = values(edges.distinct(), "node", "other")
    pairs = find_pairs_within_distance(fingerprints, distance)
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, pairs)
    assert len(edges) <= len(pairs) / 3


def test_connected_components_on_long_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(100, 164), 64)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(400, 450)),
        (7, 7),
        (8, 9),
        (9, 8),
    ]
    roots = dict(
        values(
            connected_components(spark.createDataFrame(edges, "node long, other long")),
            "node",
            "root",
        )
    )
    assert roots == {
        **dict.fromkeys(range(101, 164), 100),
        **dict.fromkeys([*range(401, 450), 500], 400),
        9: 8,
    }


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    text = generate_prose("kept", 40)
    unique_rows = [
        document(1, text),
        document(4, None),
        document(None, generate_prose("alone", 40)),
        document(9, generate_prose("other", 40)),
    ]
    duplicate_rows = [
        document(1, text),
        document(2, text.replace("th", "TH")),
        document(None, text),
        document(5, " "),
    ]
    docs_df = make_df(spark, unique_rows + duplicate_rows, clashing=True)
    result = simhash.drop_near_duplicates(docs_df)
    assert result.columns == docs_df.columns
    assert count_row_values(result, "doc_id", "text", "stays") == Counter(
        (row["doc_id"], row["text"], "mine") for row in unique_rows
    )
