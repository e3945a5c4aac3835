import numpy as np
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from eventide.llm import embedding_dedup, simhash
from eventide.llm.components import connected, local_components


def reachable(n, linked):
    """Smallest member of each point's component, by repeated relaxation."""
    root = list(range(n))
    for _ in range(n):
        for i in range(n):
            for j in range(n):
                if linked(i, j):
                    root[i] = root[j] = min(root[i], root[j])
    return root


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "One two THREE four five one two three"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) == expected
    assert simhash.fingerprint("Two words") == xxhash.xxh64_intdigest("two words", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


@settings(max_examples=25, deadline=None)
@given(st.integers(0, 10_000), st.sampled_from([8, 20, 64]))
def test_tree_cells_hold_every_pair_within_the_radius(seed, bits):
    random = np.random.default_rng(seed)
    prints = np.unique(random.integers(0, 2**bits - 1, 400, np.uint64, endpoint=True))
    nodes = simhash.fit_tree(prints, len(prints), 2, leaf=30)
    found = set()
    for cells, members in simhash.route(nodes, 2, prints):
        for cell in np.unique(cells):
            own = members[cells == cell]
            for i, j in simhash.near_pairs(own, 2):
                found |= {frozenset(p) for p in zip(own[i].tolist(), own[j].tolist())}
    a, b = np.nonzero(np.triu(simhash.distance(prints[:, None], prints[None]) <= 2, 1))
    # A cell of two parts can come in two pieces here; pairs between them are found when the cell is gathered.
    gathered = {}
    for cells, members in simhash.route(nodes, 2, prints):
        for cell, member in zip(cells.tolist(), members.tolist()):
            gathered.setdefault(cell, set()).add(member)
    together = lambda p: any(p <= own for own in gathered.values())
    assert all(together({x, y}) for x, y in zip(prints[a].tolist(), prints[b].tolist()))
    assert found <= {frozenset(p) for p in zip(prints[a].tolist(), prints[b].tolist())}


def test_documents_form_groups(spark, odd_docs, no_docs):
    got = simhash.near_duplicates(odd_docs).collect()
    assert len(got) == odd_docs.count()
    by_id = {r.doc_id: r for r in got}
    assert by_id[2].fingerprint == by_id[3].fingerprint == by_id[4].fingerprint == "0" * 16
    assert [by_id[i].component_id for i in (1, 2, 3, 4, 5)] == [1, 2, 2, 2, 5]
    assert simhash.near_duplicates(no_docs).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(200)] + [(1000, 1000 + i) for i in range(1, 300)] + [(5000, 5000)]
    got = connected(spark.createDataFrame(edges, "a long, b long")).collect()
    groups = {}
    for r in got:
        groups.setdefault(r.root, set()).add(r.node)
    assert sorted(map(len, groups.values())) == [201, 300]
    assert local_components(5, [(np.array([3]), np.array([4])), (np.array([4]), np.array([1]))]).tolist() == [0, 1, 2, 1, 1]


def test_embeddings_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "STRIP", 16)  # so that strips are cut into parts
    random = np.random.default_rng(3)
    centres = random.normal(size=(6, 12))
    vectors = [(centres[i % 6] + random.normal(size=12) * 0.25).tolist() for i in range(120)]
    rows = [(i, v, i % 3 % 2) for i, v in enumerate(vectors)]
    rows += [(200, vectors[0], 0), (201, [2 * x for x in vectors[0]], 0), (202, vectors[0], None), (203, None, 0), (204, [0.0] * 12, 0),
             (205, [float("nan")] + [1.0] * 11, 0), (206, [1.0, None], 0), (207, [1.0, 2.0], 0), (208, [1.0, 2.0], 0), (209, [], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")

    def linked(i, j):
        (_, a, x), (_, b, y) = rows[i], rows[j]
        if i == j or x is None or x != y or not a or not b or len(a) != len(b) or None in a or None in b:
            return False
        a, b = np.float32(a).astype(float), np.float32(b).astype(float)
        size = np.linalg.norm(a) * np.linalg.norm(b)
        return bool(np.isfinite(size) and size > 0 and a @ b / size >= 0.93)

    root = reachable(len(rows), linked)
    expected = {rows[i][0]: (sum(linked(i, j) for j in range(len(rows))), rows[root[i]][0]) for i in range(len(rows))}
    got = embedding_dedup.near_duplicates(table).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == expected
    assert all(r.kept == (r.vec_id == r.component_id) for r in got) and sum(n for n, _ in expected.values()) > 100
    assert embedding_dedup.near_duplicates(table.limit(0)).count() == 0


def test_near_pairs_equal_all_pairs_compared():
    """Made-up fingerprints: clusters a few bits wide, and strangers."""
    draw = np.random.default_rng(4)
    cores = draw.integers(0, 2**64, 12, dtype=np.uint64)
    flips = np.uint64(1) << draw.integers(0, 64, (60, 12)).astype(np.uint64)
    prints = np.unique(np.concatenate([(cores ^ flips).ravel(), draw.integers(0, 2**64, 300, dtype=np.uint64)]))
    found = {tuple(sorted(pair)) for a, b in simhash.near_pairs(prints, 2) for pair in zip(a.tolist(), b.tolist())}
    a, b = np.nonzero(np.bitwise_count(prints[:, None] ^ prints[None]) <= 2)
    assert found == {pair for pair in zip(a.tolist(), b.tolist()) if pair[0] < pair[1]}


def test_copies_of_a_fingerprint_stay_few_in_a_large_table():
    draw = np.random.default_rng(5)
    total = 10**8
    nodes = simhash.fit_tree(np.sort(draw.integers(0, 2**64, simhash.SAMPLE, dtype=np.uint64)), total, 2, simhash.leaf_size(total))
    some = draw.integers(0, 2**64, 5000, dtype=np.uint64)
    assert sum(len(members) for _, members in simhash.route(nodes, 2, some)) < 10 * len(some)
