"""The Merkle manifest against a tree hashed node by node."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from trackloss.llm import merkle


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """Root, and for each leaf the digests beside its path."""
    nodes, at, beside = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(nodes) > 1:
        for path, i in zip(beside, at):
            path += [d for k, d in enumerate(nodes) if k // 3 == i // 3 and k != i]
        at = [i // 3 for i in at]
        nodes = [sha(*nodes[i: i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], beside


def expected(rows):
    """(key, digest) of each row: subroot, root and digest of the proof."""
    groups = {}
    for source, key, digest in rows:
        groups.setdefault(source, []).append((key is not None, key or 0, digest))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    own = {s: tree([d for *_, d in sorted(groups[s])]) for s in names}
    root, above = tree([own[s][0] for s in names])
    found = []
    for s, path in zip(names, above):
        for (*_, digest), beside in zip(sorted(groups[s]), own[s][1]):
            found.append((digest, own[s][0], root, sha(*beside, *path)))
    return sorted(found)


@pytest.mark.parametrize("sizes, levels", [((1,), 1), ((40, 1, 2, 3, 28), 1), ((100, 10, 9, 91, 4, 5, 6), 2), ((5, 7), 7)])
def test_roots_and_proofs(spark, sizes, levels):
    """Made-up digests; blocks of three leaves make many rounds of exchange."""
    rng = random.Random(len(sizes))
    names = [None, "", "b", "B", "ü", "a.b", "a"]
    rows = [(names[g], None if i == 1 else i, sha(str(rng.random()))) for g, n in enumerate(sizes) for i in range(n)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "`a.b` string, root_id long, digest string")
    listed = merkle.manifest(table, "a.b", "root_id", "digest", levels)
    found = listed.select("digest", "subroot", "root", merkle.siblings_digest(F.col("proof")),
                          merkle.fold(F.col("digest"), F.col("proof")), merkle.fold(F.sha2("digest", 256), F.col("proof"))).collect()
    assert sorted(tuple(r)[:4] for r in found) == expected(rows)
    assert all(r[4] == r.root != r[5] for r in found)


def test_repeated_rows_are_all_leaves(spark):
    rows = [("x", 1, sha("p"))] * 5 + [("x", 1, sha("q"))] * 2 + [("x", 0, sha("z"))]
    listed = merkle.manifest(spark.createDataFrame(rows, "source string, id long, digest string"), "source", "id", "digest", 1)
    found = listed.select("digest", "subroot", "root", merkle.siblings_digest(F.col("proof"))).collect()
    assert sorted(map(tuple, found)) == expected(rows)


def test_leaf_digest_tells_null_from_empty(spark):
    table = spark.createDataFrame([(1, None, "é\n"), (None, "", None)], "id long, source string, text string")
    found = [r[0] for r in table.select(merkle.leaf_digest([F.col(c) for c in table.columns])).collect()]
    assert found == [sha("1:1", "-", "3:é\n"), sha("-", "0:", "-")]


def test_empty_table(spark):
    none = spark.createDataFrame([], "source string, id long, digest string")
    assert merkle.manifest(none, "source", "id", "digest").count() == 0
