"""Hash tree, clustering and language against plain versions on small rows; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from labaudit.llm import language, queries

DOCUMENTS = "doc_id bigint, source string, lang string, n_chars bigint, text string, digest string, size int"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Top of a tree and, for each leaf, the siblings on its way up."""
    beside, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, k in enumerate(at):
            run = k // 16 * 16
            beside[leaf] += nodes[run:k] + nodes[k + 1:run + 16]
            at[leaf] = k // 16
        nodes = [sha(*nodes[k:k + 16]) for k in range(0, len(nodes), 16)]
    return nodes[0], beside


def leaf(row: tuple, text) -> str:
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[1], row[2], row[3], text)])


def lowered(text: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


@pytest.fixture(scope="module")
def many() -> list[tuple]:
    rng = random.Random(3)
    source = lambda i: None if i % 50 == 0 else "é" if i % 50 == 1 else "big" if i % 3 else f"s{i % 20}"
    rows = [(i, source(i), None if i % 9 == 0 else "en", None if i % 8 == 0 else i, f"Text É {rng.random()}", "x", 1)
            for i in rng.sample(range(10**6), 900)]
    return rows + [(10**7 + k, f"lone {k}", None, None, t, None, None) for k, t in enumerate((None, "", "A" * 10**5))]


@pytest.mark.parametrize("keep", [lambda r: True, lambda r: r[1] == "big", lambda r: r[1] == "lone 2"])
def test_manifest_matches_a_plain_tree(spark, tmp_path, many, keep):
    rows = [r for r in many if keep(r)]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    trees = {}
    for row in sorted(rows, key=lambda r: r[0]):
        trees.setdefault(row[1], []).append(row)
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    tops = {s: climb([leaf(r, r[4]) for r in trees[s]]) for s in order}
    root, upper = climb([tops[s][0] for s in order])
    want = {r[0]: (leaf(r, r[4]), tops[s][0], root, sha(*tops[s][1][k], *upper[order.index(s)]))
            for s in order for k, r in enumerate(trees[s])}
    got = {r.doc_id: r for r in queries.dataset_manifest(spark, str(tmp_path)).collect()}
    assert {i: tuple(r[1:5]) for i, r in got.items()} == want
    for row in rows:
        same = zlib.crc32(str(row[0]).encode()) % 5 or row[4] is None or lowered(row[4]) == row[4]
        assert got[row[0]].verified == bool(same)
        if not same:
            # The changed row leads to the root of a tree that was built with it.
            leaves = [leaf(r, lowered(r[4]) if r is row else r[4]) for r in trees[row[1]]]
            changed = climb([climb(leaves)[0] if s == row[1] else tops[s][0] for s in order])[0]
            assert got[row[0]].folded_root == changed


def test_repeated_rows_and_no_rows_have_a_manifest(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a", "en", 1, "T", "", 0)] * 40 + [(None, None, None, None, None, None, None)], DOCUMENTS)
    rows.write.parquet(f"{tmp_path}/some/documents.parquet")
    rows.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert queries.dataset_manifest(spark, f"{tmp_path}/some").count() == 41
    assert queries.dataset_manifest(spark, f"{tmp_path}/none").count() == 0


def plain_clusters(vectors: list[tuple[int, list[int]]]) -> tuple[dict, list]:
    centroids = [v for _, v in sorted(vectors, key=lambda r: sha(f"1:{r[0]}"))[:16]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))
    for _ in range(3):
        own = {}
        for _, v in vectors:
            own.setdefault(near(v)[1], []).append(v)
        centroids = [[sum(x) // len(own[k]) for x in zip(*own[k])] if k in own else c for k, c in enumerate(centroids)]
    return {i: near(v) for i, v in vectors}, centroids


@pytest.mark.parametrize("n", [400, 5])
def test_clusters_match_plain_rounds(spark, tmp_path, n):
    rng = random.Random(n)
    rows = [(i, [rng.gauss(i % 7 - 3, 1) / 8 for _ in range(64)], "x") for i in range(n)]
    rows += [(n + i, rows[0][1], "x") for i in range(30)]
    odd = [None, [], [0.5] * 63, [0.5] * 65, [0.5] * 63 + [None], [float("nan")] * 64, [0.1] * 63 + [float("-inf")]]
    frame = spark.createDataFrame(rows + [(10**6 + k, v, None) for k, v in enumerate(odd)],
                                  "vec_id bigint, embedding array<double>, cluster string")
    frame.write.parquet(f"{tmp_path}/some/embeddings.parquet")
    frame.limit(0).write.parquet(f"{tmp_path}/none/embeddings.parquet")
    want, centroids = plain_clusters([(i, [int(x * 64 // 1) for x in v]) for i, v, _ in rows])
    got = queries.embedding_clusters(spark, f"{tmp_path}/some").collect()
    assert {r.vec_id: (r.distance, r.cluster) for r in got} == want and len(got) == len(want)
    for r in got:
        assert r.cluster_inertia == sum(d for d, k in want.values() if k == r.cluster)
        assert r.inertia == sum(d for d, _ in want.values())
        assert r.centroid_sha256 == sha(",".join(map(str, centroids[r.cluster])))
    assert queries.embedding_clusters(spark, f"{tmp_path}/none").count() == 0


def test_language_of_held_out_documents(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang", F.length("text").alias("n"))
    got = queries.document_language(spark, sf001).join(documents, "doc_id").where("held_out").collect()
    right = [r.lang_pred == r.lang for r in got]
    assert len(got) > 200 and sum(right) >= 0.98 * len(right)
    assert all(0 <= r.score <= 1 for r in got)


def test_languages_of_odd_texts(spark):
    rng = random.Random(1)
    say = lambda letters: " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(60))
    labelled = spark.createDataFrame(
        [(say("aeioust"), "x") for _ in range(40)] + [(say("bcdfgüé"), "y") for _ in range(40)] + [(None, "z"), ("abc", None), ("1 2", "z")],
        "text string, lang string")
    texts = [None, "", "12 !?", say("aeioust"), say("bcdfgüé").upper(), "漢字 漢字", say("aeioust") * 3000]
    documents = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)] * 2, "id int, text string, language string")
    found = language.find_language(documents, labelled)
    assert found.columns == ["id", "text", "language", "similarity", "accepted"] and found.count() == 14
    got = {r.id: (r.language, r.accepted) for r in found.collect()}
    assert [got[i] for i in (0, 1, 2)] == [(None, False)] * 3
    assert got[3] == ("x", True) and got[6][0] == "x" and got[4] == ("y", True) and not got[5][1]
    assert {r.language for r in language.find_language(documents, labelled.limit(0)).collect()} == {None}
    assert language.find_language(documents.limit(0), labelled).count() == 0
