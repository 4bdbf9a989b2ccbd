"""Merkle manifests against a tree built node by node."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from contango.llm import merkle


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root over the nodes, and each node's siblings on the way up."""
    below, beside = [[k] for k in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        for i in range(0, len(nodes) - 1, 2):
            for side, other in ((i, i + 1), (i + 1, i)):
                for k in below[side]:
                    beside[k].append(nodes[other])
        nodes = [sha(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        below = [sum(below[i : i + 2], []) for i in range(0, len(below), 2)]
    return nodes[0], beside


def manifest(docs, shown=None):
    leaf = merkle.row_digest("id", "lang", "text")
    return merkle.build(docs, leaf, "id", "lang", {"shown": leaf if shown is None else shown})


@pytest.mark.parametrize("segment", [2, 10])
def test_proofs_of_every_row(spark, monkeypatch, segment):
    monkeypatch.setattr(merkle, "SEGMENT", segment)
    langs = {None: 1, "": 2, "de": 37, "en": 16, "fr": 3, "é": 1}
    rows = [(100 * k + i, lang, None if i == 1 else f"tëxt {i}", "") for k, (lang, n) in enumerate(langs.items()) for i in range(n)]
    docs = spark.createDataFrame(rows, "id long, lang string, text string, leaf string").repartition(5)
    wrong = merkle.row_digest("id", "lang", F.when(F.col("id") % 5 == 0, "altered").otherwise(F.col("text")))
    made = manifest(docs, wrong)
    found = merkle.proofs(made).withColumn("seen", merkle.folded(F.col("shown"), F.col("path"))).collect()

    def digest(*fields):
        return sha(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))

    groups = [tree([digest(*r[:3]) for r in rows if r[1] == lang]) for lang in langs]
    root, above = tree([sub for sub, _ in groups])
    want = {}
    for lang, (sub, beside), upper in zip(langs, groups, above):
        for row, path in zip([r for r in rows if r[1] == lang], beside):
            want[row[0]] = (digest(*row[:3]), sub, path + upper)
    assert made.root == root and len(found) == len(rows)
    for r in found:
        assert (r.leaf, r.subroot, [s.digest for s in r.path if s.digest]) == want[r.id]
        assert (r.seen == root) == (r.id % 5 != 0)


def test_repeated_rows_single_row_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "de", "a")] * 40 + [(None, "de", None)], "id long, lang string, text string")
    made = manifest(docs)
    found = merkle.proofs(made).withColumn("seen", merkle.folded(F.col("leaf"), F.col("path"))).collect()
    assert len(found) == 41 and all(r.seen == made.root for r in found)
    one = manifest(docs.limit(1))
    assert [r.leaf for r in merkle.proofs(one).collect()] == [one.root]
    none = manifest(docs.where("id > 5"))
    assert none.root is None and merkle.proofs(none).count() == 0
