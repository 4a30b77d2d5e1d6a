"""Manifests against a plain tree that is built and folded in one place."""

import hashlib
import zlib

import pytest

from biblioscope.llm import manifest


def h(text):
    return hashlib.sha256(text.encode()).hexdigest()


def encode(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def plain_tree(nodes):
    """The root, and for each node its runs of siblings with its own place, from the lowest up."""
    ways = [[] for _ in nodes]
    members = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [nodes[i:i + 16] for i in range(0, len(nodes), 16)]
        for place, owners in enumerate(members):
            for i in owners:
                ways[i].append((place % 16, runs[place // 16]))
        nodes = [h("".join(run)) for run in runs]
        members = [[i for owners in members[j:j + 16] for i in owners] for j in range(0, len(members), 16)]
    return nodes[0], ways


def plain_verify(docs):
    sources = sorted({d[1] for d in docs}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        own = sorted((d for d in docs if d[1] == source), key=lambda d: (d[0], h("".join(map(encode, d)))))
        leaves = [h("".join(map(encode, d))) for d in own]
        trees.append((own, leaves, *plain_tree(leaves)))
    root, tops = plain_tree([subroot for _, _, subroot, _ in trees])
    rows = []
    for (own, leaves, subroot, ways), top in zip(trees, tops):
        for doc, leaf, way in zip(own, leaves, ways):
            text = doc[4]
            if zlib.crc32(str(doc[0]).encode()) % 5 == 0 and text is not None:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            folded = h("".join(map(encode, (*doc[:4], text))))
            for place, run in way + top:
                folded = h("".join(run[:place]) + folded + "".join(run[place + 1:]))
            siblings = "".join("".join(run[:place] + run[place + 1:]) for place, run in way + top)
            rows.append((doc[0], leaf, subroot, root, h(siblings), folded, folded == root))
    return sorted(rows)


SCHEMA = "doc_id long, source string, lang string, n_chars int, text string"


def documents(sizes):
    docs, doc_id = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            doc_id += 7 if doc_id % 3 else 2
            text = [None, "", f"Text É {doc_id}", f"plain {doc_id}"][doc_id % 4]
            docs.append((doc_id, source, [None, "en"][doc_id % 2], doc_id % 9 or None, text))
    return docs


@pytest.mark.parametrize("sizes", [
    {"a": 1}, {"a": 1, None: 1}, {None: 17, "": 16, "é": 2, "z": 257, "Z": 256}, {"big": 4400, "one": 1},
    {f"s{i:03}": 1 + i % 3 for i in range(300)},
])
def test_equals_a_plain_tree(spark, sizes):
    docs = documents(sizes)
    got = manifest.verify_changed(spark.createDataFrame(docs[::-1], SCHEMA))
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    got = sorted(map(tuple, got.collect()))
    assert got == plain_verify(docs)
    if len(docs) > 100:
        assert {row[6] for row in got} == {True, False}


def test_repeated_rows_and_extra_columns(spark):
    docs = documents({"a": 20}) * 2
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], SCHEMA + ", digest string, tree int")
    assert sorted(map(tuple, manifest.verify_changed(table).collect())) == plain_verify(docs)


def test_an_empty_table(spark):
    assert manifest.verify_changed(spark.createDataFrame([], SCHEMA)).count() == 0
