import random

import numpy as np

from biblioscope.llm import token_files


def test_documents_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(token_files, "STRETCH", 3)
    rng = random.Random(8)
    blocks, want = [], []
    for name in ("one", "two", "three"):
        stream, tail = [], rng.randrange(0, 2) * 7
        for document in range(60):
            size = rng.choice([0, 1, 5, 300])
            want.append((name, document, len(stream), size, True))
            stream += [rng.randrange(0, 9) for _ in range(size)] + [9]
        if tail:
            want.append((name, 60, len(stream), tail, False))
            stream += [1] * tail
        start = 0
        while start < len(stream):
            size = rng.choice([0, 1, 64, 100])
            blocks.append((name, len(blocks), np.array(stream[start : start + size], "<u2").tobytes()))
            start += size
    odd = [("three", len(blocks), None), (None, 1, b"\x09\x00"), ("one", None, b"\x09\x00")]
    table = spark.createDataFrame(blocks + odd, "file string, block long, data binary").repartition(5)
    assert sorted(map(tuple, token_files.document_lengths(table, 9).collect())) == sorted(want)
    assert token_files.document_lengths(table.limit(0), 9).count() == 0
