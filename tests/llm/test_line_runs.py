import random

import pytest

from biblioscope.llm import line_runs


def expected(rows, min_words):
    """Delete every run of lines with enough words that stands earlier as well, by looking at all of them."""
    seen, removed = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        lines = [(i, x) for i, x in enumerate((text or "").split("\n")) if x.split()]
        gone = set()
        for start in range(len(lines)):
            words, end = 0, start
            while end < len(lines) and words < min_words:
                words += len(lines[end][1].split())
                end += 1
            if words >= min_words:
                run = tuple(x for _, x in lines[start:end])
                if run in seen:
                    gone |= {i for i, _ in lines[start:end]}
                seen.add(run)
        removed[doc_id] = sorted(gone)
    return removed


@pytest.mark.parametrize("min_words", [1, 9, 40])
def test_same_lines_as_looking_at_all_runs(spark, min_words):
    rng = random.Random(min_words)
    pool = [" ".join(rng.choices("abcdefgh", k=rng.randrange(0, 7))) for _ in range(30)]
    passages = [rng.choices(pool, k=rng.randrange(2, 25)) for _ in range(6)]
    rows = []
    for i in range(80):
        lines = []
        for _ in range(rng.randrange(0, 5)):
            lines += rng.choice(passages) if rng.random() < 0.5 else [f"only {i} {rng.random()}", *rng.choices(pool, k=3)]
        rows.append((i, "\n".join(lines)))
    rows.append((200, "x y\n" * 400))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    got = line_runs.remove_line_copies(docs, min_words).collect()
    want = expected(rows, min_words)
    assert {r.doc_id: r.removed_lines for r in got} == want
    texts = dict(rows)
    assert all(r.text == "\n".join(x for i, x in enumerate(texts[r.doc_id].split("\n")) if i not in want[r.doc_id]) for r in got)


def test_odd_rows(spark):
    passage = "one passage " * 30
    rows = [(1, passage, "a", 5), (1, passage, "a", 5), (2, "new\n" + passage, "b", 5), (None, passage, None, None), (None, None, "c", 1), (3, "", "c", 0), (4, "z" * 300_000, "c", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, line_no string, n_chars int")
    got = [tuple(r) for r in line_runs.remove_line_copies(docs).drop("removed_lines").collect()]
    want = [rows[0], rows[1], (2, "new", "b", 3), (None, "", None, 0), *rows[4:]]
    assert sorted(map(str, got)) == sorted(map(str, want))
    assert line_runs.remove_line_copies(docs.limit(0)).count() == 0
