import hashlib
import random

from biblioscope.llm import imatch


def invented(rng, words, size):
    return " ".join(rng.choice(words) for _ in range(size))


def test_likeness_falls_with_edits():
    rng = random.Random(1)
    words = ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(4000)]
    texts = [invented(rng, words, rng.choice([30, 300, 3000])) for _ in range(60)]
    lexicon = sorted(set(imatch.distinct_terms([" ".join(words).encode()])[1].tolist()))
    lexicon = imatch.np.array(lexicon, imatch.np.uint64)
    prints = imatch.fingerprint_texts([x.encode() for x in texts], lexicon)
    light = imatch.fingerprint_texts([f"{x} {x[:7]}new".encode() for x in texts], lexicon)
    heavy = imatch.fingerprint_texts([(x[: len(x) // 2] + invented(rng, words, x.count(" ") // 2)).encode() for x in texts], lexicon)
    other = prints[1:] + prints[:1]
    means = [imatch.likeness(prints, x).mean() for x in (prints, light, heavy, other)]
    assert means[0] == 1 and means[0] >= means[1] > 0.8 > means[2] > 0.2 > means[3], means


def test_every_row_meets_the_next_one(spark):
    rng = random.Random(2)
    rows = [(i * 7, invented(rng, ["ä", "be", "the", "dog", "runs", "to", "x"], rng.randrange(0, 60)), "extra") for i in range(300)]
    rows += [(2101, None, "e"), (None, "no id", "e"), (2102, "long " * 20000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string").repartition(7)
    got = {r.doc_id: r for r in imatch.edited_likeness(docs).collect()}
    order = sorted(rows, key=lambda r: -(r[0] if r[0] is not None else -1))
    assert len(got) == len(rows)
    for (doc_id, text, _), (_, after, _) in zip(order, order[1:] + order[:1]):
        text, after = text or "", after or ""
        cut = len(text) // 3
        edited = text[: len(text) - cut] + after[:cut]
        assert got[doc_id].n_chars == len(text)
        assert got[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[doc_id].near_next <= 1
    assert imatch.edited_likeness(docs.limit(0)).count() == 0


def test_equal_texts_share_a_fingerprint(spark):
    docs = spark.createDataFrame([(1, "some words here"), (2, "some words here"), (3, None), (4, ""), (5, "...")], "doc_id long, text string")
    got = {r.doc_id: r.fingerprint for r in imatch.fingerprint_documents(docs).collect()}
    assert got[1] == got[2] != got[3] == got[4] == got[5]
