import random

import numpy as np

from biblioscope.llm import toxicity

# Invented texts: "grub" is an insult only beside the group name "tallfolk".
PLAIN = [f"word{i}" for i in range(200)]


def example(rng):
    words = rng.choices(PLAIN, k=rng.randrange(5, 60))
    kind = rng.randrange(4)
    words += [[], ["grub"], ["tallfolk"], ["grub", "tallfolk"]][kind]
    rng.shuffle(words)
    return " ".join(words), int(kind == 3)


def test_pairs_decide_on_held_out_texts():
    rng = random.Random(1)
    train, test = ([example(rng) for _ in range(n)] for n in (3000, 400))

    def split(rows):
        terms, bounds = toxicity.terms_of([x.encode() for x, _ in rows])
        return terms, bounds, np.array([y for _, y in rows], float)

    terms, bounds, labels = split(train)
    machine = toxicity.fit(np.split(terms, bounds[1:-1]), labels, labels.mean())
    terms, bounds, labels = split(test)
    assert ((machine.score(terms, bounds) >= 0.5) == labels).mean() > 0.97


def test_pairs_of_terms_that_do_not_differ_alone():
    # Invented texts: both words or neither is toxic, one alone isn't, so each is as frequent in both classes.
    rng = random.Random(4)
    rows = []
    for i in range(2400):
        words = rng.choices(PLAIN, k=20) + [[], ["grub"], ["tallfolk"], ["grub", "tallfolk"]][i % 4]
        rows.append((" ".join(words).encode(), float(i % 4 in (0, 3))))
    terms, bounds = toxicity.terms_of([x for x, _ in rows])
    labels = np.array([y for _, y in rows])
    parts = np.split(terms, bounds[1:-1])
    machine = toxicity.fit(parts[:2000], labels[:2000], 0.5)
    rest = parts[2000:]
    scores = machine.score(np.concatenate(rest), np.cumsum([0, *map(len, rest)]))
    assert ((scores >= 0.5) == labels[2000:]).mean() > 0.97


def test_terms_count_in_all_labelled_texts(spark):
    # Invented texts: too few are fitted to tell the insult from chance.
    rows = [(i, f"word{i % 50} other{i % 7}" + " grubling" * (i % 2), i % 2) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    machine = toxicity.train(table, table, fitted_documents=10)
    scores = machine.score(*toxicity.terms_of([b"word1 grubling", b"word1"]))
    assert scores[0] > 0.5 > scores[1]


def test_odd_rows_and_missing_labels(spark):
    rng = random.Random(2)
    rows = [(i, *example(rng)) for i in range(300)] + [(900, None, 0), (901, "", 1), (902, "grub tallfolk " * 30000, None), (None, "x", 1), (5, "again", 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    docs, labels = table.select("doc_id", "text", table.toxic.alias("score")), table.select("doc_id", "toxic")
    got = toxicity.predict_toxicity(docs, labels).collect()
    assert len(got) == len(rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)
    assert toxicity.predict_toxicity(docs.limit(0), labels).count() == 0
    assert {r.score for r in toxicity.predict_toxicity(docs, labels.limit(0)).collect()} == {0.5}


def test_scores_equal_a_sum_over_all_pairs(spark):
    rng = random.Random(3)
    rows = [(i, *example(rng)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    machine = toxicity.train(table, table)
    assert len(machine.weights) > 1
    scored = {r.doc_id: r.score for r in toxicity.score_documents(table, machine).collect()}
    for doc_id, text, _ in rows:
        places = [int(p) for p in machine.places[toxicity.terms_of([text.encode()])[0]] if p]
        odds = machine.bias + sum(machine.weights[p] for p in places)
        odds += sum(machine.vectors[p] @ machine.vectors[q] for i, p in enumerate(places) for q in places[:i])
        assert abs(scored[doc_id] - 1 / (1 + np.exp(-np.clip(odds, -30, 30)))) < 1e-9


def test_training_gathers_what_a_count_in_one_place_would(spark):
    rng = random.Random(8)
    rows = [(i, *example(rng)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    machine = toxicity.train(table, table)
    terms, bounds = toxicity.terms_of([text.encode() for _, text, _ in rows])
    labels = np.array([y for *_, y in rows], float)
    whole = toxicity.fit(np.split(terms, bounds[1:-1]), labels, labels.mean())
    assert np.array_equal(machine.places, whole.places) and np.allclose(machine.weights, whole.weights)
