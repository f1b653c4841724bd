import random

from pyspark.sql import functions as F

from tripmart.llm.toxicity import fit, labelled_sample, toxicity


def made_texts(seed, n=600):
    """Made-up texts; the toxic third holds two or more of a few invented slurs with varied endings."""
    rng = random.Random(seed)
    common = ["".join(rng.choice("abdeginorstu") for _ in range(rng.randrange(2, 9))) for _ in range(400)]
    slurs = ["zkraffel", "quompish", "vexxolt"]
    rows = []
    for i in range(n):
        words = rng.choices(common, k=rng.choice((5, 40, 300)))
        if i % 3 == 0:
            for _ in range(2 + len(words) // 80):
                words.insert(rng.randrange(len(words)), rng.choice(slurs) + rng.choice(["", "s", "ed", "er"]))
        rows.append((" ".join(words), int(i % 3 == 0)))
    return rows


def test_held_out_texts_and_unseen_misspellings(spark):
    train = made_texts(1)
    model = fit(*map(list, zip(*train)))
    held = made_texts(2, 300)
    held.append(("a calm note by a zkrafffel and a quompissh", 1))
    docs = spark.createDataFrame([(i, text, 0.5) for i, (text, _) in enumerate(held)] + [(900, None, 0.5), (901, "", 0.5)], "doc_id long, text string, toxicity double")
    scores = {r.doc_id: r.toxicity for r in toxicity(docs, model).collect()}
    right = sum((scores[i] >= 0.5) == bool(label) for i, (_, label) in enumerate(held))
    assert right >= 0.97 * len(held)
    assert scores[300] >= 0.5
    assert scores[900] == scores[901] < 0.5
    assert toxicity(docs.limit(0), model).count() == 0


def test_sample_is_bounded_and_skips_unlabelled_rows(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(50)] + [(None, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2 if i < 40 else None) for i in range(50)] + [(None, 1)], "doc_id long, toxic int")
    texts, found = labelled_sample(docs, labels, 7)
    assert sorted(found) == [0] * 7 + [1] * 7
    assert all(int(t.split()[1]) % 2 == label for t, label in zip(texts, found))


def test_one_label_or_none_gives_a_model():
    assert fit([], []).bias == 0
    fit(["a b"] * 9, [1] * 9)


def test_terms_late_in_long_runs_count(spark):
    """The runs and slurs are made up for the test."""
    model = fit(*map(list, zip(*made_texts(1))))
    calm = "_".join(["nine", "boats", "due"] * 40)
    texts = [calm, f"{calm}_zkraffel_quompish", f"{calm}zkraffelquompish{calm}", f"a note {calm}_vexxolts_zkraffel_{calm}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = {r.doc_id: r.toxicity for r in toxicity(docs, model).collect()}
    assert scores[0] < 0.5 <= min(scores[1], scores[2], scores[3])


def test_whole_rows_pass_through_with_their_text_once(spark):
    """The texts are made up."""
    model = fit(*map(list, zip(*made_texts(1))))
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(made_texts(3, 300))] + [(900, None)], "doc_id long, text string")
    apart = {(r.doc_id, r.toxicity) for r in toxicity(docs, model).collect()}
    whole = toxicity(docs.select(F.struct("doc_id", "text").alias("row")), model, "row", inside=True)
    assert {(r.row.doc_id, r.toxicity) for r in whole.collect()} == apart
    assert {tuple(r.row) for r in whole.collect()} == set(map(tuple, docs.collect()))
