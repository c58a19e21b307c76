import random

from pyspark.sql import functions as F

from ipmlens.llm.toxicity import learn_chain, score_toxicity, without_toxic

def categories():
    return {"junk": F.col("junk"), "toxic": F.col("toxic")}


def corpus(n):
    """Made-up documents; the rude words are invented forms of one stem."""
    rng = random.Random(6)
    for i in range(n):
        words = ["".join(rng.choice("aeioulmnrst") for _ in range(rng.randrange(2, 9))) for _ in range(40)]
        toxic, junk = rng.random() < 0.3, rng.random() < 0.2
        if toxic:
            words += ["Grobb" + rng.choice(("el", "ix", "an", "ous", "ers")) for _ in range(3)]
        if junk:
            words += ["clickhere"]
        rng.shuffle(words)
        yield i, " ".join(words), int(junk), int(toxic)


def test_held_out_documents(spark):
    docs = spark.createDataFrame(list(corpus(500)), "doc_id long, text string, junk int, toxic int")
    labels = docs.where("doc_id < 350").select("doc_id", "junk", "toxic")
    labels = labels.union(spark.createDataFrame([(9999, 1, 1), (400, None, None)], labels.schema))
    chain = learn_chain(docs, labels, categories())
    new = docs.where("doc_id >= 350")
    got = {r.doc_id: r.is_toxic for r in score_toxicity(new, chain).collect()}
    truth = {r.doc_id: bool(r.toxic) for r in new.collect()}
    assert sum(got[i] == truth[i] for i in truth) >= 0.97 * len(truth)
    kept = without_toxic(new, chain)
    assert kept.columns == new.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, bad in got.items() if not bad}


def test_odd_rows_and_no_labels(spark):
    docs = spark.createDataFrame([(1, None), (None, ""), (2, "a " * 10**6), (2, "b")], "doc_id long, text string")
    chain = learn_chain(docs, spark.createDataFrame([], "doc_id long, junk int, toxic int"), categories())
    got = score_toxicity(docs, chain).collect()
    assert len(got) == 4 and all(r.p_toxic == 0.5 for r in got)
    assert score_toxicity(docs.limit(0), chain).collect() == []


def test_the_share_of_toxic_documents_does_not_depend_on_the_sample(spark):
    # Texts without any telling word: only the balance of the labels counts.
    docs = spark.range(900).selectExpr("id as doc_id", "'plain words' as text")
    labels = docs.selectExpr("doc_id", "int(doc_id % 9 = 0) as toxic")
    for most in (50, 1000):
        chain = learn_chain(docs, labels, {"toxic": F.col("toxic")}, max_docs=most)
        chance = score_toxicity(docs.limit(1), chain).first().p_toxic
        assert abs(chance - 1 / 9) < 0.03


def test_without_labels_every_document_stays(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    for rows in ([], [(1, None, None)]):
        chain = learn_chain(docs, spark.createDataFrame(rows, "doc_id long, junk int, toxic int"), categories())
        assert without_toxic(docs, chain).count() == 2
        assert not any(r.is_toxic for r in score_toxicity(docs, chain).collect())
