import hashlib

from pyspark.sql import functions as F

from salesstrata.llm import fingerprints as P


def _marks(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string").withColumn("m", P.fingerprint(F.col("text")))
    return df, {r.i: r.m for r in df.collect()}


def test_order_does_not_matter_but_content_does(spark):
    _, m = _marks(spark, ["a b. c\nd\ne", "e\na b. c\nd", "a b. c\nd\ne\ne", "a b\nc\nd\ne", None, ""])
    assert m[0] == m[1] and m[4] == m[5]
    assert len({str(m[i]) for i in (0, 2, 3, 4)}) == 4


def test_insertion_and_deletion_match_a_new_fingerprint(spark):
    row = spark.createDataFrame([("a. b\nc", "d\ne. f")], "x string, y string")
    x, y, both = (P.fingerprint(c) for c in (F.col("x"), F.col("y"), F.concat_ws("\n", "x", "y")))
    found = row.select(P.inserted(x, y).alias("sum"), both.alias("both"), P.deleted(both, y).alias("rest"), x.alias("x")).first()
    assert found["sum"] == found["both"] and found["rest"] == found["x"]


def test_likeness_estimates_the_shared_part(spark):
    lines = [f"made up sentence number {i}" for i in range(400)]
    half = lines[:200] + [f"another {i}" for i in range(200)]
    a, b, c = ("\n".join(t) for t in (lines, half, [f"foreign {i}" for i in range(300)]))
    row = spark.createDataFrame([(a, b, c)], "a string, b string, c string")
    marks = {k: P.fingerprint(F.col(k)) for k in "abc"}
    same, near, far = row.select(*[P.likeness(marks["a"], marks[k]) for k in "abc"]).first()
    assert same == 1 and 0.3 < near < 0.7 and far < 0.4


def test_edited_texts_equal_a_plain_computation(spark, data_dir, odd_docs, no_docs):
    tables = [spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet"), odd_docs.where("doc_id is not null")]
    for docs in tables:
        rows = sorted(docs.select("doc_id", "text").collect(), reverse=True)
        texts = [r.text or "" for r in rows]
        wanted = {
            r.doc_id: hashlib.sha256((t[: len(t) - len(t) // 3] + n[: len(t) // 3]).encode()).hexdigest()
            for r, t, n in zip(rows, texts, texts[1:] + texts[:1], strict=True)
        }
        found = P.edit_likeness(docs).collect()
        assert {r.doc_id: r.edited_sha256 for r in found} == wanted and len(found) == len(rows)
    assert P.edit_likeness(odd_docs).count() == odd_docs.count()
    assert P.edit_likeness(no_docs).count() == 0
