"""From raw documents to packed training sequences.

``STAGES`` lists the steps.  Each takes the session, the documents that the
step before has kept and the folder of all tables; its result is written as
Parquet before the next step reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesstrata.llm import language, packing, quality, secrets, simhash
from salesstrata.llm.tables import held_out, read_table, stored

# Most n-grams of a text in a known language are common in that language.
LEAST_KNOWN = 0.5
# Documents go if they are more likely poor than good.
LEAST_QUALITY = 0.5


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are written in one of the languages of the labelled ones."""
    found = language.identify(docs, language.learn(docs.where(~held_out())))
    return found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("known") >= LEAST_KNOWN)).select(docs.columns)


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents of good quality, as learned from the table of labels."""
    model = quality.learn(docs, read_table(spark, sf_dir, "labels").where(~held_out()))
    return quality.classify(docs, model).where(F.col("score") >= LEAST_QUALITY).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Documents without an id stay, and rows that share an id stay or go
    together.
    """
    groups = simhash.near_duplicates(docs, shingle=3, bits=3)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts; all documents stay."""
    found = secrets.find(docs, secrets.learn(docs))
    text = found.withColumn("text", secrets.masked(F.col("text"), F.col("findings")))
    return text.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its place in training sequences."""
    return packing.pack(docs)


STAGES = [
    ("language ID", identify_language),
    ("quality classifier", classify_quality),
    ("near-duplicates", drop_near_duplicates),
    ("secret scans", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
