"""Ready-to-run corpus queries: each takes a session and a folder of Parquet tables.

The folder holds ``documents`` (``doc_id, text, lang, source, n_chars``),
``labels`` (``doc_id, quality, toxic``), ``pages`` (``page_id, url, html``),
``embeddings`` (``vec_id, embedding, label``) and ``benchmark`` (``item_id, text``).  Every query works on all
rows and whole texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesstrata.llm import divergence, fingerprints, language, lexical, packing, pieces, pseudonyms, quality, reputation, secrets, simhash, topk
from salesstrata.llm.tables import held_out, read_table

URL_RULES = (
    (reputation.ALLOW, "org/"),
    (reputation.BLOCK, "example.org/es/"),
    (reputation.BLOCK, "example.org/en/1"),
    (reputation.ALLOW, "com/fr/"),
    (reputation.BLOCK, "com/de/"),
)

# Documents score at least this much to count as good.
GOOD_SCORE = 0.7

# Bits in which near-duplicate fingerprints may differ, and words of a shingle.
NEAR_BITS = 3
SHINGLE_WORDS = 3


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-independent fingerprints of all documents and of an edited form of each."""
    return fingerprints.edit_likeness(read_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, exactly."""
    vectors = topk.integer_vectors(read_table(spark, tables_dir, "embeddings"))
    return topk.nearest(vectors, F.col("vec_id") % 100 == 0, k=10)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    filters = language.learn(docs.where(~held_out()))
    found = language.identify(docs.select("doc_id", "text", held_out().alias("held_out")), filters)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    groups = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), SHINGLE_WORDS, NEAR_BITS)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"), "component_id")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The subword pieces of every document."""
    return pieces.encode(read_table(spark, tables_dir, "documents"))


def pseudonymous_documents(spark: SparkSession, tables_dir: str, key: str = "change this key") -> DataFrame:
    """All documents with personal values replaced by pseudonyms; keep ``key`` secret to keep them safe."""
    return pseudonyms.pseudonymise(read_table(spark, tables_dir, "documents"), key)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL passes the rules or, without a rule, its host's reputation."""
    return reputation.judge(read_table(spark, tables_dir, "pages"), URL_RULES)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in training sequences of 4096 tokens."""
    return packing.pack(read_table(spark, tables_dir, "documents"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of the credentials in every document."""
    docs = read_table(spark, tables_dir, "documents")
    found = secrets.find(docs.select("doc_id", "text"), secrets.learn(docs))

    def spans(some: Column) -> Column:
        return F.array_join(F.transform(some, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[of_kind(k) for k in ("assign", "access", "hex")],
        F.sha2(spans(F.filter("findings", lambda f: f["kind"] != "model")), 256).alias("base_sha256"),
        spans(F.col("findings")).alias("spans"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    model = quality.learn(docs, read_table(spark, tables_dir, "labels").where(~held_out()))
    scored = quality.classify(docs.select("doc_id", "text", held_out().alias("held_out")), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find items that leaked into the corpus."""
    return lexical.search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each source's words lie from those of other sources, and which words set it apart."""
    return divergence.audit(read_table(spark, tables_dir, "documents"))
