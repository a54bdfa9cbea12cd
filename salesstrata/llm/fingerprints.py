"""Order-independent document fingerprints that can be updated in place.

A fingerprint is a sum of wide vectors, one for each paragraph and one for
each sentence, with every component taken modulo 2**11.  Addition commutes,
so the order of paragraphs does not matter, and a paragraph is inserted or
deleted by adding or subtracting its vector.  Components of one vector are
small and random, so the distance between two sums also estimates how many
paragraphs and sentences two documents do not share.

A vector has 60 components, five to each 64-bit word.  A component takes 12
bits, of which the highest is cleared after each addition, so that no carry
reaches its neighbour.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORDS = 12
LANES = 5
BITS = 12
MODULUS = 1 << (BITS - 1)
ONES = sum(1 << (BITS * i) for i in range(LANES))
KEEP = ONES * (MODULUS - 1)
# One part adds 0 to 3 to each component: mean 1.5, variance 1.25.
STEP = ONES * 3
VARIANCE = 1.25


def _long(value: int) -> Column:
    return F.lit(value).cast("long")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text as a struct of ``parts`` and ``words``.

    A null text counts as empty, and an empty text is one empty paragraph.
    """

    def hashes(whole: Column) -> Column:
        def parts(paragraph: Column) -> Column:
            sentences = F.filter(F.split(paragraph, r"\."), lambda s: s != "")
            return F.concat(F.array(F.xxhash64(paragraph)), F.transform(sentences, lambda s: F.xxhash64(s, F.lit(1))))

        return F.flatten(F.transform(F.split(whole, "\n"), parts))

    return _once(hashes(F.coalesce(text, F.lit(""))), _summed)


def _summed(hashes: Column) -> Column:
    def word(i: Column) -> Column:
        return F.aggregate(
            hashes,
            _long(0),
            lambda total, h: (total + F.xxhash64(h, i).bitwiseAND(_long(STEP))).bitwiseAND(_long(KEEP)),
        )

    return F.struct(
        F.size(hashes).cast("long").alias("parts"),
        F.transform(F.sequence(F.lit(1), F.lit(WORDS)), word).alias("words"),
    )


def inserted(whole: Column, part: Column) -> Column:
    """The fingerprint of a document after the paragraphs of ``part`` are added."""
    return F.struct(
        (whole["parts"] + part["parts"]).alias("parts"),
        F.zip_with(whole["words"], part["words"], lambda a, b: (a + b).bitwiseAND(_long(KEEP))).alias("words"),
    )


def deleted(whole: Column, part: Column) -> Column:
    """The fingerprint of a document after the paragraphs of ``part`` are removed."""
    lent = _long(ONES * MODULUS)
    return F.struct(
        (whole["parts"] - part["parts"]).alias("parts"),
        F.zip_with(whole["words"], part["words"], lambda a, b: (a + lent - b).bitwiseAND(_long(KEEP))).alias("words"),
    )


def as_text(mark: Column) -> Column:
    """A fingerprint as lowercase hexadecimal digits."""
    digits = F.transform(mark["words"], lambda w: F.lpad(F.hex(w), LANES * BITS // 4, "0"))
    return F.lower(F.concat(F.lpad(F.hex(mark["parts"]), 8, "0"), F.array_join(digits, "")))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share, 0 to 1, of paragraphs and sentences that two documents have in common.

    Equal fingerprints give exactly 1.
    """
    whole = a["parts"] + b["parts"]
    return _once(deleted(a, b), lambda apart: _shared(apart, whole))


def _shared(apart: Column, whole: Column) -> Column:
    # Twice the expected difference of a component, less half the range.
    shift = 3 * apart["parts"] - MODULUS

    def squares(total: Column, word: Column) -> Column:
        for lane in range(LANES):
            component = F.shiftright(word, BITS * lane).bitwiseAND(_long(MODULUS - 1))
            centred = F.pmod(2 * component - shift, _long(2 * MODULUS)) - MODULUS
            total = total + centred * centred
        return total

    summed = F.aggregate(apart["words"], _long(0), squares)
    unshared = summed / (4 * VARIANCE * WORDS * LANES)
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), 1 - unshared / whole))


def with_next(df: DataFrame, order: str, carried: list[str], out: str) -> DataFrame:
    """Add struct ``out``: the columns ``carried`` of the row with the next smaller ``order``.

    The row with the smallest value gets the row with the largest.  Values
    may be null (smallest of all); ties follow the carried columns.  Rows are
    dealt out by ranges of ``order``, and the row on a boundary is copied into
    the neighbouring range, so the rows move once and no range depends on
    another.
    """
    spark = df.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(F.col(order).cast("long"), F.lit(-(1 << 63)).cast("long"))
    shares = F.lit([(i + 1) / ranges for i in range(ranges)])
    found = df.select(key.alias("k")).agg(
        F.percentile_approx("k", shares, F.lit(20 * ranges)).alias("at"), F.max("k").alias("top")
    )
    at, top = found.first() or (None, None)
    if top is None:
        return df.withColumn(out, F.struct(*carried))
    bounds = sorted({*at, top})
    step = max(1, int(len(bounds) ** 0.5))

    def literal(values: list[int]) -> Column:
        return F.from_json(F.lit(str(values)), "array<bigint>")

    def below(values: Column) -> Column:
        return F.size(F.filter(values, lambda b: b < F.col("__key")))

    coarse = below(literal(bounds[::step]))
    start = F.greatest(coarse - 1, F.lit(0)) * step
    bucket = start + below(F.slice(literal(bounds), start + 1, F.lit(step)))
    # A boundary row is the first of its range, and the one that follows the range above.
    after = F.when(F.col("__key") == top, F.lit(0)).otherwise(F.col("__range") + 1)
    places = F.when(
        F.array_contains(F.slice(literal(bounds), F.col("__range") + 1, F.lit(1)), F.col("__key")),
        F.array(
            F.struct(F.col("__range").alias("range"), F.lit(False).alias("copy")),
            F.struct(after.alias("range"), F.lit(True).alias("copy")),
        ),
    ).otherwise(F.array(F.struct(F.col("__range").alias("range"), F.lit(False).alias("copy"))))
    dealt = (
        df.withColumn("__key", key)
        .withColumn("__range", bucket)
        .withColumn("__place", F.explode(places))
        .withColumn("__range", F.col("__place.range"))
        .withColumn("__copy", F.col("__place.copy"))
        .drop("__place")
    )
    in_order = Window.partitionBy("__range").orderBy(
        (F.col("__copy") & (F.col("__key") == top)).asc(), F.col("__key").desc(), *[F.col(c).asc() for c in carried]
    )
    return (
        dealt.withColumn(out, F.lead(F.struct(*carried)).over(in_order))
        .where(~F.col("__copy"))
        .drop("__key", "__range", "__copy")
    )


def edit_likeness(docs: DataFrame) -> DataFrame:
    """Fingerprints of documents, of an edited form of each, and how alike they are.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  The
    edited form has the last third of the text replaced by the beginning of
    the next document in descending ``doc_id``.  A null text counts as empty,
    an empty table gives an empty result, and repeated rows are each others'
    neighbours.
    """
    marked = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("mark", fingerprint(F.col("text")))
    third = F.floor(F.col("n_chars") / 3).cast("int")
    edited = (
        with_next(marked, "doc_id", ["text", "mark"], "next")
        .withColumn("n_chars", F.length("text").cast("long"))
        .withColumn(
            "edited",
            F.concat(
                F.substring("text", F.lit(1), F.col("n_chars").cast("int") - third),
                F.substring(F.col("next.text"), F.lit(1), third),
            ),
        )
        .select("doc_id", "n_chars", "edited", "mark", F.col("next.mark").alias("next_mark"))
        .withColumn("edited_mark", fingerprint(F.col("edited")))
    )
    return edited.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("mark")).alias("fingerprint"),
        as_text(F.col("edited_mark")).alias("edited_fingerprint"),
        likeness(F.col("mark"), F.col("edited_mark")).alias("near_edited"),
        likeness(F.col("mark"), F.col("next_mark")).alias("near_next"),
    )
