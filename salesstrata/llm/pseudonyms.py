"""Replacing personal numbers, dates and addresses by pseudonyms of the same format.

A value is permuted by a keyed Feistel network: its characters are split in
two halves, and each half in turn is shifted by amounts hashed from the key
and the other half, every character within its own kind.  A permutation never
gives two values the same pseudonym, and a value has the same pseudonym in all
documents, however it is spaced.  Payment cards keep a valid check digit,
dates stay dates, and network addresses stay addresses.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

EMAIL = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
ADDRESS = r"\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
ISO_DATE = r"\d{4}-\d{2}-\d{2}(?![-\d])"
DAY_DATE = r"\d{1,2}[./]\d{1,2}[./]\d{4}(?!\d)"
SOCIAL = r"\d{3}-\d{2}-\d{4}(?![-\d])"
PHONE = r"\+?(?:\d{1,3}[ .-]?)?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}(?![-\d])"
PHONE_ABROAD = rf"\+\d{{1,3}}(?:(?! {ADDRESS})[ .-]?\(?\d{{1,4}}\)?){{2,5}}(?![-\d])"
START = r"(?<![A-Za-z0-9._%+-])"
BEFORE_CARDS, AFTER_CARDS = [EMAIL, ADDRESS, ISO_DATE, DAY_DATE, SOCIAL], [PHONE, PHONE_ABROAD]

# Cards in one run or in the groups printed on them; a short number may follow.
CARD = r"(?:\d{13,19}|\d{4}([ -])\d{4}\2\d{4}\2\d{4}|\d{4}[ -]\d{6}[ -]\d{4,5})(?!\d|-(?!\d{1,4}(?![-\w])))"
# Cards in any other groups, but not where a telephone number in groups begins.
LOOSE_CARD = r"(?!(?:\d{1,3}[ -])?\d{3}[ -]\d{3}[ -]\d{4}(?![-\d]))\d(?:[ -]?\d){12,18}(?!\.?\d|-)"

# Dates from FIRST_DAY on; their number is the product of the two halves' sizes.
FIRST_DAY = "1900-01-01"
DATE_HALVES = (256, 288)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _amount(key: str, turn: int, other: Column, at: Column | int = 0) -> Column:
    """A number hashed from the key, the round, the other half and a position."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(turn), F.lit(at) if isinstance(at, int) else at, other), 256)
    return F.conv(F.substring(digest, 1, 12), 16, 10).cast("long")


def permuted_text(value: Column, key: str) -> Column:
    """The value with digits, small and capital letters permuted; other characters stay."""

    def shifted(half: Column, other: Column, turn: int) -> Column:
        def shift(c: Column, i: Column) -> Column:
            def within(first: str, count: int) -> Column:
                return F.char(F.pmod(F.ascii(c) - ord(first) + _amount(key, turn, other, i), F.lit(count)) + ord(first))

            return (
                F.when(c.between("0", "9"), within("0", 10))
                .when(c.between("a", "z"), within("a", 26))
                .when(c.between("A", "Z"), within("A", 26))
                .otherwise(c)
            )

        return F.array_join(F.transform(F.split(half, ""), shift), "")

    def rounds(whole: Column) -> Column:
        middle = F.floor(F.length(whole) / 2).cast("int")
        halves = F.struct(F.substring(whole, F.lit(1), middle).alias("a"), F.substring(whole, middle + 1, F.length(whole)).alias("b"))
        for turn in range(ROUNDS):
            if turn % 2:
                halves = _once(halves, lambda h, t=turn: F.struct(h["a"].alias("a"), shifted(h["b"], h["a"], t).alias("b")))
            else:
                halves = _once(halves, lambda h, t=turn: F.struct(shifted(h["a"], h["b"], t).alias("a"), h["b"].alias("b")))
        return _once(halves, lambda h: F.concat(h["a"], h["b"]))

    return _once(value, rounds)


def permuted_number(value: Column, sizes: tuple[int, int], key: str) -> Column:
    """A permutation of the numbers from 0 to below the product of ``sizes``."""
    halves = F.struct(F.floor(value / sizes[1]).cast("long").alias("a"), F.pmod(value, F.lit(sizes[1])).cast("long").alias("b"))
    for turn in range(ROUNDS):
        if turn % 2:
            halves = _once(halves, lambda h, t=turn: F.struct(h["a"].alias("a"), F.pmod(h["b"] + _amount(key, t, h["a"]), F.lit(sizes[1])).alias("b")))
        else:
            halves = _once(halves, lambda h, t=turn: F.struct(F.pmod(h["a"] + _amount(key, t, h["b"]), F.lit(sizes[0])).alias("a"), h["b"].alias("b")))
    return _once(halves, lambda h: h["a"] * sizes[1] + h["b"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _in_format(value: Column, digits: Column) -> Column:
    """The value with its digits replaced, in order, by ``digits``."""

    def put(c: Column, i: Column) -> Column:
        return F.when(c.between("0", "9"), F.substring(digits, F.length(_digits(F.substring(value, F.lit(1), i + 1))), F.lit(1))).otherwise(c)

    return F.array_join(F.transform(F.split(value, ""), put), "")


def _luhn_sum(digits: Column) -> Column:
    """The checksum of the digits before a check digit."""

    def worth(c: Column, i: Column) -> Column:
        twice = c.cast("int") * 2
        return F.when(i % 2 == 0, F.when(twice > 9, twice - 9).otherwise(twice)).otherwise(c.cast("int"))

    return F.aggregate(F.transform(F.reverse(F.split(digits, "")), worth), F.lit(0), lambda t, x: t + x)


def _check_digit(digits: Column) -> Column:
    return F.pmod(-_luhn_sum(digits), F.lit(10)).cast("string")


def _is_card(value: Column) -> Column:
    digits = _digits(value)
    right = _check_digit(F.substring(digits, F.lit(1), F.length(digits) - 1)) == F.substring(digits, -1, 1)
    return F.length(digits).between(13, 19) & right


def _patterns(text: Column) -> Column:
    """The pattern of all personal values in a text.

    No pattern can tell a card from a card and the number after it, so the
    cards with a right check digit are looked up first and named one by one.
    """

    def named(usual: Column) -> Column:
        loose = F.filter(F.regexp_extract_all(text, F.lit(START + LOOSE_CARD), F.lit(0)), _is_card)
        return F.array_distinct(F.concat(usual, F.filter(loose, lambda v: ~F.exists(usual, lambda u: v.contains(u)))))

    # Looking ahead finds cards that begin inside another row of numbers, too.
    usual = F.filter(F.regexp_extract_all(text, F.lit(f"{START}(?=({CARD}))"), F.lit(1)), _is_card)
    cards = F.when(text.rlike(r"\d(?:[ -]?\d){12}"), _once(usual, named))
    before, after = "|".join(BEFORE_CARDS), "|".join(AFTER_CARDS)
    with_cards = F.concat(F.lit(f"{START}(?:{before}|(?:"), F.array_join(cards, "|"), F.lit(rf")(?!\d)|{after})"))
    return F.when(F.size(cards) > 0, with_cards).otherwise(f"{START}(?:{before}|{after})")


def _card(value: Column, key: str) -> Column:
    body = permuted_text(F.substring(_digits(value), F.lit(1), F.length(_digits(value)) - 1), key)
    return _in_format(value, _once(body, lambda b: F.concat(b, _check_digit(b))))


def _read_day(value: Column, day: int, month: int) -> Column:
    """The date of a value with the year last, or null if there is none."""
    parts = F.split(value, "[./]")
    return F.try_to_date(F.concat_ws("-", parts[2], F.lpad(parts[month], 2, "0"), F.lpad(parts[day], 2, "0")), "yyyy-MM-dd")


def _is_month_first(value: Column) -> Column:
    """Whether a value with slashes is no date unless its month comes first."""
    return value.contains("/") & _read_day(value, 0, 1).isNull()


def _day(value: Column) -> Column:
    """The date that a value writes, or null if there is none."""
    year_last = F.when(_is_month_first(value), _read_day(value, 1, 0)).otherwise(_read_day(value, 0, 1))
    return F.when(value.rlike("-"), F.try_to_date(value, "yyyy-MM-dd")).otherwise(year_last)


def _date(value: Column, day: Column, key: str) -> Column:
    number = F.date_diff(day, F.lit(FIRST_DAY).cast("date"))
    other = F.date_add(F.lit(FIRST_DAY).cast("date"), permuted_number(number, DATE_HALVES, key).cast("int"))
    mark = F.substring(F.regexp_replace(value, "[0-9]", ""), 1, 1)
    return (
        F.when(value.rlike("-"), F.date_format(other, "yyyy-MM-dd"))
        .when(_is_month_first(value), F.date_format(other, "MM/dd/yyyy"))
        .otherwise(F.replace(F.date_format(other, "dd.MM.yyyy"), F.lit("."), mark))
    )


def _address(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("long"))
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda t, p: t * 256 + p)
    return _once(
        permuted_number(number, (1 << 16, 1 << 16), key),
        lambda n: F.concat_ws(".", *[F.shiftright(n, s).bitwiseAND(255).cast("string") for s in (24, 16, 8, 0)]),
    )


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value, or the value itself if it is not valid.

    Cards need a right check digit, dates a day between 1900 and 2101, and
    addresses four numbers up to 255.  Other numbers need the format of a
    telephone or social security number.
    """

    def by_kind(v: Column) -> Column:
        digits = _digits(v)
        day = _day(v)
        in_range = F.date_diff(day, F.lit(FIRST_DAY).cast("date")).between(0, DATE_HALVES[0] * DATE_HALVES[1] - 1)
        octets = F.forall(F.split(v, r"\."), lambda p: p.cast("int") <= 255)
        return (
            F.when(v.contains("@"), F.concat(permuted_text(F.substring_index(v, "@", 1), key), F.lit("@"), F.substring_index(v, "@", -1)))
            .when(v.rlike(f"^{ADDRESS}$"), F.when(octets, _address(v, key)).otherwise(v))
            .when(v.rlike(f"^(?:{ISO_DATE}|{DAY_DATE})$"), F.when(in_range, _date(v, day, key)).otherwise(v))
            .when(_is_card(v), _card(v, key))
            .when(v.rlike(f"^(?:{SOCIAL}|{PHONE}|{PHONE_ABROAD})$"), _in_format(v, permuted_text(digits, key)))
            .otherwise(v)
        )

    return _once(value, by_kind)


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal values in ``text`` replaced, and their number in ``replaced``.

    A null text stays null with 0 replacements, repeated rows are treated
    alike, and other columns stay as they are, except that a column
    ``replaced`` is overwritten.
    """
    # Most texts hold neither a digit nor an address and are passed on.
    may_hold = F.coalesce(F.col("text").rlike("[0-9@]"), F.lit(False))
    values = F.when(may_hold, F.regexp_extract_all("text", "__pattern", F.lit(0))).otherwise(F.array().cast("array<string>"))

    def rebuilt(pair: Column) -> Column:
        between = F.split(pair["text"], pair["pattern"])
        both = F.zip_with(between, pair["new"], lambda gap, value: F.concat(gap, F.coalesce(value, F.lit(""))))
        return F.array_join(both, "")

    found = docs.withColumn("__pattern", F.when(may_hold, _patterns(F.col("text")))).withColumn("__old", values).withColumn("__new", F.transform("__old", lambda v: pseudonym(v, key)))
    changed = F.size(F.filter(F.zip_with("__old", "__new", lambda a, b: a != b), lambda c: c))
    text = F.when(F.size("__new") > 0, _once(F.struct("text", F.col("__pattern").alias("pattern"), F.col("__new").alias("new")), rebuilt)).otherwise(F.col("text"))
    return found.withColumn("replaced", changed).withColumn("text", text).drop("__pattern", "__old", "__new")
