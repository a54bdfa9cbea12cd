import re

from salesstrata.llm import pseudonyms, reputation

# The personal data in these texts is made up for the test.
TEXTS = [
    "card 4111 1111 1111 1111 or 4111111111111111, not 4111111111111112",
    "call +1 (988) 555-2485 or 1-988-555-2485",
    "host 42.144.35.254, not 300.1.1.1",
    "born 1980-02-29 and 29.02.1980, not 31.02.1980",
    "write to jo.doe42@mail.example.com!",
    "no personal data, only 2024 and 1,234.56",
    "",
    None,
]


def _luhn(digits):
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def test_values_change_within_their_format_and_stay_linked(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "i int, text string")
    new = {r.i: r for r in pseudonyms.pseudonymise(docs, "key").collect()}
    assert [new[i].replaced for i in range(8)] == [2, 2, 1, 2, 1, 0, 0, 0]
    assert [new[i].text for i in (5, 6, 7)] == TEXTS[5:]
    for i in range(5):
        assert new[i].text != TEXTS[i] and re.sub("[0-9]", "0", re.sub("[a-z]", "a", new[i].text))[:8] == re.sub("[0-9]", "0", re.sub("[a-z]", "a", TEXTS[i]))[:8]
    spaced, plain = re.findall(r"\d[\d ]{14,}\d", new[0].text)[:2]
    assert spaced.replace(" ", "") == plain and _luhn(plain) and new[0].text.endswith("not 4111111111111112")
    first, second = re.search(r"born (\S+) and (\S+),", new[3].text).groups()
    assert first.split("-") == second.split(".")[::-1]
    assert all(int(p) < 256 for p in re.search(r"host ([\d.]+),", new[2].text)[1].split(".")) and "300.1.1.1" in new[2].text
    assert "@mail.example.com!" in new[4].text


def test_values_before_other_numbers_change(spark):
    # The personal data in these texts is made up for the test.
    values = ["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111", "3782 822463 10005", "411111 1111111111"]
    values += ["555-123-4567", "5551234567", "+44 20 7946 0958"]
    after = ["190.137.223.204", "123", "12 times", "123 Main Street", "1980-02-29"]
    texts = [f"{v} {a}" for v in values[:4] + values[5:] for a in after] + values
    texts += ["2024 4111 1111 1111 1111", "12 4111111111111111", "4111111111111111-123"]
    docs = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    new = {texts[r.i]: r for r in pseudonyms.pseudonymise(docs, "key").collect()}
    for value in values[:4] + values[5:]:
        alone = new[value].text
        assert alone != value
        for other in after:
            row = new[f"{value} {other}"]
            if value.startswith("+") and other[0] == "1" and other != after[0]:
                assert value not in row.text
                continue
            assert row.text.startswith(f"{alone} ") and row.replaced == 1 + (other in (after[0], after[4])), row
            assert row.text.endswith(f" {other}") == (row.replaced == 1)
    assert new[values[4]].replaced == 1
    assert new[texts[-3]].text == f"2024 {new[values[1]].text}"
    assert new[texts[-2]].text == f"12 {new[values[0]].text}" and new[texts[-1]].text == f"{new[values[0]].text}-123"


def test_dates_with_the_month_first_change(spark):
    texts = ["12/31/1999", "31/12/1999", "1999-12-31", "13/31/1999", "12.31.1999"]
    docs = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    new = [r.text for r in pseudonyms.pseudonymise(docs, "key").orderBy("i").collect()]
    year, month, day = new[2].split("-")
    assert new == [f"{month}/{day}/{year}", f"{day}/{month}/{year}", new[2], *texts[3:]] and new[2] != texts[2]


def test_numbers_are_permuted(spark):
    from pyspark.sql import functions as F

    df = spark.range(12 * 10).select(pseudonyms.permuted_number(F.col("id"), (12, 10), "k").alias("n"))
    assert sorted(r.n for r in df.collect()) == list(range(120))


RULES = [("allow", "good.net/"), ("block", "bad.net/"), ("block", "net/x"), ("allow", "b.net/x/y")]


def test_rules_and_reputation(spark):
    urls = ["http://a.Good.net/x", "https://bad.net", "ftp://b.net/x/y?q", "http://b.net/x/z#f", "b.net/x", None, "http://notgood.net/q"]
    rows = {r.page_id: r for r in reputation.judge(spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string"), RULES).collect()}
    assert [rows[i].rule for i in range(7)] == ["good.net/", None, "b.net/x/y", "net/x", None, None, None]
    assert (rows[0].host, rows[0].path, rows[1].path) == ("a.good.net", "/x", "") and rows[4].host == rows[5].path == ""


def test_hosts_with_bad_outcomes_are_blocked(spark):
    urls = [f"http://spam.example.com/ad/{i}" for i in range(40)] + [f"http://fine.example.com/ok/{i}" for i in range(40)]
    urls += ["http://spam.example.com/new", "http://fine.example.com/new", "http://unknown.example.org/new"]
    rules = [("block", "com/ad/"), ("allow", "com/ok/")]
    found = {r.page_id: r.verdict for r in reputation.judge(spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string"), rules).collect()}
    assert [found[i] for i in (80, 81, 82)] == ["block", "allow", "allow"]
    assert reputation.judge(spark.createDataFrame([], "page_id bigint, url string"), rules).count() == 0


def test_sites_under_one_public_suffix_are_not_one_domain(spark):
    parents = {h: reputation.domain_and_suffix(h, reputation.public_suffixes()) for h in ("a.b.co.nz", "co.nz", "x.y.z.ck", "a.www.ck", "a.b.example", "")}
    assert list(parents.values()) == [("b.co.nz", "co.nz"), ("co.nz", "co.nz"), ("y.z.ck", "z.ck"), ("www.ck", "ck"), ("b.example", "example"), ("", "")]
    pages = spark.createDataFrame([("a.one.co.nz", True), ("b.one.co.nz", None), ("two.co.nz", False), ("three.co.nz", None)] * 9, "host string, good boolean")
    found = {r.host: r.expected for r in reputation.reputations(pages, pages.good, reputation.public_suffixes()).collect()}
    assert found["b.one.co.nz"] > found["three.co.nz"] > found["two.co.nz"]
