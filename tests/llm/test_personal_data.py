"""All addresses and numbers here are made up for the tests."""

import random
import re

import pytest

from routelens.llm import personal_data
from tests.llm.plain import documents

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = [(0, *m.span()) for m in EMAIL.finditer(text)]
    found += [(1, *m.span()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    found += [(2, *m.span()) for m in CARD.finditer(text) if 16 <= len(digits(m)) <= 19 and luhn(digits(m))]
    return found + [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits(m)) <= 15]


def test_patterns_equal_plain_expressions():
    rng = random.Random(1)
    for letters in ("ab.@-", "a1.@ ", "0125. ", "+1 ()-.", "4 -", "é@a.+17 "):
        for _ in range(3000):
            text = "".join(rng.choices(letters, k=rng.randrange(40)))
            assert personal_data.pattern_spans(text) == plain_spans(text), text


def test_long_hostile_texts_take_linear_time():
    for text in ("a" * 300_000, "a@" * 150_000, "1." * 150_000, "1 " * 150_000, "@a.a" * 80_000):
        personal_data.pattern_spans(text)


@pytest.fixture(scope="module")
def trained(spark):
    rng = random.Random(7)
    rows = []
    for i in range(400):
        phone = f"+49 {rng.randrange(100, 999)} {rng.randrange(1000000, 9999999)}"
        rows.append((i, f"In {rng.randrange(1900, 2030)} we sold {rng.randrange(99)} cars. Call {phone} or write to user{i}@example.org about item {i}."))
    docs = documents(spark, rows + [(900, None), (901, ""), (902, "no marks")])
    return docs, personal_data.fit_field(docs)


def test_field_keeps_base_spans_and_leaves_numbers_alone(spark, trained):
    docs, field = trained
    for r in docs.select("doc_id", "text", personal_data.personal_spans("text", field).alias("found")).collect():
        base = [(personal_data.KINDS.index(s.kind), s.start, s.end) for s in r.found if s.base]
        assert base == plain_spans(r.text or "")
        assert not any("cars" in r.text[s.start : s.end] or r.text[s.start : s.end].isdigit() and s.end - s.start < 5 for s in r.found)


def test_repeated_words_agree(trained):
    field = trained[1]
    text = "Call +49 351 5550123 today. The number 5550123 is free."
    found = personal_data.find_spans(text, field)
    assert [(text[s:e], base) for _, s, e, base in found] == [("+49 351 5550123", True), ("5550123", False)]


def test_disguised_data_is_found_and_ordinary_numbers_stay(trained):
    """Forms of data that no pattern knows, with numbers that training never saw."""
    field, rng = trained[1], random.Random(5)
    found = {"phone": 0, "email": 0}
    for _ in range(200):
        area, line = rng.randrange(100, 999), rng.randrange(1000000, 9999999)
        forms = {"phone": rng.choice((f"49 {area} {line}", f"{area}-{line}", f"49-{area}-{line}")), "email": f"user{rng.randrange(400)}[@]example.org"}
        for kind, form in forms.items():
            text = f"Last week we got {form} from them."
            assert personal_data.pattern_spans(text) == []
            found[kind] += [(personal_data.KINDS[k], text[s:e]) for k, s, e, _ in personal_data.find_spans(text, field)] == [(kind, form)]
    assert min(found.values()) >= 180, found
    ordinary = ("1987", "2024-05-17", "3.11.2019", "12:45", "1,250,000.00", "v2.4.17", "640x480", "35%", "1990-1995", "978-3-16-148410-0", "4471902")
    for number in ordinary:
        assert personal_data.find_spans(f"Last week we got {number} from them.", field) == [], number


def test_data_beside_other_numbers(trained):
    """The card pattern takes both numbers as one and drops it, as it is too long."""
    text = "Paid with 4111111111111111 4111111111111111 twice."
    assert personal_data.pattern_spans(text) == []
    assert all(text[s:e] == "4111111111111111" for _, s, e, _ in personal_data.find_spans(text, trained[1]))


def test_training_takes_equal_texts_once_and_any_order(spark):
    rows = [(i, f"Call +49 351 55{i:05} or 00{i} at {i}:00.") for i in range(30)]
    one = personal_data.fit_field(documents(spark, rows))
    many = personal_data.fit_field(documents(spark, [*reversed(rows), *rows, (None, rows[3][1])], 5))
    assert (one.trait == many.trait).all() and (one.next_to == many.next_to).all()


def test_redaction(spark, trained):
    field = trained[1]
    table = documents(spark, [(1, "Write to a@b.org."), (2, None), (3, "")])
    got = {r.doc_id: r.clean for r in table.select("doc_id", personal_data.redacted("text", field).alias("clean")).collect()}
    assert got == {1: "Write to <EMAIL>.", 2: None, 3: ""}


def test_untrained_field_finds_the_patterns(spark):
    field = personal_data.fit_field(documents(spark, []))
    assert [f[:3] for f in personal_data.find_spans("a@b.org", field)] == [(0, 0, 7)]


def test_addresses_with_thousands_of_leading_zeros():
    text = "0" * 5000 + "1.2.3.4 and " + "0" * 5000 + "999.2.3.4"
    assert personal_data.pattern_spans(text) == [(1, 0, 5007)]
    assert len(personal_data.marked_words(text).spans) == 2
