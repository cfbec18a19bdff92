import re

import pytest

from tests.llm.samples import frame
from tidings.llm.pseudonyms import moved, permute, pseudonymise, pseudonymise_text

KEY = b"a key made up for this test"


@pytest.mark.parametrize("size", [1, 2, 10, 37, 1000])
def test_permutation_can_be_undone(size):
    new = [permute(i, size, KEY, "kind") for i in range(size)]
    assert sorted(new) == list(range(size))
    assert [permute(x, size, KEY, "kind", back=True) for x in new] == list(range(size))
    assert size < 100 or new != [permute(i, size, b"another", "kind") for i in range(size)]


# Made-up values: reserved example hosts, test card numbers, fictional phone numbers.
@pytest.mark.parametrize(
    ("value", "kind", "form"),
    [
        ("jo.doe7@mail.example.com", "email", r"[a-z]{2}\.[a-z]{3}\d@mail\.example\.com"),
        ("4111 1111 1111 1111", "card", r"\d{4} \d{4} \d{4} \d{4}"),
        ("4111111111111111", "card", r"\d{16}"),
        ("378282246310005", "card", r"\d{15}"),
        ("+1 (201) 555-0123", "phone", r"\+1 \(\d{3}\) \d{3}-\d{4}"),
        ("192.0.2.77", "ip", r"\d{1,3}(\.\d{1,3}){3}"),
        ("2001:db8::7", "ip", r"[0-9a-f:]{9,39}"),
        ("078-05-1120", "ssn", r"\d{3}-\d\d-\d{4}"),
        ("иван@example.com", "email", r"[а-џ]{4}@example\.com"),
        ("łukasz@example.com", "email", r"(?!ł)\w{6}@example\.com"),
        ("+442079460958", "phone", r"\+44\d{10}"),
        ("2024-02-29", "date", r"(19|20)\d\d-[01]\d-[0-3]\d"),
        ("31/12/1999", "date", r"[0-3]\d/[01]\d/(19|20)\d\d"),
        ("12/31/1999", "date", r"[01]\d/[1-3]\d/(19|20)\d\d"),
        ("3/14/2024", "date", r"1?\d/[1-3]\d/(19|20)\d\d"),
        ("4.3.2024", "date", r"[1-3]?\d\.1?\d\.(19|20)\d\d"),
        ("2024-3-14", "date", r"(19|20)\d\d-1?\d-[1-3]?\d"),
        ("020 7946 0958", "phone", r"0[1-9]\d \d{4} \d{4}"),
        ("(020) 7946 0958", "phone", r"\(0[1-9]\d\) \d{4} \d{4}"),
        ("01632 960123", "phone", r"0[1-9]\d{3} \d{6}"),
        ("01 99 00 12 34", "phone", r"0[1-9]( \d\d){4}"),
        ("555 555 0123", "phone", r"[2-9]\d\d [2-9]\d\d \d{4}"),
        ("0044 20 7946 0958", "phone", r"0044 \d\d \d{4} \d{4}"),
        ("GB82 WEST 1234 5698 7654 32", "iban", r"GB\d\d [A-Z]{4} \d{4} \d{4} \d{4} \d\d"),
        ("DE89370400440532013000", "iban", r"DE\d{20}"),
        ("0123456789abcdef" * 2, "secret", r"[0-9a-f]{32}"),
    ],
)
def test_format_stays_and_value_goes(value, kind, form):
    text, found = pseudonymise_text(f"See ({value}), or {value}.", KEY)
    assert [f[0] for f in found] == [kind, kind]
    first, second = re.fullmatch(r"See \((.*)\), or (.*)\.", text).groups()
    assert first == second != value and re.fullmatch(form, first)
    again, _ = pseudonymise_text(first, KEY)
    assert kind == "secret" or pseudonymise_text(first, KEY)[1][0][0] == kind and again != first


@pytest.mark.parametrize("text", ["4111111111111112", "300.1.1.1", "2023-02-30", "1.2.3.4.5", "12345678901234567890", "x@y", "price 12.50", "", "13/32/2024", "GB83WEST12345698765432", "100 200 3000", "000-12-3456", "+@example.com", "a::b", "12:30:45"])
def test_invalid_values_stay(text):
    assert pseudonymise_text(text, KEY) == (text, [])


def test_two_cards_in_a_row_and_links_across_documents(spark):
    rows = [(1, "4111111111111111 5555555555554444"), (2, "5555 5555 5555 4444")]
    new = {r.doc_id: r for r in pseudonymise(frame(spark, rows), KEY).collect()}
    assert len(new[1].found) == 2
    assert new[1].text.split()[1] == new[2].text.replace(" ", "")


def test_dates_read_as_month_and_day_stay_apart_from_others():
    days = [f"{month:02d}/{day:02d}/2023" for month in (1, 3, 5, 7, 8, 10, 12) for day in range(1, 32)]
    assert len({pseudonymise_text(day, KEY)[0] for day in days}) == len(days)


# Made-up numbers from ranges reserved for fiction.
@pytest.mark.parametrize(
    "ways",
    [
        ["+44 20 7946 0958", "+44 (0)20 7946 0958", "+442079460958", "020 7946 0958", "0044 20 7946 0958"],
        ["+1 555 555 0123", "555 555 0123", "555-555-0123", "(555) 555 0123"],
    ],
)
def test_a_phone_number_is_linked_however_it_is_written(ways):
    assert len({re.sub(r"\D", "", pseudonymise_text(way, KEY)[0])[-9:] for way in ways}) == 1


@pytest.mark.parametrize("after", ["555-555-0124", "2024 10 11", "12", "4111 1111 1111 1111", "2024-10-11", "+1 555 555 0124"])
@pytest.mark.parametrize("number", ["+15555550123", "+44 20 7946 0958", "555-555-0123", "4111111111111111", "2001:db8::7", "078-05-1120", "192.0.2.77"])
def test_values_next_to_other_numbers_go(number, after):
    text, found = pseudonymise_text(f"{number} {after}", KEY)
    assert found and found[0][1] == 0 and number not in text


def test_no_value_stands_for_itself():
    for size in (2, 3, 26, 700):
        new = [moved(i, size, KEY, "kind") for i in range(size)]
        assert sorted(new) == list(range(size)) and all(a != b for a, b in enumerate(new))
    letters = "abcdefghijklmnopqrstuvwxyz"
    assert all(not pseudonymise_text(f"{c}@example.com", KEY)[0].startswith(c) for c in letters)
