"""All keys and PII values in this module are synthetic test data."""

import hashlib
import hmac
import ipaddress
import math
from datetime import date, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st

from groundswell.llm.feistel import FeistelPermutation
from groundswell.llm.pseudonyms import Pseudonymizer, pseudonymize, depseudonymize
from tests.compare import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, with_conflicting_columns

TEST_KEY = b"a key made up for the tests"
FORWARD = Pseudonymizer(TEST_KEY, 1)
BACKWARD = Pseudonymizer(TEST_KEY, -1)

PII_KIND_BY_VALUE = {
    "Jo.Doe+7@mail.example.com": "email",
    "Émile.Großmüller@example.org": "email",
    "Michał@example.pl": "email",
    "иван@пример.рф": "email",
    "İpek.Οδός@example.gr": "email",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "GB83WEST12345698765432": "number",
    "192.0.2.17": "ip_address",
    "2001:db8::8a2e:370:7334": "ipv6_address",
    "2001:0DB8:0:0:1:0:0:1F": "ipv6_address",
    "1984-02-29": "date",
    "31/12/1999": "date",
    "7.3.1984": "date",
    "25/3/1984": "date",
    "September 3, 1984": "date",
    "17 May 2001": "date",
    "03-Feb-1970": "date",
    "078-05-1120": "ssn",
    "4111 1111 1111 1111": "card",
    "4111111111111112": "number",
    "9111111111111112": "number",
    "378282246310005": "card",
    "+1 (202) 555-0143": "phone",
    "+44 20 7946 0958": "phone",
    "+44 (20) 7946 0958": "phone",
}
NON_PII_TEXTS = "version 4.0.|in 1984|1.2.3.4.5|999.1.1.1|2023-02-30|000-12-3456|f4111111111111111a|@home".split(
    "|"
)
NON_PII_TEXTS += (
    "at 12:30:45|face::add|rows[10::2]|June 31, 1990|May 2001|5.1.2.2000".split("|")
)
NON_PII_TEXTS += "pi is 3.14159265358979|0.4111111111111111|from 500-1000 people|ISBN 9780306406157|1709510400000".split(
    "|"
)


def shape(text):
    return "".join(
        "0" if c.isdigit() else "a" if c.islower() else "A" if c.isupper() else c
        for c in text
    )


def passes_luhn_check(number):
    doubled = "".join(str(2 * int(digit)) for digit in number[-2::-2])
    return sum(map(int, number[::-2] + doubled)) % 10 == 0


@pytest.mark.parametrize("size", [2, 3, 10, 257, 1000])
def test_shift_is_invertible_permutation_without_fixed_points(size):
    permutation = FeistelPermutation(TEST_KEY, "test", size)
    shifted = [permutation.shift(value, 1) for value in range(size)]
    assert (
        sorted(shifted)
        == [permutation.shift(value, -1) for value in shifted]
        == list(range(size))
    )
    assert all(value != index for index, value in enumerate(shifted))


@pytest.mark.parametrize("value", PII_KIND_BY_VALUE)
def test_pseudonym_preserves_format_and_depends_on_key(value):
    pseudonym, spans = FORWARD.rewrite(f"({value}).")
    assert spans == [(PII_KIND_BY_VALUE[value], 1, 1 + len(value))]
    assert value not in pseudonym and shape(pseudonym) == shape(f"({value}).")
    assert BACKWARD.rewrite(pseudonym) == (f"({value}).", spans)
    assert Pseudonymizer(TEST_KEY.upper(), 1).rewrite(f"({value}).")[0] != pseudonym


@pytest.mark.parametrize("text", NON_PII_TEXTS)
def test_non_pii_text_is_unchanged(text):
    assert FORWARD.rewrite(text) == (text, [])


@given(
    st.from_regex("[0-9]{13,19}", fullmatch=True),
    st.ip_addresses(v=4),
    st.dates(date(1900, 1, 1), date(2099, 12, 31)),
)
def test_pseudonyms_preserve_validity(number, address, day):
    assert passes_luhn_check(FORWARD.rewrite(number)[0]) == passes_luhn_check(number)
    assert ipaddress.ip_address(FORWARD.rewrite(str(address))[0]) != address
    assert date.fromisoformat(FORWARD.rewrite(day.isoformat())[0]) != day


@given(
    st.lists(st.sampled_from([*PII_KIND_BY_VALUE, *NON_PII_TEXTS, *" .-/@+é1a"])).map(
        "".join
    )
)
def test_concatenated_values_round_trip(text):
    assert BACKWARD.rewrite(FORWARD.rewrite(text)[0])[0] == text


@pytest.mark.parametrize(
    ("before", "value", "after"),
    [
        ("", "BE68 5390 0754 7034", " EUR"),
        ("", "ES91 2100 0418 4502 0005 1332", " 2500"),
        ("Seat AB12 ", "4111 1111 1111 1111", ""),
        ("Paid May 3, ", "4111 1111 1111 1111", ""),
        ("2001:db8::", "192.0.2.17", ""),
    ],
)
def test_adjacent_text_does_not_prevent_detection(before, value, after):
    pseudonym, _ = FORWARD.rewrite(value)
    assert (
        pseudonym != value
        and FORWARD.rewrite(before + value + after)[0] == before + pseudonym + after
    )


@pytest.mark.parametrize(
    "text",
    [
        "Call me on 555-0143.",
        "Card no. 9780306406157",
        "card@example.com 9780306406157",
    ],
)
def test_ambiguous_number_is_replaced_only_after_preserved_context_keyword(text):
    pseudonymized, spans = FORWARD.rewrite(text)
    assert (
        len(spans) == 1
        and pseudonymized != text
        and BACKWARD.rewrite(pseudonymized) == (text, spans)
    )


@pytest.mark.parametrize("size", [2, 10, 257])
def test_shift_follows_cycle_of_reference_feistel_network(size):
    key = hmac.digest(TEST_KEY, f"test:{size:x}".encode(), "sha256")
    half_domain_size = 2 ** math.ceil(math.log2(size) / 2)

    def encrypt(value):
        left, right = divmod(value, half_domain_size)
        for round_index in range(10):
            left, right = (
                right,
                left
                ^ hashlib.shake_256(key + bytes([round_index, right])).digest(1)[0]
                % half_domain_size,
            )
        return (
            right * half_domain_size + left
            if right * half_domain_size + left < size
            else encrypt(right * half_domain_size + left)
        )

    cycle = sorted(range(size), key=encrypt)
    assert [
        FeistelPermutation(TEST_KEY, "test", size).shift(value, 1) for value in cycle
    ] == cycle[1:] + cycle[:1]


@given(st.from_regex("[0-9]{18}", fullmatch=True))
def test_iban_pseudonym_has_valid_checksum(account):
    pseudonym, _ = FORWARD.rewrite(f"DE{98 - int(account + '131400') % 97:02}{account}")
    assert (
        pseudonym[4:] != account
        and int(f"{pseudonym[4:]}1314{pseudonym[2:4]}") % 97 == 1
    )


@given(st.dates(date(1900, 1, 1), date(2099, 12, 31)))
def test_variable_width_dates_preserve_format_and_round_trip(day):
    for value in (
        f"{day:%B} {day.day}, {day.year}",
        f"{day.day} {day:%b %Y}",
        f"{day.day}/{day.month}/{day.year}",
    ):
        pseudonym, spans = FORWARD.rewrite(value)
        assert pseudonym != value and shape(pseudonym) == shape(value)
        assert BACKWARD.rewrite(pseudonym) == (value, spans)


def test_equivalent_values_get_equivalent_pseudonyms():
    for variant, canonical in [
        ("4111-1111-1111-1111", "4111111111111111"),
        ("JO@EXAMPLE.COM", "jo@example.com"),
    ]:
        assert (
            FORWARD.rewrite(variant)[0].replace("-", "").lower()
            == FORWARD.rewrite(canonical)[0]
        )
    assert FORWARD.rewrite("29.02.1984")[0].split(".")[::-1] == FORWARD.rewrite(
        "1984-02-29"
    )[0].split("-")


@given(st.dates(date(1900, 1, 1), date(2099, 12, 31)))
def test_date_pseudonym_is_consistent_across_formats(day):
    pseudonym_date = date.fromisoformat(FORWARD.rewrite(day.isoformat())[0])
    date_formats = [
        "{0:%B} {0.day}, {0:%Y}",
        "{0:%d-%b-%Y}",
        "{0.day}.{0.month}.{0:%Y}",
        "{0:%m/%d/%Y}",
        "{0:%Y/%m/%d}",
    ]
    for date_format in date_formats + ["{0.day}/{0.month}/{0:%Y}"] * (day.day > 12):
        assert FORWARD.rewrite(date_format.format(day))[0] == date_format.format(
            pseudonym_date
        )


def test_leap_year_dates_get_unique_pseudonyms_and_round_trip():
    days = [(date(2024, 1, 1) + timedelta(offset)).isoformat() for offset in range(366)]
    pseudonyms = [FORWARD.rewrite(day)[0] for day in days]
    assert (
        len(set(pseudonyms)) == 366
        and len({pseudonym[:4] for pseudonym in pseudonyms}) > 100
    )
    assert [BACKWARD.rewrite(pseudonym)[0] for pseudonym in pseudonyms] == days


def test_dataframe_with_edge_case_rows_round_trips(spark):
    pii_text = ", ".join(PII_KIND_BY_VALUE)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, pii_text),
        (50, pii_text),
        (None, "🙂 " * 400_000 + pii_text),
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, rows), "pii_spans", "changed", "spans"
    ).repartition(3)
    pseudonymized_df = pseudonymize(docs_df, TEST_KEY)
    assert collect_sorted_tuples(
        pseudonymized_df.filter("size(pii_spans) = 0"), "doc_id", "text"
    ) == list(enumerate(EDGE_CASE_TEXTS))
    suffixes = [
        row["text"][-len(pii_text) :]
        for row in collect_dicts(pseudonymized_df)
        if len(row["pii_spans"]) == len(PII_KIND_BY_VALUE)
    ]
    assert suffixes == [FORWARD.rewrite(pii_text)[0]] * 3
    assert_same_rows(
        depseudonymize(pseudonymized_df, TEST_KEY).drop("pii_spans"),
        docs_df.drop("pii_spans"),
    )


def test_empty_input_returns_no_rows_and_short_key_is_rejected(spark):
    assert pseudonymize(make_documents(spark, []), TEST_KEY).count() == 0
    with pytest.raises(ValueError, match="at least 16 bytes"):
        pseudonymize(make_documents(spark, []), b"short")
