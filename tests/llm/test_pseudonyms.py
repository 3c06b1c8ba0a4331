"""Test pseudonymization with exact round trips. All numbers, addresses and keys are synthetic."""

from __future__ import annotations

import hashlib
import ipaddress
import random
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    assert_native_plan,
    create_df_with_conflicting_columns,
    generate_text,
)
from tests.support import assert_same_rows
from tillwatch.llm import feistel, queries
from tillwatch.llm.pseudonyms import OUTPUT_COLUMNS, pseudonymize


def luhn_checksum(number):
    digits = map(int, reversed(re.sub(r"\D", "", number)))
    return (
        sum(sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)) % 10
    )


def iban_checksum(iban):
    compact = iban.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def generate_fake_pii(rng):
    def random_digits(count):
        return "".join(rng.choices("0123456789", k=count))

    card_payload = f"37{random_digits(12)}"
    bban = f"WEST{random_digits(14)}"
    return [
        (
            "card",
            next(
                card_payload + digit
                for digit in "0123456789"
                if not luhn_checksum(card_payload + digit)
            ),
        ),
        (
            "card",
            f"4{random_digits(3)} {random_digits(4)} {random_digits(4)} {random_digits(4)}",
        ),
        ("iban", f"GB{98 - iban_checksum(f'GB00{bban}'):02d}{bban}"),
        ("phone", f"+1 ({rng.randint(200, 999)}) 555-{random_digits(4)}"),
        ("phone", f"+44 20 {random_digits(4)} {random_digits(4)}"),
        (
            "ssn",
            f"{rng.choice([1, 665, 667, 899]):03d}-{rng.randint(10, 99)}-1{random_digits(3)}",
        ),
        ("ip", ".".join(str(rng.choice([0, 9, 10, 99, 100, 255])) for _ in range(4))),
        (
            "date",
            rng.choice(
                [
                    "1900-01-01",
                    "2099-12-31",
                    "2024-02-29",
                    f"19{random_digits(2)}-07-04",
                ]
            ),
        ),
        ("email", f"Jo.Doe{random_digits(2)}@mail.example.com"),
    ]


def pseudonymize_texts(spark, texts, key="test key"):
    pseudonymized_df = pseudonymize(
        create_df_with_conflicting_columns(spark, enumerate(texts)), key
    )
    return [row.text for row in sorted(pseudonymized_df.collect())]


def test_feistel_network_permutes_entire_domain(spark):
    id_col = F.col("id")
    digit_radix_pairs = [
        (id_col % 7, 7),
        (F.floor(id_col / 7) % 10, 10),
        (F.floor(id_col / 70), 3),
    ]
    permuted_col = feistel.permute(
        F.array(*(feistel.symbol(*p) for p in digit_radix_pairs)), "key", F.lit("tweak")
    )
    outputs = [tuple(row[0]) for row in spark.range(210).select(permuted_col).collect()]
    domain = [(n % 7, n // 7 % 10, n // 70) for n in range(210)]
    assert (
        sorted(outputs) == sorted(domain)
        and sum(a == b for a, b in zip(outputs, domain)) < 8
    )


def reference_feistel_network(digits, radices, key, tweak):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    for round_index in range(feistel.ROUNDS):
        seed = digest(
            f"{digest(key)}|{tweak}|{round_index}|{radices}|{digits[1 - round_index % 2 :: 2]}"
        )
        for i in range(round_index % 2, len(digits), 2):
            digits[i] = (digits[i] + int(digest(f"{seed}{i}")[:15], 16)) % radices[i]
    return digits


def test_card_and_phone_pseudonyms_match_reference_implementation(spark):
    def pseudonymize_match(match):
        digits = list(map(int, re.findall(r"\d", match[0])))
        pii_type = match.lastgroup
        span = slice(1, -1) if pii_type == "card" else slice(2, None)
        digits[span] = reference_feistel_network(
            digits[span], [10] * len(digits[span]), "test key", pii_type
        )
        if pii_type == "card":
            digits[-1] = (
                luhn_checksum(match[0]) - luhn_checksum(f"{digits[:-1]}0")
            ) % 10
        return re.sub(r"\d", "{}", match[0]).format(*digits)

    rng = random.Random(1)
    pii_pattern = re.compile(r"(?P<phone>\+44[ \d]{13})|(?P<card>\d[ \d]+\d)")
    texts = [
        "{0[1]}, {1[1]} or {4[1]} 24 hours".format(*generate_fake_pii(rng))
        for _ in range(20)
    ]
    expected = [pii_pattern.sub(pseudonymize_match, text) for text in texts]
    assert pseudonymize_texts(spark, texts) == expected


def test_pseudonyms_are_independent_of_surrounding_text(spark):
    values = [
        "BE68 5390 0754 7034",
        "ES91 2100 0418 4502 0005 1332",
        "4111 1111 1111 1111",
        "4111-1111-1111-1111",
        "+44 20 7946 0958",
        "+33 (0)1 23 45 67 89",
        "josé@example.com",
        "anna@münchen.de",
        "sean.o'brien@example.ie",
        "иван@пример.рф",
        "25/12/1980",
        "5/3/1980",
        "1980-12-25",
    ]
    templates = [
        "{0}",
        "{0} EUR 20",
        "{0} 100 euros",
        "in 2024 {0}",
        "{0} 24 hours",
        "'{0}' {0} {0}",
    ]
    templates += ["room 7305 {0} 0925"]
    texts = [template.format(value) for template in templates for value in values] + [
        " ".join(values[::-1])
    ]
    documents = create_df_with_conflicting_columns(spark, enumerate(texts))
    pseudonymized_df = pseudonymize(documents, "test key")
    actual = [row.text for row in sorted(pseudonymized_df.collect())]
    pseudonyms = actual[: len(values)]
    assert actual == [
        *(t.format(value) for t in templates for value in pseudonyms),
        " ".join(pseudonyms[::-1]),
    ]
    assert list(map(len, pseudonyms)) == list(map(len, values)) and not set(
        pseudonyms
    ) & set(values)
    assert not re.search("jos|anna|sean|brien|иван", " ".join(pseudonyms))
    assert datetime.strptime(pseudonyms[-3], "%d/%m/%Y") == datetime.fromisoformat(
        pseudonyms[-1]
    )
    assert_same_rows(
        pseudonymize(pseudonymized_df, "test key", inverse=True).drop(*OUTPUT_COLUMNS),
        documents,
    )


def test_pseudonyms_are_valid_and_reversible(spark):
    rng = random.Random(0)
    values = [value for _ in range(25) for value in generate_fake_pii(rng)]
    documents = create_df_with_conflicting_columns(
        spark, enumerate(f"Née ({value})." for _, value in values)
    )
    pseudonymized_df = pseudonymize(documents, "test key")
    for (pii_type, value), row in zip(
        values, sorted(pseudonymized_df.collect()), strict=True
    ):
        ((detected_type, pseudonym),) = row.replaced
        assert (detected_type, row.text) == (
            pii_type,
            f"Née ({pseudonym}).",
        ) and pseudonym != value
        format_masks = {
            re.sub(r"\d", "0", re.sub("[a-z]", "a", text))
            for text in (value, pseudonym)
        }
        assert len({re.sub("[A-Z]", "A", mask) for mask in format_masks}) == 1
        assert {
            "card": lambda: luhn_checksum(pseudonym) == luhn_checksum(value)
            and pseudonym[0] == value[0],
            "iban": lambda: iban_checksum(pseudonym) == 1,
            "phone": lambda: re.match(r"\+44|\+1 \([2-9]..\) [2-9]", pseudonym),
            "ssn": lambda: not re.search("^(000|666|9)|-00-|-0000", pseudonym),
            "ip": lambda: ipaddress.ip_address(pseudonym),
            "date": lambda: 1900 <= datetime.fromisoformat(pseudonym).year < 2100,
            "email": lambda: pseudonym.endswith("@mail.example.com"),
        }[pii_type]()
    assert_native_plan(pseudonymized_df)
    assert_same_rows(
        pseudonymize(pseudonymized_df, "test key", inverse=True).drop(*OUTPUT_COLUMNS),
        documents,
    )


def test_pseudonyms_are_consistent_across_formats_and_differ_by_key(spark):
    date_formats = {
        "1987-03-09T10:00": "%Y-%m-%dT10:00",
        "09.03.1987": "%d.%m.%Y",
        "03/09/1987": "%m/%d/%Y",
    }
    numbers = [
        "4111111111111111",
        "4111-1111-1111-1111",
        "+12125550123",
        "(212) 555-0123",
    ]
    numbers += ["DE89370400440532013000", "DE89 3704 0044 0532 0130 00"]
    texts = [*date_formats, *numbers]
    pseudonyms = pseudonymize_texts(spark, texts)
    assert len(set(map(datetime.strptime, pseudonyms, date_formats.values()))) == 1
    suffixes = [re.sub(r"\D", "", text)[-10:] for text in pseudonyms[3:]]
    assert suffixes[::2] == suffixes[1::2]
    assert not set(pseudonyms) & {
        *texts,
        *pseudonymize_texts(spark, texts, "another key"),
    }


def test_invalid_values_are_unchanged(spark):
    texts = [
        "2023-02-29, 2024-13-01 and 31.04.2020",
        "version 1.2.3.4.5, 300.1.1.1, 10.01.1.1 and 2.0",
        "order 4111111111112, id x4111111111111111 and 0.4111111111111111",
        "666-12-3456, 123-00-4567 and 123 555 0123",
        "DE00370400440532013000 and me@localhost",
    ]
    assert pseudonymize_texts(spark, texts) == texts


def test_handles_edge_case_rows(spark):
    long_text = (
        f"{generate_text('long', 50_000)} {'7' * 100_000} {'a.' * 50_000} "
        + "10.0.0.1 " * 300
    )
    rows = [(1, None), (2, ""), *[(None, "10.0.0.1")] * 2, (3, long_text)]
    documents = create_df_with_conflicting_columns(spark, rows, also=OUTPUT_COLUMNS)
    actual = sorted(
        pseudonymize(documents, "test key").collect(), key=lambda row: row.doc_id or 0
    )
    assert_conflicting_columns_preserved(actual)
    ip_pseudonym = actual[0].text
    expected = [
        *[(ip_pseudonym, 1)] * 2,
        (None, 0),
        ("", 0),
        (long_text.replace("10.0.0.1", ip_pseudonym), 300),
    ]
    assert [(row.text, row.n_replaced) for row in actual] == expected
    assert pseudonymize(documents.limit(0), "test key").collect() == []
    with pytest.raises(ValueError, match="need a key"):
        pseudonymize(documents, "")


def test_query_replaces_all_pii_and_preserves_other_text(spark, small, monkeypatch):
    monkeypatch.delenv(queries.PSEUDONYM_KEY_VARIABLE, raising=False)
    with pytest.raises(ValueError, match="secret key"):
        queries.pseudonymized_documents(spark, small)
    monkeypatch.setenv(queries.PSEUDONYM_KEY_VARIABLE, "test key")
    pii_pattern = re.compile(
        r"\S+@\S+\.com\b|\b\d{16}\b|\+1 \(...\) ...-\d{4}\b|\b\d+(?:\.\d+){3}\b"
    )
    original_texts = dict(
        queries.read_table(spark, small, "documents").select("doc_id", "text").collect()
    )
    for row in queries.pseudonymized_documents(spark, small).collect():
        original = original_texts.pop(row.doc_id)
        assert pii_pattern.sub("", row.text) == pii_pattern.sub("", original)
        assert not any(value in row.text for value in pii_pattern.findall(original))
    assert not original_texts
