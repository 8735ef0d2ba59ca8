"""Test that pseudonyms are format-preserving, valid, consistent across formats and reversible with the key."""

import random
import re
from datetime import date, datetime
from ipaddress import ip_address

import pytest
from pyspark.sql.functions import array, col, floor, lit

from tastemap.llm import settings
from tastemap.llm.pseudonyms import (
    feistel_permute,
    derive_key_from_texts,
    pseudonymize,
    depseudonymize,
)
from tests.llm import plain_pseudonyms
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    make_documents,
    get_physical_plan,
    with_clashing_columns,
)

# The key and all PII below are synthetic test data.
SECRET_KEY = "made-up key"
CARD_NUMBERS = [
    "4111111111111111",
    "4111 1111 1111 1111",
    "4111-1111-1111-1111",
    "3782 822463 10005",
]
IBANS = [
    "DE89370400440532013000",
    "DE89 3704 0044 0532 0130 00",
    "GB82WEST12345698765432",
]
PHONE_NUMBERS = [
    "+1 (202) 555-0143",
    "202-555-0143",
    "(202) 555-0143",
    "+12025550143",
    "+44 20 7946 0958",
]
DATE_FORMATS = {
    "1984-02-29": "%Y-%m-%d",
    "1984/02/29": "%Y/%m/%d",
    "29.02.1984": "%d.%m.%Y",
    "02/29/1984": "%m/%d/%Y",
}
EMAILS = ["Jo.Doe7@mail.example.com", "jo.doe7@mail.example.com", "éva.51@example.org"]
PII_VALUES = [
    *CARD_NUMBERS,
    *IBANS,
    *PHONE_NUMBERS,
    *DATE_FORMATS,
    *EMAILS,
    "078-05-1120",
    "667-01-0001",
    "192.0.2.41",
]
INVALID_PII_TEXT = (
    "4111111111111112 x4111111111111111 DE88370400440532013000 666-05-1120 "
    "300.1.2.3 1.2.3.4.5 3.14 1983-02-29 1850-01-01"
)


@pytest.fixture(scope="module")
def pseudonyms(spark):
    rows = pseudonymize(
        make_documents(spark, [f"See {value}, or ({value})." for value in PII_VALUES]),
        SECRET_KEY,
    ).collect()
    assert all(row.n_pseudonyms == 2 for row in rows)
    return {
        PII_VALUES[row.doc_id]: re.fullmatch(r"See (.+), or \(\1\)\.", row.text)[1]
        for row in rows
    }


def extract_digits(value):
    return re.sub(r"\D", "", value)


def test_pseudonyms_change_value_and_preserve_format(pseudonyms):
    def to_format_mask(value):
        return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "0", value)))

    assert all(
        pseudonym != original and to_format_mask(pseudonym) == to_format_mask(original)
        for original, pseudonym in pseudonyms.items()
    )


def test_pseudonyms_are_valid(pseudonyms):
    for card in CARD_NUMBERS:
        luhn_terms = [
            int(digit) * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(pseudonyms[card])))
        ]
        assert (
            sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0
            and pseudonyms[card][0] == card[0]
        )
    for iban in IBANS:
        pseudonym = pseudonyms[iban].replace(" ", "")
        assert (
            int("".join(str(int(char, 36)) for char in pseudonym[4:] + pseudonym[:4]))
            % 97
            == 1
        )
    assert ip_address(pseudonyms["192.0.2.41"])
    assert pseudonyms["+44 20 7946 0958"].startswith("+44 ") and pseudonyms[
        PHONE_NUMBERS[0]
    ].startswith("+1 (")


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    assert len({extract_digits(pseudonyms[card]) for card in CARD_NUMBERS[:3]}) == 1
    assert len({extract_digits(pseudonyms[iban]) for iban in IBANS[:2]}) == 1
    assert (
        len({extract_digits(pseudonyms[phone])[-10:] for phone in PHONE_NUMBERS[:4]})
        == 1
    )
    assert pseudonyms[EMAILS[0]].lower() == pseudonyms[EMAILS[1]]
    (parsed_date,) = {
        datetime.strptime(pseudonyms[value], fmt).date()
        for value, fmt in DATE_FORMATS.items()
    }
    assert date(1900, 1, 1) <= parsed_date < date(2100, 1, 1)


def test_depseudonymize_requires_correct_key(spark):
    text = "\n".join([*PII_VALUES, INVALID_PII_TEXT])
    pseudonymized_df = make_documents(
        spark, [pseudonymize(make_documents(spark, [text]), SECRET_KEY).first().text]
    )
    assert (
        depseudonymize(pseudonymized_df, SECRET_KEY).first().text
        == text
        != depseudonymize(pseudonymized_df, "another key").first().text
    )


def test_generated_texts_match_reference_implementation(spark):
    contexts = [
        *[
            ("", ""),
            ("卡号", "请保密"),
            ("電話は", "です"),
            ("(", ")"),
            ("pin 1234 ", "."),
            ("a\n", " 100 EUR"),
        ],
        *[("to ", " BANK"), ("call ", " 24 hours"), ("😀", ", and")],
    ]
    rng, cases = random.Random(1), []
    for generator in plain_pseudonyms.PSEUDONYM_GENERATORS * 60:
        (original, pseudonym), (second_original, second_pseudonym) = generator(
            rng, SECRET_KEY
        ), generator(rng, SECRET_KEY)
        cases += [
            (prefix + original + suffix, prefix + pseudonym + suffix, 1)
            for prefix, suffix in contexts
        ]
        separator = rng.choice(" ," if "/" in original + second_original else " /")
        cases.append(
            (
                original + separator + second_original,
                pseudonym + separator + second_pseudonym,
                2,
            )
        )
        suffixes = {
            plain_pseudonyms.card: "/12/27",
            plain_pseudonyms.day: "T10:00:00Z",
            plain_pseudonyms.address: "/24",
        }
        cases.append(
            (
                original + suffixes.get(generator, "!"),
                pseudonym + suffixes.get(generator, "!"),
                1,
            )
        )

    texts, expected, counts = zip(*cases)
    pseudonymized_rows = sorted(
        pseudonymize(make_documents(spark, texts), SECRET_KEY).collect()
    )
    assert [(row.text, row.n_pseudonyms) for row in pseudonymized_rows] == list(
        zip(expected, counts)
    )
    assert [
        row.text
        for row in sorted(
            depseudonymize(make_documents(spark, expected), SECRET_KEY).collect()
        )
    ] == list(texts)


def test_feistel_network_is_a_permutation(spark):
    vector = array(col("id") % 7, floor(col("id") / 7) % 10, floor(col("id") / 70))
    rows = (
        spark.range(210)
        .select(vector, feistel_permute(vector, lit([7, 10, 3]), lit(SECRET_KEY)))
        .collect()
    )
    assert sorted(permuted for _, permuted in rows) == sorted(
        original for original, _ in rows
    )
    assert sum(original == permuted for original, permuted in rows) < 8


def test_edge_case_rows_and_invalid_pii_are_preserved(spark, pseudonyms):
    long_text = "word " * 100_000 + "a" * 100_000 + " " + "1" * 100_000 + " "
    texts = [None, "", INVALID_PII_TEXT, INVALID_PII_TEXT, long_text + CARD_NUMBERS[0]]
    input_df = with_clashing_columns(
        make_documents(spark, texts, ids=[None, 1, 2, 2, 3])
    ).withColumn("n_pseudonyms", lit("x"))
    result_df = pseudonymize(input_df, SECRET_KEY)
    assert not re.search("Python|Pandas|InArrow", get_physical_plan(result_df))
    rows = sorted(result_df.collect(), key=lambda row: row.doc_id or 0)
    expected = [
        *[(text, 0) for text in texts[:4]],
        (long_text + pseudonyms[CARD_NUMBERS[0]], 1),
    ]
    assert [(row.text, row.n_pseudonyms) for row in rows] == expected
    assert_clashing_columns_preserved(rows)
    assert pseudonymize(make_documents(spark, []), SECRET_KEY).collect() == []


def test_derived_key_depends_on_all_texts_and_nothing_else(spark):
    texts = [*PII_VALUES, "", "long " * 100_000]
    key = derive_key_from_texts(make_documents(spark, texts))
    assert key == derive_key_from_texts(
        with_clashing_columns(make_documents(spark, [None, *texts[::-1]])).coalesce(1)
    )
    variants = [
        [],
        texts[1:],
        [*texts, CARD_NUMBERS[0], CARD_NUMBERS[0]],
        [*texts[:-1], f"{texts[-1]}!"],
    ]
    assert (
        len(
            {
                key,
                *[
                    derive_key_from_texts(make_documents(spark, variant))
                    for variant in variants
                ],
            }
        )
        == len(variants) + 1
    )


def test_key_cannot_be_rederived_from_pseudonymized_output(spark):
    docs_df = make_documents(spark, CARD_NUMBERS)
    key = settings.get_pseudonym_key(docs_df)
    pseudonymized_df = make_documents(
        spark, [row.text for row in pseudonymize(docs_df, key).collect()]
    )
    assert {row.text for row in depseudonymize(pseudonymized_df, key).collect()} == set(
        CARD_NUMBERS
    )
    assert not {
        row.text
        for row in depseudonymize(
            pseudonymized_df, settings.get_pseudonym_key(pseudonymized_df)
        ).collect()
    } & set(CARD_NUMBERS)


def test_session_config_key_takes_precedence(spark):
    session = spark.newSession()
    session.conf.set(settings.PSEUDONYM_KEY_SETTING, SECRET_KEY)
    assert (
        settings.get_pseudonym_key(make_documents(session, CARD_NUMBERS)) == SECRET_KEY
    )
