"""Tests that pseudonyms are valid, format-preserving, consistent and reversible with the key."""

import re
from datetime import date
from ipaddress import IPv4Address

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    edge_case_rows,
    generate_prose,
    uses_python_udf,
)
from wellwatch.llm import queries
from wellwatch.llm.corpus import read_table
from wellwatch.llm.pseudonyms import feistel_permute, pseudonymise

# The key and all PII in this module are synthetic test data.
KEY = "test key"
VALID_PII_VALUES = [
    "4111111111111111",
    "4111-1111-1111-1111",
    "3782 822463 10005",
    "DE89 3704 0044 0532 0130 00",
    "GB82WEST12345698765432",
    "+1 (212) 555-0123",
    "212.555.0123",
    "+44 20 7946 0958",
    "219-09-9999",
    "192.0.2.17",
    "1984-02-29",
    "29.02.1984",
    "02/29/1984",
    "Jane.Roe+7@mail.example.com",
    "jane.roe+7@mail.example.com",
]
INVALID_PII_TEXT = "4111111111111112 DE00370400440532013000 666-09-9999 192.0.2.256 1.2.3.4.5 1983-02-29 112-555-0123"


def pseudonymise_texts(spark, texts, key=KEY, **options):
    rows_by_id = collect_by_doc_id(
        pseudonymise(documents(spark, list(enumerate(texts))), key, **options)
    )
    return [rows_by_id[n].text for n in range(len(texts))]


@pytest.fixture(scope="module")
def pseudonym(spark):
    return dict(zip(VALID_PII_VALUES, pseudonymise_texts(spark, VALID_PII_VALUES)))


def extract_digits(text):
    return re.sub(r"\D", "", text)


def test_feistel_network_is_invertible_permutation(spark):
    radices, n = F.lit([7, 10, 3]), F.col("id")
    digits = F.array(n % 7, F.floor(n / 7) % 10, F.floor(n / 70)).cast("array<int>")
    df = spark.range(210).select(digits.alias("plain"))
    df = df.withColumn("hidden", feistel_permute(F.col("plain"), radices, F.lit(KEY)))
    original, permuted, restored = zip(
        *df.select(
            "*", feistel_permute(F.col("hidden"), radices, F.lit(KEY), True)
        ).collect()
    )
    assert (
        sorted(permuted) == sorted(original)
        and permuted != original
        and restored == original
    )


def test_replaces_every_value_and_preserves_format(pseudonym):
    def get_format_mask(text):
        return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "0", text)))

    for value, replacement in pseudonym.items():
        assert replacement != value and get_format_mask(replacement) == get_format_mask(
            value
        )


def test_pseudonyms_pass_checksum_and_format_validation(pseudonym):
    for card in VALID_PII_VALUES[:3]:
        indexed_digits = enumerate(map(int, reversed(extract_digits(pseudonym[card]))))
        assert (
            sum(sum(divmod(digit * (1 + pos % 2), 10)) for pos, digit in indexed_digits)
            % 10
            == 0
        )
    for iban in VALID_PII_VALUES[3:5]:
        compact_iban = pseudonym[iban].replace(" ", "")
        assert (
            int(
                "".join(
                    str(int(char, 36)) for char in compact_iban[4:] + compact_iban[:4]
                )
            )
            % 97
            == 1
        )
    assert re.fullmatch(
        r"\+1 \([2-9]\d\d\) [2-9]\d\d-\d{4}", pseudonym["+1 (212) 555-0123"]
    )
    assert pseudonym["+44 20 7946 0958"].startswith("+44 ")
    assert IPv4Address(pseudonym["192.0.2.17"]) and date.fromisoformat(
        pseudonym["1984-02-29"]
    )


def test_pseudonyms_are_consistent_across_formats(pseudonym):
    pseudonym_date = date.fromisoformat(pseudonym["1984-02-29"])
    assert (
        extract_digits(pseudonym[VALID_PII_VALUES[1]]) == pseudonym[VALID_PII_VALUES[0]]
    )
    assert extract_digits(pseudonym["+1 (212) 555-0123"]) == "1" + extract_digits(
        pseudonym["212.555.0123"]
    )
    assert (pseudonym["29.02.1984"], pseudonym["02/29/1984"]) == (
        f"{pseudonym_date:%d.%m.%Y}",
        f"{pseudonym_date:%m/%d/%Y}",
    )
    assert pseudonym[VALID_PII_VALUES[-2]].lower() == pseudonym[VALID_PII_VALUES[-1]]


def test_pii_at_end_of_long_text_round_trips(spark, pseudonym):
    def build_text(values):
        return f"{generate_prose(100_000, 0)} {INVALID_PII_TEXT} ({', '.join(values)})."

    pseudonymised = pseudonymise_texts(spark, [build_text(VALID_PII_VALUES)])
    assert pseudonymised == [build_text(pseudonym.values())]
    assert pseudonymise_texts(spark, pseudonymised, inverse=True) == [
        build_text(VALID_PII_VALUES)
    ]


def test_invalid_nanp_numbers_map_to_invalid_nanp_numbers(spark):
    expected_patterns = {
        "+1 (017) 555-0113": r"\+1 \([01]\d\d\) [2-9]\d\d-\d{4}",
        "+10175550113": r"\+1[01]\d\d[2-9]\d{6}",
        "+1 212 155 0123": r"\+1 [2-9]\d\d [01]\d\d \d{4}",
        "+1-132-055-0152": r"\+1-[01]\d\d-[01]\d\d-\d{4}",
    }
    pseudonymised = pseudonymise_texts(spark, list(expected_patterns))
    for (value, pattern), replacement in zip(expected_patterns.items(), pseudonymised):
        assert replacement != value and re.fullmatch(pattern, replacement)
    assert extract_digits(pseudonymised[0]) == extract_digits(pseudonymised[1])
    assert pseudonymise_texts(spark, pseudonymised, inverse=True) == list(
        expected_patterns
    )


def test_different_key_produces_different_pseudonyms(spark, pseudonym):
    assert not set(
        pseudonymise_texts(spark, VALID_PII_VALUES, "another test key")
    ) & set(pseudonym.values())


def test_leaves_edge_cases_and_invalid_pii_unchanged_without_python_udfs(spark):
    docs_df = documents(
        spark,
        [
            *edge_case_rows(),
            (1, INVALID_PII_TEXT),
            (2, "7" * 100_000 + " " + "a." * 50_000 + "@"),
        ],
    )
    result_df = pseudonymise(docs_df, KEY)
    assert not uses_python_udf(result_df)
    assert list(map(tuple, result_df.collect())) == [
        (*row, 0) for row in docs_df.collect()
    ]
    assert pseudonymise(documents(spark, []), KEY).isEmpty()


def test_query_is_reversible(spark, small_tables):
    original_rows = (
        read_table(spark, small_tables, "documents").select("doc_id", "text").collect()
    )
    pseudonymised_df = spark.createDataFrame(
        queries.pseudonymised_documents(spark, small_tables).toArrow()
    )
    restored_df = pseudonymise(pseudonymised_df, queries.EXAMPLE_KEY, inverse=True)
    assert pseudonymised_df.filter("n_replaced > 0").count() > 0
    assert sorted(restored_df.select("doc_id", "text").collect()) == sorted(
        original_rows
    )
