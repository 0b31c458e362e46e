"""Tests for PII detection and surrogates. All names, numbers and credentials are synthetic."""

import re

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from kinrank.llm import queries
from kinrank.llm.entities import find_entities, normalize_entity, luhn_remainder
from kinrank.llm.names import GIVEN_NAMES
from kinrank.llm.pii import assign_surrogates, replace_pii
from kinrank.llm.surrogates import MAX_ATTEMPTS, propose, spell_like
from tests.helpers import assert_same_rows, data_dir, fetch
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    make_prose,
    table,
    with_conflicting_columns,
)

SECRET = b"made up for the tests"
EXAMPLES = [
    ("email", "write to {}.", "Jo.Doe+news@mail.example.com"),
    ("phone", "call +1 {} now", "(202) 555-0143"),
    ("phone", "call +44 {}.", "20 7946 0958"),
    ("card", "pay with {},", "4111 1111 1111 1111"),
    ("card", "pay with {}", "378282246310005"),
    ("ssn", "SSN {}", "078-05-1120"),
    ("iban", "to {} today", "DE89 3704 0044 0532 0130 00"),
    ("ipv4", "from {}:8080", "192.0.2.17"),
    ("ipv6", "from {} on", "2001:db8::8a2e:370:7334"),
    ("secret", 'api_key = "{}"', "0123456789abcdef0123"),
    ("secret", "use ghp_{} here", "Made0Up0For0The0Tests0123"),
    ("secret", "use xoxb-{} here", "0123456789-MadeUpForTheTests"),
    ("secret", "Authorization: Bearer {}.", "made.up.for.the.tests.0123"),
    ("secret", "cookie eyJ{};", "MadeUpHeader.MadeUpClaims.MadeUp_Signature"),
    ("secret", "postgres://app:{}@localhost/db", "madeUp4Tests"),
    (
        "secret",
        "-----BEGIN RSA PRIVATE KEY-----\n{}-----END",
        "Made+Up/For0The\nTests0123==\n",
    ),
    ("phone", "call {} now", "202 555 0143"),
]
NARROW_EXAMPLES = [
    ("email", "write to {}.", "A@B.TEST"),
    ("ipv4", "from {} on", "1.2.3.4"),
    ("ipv6", "from {} on", "fe80::1"),
    ("phone", "call +354 {}.", "555 0143"),
    ("secret", 'password = "{}"', "********"),
    ("surname", "Dr. {}", "Աբ"),
]


def extract_entities(text: str) -> list[tuple[str, str]]:
    return [(kind, text[start:end]) for start, end, kind in find_entities(text)]


def make_replacement(
    kind: str, mention: str, secret: bytes = SECRET, attempt: int = 0
) -> str:
    return spell_like(
        mention, kind, propose(secret, kind, normalize_entity(kind, mention), attempt)
    )


def shape(value: str) -> str:
    return re.sub("[0-9]", "9", re.sub("[A-Z]", "A", re.sub("[a-z]", "a", value)))


@pytest.mark.parametrize(("kind", "sentence", "value"), EXAMPLES)
def test_surrogate_is_distinct_valid_and_format_preserving(kind, sentence, value):
    assert extract_entities(sentence.format(value)) == [(kind, value)]
    surrogate = make_replacement(kind, value)
    assert extract_entities(sentence.format(surrogate)) == [(kind, surrogate)]
    assert shape(surrogate) == shape(value)
    assert len({value, surrogate, make_replacement(kind, value, b"another key")}) == 3
    assert kind != "card" or luhn_remainder(normalize_entity(kind, surrogate)) == 0


@pytest.mark.parametrize(("kind", "sentence", "value"), EXAMPLES + NARROW_EXAMPLES)
def test_surrogate_remains_valid_after_many_collisions(kind, sentence, value):
    for attempt in range(MAX_ATTEMPTS, 3 * MAX_ATTEMPTS):
        surrogate = make_replacement(kind, value, attempt=attempt)
        assert surrogate != value and extract_entities(sentence.format(surrogate)) == [
            (kind, surrogate)
        ]
        assert (kind, sentence, value) not in NARROW_EXAMPLES or len(surrogate) > len(
            value
        )


def test_no_false_positives_on_pii_like_text():
    clean_text = """Apache License, Version 2.0. On 2024-01-15 at 12:30:45, build 1.2.3.4.5 of
        std::vector cost 1,234,567.89 @ 999.1.1.1; see ISBN 9780306406158. May Day in New York.
        The token: none. Bearer responsibilities-and-duties, https://example.com:8080/@home"""
    assert extract_entities(clean_text) == []


@pytest.mark.parametrize("between", ["", "M. ", "M. J. ", "van der ", "de la "])
def test_detects_names_with_initials_and_particles(between):
    assert extract_entities(f"by Anna {between}Quill.") == [
        ("female_name", "Anna"),
        ("surname", "Quill"),
    ]


@pytest.mark.parametrize(
    ("text", "names"),
    [
        (
            "Juan Carlos Quillez Marrero de la Zarzal",
            "Juan Carlos Quillez Marrero Zarzal",
        ),
        ("Anna M. J. van der Quill", "Anna Quill"),
        ("Interview With John Smith And Mary Jones", "John Smith Mary Jones"),
        ("CALL JOHN SMITH OR MARY JONES AT NOON", "JOHN SMITH MARY JONES"),
        ("John Smith And Dr. Quill In Town", "John Smith Quill"),
        ("MR. AND MRS. QUILL", "QUILL"),
        ("From John To Mary", "John Mary"),
        ("Mr. To And Anna Herr", "To Anna Herr"),
        ("Dear Sir Or Madam In Santa Barbara", ""),
    ],
)
def test_detects_all_name_parts_in_capitalized_word_sequences(text, names):
    assert [mention for _, mention in extract_entities(text)] == names.split()


def test_classifies_each_name_in_unpunctuated_list():
    entities = extract_entities(
        "José Luis Quillez Marrero Mary Jones Mrs Xyla Quill " * 1000
    )
    expected_kinds = (
        ["male_name"] * 2 + ["surname"] * 2 + ["female_name", "surname"] * 2
    )
    assert [kind for kind, _ in entities] == expected_kinds * 1000


def test_replaces_all_parts_of_long_and_subsequent_names(spark):
    rows = [(1, "José Luis Quillez Marrero And Mary Jones met. Marrero thanked Jones.")]
    (row,) = replace_pii(make_documents_df(spark, rows), SECRET).collect()
    assert re.fullmatch(
        r"\w+ \w+ \w+ (\w+) And \w+ (\w+) met\. \1 thanked \2\.", row.text
    )
    assert not re.search(r"\b(José|Luis|Quillez|Marrero|Mary|Jones)\b", row.text)


@pytest.mark.parametrize(("kind", "script"), GIVEN_NAMES)
def test_given_name_surrogates_preserve_gender_and_script(kind, script):
    name = GIVEN_NAMES[kind, script][0].capitalize()
    assert make_replacement(kind, name).lower() in GIVEN_NAMES[kind, script]


def test_surname_surrogates_preserve_script_and_gendered_suffix():
    assert re.fullmatch("[А-Я][а-я]+ова", make_replacement("surname", "Петрова"))
    assert re.fullmatch("[А-Я]+ОВ", make_replacement("surname", "ПЕТРОВ"))
    assert re.fullmatch("[Α-Ω][α-ω]+ος", make_replacement("surname", "Παπαδόπουλος"))


@given(
    st.lists(st.sampled_from([*"@.-+ :()İß日٣²", "Mr ", "Ab", "12", "4111", "token="]))
)
def test_every_detected_entity_has_a_replacement(tokens):
    for kind, mention in extract_entities("x" + "".join(tokens) + "@example.com"):
        assert make_replacement(kind, mention)


def test_surrogates_are_consistent_across_formats_and_documents(spark_at_scale):
    rows = [
        (1, "é Anna Quill, (202) 555-0143, a@example.com. Ms. Quill, or ANNA."),
        (2, "é Peter Quill, 202.555.0143, A@EXAMPLE.COM."),
    ]
    texts = dict(replace_pii(make_documents_df(spark_at_scale, rows), SECRET).collect())
    pattern = r"é (\w+) (\w+), \((\d{3})\) (\d{3})-(\d{4}), (\S+)\. Ms\. \2, or (\w+)\."
    given_name, surname, *phone, email, uppercase_name = re.fullmatch(
        pattern, texts[1]
    ).groups()
    assert uppercase_name == given_name.upper() != "ANNA" and surname != "Quill"
    assert texts[2].endswith(f" {surname}, {'.'.join(phone)}, {email.upper()}.")


def test_surrogates_remain_unique_when_format_space_is_exhausted(spark):
    originals = [".".join(str(n)) for n in range(1111, 7000) if "0" not in str(n)]
    rows = [("ipv4", value) for value in originals]
    entities_df = table(spark, rows, kind=pa.string(), identity=pa.string())
    surrogates = [
        row.surrogate for row in assign_surrogates(entities_df, SECRET).collect()
    ]
    assert len(set(surrogates) - set(originals)) == len(surrogates) == len(originals)
    assert (
        2000 < sum(shape(value) == "9.9.9.9" for value in surrogates) < len(originals)
    )
    assert all(extract_entities(value) == [("ipv4", value)] for value in surrogates)


def test_edge_case_rows(spark):
    long_text = make_prose(1, 100_000)
    rows = make_edge_case_rows() + [(None, f"{long_text} 192.0.2.17")] * 2
    corpus_df = with_conflicting_columns(
        make_documents_df(spark, rows), "kind", "edits", "surrogate"
    )
    result_df = replace_pii(corpus_df, SECRET)
    assert result_df.dtypes == corpus_df.dtypes
    expected = (
        make_edge_case_rows()
        + [(None, f"{long_text} {make_replacement('ipv4', '192.0.2.17')}")] * 2
    )
    assert_same_rows([row[:2] for row in result_df.collect()], expected)
    assert replace_pii(make_documents_df(spark, []), SECRET).collect() == []


def test_report_on_sample_corpus(spark):
    input_dir = data_dir("sf0.01")
    pii_pattern = r"\S+@\S+\w|\d{16}|(?:\d+\.){3}\d+|\(\d{3}\) \d{3}-\d{4}|[0-9a-f]{40}"
    originals = dict(fetch(input_dir, "SELECT doc_id, text FROM documents"))
    report = queries.pii_surrogates(spark, input_dir).collect()
    assert len(report) == len(originals) and any(row.n_entities for row in report)
    for row in report:
        values = re.findall(pii_pattern, originals[row.doc_id])
        assert row.n_entities == len(values) and not any(
            value in row.text for value in values
        )
        assert re.sub(pii_pattern, "", row.text) == re.sub(
            pii_pattern, "", originals[row.doc_id]
        )
