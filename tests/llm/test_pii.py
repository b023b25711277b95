"""All names, numbers, addresses and keys in these tests are synthetic or published examples."""

import re
import unicodedata

import pyarrow as pa
import pytest

from pricetide.llm import queries
from pricetide.llm.entities import DETECTORS, NameDetector, find_mentions
from pricetide.llm.names import GIVEN_NAMES
from pricetide.llm.pii import pseudonymize, replace_pii
from tests.comparison import collect_sorted_rows
from tests.llm.made_up import documents, sort_rows, make_edge_case_rows

PII_EXAMPLES = [
    ("email", "write to {}.", "Some.One7@mail.example.org"),
    ("email", "{}***", "jürgen.78@mail3.example.com"),
    ("phone", "call +1 {}!!", "(212) 555-0142"),
    ("phone", "call {}", "212.555.0143"),
    ("phone", "+44 {} or so", "20 7946 0958"),
    ("card", "paid with {},", "4111 1111 1111 1111"),
    ("card", "2353820953013749 {}", "378282246310005"),
    ("iban", "to {} today", "DE89 3704 0044 0532 0130 00"),
    ("ssn", "number {}", "078-05-1120"),
    ("ipv4", "from {}.", "198.51.100.7"),
    ("secret", 'TOKEN = "{}"', "0123456789ABCDEF0123456789ABCDEF"),
    ("secret", "key AKIA{} here", "IOSFODNN7EXAMPLE"),
    ("secret", "Bearer eyJ{}", "hbGciOiJub25lIn0.eyJzdWIiOiJtYWRlLXVwIn0.bWFkZS11cA"),
    ("phone", "Tel.: {}", "020 7946 0959"),
    ("phone", "téléphone : {}.", "01 99 00 12 34"),
    ("street", "lives at {}, upstairs", "221B Baker Street"),
    ("street", "{} is shut", "12 Lane Road"),
    ("street", "wohnt {} in Ulm", "Lindenstraße 12a"),
    ("street", "an die {}.", "Alte-Mühlen-Str. 7"),
    ("street", "au {} à Lyon", "8, rue de l'Église"),
    ("street", "en la {}.", "Calle de Alcalá, 42"),
    ("ipv6", "host {} is up", "2001:db8::8a2e:370:7334"),
]
NON_PII_TEXTS = [
    "Version 2.0.1 of 2024-01-15 cost 1,234.50 at 12:30:45, see section 1.2.3.4.5.",
    "Order 4111111111111112 and 999.1.1.1 pass no check, nor does DE00 3704 0044 0532 0130 00.",
    "The token is spent, the password: forgotten. Meet @ noon in New York. Paul went home.",
    "In 2008 Wall Street fell. Sie ging zur Hauptstraße. 12 Leute kamen. Mobile 2019-2024.",
]


def detect_pii_kinds(text: str) -> list[str]:
    name_detector = NameDetector(
        name for names in GIVEN_NAMES.values() for name in names
    )
    return [
        mention.kind
        for mention in find_mentions([*DETECTORS, name_detector], pa.array([text]))[0]
    ]


def replace_pii_in_texts(
    spark, texts: list[str], key: str | None = "test key"
) -> list[str]:
    replaced_df = replace_pii(documents(spark, list(enumerate(texts))), key)
    return [text for _, text in collect_sorted_rows(replaced_df, "doc_id", "text")]


def test_every_pii_kind_gets_valid_format_preserving_surrogate(spark):
    texts = [template.format(value) for _, template, value in PII_EXAMPLES]
    replaced_df = replace_pii(
        documents(spark, list(enumerate(texts))), "test key"
    ).orderBy("doc_id")
    for (kind, template, value), row in zip(
        PII_EXAMPLES, replaced_df.collect(), strict=True
    ):
        (span,) = row.entities
        surrogate = row.text[span.start : span.end]
        assert [span.kind] == detect_pii_kinds(row.text) == [kind]
        assert surrogate != value and row.text == template.format(surrogate)
        assert kind == "ipv6" or re.sub(r"\w", "x", surrogate) == re.sub(
            r"\w", "x", value
        )


@pytest.mark.parametrize(
    ("frame", "value"),
    [
        ("IBAN {} BIC GKCCBEBB", "BE68 5390 0754 7034"),
        ("{} 1500 EUR", "ES91 2100 0418 4502 0005 1332"),
        ("ref AB12 {}", "DE89 3704 0044 0532 0130 00"),
        ("in 2024 {} was charged", "4111 1111 1111 1111"),
        ("room 3021 {} 1226", "4111 1111 1111 1111"),
    ],
)
def test_detects_ibans_and_cards_next_to_similar_tokens(frame, value):
    text = frame.format(value)
    (mentions,) = find_mentions(DETECTORS, pa.array([text]))
    assert [text[mention.start : mention.end] for mention in mentions] == [value]


@pytest.mark.parametrize(
    "address",
    [
        "10250b Old Mill Pond Rd",
        "Neue Straße 9",
        "3a, Allée des Trois Petits Ponts",
        "Avenida de los Tres Reyes Magos, 120",
    ],
)
def test_detects_longest_address_format_in_each_language(address):
    assert detect_pii_kinds(address) == ["street"]


def test_sequence_of_years_is_not_detected_as_card_number():
    assert detect_pii_kinds(" ".join(map(str, range(1990, 2060)))) == []


def test_non_pii_and_edge_case_rows_pass_through_unchanged(spark):
    docs = documents(spark, [*make_edge_case_rows(), *enumerate(NON_PII_TEXTS)])
    result_df = pseudonymize(docs)
    assert result_df.columns == docs.columns and collect_sorted_rows(
        result_df
    ) == collect_sorted_rows(docs)


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    english, russian, other_text = replace_pii_in_texts(
        spark,
        [
            "Maria Lopez met John Lopez . Ms Lopez , LOPEZ , Maria",
            "Иван Петров и Анна Петрова",
            "Dr. Lopez",
        ],
    )
    female_name, surname, _, male_name, repeated_surname, *remaining_tokens = (
        english.split()
    )
    assert female_name in set(GIVEN_NAMES["latin", "female"]) - {"Maria"}
    assert male_name in set(GIVEN_NAMES["latin", "male"]) - {"John"}
    assert surname == repeated_surname != "Lopez" and surname.istitle()
    assert remaining_tokens == [
        ".",
        "Ms",
        surname,
        ",",
        surname.upper(),
        ",",
        female_name,
    ]
    assert other_text == f"Dr. {surname}"

    male_name, male_surname, _, female_name, female_surname = russian.split()
    assert (
        male_name in GIVEN_NAMES["cyrillic", "male"]
        and female_name in GIVEN_NAMES["cyrillic", "female"]
    )
    assert (
        male_surname != "Петров"
        and male_surname.endswith("ов")
        and female_surname == male_surname + "а"
    )
    assert all(
        unicodedata.name(letter).startswith("CYRILLIC") for letter in male_surname
    )


def test_surrogates_are_consistent_across_formats_and_depend_on_key(spark):
    texts = ["+1 (212) 555-0142", "212-555-0142", "ann@example.org", "ANN@EXAMPLE.ORG"]
    replaced = replace_pii_in_texts(spark, texts)
    assert re.sub(r"\D", "", replaced[0]) == "1" + replaced[1].replace("-", "")
    assert replaced[2].upper() == replaced[3]
    assert replace_pii_in_texts(spark, texts[::-1]) == replaced[::-1]
    assert not set(replace_pii_in_texts(spark, texts, key="another key")) & set(
        replaced
    )


def test_address_surrogates_preserve_street_type_and_map_street_names_consistently(
    spark,
):
    texts = [
        "12 Baker Street",
        "12 Baker St",
        "14 Baker Street",
        "Lindenstraße 3",
        "Lindenstr. 3",
    ]
    english, english_abbrev, neighbour, german, german_abbrev = map(
        str.split, replace_pii_in_texts(spark, texts)
    )
    assert english[:2] == english_abbrev[:2] and (english[2], english_abbrev[2]) == (
        "Street",
        "St",
    )
    assert neighbour[1] == english[1] != "Baker" and neighbour[0] != english[0]
    assert (
        german_abbrev
        == [german[0].replace("straße", "str."), german[1]]
        != texts[-1].split()
    )


def test_national_and_international_phone_formats_resolve_to_same_entity(spark):
    texts = [
        "Tel 020 7946 0958",
        "+44 20 7946 0958",
        "Phone: 1-212-555-0142",
        "212-555-0142",
    ]
    national, international, long_distance, local = replace_pii_in_texts(spark, texts)
    assert national == international.replace("+44 ", "Tel 0") != texts[0]
    assert long_distance == f"Phone: 1-{local}"


def test_surrogates_stay_unique_when_format_value_space_is_exhausted(spark):
    surnames = [f"Mr {a}{b}" for a in "BCDFGHJKLMNP" for b in "aeiou"]
    ip_addresses = [
        f"{a}.{b}.{c}.1"
        for a in range(1, 10)
        for b in range(1, 10)
        for c in range(1, 10)
    ]
    street_addresses = [
        f"{n} {a}{b} Road" for n in range(1, 10) for a in "BCDFGHJKLM" for b in "aeiou"
    ]
    originals = surnames + ip_addresses + street_addresses
    replaced = replace_pii_in_texts(spark, originals * 2)
    assert replaced[: len(originals)] == replaced[len(originals) :]
    assert len(set(replaced) - set(originals)) == len(originals)


def test_duplicate_rows_and_null_ids_get_same_surrogate(spark):
    rows = [
        (1, "ann@example.org"),
        (1, "ann@example.org"),
        (None, "ann@example.org"),
        (2, None),
    ]
    replaced = collect_sorted_rows(
        replace_pii(documents(spark, rows)), "doc_id", "text", "n_entities"
    )
    text = replaced[0][1]
    assert text != "ann@example.org"
    assert replaced == sort_rows(
        [(1, text, 1), (1, text, 1), (None, text, 1), (2, None, 0)]
    )


def test_empty_input_returns_no_rows(spark):
    assert replace_pii(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "filler",
    [
        "a",
        "a.",
        "1",
        "1.",
        "1 ",
        "token ",
        "+4",
        "Mr ",
        "a@",
        "eyJ-",
        "Aa-St ",
        "AB12 ",
    ],
)
def test_detects_pii_after_long_run_of_partial_matches(filler):
    assert detect_pii_kinds(filler * 20_000 + " | ann@example.org")[-1] == "email"


def test_removes_original_pii_values_from_corpus(
    spark, corpus_folder, sample_documents
):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|(?:\d+\.){3}\d+|\b[\da-f]{40}\b"
    )
    replaced = dict(
        collect_sorted_rows(
            queries.pii_surrogates(spark, corpus_folder), "doc_id", "text"
        )
    )
    match_count = 0
    for doc_id, text in collect_sorted_rows(sample_documents, "doc_id", "text"):
        values = pii_pattern.findall(text)
        match_count += len(values)
        assert not any(value in replaced[doc_id] for value in values)
        assert re.search(r"\d\d", text) or replaced[doc_id] == text
    assert match_count > 30
