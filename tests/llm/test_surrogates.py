"""Tests for replacing PII with surrogate values. All names, addresses, numbers and keys here are synthetic."""

import random
import re
from ipaddress import IPv4Address, IPv6Address
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from peakcast.llm import queries
from peakcast.llm.entities import Mention, find_mentions
from peakcast.llm.formats import HAN_GIVEN_NAME_CHARS, SURROGATE_NAMES, ValueFormat
from peakcast.llm.names import GIVEN_NAMES, HAN_SURNAMES
from peakcast.llm.surrogates import SurrogateGenerator, replace_personal_data
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_clashing_columns_are_intact,
    collect_sorted_by_id,
    documents,
    edge_case_documents,
    read_sample_table,
    with_clashing_columns,
)
from tests.support import assert_same_rows, table, collect_sorted_tuples

KEY = b"test key"


def rewrite(text, key=KEY):
    return SurrogateGenerator(key).rewrite(pa.array([text]), pa.nulls(1))[0].as_py()


def pieces(row):
    return [row["text"][span["start"] : span["end"]] for span in row["surrogates"]]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("mail Zoé.7@mail.example.com.", [("email", "zoé.7@mail.example.com")]),
        ("+1 (499) 555-6503%%% or 499.555.6503", [("phone", "4995556503")] * 2),
        ("call +49 30 1234567.", [("phone", "301234567")]),
        ("call +49 (0)30 1234567.", [("phone", "301234567")]),
        (
            "AT61 1904 3002 3457 3201 BIC, not AT62190430023457320",
            [("iban", "at611904300234573201")],
        ),
        (
            "2001:0DB8:0:0:0:0:0:7a. Not a::b, x[1::2] or 12:30:45",
            [("ip", "2001:db8::7a")],
        ),
        (
            "at 12 Quill Hollow Road or Tannweg 7",
            [("street", "12 quill hollow road"), ("street", "tannweg 7")],
        ),
        ("The Long Road of 1990 led 3 men to the Plaza. Er ging weg 2 Tage", []),
        ("378282246310005 at 1700000000001", [("card", "378282246310005")]),
        ("at 10.0.213.7. Not 1.2.3.4.5 or 300.1.1.1", [("ip", "10.0.213.7")]),
        ("4111 1111 1111 1111, 4111111111111111!!", [("card", "4111111111111111")] * 2),
        ("no. 123-45-6789", [("ssn", "123456789")]),
        (
            "Dr. Quillon met Mary O'Dell",
            [("name", "quillon"), ("given_name", "mary"), ("name", "o'dell")],
        ),
        (
            "John F. Birch met Mr. J.R. Quillon",
            [("given_name", "john"), ("name", "birch"), ("name", "quillon")],
        ),
        (
            "Mary Beth Quillon sat. Then",
            [("given_name", "mary"), ("name", "beth"), ("name", "quillon")],
        ),
        ("con Maria de la Plumera", [("given_name", "maria"), ("name", "plumera")]),
        ("Frau Prof. Dr. van der Plume", [("name", "plume")]),
        (
            "Version 2.0 of 2020-01-05 costs 1,000,000, pi is 3.141592653589793. Paul ran @home",
            [],
        ),
    ],
)
def test_find_mentions_detects_pii(text, expected):
    actual = [
        mention
        for _, _, mentions in find_mentions(pa.array([text]))
        for mention in mentions
    ]
    assert [(mention.kind, mention.value) for mention in actual] == expected


def test_numeric_surrogates_preserve_format_and_are_consistent():
    text = "+1 (499) 555-6503, 499-555-6503, 4111-1111-1111-1111, 4111111111111111, 123-45-6789 and 10.0.213.7"
    row = rewrite(text)
    assert re.sub(r"\d", "0", row["text"]) == re.sub(r"\d", "0", text)
    international, national, grouped_card, card, _, _ = (
        re.sub(r"\D", "", surrogate) for surrogate in pieces(row)
    )
    assert international == "1" + national and grouped_card == card
    assert (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(card))
        )
        % 10
        == 0
    )
    assert all(int(octet) < 256 for octet in pieces(row)[-1].split("."))
    assert not any(surrogate in text for surrogate in pieces(row))


def test_iban_surrogate_preserves_country_and_has_valid_check_digits():
    grouped, compact = pieces(
        rewrite("GB82 WEST 1234 5698 7654 32 is GB82WEST12345698765432")
    )
    assert (
        re.fullmatch(r"GB\d\d [A-Z]{4}( \d{4}){3} \d\d", grouped)
        and grouped.replace(" ", "") == compact
    )
    assert (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )
    assert "12345698765432" not in compact


def test_equivalent_ip_notations_get_same_surrogate():
    compressed, expanded, mapped = pieces(
        rewrite("2001:db8::7a, 2001:0DB8:0:0:0:0:0:007A and 0:0:0:0:0:ffff:c000:207")
    )
    assert (
        IPv6Address(compressed) == IPv6Address(expanded) != IPv6Address("2001:db8::7a")
    )
    assert mapped == pieces(rewrite("192.0.2.7"))[0]


@pytest.mark.parametrize(
    "street, form",
    [
        ("221 Quill Street", r"[1-9]\d\d [A-Z][a-z]{4} Street"),
        ("Tannhofstraße 14", r"[A-Z][a-z]{6}straße [1-9]\d"),
        ("8, rue Plumier", r"[1-9], rue [A-Z][a-z]{6}"),
        ("Calle Plumero 31", r"Calle [A-Z][a-z]{6} [1-9]\d"),
    ],
)
def test_street_surrogate_preserves_street_type_and_format(street, form):
    for key in range(1, 30):
        first, second = pieces(
            rewrite(f"to {street} and back from {street}.", bytes([key]))
        )
        assert first == second != street and re.fullmatch(form, first)


@pytest.mark.parametrize(
    "name, script, gender, surname",
    [
        ("Maria Quintero", "Latin", "female", r"[A-Z][a-z]{6}o"),
        ("John Birch", "Latin", "male", r"[B-Z][aeiou][b-z]{3}"),
        ("Ольга Зайцева", "Cyrillic", "female", r"[А-Я][а-я]{3}ева"),
        ("Иван Зайцев", "Cyrillic", "male", r"[А-Я][а-я]{3}ев"),
        ("Νίκος Λαμπρος", "Greek", "male", r"[Α-Ω][α-ω]{4}ος"),
    ],
)
def test_name_surrogates_preserve_gender_script_and_coreference(
    name, script, gender, surname
):
    given, family = name.split()
    first, last, last_upper, first_repeated = pieces(
        rewrite(f"{name} came. {family.upper()} sat, and {given} spoke.")
    )
    assert first != given and first in GIVEN_NAMES[script, gender].split()
    assert last != family and re.fullmatch(surname, last)
    assert (last_upper, first_repeated) == (last.upper(), first)


def test_case_and_unicode_variants_of_name_get_same_surrogate():
    title_case, upper_case = pieces(rewrite("Herr Tannweiß, or TANNWEISS"))
    assert upper_case == title_case.upper() != "TANNWEISS"
    assert rewrite("Jose\u0301 Plu\u0308mer") == rewrite("José Plümer")
    assert len(pieces(rewrite("José Plümer"))) == 2


def test_replaces_all_surnames_in_undelimited_list():
    text = rewrite("Paul Birch Paul Tannhof Mary Quillon John F. Plume")["text"]
    assert not re.search("Birch|Tannhof|Quillon|Plume", text) and " F. " in text
    assert rewrite("Anna Anna Anna")["surrogates"] == []


def test_given_name_mapping_is_one_to_one_and_deterministic_per_key():
    names = GIVEN_NAMES["Latin", "female"].split()
    text = ", ".join(f"{name} Birch" for name in names)
    assert sorted(pieces(rewrite(text))[::2]) == sorted(names)
    assert rewrite(text) == rewrite(text) != rewrite(text, b"another test key")


def test_surrogates_are_unique_and_avoid_real_values_when_format_is_exhausted(spark):
    # The input uses 60 of the 105 possible names in this format, so most candidate surrogates collide.
    names = [
        consonant + vowel for consonant in "BCDFGHJKLMNPQRSTVWXZ" for vowel in "eiu"
    ]
    texts = [f"Ask Mr. {name}." for name in names] + [
        f"Mr. {name} is here" for name in names
    ]
    surrogates = [
        pieces(row)[0]
        for row in collect_sorted_by_id(
            replace_personal_data(documents(spark, texts), KEY)
        )
    ]
    assert surrogates[:60] == surrogates[60:]
    assert len(set(surrogates)) == 60 and not set(surrogates) & set(names)
    assert sorted(map(len, surrogates[:60])) == [2] * 45 + [3] * 15


def test_ip_surrogates_preserve_format_while_unused_values_remain(spark):
    originals = random.Random(8).sample(
        [".".join(map(str, octets)) for octets in product(range(1, 10), repeat=4)],
        4_000,
    )
    surrogates = [
        row["text"]
        for row in collect_sorted_by_id(
            replace_personal_data(documents(spark, originals), KEY)
        )
    ]
    assert (
        all(re.fullmatch(r"\d(\.\d){3}", address) for address in surrogates)
        and len({*surrogates, *originals}) == 8_000
    )


def test_widened_ip_format_stays_valid_ipv4():
    base_format = ValueFormat.of(Mention(0, 0, "ip", "1.2.3.44"))
    widened_formats = [base_format._replace(extra=extra) for extra in range(9)]
    assert [
        len(str(IPv4Address(fmt.value(fmt.size() - 1)))) for fmt in widened_formats
    ] == [*range(8, 16), 15]
    assert widened_formats[-1].size() == 255 * 256**3


@pytest.mark.parametrize(
    "text, left",
    [
        ("Kevin Miller and Jessica Brown met Priya Sharma.", "* * and * * met * *."),
        ("Signed in ink: JOHN SMITH", "Signed in ink: * *"),
        ("Smith, John", "*, *"),
        ("However, John left. Thanks, Mary!", None),
        ("Yesterday Tariq Okonkwo said no.", "Yesterday * * said no."),
        ("王伟先生来了。王伟说好。", "*先生来了。*说好。"),
        ("ring 020 7946 0958 or 01 99 00 12 34", "ring * or *"),
        ("请联系我们的客服ann@example.com获取帮助", "请联系我们的客服*获取帮助"),
        ("The Thomas Cook Group. Group sales rose", None),
        (
            "Mary Brown wore brown. Brown suits her, Brown says.",
            "* * wore brown. Brown suits her, * says.",
        ),
        (
            "New York and San Marino are far. The White House said so. All Rights Reserved",
            None,
        ),
        ("BUY NOW AT BOB CHEAP PILLS ONLINE", None),
    ],
)
def test_detects_names_by_context_and_pattern_and_preserves_other_text(text, left):
    row = rewrite(text)
    masked = row["text"]
    for span in reversed(row["surrogates"]):
        masked = f"{masked[: span['start']]}*{masked[span['end'] :]}"
    assert masked == (left or text)


@pytest.mark.parametrize(
    "given_names, surnames, sentences",
    [
        (
            "Tariq Ingrid Oluwaseun",
            "Okonkwo Lindqvist Nakamura",
            ["{} wrote it.", "We spoke to {} today", "Dear {},"],
        ),
        (
            "Тимур Аркадий Ефим",
            "Голубев Шевченко Ясенский",
            ["Вчера {} уехал.", "Это {}, наш сосед."],
        ),
        (
            "Αχιλλέας Ορέστης Ηλίας",
            "Μαυρόπουλος Σαρρίδης Ζερβάκης",
            ["Ο {} έφυγε.", "Ήρθε ο {} σπίτι"],
        ),
    ],
)
def test_replaces_unlisted_names_in_latin_cyrillic_and_greek(
    given_names, surnames, sentences
):
    for given, family, sentence in product(
        given_names.split(), surnames.split(), sentences
    ):
        row = rewrite(sentence.format(f"{given} {family}"))
        assert row["text"] == sentence.format(" ".join(pieces(row))) and not {
            given,
            family,
        } & set(pieces(row))


def test_unlisted_name_gets_realistic_surrogate_of_gender_inferred_from_corpus(spark):
    texts = [
        "Mrs. Ingrid Brown",
        "Ingrid Brown said so",
        "Ефим Голубев",
        "Zed Quillon sat",
        "李娜女士",
        "Lee Tann wrote",
    ]
    rows = collect_sorted_by_id(
        replace_personal_data(documents(spark, texts), KEY, given_names={"Zed": "male"})
    )
    titled, untitled, russian, user_supplied, chinese, unknown_gender = (
        pieces(row)[0] for row in rows
    )
    assert titled == untitled and titled in SURROGATE_NAMES["Latin female"].split()
    assert (
        russian in SURROGATE_NAMES["Cyrillic male"].split()
        and user_supplied in SURROGATE_NAMES["Latin male"].split()
    )
    assert chinese[0] in HAN_SURNAMES and chinese[1] in HAN_GIVEN_NAME_CHARS["female"]
    assert unknown_gender in SURROGATE_NAMES["Latin "].split()


def test_email_and_phone_surrogates_are_independent_of_context():
    assert pieces(rewrite("客服ann@example.com获取")) == pieces(
        rewrite("write to ann@example.com.")
    )
    national, international = pieces(rewrite("020 7946 0958 is +44 20 7946 0958"))
    assert national == "0" + international.removeprefix("+44 ")


def test_rows_with_null_or_duplicate_ids_match_per_text_rewrite(spark):
    rows = (
        [(None, "ann@example.org")] * 2
        + [(1, "Mr. Tannhof at 192.0.2.177")] * 2
        + [(1, "call 499-555-6503")]
    )
    result_df = replace_personal_data(
        with_clashing_columns(table(spark, DOCS_SCHEMA, rows)), KEY
    )
    assert_clashing_columns_are_intact(result_df)
    expected_df = table(
        spark, DOCS_SCHEMA, [(doc_id, rewrite(text)["text"]) for doc_id, text in rows]
    )
    assert collect_sorted_tuples(result_df, "doc_id", "text") == collect_sorted_tuples(
        expected_df
    ) and not set(collect_sorted_tuples(expected_df)) & set(rows)


def test_handles_edge_case_rows_extra_columns_and_empty_input(spark):
    docs_df = edge_case_documents(spark)
    result_df = replace_personal_data(
        with_clashing_columns(docs_df).withColumn("surrogates", lit(1)), KEY
    )
    assert_clashing_columns_are_intact(result_df)
    assert_same_rows(
        result_df.filter("size(surrogates) = 0").select("doc_id", "text"), docs_df
    )
    assert replace_personal_data(documents(spark, []), KEY).collect() == []


def test_replaces_pii_at_end_of_very_long_text():
    row = rewrite("a." * 200_000 + " 😀 " + "7" * 100_000 + " ann@example.org")
    assert (
        re.fullmatch(r"[aeiou][a-z]{2}@[a-z]{7}\.org", *pieces(row))
        and "ann@example" not in row["text"]
    )


def test_replaces_only_pii_in_sample_data(spark, sample_folder):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\b\d+(?:\.\d+){3}\b"
    )
    replacements = set()
    for doc, row in zip(
        read_sample_table(sample_folder),
        collect_sorted_by_id(queries.surrogate_texts(spark, sample_folder)),
        strict=True,
    ):
        assert pii_pattern.sub("", doc["text"]) == pii_pattern.sub("", row["text"])
        replacements |= set(
            zip(
                pii_pattern.findall(doc["text"].lower()),
                pii_pattern.findall(row["text"].lower()),
                strict=True,
            )
        )
    originals, surrogates = map(set, zip(*replacements))
    assert (
        len(originals) == len(surrogates) == len(replacements) > 50
        and not originals & surrogates
    )
