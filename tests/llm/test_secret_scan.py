"""Tests for secret scanning and redaction. All credentials in this module are fake."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from peakcast.llm import queries
from peakcast.llm.secret_scan import peak_entropy, redact_secrets, scan_secrets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_are_intact,
    collect_sorted_by_id,
    documents,
    edge_case_documents,
    read_sample_table,
    with_clashing_columns,
)
from tests.support import evaluate, executed_plan, collect_sorted_tuples

SECRET_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
]
HIGH_ENTROPY_TOKEN = "q7Zp2Lx9Wc4Vb8Nm1Kd6Tf3H"


def reference_findings(text):
    findings = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(SECRET_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(findings)]


def scan_texts(spark, texts, **options):
    rows = collect_sorted_by_id(scan_secrets(documents(spark, texts), **options))
    return [
        [
            (finding["kind"], finding["start"], finding["end"])
            for finding in row["secrets"]
        ]
        for row in rows
    ]


def test_rule_findings_match_brute_force(spark):
    fragments = [
        "token",
        "API_KEY",
        "apikey",
        "ſecret",
        "=",
        " : ",
        '"',
        "AKIA",
        "QRST5678",
        "09af" * 4,
        "😀",
        " ",
        "\n",
    ]
    rng = random.Random(2)
    texts = (
        ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
        + EDGE_CASE_TEXTS
        + ["token=token = abcdefghij"]
    )
    expected = [reference_findings(text) for text in texts]
    assert {kind for findings in expected for kind, _, _ in findings} == {
        "assign",
        "access",
        "hex",
    }
    assert scan_texts(spark, texts, classes=()) == expected


def test_incremental_entropy_matches_recomputing_each_window(spark):
    def reference_peak_entropy(text):
        windows = (Counter(text[i : i + 8]).values() for i in range(len(text) - 7))
        return max(-sum(n / 8 * math.log2(n / 8) for n in counts) for counts in windows)

    rng = random.Random(3)
    texts = [
        "".join(rng.choices("abcdefgh"[:k], k=n))
        for k in (1, 2, 5, 8)
        for n in (8, 9, 30, 500)
    ]
    assert evaluate(
        spark, peak_entropy(col("text"), "abcdefgh", 8), texts
    ) == pytest.approx(list(map(reference_peak_entropy, texts)))


def test_entropy_threshold_is_per_character_class_and_robust_to_padding(spark):
    texts = [
        f"😀 {HIGH_ENTROPY_TOKEN}.",
        "9F3A61C0B7E2D845A1C9",
        "K7QZ2MX9W4VB8N1D6TF3",
        "z" * 200 + HIGH_ENTROPY_TOKEN,
        "yz12" * 9,
        "a1",
    ]
    assert scan_texts(spark, texts) == [
        [("entropy_base64", 2, 26)],
        [("entropy_hex", 0, 20)],
        [("entropy_base36", 0, 20)],
        [("entropy_base64", 0, 224)],
        [],
        [],
    ]


@pytest.mark.parametrize(
    "letters", [string.ascii_lowercase, string.ascii_uppercase, string.ascii_letters]
)
def test_recall_on_random_24_character_keys_is_at_least_90_percent(spark, letters):
    rng = random.Random(4)
    keys = ["".join(rng.choices(letters + string.digits, k=24)) for _ in range(400)]
    assert sum(map(bool, scan_texts(spark, keys))) >= 0.9 * len(keys)


def test_detects_keys_after_prefixes_and_in_url_paths(spark):
    key = "9F3A61C0B9F3A61C0B7E"
    texts = [
        f"é key-{key.lower()}",
        f"https://host/a/b/{key}/x/{key}",
        f"https://host/examples/{HIGH_ENTROPY_TOKEN}",
    ]
    assert scan_texts(spark, texts) == [
        [("entropy_hex", 6, 26)],
        [("entropy_hex", 17, 37), ("entropy_hex", 40, 60)],
        [("entropy_base64", 6, 46)],
    ]


def test_allow_list_suppresses_entropy_candidates_but_not_rule_matches(spark):
    texts = [
        "9f3a61c0-b7e2-d845-a1c9-0e5b7d24f863",
        f"token={HIGH_ENTROPY_TOKEN}EXAMPLE",
        "thequickbrownfoxjumpsoverlazydog",
    ]
    assert scan_texts(spark, texts) == [[], [("assign", 0, 37)], []]
    assert [
        len(findings) for findings in scan_texts(spark, texts[1:], allow_list=[])
    ] == [2, 0]


def test_long_text_with_many_secrets_is_scanned_without_truncation(spark):
    text = "é token=abcd1234 " * 20_000
    assert scan_texts(spark, [text]) == [reference_findings(text)]


def test_redaction_merges_overlapping_findings(spark):
    docs = documents(
        spark, [f"é token={HIGH_ENTROPY_TOKEN}.x and AKIA{'Q' * 12}!", "clean", None]
    )
    redacted_df = scan_secrets(docs).select(
        "doc_id", redact_secrets(col("text"), col("secrets"))
    )
    assert collect_sorted_tuples(redacted_df) == [
        (0, "é [SECRET] and [SECRET]!"),
        (1, "clean"),
        (2, None),
    ]


def test_handles_edge_case_rows_extra_columns_and_empty_input(spark):
    scanned_df = scan_secrets(
        with_clashing_columns(edge_case_documents(spark)).withColumn("secrets", lit(1))
    )
    assert_clashing_columns_are_intact(scanned_df)
    assert (
        scanned_df.where("size(secrets) = 0").count()
        == edge_case_documents(spark).count()
    )
    assert not re.search("Exchange|Python|Pandas|Arrow", executed_plan(scanned_df))
    assert scan_secrets(documents(spark, [])).collect() == []


def test_report_matches_brute_force_on_sample_data(spark, sample_folder):
    report = collect_sorted_by_id(queries.secret_findings(spark, sample_folder))
    for doc, row in zip(read_sample_table(sample_folder), report, strict=True):
        spans = [
            ":".join(map(str, finding)) for finding in reference_findings(doc["text"])
        ]
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in spans)
            for kind, *_ in SECRET_RULES
        )
        assert [
            span for span in row["spans"].split(",") if span and "entropy" not in span
        ] == spans
    assert any("entropy" in row["spans"] for row in report)
