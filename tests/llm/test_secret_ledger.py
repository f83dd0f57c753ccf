"""Tests for secret scanning and the scan ledger. All credentials are fake."""

from collections import Counter

import pytest

from tallymill.llm.secret_ledger import read_ledger, scan_history
from tallymill.llm.secret_rules import BASE_RULES, DEFAULT_RULES, SecretRule
from tests.helpers import assert_same_rows
from tests.llm.corpus import documents

SCHEMA = "path string, revision int, text string"
FAKE_AWS_ACCESS_KEY = "AKIA" + "X" * 12


def collect_secrets(result):
    return [
        (row.path, row.revision, [tuple(secret) for secret in row.secrets])
        for row in result.collect()
    ]


@pytest.mark.parametrize(
    "text, expected",
    [
        ('API_KEY" : "abcdefgh"', [("assign", 0, 20)]),
        ("token=short, ſecret=abcdefgh, token\n=abcdefgh", []),
        (f"{FAKE_AWS_ACCESS_KEY[:-1]} {FAKE_AWS_ACCESS_KEY}", [("access", 16, 32)]),
        ("f" * 31 + "g" + "0" * 32, [("hex", 32, 64)]),
        ("-----BEGIN RSA PRIVATE KEY-----", [("private_key", 0, 31)]),
        (
            "ghp_" + "z" * 36 + " xoxb-" + "z" * 10,
            [("github_token", 0, 40), ("slack_token", 41, 56)],
        ),
        (
            "eyJzzzzzzzz.eyJzzzzzzzz.zzzzzzzz db://me:zzzz@host",
            [("web_token", 0, 32), ("url_password", 35, 46)],
        ),
        ("eyJ" * 100_000, []),
    ],
    ids=range(8),
)
def test_default_rules_match_expected_spans(text, expected):
    assert [
        (rule.kind, *span) for rule in DEFAULT_RULES for span in rule.spans(text)
    ] == expected


def test_findings_propagate_to_all_rows_sharing_a_blob_including_edge_cases(
    spark, tmp_path, as_if_large
):
    secret_text = "😀 token=" + "a" * 32
    findings = [("assign", 2, 40), ("hex", 8, 40)]
    cases = [(f"copy{n}", n, secret_text, findings) for n in range(30)] + [
        ("twice", 1, secret_text, findings)
    ] * 2
    cases += [
        (None, None, secret_text, findings),
        ("null", 1, None, []),
        ("empty", 1, "", []),
    ]
    cases += [
        (
            "long",
            1,
            "é " * 1_000_000 + FAKE_AWS_ACCESS_KEY,
            [("access", 2_000_000, 2_000_016)],
        )
    ]
    scanned_df = scan_history(
        documents(spark, [case[:3] for case in cases], SCHEMA), str(tmp_path / "ledger")
    )
    assert_same_rows(
        collect_secrets(scanned_df), [(*case[:2], case[3]) for case in cases]
    )
    assert read_ledger(spark, str(tmp_path / "ledger")).count() == 3


def test_incremental_scan_processes_only_new_blob_and_rule_version_pairs(
    spark, tmp_path
):
    ledger_path = str(tmp_path / "ledger")
    scanned_pairs = Counter()

    def scan(rows, rules):
        results = collect_secrets(
            scan_history(documents(spark, rows, SCHEMA), ledger_path, rules=rules)
        )
        pairs = Counter(
            (bytes(row.blob), rule)
            for row in read_ledger(spark, ledger_path).collect()
            for rule in row.rules
        )
        new_pairs = pairs - scanned_pairs
        scanned_pairs.update(new_pairs)
        return sorted(row for row in results if row[2]), new_pairs.total()

    history = [("a", 1, FAKE_AWS_ACCESS_KEY), ("a", 2, "clean"), ("b", 1, "pin 1234")]
    key_findings = [("access", 0, 16)]
    assert scan([], BASE_RULES) == ([], 0)
    assert scan(history, BASE_RULES) == ([("a", 1, key_findings)], 9)
    assert scan(history, BASE_RULES) == ([("a", 1, key_findings)], 0)
    history += [("moved", 3, FAKE_AWS_ACCESS_KEY), ("b", 2, "new")]
    assert scan(history, BASE_RULES) == (
        [("a", 1, key_findings), ("moved", 3, key_findings)],
        3,
    )
    edited_rules = [BASE_RULES[0], SecretRule("access", "[0-9]{4}")]
    assert scan(history, edited_rules) == ([("b", 1, [("access", 4, 8)])], 4)
