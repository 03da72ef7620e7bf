"""Test secret scanning against a Python regex reference. All credentials here are fake."""

import hashlib
import random
import re

import pytest

from quotelake.llm import queries
from quotelake.llm.secret_scan import BASE_RULES, Ledger, Rule, scan_secrets
from tests.builders import make_dataframe, read_rows
from tests.comparison import to_multiset, get_physical_plan
from tests.llm.corpora import documents, make_edge_case_rows, with_conflicting_columns

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]
HEX = "0123456789abcdef"
ACCESS = "AKIAMADEUP00000000"


def reference_findings(text):
    findings = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return tuple(sorted(findings, key=lambda finding: finding[1]))


def collect_findings(result):
    return to_multiset(
        (*row[:-2], tuple(map(tuple, row.findings))) for row in result.collect()
    )


@pytest.fixture
def ledger(spark, tmp_path):
    return Ledger(spark, str(tmp_path / "ledger"))


def test_findings_match_reference_on_edge_cases(spark, ledger, as_if_large):
    rng = random.Random(0)
    fragments = [
        HEX,
        HEX[1:],
        ACCESS,
        ACCESS[:-1],
        "Token=",
        "API_key': '",
        "secret=",
        " ",
        "🙂",
        "\n",
    ]
    fragments += ["paſsword=", "toKen=", "x" * 11]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randint(1, 12))))
        for doc_id in range(400)
    ]
    rows += [*make_edge_case_rows(), (500, f"🙂 {HEX}" * 20_000), *[(None, ACCESS)] * 2]
    result = scan_secrets(
        with_conflicting_columns(documents(spark, rows)), ledger, rules=BASE_RULES
    )
    assert collect_findings(result) == to_multiset(
        (doc_id, reference_findings(text)) for doc_id, text in rows
    )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result))


def test_assignment_span_includes_key_but_min_length_applies_to_value(spark, ledger):
    rows = [
        (1, f"🙂 Token = '{HEX}'"),
        (2, "password = elevenchars"),
        (3, f"secret:{ACCESS}"),
    ]
    assert collect_findings(
        scan_secrets(documents(spark, rows), ledger)
    ) == to_multiset(
        [
            (1, (("assign", 2, 27), ("hex", 11, 27))),
            (2, ()),
            (3, (("assign", 0, 25), ("access", 7, 25))),
        ]
    )


def test_detects_known_credential_formats(spark, ledger):
    secrets = {
        "private_key": "-----BEGIN EC PRIVATE KEY-----\nTWFkZSB1cA==\n-----END EC PRIVATE KEY-----",
        "jwt": "eyJNYWRlVXBIZWFk.TWFkZVVwQm9keQ.TWFkZVVwU2lnbg",
        "github": "ghp_" + "MadeUp" * 6,
        "slack": "xoxb-made-up-for-a-test",
    }
    texts = {kind: ("see ", secret, " end") for kind, secret in secrets.items()}
    texts["url_password"] = ("db://user:", "made-up", "@host.example/db")
    texts["bearer"] = ("Authorization: Bearer ", "MadeUp" * 4, "")
    docs = documents(spark, enumerate(map("".join, texts.values())))
    assert collect_findings(scan_secrets(docs, ledger)) == to_multiset(
        (doc_id, ((kind, len(prefix), len(prefix + secret)),))
        for doc_id, (kind, (prefix, secret, _)) in enumerate(texts.items())
    )


def test_incremental_scan_processes_only_new_blob_rule_pairs(spark, ledger):
    def scan(history, rules):
        existing_pairs = set(
            ledger.read().selectExpr("hex(blob)", "explode(rules)").collect()
        )
        rows = (dict(zip(("file", "commit", "text"), version)) for version in history)
        versions_df = make_dataframe(
            spark, rows, "file string, commit int, text string"
        )
        result = scan_secrets(versions_df, ledger, ["file", "commit"], rules)
        pairs = ledger.read().selectExpr("hex(blob)", "explode(rules)").collect()
        assert len(pairs) == len(set(pairs))
        return collect_findings(result), len(pairs) - len(existing_pairs)

    history = [("a", 1, HEX), ("a", 2, "clean"), ("copy", 2, HEX)]
    hex_findings = (("hex", 0, 16),)
    assert scan(history, BASE_RULES) == (
        to_multiset([("a", 1, hex_findings), ("a", 2, ()), ("copy", 2, hex_findings)]),
        6,
    )
    assert scan(history, BASE_RULES)[1] == 0
    assert scan([("moved", 3, HEX), ("new", 3, "")], BASE_RULES) == (
        to_multiset([("moved", 3, hex_findings), ("new", 3, ())]),
        3,
    )
    updated_rules = (*BASE_RULES[:2], Rule("hex", "[0-9]{10}"))
    assert scan(history[:1], updated_rules) == (
        to_multiset([("a", 1, (("hex", 0, 10),))]),
        1,
    )


def test_empty_input_returns_no_rows(spark, ledger):
    assert scan_secrets(documents(spark, []), ledger).collect() == []


def test_sample_corpus_matches_reference(spark, sample_dir):
    def build_expected_row(row):
        findings = reference_findings(row["text"])
        spans = ",".join(f"{kind}:{start}:{end}" for kind, start, end in findings)
        counts = (
            sum(finding[0] == rule.kind for finding in findings) for rule in BASE_RULES
        )
        return row["doc_id"], *counts, hashlib.sha256(spans.encode()).hexdigest(), spans

    expected = to_multiset(map(build_expected_row, read_rows(sample_dir, "documents")))
    assert to_multiset(queries.scan_document_secrets(spark, sample_dir)) == expected
