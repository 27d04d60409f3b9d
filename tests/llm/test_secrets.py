"""Test secret scanning against reference regular expressions. All credentials here are fake."""

import hashlib
import random
import re
from dataclasses import replace

import pytest

from roadlens.llm import secrets as scanning
from roadlens.llm.queries import secret_findings
from roadlens.llm.secrets import SecretRule, redact_secrets, scan_secrets
from tests.llm.corpus import make_edge_case_documents, table
from tests.tables import bag, fetch_rows

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)"""
BASE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
HEX_SECRET = "0123456789abcdef" * 2


def findings(doc_id: int | None, text: str | None) -> tuple:
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(BASE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(span[2] for span in spans)
    counts = [sum(span[1] == rule_index for span in spans) for rule_index in range(3)]
    return (
        doc_id,
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


@pytest.mark.parametrize("count", [0, 999])
def test_spans_match_brute_force(spark, count):
    rng = random.Random(1)
    parts = [
        "token",
        "API_Key",
        "ſecret",
        "=",
        " : ",
        '"',
        "abc",
        HEX_SECRET[:12],
        "AKIA",
        "B" * 8,
    ]
    parts += ["token: ", "\U0001f697", "\n"]
    rows = [(n, "".join(rng.choices(parts, k=60))) for n in range(200)]
    rows = (
        rows
        + rows[:20]
        + make_edge_case_documents()
        + [(None, f"é {HEX_SECRET} " * 20_000)]
    )[:count]
    result = secret_findings(spark, {"documents": table(spark, rows)})
    assert bag(result) == bag(findings(*row[:2]) for row in rows)


def test_sample_findings_match_brute_force(spark, sample):
    expected = [
        findings(*row)
        for row in fetch_rows(sample, "SELECT doc_id, text FROM documents")
    ]
    assert bag(secret_findings(spark, sample)) == bag(expected)


def test_detects_additional_secret_types(spark):
    secrets = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nMADEUP==\n-----END RSA PRIVATE KEY-----",
        "web_token": "eyJmade-up-1.eyJmade-up-2.made-up-3",
        "bearer": "Bearer " + "madeup" * 4,
        "url_login": "user:madeup@",
        "service_token": "ghp_" + "MadeUp" * 5,
    }
    rows = [
        (n, f"see ://{secret} or ada@example.com")
        for n, secret in enumerate(secrets.values())
    ]
    assert dict(scan_secrets(table(spark, rows)).collect()) == {
        n: [(kind, 7, 7 + len(secret))]
        for n, (kind, secret) in enumerate(secrets.items())
    }


def test_incremental_scan_skips_cached_blob_and_rule_version_pairs(spark, tmp_path):
    pin_rule = SecretRule("pin", "[0-9]{4}")
    word_rule = SecretRule("word", "sesame")
    history = [
        ("c1", "a", "1234 sesame"),
        ("c1", "b", "clean"),
        ("c2", "moved", "1234 sesame"),
    ]

    def scan_history(rules: list) -> dict:
        versions = table(spark, history, "commit string, path string, text string")
        result = scan_secrets(
            versions, str(tmp_path), rules, path=["commit", "path"]
        ).collect()
        return {row.path: row.spans for row in result}

    def read_rule_versions(batch: int) -> list:
        return [
            row[1] for row in spark.read.parquet(f"{tmp_path}/batch={batch}").collect()
        ]

    expected_spans = [("pin", 0, 4), ("word", 5, 11)]
    assert scan_history([pin_rule, word_rule]) == {
        "a": expected_spans,
        "b": [],
        "moved": expected_spans,
    }
    assert read_rule_versions(0) == [[pin_rule.version, word_rule.version]] * 2

    history.append(("c3", "new", "sesame"))
    pin_rule_v2 = replace(pin_rule, pattern="[0-9]{3}")
    result = scan_history([pin_rule_v2, word_rule])
    assert (result["moved"], result["new"]) == (
        [("pin", 0, 3), expected_spans[1]],
        [("word", 0, 6)],
    )
    assert bag(read_rule_versions(1)) == bag(
        [[pin_rule_v2.version]] * 2 + [[pin_rule_v2.version, word_rule.version]]
    )

    assert scan_history([pin_rule_v2, word_rule]) == result
    assert not (tmp_path / "batch=2").exists()


def test_heavily_duplicated_row_is_scanned_once(spark, monkeypatch):
    original_scan, scanned_texts = scanning._scan, []

    def scan_spy(unseen, rules):
        scanned_texts.extend(row.text for row in unseen.collect())
        return original_scan(unseen, rules)

    monkeypatch.setattr(scanning, "_scan", scan_spy)
    duplicates = spark.range(30_000).selectExpr(
        "bigint(NULL) AS doc_id", f"'{HEX_SECRET}' AS text"
    )
    docs = duplicates.union(table(spark, [(1, "clean")]).select("doc_id", "text"))
    result = scan_secrets(docs).groupBy("doc_id", "spans").count().orderBy("doc_id")
    assert result.collect() == [(None, [("hex", 0, 32)], 30_000), (1, [], 1)]
    assert sorted(scanned_texts) == [HEX_SECRET, "clean"]


def test_redaction_masks_overlapping_spans_once_and_preserves_other_content(spark):
    cases = {
        f'\U0001f697 token = "{HEX_SECRET}" é {HEX_SECRET}\ufeff end': '\U0001f697 *" é *\ufeff end',
        f"{HEX_SECRET} AKIA{'MADEUP' * 3}": "* *",
        f"secret=xy{HEX_SECRET}yx, fine": "*, fine",
        f"é{HEX_SECRET}" * 20_000: "é*" * 20_000,
    }
    result = redact_secrets(
        table(spark, [*enumerate(cases), *make_edge_case_documents()]), mask="*"
    )
    expected = table(spark, [*enumerate(cases.values()), *make_edge_case_documents()])
    assert (result.columns, bag(result)) == (expected.columns, bag(expected))
