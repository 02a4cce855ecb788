"""Tests for detecting credentials and linking related findings. All credentials are fake."""

import random
import re
from hashlib import sha256

from rosterlint.llm.credentials import scan_credentials
from rosterlint.llm.queries import leaked_credentials
from tests.compare import assert_same_rows
from tests.llm.corpora import make_documents, make_edge_case_rows

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP00" * 2
FAKE_SECRET = "MadeUp/ForThisTest+0123456789xyz"

STRONG_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        lambda match: len(match[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
}


def find_strong_matches(text: str | None) -> list[str]:
    spans = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, is_valid)) in enumerate(STRONG_PATTERNS.items())
        for match in filter(is_valid, re.finditer(pattern, text or ""))
    )
    return [span for _, _, span in spans]


def test_weak_matches_are_reported_only_when_linked(spark):
    expected = {
        f"{FAKE_SECRET} alone": [],
        "user=ann host=db.example.com": [],
        f"see https://example.com/ {FAKE_SECRET}": [],
        "pwd=abc": [],
        f"😀 {FAKE_ACCESS_KEY_ID}\n{FAKE_SECRET}": [
            ("access", FAKE_ACCESS_KEY_ID, True),
            ("opaque", FAKE_SECRET, True),
        ],
        f"{FAKE_ACCESS_KEY_ID}\n \n{FAKE_SECRET}": [
            ("access", FAKE_ACCESS_KEY_ID, False)
        ],
        f"{FAKE_SECRET}{' ' * 200}{FAKE_ACCESS_KEY_ID}": [
            ("opaque", FAKE_SECRET, True),
            ("access", FAKE_ACCESS_KEY_ID, True),
        ],
        f"{FAKE_SECRET}{' ' * 201}{FAKE_ACCESS_KEY_ID}": [
            ("access", FAKE_ACCESS_KEY_ID, False)
        ],
        "db://ann:x1@db.example.com:5432/x": [
            ("url_user", "ann", True),
            ("url_password", "x1", True),
            ("endpoint", "db.example.com:5432", True),
        ],
        "DB_HOST=example.org;Pwd=abc": [
            ("endpoint", "example.org", True),
            ("passcode", "abc", True),
        ],
        "login: ann, password=madeup1": [
            ("account", "ann", True),
            ("assign", "password=madeup1", True),
        ],
    }
    rows = scan_credentials(make_documents(spark, list(enumerate(expected)))).collect()
    assert expected == {
        row.text: [(f.kind, row.text[f.start : f.end], f.linked) for f in row.findings]
        for row in rows
    }


def test_strong_findings_match_reference_regexes(spark, tmp_path):
    fragments = [
        "token",
        "API_KEY",
        "apikey",
        "PassWd",
        "ſecret",
        "toKen",
        "=",
        " : ",
        '"',
        "'",
    ]
    fragments += [
        "AKIA",
        "MADEUP00",
        "abcdef012345",
        "abc",
        "=",
        "é😀",
        " ",
        "\n",
        "user=",
        "://",
    ]
    rng = random.Random(3)
    rows = [
        (100 + n, "".join(rng.choices(fragments, k=300))) for n in range(300)
    ] + make_edge_case_rows()
    make_documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = leaked_credentials(spark, str(tmp_path)).collect()

    expected = []
    for doc_id, text, *_ in rows:
        serialized_spans = ",".join(find_strong_matches(text))
        counts = [serialized_spans.count(kind) for kind in STRONG_PATTERNS]
        expected.append(
            (doc_id, *counts, sha256(serialized_spans.encode()).hexdigest())
        )
    assert all(any(row[column] for row in expected) for column in (1, 2, 3))
    assert_same_rows([row[:5] for row in actual], expected)
    spans = {row.doc_id: row.spans.split(",") for row in actual}
    assert all(
        set(find_strong_matches(text)) <= set(spans[doc_id])
        for doc_id, text, *_ in rows
    )


def test_no_findings_for_edge_case_rows_or_empty_input(odd_docs, no_docs):
    assert [row.findings for row in scan_credentials(odd_docs).collect()] == [[]] * len(
        make_edge_case_rows()
    )
    assert scan_credentials(no_docs).collect() == []
