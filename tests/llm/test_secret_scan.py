"""Test secret detection patterns against Python's `re` module.

All credentials in this file are fake.
"""

import hashlib
import random
import re
import string
from collections import Counter

import pytest

from tests.llm.texts import EDGE_CASE_DOCUMENTS, write_tables
from tripmill.llm.jobs import secret_findings
from tripmill.sources.tables import read_table

ASSIGNMENT_PATTERN = (
    r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
RULES = [
    ("assign", ASSIGNMENT_PATTERN, 6),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
]
TEXT_FRAGMENTS = [
    *"Token password API_KEY apikey ſecret = : ' \" AKIA ABCD1234 0123456789ab abc x 😀 é".split(),
    *("token=", " ", "\n", "deadbeef" * 3),
]
NON_SECRETS = """
    getCustomerInvoiceTotal maximum_retry_attempts HTTP_PROXY_AUTHORIZATION internationalization
    src/main/resources/templates content-security-policy AbstractWidgetRenderer 4111111111111111
    2024-01-15-release-notes ------------------------ com/questions/12345/how-to-sort
""".split()


def find_base_spans(text: str | None) -> list[tuple]:
    spans = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, pattern, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def test_findings_match_python_regex(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (doc_id, "".join(rng.choices(TEXT_FRAGMENTS, k=40))) for doc_id in range(300)
    ]
    rows += [*EDGE_CASE_DOCUMENTS, rows[0], (None, "é token=abcdef " * 5000)]
    texts = {row[0]: row[1] for row in rows}

    findings = secret_findings(spark, write_tables(tmp_path, documents=rows)).collect()

    assert Counter(row.doc_id for row in findings) == Counter(row[0] for row in rows)
    for row in findings:
        spans = find_base_spans(texts[row.doc_id])
        expected = [":".join(map(str, span)) for span in spans]
        assert list(row[1:4]) == [
            sum(span[0] == kind for span in spans) for kind, *_ in RULES
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span[:6] not in ("random", "")
        ] == expected
