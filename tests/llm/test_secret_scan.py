"""Test the secret scanner against Python's ``re`` module. All credentials here are fake."""

import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martline.llm.automaton import Automaton
from martline.llm.queries import secret_findings
from martline.llm.secret_scan import RULES, find_secrets, mask_secrets, scanner_for
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, make_documents_df
from tests.support import to_multiset

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.ASCII | re.IGNORECASE), 2, 12),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile("[0-9a-f]+"), 0, 16),
]
EXTENDED_RULES = [
    (rule.kind, re.compile(rule.pattern, re.ASCII), rule.group, rule.min_length)
    for rule in RULES[3:]
]
# Synthetic fragments that combine into secrets and near misses.
FRAGMENTS = [
    *"=: \"'\né😀.@-",
    *"token PassWord api_key apikey ſecret AKIA ABCDEFG1 0123abcd xyz ghp_ xoxb- ://u".split(),
]


def find_expected_spans(
    text: str | None, rules: list, whole: str = ""
) -> list[tuple[str, int, int]]:
    """Return the span of each secret, using the full match for the rule kind named by ``whole``."""
    spans = [
        (kind, *match.span(0 if kind == whole else group))
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group].encode()) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_corpus_findings_match_regex_search(spark, medium_tables, corpus):
    def format_spans(spans: list) -> str:
        return ",".join(":".join(map(str, span)) for span in spans)

    expected = []
    for doc_id, text in corpus.items():
        base_spans = find_expected_spans(text, BASE_RULES, whole="assign")
        counts = [sum(span[0] == rule[0] for span in base_spans) for rule in BASE_RULES]
        digest = sha256(format_spans(base_spans).encode()).hexdigest()
        spans = format_spans(
            find_expected_spans(text, BASE_RULES + EXTENDED_RULES, whole="assign")
        )
        expected.append((doc_id, *counts, digest, spans))
    assert sum(bool(spans) for *_, spans in expected) > 10
    assert to_multiset(secret_findings(spark, medium_tables)) == to_multiset(expected)


def test_reports_full_assignment_but_masks_only_value(spark, tmp_path):
    # Fake credentials.
    docs_df = make_documents_df(
        spark, [(1, f"é😀 Token = '{'a' * 16}' secret=too_short db://me:hunter2@x")]
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    base_spans = "assign:3:28,hex:12:28"
    expected = (
        1,
        1,
        0,
        1,
        sha256(base_spans.encode()).hexdigest(),
        f"{base_spans},url_password:55:62",
    )
    assert to_multiset(secret_findings(spark, str(tmp_path))) == to_multiset([expected])
    masked_text = "é😀 Token = '[REDACTED]' secret=too_short db://me:[REDACTED]@x"
    assert mask_secrets(docs_df).first().text == masked_text


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), min_size=25).map("".join), min_size=1)
)
def test_fuzzed_text_findings_match_regex_search(texts):
    findings = scanner_for(RULES).scan(pa.array(texts))
    for row_index, text in enumerate(texts):
        assert findings.get(row_index, []) == find_expected_spans(
            text, BASE_RULES + EXTENDED_RULES
        )


@pytest.mark.parametrize(
    "text, expected",
    [
        ("é😀 token = '" + "a" * 16, [("assign", 12, 28), ("hex", 12, 28)]),
        ("token=password: " + "x" * 20, []),
        ("AKIA" + "X" * 13 + " " + "f" * 15, []),
        ("secret:" + " " * 900 + "x" * 5_000, [("assign", 907, 5_907)]),
        ("at db://user:hunter2@host", [("url_password", 13, 20)]),
        (
            "-----BEGIN PRIVATE KEY-----\nQUJD\n-----END PRIVATE KEY-----",
            [("private_key", 0, 58)],
        ),
    ],
    ids=[
        "code points",
        "consumed name",
        "too short",
        "many lanes",
        "address",
        "key block",
    ],
)
def test_spans_match_known_offsets(text, expected):
    findings = scanner_for(RULES).scan(pa.array(["f" * 15, text, "f"]))
    assert findings == ({1: expected} if expected else {})


def test_scans_and_masks_full_text_of_edge_cases(spark, no_docs):
    rows = [*EDGE_CASE_ROWS, (20, f"{LONG_TEXT} é password={'0' * 20}, AKIA{'B' * 16}")]
    docs_df = make_documents_df(spark, rows)
    findings = [
        (row.doc_id, *map(tuple, row.secrets))
        for row in find_secrets(docs_df).collect()
    ]
    expected_findings = [
        (doc_id, *find_expected_spans(text, BASE_RULES, whole="assign"))
        for doc_id, text in rows
    ]
    assert to_multiset(findings) == to_multiset(expected_findings)

    masked_df = mask_secrets(docs_df, length_column="n_chars")
    masked_text = f"{LONG_TEXT} é password=[REDACTED], [REDACTED]"
    expected = [
        *((*row, None) for row in EDGE_CASE_ROWS),
        (20, masked_text, len(masked_text)),
    ]
    assert masked_df.dtypes == docs_df.dtypes
    assert to_multiset(masked_df.select("doc_id", "text", "n_chars")) == to_multiset(
        expected
    )
    assert find_secrets(no_docs).isEmpty() and mask_secrets(no_docs).isEmpty()


def test_automaton_accepts_exactly_at_match_ends():
    patterns = list(
        map(re.compile, (rb"(a|b)*abb", rb"c{2,3}a?", rb"b(?:[^a]c)+", rb"\x61{3}"))
    )
    automaton = Automaton.compile(patterns)
    data = np.random.default_rng(0).choice(np.frombuffer(b"abc", np.uint8), 600)
    anchored_patterns = [
        re.compile(b"(?:%s)\\Z" % pattern.pattern) for pattern in patterns
    ]
    expected = [
        sum(
            bool(pattern.search(data[:end].tobytes())) << bit
            for bit, pattern in enumerate(anchored_patterns)
        )
        for end in range(1, len(data) + 1)
    ]
    assert automaton.accepts[automaton.states(data)].tolist() == expected


def test_equivalent_states_are_merged():
    assert len(Automaton.compile([re.compile(rb"axy|bxy|cxy")]).accepts) == 4


@pytest.mark.parametrize(
    "pattern", [rb"^a", rb"a(?=b)", rb"(a)\1", rb"a+?", rb"\bword", rb"a*"]
)
def test_automaton_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        Automaton.compile([re.compile(pattern)])
