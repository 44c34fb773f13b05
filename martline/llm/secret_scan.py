"""Credential detection and masking.

All rules are compiled into one automaton, which finds short candidate spans in a single pass over
each text, regardless of the number of rules. Each rule's regex then runs only on those spans, to
resolve overlapping matches and separate the secret from the key name preceding it.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, length, struct

from martline.llm.automaton import SEPARATOR, Automaton
from martline.llm.tasks import sizes_to_offsets, map_texts, to_byte_buffer

MASK = "[REDACTED]"
FINDING = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})


@dataclass(frozen=True)
class Rule:
    """A secret detection rule with leftmost, non-overlapping matches.

    The secret is capture group ``group``; a match is discarded if the secret is shorter than
    ``min_length`` bytes. With ``report_match``, a finding spans the full match (such as a key and
    its value), but masking still covers only the secret.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0
    ignore_case: bool = False
    report_match: bool = False


BASE_RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=12,
        group=2,
        ignore_case=True,
        report_match=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# The base rules plus other published key and token formats.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]*-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]+", min_length=34),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", min_length=20),
    Rule("jwt", r"eyJhbGci[\w.-]+", min_length=40),
    Rule("url_password", r"://[\w.%-]+:([^\s:/@\[\]]+)@", min_length=4, group=1),
)


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add ``secrets``: each finding's ``kind``, ``start`` and exclusive ``end``, in code points.

    Findings are sorted by start, then by rule order, and may overlap across rules. Assignment
    findings include the key name. Null or empty texts have no findings, and long texts are
    scanned in full.
    """
    scanner = scanner_for(tuple(rules))

    def scan_texts(texts: pa.Array) -> pa.Array:
        findings_by_row = scanner.scan(texts, as_reported=True)
        return pa.array(
            [findings_by_row.get(row, []) for row in range(len(texts))],
            pa.list_(FINDING),
        )

    findings = map_texts(
        scan_texts, "array<struct<kind: string, start: long, end: long>>"
    )
    return docs.withColumn("secrets", findings)


def mask_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    mask: str = MASK,
    length_column: str | None = None,
) -> DataFrame:
    """Replace secrets in ``text`` with ``mask``, merging overlapping spans.

    If given, ``length_column`` is updated for modified texts. All other values are unchanged.
    """
    scanner = scanner_for(tuple(rules))

    def mask_texts(texts: pa.Array) -> pa.Array:
        masked_texts = [None] * len(texts)
        for row, findings in scanner.scan(texts).items():
            text, segments, cursor = texts[row].as_py(), [], 0
            for _, start, end in findings:
                if start >= cursor:
                    segments.append(text[cursor:start])
                cursor = max(cursor, end)
            masked_texts[row] = mask.join([*segments, text[cursor:]])
        return pa.array(masked_texts, pa.string())

    text_versions = struct(
        map_texts(mask_texts, "string").alias("new"), col("text").alias("old")
    )
    staged_df = docs.withColumn("text", text_versions)
    updates = {"text": coalesce(staged_df["text.new"], staged_df["text.old"])}
    if length_column:
        updates[length_column] = coalesce(length(staged_df["text.new"]), length_column)
    return staged_df.withColumns(updates)


class Scanner:
    """Scans texts for secrets using a set of rules compiled into one automaton."""

    def __init__(self, rules: Sequence[Rule]):
        self._rules = rules
        self._patterns = [
            re.compile(
                rule.pattern.encode("ascii"), re.IGNORECASE if rule.ignore_case else 0
            )
            for rule in rules
        ]
        self.automaton = Automaton.compile(self._patterns)

    def scan(
        self, texts: pa.Array, as_reported: bool = False
    ) -> dict[int, list[tuple[str, int, int]]]:
        """Return findings keyed by row index, omitting rows with none.

        ``as_reported`` expands spans to the full match for rules that set ``report_match``.
        """
        data, offsets = to_byte_buffer(texts)
        data = np.insert(data, offsets[1:], SEPARATOR)
        offsets = offsets + np.arange(len(offsets))
        spans = defaultdict(list)
        for scan_start, scan_end, rule_bits in self.automaton.stretches(data):
            row = int(np.searchsorted(offsets, scan_start, "right")) - 1
            for rule_index, (rule, pattern) in enumerate(
                zip(self._rules, self._patterns)
            ):
                if not rule_bits >> rule_index & 1:
                    continue
                for match in pattern.finditer(memoryview(data), scan_start, scan_end):
                    start, end = match.span(rule.group)
                    if end - start >= rule.min_length:
                        if as_reported and rule.report_match:
                            start, end = match.span()
                        spans[row].append(
                            (start - offsets[row], rule_index, end - offsets[row])
                        )

        findings = {}
        for row, row_spans in spans.items():
            char_offsets = sizes_to_offsets(
                data[offsets[row] : offsets[row + 1]] & 0xC0 != 0x80
            )
            findings[row] = [
                (
                    self._rules[rule_index].kind,
                    int(char_offsets[start]),
                    int(char_offsets[end]),
                )
                for start, rule_index, end in sorted(row_spans)
            ]
        return findings


@cache
def scanner_for(rules: tuple[Rule, ...]) -> Scanner:
    return Scanner(rules)
