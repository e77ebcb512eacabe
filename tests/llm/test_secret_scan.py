"""Tests for secret scanning. All keys, passwords and tokens in this file are fake."""

import base64
import hashlib
import random
import re
import string
import textwrap

import pytest

from millcast.llm.queries import secret_findings
from millcast.llm.secret_scan import (
    SecretScanner,
    collect_common_identifiers,
    find_secrets,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    documents,
    read_source_rows,
    generate_text,
)

SCANNER = SecretScanner((), min_novelty=0.7)
SECRET_PATTERN_TEXTS = [
    "😀 é PassWord\"  :  'hunter22' and API_KEY=short, apikey = abcdef",
    f"token={'0a' * 12} secret: AKIA{'Q7' * 8} AKIA{'Q' * 15} {'f' * 23} x{'09' * 20}X",
    "token=token=abcdef passwd=ab secret=abcdefg toKen=abcdefg token\t=abcdefg",
]


def make_fake_key(length, seed, alphabet=string.ascii_letters + string.digits):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def reference_regex_scan(doc_id, text):
    assignment_regex = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", f"(?ai){assignment_regex}", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = (
        sum(rule_index == target_index for _, rule_index, _ in spans)
        for target_index in range(3)
    )
    return (
        doc_id,
        *counts,
        hashlib.sha256(",".join(span for *_, span in spans).encode()).hexdigest(),
    )


def find_novel_spans(text, scanner=SCANNER):
    return [
        text[start:end] for kind, start, end, _ in scanner.scan(text) if kind == "novel"
    ]


def test_known_pattern_findings_match_reference_scan(spark, larger_sources, tmp_path):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *enumerate(SECRET_PATTERN_TEXTS),
        (99, f"{generate_text(200_000, 1)} {SECRET_PATTERN_TEXTS[1]}"),
    ]
    rows += read_source_rows(larger_sources, "documents", "doc_id", "text")
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    findings_df = secret_findings(spark, str(tmp_path))
    assert to_multiset(findings_df.drop("spans")) == to_multiset(
        reference_regex_scan(*row) for row in rows
    )
    assert findings_df.filter("sha2(spans, 256) != base_sha256").isEmpty()


def test_assignment_span_starts_at_keyword_and_min_length_applies_to_value(
    spark, tmp_path
):
    rows = [(1, f"😀 token = '{'0a' * 12}' password = short")]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert (
        secret_findings(spark, str(tmp_path)).first().spans == "assign:2:35,hex:11:35"
    )


def test_novel_and_known_spans_are_merged_in_offset_order(spark):
    text = f"Bearer {make_fake_key(32, 1)} token={'0a' * 12}"
    (spans,) = documents(spark, [(1, text)]).select(find_secrets("text")).first()
    assert [span[:3] for span in spans] == [
        ("novel", 7, 39),
        ("assign", 46, 70),
        ("hex", 46, 70),
    ]
    assert spans[0].novelty > 0.7 > spans[1].novelty


def test_detects_random_keys_after_sensitive_keyword():
    templates = [
        "Authorization: Bearer {}",
        'signing_key = "{}"',
        "postgres://app:{}@db/main",
        "my passphrase is {} ok",
    ]
    keys = [make_fake_key(20 + seed % 30, seed) for seed in range(200)]
    texts = [
        f"{generate_text(n % 80, n)} {templates[n % 4].format(key)} {generate_text(9, n)}"
        for n, key in enumerate(keys)
    ]
    assert (
        sum(
            find_novel_spans(text) == [key]
            for text, key in zip(texts, keys, strict=True)
        )
        >= 196
    )


def test_ignores_identifiers_placeholders_and_keys_without_context():
    texts = [
        "key = AbstractConnectionFactoryProvider.create()",
        "auth: YOUR_ACCESS_TOKEN_HERE_2",
        "bearer Ab1Ab1Ab1Ab1Ab1Ab1Ab1Ab1Ab1",
        "the key to Donaudampfschifffahrtsgesellschaft is 4795522935961213",
        f"watch the video {make_fake_key(30, 1)}",
    ]
    assert [find_novel_spans(text) for text in texts] == [[]] * len(texts)


def test_detects_every_line_and_every_occurrence_of_key():
    lines = [make_fake_key(64, seed) for seed in range(5)]
    assert find_novel_spans("\n".join(["-----BEGIN MADE-UP KEY-----", *lines])) == lines
    assert (
        find_novel_spans(f"key {lines[0]} and again key {lines[0]}") == [lines[0]] * 2
    )


def test_detects_full_openssh_key_despite_compressible_first_line():
    # Fake key: the fixed OpenSSH header followed by random bytes.
    header = b"openssh-key-v1\0\0\0\0\4none\0\0\0\4none\0\0\0\0\0\0\0\1\0\0\0\x33\0\0\0\x0bssh-ed25519"
    lines = textwrap.wrap(
        base64.b64encode(header + random.Random(1).randbytes(240)).decode(), 70
    )
    text = "\n".join(
        [
            "-----BEGIN OPENSSH PRIVATE KEY-----",
            *lines,
            "-----END OPENSSH PRIVATE KEY-----",
        ]
    )
    assert find_novel_spans(text) == lines
    assert SCANNER.scan(text)[0].novelty < 0.7


@pytest.mark.parametrize(
    "gap",
    [
        "\n  ",
        "\r\n\t",
        "\n" + " " * 100,
        "\n\u00a0\u00a0",
        "\\r\\n",
        '" +\n  "',
        "\n// ",
    ],
)
def test_detects_wrapped_key_including_short_last_line_with_any_indent_or_quoting(gap):
    lines = [*(make_fake_key(64, seed) for seed in range(5)), "+g=="]
    assert (
        find_novel_spans(
            gap.join(
                ["-----BEGIN PRIVATE KEY-----", *lines, "-----END PRIVATE KEY-----"]
            )
        )
        == lines
    )


def test_detects_key_after_pem_headers_but_ignores_placeholder():
    header_lines = [
        "-----BEGIN RSA PRIVATE KEY-----",
        "Proc-Type: 4,ENCRYPTED",
        f"DEK-Info: AES-128-CBC,{'0A' * 16}",
        "",
    ]
    lines = [make_fake_key(64, seed) for seed in range(3)]
    assert find_novel_spans("\n".join([*header_lines, *lines])) == lines
    assert (
        find_novel_spans(
            "\n".join(
                [
                    *header_lines,
                    "YOUR_PRIVATE_KEY_HERE",
                    "Ab1" * 21,
                    "-----END RSA PRIVATE KEY-----",
                ]
            )
        )
        == []
    )


def test_multiline_key_continues_past_unreported_lines_and_stops_at_prose():
    key = make_fake_key(64, 1)
    unrelated = make_fake_key(64, 2)
    assert find_novel_spans(
        "\n  ".join(["signing_key: |", "A" * 64, "Ab1" * 21, key, f"watch {unrelated}"])
    ) == [key]


def test_ignores_unusual_identifier_seen_in_context_or_corpus(spark):
    identifier = "zqvXylophQuuxWombJyk"
    assert find_novel_spans(f"key = {identifier}") == [identifier]
    assert (
        find_novel_spans(f"zqvXylophQuux = 1; QuuxWombJyk = 2; key = {identifier}")
        == []
    )
    docs = documents(
        spark,
        [
            (doc_id, f"{identifier}({make_fake_key(24, 0)}, once{'Abc' * doc_id})")
            for doc_id in range(4)
        ],
    )
    assert collect_common_identifiers(docs) == [identifier]
    assert (
        find_novel_spans(f"key = {identifier}", SecretScanner([identifier], 0.7)) == []
    )


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert docs.select(find_secrets("text", collect_common_identifiers(docs))).isEmpty()
