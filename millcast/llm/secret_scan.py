"""Detect secrets in text using known regex patterns and a compression-based novelty score.

Keys are random, so a compressor cannot predict them from context. Names, paths and placeholders are built from
parts that already appear in the surrounding code or in source code generally. Each long token after a sensitive
keyword is therefore compressed together with its context, using zstandard with a dictionary of identifiers. The
token is reported if it adds nearly one byte per character to the compressed size of the context alone.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millcast.llm.batches import map_texts

# Known secret formats: kind -> (regex whose last group captures the secret, minimum length of that group).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
NOVEL_KIND = "novel"

# Keywords, and the username part of a URL, after which a random string is likely to be a secret.
_SENSITIVE_KEYWORD_PATTERN = r"(?i:passw|passphrase|pwd|secret|token|key|auth|bearer|credential|signature|cookie)|://[\w.-]+:"
# The end of an ASCII-armoured key's label, plus any header lines (e.g. "DEK-Info: ...") before the body.
_ARMOUR_HEADER_PATTERN = r"(?: BLOCK)?-----(?:\r?\n[ \t]*+[A-Za-z-]++: .*+)*+"
# A long token, excluding the letter of a preceding escaped line break or tab.
_CANDIDATE_PATTERN = r"(?!(?<=\\)[nrt])[A-Za-z0-9+/_-]{16,}={0,2}"
# Separators between the lines of a wrapped key: literal or escaped whitespace, and punctuation such as quotes or comment markers.
_SEPARATOR_PATTERN = re.compile(r"(?:\\[nrt]|[^\w+/]|[+/]++(?!\w))*+")
# The last line of an armoured key, when it is too short to be a candidate.
_ARMOUR_LAST_LINE_PATTERN = re.compile(
    rf"[A-Za-z0-9+/]{{1,15}}+(?![\w+/-])={{0,2}}(?={_SEPARATOR_PATTERN.pattern}(?<=-----)END )"
)
# In characters: max distance from a keyword to the start of a candidate run, and compression context on each side.
_REACH, _SURROUNDINGS = 48, 256

# Common components of identifiers in source code and configuration files.
_COMMON_IDENTIFIER_PARTS = """
    abstract access account address admin application authentication authorization bearer bucket buffer builder
    cache callback certificate change client configuration connection context controller create credential current
    custom database default delete development directory dummy element enabled encoding encryption endpoint
    environment example exception expiration factory file filter format function generate global handler header
    here identifier implementation index initialize insert instance interface internal keystore length listener
    local location manager message method middleware module name number object options parameter password path
    placeholder prefix private process production profile project property provider public refresh region registry
    replace repository request resolver resource response result sample secret security server service session
    settings signature source storage store string system template test timeout token type update user validate
    value variable verification version your
""".split()

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "novelty": pa.float64(),
        }
    )
)


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    novelty: float


def find_secrets(
    text: Column | str,
    identifiers: Sequence[str] = (),
    min_novelty: float = 0.7,
    *,
    whole_matches: bool = False,
) -> Column:
    """The secrets of the whole text: an array of ``kind``, ``start``, ``end`` and ``novelty``; empty for null.

    Positions count code points from 0, the end is exclusive, and the span of an assignment is its value. Spans are
    ordered by start and then as in ``SHAPES``; those of different shapes may overlap. Every match of a shape is
    reported. Other tokens are reported as ``novel`` if their novelty, in compressed bytes per character, is at
    least ``min_novelty``; if one line of an armoured key is, so are all its lines, each with its own novelty.
    ``identifiers`` extend the dictionary. Nothing else of a row matters. With ``whole_matches``, an assignment's
    span starts at its keyword; its novelty is still that of its value.
    """
    prefilter_pattern = "|".join(
        [
            _SENSITIVE_KEYWORD_PATTERN,
            *(pattern for pattern, _ in SECRET_PATTERNS.values()),
        ]
    )

    def scan_batch(texts: pa.Array) -> pa.Array:
        scanner = SecretScanner(identifiers, min_novelty, whole_matches)
        # Most texts contain no secret pattern or sensitive keyword, so prefilter them in one vectorized pass.
        flagged_texts = zip(
            texts,
            pc.match_substring_regex(texts, prefilter_pattern).to_pylist(),
            strict=True,
        )
        return pa.array(
            [
                scanner.scan(text.as_py()) if has_match else []
                for text, has_match in flagged_texts
            ],
            _SPANS_TYPE,
        )

    return map_texts(
        scan_batch,
        "array<struct<kind: string, start: long, end: long, novelty: double>>",
        text,
    )


def collect_common_identifiers(
    docs: DataFrame, limit: int = 2000, min_documents: int = 3
) -> list[str]:
    """Return the top ``limit`` compound identifiers (e.g. ``maxRetries``, ``user_name``) by document frequency.

    Identifiers with digits or with parts shorter than three letters are excluded, so that a widely copied key does
    not end up in the dictionary.
    """
    identifier_pattern = (
        r"\b[A-Za-z][a-z]{2,15}+(?:[A-Z][a-z]{2,15}+|_[a-z]{3,16}+){1,7}+\b"
    )
    identifier_col = F.explode(
        F.array_distinct(F.regexp_extract_all("text", F.lit(identifier_pattern), 0))
    )
    identifiers_df = docs.filter(F.col("text").rlike("[A-Z_](?<=[a-z].)")).select(
        identifier_col.alias("name")
    )
    frequent_df = (
        identifiers_df.groupBy("name").count().filter(F.col("count") >= min_documents)
    )
    return [
        row["name"]
        for row in frequent_df.orderBy(F.desc("count"), "name").limit(limit).collect()
    ]


class SecretScanner:
    """Scans individual texts for secrets, reusing a single dictionary-initialized compressor."""

    def __init__(
        self,
        identifiers: Sequence[str],
        min_novelty: float,
        whole_matches: bool = False,
    ):
        case_variants = [
            to_case(part)
            for to_case in (str.upper, str.title, str.lower)
            for part in _COMMON_IDENTIFIER_PARTS
        ]
        dictionary_bytes = " ".join([*reversed(identifiers), *case_variants]).encode()
        self._compressor = zstandard.ZstdCompressor(
            level=19,
            dict_data=zstandard.ZstdCompressionDict(
                dictionary_bytes, dict_type=zstandard.DICT_TYPE_RAWCONTENT
            ),
            write_content_size=False,
        )
        self._min_novelty = min_novelty
        self._reported_group = 0 if whole_matches else 1

    def scan(self, text: str) -> list[Finding]:
        matches = [
            (kind, match)
            for kind, (pattern, min_length) in SECRET_PATTERNS.items()
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[1]) >= min_length
        ]
        pattern_findings = [
            Finding(
                kind,
                *match.span(self._reported_group),
                self.novelty(text, *match.span(1)),
            )
            for kind, match in matches
        ]
        novel_findings = self._novel(text, [match.span(1) for _, match in matches])
        return sorted(
            [*pattern_findings, *novel_findings], key=lambda finding: finding.start
        )

    def novelty(self, text: str, start: int, end: int) -> float:
        """Return the compressed bytes per character that the span adds to its context."""
        candidate = text[start:end]
        # Strip other occurrences from the context, or a repeated key would compress against its own copy.
        context = (
            text[end : end + _SURROUNDINGS]
            + text[max(start - _SURROUNDINGS, 0) : start]
        ).replace(candidate, "")
        context_size, combined_size = (
            len(self._compressor.compress(part.encode()))
            for part in (context, context + candidate)
        )
        return max(combined_size - context_size, 0) / len(candidate)

    def _novel(
        self, text: str, matched_spans: Sequence[tuple[int, int]]
    ) -> Iterator[Finding]:
        """Yield high-novelty candidates not covered by a pattern match, plus the rest of any armoured key with one."""
        covered_mask = bytearray(len(text))
        for start, end in matched_spans:
            covered_mask[start:end] = b"\1" * (end - start)

        for run, is_armoured in _iter_candidate_runs(text):
            spans = [
                (start, end) for start, end in run if not all(covered_mask[start:end])
            ]
            scores = {
                span: self.novelty(text, *span)
                for span in spans
                if not _is_plain_text(text[slice(*span)])
            }
            novel_spans = [
                span for span, novelty in scores.items() if novelty >= self._min_novelty
            ]
            # A line of a key can mix secret bytes with fixed or repeated ones, so it may compress well.
            for span in spans if is_armoured and novel_spans else novel_spans:
                yield Finding(
                    NOVEL_KIND,
                    *span,
                    scores[span] if span in scores else self.novelty(text, *span),
                )


def _iter_candidate_runs(text: str) -> Iterator[tuple[list[tuple[int, int]], bool]]:
    """Yield the spans of each candidate run starting near a sensitive keyword, and whether it is an armoured key body.

    Only a non-candidate word ends a run, so a run continues past a fixed header that compresses well.
    """
    near_keyword_mask = bytearray(len(text) + 1)
    body_starts = set()
    for keyword_match in re.finditer(
        f"(?:{_SENSITIVE_KEYWORD_PATTERN})({_ARMOUR_HEADER_PATTERN}|)", text, re.ASCII
    ):
        start = keyword_match.start(1)
        end = _SEPARATOR_PATTERN.match(text, keyword_match.end() + _REACH - 1).end() + 1
        near_keyword_mask[start:end] = b"\1" * (end - start)
        if keyword_match[1]:
            body_starts.add(_SEPARATOR_PATTERN.match(text, keyword_match.end()).end())

    runs, next_word_start = [], -1
    for match in re.finditer(_CANDIDATE_PATTERN, text):
        if match.start() <= next_word_start:
            runs[-1].append(match.span())
        elif near_keyword_mask[match.start()]:
            runs.append([match.span()])
        else:
            continue
        next_word_start = _SEPARATOR_PATTERN.match(
            text, max(match.end(), next_word_start)
        ).end()

    for run in runs:
        is_armoured = run[0][0] in body_starts
        if is_armoured and (
            last_line := _ARMOUR_LAST_LINE_PATTERN.match(
                text, _SEPARATOR_PATTERN.match(text, run[-1][1]).end()
            )
        ):
            run.append(last_line.span())
        yield run, is_armoured


def _is_plain_text(token: str) -> bool:
    """Return whether the token looks like prose in any language: only numbers and words without inner capitals."""
    return not re.search("[0-9][A-Za-z]|[A-Za-z][0-9]|[a-z][A-Z]", token)
