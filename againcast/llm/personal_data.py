"""Detect and redact PII: email and IP addresses, card and phone numbers, including obfuscated forms.

Each text is scanned twice: unmodified, and after the transducers have normalised homoglyphs,
spelled-out digits and at/dot obfuscation. Spans from the second pass are mapped back to source
offsets, so redaction leaves other text intact. Rows are processed independently, without a shuffle.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from againcast.llm.corpus import texts
from againcast.llm.transducers import Transducer, build_deobfuscators, normalise


class Detector(NamedTuple):
    """A PII detector. ``sign`` is a character present in every match (or ''), used as a cheap prefilter."""

    kind: str
    sign: str
    pattern: "regex.Pattern"
    is_valid: Callable[[str], bool]


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    disguised: bool


def _extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def _is_ip_address(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card_number(value: str) -> bool:
    digits = _extract_digits(value)
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15


# A match that fails at the start of a run also fails at every later position in it. (*SKIP) avoids
# those retries, keeping the search linear on very long words and numbers.
_EMAIL_PATTERN = regex.compile(
    r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
)
_IP_PATTERN = regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}")
_CARD_PATTERN = regex.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE_PATTERN = regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

DETECTORS = (
    Detector("email", "@", _EMAIL_PATTERN, bool),
    Detector("ip", ".", _IP_PATTERN, _is_ip_address),
    Detector("card", "", _CARD_PATTERN, _is_card_number),
    Detector("phone", "+", _PHONE_PATTERN, _is_phone_number),
)
PII_KINDS = tuple(detector.kind for detector in DETECTORS)

_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "disguised": pa.bool_(),
        }
    )
)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``findings`` per input row, with findings in ``PII_KINDS`` order, then by start.

    Each finding has a ``kind``, a ``start`` and ``end`` (0-based code points, end exclusive), and a
    ``disguised`` flag, set if it only matches after normalisation. Findings may overlap. Null or empty
    text has no findings. Duplicate rows and null ids are preserved.
    """
    transducers = build_deobfuscators()

    @F.arrow_udf(
        "array<struct<kind: string, start: int, end: int, disguised: boolean>>"
    )
    def detect_pii(column: pa.Array) -> pa.Array:
        return pa.array(
            [scan_text(text.as_py(), transducers) for text in column], _FINDINGS_TYPE
        )

    return texts(docs).select("doc_id", detect_pii("text").alias("findings"))


def redacted(text: Column) -> Column:
    """Replace each finding with a placeholder such as ``[EMAIL]``. Nulls are preserved.

    Overlapping findings are merged into one placeholder, named after the finding that starts first.
    """
    transducers = build_deobfuscators()

    @F.arrow_udf("string")
    def redact(column: pa.Array) -> pa.Array:
        originals = (value.as_py() for value in column)
        masked = [
            original and _mask_findings(original, scan_text(original, transducers))
            for original in originals
        ]
        return pa.array(masked, pa.string())

    return redact(F.make_valid_utf8(text.cast("string")))


def scan_text(text: str, transducers: Sequence[Transducer]) -> list[Finding]:
    raw_spans = set(_run_detectors(text))
    spans = set(raw_spans)
    normalised = normalise(text, transducers)
    if normalised.text != text:
        spans |= {
            (index, *normalised.source_span(start, end))
            for index, start, end in _run_detectors(normalised.text)
        }
    return [
        Finding(PII_KINDS[span[0]], *span[1:], span not in raw_spans)
        for span in sorted(spans)
    ]


def _run_detectors(text: str) -> Iterator[tuple[int, int, int]]:
    for index, detector in enumerate(DETECTORS):
        if detector.sign in text:
            for match in detector.pattern.finditer(text):
                if detector.is_valid(match[0]):
                    yield index, *match.span()


def _mask_findings(text: str, findings: list[Finding]) -> str:
    parts, cursor = [], 0
    for finding in sorted(findings, key=lambda finding: finding.start):
        if finding.start >= cursor:
            parts += [text[cursor : finding.start], f"[{finding.kind.upper()}]"]
        cursor = max(cursor, finding.end)
    return "".join(parts) + text[cursor:]
