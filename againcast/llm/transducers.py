"""Text transducers that reverse common identifier obfuscations and track source character offsets."""

import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Sequence
from typing import NamedTuple

import regex

# Cyrillic and Greek letters, dashes and full stops, paired with their ASCII lookalikes.
CONFUSABLES = (
    ("авсԁеһіјкморԛѕтхуԝ", "abcdehijkmopqstxyw"),
    ("АВСЕНІЈКМОРЅТХУ", "ABCEHIJKMOPSTXY"),
    ("αεικνορτυχ", "aeikvoptux"),
    ("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEZHIKMNOPTYX"),
    ("‐‑‒–—−。", "------."),
)

# The digits 0 to 9 in English, German, French and Spanish, without accents.
DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier funf sechs sieben acht neun",
    "zero un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)

# Digit names that are also articles, so they are only converted next to another digit name.
ARTICLES = ("un", "uno")

_DIGIT_BY_NAME = {
    name: str(digit)
    for names in DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
_DIGIT_NAME_PATTERN = f"(?:{'|'.join(_DIGIT_BY_NAME)})"
_AT_PATTERN = "(?:at|arroba|arobase)"
_DOT_PATTERN = "(?:dot|punkt|punto)"
_DETERMINER_PATTERN = "(?:a|an|any|each|every|one|some|that|the|this)"
_DOMAIN_LABEL_PATTERN = "[A-Za-z0-9-]{1,63}"


class Edit(NamedTuple):
    """Maps the output span ``[start, end)`` to the input span ``[source_start, source_end)``."""

    start: int
    end: int
    source_start: int
    source_end: int


class Transducer(NamedTuple):
    """Replaces each match of the pattern and leaves the remaining text unchanged."""

    pattern: "regex.Pattern"
    rewrite: Callable[[str], str]

    def apply(self, text: str) -> tuple[str, list[Edit]]:
        """Return the rewritten text and the edits that changed its length."""
        edits: list[Edit] = []

        def replace_match(match: "regex.Match") -> str:
            replacement = self.rewrite(match[0])
            if len(replacement) != len(match[0]):
                start = match.start() + (
                    edits[-1].end - edits[-1].source_end if edits else 0
                )
                edits.append(Edit(start, start + len(replacement), *match.span()))
            return replacement

        return self.pattern.sub(replace_match, text), edits


class NormalisedText(NamedTuple):
    """The output of a transducer cascade, with the edits made by each transducer."""

    text: str
    edits: list[list[Edit]]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of the normalised text back to offsets in the original text."""
        for edits in reversed(self.edits):
            start = _get_source_span(edits, start)[0]
            end = _get_source_span(edits, end - 1)[1]
        return start, end


def normalise(text: str, transducers: Sequence[Transducer]) -> NormalisedText:
    all_edits = []
    for transducer in transducers:
        text, edits = transducer.apply(text)
        all_edits.append(edits)
    return NormalisedText(text, all_edits)


def build_deobfuscators() -> tuple[Transducer, ...]:
    """Build transducers for invisible characters, homoglyphs, spelled digits, 'at' and 'dot', in order.

    Because a bare 'at' is a common word, it is only replaced when it is uppercase, precedes a
    spelled-out dot, or follows a name containing a dot, digit or underscore.
    """
    homoglyphs = _build_homoglyph_map()
    dot_pattern = rf"(?:{_bracketed_pattern(f'(?:{_DOT_PATTERN}|point|[.])')}| (?<=\w )(?i:{_DOT_PATTERN}) (?=\w)| (?<=\d )point (?=\d))"
    at_patterns = (
        _bracketed_pattern(f"(?:{_AT_PATTERN}|@)"),
        rf" (?i:{_AT_PATTERN} (?!{_DETERMINER_PATTERN} ))(?=(?:{_DOMAIN_LABEL_PATTERN}\.){{0,4}}{_DOMAIN_LABEL_PATTERN}{dot_pattern})",
        rf" (?:@|AT|at(?<=[a-z][._0-9]\w{{1,30}} at)) (?={_DOMAIN_LABEL_PATTERN}(?:\.[A-Za-z]|{dot_pattern}))",
    )
    digits_pattern = rf"(?ai)\b(?:plus )?{_DIGIT_NAME_PATTERN}(?:(?:, |[ -]){_DIGIT_NAME_PATTERN}\b)*+\b"
    return (
        Transducer(
            regex.compile(r"[\p{Cf}\p{InCombiningDiacriticalMarks}]+"), lambda _: ""
        ),
        Transducer(
            regex.compile(r"[^\x00-\x7f]+"), lambda run: run.translate(homoglyphs)
        ),
        Transducer(regex.compile(digits_pattern), _parse_spelled_digits),
        Transducer(regex.compile("|".join(at_patterns), regex.ASCII), lambda _: "@"),
        Transducer(regex.compile(dot_pattern, regex.ASCII), lambda _: "."),
    )


def _bracketed_pattern(word_pattern: str) -> str:
    return rf" ?[\[({{<] ?(?i:{word_pattern}) ?[\])}}>] ?"


def _parse_spelled_digits(run: str) -> str:
    if run.lower() in ARTICLES:
        return run
    return "".join(
        _DIGIT_BY_NAME.get(name, "+") for name in regex.findall("[a-z]+", run.lower())
    )


def _build_homoglyph_map() -> dict[int, str]:
    """Build a translation table from script, width, font and accent variants to single ASCII characters."""
    homoglyphs = {}
    for code_point in range(0x80, 0x20000):
        character = chr(code_point)
        if character.isdecimal():
            homoglyphs[code_point] = str(int(character))
        elif unicodedata.decomposition(character):
            base_chars = [
                part
                for part in unicodedata.normalize("NFKD", character)
                if not unicodedata.combining(part)
            ]
            if len(base_chars) == 1 and base_chars[0].isascii():
                homoglyphs[code_point] = base_chars[0]
    for confusable_chars, ascii_chars in CONFUSABLES:
        homoglyphs |= dict(zip(map(ord, confusable_chars), ascii_chars, strict=True))
    return homoglyphs


def _get_source_span(edits: list[Edit], position: int) -> tuple[int, int]:
    """Return the input span that produced the output character at ``position``."""
    next_edit_index = bisect_right(edits, position, key=lambda edit: edit.start)
    if next_edit_index:
        edit = edits[next_edit_index - 1]
        if position < edit.end:
            return edit.source_start, edit.source_end
        position += edit.source_end - edit.end
    return position, position + 1
