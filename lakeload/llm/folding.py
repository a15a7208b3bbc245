"""Normalisation of text obfuscated with homoglyphs, leetspeak and invisible characters."""

import re
import unicodedata

import numpy as np

# Maps each Latin letter to its homoglyphs in Cyrillic, Greek and other scripts.
HOMOGLYPHS = {
    "a": "аАαΑɑ",
    "b": "ВΒ",
    "c": "сСϲ",
    "d": "ԁ",
    "e": "еЕΕ",
    "g": "ɡ",
    "h": "һНΗ",
    "i": "іІιΙıİ",
    "j": "јЈ",
    "k": "КκΚ",
    "l": "ӏ",
    "m": "МΜ",
    "n": "Ν",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "ТτΤ",
    "u": "υս",
    "v": "ν",
    "w": "ԝ",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}

# Maps leetspeak digits and symbols to the letters they represent.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
}

_LEET_SYMBOLS = "@$!"
_LEET_RUN_PATTERN = re.compile(f"[0-9{_LEET_SYMBOLS}]+")
_LEET_TRANSLATION = str.maketrans(LEET_SUBSTITUTIONS)
_SPACE, _INVISIBLE = ord(" "), 0


def build_folding_table() -> np.ndarray:
    """Map each code point in the first two Unicode planes to its folded lowercase form, a space or `_INVISIBLE`."""
    glyph_to_latin = {
        glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
    }

    def fold_character(character: str) -> int:
        if unicodedata.category(character) == "Cf":
            return _INVISIBLE
        folded = glyph_to_latin.get(character) or unicodedata.normalize(
            "NFKC", character
        )
        folded = glyph_to_latin.get(folded, folded.lower())
        folded = folded if len(folded) == 1 else character
        return (
            ord(folded)
            if folded in _LEET_SYMBOLS or unicodedata.category(folded)[0] in "LMN"
            else _SPACE
        )

    return np.array(
        [fold_character(chr(code_point)) for code_point in range(0x20000)], np.uint32
    )


def normalize_text(text: str, folding_table: np.ndarray) -> str:
    """Return the deobfuscated words of a text, separated and surrounded by single spaces.

    Accents are preserved because they distinguish words. Leetspeak is decoded only next to a letter, and
    trailing symbols are not decoded, so `455` and `what!!` keep their meaning.
    """
    code_points = np.frombuffer(
        f" {unicodedata.normalize('NFC', text)} ".encode("utf-32-le"), np.uint32
    )
    code_points = np.where(
        code_points < len(folding_table),
        folding_table.take(code_points, mode="clip"),
        code_points,
    )
    folded = _LEET_RUN_PATTERN.sub(
        _decode_leetspeak,
        code_points[code_points != _INVISIBLE].tobytes().decode("utf-32-le"),
    )
    while "  " in folded:
        folded = folded.replace("  ", " ")
    return folded


def _decode_leetspeak(run: re.Match) -> str:
    follows_letter = run.string[run.start() - 1] != " "
    precedes_letter = run.string[run.end()] != " "
    if precedes_letter:
        return (run[0] if follows_letter else run[0].lstrip("!")).translate(
            _LEET_TRANSLATION
        )
    stripped = run[0].rstrip(_LEET_SYMBOLS)
    return stripped.translate(_LEET_TRANSLATION) if follows_letter else stripped
