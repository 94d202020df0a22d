"""Splitting of texts into the pieces that a byte-pair vocabulary encodes
separately, and a bounded memory of what was computed per piece."""

from __future__ import annotations

import os
import re
from collections.abc import Callable

from tokenizers import Regex, normalizers

#: Split patterns.  L, N, S and O stand for letters, numbers, white space and
#: all else, as the tokenizer libraries class the characters.
BYTE_LEVEL = "'s|'t|'re|'ve|'m|'ll|'d| ?{L}+| ?{N}+| ?{O}+|{S}+(?!{O}|{L}|{N})|{S}+"
WORD_LEVEL = "'s|'t|'re|'ve|'m|'ll|'d|{L}+|{N}|{O}+"

_PLAIN = {"L": r"[^\W\d_]", "N": r"\d", "S": r"\s", "O": r"(?:[^\s\w]|_)"}
#: Latin-1 characters that Python's ``re`` classes otherwise than those libraries.
_NOT_PLAIN = bytes([0x1C, 0x1D, 0x1E, 0x1F, 0xB2, 0xB3, 0xB9, 0xBC, 0xBD, 0xBE])


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default that of TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _ranges(characters: str) -> str:
    """The inside of a character class, from characters in ascending order."""
    spans: list[list[int]] = []
    for code in map(ord, characters):
        if spans and spans[-1][1] == code - 1:
            spans[-1][1] = code
        else:
            spans.append([code, code])
    return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in spans)


def character_classes() -> dict[str, str]:
    """Classes L, N, S and O over all of Unicode, asked from the tokenizers library.

    Python's own regular expressions follow another Unicode version and class
    some characters differently; these classes make their splits agree.
    """
    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    only = lambda rest: _ranges(normalizers.Replace(Regex(rest), "").normalize_str(everything))
    letters, numbers, spaces = only(r"[^\p{L}]+"), only(r"[^\p{N}]+"), only(r"\S+")
    return {"L": f"[{letters}]", "N": f"[{numbers}]", "S": f"[{spaces}]", "O": f"[^{letters}{numbers}{spaces}]"}


def is_plain(text: str) -> bool:
    """Whether ``re``'s built-in classes are right for every character of the text."""
    if text.isascii():
        raw = text.encode()
    else:
        try:
            raw = text.encode("latin-1")
        except UnicodeEncodeError:
            return False
    return len(raw.translate(None, _NOT_PLAIN)) == len(raw)


def splitter(pattern: str, classes: dict[str, str]) -> Callable[[str], list[str]]:
    """The function that cuts a text into the pieces of one of the patterns above."""
    plain, full = (re.compile(_filled(pattern, c)) for c in (_PLAIN, classes))
    return lambda text: (plain if is_plain(text) else full).findall(text)


def _filled(pattern: str, classes: dict[str, str]) -> str:
    for name, chars in classes.items():
        pattern = pattern.replace("{" + name + "}", chars)
    return pattern


class PieceMemory(dict):
    """What ``compute`` gives for a piece, remembered for up to ``limit`` pieces.

    Natural text repeats most of its words, so a task computes each of them
    about once.  Pieces of more than ``longest`` characters, such as encoded
    images, seldom come again and are not remembered, which bounds the memory
    in bytes.  A full memory is emptied; only speed depends on the limits.
    """

    def __init__(self, compute: Callable[[str], object], limit: int = 200_000, longest: int = 64):
        super().__init__()
        self.compute, self.limit, self.longest = compute, limit, longest

    def __missing__(self, piece: str) -> object:
        value = self.compute(piece)
        if len(piece) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
            self[piece] = value
        return value
