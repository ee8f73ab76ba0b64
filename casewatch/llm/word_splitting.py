"""Pre-tokenization: split text into the words that BPE merges apply to, as configured in the tokenizer file."""

import json
import re
import unicodedata
from collections.abc import Sequence

import numpy as np
import regex
from tokenizers import Tokenizer

# Default split pattern for byte-level tokenizer files that do not specify one.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_COLLAPSE_WHITESPACE_CONFIG = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_WHITESPACE_PATTERN = regex.compile(r"\s+")


def _byte_alphabet() -> list[str]:
    """Return each byte's vocabulary character: itself if visible, otherwise the next unused code point from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 32 else next(substitutes)
        for byte in range(256)
    ]


BYTE_ALPHABET = _byte_alphabet()
_CHAR_TO_BYTE = {ord(char): byte for byte, char in enumerate(BYTE_ALPHABET)}


def token_to_bytes(token: str) -> bytes:
    """Decode a token written in `BYTE_ALPHABET` to raw bytes."""
    return token.translate(_CHAR_TO_BYTE).encode("latin-1")


def _whitespace_endings() -> np.ndarray:
    """Build a lookup table of the byte pairs that can end a UTF-8 whitespace character."""
    endings = np.zeros((256, 256), bool)
    for char in "".join(_WHITESPACE_PATTERN.findall("".join(map(chr, range(0x3001))))):
        *prefix_bytes, last_byte = char.encode()
        endings[prefix_bytes[-1] if prefix_bytes else slice(None), last_byte] = True
    return endings


def _pipeline_steps(config: dict | None, steps_key: str) -> list[dict]:
    if config is None:
        return []
    return config[steps_key] if config["type"] == "Sequence" else [config]


def _normalize_nfc(text: str) -> str:
    return unicodedata.normalize("NFC", text)


def _collapse_whitespace(text: str) -> str:
    return _WHITESPACE_PATTERN.sub(" ", text)


def _lower(text: str) -> str:
    """Lowercase each character independently, ignoring the Greek final-sigma rule."""
    return text.replace("Σ", "σ").lower()


def _normalizers(config: dict | None) -> list:
    supported = [
        ({"type": "NFC"}, _normalize_nfc),
        (_COLLAPSE_WHITESPACE_CONFIG, _collapse_whitespace),
        ({"type": "Lowercase"}, _lower),
    ]
    steps = _pipeline_steps(config, "normalizers")
    functions = [
        function
        for step in steps
        for step_config, function in supported
        if step == step_config
    ]
    if len(functions) != len(steps):
        raise ValueError(
            "only NFC, lower-casing and squeezing of white space are supported as normalizers"
        )
    return functions


def _word_pattern(config: dict | None) -> str:
    match _pipeline_steps(config, "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            compiled = regex.compile(pattern)
            if not compiled.groups and not any(
                " " in word.lstrip() for word in compiled.findall("a a 1 1 . . ")
            ):
                return pattern
    raise ValueError(
        "only byte-level pre-tokenizers that end a word before a space are supported"
    )


def _is_new_or_unassigned(character: str) -> bool:
    category = unicodedata.category(character)
    return category == "Cn" or category != unicodedata.ucd_3_2_0.category(character)


class WordSplitter:
    """Split text into pieces and then words, so the expensive second step only runs once per distinct piece."""

    def __init__(self, settings: dict, special_tokens: Sequence[bytes]):
        self._normalizers = _normalizers(settings["normalizer"])
        self._word = regex.compile(_word_pattern(settings["pre_tokenizer"]))
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if special_tokens
            else None
        )
        self._ends_in_space = _whitespace_endings()
        self._rules = json.dumps(
            {
                **settings,
                "added_tokens": [],
                "model": {"type": "BPE", "vocab": {}, "merges": []},
            }
        )

    def piece_offsets(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return offsets that no word spans: text and special-token boundaries, and spaces after non-whitespace."""
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[2:] == ord(" ")) + 2
        is_boundary[spaces] = ~self._ends_in_space[data[spaces - 2], data[spaces - 1]]
        if self._special and self._special.search(data):
            for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                for token in self._special.finditer(data, start, end):
                    is_boundary[token.start() : token.end()] = False
                    is_boundary[list(token.span())] = True
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def words(self, pieces: list[str]) -> list[list[str]]:
        """Normalize each piece and split it into words.

        Python and the tokenizers library use different Unicode versions. Pieces containing characters
        new enough to be affected fall back to the library.
        """
        normalized_pieces = pieces
        for normalizer in self._normalizers:
            normalized_pieces = map(normalizer, normalized_pieces)
        words = list(map(self._word.findall, normalized_pieces))
        new_chars = set(
            filter(
                _is_new_or_unassigned,
                set("".join(piece for piece in pieces if not piece.isascii())),
            )
        )
        if new_chars:
            tokenizer = Tokenizer.from_str(self._rules)
            for i, piece in enumerate(pieces):
                if not new_chars.isdisjoint(piece):
                    normalized = (
                        tokenizer.normalizer.normalize_str(piece)
                        if self._normalizers
                        else piece
                    )
                    pre_tokens = tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
                    words[i] = [token_to_bytes(word).decode() for word, _ in pre_tokens]
        return words
