"""Text normalisation and pre-tokenization, as specified by a tokenizer config.

The ``tokenizers`` library is exact but slow, because it tracks the offset of every character.
Python's standard library is several times faster and gives the same results for characters whose
properties are stable across Unicode versions. This fast path handles every chunk that contains only
such characters, so an emoji slows down only the words around it.
"""

import json
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

from tokenizers import Tokenizer

from houselights.functions.text import WHITE_SPACE

# Pre-tokenizer pattern for vocabularies with an end-of-word suffix. It drops all whitespace.
_WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Templates for that pattern and the plain byte-level one (L: letters, N: numbers, S: whitespace).
_BARE_WORDS = "[{L}]+|'(?:s|t|re|ve|m|ll|d)|[{N}]|[^{S}{L}{N}]+"
_SPACED_WORDS = (
    " ?[{L}]+|'(?:s|t|re|ve|m|ll|d)| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)

# Splitting at the start of a whitespace run affects neither normalisation nor word boundaries.
_CHUNK_BOUNDARY = re.compile(r"[ \n](?<=[^\s\u180e][ \n])")

# Approximate chunk sizes in characters. The short one applies where the library fallback is needed.
_LONG_STRETCH, _SHORT_STRETCH = 1 << 16, 1 << 7

# Byte-level vocabularies map each unprintable byte to a character starting at U+0100.
_REMAPPED_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_UNICODE_TO_BYTE = dict(enumerate(_REMAPPED_BYTES, 256))
_BYTE_TO_UNICODE = {byte: code_point for code_point, byte in _UNICODE_TO_BYTE.items()}


def to_byte_level(word: str) -> str:
    """Encode a word in the byte-level alphabet, with one character per byte."""
    return word.encode().decode("latin-1").translate(_BYTE_TO_UNICODE)


def spelled_bytes(letters: str) -> bytes:
    """Decode a string in the byte-level alphabet to raw bytes."""
    return letters.translate(_UNICODE_TO_BYTE).encode("latin-1")


def _build_char_class(predicate: Callable[[str], bool]) -> str:
    """Build a character class body from Basic Multilingual Plane characters matching `predicate`."""
    return re.escape("".join(filter(predicate, map(chr, range(0x10000)))))


def _is_unicode_stable(char: str) -> bool:
    """Check whether a character was assigned in Unicode 3.2 and still has the same category.

    Capital sigma is excluded because Python lowercases it differently depending on context.
    """
    category = unicodedata.ucd_3_2_0.category(char)
    return category == unicodedata.category(char) and category != "Cn" and char != "Σ"


def _steps(stage: dict | None) -> list[dict]:
    return (
        stage.get("normalizers") or stage.get("pretokenizers") or [stage]
        if stage
        else []
    )


def _word_pattern(pre_tokenizer: dict) -> str | None:
    match _steps(pre_tokenizer):
        case [{"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}]:
            return _SPACED_WORDS
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "use_regex": False, "add_prefix_space": False},
        ] if (
            pattern == _WORD_END_PATTERN
        ):
            return _BARE_WORDS
    return None


def _build_python_steps(config: dict) -> list[Callable] | None:
    """Build the functions that normalise and split text, or return None for an unsupported step."""
    functions = []
    pattern = _word_pattern(config["pre_tokenizer"])
    for step in _steps(config["normalizer"]):
        match step:
            case {"type": "NFC"}:
                functions.append(partial(unicodedata.normalize, "NFC"))
            case {"type": "Lowercase"}:
                functions.append(str.lower)
            case {"pattern": {"Regex": r"\s+"}, "content": " "} if (
                pattern == _BARE_WORDS
            ):
                continue
            case _:
                return None
    char_classes = {
        category: _build_char_class(
            lambda char: unicodedata.category(char)[0] == category
        )
        for category in "LN"
    }
    return pattern and [
        *functions,
        re.compile(pattern.format(S=WHITE_SPACE, **char_classes)).findall,
    ]


def _chunk_text(text: str, n_chars: int) -> Iterator[str]:
    start = 0
    while boundary := _CHUNK_BOUNDARY.search(text, start + n_chars):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


class WordSplitter:
    """The normaliser and pre-tokenizer of a byte-level vocabulary."""

    def __init__(self, config: dict):
        empty_model = {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._library = Tokenizer.from_str(json.dumps(config | empty_model))
        self._functions = _build_python_steps(config)
        self._all_settled = re.compile(
            f"[{_build_char_class(_is_unicode_stable)}]*+"
        ).fullmatch

    def words(self, text: str) -> Iterator[str]:
        """Split text into normalised words. Tokens never cross these word boundaries."""
        if not self._functions:
            return iter(self._by_library(text))
        return chain.from_iterable(self._by_stretches(text))

    def _by_stretches(self, text: str) -> Iterator[list[str]]:
        for chunk in _chunk_text(text, _LONG_STRETCH):
            if self._all_settled(chunk):
                yield self._by_functions(chunk)
                continue
            for subchunk in _chunk_text(chunk, _SHORT_STRETCH):
                yield (
                    self._by_functions
                    if self._all_settled(subchunk)
                    else self._by_library
                )(subchunk)

    def _by_functions(self, text: str) -> list[str]:
        for function in self._functions:
            text = function(text)
        return text

    def _by_library(self, text: str) -> list[str]:
        if normaliser := self._library.normalizer:
            text = normaliser.normalize_str(text)
        pre_tokens = self._library.pre_tokenizer.pre_tokenize_str(text)
        return [spelled_bytes(pre_token).decode() for pre_token, _ in pre_tokens]
