"""Text normalisation and pre-tokenisation. Byte-pair merges never cross the boundaries of the resulting pieces."""

import unicodedata
from collections.abc import Callable, Iterator
from functools import partial

import regex
from tokenizers import Tokenizer

# Long texts are processed in chunks of roughly this many characters, split just before whitespace.
CHUNK_LENGTH = 1 << 16

# Byte-level vocabularies map these bytes to the same code point, and all others to U+0100 onwards.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}

# Default split pattern for byte-level vocabularies that do not define their own.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Unicode versions differ on characters outside Latin, Greek, Cyrillic and general punctuation.
_UNICODE_VERSION_SENSITIVE_PATTERN = regex.compile(r"[^\x00-\u052f\u2000-\u206f]")
_CHUNK_END_PATTERN = regex.compile(r"(?<=\S)[ \n]|\Z")

# A supported vocabulary must split these words identically whether they are concatenated or passed separately.
_PROBE_WORDS = ("It's", " 12", " o'clock.", "\n\nGo", " \tON!", "\n")


def _get_steps(config: dict | None, steps_key: str) -> list[dict]:
    return (
        []
        if config is None
        else config[steps_key] if config["type"] == "Sequence" else [config]
    )


def _build_normaliser(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            # Vocabularies lower-case each character independently, so a capital sigma never becomes a final sigma.
            return lambda text: text.replace("Σ", "σ").lower()
        case {"type": "Replace", "pattern": {"Regex": pattern}, "content": content}:
            return partial(regex.compile(pattern).sub, content)
    raise ValueError(f"the normaliser {step} is not supported")


class PreTokenizer:
    """Applies the normalisers and split pattern of a vocabulary in the `tokenizers` library format.

    The vocabulary depends on that library's Unicode tables, so chunks containing characters
    on which Python's tables may differ are delegated to the library.
    """

    def __init__(self, config: dict, tokenizer: Tokenizer):
        match _get_steps(config["pre_tokenizer"], "pretokenizers"):
            case [{"type": "ByteLevel", "use_regex": True}]:
                self._pattern = regex.compile(_BYTE_LEVEL_PATTERN)
            case [
                {"type": "Split", "invert": True, "pattern": {"Regex": pattern}},
                {"use_regex": False},
            ]:
                self._pattern = regex.compile(pattern)
            case steps:
                raise ValueError(f"the splitter {steps} is not supported")
        self._normalisers = list(
            map(_build_normaliser, _get_steps(config["normalizer"], "normalizers"))
        )
        self._library = tokenizer.normalizer, tokenizer.pre_tokenizer
        if self._by_library("".join(_PROBE_WORDS)) != [
            piece for word in _PROBE_WORDS for piece in self._split(word)
        ]:
            raise ValueError(
                "vocabularies that join words across white space are not supported"
            )

    def _by_library(self, text: str) -> list[str]:
        normaliser, splitter = self._library
        encoded_pieces = splitter.pre_tokenize_str(
            text if normaliser is None else normaliser.normalize_str(text)
        )
        return [
            bytes(map(CHAR_TO_BYTE.__getitem__, piece)).decode()
            for piece, _ in encoded_pieces
        ]

    def _split(self, text: str) -> list[str]:
        if _UNICODE_VERSION_SENSITIVE_PATTERN.search(text):
            return self._by_library(text)
        for normalise in self._normalisers:
            text = normalise(text)
        return self._pattern.findall(text)

    def pieces(self, text: str) -> Iterator[list[str]]:
        """Yield the pieces of a text, one list per chunk."""
        start = 0
        while start < len(text):
            end = _CHUNK_END_PATTERN.search(text, start + CHUNK_LENGTH).start()
            yield self._split(text[start:end])
            start = end
