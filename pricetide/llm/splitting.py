"""Pre-tokenization: split texts into the words to which BPE merges are applied."""

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from pricetide.llm.batches import Words, flatten_binary_array, build_binary_array

# The built-in pattern of the ByteLevel pre-tokenizer, which tokenizer files do not include.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Code points below the combining marks never compose and are stable across Unicode versions.
LATIN = "".join(map(chr, range(0x300)))
NON_LATIN_PATTERN = r"[^\x{0}-\x{2FF}]"
# UTF-8 lead bytes of non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes: printable Latin-1 as is, the rest from U+0100 up."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + index): byte for index, byte in enumerate(non_printable)
    }


CHAR_TO_BYTE = _byte_alphabet()


def token_to_bytes(token: str) -> bytes:
    return bytes(map(CHAR_TO_BYTE.__getitem__, token))


class WordSplitter:
    """Applies a tokenizer file's special tokens, normalizer and pre-tokenizer to text batches.

    Texts are first chunked at context-independent word boundaries, and only distinct chunks are
    split further. Latin chunks use a regex fast path. Other chunks fall back to the tokenizer's
    own normalizer and pre-tokenizer, so results never depend on Python's Unicode tables.
    """

    def __init__(self, config: dict):
        empty_model_config = config | {
            "model": {"type": "BPE", "vocab": {}, "merges": []}
        }
        tokenizer = Tokenizer.from_str(json.dumps(empty_model_config))
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._pattern = _compile_for_latin(_split_pattern(config))
        self._specials = _special_strings(config)
        self._special_pattern = regex.compile(
            r"(\L<specials>)", specials=self._specials
        )
        self._opens_word = np.arange(256) > ord(" ")
        self._opens_word[
            [
                *UNICODE_SPACE_LEAD_BYTES,
                *(token.encode()[0] for token in self._specials),
            ]
        ] = 0

    def split(self, texts: pa.Array) -> Words:
        """Split texts into words. A special token is one word, distinct from any ordinary word."""
        chunks = self._chunks(texts)
        fallback_mask = pc.match_substring_regex(chunks.distinct, NON_LATIN_PATTERN)
        for special_token in self._specials:
            fallback_mask = pc.or_(
                fallback_mask, pc.match_substring(chunks.distinct, special_token)
            )
        find_words = self._pattern.findall
        normalize = str.lower if self._normalizer else str
        chunk_words = (
            (
                self._split_unusual(chunk)
                if needs_fallback
                else find_words(normalize(chunk))
            )
            for chunk, needs_fallback in zip(
                np.asarray(chunks.distinct), np.asarray(fallback_mask).tolist()
            )
        )
        return chunks.refine(
            pa.array(chunk_words, pa.list_(pa.string()), size=len(fallback_mask))
        )

    def _chunks(self, texts: pa.Array) -> Words:
        """Split texts before each space or newline that directly precedes a word."""
        content, offsets = flatten_binary_array(texts)
        space_indices = np.flatnonzero(
            (content[:-1] == ord(" ")) | (content[:-1] == ord("\n"))
        )
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[space_indices[self._opens_word[content[space_indices + 1]]]] = True
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return Words.of(
            build_binary_array(content, boundaries).view(pa.string()),
            np.searchsorted(boundaries, offsets),
        )

    def _split_unusual(self, chunk: str) -> list[str]:
        words = []
        for part in self._special_pattern.split(chunk) if self._specials else [chunk]:
            if part in self._specials:
                words.append(part)
                continue
            normalized = (
                self._normalizer.normalize_str(part) if self._normalizer else part
            )
            pre_tokens = self._pre_tokenizer.pre_tokenize_str(normalized)
            words += [token_to_bytes(word).decode() for word, _ in pre_tokens]
        return words


def _split_pattern(config: dict) -> str:
    match config["normalizer"], config["pre_tokenizer"]:
        case None, {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}:
            return BYTE_LEVEL_PATTERN
        case {"normalizers": normalizers}, {
            "pretokenizers": [
                {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                {"type": "ByteLevel", "use_regex": False, "add_prefix_space": False},
            ]
        } if (
            normalizers == LOWERCASE_NORMALIZERS
        ):
            return pattern
    raise ValueError("only byte-level tokenizers, plain or lower-casing, are supported")


def _compile_for_latin(pattern: str) -> re.Pattern:
    """Expand each character class to its Latin members so the faster ``re`` engine can be used.

    A few Latin capitals have lowercase forms in other Unicode blocks, so those are included too.
    """

    def expand_class(character_class: re.Match) -> str:
        members = regex.findall(character_class[0], LATIN + LATIN.lower())
        return "[" + re.escape("".join(members)) + "]"

    return re.compile(re.sub(r"\[[^]]*]|\\p\{\w+}|\\[sS]", expand_class, pattern))


def _special_strings(config: dict) -> list[str]:
    unsupported_options = ("single_word", "lstrip", "rstrip", "normalized")
    if any(
        token[option]
        for token in config["added_tokens"]
        for option in unsupported_options
    ):
        raise ValueError("only added tokens that match literally are supported")
    return [token["content"] for token in config["added_tokens"]]
