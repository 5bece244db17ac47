"""Published tokenizers, read from their files and run on Arrow columns inside tasks."""

from __future__ import annotations

import base64
import hashlib
import json
import os
import re
import unicodedata
from abc import ABC, abstractmethod
from array import array
from dataclasses import dataclass
from functools import cached_property
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from crossdock.llm.batches import SLICE_BYTES, flatten_binary_array
from crossdock.llm.frames import require

# The file is sent to every executor.
MAX_FILE_BYTES = 64 * 2**20

_LIBRARY_BY_EXTENSION = {
    ".json": "tokenizers",
    ".model": "sentencepiece",
    ".tiktoken": "tiktoken",
}

# How byte-level vocabularies split a text before merging. A file of ranks doesn't say so itself.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# The matcher of tiktoken overflows on about a million white space characters in a row. This finds
# the very pieces that it would make of long runs: all of a run but its last character before a
# word.
_LONG_WHITESPACE_LENGTH = 1024
_SPACE = r"[^\S\x1c-\x1f]"
_NO_SPACE = r"[\S\x1c-\x1f]"
_LONG_WHITESPACE_PATTERN = re.compile(
    rf"(?<!{_SPACE})({_SPACE}{{{_LONG_WHITESPACE_LENGTH},}})(?!{_NO_SPACE})"
)

# The split pattern always starts a piece at a space between two letters, and never looks back.
_SLICE_PATTERN = re.compile(rf"(?s).{{{SLICE_BYTES},}}?(?<=[a-z])(?= [a-z])|.+")

# The bytes that byte-level vocabularies spell as themselves. The others count on from U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# The blocks of emoji, which hold neither letters nor numbers.
_PICTOGRAPHS = "\U0001f300-\U0001faff"


@dataclass(frozen=True)
class TokenizerFile:
    """A ``.json`` file of tokenizers, a ``.model`` of sentencepiece or ranks of ``.tiktoken``."""

    library: str
    content: bytes

    def version_digest(self) -> str:
        """Changes with the file's content and with the release of the library that runs it."""
        release = f"{self.library} {version(self.library)}\n"
        return hashlib.sha256(release.encode() + self.content).hexdigest()

    def encoder(self) -> Encoder:
        kinds = {
            "tokenizers": _HuggingFaceEncoder,
            "sentencepiece": _SentencePieceEncoder,
        }
        return kinds.get(self.library, _TiktokenEncoder.of_file)(self.content)


def read_tokenizer(path: str) -> TokenizerFile:
    """Read the file where the job is started. A relative path is below ``TOKENIZER_DIR``."""
    file = Path(os.environ.get("TOKENIZER_DIR", ""), path)
    require(
        file.suffix in _LIBRARY_BY_EXTENSION,
        f"not a known kind of tokenizer file: {file}",
    )
    require(file.is_file(), f"no tokenizer at {file}")
    require(file.stat().st_size <= MAX_FILE_BYTES, f"too large for a tokenizer: {file}")
    return TokenizerFile(_LIBRARY_BY_EXTENSION[file.suffix], file.read_bytes())


class Encoder(ABC):
    """Encodes whole texts without added special tokens, truncation or padding."""

    size: int
    end_id: int | None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all UTF-8 ``texts`` in one array, and the offsets of the texts in it."""
        decoded = (text.decode(errors="replace") for text in texts.to_pylist())
        ids, offsets = flatten_binary_array(
            pa.array(map(self.packed_ids, decoded), pa.large_binary())
        )
        return ids.view(np.uint32), offsets // 4

    @abstractmethod
    def packed_ids(self, text: str) -> bytes:
        """One text's ids, in four bytes each."""


class _SentencePieceEncoder(Encoder):
    def __init__(self, content: bytes) -> None:
        self._processor = SentencePieceProcessor(model_proto=content)
        self.size = self._processor.vocab_size()
        self.end_id = (
            self._processor.eos_id() if self._processor.eos_id() >= 0 else None
        )

    def packed_ids(self, text: str) -> bytes:
        return array("I", self._processor.encode(text)).tobytes()


class _TiktokenEncoder(Encoder):
    """The fastest kind. It has no special tokens, and the id after its last one ends a text."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = ranks
        self._splitting = self._encoding(_SPLIT_PATTERN)
        self.end_id = max(ranks.values()) + 1
        self.size = self.end_id + 1

    @classmethod
    def of_file(cls, content: bytes) -> _TiktokenEncoder:
        lines = map(bytes.split, content.splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )

    @cached_property
    def _as_one_piece(self) -> tiktoken.Encoding:
        return self._encoding("(?s).+")

    def packed_ids(self, text: str) -> bytes:
        if len(text) < 64 * _LONG_WHITESPACE_LENGTH:
            return self._splitting.encode_to_numpy(text).tobytes()
        return b"".join(
            (self._as_one_piece if place % 2 else self._splitting).encode_to_numpy(
                piece
            )
            for place, piece in enumerate(_LONG_WHITESPACE_PATTERN.split(text))
        )


class _HuggingFaceEncoder(Encoder):
    """Gives the ids of the tokenizers library, by the faster ranks wherever those must agree."""

    def __init__(self, content: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.size = self._tokenizer.get_vocab_size()
        self.end_id = self._tokenizer.token_to_id("<|endoftext|>")
        definition = json.loads(content)
        self._added = [token["content"] for token in definition.get("added_tokens", [])]
        ranks = _to_equivalent_ranks(definition, self._tokenizer)
        self._by_ranks = ranks and _TiktokenEncoder(ranks)
        # The two libraries may know different releases of Unicode, and then split others apart.
        settled = (
            c
            for c in map(chr, range(2**16))
            if unicodedata.ucd_3_2_0.category(c) != "Cn"
        )
        self._recent_character = re.compile(
            f"[^{re.escape(''.join(settled))}{_PICTOGRAPHS}]"
        )

    def packed_ids(self, text: str) -> bytes:
        if not self._by_ranks:
            return self._by_library(text)
        slices = _SLICE_PATTERN.findall(text) if len(text) > SLICE_BYTES else [text]
        return b"".join(
            (
                self._by_library(piece)
                if self._is_unusual(piece)
                else self._by_ranks.packed_ids(piece)
            )
            for piece in slices
        )

    def _is_unusual(self, text: str) -> bool:
        return any(map(text.__contains__, self._added)) or bool(
            self._recent_character.search(text)
        )

    def _by_library(self, text: str) -> bytes:
        return array(
            "I", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()


def _to_equivalent_ranks(
    definition: dict, tokenizer: Tokenizer
) -> dict[bytes, int] | None:
    """A plain byte-level vocabulary as ranks; None unless merging by them gives the same ids.

    Ranks merge any two neighbours that spell a token, the library only the listed pairs. If every
    token's own bytes merge into it, no unlisted pair that spells one can ever stand side by side.
    """
    splitter = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    added = definition.get("added_tokens", [])
    plain = (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space")
        and not definition.get("normalizer")
        and "merges" in model
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(t["lstrip"] or t["rstrip"] or " " in t["content"] for t in added)
    )
    if not plain:
        return None
    others = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
    byte_of = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
        enumerate(others, start=0x100)
    )
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    ids = {token: model["vocab"].get(token) for token in [*map(chr, byte_of), *merged]}
    in_order = [ids[token] for token in merged]
    if (
        ids.keys() != model["vocab"].keys() - {token["content"] for token in added}
        or in_order != sorted(set(in_order))
        or any(len(pieces) != 1 for pieces in map(tokenizer.model.tokenize, merged))
    ):
        return None
    return {
        token.translate(byte_of).encode("latin-1"): id_ for token, id_ in ids.items()
    }
