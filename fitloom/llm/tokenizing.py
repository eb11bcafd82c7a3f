"""Turning text into token ids inside tasks."""

import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# How byte-level BPE cuts text before merging. The group lets the regex engine run that part without backtracking.
BYTE_LEVEL_PATTERN = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)


@dataclass(frozen=True)
class Vocabulary:
    """A ``tokenizers`` JSON file. It is read once and travels with the tasks, so executors need no copy."""

    definition: str
    size: int
    byte_ranks: dict[bytes, int] | None
    added_tokens: dict[str, int]

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        definition = Path(path).read_text(encoding="utf-8")
        parts = json.loads(definition)
        size = max(Tokenizer.from_str(definition).get_vocab().values()) + 1
        added = {token["content"]: token["id"] for token in parts["added_tokens"]}
        return cls(definition, size, _extract_byte_ranks(parts), added)

    def encoder(self) -> Callable[[str], np.ndarray]:
        """A function that gives what ``Tokenizer.encode(text, add_special_tokens=False)`` does, as 32-bit ids.

        Plain byte-level BPE runs on tiktoken, which gives the same ids about seven times as fast.
        """
        tokenizer = cache(lambda: Tokenizer.from_str(self.definition))

        def general(text: str) -> np.ndarray:
            return np.array(
                tokenizer().encode(text, add_special_tokens=False).ids, np.uint32
            )

        if self.byte_ranks is None:
            return general
        encoding = tiktoken.Encoding(
            "corpus",
            pat_str=BYTE_LEVEL_PATTERN,
            mergeable_ranks=self.byte_ranks,
            special_tokens=self.added_tokens,
        )

        def fast(text: str) -> np.ndarray:
            try:
                return encoding.encode_to_numpy(text, allowed_special="all")
            except ValueError:
                # Its regex engine gives up on about a million blanks in a row.
                return general(text)

        return fast


def _extract_byte_ranks(parts: dict) -> dict[bytes, int] | None:
    """Each token's bytes and id, if this is byte-level BPE without extras whose ids follow the order of its merges."""
    model = parts["model"]
    cutter = parts["pre_tokenizer"] or {}
    extras = [
        *(parts[name] for name in ("normalizer", "truncation", "padding")),
        *(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ),
        *(
            token[name]
            for token in parts["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
        cutter.get("add_prefix_space"),
    ]
    if any(extras) or (
        model.get("type"),
        cutter.get("type"),
        cutter.get("use_regex"),
    ) != ("BPE", "ByteLevel", True):
        return None
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merged_ids != sorted(set(merged_ids)):
        return None

    # Such files write printable bytes as themselves, and the others as the characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = sorted(set(range(256)) - set(printable))
    byte_of = {chr(byte): byte for byte in printable} | {
        chr(256 + place): byte for place, byte in enumerate(others)
    }
    added = {token["content"] for token in parts["added_tokens"]}
    return {
        bytes(map(byte_of.get, token)): rank
        for token, rank in model["vocab"].items()
        if token not in added
    }
