"""Token ids of a byte-level BPE vocabulary file."""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import cache

import tiktoken
from tokenizers import Tokenizer

#: The split pattern of byte-level BPE vocabularies of this family.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_LONG_GAP = re.compile(r"(?<!\s)\s{100000}")


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write a printable byte as itself, the others as letters from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in set(printable)]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


@cache
def load_tokenizer(path: str) -> Callable[[str], list[int]]:
    """A function from text to the ids that the tokenizer file `path` gives, without added special tokens.

    The file's merges are ranked by id, so tiktoken finds the same ids several
    times faster. Texts that spell a special token, and texts with a run of
    white space too long for tiktoken's pattern engine, go through the
    tokenizers library.
    """
    with open(path, encoding="utf-8") as file:
        described = json.load(file)
    special = [token["content"] for token in described["added_tokens"]]
    byte_of = _byte_of_letter()
    ranks = {bytes(byte_of[letter] for letter in token): number
             for token, number in described["model"]["vocab"].items() if token not in special}
    fast = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    slow = Tokenizer.from_file(path)

    def encode(text: str) -> list[int]:
        if not any(token in text for token in special) and not _LONG_GAP.search(text):
            return fast.encode_ordinary(text)
        return slow.encode(text, add_special_tokens=False).ids
    return encode
