"""Reading byte-level BPE vocabularies from their public JSON files."""

from __future__ import annotations

import json
import os
from functools import cache
from urllib.parse import urlparse

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_END = "</w>"


def vocabulary_text(path: str | None, name: str) -> str:
    """The JSON text of a vocabulary: of path, or of the file `name` in $TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], name)
    with open(urlparse(path).path if path.startswith("file:") else path, encoding="utf-8") as file:
        return file.read()


@cache
def byte_of_letter() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte, reversed.

    Printable Latin-1 characters stand for themselves; the other bytes, in order, are written
    as the code points from 256 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def token_bytes(token: str) -> bytes:
    """The bytes that a token of a byte-level vocabulary stands for."""
    letters = byte_of_letter()
    return bytes(letters[c] for c in token)


def parse(text: str) -> tuple[dict[str, int], list[tuple[str, str]], dict[str, int]]:
    """(token ids, merges in order, special token ids) of a vocabulary's JSON text."""
    file = json.loads(text)
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in file["model"]["merges"]]
    return file["model"]["vocab"], merges, {t["content"]: t["id"] for t in file["added_tokens"]}
