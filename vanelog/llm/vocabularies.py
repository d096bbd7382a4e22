"""Load public tokenizer files. They are read on the driver, so executors do not need a copy."""

import base64
import json
import os
from pathlib import Path

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
MULTILINGUAL_PIECES = "byte_bpe_multi_50k.tiktoken"


def read_tokenizer(name: str, folder: str | None = None) -> dict:
    """Read a ``tokenizers`` config with padding and truncation disabled. ``folder`` defaults to $TOKENIZER_DIR."""
    return json.loads(_read(name, folder)) | {"padding": None, "truncation": None}


def read_pieces(name: str, folder: str | None = None) -> list[bytes]:
    """Read the non-empty tokens from a ``tiktoken`` rank file, which has one Base64-encoded token per line."""
    pieces = (
        base64.b64decode(line.partition(b" ")[0])
        for line in _read(name, folder).splitlines()
    )
    return [piece for piece in pieces if piece]


def _read(name: str, folder: str | None) -> bytes:
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(folder, name).read_bytes()
