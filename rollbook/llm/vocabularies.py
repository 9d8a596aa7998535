"""Locate pretrained tokenizer files."""

from __future__ import annotations

import os
from pathlib import Path

WORD_BPE = "word_bpe_49k.json"
PIECE_BPE = "piece_bpe_32k.model"


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a file in ``folder`` (default ``$TOKENIZER_DIR``). Executors do not need access to it."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)
