"""Paths and small model files shared by the text operators."""

from __future__ import annotations

import os


def read_local(path: str) -> bytes:
    """A vocabulary file on Spark's driver, to be broadcast to the tasks."""
    with open(path, "rb") as f:
        return f.read()


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
