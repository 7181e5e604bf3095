"""Finding tokenizer files on Spark's driver and handing their contents to tasks."""

from __future__ import annotations

import os


def vocabulary_text(name: str, folder: str | None = None) -> str:
    """The contents of a tokenizer file. ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()
