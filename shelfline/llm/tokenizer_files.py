"""Loading tokenizer files inside tasks."""

from __future__ import annotations

import os
from functools import cache


def default_path(name: str) -> str:
    """A file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def load_tokenizer(path: str, plain: bool = False):
    """The tokenizer of a file, without truncation and padding. It runs on one thread, as Spark gives each task one core.

    With ``plain``, strings of special tokens in a text are encoded like other text.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = plain
    return tokenizer
