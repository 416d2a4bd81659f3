"""What the token operators share about public tokenizer files."""

from __future__ import annotations

import os
import re
import unicodedata

from tokenizers import Tokenizer

#: Texts of these characters alone split alike here and in the library; other
#: characters may be classed by another Unicode version, so the library splits.
UNUSUAL = re.compile(r"[^\x00-\u024f]")


def _of_category(first: str) -> str:
    """The characters up to U+024F in a Unicode category, for use in a class."""
    return "".join(re.escape(chr(c)) for c in range(0x250) if unicodedata.category(chr(c))[0] == first)


LETTER, NUMBER = _of_category("L"), _of_category("N")
SPACE = r"\t-\r \x85\xa0"

_open: dict[str, Tokenizer] = {}


def tokenizer_path(name: str) -> str:
    """``name`` in the folder that the TOKENIZER_DIR environment variable names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_file(path: str) -> str:
    """The file's text; the driver reads it once and ships it with the task."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def tokenizer(definition: str) -> Tokenizer:
    """One tokenizer per worker process and definition, without cut or padding."""
    if definition not in _open:
        made = Tokenizer.from_str(definition)
        made.no_truncation()
        made.no_padding()
        _open[definition] = made
    return _open[definition]


def special_splitter(tokens: list[str]) -> re.Pattern | None:
    """A pattern whose split keeps the special strings at the odd places."""
    return re.compile("(" + "|".join(map(re.escape, sorted(tokens, key=len, reverse=True))) + ")") if tokens else None
