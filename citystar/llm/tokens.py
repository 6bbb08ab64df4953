"""Token ids of whole texts from tokenizer files, with words encoded once and remembered.

Most tokenizers never build a token across the border between two words, so a text's ids are its
words' ids in a row. Each Python worker keeps the ids of the words it has met and encodes only new
ones: plain letters go straight to the tokenizer's BPE model, anything else through the whole tokenizer.
Where the tokenizer or the spacing of a text doesn't allow that, the whole text is encoded as it is; the
ids are the library's own either way.
"""

from __future__ import annotations

import functools
import gc
import json
import os
import re
import struct
from collections.abc import Callable

#: A space after white space is only a border if a word follows it.
_UNCLEAR_SPACES = re.compile(r"\s (?:\s|\Z)")
#: Borders that every supported tokenizer keeps inside a word: Latin letters, closing punctuation, a line's end.
_PARTS = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+|[.,!?;:]+|(?<=\S)\n(?=\S)")
#: Byte-level vocabularies write each byte as one letter: those without a visible one of their own take the letters from 256 on.
_BYTE_LETTERS = {b: 256 + k for k, b in enumerate(b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174))}
_SPACE = chr(_BYTE_LETTERS[32])
REMEMBERED_WORDS = 500_000
LONGEST_REMEMBERED = 100


def _word_prefix(config: dict) -> str | None:
    """What a word takes with it from the space before it: a space, nothing, or None if texts can't be cut."""
    before, normal = config.get("pre_tokenizer") or {}, config.get("normalizer")
    if before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space") and normal is None:
        return " "
    steps = before.get("pretokenizers") or [before]
    if [s.get("type") for s in steps] == ["Split", "ByteLevel"] and steps[0].get("behavior") == "Removed" and steps[0].get("invert"):
        pattern = steps[0]["pattern"].get("Regex", "")  # what it matches are the words; it must not match a space
        if "[^\\s" in pattern and "\\p{L}" in pattern and not re.search(r" |(?<!\^)\\s", pattern):
            return ""
    return None


class _Words(dict):
    """The ids of words; one that is asked for first is encoded then.

    When it is full, words asked for since it was last full stay known.
    """

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self._encode, self._before = encode, {}

    def make_room(self, most: int) -> None:
        if len(self) > most:
            self._before = dict(self)
            self.clear()

    def __missing__(self, word: str) -> bytes:
        ids = self._before.get(word) or self._encode(word)
        if len(word) <= LONGEST_REMEMBERED:
            self[word] = ids
        return ids


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids without added special tokens."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._lower = "Lowercase" in json.dumps(config.get("normalizer"))
        plain = (config["model"].get("type") == "BPE" and not config.get("truncation") and not config.get("padding")
                 and not any(re.search(r"\s", t["content"]) or _PARTS.fullmatch(t["content"]) or t.get("lstrip") or t.get("rstrip") or t.get("single_word")
                             for t in config.get("added_tokens") or []))
        self._prefix = _word_prefix(config) if plain else None
        self._words, self._marks = _Words(self._word), _Words(self._whole)

    def _whole(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _letters(self, text: str) -> bytes:
        """The ids of Latin letters, which may follow a space."""
        if self._lower:
            text = text.lower()
        letters = text.replace(" ", _SPACE) if text.isascii() else text.encode().decode("latin-1").translate(_BYTE_LETTERS)
        ids = [token.id for token in self._model.tokenize(letters)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _word(self, word: str) -> bytes:
        """The ids of a word after a space."""
        parts = _PARTS.findall(word)
        if not parts or sum(map(len, parts)) < len(word):
            return self._whole(self._prefix + word)
        if len(parts) > 1:
            return self._words[parts[0]] + b"".join([self._letters(p) if p[0].isalpha() else self._marks[p] for p in parts[1:]])
        return self._letters(self._prefix + word) if word[0].isalpha() else self._whole(self._prefix + word)

    def _text(self, text: str) -> bytes:
        if self._prefix is None or self._prefix and _UNCLEAR_SPACES.search(text):
            return self._whole(text)
        self._words.make_room(REMEMBERED_WORDS)
        words = text.split(" ")
        first = self._whole(words.pop(0)) if self._prefix else b""
        return first + b"".join(map(self._words.__getitem__, words))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; null gives none."""
        return [self._text(t) if t else b"" for t in texts]


@functools.cache
def text_encoder(path: str) -> TextEncoder:
    """One encoder for each tokenizer file and Python worker."""
    return TextEncoder(path)


def forget_encoders() -> None:
    """Free the encoders of this Python worker and the words they remember, before work that needs memory but no tokens."""
    if text_encoder.cache_info().currsize:
        text_encoder.cache_clear()
        gc.collect()  # an encoder and its words refer to each other


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
