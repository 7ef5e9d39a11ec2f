"""Fast token ids for the byte-pair vocabularies of the tokenizers library.

The library walks a text piece by piece and keeps the place of every token, which costs most of its time. Here a
vocabulary file is turned into merge ranks for tiktoken, which gives the same ids several times faster. Two kinds of
vocabulary are known: byte-level ones that keep blanks, and ones that lower-case, drop blanks and mark the end of each
word. Texts with rare characters, on which the two libraries could split differently, go through the tokenizers library.
"""

from __future__ import annotations

import json
import os
import re
import sys
import unicodedata
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

BYTE_PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
#: The same classes in the syntax of the standard library, for texts without the characters in RARE.
WORD_PATTERN = re.compile(r"[^\W\d_]+|'(?:[stmd]|re|ve|ll)|\d|(?:[^\s\w]|_)+")
#: Separators that only some libraries call blank, a capital whose small form is two characters, and a capital whose
#: small form depends on its place.
RARE_ALWAYS = "\x00\x1c\x1d\x1e\x1f\x85\u0130\u03a3"
END = "\x00"
LONGEST_RUN = 100_000
MOST_KNOWN = 300_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=1)
def _byte_of() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as the characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _is_rare(character: str) -> bool:
    """Numerals that are no decimal digits, which the standard library counts as letters, and characters that it does not
    know, which a library with a newer Unicode version may count as anything."""
    return character in RARE_ALWAYS or character > "\x7f" and unicodedata.category(character) in ("No", "Nl", "Cn")


@lru_cache(maxsize=1)
def _maybe_rare() -> re.Pattern:
    """Finds rare characters of the basic plane, and any character beyond it."""
    return re.compile(f"[{''.join(filter(_is_rare, map(chr, range(0x10000))))}{chr(0x10000)}-{chr(sys.maxunicode)}]")


def has_rare(text: str) -> bool:
    found = _maybe_rare().search(text)
    return bool(found) and (found[0] < chr(0x10000) or any(map(_is_rare, set(text))))


class Encoder:
    """Token ids of whole texts, equal to those of the tokenizers library without added special tokens.

    Special strings inside a text get their special ids, as is that library's default.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = self.library.get_vocab_size()
        self.word_end = model.get("end_of_word_suffix") or ""
        byte_of = _byte_of()

        def raw(token: str) -> bytes:
            ended = self.word_end and token.endswith(self.word_end)
            body = token[: -len(self.word_end)] if ended else token
            return bytes(byte_of[c] for c in body) + (END.encode() if ended else b"")

        # Merges go by rank: single bytes, bytes that end a word, then the merges in their order.
        ranked = list(byte_of) + [c + self.word_end for c in byte_of if self.word_end]
        ranked += ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        ranks = {raw(token): rank for rank, token in enumerate(ranked)}
        self.ids = np.array([model["vocab"][token] for token in ranked] + list(self.specials.values()), np.uint32)
        specials = {} if self.word_end else {text: len(ranked) + i for i, text in enumerate(self.specials)}
        pattern = rf"[^{END}]+{END}" if self.word_end else BYTE_PATTERN
        self.fast = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens=specials)
        self.known: dict[str, bytes] = {}
        self.ends = np.array([token.endswith(self.word_end) for token in ranked]) if self.word_end else None
        self.special_in = re.compile("|".join(map(re.escape, self.specials)) or r"(?!)")
        # A run without any break is merged in one go, which the fast library does in more than linear time.
        self.long_run = re.compile(rf"(?<!\S)\S{{{LONGEST_RUN}}}|(?<!\s)\s{{{LONGEST_RUN // 100}}}")

    def slow(self, text: str) -> np.ndarray:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)

    def encode(self, text: str) -> np.ndarray:
        if not text:
            return np.zeros(0, np.uint32)
        if len(text) >= LONGEST_RUN // 100 and self.long_run.search(text):
            return self.slow(text)
        if not self.word_end:
            return self.ids[self.fast.encode_to_numpy(text, allowed_special="all")]
        if self.special_in.search(text) or has_rare(text):
            return self.slow(text)
        words = WORD_PATTERN.findall(unicodedata.normalize("NFC", text).lower())
        if len(self.known) > MOST_KNOWN:
            self.known.clear()
        self.learn([*set(words).difference(self.known)])
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.uint32)

    def learn(self, words: list[str]) -> None:
        """Keep the ids of new words, each as bytes; all words are merged in one call."""
        if words:
            ranks = self.fast.encode_to_numpy(END.join(words) + END, disallowed_special=())
            stops = ((np.flatnonzero(self.ends[ranks]) + 1) * 4).tolist()
            ids = self.ids[ranks].tobytes()
            self.known.update(zip(words, [ids[a:b] for a, b in zip([0, *stops], stops)]))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per vocabulary file and Python process."""
    return Encoder(path)
