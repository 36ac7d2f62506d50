"""Fast exact encoding with a public tokenizer whose tokens never span white space.

The tokenizer (a BPE with an end-of-word mark) lower-cases a text, cuts it into words and merges
byte pairs within each word. Its own library also tracks where every character went, which costs
most of its time. Here texts of common Latin characters are cut with an equal pattern and merged by
``tiktoken`` from the same vocabulary, with a NUL character for the end-of-word mark. All other
texts go through the tokenizer itself. As white space always ends a word, encodings of the frequent
words are remembered and looked up.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable

#: Characters on which Python's pattern and lower-casing agree with the tokenizer's.
PLAIN_TEXT = re.compile("[\t-\r -~\xa0-\xb1\xb4-\xb8\xba\xbb\xbf-įı-ž‐-‧€]*")
WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w\s]|_)+")
#: Controls that Python splits at but that are no white space to the tokenizer.
SEPARATOR_CONTROLS = re.compile("[\x1c-\x1f]")
#: Encodings remembered by one task at most, about 40 MB.
REMEMBERED_WORDS = 300_000
END_OF_WORD = "</w>"
MARK = "\0"


def _byte_of() -> dict[str, int]:
    """The byte for each character of a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for U+0100 and up.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def word_encoder(tokenizer_file: str) -> Callable[[str], bytes]:
    """A function from a text to its token ids, without special tokens at its ends.

    The ids come as little-endian unsigned 32-bit numbers.
    """
    import tiktoken
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    with open(tokenizer_file, encoding="utf-8") as file:
        content = json.load(file)
    special = [t["content"] for t in content["added_tokens"]]
    byte_of, ranks = _byte_of(), {}
    for token, rank in content["model"]["vocab"].items():
        if token not in special:
            ended = token.endswith(END_OF_WORD) and token != END_OF_WORD
            body = token.removesuffix(END_OF_WORD) if ended else token
            ranks[bytes(byte_of[c] for c in body) + (MARK.encode() if ended else b"")] = rank
    merger = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})

    def encode_all(text: str) -> bytes:
        if text.isalpha() and max(text) < "\u0100":
            ids = merger.encode_ordinary(text.lower() + MARK)
        elif PLAIN_TEXT.fullmatch(text) and not any(s in text for s in special):
            words = WORD.findall(text.lower())
            ids = merger.encode_ordinary(MARK.join(words) + MARK) if words else []
        else:
            ids = tokenizer.encode(text, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    class Known(dict):
        """Encodings of the words met first, which include the frequent ones."""

        def __missing__(self, word: str) -> bytes:
            if word[-1] in ",." and word[:-1].lower().isalpha():   # İ grows by a mark in lower case
                return self[word[:-1]] + self[word[-1]]
            ids = encode_all(word)
            if len(self) < REMEMBERED_WORDS and len(word) < 100:
                self[word] = ids
            return ids

    known = Known()

    def encode(text: str) -> bytes:
        if SEPARATOR_CONTROLS.search(text):
            return encode_all(text)
        return b"".join(map(known.__getitem__, text.split()))

    return encode
