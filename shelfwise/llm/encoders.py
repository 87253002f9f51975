"""Token ids of whole texts, with each distinct word encoded once.

A tokenizer's cost lies in words it meets for the first time. Texts are
therefore cut into words at white space, where no token reaches across. A new
word is cut into the parts that the tokenizer itself would encode one by one
(letters, digits, signs), and only parts never seen before reach its model.
Words with characters on which pattern engines may disagree, or with a special
token inside, go through the tokenizer as they are.
"""

from __future__ import annotations

import os
import re

import numpy as np
import regex

#: Words and parts of words remembered per worker, about 200 bytes each. The first ones seen stay, as frequent ones are among them.
WORD_MEMORY = 450_000
PART_MEMORY = 150_000
WORDS_AT_ONCE = 2000


def byte_characters() -> dict[int, str]:
    """The character by which byte-level vocabularies write each byte: itself if it is visible, else one from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordwiseEncoder:
    """Shared by the two kinds of tokenizer: the memory of words and parts."""

    #: Parts of a word; the first one takes the space before the word.
    PARTS: regex.Pattern
    #: Words that ``PARTS`` cuts exactly like the tokenizer.
    PLAIN: re.Pattern
    #: What stands before a word that is encoded alone.
    BEFORE = ""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.id_bytes = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.byte_characters = byte_characters()
        self.known: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def whole(self, texts: list[str]) -> list[bytes]:
        """Ids of ``texts`` by the tokenizer alone."""
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.asarray(f.ids, dtype="<u4").tobytes() for f in found]

    def written(self, text: str) -> str:
        """A text as the tokenizer sees it before it cuts it into parts."""
        return text

    def _learn_parts(self, parts: list[str]) -> None:
        text = "\0".join(parts if self.BEFORE else [p.lstrip(" ") for p in parts]).encode().decode("latin-1").translate(self.byte_characters)
        for part, characters in zip(parts, text.split(self.byte_characters[0]), strict=True):
            self.parts[part] = b"".join([self.id_bytes[t.id] for t in self.model.tokenize(characters)])

    def _plain(self, words: list[str]) -> bool:
        """Whether all of ``words`` can be cut by ``PARTS``."""
        text = "".join(words)
        return bool(self.PLAIN.fullmatch(text)) and not any(s in text for s in self.special)

    def _learn(self, words: list[str]) -> None:
        for at in range(0, len(words), WORDS_AT_ONCE):
            some = words[at : at + WORDS_AT_ONCE]
            if not self._plain(some):
                odd = [w for w in some if not self._plain([w])]
                self.known.update(zip(odd, self.whole([self.BEFORE + w for w in odd]), strict=True))
                some = list(set(some).difference(odd))
                if not some:
                    continue
            parts = self.PARTS.findall(self.written(" " + " ".join(some)))
            new = list(set(parts).difference(self.parts))
            if new:
                self._learn_parts(new)
            found = [self.parts[p] for p in parts]
            starts = [i for i, p in enumerate(parts) if p[0] == " "]
            for word, start, stop in zip(some, starts, [*starts[1:], len(parts)], strict=True):
                self.known[word] = found[start] if stop - start == 1 else b"".join(found[start:stop])
            if len(self.parts) > PART_MEMORY:
                for part in new:
                    del self.parts[part]

    def joined(self, texts: list[list[str]]) -> list[bytes]:
        """Ids of texts that are cut into words."""
        found = [list(map(self.known.get, words)) for words in texts]
        gaps = [[i for i, ids in enumerate(f) if ids is None] for f in found]
        new = {words[i] for words, at in zip(texts, gaps, strict=True) for i in at}
        self._learn(list(new))
        for words, f, at in zip(texts, found, gaps, strict=True):
            for i in at:
                f[i] = self.known[words[i]]
        if len(self.known) > WORD_MEMORY:
            for word in new:
                del self.known[word]
        return list(map(b"".join, found))


class SpacedEncoder(WordwiseEncoder):
    """For byte-level tokenizers, which keep white space and join a word with the one space before it."""

    PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
    PLAIN = re.compile("[\n!-~¡-ɏ]*")
    BEFORE = " "
    CUT = re.compile(r"(?<=\S) (?=\S)")
    WIDE = re.compile(r"\s\s")

    def _cut(self, text: str) -> list[str]:
        """Pieces between single spaces that have no white space on either side."""
        plain = not (text[:1].isspace() or text[-1:].isspace() or self.WIDE.search(text))
        return text.split(" ") if plain else self.CUT.split(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        cut = [self._cut(t) for t in texts]
        firsts = self.whole([c[0] for c in cut])
        return [f + rest for f, rest in zip(firsts, self.joined([c[1:] for c in cut]), strict=True)]


class UnspacedEncoder(WordwiseEncoder):
    """For tokenizers that lower-case texts, drop white space and mark the ends of words."""

    PARTS = regex.compile(r" ?(?:'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+)")
    #: U+0130 is lower-cased to two characters.
    PLAIN = re.compile("[!-~¡-įı-ɏ]*")
    #: White space to Python, but not to the tokenizer.
    UNCUT = re.compile(r"[\x1c-\x1f]")

    def written(self, text: str) -> str:
        return text.lower()

    def _cut(self, text: str) -> list[str]:
        return re.findall("[^ \t\n]+", text) if self.UNCUT.search(text) else text.split()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        return self.joined([self._cut(t) for t in texts])
