"""Token ids of texts by a byte-level tokenizer, each word looked up once.

Such a tokenizer splits text before the last space ahead of a word, so what stands between two
spaces can be encoded on its own and remembered, and so can what follows a line end. Texts with
longer runs of white space are split before each run instead.
"""

from __future__ import annotations

import re
import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lendspark.llm.frames import Remembered, joined_parts

# Characters of Unicode's White_Space property, as a pattern's character class.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LETTERS = "A-Za-z\u00aa\u00b5\u00ba\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff"  # all below character 256
PART = 1 << 20  # characters split at a time, which bounds memory for very long texts


# A byte-level tokenizer writes each byte as a character: printable ones as themselves, others from 256 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in PRINTABLE)}
SPACE = chr(BYTE_CHARS[32])


def is_plain(word: str) -> bool:
    """Whether a word has only letters below character 256; a tokenizer never splits or changes those."""
    return word.isalpha() and (word.isascii() or max(word) < "\u0100")


def plain_ids(model, word: str, before: str = "") -> list[int]:
    """Ids of a plain word straight from a tokenizer's vocabulary and merges; ``before`` is put in front."""
    letters = word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_CHARS)
    return [t.id for t in model.tokenize(before + letters)]


def packed(ids: list[int], kind: np.dtype) -> bytes:
    """Ids as little-endian numbers of ``kind``; faster than an array for a few of them."""
    return struct.pack(f"<{len(ids)}{kind.char}", *ids)


def looked_up(texts: pa.ListArray, memory: Remembered, marks: tuple[bytes, bytes]) -> list[bytes]:
    """The ids of each text, given as its list of words; a word that recurs in them is looked up once.

    A full stop or comma after a letter is a token of its own, so the word is looked up without it.
    ``marks`` has the ids of the two.
    """
    words = texts.values.dictionary_encode()
    forms = words.dictionary
    marked = pc.match_substring_regex(forms, f"[{LETTERS}][.,]$")
    stems = pc.if_else(marked, pc.ascii_rtrim(forms, ".,"), forms).dictionary_encode()
    known = pa.array(memory.of(stems.dictionary.cast(pa.large_binary()).to_pylist()), pa.large_binary()).take(stems.indices)
    kind = pc.if_else(marked, pc.if_else(pc.ends_with(forms, "."), 1, 2), 0)
    ends = pa.array([b"", *marks], pa.large_binary()).take(kind)
    return joined_parts(pc.binary_join_element_wise(known, ends, pa.scalar(b"", pa.large_binary())), words.indices, texts.offsets.to_numpy())


class ByteWordEncoder:
    """Encodes texts as ``tokenizers`` does without special tokens; their strings are plain text."""

    run = re.compile(f"[{WHITE}]{{2}}(?:[{WHITE}]|\\Z)")
    stretch = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
    between = re.compile(f"(?<=[^{WHITE}])[{WHITE}]")

    def __init__(self, path: str, limit: int = 700_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.size = self.tokenizer.get_vocab_size()
        self.kind = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")
        self.stop, self.comma, self.line = self._encode([".", ",", "\n"])
        self.words, self.stretches = Remembered(self._words, limit), Remembered(self._encode, limit // 10)

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [packed(e.ids, self.kind) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _words(self, words: list[bytes]) -> list[bytes]:
        """Ids of words that follow a space, or start with a line end and follow nothing else."""
        lines = [self.line if w[:1] == b"\n" else b"" for w in words]
        words = [w[1:].decode() if line else " " + w.decode() for w, line in zip(words, lines)]
        rest = [w for w in words if not is_plain(w.removeprefix(" "))]
        ids = dict(zip(rest, self._encode(rest)))
        return [line + (ids[w] if w in ids else packed(plain_ids(self.model, w.removeprefix(" "), "" if line else SPACE), self.kind))
                for w, line in zip(words, lines)]

    def _smooth(self, texts: list[str]) -> list[bytes]:
        """Ids of texts without runs of white space: each is cut before every space and line end."""
        lines = pa.array(["\n" + t.replace("\n", " \n") for t in texts], pa.large_string())
        return [ids[len(self.line):] for ids in looked_up(pc.split_pattern(lines, " "), self.words, (self.stop, self.comma))]

    def _parts(self, text: str) -> list[str]:
        at, parts = 0, []
        while len(text) - at > PART:
            cut = self.between.search(text, at + PART)
            if not cut:
                break
            parts.append(text[at:cut.start()])
            at = cut.start()
        return [*parts, text[at:]]

    def __call__(self, text: str | None, end_id: int) -> np.ndarray:
        """The text's ids, ``end_id`` last; a missing text is empty."""
        return self.all([text], end_id)[0]

    def all(self, texts: list[str | None], end_id: int) -> list[np.ndarray]:
        """The ids of many texts, ``end_id`` last in each."""
        parts, end = [self._parts(t or "") for t in texts], end_id.to_bytes(self.kind.itemsize, "little")
        rough = [[bool(self.run.search(p)) for p in of_text] for of_text in parts]
        smooth = iter(self._smooth([p for ps, rs in zip(parts, rough) for p, r in zip(ps, rs) if not r]))
        return [np.frombuffer(b"".join([*(b"".join(self.stretches.of(self.stretch.findall(p))) if r else next(smooth)
                                          for p, r in zip(ps, rs)), end]), self.kind) for ps, rs in zip(parts, rough)]
