"""A linear-chain conditional random field over the words of texts.

A word's features are its beginnings and ends, its letter n-grams, the word itself and the
lexicon that lists it, all hashed into one table of weights. Forward-backward gives every word's
label probabilities. The words of many texts run through it as one row of blocks, side by side:
each block is first reduced to one transfer matrix, which gives the exact state at every border.

A word is a run of letters. Some scripts put no spaces between words, so a run of more than
LONGEST_WORD letters is cut into several words, and each part gets a label of its own.
"""

from __future__ import annotations

import re
import sys
from itertools import chain, compress, repeat
from operator import is_
from zlib import crc32

import numpy as np

FEATURES = 1 << 17
LONGEST_WORD = 30
REMEMBERED = 3_000_000  # characters of text whose scores a tagger keeps
# Fractions, superscripts and the like count as word characters for patterns, but are no letters.
NUMBER_SIGNS = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if c.isalnum() and not c.isalpha() and not c.isdecimal())
words_of = re.compile(rf"[^\W\d_{NUMBER_SIGNS}]{{1,{LONGEST_WORD}}}").findall


def lower_case(text: str) -> str:
    """The text in lower case, character by character, so that places in it stay the same."""
    return text.replace("\u0130", "i").lower()  # the one letter whose lower case takes two characters


def piece_words(piece: str) -> list[str]:
    """The words of a piece of text; most pieces are one word, perhaps with a mark after it."""
    word = piece[:-1] if piece[-1:] in (".", ",") else piece
    return [word] if len(word) <= LONGEST_WORD and word.isalpha() else words_of(piece)


def word_features(word: str, lexicon: dict[str, str]) -> list[int]:
    """Hashed features of a lower-case word."""
    marked = f"<{word}>"
    names = [f"p{word[:n]}" for n in range(1, min(6, len(word) + 1))] + [f"s{word[-n:]}" for n in range(1, min(5, len(word) + 1))]
    names += [marked[i:i + 3] for i in range(len(marked) - 2)]
    names += [f"w{word}", f"l{lexicon.get(word, '')}"]
    return [crc32(n.encode()) % FEATURES for n in names]


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


CRC_TABLE = _crc_table()


def word_scores(words: list[str], lexicon: dict[str, str], weights: np.ndarray) -> np.ndarray:
    """The summed weights of the ``word_features`` of lower-case words, for all words side by side."""
    data = np.frombuffer("".join([f"<{w}>" for w in words]).encode(), np.uint8)
    letters = np.flatnonzero((data & 0xC0) != 0x80)  # where each character's UTF-8 bytes begin
    width = np.diff(letters, append=len(data))
    widest = int(width.max())
    size = np.fromiter(map(len, words), np.int64, len(words))
    end = np.cumsum(size + 2) - 1  # where each word's ">" is
    start = end - size  # where its first letter is

    def crc(before, at):  # the CRC-32 of a text longer by the characters ``at``, without the last inversion
        code = CRC_TABLE[(before ^ data[letters[at]]) & 0xFF] ^ (before >> 8)
        for i in range(1, widest):
            long = np.flatnonzero(width[at] > i)
            code[long] = CRC_TABLE[(code[long] ^ data[letters[at][long] + i]) & 0xFF] ^ (code[long] >> 8)
        return code

    def weight(codes):
        return weights[~codes & (FEATURES - 1)]

    def begun(letter: str) -> np.ndarray:
        return np.full(len(words), ~np.uint32(crc32(letter.encode())), np.uint32)

    triple = np.full(len(letters) - 2, 0xFFFFFFFF, np.uint32)
    for i in range(3):
        triple = crc(triple, slice(i, len(letters) - 2 + i))
    inside = np.ones(len(triple), bool)
    inside[end[:-1]] = inside[end[:-1] - 1] = False  # the others reach into the next word
    total = np.add.reduceat(weight(triple[inside]), np.cumsum(size) - size)
    for n in range(1, 5):
        long = np.flatnonzero(size >= n)
        code = begun("s")[long]
        for i in range(n, 0, -1):
            code = crc(code, end[long] - i)
        total[long] += weight(code)
    part, whole = begun("p"), begun("w")
    for n in range(int(size.max())):
        long = np.flatnonzero(size > n)
        letter = start[long] + n
        whole[long] = crc(whole[long], letter)
        if n < 5:
            part[long] = crc(part[long], letter)
            total[long] += weight(part[long])
    listed = np.fromiter((crc32(f"l{lexicon.get(w, '')}".encode()) for w in words), np.uint32, len(words))
    return total + weight(whole) + weights[listed & (FEATURES - 1)]


def forward_backward(scores: np.ndarray, first: np.ndarray, start: np.ndarray, change: np.ndarray):
    """Label probabilities (n, k) of n words, and the expected label changes (k, k).

    ``scores`` are log weights of each word's labels, ``first`` marks the words that begin a
    text, ``start`` and ``change`` are log weights of a text's first label and of label pairs.
    """
    n, k = scores.shape
    length = int(np.sqrt(n)) + 1
    blocks = -(-n // length)
    fill = blocks * length - n
    emit = np.exp(scores - scores.max(axis=1, keepdims=True))
    emit = np.concatenate([emit, np.ones((fill, k))]).reshape(blocks, length, k).transpose(1, 0, 2).copy()
    begins = np.concatenate([first, np.ones(fill, bool)]).reshape(blocks, length).T[:, :, None].copy()
    move, start = np.exp(change - change.max()), np.exp(start - start.max())

    def step(state, t):  # state: (blocks, k) or (blocks * k, k)
        e, b = (emit[t], begins[t]) if len(state) == blocks else (np.repeat(emit[t], k, 0), np.repeat(begins[t], k, 0))
        return np.where(b, state.sum(axis=1, keepdims=True) * start, state @ move) * e

    transfer = np.tile(np.eye(k), (blocks, 1))
    for t in range(length):
        transfer = step(transfer, t)
        scale = transfer.reshape(blocks, -1).sum(axis=1)
        transfer /= np.repeat(scale, k)[:, None]
    transfer = transfer.reshape(blocks, k, k)
    left, right = np.full((blocks, k), 1 / k), np.full((blocks, k), 1 / k)
    for i in range(blocks - 1):
        x = left[i] @ transfer[i]
        left[i + 1] = x / x.sum()
        y = transfer[blocks - 1 - i] @ right[blocks - 1 - i]
        right[blocks - 2 - i] = y / y.sum()
    forward, backward = np.empty_like(emit), np.empty_like(emit)
    for t in range(length):
        left = step(left, t)
        left /= left.sum(axis=1, keepdims=True)
        forward[t] = left
    for t in range(length - 1, -1, -1):
        backward[t] = right
        seen = right * emit[t]
        right = np.where(begins[t], (seen @ start)[:, None], seen @ move.T)
        right /= right.sum(axis=1, keepdims=True)
    flat = lambda x: x.transpose(1, 0, 2).reshape(-1, k)[:n]
    forward, after = flat(forward), flat(backward)
    chance = forward * after
    chance /= chance.sum(axis=1, keepdims=True)
    inner = np.flatnonzero(~first[1:])
    before, now = forward[inner], (flat(emit) * after)[inner + 1]
    now /= np.einsum("ni,ij,nj->n", before, move, now)[:, None]
    return chance, move * (before.T @ now)


class Tagger:
    """Labels words by a conditional random field; ``fit`` it, then ask for ``chances``."""

    def __init__(self, labels: list[str], lexicon: dict[str, str]):
        self.labels, self.lexicon = labels, lexicon
        k = len(labels)
        self.weights, self.start, self.change = np.zeros((FEATURES, k)), np.zeros(k), np.zeros((k, k))
        self._forget()

    def _forget(self):
        self.index, self.held = {}, 0  # remembered pieces of text, and their characters
        self.begin, self.count = np.empty(0, np.int64), np.empty(0, np.int64)  # where a piece's words are in ``known``
        self.known = np.empty((0, len(self.labels)), np.float32)

    def __getstate__(self):
        return self.__dict__ | {"index": {}, "held": 0, "begin": self.begin[:0], "count": self.count[:0], "known": self.known[:0]}

    def fit(self, texts: list[list[str]], tags: list[np.ndarray], rounds: int = 40, rate: float = 0.15, decay: float = 1e-6) -> Tagger:
        """Learn from texts as lists of words and their label numbers, by Adam on the whole likelihood."""
        words = sorted({w for t in texts for w in t})
        place = {w: i for i, w in enumerate(words)}
        features = [word_features(w, self.lexicon) for w in words]
        sizes = np.array([len(f) for f in features])
        features, owner = np.concatenate(features), np.repeat(np.arange(len(words)), sizes)
        row = np.array([place[w] for t in texts for w in t])
        first = np.zeros(len(row), bool)
        first[np.cumsum([0, *(len(t) for t in texts[:-1])])] = True
        tag, k = np.concatenate(tags), len(self.labels)
        truth = np.eye(k)[tag]
        inner = np.flatnonzero(~first[1:])
        pairs = np.bincount(tag[inner] * k + tag[inner + 1], minlength=k * k).reshape(k, k)
        parts = [self.weights, self.start, self.change]
        mean, power = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        for step in range(1, rounds + 1):
            scores = np.add.reduceat(self.weights[features], starts)
            chance, changes = forward_backward(scores[row], first, self.start, self.change)
            wrong = chance - truth
            by_word = np.stack([np.bincount(row, wrong[:, j], len(words)) for j in range(k)], 1)
            by_feature = np.stack([np.bincount(features, by_word[owner, j], FEATURES) for j in range(k)], 1)
            for p, g, m, v in zip(parts, [by_feature, wrong[first].sum(0), changes - pairs], mean, power):
                g = g / len(row) + decay * p
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
        return self

    def _scores(self, words: list[str]) -> np.ndarray:
        """The label scores of words, some thousands at a time to bound memory."""
        out = np.empty((len(words), len(self.labels)), np.float32)
        ascii = np.fromiter(map(str.isascii, words), bool, len(words))
        for rows in (np.flatnonzero(ascii), np.flatnonzero(~ascii)):  # apart, as one-byte letters are faster
            for at in range(0, len(rows), 4096):
                part = rows[at:at + 4096]
                out[part] = word_scores([words[i] for i in part.tolist()], self.lexicon, self.weights)
        return out

    def _entries(self, pieces: list[str]) -> np.ndarray:
        """The number under which each piece is remembered; new ones are cut into words and added."""
        found = list(map(self.index.get, pieces))
        missing = list(compress(range(len(found)), map(is_, found, repeat(None))))
        if missing:
            if self.held > REMEMBERED:
                self._forget()
                missing = range(len(pieces))
            new = list({pieces[i] for i in missing})
            words = [piece_words(lower_case(p)) for p in new]
            count = np.array([len(w) for w in words])
            self.index.update(zip(new, range(len(self.count), len(self.count) + len(new))))
            self.held += sum(map(len, new))
            self.begin = np.concatenate([self.begin, len(self.known) + np.cumsum(count) - count])
            self.count = np.concatenate([self.count, count])
            self.known = np.concatenate([self.known, self._scores(list(chain.from_iterable(words)))])
            for i in missing:
                found[i] = self.index[pieces[i]]
        return np.array(found, np.int64)

    def chances(self, texts: list[list[str]]) -> list[np.ndarray]:
        """For each text, the label probabilities of its words.

        A text is a list of pieces, cut at white space or finer. Pieces recur, so each is cut into
        words and scored once.
        """
        entries = self._entries([p for t in texts for p in t])
        count = self.count[entries]
        ends = np.cumsum(count)
        borders = np.concatenate([[0], ends])[np.cumsum([0, *map(len, texts)])]  # of texts, in words
        out = np.empty((0, len(self.labels)))
        if borders[-1]:
            rows = np.repeat(self.begin[entries] - ends + count, count) + np.arange(borders[-1])
            first = np.zeros(len(rows), bool)
            first[borders[:-1][np.diff(borders) > 0]] = True
            out, _ = forward_backward(self.known[rows].astype(float), first, self.start, self.change)
        return np.split(out, borders[1:-1]) if texts else []
