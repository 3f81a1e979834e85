"""Byte-pair encoding by longest matches, with merges proved in advance, for tokenizer files in JSON."""

from __future__ import annotations

import json
import unicodedata
from functools import lru_cache
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import regex

# Words whose tokens each task process remembers; beyond that it forgets all and starts anew.
REMEMBERED = 600_000
WORD_END = "\ue000"


@lru_cache(1)
def byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary: printable bytes for themselves, others from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(byte if byte in shown else next(hidden)) for byte in range(256)]


def spelled(word: str) -> str:
    """The bytes of a word in the vocabulary's letters (a lone surrogate as the replacement character)."""
    letters = byte_letters()
    return "".join([letters[byte] for byte in word.encode("utf-8", "replace")])


class Vocabulary:
    """Tokens, merges and what follows from them.

    A token's place in time is when its merge comes up; single letters are there from the start. ``parts``
    holds the two tokens it was merged from. With ``suffix``, the vocabulary marks the last letter of a
    word; in strings here a mark of one character stands for it.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model = content["model"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.ids = {self.marked(token): i for token, i in model["vocab"].items()}
        self.special = {token["content"]: token["id"] for token in content["added_tokens"]}
        self.names = {i: token for token, i in (model["vocab"] | self.special).items()}
        self.merges, self.time, self.parts = {}, {}, {}
        for time, (left, right) in enumerate(model["merges"]):
            pair = self.marked(left), self.marked(right)
            self.merges[pair] = time
            self.time["".join(pair)], self.parts["".join(pair)] = time, pair
        self.compatible: dict[tuple[str, str], bool] = {}
        self.whole = {token for token in self.ids if self.stands_alone(token)}
        self.matches = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for token in self.whole:
            self.matches.add_word(token)
        self.longest = max(map(len, self.whole))

    def marked(self, token: str) -> str:
        if self.suffix and token.endswith(self.suffix) and token != self.suffix:
            return token[:-len(self.suffix)] + WORD_END
        return token

    def goes_together(self, left: str, right: str) -> bool:
        """Whether two tokens side by side stay as they are, remembered in the pair table."""
        pair = left, right
        if pair not in self.compatible:
            if len(self.compatible) > 4 * REMEMBERED:
                self.compatible.clear()
            self.compatible[pair] = not self.crosses(left, right, inf)
        return self.compatible[pair]

    def crosses(self, left: str, right: str, until: float) -> bool:
        """Whether some merge joins the end of ``left`` to the start of ``right`` before ``until``.

        Goes back in time from the finished tokens: of the two that touch, the one made last is taken
        apart again. While both exist, their own merge must not come up before one of them is used for
        something larger; of equal merges, the one further left comes first.
        """
        left_ends = right_ends = until
        while True:
            joined = self.merges.get((left, right), inf)
            if joined < left_ends and (joined <= right_ends if right_ends != until else joined < until):
                return True
            made_left, made_right = self.time.get(left, -1), self.time.get(right, -1)
            if made_left == made_right == -1:
                return False
            if made_left > made_right:
                left_ends, left = made_left, self.parts[left][1]
            else:
                right_ends, right = made_right, self.parts[right][0]

    def stands_alone(self, token: str) -> bool:
        """Whether the string of a token is encoded as this one token.

        That holds if both parts stand alone and nothing joins them across the seam before their merge.
        """
        if token not in self.parts:
            return len(token.rstrip(WORD_END)) == 1
        left, right = self.parts[token]
        return self.stands_alone(left) and self.stands_alone(right) and not self.crosses(left, right, self.time[token])

    def encode(self, word: str) -> list[int]:
        """The tokens of one spelled word, exactly as merging gives them.

        At each place the longest match is taken that goes together with the token before. If none does,
        nothing can end here: the last token gives way to the next shorter match. As only one valid encoding
        leads to any place, a match once given up is never needed again, so the work grows with the
        length of the word.
        """
        whole, compatible, automaton, longest = self.whole, self.compatible, self.matches, self.longest
        if word in whole:
            return [self.ids[word]]
        tokens, last, at, size = [], "", 0, len(word)
        dead: set[int] = set()
        left: dict[int, int] = {}  # the greatest length not yet given up, by place
        while at < size:
            length = left[at] if at in left else automaton.longest_prefix(word[at:at + longest])
            while length:
                token = word[at:at + length]
                if token in whole and at + length not in dead:
                    fits = not last or compatible.get((last, token))
                    if self.goes_together(last, token) if fits is None else fits:
                        break
                length -= 1
            left[at] = length
            if length:
                tokens.append(token)
                at += length
                last = token
            else:
                dead.add(at)
                at -= len(tokens.pop())
                left[at] -= 1
                last = tokens[-1] if tokens else ""
        return [self.ids[token] for token in tokens]


@lru_cache(2)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


class WordEncoder:
    """Encode and decode texts with a vocabulary of lower-case words whose ends are marked."""

    WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")

    def __init__(self, path: str):
        self.vocabulary = vocabulary(path)
        special = self.vocabulary.special
        self.special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")")
        self.known: dict[str, bytes] = {}
        # Decoding: all token names end to end, each with a space, and where each begins.
        names = [(self.vocabulary.names.get(i, "") + " ").encode() for i in range(max(self.vocabulary.names) + 1)]
        self.bytes = np.frombuffer(b"".join(names), np.uint8)
        self.offsets = np.append(0, np.cumsum([len(name) for name in names]))

    def tokens(self, word: str) -> bytes:
        """Token ids of one word as 32-bit numbers, remembered for the next time."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        found = self.known[word] = np.array(self.vocabulary.encode(spelled(word) + WORD_END), "<u4").tobytes()
        return found

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; the special tokens' strings become those tokens, as the file asks for."""
        found: list[bytes] = []
        for part in self.special.split(text) if "<|" in text else [text]:
            if part in self.vocabulary.special:
                found.append(np.array([self.vocabulary.special[part]], "<u4").tobytes())
                continue
            # Letters are lowered one by one: a sigma at the end of a word gets no form of its own.
            plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            known = self.known
            found += [known.get(word) or self.tokens(word) for word in self.WORDS.findall(plain)]
        return np.frombuffer(b"".join(found), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of token ids in UTF-8: their names with a space between, as no decoder is set in the file."""
        lengths = self.offsets[ids + 1] - self.offsets[ids]
        ends = np.cumsum(lengths)
        places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.offsets[ids] - ends + lengths, lengths)
        return self.bytes[places].tobytes()[:-1]


@lru_cache(2)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


class TokenCounter:
    """Count the tokens of texts with a byte-level vocabulary without encoding most of their words."""

    WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

    def __init__(self, path: str):
        self.vocabulary = vocabulary(path)
        self.special = regex.compile("|".join(map(regex.escape, self.vocabulary.special)))
        bytes_of = {letter: byte for byte, letter in enumerate(byte_letters())}
        self.one: dict[str, int] = {}
        for token in self.vocabulary.whole:
            spelling = bytes(bytes_of[letter] for letter in token)
            text = spelling.decode("utf-8", "ignore")
            if text.encode() == spelling:
                self.one[text] = 1
        self.known = dict(self.one)

    def merged(self, word: str) -> int:
        if len(self.known) > REMEMBERED:
            self.known = dict(self.one)
        found = self.known[word] = len(self.vocabulary.encode(spelled(word)))
        return found

    def count(self, text: str) -> int:
        """Tokens of a text: words that are one token count as one, the others are merged; special strings are one."""
        parts = self.special.split(text) if "<|" in text else [text]
        known = self.known
        return len(parts) - 1 + sum([known.get(word) or self.merged(word) for part in parts
                                     for word in self.WORDS.findall(part)])


@lru_cache(2)
def token_counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def strings(column: pa.Array):
    """The texts of an Arrow column one at a time, null as empty."""
    for value in column:
        yield value.as_py() or ""
