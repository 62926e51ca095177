"""Byte-pair encoding by dynamic programming over prefixes.

A byte-pair encoding is settled by neighbouring tokens alone: a sequence of
tokens is the encoding of its text exactly when no merge would ever cross the
border of two neighbours.  So the encoding of a prefix ends in the one
vocabulary entry that is a suffix of the prefix and gets on with the last
token of the shorter prefix before it.  One walk over a word thus yields the
exact token count of each of its prefixes.

The vocabulary file is one of the ``tokenizers`` library's, of the kind with
word ends: text is NFC-normalised and lower-cased, white space separates, and
a word's last symbol carries the suffix ``</w>``.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from collections import defaultdict
from functools import lru_cache
from itertools import accumulate

import ahocorasick
import regex
from tokenizers import Tokenizer

#: White space as the vocabulary's own normaliser knows it; str.split() adds four control characters.
WHITE = "\t-\r \x85\xa0  -     　"
_SPACES = regex.compile(f"[{WHITE}]+")
_PIECES = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{WHITE}\p{{L}}\p{{N}}]+")
_MARKS = ".,;:!?-\"')]}*#$&"
_ODD = "\x1c\x1d\x1e\x1f"
_NEVER = 1 << 60
_END = "\n"  # stands for the word end in the automaton; no byte is written so


def words(text: str) -> list[str]:
    """The stretches of ``text`` between white space; none of them affects another's tokens."""
    if any(c in text for c in _ODD):
        return [w for w in _SPACES.split(text) if w]
    return text.split()


def _byte_letters() -> dict[int, str]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves, the rest from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}


class PrefixEncoder:
    """Encodes words and counts the tokens of their prefixes."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        merges = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.rank = {(a, b): r for r, (a, b) in enumerate(merges)}
        self.entries, self.lengths = ahocorasick.Automaton(), {}
        for token in self.ids:
            text = token.removesuffix(self.end) + _END * token.endswith(self.end)
            self.entries.add_word(text, token)
            self.lengths[token] = len(text)
        self.entries.make_automaton()
        self.longest = max(self.lengths.values())
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.marked = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.letters = _byte_letters()
        self.sides: dict[str, tuple | None] = {}
        self.followers: defaultdict = defaultdict(dict)

    def _sides(self, token: str) -> tuple | None:
        """What stood at the token's left and right border while it was merged, each with the rank of the merge that ended it.

        None for an entry that its own text does not encode to.
        """
        if token in self.sides:
            return self.sides[token]
        body = token.removesuffix(self.end)
        parts = [*body[:-1], body[-1] + token[len(body) :]] if body else [token]
        left, right = [], []
        while len(parts) > 1:
            rank, at = min((self.rank.get(p, _NEVER), k) for k, p in enumerate(zip(parts, parts[1:], strict=False)))
            if rank == _NEVER:
                break
            if at == 0:
                left.append((parts[0], rank))
            if at == len(parts) - 2:
                right.append((parts[-1], rank))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        found = (left + [(token, _NEVER)], right + [(token, _NEVER)]) if len(parts) == 1 else None
        self.sides[token] = found
        return found

    def _meets(self, a: str | None, b: str) -> bool:
        """Whether ``b`` can follow ``a``: no merge crosses the border between them.  None stands for a word's start."""
        right = self._sides(b)
        if a is None or right is None:
            return right is not None
        rank = self.rank.get
        return not any(
            (r := rank((x, y))) is not None and r < until_x and r <= until_y
            for x, until_x in self._sides(a)[1]
            for y, until_y in right[0]
        )

    def _walk(self, word: str) -> list[tuple]:
        """For each prefix of ``word``, its last token, where that starts, and what is known of the token's followers.

        The automaton finds every entry that ends at a place in one pass.
        Element 0 is the start; the last one is the whole word, whose last
        token carries the word end.
        """
        ends: list = [None] * (len(word) + 2)
        ends[0] = (None, 0, self.followers[None])
        for at, token in self.entries.iter(word + _END):
            if ends[at + 1] is None:
                start = at + 1 - self.lengths[token]
                before = ends[start]
                if before is None:
                    continue
                fits = before[2].get(token)
                if fits is None:
                    fits = before[2][token] = self._meets(before[0], token)
                if fits:
                    ends[at + 1] = (token, start, self.followers[token])
        return ends

    def encode_piece(self, piece: str) -> list[int]:
        """Token ids of one piece as :meth:`spell` gives it."""
        ends = self._walk(piece)
        token, at, _ = ends[-1]
        found = [self.ids[token]]
        while at:
            token, at, _ = ends[at]
            found.append(self.ids[token])
        return found[::-1]

    def spell(self, word: str) -> list[int | str]:
        """A stretch without white space as the pieces that are encoded by themselves; special strings as their ids."""
        if not (self.marked and "<" in word):
            return self._split(word)
        found: list[int | str] = []
        for part in self.marked.split(word):
            found += [self.special[part]] if part in self.special else self._split(part)
        return found

    def _split(self, part: str) -> list[str]:
        plain = part.isascii() and part.isprintable()
        low = part.lower() if plain else _normal(part)
        # Most words are letters with some marks behind them, which needs no pattern.
        stem = low.rstrip(_MARKS)
        if stem.isalpha():
            pieces = [stem] if len(stem) == len(low) else [stem, low[len(stem) :]]
        else:
            pieces = _PIECES.findall(low)
        return pieces if plain else ["".join(map(self.letters.__getitem__, p.encode())) for p in pieces]

    def encode(self, word: str) -> list[int]:
        """Token ids of a stretch without white space."""
        return [k for p in self.spell(word) for k in ([p] if isinstance(p, int) else self.encode_piece(p))]

    def _piece_prefixes(self, piece: str) -> list[int]:
        """Token counts of ``piece[:0]``, ``piece[:1]`` ... ``piece``, each as a piece of its own, whose last token carries the word end.

        One walk settles all tokens but the last; those that can close a prefix
        are no longer than the longest entry, so only that much is looked at.
        """
        ends, inner, counts = self._walk(piece), [0], [0]
        for j in range(1, len(piece) + 1):
            inner.append(inner[ends[j][1]] + 1 if ends[j] else 0)
            tail = piece[max(0, j - self.longest) : j] + _END
            for at, token in self.entries.iter(tail):
                if at == len(tail) - 1:
                    start = j + 1 - self.lengths[token]
                    if ends[start] is not None and self._meets(ends[start][0], token):
                        counts.append(inner[start] + 1)
                        break
        return counts

    def _part_prefixes(self, part: str) -> list[int]:
        """Token counts of ``part[:0]``, ``part[:1]`` ... ``part``, which holds no special string."""
        low = _normal(part)
        if len(low) != len(part) or any(len(c.lower()) > 1 for c in set(part)) or not unicodedata.is_normalized("NFC", part):
            return [len(self._encode_part(part[:k])) for k in range(len(part) + 1)]
        plain, counts, done = part.isascii() and part.isprintable(), [0], 0
        for found in _PIECES.finditer(low):
            piece = found[0]
            if piece[0] == "'" and piece[1:].isalpha():  # a contraction falls into other pieces when it is cut
                own = [len(self._encode_part(piece[:k])) for k in range(len(piece) + 1)]
            elif plain:
                own = self._piece_prefixes(piece)
            else:
                every = self._piece_prefixes("".join(map(self.letters.__getitem__, piece.encode())))
                own = [every[k] for k in accumulate((len(c.encode()) for c in piece), initial=0)]
            counts += [done + n for n in own[1:]]
            done += own[-1]
        return counts

    def _encode_part(self, part: str) -> list[int]:
        return [k for p in self._split(part) for k in self.encode_piece(p)] if part else []

    def prefix_counts(self, word: str) -> list[int]:
        """Token counts of ``word[:1]``, ``word[:2]`` ... up to the whole word, a stretch without white space.

        The time grows with the word's length, however long the stretch; only
        parts whose characters change in number when normalised are encoded
        anew for each prefix.
        """
        counts, done, before = [0], 0, ""
        for part in self.marked.split(word) if self.marked and "<" in word else [word]:
            if part in self.special:  # cut short, it is ordinary text that goes on from the part before
                base = done - len(self._encode_part(before))
                counts += [base + len(self._encode_part(before + part[:k])) for k in range(1, len(part))] + [done + 1]
                done, before = done + 1, ""
            else:
                own = self._part_prefixes(part)
                counts += [done + n for n in own[1:]]
                done, before = done + own[-1], part
        return counts[1:]


def _normal(text: str) -> str:
    # Each character is lower-cased by itself: a closing sigma stays the ordinary one.
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


class Remembered(dict):
    """Results of ``work`` by word, of twice ``most`` words at most.

    When full, it starts afresh but keeps the last ``most`` words aside, so
    those that recur come back without work and rare ones are forgotten.
    """

    def __init__(self, work, most: int = 150_000) -> None:
        super().__init__()
        self.work, self.most, self.before = work, most, {}

    def __missing__(self, word: str):
        found = self.before.get(word)
        if found is None:
            found = self.work(word)
        if len(word) <= 48:
            if len(self) >= self.most:
                self.before = dict(self)
                self.clear()
            self[word] = found
        return found


@lru_cache(maxsize=4)
def encoder(path: str) -> PrefixEncoder:
    """One encoder for each Python worker and file."""
    return PrefixEncoder(path)


@lru_cache(maxsize=4)
def word_counts(path: str) -> Remembered:
    """Token counts by word, shared by all tasks of a worker."""
    own = encoder(path)
    pieces = Remembered(lambda piece: len(own.encode_piece(piece)))
    return Remembered(lambda word: sum(1 if isinstance(p, int) else pieces[p] for p in own.spell(word)))


@lru_cache(maxsize=4)
def word_ids(path: str) -> Remembered:
    """Token ids by word as little-endian unsigned 32-bit numbers, shared by all tasks of a worker.

    Where only ids are asked for, the library's own model encodes the pieces,
    fast enough that only whole words are remembered.
    """
    own, model = encoder(path), Tokenizer.from_file(path).model
    ids = lambda piece: [piece] if isinstance(piece, int) else [t.id for t in model.tokenize(piece)]
    return Remembered(lambda word: array("I", [k for p in own.spell(word) for k in ids(p)]).tobytes())
