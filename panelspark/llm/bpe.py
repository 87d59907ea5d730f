"""Byte-level byte-pair encoding in time proportional to the text, and token counts of all prefixes.

Merging pairs by rank gives the one division of a text into tokens in which every two neighbours
would also be left alone if they were merged by themselves. So it can be found without merging: an
Aho-Corasick automaton lists the tokens at each place, and neighbours are checked with a memory of
earlier answers. Encoding takes the longest token that fits and goes back where none does; counting
takes, for every prefix, the one last token that fits the prefix before it.
"""

from __future__ import annotations

import base64
import json
from itertools import chain

import ahocorasick
import regex

SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                      r"|\p{White_Space}+(?![^\p{White_Space}])|\p{White_Space}+")
BREAK = regex.compile(r"(?<=\P{White_Space}) (?=\P{White_Space})")  # pieces always part here
SPACE = regex.compile(r"\p{White_Space}")
LONG_TEXT = 1 << 20
MEMORY = 1 << 17  # pieces remembered by a process before it starts anew


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ranks of a .tiktoken file, or of a byte-level .json tokenizer."""
    if not path.endswith(".json"):
        with open(path, "rb") as lines:
            return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(path, encoding="utf-8") as file:
        known = json.load(file)
    # Such files write each byte as a printable character: itself, or the next one from U+0100 on.
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*shown}))}
    special = {t["content"] for t in known["added_tokens"]}
    return {bytes(byte_of[c] for c in token): i for token, i in known["model"]["vocab"].items() if token not in special}


def read_special(path: str) -> dict[str, int]:
    """Special tokens of a .json tokenizer."""
    if not path.endswith(".json"):
        return {}
    with open(path, encoding="utf-8") as file:
        return {t["content"]: t["id"] for t in json.load(file)["added_tokens"]}


class BytePairs:
    """A vocabulary with its automaton. ``special`` strings in a text count as one token each."""

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int] | None = None):
        self.ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.special = special or {}
        self.bytes_of |= {i: text.encode() for text, i in self.special.items()}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if special else None
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.automaton.add_word(token, (rank, len(token), token))
        self.automaton.make_automaton()
        self.edges: tuple[dict, dict] = ({}, {})
        self.fits: dict[tuple[int, int], bool] = {}
        self.beginnings: dict[int, tuple | None] = {}
        self.known: dict[str, tuple] = {}

    def halves(self, token: str) -> tuple[str, str]:
        """The two tokens whose merge makes this one."""
        parts = list(token)
        while len(parts) > 2:
            at = min(range(len(parts) - 1), key=lambda i: self.ranks.get(parts[i] + parts[i + 1], 1 << 60))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts[0], parts[1]

    def edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """What stands at an end of the token (0: its start, 1: its end) while it is merged, byte
        first, each with the rank of the merge that takes it up."""
        found = self.edges[side].get(token)
        if found is None:
            found = []
            if len(token) > 1:
                half = self.halves(token)[side]
                found = [*self.edge(half, side)[:-1], (half, self.ranks[token])]
            found.append((token, 1 << 60))
            self.edges[side][token] = found
        return found

    def neighbours(self, a: tuple, b: tuple) -> bool:
        """Whether the two tokens stay apart when their text is encoded.

        Merges happen in order of rank, the leftmost first, so it is enough to follow the two
        parts that meet at the border.
        """
        pair = (a[0], b[0])
        found = self.fits.get(pair)
        if found is None:
            if len(self.fits) >= 2 * MEMORY:
                self.fits.clear()
            found = self.fits[pair] = self._apart(self.edge(a[2], 1), self.edge(b[2], 0))
        return found

    def _apart(self, left: list, right: list) -> bool:
        i = j = 0
        while True:
            (x, x_ends), (y, y_ends) = left[i], right[j]
            rank = self.ranks.get(x + y)
            if rank is not None and rank < x_ends and rank <= y_ends:
                return False
            if x_ends == y_ends == 1 << 60:
                return True
            if x_ends <= y_ends:
                i += 1
            else:
                j += 1

    def shorter(self, token: tuple) -> tuple | None:
        """The longest token that this one begins with, apart from itself."""
        found = self.beginnings.get(token[0], 0)
        if found == 0:
            found = next((self.automaton.get(token[2][:n]) for n in range(token[1] - 1, 0, -1) if token[2][:n] in self.ranks), None)
            self.beginnings[token[0]] = found
        return found

    def piece(self, text: str) -> tuple[int, ...]:
        """Token ids of one piece, written as a character for each byte."""
        if text in self.ranks:
            return (self.ranks[text],)
        tries: dict[int, tuple | None] = {}  # where tokens were ruled out, the longest one left
        taken, at, size, fits, longest = [], 0, len(text), self.fits, self.automaton.iter_long
        while at < size:
            # Every byte is a token, so the leftmost longest match from a place starts there.
            token = tries[at] if at in tries else next(longest(text, at))[1]
            if taken:
                last = taken[-1]
                while token and not (fits.get((last[0], token[0])) or self.neighbours(last, token)):
                    token = self.shorter(token)
            if token:
                taken.append(token)
                at += token[1]
            else:  # no division has a border here: the last token must be a shorter one
                tries[at] = None
                last = taken.pop()
                at -= last[1]
                tries[at] = self.shorter(last)
        return tuple([t[0] for t in taken])

    def prefixes(self, text: str) -> list[int]:
        """Tokens needed for the first 0, 1, 2, ... bytes of one piece."""
        counts, last = [0] * (len(text) + 1), [None] * (len(text) + 1)
        for end, token in self.automaton.iter(text):
            start = end + 1 - token[1]
            if last[end + 1] is None and (not start or self.neighbours(last[start], token)):
                counts[end + 1], last[end + 1] = counts[start] + 1, token
        return counts

    def _remembered(self, pieces: list[str], work) -> list:
        known = self.known
        out = list(map(known.get, pieces))
        if None in out:
            for i, piece in enumerate(pieces):
                if out[i] is None:
                    found = known.get(piece)
                    if found is None:
                        if len(known) >= MEMORY:
                            known.clear()
                        found = known[piece] = work(piece.encode().decode("latin-1"))
                    out[i] = found
        return out

    def _spans(self, text: str):
        """Parts of a text without special tokens, of limited length; and the special tokens."""
        for i, part in enumerate(self.specials.split(text) if self.specials else [text]):
            if i % 2:
                yield part, True
                continue
            while len(part) > LONG_TEXT:
                cut = BREAK.search(part, LONG_TEXT)
                if not cut:
                    break
                yield part[:cut.start()], False
                part = part[cut.start():]
            yield part, False

    def encode(self, text: str) -> list[int]:
        ids = []
        for part, special in self._spans(text):
            if special:
                ids.append(self.special[part])
            else:
                ids.extend(chain.from_iterable(self._remembered(SPLIT.findall(part), self.piece)))
        return ids

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))

    def count(self, text: str) -> int:
        """Number of tokens of a text: the last of its prefix counts. Don't mix with encode()."""
        return sum(1 if special else sum(self._remembered(SPLIT.findall(part), lambda piece: self.prefixes(piece)[-1]))
                   for part, special in self._spans(text))

    def prefix_counts(self, text: str) -> list[int]:
        """Tokens of text[:0], text[:1], ... text[:len(text)], each as if encoded by itself."""
        out = [0]
        for part, special in self._spans(text):
            base = len(out) - 1
            if special:
                start = base  # go back to where pieces part in any case
                while start and not (SPACE.match(text[start]) and not SPACE.match(text[start - 1])):
                    start -= 1
                out += [out[start] + self.count(text[start:end]) for end in range(base + 1, base + len(part))]
                out.append(out[base] + 1)
                continue
            space = None  # start of the white space that ends here, which is one piece if the text ends
            done = out[base]
            for match in SPLIT.finditer(part):
                piece, start = match[0], base + match.start()
                if piece in ("'re", "'ve", "'ll"):
                    self._fill(text, out, space)
                    out += [done + 1, done + 2, done + self.prefixes(piece)[-1]]
                    space, done = None, out[-1]
                    continue
                counts, size = self.prefixes(piece.encode().decode("latin-1")), 0
                for i, char in enumerate(piece):
                    size += len(char.encode())
                    if SPACE.match(char):
                        space = start + i if space is None else space
                        out.append(None)
                    else:
                        self._fill(text, out, space)
                        space = None
                        out.append(done + counts[size])
                done += counts[-1]
            self._fill(text, out, space)
        return out

    def _fill(self, text: str, out: list, start: int | None) -> None:
        """Counts of the prefixes that end in the white space from ``start`` on."""
        if start is not None:
            counts, size = self.prefixes(text[start:len(out) - 1].encode().decode("latin-1")), 0
            for i in range(start, len(out) - 1):
                size += len(text[i].encode())
                out[i + 1] = out[start] + counts[size]
