"""Token ids from the tokenizers library, with each distinct word encoded only once per worker.

Tokenizers split a text into words before they merge anything, so the ids of a
text are the ids of its parts in a row if the text is cut only where the
tokenizer cuts too. Natural text repeats its words, so most parts come from a
store of those seen before.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

from tokenizers import Tokenizer, models

#: White space as the tokenizers' patterns take it.
_SPACE = "\t-\r \x85\xa0  -     　"
_LETTER = "A-Za-zÀ-ÖØ-öø-ÿ"
#: A word with the white space before it. A word of plain letters also ends at a comma or full stop.
PART = re.compile(f" ?[{_LETTER}]++(?![^{_SPACE}.,])|[{_SPACE}]*+[^{_SPACE}]++|[{_SPACE}]++")
_PLAIN = re.compile(f" ?[{_LETTER}]+")
#: Parts kept per worker.
MAX_PARTS = 600_000
#: Words longer than this are encoded in halves.
LONG = 2_000


@lru_cache(4)
def tokenizer(path: str) -> Tokenizer:
    """The tokenizer in a file, without truncation and padding."""
    loaded = Tokenizer.from_file(path)
    loaded.no_truncation()
    loaded.no_padding()
    return loaded


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: printable ones as they are, others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class HalvesEncoder:
    """Encodes one long word in halves that are joined again.

    The halves of a half are encoded the same way, and the smallest pieces in
    one parallel batch. At a join, the tokens on both sides are put back
    together and encoded again, over a window that doubles until its first
    token equals the left half's and its last token the right half's. Merges
    are local to neighbouring tokens, so from there on both halves stand as
    they are, and the result is that of encoding the whole word.
    """

    def __init__(self, path: str, leaf: int = LONG):
        spec = json.load(open(path, encoding="utf-8"))["model"]
        self.suffix, self.leaf = spec.get("end_of_word_suffix") or "", leaf
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ", 1)) for m in spec["merges"]]
        # Only a word's last piece has the mark of a word's end.
        self.inner = Tokenizer(models.BPE(vocab=spec["vocab"], merges=merges))
        self.last = Tokenizer(models.BPE(vocab=spec["vocab"], merges=merges, end_of_word_suffix=self.suffix)
                              ) if self.suffix else self.inner
        self.ids = spec["vocab"]

    def _tokens(self, piece: str, at_end: bool) -> list[str]:
        return (self.last if at_end else self.inner).encode(piece, add_special_tokens=False).tokens

    def _plain(self, tokens: list[str], at_end: bool) -> str:
        text = "".join(tokens)
        return text[:-len(self.suffix)] if at_end and self.suffix else text

    def _join(self, left: list[str], right: list[str], at_end: bool) -> list[str]:
        width = 4
        while True:
            a, b = min(width, len(left)), min(width, len(right))
            closes = at_end and b == len(right)
            window = left[len(left) - a:] + right[:b]
            new = self._tokens(self._plain(window, closes), closes)
            if (a == len(left) or new[0] == window[0]) and (b == len(right) or new[-1] == window[-1]):
                return left[:len(left) - a] + new + right[b:]
            width *= 2

    def encode(self, word: str) -> list[int]:
        """Ids of one word, given in the letters of the tokenizer's vocabulary."""
        pieces = [word[i:i + self.leaf] for i in range(0, len(word), self.leaf)]
        parts = [x.tokens for x in self.inner.encode_batch(pieces[:-1], add_special_tokens=False)]
        parts.append(self._tokens(pieces[-1], True))
        while len(parts) > 1:
            parts = [self._join(parts[i], parts[i + 1], i + 2 >= len(parts)) if i + 1 < len(parts) else parts[i]
                     for i in range(0, len(parts), 2)]
        return [self.ids[t] for t in parts[0]]


@lru_cache(4)
def _halves(path: str, leaf: int) -> HalvesEncoder:
    return HalvesEncoder(path, leaf)


def encode_part(path: str, part: str, leaf: int = LONG) -> list[int]:
    """Ids of one part of a text that may hold a very long word."""
    whole = tokenizer(path)
    special = [str(t) for t in whole.get_added_tokens_decoder().values()]
    if len(part) <= leaf or any(t in part for t in special):
        return whole.encode(part, add_special_tokens=False).ids
    text = whole.normalizer.normalize_str(part) if whole.normalizer else part
    out: list[int] = []
    for word, _ in whole.pre_tokenizer.pre_tokenize_str(text):
        out += _halves(path, leaf).encode(word)
    return out


class PartStore(dict):
    """What ``make`` returns for the ids of each part, kept for parts seen before.

    When half of the room is full, the parts so far become the old ones. An old
    part that is met again moves over, and the others go at the next such time.
    """

    def __init__(self, path: str, make: Callable[[list[int]], object], leaf: int = LONG):
        super().__init__()
        self.path, self.make, self.leaf, self.old = path, make, leaf, {}
        self.whole = tokenizer(path)
        self.model, self.letters = self.whole.model, _byte_letters()
        # These tokenizers take a plain word as one piece, white space before it included or dropped.
        self.lowers = self.whole.normalizer is not None

    def __missing__(self, part: str) -> object:
        found = self.old.get(part)
        if found is None:
            found = self.make(self._encode(part))
        if len(self) >= MAX_PARTS // 2:
            self.old = dict(self)
            self.clear()
        self[part] = found
        return found

    def _encode(self, part: str) -> list[int]:
        """Plain words go straight to the model, which saves the search for places to split."""
        if len(part) > self.leaf:
            return encode_part(self.path, part, self.leaf)
        if _PLAIN.fullmatch(part):
            word = part.lstrip(" ").lower() if self.lowers else part
            return [t.id for t in self.model.tokenize(word.encode().decode("latin-1").translate(self.letters))]
        return self.whole.encode(part, add_special_tokens=False).ids

    def look_up(self, texts: Iterable[str | None]) -> Iterator[list]:
        """For each text, the results of its parts in order. A null text has no parts."""
        for text in texts:
            yield list(map(self.__getitem__, PART.findall(text))) if text else []
