"""Byte-level BPE vocabularies and the parts that counting and encoding share.

A text is first split at its special tokens and then, by the vocabulary's pattern,
into pieces that are merged independently of each other. Pieces repeat a lot, so
results are kept per piece. A piece that is too long to merge in one go (a text
without any split, such as a long run of letters) is cut into leaves; neighbours
are then concatenated pairwise, level by level, and only a small window around each
join is merged again.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator

import regex
from tokenizers import Tokenizer

# The split pattern of this family of vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same for ASCII texts, which the standard library splits in half the time.
ASCII_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+"""
LEAF_BYTES = 1024
BATCH_CHARS = 1_000_000

MergeMany = Callable[[list[bytes]], list[list[int]]]


def byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary: printable bytes
    stand for themselves, the others follow from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(other)) for b in range(256)]


class ByteBpe:
    """A vocabulary in the ``tokenizer.json`` format, given as its text."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        split = spec["pre_tokenizer"] or {}
        added = spec["added_tokens"]
        if (
            spec["model"]["type"] != "BPE"
            or spec["normalizer"]
            or split.get("type") != "ByteLevel"
            or split["add_prefix_space"]
            or not split["use_regex"]
            or any(t[k] for t in added for k in ("single_word", "lstrip", "rstrip"))
            or any(c.isspace() for t in added for c in t["content"])
        ):
            raise ValueError("only byte-level BPE vocabularies with the standard split are supported")
        self.library = Tokenizer.from_str(definition)
        self.vocab: dict[str, int] = spec["model"]["vocab"]
        merges = spec["model"]["merges"]
        self.merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in merges]
        self.letters = byte_letters()
        to_byte = {ord(letter): b for b, letter in enumerate(self.letters)}
        self.spelling = {i: w.translate(to_byte).encode("latin-1") for w, i in self.vocab.items()}
        self.special = {t["content"]: t["id"] for t in added}
        self.spelling |= {i: w.encode() for w, i in self.special.items()}
        self._split_any, self._split_ascii = regex.compile(PATTERN).findall, re.compile(ASCII_PATTERN).findall
        longest_first = sorted(self.special, key=len, reverse=True)
        self._specials = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if added else None

    def _split(self, text: str) -> list[str]:
        return self._split_ascii(text) if text.isascii() else self._split_any(text)

    def pieces(self, text: str) -> list[str]:
        """The pieces of a text, special tokens among them."""
        if self._specials and any(s in text for s in self.special):
            parts = self._specials.split(text)
            return [p for i, part in enumerate(parts) for p in ([part] if i % 2 else self._split(part))]
        return self._split(text)

    def library_pieces(self, text: str) -> list[str]:
        """As :meth:`pieces`, split by the tokenizers library. Needed for
        characters so new that the two libraries class them differently."""
        parts = self._specials.split(text) if self._specials else [text]
        out = []
        for i, part in enumerate(parts):
            spans = [] if i % 2 else self.library.pre_tokenizer.pre_tokenize_str(part)
            out += [part] if i % 2 else [part[a:b] for _, (a, b) in spans]
        return out


def has_new_characters(piece: str) -> bool:
    return not piece.isascii() and any(unicodedata.category(c) == "Cn" for c in piece)


class PieceCache:
    """What is known of each piece, filled batch by batch.

    ``merge`` gets the UTF-8 bytes of new pieces and returns their ids;
    ``keep`` turns ids into what is stored. Holds ``limit`` pieces at most
    between two batches, so memory is bounded."""

    def __init__(self, bpe: ByteBpe, merge: MergeMany, keep: Callable, limit: int = 300_000):
        self.bpe, self.merge, self.keep, self.limit = bpe, merge, keep, limit
        self.special = {w: keep([i]) for w, i in bpe.special.items()}
        self.known: dict = dict(self.special)

    def _learn(self, pieces: Iterable[str]) -> None:
        new = [p for p in pieces if p not in self.known]
        data = [p.encode() for p in new]
        short = [i for i, d in enumerate(data) if len(d) <= 2 * LEAF_BYTES]
        for i, ids in zip(short, self.merge([data[i] for i in short])):
            self.known[new[i]] = self.keep(ids)
        for p, d in zip(new, data):
            if len(d) > 2 * LEAF_BYTES:
                self.known[p] = self.keep(merge_long(d, self.merge, self.bpe.spelling))

    def look_up(self, texts: list[str | None]) -> Iterator[list]:
        """For each text the stored values of its pieces, in order. A null text
        counts as empty."""
        for batch in _batches(texts):
            split = [self.bpe.pieces(t) for t in batch]
            if len(self.known) > self.limit:
                self.known = dict(self.special)
            new = set().union(*split).difference(self.known)
            if any(map(has_new_characters, new)):
                split = [
                    self.bpe.library_pieces(t) if any(map(has_new_characters, new.intersection(p))) else p
                    for t, p in zip(batch, split)
                ]
                new = {p for p in set().union(*split) if p not in self.known or has_new_characters(p)}
                self._learn(new)
                found = [[self.known[p] for p in s] for s in split]
                for p in filter(has_new_characters, new):
                    del self.known[p]  # so that the next text with it is looked at again
                yield from found
                continue
            self._learn(new)
            for s in split:
                yield [self.known[p] for p in s]


def _batches(texts: list[str | None]) -> Iterator[list[str]]:
    batch, size = [], 0
    for text in texts:
        batch.append(text or "")
        size += len(batch[-1])
        if size >= BATCH_CHARS:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def merge_long(data: bytes, merge: MergeMany, spelling: dict[int, bytes], leaf: int = LEAF_BYTES) -> list[int]:
    """Ids of a long piece by tree concatenation of its leaves."""
    return join_parts(merge([data[i : i + leaf] for i in range(0, len(data), leaf)]), merge, spelling)


def join_parts(parts: list[list[int]], merge: MergeMany, spelling: dict[int, bytes]) -> list[int]:
    """Ids of a piece from those of its parts in order, joined pairwise level by level."""
    while len(parts) > 1:
        pairs = list(zip(parts[::2], parts[1::2]))
        parts = concatenate(pairs, merge, spelling) + parts[2 * len(pairs) :]
    return parts[0] if parts else []


def concatenate(
    pairs: list[tuple[list[int], list[int]]], merge: MergeMany, spelling: dict[int, bytes]
) -> list[list[int]]:
    """Join encoded neighbours so that the result is what merging their whole
    text gives.

    The last tokens of the left side and the first of the right side are merged
    again. If that window begins with the same token as the left side had there,
    and ends with the same as the right side, all three agree: every pair of
    neighbouring tokens then stands in one of the three results, and a sequence
    whose neighbouring pairs are all results of merging is itself one. Otherwise
    the window grows on the side that disagrees.
    """
    done: list[list[int]] = [[] for _ in pairs]
    open_ = {k: (4, 4) for k in range(len(pairs))}
    while open_:
        windows = {}
        for k, (a, b) in open_.items():
            left, right = pairs[k]
            a, b = min(a, len(left)), min(b, len(right))
            windows[k] = (a, b, b"".join(spelling[i] for i in left[len(left) - a :] + right[:b]))
        merged = merge([w for _, _, w in windows.values()])
        for (k, (a, b, _)), ids in zip(windows.items(), merged):
            left, right = pairs[k]
            starts = a == len(left) or ids[0] == left[-a]
            ends = b == len(right) or ids[-1] == right[b - 1]
            if starts and ends:
                done[k] = left[: len(left) - a] + ids + right[b:]
                del open_[k]
            else:
                open_[k] = (a if starts else 2 * a, b if ends else 2 * b)
    return done
