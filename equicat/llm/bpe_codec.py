"""Encode whole texts to token ids and decode them again.

Ids are kept packed, four little-endian bytes each, as training files hold them.

Texts up to a million characters are encoded in one go. Longer ones are cut into
segments that are encoded in parallel. Between its first and its last gap, a place where
the vocabulary always splits a text, a segment is independent of its neighbours, so only the
text around each cut is put together and encoded in a second step. A segment inside one long
run of letters or digits has no gap. It is encoded by itself, too, and then joined to its
neighbours by tree concatenation: parts are joined pairwise, and windows around each join grow
until both sides agree.

Whole texts and their ids go to Python and back a hundred rows at a time. Arrow would send ten
thousand, which takes hundreds of megabytes in each task where texts are long.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equicat.llm.byte_bpe import ByteBpe, PieceCache, has_new_characters, join_parts

SEGMENT_CHARS = 1 << 20
BEFORE = 3  # a contraction takes up to two letters after its apostrophe
_run = regex.compile(r"\p{L}+|\p{N}+")


def pack(ids: list[int]) -> bytes:
    return np.array(ids, dtype="<u4").tobytes()


def gap_pattern(bpe: ByteBpe) -> str:
    """Two characters that never share a piece or a special token: white space after any other
    character, and what is no letter or digit after one that is."""
    special = regex.escape("".join(sorted(set("".join(bpe.special)))), special_only=False)
    return rf"\S\s|[\p{{L}}\p{{N}}][^\p{{L}}\p{{N}}\p{{Cn}}{special}]"


def without_new_characters(text: str) -> str:
    """The text with U+FFFF for characters so new that libraries class them differently."""
    new = [] if text.isascii() else filter(has_new_characters, set(text))
    return text.translate(dict.fromkeys(map(ord, new), "\uffff"))


class SegmentEncoder:
    """Encodes the segments of long texts, and joins them."""

    def __init__(self, definition: str):
        self.bpe = ByteBpe(definition)
        self.cache = piece_cache(self.bpe)
        self.first_gap = regex.compile(gap_pattern(self.bpe)).search
        self.last_gap = regex.compile(f"(?r){gap_pattern(self.bpe)}").search
        self.runs_split = any(c.isalnum() for s in self.bpe.special for c in (s[0], s[-1]))

    def pieces(self, text: str) -> list[bytes]:
        return next(self.cache.look_up([text]))

    def segment(self, before: str, part: str) -> tuple[str, bytes | None, str | None]:
        """Text up to the first gap, ids, and text from the last gap on. Inside a run: its last
        character, ids and nothing. Otherwise the whole text and nothing else."""
        plain = without_new_characters(part)
        if len(before) == BEFORE and not self.runs_split and _run.fullmatch(without_new_characters(before) + plain):
            return part[-1], b"".join(self.pieces(part)), None
        if not (first := self.first_gap(plain)):
            return part, None, None
        a, b = first.start() + 1, self.last_gap(plain).start() + 1
        return part[:a], b"".join(self.pieces(part[a:b])), part[b:]

    def join(self, segments: Iterator[tuple[str, bytes | None, str | None]]) -> bytes:
        """The ids of a text from its segments."""
        out: list[bytes] = []
        text, run, last = "", [], ""
        for head, ids, tail in [*segments, ("", None, None)]:
            if ids is not None and tail is None:
                run.append(ids)
                last = head
                continue
            if run:
                *whole, begin = self.pieces(text)
                rest = _run.match(last + without_new_characters(head)).end() - 1
                parts = [begin, *run, *self.pieces(head[:rest])]
                joined = join_parts([np.frombuffer(x, "<u4").tolist() for x in parts], self.cache.merge, self.bpe.spelling)
                out += [*whole, pack(joined)]
                text, run, head = "", [], head[rest:]
            text += head
            if ids is not None:
                out += [*self.pieces(text), ids]
                text = tail
        return b"".join([*out, *self.pieces(text)])


def piece_cache(bpe: ByteBpe) -> PieceCache:
    """The packed ids of each piece."""
    letters = dict(enumerate(bpe.letters))
    tokenize = bpe.library.model.tokenize

    def merge(words: list[bytes]) -> list[list[int]]:
        return [[t.id for t in tokenize(w.decode("latin-1").translate(letters))] for w in words]

    return PieceCache(bpe, merge, pack)


def text_encoder(definition: str) -> Callable[[list[str | None]], list[bytes]]:
    """A function from texts to packed ids."""
    cache = piece_cache(ByteBpe(definition))
    return lambda texts: [b"".join(found) for found in cache.look_up(texts)]


class TaskEncoder:
    """Packed ids of one text after the other. Each task builds the vocabulary with its first."""

    def __init__(self, definition: Broadcast[str]):
        self.definition, self.encode = definition, None

    def __call__(self, text: str | None) -> bytes:
        self.encode = self.encode or text_encoder(self.definition.value)
        return self.encode([text])[0]


def encode_texts(
    docs: DataFrame, definition: str, key: str = "doc_id", text: str = "text", segment_chars: int = SEGMENT_CHARS
) -> DataFrame:
    """``doc_id`` and packed ``ids`` of every document, as the tokenizers library
    encodes its whole text with the vocabulary ``definition`` and without adding
    special tokens.

    Null and empty texts give no ids. Repeated rows give repeated rows, an empty
    table none; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)  # one vocabulary file

    def inner(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = SegmentEncoder(shared.value)
        for batch in batches:
            found = [encoder.segment(*x) for x in zip(batch["before"], batch["part"])]
            head, ids, tail = map(list, zip(*found)) if found else ([], [], [])
            yield batch[["row_no", "doc_id", "part_no"]].assign(head=head, ids=ids, tail=tail)

    def around_cuts(parts: pd.DataFrame) -> pd.DataFrame:
        parts = parts.sort_values("part_no")
        columns = (parts[c].astype(object).where(parts[c].notna(), None) for c in ("head", "ids", "tail"))
        return pd.DataFrame({"doc_id": parts["doc_id"].iloc[:1], "ids": [SegmentEncoder(shared.value).join(zip(*columns))]})

    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    is_long = F.coalesce(F.length("text") > segment_chars, F.lit(False))
    size = F.lit(segment_chars)
    numbers = F.sequence(F.lit(0), F.floor((F.length("text") - 1) / size).cast("int"))

    def segment(i: Column) -> Column:
        before = F.when(i > 0, F.substring("text", i * size + 1 - BEFORE, F.lit(BEFORE))).otherwise("")
        return F.struct(before.alias("before"), F.substring("text", i * size + 1, size).alias("part"))

    segments = (
        rows.withColumn("row_no", F.monotonically_increasing_id())
        .where(is_long)
        .select("row_no", "doc_id", F.posexplode(F.transform(numbers, segment)))
        .select("row_no", "doc_id", F.col("pos").alias("part_no"), "col.*")
        .repartition("row_no", "part_no")
        .mapInPandas(inner, f"row_no long, doc_id {kind}, part_no int, head string, ids binary, tail string")
    )
    joined = segments.groupBy("row_no").applyInPandas(around_cuts, f"doc_id {kind}, ids binary")
    encode = F.udf(TaskEncoder(shared), "binary", useArrow=False).asNondeterministic()  # so that it runs once a row
    return rows.where(~is_long).select("doc_id", encode("text").alias("ids")).unionByName(joined)


def decode_ids(encoded: DataFrame, definition: str, ids: str = "ids", to: str = "decoded") -> DataFrame:
    """Add the text of packed ids as column ``to``, special tokens written out.
    Bytes that are no UTF-8 text become U+FFFD; null ids give null."""
    known = ByteBpe(definition).spelling
    spelling = encoded.sparkSession.sparkContext.broadcast([known.get(i, b"") for i in range(max(known) + 1)])

    def decode(packed: bytes | None) -> str | None:
        if packed is None:
            return None
        return b"".join(map(spelling.value.__getitem__, np.frombuffer(packed, "<u4").tolist())).decode("utf-8", "replace")

    return encoded.withColumn(to, F.udf(decode, "string", useArrow=False)(F.col(ids)))
