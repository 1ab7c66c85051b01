"""Align the tokens of two vocabularies, to carry what one model learned over to another.

Both vocabularies cut the same bytes. Places where a token of each ends part them into the
smallest groups that hold the same text on both sides. Tokens that share a group are linked, and
a link is as common as the number of documents that hold it.

Most groups are one token against one with the same bytes. An array gives each token of
the first vocabulary its counterpart, so these links are counted in vectors as long as the
vocabulary. Only the links of other groups are shuffled as pairs.

Documents go through in chunks of bounded size. A chunk lists each of its different groups and
pairs once, so what is shuffled grows with the variety of the text, not with its length.
"""

from __future__ import annotations

import json
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equicat.llm.bpe_codec import text_encoder
from equicat.llm.byte_bpe import ByteBpe
from equicat.session import stage

SPACE = "▁"  # stands for a space in the second vocabulary
CHUNK_CHARS = 3_000_000
SLICE_ROWS = 128
BETWEEN = b"\xff" * 4  # no token has this id


class TokenAligner:
    """A byte-level BPE vocabulary ``a``, given as the text of its ``tokenizer.json``, and
    a sentencepiece vocabulary ``b``, given as the bytes of its model file."""

    def __init__(self, definition: str, model: bytes):
        plain = json.dumps(json.loads(definition) | {"added_tokens": []})  # their strings in a text are text
        self.encode_a = text_encoder(plain)
        self.b = b = sentencepiece.SentencePieceProcessor(model_proto=model)
        a_bytes = ByteBpe(plain).spelling
        self.b_bytes = [
            bytes([int(p[1:-1], 16)]) if b.is_byte(i) else b"" if b.is_control(i) or b.is_unknown(i) else p.replace(SPACE, " ").encode()
            for i, p in enumerate(b.id_to_piece(i) for i in range(b.vocab_size()))
        ]
        plain_last = sorted(range(len(self.b_bytes)), key=lambda i: not b.is_byte(i))
        same = {self.b_bytes[i]: i for i in plain_last if self.b_bytes[i]}
        self.same = np.full(max(a_bytes) + 1, -1)
        self.a_size = np.zeros(len(self.same), np.int64)
        for i, spelled in a_bytes.items():
            self.same[i], self.a_size[i] = same.get(spelled, -1), len(spelled)
        self.b_size = np.array([len(x) for x in self.b_bytes])

    def encode(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Both vocabularies' ids of each text; none where the second does not give its bytes
        back. The second vocabulary adds the space before a text by itself."""
        spelled = self.b_bytes.__getitem__
        for at in range(0, len(texts), SLICE_ROWS):
            some = [t or "" for t in texts[at : at + SLICE_ROWS]]
            for t, a, b in zip(some, self.encode_a([" " + t for t in some]), self.b.encode(some, num_threads=1)):
                whole = t and b"".join(map(spelled, b)) == b" " + t.encode()
                yield (np.frombuffer(a, "<u4"), np.frombuffer(array("I", b), "<u4")) if whole else (np.empty(0, "<u4"),) * 2

    def groups(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, list[str], np.ndarray]:
        """For ids of the same bytes: the group that each token of ``a`` belongs to, all
        different groups, such as ``5,7|3``, and which of these each group is."""
        a_end, b_end = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        ends = np.zeros((2, a_end[-1] + 1), bool)
        ends[0, a_end] = ends[1, b_end] = True
        a_last, b_last = np.flatnonzero(ends[1, a_end]), np.flatnonzero(ends[0, b_end])
        a_first, b_first = np.r_[0, a_last + 1][:-1], np.r_[0, b_last + 1][:-1]
        own = np.zeros(len(a), np.int64)
        own[a_first[1:]] = 1
        alike = (a_first == a_last) & (b_first == b_last) & (self.same[a[a_first]] == b[b_first])
        kind, other = a[a_first].astype(np.int64), np.flatnonzero(~alike)
        number: dict[bytes, int] = defaultdict(count().__next__)
        a_data, b_data = a.tobytes(), b.tobytes()
        places = zip(*((4 * x[other]).tolist() for x in (a_first, a_last + 1, b_first, b_last + 1)))
        kind[other] = len(self.same) + np.array([number[a_data[i:j] + BETWEEN + b_data[k:m]] for i, j, k, m in places], np.int64)
        example = np.full(len(self.same) + len(number), -1)
        example[kind] = np.arange(len(kind))
        there = example >= 0
        example, which = example[there], (np.cumsum(there) - 1)[kind]
        names = [
            f"{','.join(map(str, a[i : j + 1].tolist()))}|{','.join(map(str, b[k : m + 1].tolist()))}"
            for i, j, k, m in zip(*(x[example].tolist() for x in (a_first, a_last, b_first, b_last)))
        ]
        return np.cumsum(own), names, which


def code_type(groups: int) -> str:
    return "<u2" if groups <= 1 << 16 else "<u4"


def links_of(groups: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The links of each group as columns (group, a, b, times), and each group's numbers of
    a tokens and b tokens."""
    links, sizes = [], []
    for k, group in enumerate(groups):
        left, right = (side.split(",") for side in group.split("|"))
        sizes.append((len(left), len(right)))
        others = Counter(right).items()
        links += [(k, int(x), int(y), i * j) for x, i in Counter(left).items() for y, j in others]
    return np.array(links, np.int64).reshape(-1, 4), np.array(sizes, np.int64).reshape(-1, 2)


def _distinct(numbers: np.ndarray) -> np.ndarray:
    """The different numbers, rising. Sorting is faster than np.unique, which hashes them."""
    numbers = np.sort(numbers)
    return numbers[np.r_[True, numbers[1:] != numbers[:-1]]] if len(numbers) else numbers


def _documents_with(items: np.ndarray, group: np.ndarray, uses: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray]:
    """Different items, and the number of documents that hold each. ``group`` is the
    group of each item, rising; ``uses`` are the different numbers document x ``groups`` + group."""
    different, at = np.unique(items, return_inverse=True)
    count = np.bincount(group, minlength=groups)
    start = np.cumsum(count) - count
    used = uses % groups
    times = count[used]
    inside = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    held = np.repeat(uses // groups, times) * len(different) + at[np.repeat(start[used], times) + inside]
    return different, np.bincount(_distinct(held) % max(1, len(different)), minlength=len(different))


def _chunk(aligner: TokenAligner, ids: list, tokens: list[tuple[np.ndarray, np.ndarray]]) -> tuple:
    a, b = (np.concatenate(side) for side in zip(*tokens))
    own, names, which = aligner.groups(a, b) if len(a) else (np.empty(0, np.int64), [], np.empty(0, np.int64))
    ends = np.cumsum([len(x) for x, _ in tokens])
    cuts = np.r_[0, [own[e - 1] + 1 if e else 0 for e in ends]]
    codes = [which[i:j] for i, j in zip(cuts, cuts[1:])]
    group, a, b, _ = links_of(names)[0].T
    uses = _distinct(np.repeat(np.arange(len(codes)), np.diff(cuts)) * max(1, len(names)) + which)
    alike = aligner.same[a] == b
    same = _documents_with(a[alike], group[alike], uses, max(1, len(names)))
    pairs = _documents_with((a << 32 | b)[~alike], group[~alike], uses, max(1, len(names)))
    return ids, [c.astype(code_type(len(names))).tobytes() for c in codes], names, *same, *pairs


def align_tokens(
    docs: DataFrame, definition: str, model: bytes, key: str = "doc_id", text: str = "text", chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Tokens and links of every document: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``,
    ``n_links``, ``n_best`` (links as common as any of their a token), ``count_sum`` (how
    common the links are, in total) and ``groups`` (as ``5,7|3;9|8,2``).

    Texts are encoded behind a space and without special tokens. Null and empty texts, and
    those that a vocabulary does not give back byte by byte, have no tokens. Repeated rows count
    as documents of their own and give repeated rows; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast((definition, model))  # two vocabulary files
    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = (
        f"chunk long, ids array<{kind}>, codes array<binary>, names array<string>, "
        "same_id array<long>, same_documents array<long>, pair array<long>, pair_documents array<long>"
    )

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, names = TokenAligner(*shared.value), [part.split()[0] for part in schema.split(", ")]
        types = [pa.list_(t) for t in (pa.binary(), pa.string(), *[pa.int64()] * 4)]
        chunk, ids, tokens, size = TaskContext.get().partitionId() << 32, [], [], 0

        def packed() -> pa.RecordBatch:
            columns = zip(_chunk(aligner, ids, tokens), [pa.list_(batch.column(0).type), *types])
            return pa.RecordBatch.from_arrays([pa.array([chunk]), *(pa.array([v], t) for v, t in columns)], names)

        for batch in batches:
            for at in range(0, len(batch), SLICE_ROWS):
                some = batch.slice(at, SLICE_ROWS)
                texts = some.column(1).to_pylist()
                for doc_id, text, found in zip(some.column(0).to_pylist(), texts, aligner.encode(texts)):
                    ids.append(doc_id)
                    tokens.append(found)
                    size += len(text or "") + 1
                    if size >= chunk_chars:
                        yield packed()
                        chunk, ids, tokens, size = chunk + 1, [], [], 0
        if ids:
            yield packed()

    chunks = stage(rows.mapInArrow(align, schema), "aligned-chunks")
    counted = chunks.select("chunk", F.explode(F.arrays_zip("pair", "pair_documents")).alias("x")).select("chunk", "x.*")
    pairs = stage(counted.groupBy("pair").agg(F.sum("pair_documents").alias("documents")), "token-pairs")
    same = chunks.select(F.explode(F.arrays_zip("same_id", "same_documents")).alias("x")).groupBy(F.col("x.same_id").alias("a"))
    same = same.agg(F.sum("x.same_documents").alias("documents"))
    rivals = pairs.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("documents").alias("rival"))
    by_token = same.join(rivals, "a", "full").na.fill(0).toPandas()  # a row for each token of the vocabulary at most
    width = int(by_token["a"].max()) + 1 if len(by_token) else 0
    common, best = np.zeros((2, width), np.int64)
    common[by_token["a"]] = by_token["documents"]
    best[by_token["a"]] = by_token[["documents", "rival"]].max(axis=1)
    vectors = docs.sparkSession.sparkContext.broadcast((common, best))

    def describe(chunk: pa.Table, known: pa.Table) -> pa.Table:
        common, best = vectors.value
        ids, codes, names = (chunk.column(n).combine_chunks().flatten() for n in ("ids", "codes", "names"))
        names = names.to_pylist()
        codes = [np.frombuffer(c, code_type(len(names))) for c in codes.to_pylist()]
        links, sizes = links_of(names)
        group, a, b, times = links.T
        pair, documents = known.column("pair").to_numpy(), known.column("documents").to_numpy()
        order = np.argsort(pair)
        pair, documents = np.append(pair[order], -1), np.append(documents[order], 0)
        at = np.searchsorted(pair[:-1], a << 32 | b)
        count = np.where(pair[at] == (a << 32 | b), documents[at], common[a])
        each = np.column_stack([sizes, np.ones(len(names), np.int64), *(
            np.bincount(group, v, len(names)).astype(np.int64) for v in (times, times * (count == best[a]), times * count)
        )])
        totals = np.array([each[c].sum(axis=0) for c in codes], np.int64).reshape(-1, 6)
        groups = pa.array([";".join([names[i] for i in c.tolist()]) for c in codes], pa.string())
        return pa.Table.from_arrays(
            [ids, *(pa.array(t) for t in totals.T), groups],
            ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"],
        )

    looked_up = counted.select("chunk", "pair").join(pairs, "pair").select(F.col("chunk").alias("of"), "pair", "documents")
    return (
        chunks.select("chunk", "ids", "codes", "names").groupBy("chunk")
        .cogroup(looked_up.groupBy("of"))
        .applyInArrow(describe, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")
    )
