"""Count the tokens of whole texts by rank-synchronous merging.

New pieces of a batch lie one after the other in one ragged array of symbols. In
each round every piece finds its own lowest-ranked pair and merges all places where
that pair stands, all pieces at once. Pieces without a pair to merge leave the
array; the symbols they are left with are their tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equicat.llm.byte_bpe import ByteBpe, PieceCache

NONE = np.iinfo(np.int64).max


class RankMerger:
    """Merges many byte strings at once."""

    def __init__(self, bpe: ByteBpe):
        self.first = np.array([bpe.vocab[letter] for letter in bpe.letters], dtype=np.int64)
        self.width = max(bpe.vocab.values()) + 1
        pairs = np.array([bpe.vocab[a] * self.width + bpe.vocab[b] for a, b in bpe.merges], dtype=np.int64)
        made = np.array([bpe.vocab[a + b] for a, b in bpe.merges], dtype=np.int64)
        self.rank = np.argsort(pairs, kind="stable")
        self.pairs, self.made = pairs[self.rank], made[self.rank]

    def merge(self, words: list[bytes]) -> list[list[int]]:
        """The ids of each byte string."""
        if not words:
            return []
        lengths = np.array([len(w) for w in words])
        symbol = self.first[np.frombuffer(b"".join(words), dtype=np.uint8)]
        owner = np.repeat(np.arange(len(words)), lengths)
        ready = []
        while len(symbol):
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            sizes = np.diff(np.r_[starts, len(owner)])
            pair = symbol * self.width
            pair[:-1] += symbol[1:]
            at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            known = self.pairs[at] == pair
            known[starts[1:] - 1] = False
            known[-1] = False
            rank = np.where(known, self.rank[at], NONE)
            lowest = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            hits = np.flatnonzero((rank == lowest) & known)
            if len(hits):
                # In a run such as "aaa" the places overlap: take every second one from the left.
                run = np.maximum.accumulate(np.where(np.r_[True, np.diff(hits) > 1], np.arange(len(hits)), 0))
                hits = hits[(np.arange(len(hits)) - run) % 2 == 0]
            over = lowest == NONE
            if over.any():
                ready.append((owner[over], symbol[over]))
            symbol[hits] = self.made[at[hits]]
            stays = ~over
            stays[hits + 1] = False
            symbol, owner = symbol[stays], owner[stays]
        owner = np.concatenate([o for o, _ in ready]) if ready else np.empty(0, dtype=np.int64)
        symbol = np.concatenate([s for _, s in ready]) if ready else np.empty(0, dtype=np.int64)
        order = np.argsort(owner, kind="stable")
        ids = symbol[order].tolist()
        ends = np.cumsum(np.bincount(owner, minlength=len(words))).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]


def count_tokens(docs: DataFrame, definition: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokens per document under the vocabulary whose ``tokenizer.json`` text is
    ``definition``: ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``.

    Special tokens inside a text count as one token, none are added, and nothing
    is cut off. Null and empty texts have no bytes and no tokens. Repeated rows
    give repeated rows; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)  # one vocabulary file

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(shared.value)
        cache = PieceCache(bpe, RankMerger(bpe).merge, len)
        for batch in batches:
            counts = [sum(found) for found in cache.look_up(batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    rows = docs.select(
        F.col(key).alias("doc_id"),
        F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long").alias("n_bytes"),
        F.col(text).alias("text"),
    )
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long")
