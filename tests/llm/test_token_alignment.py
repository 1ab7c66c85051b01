"""Aligning two vocabularies against a plain version that goes over whole texts."""

import hashlib
import random
from bisect import bisect_left
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
import sentencepiece
from tokenizers import Tokenizer

from equicat.llm import token_alignment
from equicat.llm.byte_bpe import ByteBpe
from equicat.llm.queries import align_document_tokens, model_file, vocabulary

DEFINITION, MODEL = vocabulary(), model_file()
LIBRARY = Tokenizer.from_str(DEFINITION)
LIBRARY.encode_special_tokens = True
PIECES = sentencepiece.SentencePieceProcessor(model_proto=MODEL)
SPELLING = ByteBpe(DEFINITION).spelling
r = random.Random(3)
ODD = [
    None, "", " ", "  ", "a", "a ", " a  b ", "word\n \n next\t ", "x\x1c y\x85 z\xa0 w", "naïve 漢字 👩‍👩‍👧 ½", "<s>see</s> <|endoftext|>",
    "a▁b", "\x00", "aaaaaaaaaaaaaaaaaaaaaaaaab", "".join(r.choice("abcdeilnorst漢") for _ in range(4_000)), "tokens and words " * 2_000,
]


def piece_bytes(i):
    p = PIECES.id_to_piece(i)
    return bytes([int(p[1:-1], 16)]) if PIECES.is_byte(i) else p.replace("▁", " ").encode()


def groups_of(text):
    if not text:
        return []
    a, b = LIBRARY.encode(" " + text, add_special_tokens=False).ids, PIECES.encode(text)
    a_bytes, b_bytes = [SPELLING[i] for i in a], [piece_bytes(i) for i in b]
    if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return []
    a_ends, b_ends = list(accumulate(map(len, a_bytes))), list(accumulate(map(len, b_bytes)))
    cuts = sorted(set(a_ends) & set(b_ends))
    groups = [([], []) for _ in cuts]
    for side, ids, ends in ((0, a, a_ends), (1, b, b_ends)):
        for i, end in zip(ids, ends):
            groups[bisect_left(cuts, end)][side].append(i)
    return groups


def expected(texts):
    aligned = [groups_of(t) for t in texts]
    links = [Counter((a, b) for g in doc for a in g[0] for b in g[1]) for doc in aligned]
    count = Counter(pair for doc in links for pair in doc)
    best = defaultdict(int)
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    return [
        (sum(len(g[0]) for g in doc), sum(len(g[1]) for g in doc), len(doc), sum(own.values()),
         sum(n for p, n in own.items() if count[p] == best[p[0]]), sum(n * count[p] for p, n in own.items()),
         ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in doc))
        for doc, own in zip(aligned, links)
    ]


@pytest.mark.parametrize("chunk_chars", [50, 1 << 22])
def test_equals_plain_version(spark, chunk_chars):
    words = ["Straße", "tokenization", "the", "zxqv", "blehandre", "1234567", "don't", "…"]
    texts = ODD + [" ".join(r.choices(words, k=r.randint(1, 30))) for _ in range(60)] + ["a "]
    docs = spark.createDataFrame([(f"d{i}", t, 0) for i, t in enumerate(texts)] + [(None, "the end", 0)], "doc_id string, text string, n_a int")
    found = token_alignment.align_tokens(docs, DEFINITION, MODEL, chunk_chars=chunk_chars).collect()
    wanted = expected([*texts, "the end"])
    assert len(found) == len(wanted)
    assert {x[0]: tuple(x[1:]) for x in found} == {(f"d{i}" if i < len(texts) else None): w for i, w in enumerate(wanted)}


def test_empty_table(spark):
    assert token_alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string"), DEFINITION, MODEL).count() == 0


def test_registered_job(spark, odd):
    texts = {x["doc_id"]: x["text"] for x in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    wanted = dict(zip(texts, expected(list(texts.values()))))
    rows = align_document_tokens(spark, odd).collect()
    assert len(rows) == len(texts)
    for x in rows:
        *numbers, groups = wanted[x["doc_id"]]
        assert list(x[1:7]) == numbers
        assert x["groups_sha256"] == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")
