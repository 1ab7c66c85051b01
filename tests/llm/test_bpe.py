"""Counting and encoding against the tokenizers library on whole texts."""

import hashlib
import random
import re

import numpy as np
import pytest
import regex
from tokenizers import Tokenizer

from equicat.llm import bpe_codec, token_counts
from equicat.llm.byte_bpe import ASCII_PATTERN, PATTERN, ByteBpe, merge_long
from equicat.llm.queries import vocabulary

DEFINITION = vocabulary()
LIBRARY = Tokenizer.from_str(DEFINITION)
rng = random.Random(5)
LETTERS = "".join(rng.choice("abcdeilnorst") for _ in range(9_000))
ODD = [
    None, "", " ", "\n\n  \t", "a", "aaaaaaaaaaaaaaaaaaaaaaaaa", "the the  the the", "it's I'LL we'll",
    "before<|endoftext|>after <|endoftext|>", "<|endoftext", "naïve Ωmega 漢字 ٣٤ 👩‍👩‍👧", "x՘y \U0001e6c0 z", "\x00\x1c\x85  ",
    LETTERS, "a" * 5_000, "  ".join([LETTERS[:3_000], "é" * 2_500, "7" * 3_000]), "word " * 3_000,
]


def wanted(text):
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, 1) for i, t in enumerate(ODD)] + [(3, ODD[3], 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")


def test_counts_equal_library(odd_docs):
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in token_counts.count_tokens(odd_docs, DEFINITION).collect()}
    assert got == {i: (len((t or "").encode()), len(wanted(t))) for i, t in enumerate(ODD)}


@pytest.mark.parametrize("segment_chars", [1 << 20, 1_000])
def test_ids_and_texts_equal_library(odd_docs, segment_chars):
    encoded = bpe_codec.encode_texts(odd_docs, DEFINITION, segment_chars=segment_chars)
    rows = bpe_codec.decode_ids(encoded, DEFINITION).collect()
    assert len(rows) == len(ODD) + 1
    for r in rows:
        ids = wanted(ODD[r["doc_id"]])
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids
        assert r["decoded"] == LIBRARY.decode(ids, skip_special_tokens=False) == (ODD[r["doc_id"]] or "")


def test_texts_and_ids_go_to_python_in_small_batches(odd_docs, capsys):
    bpe_codec.decode_ids(bpe_codec.encode_texts(odd_docs, DEFINITION), DEFINITION).explain()
    plan = capsys.readouterr().out
    assert "BatchEvalPython" in plan and not re.search("ArrowEvalPython|MapInArrow", plan)


def test_segments_join_to_the_same_ids():
    encoder = bpe_codec.SegmentEncoder(DEFINITION)
    parts = ["'", "'ll", "s", "漢字", "。", "  ", " ", "\t\t", "<|endoftext|>", "!?", "42", "é", "\u0301", "\U0001e6c0"]
    for seed in range(300):
        r = random.Random(seed)
        text = "".join(r.choice(parts) if r.random() < 0.6 else r.choice(["a", "ab", "7"]) * r.randint(1, 60) for _ in range(r.randint(1, 30)))
        n = r.randint(14, 40)  # longer than the special token
        cuts = range(0, len(text), n)
        found = [encoder.segment(text[max(0, i - bpe_codec.BEFORE) : i], text[i : i + n]) for i in cuts]
        assert np.frombuffer(encoder.join(found), "<u4").tolist() == wanted(text), text


def test_long_run_of_letters_is_encoded_in_parts():
    encoder = bpe_codec.SegmentEncoder(DEFINITION)
    found = [encoder.segment(LETTERS[max(0, i - 3) : i], LETTERS[i : i + 1_000]) for i in range(0, len(LETTERS), 1_000)]
    assert [ids is not None for _, ids, _ in found] == [False] + [True] * 8


def test_empty_table(spark, odd_docs):
    empty = odd_docs.where("false")
    assert token_counts.count_tokens(empty, DEFINITION).count() == 0
    assert bpe_codec.encode_texts(empty, DEFINITION).count() == 0


def test_small_leaves_join_to_the_same_ids():
    bpe = ByteBpe(DEFINITION)
    merge = token_counts.RankMerger(bpe).merge
    for seed in range(60):
        r = random.Random(seed)
        word = "".join(r.choice(r.choice(["ab", "aeinrst", "aaaaab"])) for _ in range(r.randint(1, 400))).encode()
        assert merge_long(word, merge, bpe.spelling, leaf=r.choice([1, 3, 16, 50])) == merge([word])[0] == wanted(word.decode())


def test_split_agrees_for_all_characters():
    bpe = ByteBpe(DEFINITION)
    from equicat.llm.byte_bpe import has_new_characters

    text = "".join(f"a{c}1{c}!{c}  {c}" for c in map(chr, range(0x110000)) if not "\ud800" <= c <= "\udfff" and not has_new_characters(c))
    assert bpe.pieces(text) == bpe.library_pieces(text)


def test_registered_jobs_equal_library(spark, odd):
    from equicat.llm.queries import count_document_tokens, encode_documents

    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    counts = {r["doc_id"]: r["n_tokens"] for r in count_document_tokens(spark, odd).collect()}
    for r in encode_documents(spark, odd).collect():
        ids = wanted(texts[r["doc_id"]])
        assert counts[r["doc_id"]] == r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256((texts[r["doc_id"]] or "").encode()).hexdigest()


def test_ascii_texts_split_like_all_others():
    split, r = regex.compile(PATTERN).findall, random.Random(11)
    characters = [chr(c) for c in range(128)] + list("  ''stdrelvm19\n\t") * 6
    for _ in range(5_000):
        text = "".join(r.choices(characters, k=r.randint(0, 30)))
        assert re.findall(ASCII_PATTERN, text) == split(text)
