"""Token ids and counts against the public tokenizer libraries, on real and odd texts."""

import hashlib
import os

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from panelkit.llm.byte_bpe import ByteBpe, read_ranks, round_trip
from panelkit.llm.token_counts import PrefixCounter, count_tokens, length_within

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
WORDS = os.path.join(FOLDER, "word_bpe_49k.json")
#: The split pattern that belongs to the rank file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Made-up texts with odd white space, marks, signs and special strings.
ODD = [
    "", " ", "\n\n", "a", "  two  spaces ", "tab\tand\nline \n end", "it's I'll 'twas we'VE", "é é ß ﬁ",
    "日本語 テキスト", "👩‍👩‍👧 ok", "x\x1cy\x1d z", " nbsp em　wide", "<|endoftext|> <|startoftext|>a",
    "1234567 3.14", "a" * 3000, "\x00\x7f", "word,\u0085next", "   \n\tlead", "trail \n ", "Σίσυφος ΣΑΣ", " ́x",
]
TEXT = st.text(st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from(" \n\t 'strelvmdAé1,.\x1c")))


@pytest.fixture(scope="module")
def bpe():
    return ByteBpe.from_file(RANKS)


@pytest.fixture(scope="module")
def reference():
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=read_ranks(RANKS), special_tokens={})


@pytest.fixture(scope="module")
def counter():
    return PrefixCounter.from_file(WORDS)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(WORDS)


def test_ids_equal_the_library_and_decode_to_the_text(bpe, reference):
    @settings(max_examples=400, deadline=None)
    @given(TEXT)
    def check(text):
        ids = bpe.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == reference.encode_ordinary(text)
        assert bpe.decode(ids) == text.encode()

    check()
    for text in ODD:
        assert np.frombuffer(bpe.encode(text), "<u4").tolist() == reference.encode_ordinary(text), repr(text)


def test_spans_cover_split_characters(bpe):
    text = "a 👩 b"
    ids = bpe.encode(text)
    spans = bpe.spans(ids)
    assert spans[0] == (0, 1) and spans[-1][1] == len(text)
    assert all(b <= d and a <= c for (a, b), (c, d) in zip(spans, spans[1:], strict=False))
    assert sum(a <= 2 < b for a, b in spans) > 1
    assert bpe.spans(b"") == []


def test_prefix_counts_equal_the_library(counter, library):
    def plain(text):
        return len(library.encode(text, add_special_tokens=False))

    @settings(max_examples=400, deadline=None)
    @given(TEXT)
    def check(text):
        ends, counts = counter.table(text)
        assert counts[-1] == plain(text)
        for k in range(len(text) + 1):
            assert counter.count(text, k, (ends, counts)) == plain(text[:k])

    check()
    for text in ODD:
        assert counter.table(text)[1][-1] == plain(text), repr(text)


def test_documents_with_nulls_repeats_and_extra_columns(spark, bpe, counter, reference, library):
    rows = [(i, t, 0, "x") for i, t in enumerate(ODD)] + [(1, None, 0, "x"), (None, "a b", 1, None), (2, "same", 1, "y")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, ids string")
    found = [tuple(r) for r in round_trip(docs, bpe).collect()]
    expected = []
    for doc_id, text, *_ in rows:
        ids = reference.encode_ordinary(text or "")
        digest = hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        expected.append((doc_id, len(ids), digest, hashlib.sha256((text or "").encode()).hexdigest()))
    assert sorted(found, key=str) == sorted(expected, key=str)
    counts = [tuple(r) for r in count_tokens(docs, counter, limit=2).collect()]
    plain = [(i, t or "", len(library.encode(t or "", add_special_tokens=False))) for i, t, *_ in rows]
    assert sorted(counts, key=str) == sorted([(i, len(t.encode()), n, n > 2) for i, t, n in plain], key=str)
    assert round_trip(docs.limit(0), bpe).count() == count_tokens(docs.limit(0), counter).count() == 0


def test_longest_start_within_a_budget(spark, counter, library):
    text = "Never before had Internationalisation felt so unreasonable"
    docs = spark.createDataFrame([(text,)], "text string").select(counter.prefixes("text").alias("p"))
    for budget in (0, 1, 5, 8, 99):
        length = docs.select(length_within("p", budget)).first()[0]
        assert len(library.encode(text[:length], add_special_tokens=False)) <= budget
        longer = text[: len(text) if length == len(text) else text.find(" ", length + 1) % (len(text) + 1)]
        assert longer == text or len(library.encode(longer, add_special_tokens=False)) > budget


def test_texts_without_white_space_fill_the_budget(spark, counter, library):
    # Made-up texts: repeated Japanese words, and letters and digits like encoded data.
    texts = ["日本語のテキスト" * 200, "aGVsbG8gd29ybGQhIQ" * 150]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    for text, length in docs.select("text", counter.prefixes("text").alias("p")).select("text", length_within("p", 100)).collect():
        fits = [len(library.encode(text[:k], add_special_tokens=False)) <= 100 for k in range(600)]
        assert length == max(k for k in range(600) if fits[k]) > 50
