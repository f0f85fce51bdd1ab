"""Byte-level BPE: token ids of texts, their character spans, and texts back from ids.

The vocabulary is a rank file (one base64 token and its rank per line). Every
byte is written as a printable character, so the tokenizers library can merge
byte sequences that are no valid text. Ids travel as packed little-endian
unsigned 32-bit integers; decoding joins the tokens' bytes before it reads
characters, so a character that is split over tokens comes back whole.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.text import ChunkCache, code_points, space_mask
from panelkit.sources.readers import table_path


def byte_characters() -> list[str]:
    """A printable character for each byte: its own where it has one, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def chunk_bounds(text: str) -> list[int]:
    """Cuts of a text that no token crosses: before each word with its leading space, around other space."""
    codes = code_points(text)
    space = space_mask(codes)
    cut = np.zeros(len(codes) + 1, bool)
    cut[0] = cut[-1] = True
    word = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    cut[word - 1] = True
    cut[word[codes[word - 1] != 0x20]] = True
    cut[np.flatnonzero(~space[:-1] & space[1:]) + 1] = True
    return np.flatnonzero(cut).tolist()


class ByteBpe:
    """Encoder and decoder for a rank table; it can be sent to executors."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self._cache: ChunkCache | None = None
        self._tokens: np.ndarray | None = None

    @classmethod
    def from_file(cls, path: str) -> ByteBpe:
        return cls(read_ranks(path))

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "_cache": None, "_tokens": None}

    def _tokenizer(self):
        from tokenizers import Tokenizer, models, pre_tokenizers

        letters = byte_characters()
        name = {token: "".join(letters[b] for b in token) for token in self.ranks}
        merges = [
            (name[token[:k]], name[token[k:]])
            for token in sorted(self.ranks, key=self.ranks.__getitem__)
            for k in range(1, len(token))
            if token[:k] in name and token[k:] in name
        ]
        vocabulary = {name[token]: rank for token, rank in self.ranks.items()}
        tokenizer = Tokenizer(models.BPE(vocab=vocabulary, merges=merges))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
        return tokenizer

    def encode(self, text: str | None) -> bytes:
        """Packed ids of a text; none for a null or empty text."""
        if not text:
            return b""
        if self._cache is None:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            tokenizer = self._tokenizer()
            self._cache = ChunkCache(
                lambda chunks: [
                    np.array(e.ids, "<u4").tobytes()
                    for e in tokenizer.encode_batch_fast(chunks, add_special_tokens=False)
                ]
            )
        cuts = chunk_bounds(text)
        chunks = [text[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
        return b"".join(self._cache.values_of(chunks))

    def tokens(self) -> np.ndarray:
        """The bytes of each id; an id without a token is empty."""
        if self._tokens is None:
            self._tokens = np.full(max(self.ranks.values(), default=-1) + 1, b"", object)
            for token, rank in self.ranks.items():
                self._tokens[rank] = token
        return self._tokens

    def decode(self, ids: bytes | None) -> bytes:
        """The UTF-8 bytes that packed ids stand for; part of a text's ids may begin or end inside a character."""
        return b"".join(self.tokens()[np.frombuffer(ids or b"", "<u4")])

    def spans(self, ids: bytes) -> list[tuple[int, int]]:
        """First and last-but-one character of each token in the decoded text.

        A character that is split over tokens belongs to each of them.
        """
        pieces = self.tokens()[np.frombuffer(ids, "<u4")]
        data = np.frombuffer(b"".join(pieces), np.uint8)
        ends = np.cumsum([len(p) for p in pieces], dtype=np.int64)
        starts = np.concatenate([[0], ends[:-1]])[: len(ends)]
        character = np.cumsum((data & 0xC0) != 0x80) - 1
        return list(zip(character[starts].tolist(), (character[ends - 1] + 1).tolist(), strict=True))

    def round_trip(self, text: str | Column) -> Column:
        """Struct column (ids binary, decoded binary): packed token ids, and the bytes that they stand for.

        A null or empty text has no ids. Both come from one function, so that a
        task holds the vocabulary once; cast ``decoded`` to string for the text.
        """
        shared = SparkSession.active().sparkContext.broadcast(self)

        @F.pandas_udf("ids binary, decoded binary")
        def encoded_and_decoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            bpe = shared.value
            for texts in batches:
                ids = [bpe.encode(text) for text in texts]
                yield pd.DataFrame({"ids": ids, "decoded": [bpe.decode(i) for i in ids]}, dtype=object)

        return encoded_and_decoded(text)


def encoded_documents(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and give token counts and digests of both."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return round_trip(spark.read.parquet(table_path(data_dir, "documents")), ByteBpe.from_file(path))


def round_trip(docs: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, one row per row of ``docs``.

    Null and empty texts have no tokens; rows that repeat an id each get a row.
    """
    coded = docs.select("doc_id", bpe.round_trip("text").alias("coded"))
    return coded.select(
        "doc_id",
        (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )
