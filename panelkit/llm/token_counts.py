"""Token counts of text prefixes, stored once and read for any length or budget.

The table of a text holds the exact count of every prefix, as runs of prefixes
with equal counts; how much of a text fits a budget, or how many tokens a
shortened text has, is then looked up without encoding again. Tokens never cross
white space. Within a word, the last token of a prefix is the only one that can
follow the tokens of a shorter prefix, so each count comes from a smaller one.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.text import ChunkCache, code_points, space_mask
from panelkit.sources.readers import table_path


#: Ends of words that are one piece; cut before their last letter, the apostrophe stands alone.
_CONTRACTIONS = ("'re", "'ve", "'ll")
TABLES_AT_ONCE = 1000


class PieceCounter:
    """Token counts of all prefixes of a piece, a run of characters that is encoded by itself."""

    def __init__(self, model: dict):
        self.suffix = model["end_of_word_suffix"] or ""
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        #: Order in which tokens are made; single signs come first.
        made = {a + b for a, b in merges}
        self.rank = {t: n for n, t in enumerate(t for t in model["vocab"] if t not in made)}
        self.parts: dict[str, tuple[str, str]] = {}
        for a, b in merges:
            self.rank[a + b] = len(self.rank)
            self.parts[a + b] = (a, b)
        #: Every start of a token: its number << 2, with 1 if it is a token itself and 2 if it ends a piece as one.
        self.kinds: dict[str, int] = {}
        for token in self.rank:
            closing = bool(self.suffix) and token.endswith(self.suffix)
            signs = token.removesuffix(self.suffix) if closing else token
            for k in range(1, len(signs) + 1):
                self.kinds.setdefault(signs[:k], len(self.kinds) << 2)
            self.kinds[signs] |= 2 if closing else 1 if self.suffix else 3
        self.names = list(self.kinds)
        self._follows: dict[int, bool] = {}

    def follows(self, pair: int) -> bool:
        """Whether two tokens stay as they are side by side, remembered for later.

        A pair is (number of the first << 32 | number of the second) << 1, with 1 if the second ends the piece.
        """
        if len(self._follows) > 400_000:
            self._follows.clear()
        second = self.names[pair >> 1 & 0xFFFFFFFF] + (self.suffix if pair & 1 else "")
        self._follows[pair] = found = self._stay_apart(self.names[pair >> 33], second)
        return found

    def _stay_apart(self, a: str, b: str) -> bool:
        """Whether no merge joins the edges of two tokens before they are complete."""
        limit = float("inf")
        while True:
            if self.parts.get(a + b) == (a, b) and self.rank[a + b] < limit:
                return False
            if a in self.parts and (self.rank[a] > self.rank[b] or b not in self.parts):
                limit, a = self.rank[a], self.parts[a][1]
            elif b in self.parts:
                limit, b = self.rank[b] + 1, self.parts[b][0]
            else:
                return True

    def counts(self, pieces: Iterable[str]) -> dict[str, bytes]:
        """Tokens of the first 1, 2, 3 ... signs of each piece as int32, each prefix encoded as a piece of its own.

        Pieces are taken in order, so that each goes on from the prefix that it
        shares with the one before.
        """
        kinds, known = self.kinds, self._follows
        found: dict[str, bytes] = {}
        # Per length of prefix: number of its last token and its count inside a piece, and starts of unfinished tokens.
        last, inner, open_starts, whole, before = [0], [0], [()], array("i"), ""
        for piece in sorted(pieces):
            shared = 0
            for a, b in zip(before, piece, strict=False):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :], inner[shared + 1 :], open_starts[shared + 1 :], whole[shared:]
            still_open = open_starts[-1]
            for end in range(shared + 1, len(piece) + 1):
                token_inside = count_inside = count_whole = 0
                starts, still_open = (*still_open, end - 1), []
                for start in starts:
                    kind = kinds.get(piece[start:end])
                    if kind is None:
                        continue
                    still_open.append(start)
                    if kind & 1 and not count_inside:
                        pair = (last[start] << 32 | kind >> 2) << 1
                        if not start or (known[pair] if pair in known else self.follows(pair)):
                            token_inside, count_inside = kind >> 2, inner[start] + 1
                    if kind & 2 and not count_whole:
                        pair = (last[start] << 32 | kind >> 2) << 1 | 1
                        if not start or (known[pair] if pair in known else self.follows(pair)):
                            count_whole = inner[start] + 1
                last.append(token_inside)
                inner.append(count_inside)
                open_starts.append(still_open)
                whole.append(count_whole)
            found[piece] = whole.tobytes()
            if piece in _CONTRACTIONS:
                found[piece] = array("i", [whole[0], 2, *whole[2:]]).tobytes()
            before = piece
        return found


class PrefixCounter:
    """Prefix tables for a tokenizers vocabulary (given as its JSON text) that drops white space."""

    def __init__(self, vocabulary: str):
        self.vocabulary = vocabulary
        self._cache: ChunkCache | None = None

    @classmethod
    def from_file(cls, path: str) -> PrefixCounter:
        with open(path, encoding="utf-8") as file:
            return cls(file.read())

    def __getstate__(self) -> dict:
        return {"vocabulary": self.vocabulary, "_cache": None}

    def _words(self) -> ChunkCache:
        if self._cache is None:
            from tokenizers import Tokenizer

            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            tokenizer = Tokenizer.from_str(self.vocabulary)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            described = json.loads(self.vocabulary)
            special = [t["content"] for t in described["added_tokens"]]
            pieces = PieceCounter(described["model"])
            normal = tokenizer.normalizer.normalize_str
            signs = ChunkCache(lambda chars: map(normal, chars))
            widths = ChunkCache(lambda chars: (len(normal(c).encode()) for c in chars))

            def prefix_counts(words: list[str]) -> np.ndarray:
                """Tokens of the first 1, 2, 3 ... characters of each word, word after word."""
                plains = [w.lower() if w.isascii() else normal(w) for w in words]
                whole = {k for k, w in enumerate(words) if any(t in w for t in special)}
                other = [k for k, w in enumerate(words) if not w.isascii() and k not in whole]
                chars, at = signs.values_of(list("".join([words[k] for k in other]))), 0
                for k in other:
                    # Characters that melt together, and special tokens, change what stands
                    # before them, so prefixes can't be cut from such words.
                    if "".join(chars[at : at + len(words[k])]) != plains[k]:
                        whole.add(k)
                    at += len(words[k])
                parts = [[p] if w.isalpha() and w.isascii() else [] for w, p in zip(words, plains, strict=True)]
                mixed = [k for k, own in enumerate(parts) if not own and k not in whole]
                ends = np.cumsum([len(plains[k]) + 1 for k in mixed])
                cut = tokenizer.pre_tokenizer.pre_tokenize_str(" ".join([plains[k] for k in mixed])) if mixed else []
                owners = np.searchsorted(ends, [at for _, (at, _) in cut], "right").tolist()
                for (piece, _), owner in zip(cut, owners, strict=True):
                    parts[mixed[owner]].append(piece)
                for k in whole:
                    parts[k] = []
                known = pieces.counts({piece for own in parts for piece in own})
                tables = [known[piece] for own in parts for piece in own]

                # Signs of a piece count on from the pieces before it in the same word.
                counts = np.frombuffer(b"".join(tables), np.int32)
                sizes = np.fromiter(map(len, tables), np.int64, len(tables)) // 4
                piece_ends = np.append(0, np.cumsum(sizes))
                tokens = np.append(0, np.cumsum(counts[piece_ends[1:] - 1]))
                owned = np.fromiter(map(len, parts), np.int64, len(parts))
                first = np.cumsum(owned) - owned
                counts = counts + np.repeat(tokens[:-1] - np.repeat(tokens[first], owned), sizes)

                # A character is as many signs as it has bytes.
                lengths = np.fromiter(map(len, words), np.int64, len(words))
                signs_each = np.ones(lengths.sum(), np.int64)
                is_other = np.zeros(len(words), bool)
                is_other[other] = True
                signs_each[np.repeat(is_other, lengths)] = widths.values_of(list("".join([words[k] for k in other])))
                starts = np.cumsum(lengths) - lengths
                reached = np.append(0, np.cumsum(signs_each))
                inside = reached[1:] - np.repeat(reached[starts], lengths)
                sign = np.repeat(piece_ends[first], lengths) + inside
                found = np.append(0, counts)[np.where(inside > 0, sign, 0).clip(max=len(counts))]
                for k in whole:
                    prefixes = [words[k][:n] for n in range(1, len(words[k]) + 1)]
                    encoded = tokenizer.encode_batch_fast(prefixes, add_special_tokens=False)
                    found[starts[k] : starts[k] + lengths[k]] = list(map(len, encoded))
                return found

            def runs(words: list[str]) -> Iterator[bytes]:
                """Per word: (length, count) of the last prefix of each run of equal counts."""
                counts = prefix_counts(words)
                sizes = np.fromiter(map(len, words), np.int64, len(words))
                ends = np.cumsum(sizes)
                last = np.append(counts[1:] != counts[:-1], True)[: len(counts)]
                last[ends[sizes > 0] - 1] = True
                length = np.arange(1, len(counts) + 1) - np.repeat(ends - sizes, sizes)
                packed = np.column_stack([length, counts])[last].astype(np.int32).tobytes()
                cuts = (8 * np.append(0, np.cumsum(last))[np.append(0, ends)]).tolist()
                return (packed[a:b] for a, b in pairwise(cuts))

            self._cache = ChunkCache(runs, limit=600_000)
        return self._cache

    def tables(self, texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The prefix table of each text; the new words of about four million characters are counted together."""
        part: list[str] = []
        size = 0
        texts = list(texts)
        for i, text in enumerate(texts):
            part.append(text or "")
            size += len(part[-1])
            if size >= 1 << 22 or i == len(texts) - 1:
                yield from self._tables(part)
                part, size = [], 0

    def _tables(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        bounds, words = [], []
        for text in texts:
            space = np.concatenate([[True], space_mask(code_points(text)), [True]])
            starts = np.flatnonzero(space[:-1] & ~space[1:])
            ends = np.flatnonzero(~space[:-1] & space[1:])
            bounds.append(starts)
            words += [text[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
        found = self._words().values_of(words)
        first = 0
        for text, starts in zip(texts, bounds, strict=True):
            own = found[first : first + len(starts)]
            first += len(starts)
            runs = np.frombuffer(b"".join(own), np.int32).reshape(-1, 2)
            sizes = np.fromiter(map(len, own), np.int64, len(own)) // 8
            last = np.cumsum(sizes) - 1
            before = np.concatenate([[0], np.cumsum(runs[last, 1])])
            lengths = runs[:, 0] + np.repeat(starts, sizes)
            after = np.append(starts, len(text))  # white space adds no tokens
            lengths[last] = after[1:]
            counts = runs[:, 1] + np.repeat(before[:-1], sizes)
            yield np.append(after[:1], lengths).astype(np.int32), np.append([0], counts).astype(np.int32)

    def table(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """(ends, counts): each run of prefixes with equal token counts, by the length of its longest.

        The first run has no tokens; a null or empty text has only the empty prefix.
        """
        return next(self.tables([text]))

    def count(self, text: str, length: int, table: tuple[np.ndarray, np.ndarray]) -> int:
        """Tokens of the first ``length`` characters of ``text``, read from its table."""
        ends, counts = table
        return int(counts[np.searchsorted(ends, min(length, len(text)))])

    def prefixes(self, text: str | Column) -> Column:
        """Struct column (ends array<int>, counts array<int>), the prefix table of a text column."""
        shared = SparkSession.active().sparkContext.broadcast(self)

        @F.pandas_udf("ends array<int>, counts array<int>")
        def prefix_table(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for texts in batches:
                # The tables are larger than the texts, so only those of a few are held at a time.
                for at in range(0, len(texts), TABLES_AT_ONCE):
                    tables = list(shared.value.tables(texts.iloc[at : at + TABLES_AT_ONCE]))
                    yield pd.DataFrame({"ends": [t[0] for t in tables], "counts": [t[1] for t in tables]})

        return prefix_table(text)


def token_count(prefixes: str) -> Column:
    """Tokens of the whole text, from its prefix table."""
    return F.element_at(F.col(prefixes)["counts"], -1).cast("long")


def length_within(prefixes: str, budget: int) -> Column:
    """Characters of the longest prefix that has at most ``budget`` tokens."""
    runs = F.arrays_zip(F.col(prefixes)["ends"].alias("ends"), F.col(prefixes)["counts"].alias("counts"))
    return F.array_max(F.filter(runs, lambda r: r["counts"] <= budget))["ends"]


def count_tokens(docs: DataFrame, counter: PrefixCounter, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over ``limit`` tokens.

    Null and empty texts have neither; rows that repeat an id each get a row.
    """
    counted = docs.select("doc_id", "text", counter.prefixes("text").alias("prefixes"))
    return counted.select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        token_count("prefixes").alias("n_tokens"),
        (token_count("prefixes") > limit).alias("over_limit"),
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Token counts of every document."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(
        spark.read.parquet(table_path(data_dir, "documents")), PrefixCounter.from_file(path)
    )
