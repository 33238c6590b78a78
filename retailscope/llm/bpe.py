"""BPE encoding over a trie of distinct words, and decoding.

For tokenizer files whose BPE marks word ends with a suffix. The encoding of a
prefix is fixed by its last token: the one suffix of the prefix that is a token
and may follow the last token of what stands before it. New words are sorted, so
that going through them is a depth-first walk of their trie: a stack holds the
last token of every prefix of the current word, and a word starts from the
states of the prefix that it shares with the word before it.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from retailscope.llm.arrow import text_chunks, with_columns
from retailscope.llm.text import read_table

#: Distinct runs of characters that a task remembers before it starts afresh.
REMEMBERED = 400_000


def _byte_characters() -> list[str]:
    """The character that stands for each byte: printable ones for themselves, others from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    shifted = iter(range(256, 512))
    return [chr(b if b in plain else next(shifted)) for b in range(256)]


class WordTrieEncoder:
    """Encodes texts as the tokenizer file says, without adding special tokens."""

    def __init__(self, definition: str):
        file = json.loads(definition)
        model = file["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.end = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.word = regex.compile(file["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.bytes = _byte_characters()
        self.ranks: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}  # token: its two halves and the rank of their merge
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            a, b = self.vocab[left], self.vocab[right]
            self.ranks[a, b] = rank
            self.parts[self.vocab[left + right]] = (a, b, rank)
        self.follows: dict[int, bool] = {}
        self.forget()

    def forget(self) -> None:
        """Starts with no known words; results do not depend on what is known."""
        self.tokens: dict[str, tuple[int, ...]] = {}
        self.index: dict[str, int] = {}
        self.ids, self.starts = array("i"), array("q", [0])

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The pieces of a token that once stood at its right (1) or left (0) edge, and the rank that used each up."""
        pieces, until = [], float("inf")
        while True:
            pieces.append((token, until))
            if token not in self.parts:
                return pieces
            until, token = self.parts[token][2], self.parts[token][side]

    def may_follow(self, left: int, right: int) -> bool:
        """Whether no merge joins the two tokens' pieces while both are still there."""
        return not any(
            (rank := self.ranks.get((a, b))) is not None and rank < a_until and rank <= b_until
            for a, a_until in self._edge(left, 1)
            for b, b_until in self._edge(right, 0)
        )

    def walk_trie(self, words: set[str]) -> None:
        """Walks the trie of new words depth first and keeps each word's tokens."""
        vocab, follows = self.vocab, self.follows
        last: list[tuple[int, int]] = []  # for each prefix of the current word: its last token, and where that starts

        def step(name: str, end: int, suffix: str) -> tuple[int, int]:
            for start in range(end - 1, -1, -1):
                token = vocab.get(name[start:end] + suffix)
                if token is None:
                    continue
                if not start:
                    return token, 0
                pair = last[start - 1][0] << 32 | token
                fits = follows.get(pair)
                if fits is None:
                    fits = follows[pair] = self.may_follow(pair >> 32, token)
                if fits:
                    return token, start
            raise ValueError(f"no token ends the word {name!r}")

        spelled = sorted((("".join([self.bytes[b] for b in w.encode("utf-8", "surrogatepass")]), w) for w in words))
        before = ""
        for name, word in spelled:
            shared = 0
            limit = min(len(last), len(name) - 1)
            while shared < limit and name[shared] == before[shared]:
                shared += 1
            del last[shared:]
            for end in range(shared + 1, len(name)):
                last.append(step(name, end, ""))
            token, start = step(name, len(name), self.end)
            tokens = [token]
            while start:
                token, start = last[start - 1]
                tokens.append(token)
            self.tokens[word] = tuple(tokens[::-1])
            before = name

    def _words(self, run: str) -> list[str | int]:
        """The words in a run without ASCII white space; special tokens as their ids."""
        if self.specials and "<" in run and self.specials.search(run):
            parts = self.specials.split(run)
            return [w for p in parts for w in ([self.special[p]] if p in self.special else self._words(p))]
        # The final form of sigma is not used in the vocabulary's lower case.
        return self.word.findall(unicodedata.normalize("NFC", run).replace("Σ", "σ").lower())

    def learn(self, runs: list[str]) -> None:
        split = [self._words(run) for run in runs]
        self.walk_trie({w for s in split for w in s if isinstance(w, str)}.difference(self.tokens))
        for run, found in zip(runs, split):
            self.index[run] = len(self.starts) - 1
            for w in found:
                self.ids.extend(self.tokens[w] if isinstance(w, str) else (w,))
            self.starts.append(len(self.ids))

    def encode(self, texts: list[str]) -> pa.ListArray:
        split = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        runs = split.flatten().dictionary_encode()
        distinct = runs.dictionary.to_pylist()
        if len(self.index) > REMEMBERED:
            self.forget()
        self.learn([r for r in distinct if r not in self.index])
        known = np.fromiter(map(self.index.__getitem__, distinct), np.int64, len(distinct))
        at = known[runs.indices.to_numpy()]
        starts = np.array(self.starts)
        sizes = starts[at + 1] - starts[at]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        flat = np.arange(ends[-1]) - np.repeat(ends[:-1] - starts[at], sizes)
        return pa.ListArray.from_arrays(
            pa.array(ends[split.offsets.to_numpy()].astype(np.int32)), pa.array(np.array(self.ids)[flat])
        )


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """A tokenizer file's content; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode(documents: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Adds ``tokens``, the ids of the whole text; ``tokenizer`` is the content of a tokenizer file.

    Null and empty texts get an empty array. Strings of special tokens in a text
    become those tokens. A column named tokens is replaced; others stay.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)  # a vocabulary of fixed size

    def run(batches):
        encoder = WordTrieEncoder(shared.value)
        for batch, texts in text_chunks(batches, text):
            yield batch, [encoder.encode(texts)]

    return with_columns(documents, {"tokens": ArrayType(IntegerType(), True)}, run)


def decode(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Adds ``decoded``: the tokens' strings, special ones included, joined by spaces. Null stays null."""
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches):
        file = json.loads(shared.value)
        ids = file["model"]["vocab"] | {t["content"]: t["id"] for t in file["added_tokens"]}
        names = [""] * (max(ids.values()) + 1)
        for name, i in ids.items():
            names[i] = name
        names = pa.array(names)
        for whole in batches:
            for start in range(0, len(whole), 1000):
                batch = whole.slice(start, 1000)
                tokens = batch.column(batch.schema.get_field_index("tokens"))
                said = pa.ListArray.from_arrays(_offsets(tokens), names.take(tokens.flatten()))
                yield batch, [pc.if_else(pc.is_null(tokens), None, pc.binary_join(said, " "))]

    return with_columns(documents, {"decoded": StringType()}, run)


def _offsets(lists: pa.ListArray) -> pa.Array:
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    return pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))


def ids_text(tokens: Column) -> Column:
    """Decimal ids joined by single spaces."""
    return F.array_join(tokens.cast("array<string>"), " ")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count, and digests of the ids and of the decoded text, of every document."""
    tokenizer = read_tokenizer("word_bpe_49k.json")
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    tokens = encode(documents, tokenizer).drop("text")
    return decode(tokens, tokenizer).select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(ids_text(F.col("tokens")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
