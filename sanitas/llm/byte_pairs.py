"""Encodes texts as the token ids of a byte-pair vocabulary, and decodes them.

Merging pairs one by one is slow, so the tokens of a word are guessed and then verified.
Each word is cut into the longest tokens that fit, from left to right. A sequence of tokens
is what exact merging gives if, and only if, no two neighbours would have merged across
their border at some step; that is checked for all neighbours of many words at once. Only
words that fail are merged exactly. Words are split and encoded once while a task remembers
them.
"""

from __future__ import annotations

import json
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from sanitas.llm.repeats import _steps

#: How a byte-level vocabulary splits text into words.
WORDS = regex.compile(r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Words that a task remembers, at some 200 bytes each.
REMEMBERED = 500_000
_NONE = 1 << 40
_NEVER = np.int64(_NONE)


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in the file: printable bytes for themselves, the
    others for the letters from 256 on, in order."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairs:
    """A byte-level vocabulary from the content of its JSON file."""

    def __init__(self, file: bytes):
        spec, letters = json.loads(file), _byte_letters()
        if spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["pre_tokenizer"]["add_prefix_space"]:
            raise ValueError("only plain byte-level vocabularies are supported")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError("special tokens that take in their surroundings are not supported")
        ids, merges = spec["model"]["vocab"], [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.text = {i: bytes(map(letters.__getitem__, t)) for t, i in ids.items() if t not in self.special}
        self.text |= {i: t.encode() for t, i in self.special.items()}
        marks = sorted(map(regex.escape, self.special), key=len, reverse=True)
        self.marks = regex.compile(f"({'|'.join(marks)})") if marks else None

        # Merge k makes the token made[k] of left[k] and right[k]; born is the k of a token.
        self.left, self.right = (np.array([ids[m[side]] for m in merges], np.int64) for side in (0, 1))
        made = np.array([ids[a + b] for a, b in merges], np.int64)
        self.born = np.full(max(self.text) + 1, -1, np.int64)
        self.born[made[::-1]] = np.arange(len(made))[::-1]
        pairs = self.left << 32 | self.right
        self.order = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.order]
        self.steps = {pair: k for k, pair in reversed([*enumerate(zip(self.left.tolist(), self.right.tolist()))])}
        self.made = made.tolist()

        # A token that exact merging of its own bytes doesn't give is never part of a result.
        whole = self.apart(self.left, self.right, np.arange(len(made)))
        sound = np.ones(len(self.born), bool)
        for k, (a, b, c) in enumerate(zip(self.left, self.right, made)):
            sound[c] = whole[k] and sound[a] and sound[b]
        self.tokens = {t: i for i, t in self.text.items() if i not in self.special.values() and sound[i]}
        # How long tokens get that start with these three bytes.
        self.reach: dict[bytes, int] = {}
        for token in self.tokens:
            self.reach[token[:3]] = max(len(token), self.reach.get(token[:3], 0))
        self.known: dict[str, bytes] = {}
        self.usual: set[str] = set()
        self._forget()

    def _forget(self) -> None:
        self.known = {t: i.to_bytes(4, "little") for t, i in self.special.items()}

    def _step(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The merge that joins a and b, _NEVER if none does."""
        if not len(self.pairs):
            return np.full(len(a), _NEVER)
        key = a << 32 | b
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.order[at], _NEVER)

    def apart(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """Whether no merge crosses the border of tokens a and b, before merge ``until``.

        Going back in time, the younger token of the two at the border is undone, so all
        pairs are seen that ever met there, with the merges that ended each side."""
        a, b, result = a.copy(), b.copy(), np.ones(len(a), bool)
        end_a = np.full(len(a), _NEVER) if until is None else until.copy()
        end_b, open_ = end_a.copy(), np.arange(len(a))
        while len(open_):
            x, y = a[open_], b[open_]
            met = self._step(x, y)
            # Of equal pairs that overlap, the left one is merged.
            crossed = (met < end_a[open_]) & (met <= end_b[open_])
            result[open_[crossed]] = False
            young = self.born[x] > self.born[y]
            more = ~crossed & ((self.born[x] >= 0) | (self.born[y] >= 0))
            i, j = open_[more & young], open_[more & ~young]
            end_a[i], end_b[j] = self.born[a[i]], self.born[b[j]]
            a[i], b[j] = self.right[end_a[i]], self.left[end_b[j]]
            open_ = open_[more]
        return result

    def merged(self, word: bytes) -> list[int]:
        """Exact merging: always the earliest merge of the vocabulary, from left to right."""
        ids = [self.tokens[word[i:i + 1]] for i in range(len(word))]
        if len(ids) > 100:
            return self._merged_long(ids)
        step = self.steps.get
        steps = [step(pair, _NONE) for pair in zip(ids, ids[1:])]
        while steps and (first := min(steps)) < _NONE:
            i = steps.index(first)
            ids[i:i + 2] = [self.made[first]]
            del steps[i]
            if i:
                steps[i - 1] = step((ids[i - 1], ids[i]), _NONE)
            if i < len(steps):
                steps[i] = step((ids[i], ids[i + 1]), _NONE)
        return ids

    def _merged_long(self, ids: list[int | None]) -> list[int]:
        """The same in a time that hardly grows faster than the word."""
        after, before = [*range(1, len(ids)), -1], [-1, *range(len(ids) - 1)]
        heap = [(self.steps[pair], i, *pair) for i, pair in enumerate(zip(ids, ids[1:])) if pair in self.steps]
        heapify(heap)
        while heap:
            step, i, a, b = heappop(heap)
            j = after[i]
            if ids[i] != a or j < 0 or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = self.made[step], None, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for p, q in ((before[i], i), (i, after[i])):
                if p >= 0 and q >= 0 and (pair := (ids[p], ids[q])) in self.steps:
                    heappush(heap, (self.steps[pair], p, *pair))
        return [i for i in ids if i is not None]

    def _longest_first(self, word: bytes) -> list[int]:
        out, at, size, tokens = [], 0, len(word), self.tokens
        while at < size:
            end = min(size, at + self.reach.get(word[at:at + 3], 2))
            while (token := tokens.get(word[at:end])) is None:
                end -= 1
            out.append(token)
            at = end
        return out

    def _learn(self, words: list[str]) -> None:
        texts = [w.encode() for w in words]
        guessed = [[t] if (t := self.tokens.get(w)) is not None else self._longest_first(w) for w in texts]
        flat = np.array([i for g in guessed for i in g], np.int64)
        ends = np.cumsum([len(g) for g in guessed])
        inner = np.ones(max(len(flat) - 1, 0), bool)
        inner[ends[:-1] - 1] = False
        border = np.flatnonzero(inner)
        wrong = border[~self.apart(flat[border], flat[border + 1])]
        for w in np.unique(np.searchsorted(ends, wrong, "right")).tolist():
            guessed[w] = self.merged(texts[w])
        packed, at = np.array([i for g in guessed for i in g], "<u4").tobytes(), 0
        for word, ids in zip(words, guessed):
            self.known[word] = packed[at:at + 4 * len(ids)]
            at += 4 * len(ids)

    def words(self, text: str) -> list[str]:
        """The words of ``text`` and its special tokens."""
        parts = self.marks.split(text) if self.marks else [text]
        return [w for k, part in enumerate(parts) for w in ([part] if k % 2 else self._split(part))]

    def _split(self, text: str) -> list[str]:
        if not text.isascii() and (new := set(text) - self.usual):
            # The tokenizers library doesn't know the newest letters and digits as such.
            from tokenizers import pre_tokenizers

            split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
            self.usual |= {c for c in new if len(WORDS.findall("!" + c)) == len(split("!" + c))}
            if not new <= self.usual:
                return [text[a:b] for _, (a, b) in split(text)]
        return WORDS.findall(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, four bytes each, low byte first."""
        if len(self.known) > REMEMBERED:
            self._forget()
        split = [self.words(t) for t in texts]
        if new := list(set().union(*split) - self.known.keys()):
            self._learn(new)
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def decode(self, ids: bytes) -> str:
        """The text of ids as ``encode`` gives them; unknown ids have none."""
        found = map(self.text.get, np.frombuffer(ids, "<u4").tolist())
        return b"".join([t for t in found if t]).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _loaded(file: bytes) -> BytePairs:
    return BytePairs(file)


def encode_texts(docs: DataFrame, tokenizer: bytes) -> DataFrame:
    """The token ids of every text: doc_id, n_tokens and ids (binary: unsigned 32-bit
    integers, low byte first).

    ``docs`` has doc_id and text; other columns are ignored. ``tokenizer`` is the content of
    a byte-level tokenizer file. Its special tokens count as such where a text has them; none
    are added. A null text is empty, and an empty one has no ids. Rows that repeat stay."""
    file = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches):
        pairs = _loaded(file.value)
        for batch in batches:
            ids = [i for _, texts in _steps(batch) for i in pairs.encode([t.decode("utf-8", "replace") for t in texts])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())],
                                             ["doc_id", "n_tokens", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, n_tokens long, ids binary")


def decode_ids(encoded: DataFrame, tokenizer: bytes) -> DataFrame:
    """``encoded`` with ``decoded``, the text of its column ids (as ``encode_texts`` writes
    them), special tokens included; null where ids is null. A column ``decoded`` that is
    there already is replaced."""
    encoded = encoded.drop("decoded")
    file = encoded.sparkSession.sparkContext.broadcast(tokenizer)
    schema = T.StructType([*encoded.schema.fields, T.StructField("decoded", T.StringType())])

    def decode(batches):
        pairs = _loaded(file.value)
        for batch in batches:
            texts = [None if i is None else pairs.decode(i) for i in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decode, schema)
