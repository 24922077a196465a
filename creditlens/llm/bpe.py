"""Exact byte-level BPE in linear time by backtracking, with decoding through an offset table.

Merging pairs step by step costs more than linear time on long words. Here an
Aho-Corasick automaton finds the longest token that starts at every byte. The
encoder takes these tokens from left to right. A token may follow the one
before it only if merging their joined bytes would give just these two tokens;
this is looked up in a table of compatible pairs, filled as pairs occur. Where
no token fits, the encoder takes the last one back and tries its longest
shorter prefix; places known to lead nowhere are not tried again. The result
equals that of the merges, as only one sequence has compatible pairs throughout.

Decoding copies each token's bytes from one string of all tokens by an offset table.

Words repeat, so the ids of those seen of late are kept, up to a fixed number.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Splits text into the words within which bytes are merged.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+|"
                      r" ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
KEPT_WORDS = 250_000
KEPT_PAIRS = 1_000_000
#: Longer words are encoded anew each time, which bounds the bytes kept.
KEPT_WORD_CHARS = 64


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file.

    Printable bytes stand for themselves; the others, in order, for the letters from 256 on.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Recent(dict):
    """Results of ``make`` for short strings; those not used of late go when there are too many."""

    def __init__(self, make: Callable[[str], bytes]):
        self.make, self.older = make, {}

    def __missing__(self, word: str) -> bytes:
        found = self.older.get(word)
        if found is None:
            found = self.make(word)
        if len(word) <= KEPT_WORD_CHARS:
            if len(self) >= KEPT_WORDS:
                self.older = dict(self)
                self.clear()
            self[word] = found
        return found


def _read(path: str) -> dict:
    with open(path, encoding="utf-8") as f:
        return json.load(f)


class Decoder:
    """The tokens of one vocabulary file as a string of bytes with offsets."""

    def __init__(self, spec: dict):
        letters = _byte_letters()
        texts = {i: bytes(letters[c] for c in t) for t, i in spec["model"]["vocab"].items()}
        texts |= {t["id"]: t["content"].encode() for t in spec.get("added_tokens", [])}
        pieces = [texts.get(i, b"") for i in range(max(texts) + 1)]
        self.offsets = np.concatenate([[0], np.cumsum([len(p) for p in pieces])])
        self.bytes = np.frombuffer(b"".join(pieces), np.uint8)

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are no UTF-8 become replacement characters."""
        out = []
        for at in range(0, len(ids), 1 << 18):  # bounds the index below
            part = ids[at:at + (1 << 18)].astype(np.int64)
            start, length = self.offsets[part], self.offsets[part + 1] - self.offsets[part]
            ends = np.cumsum(length)
            index = np.repeat(start - ends + length, length) + np.arange(ends[-1] if len(ends) else 0)
            out.append(self.bytes[index].tobytes())
        return b"".join(out).decode("utf-8", "replace")


class Codec(Decoder):
    """Encoder and decoder of one vocabulary file."""

    def __init__(self, path: str):
        spec = _read(path)
        super().__init__(spec)
        letters = _byte_letters()
        ids = spec["model"]["vocab"]
        as_bytes = {t: bytes(letters[c] for c in t) for t in ids}
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        size = len(self.offsets) - 1
        self.special = {t: np.uint32(i).astype("<u4").tobytes() for t, i in special.items()}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None

        # rank[id]: when its merge happens (bytes first); halves[id]: the pair that it is merged from
        self.rank, self.halves, self.merged = [-1] * size, [None] * size, {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            whole = ids[left + right]
            self.merged[ids[left], ids[right]] = whole
            if self.halves[whole] is None:
                self.rank[whole], self.halves[whole] = rank, (ids[left], ids[right])

        self.tokens = ahocorasick.Automaton()
        by_bytes = {}
        for t, i in ids.items():
            if self.halves[i] or len(as_bytes[t]) == 1:  # others can't come from merging
                by_bytes[as_bytes[t]] = i
                self.tokens.add_word(as_bytes[t].decode("latin-1"), (len(as_bytes[t]), i))
        self.tokens.make_automaton()
        self.shorter = [-1] * size
        for own, i in by_bytes.items():
            self.shorter[i] = next((by_bytes[own[:k]] for k in range(len(own) - 1, 0, -1) if own[:k] in by_bytes), -1)
        self.compatible: dict[tuple[int, int], bool] = {}
        self.words = Recent(lambda word: array("I", self.encode_word(word.encode())).tobytes())
        self.lengths = np.diff(self.offsets).tolist()

    def _compatible(self, left: int, right: int) -> bool:
        """Whether merging the two tokens' joined bytes leaves these two tokens.

        Undoes their merges from the last to the first. At each step the tokens
        that then touched must not have had a merge that came before the one undone.
        """
        before = len(self.lengths) + len(self.merged)  # the merge undone last
        while True:
            across = self.merged.get((left, right))
            if across is not None:
                rank = self.rank[across]
                # at equal rank the pair further left merges first
                if rank < before or rank == before and not from_left:
                    return False
            a, b = self.rank[left], self.rank[right]
            if a < 0 and b < 0:
                return True
            from_left = a > b  # of two equal merges the left one came first
            before = max(a, b)
            if from_left:
                left = self.halves[left][1]
            else:
                right = self.halves[right][0]

    def encode_word(self, word: bytes) -> list[int]:
        """Token ids of a word, as its merges would give them."""
        longest = [-1] * len(word)
        for end, (length, token) in self.tokens.iter(word.decode("latin-1")):
            longest[end - length + 1] = token  # ends grow, so the longest comes last
        lengths, shorter, compatible = self.lengths, self.shorter, self.compatible
        if len(compatible) > KEPT_PAIRS:
            compatible.clear()
        out: list[int] = []
        dead = bytearray(len(word) + 1)
        at, token, last = 0, longest[0], -1
        while at < len(word):
            while token >= 0:
                end = at + lengths[token]
                if not dead[end]:
                    if last < 0:
                        break
                    fits = compatible.get((last, token))
                    if fits is None:
                        fits = compatible[last, token] = self._compatible(last, token)
                    if fits:
                        break
                token = shorter[token]
            if token >= 0:
                out.append(token)
                at, last = end, token
                token = longest[at] if at < len(word) else -1
            else:
                dead[at] = 1
                token = shorter[out.pop()]
                at -= lengths[last]
                last = out[-1] if out else -1
        return out

    def _plain(self, text: str) -> bytes:
        """Token ids of a text without special tokens."""
        return b"".join(map(self.words.__getitem__, WORDS.findall(text)))

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers.

        Special tokens' strings in the text get the special tokens' ids.
        """
        if self.split_special is None or not self.split_special.search(text):
            return self._plain(text)
        return b"".join(self.special.get(part) or self._plain(part) for part in self.split_special.split(text))


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """The vocabulary's codec; one for each Python worker."""
    return Codec(path)


@lru_cache(maxsize=2)
def decoder(path: str) -> Decoder:
    """The vocabulary's decoder; workers that only decode do without the encoder's tables."""
    return Decoder(_read(path))


def encode(docs: DataFrame, vocabulary: str, text: str = "text", tokens: str = "tokens", decoded: str | None = None) -> DataFrame:
    """Adds ``tokens``, the binary token ids (little-endian, 4 bytes each) of every whole text.

    ``vocabulary`` is the path of a byte-level BPE file in the JSON format of the
    tokenizers library, present on every node. With ``decoded``, a column of that name gets the text decoded
    from the ids, in the same pass. All rows and other columns stay; a column that already has one of these names is
    replaced. A null text has no tokens.
    """
    rest = docs.drop(tokens, *([decoded] if decoded else []))
    kept, schema = rest.columns, rest.withColumn(tokens, F.lit(b"")).schema
    if decoded:
        schema = schema.add(decoded, "string", False)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(vocabulary)
        for batch in batches:
            ids = [own.encode(x.as_py() or "") for x in batch[text]]
            columns = [batch[c] for c in kept] + [pa.array(ids, pa.binary())]
            if decoded:
                columns.append(pa.array((own.decode(np.frombuffer(x, "<u4")) for x in ids), pa.string()))
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.mapInArrow(run, schema)


def decode(encoded: DataFrame, vocabulary: str, tokens: str = "tokens", text: str = "text") -> DataFrame:
    """Replaces or adds ``text``, decoded from binary ``tokens``; null tokens give an empty text."""
    schema = encoded.drop(text).withColumn(text, F.lit("")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = decoder(vocabulary)
        for batch in batches:
            texts = [own.decode(np.frombuffer(x.as_py() or b"", "<u4")) for x in batch[tokens]]
            kept = [c for c in batch.schema.names if c != text]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(texts, pa.string())], [*kept, text])

    return encoded.mapInArrow(run, schema)
