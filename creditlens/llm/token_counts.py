"""Tokens of each section of a document, from encoding the whole document once.

Encoding sections on their own gives other tokens at their edges than the
document has. Here a document is encoded once; its tokens' character spans are
joined to the spans of its sections. A token that lies across a section's edge
is allocated by a stated rule:

* ``start``: to the section that holds its first character. Over sections that
  cover the document without overlap, the counts add up to the document's tokens.
* ``end``: to the section that holds its last character.
* ``share``: to each section by the share of the token's characters in it.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Splits text into the words within which bytes are merged.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+|"
           r" ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
LONG_SPACE = regex.compile(r"\p{White_Space}{10000,}+")
RULES = ("start", "end", "share")


@lru_cache(maxsize=2)
def _encoding(ranks_path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding and the bytes in each token; once for each Python worker."""
    with open(ranks_path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    lengths[list(ranks.values())] = [len(token) for token in ranks]
    return tiktoken.Encoding("sections", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), lengths


def token_ids(text: str, ranks_path: str) -> np.ndarray:
    """Token ids of a whole text.

    The pattern's search gives up on very long white space, so that is encoded on its own: all of it
    but the last character, which goes with what follows.
    """
    encoding, found, at = _encoding(ranks_path)[0], [], 0
    for space in LONG_SPACE.finditer(text):
        end = space.end() - (space.end() < len(text))
        found.append(encoding.encode_to_numpy(text[at:space.start()], disallowed_special=()))
        found.append(np.array(encoding._encode_single_piece(text[space.start():end]), np.uint32))
        at = end
    found.append(encoding.encode_to_numpy(text[at:], disallowed_special=()))
    return np.concatenate(found)


def count_tokens(text: str, ranks_path: str) -> int:
    """Tokens of a whole text."""
    return len(token_ids(text, ranks_path))


def token_spans(text: str, ranks_path: str) -> tuple[np.ndarray, np.ndarray]:
    """First character and end of every token. Tokens that split a character's bytes share it."""
    ends = np.cumsum(_encoding(ranks_path)[1][token_ids(text, ranks_path)])
    if len(text) == (ends[-1] if len(ends) else 0):
        return np.concatenate([[0], ends[:-1]]) if len(ends) else ends, ends
    begun = np.cumsum((np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80)  # characters up to each byte
    starts = np.concatenate([[0], ends[:-1]])
    return begun[starts] - 1, begun[ends - 1]


def allocate(starts: np.ndarray, ends: np.ndarray, first: np.ndarray, last: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each section ``[first, last)``, by the rule; sections may overlap or leave gaps."""
    if not len(starts):
        return np.zeros(len(first))
    if rule == "start":
        return np.maximum(0, np.searchsorted(starts, last) - np.searchsorted(starts, first)).astype(float)
    if rule == "end":
        return np.maximum(0, np.searchsorted(ends, last, "right") - np.searchsorted(ends, first, "right")).astype(float)
    # tokens up to each character; those that share a character count there together
    edges, at = np.unique(np.concatenate([[0], ends]), return_index=True)
    done = np.append(at[1:], len(ends) + 1) - 1
    return np.interp(last, edges, done) - np.interp(first, edges, done)


def line_sections(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Spans of a text's lines, each with its line feed; an empty text has one empty line."""
    lengths = np.array([len(x) + 1 for x in text.split("\n")])
    lengths[-1] -= 1
    ends = np.cumsum(lengths)
    return ends - lengths, ends


def section_tokens(docs: DataFrame, ranks_path: str, rule: str = "start", sections: str | None = None,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Token count of every section of every document.

    ``ranks_path`` is a vocabulary file of byte-level BPE ranks, present on every
    node. ``sections`` names an array column of structs whose first two fields are
    a span's first character and end; without it, a document's lines are its
    sections. Returns (doc_id, section, start, end, n_tokens), sections numbered
    from 0 in the order given. Rows are treated one by one, so repeated ids and
    repeated texts give repeated results. A null text counts as empty; null
    sections and spans with a null give no rows. Other columns are not read.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    kept = docs.select(doc_id, text, *([sections] if sections else []))
    schema = T.StructType([T.StructField("doc_id", docs.schema[doc_id].dataType),
                           *(T.StructField(n, T.LongType()) for n in ("section", "start", "end")),
                           T.StructField("n_tokens", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for i, value in enumerate(batch.column(1)):
                own = value.as_py() or ""
                if sections:
                    spans = [tuple(s.values())[:2] for s in batch.column(2)[i].as_py() or [] if s]
                    spans = np.array([s for s in spans if None not in s], np.int64).reshape(-1, 2)
                    first, last = spans[:, 0], spans[:, 1]
                else:
                    first, last = line_sections(own)
                counts = allocate(*token_spans(own, ranks_path), first, last, rule)
                rows.append(np.full(len(first), i))
                found.append((np.arange(len(first)), first, last, counts))
            if found:
                columns = [pa.array(np.concatenate(c)) for c in zip(*found, strict=True)]
                ids = batch.column(0).take(pa.array(np.concatenate(rows)))
                yield pa.RecordBatch.from_arrays([ids, *columns], schema.names)

    return kept.mapInArrow(run, schema)
