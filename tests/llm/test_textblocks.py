"""Word, shingle and line hashes against plain string operations."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from creditlens.llm import textblocks

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def texts(seed: int, n: int = 60) -> list:
    rng = random.Random(seed)
    parts = ["a", "A", "b", "ab", " ", "\n", "\t", "é", "\x00", "É", " ", "\n\n", " b a "]
    made = ["".join(rng.choices(parts, k=rng.randrange(0, 40))) for _ in range(n)]
    return [None, "", *made, None, "x" * 50, "x " * 40, ""]


def same_partition(hashes, values) -> None:
    """Equal hashes exactly where the values are equal."""
    pairs = set(zip(map(int, hashes), values, strict=True))
    assert len(pairs) == len({h for h, _ in pairs}) == len({v for _, v in pairs})


@pytest.mark.parametrize("block", [16, 1 << 20])
@pytest.mark.parametrize("seed", range(4))
def test_words_shingles_and_lines(monkeypatch, block, seed):
    monkeypatch.setattr(textblocks, "BLOCK_BYTES", block)
    rows = texts(seed)
    column = pa.array(["before", *rows, "after"], pa.string())[1:-1]  # with an offset
    split = [WORD.findall((x or "").translate(LOWER)) for x in rows]
    hashes, bounds = textblocks.word_hashes(column)
    assert np.diff(bounds).tolist() == [len(x) for x in split]
    same_partition(hashes, [w for x in split for w in x])

    runs = [[tuple(x[i:i + 3]) for i in range(max(1, len(x) - 2))] if x else [] for x in split]
    got, at = textblocks.shingles(hashes, bounds, 3)
    assert np.diff(at).tolist() == [len(x) for x in runs]
    same_partition(got, [r for x in runs for r in x])

    lines = [[y.strip(" \t\n\x0b\x0c\r").translate(LOWER) for y in (x or "").split("\n")] for x in rows]
    first, second, length, at = textblocks.line_keys(column)
    assert np.diff(at).tolist() == [len(x) for x in lines]
    flat = [y for x in lines for y in x]
    assert length.tolist() == [len(y) for y in flat]
    same_partition(first, flat)
    same_partition(second, flat)


def test_empty_column():
    column = pa.array([], pa.string())
    assert textblocks.word_hashes(column)[1].tolist() == [0]
    assert textblocks.line_keys(column)[3].tolist() == [0]


@pytest.mark.parametrize("block", [16, 1 << 20])
def test_shingles_come_in_blocks_of_whole_rows(monkeypatch, block):
    column = pa.array(texts(9))
    hashes, bounds = textblocks.shingles(*textblocks.word_hashes(column), 3)
    monkeypatch.setattr(textblocks, "BLOCK_BYTES", block)
    found = list(textblocks.shingle_blocks(column, 3))
    assert len(found) == 1 if block > 16 else len(found) > 20
    assert np.array_equal(np.concatenate([h for h, _ in found]), hashes)
    assert np.array_equal(np.concatenate([np.diff(b) for _, b in found]), np.diff(bounds))
