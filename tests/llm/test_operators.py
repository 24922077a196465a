"""The corpus operators on small made-up rows: plain versions of the same job, round trips, and odd rows."""

import os
import random
import textwrap
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from creditlens.llm import (bpe, chat_windows, decontamination, jaccard_join, language_id, license_scan, line_dedup,
                            quality_rules, token_counts, toxicity)
from creditlens.session import checkpoint_root, ship_package, work_dir

RNG = random.Random(7)
WORDS = ["".join(RNG.choices("abcdefghij", k=RNG.randrange(2, 8))) for _ in range(400)]


def prose(n: int, rng: random.Random = RNG) -> str:
    return " ".join(rng.choices(WORDS, k=n)) + "."


@pytest.fixture(scope="module")
def odd(spark):
    """Null ids and texts, empty and blank texts, repeated rows and ids, and columns with the operators' own names."""
    ship_package(spark)
    rows = [(1, None), (2, ""), (3, " \n "), (4, "one"), (5, prose(80)), (5, prose(80)), (None, prose(70)), (None, None)]
    rows += [rows[4]] * 2 + [(6, "x" * 5000), (7, "é\n" * 300)]
    return spark.createDataFrame([(i, t, "en", 1, 2) for i, t in rows],
                                 "doc_id long, text string, lang string, kept int, node int").cache()


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_bpe_equals_the_tokenizers_library(spark, odd):
    from tokenizers import Tokenizer
    path = vocabulary("byte_bpe_50k.json")
    known, own = Tokenizer.from_file(path), bpe.codec(path)
    parts = ["a", "aa", "the", "e", "  ", "\n", "in", "'s", " ", "<|endoftext|>", "é", "!!", "1", "　", "😀"]
    for _ in range(3000):
        text = "".join(RNG.choices(parts, k=RNG.randrange(40)))
        ids = known.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), "<u4").tolist() == ids
        assert own.decode(np.array(ids)) == known.decode(ids, skip_special_tokens=False)
    encoded = bpe.encode(odd, path)
    back = bpe.decode(encoded.withColumn("was", F.coalesce("text", F.lit(""))), path)
    assert back.count() == odd.count() and back.filter("text != was").count() == 0


def test_encoding_and_decoding_in_one_pass(spark, odd):
    path = vocabulary("byte_bpe_50k.json")
    both = bpe.encode(odd, path, tokens="kept", decoded="node")
    assert both.columns == ["doc_id", "text", "lang", "kept", "node"] and both.count() == odd.count()
    assert both.filter("node != coalesce(text, '')").count() == 0
    assert both.select("doc_id", "kept").exceptAll(bpe.encode(odd, path).select("doc_id", "tokens")).count() == 0


def test_very_long_white_space(spark):
    from tokenizers import Tokenizer
    path, known = vocabulary("byte_bpe_50k.tiktoken"), Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    for text in ("a" + " " * 20000 + "b", "\n" * 20001, "x " + " \n" * 15000 + "y" + "\t" * 12000 + " z", " " * 10000 + "\nq"):
        assert token_counts.token_ids(text, path).tolist() == known.encode(text, add_special_tokens=False).ids
    # far beyond what the pattern can search at once; these turns are made up
    long = spark.createDataFrame([(1, 0, "user", " " * 5_000_000), (1, 1, "assistant", "yes")],
                                 "conv_id long, turn long, role string, text string")
    counted = token_counts.section_tokens(long.filter("turn = 0").withColumnRenamed("conv_id", "doc_id"), path)
    assert counted.first().n_tokens == 5_000_000
    digests = chat_windows.conversation_digests(chat_windows.format_conversations(long, path)).first()
    assert (digests.n_turns, digests.loss_chars) == (2, 3)


def test_section_tokens_add_up(spark, odd):
    path = vocabulary("byte_bpe_50k.tiktoken")
    totals = {k: token_counts.section_tokens(odd, path, k).agg(F.sum("n_tokens")).first()[0] for k in token_counts.RULES}
    whole = sum(token_counts.count_tokens(r.text or "", path) for r in odd.collect())
    assert totals["start"] == totals["end"] == whole and totals["share"] == pytest.approx(whole)
    # a token over characters 0 to 4, sections of one and three of them
    one = token_counts.allocate(*map(np.array, ([0], [4], [0, 1], [1, 4])), "share")
    assert one.tolist() == [0.25, 0.75]
    assert token_counts.section_tokens(odd.limit(0), path).count() == 0


def test_languages(spark, odd):
    rng = random.Random(1)
    made = {k: ["".join(rng.choices(a, k=12)) for _ in range(60)] for k, a in (("x", "abcdefghijklm"), ("y", "nopqrstuvwxyz"))}
    rows = [(i, " ".join(rng.choices(made[k], k=30)), k) for i, k in enumerate("xy" * 100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.learn(docs.filter("doc_id < 100"), rows=40)
    found = language_id.identify(docs.filter("doc_id >= 100"), model)
    assert found.filter("lang_pred != lang").count() == 0 and found.filter("rejected").count() <= 5
    none = language_id.identify(odd, model).filter("text is null or trim(text) = ''")
    assert {(r.lang_pred, r.score, r.rejected) for r in none.collect()} == {("und", 0.0, True)}
    assert language_id.learn(docs.limit(0)) == {}
    unknown = language_id.identify(docs.limit(3), {}).collect()
    assert [(r.lang_pred, r.score, r.rejected) for r in unknown] == [("und", 0.0, True)] * 3


def test_languages_share_dictionaries_by_bytes(spark):
    # letters of three bytes each: every text still has its place in the dictionary
    texts = [chr(0x0905 + i) * 400 for i in range(20)]
    model = language_id.learn(spark.createDataFrame([(t, "x") for t in texts], "text string, lang string"), dictionary_bytes=4000)
    assert {t[0] for t in texts} <= set(model["x"].decode(errors="ignore"))


def test_languages_learn_from_different_texts(spark):
    texts = [f"{w} {i}" for i, w in enumerate(WORDS[:30])]
    # copies make up nearly all of each language
    rows = [(t, "x") for t in texts] + [(texts[0], "x")] * 20000 + [("only this one", "y")] * 20000 + [("or that one", "z")] * 20000
    model = language_id.learn(spark.createDataFrame(rows, "text string, lang string"), rows=20)
    assert list(model) == ["x", "y", "z"]
    assert set(model["x"].decode().split("\n")) == set(texts)
    assert model["y"] == b"only this one" and model["z"] == b"or that one"


def test_similar_groups_equal_brute_force(spark, odd):
    rng, texts = random.Random(3), []
    for size in (3, 30, 60, 60):  # families of near copies; the last ones are just about similar
        first = prose(size, rng).split()
        for k in range(30):
            own = list(first)
            for _ in range(k % 4):
                own[rng.randrange(len(own))] = rng.choice(WORDS)
            texts.append(" ".join(own))
    rows = [(i, t) for i, t in enumerate(texts)] + [(500, None), (501, " "), (502, "a b"), (503, "A  b"), (500, texts[0])]
    found = jaccard_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()

    sets = []
    for _, t in rows:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    parent = list(range(len(rows)))

    def top(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                parent[top(i)] = top(j)
    least = {}
    for i, (d, _) in enumerate(rows):
        least[top(i)] = min(least.get(top(i), d), d)
    want = sorted((d, len(s), least[top(i)]) for i, ((d, _), s) in enumerate(zip(rows, sets, strict=True)))
    assert sorted(map(tuple, found)) == want
    assert jaccard_join.similar_groups(odd).count() == odd.count()
    assert jaccard_join.similar_groups(odd.limit(0)).count() == 0


def tables_left(spark, job: str) -> set:
    """Names of all tables that runs of a job have left in the shared folder, with the run's folder."""
    root = Path(checkpoint_root(spark).removeprefix("file:")) / "creditlens" / job
    return {(p.parent.name, p.name) for p in root.glob("*/*")}


def test_similar_groups_leave_only_what_the_result_reads(spark):
    before = tables_left(spark, "jaccard")
    texts = [prose(60) for _ in range(20)]
    rows = [(i, f"{texts[i % 20]} {i}") for i in range(200)]
    found = jaccard_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {name for _, name in tables_left(spark, "jaccard") - before} == {"rows", "nodes"}
    assert {(r.doc_id, r.component_id) for r in found.collect()} == {(i, i % 20) for i in range(200)}


def test_quality_rules(spark, odd):
    good = "\n".join(prose(12) for _ in range(8))
    menu, shout = "\n".join("a | b | c | d" for _ in range(40)), "BUY!! " * 3 + " ".join(WORDS[:60])
    rows = [(1, good), (2, menu), (3, shout), (4, good + "\nHome | News | Shop | Help")]
    found = {r.doc_id: r for r in quality_rules.apply_quality_rules(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[i].kept for i in (1, 2, 3, 4)] == [True, False, False, True]
    assert found[4].clean_text == good and found[2].n_dup_lines == 39
    assert found[4].n_symbols == 3 and found[2].n_repeat_words == found[2].n_words == 280
    result = quality_rules.apply_quality_rules(odd)
    assert result.count() == odd.count() and result.columns.count("kept") == 1
    assert {r.kept for r in result.filter("text is null or trim(text) = ''").collect()} == {False}


def test_quality_rules_judge_a_line_by_its_length(spark):
    # made-up prose on one line, with phrases and marks that short lines fail for
    phrases = ["read more", "log in", "subscribe", "privacy policy"]
    whole = [f"{prose(40)} They {p} at home. {prose(40)}" for p in phrases]
    whole += [" ".join(f"Il dit « {prose(3)} » puis sort. {prose(12)}" for _ in range(4)),
              " ".join(f"« {w} »" for w in WORDS[:60]) + ".",
              " ".join(f"What?! {prose(20)} a | b." for _ in range(4))]
    cut = ["Read more.", "Please log in to comment.", "This work is licensed under the GNU General Public License, version 3.",
           "Subscribe to our newsletter for weekly updates.", "Home | Latest news | Our shop | Help.", "BUY!! IT!! NOW!! OK."]
    rows = [(i, x) for i, x in enumerate(whole)] + [(100 + i, f"{whole[0]}\n{x}") for i, x in enumerate(cut)]
    found = quality_rules.apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.clean_text for r in found} == {i: whole[0] if i >= 100 else x for i, x in rows}
    assert all(r.kept for r in found)


def test_repeated_runs_with_nearly_equal_hashes(spark):
    # the hashes of both runs begin with the same 38 bits
    text = "x553001 b c p x1125184 b c q x553001 b c r x1125184 b c s"
    found = quality_rules.apply_quality_rules(spark.createDataFrame([(text,)], "text string")).first()
    assert found.n_repeat_words == 12


def test_reordered_benchmark_passages(spark, odd):
    a, b, c = prose(12), prose(12), prose(12)
    items = spark.createDataFrame([(1, f"{a} {b} {c}"), (1, f"{a} {b} {c}"), (2, "too short"), (3, None)], "item_id long, text string")
    rows = [(1, f"{prose(50)} {c}\n{prose(9)} {a.upper()} {prose(50)} {b}"), (2, prose(200)), (3, f"{prose(50)} {a}")]
    found = decontamination.find_contaminated(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert [(r.doc_id, r.item_id, r.coverage, r.n_tiles) for r in found] == [(1, 1, 1.0, 3)]
    assert decontamination.find_contaminated(odd, items).count() == 0
    assert decontamination.find_contaminated(odd, items.limit(0)).count() == 0


def plain_tiles(item, text, min_match):
    """Greedy tiling as defined: look at all pairs of places again for each tile."""
    taken_item, taken_text, tiles = set(), set(), []
    while True:
        best = (0, 0, 0)
        for a in range(len(item)):
            for b in range(len(text)):
                n = 0
                while (a + n < len(item) and b + n < len(text) and item[a + n] == text[b + n]
                       and a + n not in taken_item and b + n not in taken_text):
                    n += 1
                if n > best[2]:
                    best = (a, b, n)
        if best[2] < min_match:
            return tiles
        tiles.append(best)
        taken_item.update(range(best[0], best[0] + best[2]))
        taken_text.update(range(best[1], best[1] + best[2]))


def test_tiles_equal_plain_search():
    rng = np.random.default_rng(6)
    for k in range(150):  # few different words, so that runs overlap and repeat
        item, text = (rng.integers(1, 3 + k % 4, rng.integers(0, 26)).astype(np.uint64) for _ in range(2))
        assert decontamination.tile(item, text, 3) == plain_tiles(item.tolist(), text.tolist(), 3)


def test_tiles_of_a_word_repeated_a_million_times():
    item, text = np.full(100, 7, np.uint64), np.full(1_000_000, 7, np.uint64)
    assert decontamination.tile(item, text, 5) == [(0, 0, 100)]


def test_stock_phrases_lose_no_leak(spark):
    rng, stock = random.Random(8), "for more on this see the notes below"
    items = [(i, f"{stock} {prose(40, rng)}") for i in range(40)] + [(90, stock), (91, f"{stock} {stock} {stock}")]
    docs = [(i, f"{prose(60, rng)} {stock} {prose(60, rng)}") for i in range(60)]
    docs += [(100 + i, f"{prose(30, rng)} {' '.join(t.split()[:w])} {prose(30, rng)}") for i, t in items[:40] for w in (20, 26)]
    found = decontamination.find_contaminated(spark.createDataFrame(docs, "doc_id long, text string"),
                                              spark.createDataFrame(items, "item_id long, text string")).collect()
    want = set()
    for d, text in docs:
        for i, item in items:
            words = item.lower().split()
            if sum(n for *_, n in decontamination.tile(*(np.array([hash(w) % 2**63 for w in x], np.uint64)
                                                         for x in (words, text.lower().split())), 5)) >= 0.5 * len(words):
                want.add((d, i))
    assert {(r.doc_id, r.item_id) for r in found} == want and len(want) > 100


def test_conversations_come_back_from_their_windows(spark):
    ship_package(spark)
    rng = random.Random(5)
    odd_text = ["\\### Assistant: </turn> ok", "", None, "a\\", "### x: y </turn>\n", "\n"]  # made up, with the template's marks
    rows = []
    for conv in (*range(12), None):
        for turn in range(9):
            role = "system" if turn == 0 and conv in (1, 3, 5) else rng.choice(["user", "assistant", None, "a: b"])
            rows.append((conv, turn, role, rng.choice([*odd_text, prose(30, rng)])))
    talks = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    windows = chat_windows.format_conversations(talks, vocabulary("byte_bpe_50k.tiktoken"), budget=150, history=50).collect()
    for conv in {r[0] for r in rows}:
        own = sorted((w for w in windows if w.conv_id == conv), key=lambda w: w.window)
        turns = [t for w in own for t in chat_windows.parse_window(w.text)[w.repeated:]]
        want = [(r or "", x or "") for c, _, r, x in rows if c == conv]
        assert turns == want
        loss = [chat_windows.unescape(w.text[s.start:s.end]) for w in own for s in w.loss]
        assert loss == [x for r, x in want if r == "assistant"]
        for w in own:
            assert w.n_tokens <= 150 or len(chat_windows.parse_window(w.text)) <= 2
    assert chat_windows.format_conversations(talks.limit(0), vocabulary("byte_bpe_50k.tiktoken")).count() == 0


def test_line_index_takes_documents_back(spark, odd):
    shared, other = "this line is in many documents and is long enough", prose(20)
    rows = [(i, f"{prose(9)}\n  {shared.upper()} \n{other if i < 4 else 'end'}") for i in range(7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    index = line_dedup.LineIndex(spark, work_dir(spark, "test-index"))
    index.insert(docs)
    assert {r.doc_id: r.n_dropped for r in index.clean(docs).collect()} == {i: int(i < 6) for i in range(7)}
    index.delete(docs.filter("doc_id = 6"))
    assert {r.doc_id: r.n_dropped for r in index.clean(docs).collect()} == {i: int(i < 5) for i in range(7)}
    index.delete(docs.filter("doc_id >= 4"))  # four are left, under the limit
    again = line_dedup.LineIndex(spark, index.folder)
    assert again.version == 3 and again.clean(docs).filter("n_dropped > 0").count() == 0
    again.insert(docs.filter("doc_id = 5"))
    assert again.clean(docs).filter("n_dropped > 0").count() == 5
    result = again.clean(odd)
    assert result.count() == odd.count() and result.filter("n_dropped > 0 or text is null").count() == 0


def test_lines_are_found_without_filters_too(spark, monkeypatch):
    shared = [prose(12) for _ in range(3)]
    docs = spark.createDataFrame([(i, "\n".join([prose(9), *shared[:i % 4]])) for i in range(40)], "doc_id long, text string")
    results = []
    for most in (line_dedup.MOST_KEYS, 0):  # more keys than the filters take
        monkeypatch.setattr(line_dedup, "MOST_KEYS", most)
        index = line_dedup.LineIndex(spark, work_dir(spark, "test-index"))
        index.insert(docs.filter("doc_id < 20"))
        index.insert(docs.filter("doc_id >= 20"))
        results.append(sorted(map(tuple, index.clean(docs).collect())))
    assert results[0] == results[1] and sum(r[3] for r in results[0]) == 30 + 20 + 10 - 3


def test_cuckoo_filter():
    keys = np.random.default_rng(1).integers(0, 2**63, 6000).astype(np.uint64)
    own = line_dedup.CuckooFilter.empty(4000)
    assert own.insert(keys[:4000]) and own.contains(keys[:4000]).all() and own.contains(keys[4000:]).mean() < 0.01
    own.remove(keys[:2000])
    assert own.contains(keys[2000:4000]).all() and own.contains(keys[:2000]).mean() < 0.01


def test_toxicity_chain(spark, odd):
    rng = random.Random(2)
    rows = []
    for i in range(400):  # made-up insults; the second category needs the first
        first, second = i % 4 == 0, i % 8 == 0
        rows.append((i, prose(40, rng) + " grumblefoot" * first + " snarkwhistle" * second, int(first), int(second)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, rude int, vile int")
    models = toxicity.learn(docs.filter("doc_id < 300"), ["rude", "vile"])
    found = toxicity.score(docs.filter("doc_id >= 300"), models, ["p_rude", "p_vile"])
    assert found.filter("(p_rude > 0.5) != (rude = 1) or (p_vile > 0.5) != (vile = 1)").count() <= 2
    result = toxicity.score(odd, models, ["p_rude", "node"])
    assert result.count() == odd.count() and result.filter("text is null and p_rude > 0.5").count() == 0
    nothing = toxicity.learn(docs.limit(0), ["rude", "vile"])
    assert toxicity.score(odd, nothing, ["p_rude", "p_vile"]).filter("p_rude > 0.01 or p_vile > 0.01").count() == 0


def test_toxicity_is_learnt_from_long_texts(spark):
    rng = random.Random(4)
    # made-up insults near the ends of texts of some 20,000 characters; one text is copied many times
    rows = [(f"{prose(4000, rng)} {'grumblefoot' * (i % 3 == 0)} {prose(9, rng)}", int(i % 3 == 0)) for i in range(90)]
    docs = spark.createDataFrame(rows[:60] + rows[:1] * 500, "text string, rude int")
    models = toxicity.learn(docs, ["rude"], max_rows=60)
    found = toxicity.score(spark.createDataFrame(rows[60:], docs.schema), models, ["p"])
    assert found.filter("(p > 0.5) != (rude = 1)").count() <= 2
    # about 25,000 characters a text: the bound leaves the first few, whole
    assert len(toxicity.learn(docs, ["rude"], max_chars=60_000)) == 1


def test_licenses(spark, odd):
    rows = [(1, f"{prose(30)}\nLicensed under the APACHE license, version 2.0"), (2, prose(60)),
            (3, "Released under\nthe MIT License."), (4, "All rights reserved. " + prose(40))]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id, r.line, r.license) for r in found.collect()) == [(1, 1, "Apache-2.0"), (3, -1, "MIT")]
    assert license_scan.scan_licenses(odd).count() == 0


def test_licenses_over_lines_and_within_paragraphs(spark):
    texts = dict(license_scan.TEXTS[:4])
    wrapped = {k: "Copyright (c) 2020 A. Person\n\n" + "\n".join(f" * {x}" for x in textwrap.wrap(t, 70)) for k, t in texts.items()}
    header = next(t for k, t in license_scan.TEXTS if k == "GPL-3.0")
    rows = [*wrapped.items(), ("GPL-3.0", "\n".join(["#!/bin/sh", "", *(f"# {x}" for x in textwrap.wrap(header, 60)), prose(90)])),
            ("MPL-2.0", f"{prose(40)}\nThis work is subject to the terms of\nthe Mozilla Public License, version 2.0.\n{prose(40)}"),
            ("CC-BY-4.0", f"{prose(40)}\n\n{prose(40)} Licensed under CC BY 4.0. {prose(40)}")]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert sorted((r.doc_id, r.license, r.line) for r in found) == sorted(
        [(k, k, 2) for k in texts] + [("GPL-3.0", "GPL-3.0", 2), ("MPL-2.0", "MPL-2.0", 1), ("CC-BY-4.0", "CC-BY-4.0", 2)])
    two = f"{prose(20)} Released under the MIT License. Released under the BSD 3-Clause License. {prose(20)}"
    found = license_scan.scan_licenses(spark.createDataFrame([(1, two)], "doc_id long, text string")).collect()
    assert sorted((r.line, r.license) for r in found) == [(0, "BSD-3-Clause"), (0, "MIT")]
