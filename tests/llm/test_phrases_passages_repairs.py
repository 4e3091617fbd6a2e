"""Collocations, benchmark passages and conversation repair against brute force.

All texts and chat turns here are made up for the tests.
"""

from __future__ import annotations

import heapq
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from accessatlas.llm import collocations, contamination, conversation_repair, text_words
from accessatlas.llm.packed_numbers import pack, unpack

WORDS = "on the amber Basin cedar é😀 delta of".split()


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """(doc_id, text, lang, c, f): odd texts, repeated rows, null ids and clashing columns."""
    rng = random.Random(3)
    texts = [None, "", " .,\n", "one", *["".join(rng.choice(WORDS) + rng.choice("  \t   .\n") for _ in range(rng.randrange(1, 90)))
                                         for _ in range(150)]]
    found = [(i if i % 9 else None, text, ("en", "de", None)[i % 3], "c", 1) for i, text in enumerate(texts)]
    return found + found[20:30]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, c string, f int").repartition(3)


def test_packed_numbers_round_trip():
    for numbers in ([], [0], [0, 255, 256], [2**64 - 1, 0, 2**40]):
        assert unpack(pack(np.array(numbers, np.uint64))).tolist() == numbers


def best_phrases(rows: list[tuple], least: int, top: int) -> list[tuple]:
    f, n = Counter(), Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            f.update((lang or "und", tuple(words[i : i + k])) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    phrases = {key: a for key, a in f.items() if len(key[1]) > 1 and a >= least}
    inside = {(lang, part) for (lang, words), a in phrases.items() if len(words) == 3
              for part in (words[:2], words[1:]) if 2 * a >= f[lang, part]}
    scored = defaultdict(list)
    for (lang, words), a in phrases.items():
        if (lang, words) not in inside:
            score, _, left, right = min((10**6 * a * a // (f[lang, words[:k]] * f[lang, words[k:]]), k, f[lang, words[:k]],
                                         f[lang, words[k:]]) for k in range(1, len(words)))
            scored[lang].append((-score, -a, " ".join(words).encode(), left, right))
    return [(lang, rank, phrase.decode(), -a, left, right, n[lang], -score) for lang, found in scored.items()
            for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1)]


@pytest.mark.parametrize("words, entries", [(1_000_000, 4_000_000), (7, 50)])
def test_collocations_equal_brute_force(docs, rows, monkeypatch, words, entries):
    """With one range of words and phrases, and with many."""
    monkeypatch.setattr(collocations, "COUNTED_WORDS", words)
    monkeypatch.setattr(collocations, "MERGED_ENTRIES", entries)
    got = [tuple(r) for r in collocations.collocations(docs, least=4, top=40).collect()]
    assert sorted(got) == sorted(best_phrases(rows, 4, 40)) and got


def test_wide_word_numbers_are_counted_without_loss():
    rng = np.random.default_rng(1)
    for bits in (12, 30):
        words = rng.integers(1, 1 << bits, (50, 3), np.uint64)[rng.integers(0, 50, 4000)]
        rests = words[:, 1] << np.uint64(bits) | words[:, 2]
        q, r, n = collocations._tally(collocations._turn(words[:, 0], rests, bits), rests, np.ones(4000, np.int64), bits)
        got = Counter(dict(zip(zip(collocations._turn(q, r, bits).tolist(), r.tolist()), n.tolist())))
        assert got == Counter(zip(words[:, 0].tolist(), rests.tolist()))


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))


@pytest.mark.parametrize("size, at_once", [(4, 50_000), (10, 3)])
def test_passages_equal_brute_force(spark, docs, rows, monkeypatch, size, at_once):
    monkeypatch.setattr(contamination, "QUERIES_AT_ONCE", at_once)
    texts = [r[1] for r in rows]
    items = [(1, texts[40]), (2, " ".join(texts[50].split()[3:20])), (2, "the amber"), (None, texts[60]), (10, None), (11, "..."),
             (12, "nowhere else"), (13, texts[40])]
    windows = defaultdict(set)
    for item, text in items:
        words = plain_words(text)
        for k in range(max(1, len(words) - size + 1) if words else 0):
            windows[tuple(words[k : k + size])].add(item)
    expected = Counter()
    for doc_id, text, *_ in rows:
        words, hit, found = plain_words(text), set(), set()
        for window, owners in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found |= owners
        expected[doc_id, len(words), len(hit), tuple(sorted(str(i) for i in found if i is not None))] += 1
    table = spark.createDataFrame(items, "item_id long, text string")
    got = contamination.contaminated_documents(docs, table, size).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in got) == expected


def test_words_near_each_other(spark, docs, rows):
    """Each stretch of five words that holds all of the wanted ones lies in a match, and no other word does."""
    wanted = ["cedar", "delta", "of"]
    hashes = text_words.words_of(text_words.pa.array([" ".join(wanted)]), contamination.SEPARATORS).hashes.view(np.int64)
    index = contamination.positional_index(docs.where("doc_id is not null"))
    query = spark.createDataFrame([(7, hashes.tolist())], "item_id long, terms array<long>")
    texts = index.selectExpr("block", "posexplode(texts) AS (text, t)").selectExpr("block", "text", "t.doc_id")
    got = defaultdict(set)
    for r in contamination.matches(index, query, within=5).join(texts, ["block", "text"]).collect():
        got[r.doc_id].update(range(r.start, r.end))
    expected = {}
    for doc_id, text, *_ in rows:
        words = plain_words(text)
        near = {j for k in range(len(words) - 4) if set(wanted) <= set(words[k : k + 5]) for j in range(k, k + 5)}
        if doc_id is not None and near:
            expected[doc_id] = near
    assert got == expected and expected


def cheapest_repair(turns: list[tuple[str, str]], faults: list[str]) -> tuple:
    """By trying edits in order of cost, then of their letters."""
    names, heap, done = {"u": "user", "a": "assistant"}, [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, out = heapq.heappop(heap)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return cost, audit, list(out)
        follow = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        for role in set(follow) & set(names):
            heapq.heappush(heap, (cost + 3, audit + "I", at, role, (*out, (names[role], ""))))
        if at < len(turns):
            (role, text), spoiled = turns[at], 3 * (faults[at] == "truncated")
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, last, out))
            if faults[at] not in ("blank", "duplicate"):
                if role[:1] and role[:1] in follow:
                    heapq.heappush(heap, (cost + spoiled, audit + "K", at + 1, role[:1], (*out, (role, text))))
                for new in set(follow) & set(names):
                    heapq.heappush(heap, (cost + 3 + spoiled, audit + "R", at + 1, new, (*out, (names[new], text))))


def test_repairs_are_the_cheapest(spark):
    rng = random.Random(5)
    rows = [(None if c == 7 else c, rng.choice([None, *range(9)]), rng.choice(["user", "assistant", "system", "tool", None]),
             rng.choice(["Yes.", "No!", "Well", " ", None, "", f"Turn {rng.randrange(9)}."]), "x")
            for c in range(150) for _ in range(rng.randrange(1, 9))]
    rows += [(500, k, "user" if k % 2 else "assistant", f"Long {k}.", "x") for k in range(3000)]
    groups = defaultdict(list)
    for c, turn, role, text, _ in rows:
        groups[c].append((turn is not None, turn or 0, role or " ", " " if text is None else text))
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, no_turn string")
    got = {r.conv_id: r for r in conversation_repair.repair_conversations(df).collect()}
    assert got.keys() == groups.keys()
    for c, found in groups.items():
        found.sort()
        turns, seen, faults = [r[2:] for r in found], set(), []
        for role, text in turns:
            body = text.strip()
            faults.append("blank" if not body else "duplicate" if (role, text) in seen else "" if body[-1] in ".!?" else "truncated")
            seen.add((role, text))
        r, numbers = got[c], {t for known, t, *_ in found if known}
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert r.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        if c != 500:
            assert (r.cost, r.audit, [tuple(t) for t in r.turns]) == cheapest_repair(turns, faults)
    assert (got[500].cost, got[500].audit) == (6, "I" + "K" * 3000 + "I")


def test_empty_tables(spark, docs):
    items = spark.createDataFrame([], "item_id long, text string")
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert collocations.collocations(docs.limit(0)).count() == 0
    assert contamination.contaminated_documents(docs.limit(0), items).count() == 0
    assert {r.n_hit for r in contamination.contaminated_documents(docs, items).collect()} == {0}
    assert conversation_repair.repair_conversations(turns).count() == 0
