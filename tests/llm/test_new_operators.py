"""Conversation repair, fingerprint groups and collocations against brute force,
and on odd inputs.  All rows are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from cardspark.llm import conversation_repair
from cardspark.llm.collocations import MAP_BITS, Words, collocation_report, collocations, merged_slots, packed_slots
from cardspark.llm.conversation_repair import repair_conversations, repair_summaries
from cardspark.llm.fingerprints import fingerprint_groups, fingerprint_report

DOCS = "doc_id long, text string, lang string, node string, print string, n string"
TURNS = "conv_id long, turn long, role string, text string, fault string"


def cheapest_repair(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and edits by trying every edit of every turn: (role initial, fault)."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}

    def with_inserts(best):
        for _ in range(4):
            for state, (cost, edits) in list(best.items()):
                for role in set(follows[state]) & set("ua"):
                    best[role] = min(best.get(role, (99999, "")), (cost + 2, edits + "I"))
        return best

    best = with_inserts({"": (0, "")})
    for initial, fault in turns:
        after = defaultdict(lambda: (99999, ""))
        for state, (cost, edits) in best.items():
            after[state] = min(after[state], (cost + 3, edits + "D"))
            if fault not in ("blank", "duplicate"):
                cost += fault == "truncated"
                for role in follows[state]:
                    if role == initial:
                        after[role] = min(after[role], (cost, edits + "K"))
                    if role in "ua":
                        after[role] = min(after[role], (cost + 2, edits + "R"))
        best = with_inserts(dict(after))
    return min(best[s] for s in ("", "a") if s in best)


@pytest.mark.parametrize("piece", [3, 500])
def test_repairs_are_the_cheapest_also_in_pieces(spark, monkeypatch, piece):
    monkeypatch.setattr(conversation_repair, "PIECE_TURNS", piece)
    rng, rows, want = random.Random(6), [], {}
    for conv in range(60):
        said, turns = set(), []
        for turn in range(rng.randint(1, 14)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool"])
            text = rng.choice(["", " \n", "Same.", f"Text {turn}.", f"Text {turn}!\n", f"cut {turn}"])
            fault = "blank" if not text.strip() else "duplicate" if (role, text) in said else None if text.strip()[-1] in ".!?" else "truncated"
            said.add((role, text))
            turns.append((role[0], fault))
            rows.append((conv, turn, role, text, "x"))
        want[conv] = cheapest_repair(turns)
    edits = repair_conversations(spark.createDataFrame(rows, TURNS).repartition(3))
    got = {r["conv_id"]: (r["cost"], r["audit"]) for r in repair_summaries(edits).collect()}
    assert got == want
    kept = defaultdict(str)
    for r in edits.orderBy("conv_id", "piece", "place").collect():
        kept[r["conv_id"]] += (r["role"] or "")[:1]
    assert all(re.fullmatch("(s?(ua)+)?", roles) for roles in kept.values())


def test_repair_of_odd_conversations(spark):
    rows = [(1, None, None, None, "x"), (1, None, None, None, "x"), (None, 1, "user", "lost.", "x"), (2, 5, "user", "a" * 3_000_000, "x"), (2, 5, "user", "Hi.", "x")]
    got = {r["conv_id"]: (r["gaps"], r["blank"], r["audit"]) for r in repair_summaries(repair_conversations(spark.createDataFrame(rows, TURNS))).collect()}
    assert got == {1: (0, 2, "DD"), 2: (0, 0, "KR")}
    assert repair_summaries(repair_conversations(spark.createDataFrame([], TURNS))).count() == 0


def simple_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_groups_equal_a_comparison_of_all_pairs(spark, scratch):
    rng, texts = random.Random(8), [None, "", " \t", "Ünï ÀB ab", "one two three", "ONE two  three"]
    for _ in range(8):
        base = ["".join(rng.choices("abcdefghij", k=4)) for _ in range(150)]
        for _ in range(30):
            copy = list(base)
            for at in rng.sample(range(150), rng.randint(0, 3)):
                copy[at] = "changed"
            texts.append(" ".join(copy))
    prints = [simple_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for i, x in enumerate(prints):
        for j, y in enumerate(prints[:i]):
            if (x ^ y).bit_count() <= 4 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert 8 < len(set(group)) < len(texts) / 2
    spark.createDataFrame([(i, t, "en", "x", "x", "x") for i, t in enumerate(texts)], DOCS).write.parquet(f"{scratch}/documents.parquet")
    got = fingerprint_report(spark, scratch)
    assert got.columns[:3] == ["doc_id", "fingerprint", "component_id"]
    assert {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"]) for r in got.collect()} == dict(enumerate(zip(prints, group)))


def test_fingerprints_of_repeated_ids_and_no_rows(spark):
    rows = [(1, "a b c d e", "", "", "", ""), (5, "a b c d e", "", "", "", ""), (5, "p q r s t", "", "", "", ""), (7, "p q r s t", "", "", "", ""), (None, "a b c d e", "", "", "", "")]
    got = fingerprint_groups(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"]) for r in got if r["doc_id"]) == [(1, 1), (5, 1), (5, 1), (7, 1)]
    assert [r["component_id"] for r in got if r["doc_id"] is None] == [None]
    assert fingerprint_groups(spark.createDataFrame([], DOCS)).count() == 0


def test_merged_slots_give_those_that_reach_a_count():
    pieces = [np.random.default_rng(i).zipf(1.3, 20_000).astype(np.uint64) * np.uint64(0x9E3779B1) for i in range(4)]

    def full(rows):
        return [x for _, _, slots in rows for x in slots.tolist()]

    def reached(some):
        counts = Counter(int(x) & 0xFFFFFFFF for piece in some for x in piece)
        return sorted(x for x, n in counts.items() if n >= 5)

    listed = sorted((r, False, x) for piece in pieces[:2] for r, x in packed_slots(piece))
    first = list(merged_slots(iter(listed), 5))
    assert full(first) == reached(pieces[:2])
    again = [(r, True, x) for r, x, _ in first] + [(r, False, x) for piece in pieces[2:] for r, x in packed_slots(piece)]
    assert full(merged_slots(iter(sorted(again)), 5)) == reached(pieces)
    assert list(packed_slots(np.empty(0, np.uint64))) == []


def test_collocations_equal_counting_every_phrase(spark, scratch):
    rng, rows = random.Random(2), [(0, None, "en"), (1, "", None), (2, " . ;\n", "en")]
    for i in range(3, 400):
        words = rng.choices(["New", "york", "city", "HALL", "of", "the", "a\tb", "x.", "état,"], k=rng.randint(1, 30))
        rows.append((i, " ".join(["new  york city hall"] * rng.randint(0, 3) + words + ["red herring"] * (i % 3)), rng.choice(["en", "de", None])))
    counts, n = Counter(), Counter()
    for _, text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    inside = {
        (p[0], *p[1 + i:1 + i + k]) for p, f in counts.items() for k in range(2, len(p) - 1) for i in range(len(p) - k)
        if f >= 100 and counts[(p[0], *p[1 + i:1 + i + k])] == f
    }
    scored = defaultdict(list)
    for p, a in counts.items():
        if a >= 100 and len(p) > 2 and p not in inside:
            cuts = [(counts[p[:k + 1]], counts[(p[0], *p[k + 1:])]) for k in range(1, len(p) - 1)]
            left, right = min(cuts, key=lambda c: 1000 * a * n[p[0]] // (c[0] * c[1]))
            scored[p[0]].append((-(1000 * a * n[p[0]] // (left * right)), -a, " ".join(p[1:]).encode(), left, right))
    want = [(lang, i, x[2].decode(), -x[1], x[3], x[4], n[lang], -x[0]) for lang, found in scored.items() for i, x in enumerate(sorted(found), 1)]
    assert len(want) > 20
    spark.createDataFrame([(*r, "x", "x", "x") for r in rows], DOCS).repartition(3).write.parquet(f"{scratch}/documents.parquet")
    assert sorted(tuple(r) for r in collocation_report(spark, scratch).collect()) == sorted(want)
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    assert collocations(docs.limit(0), 10).count() == 0
    assert sorted(tuple(r) for r in collocations(docs, 2).collect()) == sorted(w for w in want if w[1] <= 2)


def test_phrases_are_due_from_when_they_can_be_counted():
    words, every = Words([b"a b c"], ["en"]), np.full(MAP_BITS // 8, 255, np.uint8)
    keys = {length: keys for length, _, keys, _ in words.phrases(every, every)}
    recent, place = np.zeros(MAP_BITS // 8, np.uint8), int(keys[1][0]) % MAP_BITS
    recent[place >> 3] = 1 << (place & 7)
    # The bits of all pairs are old, but until now the first word was not known.
    due = {length: due.tolist() for length, _, _, due in words.phrases(every, recent)}
    assert due[2] == [True, False] and due[3] == [True]
