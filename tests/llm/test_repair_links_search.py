"""Conversation repair, fingerprint links and ranked search against brute-force versions over small made-up rows."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import Counter
from itertools import combinations
from math import floor, log

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from gazetteer.llm import conversation_repair as repair
from gazetteer.llm import fingerprint_links as links
from gazetteer.llm import ranked_search as search

random.seed(11)
WORDS = ["".join(random.choices("abcdefgh", k=random.randint(1, 5))) for _ in range(60)]
# Made up: odd texts that real tables hold now and then.
ODD_TEXTS = [None, "", " \n\t\x0b", "one", "one", "É é ß 日本", "a b c", "a b c d e", "x " * 3000, "NO-LIMIT_x9"]


def cheapest(symbols: str) -> tuple[int, str]:
    """Cost and audit by searching whole edit sequences in order of cost, then of their initials."""
    queue, seen = [(0, "", 0, repair.NOTHING)], set()
    while queue:
        cost, audit, i, state = heapq.heappop(queue)
        if i == len(symbols) and state in (repair.NOTHING, repair.ASSISTANT):
            return cost, audit
        if (i, state) in seen:
            continue
        seen.add((i, state))
        inserted = {repair.NOTHING: "u", repair.SYSTEM: "u", repair.USER: "a", repair.ASSISTANT: "u"}[state]
        heapq.heappush(queue, (cost + 3, audit + "I", i, repair.NEXT[state, inserted]))
        if i < len(symbols):
            s, extra = symbols[i], 3 * symbols[i].isupper()
            heapq.heappush(queue, (cost + 4, audit + "D", i + 1, state))
            if s != "x":
                if (state, s.lower()) in repair.NEXT:
                    heapq.heappush(queue, (cost + extra, audit + "K", i + 1, repair.NEXT[state, s.lower()]))
                heapq.heappush(queue, (cost + 3 + extra, audit + "R", i + 1, repair.NEXT[state, inserted]))


def test_repairs_are_the_cheapest_and_first():
    sequences = ["", "x", "s", "a", "uuuu", "suasua"] + ["".join(random.choices("suaoSUAOxuaua", k=random.randint(1, 14))) for _ in range(1500)]
    repairs = repair.cheapest_repairs(sequences)
    assert {s: cheapest(s) for s in sequences} == repairs


def test_frequent_pairs_become_rules():
    short, rules = repair.compressed(["uauauaua"] * 3 + ["s"])
    expand = lambda s: "".join(expand(rules[c]) if c in rules else c for c in s)
    assert rules and [expand(s) for s in short] == ["uauauaua"] * 3 + ["s"] and len(short[0]) < 8


def test_conversations_are_repaired(spark):
    rows = [  # made up: conversations with faults
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
        (2, 0, "user", "Hi."), (2, 3, "user", "Hi."), (2, 4, "assistant", "cut of"),
        (3, None, None, None), (4, 5, "assistant", "Yes. \n"), (4, 5, "user", ""), (4, None, "tool", "A?")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, audit string")
    got = {r.conv_id: r for r in repair.repaired_conversations(turns).collect()}
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    counts = lambda r: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit)
    assert counts(got[1]) == (0, 0, 0, 0, 0, 0, "KKK")
    assert got[1].repaired_sha256 == digest("system:Be kind.", "user:Hi.", "assistant:Hello!")
    assert counts(got[2]) == (2, 0, 1, 1, 1, 7, "KDK")
    assert got[2].repaired_sha256 == digest("user:Hi.", "assistant:cut of")
    assert counts(got[3]) == (0, 1, 0, 0, 0, 4, "D") and got[3].repaired_sha256 == digest()
    assert counts(got[4]) == (0, 1, 0, 0, 1, 7, "RKD") and got[4].repaired_sha256 == digest("user:A?", "assistant:Yes. \n")
    assert repair.repaired_conversations(turns.limit(0)).count() == 0


def simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("chunk", [links.CHUNK, 40])
def test_fingerprints_link_like_all_pairs(spark, monkeypatch, chunk):
    monkeypatch.setattr(links, "CHUNK", chunk)
    base = [" ".join(random.choices(WORDS, k=random.randint(3, 120))) for _ in range(60)]
    near = [" ".join(w if random.random() > 0.01 else "new" for w in t.split()) for t in base * 4]
    texts = ODD_TEXTS + base + near + [base[0].upper()] * 30
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    prints = [simhash(t) for t in texts]
    root = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if (prints[i] ^ prints[j]).bit_count() <= 4 and root[i] != root[j]:
            low, high = sorted((root[i], root[j]))
            root = [low if r == high else r for r in root]
    got = links.linked_components(docs).select("doc_id", links.hex_digits(links.F.col("fingerprint")).alias("f"), "component_id").collect()
    assert {r.doc_id: (r.f, r.component_id) for r in got} == {i: (f"{p:016x}", root[i]) for i, p in enumerate(prints)}
    assert links.linked_components(docs.limit(0)).count() == 0


def test_bit_planes_find_all_close_pairs():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 40)
    prints = np.concatenate([base[rng.integers(0, 40, 600)] ^ sum(1 << int(b) for b in rng.integers(0, 63, d)) for d in range(1, 9)])
    rows = links.pd.DataFrame({"fingerprint": np.unique(prints), "chunk": 0, "across": False, "block": 7})
    own = rows["fingerprint"].to_numpy()
    root = np.arange(len(own))
    for i in range(len(own)):
        close = np.flatnonzero(np.bitwise_count(own ^ own[i]) <= 4)
        root = links.merged_roots(root, np.full(len(close), i), close)
    found = links.spanning_links(rows)
    joined = links.merged_roots(np.arange(len(own)), np.searchsorted(own, found["a"]), np.searchsorted(own, found["b"]))
    assert (joined == root).all()
    assert [len(links.key_masks(n)) for n in (10, 10**7, 10**10, 10**13)] == [5, 15, 35, 70]


def ranking(items: dict, docs: dict, k: int) -> set:
    terms = lambda t: re.findall(search.TERM, re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    read = {i: Counter(terms(t)) for i, t in docs.items()}
    n_docs, total = sum(bool(t) for t in read.values()), sum(t.total() for t in read.values())
    holding = Counter(term for own in read.values() for term in own)
    out = set()
    for item, text in items.items():
        scores = []
        for doc_id, own in read.items():
            m, score = 75 + 25 * own.total() * n_docs // total, 0
            for term in terms(text):
                df, tf = holding[term], own[term]
                if tf:
                    score += floor(1000 * log((2 * n_docs + 2) / (2 * df + 1))) * (1000000000 * tf // (1000 * tf + 12 * m))
            if score > 0:
                scores.append((-score, doc_id))
        out |= {(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.mark.parametrize("rows", [search.SEGMENT_ROWS, 20])
def test_ranking_equals_scoring_every_document(spark, monkeypatch, rows):
    monkeypatch.setattr(search, "SEGMENT_ROWS", rows)
    monkeypatch.setattr(search, "BLOCK", 7)
    common = random.choices(WORDS[:8], k=4000)
    texts = ODD_TEXTS + [" ".join(random.choices(WORDS, k=random.randint(1, 60)) + random.sample(common, 20)) for _ in range(250)]
    docs = dict(enumerate(texts + texts[:40]))
    items = dict(enumerate([None, "", "unseen words", "one One", *(" ".join(random.choices(WORDS, k=12)) for _ in range(25)), texts[30]]))
    frame = lambda rows, name: spark.createDataFrame([(*r, 1) for r in rows.items()], f"{name} long, text string, rank long")
    got = search.ranked(frame(items, "item_id"), frame(docs, "doc_id").repartition(3), k=5).collect()
    assert {tuple(r) for r in got} == ranking(items, docs, 5) and len(got) == len(set(got))
    assert search.ranked(frame(items, "item_id"), frame({}, "doc_id")).count() == 0
    assert search.ranked(frame({}, "item_id"), frame(docs, "doc_id")).count() == 0
