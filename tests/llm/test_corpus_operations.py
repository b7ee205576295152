"""Each corpus operation against a brute-force version over small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from gazetteer.llm import (chat_formatting, components, exact_dedup, near_duplicates, nearest_vectors, page_text,
                           sharding, source_mixing, subword_codec, token_counts, toxicity)
from gazetteer.session import new_store

DOCS = "doc_id long, text string, source string, copies string, slot string, known string"
random.seed(5)
VOCABULARY = ["".join(random.choices("abcdefghij", k=random.randint(2, 7))) for _ in range(300)]
# Made up: odd texts that real tables hold now and then.
ODD_TEXTS = [None, "", " ", "\n\t", "one", "a" * 3000, "Ünï 日本語 \U0001F600 ՘", "</s> <|endoftext|> <s>", "x " * 500]


def prose(n: int) -> str:
    return " ".join(random.choices(VOCABULARY, k=n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    base = [prose(random.randint(5, 80)) for _ in range(40)]
    near = [t.replace(t.split()[3], "changed", 1) for t in base for _ in range(2)]
    return dict(enumerate(ODD_TEXTS + base + base[:10] * 3 + near + [base[0].upper()] * 2))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 11 == 0 else f"s{i % 3}", "a", "b", "c") for i, t in texts.items()]
    return spark.createDataFrame(rows, DOCS).repartition(5)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="module")
def tokenizers_dir() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def test_chat_examples_read_back(spark):
    marks = "</s>[INST] ok [/INST] <\\s> [\\\\/INST]"  # made up: a text of control strings
    rows = [(1, 0, "system", "be kind"), (1, 1, "user", marks), (1, 2, "assistant", marks), (1, 3, "user", None),
            (1, 4, "assistant", "bye"), (1, 5, "user", "more"), (2, 0, "user", "alone"), (3, None, None, None),
            (4, 0, "assistant", ""), (4, 0, "assistant", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    examples = chat_formatting.reply_examples(turns)
    assert Counter(r.conv_id for r in examples.collect()) == {1: 3, 2: 1, 3: 1, 4: 2}
    for r in chat_formatting.conversation_digests(examples).collect():
        own = [x for x in rows if x[0] == r.conv_id]
        whole = "".join(f"{x[2] or ''}\n{x[3] or ''}\n" for x in own)
        loss = "".join(x[3] or "" for x in own if x[2] == "assistant")
        assert r.n_turns == len(own) and r.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert r.loss_chars == len(loss) and r.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert chat_formatting.reply_examples(turns.limit(0)).count() == 0


def test_token_counts_equal_the_library(docs, no_docs, texts, tokenizers_dir):
    import sentencepiece

    path = os.path.join(tokenizers_dir, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for r in token_counts.with_token_count(docs, path).collect():
        assert r.n_tokens == len(library.encode(texts[r.doc_id] or "")), repr(texts[r.doc_id])[:80]
    assert token_counts.with_token_count(no_docs, path).count() == 0


def test_codec_equals_the_library(docs, texts, tokenizers_dir):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for r in subword_codec.encoded_digests(docs, path).collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        back = library.decode(ids, skip_special_tokens=False)
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(back.encode()).hexdigest()


def test_exact_dedup_keeps_the_largest_id(docs, no_docs, texts):
    lower = lambda t: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "")
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[lower(t)].append(i)
    rows = exact_dedup.repeated_documents(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        same = groups[lower(texts[r.doc_id])]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), r.doc_id == max(same))
    assert exact_dedup.without_copies(docs).count() == len(groups)
    assert exact_dedup.repeated_documents(no_docs).count() == 0


def test_texts_new_to_the_index_are_grouped_apart(docs):
    digests = exact_dedup.document_digests(docs)
    index = exact_dedup.build_index(exact_dedup.grouped(digests.filter("doc_id < 60")))
    rows = {r.doc_id: r for r in exact_dedup.deduplicated(digests, index).collect()}
    by_digest = defaultdict(list)
    for r in rows.values():
        by_digest[bytes(r.digest)].append(r.doc_id)
    for same in by_digest.values():
        known = [i for i in same if i < 60]
        assert {rows[i].keep_id for i in same} == {max(known or same)}


@pytest.mark.parametrize("n", [1, 2, 7, 5000])
def test_perfect_hash_fills_every_slot_once(n):
    rng = np.random.default_rng(n)
    a, b = rng.integers(0, exact_dedup.PRIME, (2, n))
    seeds, slots = exact_dedup.perfect_seeds(rng.integers(0, n // 4 + 1, n), a, b)
    assert sorted(slots) == list(range(n))
    assert all(s == (-k - 1 if k < 0 else exact_dedup._slot(x, y, k, n)) for s, k, x, y in zip(slots, seeds, a, b))


def test_similarity_join_finds_all_links(docs, no_docs, texts):
    sets = {i: set(near_duplicates.shingles(t or "").tolist()) for i, t in texts.items()}
    links, group = Counter(), {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                links.update((i, j))
                low, high = sorted((root(i), root(j)))
                group[high] = low
    rows = near_duplicates.similarity_join(docs).collect()
    assert {r.doc_id: r.n_links for r in rows} == {i: links[i] for i in sets}
    assert {r.doc_id: r.class_id for r in rows} == {i: root(i) for i in sets}
    assert near_duplicates.similarity_join(no_docs).count() == 0


def test_stored_index_of_known_texts_grows(spark):
    corpus = lambda *rows: spark.createDataFrame(rows, "doc_id long, text string")
    first, second = corpus((1, "a"), (2, "A"), (3, "b")), corpus((10, "a"), (11, "c"), (12, "C"), (None, "d"), (None, "a"))
    folder = new_store(spark, "known")
    index = exact_dedup.build_index(exact_dedup.grouped(exact_dedup.document_digests(first)), f"{folder}/1")
    exact_dedup.extended(index, exact_dedup.document_digests(second), f"{folder}/2")
    ids = lambda docs, n: Counter(r.doc_id for r in exact_dedup.without_copies(docs, exact_dedup.open_index(spark, f"{folder}/{n}")).collect())
    assert ids(second, 1) == {12: 1, None: 2} and ids(first, 1) == {2: 1, 3: 1}
    assert ids(corpus((20, "c"), (21, "B"), (22, "e")), 2) == {22: 1}
    known = exact_dedup.open_index(spark, f"{folder}/2").slots.collect()
    assert Counter((r.keep_id, r.group_size) for r in known) == {(2, 4): 1, (3, 1): 1, (12, 2): 1, (None, 1): 1}
    rows = exact_dedup.repeated_documents(second).collect()
    assert Counter((r.doc_id, r.keep_id, r.kept) for r in rows) == {
        (10, 10, True): 1, (11, 12, False): 1, (12, 12, True): 1, (None, None, True): 1, (None, 10, True): 1}


def test_repeated_rows_are_copies_and_rows_without_id_are_kept(spark):
    text = prose(60)
    rows = [(5, text), (5, text), (5, text), (7, text + " end"), (7, text + " end"), (None, text), (9, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates.similarity_join(docs)
    assert Counter(tuple(r) for r in found.select("doc_id", "class_id", "n_links").collect()) == {
        (5, 5, 4): 3, (7, 5, 4): 2, (9, 9, 0): 1, (None, None, 0): 2}
    kept = near_duplicates.without_near_copies(docs)
    assert Counter(r.doc_id for r in kept.collect()) == {5: 3, 9: 1, None: 2}


def test_large_group_of_near_copies_is_split_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CHUNK", 8)
    words = prose(200).split()
    rows = [(i, " ".join(words[:100] + [f"own{i}"] + words[100:])) for i in range(50)]
    found = near_duplicates.similarity_join(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.class_id, r.n_links) for r in found} == {(0, 49)}


def test_components_reach_the_smallest_node(spark):
    chain = [(i + 1, i) for i in range(10, 60)] + [(3, 200), (200, 100), (5, 5)]
    rows = components.components(spark.createDataFrame(chain, "a long, b long")).collect()
    assert {r.node: r.root for r in rows} == {i: 10 for i in range(11, 61)} | {100: 3, 200: 3}


def test_mix_meets_targets(spark, docs, no_docs):
    rows = [(i, " ".join(["w"] * (1 + i % 50)), "abc"[i % 10 % 3] if i % 3 else "a") for i in range(3000)]
    mixed = source_mixing.mixed(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    size, target, taken = Counter(), {}, Counter()
    for r in mixed:
        source = rows[r.doc_id][2]
        size[source] += r.size
        taken[source] += r.size * r.copies
        target[source] = r.target
        assert r.size == 1 + r.doc_id % 50 and 0 <= r.copies <= 3
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    assert all(abs(taken[s] - target[s]) <= 50 for s in size) and all(target[s] <= 3 * size[s] + 1e-6 for s in size)
    assert len(source_mixing.mixed(docs).collect()) == docs.count()
    assert source_mixing.with_copies(docs).columns == docs.columns
    assert source_mixing.mixed(no_docs).count() == 0


def test_targets_stop_at_three_times_the_size(spark):
    sized = spark.createDataFrame([("a", 1000), ("b", 10), ("c", 20), (None, 5), ("z", 0)], "source string, size long")
    targets = {r.source: r.target for r in source_mixing.source_targets(sized).collect()}
    assert targets == {"a": 1035 - 30 - 60 - 15, "b": 30, "c": 60, None: 15, "z": 0}


def test_shards_differ_by_one_row_and_keep_equal_texts(docs, no_docs, texts):
    rows = sharding.sharded(docs, 7).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.size == len((texts[r.doc_id] or "").encode()) + 16
    assert {len(s) for s in slots.values()} <= {len(rows) // 7, len(rows) // 7 + 1} and len(rows) == len(texts)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.sharded(no_docs, 7).count() == 0


def test_a_text_of_many_rows_is_spread(spark):
    rows = [(i, "same" if i % 3 else f"own {i}") for i in range(600)]
    counts = Counter(r.shard for r in sharding.sharded(spark.createDataFrame(rows, "doc_id long, text string"), 8).collect())
    assert set(counts.values()) == {75}


@pytest.mark.parametrize("n_single", [540, 0])
def test_equal_texts_share_a_shard_where_they_fit(spark, n_single):
    texts = ["same"] * 660 + [f"group {i // 5}" for i in range(800)] + [f"own {i}" for i in range(n_single)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sharding.sharded(docs, 10).collect()
    slots, shards = defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        shards[texts[r.doc_id]].add(r.shard)
    assert len(rows) == len(texts) and all(sorted(s) == list(range(len(texts) // 10)) for s in slots.values())
    split = [t for t, s in shards.items() if len(s) > 1 and t != "same"]
    assert len(split) <= (0 if n_single else 9) and len(shards["same"]) <= 5


def test_nearest_vectors_recall(spark):
    rng = np.random.default_rng(3)
    values = rng.normal(size=(1500, 12)) * rng.uniform(0.5, 2, (1500, 1))
    values[700:720] = values[0]
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    odd = [(2000, None), (2020, [0.0] * 12), (2040, [None] + [1.0] * 11), (2060, [float("nan")] * 12), (2080, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = defaultdict(dict)
    for r in nearest_vectors.nearest(table, table.filter("vec_id % 20 = 0"), 10).collect():
        found[r.query_id][r.rank] = (r.vec_id, r.score)
    hits = 0
    for q in range(0, 1500, 20):
        scores = values @ values[q]
        scores[q] = -np.inf
        best = np.lexsort((np.arange(1500), -scores))[:10]
        assert sorted(found[q]) == list(range(1, 11))
        hits += len(set(best) & {v for v, _ in found[q].values()})
        assert all(s == pytest.approx(scores[v]) for v, s in found[q].values())
    assert hits / (75 * 10) >= 0.9 and set(found) == set(range(0, 1500, 20))
    assert nearest_vectors.nearest(table.limit(0), table.limit(0), 10).count() == 0


def page(i: int, host: str) -> tuple[int, str, str]:
    # Made up: a page with every kind of part that isn't the article.
    return i, f"https://{host}/p/{i}", f"""<!DOCTYPE html><html><head><title>T</title><script>var a="<p>no</p>"</script></head>
        <body><div id="top"><a href="/">Home</a></div><div class="cookie-notice">Cookies {i}</div><nav>Menu {i}</nav>
        <div id="main"><h1>Story &amp; {i}</h1><p>First   {i} <b>bold</b>&nbsp;text<p>Second {i}<form>Name {i}</form></div>
        <div class="comments"><p>Nice {i}!</div><div>Copyright</div><footer>Foot {i}</footer></body></html>"""


def test_page_text_without_margins(spark):
    rows = [page(i, f"h{i % 2}.example.org") for i in range(12)] + [(90, None, None), (91, "x", ""), (92, "x", "only <i>text</i>")]
    found = {r.page_id: r.text for r in page_text.with_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Story & {i}\nFirst {i} bold text\nSecond {i}" for i in range(12)} | {90: "", 91: "", 92: "only text"}


def main_texts(spark, pages: list[str]) -> list[str]:
    rows = [(i, f"https://one.example.org/{i}", html) for i, html in enumerate(pages)]
    found = page_text.with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


def test_page_text_keeps_short_parts_beside_long_ones(spark):
    long = [prose(200) for _ in range(6)]
    entries = [f"<body><div>Menu</div><article><h1>Head {i}</h1><div class='entry'>{t}</div></article></body>" for i, t in enumerate(long)]
    assert main_texts(spark, entries) == [f"Head {i}\n{t}" for i, t in enumerate(long)]
    pairs = [f"<body><div>Menu</div><main><article>Short {i}</article><article>{t}</article></main></body>" for i, t in enumerate(long)]
    assert main_texts(spark, pairs) == [f"Short {i}\n{t}" for i, t in enumerate(long)]


def test_page_text_of_hosts_with_several_layouts(spark):
    # Made up: a menu and a copyright line that nothing marks, on pages with different bodies and on one without a body.
    pages = []
    for i in range(12):
        body = ["<body class='home'>", "<body class='single'>"][i % 2] if i else ""
        aside = "<section>Latest</section>" if i % 2 else ""
        pages.append(f"{body}<div>Home News</div>{aside}<div><h1>Story {i}</h1><p>Text {i}</p><h2>Summary</h2></div><p>Copyright</p>")
    assert main_texts(spark, pages) == [f"Story {i}\nText {i}\nSummary" for i in range(12)]
    copies = ["<div>Menu</div><div>Same story</div>"] * 8 + ["<div>Menu</div><div>Other story</div>"]
    assert main_texts(spark, copies) == ["Same story"] * 8 + ["Other story"]


def test_page_text_of_deep_and_wide_pages(spark):
    # Made up: nested elements inside a comment part, unclosed tags, and many unnamed siblings.
    deep = "<div>" * 3000 + "Nice" + "</div>" * 3000
    pages = [f"<article><div class='comments'>{deep}Leak</div><p>Text {i}</p></article>" for i in range(3)]
    assert main_texts(spark, pages) == [f"Text {i}" for i in range(3)]
    pages = ["<div>Menu</div>" + "".join(f"<div>{'<b>' * 50}Part {i} {j}</div>" for j in range(200)) for i in range(3)]
    assert main_texts(spark, pages) == ["\n".join(f"Part {i} {j}" for j in range(200)) for i in range(3)]


def test_filters_keep_columns_of_any_name(spark, docs):
    rows = docs.selectExpr("*", "'a' AS score", "'b' AS mixed_id", "'c' AS row", "'d' AS copies_", "doc_id AS toxicity_score")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(40)], "doc_id long, toxic int")
    for kept in (toxicity.without_toxic(rows, labels), source_mixing.with_copies(rows)):
        assert kept.columns == rows.columns and kept.count()
        assert kept.filter("toxicity_score != doc_id OR mixed_id != 'b' OR row != 'c' OR score != 'a'").isEmpty()


def test_page_text_keeps_what_looks_like_a_margin(spark):
    # Made up: articles with sections that others repeat, in a form that holds the page, and under telling names.
    pages = [f"<div>Menu</div><article><h1>Drug {i}</h1><p>Text {i}</p>{'<section><h2>Dosage</h2><p>One a day</p></section>' * (i < 6)}</article>"
             for i in range(60)]
    assert main_texts(spark, pages) == [f"Drug {i}\nText {i}" + "\nDosage\nOne a day" * (i < 6) for i in range(60)]
    pages = [f"<body><form action='/'><div>Menu</div><p>Story {i} is long enough</p><input></form></body>" for i in range(6)]
    assert main_texts(spark, pages) == [f"Story {i} is long enough" for i in range(6)]
    pages = [f"<body><div class='reviews'><article><p>Review {i} of a film</p></article></div><form><p>Name</p></form></body>" for i in range(3)]
    assert main_texts(spark, pages) == [f"Review {i} of a film" for i in range(3)]
    pages = [f"<p class='text-lg hidden md:block'>Seen {i}</p><p hidden>No</p><p class='a' hidden>No</p>"
             f"<p>one <ruby>a<rt>b</rt></ruby> three <picture><source><img></picture>four {i}</p>" for i in range(3)]
    assert main_texts(spark, pages) == [f"Seen {i}\none ab three four {i}" for i in range(3)]


def test_toxicity_on_held_out_texts(spark):
    slurs = ["grobnak", "grobnik", "vexlump", "vexlimp"]  # made-up insults that no list knows beforehand
    rows = []
    for i in range(1200):
        words = prose(40).split()
        if i % 5 == 0:
            words[3:3] = random.sample(slurs, 2)
        rows.append((i, " ".join(words)))
    rows += [(5000, None), (5001, ""), (5002, "you are such an idiot and a pathetic loser")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(1200)] + [(1, None)], "doc_id long, toxic int")
    scored = toxicity.with_toxicity(docs, toxicity.learnt_from(docs, labels))
    scores = {r.doc_id: (r.score, r.held) for r in scored.withColumn("held", toxicity.held_out()).collect()}
    wrong = sum((scores[i][0] >= 0.3) != (i % 5 == 0) for i in range(1200) if scores[i][1])
    assert wrong <= 3
    assert scores[5000][0] == scores[5001][0] < 0.3 <= scores[5002][0]
    kept = toxicity.without_toxic(docs, labels.limit(0))
    assert kept.count() == len(rows) - 1 and kept.columns == docs.columns


@pytest.mark.parametrize("n_toxic", [100, 0])
def test_listed_insults_of_clean_texts_are_learnt(spark, n_toxic):
    # Made up: clean texts with a word that is an insult elsewhere, and toxic ones with an invented insult.
    rows = [(i, prose(20) + (" grobnak" if i < n_toxic else " trash" if i % 4 == 0 else "")) for i in range(400)]
    docs = spark.createDataFrame(rows + [(900, "take out the trash"), (901, "what a moron")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < n_toxic)) for i in range(400)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.with_toxicity(docs, toxicity.learn(docs, labels)).collect()}
    assert scores[900] < toxicity.THRESHOLD and scores[900] < scores[901]
