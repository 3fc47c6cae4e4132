"""Corpus operators against direct computations, on small tables with odd rows."""

import itertools
import re
from collections import Counter, defaultdict
from dataclasses import replace
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from strata.llm import embedding_dedup, exact_dedup, language_model, packing, pii, sentencepiece_codec, sharding, simhash, toxicity, url_filter

WORDS = "the of and to in that was his with her for had not at on but from they which all".split()


def sentence(seed, size):
    return " ".join(np.random.default_rng(seed).choice(WORDS, size))


# Made up for the test: copies, null, empty and blank texts, addresses and numbers of nobody.
TEXTS = [
    None,
    "",
    " \t\n",
    *(sentence(i, 40) for i in range(30)),
    *(sentence(3, 40) for _ in range(12)),
    sentence(3, 40).replace(" ", "  "),
    sentence(4, 3000),
    "Mail a.b+c@host.example.org. or x@y.z_w@v.u, call +1 (988) 555-2485 now é 4111 1111 1111 1111 and 10.0.0.256 1.2.3.4.5",
    "1" * 20_000,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, kept string").repartition(3).cache()


def test_exact_duplicates_match_grouping_by_text(docs):
    groups = defaultdict(list)
    for i, t in enumerate(TEXTS):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    want = {i: (min(g), len(g), i == min(g), sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    decided = exact_dedup.exact_duplicates(docs)
    assert {r[0]: tuple(r[1:]) for r in decided.collect()} == want
    kept = exact_dedup.keep_listed(docs, decided)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {min(g) for g in groups.values()}


def test_copies_go_by_row_where_ids_are_missing_or_repeated(spark):
    # Made up for the test: ids that are null or stand for two texts.
    a, b, c, d, e = (sentence(100 + i, 60) for i in range(5))
    rows = [(None, a), (1, a), (None, b), (None, b), (2, c), (3, c), (3, d), (4, e), (4, e)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    want = {(1, a), (None, b), (2, c), (3, d), (4, e)}
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies):
        kept = [tuple(r) for r in stage(spark, docs, "").collect()]
        assert len(kept) == len(want) and set(kept) == want


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert exact_dedup.exact_duplicates(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert sharding.balanced_shards(none).count() == 0
    assert packing.pack_documents(none).count() == 0
    assert pii.find_pii(none).count() == 0


def test_simhash_groups_match_all_pairs(docs):
    prints = np.array([simhash.fingerprint(t) for t in TEXTS], np.uint64)
    label = simhash.join_labels(np.arange(len(TEXTS)), *np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 2))
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (int(prints[i]), int(label[i])) for i in range(len(TEXTS))}


def test_vantage_point_tree_finds_every_close_pair():
    random = np.random.default_rng(0)
    prints = random.integers(0, 2**63, 3000, dtype=np.uint64)
    flipped = prints[:500] ^ (np.uint64(1) << random.integers(0, 64, 500, dtype=np.uint64))
    prints = np.unique(np.concatenate([prints, flipped, flipped ^ np.uint64(6)]))
    nodes = simhash._upper_levels(prints[::3], 16, 2)
    row, shard, home = simhash._route(prints, nodes, 2)
    assert len(nodes) > 4 and sorted(row[home]) == list(range(len(prints)))
    label = np.arange(len(prints))
    for s in np.unique(shard):
        own = row[shard == s]
        first = simhash.link_shard(prints[own], home[shard == s], 2)
        label = simhash.join_labels(label, own, own[first])
    every = np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 2)
    assert np.array_equal(label, simhash.join_labels(np.arange(len(prints)), *every))


def test_vectors_link_like_all_pairs(spark):
    random = np.random.default_rng(5)
    base = random.standard_normal((40, 16))
    rows = [(i, (base[i % 40] + 0.06 * random.standard_normal(16)).tolist(), i % 2) for i in range(200)]
    rows += [(200, rows[0][1], 0), (201, None, 0), (202, [0.0] * 16, 0), (203, [float("nan")] * 16, 0), (204, rows[0][1], None), (205, [], 1)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    unit = np.array([r[1] for r in rows[:201]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows[:201]])
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels) & ~np.eye(201, dtype=bool)
    group = embedding_dedup.join_labels(np.arange(201), *np.nonzero(linked))
    want = {i: (int(linked[i].sum()), int(group[i]), bool(group[i] == i)) for i in range(201)}
    want |= {i: (0, i, True) for i in range(201, 206)}
    got = {r[0]: tuple(r[1:]) for r in embedding_dedup.link_vectors(vectors).collect()}
    assert linked.sum() > 300
    assert sum(got[i] == want[i] for i in want) >= 0.98 * len(want)
    assert all(got[i][0] <= want[i][0] for i in want)


def test_crowded_buckets_count_each_pair_once(spark, monkeypatch):
    # Made up for the test: one crowd of close vectors, one that comes twice under one id, and one without an id.
    monkeypatch.setattr(embedding_dedup, "LARGEST_PART", 16)
    random = np.random.default_rng(2)
    base = random.standard_normal(16)
    rows = [(i, (base + 0.01 * random.standard_normal(16)).tolist(), 1) for i in range(60)]
    rows += [(7, rows[7][1], 1), (None, (-base).tolist(), 1), (61, (2 * base).tolist(), 2), (62, base[:8].tolist(), 1), (63, None, 1)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int").repartition(3)
    want = [(i, 60, 0, i == 0) for i in [*range(60), 7]] + [(None, 0, None, False)] + [(i, 0, i, True) for i in (61, 62, 63)]
    assert Counter(map(tuple, embedding_dedup.link_vectors(vectors).collect())) == Counter(want)


def test_only_close_vectors_are_looked_up_in_earlier_tables():
    unit = [[1.0, 0.0], [1.0, 0.01], [1.0, 0.02], [0.0, 1.0]]
    # The first two have met before, the last one is far from all.
    columns = {"vector": unit, "copies": [1, 2, 4, 8], "earlier": [[5, 1], [6, 1], [7, 2], [7, 1]], "part": [0] * 4, "off": [False] * 4}
    links, label = embedding_dedup._compare(pa.table(columns), 0.93)
    assert links.tolist() == [4, 4, 3, 0] and label.tolist() == [0, 0, 0, 3]


def test_packing_covers_every_token_once(docs):
    import os

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = packing.pack_documents(docs).collect()
    by_doc, by_sequence = defaultdict(bytes), defaultdict(int)
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        by_doc[p.doc_id] += p.token_ids
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == by_sequence[p.sequence_id]
        by_sequence[p.sequence_id] += p.length
    assert max(by_sequence.values()) <= packing.CAPACITY
    for i, text in enumerate(TEXTS):
        assert np.frombuffer(by_doc[i], "<u4").tolist() == [*whole.encode(text or "", add_special_tokens=False).ids, 1]


def test_shards_keep_texts_together_and_slots_gapless(docs):
    rows = sharding.balanced_shards(docs, 5).collect()
    slots, places = defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        places[TEXTS[r.doc_id] or ""].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(p) == 1 for p in places.values())


def test_base_spans_and_redaction(docs):
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans if s.base] for r in pii.find_pii(docs).collect()}
    text = TEXTS[-2]
    assert [(k, text[a:b]) for k, a, b in found[len(TEXTS) - 2]] == [
        ("email", "a.b+c@host.example.org"),
        ("email", "x@y.z"),
        ("email", "_w@v.u"),
        ("phone", "+1 (988) 555-2485"),
        ("card", "4111 1111 1111 1111"),
        ("ip", "1.2.3.4"),
    ]
    clean = {r.doc_id: r for r in pii.redact_pii(docs).collect()}
    assert "call [phone] now é [card] and" in clean[len(TEXTS) - 2].text
    assert clean[0].text is None and clean[3].text == TEXTS[3]


def test_quick_signs_miss_no_span(spark, monkeypatch):
    # Made up for the test: addresses, numbers and keys of nobody, at the edge of what counts, and missing texts.
    near = ["1.2.3.4", "1.2.3", "10..1.2.3", "4111 1111 1111 1", "4-1-1-1-1-1-1-1-1-1-1-1", "411111111111", "4111111111111", "4111 1111 1111 1111"]
    near += ["988-555-2485", "(988)555.2485", "98-555-2485", "x.y(at)z.org", "x.y [at] z.org", "x at z.org", "a@b.c", "+1 988 555 2485"]
    near += ["abcdefghijklmnop", "abcdefghijklmno1", "1bcdefghijklmnop", "1234567890123456", "abcdefghijklmn1", "é1234567890abcdef"]
    texts = [None, "", *near, *(f"to{x}, {x}. {y}" for x in near for y in near)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    quick = {r.doc_id: r.found for r in pii.with_spans(docs, "text", "found").collect()}
    monkeypatch.setattr(pii, "SEARCHES", [replace(s, holds="", sign=pii.ANY) for s in pii.SEARCHES])
    assert quick == {r.doc_id: r.found for r in pii.with_spans(docs, "text", "found").collect()}
    assert {s.kind for found in quick.values() for s in found} == set(pii.KINDS)


def test_pieces_match_the_library_and_decode(docs):
    import os

    source = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = sentencepiece_codec.encode_pieces(docs.where("length(text) < 20000 or text is null"))
    decoded = {r.doc_id: r.text for r in sentencepiece_codec.decode_pieces(encoded).collect()}
    assert {r.doc_id: r.text for r in sentencepiece_codec.encode_pieces(docs, decoded=True).collect()} == {i: t or "" for i, t in enumerate(TEXTS)}
    for r in encoded.collect():
        text = TEXTS[r.doc_id] or ""
        assert np.frombuffer(r.piece_ids, "<i4").tolist() == source.encode(text)
        assert decoded[r.doc_id] == text


def test_runs_of_odd_signs_have_the_library_s_ids():
    import os

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    source = SentencePieceProcessor(model_file=path)
    with open(path, "rb") as file:
        transducer = sentencepiece_codec.Transducer(file.read())
    for text in ["a_b ½x².", "  .a  b. ", "\n\n a", "x\u0301 é1a", "١٢ab", "a" * 50, "...!!! ", "_ _a", "字a字 字", "😀b"]:
        assert np.frombuffer(transducer.encode(text), "<i4").tolist() == source.encode(text)


def test_language_model_counts_and_likelihood(docs):
    rows = {r.doc_id: r for r in language_model.score_texts(docs.withColumn("learned", F.col("doc_id") % 3 != 0)).collect()}
    tokens = {i: [*(t or "").encode().lower().split(), b""] for i, t in enumerate(TEXTS)}
    seen = Counter(w for i, ws in tokens.items() if i % 3 for w in ws)
    total = sum(seen.values())
    for i, words in tokens.items():
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(words), sum(w in seen for w in words), total)
        base = sum(np.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in words)
        assert rows[i].base_score == pytest.approx(base)
        assert rows[i].score < 0


def test_training_adds_up_whole_texts_of_all_blocks(spark):
    rows = [(0, sentence(1, 5000) + " late" * 3000, True), (1, sentence(2, 700) + " early", True), (2, "late never", False), (3, None, True)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, learned boolean").repartition(4, "doc_id")
    encoded = language_model.encode_documents(docs).cache()
    placed = language_model.place_words(encoded.where("word IS NOT NULL").select("block", "number", "word", "uses"), 3).cache()
    texts = encoded.where("words IS NOT NULL")
    word_of = {(r.block, r.number): r.word for r in encoded.where("word IS NOT NULL").collect()}
    order = {w: i for i, w in enumerate(sorted(set(word_of.values())))}
    blocks = defaultdict(list)
    for r in texts.where("learned").orderBy("block", "number").collect():
        blocks[r.block] += [order[word_of[r.block, n]] for n in language_model.word_numbers(r.words, r.lengths).tolist()]
    coded = [np.array(words) for words in blocks.values()]

    def trained(passes):
        model, shares = language_model.train_states(texts, placed, passes)
        emits = np.zeros((len(order), language_model.STATES))
        for row in placed.drop("shares", "sums").join(shares.drop("sums"), ["shelf", "block"]).collect():
            totals = np.frombuffer(row.counts, np.int64)
            counts = language_model._counts(np.frombuffer(row.shares, np.float16).reshape(-1, language_model.STATES), totals)
            emits[[order[word_of[row.block, n]] for n in np.frombuffer(row.numbers, np.int32).tolist()]] = counts
        return model, emits

    model, emits = trained(0)
    kinds = len({w for text in coded for w in text.tolist()})
    for _ in range(2):
        parts = [model.with_words(emits).expected(text) for text in coded]
        moves, emits = (sum(x) for x in zip(*parts, strict=True))
        model = language_model.HiddenMarkovModel(moves, emits.sum(axis=0), emits[order[""]], kinds)
    got, got_emits = trained(2)
    assert np.allclose(got.moves, model.moves, atol=2e-3) and np.allclose(got_emits, emits, rtol=0.01, atol=0.05)
    assert got_emits.sum() == pytest.approx(sum(map(len, coded)))


def test_training_shuffles_counts_but_neither_texts_nor_places(spark, monkeypatch):
    plans, store = [], language_model.LatestPass.stored

    def seen(self, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store(self, df)

    monkeypatch.setattr(language_model.LatestPass, "stored", seen)
    docs = spark.createDataFrame([(i, sentence(i, 50), True) for i in range(20)], "doc_id bigint, text string, learned boolean")
    encoded = language_model.encode_documents(docs).cache()
    placed = language_model.place_words(encoded.where("word IS NOT NULL").select("block", "number", "word", "uses"), 2).cache()
    language_model.train_states(encoded.where("words IS NOT NULL"), placed, 2)
    assert len(plans) == 2
    for plan in plans:
        fixed = [line for line in plan.splitlines() if "FileScan" in line and ("words:binary" in line or "there:binary" in line)]
        assert len(fixed) == 2 and all("Bucketed: true" in line for line in fixed)
    # The first plan also holds that of the cached places.
    assert plans[-1].count("Exchange") == 2
    assert not [t for t in spark.catalog.listTables() if "_by_" in t.name]


def test_language_model_scores_every_row_by_itself(spark):
    # Made up for the test: ids that are null or come twice, and texts and marks that are missing.
    rows = [(None, "a b", True), (1, "a b", True), (1, "a b", True), (1, "c", False), (2, None, None), (3, "", True), (None, None, True)]
    scores = language_model.score_texts(spark.createDataFrame(rows, "doc_id bigint, text string, learned boolean").repartition(3)).collect()
    want = [(i, bool(learned), len((text or "").split()) + 1, 1 if text == "c" else len((text or "").split()) + 1, 11) for i, text, learned in rows]
    assert sorted(map(str, (tuple(r)[:5] for r in scores))) == sorted(map(str, want))


def test_packed_places_are_whole_and_small(spark):
    # Made up for the test: many words that occur once.
    rows = [(i, " ".join(f"w{i * j}" for j in range(3000)) + " the" * 500, i > 0) for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, learned boolean").repartition(2, "doc_id")
    words = language_model.encode_documents(docs).where("word IS NOT NULL").select("block", "number", "word", "uses")
    placed = language_model.place_words(words, 2).cache()
    packed = language_model.pack_places(placed).toArrow()
    steps, counts = language_model._unpacked(packed, "here", np.int32, np.int64)
    places, uses = language_model._unpacked(packed, "there", np.int32, np.int32)
    raw = {(r.shelf, r.block): r for r in placed.collect()}
    assert packed.num_rows == len(raw)
    for i, row in enumerate(packed.to_pylist()):
        want = raw[row["shelf"], row["block"]]
        got = (np.cumsum(steps[i], dtype=np.int32), places[i], uses[i], counts[i])
        assert [x.tobytes() for x in got] == [want.numbers, want.places, want.uses, want.counts]
        assert 3 * (len(row["here"]) + len(row["there"])) < 20 * row["size"]


def test_long_texts_are_added_up_in_tiles(monkeypatch):
    random = np.random.default_rng(6)
    counts = random.exponential(size=(50, language_model.STATES))
    moves = random.exponential(size=(language_model.STATES, language_model.STATES))
    model = language_model.HiddenMarkovModel(moves, counts.sum(axis=0), counts[0], 50).with_words(counts)
    words = random.integers(0, 50, 64 * 23 + 17).astype(np.int32)
    whole = model.expected(words)
    monkeypatch.setattr(language_model, "TILE", 4)
    monkeypatch.setattr(language_model, "PART", 10 * 64)
    parts = model.expected(words)
    assert all(np.allclose(a, b, rtol=1e-4) for a, b in zip(whole, parts, strict=True))
    assert parts[1].sum() == pytest.approx(len(words))


def test_expected_counts_sum_over_all_state_sequences():
    random = np.random.default_rng(5)
    states = range(language_model.STATES)
    counts = random.exponential(size=(4, len(states)))
    moves = random.exponential(size=(len(states), len(states)))
    model = language_model.HiddenMarkovModel(moves, counts.sum(axis=0), counts[0], 4).with_words(counts)
    words = np.array([1, 3, 1, 2], np.int32)
    want_moves, want_emits, total = np.zeros_like(moves), np.zeros_like(counts), 0.0
    for path in itertools.product(states, repeat=len(words)):
        chance = model.usual[path[0]] * np.prod(model.emits[words, path]) * np.prod(model.moves[path[:-1], path[1:]])
        total += chance
        np.add.at(want_moves, (path[:-1], path[1:]), chance)
        np.add.at(want_emits, (words, path), chance)
    got_moves, got_emits = model.expected(words)
    assert np.allclose(got_moves, want_moves / total) and np.allclose(got_emits, want_emits / total)


def test_language_model_of_an_empty_table(spark):
    assert language_model.score_texts(spark.createDataFrame([], "doc_id bigint, text string, learned boolean")).count() == 0


def test_states_tell_words_with_one_ending_apart(spark):
    # Made up for the test: two words with the same ending, each in long runs.
    rows = [(i, "sending " * 40 + "landing " * 40, i < 30) for i in range(40)]
    scores = language_model.score_texts(spark.createDataFrame(rows, "doc_id bigint, text string, learned boolean")).collect()
    assert all(r.score > 0.5 * r.base_score for r in scores)


def test_forward_recursion_sums_over_all_state_sequences():
    random = np.random.default_rng(1)
    counts = random.exponential(size=(10, language_model.STATES))
    moves = random.exponential(size=(language_model.STATES, language_model.STATES))
    model = language_model.HiddenMarkovModel(moves, counts.sum(axis=0), counts[0], 10).with_words(counts)
    words = np.array([5, 7, 9])
    chance = model.start
    for w in words:
        chance = (chance @ model.moves) * model.emits[w]
    assert model.log_likelihoods([words, words[:1]])[0] == pytest.approx(np.log(chance.sum()))


def test_toxicity_on_held_out_texts(spark):
    # Made up for the test: one marked word makes a text toxic.
    rows = [(i, sentence(i, 30) + (" vile" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.learn_toxicity(docs.select("doc_id", "text"), docs.where("doc_id < 600").select("doc_id", "toxic"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((scores[i] >= toxicity.THRESHOLD) == bool(label) for i, _, label in rows)
    assert toxicity.drop_toxic(docs, model).count() == 720


def test_url_rules_and_parts(spark):
    urls = ["HTTP://A.Example.NET/en/x?q#f", "http://net/a", "http://xnet/", "http://q.org/fr/1", "no scheme", None, "http://net", "a://b.net?c://d/e"]
    got = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")).collect()}
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(len(urls))] == [
        ("a.example.net", "/en/x", "example.net/en/"),
        ("net", "/a", "net/"),
        ("xnet", "/", None),
        ("q.org", "/fr/1", "org/fr/"),
        ("", "", None),
        ("", "", None),
        ("net", "", None),
        ("b.net", "", None),
    ]
    assert [got[i].verdict for i in (0, 1, 3)] == ["allow", "block", "allow"]
