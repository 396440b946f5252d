"""Corpus operators against plain Python on small made-up documents, odd rows included."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from callscope.llm import exact, language, mixture, packing, private, quality, repeats, repetition, simhash, toxicity

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int, letters: str = "abcdefgh") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


# Made up for the tests: copies, near copies, shared passages, nulls, blanks and one very long text.
SHARED = prose(1, 60)
ROWS = [
    (1, prose(2, 80) + " " + SHARED + " " + prose(3, 40), "aa", "s1"),
    (2, SHARED + "\n" + prose(4, 90), "aa", "s1"),
    (3, prose(5, 300), "aa", "s2"),
    (4, prose(5, 300).replace(" ", "  \t", 3), "aa", "s2"),
    (5, prose(5, 299) + " other", "aa", None),
    (6, "again " * 120, "aa", "s3"),
    (7, None, None, None),
    (8, "", "aa", "s1"),
    (9, " \n\t ", "aa", "s2"),
    (10, prose(6, 20_000), "aa", "s2"),
    (11, "É x é😀 Ünï " + prose(7, 50), "aa", "s1"),
    (11, "É x é😀 Ünï " + prose(7, 50), "aa", "s1"),
    (None, prose(8, 70), "aa", "s1"),
]


@pytest.fixture
def docs(spark):
    frame = spark.createDataFrame(ROWS, "doc_id long, text string, lang string, source string")
    # Columns of the callers' own, with names the operators use inside.
    return frame.withColumns({"_id": F.lit("x"), "_text": F.lit("y"), "score": F.lit(1), "anchor": F.lit(2)})


@pytest.fixture
def none(docs):
    return docs.limit(0)


def test_repeated_passages_match_a_count_of_all_windows(docs, none):
    size = 35
    texts = [WORDS.findall(text or "") for _, text, *_ in ROWS]
    windows = Counter(tuple(w[i : i + size]) for w in texts for i in range(len(w) - size + 1))
    expected = []
    for (doc_id, *_), w in zip(ROWS, texts, strict=True):
        gone = set()
        for i in range(len(w) - size + 1):
            if windows[tuple(w[i : i + size])] > 1:
                gone.update(range(i, i + size))
        expected.append((doc_id, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    found = repeats.remove_repeats(docs).select("doc_id", "n_words", "n_removed", "kept_text").collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert repeats.remove_repeats(none).count() == 0


def test_fingerprints_and_groups_match_all_pairs(docs, none):
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == len(ROWS)
    prints = {r.fingerprint for r in rows}
    group = {p: p for p in prints}

    def root(p):
        while group[p] != p:
            p = group[p]
        return p

    for a in prints:
        for b in prints:
            if (int(a, 16) ^ int(b, 16)).bit_count() <= 3:
                group[root(a)] = root(b)
    least = defaultdict(list)
    for r in rows:
        least[root(r.fingerprint)].append(r.doc_id)
    for r in rows:
        assert r.component_id == min((x for x in least[root(r.fingerprint)] if x is not None), default=None)
    assert {r.fingerprint for r in rows if r.doc_id in (7, 8, 9)} == {"0" * 16}
    assert simhash.near_duplicates(none).count() == 0


def test_trie_walk_links_exactly_the_close_keys():
    rng = np.random.default_rng(3)
    keys = rng.integers(0, 2**63, 300, dtype=np.uint64)
    near = keys[:150] ^ (np.uint64(1) << rng.integers(0, 64, 150).astype(np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 150).astype(np.uint64))
    keys = np.unique(np.concatenate([keys, near]))
    start = np.array([[0, len(keys), 0, len(keys), 0]])
    roots = simhash.walk_trie(keys, start, 0, 3, 3)
    expected = np.arange(len(keys))
    for i in range(len(keys)):
        for j in np.flatnonzero(np.bitwise_count(keys ^ keys[i]) <= 3):
            expected[expected == max(expected[i], expected[j])] = min(expected[i], expected[j])
    assert roots.tolist() == expected.tolist()


def test_exact_duplicates(docs, none):
    def normal(text):
        return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")

    rows = exact.exact_duplicates(docs).collect()
    groups = defaultdict(list)
    for doc_id, text, *_ in ROWS:
        groups[hashlib.sha256(normal(text).encode()).hexdigest()].append(doc_id)
    assert sorted((r.text_sha256 for r in rows)) == sorted(k for k, ids in groups.items() for _ in ids)
    for r in rows:
        ids = groups[r.text_sha256]
        assert r.group_size == len(ids)
        assert r.keep_id == min((x for x in ids if x is not None), default=None)
    kept = Counter(r.text_sha256 for r in rows if r.kept)
    assert kept == Counter(dict.fromkeys(groups, 1))
    assert exact.exact_duplicates(none).count() == 0


def test_mixture_meets_its_targets(spark, none):
    rows = [(i, "w " * (5 + i % 11), f"s{i % 5}" if i % 5 else None) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixture.mix_sources(docs).collect()
    assert len(mixed) == len(rows)
    taken, target = Counter(), {}
    for r in mixed:
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken <= 3 * r.size
    total = sum(5 + i % 11 for i in range(2000))
    assert sum(target.values()) == pytest.approx(total)
    for source, words in taken.items():
        assert abs(words - target[source]) <= 15
    order = ["s1", "s2", "s3", "s4", None]
    assert [round(target[s] / target["s1"]) for s in order] == [1, 2, 3, 1, 2]
    assert sorted(map(str, mixture.mix_sources(docs.repartition(7)).collect())) == sorted(map(str, mixed))
    assert mixture.mix_sources(none).count() == 0


def test_long_documents_do_not_keep_a_source_from_its_target(spark):
    rows = [(i, "w " * (3000 if i % 400 == 7 else 10), "a") for i in range(2000)] + [(5000 + i, "w " * 10, "b") for i in range(2000)]
    mixed = mixture.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), seed=2)
    for r in mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect():
        assert abs(r.taken - r.target) <= 10


def test_packing_gives_back_every_token(docs, none):
    path = packing.default_tokenizer()
    encode = packing.WordEncoder(path).tokenizer.encode
    pieces = packing.pack_documents(docs, path, length=256).collect()
    bins, texts = defaultdict(list), defaultdict(list)
    for p in pieces:
        bins[p.sequence_id].append((p.offset, p.length))
        texts[p.doc_id, p.doc_tokens].append((p.start, np.frombuffer(p.ids, "<u4").tolist()))
    for places in bins.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    for doc_id, text, *_ in ROWS:
        ids = [*encode(text or "", add_special_tokens=False).ids, 1]
        found = sorted(texts[doc_id, len(ids)])
        copies = 2 if doc_id == 11 else 1
        assert [i for _, part in found[::copies] for i in part] == ids
    assert packing.pack_documents(none, path).count() == 0


def test_long_documents_are_packed_in_more_groups(docs, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_BYTES", 100)
    pieces = packing.pack_documents(docs, packing.default_tokenizer(), length=256).collect()
    assert len({p.sequence_id >> 32 for p in pieces}) > 1
    used = defaultdict(int)
    for p in pieces:
        used[p.sequence_id] += p.length
    assert max(used.values()) <= 256


@pytest.mark.parametrize("text", ["İstanbul, ΣΑΣ. xΣ", "don't 's a<|endoftext|>b", "é caf́e 12a, 3.", "\x1c a\x1cb ., 한국어, ñ.", "²x ŉa ﬁ"])
def test_word_by_word_tokens_are_those_of_the_whole_text(text):
    encoder = packing.WordEncoder(packing.default_tokenizer())
    expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encoder.encode([text.encode()])[0], "<u4").tolist() == expected


def test_spellings_of_a_word_are_encoded_once_until_the_store_is_full(monkeypatch):
    encoder = packing.WordEncoder(packing.default_tokenizer())
    texts = ["Zebra zebra, ZEBRA!! été", "zebra. Été; okapi", "Okapi? 12 zebra"]
    expected = [encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    for limit, kept in ((100, ["", "okapi", "zebra", "été"]), (0, ["", "okapi", "zebra"])):
        monkeypatch.setattr(packing, "_KEPT_WORDS", limit)
        assert [np.frombuffer(encoder.encode([text.encode()])[0], "<u4").tolist() for text in texts] == expected
        assert sorted(encoder.letters.words.to_pylist()) == kept


def test_personal_data_keeps_to_its_patterns(spark):
    # Made-up addresses and numbers.
    text = "😀 a@b.c_d@e.f x@y@z.com 1.2.3.4.5.6.7.8 256.1.1.1 0255.1.1.1 4111 1111 1111 1111 4111111111111112 +1 (234) 555-0100 +1234567 no. 4111-1111-1111-1111."
    row = private.find_private(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    found = {kind: [s.value for s in row[0][kind]] for kind in private.KINDS}
    assert found == {
        "email": ["a@b.c", "_d@e.f", "y@z.com"],
        "ip": ["1.2.3.4", "5.6.7.8", "0255.1.1.1"],
        "card": ["4111-1111-1111-1111"],
        "phone": ["+1 (234) 555-0100"],
    }
    assert all(text[s.start : s.end] == s.value for kind in private.KINDS for s in row[0][kind])
    assert row[1].sanitized == ""


def test_addresses_with_a_zero_part_are_found(spark):
    # Made-up addresses.
    text = "10.0.0.1 0.0.0.0, 8.8.00.0 and 192.168.0.5; not 10.0.0.256"
    row = private.find_private(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [s.value for s in row.ip] == ["10.0.0.1", "0.0.0.0", "8.8.00.0", "192.168.0.5"]
    assert row.sanitized == "<ip> <ip>, <ip> and <ip>; not 10.0.0.256"


def test_terms_that_stand_for_an_entity_are_found(spark):
    # A made-up person whose name always comes with the same address.
    rows = [(i, f"{prose(i, 12, 'klmnop')} Quibbleton {prose(i + 99, 3, 'rstuv')} q@mail.example {prose(i + 500, 12, 'klmnop')}") for i in range(8)]
    rows += [(100 + i, prose(1000 + i, 40, "klmnoprstuv")) for i in range(200)] + [(999, "only quibbleton here")]
    found = private.find_private(spark.createDataFrame(rows, "doc_id long, text string")).where("size(term) > 0").collect()
    assert {r.doc_id for r in found} == {*range(8), 999}
    assert all("uibbleton" not in r.sanitized and "@" not in r.sanitized for r in found)


def test_terms_far_from_an_entity_and_short_names_are_found(spark):
    # A made-up person named in the greeting, with the address in the signature.
    rows = [(i, f"{prose(i, 2, 'klmnop')} Li {prose(i + 500, 60, 'klmnop')} regards q@mail.example") for i in range(8)]
    rows += [(100 + i, prose(1000 + i, 60, "klmnop") + " regards") for i in range(200)]
    found = private.find_private(spark.createDataFrame(rows, "doc_id long, text string")).where("size(term) > 0").collect()
    assert {r.doc_id: [s.value for s in r.term] for r in found} == {i: ["Li"] for i in range(8)}


def test_names_right_beside_their_address_are_found(spark):
    # Made-up people whose names stand directly before and after their addresses, and in one of them.
    rows = [(i, f"{prose(i, 12, 'klmnop')} Quibbleton <quibbleton@mail.example> {prose(i + 500, 12, 'klmnop')}") for i in range(8)]
    rows += [(10 + i, f"z@mail.example Zanderby {prose(i + 700, 12, 'klmnop')}") for i in range(8)]
    rows += [(100 + i, prose(1000 + i, 40, "klmnop")) for i in range(200)]
    found = private.find_private(spark.createDataFrame(rows, "doc_id long, text string")).where("size(term) > 0").collect()
    assert {r.doc_id: [s.value for s in r.term] for r in found} == {i: ["Quibbleton" if i < 10 else "Zanderby"] for i in (*range(8), *range(10, 18))}
    assert all("<email>" in r.sanitized and "@" not in r.sanitized for r in found)


def test_copies_neither_hide_nor_make_disclosing_terms(spark):
    # A made-up person in ten texts, one of them copied, and a made-up name whose text exists only in copies.
    rows = [(i, f"{prose(i, 12, 'klmnop')} Quibbleton {prose(i + 99, 3, 'rstuv')} q@mail.example") for i in range(10)]
    rows += [(20 + i, rows[0][1]) for i in range(20)] + [(50 + i, "Zanderby z@mail.example") for i in range(20)]
    rows += [(100 + i, prose(1000 + i, 40, "klmnoprstuv")) for i in range(200)]
    found = private.find_private(spark.createDataFrame(rows, "doc_id long, text string")).where("size(term) > 0").collect()
    assert {r.doc_id: [s.value for s in r.term] for r in found} == {i: ["Quibbleton"] for i in (*range(10), *range(20, 40))}


def test_repetition_measures(docs, none):
    for r in repetition.repetition_quality(docs).collect():
        text = next(t or "" for i, t, *_ in ROWS if i == r.doc_id)
        w = WORDS.findall(text)
        grams = Counter(zip(w, w[1:], w[2:], strict=False))
        again = {j for i in range(len(w) - 2) if grams[tuple(w[i : i + 3])] > 1 for j in range(i, i + 3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(again))
        assert r.kept == (len(w) >= 50 and r.doc_id != 6)
    assert repetition.repetition_quality(none).count() == 0


def test_quality_model_tells_held_out_texts_apart(spark, docs):
    texts = [(i, prose(i, 60) if i % 2 else prose(i, 60).upper().replace(" ", "!! ")) for i in range(200)]
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    labels = frame.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    model = quality.fit_quality(frame, labels, F.col("_id") < 150)
    scored = quality.score_quality(frame, model).where("doc_id >= 150").collect()
    assert all((r.score >= 0.5) == (r.doc_id % 2 == 1) for r in scored)
    assert quality.score_quality(docs, model).where("score between 0 and 1").count() == len(ROWS)


def test_toxic_passages_are_found_in_held_out_texts(spark, docs):
    # The insults are made-up words.
    texts = [(i, f"{prose(i, 50)} {'grolpish zwatted' if i % 4 == 0 else ''} {prose(i + 1000, 50)}") for i in range(800)]
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    labels = frame.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    model = toxicity.fit_toxicity(frame, labels, F.col("_id") < 600)
    scored = toxicity.score_toxicity(frame, model).where("doc_id >= 600").collect()
    assert all((r.score >= toxicity.THRESHOLD) == (r.doc_id % 4 == 0) for r in scored)
    assert all("grolpish" in texts[r.doc_id][1][r.passages[0].start : r.passages[0].end] for r in scored if r.doc_id % 4 == 0)
    assert toxicity.score_toxicity(docs, model).where("score between 0 and 1").count() == len(ROWS)


def test_maximal_segments_match_all_sums():
    rng = random.Random(5)
    for _ in range(200):
        scores = [rng.choice((-3, -2, -1, 1, 2, 3)) for _ in range(12)]
        sums = {(i, j): sum(scores[i:j]) for i in range(12) for j in range(i + 1, 13)}
        best = max(s for *_, s in toxicity.segments(scores)) if max(scores) > 0 else 0
        assert best == max(0, *sums.values())


def test_languages_of_held_out_and_mixed_texts(spark, docs):
    letters = {"xa": "abcde", "xb": "mnopq"}
    texts = [(i, prose(i, 40, letters["xa" if i % 2 else "xb"]), "xa" if i % 2 else "xb") for i in range(120)]
    texts += [(200, prose(1, 30, "abcde") + " " + prose(2, 10, "mnopq"), "xa"), (201, "12 34 !", "xa"), (202, None, "xa")]
    frame = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    model = language.fit_language(frame, F.col("_id") < 80)
    found = {r.doc_id: r for r in language.predict_language(frame, model).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in texts if 80 <= i <= 200)
    assert found[200].shares["xb"] == pytest.approx(0.25, abs=0.1)
    assert {found[201].lang_pred, found[202].lang_pred} == {"und"}
    unlearned = language.fit_language(docs.limit(0), F.lit(True))
    assert {r.lang_pred for r in language.predict_language(docs, unlearned).collect()} == {"und"}


def test_pipeline_drops_copies_and_toxic_texts(spark, tmp_path):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        kept = spark.read.parquet(str(tmp_path / name))
        assert kept.columns == docs.columns
        assert kept.count() > 0.8 * docs.count()
        docs = kept
    kept = spark.read.parquet(str(tmp_path / "near_dedup"))
    assert kept.groupBy(exact.normalized(F.col("text"))).count().where("count > 1").count() == 0
