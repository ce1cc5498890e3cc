"""Operators on small tables with odd rows, against brute force, round trips and the tokenizers library."""

import collections
import hashlib
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mallsense.llm import (byte_pairs, chat_masks, jaccard_join, mixing, repetition, token_counts, token_files,
                           toxicity, url_templates, vector_forest, word_hashes)
from mallsense.llm.components import components
from mallsense.llm.scratch import new_path

FOLDER = os.environ["TOKENIZER_DIR"]
WORD_BPE, BYTE_BPE = os.path.join(FOLDER, "word_bpe_49k.json"), os.path.join(FOLDER, "byte_bpe_50k.json")
WORD = re.compile(r"[^\x20\x09-\x0D]+")

BASE = " ".join(f"word{i}" for i in range(60))
# Made up for the test: null, empty and odd texts, control strings, copies and near copies.
TEXTS = [None, "", "  ", "one", "One two", "a  b\n\n c ", "İstanbul ΣΑΣ ς", "x\x1c!y", "don't I'LL 'S", "日本語 テスト 🙂",
         "<|endoftext|>a<|ENDOFTEXT|> <|startoftext|>", "é É ½ ²³ 12 a1b", "tab\tx\r\n y", "\n", "#a $b\nline\nline\n \n",
         BASE, BASE, BASE.upper(), BASE + " more", BASE.replace("word30", "other"), "pre " + BASE, "z" * 3000,
         "again and again and again and again and again", "the cat sat\n" * 40, BASE + " " + BASE,
         "\0", "a\0b", "\0 a\0 \0\n\0b c\0"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 3}" if i % 5 else None, 7, "x") for i, t in enumerate(TEXTS)]
    rows += [(4, "One two", "s1", 7, "x"), (None, BASE, None, 7, "x")]
    # Extra columns share names with results.
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int, kept string").repartition(3)


def texts_by_id(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect()]


def test_packing_is_lossless():
    chances = np.random.default_rng(0)
    for n in (0, 1, 2, 59, 60, 61, 5000):
        for most in (1, 2, 4000, 2**33, 2**63):
            ids = chances.integers(0, most, n, dtype=np.uint64)
            ids[::7] = 0
            assert (token_files.unpack(*token_files.pack(ids)) == ids).all()


def test_token_files_read_back_what_the_library_encodes(spark, docs):
    path = new_path(spark, "ids")
    token_files.write_ids(docs, path, WORD_BPE, end_id=2)
    got = sorted(map(tuple, token_files.read_ids(spark, path).collect()), key=lambda r: r[1])
    library, at = Tokenizer.from_file(WORD_BPE), 0
    want = collections.Counter()
    for doc_id, text in texts_by_id(docs):
        ids = library.encode(text, add_special_tokens=False).ids + [2]
        want[doc_id, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())] += 1
    assert collections.Counter((r[0], r[2], r[3]) for r in got) == want
    assert [r[0] for r in got] == sorted((r[0] for r in got), key=lambda x: (x is not None, x))
    for r in got:
        assert r[1] == at
        at += r[2]


def test_token_counts_equal_the_library(docs):
    library = Tokenizer.from_file(WORD_BPE)
    want = sorted(str((i, len(t.encode()), len(library.encode(t, add_special_tokens=False).ids))) for i, t in texts_by_id(docs))
    got = token_counts.count_tokens(docs, WORD_BPE, limit=10).collect()
    assert sorted(str(tuple(r)[:3]) for r in got) == want
    assert all(r.over_limit == (r.n_tokens > 10) for r in got)


def test_byte_pairs_equal_the_library_both_ways(docs):
    library = Tokenizer.from_file(BYTE_BPE)
    want = []
    for i, t in texts_by_id(docs):
        ids = library.encode(t, add_special_tokens=False).ids
        want.append(str((i, ids, library.decode(ids, skip_special_tokens=False))))
    got = byte_pairs.round_trip(docs, BYTE_BPE).collect()
    assert sorted(str((r.doc_id, np.frombuffer(r.ids, "<u4").tolist(), r.decoded)) for r in got) == sorted(want)


def test_repetition_counts_equal_brute_force(docs):
    def brute(text):
        words = WORD.findall(text)
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        again = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)

    got = repetition.repetition_rules(docs).collect()
    assert sorted(str((r.doc_id, *(r[c] for c in repetition.COUNTS))) for r in got) == \
        sorted(str((i, *brute(t))) for i, t in texts_by_id(docs))
    kept = {r.doc_id: r.kept for r in got}
    assert kept[15] and kept[18] and not kept[23] and not kept[24] and not kept[0]
    assert repetition.keep_unrepetitive(docs).columns == docs.columns
    assert repetition.keep_unrepetitive(docs).count() == sum(r.kept for r in got)


def brute_groups(rows):
    sets = []
    for _, text in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    least = [min((rows[k][0] for k in range(len(rows)) if group[k] == g and rows[k][0] is not None), default=None) for g in group]
    return sorted(str((r[0], len(s), c)) for r, s, c in zip(rows, sets, least))


def test_jaccard_groups_equal_brute_force(docs):
    got = jaccard_join.similar_groups(docs).collect()
    assert sorted(str(tuple(r)) for r in got) == brute_groups(texts_by_id(docs))
    one = jaccard_join.keep_one_of_each(docs)
    assert one.columns == docs.columns
    groups = {str(r.component_id) for r in got if r.n_shingles}
    assert one.count() == len(groups) + sum(r.n_shingles == 0 for r in got)


def test_jaccard_groups_of_random_near_copies(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 7)  # cells of many blocks
    monkeypatch.setattr(jaccard_join, "COARSE", 5)
    chances = np.random.default_rng(3)
    base = [f"w{i}" for i in range(80)]
    rows = []
    for i in range(60):
        words = list(base)
        for k in chances.integers(0, 80, chances.integers(0, 6)):
            words[k] = f"n{chances.integers(0, 50)}"
        rows.append((i, " ".join(words)))
    rows += [(100 + i, "common first line " * 3 + " ".join(f"u{i}x{k}" for k in range(40))) for i in range(20)]
    got = jaccard_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(str(tuple(r)) for r in got) == brute_groups(rows)


@pytest.mark.parametrize("doc_id", [None, 7])
def test_jaccard_groups_without_ids_of_their_own(spark, doc_id):
    rows = [(doc_id, " ".join(f"w{k if k != i % 50 else 1000 + i}" for k in range(120))) for i in range(300)]
    got = jaccard_join.similar_groups(spark.createDataFrame(rows + rows[:20], "doc_id long, text string")).collect()
    assert len(got) == 320 and {r.component_id for r in got} == {doc_id}
    assert jaccard_join.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).count() == 1


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(5, 5)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}}


def test_vector_forest_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_forest, "LEAF", 40)
    chances = np.random.default_rng(5)
    centres = chances.normal(size=(150, 16))
    vectors = np.repeat(centres, 4, 0) + chances.normal(size=(600, 16)) * 0.15
    vectors[:30] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [None] + [1.0] * 15), (1003, [float("nan")] * 16), (1004, [1.0, 2.0])]
    got = {r.vec_id: r for r in vector_forest.linked_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    unit = vector_forest.units(vectors)
    links = (unit @ unit.T >= 0.95).sum(1) - 1
    found = np.array([got[i].n_links for i in range(600)])
    assert (found <= links).all() and found.sum() >= 0.95 * links.sum()
    assert all(got[i].n_links == 0 and got[i].kept for i, _ in odd)
    assert all(got[i].component_id == 0 for i in range(30))


def test_vector_forest_finds_links_within_a_large_group(spark):
    chances = np.random.default_rng(6)
    vectors = chances.normal(size=(12_000, 64))
    vectors[:4000] = vectors[0] + chances.normal(size=(4000, 64)) * 0.2 * np.linalg.norm(vectors[0]) / 8
    vectors[4000:8000] = np.repeat(vectors[4000:5000], 4, 0) + chances.normal(size=(4000, 64)) * 0.2
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r.n_links for r in vector_forest.linked_vectors(rows).collect()}
    found = np.array([got[i] for i in range(len(vectors))])
    unit = vector_forest.units(vectors)
    links = np.concatenate([(unit[i:i + 1000] @ unit.T >= 0.95).sum(1) - 1 for i in range(0, len(unit), 1000)])
    assert (found <= links).all() and links[:4000].mean() > 2000
    assert found[:4000].sum() >= 0.99 * links[:4000].sum() and found[4000:].sum() >= 0.95 * links[4000:].sum()


def test_vectors_without_ids_are_linked(spark):
    rows = [(None, [1.0, 0.0]), (7, [1.0, 0.1]), (5, [1.0, 0.2]), (None, [0.0, 1.0]), (None, [-1.0, 0.0]), (None, [-1.0, 0.1])]
    got = vector_forest.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [
        (None, 2, 5, False), (7, 2, 5, False), (5, 2, 5, True), (None, 0, None, True), (None, 1, None, True),
        (None, 1, None, True)]))


def test_mixing_meets_targets_and_reruns_agree(spark, monkeypatch):
    monkeypatch.setattr(mixing, "GROUP", 20)
    monkeypatch.setattr(mixing, "FAN", 2)
    chances = np.random.default_rng(1)
    rows = [(i, ["a", "b", "c", None][i % 4] if i % 3 else "a", int(chances.integers(0, 50))) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got = mixing.mix_sources(docs)
    by = got.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target"),
                                   F.first("source_size").alias("size"), F.max("copies").alias("most")).collect()
    assert got.count() == 800 and all(abs(r.taken - r.target) <= 50 and r.target <= 3 * r["size"] and r.most <= 3 for r in by)
    assert abs(sum(r.target for r in by) - sum(r[2] for r in rows)) < 1e-6
    again = mixing.mix_sources(docs.repartition(5)).select("doc_id", "copies")
    assert again.exceptAll(got.select("doc_id", "copies")).count() == 0
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def filled_targets(sizes):
    """Targets of sources in order: what none can give goes to the others, by weight, until all fits."""
    targets, open_, left = {}, {s: (1, 2, 3)[i % 3] for i, s in enumerate(sizes)}, sum(sizes.values())
    while open_:
        level = left / sum(open_.values())
        full = [s for s, weight in open_.items() if level * weight >= 3 * sizes[s]]
        if not full:
            return targets | {s: level * weight for s, weight in open_.items()}
        for s in full:
            targets[s] = 3 * sizes[s]
            left -= targets[s]
            del open_[s]
    return targets


def test_a_huge_document_does_not_spoil_its_sources_target(spark):
    chances = np.random.default_rng(2)
    rows = [(i, "abcdef"[i % 6], int(chances.lognormal(5, 1))) for i in range(1800)] + [(5000, "a", 40_000), (5001, "d", 9_000)]
    sizes = {s: sum(r[2] for r in rows if r[1] == s) for s in "abcdef"}
    targets = filled_targets(sizes)
    docs = spark.createDataFrame([*rows, (6000, "a", None)], "doc_id long, source string, size long")
    got = mixing.mix_sources(docs).collect()
    assert len(got) == len(rows) + 1
    for s in sizes:
        own = [r for r in got if r.source == s]
        assert own[0].target == pytest.approx(targets[s])
        assert sum(r.copies * (r.size or 0) for r in own) == pytest.approx(targets[s], rel=0.01)


def test_repeated_documents_meet_targets(spark, docs):
    # ``docs`` has null ids, sources and texts, and one row twice.
    rows = docs.union(docs.where("doc_id = 15"))
    got = mixing.repeat_documents(rows)
    assert got.columns == docs.columns
    counts = collections.Counter(map(tuple, got.collect()))
    assert max(counts.values()) <= 6 and counts.keys() <= set(map(tuple, docs.collect()))
    words = {s: sum(len(WORD.findall(r[1] or "")) for r in rows.collect() if r[2] == s) for s in ("s0", "s1", "s2", None)}
    taken = {s: sum(n * len(WORD.findall(r[1] or "")) for r, n in counts.items() if r[2] == s) for s in words}
    targets = {r.source: r.target for r in mixing.source_targets(
        rows.select("source", mixing.n_words(F.col("text")).alias("size"))).collect()}
    assert all(abs(taken[s] - targets[s]) <= 120 and taken[s] <= 3 * words[s] for s in words)


def test_chats_read_back(spark):
    # Made-up turns, some with the template's control strings.
    turns = [(1, 0, "user", "hi <|im_end|>"), (1, 1, "assistant", "<|im_start|>assistant <\\|x"), (1, 2, "assistant", "|> é🙂 <"),
             (2, None, None, None), (2, 1, "assistant", ""), (None, 0, "assistant", "\n\n a")]
    tokens = chat_masks.format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), BYTE_BPE)
    got = {r.conv_id: r for r in chat_masks.read_chats(tokens, BYTE_BPE).collect()}
    for conv_id in (1, 2, None):
        own = [t for t in turns if t[0] == conv_id]
        all_ = "".join(f"{r or ''}\n{t or ''}\n" for _, _, r, t in own)
        loss = "".join(t or "" for _, _, r, t in own if r == "assistant")
        r = got[conv_id]
        assert (r.n_turns, r.loss_chars) == (len(own), len(loss))
        assert r.turns_sha256 == hashlib.sha256(all_.encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()


def test_url_rules_and_templates(spark):
    urls = ["http://a.com/x?y", "https://www.Example.com/en/1", "http://example.com/en/1", "http://b.net/es/1#t", "http://b.net",
            "b.net/es/1", None, "http://notexample.com/en/", "http://net/fr/", "x://h.net/es/2/?/fr/"]
    blocked = [f"http://spam.net/es/{i}" for i in range(60)] + ["http://spam.net/fr/9/more", "http://spam.net/de/9"]
    pages = spark.createDataFrame(list(enumerate(urls + blocked)), "page_id long, url string")
    got = {r.page_id: r for r in url_templates.judge_urls(pages).collect()}
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(len(urls))] == [
        ("a.com", "/x", "com/"), ("www.example.com", "/en/1", "www.example.com/en/"), ("example.com", "/en/1", "example.com/en/"),
        ("b.net", "/es/1", "net/es/"), ("b.net", "", None), ("", "", None), ("", "", None), ("notexample.com", "/en/", "com/"),
        ("net", "/fr/", "net/fr/"), ("h.net", "/es/2/", "net/es/")]
    assert got[2].verdict == "block" and got[1].verdict == "allow"
    last = got[len(urls + blocked) - 1]
    assert last.rule is None and last.verdict == "allow"  # a branch that no rule has judged, whatever its siblings are


@pytest.mark.parametrize("size", [1, 30])
def test_url_labels_do_not_reach_other_branches(spark, size):
    branches = [f"b{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(60)]  # so many that they share a template
    urls = [f"http://{host}.net/{branch}/{i}" for i in range(size) for host, own in (("few", ["en", "de"]), ("many", branches))
            for branch in ["es", "fr", "es", "fr", *own]]
    got = url_templates.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"))
    assert {(r.rule is None, r.verdict) for r in got.collect()} == {(True, "allow"), (False, "block")}


def test_url_branch_with_labels_is_judged_by_them(spark):
    urls = [f"http://a.net/es/{i}" for i in range(60)] + [f"http://a.net/en/{i}" for i in range(60)]
    pages = spark.createDataFrame(list(enumerate([*urls, "http://a.net/es", "http://a.net/"])), "page_id long, url string")
    got = {r.page_id: r for r in url_templates.judge_urls(pages).collect()}
    assert [(got[i].rule, got[i].verdict) for i in (120, 121)] == [(None, "block"), (None, "allow")]


def test_url_branches_that_are_alike_are_judged_together(spark):
    # /es and /fr have too few labels each; /ok differs from them.
    rules = [("block", "net", "/es/"), ("block", "net", "/fr/"), ("allow", "net", "/ok/")]
    urls = [f"http://a.net/{b}/{i}" for b in ("es", "fr", "ok") for i in range(15)]
    urls += ["http://a.net/es", "http://a.net/fr", "http://a.net/ok", "http://a.net/de/1", "http://b.net/es", "http://b.net/es/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r.verdict for r in url_templates.judge_urls(pages, rules).collect()}
    assert [got[i] for i in range(45, 50)] == ["block", "block", "allow", "allow", "allow"]


def test_toxicity_learns_words_and_not_groups(spark):
    # Invented sentences: insults make the toxic class, a group is named in both.
    chances = np.random.default_rng(2)
    fill = [f"filler{chr(97 + i)}" for i in range(20)]
    rows, labels = [], []
    for i in range(400):
        words = list(chances.choice(fill, 12))
        toxic = int(i % 4 == 0)
        if toxic:
            words += ["worthless", "idiot"]
        if toxic and i % 8 == 0 or i % 40 == 1:
            words += ["muslims"]
        rows.append((i, " ".join(words)))
        labels.append((i, toxic))
    docs = spark.createDataFrame(rows + [(None, None)], "doc_id long, text string")
    model = toxicity.train(docs, spark.createDataFrame(labels + [(None, 1), (3, None)], "doc_id long, toxic int"))
    got = {r.doc_id: r.predicted for r in toxicity.score_texts(docs, model).collect()}
    assert sum(got[i] == t for i, t in labels) == 400 and got[None] == 0
    group = model.score("fillera fillerb muslims"), model.score("fillera fillerb christians")
    assert max(group) < 0.5 and abs(group[0] - group[1]) < 0.1
    assert toxicity.keep_civil(docs, model).count() == 301


def test_corpus_pipeline_keeps_columns_until_the_last_stage(spark, small_dir):
    import corpus_pipeline

    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir)
        assert docs.columns == columns
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert tokens.where("n_tokens > 0").count() == docs.count() > 100


def test_texts_longer_than_a_slice_keep_their_words_and_lines(monkeypatch):
    """Short slices cut words, characters, lines and texts anywhere, without any effect."""
    line = "naïve words ABC déjà vu #1\n"
    texts = pa.array([line * 30, None, "", "one", " \n ", "a b c d e f g " * 9, "日本 語\n\n日本 語\n" * 20])

    def measured():
        found = [repetition.measure_texts(group) for _, _, group in word_hashes.groups(texts)]
        return [{k: v.tolist() for k, v in f.items()} for f in found], [s.tolist() for s in jaccard_join.shingle_sets(texts)]

    whole = measured()
    assert whole[0][0]["n_words"][0] == 180 and whole[0][0]["n_dup_lines"][0] == 29
    for size in (1, 2, 7, 64):
        monkeypatch.setattr(word_hashes, "SLICE", size)
        monkeypatch.setattr(word_hashes, "_table", [])
        monkeypatch.setattr(repetition, "SLICE", size)
        assert measured() == whole


def test_the_penalty_keeps_a_group_named_in_toxic_texts_from_raising_the_score(monkeypatch):
    # Invented features: the group is named in toxic rows only, and not all of them hold an insult.
    rows = [({f"word{i % 7}", *(["muslims"] if i % 4 == 0 else []), *(["insult"] if i % 8 == 0 else [])}, int(i % 4 == 0))
            for i in range(400)]
    names = sorted({f for words, _ in rows for f in words} | {t for kind in toxicity.IDENTITY_TERMS for t in kind})

    def gap():
        weights = toxicity.fit(rows, names).weights
        return abs(weights.get("muslims", 0.0) - weights.get("christians", 0.0))

    with_penalty = gap()
    monkeypatch.setattr(toxicity, "COUNTERFACTUAL", 0.0)
    assert with_penalty < 0.2 * gap()
