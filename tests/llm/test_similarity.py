"""Similar documents, benchmark passages and chat logs against brute-force versions."""

import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from contrail.llm import jaccard_join
from contrail.llm.chat_format import render_conversations
from contrail.llm.components import connected_components
from contrail.llm.decontaminate import BlockIndex, Matching, find_passages
from contrail.llm.jaccard_join import Similarity, similar_documents
from contrail.llm.stored import stored
from contrail.llm.text_hashes import shingles, word_hashes


def words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def shingle_set(text, size):
    w = words(text)
    return {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def components(rows, size, percent):
    """Size, smallest id reachable and number of links for each row, comparing all pairs."""
    sets = [shingle_set(t, size) for _, t in rows]
    root, links = list(range(len(rows))), [0] * len(rows)

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                root[find(i)] = find(j)
                links[i] += 1
                links[j] += 1
    least = {}
    for i, (d, _) in enumerate(rows):
        least[find(i)] = min(d, least.get(find(i), d))
    return {(d, len(sets[i]), least[find(i)], links[i]) for i, (d, _) in enumerate(rows)}


def corpus(seed):
    """Texts with exact copies, near copies at all distances, chains of copies, shared passages and odd texts; made up for the test."""
    rng = random.Random(seed)
    text = lambda n: [f"w{rng.randrange(3000)}" if rng.random() < 0.7 else rng.choice("the of and to".split()) for _ in range(n)]
    shared, out = text(60), [None, "", " \n", "one", "ONE", "one two", "a b c", "a b c d", "a b c d", "É b c", "é b c", "x " * 400]
    for _ in range(25):
        base = text(rng.choice((5, 12, 20, 40, 100, 300)))
        out.append(" ".join(base))
        for _ in range(rng.randrange(12)):
            copy = base[:]
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(10**6)}"
            if rng.random() < 0.3:
                base = copy
            out.append("\n".join([" ".join(copy)]).upper() if rng.random() < 0.2 else "  ".join(copy))
    out += [" ".join(shared + text(n)) for n in (1, 2, 3, 4, 5, 6, 7, 8) for _ in range(4)]
    rng.shuffle(out)
    return list(enumerate(out))


def test_links_equal_brute_force(spark):
    for seed, like in ((1, Similarity(3, 90)), (2, Similarity(5, 80)), (3, Similarity(1, 50))):
        rows = corpus(seed)
        found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string").withColumn("key", F.lit("clash")), like)
        assert {tuple(r) for r in found.drop("n_same").collect()} == components(rows, like.words, like.percent)


def test_large_group_of_near_copies(spark):
    base = [f"b{i}" for i in range(120)]
    rows = [(i, " ".join(base[:k] + [f"own{i}"] + base[k + 1 :])) for i in range(400) for k in [i % 120]]
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), Similarity(3, 90))
    assert {tuple(r) for r in found.drop("n_same").collect()} == components(rows, 3, 90)


def test_copies_with_several_edits_and_two_originals(spark):
    rng, rows = random.Random(8), []
    first = [f"b{i}" for i in range(150)]
    second = first[:70] + ["x1", "x2", "x3", "x4"] + first[74:]
    for i in range(400):
        copy = list(rng.choice((first, second)))
        for _ in range(rng.randrange(4)):
            copy[rng.randrange(150)] = f"own{rng.randrange(10**6)}"
        rows.append((i, " ".join(copy)))
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), Similarity(3, 90))
    assert {tuple(r) for r in found.drop("n_same").collect()} == components(rows, 3, 90)


def test_long_texts_that_only_share_a_passage_have_no_common_home(spark, monkeypatch):
    # Made-up texts, long enough to fill a sketch of the least length, with one near copy.
    text = lambda i: [f"t{i}w{k}" for k in range(6000)]
    rows = [(i, " ".join(["some", "rare", "shared", "words", *text(i)])) for i in range(6)] + [(6, " ".join(["some", "rare", "shared", "words", *text(0)[:-9]]))]
    seen, homes = [], jaccard_join._homes
    monkeypatch.setattr(jaccard_join, "_homes", lambda *a: seen.append(homes(*a)) or seen[-1])
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), Similarity(3, 80))
    assert {tuple(r) for r in found.drop("n_same").collect()} == components(rows, 3, 80)
    assert [len(r.differs) for r in seen[0].filter("key <> home").collect()] == [9]


def test_long_texts_meet_once_for_all_that_they_share(spark):
    # Made-up sets of 900 shingles: 300 held by all, of which each lacks three others, and shingles of their own. None has a home.
    rows, rng = [], random.Random(3)
    for key in range(12):
        lacks = set(rng.sample(range(300), 3))
        kept = [t for t in range(300) if t not in lacks]
        rows += [(key, 900, pos, t) for pos, t in enumerate(kept)]
    holders = {t: str(sorted(k for k, _, _, x in rows if x == t)) for t in range(300)}
    shared = spark.createDataFrame([(*r, hash(holders[r[3]])) for r in rows], "key long, n int, pos int, token long, holders long")
    sets = spark.createDataFrame([(k, 900, 0, 0, 0, 0, [0] * 32) for k in range(12)], "key long, n int, b0 long, b1 long, b2 long, b3 long, sketch array<long>")
    jaccard_join.checkpoint_dir(spark)
    met = jaccard_join._met_across(shared, spark.createDataFrame([], "key long, home long"), sets, Similarity(3, 50)).collect()
    assert {tuple(r) for r in met} == {(a, b) for b in range(12) for a in range(b)}
    assert len(met) < 2 * 66


def test_shuffle_files_go_when_a_result_is_stored(spark, tmp_path):
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    tracker = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    held = tracker.shuffleStatuses().size()
    assert stored(spark.range(1000).repartition(3, "id")).count() == 1000
    assert tracker.shuffleStatuses().size() <= held + 1 and spark.conf.get(name) == before


def test_nulls_repeats_and_empty_table(spark):
    rows = [(None, "a b c d e"), (7, "a b c d e"), (7, "a b c d e"), (None, None), (7, "other words here")]
    got = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [(None, 1, 7, 3, 2), (7, 1, 7, 3, 2), (7, 1, 7, 3, 2), (None, 0, None, 1, 0), (7, 1, 7, 1, 0)]))
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(300).selectExpr("(id * 8) % 301 as a", "((id + 1) * 8) % 301 as b")
    assert {tuple(r) for r in connected_components(links).collect()} == {(i, 0) for i in range(301)}


def test_hashes_tell_words_and_texts_apart():
    texts = ["a b", "ab", "A\tb", "", "b a", "x" * 9000 + "y", "x" * 9001]
    hashes, bounds = word_hashes(pa.array(texts))
    assert np.diff(bounds).tolist() == [2, 1, 2, 0, 2, 1, 1]
    own = [hashes[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])]
    assert own[0] == own[2] == own[4][::-1] and len({h for x in own for h in x}) == 5
    assert np.diff(shingles(hashes, bounds, 2)[1]).tolist() == [1, 1, 1, 0, 1, 1, 1]
    again = word_hashes(pa.array(["zz", *texts]).slice(1))
    assert (again[0] == hashes).all() and (again[1] == bounds).all()


def test_a_long_word_leaves_the_hashes_of_others_alone():
    texts = ["some plain words", "y" * 4096]
    alone, beside = word_hashes(pa.array(texts))[0], word_hashes(pa.array([*texts, "x" * 5000]))[0]
    assert beside[:-1].tolist() == alone.tolist()


def test_block_index_finds_all_within_radius():
    rng = np.random.default_rng(3)
    prints = rng.integers(0, 2**64, 500, np.uint64)
    index = BlockIndex(prints, 15)
    for _ in range(200):
        target = prints[rng.integers(500)] ^ np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, rng.integers(1, 20)).astype(np.uint64))
        assert index.within(target).tolist() == np.flatnonzero(np.bitwise_count(prints ^ target) <= 15).tolist()


def test_passages_equal_brute_force(spark):
    rng = random.Random(5)
    text = lambda n: [f"w{rng.randrange(2000)}" for _ in range(n)]
    items = [text(rng.randrange(15, 60)) for _ in range(40)]
    docs, held = [(0, None), (1, ""), (2, "w1")], set()
    for d in range(3, 200):
        parts = [text(rng.randrange(80))]
        for i in rng.sample(range(40), rng.randrange(3)):
            passage = items[i][:]
            if rng.random() < 0.3:
                passage[rng.choice((0, -1))] = "edited"
            if rng.random() < 0.2:
                passage = passage[: len(passage) // 2]
            parts += [passage, text(rng.randrange(80))]
        docs.append((d, " ".join(w.upper() if rng.random() < 0.1 else w for p in parts for w in p)))
        own = words(docs[-1][1])
        for i, item in enumerate(items):
            grams, n = shingle_set(" ".join(item), 5), len(item)
            windows = (own[a : a + n] for a in range(max(1, len(own) - n + 1)))
            if any(len(g & grams) >= 0.8 * len(g | grams) for w in windows for g in [shingle_set(" ".join(w), 5)]):
                held.add((d, i))
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)] + [(98, None), (99, "")], "item_id long, text string")
    found = find_passages(spark.createDataFrame(docs, "doc_id long, text string"), benchmark)
    assert found.count() == 200 and len(held) > 60
    assert {tuple(r) for r in found.select("doc_id", F.explode("passages.item_id")).collect()} == held
    assert find_passages(spark.createDataFrame(docs, "doc_id long, text string"), benchmark.limit(0)).filter("size(passages) > 0").count() == 0


def test_repeated_and_templated_items_are_found_in_any_block(spark):
    item = [f"r{k}" for k in range(20)]
    form = lambda i: [f"t{k}" for k in range(12)] + [f"name{i}"] + [f"t{k}" for k in range(13, 24)]
    items = [(i, " ".join(item)) for i in range(3)] + [(i, " ".join(form(i))) for i in range(10, 20)]
    docs = spark.createDataFrame([(0, " ".join(["before", *item[:-1], "edited", "after"])), (1, " ".join([*form(12)[:-1], "edited"]))], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    hits = [sorted(map(tuple, find_passages(docs, benchmark, Matching(items=n)).select("doc_id", F.explode("passages").alias("p")).select("doc_id", "p.*").collect())) for n in (4, 20_000)]
    assert hits[0] == hits[1] and [h[:2] for h in hits[0]] == [(0, 0), (0, 1), (0, 2), (1, 12)]


def test_only_maximal_conversations_are_rendered(spark):
    # Invented chat turns.
    turn = lambda i: (("user", "assistant")[i % 2], f"turn {i}")
    chats = {1: [turn(0)], 2: [turn(0), turn(1)], 3: [turn(0), turn(1), turn(2)], 4: [turn(0), turn(1), turn(2)], 5: [turn(1)], 6: [("assistant", "turn 0"), turn(1)], 7: [(None, None)]}
    rows = [(c, i, *t) for c, ts in chats.items() for i, t in enumerate(ts)]
    frame = spark.createDataFrame(rows + [(3, 1, *turn(1)), (None, 0, "user", "lost")], "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in render_conversations(frame.withColumn("place", F.lit("clash"))).collect()}
    assert sorted(found) == [3, 5, 6, 7] and (found[3].n_turns, found[3].n_logged) == (3, 2)
    assert found[5].text == "<|im_start|>assistant\nturn 1<|im_end|>\n"
    parts = render_conversations(frame, part_turns=2).filter("conv_id = 3").orderBy("part").collect()
    assert "".join(p.text for p in parts) == found[3].text and len(parts) == 2
    assert render_conversations(frame.limit(0)).count() == 0
