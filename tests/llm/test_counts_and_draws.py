"""Cached token counts, tree proofs and draws by weight against plain Python versions."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from contrail.llm.merkle import fold, hex_text, leaf_digest, proof_bytes, prove_rows
from contrail.llm.target_sampling import Draw, bucketed, draw_like
from contrail.llm.token_counts import CACHED, count_tokens, drops_white_space
from contrail.sources.files import marked_folders

ODD = [None, "", " ", "\n\n  x", "a  b", " a b ", "I'm it's 'Tis don't", "é é ﬁ Å İ Σας ΑΣ ß", "日本語 テスト 😀👍🏽", "nbsp\xa0em fs\x1cvt\x0bff\x0c", "́ combining",
       "1234 5,678.90%", "x<|endoftext|>y <|ENDOFTEXT|> <|startoftext|>", "a" * 50_000, "ab " * 20_000, "a  b", "¨ a¨b"]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts(spark, small_dir):
    return [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").collect()] + ODD


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_counts_equal_the_library(spark, texts, tmp_path, name):
    path = vocabulary(name)
    if name.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        count = lambda t: len(model.encode(t))
    else:
        library = Tokenizer.from_file(path)
        count = lambda t: len(library.encode(t, add_special_tokens=False).ids)
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, digest string")
    got = count_tokens(docs, path, f"{tmp_path}/cache", keep=["doc_id", "digest"])
    assert sorted(map(tuple, got.collect())) == [(i, "kept", len((t or "").encode()), count(t or "")) for i, t in enumerate(texts)]


def test_only_missing_texts_are_encoded(spark, tmp_path):
    path, cache = vocabulary("word_bpe_49k.json"), f"{tmp_path}/cache"
    added = lambda: [spark.read.schema(CACHED).parquet(b).count() for b in marked_folders(spark, f"{cache}/*/*/_SUCCESS")]
    docs = spark.createDataFrame([(1, "one  two"), (1, "one two"), (2, " one two"), (3, None), (None, "three")], "doc_id int, text string")
    first = sorted(count_tokens(docs, path, cache).collect(), key=str)
    assert added() == [3]
    more = docs.union(spark.createDataFrame([(4, "four"), (5, "four\n")], docs.schema))
    again = count_tokens(more, path, cache).collect()
    assert sorted(added()) == [1, 3] and set(first) < set(again) and len(again) == 7
    assert count_tokens(docs.limit(0), path, cache).count() == 0
    # Another vocabulary has counts of its own.
    assert count_tokens(docs, vocabulary("byte_bpe_50k.json"), cache).count() == 5 and sorted(added())[-1] == 5


def test_white_space_counts_for_byte_level_vocabularies():
    read = lambda name: open(vocabulary(name), "rb").read()
    assert drops_white_space(read("word_bpe_49k.json")) and not drops_white_space(read("byte_bpe_50k.json"))


def _digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(digests: list[str]) -> tuple[str, list[list[str]]]:
    """The top over some leaves, and each leaf's siblings on the way there."""
    ways, below, nodes = [[] for _ in digests], [[i] for i in range(len(digests))], digests
    while len(nodes) > 1:
        for a, node in enumerate(nodes):
            run = range(a // 3 * 3, min(a // 3 * 3 + 3, len(nodes)))
            for leaf in below[a]:
                ways[leaf] += [nodes[k] for k in run if k != a]
        below = [sum(below[a : a + 3], []) for a in range(0, len(nodes), 3)]
        nodes = [_digest(*nodes[a : a + 3]) for a in range(0, len(nodes), 3)]
    return nodes[0], ways


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 2}, {"a": 9, None: 1, "é": 10, "z": 28, "": 4}, {f"s{i}": 1 + i % 3 for i in range(11)}])
def test_proofs_equal_a_plain_tree(spark, sizes):
    rows = [(g, i, None if i == 1 else f"é{i}\n") for g, n in sizes.items() for i in range(n)]
    size = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {g: sorted((i, _digest(size(i), size(t))) for s, i, t in rows if s == g) for g in sizes}
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: _tree([d for _, d in groups[g]]) for g in order}
    root, upper = _tree([trees[g][0] for g in order])
    wanted = {(g, i): (d, trees[g][0], root, "".join(way + up)) for g, up in zip(order, upper) for (i, d), way in zip(groups[g], trees[g][1])}
    found = prove_rows(spark.createDataFrame(rows, "g string, place long, text string"), leaf_digest("place", "text"), ["g", "place"], "g", "place")
    shown = found.select("g", "place", *[hex_text(F.col(c)) for c in ("leaf", "subroot", "root")], hex_text(proof_bytes(F.col("proof"))), fold(F.col("leaf"), F.col("proof")) == F.col("root"),
                         fold(leaf_digest(F.lit("other")), F.col("proof")) == F.col("root")).collect()
    assert {tuple(r[:2]): tuple(r[2:6]) for r in shown} == wanted and len(shown) == len(rows)
    assert all(r[6] and not r[7] for r in shown)


def test_proofs_of_repeated_rows_and_of_none(spark):
    rows = spark.createDataFrame([(None, "s", "a"), (None, "s", "a"), (1, None, "a"), (1, None, None)], "doc_id int, source string, text string")
    found = prove_rows(rows, leaf_digest(*rows.columns))
    assert found.filter(fold(F.col("leaf"), F.col("proof")) == F.col("root")).count() == 4 and found.select("root").distinct().count() == 1
    assert prove_rows(rows.limit(0), leaf_digest(*rows.columns)).count() == 0


def _features(text: str | None, longest: int) -> tuple[int, list[str]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("draw", [Draw(), Draw(buckets=50, words=3, least_words=1, percent=37, seed=5)])
def test_draw_equals_plain_sorting(spark, small_dir, draw):
    docs = [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()]
    docs += [(5_000 + i, t) for i, t in enumerate(ODD)] + [(6_000 + i, "Same words again and again 12 " * 5) for i in range(30)]
    target = [r.text for r in spark.read.parquet(f"{small_dir}/benchmark.parquet").select("text").collect()]
    place = lambda f: zlib.crc32(f.encode()) % draw.buckets
    found = {i: _features(t, draw.words) for i, t in docs}
    s, t = Counter(place(f) for _, fs in found.values() for f in fs), Counter(place(f) for x in target for f in _features(x, draw.words)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + draw.buckets) / ((s[b] + 1) * (t.total() + draw.buckets)))) for b in range(draw.buckets)]
    scored = {}
    for i, (n, fs) in found.items():
        weight = sum(gain[place(f)] for f in fs) // len(fs) if fs else 0
        h = int(hashlib.sha256(f"{draw.seed}:{i}".encode()).hexdigest()[:8], 16)
        scored[i] = (len(fs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    able = sorted((i for i in scored if found[i][0] >= draw.least_words), key=lambda i: (-scored[i][2], i))
    ranks = {i: r for r, i in enumerate(able[: draw.percent * len(able) // 100], 1)}
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("clash")).repartition(7)
    got = draw_like(frame, spark.createDataFrame([(x,) for x in target], "text string"), draw)
    assert sorted(map(tuple, got.collect())) == sorted((i, *v, ranks.get(i)) for i, v in scored.items())


def test_draw_of_ties_and_of_none(spark):
    docs = spark.createDataFrame([(i // 2 if i else None, "word " * 20) for i in range(40)], "doc_id long, text string")
    got = draw_like(docs, docs.select("text").limit(0), Draw(percent=100)).collect()
    assert sorted(r["rank"] for r in got) == list(range(1, 41)) and len({r.weight for r in got}) == 1
    assert draw_like(docs.limit(0), docs.select("text")).count() == 0


def test_runs_of_words_stay_within_a_text():
    buckets, ends, words = bucketed(pa.array(["a b", "", "c", "- d, e f"]), Draw(words=2))
    place = lambda f: zlib.crc32(f.encode()) % 10_000
    assert ends.tolist() == [0, 3, 3, 4, 9] and words.tolist() == [2, 0, 1, 3]
    assert sorted(buckets[4:9].tolist()) == sorted(map(place, ["d", "e", "f", "d e", "e f"]))
