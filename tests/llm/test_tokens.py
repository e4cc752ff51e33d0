"""Token ids against the libraries' own results, and exact round trips."""

import hashlib
import io
import json
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from contrail.llm.byte_bpe import PATTERN, ByteBpe, decode_ids, encode_texts, read_ranks
from contrail.llm.token_files import BLOCK, TokenFile, TokenWriter, pack, read_token_files, unpack, write_token_files

ODD = [None, "", " ", "\n\n  x", "a  b", "a \n b\n", "I'm it's 'Tis don't", "é é ﬁ Å İ Σας ΑΣ ß", "日本語 テスト 😀👍🏽", "tab\tand nbsp  em\x1cfs\x0bvt", "x\x01y z\x01 w",
       "1234 5,678.90%", "<|endoftext|> <|startoftext|>", "THAT!! this*** of%%%", "    indented(code):\n        return 1\n", "a" * 50_000, "ab " * 20_000, "́ combining", "word.\r\nnext"]


@pytest.fixture(scope="module")
def docs(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    return [tuple(r) for r in rows] + [(1000 + i, t) for i, t in enumerate(ODD)]


def test_byte_bpe_equals_tiktoken(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        whole = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=read_ranks(file.read().splitlines()), special_tokens={})
    coded = decode_ids(encode_texts(spark.createDataFrame(docs, "doc_id long, text string"), path), path)
    got = {r.doc_id: (r.ids, bytes(r.decoded)) for r in coded.collect()}
    for i, text in docs:
        assert got[i] == (whole.encode_ordinary(text or ""), (text or "").encode()), repr(text)[:80]


def test_split_characters_decode(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        bpe = ByteBpe(read_ranks(file.read().splitlines()))
    ids, bounds = bpe.encode(pa.array(["🜲 ꙮ"]))
    assert len(ids) > 3 and bpe.decode(ids, bounds)[0].tobytes().decode() == "🜲 ꙮ"


@pytest.mark.parametrize("width", [1, 5, 8, 15, 16, 17, 24, 31, 32])
def test_packing_round_trip(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 1001, np.uint64).astype(np.uint32)
    data = pack(ids, width)
    assert len(data) == -(-1001 * width // 8) and (unpack(data, width, 1001) == ids).all()


def test_random_access():
    class Sink(io.BytesIO):
        def close(self):
            pass

    out, rng = Sink(), np.random.default_rng(1)
    ids = rng.integers(0, 1 << 17, 3 * BLOCK + 77, np.uint32)
    writer = TokenWriter(out, 17)
    writer.add([5, None], ids[:100], np.array([40, 100]))
    writer.add([6], ids[100:], np.array([len(ids) - 100]))
    writer.close()
    file = TokenFile(pa.PythonFile(io.BytesIO(out.getvalue()), "r"))
    for a, b in [(0, 0), (0, 1), (BLOCK - 1, BLOCK + 1), (2 * BLOCK, len(ids)), (0, len(ids))]:
        assert (file.ids(a, b) == ids[a:b]).all()
    assert [(n, s, len(x)) for n, s, x in file.documents(at_once=50)] == [(5, 0, 40), (None, 40, 60), (6, 100, len(ids) - 100)]


@pytest.mark.parametrize("kind", ["word_bpe_49k", "cased", "byte_bpe_50k"])
def test_files_hold_the_librarys_ids(spark, docs, tmp_path, kind):
    path = os.path.join(os.environ["TOKENIZER_DIR"], f"{kind}.json")
    if kind == "cased":
        with open(path.replace(kind, "word_bpe_49k"), encoding="utf-8") as file:
            spec = json.load(file)
        spec["normalizer"]["normalizers"].pop()
        path = f"{tmp_path}/cased.json"
        with open(path, "w", encoding="utf-8") as file:
            json.dump(spec, file)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    files = write_token_files(spark.createDataFrame(docs[::-1], "doc_id long, text string").repartition(5), path, f"{tmp_path}/tokens", 1)
    got = sorted(map(tuple, read_token_files(files).collect()))
    start, wanted = 0, []
    for i, text in sorted(docs, key=lambda d: d[0]):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        wanted.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert got == wanted
    none = write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, f"{tmp_path}/none", 1)
    assert read_token_files(none).count() == 0
