"""Words are encoded by their parts only where the library gives the same tokens."""

import json

import pyarrow as pa
from tokenizers import Tokenizer

from contrail.llm.plain_words import by_parts
from contrail.llm.queries import tokenizer_file
from contrail.llm.token_counts import text_counter


def test_words_with_special_strings_count_as_in_the_library():
    with open(tokenizer_file("word_bpe_49k.json"), "rb") as file:
        spec = file.read()
    special = [t["content"] for t in json.loads(spec)["added_tokens"]]
    texts = [f"one{s}two {s.upper()} {s.lower()}! and {s}" for s in special] + ["", "Don't, A.B-C 12x", "Ünï ß İx"]
    library = Tokenizer.from_buffer(spec)
    expected = [len(library.encode(t, add_special_tokens=False).ids) for t in texts]
    assert text_counter("x.json", spec)(pa.array(texts)).tolist() == expected


def test_plain_words_do_not_take_the_full_way(monkeypatch):
    from contrail.llm import token_counts

    asked = []
    through = token_counts.by_parts
    monkeypatch.setattr(token_counts, "by_parts", lambda t, full, special: through(t, lambda words: asked.extend(words) or full(words), special))
    with open(tokenizer_file("word_bpe_49k.json"), "rb") as file:
        count = text_counter("x.json", file.read())
    assert count(pa.array(["plain words, nothing else", "it's"])).sum() > 0
    assert asked == ["it's"]


def test_line_ends_within_words_only_part_them():
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        library = Tokenizer.from_str(file.read())
    words, asked = ["end.\nNext", "\n", "\n\nÜber,\n", "one\ntwo", "Plain"], []
    encode = by_parts(library, lambda hard: asked.extend(hard) or [[] for _ in hard])
    assert encode(words) == [library.encode(w, add_special_tokens=False).ids for w in words]
    assert asked == []
