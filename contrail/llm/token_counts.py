"""Token counts of texts, kept in a cache by the digest of their content.

A count depends only on the text and on the tokenizer, so it is stored under a
digest of each and never computed twice. Texts are first brought to a form
that the tokenizer can't tell from the original. Only distinct texts that the
cache lacks are encoded; their counts are appended to it as a batch of their
own, so runs may append at the same time, and a text that two of them counted
does no harm.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.plain_words import by_parts, use_one_thread
from contrail.llm.stored import small_batches, stored
from contrail.llm.text_hashes import slices
from contrail.sources.files import marked_folders

CACHED = "digest binary, n_tokens long"
#: Counts of words that a task remembers, and texts or words that the library gets in one call: its results take about 1 KB each.
KEPT_WORDS, AT_ONCE = 100_000, 1_000
#: Splitters whose pieces never hold white space: by kind, or by the pattern of the pieces that they keep.
_SPACE_FREE_KINDS = {"Whitespace", "WhitespaceSplit", "BertPreTokenizer"}
_SPACE_FREE_PIECES = {r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}


def _first_split(spec: dict) -> dict:
    first = spec.get("pre_tokenizer") or {}
    return (first["pretokenizers"] or [{}])[0] if first.get("type") == "Sequence" else first


def _steps(spec: dict) -> list[dict]:
    return (spec.get("normalizer") or {}).get("normalizers", [spec.get("normalizer") or {}])


def splits_lower_case_pieces(tokenizer: bytes) -> bool:
    """Whether texts are lower-cased and cut into runs of letters, single digits and runs of other characters."""
    spec = json.loads(tokenizer)
    return drops_white_space(tokenizer) and "pattern" in _first_split(spec) and {"type": "Lowercase"} in _steps(spec)


def drops_white_space(tokenizer: bytes) -> bool:
    """Whether the tokenizer of a ``tokenizer.json`` only uses white space to tell words apart, so that words can be encoded one by one.

    ``False`` where the file doesn't show it; texts are then taken as they are.
    """
    spec = json.loads(tokenizer)
    first, steps = _first_split(spec), _steps(spec)
    pieces = first.get("invert") and first.get("behavior") == "Removed" and first["pattern"].get("Regex") in _SPACE_FREE_PIECES
    exact = all(not t["lstrip"] and not t["rstrip"] and not t["single_word"] and not set(t["content"]) & set(" \t\n\v\f\r") for t in spec["added_tokens"])
    local = all(s.get("type") in (None, "NFC", "NFD", "NFKC", "NFKD", "Lowercase", "StripAccents", "Replace") for s in steps)
    replaced = all(s["pattern"] == {"Regex": r"\s+"} and s["content"] == " " for s in steps if s.get("type") == "Replace")
    return bool(exact and local and replaced and (pieces or first.get("type") in _SPACE_FREE_KINDS))


def text_counter(path: str, tokenizer: bytes) -> Callable[[pa.Array], np.ndarray]:
    """Counts the tokens of every text as the library for the file does by default, without tokens that it adds around a text."""
    if path.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_proto=tokenizer)
        return lambda texts: np.array([len(ids) for ids in model.encode(texts.to_pylist(), num_threads=1)], np.int64)
    use_one_thread()
    library = tokenizers.Tokenizer.from_buffer(tokenizer)
    library.no_truncation()
    library.no_padding()

    def full(texts: list[str]) -> list[list[int]]:
        return [e.ids for e in library.encode_batch_fast(texts, add_special_tokens=False)]

    added = [t["content"] for t in json.loads(tokenizer)["added_tokens"]]
    encode = by_parts(library, full, added) if splits_lower_case_pieces(tokenizer) else full

    def lengths(texts: list[str]) -> list[int]:
        return [len(ids) for k in range(0, len(texts), AT_ONCE) for ids in encode(texts[k : k + AT_ONCE])]

    if not drops_white_space(tokenizer):
        return lambda texts: np.array(lengths(texts.to_pylist()), np.int64)
    known: dict[str, int] = {}

    def by_words(texts: pa.Array) -> np.ndarray:
        words = pc.ascii_split_whitespace(texts)
        flat = words.flatten().dictionary_encode()
        distinct = flat.dictionary.to_pylist()
        new = [w for w in distinct if w not in known]
        fresh = dict(zip(new, lengths(new)))
        counts = np.array([fresh[w] if w in fresh else known[w] for w in distinct], np.int64)
        if len(known) + len(fresh) > KEPT_WORDS:
            known.clear()
        known.update((w, n) for w, n in fresh.items() if len(w) < 50 and len(fresh) <= KEPT_WORDS)
        sums = np.concatenate([[0], np.cumsum(counts[flat.indices.to_numpy()])]) if len(flat) else np.zeros(1, np.int64)
        bounds = words.offsets.to_numpy() - words.offsets[0].as_py()
        return np.diff(sums[bounds])

    return by_words


def _content(text: Column, loose: bool) -> Column:
    """The text in the form that is counted: no NULL, and single spaces where the tokenizer drops white space."""
    text = F.coalesce(text, F.lit(""))
    return F.btrim(F.regexp_replace(text, r"[ \t\n\x0B\f\r]+", " ")) if loose else text


def count_tokens(docs: DataFrame, tokenizer_path: str, cache: str, keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """The columns ``keep`` of every row with ``n_bytes`` (UTF-8) and ``n_tokens`` of its whole text.

    ``cache`` is a folder that runs share; it is made if missing. NULL texts
    count as empty, repeated rows stay, and an empty table gives no rows. A
    kept column may bear any name but ``n_bytes`` and ``n_tokens``.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, "rb") as file:
        tokenizer = file.read()
    is_model = tokenizer_path.endswith(".model")
    version = f"sentencepiece {sentencepiece.__version__}" if is_model else f"tokenizers {tokenizers.__version__}"
    version = hashlib.sha256(version.encode() + tokenizer).hexdigest()
    loose = not is_model and drops_white_space(tokenizer)
    sent = spark.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = text_counter(tokenizer_path, sent.value)
        for batch in batches:
            for first, last in slices(batch.column(1), 1 << 20):
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(count(part.column(1)), pa.int64())], ["digest", "n_tokens"])
            # Workers outlive their tasks, and Arrow would keep the memory that its largest batch took.
            pa.default_memory_pool().release_unused()

    def cached() -> DataFrame | None:
        batches = marked_folders(spark, f"{cache}/{version}/*/_SUCCESS")
        return spark.read.schema(CACHED).parquet(*batches).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")) if batches else None

    content = _content(F.col(text), loose)
    digest = F.unhex(F.sha2(content, 256))
    rows = stored(docs.select(F.struct(*keep).alias("kept"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"), digest.alias("digest")))
    # Copies are merged before the shuffle, so a text that fills a third of the table is sent once by each task.
    texts = docs.select(digest.alias("digest"), content.alias("content")).groupBy("digest").agg(F.min("content").alias("content"))
    if (before := cached()) is not None:
        texts = texts.join(stored(rows.select("digest").distinct().join(before, "digest", "left_anti")), "digest", "left_semi")
    with small_batches(spark):
        texts.mapInArrow(encode, CACHED).write.parquet(f"{cache}/{version}/{uuid.uuid4().hex}")
    return rows.join(cached(), "digest").select("kept.*", "n_bytes", "n_tokens")
