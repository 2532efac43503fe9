"""Byte-pair encoding of whole texts with a lexicon of frequent words.

Most words of a text come from a small vocabulary. Their token ids are found
once with the tokenizer, compiled into a transducer and sent to the executors
as a file, which all workers of a machine map into memory. Other words go
through the tokenizer's own merges.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField
from tokenizers import Tokenizer

from chirpline.llm.columns import slices, with_arrow_columns
from chirpline.llm.lexicon import Lexicon, compile_lexicon
from chirpline.llm.storage import saved

#: Longer words are rare, and stay out of the lexicon.
MAX_WORD_BYTES = 40


def _tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=2)
def _worker_tokenizer(definition: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return _tokenizer(definition)


@lru_cache(maxsize=2)
def _worker_lexicon(name: str) -> Lexicon:
    return Lexicon(np.load(SparkFiles.get(name), mmap_mode="r"))


def _encoded(tokenizer: Tokenizer, words: list[bytes]) -> list[bytes]:
    """The ids of each word as little-endian unsigned 32-bit integers, many words at a time."""
    found: list[bytes] = []
    for at in range(0, len(words), 2000):
        own = [w.decode() for w in words[at : at + 2000]]
        coded = tokenizer.encode(own, is_pretokenized=True, add_special_tokens=False)
        ids = np.array(coded.ids, dtype="<u4")
        ends = np.searchsorted(np.array(coded.word_ids, dtype=np.int64), np.arange(len(own)), side="right")
        found += [x.tobytes() for x in np.split(ids, ends[:-1])]
    return found


def frequent_words(docs: DataFrame, text_col: str, size: int) -> list[bytes]:
    """The most frequent words of all texts, ``size`` at most, counted in each task before they are shuffled.

    Words are taken down to a least count, so that only the chosen ones reach
    the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, length in slices(batch.column(0)):
                counts: Counter[bytes] = Counter()
                for text in batch.column(0).slice(start, length):
                    counts.update((text.as_py() or b"").split())
                words = [w for w in counts if len(w) <= MAX_WORD_BYTES]
                yield pa.record_batch([pa.array(words, pa.binary()), pa.array([counts[w] for w in words], pa.int64())], names=["word", "n"])

    counts = docs.select(F.col(text_col).cast("binary")).mapInArrow(count, "word binary, n long")
    counts = saved(counts.groupBy("word").agg(F.sum("n").alias("n")).where("n > 1"))
    steps = counts.groupBy(F.floor(F.log2("n") * 16).alias("step")).agg(F.count("*").alias("words"), F.min("n").alias("least"))
    least, total = None, 0
    for row in sorted(steps.collect(), reverse=True):
        total += row.words
        if total > size:
            break
        least = row.least
    return [] if least is None else [bytes(row.word) for row in counts.where(F.col("n") >= least).collect()]


def encode_texts(
    docs: DataFrame, tokenizer_path: str, lexicon_size: int = 200_000, text_col: str = "text", tokens_col: str = "tokens"
) -> DataFrame:
    """Add the token ids of each whole text as little-endian unsigned 32-bit integers.

    The result equals the tokenizer's own encoding without added special
    tokens. The tokenizer must drop white space, so that a text's words can be
    encoded one by one. A null or empty text has no tokens. All columns of
    ``docs`` stay, but for one that is already called ``tokens_col``, which is
    replaced.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    words = frequent_words(docs, text_col, lexicon_size)
    ids = (np.frombuffer(x, dtype="<u4").tolist() for x in _encoded(_tokenizer(definition), words))
    table = compile_lexicon(dict(zip(words, ids, strict=True)))
    name = f"lexicon-{uuid.uuid4().hex}.npy"
    path = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="run-")), name)
    np.save(path, table)
    docs.sparkSession.sparkContext.addFile(path)

    def ids_of(words: list[bytes]) -> dict[bytes, bytes]:
        lexicon = _worker_lexicon(name)
        numbers = lexicon.numbers(words).tolist()
        found = {w: lexicon.ids(n).astype("<u4").tobytes() for w, n in zip(words, numbers, strict=True) if n >= 0}
        rest = [w for w in words if w not in found]
        return found | dict(zip(rest, _encoded(_worker_tokenizer(definition), rest), strict=True))

    def encode(texts: pa.Array) -> list[pa.Array]:
        split = [(x.as_py() or b"").split() for x in texts]
        ids = ids_of(list(set().union(*split)))
        return [pa.array([b"".join(map(ids.__getitem__, own)) for own in split], pa.binary())]

    return with_arrow_columns(docs, F.col(text_col).cast("binary"), [StructField(tokens_col, BinaryType())], encode, 8 << 20)


def decode_tokens(docs: DataFrame, tokenizer_path: str, tokens_col: str = "tokens", text_col: str = "decoded") -> DataFrame:
    """Add the text that the tokenizer makes of encoded token ids, special tokens included.

    Null tokens give an empty text. A column called ``text_col`` is replaced.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()

    def decode(tokens: pa.Array) -> list[pa.Array]:
        tokenizer = _worker_tokenizer(definition)
        rows = (np.frombuffer(x.as_py() or b"", dtype="<u4").tolist() for x in tokens)
        if tokenizer.decoder is not None:
            return [pa.array([tokenizer.decode(ids, skip_special_tokens=False) for ids in rows], pa.string())]
        names = _token_names(definition)
        return [pa.array([" ".join(map(names.__getitem__, ids)) for ids in rows], pa.string())]

    return with_arrow_columns(docs, F.col(tokens_col), [StructField(text_col, StringType())], decode)


@lru_cache(maxsize=2)
def _token_names(definition: str) -> dict[int, str]:
    return {i: name for name, i in _worker_tokenizer(definition).get_vocab(with_added_tokens=True).items()}
