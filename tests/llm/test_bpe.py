"""Encoding and decoding against the tokenizer itself."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from chirpline.llm.bpe import decode_tokens, encode_texts
from chirpline.llm.lexicon import Lexicon, compile_lexicon

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json") if "TOKENIZER_DIR" in os.environ else ""


def test_lexicon_finds_every_word_and_no_other():
    draw = random.Random(3)
    words = {"".join(draw.choices("abcé", k=draw.randrange(1, 8))).encode() for _ in range(3000)}
    known = {w: [i, i + 1][: i % 3] for i, w in enumerate(sorted(words)[::2])}
    table = compile_lexicon(known)
    lexicon = Lexicon(table)
    asked = [*words, b"", b"zz", b"abcabcabcabc"]
    for word, number in zip(asked, lexicon.numbers(asked).tolist()):
        assert (number >= 0) == (word in known)
        if number >= 0:
            assert lexicon.ids(number).tolist() == known[word]
    assert table[1] < len(b"".join(known)) / 3  # shared suffixes
    assert Lexicon(compile_lexicon({})).numbers([b"a"]).tolist() == [-1]


def test_equals_the_tokenizer(spark):
    texts = [
        None, "", " \n ", "Hello the  wÖrld's end<|endoftext|>x ΑΣ ΑΣ.", "é ́a a b c\x1cd\x85e", "İi ǅ ﬁ 12345 ½ ٣٤",
        "🙂🙂 don't WE'LL 'S <|startoftext|> <|endoftext|", "x" * 5000, "word " * 20_000, "a\x00b �",
    ]
    rows = [(i, t, "own", 1) for i, t in enumerate(texts)]
    small = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    rows += [(100 + r.doc_id, r.text, None, None) for r in small.collect()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string, _source int")
    tokenizer = Tokenizer.from_file(PATH)
    out = decode_tokens(encode_texts(docs, PATH, lexicon_size=200), PATH).collect()
    assert len(out) == len(rows)
    for row in out:
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.tokens, "<u4").tolist() == ids, row.text
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert decode_tokens(encode_texts(docs, PATH), PATH).columns == ["doc_id", "text", "tokens", "decoded"]
    assert encode_texts(docs, PATH).count() == 0
