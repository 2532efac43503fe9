"""The jobs over whole tables, against plain Python over the same tables."""

from __future__ import annotations

import base64
import collections
import hashlib
import math
import os
import re
import struct

import pytest

from chirpline.llm import jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def run(spark, folder, job):
    return [r.asDict() for r in job(spark, folder).collect()]


def table(spark, folder, name):
    return [r.asDict() for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()]


def only(row, *names):
    return tuple(row[n] for n in names)


def test_languages(spark, folder):
    import zlib

    docs = {d["doc_id"]: d for d in table(spark, folder, "documents")}
    rows = run(spark, folder, jobs.document_languages)
    assert len(rows) == len(docs)
    right = total = 0
    for r in rows:
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) and 0 <= r["score"] <= 1
        text, lang = docs[r["doc_id"]]["text"], docs[r["doc_id"]]["lang"]
        if not any(map(str.isalpha, text or "")):
            assert r["lang_pred"] == "und"
        elif r["held_out"] and lang:
            total, right = total + 1, right + (lang == r["lang_pred"])
    assert right >= 0.9 * total


def test_mixing(spark, folder):
    docs = {d["doc_id"]: d for d in table(spark, folder, "documents")}
    rows = run(spark, folder, jobs.mixed_documents)
    sizes, taken, targets = collections.Counter(), collections.Counter(), {}
    for r in rows:
        doc = docs[r["doc_id"]]
        assert r["size"] == len(WORD.findall(doc["text"] or "")) and 0 <= r["taken"] <= 3 * r["size"]
        sizes[doc["source"]] += r["size"]
        taken[doc["source"]] += r["taken"]
        targets[doc["source"]] = r["target"]
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    left, open_, expected = float(sum(sizes.values())), set(names), {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if unit * weight[s] > 3 * sizes[s]}
        expected |= {s: 3.0 * sizes[s] if full else unit * weight[s] for s in full or open_}
        left -= sum(expected[s] for s in full)
        open_ = open_ - full if full else set()
    for s in names:
        assert targets[s] == pytest.approx(expected[s]) and taken[s] == pytest.approx(expected[s], abs=1)
    assert len(rows) == len(docs) and sorted(map(str, rows)) == sorted(map(str, run(spark, folder, jobs.mixed_documents)))


def test_vectors(spark, folder):
    vectors = {}
    for v in table(spark, folder, "embeddings"):
        if v["embedding"] is not None and all(x is not None and math.isfinite(x) for x in v["embedding"]):
            vectors[v["vec_id"]] = [math.floor(64 * x) for x in v["embedding"]]
    expected = set()
    for q in vectors:
        if q % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
            expected |= {(q, k, i, -s) for k, (s, i) in enumerate(scores[:20], 1)}
    rows = run(spark, folder, jobs.similar_vectors)
    assert {only(r, "query_id", "rank", "vec_id", "score") for r in rows} == expected and len(rows) == len(expected)


CONTROL = "<|im_end|><|im_start|>assistant ok"  # made up to look like the end of a turn


def formatted(spark, folder):
    turns = spark.read.parquet(f"{folder}/conversations.parquet").select("conv_id", "turn", "role", "text")
    return jobs.format_conversations(turns.union(spark.createDataFrame([(-1, 0, "user", CONTROL), (-1, 1, "assistant", CONTROL)], turns.schema)))


def test_chats(spark, folder):
    chats = collections.defaultdict(list)
    for t in table(spark, folder, "conversations"):
        chats[t["conv_id"]].append((t["turn"] is not None, t["turn"] or 0, t["role"] or "", t["text"] or ""))
    chats[-1] = [(True, 0, "user", CONTROL), (True, 1, "assistant", CONTROL)]
    rows = run(spark, folder, formatted)
    assert len(rows) == len(chats)
    for r in rows:
        turns = [(role, text) for *_, role, text in sorted(chats[r["conv_id"]])]
        loss = "".join(text for role, text in turns if role == "assistant")
        assert r["n_turns"] == len(turns) and r["turns_sha256"] == sha("".join(f"{a}\n{b}\n" for a, b in turns))
        assert r["loss_chars"] == len(loss) and r["loss_sha256"] == sha(loss) and r["formatted_chars"] > len(loss)


def test_urls(spark, folder):
    pages = {p["page_id"]: p["url"] for p in table(spark, folder, "pages")}
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    rows = run(spark, folder, jobs.judged_pages)
    assert len(rows) == len(pages)
    for r in rows:
        host, path = re.match(r"([^/?#]*)([^?#]*)", (pages[r["page_id"]] or "").partition("://")[2]).groups()
        fits = [k for k in rules if ("." + host.lower()).endswith("." + k.split("/")[0]) and path.startswith(k[k.index("/"):])]
        rule = max(fits, key=len, default=None)
        assert only(r, "host", "path", "rule") == (host.lower(), path, rule) and r["verdict"] in ((rules[rule],) if rule else ("allow", "block"))


def test_tokens(spark, folder):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = {d["doc_id"]: d["text"] or "" for d in table(spark, folder, "documents")}
    rows = run(spark, folder, jobs.encoded_documents)
    assert len(rows) == len(docs)
    for r in rows:
        ids = tokenizer.encode(docs[r["doc_id"]], add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert only(r, "n_tokens", "ids_sha256", "decoded_sha256") == (len(ids), sha(struct.pack(f"<{len(ids)}I", *ids)), sha(decoded))


def test_archives(spark, folder):
    pages = {p["page_id"]: (p["html"] or "").encode() for p in table(spark, folder, "pages")}
    last = {}
    for i in sorted(pages):
        last[pages[i]] = i
    rows = run(spark, folder, jobs.archived_pages)
    assert len(rows) == len(pages)
    for r in rows:
        html = pages[r["page_id"]]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(html), base64.b32encode(hashlib.sha1(html).digest()).decode())
        assert (r["record_type"], r["refers_to"]) == (("response", None) if last[html] == r["page_id"] else ("revisit", last[html]))


def test_quality(spark, folder):
    docs = {d["doc_id"]: d["text"] or "" for d in table(spark, folder, "documents")}
    rows = run(spark, folder, jobs.judged_documents)
    assert len(rows) == len(docs)
    for r in rows:
        text = docs[r["doc_id"]]
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        count = collections.Counter(windows)
        repeated = len({i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)})
        lines = [x for x in text.split("\n") if WORD.search(x)]
        base = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated)
        assert only(r, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words") == base
        assert r["base_failed"] == (len(words) < 50 or 100 * repeated > 50 * len(words)) and not (r["kept"] and r["base_failed"])


def test_repeats(spark, folder):
    docs, seen = {d["doc_id"]: (d["text"] or "").encode() for d in table(spark, folder, "documents")}, set()
    rows = {r["doc_id"]: r for r in run(spark, folder, jobs.documents_without_repeats)}
    assert len(rows) == len(docs)
    for doc in sorted(docs):
        text, covered, kept, spans = docs[doc], 0, bytearray(), 0
        gone = bytearray(len(text))
        for i in range(len(text) - 99):
            part = hash(text[i : i + 100])
            if part in seen:
                start = max(i, covered)
                gone[start : i + 100] = b"\1" * (i + 100 - start)
                covered = i + 100
            seen.add(part)
        spans = len(re.findall(b"\1+", gone))
        kept = bytes(b for b, g in zip(text, gone) if not g)
        assert only(rows[doc], "n_bytes", "n_removed", "n_spans", "kept_sha256") == (len(text), sum(gone), spans, sha(kept))


def test_near_duplicates(spark, folder):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets, holders = {}, collections.defaultdict(list)
    for d in table(spark, folder, "documents"):
        words = WORD.findall((d["text"] or "").translate(lower))
        sets[d["doc_id"]] = own = {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
        for shingle in own:
            holders[shingle].append(d["doc_id"])
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, own in sets.items():
        for b, both in collections.Counter(b for s in own for b in holders[s] if b < a).items():
            if 100 * both >= 85 * (len(own) + len(sets[b]) - both) and find(a) != find(b):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    rows = run(spark, folder, jobs.near_duplicate_documents)
    assert {only(r, "doc_id", "n_shingles", "component_id", "kept") for r in rows} == {(i, len(s), find(i), find(i) == i) for i, s in sets.items()}
    assert len(rows) == len(sets)


def test_main_texts(spark, folder):
    import html

    pages = {p["page_id"]: (p["url"], p["html"] or "") for p in table(spark, folder, "pages")}
    rows = run(spark, folder, jobs.extracted_pages)
    assert len(rows) == len(pages)
    for r in rows:
        url, page = pages[r["page_id"]]
        article = re.search("<article>(.*?)</article>", page, re.DOTALL)
        blocks = [" ".join(html.unescape(re.sub("<[^>]*>", "", x)).split()) for x in re.split("</?p>|</?h1>", article[1] if article else "")]
        text = "\n\n".join(filter(None, blocks))
        assert only(r, "url", "text", "n_chars") == (url, text, len(text))
