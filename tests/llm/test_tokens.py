"""Token files and token alignment against the tokenizers themselves.  All texts are made up for the tests."""

import hashlib
import os
import random
import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from loglens.llm import tokenalign, tokenfiles

FOLDER = os.environ["TOKENIZER_DIR"]
SIGNS = [" ", " ", "  ", "\n", "\t", "\r", "\r\n", "a", "The", "é", ";", ");", "'s", "▁", "<s>", "<|endoftext|>", "\x1c", "　", "\xa0", "\x00", "12", "世", "😀", "\x85",
         "é", "́", "ﬁ", "<0x0A>", "﻿", '"', "Σ", "bytes"]


def odd_texts(n):
    draw = random.Random(3)
    return ["".join(draw.choices(SIGNS, k=draw.randint(0, 14))) for _ in range(n)] + [None, "long " * 20_000, "x" * 5_000]


def table(spark, texts):
    """Rows with a repeated and a missing id and a column that is named like one of the operators' own."""
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(3, texts[5], "x"), (None, texts[-2], "x")], "doc_id long, text string, word string").repartition(4)


def test_packed_ids_are_read_from_anywhere():
    rng = np.random.default_rng(0)
    for n in (0, 1, 255, 256, 257, 5000):
        for top in (1, 2, 300, 50_000, 1 << 32):
            ids = rng.integers(0, top, n, dtype=np.uint64).astype(np.uint32)
            ids[::97] = (1 << 32) - 1
            parts = {"doc": [1], "has_id": [1], "doc_end": [n]} | tokenfiles.pack_ids(ids)
            data = f"ids1 0 0 1 {n}".ljust(tokenfiles.HEADER).encode() + b"".join(np.asarray(parts[k]).astype(t).tobytes() for k, t in tokenfiles.SECTIONS.items())
            file = tokenfiles.IdFile(data)
            for first, last in ((0, n), (n // 3, n // 2), (n, n)):
                assert (file.ids(first, last) == ids[first:last]).all()


def test_token_files_hold_every_document_in_order(spark, tmp_path, monkeypatch):
    texts, name = odd_texts(300), f"{FOLDER}/word_bpe_49k.json"
    monkeypatch.setattr(tokenfiles, "FILE_IDS", 500)
    tokenfiles.write_token_files(table(spark, texts), f"{tmp_path}/ids", name)
    encode = Tokenizer.from_file(name).encode
    got = sorted((r.start, r.doc_id, r.n_tokens, r.ids_crc32) for r in tokenfiles.read_documents(spark, f"{tmp_path}/ids").collect())
    ids = [None, *sorted([*range(len(texts)), 3])]
    assert [r[1] for r in got] == ids
    assert [r[0] for r in got] == [0, *np.cumsum([r[2] for r in got])[:-1].tolist()]
    digest = lambda text: (len(own := np.array(encode(text or "", add_special_tokens=False).ids + [1], "<u4")), zlib.crc32(own.tobytes()))
    want = Counter((i, *digest(t)) for i, t in [*enumerate(texts), (3, texts[5]), (None, texts[-2])])
    assert Counter(r[1:] for r in got) == want


def test_empty_table_has_no_tokens(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    tokenfiles.write_token_files(docs, f"{tmp_path}/ids", f"{FOLDER}/word_bpe_49k.json")
    assert tokenfiles.read_documents(spark, f"{tmp_path}/ids").collect() == []
    assert tokenalign.align_tokenizers(docs, f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model").collect() == []


def test_galloping_finds_the_first_number_not_smaller():
    rng = np.random.default_rng(1)
    for n, m in ((0, 5), (1, 1), (40, 3000), (700, 700)):
        short, long = (np.unique(rng.integers(0, 5000, size)) for size in (n, m))
        assert (tokenalign.gallop(short, long) == np.searchsorted(long, short)).all()


def aligned(docs, pair, encode_a, encode_b):
    """Whole texts encoded at once, with all ends and overlaps compared one by one."""
    found, counts = [], Counter()
    for _, text in docs:
        want = f" {text or ''}".encode()
        a, b = encode_a(want.decode(), add_special_tokens=False).ids, encode_b(text or "")
        tokens = [[table[i] for i in ids] for ids, table in ((a, pair.bytes_a), (b, pair.bytes_b))]
        if not text or any(b"".join(t) != want for t in tokens):
            found.append(None)
            continue
        ends_a, ends_b = (np.cumsum([len(x) for x in t]).tolist() for t in tokens)
        common, groups, i, j = set(ends_a) & set(ends_b), [], 0, 0
        for end in sorted(common):
            k, m = ends_a.index(end, i) + 1, ends_b.index(end, j) + 1
            groups.append(",".join(map(str, a[i:k])) + "|" + ",".join(map(str, b[j:m])))
            i, j = k, m
        links, j = [], 0
        for i, end in enumerate(ends_a):
            start = ends_a[i - 1] if i else 0
            while ends_b[j] <= start:
                j += 1
            k = j
            while k < len(b) and (ends_b[k - 1] if k else 0) < end:
                links.append((a[i], b[k]))
                k += 1
        counts.update(links)
        found.append((a, b, groups, links))
    top = Counter()
    for (_, b), n in counts.items():
        top[b] = max(top[b], n)
    return Counter((i, 0, 0, 0, 0, 0, 0, "") if f is None else (
        i, len(f[0]), len(f[1]), len(f[2]), len(f[3]), sum(counts[x] == top[x[1]] for x in f[3]), sum(counts[x] for x in f[3]),
        hashlib.sha256(";".join(f[2]).encode()).hexdigest()) for (i, _), f in zip(docs, found))


def test_alignment_matches_a_plain_one(spark):
    files = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"
    docs = table(spark, odd_texts(1500))
    whole = Tokenizer.from_file(files[0])
    whole.encode_special_tokens = True
    want = aligned([(r.doc_id, r.text) for r in docs.collect()], tokenalign.TokenizerPair(*files), whole.encode, SentencePieceProcessor(model_file=files[1]).encode)
    assert Counter(tuple(r) for r in tokenalign.align_tokenizers(docs, *files).collect()) == want
    assert 0 < sum(n for r, n in want.items() if r[-1] == "") < 1000


def test_a_file_is_read_in_parts(monkeypatch):
    sizes, asked, read = np.random.default_rng(0).integers(1, 900, 200), [], tokenfiles.IdFile.ids
    ids = np.arange(sizes.sum(), dtype=np.uint32)
    monkeypatch.setattr(tokenfiles, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    monkeypatch.setattr(tokenfiles, "BLOCKS_AT_ONCE", 8)
    monkeypatch.setattr(tokenfiles.IdFile, "ids", lambda file, a, b: asked.append(b - a) or read(file, a, b))
    data = tokenfiles._file_bytes(0, [*range(200)], [sizes], [ids])
    [found] = tokenfiles._read_documents(iter([pa.RecordBatch.from_pydict({"content": [data]})]))
    assert found.column("ids_crc32").to_pylist() == [zlib.crc32(own.astype("<u4").tobytes()) for own in np.split(ids, np.cumsum(sizes)[:-1])]
    assert max(asked) < 8 * tokenfiles.BLOCK + 900
