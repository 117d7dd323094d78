import random
import struct
import zlib

import numpy as np
from tokenizers import Tokenizer

from jobmart.llm.packing import fullest, pack_documents
from jobmart.llm.tokens import WordTokens, tokenizer_file


def test_fullest_combination_against_all_subsets():
    draw = random.Random(1)
    for _ in range(200):
        items = [draw.randrange(1, 30) for _ in range(draw.randrange(9))]
        sums = {0}
        for x in items:
            sums |= {s + x for s in sums}
        room = draw.randrange(60)
        found = fullest(np.bincount(items, minlength=61), room)
        assert sum(found) == max(s for s in sums if s <= room)
        assert all(found.count(x) <= items.count(x) for x in found)


ODD = [None, "", " \n", "Hello, World's 12³ <|endoftext|> end", "ÉTÉ çà œuvre Straße ΣΑΣ ǅ été", "a b c\x1fd \x7f", "日本語 текст 😀", "it's they'll 'S x_y--z !!", "x" * 9000, "word " * 5000]


def test_ids_are_those_of_the_whole_tokenizer():
    path = tokenizer_file("word_bpe_49k.json")
    own, whole = WordTokens(open(path, encoding="utf-8").read()), Tokenizer.from_file(path)
    for text in ODD:
        ids = whole.encode(text or "", add_special_tokens=False).ids
        assert own.packed((text or "").encode()) == struct.pack(f"<{len(ids)}I", *ids)


def test_every_token_is_placed_once_without_gaps(spark):
    draw = random.Random(2)
    texts = [*ODD, *(" ".join(draw.choices(["the", "and", "unlikely", "12"], k=draw.randrange(900))) for _ in range(300))]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, offset string").repartition(4)
    rows = pack_documents(table).collect()
    whole = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, t in enumerate(texts):
        ids = [*whole.encode(t or "", add_special_tokens=False).ids, 0]
        expected = [(k, a, len(ids[a : a + 2048]), zlib.crc32(struct.pack(f"<{len(ids[a : a + 2048])}I", *ids[a : a + 2048]))) for k, a in enumerate(range(0, len(ids), 2048))]
        assert sorted((r.piece, r.start, r.length, r.ids_crc32) for r in pieces[i]) == expected
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048
    assert len(sequences) <= -(-sum(r.length for r in rows) // 2048) + 1


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
