"""Groups and links of two tokenizers against whole texts encoded by their libraries."""

from collections import Counter
from hashlib import sha256
from types import SimpleNamespace

import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from jobmart.llm.alignment import MEASURED, align, sliced
from jobmart.llm.tokens import tokenizer_file

TEXTS = [
    None, "", " ", "\n", "a", "The cat's  mat,\n\nnot   the\tdog's.\r\n end ", "The cat", "the the the the", "x" * 700, "<|endoftext|> and </s> <s>",
    "a ▁ b", "日本語の文章は空白を含まない。" * 20, "ééé ñandú 😀😀 \x00\x1f \xa0 　x", "don't we'll '' 's" * 9, "12345 67 --- !!!???" * 8, "a;\r\nb\r c" * 9,
    "Ein Satz mit vielen Worten, der sich wiederholt. " * 12, "naïve—dashes…and“quotes”" * 15, "\n x\n\ny\n",
]


def whole_texts():
    """doc_id -> the expected row, by comparing the byte ranges of all tokens."""
    a, b = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")), SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    a.encode_special_tokens = True
    size = lambda i: 1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode())
    rows, links = {}, {}
    for doc, text in enumerate(TEXTS):
        rows[doc], links[doc] = (0, 0, 0, ""), []
        if not text or "▁" in text:
            continue
        first, second = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        ends = []
        for ids, n in ((first, lambda i: len(a.id_to_token(i))), (second, size)):
            at, own = 0, []
            for i in ids:
                own.append((at, at := at + n(i), i))
            ends.append(own)
        assert ends[0][-1][1] == ends[1][-1][1] == len((" " + text).encode())
        shared = sorted({e for _, e, _ in ends[0]} & {e for _, e, _ in ends[1]})
        groups = []
        for begin, end in zip([0, *shared], shared):
            groups.append("|".join(",".join(str(i) for s, e, i in own if begin <= s and e <= end) for own in ends))
        links[doc] = [(i, j) for s, e, i in ends[0] for t, f, j in ends[1] if s < f and t < e]
        rows[doc] = len(first), len(second), len(groups), sha256(";".join(groups).encode()).hexdigest()
    counts = Counter(x for own in links.values() for x in own)
    best = {}
    for (_, j), n in counts.items():
        best[j] = max(n, best.get(j, 0))
    return {d: (*r[:3], len(links[d]), sum(counts[x] == best[x[1]] for x in links[d]), sum(counts[x] for x in links[d]), r[3]) for d, r in rows.items()}


def test_whole_and_chunked_texts_equal_the_libraries(spark):
    data = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a string").repartition(4)
    wanted = whole_texts()
    for chunk in (1 << 16, 60, 7):
        found = {r.doc_id: tuple(r)[1:] for r in align(data, chunk=chunk).collect()}
        assert found.keys() == wanted.keys()
        assert {d: (TEXTS[d], found[d]) for d in found if found[d] != wanted[d]} == {}, chunk
    assert align(data.limit(0)).count() == 0


def test_few_texts_are_in_memory_as_words_and_links():
    batch = pa.record_batch({"text": ["word " * 12_000] * 40})
    parts = list(sliced(iter([batch]), SimpleNamespace(texts=[], codes={}), lambda _, part: part))
    assert sum(map(len, parts)) == len(batch)
    assert max(sum(map(len, p["text"].to_pylist())) for p in parts) <= MEASURED <= 1 << 20
