import random

import pytest
from sentencepiece import SentencePieceProcessor

from jobmart.llm.pieces import Pieces, decode, encode, settled
from jobmart.llm.tokens import tokenizer_file

# Appended to a serialized model, this sets trainer_spec.model_type to unigram.
UNIGRAM = b"\x12\x02\x18\x01"
ODD = ["", " ", "a", "  a  b ", "tab\tline\n\nend ", "日本語テキスト", "😀😀 été", "x" * 300, "▁under▁ ▁", "internationalization of representations", "\x00\x01"]


def made_up_texts(seed, count=300):
    draw = random.Random(seed)
    parts = ["th", "er", "ing", "on", "a", "e", " ", " ", "  ", "é", "ñ", ".", ",", "\n", "0", "17", "ancell", "ation", "Token", "語", "😀", "add", "Event", "THE"]
    return ODD + ["".join(draw.choices(parts, k=draw.randrange(1, 60))) for _ in range(count)]


@pytest.mark.parametrize("kind", [b"", UNIGRAM])
def test_ids_equal_those_of_the_library(kind):
    model = open(tokenizer_file("piece_bpe_32k.model"), "rb").read() + kind
    own, library = Pieces(model), SentencePieceProcessor(model_proto=model)
    score = lambda ids: sum(library.get_score(i) for i in ids if not library.is_byte(i))
    for text in made_up_texts(1):
        if kind:  # pieces of spaces and unknown characters weigh so much that the library's sums lose the rest
            text = " ".join("".join(c for c in text if c.isascii() and (c.isalnum() or c == " ")).split())
        found, wanted = own.encode(library.normalize(text)).tolist(), library.encode(text)
        assert found == wanted or kind and score(found) >= score(wanted) - 0.01 * len(text), text


def test_short_words_are_merged_without_weighing_their_pieces():
    model = open(tokenizer_file("piece_bpe_32k.model"), "rb").read()
    own, text = Pieces(model), " ".join(made_up_texts(4, 50)[len(ODD):])
    assert own.encode(own.own.normalize(text)).tolist() == own.own.encode(text)
    assert own.segments and not own.fits


@pytest.mark.parametrize("chunk", [40, 64])
def test_chunks_give_the_ids_of_the_whole_text(chunk):
    model = open(tokenizer_file("piece_bpe_32k.model"), "rb").read()
    own = Pieces(model)
    for text in made_up_texts(2, 150):
        text = own.own.normalize(text)
        if not text:
            continue
        spans = own.chunks(len(text), chunk)
        matrices = [{((a, b), (c, d)): w for a, b, c, d, w in own.transfer(text, *s)} for s in spans]
        ends = settled(matrices)
        ids = [i for s, a, b in zip(spans, ends[:-1], ends[1:]) for i in own.between(text, *s, a, b).tolist()]
        assert ids == own.encode(text).tolist(), text


def test_round_trip(spark):
    texts = [None, *made_up_texts(3, 40), "word and more " * 60]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)
    library = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    ids, back = {}, {}
    for r in decode(encode(table, chunk=100)).orderBy("doc_id", "chunk").collect():
        ids.setdefault(r.doc_id, []).extend(r.ids)
        back[r.doc_id] = back.get(r.doc_id, "") + r.text
    assert ids == {i: library.encode(t or "") for i, t in enumerate(texts)}
    assert back == {i: (t or "").replace("▁", " ") for i, t in enumerate(texts)}
