import os
import zlib

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from salesstrata.llm import packing, pieces

ODD = ["", " ", "  a  b ", "\n\nx\ty", "▁a", "日本語 テキスト", "𝔸 é", "<s> <0x41> <|endoftext|>", "a" * 70, "don't STOP it's 12.5%", "İstanbul ΣΑΣ", "x y z"]


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _texts(spark, data_dir):
    return ODD + [r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()]


def test_pieces_equal_the_reference_encoder(spark, data_dir, odd_docs, no_docs):
    with open(_file("piece_bpe_32k.model"), "rb") as f:
        transducer = pieces.PieceTransducer(f.read())
    reader = SentencePieceProcessor(model_file=_file("piece_bpe_32k.model"))
    for text in _texts(spark, data_dir):
        ids = np.frombuffer(transducer.encode(text), np.int32)
        assert ids.tolist() == reader.encode(text)
        assert transducer.decode(ids) == text.replace(pieces.SPACE, " ")
    assert pieces.encode(odd_docs).where("restored").count() == odd_docs.count()
    assert pieces.encode(no_docs).count() == 0


def test_packed_documents(spark, data_dir, odd_docs, no_docs):
    texts = _texts(spark, data_dir)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    tokenizer = Tokenizer.from_file(_file("word_bpe_49k.json"))
    wanted = set()
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], np.uint32)
        for piece, start in enumerate(range(0, len(ids), 4096)):
            some = ids[start : start + 4096]
            wanted.add((i, piece, start, len(some), zlib.crc32(some.tobytes())))
    rows = packing.pack(docs).collect()
    assert {tuple(r)[:5] for r in rows} == wanted and len(rows) == len(wanted)
    _assert_gapless(rows, 4096)
    assert len({r.sequence_id for r in rows}) <= -(-sum(r.length for r in rows) // 4096) + 1
    odd = packing.pack(odd_docs, tokens=64).collect()
    _assert_gapless(odd, 64)
    assert {r.doc_id for r in odd} == {*range(7), None}
    assert packing.pack(no_docs).count() == 0


def _assert_gapless(rows, tokens):
    end = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == end.get(r.sequence_id, 0)
        end[r.sequence_id] = r.offset + r.length
    assert max(end.values()) <= tokens


def test_plans_place_every_document_once():
    random = np.random.default_rng(4)
    for _ in range(30):
        lengths = {int(x): int(random.integers(1, 50)) for x in random.integers(1, 101, random.integers(1, 40))}
        made = packing.plan(lengths, 100)
        placed, filled = {}, {}
        for length, documents, sequence, each, offset in made.places:
            placed[length] = placed.get(length, 0) + documents
            for n in range(documents):
                filled.setdefault(sequence + n // each, []).append((offset + n % each * length, length))
        assert placed == lengths and set(filled) == set(range(made.sequences))
        for spans in filled.values():
            at = 0
            for offset, length in sorted(spans):
                assert offset == at
                at += length
            assert at <= 100
