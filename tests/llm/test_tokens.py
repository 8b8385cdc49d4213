import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hivewatch.llm.packing import pack_pieces, token_pieces
from hivewatch.llm.sentencepieces import PieceCoder, decode_pieces, encode_pieces, model_file
from hivewatch.llm.token_files import count_document_tokens
from hivewatch.llm.tokens import Encoder, vocabulary
from tests.llm.rows import corpus, documents

SPACED = [" a", "a ", "a   b", "a\n b \nc", "x<|endoftext|> y", "it's 12.5", "a  b"]


def test_encoder_equals_the_tokenizer():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = SPACED + corpus()
    for text, ids in zip(texts, Encoder(vocabulary()).encode(pa.array(texts))):
        assert ids.tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def test_packed_sequences_hold_every_token_once(spark):
    docs = documents(spark, corpus())
    rows = pack_pieces(token_pieces(docs, vocabulary(), capacity=64), capacity=64, open_windows=3).collect()
    sequences, tokens = defaultdict(list), defaultdict(list)
    for r in rows:
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length
        sequences[r.sequence_id].append((r.offset, r.length))
        tokens[r.doc_id].append((r.start, r.length, r.doc_tokens))
    for places in sequences.values():
        assert [o for o, _ in sorted(places)] == np.cumsum([0] + [n for _, n in sorted(places)])[:-1].tolist()
        assert sum(n for _, n in places) <= 64
    for pieces in tokens.values():
        assert sum(n for _, n, _ in pieces) == pieces[0][2]
    assert len(tokens) == len(corpus())
    assert pack_pieces(token_pieces(docs.limit(0), vocabulary())).count() == 0


def test_pieces_equal_the_library_and_decode_to_the_text(spark):
    model, texts = model_file(), SPACED + corpus()
    library = SentencePieceProcessor(model_proto=model)
    for text, ids in zip(texts, PieceCoder(model).encode([t or "" for t in texts])):
        assert ids.tolist() == library.encode(text or "")
    coded = decode_pieces(encode_pieces(documents(spark, texts), model), model, text="again")
    assert all(r.again == (r.text or "") for r in coded.collect())


def test_documents_are_counted_across_blocks(spark, tmp_path):
    files = {"a": [5, 6, 0, 0, 7, 8, 9, 0, 4], "b": [0], "c": [], "d": [3] * 11}
    for name, ids in files.items():
        (tmp_path / name).write_bytes(np.array(ids, "<u2").tobytes())
    (tmp_path / "e").write_bytes(b"x")
    expected = {("a", 0, 0, 2, True), ("a", 1, 3, 0, True), ("a", 2, 4, 3, True), ("a", 3, 8, 1, False),
                ("b", 0, 0, 0, True), ("d", 0, 0, 11, False)}
    for block in (1, 2, 3, 100):
        rows = count_document_tokens(spark, f"file://{tmp_path}/*", end_id=0, block_tokens=block).collect()
        assert {(r.file[-1], r.document, r.start, r.n_tokens, r.ended) for r in rows} == expected


def test_document_ends_stay_out_of_the_running_totals(spark, tmp_path):
    np.array([5, 0, 6, 7, 0, 8], "<u2").tofile(tmp_path / "a")
    plans = [count_document_tokens(spark, f"file://{tmp_path}/*", end_id=0, block_tokens=2)
             ._jdf.queryExecution().optimizedPlan()]
    windows = 0
    while plans:
        plan = plans.pop()
        below = [plan.children().apply(i) for i in range(plan.children().size())]
        if plan.nodeName() == "Window":
            windows += 1
            output = below[0].output()
            assert "array" not in {output.apply(i).dataType().typeName() for i in range(output.size())}
        plans += below
    assert windows
