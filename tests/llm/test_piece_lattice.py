"""Piece ids against the model's own library, and back to the text."""

import os
import tempfile
import tracemalloc

import pyarrow as pa

from lodlens.llm import queries
from lodlens.llm.piece_lattice import decode_ids, encode_texts, piece_table
from tests.llm.texts import frame, sample_rows

ODD = [" ", " a  b ", "a\tb\n c", "é é ﬁ Ａ", "a▁b", "\xa0x", "<s> </s>", "\x00a", "😀 12345 aaaaaaaaaaaaa", 
       "The quick brown fox internationalization's counter-revolutionary", "ababababab banana bananas", "x" * 3000]
SPACES = " " * 40 + "x"


def test_ids_equal_the_library_and_decode_to_the_text(spark):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = [r for r in sample_rows() if len(r[1] or "") < 50_000]
    rows += [(1000 + i, text, *rows[0][2:]) for i, text in enumerate([*ODD, SPACES])]
    pieces = piece_table(spark)
    encoded = encode_texts(frame(spark, rows), pieces)
    got = encoded.collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.ids for r in got if r.doc_id < 1000 + len(ODD)} == {
        r[0]: library.encode(r[1] or "") for r in rows if r[1] != SPACES}
    decoded = {r.doc_id: r.text for r in decode_ids(encoded, pieces).collect()}
    assert decoded == {r[0]: (r[1] or "").replace("▁", " ") for r in rows}
    folder = tempfile.mkdtemp()
    frame(spark, rows[:20] + rows[:1]).write.parquet(f"{folder}/documents.parquet")
    both = queries.encoded_pieces(spark, folder).collect()
    assert sorted((r.doc_id, r.ids, r.text) for r in both) == sorted(
        (r[0], library.encode(r[1] or ""), r[1] or "") for r in rows[:20] + rows[:1])
    assert encode_texts(frame(spark, rows).where("doc_id < 0"), pieces).count() == 0


def test_encoding_moves_no_words_and_takes_long_words(spark, capsys):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    text = "counterrevolutionary" * 2000
    encoded = encode_texts(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string"), piece_table(spark))
    encoded.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert {r.doc_id: r.ids for r in encoded.collect()} == {1: library.encode(text), 2: []}


def test_memory_does_not_grow_with_the_number_of_different_words(spark, monkeypatch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    pieces = piece_table(spark)
    monkeypatch.setattr(type(docs), "mapInArrow", lambda self, function, schema: function)
    encode, held = encode_texts(docs, pieces), []

    def batches():
        for i in range(5):
            held.append(tracemalloc.get_traced_memory()[0])
            yield pa.RecordBatch.from_pydict({"doc_id": [i], "text": [" ".join(f"word{i}{k:05}" for k in range(20_000))]})

    tracemalloc.start()
    try:
        assert sum(len(batch) for batch in encode(batches())) == 5
    finally:
        tracemalloc.stop()
    assert held[-1] - held[1] < 1 << 20


def test_ids_that_are_no_whole_characters_decode_to_replacements(spark):
    pieces = piece_table(spark)
    byte = {r["hex"]: r["id"] for r in pieces.where("piece IS NULL").collect()}
    x = pieces.where("piece = 'x'").first()["id"]
    encoded = spark.createDataFrame([(1, [byte["C3"], x]), (2, [byte["C3"], byte["A9"]]), (3, [])], "doc_id long, ids array<int>")
    assert {r.doc_id: r.text for r in decode_ids(encoded, pieces).collect()} == {1: "\ufffdx", 2: "é", 3: ""}
