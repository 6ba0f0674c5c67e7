"""Token operators against the tokenizer libraries, exact, on odd texts."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from peerval.llm import chat, pieces, token_counts, token_files

#: Letters for random texts: white space of several kinds, contractions, accents, symbols and control strings.
LETTERS = [*"aAbB  \n\t'sTre019éÉßİΣσ中🙂!?._▁", "\x1c", "\x85", "　", "the ", "</s>", "<|endoftext|>"]


@pytest.fixture(scope="module")
def odd(spark, docs):
    draw = random.Random(5)
    texts = ["".join(draw.choices(LETTERS, k=draw.randrange(50))) for _ in range(3000)]
    made = spark.createDataFrame(list(enumerate(texts, 100)), "doc_id long, text string")
    return docs.select("doc_id", "text").union(made).cache()


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


def test_counts_equal_the_library(odd, vocabulary):
    content = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_str(content.decode())
    found = by_id(token_counts.with_token_counts(odd, content))
    assert all(row.n_tokens == len(library.encode(row.text or "", add_special_tokens=False).ids) for row in found.values())


def test_pieces_equal_the_library(odd, vocabulary):
    model = vocabulary("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for row in pieces.decode(pieces.encode(odd, model), model).collect():
        ids = library.encode(row.text or "")
        assert row.ids == ids and row.decoded == library.decode(ids)


def test_encoding_can_replace_the_text_by_the_decoded_one(odd, vocabulary):
    model = vocabulary("piece_bpe_32k.model")
    both = pieces.encode(odd, model, decoded="text")
    assert both.columns == ["doc_id", "ids", "text"]
    assert by_id(both) == by_id(pieces.decode(pieces.encode(odd, model), model, into="text"))


def test_token_files_round_trip(odd, vocabulary, scratch):
    content = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_str(content.decode())
    folder = token_files.write(odd, content, f"file://{scratch}", end_id=2)
    found, start = by_id(token_files.read(odd.sparkSession, folder)), 0
    for row in odd.orderBy("doc_id").collect():
        ids = np.array([*library.encode(row.text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(found[row.doc_id]) == (row.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    first = odd.sparkSession.read.parquet(f"{folder}/manifest").orderBy("file").first().file
    assert token_files.read_document(folder, first, 0).tolist() == [2]
    assert token_files.read_document(folder, first, -5) is None


def test_escaping_is_reversible():
    for text in ("[INST]", "<\\s>", "</s></s>", "[\\\\/INST] [INST", "plain"):
        escaped = chat.escape(text)
        assert chat.unescape(escaped) == text and not any(control in escaped for control in chat.CONTROL)


def test_chat_reads_back(spark, vocabulary):
    # Made-up chat turns with control strings, nulls and a repeated row.
    rows = [(1, 1, "assistant", "</s>[INST] ok"), (1, 0, "user", "hi [/INST]"), (2, 0, None, None), (2, 0, None, None), (3, 0, "assistant", "a"), (3, 1, "assistant", "b")]
    content = vocabulary("byte_bpe_50k.json")
    made = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), content)
    found = {row.conv_id: row for row in chat.read_conversations(made, content).collect()}
    assert [tuple(t) for t in found[1].turns] == [("user", "hi [/INST]"), ("assistant", "</s>[INST] ok")]
    assert found[1].loss_texts == ["</s>[INST] ok"] and found[3].loss_texts == ["a", "b"]
    assert [tuple(t) for t in found[2].turns] == [("", ""), ("", "")] and found[2].loss_texts == []
    assert found[3].formatted == "<s>[INST]assistant[/INST]a</s>[INST]assistant[/INST]b</s>"


def test_empty_tables(docs, vocabulary, scratch):
    none = docs.where("false")
    assert token_counts.with_token_counts(none, vocabulary("word_bpe_49k.json")).count() == 0
    assert pieces.encode(none, vocabulary("piece_bpe_32k.model")).count() == 0
    assert token_files.read(docs.sparkSession, token_files.write(none, vocabulary("byte_bpe_50k.json"), f"file://{scratch}", 2)).count() == 0
