import json

import numpy as np
import pytest
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

from cadence.llm import packing
from llm.texts import prose, table


@pytest.fixture(scope="module")
def vocabulary():
    """A small tokenizer made up for the tests: bytes and a few joined letters, in lower case."""
    letters = pre_tokenizers.ByteLevel.alphabet()
    merges = [("t", "h"), ("th", "e"), ("i", "n"), ("in", "g")]
    ids = {piece: 2 + i for i, piece in enumerate([*sorted(letters), *(a + b for a, b in merges)])}
    tokenizer = Tokenizer(models.BPE(vocab=ids, merges=merges))
    tokenizer.normalizer = normalizers.Lowercase()
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.Whitespace(), pre_tokenizers.ByteLevel(add_prefix_space=False)])
    tokenizer.add_special_tokens(["<|stop|>"])
    return tokenizer.to_str()


def test_pieces_hold_every_token_once(spark, vocabulary):
    assert json.loads(vocabulary)["model"]["type"] == "BPE"
    texts = {1: "The thing", 2: None, 3: "", 4: " \n ", 5: prose("de", 3000, 1), 6: "<|stop|> the, the. (thing)! 'th' 4.5: a's x_y, \"in\".", None: "a b", 7: "x" * 2047}
    docs = table(spark, texts)
    pieces = packing.cut_documents(docs, vocabulary, most=64).toPandas()
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True
    for key, text in texts.items():
        own = pieces[pieces.doc_id.isna() if key is None else pieces.doc_id == key].sort_values("start")
        ids = np.concatenate([np.frombuffer(piece, "<u4") for piece in own.ids])
        assert ids.tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]]
        assert set(own.doc_tokens) == {len(ids)}
        assert (own.length[own.length < 64].diff().dropna() < 0).all()
    assert ((pieces.length & (pieces.length - 1)) == 0).all() and pieces.length.max() == 64
    with pytest.raises(ValueError):
        packing.cut_documents(docs, vocabulary, most=100)


def test_sequences_of_one_length_stand_in_a_row(spark, vocabulary):
    docs = table(spark, {i: prose("en", i % 50, i) for i in range(300)} | {None: None})
    pieces = packing.cut_documents(docs.union(docs), vocabulary, most=32).drop("ids")
    placed = packing.number_sequences(pieces, rows_per_cell=100).toPandas().sort_values("sequence_id")
    assert placed.sequence_id.tolist() == list(range(pieces.count()))
    assert placed.length.is_monotonic_increasing
    assert packing.number_sequences(pieces.limit(0)).count() == 0


def test_a_full_memory_of_words_changes_nothing(vocabulary):
    text = prose("en", 400, 3)
    assert packing.WordTokenizer(vocabulary, most_words=5).ids(text) == packing.WordTokenizer(vocabulary).ids(text)


def test_new_words_of_letters_need_only_the_model(vocabulary):
    tokenizer, whole = packing.WordTokenizer(vocabulary), Tokenizer.from_str(vocabulary)
    tokenizer.tokenizer = None
    text = "The thing ÀÉÎ straße"
    assert tokenizer.ids(text) == np.array(whole.encode(text).ids, "<u4").tobytes()


def test_words_that_fall_into_pieces_are_encoded_in_whole(vocabulary):
    by_case, with_word = Tokenizer.from_str(vocabulary), Tokenizer.from_str(vocabulary)
    by_case.normalizer = normalizers.NFC()
    by_case.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.Split(Regex("[A-Z]?[^A-Z]*"), "isolated"), by_case.pre_tokenizer])
    with_word.add_tokens(["hin"])
    for tokenizer in (by_case, with_word):
        assert packing.WordTokenizer(tokenizer.to_str()).ids("tHe thing") == np.array(tokenizer.encode("tHe thing").ids, "<u4").tobytes()
