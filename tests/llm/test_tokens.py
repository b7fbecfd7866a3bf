"""Piecewise encoding equals the tokenizer library on whole texts."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stockroom.llm import elias_fano, packing, token_counts, token_files
from stockroom.llm.tokens import tokenizer_file, word_encoder

# Made-up texts with odd white space, accents, marks, case and special strings.
ODD = [
    "", " ", "  ", "a", " a", "a ", "a  b", "a   b", "a \n b", "a\n\n b\t c ", "\n \na", "it's 2024's  don't stop", "x\x1cy \x1f z",
    "<|endoftext|>", "a <|endoftext|> b<|startoftext|>", "Éá é ́x İSTANBUL ΣΑΣ ΣΑΣ.", "日本語 のテキスト 🎉🎉 ​ 　 x",
    "word " * 3000, "y" * 5000, "\r\n\r\n  end  \n",
]
TEXT = st.text(st.sampled_from("ab Z.1'\n\t\x1c é́日<|>s"), max_size=40)


def library(name: str, text: str) -> list[int]:
    return Tokenizer.from_file(tokenizer_file(name)).encode(text, add_special_tokens=False).ids


def words(text: str) -> list[int]:
    return np.frombuffer(word_encoder(packing.TOKENIZER).encode(text), "<u4").tolist()


@pytest.fixture(scope="module")
def libraries():
    return {n: Tokenizer.from_file(tokenizer_file(n)) for n in (packing.TOKENIZER, token_counts.TOKENIZER)}


@pytest.fixture(scope="module")
def lengths():
    return token_counts.LengthTable(tokenizer_file(token_counts.TOKENIZER))


@pytest.mark.parametrize("text", ODD)
def test_odd_texts(text, libraries, lengths):
    assert words(text) == libraries[packing.TOKENIZER].encode(text, add_special_tokens=False).ids
    assert lengths.count(text) == len(libraries[token_counts.TOKENIZER].encode(text, add_special_tokens=False).ids)


def test_any_text(libraries, lengths):
    @settings(max_examples=1500, deadline=None)
    @given(TEXT)
    def check(text):
        test_odd_texts(text, libraries, lengths)

    check()


def test_full_table_forgets_and_still_counts():
    table = token_counts.LengthTable(tokenizer_file(token_counts.TOKENIZER))
    table.after_space.limit = 3
    assert table.count("one two three four five six seven one two") == 9


def _documents(spark):
    rows = [(i, t) for i, t in enumerate(ODD)] + [(5, "a  b"), (None, "no id"), (None, None), (90, None), (-4, "minus")]
    return rows, spark.createDataFrame([(i, t, 7, "x") for i, t in rows], "doc_id long, text string, n_tokens int, start string")


def test_token_counts(spark):
    rows, docs = _documents(spark)
    got = sorted(map(tuple, token_counts.token_counts(docs, limit=20).collect()), key=str)
    n = [len(library(token_counts.TOKENIZER, t or "")) for _, t in rows]
    assert got == sorted([(i, len((t or "").encode()), k, k > 20) for (i, t), k in zip(rows, n)], key=str)
    assert token_counts.token_counts(docs.limit(0)).count() == 0


def test_packing(spark):
    rows, docs = _documents(spark)
    got = packing.pack(docs, longest=1024).collect()
    assert len({r.sequence_id for r in got}) == len(got)
    assert all(r.length <= 1024 and r.length & (r.length - 1) == 0 and len(r.ids) == 4 * r.length and r.offset == 0 for r in got)
    for i, text in rows[: len(ODD)]:
        if i != 5:
            own = sorted((r.start, r.ids) for r in got if r.doc_id == i)
            assert np.frombuffer(b"".join(x for _, x in own), "<u4").tolist() == words(text) + [2]
            assert own[0][0] == 0 and {r.doc_tokens for r in got if r.doc_id == i} == {len(words(text)) + 1}
    assert packing.pack(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        packing.pack(docs, longest=1000)


def test_buckets_hold_equal_lengths(spark, tmp_path):
    _, docs = _documents(spark)
    packing.write_buckets(packing.pack(docs), str(tmp_path / "b"))
    back = spark.read.parquet(str(tmp_path / "b"))
    assert back.where("length(ids) != 4 * length").count() == 0
    assert back.count() == packing.pack(docs).count()


def test_token_files(spark):
    rows, docs = _documents(spark)
    got = token_files.token_file_documents(docs.repartition(3)).collect()
    assert len(got) == len(rows)
    got.sort(key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted([i for i, _ in rows], key=lambda i: (i is not None, i or 0))
    upto = 0
    for r in got:
        assert r.start == upto
        upto += r.n_tokens
    crcs = sorted((i is None, i or 0, zlib.crc32(np.array(words(t or "") + [1], "<u4").tobytes())) for i, t in rows)
    assert sorted((r.doc_id is None, r.doc_id or 0, r.ids_crc32) for r in got) == crcs
    assert token_files.token_file_documents(docs.limit(0)).count() == 0


def test_blocks_read_alone():
    data = b"".join(
        token_files._block(ids, [np.array(t, "<u4").tobytes() for t in texts], size) + b"\n"
        for ids, texts, size in [([3, 9], [[10, 1], [1]], 2), ([None], [[70000, 10, 1]], 4)]
    )
    first, second = token_files.blocks(data)
    assert first.document(0).tolist() == [10, 1] and first.document(1).tolist() == [1] and list(first.doc_ids) == [3, 9]
    assert second.document(0).tolist() == [70000, 10, 1] and not second.has_ids


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.integers(-50, 5000), st.integers(-(2**63), 2**63 - 1)), max_size=80))
def test_elias_fano(values):
    values = sorted(values)
    data = b"xy" + elias_fano.encode(np.array(values, np.int64)) + b"z"
    numbers = elias_fano.Numbers(data, 2)
    assert numbers.all().tolist() == values == list(numbers)
    assert numbers.end == len(data) - 1


def test_elias_fano_is_small():
    values = np.cumsum(np.random.default_rng(1).integers(1, 2000, 100_000))
    assert len(elias_fano.encode(values)) * 8 < 100_000 * (2.2 + np.log2(values[-1] / 100_000))


def test_every_kind_of_word(spark, data_root, libraries):
    """Words of real tables, alone and with marks, as the library encodes them."""
    rows = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("text").collect()
    text = " ".join(r.text for r in rows if r.text) + " ßÀÖØÿÞ, Straße! × ÷ Ÿ œuvre. don't. l'été"
    assert words(text) == libraries[packing.TOKENIZER].encode(text, add_special_tokens=False).ids
