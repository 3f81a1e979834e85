"""Archives by round trip, tokens against the tokenizers library, languages by held-out accuracy."""

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from basketlake.llm.bpe import TokenCounter, WordEncoder
from basketlake.llm.language import document_languages, identify_languages, train_languages
from basketlake.llm.tokens import BYTE_VOCABULARY, WORD_VOCABULARY, encode_text, tokenizer_file
from basketlake.llm.warc import normalise_archives, read_records, write_archives

PIECES = ["a", "th", "ing", " the", " ", "  ", "\n", "'s", "'LL", "É", "ß", "İ", "ΑΣ ", "中文", "😀", "́", "\x1f", "\x85",
          "<|endoftext|>", "<|startoftext|>", "<|", "123", "!!!", "aaaa", "haha", "​", "　"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    return ["", "a" * 3000, "ab" * 2000] + ["".join(rng.choices(PIECES, k=rng.randint(0, 50))) for _ in range(3000)] + [
        "".join(rng.choices("abcdehinorst", k=rng.randint(1, 40))) for _ in range(3000)]


def test_encoding_and_decoding_equal_the_library(texts):
    library = Tokenizer.from_file(tokenizer_file(WORD_VOCABULARY))
    encoder = WordEncoder(tokenizer_file(WORD_VOCABULARY))
    for text, expected in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        ids = encoder.encode(text)
        assert ids.tolist() == expected.ids
        assert encoder.decode(ids).decode() == library.decode(expected.ids, skip_special_tokens=False)


def test_token_counts_equal_the_library(texts):
    library = Tokenizer.from_file(tokenizer_file(BYTE_VOCABULARY))
    counter = TokenCounter(tokenizer_file(BYTE_VOCABULARY))
    expected = [len(found.ids) for found in library.encode_batch(texts, add_special_tokens=False)]
    assert [counter.count(text) for text in texts] == expected


def test_null_texts_have_no_tokens(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "hello")], "doc_id long, text string")
    assert [len(row[0]) for row in docs.orderBy("doc_id").select(encode_text(docs["text"])).collect()] == [0, 0, 1]


def test_archives_give_back_every_page(spark, scratch_dir):
    long, short = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 80, "<p>short</p>"
    rows = [(1, "http://a/", long), (2, "http://b/ c\n", long), (3, None, short), (4, "http://d/", short), (5, "http://e/", None),
            (None, "http://f/", long), (6, "http://g/", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    write_archives(pages, f"{scratch_dir}/plain")
    index = normalise_archives(spark, f"{scratch_dir}/plain", f"{scratch_dir}/members")
    found = {row.record_id: row for row in read_records(index).collect()}
    assert len(found) == len(rows)
    for page_id, _, html in rows:
        payload = (html or "").encode()
        row = found[f"<urn:page:{'' if page_id is None else page_id}>"]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        if page_id in (1, None):
            assert (row.record_type, row.refers_to, bytes(row.payload)) == ("revisit", "<urn:page:2>", b"")
        else:
            assert (row.record_type, row.refers_to, bytes(row.payload)) == ("response", None, payload)
    again = normalise_archives(spark, f"{scratch_dir}/members", f"{scratch_dir}/again")
    assert sorted(again.select("offset", "length").collect()) == sorted(index.select("offset", "length").collect())


def test_languages_of_held_out_documents(spark, data_root):
    location = os.path.join(data_root, "sf0.01")
    truth = {row.doc_id: row.lang for row in spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "lang").collect()}
    held = [row for row in document_languages(spark, location).collect() if row.held_out and truth[row.doc_id]]
    assert sum(row.lang_pred == truth[row.doc_id] for row in held) >= 0.95 * len(held)


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame([(1, None, "en"), (2, "12 !?", "en"), (3, "the cat", "en"), (4, "die Katze", "de"), (5, "x", None)],
                                 "doc_id long, text string, lang string")
    found = {row.doc_id: row.lang_pred for row in identify_languages(docs, train_languages(docs)).collect()}
    assert found[1] == found[2] == "und" and (found[3], found[4]) == ("en", "de")
    assert {row.lang_pred for row in identify_languages(docs, train_languages(docs.limit(0))).collect()} == {"und"}
