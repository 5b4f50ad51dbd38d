"""Encoding, counting and packing of tokens against the tokenizer libraries themselves."""

import random
import zlib

import numpy as np
import tiktoken

from migrakit.llm.bpe import PATTERN, Encoder, MergeReplay, decode_ids, encode_text
from migrakit.llm.common import tokenizer_file
from migrakit.llm.token_counts import TokenCounter, token_count
from migrakit.llm.token_files import WordEncoder, pack, read_token_files, unpack, write_token_files

RANKS, PIECES, WORDS = "byte_bpe_multi_50k.tiktoken", "piece_bpe_32k.model", "word_bpe_49k.json"
PARTS = ["a", "The ", "ING", " ", "  ", "\n", "\t", "'s", "'LL ", "12", "é", "é ", "ß", "日本", "\x1c", "\x85", "\xa0",
         "　", "̈", "!!", "%%%", "🙂", "\r\n", "ing", "aaaa", "<|endoftext|>", "▁", "<s>"]  # made up


def odd_texts(n, longest=14, seed=1):
    pick = random.Random(seed)
    return ["".join(pick.choices(PARTS, k=pick.randint(0, longest))) for _ in range(n)]


def test_bpe_equals_the_library_and_decodes():
    encoder = Encoder(tokenizer_file(RANKS))
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=encoder.replay.ranks, special_tokens={})
    texts = [*odd_texts(5000), "", " ", " " * 300, "ab" * 3000, "a" * 5000]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text), repr(text)
        assert encoder.replay.decode(ids) == text.encode()


def test_bpe_columns(spark):
    ranks = tokenizer_file(RANKS)
    rows = spark.createDataFrame([(1, "a b", "x"), (2, None, "y"), (2, None, "y"), (3, "", "z")], "doc_id long, text string, ids string")
    encoded = rows.select("doc_id", encode_text("text", ranks).alias("own"))
    decoded = encoded.select("doc_id", decode_ids("own", ranks).alias("back")).collect()
    assert sorted((r.doc_id, bytes(r.back)) for r in decoded) == [(1, b"a b"), (2, b""), (2, b""), (3, b"")]
    assert rows.limit(0).select(encode_text("text", ranks)).count() == 0


def test_spliced_counts_equal_whole_texts():
    counter = TokenCounter(tokenizer_file(PIECES), chunk=64, overlap=4)
    texts = [*odd_texts(800, 300), "x" * 2000, " " * 2000, "日" * 500, ""]
    whole = [len(ids) for ids in counter.model.encode(texts)]
    assert counter.count([t.encode() for t in texts]) == whole
    assert sum(len(t.encode()) > 128 for t in texts) > 500


def test_token_count_of_null_and_no_rows(spark):
    rows = spark.createDataFrame([(None,), ("",), ("a b",)], "text string")
    model = tokenizer_file(PIECES)
    assert [r[0] for r in rows.select(token_count("text", model)).collect()] == [0, 0, 2]
    assert rows.limit(0).select(token_count("text", model)).count() == 0


def test_packed_blocks_round_trip():
    draw = np.random.default_rng(1)
    for n, high in ((0, 1), (1, 1), (1, 2**32), (1024, 50_000), (5000, 300), (3000, 2**32)):
        ids = draw.integers(0, high, n).astype("<u4")
        ids[draw.random(n) < 0.01] = 2**32 - 1
        data, starts = pack(ids)
        assert np.array_equal(unpack(data, starts), ids)
        assert np.array_equal(unpack(data, starts, n // 3, n // 2), ids[n // 3 : n // 2])


def test_words_encode_as_whole_texts():
    encoder = WordEncoder(tokenizer_file(WORDS))
    texts = odd_texts(5000, seed=2)
    whole = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [i.tolist() for i in encoder.encode([t.encode() for t in texts])] == [e.ids for e in whole]


def test_merge_tables_hold_dictionaries_only_once_needed():
    replay = MergeReplay({bytes([b]): b for b in range(256)} | {b"ab": 256, b"abab": 257})
    assert replay.encode([b"abab!", b"ba"]) == [np.array(i, "<u4").tobytes() for i in ([257, 33], [98, 97])]
    assert not {"pieces", "pair_ranks"} & vars(replay).keys()
    assert replay.decode(replay.encode([b"ab" * 200])[0]) == b"ab" * 200
    assert {"pieces", "pair_ranks"} <= vars(replay).keys()


def test_parts_of_words_are_encoded_once():
    encoder, encoded = WordEncoder(tokenizer_file(WORDS)), []
    library = encoder.tokenizer

    class Recorder:
        def encode_batch_fast(self, parts, **options):
            encoded.extend(parts)
            return library.encode_batch_fast(parts, **options)

        def tokenize(self, part):
            encoded.append(part)
            return library.model.tokenize(part)

    encoder.tokenizer = Recorder()
    encoder.tokenizer.model = encoder.tokenizer
    for texts in (["Café, café. (café", "café 7"], ["(café) 7,7."]):
        whole = [library.encode(t, add_special_tokens=False).ids for t in texts]
        assert [i.tolist() for i in encoder.encode([t.encode() for t in texts])] == whole
    assert len(list(filter(None, encoded))) == len(["café", ",", ".", "(", ")", "7"])


def test_token_files_keep_order_nulls_and_repeats(spark, tmp_path):
    texts = [(i * 7 % 50, t, 0) for i, t in enumerate(odd_texts(50))]
    rows = [*texts, texts[3], (None, "the end", 0), (60, None, 0), (61, "word " * 70_000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, place int").repartition(5)
    write_token_files(docs, str(tmp_path / "ids"), tokenizer_file(WORDS))
    tokenizer = WordEncoder(tokenizer_file(WORDS)).tokenizer
    start, wanted = 0, []
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is None, r[0], r[1] or "")):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        wanted.append((doc_id, start, zlib.crc32(ids)))
        start += len(ids) // 4
    read = read_token_files(spark, str(tmp_path / "ids")).orderBy("start").collect()
    assert [(r.doc_id, r.start, zlib.crc32(r.ids)) for r in read] == wanted
    write_token_files(docs.limit(0), str(tmp_path / "none"), tokenizer_file(WORDS))
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0
