import os
import zlib

import numpy as np
import pyarrow as pa
import pytest

from stadtlab.llm.token_files import NO_ID, compress, decode, encoder, pack, read_tokens, unpack, write_tokens
from tests.llm.rows import corpus, prose


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encoded(path: str, text: str | None) -> list[int]:
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("ids", [[0], [5] * 5000, [1, 2, 3] * 2000 + [70000, 1, 2], list(np.random.default_rng(1).integers(0, 12, 9000))])
def test_any_run_of_ids_is_decoded(ids):
    ids = np.array(ids)
    at = np.array([0, len(ids) // 3, len(ids) // 3, len(ids)])
    data = pack(compress(ids, np.array([4, 5, NO_ID]), at))
    shard = unpack(data)
    assert (decode(shard, 0, len(ids)) == ids).all()
    assert len(shard.symbols) < max(2, 0.8 * len(ids))
    for first in range(0, len(ids), 97):
        for end in (first, first + 1, min(len(ids), first + 333)):
            assert (decode(shard, first, end) == ids[first:end]).all()


def test_words_are_encoded_like_whole_texts(tokenizer_path):
    # Made up for the test: white space, punctuation and marks where words might be cut wrongly.
    texts = ["a  b\n\n c.d, e...f .g,", "don't naïve.x 12.5,3 a. b  c\x1cd", " <|endoftext|> a<|endoftext|>.b", "", "  ", "é.,.é x!.y !,a", "a\x00 b", None, "x\x85 y\xa0 z\x0b \x0c\n w\u2003\u2003 v", prose(200, 3) + ". " + prose(9, 4)]
    expected = [encoded(tokenizer_path, x) for x in texts]
    assert [x.tolist() for x in encoder(tokenizer_path)(pa.array(texts))] == expected
    assert [next(encoder(tokenizer_path)(pa.array([x], pa.string()))).tolist() for x in texts] == expected


def test_files_hold_all_documents_in_order(spark, tmp_dir, tokenizer_path):
    rows = corpus()
    docs = spark.createDataFrame([(i, text, 1, "x") for i, text, _ in rows], "doc_id long, text string, start int, file string")
    shards = write_tokens(docs, f"{tmp_dir}/tokens", tokenizer_path)
    got = sorted(read_tokens(shards, f"{tmp_dir}/tokens").collect(), key=lambda r: r["start"])
    start = 0
    for row, (i, text) in zip(got, sorted(((i, t) for i, t, _ in rows), key=lambda r: (r[0] is None, r[0])), strict=True):
        ids = np.array([*encoded(tokenizer_path, text), 0], "<u4").tobytes()
        assert (row["doc_id"], row["start"], row["n_tokens"], zlib.crc32(row["ids"])) == (i, start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4
    none = write_tokens(docs.limit(0), f"{tmp_dir}/none", tokenizer_path)
    assert read_tokens(none, f"{tmp_dir}/none").collect() == []
