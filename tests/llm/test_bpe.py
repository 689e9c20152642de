import base64
import random

import tiktoken

from mercato.llm.bpe import PATTERN, BytePairs, decode_ids, encode_texts, read_ranks
from tests.llm.frames import documents


def reference():
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, read_ranks().splitlines())}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def odd_texts():
    rng = random.Random(3)
    texts = ["", None, " ", "a" * 5000, " \n\n x", "é" * 300 + "𝒳", "<|endoftext|> hi", "\x00\x01", "abc " * 50]
    return texts + ["".join(rng.choices("abé 1\n𝒳.'st", k=rng.randint(1, 700))) for _ in range(150)]


def test_same_ids_as_the_tokenizer_library(spark, sf0001):
    whole = [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect()]
    own, other = BytePairs(read_ranks()), reference()
    texts = odd_texts() + whole
    for text, ids in zip(texts, own.encode(texts)):
        assert ids.tolist() == other.encode_ordinary(text or "")


def test_forgetting_pieces_changes_nothing():
    own = BytePairs(read_ranks(), remembered=10)
    for _ in range(3):
        assert [own.decode(i).decode() for i in own.encode(["one two three", "four five six"])] == [
            "one two three", "four five six"]


def test_round_trip_in_tasks(spark):
    texts = odd_texts()
    docs = documents(spark, texts).selectExpr("*", "'x' as ids", "1 as decoded")
    back = decode_ids(encode_texts(docs, read_ranks()), read_ranks())
    assert {r.doc_id: bytes(r.decoded).decode() for r in back.collect()} == {i: t or "" for i, t in enumerate(texts)}
    assert decode_ids(encode_texts(docs.limit(0), read_ranks()), read_ranks()).count() == 0
