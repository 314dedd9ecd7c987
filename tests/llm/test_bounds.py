"""Long texts: exact links at the threshold, and worker memories that stay within their bytes."""

import os
import random

import numpy as np
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from vertexloom.llm import near_copies, piece_tokens, word_tokens


def test_long_texts_link_at_exactly_the_threshold(spark):
    """Numbered words, so every run of five is unique: 3 of 4 n-grams in common link, one less does not."""
    shared, own = 60_000, 10_000
    pairs = []
    for pair, less in enumerate([0, 1, 0, 1]):
        # As every text has one run of its own words after the shared ones, n-grams are easily counted.
        common = [f"{pair}c{i}" for i in range(shared + 4 - less)]
        for side in "ab":
            pairs.append(" ".join([*common, *(f"{pair}{side}{i}" for i in range(own + (less if side == "a" else 0)))]))
    docs = spark.createDataFrame(list(enumerate(pairs)), "doc_id long, text string").repartition(4)
    found = {r.doc_id: r.component_id for r in near_copies.near_copy_groups(docs).collect()}
    assert found == {0: 0, 1: 0, 2: 2, 3: 3, 4: 4, 5: 4, 6: 6, 7: 7}


def test_groups_of_long_texts_are_dealt_by_their_size(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "TEXT_TOKENS", 50)
    rng = random.Random(6)
    words = [str(rng.random()) for _ in range(400)]
    texts = [" ".join(words[: 380 + i % 20]) for i in range(60)] + [" ".join(words[:100])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_copies.near_copy_groups(docs, group_rows=32).where(F.col("component_id") == 0).count()
    assert found == 60


def test_word_memories_stay_within_their_bytes():
    rng = random.Random(8)
    # Lines without spaces: each is one word.
    lines = ["".join(chr(rng.randrange(0x4E00, 0x9FFF)) for _ in range(300)) for _ in range(400)]
    folder = os.environ["TOKENIZER_DIR"]

    class Shared:
        value = {"file": open(f"{folder}/byte_bpe_50k.json", "rb").read(), "most_words": 500}

    import pyarrow as pa

    encoder = word_tokens.TextEncoder(Shared, keeps_space=True)
    library = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    ids, ends = encoder.encode(pa.array(lines), 0)
    for line, own in zip(lines, np.split(ids, ends[:-1])):
        assert own.tolist() == [*library.encode(line, add_special_tokens=False).ids, 0]
    assert 0 < encoder.words.held <= 500 * word_tokens.WORD_BYTES and len(encoder.words) < 400

    coder = piece_tokens.PieceCoder(open(f"{folder}/piece_bpe_32k.model", "rb").read())
    coder.words.most_bytes = 100_000
    pieces = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    text = "\n".join(lines[:100]) + " a b"
    assert np.frombuffer(coder.encode(text), np.uint32).tolist() == pieces.encode(text, add_bos=True, add_eos=True)
    assert 0 < coder.words.held <= 100_000
