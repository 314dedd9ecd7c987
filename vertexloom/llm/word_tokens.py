"""Token ids of whole texts by a public tokenizer, with a memory of words seen.

Both supported vocabularies split a text into words before they merge, so the
ids of a text are those of its words in order.  Corpora repeat their words, so
each worker process keeps the ids of words it has met and asks the tokenizers
library for new ones only.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from sys import getsizeof

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

# A worker forgets its words when it holds this many of usual length (about 220 MB).
MOST_WORDS = 1_000_000
WORD_BYTES = 220
BATCH_BYTES = 1 << 23
MARKS = tuple(".,")
# Letters below this character are the same in every normal form.
LATIN_END = "\u0100"
# Byte-level vocabularies write a byte that has no visible character in Latin-1
# as the next free character from U+0100 on.
SHOWN = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
SHOWN_BYTES = {b: chr(0x100 + i) for i, b in enumerate(b for b in range(256) if b not in SHOWN)}


class WordMemory(dict):
    """The ids of words seen, as bytes.  It is emptied when it would take more than ``most_bytes``."""

    def __init__(self, most_bytes: int):
        self.most_bytes, self.held = most_bytes, 0

    def keep(self, word: str, ids: bytes) -> bytes:
        size = getsizeof(word) + getsizeof(ids) + 80  # and its place in the table
        if self.held + size > self.most_bytes:
            self.clear()
            self.held = 0
        if size <= self.most_bytes:
            self[word] = ids
            self.held += size
        return ids


def share_tokenizer(
    spark: SparkSession, file: str, folder: str | None = None, most_words: int = MOST_WORDS
) -> Broadcast:
    """Send a tokenizer file (of ``folder``, by default $TOKENIZER_DIR) to all workers.

    ``most_words`` bounds what each worker process remembers, in words of ``WORD_BYTES``; longer
    ones count for more.  Fewer words take less memory and more time, and change no result.

    The broadcast dictionary also serves as each worker process's memory, which
    lasts from task to task.  The file is a few MB and need only exist where
    this function is called.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file), "rb") as opened:
        return spark.sparkContext.broadcast({"file": opened.read(), "most_words": most_words})


class TextEncoder:
    """Encodes texts as the ids of a ``tokenizers`` file, as unsigned 16-bit integers.

    ``keeps_space`` tells the kind of vocabulary: True for byte-level BPE, in
    which a word includes the space before it, False for one that drops white
    space.  Special tokens' names in a text are ordinary text.
    """

    def __init__(self, shared: Broadcast, keeps_space: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        memory = shared.value
        if "tokenizer" not in memory:
            memory["tokenizer"] = Tokenizer.from_buffer(memory["file"])
            memory["tokenizer"].encode_special_tokens = True
            memory["words"] = WordMemory(memory["most_words"] * WORD_BYTES)
        self.tokenizer, self.words, self.keeps_space = memory["tokenizer"], memory["words"], keeps_space
        self.merge = self.tokenizer.model.tokenize
        if self.tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError("the vocabulary needs ids of more than 16 bits")

    def encode(self, texts: pa.StringArray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, each text's followed by ``end_id``, and where each text ends.

        Null counts as the empty text.
        """
        texts = pc.fill_null(texts, "")
        words, alone = self._split(texts)
        coded = words.flatten().dictionary_encode()
        values, bound = self._values(coded.dictionary.to_pylist())
        lengths = np.fromiter(map(len, values), np.int64, len(values)) // 2
        flat = np.frombuffer(b"".join(values), np.uint16)
        places = coded.indices.to_numpy()
        borders = words.offsets.to_numpy() - words.offsets[0].as_py()
        if bound:  # a text with a word that cannot stand alone is encoded whole
            alone[np.searchsorted(borders, np.flatnonzero(np.isin(places, bound)), "right") - 1] = True
        starts = np.cumsum(lengths) - lengths
        taken = lengths.astype(np.int32)[places]
        ends = np.concatenate(([0], np.cumsum(taken)))
        ids = flat[np.repeat(starts[places] - ends[:-1], taken) + np.arange(ends[-1])]
        ends = ends[borders]
        if alone.any():
            parts = [ids[a:b] for a, b in zip(ends, ends[1:])]
            for i in np.flatnonzero(alone):
                parts[i] = np.array(self._whole(texts[int(i)].as_py()), np.uint16)
            ids, ends = np.concatenate(parts), np.cumsum([0, *map(len, parts)])
        return np.insert(ids, ends[1:], end_id), ends[1:] + np.arange(1, len(ends))

    def _whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _split(self, texts: pa.StringArray) -> tuple[pa.ListArray, np.ndarray]:
        """Each text's words, and which texts to encode whole.

        For byte-level BPE, a text is cut at single spaces and before newlines.
        The text's first word is marked by a carriage return, as no space
        precedes it; texts that hold one themselves are encoded whole.
        """
        if not self.keeps_space:
            return pc.ascii_split_whitespace(texts), np.zeros(len(texts), bool)
        marked = pc.binary_join_element_wise("\r", pc.replace_substring(texts, "\n", " \n"), "")
        return pc.split_pattern(marked, " "), pc.match_substring(texts, "\r").to_numpy(zero_copy_only=False).copy()

    def _values(self, words: list[str]) -> tuple[list[bytes], list[int]]:
        """The ids of each word, and the places of those that are words only in their context."""
        known, bound = self.words, []
        values = list(map(known.get, words))
        for i, value in enumerate(values):
            if value is None:
                word = words[i]
                value = self._spaced(word) if self.keeps_space else self._plain(word)
                if value is None:
                    bound.append(i)
                    value = b""
                else:
                    known.keep(word, value)
                values[i] = value
        return values, bound

    def _plain(self, word: str) -> bytes:
        return self._letters("", word) or self._packed(self._whole(word))

    def _spaced(self, word: str) -> bytes | None:
        lead = word[:1] if word[:1] in ("\r", "\n") else ""
        rest = word[len(lead) :]
        if rest.split() != [rest]:
            return None if rest or lead != "\r" else b""
        before = {"\r": "", "\n": "\n", "": " "}[lead]
        return self._letters(before, rest) or self._packed(self._whole(before + rest))

    def _letters(self, before: str, word: str) -> bytes | None:
        """Ids of letters with one mark after them, merged without the tokenizer's other steps.

        None for other words, in which those steps matter.
        """
        core, mark = (word[:-1], word[-1]) if word[-1:] in MARKS else (word, "")
        if not core.isalpha() or max(core) >= LATIN_END:
            return None
        if not self.keeps_space:
            core = core.lower()
        shown = core if core.isascii() else core.encode().decode("latin-1").translate(SHOWN_BYTES)
        if before == "\n":
            found = self.merge(SHOWN_BYTES[10]) + self.merge(shown)
        else:
            found = self.merge(SHOWN_BYTES[32] + shown if before else shown)
        if mark:
            found += self.merge(mark)
        return self._packed([token.id for token in found])

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return array("H", ids).tobytes()


def by_size(batch: pa.RecordBatch, column: str, most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``most`` bytes of text each, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy()
    group = (np.cumsum(sizes, dtype=np.int64) - sizes) // most
    borders = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for start, end in zip(borders, borders[1:]):
        if end > start:
            yield batch.slice(start, end - start)
