"""SentencePiece BPE: exact encoding by backtracking over longest matches, and decoding."""

from __future__ import annotations

import codecs
import os
import re
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vertexloom.llm.word_tokens import MOST_WORDS, WORD_BYTES, WordMemory
from vertexloom.session import read_table

SPACE = "▁"
RUNS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
# Pairs of pieces of which a worker knows whether they agree: about 150 MB.
MOST_PAIRS = 1_000_000
SCHEMA = "doc_id long, n_tokens long, ids binary, decoded string"


def share_piece_model(spark: SparkSession, file: str | None = None) -> Broadcast:
    """Send a SentencePiece model (by default $TOKENIZER_DIR/piece_bpe_32k.model) to all workers."""
    with open(file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as opened:
        return spark.sparkContext.broadcast({"file": opened.read()})


class PieceCoder:
    """Encoder and decoder for a merge-type SentencePiece vocabulary.

    Merging joins, again and again, the neighbours whose union has the best
    score.  Its outcome is the only division of a text in which every pair of
    neighbours is what merging makes of that pair alone.  So the encoder walks
    through a string, takes the longest piece that matches and agrees with the
    piece before it, and turns back where none does; a bit for each position
    tells those from which the rest cannot be reached.

    The model must do no normalization but the space mark and its dummy prefix,
    have byte fallback, and no pieces that join a word to a following space.
    """

    def __init__(self, model: bytes):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        vocabulary = SentencePieceProcessor(model_proto=model)
        self.begin, self.end, self.unknown = vocabulary.bos_id(), vocabulary.eos_id(), vocabulary.unk_id()
        self.rank: dict[str, float] = {}
        self.names: list[str] = []
        self.surface: list[bytes] = []
        self.byte_ids = [0] * 256
        self.automaton = ahocorasick.Automaton()
        for piece in range(vocabulary.get_piece_size()):
            name, surface = vocabulary.id_to_piece(piece), b""
            if vocabulary.is_byte(piece):
                value = int(name[1:-1], 16)
                self.byte_ids[value], surface = piece, bytes([value])
            elif piece == self.unknown:
                surface = " ⁇ ".encode()
            elif not vocabulary.is_control(piece) and not vocabulary.is_unused(piece):
                surface = name.replace(SPACE, " ").encode()
                self.rank[name] = -vocabulary.get_score(piece)
                self.automaton.add_word(name, (len(name), piece))
            self.names.append(name)
            self.surface.append(surface)
        self.automaton.make_automaton()
        if any(c not in self.rank for name in self.rank for c in name) or any(
            SPACE in name.lstrip(SPACE) or "\n" in name for name in self.rank
        ):
            raise ValueError("the vocabulary's pieces cross the borders of words")
        self.agree: dict[tuple[int, int], bool] = {}
        self.words = WordMemory(MOST_WORDS * WORD_BYTES)

    def merged(self, text: str) -> list[str]:
        """Plain merging, best score first, then leftmost."""
        parts = list(text)
        while len(parts) > 1:
            ranks = [self.rank.get(a + b, float("inf")) for a, b in zip(parts, parts[1:])]
            best = min(ranks)
            if best == float("inf"):
                break
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def agrees(self, left: int, right: int) -> bool:
        """Whether merging leaves this pair as it is.  -1: no piece on the left, or a character without a piece."""
        known = self.agree.get((left, right))
        if known is None:
            if len(self.agree) >= MOST_PAIRS:
                self.agree.clear()
            pair = [self.names[piece] for piece in (left, right) if piece >= 0]
            known = self.agree[left, right] = self.merged("".join(pair)) == pair
        return known

    def word(self, text: str) -> bytes:
        """The ids of a string that is encoded on its own."""
        size = len(text)
        matches: list[list[tuple[int, int]]] = [[] for _ in text]
        for last, (length, piece) in self.automaton.iter(text):
            matches[last - length + 1].append((length, piece))  # shorter ones come first
        for found in matches:
            if not found or found[0][0] > 1:
                found.insert(0, (1, -1))
        dead = 0  # bit p: no valid division continues from position p
        taken: list[tuple[int, int]] = []  # start and place in its matches
        at, left, nth = 0, -1, len(matches[0]) - 1
        while at < size:
            while nth >= 0:
                length, piece = matches[at][nth]
                if not dead >> at + length & 1 and self.agrees(left, piece):
                    break
                nth -= 1
            if nth >= 0:
                taken.append((at, nth))
                at, left = at + length, piece
                nth = len(matches[at]) - 1 if at < size else 0
            else:
                dead |= 1 << at
                at, nth = taken.pop()
                left = matches[taken[-1][0]][taken[-1][1]][1] if taken else -1
        ids = array("I")
        for start, nth in taken:
            piece = matches[start][nth][1]
            if piece >= 0:
                ids.append(piece)
            else:
                ids.extend(self.byte_ids[b] for b in text[start].encode())
        return ids.tobytes()

    def _part(self, part: str) -> bytes:
        return self.word(part if part[0] in (SPACE, "\n") else SPACE + part)

    def encode(self, text: str) -> bytes:
        """Ids of a whole text with begin and end, as unsigned 32-bit integers."""
        ids = b""
        if text:
            # A newline has no piece, so words end there too.  It gets a mark of its own
            # that is no space; where this is unclear, marks are kept with the words.
            marked = SPACE + text.replace(" ", SPACE)
            parts = marked.replace("\n", SPACE + "\n").split(SPACE)[1:]
            if "" in parts:
                parts = RUNS.findall(marked)
            words = self.words
            try:
                ids = b"".join(map(words.__getitem__, parts))
            except KeyError:
                ids = b"".join([words.get(part) or words.keep(part, self._part(part)) for part in parts])
        return array("I", [self.begin]).tobytes() + ids + array("I", [self.end]).tobytes()

    def decode(self, ids: bytes) -> str:
        """The text of ids; each byte that is no part of valid UTF-8 becomes U+FFFD."""
        found = array("I", ids)
        text = b"".join(map(self.surface.__getitem__, found))
        first = next((piece for piece in found if self.surface[piece]), self.unknown)
        if self.names[first].startswith(SPACE):
            text = text[1:]
        return text.decode("utf-8", "each_byte")


def _each_byte(error: UnicodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


def _coded(batches: Iterator[pa.RecordBatch], shared: Broadcast) -> Iterator[pa.RecordBatch]:
    codecs.register_error("each_byte", _each_byte)
    memory = shared.value  # lasts as long as the worker process
    if "coder" not in memory:
        memory["coder"] = PieceCoder(memory["file"])
    coder = memory["coder"]
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            ids = [coder.encode(text or "") for text in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array([len(x) // 4 for x in ids], pa.int64()),
                    pa.array(ids, pa.binary()),
                    pa.array([coder.decode(x) for x in ids], pa.string()),
                ],
                names=["doc_id", "n_tokens", "ids", "decoded"],
            )


def piece_round_trip(docs: DataFrame, shared: Broadcast) -> DataFrame:
    """Encode every whole text and decode it again.

    Columns: doc_id, n_tokens (with begin and end), ids (binary, little-endian
    unsigned 32-bit) and decoded.  A null text counts as empty and has the begin
    and end ids alone.  Columns other than doc_id and text are not read.  Repeated rows are each
    encoded; an empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(lambda batches: _coded(batches, shared), SCHEMA)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to."""
    coded = piece_round_trip(read_table(spark, folder, "documents"), share_piece_model(spark))
    return coded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
