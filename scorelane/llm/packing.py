"""Packing of documents into token sequences of several context sizes.

Documents are tokenized and routed by length to the smallest context size that holds them;
from longer ones, windows of the largest size are cut first. Each size is packed from the
largest down: a document opens a window, and what it leaves free is filled with documents of
the shorter sizes, the longest that fits first, the last one cut to fit. So all windows are
full, except for one at the end of a task, and no sequence needs padding.

Sequences are then dealt to step groups, each with the same mixture of context sizes and
nearly the same number of tokens.

A task packs the documents of its own partition, batch by batch; no rows are exchanged.
"""

from __future__ import annotations

import os
import struct
from bisect import bisect_right, insort
from collections.abc import Iterator
from unicodedata import is_normalized

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorelane.llm.texts import text_bytes
from scorelane.sources.tables import read_table

SIZES = (2048, 1024, 512, 256)
END_ID = 1
TOKENIZER = "word_bpe_49k.json"
# Sequences' tokens in a step group.
STEP_TOKENS = 32 * 2048
# Words whose ids a task remembers.
WORDS = 100_000
# Documents packed at once; what does not fill a window waits for the next ones.
BLOCK = 500
PIECES = ("start long, length long, doc_tokens long, sequence_id long, offset long, context int, "
          "step long, ids binary")

# Marks that end words; an apostrophe can belong to the word.
_MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
# Byte-level vocabularies write printable bytes as the same characters, and all others as characters from 256 on.
_OTHER_BYTES = [*range(33), *range(127, 161), 173]
_BYTE_LETTERS = {byte: 256 + i for i, byte in enumerate(_OTHER_BYTES)}


def _id_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordIds(dict):
    """Token ids of words, as little-endian 32-bit integers, remembered for the words met lately.

    For byte-level tokenizers of lower-cased text that drop white space and never join letters
    with anything else: a word of letters is then one entry for the tokenizer's model.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenize = self.tokenizer.model.tokenize
        # Words that were not met since half of the memory was filled.
        self.before: dict[str, bytes] = {}

    def _encode(self, word: str) -> bytes:
        letters = word.rstrip(_MARKS)
        if letters != word and letters.lower().isalpha():
            return self[letters] + self[word[len(letters) :]]
        if word.isalpha() and is_normalized("NFC", word):
            # Python lower-cases a sigma by its place in the word, the tokenizer does not.
            low = "".join(map(str.lower, word)) if "\u03a3" in word else word.lower()
            if low == word:
                known = word if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_LETTERS)
                return _id_bytes([t.id for t in self.tokenize(known)])
            if low.isalpha():
                return self[low]
        return _id_bytes(self.tokenizer.encode(word, add_special_tokens=False).ids)

    def __missing__(self, word: str) -> bytes:
        ids = self.before.get(word) or self._encode(word)
        if len(self) >= WORDS // 2:
            self.before = dict(self)
            self.clear()
        if len(word) < 100:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


class Packer:
    """Pieces of documents, packed into windows of the given sizes."""

    def __init__(self, sizes: tuple[int, ...], step_tokens: int, first_id: int):
        self.sizes = sizes
        self.step_tokens = step_tokens
        self.next_id = self.next_step = first_id
        # By size: what is left of each document, as (tokens, document, start), in order of tokens.
        self.waiting: dict[int, list[tuple[int, int, int]]] = {size: [] for size in sizes}
        self.full: dict[int, list[list[tuple[int, int, int]]]] = {size: [] for size in sizes}

    def add(self, document: int, tokens: int) -> None:
        start = 0
        while tokens - start >= self.sizes[0]:
            self.full[self.sizes[0]].append([(self.sizes[0], document, start)])
            start += self.sizes[0]
        if tokens > start:
            self._wait(tokens - start, document, start)

    def _wait(self, tokens: int, document: int, start: int) -> None:
        insort(self.waiting[min(s for s in self.sizes if s >= tokens)], (tokens, document, start))

    def _filler(self, room: int, below: int) -> tuple[int, int, int] | None:
        """The longest piece of the sizes up to ``below`` that fits, else the start of a longer one."""
        for size in self.sizes:
            pool = self.waiting[size]
            if size <= below and pool:
                at = bisect_right(pool, (room + 1,)) - 1
                if at >= 0:
                    return pool.pop(at)
        for size in reversed(self.sizes):
            if size <= below and self.waiting[size]:
                tokens, document, start = self.waiting[size].pop(0)
                self._wait(tokens - room, document, start + room)
                return room, document, start
        return None

    def pack(self, last: bool = False) -> None:
        """Fills windows while the waiting pieces suffice; at the end the rest, in windows as small as possible."""
        for size in self.sizes:
            pool = self.waiting[size]
            while pool:
                ahead = sum(p[0] for s in self.sizes if s < size for p in self.waiting[s][-8:])
                if pool[-1][0] + ahead + sum(p[0] for p in pool[-9:-1]) < size:
                    break
                window, room = [pool.pop()], size
                room -= window[0][0]
                while room:
                    piece = self._filler(room, size // 2 if size > self.sizes[-1] else size) or self._filler(room, size)
                    window.append(piece)
                    room -= piece[0]
                self.full[size].append(window)
        if last:
            rest = sorted((p for pool in self.waiting.values() for p in pool), key=lambda p: p[1:])
            for size in self.sizes:
                while sum(p[0] for p in rest) >= size:
                    window, room = [], size
                    while room:
                        tokens, document, start = rest.pop(0)
                        taken = min(tokens, room)
                        window.append((taken, document, start))
                        room -= taken
                        if tokens > taken:
                            rest.insert(0, (tokens - taken, document, start + taken))
                    self.full[size].append(window)
            if rest:
                self.full[self.sizes[-1]].append(rest)
            self.waiting = {size: [] for size in self.sizes}

    def take(self) -> Iterator[tuple[int, int, int, list[tuple[int, int, int]]]]:
        """(sequence id, step, context size, pieces) of all packed windows, dealt evenly to step groups."""
        steps = max(1, round(sum(size * len(w) for size, w in self.full.items()) / self.step_tokens))
        for size, windows in self.full.items():
            for i, window in enumerate(windows):
                yield self.next_id, self.next_step + i * steps // len(windows), size, window
                self.next_id += 1
        self.next_step += steps
        self.full = {size: [] for size in self.sizes}


def pack_documents(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text",
                   sizes: tuple[int, ...] = SIZES, step_tokens: int = STEP_TOKENS, end_id: int = END_ID) -> DataFrame:
    """One row for each piece of a document: its id and the columns ``PIECES``.

    A document is the ids of its text and ``end_id``; a null or empty text is ``end_id`` alone.
    ``start`` counts the ids of the document before the piece, ``doc_tokens`` all of them;
    ``offset`` is the place in the sequence, ``context`` the size of its window, ``step`` its step
    group and ``ids`` the piece's ids, little-endian with 32 bits. Every id lies in one piece.

    ``tokenizer`` is the JSON text of a tokenizer of the ``tokenizers`` library that drops white
    space. Sequence and step numbers are unique, with gaps between the partitions of ``docs``.
    """
    source = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), text_bytes(text).alias("text"),
                         F.spark_partition_id().alias("partition"))
    schema = T.StructType([source.schema["doc_id"], *T.StructType.fromDDL(PIECES).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        words, packer, held, number = WordIds(tokenizer), None, {}, 0

        def packed() -> pa.RecordBatch:
            rows, left = [], {}
            for sequence, step, context, window in packer.take():
                offset = 0
                for tokens, document, start in window:
                    key, ids = held[document]
                    rows.append((key, start, tokens, len(ids) // 4, sequence, offset, context, step,
                                 ids[4 * start : 4 * (start + tokens)]))
                    offset += tokens
            for pool in packer.waiting.values():
                left |= {document: held[document] for _, document, _ in pool}
            held.clear()
            held.update(left)
            columns = list(zip(*rows)) or [[]] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

        names = schema.fieldNames()
        kinds = []
        for batch in batches:
            if packer is None:
                packer = Packer(sizes, step_tokens, batch.column(2)[0].as_py() << 32)
                kinds = [batch.schema.field(0).type, *[pa.int64()] * 5, pa.int32(), pa.int64(), pa.binary()]
            for key, value in zip(batch.column(0), batch.column(1)):
                held[number] = key.as_py(), words.encode(value.as_py().decode("utf-8", "replace")) + _id_bytes([end_id])
                packer.add(number, len(held[number][1]) // 4)
                number += 1
                if number % BLOCK == 0:
                    packer.pack()
                    yield packed()
        if packer:
            packer.pack(last=True)
            yield packed()

    return source.mapInArrow(run, schema)


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer file's JSON text; by default the word-level BPE in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return file.read()


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Pieces with the CRC-32 of their ids in place of the ids."""
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def document_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    return with_checksums(pack_documents(read_table(spark, tables, "documents"), read_tokenizer()))
