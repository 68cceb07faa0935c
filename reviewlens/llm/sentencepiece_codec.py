"""SentencePiece encoding by suffix-array matching, and decoding.

The words of a batch that are new are put one after the other and indexed by a suffix array. A binary
search finds the range of suffixes that begin with each piece of the vocabulary, which gives every
place of every piece: the edges. The edges of a word, best score first, are then relaxed: an edge is
taken when it covers exactly two neighbouring symbols, until none is left. That is the byte-pair
merging order of the model, so the ids equal those of the SentencePiece library.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.llm.tables import read_documents
from reviewlens.llm.textbytes import chunks, hash_spans
from reviewlens.llm.word_cache import WordCache

#: Words of more characters are relaxed one at a time with a heap.
LONG_WORD = 48
#: Bytes of text that are indexed together, unless one text is longer; a task's memory grows with them.
ENCODED_BYTES = 1 << 20


@dataclass
class Vocabulary:
    """``codes``: the pieces as rows of code points, 0 after their end; ``raw``: the bytes of every id."""
    ids: np.ndarray
    codes: np.ndarray
    lengths: np.ndarray
    scores: np.ndarray
    byte_ids: np.ndarray
    unknown: int
    raw: list


def load_vocabulary(model_file: str) -> Vocabulary:
    """The pieces of a BPE model with byte fallback and an identity normaliser."""
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=model_file)
    every = range(model.get_piece_size())
    special = {i for i in every if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
    pieces = [(i, model.id_to_piece(i).replace("▁", " ")) for i in every if i not in special]
    codes = np.zeros((len(pieces), max(len(p) for _, p in pieces) + 1), np.int64)
    for row, (_, piece) in enumerate(pieces):
        codes[row, :len(piece)] = [ord(c) for c in piece]
    raw = [b""] * len(every)
    byte_ids = np.full(256, model.unk_id(), np.int64)
    for i, piece in pieces:
        raw[i] = piece.encode()
    for i in filter(model.is_byte, every):
        value = int(model.id_to_piece(i)[3:5], 16)
        raw[i], byte_ids[value] = bytes([value]), i
    raw[model.unk_id()] = " ⁇ ".encode()
    return Vocabulary(np.array([i for i, _ in pieces]), codes, (codes > 0).sum(1), np.array([model.get_score(i) for i, _ in pieces]),
                      byte_ids, model.unk_id(), raw)


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``text`` in the order of the ``depth`` characters that follow them."""
    seen = np.zeros(int(text.max(initial=0)) + 1, np.int64)
    seen[text] = 1
    letters = np.cumsum(seen)[text]
    # As many characters as fit are compared as one number; each further step doubles their count.
    bits = int(seen.sum()).bit_length()
    done = min(depth, 63 // bits)
    rank = np.zeros(len(text) + done, np.int64)
    for k in range(done):
        rank[:len(text) - k] |= letters[k:] << bits * (done - 1 - k)
    rank = rank[:len(text)]
    while done < depth:
        rank = np.unique(rank, return_inverse=True)[1].astype(np.int64) + 1
        after = np.zeros(len(text), np.int64)
        after[:-done] = rank[done:]
        rank, done = rank * (len(text) + 2) + after, 2 * done
    return np.argsort(rank, kind="stable")


def match_pieces(text: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Every place of every piece: start positions and the pieces' rows."""
    order = suffix_array(text, int(vocabulary.lengths.max()))
    padded = np.append(text, np.full(vocabulary.codes.shape[1], -1))
    low, high = np.zeros(len(vocabulary.ids), np.int64), np.full(len(vocabulary.ids), len(text))
    for depth in range(vocabulary.codes.shape[1] - 1):
        live = np.flatnonzero((vocabulary.lengths > depth) & (low < high))
        wanted = vocabulary.codes[live, depth]
        for side, bound in (("left", low), ("right", high)):
            a, b = (low[live], high[live]) if side == "left" else (low[live], upper)
            if side == "left":
                upper = high[live].copy()
            while (open_ := a < b).any():
                middle = (a + b) // 2
                value = padded[order[np.minimum(middle, len(text) - 1)] + depth]
                right = open_ & ((value < wanted) if side == "left" else (value <= wanted))
                a, b = np.where(right, middle + 1, a), np.where(open_ & ~right, middle, b)
            bound[live] = a
    count = high - low
    row = np.repeat(np.arange(len(count)), count)
    return order[np.repeat(low - (np.cumsum(count) - count), count) + np.arange(len(row))], row


def _relax_long(first: int, end: int, edges: list, follow: np.ndarray, piece: np.ndarray) -> list[int]:
    """Relax the edges (negative score, start, end, row) of one word with a heap; returns where its symbols begin."""
    begins, ends = {}, {}
    for edge in edges:
        begins.setdefault(edge[1], []).append(edge)
        ends.setdefault(edge[2], []).append(edge)
    before = {int(follow[k]): k for k in range(first, end)}
    fits = lambda e: e[1] in alive and follow[e[1]] < end and follow[follow[e[1]]] == e[2]
    alive = set(range(first, end))
    ready = [e for e in edges if fits(e)]
    heapify(ready)
    while ready:
        edge = heappop(ready)
        if not fits(edge):
            continue
        _, a, c, row = edge
        alive.discard(int(follow[a]))
        follow[a], piece[a], before[c] = c, row, a
        for e in begins.get(a, ()):
            if fits(e):
                heappush(ready, e)
        if a in before:
            for e in ends.get(c, ()):
                if e[1] == before[a] and fits(e):
                    heappush(ready, e)
    return list(alive)


def encode_words(words: list[str], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words, one after the other, and their number in each; a leading space belongs to its word."""
    text = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), np.uint32).astype(np.int64)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    begin = np.cumsum(sizes + 1) - sizes - 1
    # A word may itself hold a zero character; only the ones between words are no part of any.
    word = np.repeat(np.arange(len(words)), sizes + 1)
    start, row = match_pieces(text, vocabulary)
    end = start + vocabulary.lengths[row]
    follow, piece = np.arange(1, len(text) + 2), np.full(len(text), -1)
    single = end - start == 1
    piece[start[single]] = row[single]
    order = np.flatnonzero(~single)
    order = order[np.lexsort((start[order], -vocabulary.scores[row[order]], word[start[order]]))]
    start, end, row = start[order], end[order], row[order]
    owner = word[start]
    bounds = np.searchsorted(owner, np.arange(len(words) + 1))
    alive = np.ones(len(text), bool)
    for k in np.flatnonzero(sizes > LONG_WORD):
        part = slice(bounds[k], bounds[k + 1])
        edges = list(zip((-vocabulary.scores[row[part]]).tolist(), start[part].tolist(), end[part].tolist(), row[part].tolist()))
        symbols = _relax_long(int(begin[k]), int(begin[k] + sizes[k]), edges, follow, piece)
        alive[begin[k]:begin[k] + sizes[k]] = False
        alive[symbols] = True
    left = sizes[owner] <= LONG_WORD
    start, end, row, owner = start[left], end[left], row[left], owner[left]
    while len(start):
        fits = np.flatnonzero(follow[np.minimum(follow[start], len(text))] == end)
        best = fits[np.append(True, np.diff(owner[fits]) > 0)] if len(fits) else fits
        alive[follow[start[best]]] = False
        follow[start[best]], piece[start[best]] = end[best], row[best]
        # Words without a fitting edge are finished; edges that begin or end inside a symbol are dead.
        going = np.zeros(len(words), bool)
        going[owner[best]] = True
        keep = going[owner] & alive[start] & (alive[np.minimum(end, len(text) - 1)])
        keep[best] = False
        start, end, row, owner = start[keep], end[keep], row[keep], owner[keep]

    alive[begin + sizes] = False
    symbols = np.flatnonzero(alive)
    # A character without a piece gives the ids of its bytes.
    unknown = [vocabulary.byte_ids[list(chr(text[at]).encode())] for at in symbols[piece[symbols] < 0]]
    counts = np.ones(len(symbols), np.int64)
    counts[piece[symbols] < 0] = [len(ids) for ids in unknown]
    flat = np.repeat(vocabulary.ids[piece[symbols]], counts)
    if unknown:
        flat[np.repeat(piece[symbols] < 0, counts)] = np.concatenate(unknown)
    return flat, np.bincount(word[symbols], counts, len(words)).astype(np.int64)


def _word_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans that no piece crosses: a word with the spaces before it, and each line feed by itself."""
    space, feed = data == 0x20, data == 0x0A
    begins = feed.copy()
    begins[1:] |= (space[1:] & ~space[:-1]) | feed[:-1]
    begins[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    starts = np.flatnonzero(begins)
    return starts, np.append(starts[1:], len(data)), np.searchsorted(offsets, starts, "right") - 1


def encoded(docs: DataFrame, vocabulary: Vocabulary, name: str = "ids") -> DataFrame:
    """``docs`` (text and any other columns) with the ids of every text in the array column ``name``.

    Null and empty texts have no ids. Whole texts are encoded; the memory of a task follows its longest text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordCache()
        none, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
        for batch in batches:
            for first, _, given in chunks(batch.column("text"), ENCODED_BYTES):
                count = len(given) - 1
                part = batch.slice(first, count)
                texts = pc.replace_substring(part.column("text").cast(pa.large_string()).fill_null(""), "▁", " ")
                texts = pc.binary_join_element_wise(pc.if_else(pc.equal(texts, none), none, space), texts, none)
                _, data, offsets = next(chunks(texts, 1 << 40))
                starts, ends, rows = _word_starts(data, offsets)
                raw = data.tobytes()
                encode = lambda new: encode_words([raw[starts[k]:ends[k]].decode() for k in new], shared.value)
                flat, sizes = cache.values(hash_spans(data, starts, ends), encode)
                bounds = np.concatenate([[0], np.cumsum(np.bincount(rows, sizes, count))]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(bounds), pa.array(flat, pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns, ids], [*part.schema.names, name])
    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(name, T.ArrayType(T.IntegerType()))]))


def decode_rows(rows: pa.Array, data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The texts of lists of ids; ``data`` has the bytes of all ids one after the other, ``sizes`` their numbers."""
    bounds = np.concatenate([[0], np.cumsum(rows.value_lengths().fill_null(0).to_numpy())])
    flat = rows.flatten().to_numpy()
    begins, lengths = (np.cumsum(sizes) - sizes)[flat], sizes[flat]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    found = data[np.repeat(begins - ends[:-1], lengths) + np.arange(ends[-1])]
    offsets = ends[bounds]
    # Every text was encoded with a space before it.
    filled = np.flatnonzero(offsets[1:] > offsets[:-1])
    spaced = filled[found[offsets[filled]] == 0x20]
    found = np.delete(found, offsets[spaced])
    offsets = offsets - np.concatenate([[0], np.cumsum(np.isin(np.arange(len(rows)), spaced))])
    binary = pa.Array.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(found)])
    try:
        return binary.cast(pa.large_string()).cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([row.decode("utf-8", "replace") for row in binary.to_pylist()], pa.string())


def decoded(tokens: DataFrame, vocabulary: Vocabulary, ids: str = "ids", name: str = "decoded") -> DataFrame:
    """``tokens`` with the text of the id arrays in column ``ids``; null and empty arrays give an empty text.

    Bytes that are no valid UTF-8 become replacement characters.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw = shared.value.raw
        table = np.frombuffer(b"".join(raw), np.uint8), np.fromiter(map(len, raw), np.int64, len(raw))
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                texts = decode_rows(part.column(part.schema.get_field_index(ids)), *table)
                yield pa.RecordBatch.from_arrays([*part.columns, texts], [*part.schema.names, name])
    return tokens.mapInArrow(run, T.StructType([*tokens.schema.fields, T.StructField(name, T.StringType())]))


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ids of every document, and whether decoding them gives the text back."""
    vocabulary = load_vocabulary(vocabulary_path())
    texts = read_documents(spark, tables_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    same = F.col("decoded") == F.replace("text", F.lit("▁"), F.lit(" "))
    return decoded(encoded(texts, vocabulary), vocabulary).select("doc_id", "ids", F.size("ids").alias("n_tokens"), same.alias("restored"))
