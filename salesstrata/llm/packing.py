"""Packing tokenized documents into training sequences of fixed length.

Documents become token counts on the executors.  The plan is then made from
the number of documents of each length alone, which no corpus size makes
larger than the length of a sequence: large lengths are grouped into a few
sizes, rounded up, and combined into full configurations; the real lengths
take the places of the rounded ones, and small documents go wherever they fit
best.  Finally every document looks up its place by its rank among the
documents of its length.
"""

from __future__ import annotations

import json
import os
import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesstrata.llm.tables import stored, text_batches

SEQUENCE_TOKENS = 4096
END_TOKEN = 1

# Lengths over this part of a sequence are packed by configurations.
LARGE_PART = 1 / 8
GROUPS = (8, 16, 32, 64)

# Bytes of text that a worker tokenizes together: each different word among them is encoded once.
TEXT_BYTES = 8_000_000
# Words encoded by one call of the tokenizer.
ENCODED_WORDS = 20_000

# A Latin word and the signs after it, which the vocabulary splits at that point.
PLAIN_WORD = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<signs>[!-&(-/:-@\[-`{-~]*)$"

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, part int, nth bigint"


def _runs(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The wanted ones of the runs of ``data`` that have these starts and sizes."""
    taken = sizes[wanted]
    shift = starts[wanted] - np.cumsum(taken) + taken
    return data[np.repeat(shift, taken) + np.arange(taken.sum())]


class TextIds:
    """Token ids of many texts at once.

    The vocabulary never joins tokens across white space, so that a text's ids
    are those of its words.  Words of plain Latin letters are encoded without
    normalising them again, other words one by one.
    """

    def __init__(self, vocabulary: str):
        plain = json.loads(vocabulary)
        splits = [{"type": "WhitespaceSplit"}, {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]
        plain |= {"normalizer": None, "pre_tokenizer": {"type": "Sequence", "pretokenizers": splits}}
        self.whole, self.plain = Tokenizer.from_str(vocabulary), Tokenizer.from_str(json.dumps(plain))
        suffix = plain["model"]["end_of_word_suffix"]
        self.ends = np.zeros(self.whole.get_vocab_size(), bool)
        self.ends[[i for token, i in self.whole.get_vocab().items() if token.endswith(suffix)]] = True

    def _lower_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words of small Latin letters, and how many each has."""
        lines = [" ".join(words[i : i + ENCODED_WORDS]) for i in range(0, len(words), ENCODED_WORDS)]
        found = [np.array(self.plain.encode_batch_fast([line], add_special_tokens=False)[0].ids, np.uint32) for line in lines]
        ids = np.concatenate([np.empty(0, np.uint32), *found])
        return ids, np.diff(np.flatnonzero(self.ends[ids]), prepend=-1)

    def _any_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.whole.encode_batch_fast(words, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int64, len(found))

    def __call__(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text in turn."""
        words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        parts = pc.extract_regex(coded.dictionary, PLAIN_WORD)
        plain = parts.is_valid().to_numpy(zero_copy_only=False)
        lower = pc.utf8_lower(parts.field("letters").filter(parts.is_valid())).dictionary_encode()
        signs = parts.field("signs").filter(parts.is_valid()).dictionary_encode()
        tables = [
            self._lower_words(lower.dictionary.to_pylist()),
            self._any_words(signs.dictionary.to_pylist()),
            self._any_words(coded.dictionary.filter(pc.invert(parts.is_valid())).to_pylist()),
        ]
        ids, sizes = (np.concatenate(x) for x in zip(*tables, strict=True))
        # Each different word is two runs of ids: letters and signs, or itself and nothing.
        sizes = np.append(sizes, 0)
        halves = np.full((len(plain), 2), len(sizes) - 1)
        halves[plain, 0] = lower.indices.to_numpy()
        halves[plain, 1] = len(lower.dictionary) + signs.indices.to_numpy()
        halves[~plain, 0] = len(lower.dictionary) + len(signs.dictionary) + np.arange((~plain).sum())
        halves = halves.ravel()
        ids = _runs(ids, np.cumsum(sizes) - sizes, sizes, halves)
        sizes = sizes[halves].reshape(-1, 2).sum(axis=1)
        starts, codes = np.cumsum(sizes) - sizes, coded.indices.to_numpy()
        at = 0
        for count in pc.list_value_length(words).to_pylist():
            yield _runs(ids, starts, sizes, codes[at : at + count])
            at += count


def tokenized(docs: DataFrame, vocabulary: str, tokens: int) -> DataFrame:
    """The pieces of every document, each of at most ``tokens`` tokens, numbered by length within its task."""

    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size > TEXT_BYTES:
                yield pa.Table.from_batches(held).combine_chunks()
                held, size = [], 0
        if held:
            yield pa.Table.from_batches(held).combine_chunks()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, part, seen = TextIds(vocabulary), TaskContext.get().partitionId(), Counter()
        schema = pa.schema([(c.split()[0], pa.int32() if c.endswith(" int") else pa.int64()) for c in PIECES.split(", ")])
        for table in together(batches):
            rows = []
            for doc_id, ids in zip(table["doc_id"].to_pylist(), ids_of(table["text"].combine_chunks()), strict=True):
                own = np.append(ids, np.uint32(END_TOKEN))
                for piece, start in enumerate(range(0, len(own), tokens)):
                    some = own[start : start + tokens]
                    rows.append((doc_id, piece, start, len(some), zlib.crc32(some), part, seen[len(some)]))
                    seen[len(some)] += 1
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    return text_batches(docs).select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(count, PIECES)


def _fullest(sizes: list[int], left: list[int], room: int) -> Counter:
    """The positions of sizes that fill ``room`` best, the largest remaining size among them."""
    first = next(i for i, n in enumerate(left) if n)
    room -= sizes[first]
    # reach[i]: a bit for each total that sizes up to the i-th can make.
    reach, everything = [1], (1 << (room + 1)) - 1
    for i, size in enumerate(sizes):
        now = reach[-1]
        for _ in range(min(left[i] - (i == first), room // size)):
            now |= (now << size) & everything
        reach.append(now)
    total, chosen = reach[-1].bit_length() - 1, Counter({first: 1})
    for i in range(len(sizes) - 1, -1, -1):
        while not reach[i] >> total & 1:
            total -= sizes[i]
            chosen[i] += 1
    return chosen


class _Plan:
    """Runs of sequences that are filled alike, and the places given out in them."""

    def __init__(self, tokens: int):
        self.tokens, self.sequences = tokens, 0
        self.places: list[tuple[int, int, int, int, int]] = []  # length, documents, first sequence, in each, offset
        self.open: list[tuple[int, int, int]] = []  # room, first sequence, sequences

    def new(self, count: int) -> int:
        self.sequences += count
        return self.sequences - count

    def put(self, length: int, documents: int, sequence: int, each: int, offset: int) -> None:
        self.places.append((length, documents, sequence, each, offset))

    def leave(self, room: int, sequence: int, count: int) -> None:
        if room and count:
            insort(self.open, (room, sequence, count))

    def combine(self, lengths: list[tuple[int, int]], groups: int) -> None:
        """Pack large documents, given as (length, documents) from the longest on."""
        share = -(-sum(n for _, n in lengths) // groups)
        queues: list[list[list[int]]] = []
        room = 0
        for length, n in lengths:
            while n:
                if not room:
                    queues.append([])
                    room = share
                taken = min(n, room)
                queues[-1].append([length, taken])
                n, room = n - taken, room - taken
        sizes, left = [q[0][0] for q in queues], [sum(n for _, n in q) for q in queues]
        while any(left):
            chosen = _fullest(sizes, left, self.tokens)
            times = min(left[i] // n for i, n in chosen.items())
            slots = [i for i, n in chosen.items() for _ in range(n)]
            for i, n in chosen.items():
                left[i] -= n * times
            first = self.new(times)
            # Each place takes a run of real lengths; sequences are cut into runs that agree in all places.
            runs = [(first, times, 0)]
            for slot in slots:
                cut = []
                for sequence, count, used in runs:
                    while count:
                        length, n = queues[slot][0]
                        some = min(count, n)
                        self.put(length, some, sequence, 1, used)
                        cut.append((sequence, some, used + length))
                        sequence, count = sequence + some, count - some
                        queues[slot][0][1] -= some
                        if not queues[slot][0][1]:
                            queues[slot].pop(0)
                runs = cut
            for sequence, count, used in runs:
                self.leave(self.tokens - used, sequence, count)

    def fit(self, length: int, documents: int) -> None:
        """Put documents of one length where they leave the least room."""
        while documents:
            at = bisect_left(self.open, (length, 0, 0))
            if at == len(self.open):
                count = -(-documents // (self.tokens // length))
                room, sequence = self.tokens, self.new(count)
            else:
                room, sequence, count = self.open.pop(at)
            each = room // length
            full = min(count, documents // each)
            if full:
                self.put(length, full * each, sequence, each, self.tokens - room)
                self.leave(room - each * length, sequence, full)
                documents -= full * each
            if full < count and documents:
                self.put(length, documents, sequence + full, documents, self.tokens - room)
                self.leave(room - documents * length, sequence + full, 1)
                documents, full = 0, full + 1
            self.leave(room, sequence + full, count - full)


def plan(lengths: dict[int, int], tokens: int) -> _Plan:
    """Places for ``lengths[l]`` documents of each length ``l``; of several groupings the one with the fewest sequences."""
    plans = []
    for groups in GROUPS:
        made = _Plan(tokens)
        falling = sorted(lengths.items(), reverse=True)
        made.combine([(length, n) for length, n in falling if length > LARGE_PART * tokens], groups)
        for length, n in falling:
            if length <= LARGE_PART * tokens:
                made.fit(length, n)
        plans.append(made)
    return min(plans, key=lambda p: p.sequences)


def pack(docs: DataFrame, vocabulary_file: str | None = None, tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """A row for each piece of a document with its place in a sequence of at most ``tokens`` tokens.

    A document is its token ids and an end token; only longer ones are cut.
    Null texts count as empty and take one token, a null ``doc_id`` stays
    null, repeated rows are packed each, and an empty table gives an empty
    result.  Only ``doc_id`` and ``text`` are read.  ``vocabulary_file``
    defaults to ``word_bpe_49k.json`` in the folder TOKENIZER_DIR.
    """
    with open(vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        vocabulary = f.read()
    pieces = stored(tokenized(docs, vocabulary, tokens), "pieces")
    parts = stored(pieces.groupBy("part", "length").agg(F.count("*").alias("n")), "lengths")
    lengths = {r.length: r.n for r in parts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = sorted(plan(lengths, tokens).places)
    table = np.array(places, np.int64).reshape(-1, 5)
    # The rank of the first document of each place among all documents, by length.
    ranks = np.cumsum(table[:, 1]) - table[:, 1]
    firsts = dict(zip(table[::-1, 0].tolist(), ranks[::-1].tolist(), strict=True))

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rank = batch.length.map(firsts).to_numpy(np.int64) + batch.pop("rank").to_numpy(np.int64)
            at = np.searchsorted(ranks, rank, side="right") - 1
            length, _, sequence, each, offset = table[at].T
            nth = rank - ranks[at]
            yield batch.assign(doc_id=batch.doc_id.astype("Int64"), sequence_id=sequence + nth // each, offset=offset + nth % each * length)

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    columns = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    return (
        pieces.join(starts, ["part", "length"])
        .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("rank"))
        .mapInPandas(placed, f"{columns}, sequence_id bigint, offset bigint")
    )
