"""SentencePiece encoding and decoding with a weighted finite-state transducer.

Three parts of a vocabulary are compiled and composed with each input: the
normaliser (a mark for each space, one more before the text), the pieces, and
bytes for characters without a piece.  A path spells the text in pieces.  In a
vocabulary built by merging pairs, two neighbouring pieces are consistent if
merging their joint text gives just these two.  Such steps weigh nothing, all
others infinitely much, so that the shortest path is the only one of finite
weight, and it is the one that merging pairs over the whole text would give.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from salesstrata.llm.tables import text_batches

SPACE = "\u2581"

# Spans and pairs of pieces that a worker remembers.
CACHED_SPANS = 300_000
CACHED_PAIRS = 500_000


class PieceTransducer(dict):
    """The piece ids of a text, as bytes of 32-bit numbers, remembered by span.

    A span is a run of characters that no piece reaches across the ends of.
    """

    def __init__(self, model: bytes):
        super().__init__()
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        normal = spec.normalizer_spec
        if spec.trainer_spec.model_type != spec.trainer_spec.BPE or normal.precompiled_charsmap or normal.remove_extra_whitespaces:
            raise ValueError("only merged-pair vocabularies that keep texts as they are can be compiled")
        reader = SentencePieceProcessor(model_proto=model)
        number = range(reader.vocab_size())
        self.dummy_prefix = normal.add_dummy_prefix
        self.bytes = {int(reader.id_to_piece(i)[1:-1], 16): i for i in number if reader.is_byte(i)}
        self.unknown = reader.unk_id()
        usual = [i for i in number if not (reader.is_byte(i) or reader.is_control(i) or reader.is_unknown(i))]
        self.ids = {reader.id_to_piece(i): i for i in usual}
        self.scores = {reader.id_to_piece(i): reader.get_score(i) for i in usual}
        self.texts = [b""] * len(number)
        for piece, i in self.ids.items():
            self.texts[i] = piece.replace(SPACE, " ").encode()
        for byte, i in self.bytes.items():
            self.texts[i] = bytes([byte])
        self.pairs: dict[tuple[str, str], bool] = {}
        self.histories: dict[str, list[tuple[str, str, float]]] = {}
        # Spans are runs of Latin letters or of other signs after space marks, unless some piece mixes them.
        latin = "A-Za-zÀ-ÖØ-öø-ɏ"
        apart = re.compile(f"{SPACE}*(?:[{latin}]+|[^{SPACE}\n{latin}]+)|{SPACE}+|\n")
        mixed = [p for p in self.ids if len(apart.findall(p)) != 1]
        self.spans = re.compile("(?s:.+)") if mixed else apart
        # The lexicon: states with an arc for each character, and under "" the piece that ends there.
        self.lexicon: dict = {}
        for piece in self.ids:
            state = self.lexicon
            for character in piece:
                state = state.setdefault(character, {})
            state[""] = piece

    def history(self, piece: str) -> list[tuple[str, str, float]]:
        """First part, last part and score of the next merge at each stage of merging a piece's characters.

        Empty if merging does not end in the piece.
        """
        known = self.histories.get(piece)
        if known is None:
            parts, known = list(piece), []
            while parts:
                scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:], strict=False)]
                best = max(scores, default=-np.inf)
                known.append((parts[0], parts[-1], best))
                if best == -np.inf:
                    break
                at = scores.index(best)
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            known = self.histories[piece] = known if len(parts) == 1 else []
        return known

    def consistent(self, before: str, piece: str) -> bool:
        """True if the step from one piece to the next weighs nothing.

        The two are merged side by side, best score first and leftmost among
        equals, until a merge across their border comes first or none is left.
        """
        if len(self.pairs) >= CACHED_PAIRS:
            self.pairs.clear()
        left, right = self.history(before) if before else [("", "", -np.inf)], self.history(piece)
        free, i, j = bool(left and right), 0, 0
        while free:
            next_left, next_right = left[i][2], right[j][2]
            across = self.scores.get(left[i][1] + right[j][0], -np.inf) if before else -np.inf
            if across > next_left and across >= next_right:
                free = False
            elif next_left == next_right == -np.inf:
                break
            elif next_left >= next_right:
                i += 1
            else:
                j += 1
        self.pairs[before, piece] = free
        return free

    def arcs(self, span: str, at: int) -> list[str]:
        """The pieces that can follow at a position, the longest last; a character without a piece stands alone."""
        state, found = self.lexicon, []
        for i in range(at, len(span)):
            state = state.get(span[i])
            if state is None:
                break
            if "" in state:
                found.append(state[""])
        if not found or len(found[0]) > 1:
            found.insert(0, span[at])
        return found

    def shortest_path(self, span: str) -> list[str]:
        """The pieces of the only path of finite weight, tried with the longest pieces first."""
        path, todo, closed, at = [""], [self.arcs(span, 0)], set(), 0
        while at < len(span):
            before, options = path[-1], todo[-1]
            while options:
                piece = options.pop()
                free = self.pairs.get((before, piece))
                if free is None:
                    free = self.consistent(before, piece)
                if free and (at + len(piece), piece) not in closed:
                    path.append(piece)
                    at += len(piece)
                    todo.append(self.arcs(span, at) if at < len(span) else [])
                    break
            else:
                closed.add((at, before))
                todo.pop()
                path.pop()
                at -= len(before)
        return path[1:]

    def __missing__(self, span: str) -> bytes:
        if len(self) >= CACHED_SPANS:
            self.clear()
        ids = []
        for piece in self.shortest_path(span):
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids += [self.bytes.get(b, self.unknown) for b in piece.encode()] if self.bytes else [self.unknown]
        self[span] = found = np.array(ids, np.int32).tobytes()
        return found

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        marked = (SPACE if self.dummy_prefix else "") + text.replace(" ", SPACE)
        return b"".join(map(self.__getitem__, self.spans.findall(marked)))

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids; a space mark in the original text comes back as a space."""
        data = b"".join(map(self.texts.__getitem__, ids.tolist()))
        return (data[1:] if self.dummy_prefix else data).decode("utf-8", "replace")


def encode(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """``doc_id, ids, restored``: the piece ids of every text, and whether decoding them gives the text back.

    A null text counts as empty and has no ids, repeated rows stay, and an
    empty table gives an empty result.  Only ``doc_id`` and ``text`` are read.
    ``model_file`` defaults to ``piece_bpe_32k.model`` in the folder
    TOKENIZER_DIR.
    """
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = PieceTransducer(model)
        for whole in batches:
            # Few rows at a time, as a long text has far more bytes in ids than in letters.
            for first in range(0, whole.num_rows, 500):
                batch = whole.slice(first, 500)
                texts = [t or "" for t in batch["text"].to_pylist()]
                data = [transducer.encode(t) for t in texts]
                restored = [transducer.decode(np.frombuffer(d, np.int32)) == t for d, t in zip(data, texts, strict=True)]
                ends = np.cumsum([0, *(len(d) // 4 for d in data)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(data), np.int32)))
                yield pa.RecordBatch.from_arrays([batch["doc_id"], ids, pa.array(restored)], ["doc_id", "ids", "restored"])

    return text_batches(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id bigint, ids array<int>, restored boolean")
