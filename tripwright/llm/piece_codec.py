"""Encodes texts into the pieces of a SentencePiece model, and decodes them.

An Aho-Corasick automaton holds all pieces. One pass over a text gives, at each
position, every piece that ends there by way of the automaton's output links;
each relaxes the best score of a segmentation up to that position. Characters
outside the vocabulary become bytes, where the model has those, or else the
unknown piece.

Unigram models bring log-probabilities as scores. Models of merge ranks don't:
they join the best-ranked neighbours first. There the pass accepts a piece only
where these merges would leave it beside the piece before it. One segmentation
remains for each text, the same that merging gives.

NULL and empty texts have no pieces. Repeated rows are encoded alike.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tripwright.llm.common import read_documents

SPACE = "▁"
#: What an unknown character costs beyond the least likely piece.
UNKNOWN_PENALTY = 10.0
#: Words whose pieces a worker remembers.
REMEMBERED = 500_000
NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6


class MergeOrder:
    """Which pieces stay side by side when a model joins the best-ranked neighbours first.

    A piece's rank is the time at which it forms; single characters are there
    from the start. Equal pairs are joined from the left.
    """

    def __init__(self, pieces: dict[str, tuple[int, float]]):
        size = max(i for i, _ in pieces.values()) + 1
        rank, left, right = [-1] * size, [-1] * size, [-1] * size
        joined: dict[tuple[int, int], int] = {}
        self.formed: dict[str, tuple[int, float]] = {}

        def apart(x: int, y: int, until: int) -> bool:
            x_until = y_until = until
            while True:
                time = joined.get((x, y), until)
                if time < x_until and time <= y_until:
                    return False
                if rank[x] < 0 and rank[y] < 0:
                    return True
                if rank[x] > rank[y]:
                    x_until, x = rank[x], right[x]
                else:
                    y_until, y = rank[y], left[y]

        for time, (text, (i, value)) in enumerate(sorted(pieces.items(), key=lambda p: (len(p[0]) > 1, -p[1][1]))):
            if len(text) > 1:
                halves = [(self.formed[text[:k]][0], self.formed[text[k:]][0]) for k in range(1, len(text)) if text[:k] in self.formed and text[k:] in self.formed]
                last = next((h for h in halves if apart(*h, time)), None)
                if last is None:
                    continue  # merges never arrive at this piece
                joined.update(dict.fromkeys(halves, time))
                rank[i], (left[i], right[i]) = time, last
            self.formed[text] = i, value
        self.rank, self.left, self.right = (np.array(x, np.int64) for x in (rank, left, right))
        pairs = sorted((x * size + y, time) for (x, y), time in joined.items())
        self.pairs, self.times = (np.array(x, np.int64) for x in zip(*[*pairs, (size * size, 0)]))

    def side_by_side(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """For each two pieces whether no merge joins the end of one with the start of the other.

        Both are taken apart again, the part that formed last first, and each
        state is searched for a merge across the border that would have come
        earlier. Negative numbers stand for a text's start or unknown characters.
        """
        never = np.iinfo(np.int64).max
        result, open_ = np.ones(len(before), bool), np.flatnonzero(before >= 0)
        x, y = before[open_], after[open_]
        x_until, y_until = np.full((2, len(open_)), never)
        while len(open_):
            keys = x * len(self.rank) + y
            at = np.searchsorted(self.pairs, keys)
            time = np.where(self.pairs[at] == keys, self.times[at], never)
            crossed = (time < x_until) & (time <= y_until)
            result[open_[crossed]] = False
            x_rank, y_rank = self.rank[x], self.rank[y]
            on = ~crossed & ((x_rank >= 0) | (y_rank >= 0))
            open_, x, y, x_until, y_until, x_rank, y_rank = (v[on] for v in (open_, x, y, x_until, y_until, x_rank, y_rank))
            back = x_rank > y_rank
            x_until, x = np.where(back, x_rank, x_until), np.where(back, self.right[x], x)
            y_until, y = np.where(back, y_until, y_rank), np.where(back, y, self.left[y])
        return result


class PieceAutomaton:
    """An Aho-Corasick automaton that segments many strings side by side.

    A node stands for the start of some piece. ``fail`` leads to the longest
    other start that ends a node's string, ``out`` to the longest whole piece
    that does.
    """

    def __init__(self, pieces: dict[str, tuple[int, float]], unknown_score: float, merges: MergeOrder | None = None):
        children: list[dict[str, int]] = [{}]
        depth, piece, score = [0], [-1], [0.0]
        for text, (i, value) in pieces.items():
            node = 0
            for c in text:
                if c not in children[node]:
                    children[node][c] = len(children)
                    children.append({})
                    depth.append(depth[node] + 1)
                    piece.append(-1)
                    score.append(0.0)
                node = children[node][c]
            piece[node], score[node] = i, value
        fail, out = [0] * len(children), [0] * len(children)
        level = [0]
        while level:
            for node in level:
                for c, child in children[node].items():
                    back = fail[node]
                    while back and c not in children[back]:
                        back = fail[back]
                    fail[child] = children[back].get(c, 0) if node else 0
                    out[child] = fail[child] if piece[fail[child]] >= 0 else out[fail[child]]
            level = [child for node in level for child in children[node].values()]
        edges = sorted((node << 21 | ord(c), child) for node, below in enumerate(children) for c, child in below.items())
        self.edges, self.targets = (np.array(x, np.int64) for x in zip(*edges))
        self.depth, self.piece, self.fail, self.out = (np.array(x, np.int64) for x in (depth, piece, fail, out))
        self.score, self.unknown_score, self.merges = np.array(score), unknown_score, merges

    def _step(self, nodes: np.ndarray, chars: np.ndarray) -> np.ndarray:
        result, open_ = np.zeros_like(nodes), np.arange(len(nodes))
        while len(open_):
            keys = nodes[open_] << 21 | chars[open_]
            at = np.minimum(np.searchsorted(self.edges, keys), len(self.edges) - 1)
            hit = self.edges[at] == keys
            result[open_[hit]] = self.targets[at[hit]]
            open_ = open_[~hit & (nodes[open_] > 0)]
            nodes = nodes.copy()
            nodes[open_] = self.fail[nodes[open_]]
        return result

    def segment(self, texts: list[str]) -> list[list[int]]:
        """Each text's best pieces; an unknown character gives -1 less its code point."""
        longest = max(map(len, texts))
        chars = np.frombuffer("".join(t.ljust(longest, "\0") for t in texts).encode("utf-32-le"), np.uint32)
        chars = chars.reshape(len(texts), longest).T.astype(np.int64)
        best = np.zeros((longest + 1, len(texts)))
        length, piece = np.ones((2, longest + 1, len(texts)), np.int64)
        piece[0] = -1
        nodes = np.zeros(len(texts), np.int64)
        for i, now in enumerate(chars):
            nodes = self._step(nodes, now)
            best[i + 1] = best[i] + self.unknown_score
            piece[i + 1] = -1 - now
            ending = np.where(self.piece[nodes] >= 0, nodes, self.out[nodes])
            which = np.flatnonzero(ending)
            while len(which):
                found = ending[which]
                size = self.depth[found]
                total = best[i + 1 - size, which] + self.score[found]
                better = total > best[i + 1, which]
                if self.merges:
                    better &= self.merges.side_by_side(piece[i + 1 - size, which], self.piece[found])
                chosen = which[better]
                best[i + 1, chosen] = total[better]
                length[i + 1, chosen], piece[i + 1, chosen] = size[better], self.piece[found[better]]
                # With merges no other piece can end here.
                ending[which] = np.where(better, 0, self.out[found]) if self.merges else self.out[found]
                which = which[ending[which] > 0]
        results = []
        for text, sizes, ids in zip(texts, length.T.tolist(), piece.T.tolist()):
            at, own = len(text), []
            while at:
                own.append(ids[at])
                at -= sizes[at]
            results.append(own[::-1])
        return results


class PieceCodec:
    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        self.processor = SentencePieceProcessor(model_file=path)
        model = sentencepiece_model_pb2.ModelProto.FromString(self.processor.serialized_model_proto())
        ranked = model.trainer_spec.model_type == model.trainer_spec.BPE
        self.unknown, self.bytes, self.decoded, least = 0, {}, [], 0.0
        pieces: dict[str, tuple[int, float]] = {}
        inner, self.joined = False, set()
        for i, p in enumerate(model.pieces):
            self.decoded.append(p.piece.replace(SPACE, " ").encode() if p.type in (NORMAL, USER_DEFINED) else b"")
            if p.type == UNKNOWN:
                self.unknown, self.decoded[i] = i, b" \xe2\x81\x87 "
            elif p.type == BYTE:
                self.bytes[int(p.piece[3:5], 16)] = i
                self.decoded[i] = bytes([int(p.piece[3:5], 16)])
            elif p.type in (NORMAL, USER_DEFINED):
                least = min(least, p.score)
                pieces[p.piece] = i, p.score
                inner = inner or SPACE in p.piece.lstrip(SPACE)
                self.joined.update(map("".join, zip(p.piece, p.piece[1:])))
        if ranked:
            merges = MergeOrder(pieces)
            self.automaton = PieceAutomaton({text: (i, 0.0) for text, (i, _) in merges.formed.items()}, -UNKNOWN_PENALTY, merges)
        else:
            self.automaton = PieceAutomaton(pieces, least - UNKNOWN_PENALTY)
        # No piece goes on past a word's end, unless the model has pieces of several words.
        self.segments = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if not inner else "(?s).+")
        self.known: dict[str, bytes] = {}

    def _ids(self, pieces: list[int]) -> bytes:
        if min(pieces) < 0:
            known, pieces = pieces, []
            for p in known:
                if p >= 0:
                    pieces.append(p)
                elif self.bytes:
                    pieces.extend(self.bytes[b] for b in chr(-1 - p).encode())
                elif pieces[-1:] != [self.unknown]:
                    pieces.append(self.unknown)
        return array("i", pieces).tobytes()

    def _parts(self, word: str) -> list[str]:
        """The word, cut where no piece holds two characters side by side: every segmentation has a cut there."""
        if not self.bytes or word[1:].isalpha():
            return [word]
        core = word.rstrip(".,;:!?|*%&$#")  # the usual case, without looking at each character
        if core[1:].isalpha() and core != word and word[len(core) - 1 : len(core) + 1] not in self.joined:
            return [core, word[len(core) :]]
        cuts = [i for i in range(1, len(word)) if word[i - 1 : i + 1] not in self.joined]
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """For each text the ids of its pieces."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        split = [self.segments.findall(self.processor.normalize(t)) for t in texts]
        new = {w: self._parts(w) for w in set().union(*split).difference(self.known)}
        # Strings of like length are segmented together, about a million characters at a time.
        missing = sorted({p for parts in new.values() for p in parts}.difference(self.known), key=len)
        while missing:
            together = missing[-max(1, 1_000_000 // len(missing[-1])) :]
            del missing[-len(together) :]
            self.known.update(zip(together, map(self._ids, self.automaton.segment(together))))
        self.known.update({w: b"".join(map(self.known.__getitem__, parts)) for w, parts in new.items() if len(parts) > 1})
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32) for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of these pieces, without the space that encoding puts first."""
        text = b"".join(map(self.decoded.__getitem__, ids.tolist())).decode(errors="replace")
        return text.removeprefix(" ")


@lru_cache(maxsize=1)
def piece_codec(path: str) -> PieceCodec:
    """The worker's codec, kept between tasks."""
    return PieceCodec(path)


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """Each document's id, the ids of its pieces, and whether they decode to the same text."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(model)
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                some = batch.slice(start, 512)
                texts = [t or "" for t in some["text"].to_pylist()]
                ids = codec.encode(texts)
                intact = [codec.decode(i) == t for i, t in zip(ids, texts)]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                pieces = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([some["doc_id"], pieces, pa.array(intact)], names=["doc_id", "pieces", "intact"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(encode, "doc_id long, pieces array<int>, intact boolean")


def document_pieces(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Encodes all documents of a data folder."""
    return encode_pieces(read_documents(spark, data_dir), model or default_model())


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
