"""N-best SentencePiece segmentations of whole texts, and decoding them again.

Every piece of the model's vocabulary that fits is an edge of a lattice over
the text. A forward Viterbi pass gives the best score up to every position;
used as the estimate of an A* search from the end, these scores are exact, so
complete segmentations come out best first. No piece spans from letters into
the next word's leading space, so each word has a lattice of its own, solved
once per worker, and a text's n-best list follows from those of its words.
"""

from __future__ import annotations

import heapq
import re
from operator import itemgetter
from struct import pack, unpack

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpicture.llm.batches import map_texts, read_table
from airpicture.llm.pretokens import Cache, default_tokenizer

SPACE = "▁"
Segmentation = tuple[float, bytes]  # score and ids, little-endian unsigned 32-bit
UNKNOWN = 10.0  # how much lower than the lowest piece a character without a piece scores


class PieceLattice:
    """The vocabulary of a model file, as edges for the lattice and surfaces for decoding."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_file=path)
        ids = range(self.processor.get_piece_size())
        pieces = [self.processor.id_to_piece(i) for i in ids]
        byte = {i for i in ids if self.processor.is_byte(i)}
        plain = [i for i in ids if i not in byte and not (
            self.processor.is_control(i) or self.processor.is_unknown(i) or self.processor.is_unused(i))]
        self.edges = {pieces[i]: (i, self.processor.get_score(i)) for i in plain}
        # Every beginning of a piece, with the piece's id and score or None: a search stops where no piece goes on.
        self.beginnings = {p[:n]: self.edges.get(p[:n]) for p in self.edges for n in range(1, len(p) + 1)}
        self.bytes = {int(pieces[i][3:5], 16): i for i in byte}
        self.unknown_id = self.processor.unk_id()
        self.unknown_score = min(s for p, (_, s) in self.edges.items() if len(p) == 1 and p != SPACE) - UNKNOWN
        self.surface = [bytes([int(pieces[i][3:5], 16)]) if i in byte else pieces[i].replace(SPACE, " ").encode() for i in ids]
        for i in set(ids) - byte - set(plain):
            self.surface[i] = " ⁇ ".encode() if i == self.unknown_id else b""
        inner = set("".join(p for p in self.edges if len(p) > 1))
        alone = "".join(re.escape(chr(c)) for c in range(128) if chr(c) not in inner) or "\0"
        letter = r"[^\W\d_²³¹¼-¾]"
        mixed = re.compile(f"{letter}(?!{letter})." + f"|(?!{letter})[^{SPACE}]{letter}")
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.edges):
            self.words = re.compile("(?s).+")  # pieces may span words: the text is one lattice
        elif any(mixed.search(p) for p in self.edges):
            self.words = re.compile(f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+|[{alone}]")
        else:  # no piece joins letters with other characters either
            self.words = re.compile(f"{SPACE}*(?:{letter}+|(?:(?!{letter})[^{SPACE}{alone}])+)|{SPACE}+|[{alone}]")

    def without_piece(self, char: str) -> tuple[int, ...]:
        """A character without a piece is written as its bytes, or as the unknown piece."""
        return tuple(self.bytes[b] for b in char.encode()) if self.bytes else (self.unknown_id,)

    def forward(self, text: str) -> tuple[list[float], list[list[tuple]]]:
        """Viterbi pass: the best score up to every position, and the edges that end there (begin, piece, score)."""
        size, beginnings = len(text), self.beginnings
        best = [0.0] + [-np.inf] * size
        into: list[list[tuple]] = [[] for _ in range(size + 1)]
        for begin, char in enumerate(text):
            so_far = best[begin]
            if not beginnings.get(char):
                score = so_far + self.unknown_score
                into[begin + 1].append((begin, self.without_piece(char), score))
                best[begin + 1] = max(best[begin + 1], score)
            for end in range(begin + 1, size + 1):
                edge = beginnings.get(text[begin:end], ())
                if edge:
                    score = so_far + edge[1]
                    into[end].append((begin, edge[0], score))
                    if score > best[end]:
                        best[end] = score
                elif edge is not None:
                    break
        return best, into

    def first(self, text: str) -> tuple[bytes, float, float]:
        """Ids and score of the best segmentation, and what the second best loses against it."""
        best, into = self.forward(text)
        at, ids, second = len(text), [], np.inf
        while at:
            top, follow = best[at], None
            for edge in into[at]:
                lost = top - edge[2]
                if follow is None and not lost:
                    follow = edge
                elif lost < second:
                    second = lost
            ids.append(follow[1])
            at = follow[0]
        return _packed(reversed(ids)), best[-1], second

    def n_best(self, text: str, n: int) -> list[Segmentation]:
        """The ``n`` highest-scoring segmentations of one lattice, best first.

        The heap orders partial segmentations by what they lose against the
        best one, which the forward scores tell exactly. An edge that loses
        nothing is followed at once, without going through the heap.
        """
        best, into = self.forward(text)
        found: list[Segmentation] = []
        heap, order = [(0.0, 0, len(text), ())], 0
        while heap and len(found) < n:
            lost, _, at, tail = heapq.heappop(heap)
            while at:
                top, follow = best[at], None
                for begin, piece, score in into[at]:
                    if follow is None and score == top:
                        follow = begin, (piece, tail)
                    else:
                        order += 1
                        heapq.heappush(heap, (lost + top - score, order, begin, (piece, tail)))
                at, tail = follow
            ids = []
            while tail:
                ids.append(tail[0])
                tail = tail[1]
            found.append((best[-1] - lost, _packed(ids)))
        return found


def _packed(ids) -> bytes:
    flat = [i for piece in ids for i in (piece if isinstance(piece, tuple) else (piece,))]
    return pack(f"<{len(flat)}I", *flat)


class Segmenter:
    """N-best lists of whole texts; solved words are remembered."""

    def __init__(self, lattice: PieceLattice, n: int):
        self.lattice, self.n = lattice, n
        self.firsts = Cache(lattice.first, limit=400_000)
        self.ways = Cache(lambda word: lattice.n_best(word, n), limit=20_000)

    def __call__(self, text: str) -> list[Segmentation]:
        """The best segmentations of a normalised text, best first.

        Only the ``n`` - 1 words that lose least by their second choice can
        differ from their best in any of the ``n`` best, so only their
        further choices are searched.
        """
        words = self.lattice.words.findall(text)
        if not words:
            return [(0.0, b"")]
        ids, scores, losses = zip(*map(self.firsts.__getitem__, words), strict=True)
        total = sum(scores)
        weakest = sorted(np.argsort(np.array(losses), kind="stable")[: self.n - 1].tolist())
        choices = [(0.0, ())]
        for place in weakest:
            ways = self.ways[words[place]]
            choices = sorted((loss + ways[0][0] - way[0], (*taken, i)) for loss, taken in choices
                             for i, way in enumerate(ways))[: self.n]
        result = []
        for loss, taken in choices:
            written = list(ids)
            for place, i in zip(weakest, taken, strict=True):
                written[place] = self.ways[words[place]][i][1]
            result.append((total - loss, b"".join(written)))
        return result


def encode_pieces(docs: DataFrame, n: int = 2, model: str | None = None, text: str = "text", keep=("doc_id",)) -> DataFrame:
    """One row per document and ``rank`` (from 1): ``score`` and ``ids`` of its ``n`` best segmentations.

    The score is the sum of the pieces' scores in the model file. ``ids`` are
    little-endian unsigned 32-bit. Null and empty texts have one
    segmentation, without pieces. A text with fewer ways than ``n`` has fewer rows.
    """
    path = model or default_tokenizer("piece_bpe_32k.model")

    def start():
        lattice = PieceLattice(path)
        segment = Segmenter(lattice, n)

        def one(value):
            text = lattice.processor.normalize((value or b"").decode("utf-8", "replace"))
            return [{"score": score, "ids": ids} for score, ids in segment(text)]

        return lambda texts: [[one(t) for t in texts]]

    found = map_texts(docs, start, "ways array<struct<score:double,ids:binary>>", text, keep, rows=128)
    return found.select(*[c for c in found.columns if c != "ways"], F.posexplode("ways").alias("at", "way")).select(
        *[c for c in found.columns if c != "ways"], (F.col("at") + 1).alias("rank"), "way.score", "way.ids")


def decode_pieces(encoded: DataFrame, model: str | None = None, ids: str = "ids", keep=None) -> DataFrame:
    """Add ``decoded``, the text that the ids stand for, without the space put before the first word."""
    path = model or default_tokenizer("piece_bpe_32k.model")

    def start():
        surface = PieceLattice(path).surface

        def one(value):
            ids = unpack(f"<{len(value or b'') // 4}I", value or b"")
            written = b"".join(itemgetter(*ids)(surface)) if len(ids) > 1 else surface[ids[0]] if ids else b""
            return written.removeprefix(b" ").decode("utf-8", "replace")

        return lambda values: [[one(v) for v in values]]

    return map_texts(encoded, start, "decoded string", ids, encoded.columns if keep is None else keep, rows=128)


def document_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best segmentations of every document, with checksums of the ids and of the text decoded from them."""
    encoded = encode_pieces(read_table(spark, tables_dir, "documents"), 5).select(
        "*", (F.octet_length("ids") / 4).cast("long").alias("n_pieces"), F.crc32("ids").alias("ids_crc32"))
    return decode_pieces(encoded, keep=("doc_id", "rank", "score", "n_pieces", "ids_crc32")).select(
        "doc_id", "rank", "score", "n_pieces", "ids_crc32", F.crc32(F.col("decoded").cast("binary")).alias("decoded_crc32"))
