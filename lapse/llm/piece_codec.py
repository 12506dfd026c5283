"""SentencePiece encoding and decoding with one Viterbi pass over shared prefixes.

A text is cut into marked words: runs of word marks (which stand for spaces)
and what follows them.  The distinct words are sorted, so that they form a trie
read depth-first, and each word resumes the forward pass of the one before it
where their common prefix ends.

The forward pass finds, for each prefix, the last piece of its segmentation.
The model merges pieces by rank, and merging obeys a rule that makes the pass
exact: a segmentation is the one that merging gives if and only if merging each
adjacent pair's text gives that pair.  So a step from one piece to the next
scores 0 if the pair keeps apart and minus infinity if it doesn't, and one path
remains.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from lapse.llm.tables import read_table
from lapse.llm.text_arrays import slices
from lapse.llm.tokenizer_files import tokenizer_file
from lapse.llm.word_ids import ragged

MARK = "▁"
# A line break is never part of a piece, so words end there as well.
WORD = re.compile(f"\n|{MARK}+[^{MARK}\n]*|[^{MARK}\n]+")
START = 0
REMEMBERED = 400_000


@dataclass
class PieceModel:
    """The pieces of a SentencePiece model that merges by rank, with bytes for unknown characters."""

    ids: dict[str, int]
    scores: dict[str, float]
    first_byte: int
    texts: list[bytes]
    _apart: dict[tuple[int, int], bool] = field(default_factory=dict)
    _longest: dict[str, int] = field(default_factory=dict)
    _known: dict[str, bytes] = field(default_factory=dict)

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read the pieces of a model file."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids, scores, texts = {}, {}, []
        for i in range(model.vocab_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                texts.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                texts.append(b"")
            else:
                ids[piece], scores[piece] = i, model.get_score(i)
                texts.append(piece.replace(MARK, " ").encode())
        return cls(ids, scores, model.piece_to_id("<0x00>"), texts)

    def __post_init__(self):
        for piece in self.ids:
            self._longest[piece[-2:]] = max(len(piece), self._longest.get(piece[-2:], 1))
        self._names = {i: piece for piece, i in self.ids.items()}
        sizes = np.array([len(t) for t in self.texts])
        self._bytes, self._sizes = np.frombuffer(b"".join(self.texts), np.uint8), sizes
        self._starts = np.cumsum(sizes) - sizes

    def merge(self, text: str) -> list[str]:
        """Merge a short text's characters: the pair of highest score first, the leftmost of equal ones."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            k = scores.index(best)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def _keeps_apart(self, before: int, piece: int) -> bool:
        """Does merging leave these two pieces as they are; START and unknown characters never merge."""
        left = self._names.get(before)
        right = self._names[piece]
        return self.merge((left or "") + right) == ([left, right] if left else [right])

    def segment(self, words: list[str]) -> list[bytes]:
        """The ids of sorted distinct words, as 32-bit integers."""
        ids, longest, apart = self.ids, self._longest, self._apart
        last, back = [START], [0]
        previous, result = "", []
        for word in words:
            shared, most = 0, min(len(previous), len(word))
            while shared < most and previous[shared] == word[shared]:
                shared += 1
            del last[shared + 1 :], back[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                for begin in range(max(0, end - longest.get(word[max(0, end - 2) : end], 1)), end):
                    piece = ids.get(word[begin:end])
                    if piece is None:
                        continue
                    pair = last[begin], piece
                    if pair not in apart:
                        apart[pair] = self._keeps_apart(*pair)
                    if apart[pair]:
                        last.append(piece)
                        back.append(begin)
                        break
                else:
                    last.append(START)
                    back.append(end - 1)
            path, end = [], len(word)
            while end:
                piece = last[end]
                if piece == START:
                    path += [self.first_byte + b for b in reversed(word[end - 1].encode())]
                else:
                    path.append(piece)
                end = back[end]
            result.append(np.array(path[::-1], np.int32).tobytes())
            previous = word
        return result

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as 32-bit integers; an empty text has none."""
        cuts = [WORD.findall(MARK + text.replace(" ", MARK)) if text else [] for text in texts]
        for memory in (self._known, self._apart):
            if len(memory) > REMEMBERED:
                memory.clear()
        new = sorted(set().union(*cuts).difference(self._known)) if cuts else []
        self._known.update(zip(new, self.segment(new)))
        return [b"".join(map(self._known.__getitem__, words)) for words in cuts]

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The text of each run of ids; bytes that form no character become replacement characters."""
        sizes = self._sizes[ids]
        data = self._bytes[ragged(self._starts[ids], sizes)].tobytes()
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum(counts)]
        # The mark before the first word stands for no space of the text.
        return [
            data[a:b].decode("utf-8", "replace").removeprefix(" ") for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())
        ]


_models: dict[str, PieceModel] = {}


def encode_and_decode(texts: DataFrame, model_file: str) -> DataFrame:
    """Every text's pieces, and the text that they give back: doc_id, ids, n_pieces, decoded.

    ``model_file`` is a SentencePiece model that merges by rank, keeps white
    space and has bytes for unknown characters.  A null or empty text has no
    pieces and gives an empty text.  A word mark in a text is decoded as a space;
    all else comes back unchanged.  Repeated rows and null ids are kept as they
    are; other columns are not read.
    """
    model = PieceModel.load(model_file)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # What one task has learned about words serves the next one in the same process.
        own = _models.setdefault(model_file, model)
        for whole in batches:
            for batch in slices(whole):
                found = own.encode(pc.fill_null(batch.column("text"), "").to_pylist())
                counts = np.array([len(b) // 4 for b in found], np.int64)
                ids = np.frombuffer(b"".join(found), np.int32)
                offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch.column("doc_id"),
                        "ids": pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids)),
                        "n_pieces": pa.array(counts),
                        "decoded": pa.array(own.decode(ids, counts), pa.string()),
                    }
                )

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.select("doc_id", "text").mapInArrow(
        convert, f"doc_id {kind}, ids array<int>, n_pieces bigint, decoded string"
    )


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document in SentencePiece ids, and decoded from them."""
    return encode_and_decode(read_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
