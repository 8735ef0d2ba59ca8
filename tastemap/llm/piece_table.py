"""A SentencePiece vocabulary as a lookup table for the lattice join.

A unigram model selects the path with the highest total score. A BPE model's scores are merge ranks, and no sum of them
gives its segmentation. However, that segmentation is the only one in which no merge would have crossed the boundary of
two adjacent pieces before both were complete (Berglund and van der Merwe, *Formalizing BPE tokenization*, 2023).
BPE pieces therefore all score 0 here, and carry the merge metadata needed to reject incompatible adjacent pieces.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from tastemap.sources.tables import from_rows

SPACE_MARK = "▁"
# The table is broadcast; this limit keeps it below 100 MB.
MAX_PIECES = 2**19

_PIECE_SCHEMA = "piece string, id int, score double, rank int, n_left int, first_until array<int>, last_until array<int>"
_NEVER, _FOREVER = -1, 2**31 - 1


@dataclass(frozen=True)
class PieceTable:
    """The ``ids`` and ``scores`` of the non-special pieces, written with plain spaces, and the byte-fallback ids."""

    ids: Mapping[str, int]
    scores: Mapping[str, float]
    byte_ids: tuple[int, ...]
    is_bpe: bool

    def __post_init__(self) -> None:
        if len(self.ids) > MAX_PIECES or not set("".join(self.ids)) <= self.ids.keys():
            raise ValueError(
                f"a table has at most {MAX_PIECES} pieces, and each of their characters is one of them"
            )

    @classmethod
    def load(cls, model_file: str) -> PieceTable:
        """Load a lossless model: one with byte fallback and no normalization other than prepending a space."""
        model = SentencePieceProcessor(model_file=model_file)
        byte_ids = tuple(model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256))
        probe = "A  ﬁ\t é "
        if not all(map(model.is_byte, byte_ids)) or model.normalize(
            probe
        ) != f" {probe}".replace(" ", SPACE_MARK):
            raise ValueError(
                f"{model_file} rewrites texts or lacks byte pieces, so its ids can't be decoded exactly"
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        ids = {
            model.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
            for piece_id in normal_ids
        }
        scores = {piece: model.get_score(piece_id) for piece, piece_id in ids.items()}
        # Infer the model type: BPE merge ranks are integers, unigram log probabilities are not.
        return cls(
            ids,
            scores,
            byte_ids,
            is_bpe=all(score.is_integer() for score in scores.values()),
        )

    @property
    def max_length(self) -> int:
        """The length of the longest piece, in characters."""
        return max(map(len, self.ids))

    def inner_pairs(self) -> list[tuple[int, int]]:
        """Return the code point bigrams that occur within a piece. Every segmentation splits all other bigrams."""
        return sorted(
            {pair for piece in self.ids for pair in pairwise(map(ord, piece))}
        )

    def contents(self) -> list[bytes]:
        """Return the bytes that each id decodes to, indexed by id. Control pieces decode to empty bytes."""
        bytes_by_id = {piece_id: piece.encode() for piece, piece_id in self.ids.items()}
        bytes_by_id |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(self.byte_ids)
        }
        return [
            bytes_by_id.get(piece_id, b"") for piece_id in range(max(bytes_by_id) + 1)
        ]

    def rows(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per ``piece``, with its ``id`` and ``score``.

        A BPE piece is created at ``rank`` by merging its first ``n_left`` characters with the rest. During the merges
        that build it, its first ``n`` characters form one symbol until rank ``first_until[n - 1]``, and its last ``n``
        until rank ``last_until[n - 1]``.
        """
        if not self.is_bpe:
            rows = [
                (piece, piece_id, self.scores[piece], None, None, None, None)
                for piece, piece_id in self.ids.items()
            ]
            return from_rows(spark, rows, _PIECE_SCHEMA)
        rank_by_score = {
            score: rank
            for rank, score in enumerate(
                sorted(set(self.scores.values()), reverse=True)
            )
        }
        ranks = {piece: rank_by_score[score] for piece, score in self.scores.items()}
        rows = [
            (piece, piece_id, 0.0, ranks[piece], *_replay_merges(piece, ranks))
            for piece, piece_id in self.ids.items()
        ]
        return from_rows(spark, rows, _PIECE_SCHEMA)


def _replay_merges(
    piece: str, ranks: Mapping[str, int]
) -> tuple[int | None, list[int], list[int]]:
    """Replay a piece's merges and return its ``n_left``, ``first_until`` and ``last_until``; see ``PieceTable.rows``."""
    symbols = list(piece)
    n_left = None
    last_rank = _NEVER
    first_until, last_until = (
        [_NEVER] * (len(piece) - 1) + [_FOREVER] for _ in range(2)
    )
    while len(symbols) > 1:
        candidates = map("".join, pairwise(symbols))
        merges = [
            (ranks[candidate], index)
            for index, candidate in enumerate(candidates)
            if candidate in ranks
        ]
        if not merges or min(merges)[0] < last_rank:
            raise ValueError(
                f"the piece {piece!r} isn't made by merges in order of rank, as BPE training makes them"
            )
        last_rank, index = min(merges)
        if index == 0:
            first_until[len(symbols[0]) - 1] = last_rank
        if index == len(symbols) - 2:
            last_until[len(symbols[-1]) - 1] = last_rank
        n_left = len(symbols[0])
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
    return n_left, first_until, last_until
