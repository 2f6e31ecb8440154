"""Load a SentencePiece model into the lookup tables used for lattice-based tokenization."""

import os
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

SPACE_MARK = "▁"
# A mark is a packed integer sort key. Merges use rank * RANK_STRIDE + position * POSITION_STRIDE, so they sort in BPE
# merge order. Pieces use PIECE_MARK + position * POSITION_STRIDE + id, so they sort after all merges.
POSITION_STRIDE = 2**20
RANK_STRIDE = 2**40
PIECE_MARK = 2**62

# Appending this protobuf field to a serialized model sets normalizer_spec.add_dummy_prefix to false.
_NO_DUMMY_PREFIX_PROTO = b"\x1a\x02\x18\x00"


@dataclass(frozen=True)
class Vocabulary:
    """A model's pieces, with ``SPACE_MARK`` replaced by spaces. Memory use scales with the model file size."""

    model: bytes
    is_bpe: bool
    pieces: pa.Table
    """Lattice candidates, with columns ``piece``, ``cost`` (negated score scaled by 1e6) and ``marks``."""
    surfaces: pa.Array
    """Decoded bytes, indexed by token id."""
    first_byte_id: int
    joinable: np.ndarray
    """Boolean matrix indicating whether two bytes can be adjacent within a piece or a UTF-8 character."""

    def words(self, texts: pa.Array) -> pa.LargeListArray:
        """Split UTF-8 texts at boundaries that no piece can span, so each segment can be encoded independently."""
        prefixed = [
            b" " + text.replace(SPACE_MARK.encode(), b" ") if text else b""
            for text in texts.to_pylist()
        ]
        text_offsets = np.cumsum([0, *map(len, prefixed)])
        data = np.frombuffer(b"".join(prefixed), np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joinable[data[:-1], data[1:]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        return pa.LargeListArray.from_arrays(
            word_offsets.searchsorted(text_offsets), words
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes, stripping the leading space added during encoding."""
        ids = ids.fill_null(pa.scalar([], ids.type))
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        token_bytes = self.surfaces.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.surfaces)))
        ).fill_null(b"")
        grouped = pa.ListArray.from_arrays(
            pc.subtract(ids.offsets, ids.offsets[0]), token_bytes
        )
        texts = pc.binary_join(grouped, pa.scalar(b"", token_bytes.type)).to_pylist()
        return pa.array([text.removeprefix(b" ") for text in texts], token_bytes.type)

    def word_encoder(self) -> SentencePieceProcessor:
        """Return a sequential encoder with the dummy prefix disabled, for segments produced by ``words``."""
        return SentencePieceProcessor(model_proto=self.model + _NO_DUMMY_PREFIX_PROTO)

    @property
    def longest_piece(self) -> int:
        return pc.max(pc.utf8_length(self.pieces["piece"])).as_py()


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a BPE or unigram model; by default ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names.

    The model must be lossless: byte fallback, a leading space mark and no other normalisation. Others are refused.
    """
    model = Path(
        path or Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    ).read_bytes()
    processor = SentencePieceProcessor(model_proto=model)
    first_byte_id = processor.piece_to_id("<0x00>")
    probe = " Aﬁ  é\t①\n "
    if not processor.is_byte(first_byte_id) or processor.normalize(
        probe
    ) != f" {probe}".replace(" ", SPACE_MARK):
        raise ValueError(
            "Only SentencePiece models with byte fallback and without normalisation are supported"
        )

    piece_to_id, surfaces = {}, []
    for piece_id in range(len(processor)):
        if processor.is_byte(piece_id):
            surfaces.append(bytes([piece_id - first_byte_id]))
        elif (
            processor.is_control(piece_id)
            or processor.is_unknown(piece_id)
            or processor.is_unused(piece_id)
        ):
            surfaces.append(b"")
        else:
            piece_to_id[
                piece := processor.id_to_piece(piece_id).replace(SPACE_MARK, " ")
            ] = piece_id
            surfaces.append(piece.encode())

    joinable = np.zeros((256, 256), bool)
    joinable[:, 0x80:0xC0] = True
    for pair in {pair for surface in surfaces for pair in pairwise(surface)}:
        joinable[pair] = True

    is_bpe = _is_bpe(processor)
    scores = {
        piece: processor.get_score(piece_id) for piece, piece_id in piece_to_id.items()
    }
    score_to_rank = {
        score: rank
        for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
    }
    ranks = {piece: score_to_rank[score] for piece, score in scores.items()}
    reachable_pieces = [
        {
            "piece": piece,
            "cost": round(-scores[piece] * 1e6),
            "marks": [*merges, PIECE_MARK + piece_id],
        }
        for piece, piece_id in piece_to_id.items()
        if (merges := _compute_bpe_merges(piece, ranks) if is_bpe else []) is not None
    ]
    pieces = pa.Table.from_pylist(reachable_pieces)
    return Vocabulary(
        model,
        is_bpe,
        pieces,
        pa.array(surfaces, pa.large_binary()),
        first_byte_id,
        joinable,
    )


def _is_bpe(processor: SentencePieceProcessor) -> bool:
    """Detect a BPE model by attempting n-best encoding, which only unigram models support."""
    try:
        return not processor.nbest_encode("a", nbest_size=2)
    except RuntimeError:
        return True


def _compute_bpe_merges(piece: str, ranks: dict[str, int]) -> list[int] | None:
    """Return the marks of the BPE merges that build ``piece`` from its characters, or None if it is unreachable."""
    boundaries = list(range(len(piece) + 1))
    merges = []
    while len(boundaries) > 2:
        pairs = (
            (piece[start:end], position)
            for start, position, end in zip(boundaries, boundaries[1:], boundaries[2:])
        )
        candidates = [
            ranks[merged] * RANK_STRIDE + position * POSITION_STRIDE
            for merged, position in pairs
            if merged in ranks
        ]
        if not candidates:
            return None
        merges.append(min(candidates))
        boundaries.remove(merges[-1] % RANK_STRIDE // POSITION_STRIDE)
    return merges
