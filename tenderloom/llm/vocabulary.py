"""The vocabulary of a SentencePiece model, stored as plain arrays."""

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tenderloom.llm.batches import Texts, to_string_list

DEFAULT_MODEL_NAME = "piece_bpe_32k.model"

_SPACE_MARK = "▁"
_MAX_PIECES = 1 << 20
_UTF8_LIMITS = (0x80, 0x800, 0x10000)


@dataclass(frozen=True)
class Vocabulary:
    """A vocabulary of `size` tokens: text `pieces` with their `ids` and `scores`, and `byte_ids` for all 256 bytes.

    Pieces use plain spaces in place of the model's U+2581 marker. A literal U+2581 in a text therefore falls back to
    bytes like any unknown character, and is not confused with a space.
    """

    size: int
    pieces: list[str]
    ids: np.ndarray
    scores: np.ndarray
    byte_ids: np.ndarray

    @classmethod
    def load(cls, model_path: str | None = None) -> "Vocabulary":
        """Load a model file, by default `DEFAULT_MODEL_NAME` in the directory set by TOKENIZER_DIR.

        The model must be lossless: it uses byte fallback, adds one leading space and applies no other normalisation.
        It may have up to 2^20 pieces, which bounds the broadcast size.
        """
        path = model_path or os.path.join(
            os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_NAME
        )
        model = SentencePieceProcessor(model_file=path)
        byte_ids = model.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        probe = "A  ﬁ\n"
        if not all(model.is_byte(byte_ids)) or model.normalize(
            probe
        ) != f" {probe}".replace(" ", _SPACE_MARK):
            raise ValueError(
                f"{path} normalises text or has no byte fallback, so it cannot be used without loss."
            )
        if len(model) > _MAX_PIECES:
            raise ValueError(f"{path} has more than {_MAX_PIECES} pieces.")
        all_ids = list(range(len(model)))
        special_masks = [
            predicate(all_ids)
            for predicate in (
                model.is_byte,
                model.is_control,
                model.is_unknown,
                model.is_unused,
            )
        ]
        ids = np.flatnonzero(~np.any(special_masks, axis=0))
        pieces = [
            piece.replace(_SPACE_MARK, " ") for piece in model.id_to_piece(ids.tolist())
        ]
        return cls(
            len(model),
            pieces,
            ids,
            np.array(model.get_score(ids.tolist())),
            np.array(byte_ids),
        )

    def ranks(self) -> np.ndarray:
        """Return each piece's rank, defined as the number of pieces with a higher score."""
        return np.searchsorted(np.sort(-self.scores), -self.scores)

    def is_merge_type(self) -> bool:
        """Return whether the scores are integer BPE merge ranks rather than unigram log-probabilities."""
        return bool((self.scores == np.round(self.scores)).all())


def add_leading_space(texts: pa.Array) -> Texts:
    """Prepend the space that the model expects to each text, unless the text is null or empty."""
    return Texts.of([text and f" {text}" for text in to_string_list(texts)])


def utf8_lengths(code_points: np.ndarray) -> np.ndarray:
    """Return the UTF-8 byte length of each code point."""
    return sum(
        (code_points >= limit for limit in _UTF8_LIMITS),
        np.ones(len(code_points), np.int64),
    )
