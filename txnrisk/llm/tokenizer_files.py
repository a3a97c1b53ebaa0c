"""Broadcast tokenizer files to executors and cache the objects built from them."""

import math
import os
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple, Self

from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from txnrisk.errors import MissingInputError, ModelError, SettingError

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# The symbol SentencePiece uses to represent a space.
SPACE_MARK = "▁"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a file on the submitting machine. `folder` defaults to TOKENIZER_DIR."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise SettingError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}"
        )
    return os.path.join(folder, name)


def read_tokenizer(path: str) -> bytes:
    """Read a local tokenizer file. Executors receive it by broadcast and need no local copy."""
    if not Path(path).is_file():
        raise MissingInputError(f"tokenizer not found: {path}")
    return Path(path).read_bytes()


def cache_per_worker[T](
    spark: SparkSession, build: Callable[[bytes], T], content: bytes
) -> Callable[[], T]:
    """Return a getter for use in tasks that builds the object once per Python worker and then reuses it."""
    broadcast = spark.sparkContext.broadcast({"content": content})

    def get_or_build() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(cache["content"])
        return cache["built"]

    return get_or_build


class PieceModel(NamedTuple):
    """A SentencePiece model, with the ids of the pieces that match text."""

    processor: SentencePieceProcessor
    ids: dict[str, int]
    byte_ids: list[int]

    @classmethod
    def parse(cls, content: bytes) -> Self:
        """Parse a serialised model. The model must support byte fallback."""
        processor = SentencePieceProcessor(model_proto=content)
        piece_ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        ids = {
            processor.id_to_piece(piece_id): piece_id
            for piece_id in piece_ids
            if not any(check(piece_id) for check in special_checks)
        }
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(processor.is_byte, byte_ids)):
            raise ModelError("the SentencePiece model has no byte fallback")
        return cls(processor, ids, byte_ids)

    @property
    def is_unigram(self) -> bool:
        """Whether this is a unigram model, whose scores are log probabilities rather than merge ranks."""
        try:
            self.processor.nbest_encode_as_ids("a", 2)
        except RuntimeError:
            return False
        return True

    def merge_ranks(self) -> dict[str, float]:
        """Return the merge rank of each piece in a BPE model. Lower ranks merge first."""
        ranks = {
            piece: -self.processor.get_score(piece_id)
            for piece, piece_id in self.ids.items()
        }
        # Merge scores descend from -0.0, while user-defined pieces score +0.0.
        if self.is_unigram or any(
            math.copysign(1, rank) < 0 for rank in ranks.values()
        ):
            raise ModelError("a byte-pair model without user-defined pieces is needed")
        return ranks
