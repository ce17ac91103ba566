"""Read the vocabulary files of pretrained tokenizers."""

import base64
import os
from pathlib import Path

import numpy as np
import sentencepiece

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return str(Path(folder, name))


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a byte-level BPE vocabulary with one Base64-encoded token and its rank per line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some byte")
    return ranks


def read_piece_probabilities(path: str) -> dict[bytes, float]:
    """Read a SentencePiece model as byte string probabilities; a space marks the start of a word.

    Unigram model scores are log probabilities. BPE model scores are only ranks, so they are
    converted to probabilities using Zipf's law. Missing single bytes are added with the minimum
    probability, so that any text can be segmented. Pieces that span multiple words are excluded.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    scores = {
        model.id_to_piece(piece_id)
        .replace("▁", " ")
        .encode(): model.get_score(piece_id)
        for piece_id in range(model.get_piece_size())
        if not any(is_special(piece_id) for is_special in special_checks)
    }
    pieces = sorted(
        (piece for piece in scores if b" " not in piece[1:]), key=lambda p: -scores[p]
    )
    sorted_scores = np.array([scores[piece] for piece in pieces])
    scores_are_ranks = bool(np.all(sorted_scores == np.round(sorted_scores)))
    weights = (
        1 / np.arange(1, len(pieces) + 1) if scores_are_ranks else np.exp(sorted_scores)
    )
    min_weight = weights.min()
    piece_weights = {bytes([byte]): min_weight for byte in range(256)} | dict(
        zip(pieces, weights)
    )
    total = sum(piece_weights.values())
    return {piece: float(weight / total) for piece, weight in piece_weights.items()}
