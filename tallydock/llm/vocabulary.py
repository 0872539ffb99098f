"""Extract pieces and their scores from a SentencePiece vocabulary."""

from sentencepiece import SentencePieceProcessor

SPACE_MARKER = "▁"


def piece_scores(model: SentencePieceProcessor) -> dict[str, float]:
    """Map each non-special piece to its score, replacing the space marker with a plain space."""
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    return {
        model.id_to_piece(piece_id).replace(SPACE_MARKER, " "): model.get_score(
            piece_id
        )
        for piece_id in range(model.get_piece_size())
        if not any(is_special(piece_id) for is_special in special_checks)
    }
