"""Score texts with a Kneser-Ney n-gram model represented as a weighted backoff automaton."""

from ledgerlake.llm.language_model.scoring import score_texts

__all__ = ["score_texts"]
