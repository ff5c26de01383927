"""Score documents for toxicity based on their maximal scoring passages."""

from ledgerlake.llm.toxicity.model import ToxicityModel, drop_toxic, score_toxicity
from ledgerlake.llm.toxicity.training import train_toxicity

__all__ = ["ToxicityModel", "drop_toxic", "score_toxicity", "train_toxicity"]
