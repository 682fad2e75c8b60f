"""Ensemble voting over binary predictions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from tallyhouse.functions.sql import flag, identifier


@dataclass(frozen=True)
class VotingRule:
    """Predict 1 when at least ``needed`` of the ``voters`` columns equal 1. Nulls do not count."""

    voters: tuple[str, ...]
    needed: int

    def __post_init__(self) -> None:
        if not 1 <= self.needed <= len(self.voters):
            raise ValueError(
                f"Cannot ask for {self.needed} of {len(self.voters)} votes"
            )

    @classmethod
    def majority(cls, voters: Sequence[str]) -> VotingRule:
        """Create a rule that requires a strict majority. A tie predicts 0."""
        return cls(tuple(voters), len(voters) // 2 + 1)

    @property
    def votes(self) -> str:
        """SQL expression for the number of voters that predict 1."""
        return (
            "("
            + " + ".join(flag(f"{identifier(name)} = 1") for name in self.voters)
            + ")"
        )

    @property
    def outcome(self) -> str:
        """SQL expression for the ensemble's 0/1 prediction."""
        return flag(f"{self.votes} >= {self.needed}")
