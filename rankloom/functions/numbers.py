"""SQL expression builders for numeric scalars."""

from __future__ import annotations

from rankloom.functions.sql import literal

# Log loss clips probabilities to [margin, 1 - margin].
PROBABILITY_MARGIN = 1e-7
# Added to denominators to avoid division by zero when averaging over no values.
EPSILON = 1e-12


def is_finite(x: str) -> str:
    """Test whether `x` is finite. Null yields null; NaN yields false (Spark orders it above inf)."""
    return f"(abs({x}) < double('inf'))"


def finite_or_zero(x: str) -> str:
    return f"if({is_finite(x)}, {x}, 0.0F)"


def signed_log(x: str) -> str:
    """Return sign(x) * ln(1 + |x|), which compresses heavy tails of either sign."""
    return f"(signum({x}) * log1p(abs({x})))"


def finite_signed_log(x: str) -> str:
    return f"if({is_finite(x)}, {signed_log(x)}, 0D)"


def clip(x: str, low: float, high: float) -> str:
    return f"least(greatest({x}, {literal(low)}), {literal(high)})"


def sigmoid(x: str) -> str:
    return f"(1 / (1 + exp(-({x}))))"


def log_loss_sum(positives: str, negatives: str, score: str) -> str:
    """Return the total log loss for the given positive and negative counts at one score."""
    p = clip(score, PROBABILITY_MARGIN, 1 - PROBABILITY_MARGIN)
    return f"-({positives} * ln({p}) + {negatives} * ln(1 - {p}))"


def to_integer_string(x: str) -> str:
    """Truncate a number or numeric string toward zero, as a string; invalid input yields '0'."""
    number = f"try_cast({x} AS double)"
    return f"""CASE WHEN abs({number}) < 9e18 THEN string(bigint({number}))
                    WHEN {is_finite(number)} THEN format_string('%.0f', {number})
                    ELSE '0' END"""


def parse_integer(text: str, signed: bool = True) -> str:
    """Parse 1 to 18 ASCII digits as a bigint, else null. Unlike a cast, this rejects whitespace."""
    pattern = r"\A[+-]?[0-9]{1,18}\z" if signed else r"\A[0-9]{1,18}\z"
    return f"if({text} RLIKE {literal(pattern)}, try_cast({text} AS bigint), NULL)"
