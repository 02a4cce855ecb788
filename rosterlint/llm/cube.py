"""The cube method of balanced sampling (Deville and Tillé, 2004), for one block of units.

`probs` holds the units' inclusion probabilities. Each row of `constraints` is a balancing variable
with one value per unit. The sample should match the expected total of each variable.
"""

from itertools import product

import numpy as np

# Maximum number of undecided units updated in one flight step.
_FLIGHT_BATCH_SIZE = 512
_EPSILON = 1e-9
_MAX_ATTEMPTS = 16


def draw(
    probs: np.ndarray,
    constraints: np.ndarray,
    rng: np.random.Generator,
    tolerance: float,
) -> np.ndarray:
    """Return a sample that meets the first constraint within `tolerance`, or the closest attempt.

    One attempt is enough unless a disproportionately large unit reaches the landing phase.
    Rejection sampling (Fuller, 2009) prioritizes the total over that unit's exact inclusion
    probability. If all attempts fail, the other constraints are relaxed, starting with the last.
    """
    best_sample, min_error = probs, np.inf
    for num_constraints in range(len(constraints), 0, -1):
        for _ in range(
            _MAX_ATTEMPTS if len(_fractional_indices(probs)) > num_constraints else 1
        ):
            sample = run_landing_phase(
                run_flight_phase(probs, constraints[:num_constraints], rng), constraints
            )
            error = abs(constraints[0] @ (sample - probs)).round(6)
            if error <= tolerance:
                return sample
            if error < min_error:
                best_sample, min_error = sample, error
    return best_sample


def run_flight_phase(
    probs: np.ndarray, constraints: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round probabilities to 0 or 1, preserving totals. At most one per constraint stays fractional.

    Each step moves forward or backward in the null space of the constraints until a unit reaches 0
    or 1. The direction is sampled so that each unit's expected probability is unchanged. Steps
    target the first undecided unit, so sort units largest first to reduce the landing phase error.
    """
    probs = probs.copy()
    pending = _fractional_indices(probs)
    active = pending[:0]
    while len(active) + len(pending) > len(constraints):
        free_slots = _FLIGHT_BATCH_SIZE - len(active)
        active = np.concatenate([active, pending[:free_slots]])
        pending = pending[free_slots:]
        active_probs = probs[active]
        direction = _null_space_direction(
            constraints.take(active, axis=1), active_probs, rng
        )
        rate_to_one = direction / (1 - active_probs)
        rate_to_zero = direction / active_probs
        forward_step = 1 / max(rate_to_one.max(), -rate_to_zero.min())
        backward_step = 1 / max(rate_to_zero.max(), -rate_to_one.min())
        is_forward = rng.random() * (forward_step + backward_step) < backward_step
        active_probs += direction * (forward_step if is_forward else -backward_step)
        is_decided = np.abs(active_probs - 0.5) > 0.5 - _EPSILON
        probs[active] = np.where(is_decided, active_probs > 0.5, active_probs)
        active = active[~is_decided]
    return probs


def run_landing_phase(probs: np.ndarray, constraints: np.ndarray) -> np.ndarray:
    """Round the probabilities left by `run_flight_phase`, minimizing errors in constraint order."""
    undecided = _fractional_indices(probs)

    def compute_errors(outcome: tuple[float, ...]) -> list[float]:
        return (
            np.abs(constraints[:, undecided] @ (outcome - probs[undecided]))
            .round(6)
            .tolist()
        )

    sample = probs.copy()
    sample[undecided] = min(
        product((0.0, 1.0), repeat=len(undecided)), key=compute_errors
    )
    return sample


def _fractional_indices(probs: np.ndarray) -> np.ndarray:
    return np.flatnonzero((probs > 0) & (probs < 1))


def _null_space_direction(
    constraints: np.ndarray, probs: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Return a null-space direction targeting the first unit, weighted by each unit's std dev."""
    std_devs = np.sqrt(probs * (1 - probs))
    basis = []

    def orthogonalize(vector: np.ndarray) -> np.ndarray:
        for basis_vector in basis:
            vector = vector - basis_vector * (basis_vector @ vector)
        return vector

    for constraint in constraints * std_devs:
        residual = orthogonalize(constraint)
        if (squared_norm := residual @ residual) > _EPSILON**2 * (
            constraint @ constraint
        ):
            basis.append(residual / np.sqrt(squared_norm))
    target = np.zeros(len(probs))
    target[0] = 1
    direction = orthogonalize(target)
    if direction[0] < _EPSILON:
        direction = orthogonalize(rng.standard_normal(len(probs)))
    return direction * std_devs
