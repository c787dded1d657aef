"""A gated recurrent cell that reads a pitcher's outings and predicts the next one, for use inside tasks.

The state is a running blend, ``state += gate * (proposal - state)``. Gate and proposal are learned from
the outing, so the cell finds out both what to remember and for how long.
"""

import numpy as np

# An outing is its outs, er, so, bb, hr, h and gs, then the logarithm of the days since the one before.
# These rough means and spreads put them on one scale.
_INPUT_MEANS = np.array([10.0, 1.7, 3.0, 1.2, 0.4, 3.3, 0.5, 1.7])
_INPUT_SCALES = np.array([6.0, 1.8, 2.5, 1.2, 0.7, 2.6, 0.5, 0.8])
INPUT_SIZE = len(_INPUT_MEANS)

# The next outing's outs, and its er, so, bb, hr and h per out.
OUTPUT_SIZE = 6
HIDDEN_SIZE = 12
_WEIGHT_SHAPES = (
    (INPUT_SIZE + 1, HIDDEN_SIZE),
    (INPUT_SIZE + 1, HIDDEN_SIZE),
    (HIDDEN_SIZE + 1, OUTPUT_SIZE),
)

# What one block of a career hands to the next: the state, then its derivatives by the gate's and the proposal's
# weights. Each unit of the state depends only on its own column of those, so this is all that the past contributes.
BOUNDARY_STATE_SHAPE = (1 + 2 * (INPUT_SIZE + 1), HIDDEN_SIZE)

_SCAN_CHUNK_SIZE = 16


def _unpack_weights(weights: np.ndarray) -> list[np.ndarray]:
    """Views of the gate, proposal and readout matrices, each with its bias as the last row."""
    ends = np.cumsum([rows * columns for rows, columns in _WEIGHT_SHAPES])[:-1]
    return [
        part.reshape(shape)
        for part, shape in zip(np.split(weights, ends), _WEIGHT_SHAPES)
    ]


def initialize_weights(seed: int) -> np.ndarray:
    """Weights whose memories range from about three outings to about thirty."""
    weights = np.zeros(sum(rows * columns for rows, columns in _WEIGHT_SHAPES))
    gate, proposal, readout = _unpack_weights(weights)
    gate[-1] = np.linspace(-1.0, -3.5, HIDDEN_SIZE)
    proposal[:-1] = np.random.default_rng(seed).normal(
        0, 0.3, (INPUT_SIZE, HIDDEN_SIZE)
    )
    readout[-1] = np.log(
        _INPUT_MEANS[:OUTPUT_SIZE]
        / np.r_[1, np.full(OUTPUT_SIZE - 1, _INPUT_MEANS[0] + 1)]
    )
    return weights


def _add_bias_column(values: np.ndarray) -> np.ndarray:
    return np.column_stack([values, np.ones(len(values))])


def _scan_linear_recurrence(factors: np.ndarray, addends: np.ndarray) -> np.ndarray:
    """``value = factor * previous value + addend`` down the rows. A factor of 0 starts afresh.

    Short stretches are run side by side, and each then takes over from the one before, so the work is linear.
    """
    count = len(addends)
    if count <= 1:
        return addends
    rows = np.arange(count + -count % _SCAN_CHUNK_SIZE).reshape(-1, _SCAN_CHUNK_SIZE).T
    factors = factors.take(rows, axis=0, mode="clip")
    values = addends.take(rows, axis=0, mode="clip")
    for step in range(1, _SCAN_CHUNK_SIZE):
        values[step] += factors[step] * values[step - 1]
        factors[step] *= factors[step - 1]
    values[:, 1:] += factors[:, 1:] * _scan_linear_recurrence(
        factors[-1, :-1], values[-1, :-1]
    )
    return values.swapaxes(0, 1).reshape(-1, HIDDEN_SIZE)[:count]


class ForwardPass:
    """The cell run over many blocks at once. ``outings`` holds them end to end, with NaN for what is unknown.

    ``lengths`` are the blocks' sizes and ``edges`` what each starts from, all 0 at the beginning of a career.
    """

    def __init__(
        self,
        weights: np.ndarray,
        outings: np.ndarray,
        lengths: np.ndarray,
        edges: np.ndarray,
    ) -> None:
        gate, proposal, self.readout = _unpack_weights(weights)
        self.outings, self.edges = outings, edges
        self.starts = np.cumsum(lengths) - lengths
        self.ends = np.cumsum(lengths) - 1
        self.inputs = _add_bias_column(
            np.nan_to_num((outings - _INPUT_MEANS) / _INPUT_SCALES)
        )
        self.gates = 0.5 + 0.5 * np.tanh(self.inputs @ gate / 2)
        self.proposals = np.tanh(self.inputs @ proposal)
        self.retained, added = 1 - self.gates, self.gates * self.proposals
        added[self.starts] += self.retained[self.starts] * edges[:, 0]
        self.retained[self.starts] = 0
        self.states = _scan_linear_recurrence(self.retained, added)
        self.before = np.roll(self.states, 1, axis=0)
        self.before[self.starts] = edges[:, 0]

    def outlook(self) -> np.ndarray:
        """After each outing, the log of the expected next figures relative to those of an unknown pitcher."""
        return self.states @ self.readout[:-1]

    def _backward(
        self, direct: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """From a value's direct derivatives by the states, its whole ones by states, gates and proposals."""
        by_state = _scan_linear_recurrence(
            np.roll(self.retained, -1, axis=0)[::-1], direct[::-1]
        )[::-1]
        by_gate = (
            by_state * (self.proposals - self.before) * self.gates * (1 - self.gates)
        )
        return by_state, by_gate, by_state * self.gates * (1 - self.proposals**2)

    def final_edges(self) -> np.ndarray:
        """Each block's last state, and its derivatives by the weights as they act within the block."""
        direct = np.zeros_like(self.states)
        direct[self.ends] = 1
        _, by_gate, by_proposal = self._backward(direct)
        blocks = map(slice, self.starts, self.ends + 1)
        derivatives = [
            np.vstack([self.inputs[at].T @ by[at] for by in (by_gate, by_proposal)])
            for at in blocks
        ]
        return np.concatenate([self.states[self.ends, None], derivatives], axis=1)

    def loss_and_gradient(self) -> tuple[float, np.ndarray]:
        """The summed Poisson loss of predicting each known figure from the state before it, by backpropagation."""
        figures = self.outings[:, :OUTPUT_SIZE]
        is_known = ~np.isnan(figures + figures[:, :1])
        counts = np.where(is_known, np.maximum(figures, 0), 0)
        exposure = is_known * np.column_stack(
            [np.ones(len(counts)), np.tile(counts[:, :1] + 1, OUTPUT_SIZE - 1)]
        )
        memory = _add_bias_column(self.before)
        log_rates = memory @ self.readout
        expected = exposure * np.exp(log_rates)
        by_before = (expected - counts) @ self.readout[:-1].T
        direct = np.roll(by_before, -1, axis=0)
        direct[self.ends] = 0
        by_state, by_gate, by_proposal = self._backward(direct)
        by_first_state = (by_before + (1 - self.gates) * by_state)[self.starts]
        cell = np.vstack([self.inputs.T @ by_gate, self.inputs.T @ by_proposal])
        cell += (self.edges[:, 1:] * by_first_state[:, None]).sum(axis=0)
        return (expected - counts * log_rates).sum(), np.append(
            cell, memory.T @ (expected - counts)
        )


def compute_block_transitions(
    weights: np.ndarray, outings: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """For each block, the edge that it hands on from the state 0, and what each unit of first state adds to that."""
    starts = (
        np.full((len(lengths), *BOUNDARY_STATE_SHAPE), state) for state in (0.0, 1.0)
    )
    from_zero, from_one = (
        ForwardPass(weights, outings, lengths, edges).final_edges() for edges in starts
    )
    return np.stack([from_zero, from_one - from_zero], axis=1)


def propagate_boundary_states(through: np.ndarray) -> np.ndarray:
    """The edge that each block of a career starts from, given the ``transfers`` of its blocks in order."""
    edges = np.zeros((len(through), *BOUNDARY_STATE_SHAPE))
    for (constant, slope), entering, leaving in zip(through, edges, edges[1:]):
        leaving[:] = constant + slope * entering[0]
        leaving[1:] += slope[0] * entering[1:]
    return edges
