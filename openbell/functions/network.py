"""Forward pass of the forecasting network on a batch of feature windows.

The network reads a window of 40 scaled opens, newest first, through one
LSTM layer of 50 units (gate blocks ordered input, forget, cell, output;
state starts at zero; only the last output is kept), then a 64-unit dense
layer with a sigmoid and a one-unit linear layer.  Dropout does nothing at
inference.

The pass runs inside Arrow batches on executors: one matrix product per
time step for the whole batch.
"""

from __future__ import annotations

import numpy as np

# Tensor names and shapes of one complete model, row-major.
TENSOR_SHAPES = {
    "lstm_kernel": (1, 200),
    "lstm_recurrent_kernel": (50, 200),
    "lstm_bias": (200,),
    "dense1_kernel": (50, 64),
    "dense1_bias": (64,),
    "dense2_kernel": (64, 1),
    "dense2_bias": (1,),
}
UNITS = 50
N_PARAMS = sum(int(np.prod(s)) for s in TENSOR_SHAPES.values())


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * z) + 1.0)


def as_arrays(tensors: dict) -> dict:
    """Reshape flat row-major value lists into float64 arrays."""
    return {name: np.asarray(tensors[name], dtype=np.float64).reshape(shape)
            for name, shape in TENSOR_SHAPES.items()}


def forward(x: np.ndarray, w: dict, dtype=np.float32) -> np.ndarray:
    """Network output for windows ``x`` of shape (batch, steps).

    The recurrent pass runs in single precision, as the network was built
    (float32 weights and inputs); it stays within about 1e-6 relative of a
    double-precision pass.  Each column of the arrays is a window, so every
    gate is one contiguous block, and one product per step adds up the state,
    the input and the bias.  The halves of ``sigmoid(v) = (tanh(v / 2) + 1) / 2``
    are put into the weights: the state and the cell are kept doubled.
    """
    x = np.asarray(x, dtype=dtype)
    batch, steps = x.shape
    u = UNITS
    order = np.r_[0:2 * u, 3 * u:4 * u, 2 * u:3 * u]      # input, forget, output, cell
    halved = np.where(np.arange(4 * u) < 3 * u, 0.5, 1.0)
    rows = np.vstack([w["lstm_recurrent_kernel"] / 2, w["lstm_kernel"], w["lstm_bias"][None]])
    weights = np.ascontiguousarray((rows[:, order] * halved).T, dtype=dtype)
    inputs = np.zeros((u + 2, batch), dtype=dtype)        # doubled state, input, one
    inputs[u + 1] = 1
    state = inputs[:u]
    c = np.zeros((u, batch), dtype=dtype)
    z = np.empty((4 * u, batch), dtype=dtype)
    take, keep, give, cell = z[:u], z[u:2 * u], z[2 * u:3 * u], z[3 * u:]
    for t in range(steps):
        inputs[u] = x[:, t]
        np.matmul(weights, inputs, out=z)
        np.tanh(z, out=z)
        take += 1
        take *= cell
        keep += 1
        keep *= 0.5
        c *= keep
        c += take
        np.multiply(c, 0.5, out=cell)
        np.tanh(cell, out=cell)
        give += 1
        np.multiply(give, cell, out=state)
    h = state.T.astype(np.float64) / 2
    hidden = _sigmoid(h @ w["dense1_kernel"] + w["dense1_bias"])
    return (hidden @ w["dense2_kernel"] + w["dense2_bias"])[:, 0]
