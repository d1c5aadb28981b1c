"""NumPy forward and backward passes that each task runs on its batch of examples.

Retrieval uses two towers (Yi et al., 2019). Ranking uses a multi-gate mixture of experts (Ma et al.,
2018) whose experts begin with cross layers (Wang et al., 2017).

Inputs are ``embedded``, the looked-up embeddings with shape (examples, slots, width), and the continuous ``values``.
A forward pass returns its output and a function for the backward pass. That function takes the output
gradient, accumulates the dense weight gradients into its second argument and returns the gradient of ``embedded``.
"""

from collections.abc import Callable, Sequence

import numpy as np

from shelfrank.functions.matrices import safe_row_norms, sum_rows_by_group

RECALL, RANK = "recall", "rank"
TASKS = ("ctr", "cvr")
EXPERTS = tuple(f"expert{index}" for index in range(4))
EXPERT_DROP_RATE = 0.1

# Shape of each dense tensor. A linear layer has one row per output, with the bias in the last column.
_EXPERT_SHAPES = {"cross1": (2, 123), "cross2": (2, 123), "fc": (128, 124)}
_TASK_SHAPES = {"gate": (4, 124), "l1": (64, 129), "l2": (64, 65), "l3": (1, 65)}
SHAPES = {
    RECALL: {
        "user.l1": (128, 101),
        "user.l2": (64, 129),
        "item.l1": (128, 69),
        "item.l2": (64, 129),
    },
    RANK: {
        f"{expert}.{layer}": shape
        for expert in EXPERTS
        for layer, shape in _EXPERT_SHAPES.items()
    }
    | {
        f"{task}.{layer}": shape
        for task in TASKS
        for layer, shape in _TASK_SHAPES.items()
    },
}

# The item tower takes this many slots and the same number of continuous values. The user tower takes its
# categorical slots followed by the same number of sequences.
_ITEM_INPUTS = 4
_USER_SLOTS = _USER_SEQUENCES = 3


class DenseWeights:
    """A network's dense tensors, accessed by name as views into one flat vector."""

    def __init__(self, network: str, flat: np.ndarray | None = None):
        self.network = network
        ends = np.cumsum([rows * columns for rows, columns in SHAPES[network].values()])
        self._spans = {
            name: slice(start, end)
            for name, start, end in zip(SHAPES[network], [0, *ends], ends)
        }
        self.flat = np.zeros(ends[-1]) if flat is None else flat[: ends[-1]]

    def __getitem__(self, name: str) -> np.ndarray:
        return self.flat[self._spans[name]].reshape(SHAPES[self.network][name])

    def zeros(self) -> "DenseWeights":
        return DenseWeights(self.network, np.zeros_like(self.flat))

    @classmethod
    def fresh(cls, network: str, seed: int) -> "DenseWeights":
        """Initialize random weights, scaling up hidden layers to compensate for the ReLU (He et al., 2015)."""
        weights = cls(network)
        rng = np.random.default_rng(seed)
        for name, shape in SHAPES[network].items():
            weights[name][:] = rng.uniform(-1, 1, shape) / np.sqrt(shape[1])
            if name.endswith(("fc", "l1", "l2")):
                weights[name][:, :-1] *= np.sqrt(6)
        return weights


Backward = Callable[[np.ndarray, DenseWeights], np.ndarray]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _mlp(
    weights: DenseWeights, layers: Sequence[str], x: np.ndarray
) -> tuple[np.ndarray, Backward]:
    """Apply linear layers with a ReLU between consecutive layers."""
    inputs = []
    for name in layers:
        inputs.append(np.maximum(x, 0) if inputs else x)
        x = inputs[-1] @ weights[name][:, :-1].T
        x += weights[name][:, -1]

    def backward(grad: np.ndarray, weight_grads: DenseWeights) -> np.ndarray:
        for name, layer_input in zip(reversed(layers), reversed(inputs)):
            weight_grads[name][:, :-1] += grad.T @ layer_input
            weight_grads[name][:, -1] += grad.sum(axis=0)
            grad = grad @ weights[name][:, :-1]
            if name != layers[0]:
                grad *= layer_input > 0
        return grad

    return x, backward


def _flatten(embedded: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.hstack([embedded.reshape(len(embedded), -1), values])


def _unflatten(grad: np.ndarray, embedded: np.ndarray) -> np.ndarray:
    return grad[:, : embedded[0].size].reshape(embedded.shape)


def _row_dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right)[:, None]


def _tower(
    weights: DenseWeights, side: str, embedded: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, Backward]:
    raw, mlp_backward = _mlp(
        weights, [f"{side}.l1", f"{side}.l2"], _flatten(embedded, values)
    )
    norm = safe_row_norms(raw)
    unit = raw / norm

    def backward(grad: np.ndarray, weight_grads: DenseWeights) -> np.ndarray:
        return _unflatten(
            mlp_backward(
                (grad - unit * _row_dot_products(grad, unit)) / norm, weight_grads
            ),
            embedded,
        )

    return unit, backward


def item_tower(
    weights: DenseWeights, embedded: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, Backward]:
    """Compute L2-normalized item vectors."""
    return _tower(weights, "item", embedded, values)


def user_tower(
    weights: DenseWeights, embedded: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, Backward]:
    """Compute L2-normalized user vectors. Each sequence is mean-pooled over all its slots, including padding."""
    histories = embedded[:, _USER_SLOTS:].reshape(
        len(embedded), _USER_SEQUENCES, -1, embedded.shape[2]
    )
    seq_len = histories.shape[2]
    unit, tower_backward = _tower(
        weights,
        "user",
        np.hstack([embedded[:, :_USER_SLOTS], histories.mean(axis=2)]),
        values,
    )

    def backward(grad: np.ndarray, weight_grads: DenseWeights) -> np.ndarray:
        grad = tower_backward(grad, weight_grads)
        return np.hstack(
            [
                grad[:, :_USER_SLOTS],
                np.repeat(grad[:, _USER_SLOTS:] / seq_len, seq_len, axis=1),
            ]
        )

    return unit, backward


def two_towers(
    weights: DenseWeights, embedded: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, Backward]:
    """Compute the cosine similarity of each example's item and user, as one column."""
    item, item_backward = item_tower(
        weights, embedded[:, :_ITEM_INPUTS], values[:, :_ITEM_INPUTS]
    )
    user, user_backward = user_tower(
        weights, embedded[:, _ITEM_INPUTS:], values[:, _ITEM_INPUTS:]
    )

    def backward(grad: np.ndarray, weight_grads: DenseWeights) -> np.ndarray:
        return np.hstack(
            [
                item_backward(grad * user, weight_grads),
                user_backward(grad * item, weight_grads),
            ]
        )

    return _row_dot_products(item, user), backward


def _deduplicated_tower(
    tower: Callable,
    weights: DenseWeights,
    table: np.ndarray,
    indexes: np.ndarray,
    values: np.ndarray,
) -> tuple[np.ndarray, Backward]:
    """Return each example's tower vector, computed once per distinct input."""
    inputs = np.hstack([indexes, values])
    order = np.lexsort(inputs.T)
    sorted_inputs = inputs[order]
    is_new = np.append(True, (sorted_inputs[1:] != sorted_inputs[:-1]).any(axis=1))
    distinct = order[is_new]
    groups = np.empty_like(order)
    groups[order] = is_new.cumsum() - 1
    unit, tower_backward = tower(weights, table[indexes[distinct]], values[distinct])

    def backward(grad: np.ndarray, weight_grads: DenseWeights) -> np.ndarray:
        return sum_rows_by_group(
            tower_backward(
                sum_rows_by_group(grad, groups, len(distinct)), weight_grads
            ),
            indexes[distinct],
            len(table),
        )

    return unit[groups], backward


def two_towers_shared(
    weights: DenseWeights, table: np.ndarray, indexes: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, Backward]:
    """Like :func:`two_towers`, but deduplicates users and items and takes embeddings as ``indexes`` into
    ``table``. The backward pass returns the gradient of that table."""
    inputs = zip(
        (item_tower, user_tower),
        np.hsplit(indexes, [_ITEM_INPUTS]),
        np.hsplit(values, [_ITEM_INPUTS]),
    )
    (item, item_backward), (user, user_backward) = (
        _deduplicated_tower(tower, weights, table, *x) for tower, *x in inputs
    )

    def backward(grad: np.ndarray, weight_grads: DenseWeights) -> np.ndarray:
        return item_backward(grad * user, weight_grads) + user_backward(
            grad * item, weight_grads
        )

    return _row_dot_products(item, user), backward


def two_towers_in_batch(
    weights: DenseWeights, embedded: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, Backward]:
    """Score (negative item, item, user) examples with in-batch negatives. Each row holds the user's cosine
    similarity to its own negative, then to the item of every example in the batch."""
    splits = [_ITEM_INPUTS, 2 * _ITEM_INPUTS]
    inputs = zip(
        (item_tower, item_tower, user_tower),
        np.hsplit(embedded, splits),
        np.hsplit(values, splits),
    )
    (negative, item, user), backward_fns = zip(
        *[tower(weights, *tower_inputs) for tower, *tower_inputs in inputs]
    )

    def backward(grad: np.ndarray, weight_grads: DenseWeights) -> np.ndarray:
        grad_negative = grad[:, :1]
        grad_in_batch = grad[:, 1:]
        tower_grads = (
            grad_negative * user,
            grad_in_batch.T @ user,
            grad_negative * negative + grad_in_batch @ item,
        )
        return np.hstack(
            [
                fn(tower_grad, weight_grads)
                for fn, tower_grad in zip(backward_fns, tower_grads)
            ]
        )

    return np.hstack([_row_dot_products(user, negative), user @ item.T]), backward


def _experts(
    weights: DenseWeights, x: np.ndarray, silenced: Sequence[int]
) -> tuple[np.ndarray, Backward]:
    """Compute all expert outputs, with shape (examples, experts, width), from a single matrix multiplication.

    An expert is two cross layers ``h = x * (w . h) + b + h``, a linear layer and a ReLU. Together the cross
    layers only scale ``x`` by one factor per example and add both biases, so the linear layer's output
    reduces to its product with ``x``, times that factor, plus a constant offset.
    """
    cross1, cross2, fc = (
        np.stack([weights[f"{name}.{layer}"] for name in EXPERTS])
        for layer in _EXPERT_SHAPES
    )
    (w1, b1), (w2, b2), matrix = (
        cross1.swapaxes(0, 1),
        cross2.swapaxes(0, 1),
        fc[:, :, :-1],
    )
    scale1, scale2 = 1 + x @ w1.T, 1 + x @ w2.T
    scale = (scale1 * scale2 + _row_dot_products(w2, b1).T)[:, :, None]
    product = (x @ matrix.reshape(-1, x.shape[1]).T).reshape(len(x), len(EXPERTS), -1)
    output = product * scale
    output += np.einsum("eoi,ei->eo", matrix, b1 + b2) + fc[:, :, -1]
    np.maximum(output, 0, out=output)
    output[:, list(silenced)] = 0

    def backward(grad: np.ndarray, weight_grads: DenseWeights) -> np.ndarray:
        grad = grad * (output > 0)
        grad_offset = grad.sum(axis=0)
        grad_product = (grad * scale).reshape(len(x), -1)
        grad_scale = np.einsum("neo,neo->ne", grad, product)
        grad_scale1 = grad_scale * scale2
        grad_scale2 = grad_scale * scale1
        grad_w2_b1 = grad_scale.sum(axis=0)[:, None]
        grad_bias = np.einsum("eo,eoi->ei", grad_offset, matrix)
        grad_matrix = (grad_product.T @ x).reshape(matrix.shape) + grad_offset[
            :, :, None
        ] * (b1 + b2)[:, None]
        layer_grads = {
            "cross1": np.stack(
                [grad_scale1.T @ x, grad_bias + grad_w2_b1 * w2], axis=1
            ),
            "cross2": np.stack(
                [grad_scale2.T @ x + grad_w2_b1 * b1, grad_bias], axis=1
            ),
            "fc": np.dstack([grad_matrix, grad_offset]),
        }
        for layer, expert_grads in layer_grads.items():
            for name, expert_grad in zip(EXPERTS, expert_grads):
                weight_grads[f"{name}.{layer}"][:] += expert_grad
        return (
            grad_product @ matrix.reshape(-1, x.shape[1])
            + grad_scale1 @ w1
            + grad_scale2 @ w2
        )

    return output, backward


def _task_head(
    weights: DenseWeights, name: str, x: np.ndarray, expert_out: np.ndarray
) -> tuple[np.ndarray, Callable]:
    """Compute a task's logit from its softmax-gated experts. The backward pass returns gradients for both inputs."""
    gate_logits, gate_backward = _mlp(weights, [f"{name}.gate"], x)
    gate_probs = np.exp(gate_logits - gate_logits.max(axis=1, keepdims=True))
    gate_probs /= gate_probs.sum(axis=1, keepdims=True)
    mixture = (gate_probs[:, None, :] @ expert_out)[:, 0]
    logit, mlp_backward = _mlp(
        weights, [f"{name}.l1", f"{name}.l2", f"{name}.l3"], mixture
    )

    def backward(
        grad: np.ndarray, weight_grads: DenseWeights
    ) -> tuple[np.ndarray, np.ndarray]:
        grad = mlp_backward(grad, weight_grads)
        grad_probs = (expert_out @ grad[:, :, None])[:, :, 0]
        grad_x = gate_backward(
            gate_probs * (grad_probs - _row_dot_products(grad_probs, gate_probs)),
            weight_grads,
        )
        return grad_x, gate_probs[:, :, None] * grad[:, None, :]

    return logit, backward


def ranker(
    weights: DenseWeights,
    embedded: np.ndarray,
    values: np.ndarray,
    silenced: Sequence[int] = (),
) -> tuple[np.ndarray, Backward]:
    """Compute the click and purchase logits as two columns. ``silenced`` experts are zeroed without rescaling."""
    x = _flatten(embedded, values)
    expert_out, experts_backward = _experts(weights, x, silenced)
    logits, backward_fns = zip(
        *[_task_head(weights, name, x, expert_out) for name in TASKS]
    )

    def backward(grad: np.ndarray, weight_grads: DenseWeights) -> np.ndarray:
        task_grads = [
            fn(grad[:, [task]], weight_grads) for task, fn in enumerate(backward_fns)
        ]
        grad_x, grad_expert_out = map(sum, zip(*task_grads))
        return _unflatten(
            grad_x + experts_backward(grad_expert_out, weight_grads), embedded
        )

    return np.hstack(logits), backward
