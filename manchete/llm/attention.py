"""A small causal self-attention model of subword ids, in numpy.

One layer of masked attention, with learned weights by distance, and one hidden
layer. The input at each place joins vectors of the last three ids. Ids are
predicted in two steps, a class of ids first, so that large vocabularies stay cheap.
Texts are cut into windows that overlap: the first places of a window only give
context, so every id is scored once.
"""

from __future__ import annotations

import numpy as np

WIDTH, HIDDEN, CLASSES = 32, 32, 32
WINDOW, SCORED = 32, 24
"""Places that a window shows the model, and how many at its end are scored."""

LOOK_BACK = 3
GIVEN = WINDOW - SCORED
BATCH = 256
"""Windows that are scored together, so that their numbers stay in the cache."""

FAR = np.maximum(np.arange(GIVEN, WINDOW)[:, None] - np.arange(WINDOW), 0)
LATER = np.arange(GIVEN, WINDOW)[:, None] < np.arange(WINDOW)
"""By scored place and place: their distance, and whether the second comes later."""


def windows(sizes: np.ndarray) -> np.ndarray:
    """The places of each window, for texts of ``sizes`` ids in a row (-1: outside the text)."""
    ends = np.cumsum(sizes)
    count = -(-sizes // SCORED)
    text = np.repeat(np.arange(len(sizes)), count)
    turn = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    begin = (ends - sizes)[text]
    places = (begin + turn * SCORED - GIVEN)[:, None] + np.arange(WINDOW)
    return np.where((places >= begin[:, None]) & (places < ends[text][:, None]), places, -1)


class Model:
    """Predicts each id of a text, below ``CLASSES ** 2``, from those before it."""

    START = CLASSES * CLASSES

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights = weights

    @classmethod
    def untrained(cls, prior: np.ndarray) -> Model:
        """A model that gives every id its ``prior`` chance (none may be 0)."""
        draw = np.random.default_rng(13)

        def some(*shape: int, scale: float) -> np.ndarray:
            return (draw.normal(size=shape) * scale).astype(np.float32)

        share = np.log(prior.reshape(CLASSES, CLASSES)).astype(np.float32)
        whole = np.log(prior.reshape(CLASSES, CLASSES).sum(axis=1)).astype(np.float32)
        side = WIDTH**-0.5
        return cls({
            "ids": some(LOOK_BACK, cls.START + 1, WIDTH, scale=0.3),
            "ask": some(WIDTH, WIDTH, scale=side**2),
            "far": np.zeros(WINDOW, np.float32),
            "tell": some(WIDTH, WIDTH, scale=0.5 * side),
            "in1": some(WIDTH, HIDDEN, scale=side),
            "bias1": np.zeros(HIDDEN, np.float32),
            "in2": some(HIDDEN, WIDTH, scale=0.5 * HIDDEN**-0.5),
            "class": some(WIDTH, CLASSES, scale=0.1 * side),
            "class0": whole,
            "member": some(CLASSES, WIDTH, CLASSES, scale=0.1 * side),
            "member0": share - whole[:, None],
        })

    def context(self, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The last ids before each place, nearest first, and a last row for places outside."""
        place = np.arange(len(ids)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        before = np.full((LOOK_BACK, len(ids) + 1), self.START)
        for back in range(1, LOOK_BACK + 1):
            before[back - 1, back:-1] = np.where(place[back:] >= back, ids[:-back], self.START)
        return before

    def inputs(self, before: np.ndarray) -> np.ndarray:
        return sum(table.take(ids, axis=0) for table, ids in zip(self.weights["ids"], before, strict=True))

    def states(self, x: np.ndarray) -> tuple[np.ndarray, tuple]:
        """The state at the scored places of windows of inputs ``x``."""
        w, count = self.weights, len(x)
        asking = x[:, GIVEN:].reshape(-1, WIDTH)
        ask = (asking @ w["ask"]).reshape(count, SCORED, WIDTH)
        score = ask @ x.transpose(0, 2, 1)
        score += np.where(LATER, np.float32(-1e9), w["far"][FAR])
        score = _exp(score)
        score /= (score @ np.ones(WINDOW, x.dtype))[:, :, None]
        seen = (score @ x).reshape(-1, WIDTH)
        y = seen @ w["tell"]
        y += asking
        inner = y @ w["in1"]
        inner += w["bias1"]
        np.maximum(inner, 0, out=inner)
        state = inner @ w["in2"]
        state += y
        return state, (asking, ask, score, seen, y, inner)

    def log_chances(self, state: np.ndarray, ids: np.ndarray, grads: dict | None = None):
        """The natural log chance of each id; with ``grads``, the slope for ``state`` too."""
        w, kind = self.weights, ids // CLASSES
        got, back = _log_softmax(state @ w["class"] + w["class0"], kind, grads is not None)
        # Rows of one class lie together, so that each class takes one product.
        order = np.argsort(kind.astype(np.uint8), kind="stable")
        ends = np.concatenate([[0], np.cumsum(np.bincount(kind, minlength=CLASSES))])
        held = [(at, slice(ends[at], ends[at + 1])) for at in np.flatnonzero(np.diff(ends))]
        part = state.take(order, axis=0)
        logits = np.empty((len(ids), CLASSES), state.dtype)
        for at, rows in held:
            np.matmul(part[rows], w["member"][at], out=logits[rows])
        logits += w["member0"].take(kind[order], axis=0)
        more, inner = _log_softmax(logits, (ids % CLASSES)[order], grads is not None)
        got[order] += more
        if grads is None:
            return got
        grads["class"], grads["class0"] = _product(state, back), _total(back)
        grads["member"], grads["member0"] = np.zeros_like(w["member"]), np.zeros_like(w["member0"])
        for at, rows in held:
            grads["member"][at] = _product(part[rows], inner[rows])
            grads["member0"][at] = _total(inner[rows])
            np.matmul(inner[rows], w["member"][at].T, out=part[rows])
        slope = back @ w["class"].T
        slope[order] += part
        return got, slope

    def score(self, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The natural log chance of every id of texts of ``sizes`` ids in a row."""
        before, shown, got = self.context(ids, sizes), windows(sizes), np.zeros(len(ids))
        for at in range(0, len(shown), BATCH):
            part = shown[at : at + BATCH]
            state, _ = self.states(self.inputs(before[:, part]))
            places = part[:, GIVEN:].ravel()
            inside = places >= 0
            if not inside.all():
                state, places = state[inside], places[inside]
            got[places] = self.log_chances(state, ids[places])
        return got

    def gradients(self, before: np.ndarray, ids: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """The mean log chance of ``ids`` (-1: not counted) in windows, and its slope by weight.

        ``before`` has the last ids before each place of the windows.
        """
        w, grads, count = self.weights, {}, before.shape[1]
        x = self.inputs(before)
        state, (asking, ask, score, seen, y, inner) = self.states(x)
        inside = np.flatnonzero(ids.ravel() >= 0)
        got, known = self.log_chances(state[inside], ids.ravel()[inside], grads)
        slope = np.zeros_like(state)
        slope[inside] = known
        grads["in2"] = _product(inner, slope)
        active = slope @ w["in2"].T
        active *= inner > 0
        grads["in1"], grads["bias1"] = _product(y, active), _total(active)
        slope += active @ w["in1"].T
        grads["tell"] = _product(seen, slope)
        heard = slope @ w["tell"].T
        mean = (heard * seen) @ np.ones(WIDTH, x.dtype)
        heard = heard.reshape(count, SCORED, WIDTH)
        to_score = heard @ x.transpose(0, 2, 1)
        to_score -= mean.reshape(count, SCORED, 1)
        to_score *= score
        grads["far"] = np.bincount(FAR[~LATER], to_score.sum(axis=0)[~LATER], WINDOW).astype(x.dtype)
        to_ask = (to_score @ x).reshape(-1, WIDTH)
        grads["ask"] = _product(asking, to_ask)
        to_x = to_score.transpose(0, 2, 1) @ ask
        to_x += score.transpose(0, 2, 1) @ heard
        slope += to_ask @ w["ask"].T
        to_x[:, GIVEN:] += slope.reshape(count, SCORED, WIDTH)
        grads["ids"] = np.zeros_like(w["ids"])
        for table, held in zip(grads["ids"], before.reshape(LOOK_BACK, -1).astype(np.uint16), strict=True):
            order = np.argsort(held, kind="stable")
            first = np.flatnonzero(np.diff(held[order].astype(int), prepend=-1))
            table[held[order][first]] = np.add.reduceat(to_x.reshape(-1, WIDTH).take(order, axis=0), first)
        return float(got.mean()), {name: grad / len(got) for name, grad in grads.items()}

    def train(self, ids: np.ndarray, sizes: np.ndarray, steps: int) -> None:
        """Learn from texts of ``sizes`` ids in a row, for at least ``steps`` steps."""
        learner = Learner(self)
        learner.learn(ids, sizes, steps)
        self.weights = learner.mean


class Learner:
    """Fits a model to one lot of texts after another, by Adam.

    ``mean`` trails the model's weights, which makes up for steps that stay large.
    """

    def __init__(self, model: Model, rate: float = 6e-3):
        # All weights lie in one row, so that a step takes few operations; the models see parts of it.
        self.flat = np.concatenate([value.ravel() for value in model.weights.values()])
        self.flat_mean = self.flat.copy()
        self.model = Model(parts_of(self.flat, model.weights))
        self.mean = parts_of(self.flat_mean, model.weights)
        self.rate, self.steps = rate, 0
        self.moments = np.zeros_like(self.flat), np.zeros_like(self.flat)
        self.draw = np.random.default_rng(17)

    def learn(self, ids: np.ndarray, sizes: np.ndarray, steps: int = 1, batch: int = 128) -> None:
        """Climb the log chance of all windows of the texts, in passes that make at least ``steps`` steps."""
        shown, before, wanted = windows(sizes), self.model.context(ids, sizes), np.append(ids, -1)
        starts = range(0, len(shown), batch)
        for _ in range(-(-steps // len(starts))):
            order = self.draw.permutation(len(shown))
            for at in starts:
                places = shown[order[at : at + batch]]
                _, grads = self.model.gradients(before[:, places], wanted[places[:, GIVEN:]])
                self._step(grads)

    def _step(self, grads: dict[str, np.ndarray]) -> None:
        self.steps += 1
        now = self.rate * min(1, self.steps / 50) / (1 - 0.9**self.steps)
        scale, trail = 1 / (1 - 0.99**self.steps), max(0.005, 5 / (5 + self.steps))
        grad = np.concatenate([grads[name].ravel() for name in self.model.weights])
        mean, square = self.moments
        mean *= np.float32(0.9)
        mean += np.float32(0.1) * grad
        square *= np.float32(0.99)
        grad *= grad
        grad *= np.float32(0.01)
        square += grad
        size = np.multiply(square, np.float32(scale), out=grad)
        np.sqrt(size, out=size)
        size += np.float32(1e-8)
        move = np.divide(mean, size, out=size)
        move *= np.float32(now)
        self.flat += move
        move = np.subtract(self.flat, self.flat_mean, out=move)
        move *= np.float32(trail)
        self.flat_mean += move


def parts_of(flat: np.ndarray, like: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Views of ``flat`` with the names and shapes of ``like``, one after another."""
    parts = np.split(flat, np.cumsum([value.size for value in like.values()])[:-1])
    return {name: part.reshape(like[name].shape) for name, part in zip(like, parts, strict=True)}


def _exp(logits: np.ndarray) -> np.ndarray:
    """The exponentials of ``logits``, in place; scaled by row where they would be too large."""
    if logits.max(initial=0) > 60:
        logits -= logits.max(axis=-1, keepdims=True)
    return np.exp(logits, out=logits)


def _log_softmax(logits: np.ndarray, picked: np.ndarray, slopes: bool) -> tuple[np.ndarray, np.ndarray | None]:
    """The log chance of the ``picked`` column of each row of ``logits``, and its slopes."""
    if logits.max(initial=0) > 60 or logits.min(initial=0) < -60:
        logits -= logits.max(axis=1, keepdims=True)
    at = np.arange(0, logits.size, logits.shape[1]) + picked
    got = logits.ravel().take(at)
    chances = np.exp(logits, out=logits)
    total = chances @ np.ones(logits.shape[1], logits.dtype)
    got -= np.log(total)
    if not slopes:
        return got, None
    chances *= (-1 / total)[:, None]
    chances.ravel()[at] += 1
    return got, chances


def _total(rows: np.ndarray) -> np.ndarray:
    return np.ones(len(rows), rows.dtype) @ rows


def _product(rows: np.ndarray, others: np.ndarray, blocks: int = 8) -> np.ndarray:
    """``rows.T @ others``; long ones in blocks, which takes a third of the time."""
    size = len(rows) // blocks
    if size < 64:
        return rows.T @ others
    first, second = (x[: size * blocks].reshape(blocks, size, -1) for x in (rows, others))
    whole = (first.transpose(0, 2, 1) @ second).sum(axis=0)
    return whole + rows[size * blocks :].T @ others[size * blocks :]
